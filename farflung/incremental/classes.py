"""Incremental class counts that handle duplicate, late-arriving and relabelled records."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farflung.functions.times import utc_date, utc_hour
from farflung.incremental.loads import find_new_rows
from farflung.operators.classes import (
    class_count,
    flag_most_frequent,
    top_class_by_group,
    most_frequent_class,
)
from farflung.plans.checkpoints import materialize
from farflung.plans.joins import join_lookup
from farflung.settings import validate_positive, get_shuffle_partitions
from farflung.sources.buckets import BufferedTable
from farflung.sources.ingest import QUARANTINE_TABLE
from farflung.sources.store import Store
from farflung.sources.text_files import parse_records

BUCKET_ROWS = 8_000_000


def upsert_labels(
    store: Store,
    records: DataFrame,
    buckets: int | None = None,
    bucket_rows: int = BUCKET_ROWS,
) -> None:
    """Upsert ``record_id, label, labeled_at`` into ``labels``, one row per record, and update ``class_counts``.

    The latest label wins; null timestamps count as oldest, and ties go to the smallest label. The table is bucketed by
    id, so only the incoming records are shuffled. Changed rows are buffered in ``recent_labels`` until enough
    accumulate to justify rewriting their buckets, so read the table through :func:`current_labels`.

    The counts (``label, n_records``) are updated from the changed rows only and are always current. The first upsert
    sets the number of ``buckets``, which defaults to the session's shuffle partition count. Each bucket is processed
    by one task, so the bucket count doubles whenever the average bucket exceeds ``bucket_rows`` records.
    """
    validate_positive(bucket_rows=bucket_rows)
    incoming_df = records.filter("label IS NOT NULL").selectExpr(
        "bigint(record_id) AS record_id", "label", "labeled_at"
    )
    buckets = get_shuffle_partitions(records) if buckets is None else buckets
    labels = BufferedTable(store, "labels", incoming_df.schema, "record_id", buckets)
    with labels.match(
        _get_latest_records(incoming_df), _collect_bucket_ids(labels, incoming_df)
    ) as joined_df:
        newer_df = joined_df.filter(
            F.col("stored").isNull()
            | (_version_sort_key() < _version_sort_key("stored."))
        )
        changed_df = newer_df.select(
            *incoming_df.columns, F.col("stored.label").alias("replaced")
        )
        changes = materialize(changed_df, buckets=F.collect_set(labels.settled.bucket))

    deltas_df = changes.df.selectExpr(
        "stack(2, label, 1L, replaced, -1L) AS (label, n_records)"
    ).dropna()
    n_records = (
        _apply_count_deltas(store, deltas_df).agg(F.sum("n_records")).first()[0] or 0
    )
    labels.upsert(
        changes.df.drop("replaced"), changes.metrics["buckets"], changes.rows, n_records
    )
    load_factor = n_records / (labels.settled.buckets * bucket_rows)
    if load_factor > 1:
        labels.split(2 ** math.ceil(math.log2(load_factor)))


def delete_records(store: Store, records: DataFrame) -> None:
    """Delete the given ``record_id`` values from ``labels`` and ``class_counts``, rewriting only affected buckets.

    Unknown, null and duplicate ids are ignored. No tombstone is kept, so a later upsert reinserts the record.
    """
    labels = _open_labels_table(store)
    ids_df = records.selectExpr("bigint(record_id) AS record_id").distinct()
    with labels.match(ids_df, _collect_bucket_ids(labels, ids_df)) as joined_df:
        existing_df = joined_df.filter("stored IS NOT NULL").select("stored.*")
        deletions = materialize(
            existing_df, buckets=F.collect_set(labels.settled.bucket)
        )
    if deletions.rows:
        labels.delete(deletions.df.select("record_id"), deletions.metrics["buckets"])
        _apply_count_deltas(store, deletions.df.selectExpr("label", "-1L AS n_records"))


def with_current_label(store: Store, df: DataFrame) -> DataFrame:
    """Set ``current_label`` to the stored label for each row's ``record_id``, or to null if there is none.

    Each distinct id is shuffled to its bucket once, and only buckets for the requested ids are read.
    """
    labels = _open_labels_table(store)
    id_counts_df = df.groupBy(F.expr("bigint(record_id) AS record_id")).agg(
        F.count("*").alias("_rows_asking")
    )
    with labels.match(
        id_counts_df, _collect_bucket_ids(labels, id_counts_df)
    ) as joined_df:
        lookup = materialize(
            joined_df.selectExpr(*id_counts_df.columns, "stored.label AS current_label")
        )
    return join_lookup(
        df.drop("current_label"), lookup, ["record_id"], weight="_rows_asking"
    ).drop("_rows_asking")


def current_labels(store: Store) -> DataFrame:
    """Return the current ``record_id, label, labeled_at`` row for each stored record."""
    return _open_labels_table(store).read()


def _open_labels_table(store: Store) -> BufferedTable:
    return BufferedTable(store, "labels", store.read("labels").schema, "record_id", 1)


def _collect_bucket_ids(labels: BufferedTable, records: DataFrame) -> list[int]:
    return [
        bucket_id
        for (bucket_id,) in records.select(labels.settled.bucket).distinct().collect()
    ]


def _apply_count_deltas(store: Store, deltas_df: DataFrame) -> DataFrame:
    grouped = deltas_df.unionByName(store.read("class_counts", like=deltas_df)).groupBy(
        "label"
    )
    return store.replace(
        "class_counts",
        grouped.agg(F.sum("n_records").alias("n_records")).filter("n_records > 0"),
    )


def _get_latest_records(records: DataFrame) -> DataFrame:
    latest_df = records.groupBy("record_id").agg(
        F.min(_version_sort_key()).alias("latest")
    )
    return latest_df.select("record_id", "latest.label", "latest.labeled_at")


def _version_sort_key(prefix: str = "") -> Column:
    """Return a key that sorts a record's versions latest first. ``prefix`` is prepended to the column names."""
    label, labeled_at = (
        F.col(prefix + name).alias(name) for name in ("label", "labeled_at")
    )
    return F.struct(
        labeled_at.isNull().alias("undated"),
        F.bitwise_not(F.unix_micros(labeled_at)).alias("age"),
        label,
        labeled_at,
    )


def add_record_lines(store: Store, lines: DataFrame) -> None:
    """Parse and count raw ``line`` rows for :func:`get_class_counts`. Malformed rows go to ``quarantine``."""
    parsed = parse_records(lines)
    store.append(QUARANTINE_TABLE, parsed.malformed)
    new_counts_df = class_count(parsed.rows)
    totals_df = (
        new_counts_df.unionByName(store.read("counts", like=new_counts_df))
        .groupBy("label")
        .agg(F.sum("n").alias("n"))
    )
    store.replace(
        "most_frequent", most_frequent_class(store.replace("counts", totals_df))
    )


def get_class_counts(store: Store) -> DataFrame:
    """Return ``label, n, is_most_frequent`` over all lines added so far."""
    return flag_most_frequent(store.read("counts"), store.read("most_frequent"))


def update_hourly_top(store: Store, records: DataFrame) -> None:
    """Update ``hours`` with ``hour_start, n_records, top_label, top_n`` for each UTC hour.

    Records are deduplicated on id, label and timestamp. A late record corrects the result for its hour, and only the
    affected date partitions are read, recounted and rewritten.
    """
    dedup_keys = ["record_id", "label", "labeled_at"]
    partition_date = utc_date("labeled_at")
    new_df, affected_dates = find_new_rows(
        store,
        "records",
        records.select(*dedup_keys).dropna(),
        dedup_keys,
        partition_date,
    )
    appended_df = store.append("records", new_df, partition_date)
    deltas_df = appended_df.select(
        utc_hour("labeled_at").alias("hour_start"),
        "label",
        F.lit(1).cast("long").alias("n"),
    )
    grouped = deltas_df.unionByName(
        store.read("hourly_counts", affected_dates, like=deltas_df)
    ).groupBy("hour_start", "label")
    counts_df = store.replace(
        "hourly_counts", grouped.agg(F.sum("n").alias("n")), utc_date("hour_start")
    )

    top_labels_df = (
        top_class_by_group(counts_df, ["hour_start"])
        .drop("n_labelled")
        .withColumnRenamed("n_rows", "n_records")
    )
    store.replace("hours", top_labels_df, utc_date("hour_start"))
