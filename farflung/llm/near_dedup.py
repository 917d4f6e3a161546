"""Near-duplicate detection using the weighted Jaccard similarity of word shingles.

The first scan computes a digest and a BagMinHash signature for each text, and exact duplicates collapse into one node.
Nodes that match on a signature band share an LSH bucket. A second scan fetches the texts of those candidates only, and
their exact multiset overlap determines which are linked.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farflung.llm import bagminhash, tokens
from farflung.llm.bagminhash import Similarity
from farflung.llm.frames import apply_text_udf, sparse_lookup_join, unique_column_name
from farflung.llm.linking import cluster_similar_texts
from farflung.plans.checkpoints import Materialized, checkpointed
from farflung.plans.components import with_root
from farflung.plans.joins import broadcast_if_small
from farflung.plans.ranking import top_n_per_group


def near_duplicate_classes(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in its class) and ``class_size`` for each input row.

    Two texts are linked if their weighted Jaccard similarity (the sum of minimum shingle counts over the sum of maximum
    counts) reaches the threshold; each class is a connected component. Words are split on ASCII whitespace and compared
    without normalisation. A text shorter than the shingle size forms a single shingle.

    A null or blank text forms a singleton class. Duplicate rows share a class and all count towards its size. A null id
    is the class id only if the class has no other id. Other columns are ignored, texts are never truncated, and empty
    input yields no rows.
    """
    signatures, classes = _cluster_documents(docs, similarity)
    joined = signatures.select("doc_id", "digest").join(
        broadcast_if_small(classes), "digest", "left"
    )
    class_id = F.when(F.col("class_size").isNull(), F.col("doc_id")).otherwise(
        F.col("class_id")
    )
    return joined.select(
        "doc_id",
        class_id.alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one unmodified row per class of ``near_duplicate_classes``: the row with the smallest id.

    Ties are broken by the smallest text digest, then arbitrarily among rows with the same id and text.
    """
    _, classes = _cluster_documents(docs, similarity)
    joined, class_col = sparse_lookup_join(docs, classes, "left", digest=_text_digest())
    class_info = F.col(class_col)
    is_representative = class_info["leads"] & F.col("doc_id").eqNullSafe(
        class_info["class_id"]
    )
    deduplicated = joined.filter(
        class_info.isNull() | (is_representative & ~class_info["tied"])
    )
    if classes.metrics["ties"]:
        rank_col = unique_column_name(joined, "place")
        tied_rows = joined.filter(is_representative & class_info["tied"])
        deduplicated = deduplicated.union(
            top_n_per_group(
                tied_rows, [f"{class_col}.digest"], ["doc_id"], 1, rank_col
            ).drop(rank_col)
        )
    return deduplicated.drop(class_col)


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2("text", 256), 1, 32))


def _cluster_documents(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, Materialized]:
    """Return the id and digest of every row, and a lookup table with one row per digest in a multi-document class."""
    texts = docs.select("doc_id", _text_digest().alias("digest"), "text")
    bands = apply_text_udf(
        partial(_compute_band_hashes, similarity), "array<long>", "text"
    )
    signatures = checkpointed(
        texts.withColumns({"bytes": F.octet_length("text"), "bands": bands}).drop(
            "text"
        )
    ).df
    nodes = checkpointed(_group_by_digest(signatures.filter(F.size("bands") > 0))).df
    buckets = nodes.select(F.explode("bands").alias("bucket"), "node")
    components = cluster_similar_texts(
        buckets,
        nodes.select("node", "digest", "bytes"),
        texts.drop("doc_id"),
        similarity,
    )
    return signatures, _summarize_classes(
        with_root(nodes.drop("bands"), components, "node", "root")
    )


def _compute_band_hashes(similarity: Similarity, texts: pa.Array) -> pa.ListArray:
    """Return the LSH band hashes of each text, or an empty list for a text with no words."""
    bags = bagminhash.shingle_bags(texts, similarity.shingle_words)
    non_empty_rows = np.flatnonzero(bags.sizes)
    signatures = bagminhash.compute_signatures(
        bags, similarity.bands * similarity.band_size, similarity.seed
    )
    hashes = bagminhash.band_hashes(signatures[non_empty_rows], similarity.bands)
    return tokens.build_list_array(
        non_empty_rows.repeat(similarity.bands), len(texts), pa.array(hashes.ravel())
    )


def _group_by_digest(signatures: DataFrame) -> DataFrame:
    """Aggregate each digest into a ``node`` id, a ``copies`` count and a ``leader`` (smallest id and its row count)."""
    bands = F.first("bands").alias("bands")
    by_id = signatures.groupBy("digest", "bytes", "doc_id").agg(
        F.count("*").alias("rows"), bands
    )
    representative = F.min(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest", "rows")
    )
    by_digest = by_id.groupBy("digest", "bytes").agg(
        F.sum("rows").alias("copies"), representative.alias("leader"), bands
    )
    return by_digest.withColumn("node", F.monotonically_increasing_id())


def _summarize_classes(nodes: DataFrame) -> Materialized:
    """Return ``class_id`` and ``class_size`` for each digest in a multi-document class.

    ``leads`` flags the representative text of the class, and ``tied`` is true if the representative row is duplicated.
    """
    summary = nodes.groupBy("root").agg(
        F.min("leader").alias("best"), F.sum("copies").alias("class_size")
    )
    members = nodes.join(
        broadcast_if_small(checkpointed(summary.filter("class_size > 1"))), "root"
    )
    class_lookup = members.select(
        "digest",
        F.col("best.doc_id").alias("class_id"),
        "class_size",
        (F.col("digest") == F.col("best.digest")).alias("leads"),
        (F.col("best.rows") > 1).alias("tied"),
    )
    return checkpointed(class_lookup, ties=F.count_if("tied"))
