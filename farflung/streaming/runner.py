"""File sources and an exactly-once sink.

Late rows must never be dropped, so there are no watermarks. State that covers the full history is persisted in Parquet
tables, partitioned by day when large, rather than in the executors' state stores.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from farflung.incremental.loads import Merge, ensure_tables
from farflung.plans.checkpoints import temporary_checkpoints
from farflung.sources.store import Store


@dataclass(frozen=True)
class Feed:
    """A stream's source path, target path for results and checkpoints, and trigger settings.

    Without an ``interval``, a job processes the available files and returns; the next run resumes from the checkpoint.
    With one, such as ``"1 minute"``, it polls for new files until it is stopped.
    """

    source: str
    target: str
    files_per_batch: int | None = None
    interval: str | None = None

    def rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read incoming Parquet files as a stream."""
        return self._reader(spark).schema(schema).parquet(self.source)

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read incoming text files as a stream of ``file_name, line``."""
        return (
            self._reader(spark)
            .text(self.source)
            .select("_metadata.file_name", F.col("value").alias("line"))
        )

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream
        return (
            reader
            if self.files_per_batch is None
            else reader.option("maxFilesPerTrigger", self.files_per_batch)
        )


def start(stream: DataFrame, config: Feed, merge: Merge) -> StreamingQuery:
    """Start a query that merges each micro-batch of ``stream`` into the store at ``config.target``.

    The batch id is committed atomically with the tables. When Spark replays a batch after a restart, it was either
    fully committed and is skipped, or not committed at all. Old versions expire as the stream runs.
    """
    store = Store(stream.sparkSession, config.target)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get("last_batch", -1):
            with temporary_checkpoints():
                merge(store, batch)
            store.commit(last_batch=batch_id)

    trigger = (
        {"availableNow": True}
        if config.interval is None
        else {"processingTime": config.interval}
    )
    writer = stream.writeStream.option(
        "checkpointLocation", f"{config.target}/progress"
    ).trigger(**trigger)
    return writer.foreachBatch(merge_batch).start()


def run_stream(stream: DataFrame, config: Feed, merge: Merge) -> Store:
    """Call :func:`start`, wait for the query to terminate, and return the store."""
    spark = stream.sparkSession
    query = start(stream, config, merge)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return ensure_tables(
        Store(spark, config.target), spark.createDataFrame([], stream.schema), merge
    )
