"""File stream sources and the trigger and checkpoint setup shared by all streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starwright.sources.datasets import SCHEMAS

# Cap the micro-batch size to limit how much of a backlog is reprocessed after a failure.
BATCH_BYTES = 256 * 1024**3


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
    **options,
) -> DataFrame:
    """Read the files under `path` as a stream, processing each file once."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return reader.options(**options).load(path, file_format, schema)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table as a stream."""
    # The file source accepts a single file only if its path is a glob pattern.
    return stream_files(
        spark, f"{data_dir}/{{{name}}}.parquet", "parquet", SCHEMAS[name]
    )


def get_batch_name(spark: SparkSession, batch_id: int) -> str:
    """Return a batch name that is stable across replays and unique across streaming queries.

    Must be called inside `foreachBatch`.
    """
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def run_stream(
    writer: DataStreamWriter, warehouse: str, table_name: str, every: str | None
) -> None:
    """Run a stream until it has caught up or, given an interval like `1 hour`, until stopped."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = f"{warehouse}/_checkpoints/{table_name}"
    query = writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
