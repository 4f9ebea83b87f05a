"""Spark session setup and helpers for the CLI and tests."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

# These can only be set at session startup.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # A load or micro-batch has more stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_TUNING_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when all dimension partitions are small, to avoid sorting the facts.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def get_or_create_session(
    app_name: str = "starwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. `settings` and spark-submit options override the tuning defaults.

    The Spark UI is disabled by default. Jobs also accept any other session: no result depends on
    the session's time zone or ANSI mode.
    """
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**_STARTUP_CONFIG, **(settings or {})}.items()))
    )
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    context_conf = spark.sparkContext.getConf()
    for name, value in _TUNING_CONFIG.items():
        if not context_conf.contains(name) and not conf.contains(name):
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for join planning, based on the underlying files."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_file_metadata_fields(df: DataFrame) -> list[str]:
    """Return the hidden `_metadata` column's fields; empty unless `df` comes from one file scan."""
    metadata_columns = df._jdf.queryExecution().analyzed().metadataOutput()
    if metadata_columns.size() != 1 or metadata_columns.head().name() != "_metadata":
        return []
    return list(metadata_columns.head().dataType().fieldNames())


def will_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_in_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share one process's disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
