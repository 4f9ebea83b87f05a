"""Streaming aggregation of bike trips into station traffic counts."""

from pyspark.sql import DataFrame, SparkSession

from starwright.plans.bikes.reports import count_station_traffic
from starwright.plans.bikes.trips import TRIPS
from starwright.sources.files import csv_tree_options
from starwright.sources.tables import TableSpec
from starwright.sources.versioned import VersionedTable
from starwright.streaming.runner import BATCH_BYTES, run_stream, stream_files

LIVE_TRAFFIC = TableSpec(
    "live_station_traffic",
    "station_id bigint, num_departures bigint, num_arrivals bigint",
    key=("station_id",),
)


def stream_trips(
    spark: SparkSession, trips_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the trip CSV files recursively as a stream."""
    return stream_files(
        spark, trips_path, "csv", TRIPS.columns, batch_bytes, **csv_tree_options()
    )


def maintain_station_traffic(
    trips: DataFrame, warehouse: str, every: str | None = None
) -> DataFrame:
    """Keep departure and arrival counts per station up to date.

    The state store holds running totals per station. Each micro-batch upserts the updated totals
    rather than increments, so replaying a batch does not double-count.
    """
    traffic_table = VersionedTable(trips.sparkSession, warehouse, LIVE_TRAFFIC)
    writer = count_station_traffic(trips).writeStream.outputMode("update")
    upsert_writer = writer.foreachBatch(
        lambda totals_df, _: traffic_table.upsert(totals_df)
    )
    run_stream(upsert_writer, warehouse, LIVE_TRAFFIC.name, every)
    return traffic_table.read()
