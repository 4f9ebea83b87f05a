"""Entry points for the bike-share jobs.

Each reads from a data directory containing `bike_trips` and `open_data_lines`.
"""

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.sketches import approximate_quantiles
from starwright.plans.bikes import loads, reports, stations
from starwright.runtime.scratch import new_scratch_path
from starwright.sources.datasets import read_table


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_trips")


def bike_trip_facts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lifetime ride counts and trip duration stats per bike, and return them joined."""
    tables = loads.load_trip_facts(
        _read_trips(spark, data_dir), new_scratch_path(spark, "trip-facts")
    )
    return tables["lifetime_rides"].join(tables["trip_facts"], "bikeid")


def rider_cohorts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trips of the older and younger rider cohorts, and summarize both."""
    return loads.load_rider_cohorts(
        _read_trips(spark, data_dir), new_scratch_path(spark, "cohorts")
    )


def stations_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station list and return the number of stations per city."""
    lines = read_table(spark, data_dir, "open_data_lines")
    tables = stations.load_stations(lines, new_scratch_path(spark, "stations"))
    return tables[stations.CITY_STATION_COUNTS.name]


def all_station_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals by station ID and name, including one-way stations."""
    return reports.station_traffic(_read_trips(spark, data_dir), keep_one_way=True)


def approx_trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 trip durations per departure station."""
    durations = _read_trips(spark, data_dir).selectExpr(
        "from_station_id AS station_id", "tripduration"
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = approximate_quantiles(
        durations, ["station_id"], "tripduration", quantiles
    )
    return estimates.withColumnRenamed("row_count", "trips")
