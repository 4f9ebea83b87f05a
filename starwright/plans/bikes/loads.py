"""Jobs that rebuild the tables derived from trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.plans.bikes import reports
from starwright.plans.bikes.trips import read_trip_files, reload_trips
from starwright.sources.warehouse import create_tables_as


def load_station_traffic(
    spark: SparkSession,
    trip_files: str,
    warehouse: str,
    keep_one_way: bool = False,
    one_per_line: bool = False,
) -> DataFrame:
    """Reload `trips` from CSV files and, if it is non-empty, overwrite `station_traffic`."""
    trips = reload_trips(read_trip_files(spark, trip_files, one_per_line), warehouse)
    traffic = reports.station_traffic(trips, keep_one_way)
    return create_tables_as(spark, warehouse, station_traffic=traffic)[
        "station_traffic"
    ]


def load_trip_facts(
    source_trips: DataFrame,
    warehouse: str,
    target_table: str = "trip_facts",
    group_col: str = "bikeid",
    measure_col: str = "tripduration",
) -> dict[str, DataFrame]:
    """Reload `trips` and, if it is non-empty, overwrite the group stats and `lifetime_rides`."""
    trips = reload_trips(source_trips, warehouse)
    tables = {
        "lifetime_rides": trips.groupBy(group_col).agg(F.count("*").alias("rides")),
        target_table: reports.aggregate_group_stats(trips, group_col, measure_col),
    }
    return create_tables_as(source_trips.sparkSession, warehouse, **tables)


def load_rider_cohorts(trips: DataFrame, warehouse: str) -> DataFrame:
    """Overwrite `older_riders` and `younger_riders`, and report their min or max birth year."""
    cohort_tables = create_tables_as(
        trips.sparkSession, warehouse, **reports.rider_cohorts(trips)
    )
    return reports.summarize_cohorts(**cohort_tables)
