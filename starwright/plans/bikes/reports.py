"""Station, bike and rider reports over trip data. Trips are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import union_all

LAST_OLDER_BIRTHYEAR = 1945
FIRST_YOUNGER_BIRTHYEAR = 2001


def count_station_traffic(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per station ID in one pass; `trips` may be a stream."""
    endpoints = F.posexplode(F.array("from_station_id", "to_station_id")).alias(
        "end", "station_id"
    )
    return (
        trips.select(endpoints)
        .groupBy("station_id")
        .agg(
            F.count_if(F.col("end") == 0).alias("num_departures"),
            F.count_if(F.col("end") == 1).alias("num_arrivals"),
        )
    )


def station_traffic(trips: DataFrame, keep_one_way: bool = False) -> DataFrame:
    """Return each station's traffic counts, repeated for each of its `from_station_name` values.

    Stations with only departures or only arrivals are excluded unless `keep_one_way` is set.
    """
    names = trips.selectExpr(
        "from_station_id AS station_id", "from_station_name AS station_name"
    )
    traffic = count_station_traffic(trips)
    if not keep_one_way:
        traffic = traffic.filter("num_departures > 0 AND num_arrivals > 0")
    return names.distinct().join(traffic, "station_id", "right")


def aggregate_group_stats(df: DataFrame, group_key: str, measure: str) -> DataFrame:
    """Compute `max_<measure>`, `min_<measure>` and the unrounded `average_<measure>` per group."""
    return df.groupBy(group_key).agg(
        F.max(measure).alias(f"max_{measure}"),
        F.min(measure).alias(f"min_{measure}"),
        F.try_divide(F.sum(measure).cast("double"), F.count(measure)).alias(
            f"average_{measure}"
        ),
    )


def rider_cohorts(trips: DataFrame) -> dict[str, DataFrame]:
    """Return the trips of `older_riders` and `younger_riders`; a birth year of 0 means unknown."""
    return {
        "older_riders": trips.filter(
            F.col("birthyear").between(1, LAST_OLDER_BIRTHYEAR)
        ),
        "younger_riders": trips.filter(F.col("birthyear") >= FIRST_YOUNGER_BIRTHYEAR),
    }


def summarize_cohorts(older_riders: DataFrame, younger_riders: DataFrame) -> DataFrame:
    """Return each cohort's trip count and the birth year of its oldest or youngest rider."""
    cohorts = (
        ("older_riders", older_riders, F.min),
        ("younger_riders", younger_riders, F.max),
    )
    return union_all(
        trips.agg(
            F.lit(name).alias("cohort"),
            F.count("*").alias("trips"),
            agg_func("birthyear").alias("birthyear"),
        )
        for name, trips, agg_func in cohorts
    )
