"""Enrich arrivals with demographics and temperatures for the city of their port of entry."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.skew import Link, join_chain
from starwright.plans.arrivals import staging
from starwright.runtime.scratch import Scratch
from starwright.sources.tables import Table, TableSpec

SOURCES = (staging.ARRIVALS, staging.TEMPERATURES, staging.DEMOGRAPHICS)

_MONTH_KEY = ("i94yr", "i94mon")
_PLACE_KEY = ["city_name", "port_state"]


def store_enriched_arrivals(
    staged_tables: Mapping[str, DataFrame], ports_df: DataFrame, lake_path: str
) -> DataFrame:
    """Add port location, weather and population to staged arrivals and overwrite `enriched_arrivals`.

    Demographics are pre-aggregated to one row per port, and temperatures to one per port and month.
    This prevents join fan-out and means the large arrivals table is joined to two small ones.
    """
    arrivals_df, readings_df, demographics_df = (
        staged_tables[name] for name in SOURCES
    )
    city_name = F.upper("city").alias("city_name")
    locations_df = ports_df.select("code", "city", "state", city_name)
    locations_df = locations_df.toDF("i94port", "port_city", "port_state", "city_name")

    population_df = demographics_df.groupBy(
        city_name, F.col("state_code").alias("port_state")
    ).agg(*(F.max(name).alias(name) for name in ("total_population", "foreign_born")))
    weather = readings_df.groupBy(city_name, "state", F.year("dt"), F.month("dt"))
    weather = weather.avg("average_temperature").toDF(
        *_PLACE_KEY, *_MONTH_KEY, "average_temperature"
    )

    with Scratch(arrivals_df.sparkSession, "ports") as scratch:
        port_details_df = scratch.materialize(
            locations_df.join(population_df, _PLACE_KEY, "left").drop("city_name")
        )
        port_weather_df = scratch.materialize(
            locations_df.join(weather, _PLACE_KEY).drop("port_city", *_PLACE_KEY)
        )
        links = Link(port_details_df, ["i94port"], "left"), Link(
            port_weather_df, ["i94port", *_MONTH_KEY], "left"
        )
        enriched_df = join_chain(arrivals_df, *links)
        spec = TableSpec.of(
            "enriched_arrivals", enriched_df, partition_by=_MONTH_KEY, regroup=False
        )
        table = Table(enriched_df.sparkSession, lake_path, spec)
        table.replace(enriched_df)
    return table.read()
