"""Snowflake schema for arrivals: three fact tables and eight dimensions.

Arrivals and temperatures share `dim_time`. All three facts share `dim_geography`, which arrivals
reference through `dim_port`. Surrogate keys are derived from natural keys, so the large arrivals
fact is joined only to the code lookup tables, to check which of its codes are known.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import date_key
from starwright.functions.keys import short_key
from starwright.operators.calendars import build_date_dimension
from starwright.operators.checks import check_star_keys, enforce_checks
from starwright.operators.joins import union_all
from starwright.operators.profiling import count_table_rows
from starwright.operators.skew import Link, join_chain
from starwright.plans.arrivals import codes, staging
from starwright.runtime.parallel import run_concurrently
from starwright.runtime.scratch import Scratch
from starwright.sources.warehouse import create_tables_as

# Staging table for each fact. A fact has one row per staged row.
FACT_SOURCES = {
    "fact_arrival": staging.ARRIVALS,
    "fact_temperature": staging.TEMPERATURES,
    "fact_demographic": staging.DEMOGRAPHICS,
}
DIMENSION_KEYS = {
    "dim_country": "country_key",
    "dim_port": "port_key",
    "dim_mode": "mode_key",
    "dim_visa_type": "visa_type_key",
    "dim_airline": "airline_key",
    "dim_person": "person_key",
    "dim_time": "date_key",
    "dim_geography": "geography_key",
}
# Foreign keys per table, as {column: referenced dimension}.
LINKS = {
    "fact_arrival": {
        "citizenship_key": "dim_country",
        "residence_key": "dim_country",
        "port_key": "dim_port",
        "mode_key": "dim_mode",
        "visa_type_key": "dim_visa_type",
        "airline_key": "dim_airline",
        "person_key": "dim_person",
        "arrival_date_key": "dim_time",
        "departure_date_key": "dim_time",
    },
    "fact_temperature": {"date_key": "dim_time", "geography_key": "dim_geography"},
    "fact_demographic": {"geography_key": "dim_geography"},
    "dim_port": {"geography_key": "dim_geography"},
}

_PERSON = ("gender", "biryear")


def _nullable_surrogate_key(column: str) -> Column:
    return F.when(F.isnotnull(column), short_key(column))


def _geography_key(state: str) -> Column:
    has_location = F.isnotnull(state) & F.isnotnull("city")
    return F.when(has_location, short_key(state, F.upper("city"))).alias(
        "geography_key"
    )


def dimensions(
    staged: Mapping[str, DataFrame], labels: DataFrame
) -> dict[str, DataFrame]:
    """Build the eight dimensions from the staged tables and the label file's codes."""
    arrivals = staged[staging.ARRIVALS]
    temperatures = staged[staging.TEMPERATURES]
    ports = codes.ports(labels)

    def with_surrogate_key(df: DataFrame, column: str, key_col: str) -> DataFrame:
        return df.select(short_key(column).alias(key_col), "*")

    def build_column_dimension(column: str, key_col: str) -> DataFrame:
        return with_surrogate_key(
            arrivals.select(column).dropna().distinct(), column, key_col
        )

    def select_locations(df: DataFrame, state: str) -> DataFrame:
        return df.select(
            F.col(state).alias("state_code"), F.upper("city").alias("city")
        )

    travel_dates = arrivals.select(F.explode(F.array("arrdate", "depdate")).alias("dt"))
    person_attributes = arrivals.select(*_PERSON).distinct()
    cities = union_all(
        [
            select_locations(temperatures, "state"),
            select_locations(staged[staging.DEMOGRAPHICS], "state_code"),
            select_locations(ports, "state"),
        ]
    )
    return {
        "dim_country": with_surrogate_key(
            codes.get_code_table(labels, codes.COUNTRIES), "code", "country_key"
        ),
        "dim_port": with_surrogate_key(ports, "code", "port_key").select(
            "*", _geography_key("state")
        ),
        "dim_mode": with_surrogate_key(
            codes.get_code_table(labels, codes.MODES), "code", "mode_key"
        ),
        "dim_visa_type": build_column_dimension("visatype", "visa_type_key"),
        "dim_airline": build_column_dimension("airline", "airline_key"),
        "dim_person": person_attributes.select(
            short_key(*_PERSON).alias("person_key"), "*"
        ),
        "dim_time": build_date_dimension(
            travel_dates.union(temperatures.select("dt")), "dt"
        ),
        "dim_geography": cities.dropna()
        .distinct()
        .select(_geography_key("state_code"), "*"),
    }


def arrival_facts(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace the codes in staged arrivals with surrogate keys; unknown codes get a null key."""
    countries = codes.get_numeric_codes(labels, codes.COUNTRIES).select(
        "number", short_key("code")
    )
    modes = codes.get_numeric_codes(labels, codes.MODES).select(
        "number", short_key("code")
    )
    ports = codes.get_code_table(labels, codes.PORTS).select("code", short_key("code"))
    code_lookups = {
        "i94cit": (countries, "citizenship_key"),
        "i94res": (countries, "residence_key"),
        "i94port": (ports, "port_key"),
        "i94mode": (modes, "mode_key"),
    }
    lookup_joins = (
        Link(lookup.toDF(code_col, key_col), [code_col], "left")
        for code_col, (lookup, key_col) in code_lookups.items()
    )
    joined = join_chain(arrivals, *lookup_joins).drop(*code_lookups)
    derived_keys = {
        "visa_type_key": _nullable_surrogate_key("visatype"),
        "airline_key": _nullable_surrogate_key("airline"),
        "person_key": short_key(*_PERSON),
        "arrival_date_key": date_key("arrdate"),
        "departure_date_key": date_key("depdate"),
    }
    return joined.withColumns(derived_keys).drop(
        "visatype", "airline", *_PERSON, "arrdate", "depdate"
    )


def facts(staged: Mapping[str, DataFrame], labels: DataFrame) -> dict[str, DataFrame]:
    """Build the three fact tables, each with one row per staged row."""
    temperatures = staged[staging.TEMPERATURES].select(
        date_key("dt").alias("date_key"),
        _geography_key("state"),
        "average_temperature",
        "average_temperature_uncertainty",
    )
    demographics = staged[staging.DEMOGRAPHICS].select(
        _geography_key("state_code"), "*"
    )
    return {
        "fact_arrival": arrival_facts(staged[staging.ARRIVALS], labels),
        "fact_temperature": temperatures,
        "fact_demographic": demographics.drop("city", "state", "state_code"),
    }


def check_completeness(
    model: Mapping[str, DataFrame], staged: Mapping[str, DataFrame]
) -> DataFrame:
    """Report whether each fact table's row count matches that of its staging table."""
    actual_counts = count_table_rows({fact: model[fact] for fact in FACT_SOURCES})
    expected_counts = count_table_rows(
        {fact: staged[source] for fact, source in FACT_SOURCES.items()}
    )
    comparison = actual_counts.join(
        expected_counts.withColumnRenamed("row_count", "expected"), "table_name"
    )
    return comparison.withColumn("passed", F.col("row_count") == F.col("expected"))


def load_snowflake(
    staged: Mapping[str, DataFrame], lines: DataFrame, warehouse: str
) -> dict[str, DataFrame]:
    """Overwrite and validate the eleven tables of the snowflake schema.

    Raises `QualityError` on duplicate dimension keys, orphaned foreign keys or a row count
    mismatch between a fact and its staging table.
    """
    spark = lines.sparkSession
    with Scratch(spark, "labels") as scratch:
        # Materialize the small code tables so Spark has accurate size estimates for join planning.
        labels = scratch.materialize(codes.read_codes(lines))
        tables = {**facts(staged, labels), **dimensions(staged, labels)}
        model = create_tables_as(spark, warehouse, **tables)
    run_concurrently(
        spark,
        lambda: enforce_checks(check_star_keys(model, DIMENSION_KEYS, LINKS)),
        lambda: enforce_checks(check_completeness(model, staged)),
    )
    return model
