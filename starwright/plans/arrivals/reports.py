"""Aggregate reports on arrivals by visitor attributes, origin and period.

The source contains duplicate records, sometimes with conflicting values. Reports over the raw
rows count a record once in every group that any of its rows belongs to.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import from_sas_days
from starwright.functions.numbers import truncate_to_integer
from starwright.functions.text import has_text
from starwright.operators.joins import join_null_safe
from starwright.operators.ranking import top_with_ties

# Record IDs restart in each monthly file, so the key includes the year and month.
RECORD_KEY = ("i94yr", "i94mon", "cicid")
AIR_MODE = 1


def _count_distinct_records(arrivals: DataFrame, *group_cols: str) -> DataFrame:
    records = arrivals.select(*RECORD_KEY, *group_cols).distinct()
    return records.groupBy(*group_cols).agg(F.count("*").alias("records"))


def _with_arrival_date(arrivals: DataFrame) -> DataFrame:
    return arrivals.withColumn("date", from_sas_days("arrdate")).filter(
        "date IS NOT NULL"
    )


def _summarize_counts(
    counts: DataFrame, group_cols: Sequence[str], period_count_col: str
) -> DataFrame:
    """Compute summary statistics per group. Group size is bounded at one row per period."""
    return counts.groupBy(*group_cols).agg(
        F.count("*").alias(period_count_col),
        F.avg("records").alias("mean"),
        F.median("records").alias("median"),
        F.stddev_samp("records").alias("stddev"),
        F.min("records").alias("min_count"),
        F.max("records").alias("max_count"),
    )


def count_by_occupation_and_visa(arrivals: DataFrame) -> DataFrame:
    """Count distinct records by occupation and visa type, including null groups for both."""
    return _count_distinct_records(arrivals, "occup", "visatype")


def classify_visa_types(arrivals: DataFrame, visa_types: DataFrame) -> DataFrame:
    """Count rows per visa type and look up its class and label.

    Unmatched types get the class `unknown`, which may indicate a data entry error.
    """
    counts = arrivals.groupBy("visatype").agg(F.count("*").alias("row_count"))
    labelled = counts.join(visa_types, "visatype", "left").fillna(
        "unknown", "visa_class"
    )
    return labelled.select("visatype", "visa_class", "label", "row_count")


def count_by_origin_country(arrivals: DataFrame, countries: DataFrame) -> DataFrame:
    """Count distinct records by country of citizenship and by country of residence.

    `countries` is the country name lookup returned by `get_numeric_codes`.
    """
    exploded_codes = F.posexplode(
        F.array(truncate_to_integer("i94cit"), truncate_to_integer("i94res"))
    ).alias("role", "code")
    origins = arrivals.select(*RECORD_KEY, exploded_codes).filter("code IS NOT NULL")
    origin_flags = origins.groupBy(*RECORD_KEY, "code").agg(
        F.bool_or(F.col("role") == 0).alias("is_citizen"),
        F.bool_or(F.col("role") == 1).alias("is_resident"),
    )
    counts = origin_flags.groupBy("code").agg(
        F.count_if("is_citizen").alias("citizens"),
        F.count_if("is_resident").alias("residents"),
    )
    labelled = counts.join(
        countries.select("number", "label"), F.expr("code = number"), "left"
    )
    return labelled.selectExpr("code", "label AS country", "citizens", "residents")


def compute_count_statistics(
    arrivals: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Summarize daily, monthly and yearly record counts for each value of each dimension.

    A distinct count for every dimension and period would shuffle each row a dozen times. Nearly
    all records have a single version, however, and their daily counts are additive. One shuffle
    therefore finds the records with conflicting versions, and only those need a distinct count.
    """
    dtypes = dict(arrivals.dtypes)

    def cast_to_string(column: str) -> Column:
        value = (
            truncate_to_integer(column, "bigint")
            if dtypes[column] == "double"
            else F.col(column)
        )
        return value.cast("string")

    def unpivot_dimensions(df: DataFrame, *id_cols: str) -> DataFrame:
        return df.unpivot([*id_cols, "date"], list(dimensions), "dimension", "value")

    def explode_periods(df: DataFrame) -> DataFrame:
        period_starts = (
            "'day', date, 'month', trunc(date, 'month'), 'year', trunc(date, 'year')"
        )
        return df.selectExpr("*", f"stack(3, {period_starts}) AS (period, start)").drop(
            "date"
        )

    dated_arrivals = _with_arrival_date(arrivals).select(
        *RECORD_KEY, "date", *(cast_to_string(c).alias(c) for c in dimensions)
    )
    version = F.struct("date", *dimensions)
    version_bounds = dated_arrivals.groupBy(*RECORD_KEY).agg(
        F.min(version).alias("least"), F.max(version).alias("most")
    )
    consistent_records = version_bounds.filter("least = most").select("least.*")
    conflicting_rows = join_null_safe(
        dated_arrivals, version_bounds.filter("least != most"), RECORD_KEY, "left_semi"
    )

    additive_counts = explode_periods(
        unpivot_dimensions(consistent_records)
        .groupBy("dimension", "value", "date")
        .count()
    )
    deduplicated_conflicts = (
        explode_periods(unpivot_dimensions(conflicting_rows, *RECORD_KEY))
        .distinct()
        .drop(*RECORD_KEY)
    )
    counts = (
        additive_counts.unionByName(
            deduplicated_conflicts.withColumn("count", F.lit(1))
        )
        .groupBy("dimension", "value", "period", "start")
        .agg(F.sum("count").alias("records"))
    )
    return _summarize_counts(counts, ["dimension", "value", "period"], "periods")


def compute_airport_statistics(arrivals: DataFrame, airports: DataFrame) -> DataFrame:
    """Summarize daily air arrival counts for each airport whose IATA code matches a port code."""
    air_arrivals = _with_arrival_date(arrivals).filter(F.col("i94mode") == AIR_MODE)
    daily_counts = _count_distinct_records(
        air_arrivals.withColumnRenamed("i94port", "iata_code"), "iata_code", "date"
    )

    nulls_last_key = F.struct(
        "ident", F.isnull("name"), "name", F.isnull("state"), "state"
    )
    airports_by_code = airports.dropna(subset=["ident", "iata_code"]).groupBy(
        "iata_code"
    )
    deduplicated_airports = airports_by_code.agg(F.min(nulls_last_key).alias("first"))
    airport_lookup = deduplicated_airports.select(
        "iata_code", "first.ident", "first.name", "first.state"
    )
    return airport_lookup.join(
        _summarize_counts(daily_counts, ["iata_code"], "days"), "iata_code"
    )


def get_top_airline_per_month(arrivals: DataFrame) -> DataFrame:
    """Return the airline with the most records in each monthly file, including ties."""
    with_airline = arrivals.filter(has_text("airline"))
    with_year_month = with_airline.withColumns(
        {"year": truncate_to_integer("i94yr"), "month": truncate_to_integer("i94mon")}
    )
    counts = _count_distinct_records(
        with_year_month.dropna(subset=["year", "month"]), "year", "month", "airline"
    )
    top_airlines = top_with_ties(counts, "records", per=["year", "month"])
    return top_airlines.withColumnRenamed("records", "visitors")


def build_state_month_profile(
    arrivals: DataFrame, temperatures: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Return monthly arrivals per state with its average temperature and city population.

    Expects staged inputs. Each is aggregated to its join keys first to avoid join fan-out.
    """
    grain = ["state", "year", "month"]
    monthly_arrivals = (
        arrivals.filter("i94addr IS NOT NULL")
        .groupBy("i94addr", "i94yr", "i94mon")
        .count()
        .toDF(*grain, "arrivals")
    )
    monthly_temperatures = temperatures.groupBy(
        "state", F.year("dt").alias("year"), F.month("dt").alias("month")
    ).agg(F.avg("average_temperature").alias("average_temperature"))
    # City totals repeat for each race, so deduplicate them before summing.
    city_populations = demographics.groupBy(
        F.col("state_code").alias("state"), "city"
    ).agg(
        F.max("total_population").alias("population"),
        F.max("foreign_born").alias("foreign_born"),
    )
    state_populations = city_populations.groupBy("state").agg(
        F.sum("population").alias("population"),
        F.sum("foreign_born").alias("foreign_born"),
    )
    return monthly_arrivals.join(monthly_temperatures, grain, "left").join(
        state_populations, "state", "left"
    )
