"""Data quality rules and reports for the source tables in a data directory.

Pass any report to `starwright.operators.checks.enforce_checks` to abort a load if a check fails.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.numbers import is_whole
from starwright.operators import checks
from starwright.operators.checks import ForeignKey, SqlCheck
from starwright.operators.joins import union_all
from starwright.plans.arrivals import codes
from starwright.sources.datasets import read_table

GATED_TABLES = ("play_log", "song_catalog", "bike_trips")
LOAD_CHECKS = (
    *(
        SqlCheck(
            f"{table}_has_rows", f"SELECT count(*) FROM {table}", [1], at_least=True
        )
        for table in GATED_TABLES
    ),
    SqlCheck(
        "tracks_without_id",
        "SELECT count(*) FROM song_catalog WHERE track_id IS NULL",
        [0],
    ),
    SqlCheck(
        "songs_without_id",
        "SELECT count(*) FROM song_catalog WHERE song_id IS NULL",
        [0],
    ),
    SqlCheck(
        "plays_without_user",
        "SELECT count(*) FROM play_log WHERE page = 'NextSong' AND coalesce(user_id, '') = ''",
        [0],
    ),
)

PRIMARY_KEYS = {
    "play_log": ("session_id", "item_in_session"),
    "song_catalog": ("song_id",),
    "arrivals": ("i94yr", "i94mon", "cicid"),
    "bike_trips": ("trip_id",),
    "payments": ("payment_id",),
    "rentals": ("rental_id",),
}
# Each entry is (child table, join key, parent table).
FOREIGN_KEYS = (
    ("payments", "rental_id", "rentals"),
    ("payments", "customer_id", "renters"),
    ("rentals", "customer_id", "renters"),
    ("rentals", "inventory_id", "inventory"),
    ("inventory", "film_id", "films"),
)
CODED_ARRIVAL_COLUMNS = {"i94port": codes.PORTS, "i94addr": codes.STATES}


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-load row count and missing id checks, reporting both passes and failures."""
    for name in GATED_TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    report = checks.check_queries(spark, LOAD_CHECKS)
    counts = {name: F.get(name, 0).cast("bigint") for name in ("observed", "expected")}
    return report.withColumns(counts)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table's primary key for nulls and duplicates."""
    return union_all(
        checks.check_primary_key(name, read_table(spark, data_dir, name), key)
        for name, key in PRIMARY_KEYS.items()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that reference a missing rental, customer, inventory item, film, port or state."""

    def build_foreign_key(
        child: str, column: str, parent_df: DataFrame, parent_column: str
    ) -> ForeignKey:
        child_df = read_table(spark, data_dir, child)
        return ForeignKey(
            f"{child}.{column}", child_df, column, parent_df, parent_column
        )

    labels = codes.read_codes(read_table(spark, data_dir, "open_data_lines"))
    table_foreign_keys = [
        build_foreign_key(child, column, read_table(spark, data_dir, parent), column)
        for child, column, parent in FOREIGN_KEYS
    ]
    code_foreign_keys = [
        build_foreign_key(
            "arrivals", column, codes.get_code_table(labels, format_name), "code"
        )
        for column, format_name in CODED_ARRIVAL_COLUMNS.items()
    ]
    return checks.check_foreign_keys(table_foreign_keys + code_foreign_keys)


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that violate their column's allowed-value, range or whole-number constraint."""
    rules = {
        "films": {
            "rating": F.col("rating").isin("G", "PG", "PG-13", "R", "NC-17"),
            "release_year": F.col("release_year").between(1901, 2155),
        },
        "play_log": {"level": F.col("level").isin("free", "paid")},
        "arrivals": {
            "i94mode": F.col("i94mode").isin(1, 2, 3, 9),
            "i94visa": F.col("i94visa").isin(1, 2, 3),
            "arrdate": is_whole("arrdate"),
            "depdate": is_whole("depdate"),
        },
    }
    return union_all(
        checks.check_domains(name, read_table(spark, data_dir, name), column_rules)
        for name, column_rules in rules.items()
    )
