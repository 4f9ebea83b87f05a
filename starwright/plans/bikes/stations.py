"""Load and validate the station list. Every field is required."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.numbers import DECIMAL_NUMBER
from starwright.functions.text import is_full_match
from starwright.operators.checks import check_has_rows, enforce_checks
from starwright.sources.packed import MALFORMED_COLUMN, parse_csv_records
from starwright.sources.tables import TableSpec
from starwright.sources.warehouse import Warehouse

STATIONS = TableSpec(
    "stations",
    """
    id bigint, name string, city string, latitude double, longitude double, dpcapacity bigint,
    online_date timestamp_ntz
    """,
)
REJECTED_STATIONS = TableSpec("rejected_stations", "line_no bigint, line string")
CITY_STATION_COUNTS = TableSpec("city_station_counts", "city string, stations bigint")

# A cast alone would also accept padded numbers, `NaN` and dates without a time.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": DECIMAL_NUMBER,
    "timestamp_ntz": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "string": r"(?s).+",
}


def _typed(name: str, data_type: str) -> Column:
    return F.when(
        is_full_match(name, _TYPE_PATTERNS[data_type]), F.col(name).try_cast(data_type)
    )


def load_stations(
    lines: DataFrame, warehouse: str, path: str = "stations.csv"
) -> dict[str, DataFrame]:
    """Reload `stations` from a packed CSV file and overwrite `city_station_counts`.

    Records with a missing or unparseable field are written unchanged to `rejected_stations`. If no
    record is valid, `QualityError` is raised and the previous counts are preserved.
    """
    columns = STATIONS.schema.names
    records = parse_csv_records(lines, path, columns).withColumns(
        {
            field.name: _typed(field.name, field.dataType.simpleString())
            for field in STATIONS.schema
        }
    )
    is_valid = reduce(
        and_, (F.isnotnull(name) for name in columns), F.isnull(MALFORMED_COLUMN)
    )

    specs = (STATIONS, REJECTED_STATIONS, CITY_STATION_COUNTS)
    tables = Warehouse(lines.sparkSession, warehouse, specs)
    tables.replace(
        stations=records.filter(is_valid), rejected_stations=records.filter(~is_valid)
    )
    stations = tables["stations"].read()
    enforce_checks(check_has_rows({"stations": stations}))
    tables.replace(
        city_station_counts=stations.groupBy("city").agg(F.count("*").alias("stations"))
    )
    return tables.read()
