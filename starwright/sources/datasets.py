"""Source tables for the reports, each stored as `<name>.parquet` in a single data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "play_log": """
        artist string, auth string, first_name string, gender string, item_in_session int,
        last_name string, length double, level string, location string, method string,
        page string, registration double, session_id bigint, song string, status int, ts bigint,
        user_agent string, user_id string
    """,
    "song_catalog": """
        track_id string, num_songs int, artist_id string, artist_latitude double,
        artist_longitude double, artist_location string, artist_name string, song_id string,
        title string, duration double, year int
    """,
    "arrivals": """
        cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string,
        arrdate double, i94mode double, i94addr string, depdate double, i94bir double,
        i94visa double, count double, dtadfile string, visapost string, occup string,
        entdepa string, entdepd string, entdepu string, matflag string, biryear double,
        dtaddto string, gender string, insnum string, airline string, admnum double,
        fltno string, visatype string
    """,
    "city_temperatures": """
        dt date, average_temperature double, average_temperature_uncertainty double, city string,
        country string, latitude string, longitude string
    """,
    "open_data_lines": "path string, line_no bigint, line string",
    "bike_trips": """
        trip_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, bikeid bigint,
        tripduration decimal(16,2), from_station_id bigint, from_station_name string,
        to_station_id bigint, to_station_name string, usertype string, gender string,
        birthyear int
    """,
    "access_log": "log_file string, line string",
    "payments": """
        payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint,
        amount decimal(5,2), payment_date timestamp_ntz
    """,
    "rentals": """
        rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint,
        return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz
    """,
    "inventory": """
        inventory_id bigint, film_id bigint, store_id bigint, store_address string,
        store_district string, store_city string, store_country string,
        manager_first_name string, manager_last_name string
    """,
    "films": """
        film_id bigint, title string, description string, release_year int, language string,
        original_language string, rental_duration int, rental_rate decimal(4,2), length int,
        replacement_cost decimal(5,2), rating string, special_features array<string>,
        categories array<string>,
        actors array<struct<actor_id: bigint, first_name: string, last_name: string>>
    """,
    "renters": """
        customer_id bigint, store_id bigint, first_name string, last_name string, email string,
        address string, address2 string, district string, city string, country string,
        postal_code string, phone string, activebool boolean, create_date date, active int
    """,
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity double, l_extendedprice double, l_discount double, l_tax double,
        l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz
    """,
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string
    """,
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
        p_retailprice double
    """,
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string
    """,
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple source tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a source table with its declared schema and read it back. Fail if it already exists."""
    df.to(StructType.fromDDL(SCHEMAS[name])).write.parquet(f"{data_dir}/{name}.parquet")
    return read_table(df.sparkSession, data_dir, name)
