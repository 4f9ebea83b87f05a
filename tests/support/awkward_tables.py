"""Generate small source tables from edge-case values that the sources may contain.

All values are synthetic, including the malformed log lines and corrupt files. The value pools
are deliberately small to produce key collisions, duplicate rows and ranking ties.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.sources.datasets import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")
BIG_ID = 2**40

TEXTS = [
    "Ada",
    "ada",
    " Ada ",
    "Bé",
    "Be\u0301",
    "",
    "  ",
    "\t",
    'say "hi", ok',
    "back\\slash\\",
    "a;b",
    "two\nlines",
    "dos\r\nlines",
    "mac\rline",
    "😀 \uffff",
    "\uffff",
    "null",
    "#1",
    '"',
    "x" * 300,
]
NAMES = [
    "Ada",
    "ADA",
    "Bé",
    "Be\u0301",
    "B. É",
    "",
    " ",
    "y" * 256 + "1",
    "y" * 256 + "2",
    'q"\n,',
]
# Includes times in the daylight saving gap of the test session's time zone.
TIMESTAMPS = [
    datetime(2017, 1, 1),
    datetime(2017, 3, 12, 2, 30),
    datetime(2017, 6, 30, 23, 59, 59, 999999),
    datetime(2017, 7, 1),
    datetime(2017, 7, 15, 12),
    datetime(2017, 7, 31, 23, 59, 59, 999999),
    datetime(2017, 8, 1),
    datetime(2017, 9, 30, 23, 0, 0, 1),
    datetime(2017, 10, 1),
    datetime(2017, 10, 1, 0, 0, 0, 1),
    datetime(2018, 1, 1),
    datetime(2018, 3, 11, 2, 30),
    datetime(2018, 6, 30, 23, 59, 59),
    datetime(2018, 12, 31, 23, 59, 59),
    datetime(2019, 1, 1),
]

LOG_LINES = [
    'a - - [28/Jun/2019:08:14:30 -0400] "GET /x HTTP/1.0" 200 610',
    'a - bob [28/JUN/2019:23:14:30 +0530] "GET /X HTTP/1.0" 200 - trailing "junk"',
    'b - - [31/Feb/2019:08:14:30 -0400] "GET /x" 404 9999999999',
    'b - - [10/mar/2019:02:30:00 +0000] "GET /x?q="1"" 000 007',
    'c - - [28/Jun/2019:25:14:30 -0400] "GET /x  HTTP/1.0" 200 12kB',
    'c - - [28/Jun/2019:08:14:30\t-0400] "GET /é\xa0z " 200 1234567890123456789',
    'd - - [28/Jun/2019:08:14:30 -0400] "GET /a b c" 200 1',
    'd - - [nonsense -0400] "GET /x 200" 200 1',
    'e - - [28/Jun/2019:08:14:30 -0400] "GET /x HTTP/1.0" 200 5\nsecond line\r\nthird\r',
    'e - - [28/Jun/2019:08:14:30 -0400] "GET /' + "long" * 500,
    ' a - - [28/Jun/2019:08:14:30 -0400] "GET /x HTTP/1.0" 200 610',
    "",
    "   ",
]

LABEL_FILE = """\
1 = 'above any block'
  value i94cntyl
   007 =  'PADDED'
   7 = 'O''LAND, NORTH; '
   100='FIRST' ;
   100 = 'LAST'
   8 = unquoted
VALUE ignored
\tvalue\t$i94prtl\t
 'SEA'\t=\t'SEATTLE, WA   '
 'TWO' = ' A, B,  NY #ARPT'
 'FAR' = 'PARIS, FRANCE'
 'ONE' = 'NOWHERE'
 'END' = 'TRAILING,'
 'XXX' = 'No PORT Code (XXX), TX'
 'OLD' = 'Collapsed into SEA'
 'NIL' = ''
value i94model
1 = 'Air'
9 = 'Not stated' ;
value i94addrl
'WA'='WASHINGTON'
'TX'='TEXAS'"""

AIRPORT_FILE = """\
ident,type,name,elevation_ft,continent,iso_country,iso_region,municipality,iata_code,coordinates
A1,small,\"\"\"Old\"\" Field, North",12.0,NA,US,US-WA, Seattle ,SEA,"-122.3, 47.4"
A1,small,,-3.9,NA,US,US-U-A,null,SEA," 1 ,-.5 "
A0,closed,back\\slash,n/a,,US,PR-U-A,"",ONE,-97.5

,heli,No ident,99999999999,NA,US,US-wa,X,TWO,"1, 2, 3"
B1,heli,Island,null,OC,GU,GU-U-A,X,FAR,"n/a, 5"
B2,heli,Island,,OC,US,VIX,X,,"5, n/a"
B3,heli,Short
B4,heli,Lower,1,NA,us,US-TX,X,OLD,"1,2\""""

DEMOGRAPHICS_FILE = """\
City;State;Median Age;Male;Female;Total;Veterans;Foreign-born;Household;State Code;Race;Count
Seattle;Washington;35.5;10;12.0;22;1;5;2.1;WA;A;7
Seattle;Washington;n/a;10;12.9;23;;4;NaN;WA;B;null
"Semi;colon"; Texas ;1e1;3000000000;-1;9;x;;2;TX;"A ""B\"\"";1
SEATTLE;Washington;1;1;1;2000000000;1;1;1;WA;A;1
Tacoma;Washington;1;1;1;2000000000;1;1;1;WA;A;1
;;;;;;;;;;;"""

STATION_FILE = """\
id,name,city,latitude,longitude,dpcapacity,online_date
1,"Main, North",Rome,41.5,-87,11,2017-03-12 02:30:00
1,"Main, North",Rome,41.5,-87,11,2017-03-12 02:30:00
5000000000,Far, Rome,1,1,0,2015-01-01 00:00:00
2,No city,,1,1,1,2015-01-01 00:00:00
3,Bad date,Rome,1,1,1,2015-02-30 00:00:00
4,Date only,Rome,1,1,1,2015-02-03
5.5,Bad id,Rome,1,1,1,2015-01-01 00:00:00
6,Bad place,Rome,NaN,1,1,2015-01-01 00:00:00
7,Too many,Rome,1,1,1,2015-01-01 00:00:00,x
8,Too few,Rome"""

GEOCODES = {
    "Seattle": [
        "Elsewhere, OR, USA",
        None,
        "SEATTLE, WA 98101, USA",
        "Seattle, TX, USA",
    ],
    "Saint Louis": ["St. Louis, MO, USA"],
    "Fort Worth": ["North Ft Worth, TX, USA"],
    "Washington": ["Washington, USA"],
    "Lake Forest Park": ["Park Lake, Illinois, USA"],
    "Massachusettsville": ["Massachusetsville, MA, USA"],
    "Springfeld": ["Springfold, IL, USA"],
    "Corona": [],
    "NUEVO LAREDO": ["Wrong, NM, USA"],
    "Solo": ["Solo"],
}
CITIES = [*GEOCODES, "Nuevo Laredo", "Broken", "Unknown", "", 'a,"b"\nc']


def open_data_file_contents() -> dict[str, str]:
    """Return the contents of each open data file, keyed by path."""

    def to_json_array(field: str, *values: str | None) -> str:
        return json.dumps([{field: value} for value in values])

    return {
        "labels.sas": LABEL_FILE,
        "airports.csv": AIRPORT_FILE,
        "demographics.csv": DEMOGRAPHICS_FILE,
        "stations.csv": STATION_FILE,
        "visas/nonimmigrant.csv": 'code,label\nB1,Old\nB1,"Visitor, business"\nF1,\n,No code',
        "visas/immigrant.csv": "code,label\nB1,Shadowed\nF1,Shadowed\nIR,Relative",
        "geocodes/Broken.json": '{"results": [{"formatted_address": "Broken, TX, USA"}, {"form',
        **{
            f"geocodes/{city}.json": '{"results": %s}'
            % to_json_array("formatted_address", *addresses)
            for city, addresses in GEOCODES.items()
        },
        "places/Big_Land_states.json": to_json_array(
            "state_name", "North", "Söd", "Bare", "Cut", None
        ),
        "places/Big_Land/North_cities.json": to_json_array(
            "city_name", "A", "A", None, "", "a"
        ),
        "places/Big_Land/Söd_cities.json": to_json_array("city_name", None),
        "places/Big_Land/Cut_cities.json": '[{"city_name": "Lost"}, {"city',
        "places/Big_Land/Unlisted_cities.json": to_json_array("city_name", "Z"),
        "places/Isle_states.json": to_json_array("state_name", "North", "North"),
        "places/Void_states.json": "[",
    }


class _RowGenerator(random.Random):
    def one(self, *values):
        return self.choice(values)

    def rows(
        self, count: int, id_column: str | None = None, /, **pools: list
    ) -> list[dict]:
        """Generate rows with a random value from each pool and a unique `id_column`, if given."""
        rows = [
            {column: self.choice(pool) for column, pool in pools.items()}
            for _ in range(count)
        ]
        return (
            [row | {id_column: key} for row, key in zip(rows, _ids(count))]
            if id_column
            else rows
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


def _ids(count: int) -> list[int]:
    return [BIG_ID + index if index % 2 else index for index in range(count)]


def _generate_music_tables(draw: _RowGenerator) -> dict[str, list[dict]]:
    texts = [*TEXTS, None]
    names = [*NAMES, "Ada", "Ada", None]
    durations = [200.0, 200.0, 200.2, 200.5, 201.49, 260.0, None]
    base_timestamps = [
        1541105830000,
        1543622400000,
        1544227200000,
        1546300799000,
        1552185000000,
        -1500,
    ]
    events = draw.rows(
        500,
        ts=[
            base + offset
            for base in base_timestamps
            for offset in (-1, 0, 1, 999, 1000, 3_600_000)
        ],
        session_id=_ids(9),
        item_in_session=[0, 1, 2, 3],
        page=["NextSong"] * 6 + ["Home", "Home", "Submit Downgrade", "nextsong", ""],
        user_id=["7"] * 6
        + ["07", "8", str(BIG_ID), "9" * 19, "", " 7", "7\n", "-1", "٧", None],
        level=["free", "paid", "Paid", "", None],
        gender=["F", "M", "", None],
        length=durations,
        status=[200, 307, None],
        registration=[None],
        **dict.fromkeys(("artist", "song"), names),
        **dict.fromkeys(
            ("first_name", "last_name", "location", "user_agent", "auth"), texts
        ),
    )
    events_by_key = {
        (row["ts"], row["session_id"], row["item_in_session"]): row for row in events
    }
    tracks = draw.rows(
        90,
        song_id=[*(f"S{index}" for index in range(40)), "s1", "", None],
        artist_id=[*(f"A{index}" for index in range(12)), "", " ", None],
        artist_name=["Ada", "Ada", "Bé", "", " ", "y" * 256 + "1", None],
        title=names,
        duration=durations,
        year=[0, 1999, 2004, -1, None],
        artist_location=texts,
        artist_latitude=[1.5, None],
        artist_longitude=[-0.25, None],
    )
    for index, track in enumerate(tracks):
        track["track_id"] = draw.one("TR", "tr", "😀", "\uffff") + str(index)
    return {
        "play_log": draw.with_copies(list(events_by_key.values())),
        "song_catalog": tracks,
    }


def _generate_rental_tables(draw: _RowGenerator) -> dict[str, list[dict]]:
    cities = ["Bellevue", "Lancaster", "bellevue", "", "😀", "\uffff"]
    actors = draw.rows(
        9,
        actor_id=[1, 2, BIG_ID, None],
        first_name=["ANN", "ANN", "mary jo", "éVA", "", None],
        last_name=["LEE", "LEE", "o'NEIL", None],
    )

    def sample_arrays(pool: list) -> list:
        return [
            None,
            *(draw.choices([*pool, None], k=size) for size in (0, 1, 2, 3, 5, 5, 8)),
        ]

    films = draw.rows(
        25,
        "film_id",
        title=["THE END", "The End", "Éclair 2", "a", "", "x, y"],
        description=["A tale of the end, the END!", "e\u0301 ٣ x_y ½ 日本", "", None],
        release_year=[1900, 1901, 2155, 2156, None],
        language=["English", "english", ""],
        original_language=["English", "Latin", "", None],
        rental_duration=[0, 3, 400],
        rental_rate=[Decimal("0.99"), Decimal("99.99")],
        replacement_cost=[Decimal("9.99")],
        length=[90, None],
        rating=["PG", "PG-13", "PG-13", "pg", None],
        special_features=sample_arrays(["Outtakes"]),
        categories=sample_arrays(["Drama", "Drama 2", "drama", ""]),
        actors=sample_arrays(actors),
    )
    store_text_columns = (
        "store_address",
        "store_district",
        "manager_first_name",
        "manager_last_name",
    )
    inventory = draw.rows(
        40,
        "inventory_id",
        film_id=_ids(28),
        store_id=_ids(3),
        store_city=cities,
        store_country=["Peru", "peru", ""],
        **dict.fromkeys(store_text_columns, ["A", ""]),
    )
    renters = draw.rows(
        14,
        "customer_id",
        store_id=_ids(3),
        activebool=[True, False],
        active=[0, 1, None],
        create_date=[date(2015, 1, 1)],
        **dict.fromkeys(("city", "district", "country"), cities),
        **dict.fromkeys(("first_name", "last_name", "address", "phone"), TEXTS),
        **dict.fromkeys(("email", "address2", "postal_code"), ["", "x", None]),
    )
    rentals = draw.rows(
        90,
        "rental_id",
        inventory_id=_ids(44),
        customer_id=_ids(16),
        staff_id=[1],
        return_date=[*TIMESTAMPS, *[None] * 8],
        **dict.fromkeys(("rental_date", "last_update"), TIMESTAMPS),
    )
    payments = draw.rows(
        400,
        payment_id=_ids(300),
        customer_id=_ids(16),
        staff_id=[1],
        rental_id=_ids(95),
        amount=[Decimal(text) for text in ("0.00", "5.00", "5.00", "-2.50", "999.99")],
        payment_date=TIMESTAMPS,
    )
    tables = {
        "films": films,
        "inventory": inventory,
        "renters": renters,
        "rentals": rentals,
    }
    return tables | {"payments": draw.with_copies(payments)}


def _generate_wholesale_tables(draw: _RowGenerator) -> dict[str, list[dict]]:
    boundaries = [datetime(1995, 1, 1), datetime(1996, 1, 2), datetime(1997, 1, 1)]
    boundaries += [datetime(1997, 12, 1), datetime(1998, 1, 1)]
    timestamps = [
        *boundaries,
        *(boundary - timedelta(microseconds=1) for boundary in boundaries),
        None,
    ]
    nation_keys = [8, 8, 15, 1, 99, None]
    line_items = draw.rows(
        900,
        l_orderkey=_ids(44),
        l_partkey=[*_ids(14), None],
        l_suppkey=[*_ids(9), None],
        l_linenumber=[1, 2, None],
        l_quantity=[1.0, 23.5, 24.0, None],
        l_extendedprice=[100.25, 7.0, None],
        l_discount=[0.0, 0.005, 0.01, 0.025, 0.03, 0.035, 0.07, None],
        l_shipdate=timestamps,
    )
    return {
        "lineitem": draw.with_copies(line_items),
        "orders": draw.rows(
            40, "o_orderkey", o_custkey=[*_ids(9), None], o_orderdate=timestamps
        ),
        "part": draw.rows(
            12,
            "p_partkey",
            p_type=["STANDARD", "STANDARD", "standard", None],
            **dict.fromkeys(("p_name", "p_brand"), ["a", "A", "", None]),
        ),
        "customer": draw.rows(8, "c_custkey", c_nationkey=nation_keys),
        "supplier": draw.rows(8, "s_suppkey", s_nationkey=nation_keys),
        "nation": [
            {"n_nationkey": key, "n_name": f"NATION_{key}", "n_regionkey": key % 2}
            for key in (1, 8, 15)
        ],
        "region": [
            {"r_regionkey": 0, "r_name": "AMERICA"},
            {"r_regionkey": 1, "r_name": "ASIA"},
        ],
    }


def _generate_open_data_tables(draw: _RowGenerator) -> dict[str, list[dict]]:
    edge_case_numbers = [None, NAN, INFINITY, -1.5, 2.0**31, 2.0**63]
    sas_dates = [
        20545.0,
        20545.9,
        20546.0,
        20600.0,
        20900.0,
        -715509.0,
        2936549.0,
        2936550.0,
    ]
    date_strings = [
        "20160401",
        "10292016",
        "02302016",
        "D/S",
        "Q4142016",
        "Q5012016",
        "Q4999999",
    ]
    date_strings += [
        "Q1000000",
        "00000101",
        "01010001",
        " 20160401",
        "20160401\n",
        "1012016",
    ]
    date_strings += ["", None]
    arrivals = draw.rows(
        400,
        cicid=[*map(float, range(90)), 1.5, NAN, 2.0**63],
        i94yr=[2016.0] * 8 + [2016.5, NAN],
        i94mon=[4.0] * 4 + [5.0, 5.0, 4.5, NAN],
        i94port=["SEA", "SEA", "ONE", "TWO", "sea", "", None],
        i94addr=["WA", "TX", "99", "", None],
        biryear=[1980.0, 1980.5, 1990.0, NAN, None],
        admnum=[55555555555.0, *edge_case_numbers],
        count=[1.0],
        occup=[None] * 20 + ["STU", ""],
        gender=["F", "M", "", None],
        airline=["AA", "UA", "aa", "", None],
        visatype=["B1", "F1", "IR", "b1", "", None],
        **dict.fromkeys(
            ("i94cit", "i94res"), [7.0, 7.9, 100.0, 555.0, *edge_case_numbers]
        ),
        **dict.fromkeys(
            ("i94mode", "i94visa", "i94bir"), [*[1.0] * 6, 1.5, 9.0, *edge_case_numbers]
        ),
        **dict.fromkeys(("arrdate", "depdate"), sas_dates * 2 + edge_case_numbers),
        **dict.fromkeys(("dtadfile", "dtaddto"), date_strings),
    )
    coordinates = ["31.40N", "96W", "0.5S", "12.25E"] * 3
    coordinates += ["31.N", "31.4n", "-3N", "3N\n", "", None]
    readings = draw.rows(
        300,
        dt=[date(2016, 4, 1), date(2016, 5, 1), date(1743, 11, 1)],
        average_temperature=[-3.25, 20.5, None],
        average_temperature_uncertainty=[0.1, None],
        city=CITIES,
        country=["United States"] * 4 + ["united states", "Peru", ""],
        **dict.fromkeys(("latitude", "longitude"), coordinates),
    )
    lines = [
        {"path": path, "line_no": line_no, "line": line}
        for path, text in open_data_file_contents().items()
        for line_no, line in enumerate(text.split("\n"), 1)
    ]
    return {
        "arrivals": draw.with_copies(arrivals),
        "city_temperatures": draw.with_copies(readings),
        "open_data_lines": draw.sample(lines, len(lines)),
    }


def _generate_misc_tables(draw: _RowGenerator) -> dict[str, list[dict]]:
    trips = draw.rows(
        200,
        trip_id=_ids(150),
        bikeid=_ids(5),
        tripduration=[
            Decimal(text)
            for text in ("-5.00", "0.01", "61.50", "900.00", "99999999.99")
        ],
        from_station_id=_ids(6),
        to_station_id=_ids(8)[2:],
        birthyear=[None, -1, 0, 1899, 1945, 1946, 2000],
        **dict.fromkeys(("start_time", "end_time"), TIMESTAMPS),
        **dict.fromkeys(("from_station_name", "to_station_name"), TEXTS),
        **dict.fromkeys(("usertype", "gender"), [*TEXTS, None]),
    )
    texts = [
        *TEXTS,
        None,
        " Ann\x0bmet\xa0Bob.\fMcRae, É Éa Ab1 𝐚Ab O'Neil\n",
        "Ann and ann",
    ]
    return {
        "bike_trips": draw.with_copies(trips),
        "access_log": draw.rows(
            80, log_file=["a.log", "b.log", "c.log", "d.log"], line=LOG_LINES
        ),
        "documents": draw.rows(60, "doc_id", text=texts),
    }


def write_tables(tables: dict[str, list[dict]], data_dir: Path) -> str:
    """Write source tables to `data_dir` as Parquet, filling missing columns with nulls."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write the full set of edge-case source tables to `data_dir`."""
    draw = _RowGenerator(seed)
    generators = (
        _generate_music_tables,
        _generate_rental_tables,
        _generate_wholesale_tables,
        _generate_open_data_tables,
        _generate_misc_tables,
    )
    return write_tables(
        {
            name: rows
            for generate in generators
            for name, rows in generate(draw).items()
        },
        data_dir,
    )
