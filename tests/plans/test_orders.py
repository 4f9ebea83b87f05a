from starwright.plans.orders import star
from tests.support.frames import get_final_plan, read_rows_by_file


def test_bucketed_fact_and_part_tables_join_without_shuffle(
    spark, settings, sample_dir, warehouse
):
    # The first load simulates an earlier session whose catalog is not visible to later loads.
    for database in ("forgotten", "colocated"):
        star.load_order_star(spark, sample_dir, warehouse, database, buckets=2)
    tables = star.load_order_star(
        spark, sample_dir, warehouse, "colocated", 4, {"customer": "c_name"}
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    joined_df = spark.sql(
        "SELECT p_brand FROM colocated.lineorder JOIN colocated.part ON lo_partkey = p_partkey"
    )
    assert "Exchange" not in get_final_plan(joined_df)
    assert joined_df.count() == tables["lineorder"].count() > 0

    for table, sort_key in (star.SORT_KEYS | {"customer": "c_name"}).items():
        rows_by_file = read_rows_by_file(f"{warehouse}/{table}", sort_key)
        assert rows_by_file and all(rows == sorted(rows) for rows in rows_by_file)
    assert len(read_rows_by_file(f"{warehouse}/lineorder", "lo_partkey")) == 4
    assert {"s_nation", "s_region"} <= set(tables["supplier"].columns)
