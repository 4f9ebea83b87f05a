"""DuckDB reference queries that compute the wholesale order reports from the source tables."""

_LINEITEM_ORDERS_JOIN = "lineitem JOIN orders ON l_orderkey = o_orderkey"
_DISCOUNT = "round(l_discount * 100)::INT"
_REVENUE = "l_extendedprice * (1 - l_discount)"
_ORDER_DATE = "strftime(o_orderdate, '%Y%m%d')::INT"

LINEORDER_STAR_LOAD = f"""
    SELECT l_orderkey AS lo_orderkey, l_linenumber AS lo_linenumber, o_custkey AS lo_custkey,
           l_partkey AS lo_partkey, l_suppkey AS lo_suppkey, {_ORDER_DATE} AS lo_orderdate,
           l_quantity AS lo_quantity, l_extendedprice AS lo_extendedprice,
           {_DISCOUNT} AS lo_discount, {_REVENUE} AS lo_revenue
    FROM {_LINEITEM_ORDERS_JOIN}
"""

STAR_BRAND_DISCOUNTS = f"""
    SELECT year(o_orderdate)::INT AS year, p_brand AS brand,
           sum(l_extendedprice * {_DISCOUNT}) AS discount_volume
    FROM {_LINEITEM_ORDERS_JOIN} JOIN part ON l_partkey = p_partkey GROUP BY ALL
"""

SSB_ONE_DIM = f"""
    SELECT sum(l_extendedprice * {_DISCOUNT}) AS revenue FROM {_LINEITEM_ORDERS_JOIN}
    WHERE year(o_orderdate) = 1997 AND {_DISCOUNT} BETWEEN 1 AND 3 AND l_quantity < 24
"""

SSB_TWO_DIM = f"""
    SELECT year(o_orderdate)::INT AS year, p_brand AS brand, sum({_REVENUE}) AS revenue
    FROM {_LINEITEM_ORDERS_JOIN} JOIN part ON l_partkey = p_partkey JOIN supplier ON l_suppkey = s_suppkey
    JOIN nation ON s_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
    WHERE p_type = 'STANDARD' AND r_name = 'AMERICA' GROUP BY ALL
"""

SSB_DRILL = f"""
    SELECT buyer.n_name AS customer_nation, seller.n_name AS supplier_nation,
           year(o_orderdate)::INT AS year, sum({_REVENUE}) AS revenue
    FROM {_LINEITEM_ORDERS_JOIN} JOIN customer ON o_custkey = c_custkey JOIN supplier ON l_suppkey = s_suppkey
    JOIN nation buyer ON c_nationkey = buyer.n_nationkey
    JOIN nation seller ON s_nationkey = seller.n_nationkey
    WHERE strftime(o_orderdate, '%Y-%m') = '1997-12'
      AND buyer.n_name IN ('NATION_8', 'NATION_15') AND seller.n_name IN ('NATION_8', 'NATION_15')
    GROUP BY ALL
"""

SSB_COLOCATED = f"""
    SELECT {_ORDER_DATE} AS order_date, sum(l_extendedprice * {_DISCOUNT}) AS revenue
    FROM {_LINEITEM_ORDERS_JOIN} JOIN part ON l_partkey = p_partkey GROUP BY ALL
"""

TOP_PRODUCT_AVERAGES = """
    SELECT p_name, avg(l_quantity) AS average_quantity
    FROM lineitem JOIN part ON l_partkey = p_partkey
    WHERE l_quantity IS NOT NULL AND l_shipdate::DATE BETWEEN '1995-01-01' AND '1996-01-01'
    GROUP BY ALL ORDER BY average_quantity DESC, p_name NULLS LAST LIMIT 20
"""
