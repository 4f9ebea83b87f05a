"""DuckDB reference queries for the rental reports, run against the source tables."""

_REVENUE = "sum(amount)::DECIMAL(18,2)"
_STORE_SALES = """
    payments JOIN (SELECT rental_id, inventory_id FROM rentals) USING (rental_id)
    JOIN inventory USING (inventory_id)
"""
_FILM_SALES = f"{_STORE_SALES} JOIN films USING (film_id)"
_CUSTOMER_SALES = f"{_FILM_SALES} JOIN renters USING (customer_id)"
_VALID_ON_LOAD_DATE = "DATE '2018-04-15' AS start_date, DATE '2018-04-15' AS end_date"


def _build_top_cells_sql(location_col: str, condition: str = "true") -> str:
    return f"""
        SELECT day(payment_date)::INT AS day, rating, {location_col}, {_REVENUE} AS revenue
        FROM {_CUSTOMER_SALES} WHERE {condition}
        GROUP BY ALL ORDER BY revenue DESC, day, rating NULLS LAST, {location_col} LIMIT 20
    """


RENTAL_TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ("payments", "rentals", "inventory", "films", "renters")
)

PAYMENT_TOTALS = f"""
    SELECT count(*) AS row_count, {_REVENUE} AS revenue, min(payment_date) AS first_payment,
           max(payment_date) AS last_payment
    FROM payments
"""

BILLING_MONTHS = f"""
    SELECT date_trunc('month', payment_date)::DATE AS first_day,
           last_day(payment_date) AS last_day,
           dayofyear(make_date(year(payment_date), 12, 31)) = 366 AS is_leap_year,
           count(*) AS payments, {_REVENUE} AS revenue
    FROM payments GROUP BY ALL
"""

DIM_DATE = """
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS date, year(d)::INT AS year,
           quarter(d)::INT AS quarter, month(d)::INT AS month, day(d)::INT AS day,
           week(d)::INT AS week, isodow(d) >= 6 AS is_weekend
    FROM (SELECT DISTINCT payment_date::DATE AS d FROM payments)
"""

DIM_CUSTOMER = f"""
    SELECT customer_id AS customer_key, customer_id, first_name, last_name, email, address,
           address2, district, city, country, postal_code, phone, active, create_date,
           {_VALID_ON_LOAD_DATE}
    FROM renters
"""

DIM_MOVIE = """
    SELECT film_id AS movie_key, film_id, title, description, release_year, language,
           original_language, rental_duration, length, rating, special_features
    FROM films
"""

DIM_STORE = f"""
    SELECT store_id AS store_key, store_id, store_address AS address, store_district AS district,
           store_city AS city, store_country AS country, manager_first_name, manager_last_name,
           {_VALID_ON_LOAD_DATE}
    FROM inventory QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY inventory_id DESC) = 1
"""

SALES_WITHOUT_SURROGATE_KEY = f"""
    SELECT strftime(payment_date, '%Y%m%d')::INT AS date_key, customer_id AS customer_key,
           film_id AS movie_key, store_id AS store_key, amount AS sales_amount
    FROM {_STORE_SALES}
"""

STAR_QUARTERLY_REVENUE = f"""
    SELECT year(payment_date)::INT AS year, quarter(payment_date)::INT AS quarter, rating,
           store.country AS store_country, {_REVENUE} AS revenue
    FROM {_FILM_SALES} JOIN ({DIM_STORE}) store USING (store_id) GROUP BY ALL
"""

_FILM_ACTORS = """
    SELECT DISTINCT film_id, actor.actor_id, actor.first_name, actor.last_name
    FROM (SELECT film_id, unnest(actors) AS actor FROM films) WHERE actor IS NOT NULL
"""
_FILM_CATEGORIES = """
    SELECT DISTINCT * FROM (SELECT film_id, unnest(categories) AS category FROM films)
    WHERE category IS NOT NULL
"""

NORMALIZE_FILMS = f"""
    SELECT film_id, title, language, original_language, actor_id, first_name, last_name
    FROM films LEFT JOIN ({_FILM_ACTORS}) USING (film_id)
"""

NORMALIZE_RENTERS = "SELECT * FROM renters"

OLAP_REVENUE_BASE = _build_top_cells_sql("city")
OLAP_SLICE = _build_top_cells_sql("city", "rating = 'PG-13'")
OLAP_DICE = _build_top_cells_sql(
    "city",
    "rating IN ('PG', 'PG-13') AND city IN ('Bellevue', 'Lancaster') AND day IN (1, 15, 30)",
)
OLAP_ROLL_UP = _build_top_cells_sql("country")
OLAP_DRILL_DOWN = _build_top_cells_sql("district")

_REVENUE_BY_MONTH_AND_COUNTRY = f"""
    SELECT month(payment_date)::INT AS month, store_country AS country, {_REVENUE} AS revenue
    FROM {_STORE_SALES}
"""
REVENUE_CUBE = f"{_REVENUE_BY_MONTH_AND_COUNTRY} GROUP BY CUBE (month, country)"
REVENUE_GROUPING_SETS = (
    f"{_REVENUE_BY_MONTH_AND_COUNTRY} GROUP BY GROUPING SETS ((month), (country), ())"
)

TOP_FILMS = f"""
    SELECT title, {_REVENUE} AS revenue FROM {_FILM_SALES}
    GROUP BY ALL ORDER BY revenue DESC, title LIMIT 10
"""

TOP_CITIES = f"""
    SELECT city, {_REVENUE} AS revenue FROM payments JOIN renters USING (customer_id)
    GROUP BY ALL ORDER BY revenue DESC, city LIMIT 10
"""

TOP_DISTRICTS = """
    SELECT district, count(*) AS customers FROM renters
    GROUP BY ALL ORDER BY customers DESC, district LIMIT 10
"""

REVENUE_FILM_CITY_MONTH = f"""
    SELECT row_number() OVER (ORDER BY month, revenue DESC, title, city)::INT AS row_no, *
    FROM (SELECT title, city, month(payment_date)::INT AS month, {_REVENUE} AS revenue
          FROM {_CUSTOMER_SALES} GROUP BY ALL)
    QUALIFY row_no <= 10
"""

SALES_BY_CATEGORY = f"""
    SELECT category, {_REVENUE} AS total_sales
    FROM {_STORE_SALES} JOIN ({_FILM_CATEGORIES}) USING (film_id) GROUP BY ALL
"""

SALES_BY_STORE = f"""
    SELECT store_id, store_city || ',' || store_country AS store,
           manager_first_name || ' ' || manager_last_name AS manager, {_REVENUE} AS total_sales
    FROM {_STORE_SALES} GROUP BY ALL
"""

_PRICED_RENTALS = """
    SELECT rental_id, customer_id, film_id, rental_date, rental_rate,
           greatest(return_date::DATE - rental_date::DATE - rental_duration, 0) AS days_late
    FROM rentals JOIN inventory USING (inventory_id) JOIN films USING (film_id)
"""

LATE_RETURNS = f"{_PRICED_RENTALS} WHERE days_late > 0"

CUSTOMER_BALANCE = f"""
    WITH charges AS (
        SELECT customer_id, sum(rental_rate) AS fees, sum(days_late) AS late
        FROM ({_PRICED_RENTALS}) WHERE rental_date <= TIMESTAMP '2017-10-01' GROUP BY ALL
    ), credits AS (
        SELECT customer_id, sum(amount) AS amount
        FROM payments WHERE payment_date <= TIMESTAMP '2017-10-01' GROUP BY ALL
    )
    SELECT customer_id, coalesce(fees, 0)::DECIMAL(18,2) AS rental_fees,
           coalesce(late, 0)::DECIMAL(18,2) AS late_fees,
           coalesce(amount, 0)::DECIMAL(18,2) AS paid,
           (rental_fees + late_fees - paid)::DECIMAL(18,2) AS balance
    FROM renters LEFT JOIN charges USING (customer_id) LEFT JOIN credits USING (customer_id)
"""

REWARDS_REPORT = f"""
    SELECT customer_id, store_id, first_name, last_name, email, count(*) AS purchases,
           {_REVENUE} AS total_amount
    FROM renters JOIN payments USING (customer_id)
    WHERE strftime(payment_date, '%Y-%m') = '2017-07'
    GROUP BY ALL HAVING purchases > 2 AND total_amount > 10
"""

CUSTOMER_DIRECTORY = """
    SELECT customer_id, first_name || ' ' || last_name AS name, address, postal_code, phone, city,
           country, if(activebool, 'active', '') AS notes, store_id
    FROM renters
"""

FILM_LISTING = f"""
    WITH members AS (
        SELECT film_id, first_name || ' ' || last_name AS plain,
               upper(first_name[1]) || lower(first_name[2:])
                   || upper(last_name[1]) || lower(last_name[2:]) AS titled
        FROM ({_FILM_ACTORS}) WHERE plain IS NOT NULL
    ), casts AS (
        SELECT film_id, string_agg(plain, ', ' ORDER BY plain) AS plain,
               string_agg(titled, ', ' ORDER BY titled) AS titled
        FROM members GROUP BY ALL
    )
    SELECT film_id, category, title, description, rental_rate AS price, length, rating,
           plain AS actors, titled AS actors_title_case
    FROM films JOIN ({_FILM_CATEGORIES}) USING (film_id) JOIN casts USING (film_id)
"""

ACTOR_PORTFOLIO = f"""
    SELECT actor_id, first_name, last_name, string_agg(shelf, ', ' ORDER BY shelf) AS film_info
    FROM (
        SELECT actor_id, first_name, last_name,
               category || ': ' || string_agg(title, ', ' ORDER BY title) AS shelf
        FROM ({_FILM_ACTORS}) JOIN films USING (film_id) LEFT JOIN ({_FILM_CATEGORIES}) USING (film_id)
        GROUP BY actor_id, first_name, last_name, category)
    GROUP BY ALL
"""

FILM_TERM_INDEX = r"""
    SELECT term, film_id, list(place::INT ORDER BY place) AS positions
    FROM (
        SELECT film_id, unnest(words) AS term, generate_subscripts(words, 1) AS place
        FROM (SELECT film_id, regexp_extract_all(
                  lower(concat(title, ' ', description)), '[\p{L}\p{Nd}]+') AS words FROM films))
    WHERE term NOT IN ('a', 'an', 'and', 'in', 'of', 'the', 'to') GROUP BY ALL
"""

INVENTORY_STATUS = """
    SELECT inventory_id, film_id, store_id, rental_id IS NULL AS in_stock, customer_id AS held_by
    FROM inventory LEFT JOIN (FROM rentals WHERE return_date IS NULL) USING (inventory_id)
    QUALIFY row_number() OVER (
        PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) = 1
"""

STOCK_BY_FILM_AND_STORE = f"""
    SELECT film_id, store_id, count(*) FILTER (status.in_stock) AS in_stock,
           count(*) FILTER (NOT status.in_stock) AS rented_out
    FROM ({INVENTORY_STATUS}) status GROUP BY ALL
"""
