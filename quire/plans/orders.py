"""Jobs over the customer and order tables (``customers``, ``customer_orders``).

One customer places a large share of all orders, so per-customer totals are partial-aggregated on
the order side before they meet the customer table, and joins are left to Spark's size-based
strategy choice (broadcast only when the customer side is known to be small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.dates import parse_day_month_year
from quire.functions.text import lower, strip
from quire.operators import joins, ordering
from quire.operators.validation import repeated_rows, split_by, write_quarantine
from quire.plans.common import table
from quire.session import fresh_dir


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "customers")


def orders(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "customer_orders")


def _order_side(spark: SparkSession, folder: str) -> DataFrame:
    return orders(spark, folder).select(
        "c_id", F.col("name").alias("order_name"), "price", "date_t"
    )


def join_customer_orders(spark: SparkSession, folder: str, strategy: str | None = None) -> DataFrame:
    """Every (customer, order) pair with equal non-NULL customer id."""
    pairs = joins.equi_join(customers(spark, folder), _order_side(spark, folder), "c_id", "inner", strategy)
    return pairs.select("c_id", "name", "phone", "order_name", "price", "date_t")


JOIN_CUSTOMER_ORDERS_SQL = """
SELECT c.c_id, c.name, c.phone, o.name AS order_name, o.price, o.date_t
FROM customers c JOIN customer_orders o ON o.c_id = c.c_id
"""


def left_join_customers_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with each of its orders; customers without orders padded with NULLs."""
    # An inner join can split a customer with very many orders between tasks; a left join can't.
    pairs = join_customer_orders(spark, folder)
    order_columns = [F.lit(None).cast(pairs.schema[c].dataType).alias(c) for c in ("order_name", "price", "date_t")]
    return pairs.unionByName(customers_without_orders(spark, folder).select("*", *order_columns))


LEFT_JOIN_CUSTOMERS_ORDERS_SQL = """
SELECT c.c_id, c.name, c.phone, o.name AS order_name, o.price, o.date_t
FROM customers c LEFT JOIN customer_orders o ON o.c_id = c.c_id
"""


def spend_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """(c_id, n_orders, total_price) over orders with a non-NULL customer id, partial-aggregated."""
    return (
        orders(spark, folder)
        .where(F.col("c_id").isNotNull())
        .groupBy("c_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("total_price"))
    )


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and total spend per customer that has orders."""
    spend = spend_per_customer(spark, folder)
    return customers(spark, folder).join(spend, "c_id").select("c_id", "name", "n_orders", "total_price")


CUSTOMER_SPEND_SQL = """
SELECT c.c_id, c.name, count(*)::BIGINT AS n_orders, coalesce(sum(o.price), 0.0)::DOUBLE AS total_price
FROM customers c JOIN customer_orders o ON o.c_id = c.c_id GROUP BY c.c_id, c.name
"""


def top_customers_by_spend(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest total spend, ties by customer id."""
    spend = customer_spend(spark, folder)
    return ordering.top_k(spend, "total_price", k, ["c_id"]).select("rank", "c_id", "name", "total_price")


TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT row_number() OVER (ORDER BY total_price DESC, c_id)::INT AS rank, c_id, name, total_price
FROM ({CUSTOMER_SPEND_SQL}) ORDER BY total_price DESC, c_id LIMIT 10
"""


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose id appears on no order (an anti-join; NULL order ids match nothing)."""
    ids = orders(spark, folder).where(F.col("c_id").isNotNull()).select("c_id").distinct()
    return customers(spark, folder).join(ids, "c_id", "left_anti").select("c_id", "name", "phone")


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c_id, name, phone FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.c_id = c.c_id)
"""


def parse_order_dates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Orders with a valid day-month-year date, parsed to DATE; invalid rows go unchanged to a
    quarantine folder. Returns the parsed rows."""
    base = out or fresh_dir(spark, "parse_order_dates")
    rows = orders(spark, folder).withColumn("order_date", parse_day_month_year("date_t"))
    good, bad = split_by(rows, F.col("order_date").isNotNull())
    write_quarantine(bad.drop("order_date"), f"{base}/quarantine")
    return good.select("c_id", "name", "price", "order_date")


# A valid order date: two digits, a month abbreviation in any case, four digits, a real day.
_VALID_DATE = """
CASE WHEN regexp_full_match(date_t, '[0-9]{2}-(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}')
     THEN try_strptime(date_t, '%d-%b-%Y')::DATE END
"""

PARSE_ORDER_DATES_SQL = f"""
SELECT c_id, name, price, order_date FROM (SELECT *, {_VALID_DATE} AS order_date FROM customer_orders)
WHERE order_date IS NOT NULL
"""


def orders_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per calendar month (yyyy-MM) over rows with a valid date."""
    rows = orders(spark, folder).select("price", parse_day_month_year("date_t").alias("d")).where(F.col("d").isNotNull())
    return rows.groupBy(F.date_format("d", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue")
    )


ORDERS_PER_MONTH_SQL = f"""
SELECT strftime(d, '%Y-%m') AS month, count(*)::BIGINT AS n_orders, coalesce(sum(price), 0.0)::DOUBLE AS revenue
FROM (SELECT price, {_VALID_DATE} AS d FROM customer_orders) WHERE d IS NOT NULL GROUP BY 1
"""


def sales_by_item_name(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and highest price per item name exactly as stored."""
    return orders(spark, folder).groupBy("name").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
        F.max("price").alias("max_price"),
    )


SALES_BY_ITEM_NAME_SQL = """
SELECT name, count(*)::BIGINT AS n_orders, coalesce(sum(price), 0.0)::DOUBLE AS revenue, max(price) AS max_price
FROM customer_orders GROUP BY name
"""


def duplicate_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows occurring more than once (NULL equal to NULL), with their number of copies."""
    return repeated_rows(orders(spark, folder).select("c_id", "name", "price", "date_t"), "copies")


DUPLICATE_ORDER_ROWS_SQL = """
SELECT c_id, name, price, date_t, count(*)::BIGINT AS copies FROM customer_orders
GROUP BY ALL HAVING count(*) >= 2
"""


def _dated_orders(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``order_date`` and other columns of the orders with a valid date."""
    rows = orders(spark, folder).select(*columns, parse_day_month_year("date_t").alias("order_date"))
    return rows.where(F.col("order_date").isNotNull())


def previous_price_of_item(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated order with the mean price that its item had on the last earlier day anybody paid one.

    Items are names without surrounding white space, in lower case. Orders are reduced to a price per
    item and day before days are put in order, so an item that everybody orders is one row per day.
    """
    item = lower(strip("name")).alias("item")
    rows = _dated_orders(spark, folder, "c_id", "name", "price").select("c_id", item, "order_date", "price")
    days = rows.where(F.col("item").isNotNull()).groupBy("item", "order_date").agg(F.avg("price").alias("mean"))
    earlier = Window.partitionBy("item").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    paid = F.when(F.col("mean").isNotNull(), F.struct("order_date", "mean"))
    last = days.select("item", "order_date", F.last(paid, ignorenulls=True).over(earlier).alias("last"))
    return joins.join_left_outer(rows, last, ["item", "order_date"]).select(
        "c_id", "item", "order_date", "price", F.col("last.order_date").alias("previous_date"), F.col("last.mean").alias("previous_price")
    )


PREVIOUS_PRICE_OF_ITEM_SQL = f"""
WITH o AS (
  SELECT c_id, lower(trim(name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS item, {_VALID_DATE} AS order_date, price FROM customer_orders
), d AS (SELECT item, order_date AS day, avg(price) AS mean FROM o WHERE price IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
SELECT c_id, o.item, order_date, price, day AS previous_date, mean AS previous_price
FROM o ASOF LEFT JOIN d ON o.item = d.item AND o.order_date > d.day WHERE order_date IS NOT NULL
"""


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the customers who first ordered in some month, how many ordered 0, 1, 2, ... months later.

    A customer is reduced to the set of months with an order, however many orders there are.
    """
    month = 12 * F.year("order_date") + F.month("order_date") - 1
    active = _dated_orders(spark, folder, "c_id").where(F.col("c_id").isNotNull()).groupBy("c_id").agg(F.collect_set(month).alias("months"))
    first = F.array_min("months")
    pairs = active.select(first.alias("first"), F.explode("months").alias("month"))
    counts = pairs.groupBy("first", (F.col("month") - F.col("first")).alias("months_after")).agg(F.count(F.lit(1)).alias("n_customers"))
    # All customers of a cohort order in its first month.
    everybody = F.max("n_customers").over(Window.partitionBy("first"))
    cohort = F.date_format(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)), "yyyy-MM")
    return counts.select(cohort.alias("cohort"), "months_after", "n_customers", (F.col("n_customers") / everybody).alias("share"))


CUSTOMER_RETENTION_SQL = f"""
WITH o AS (SELECT DISTINCT c_id, date_trunc('month', {_VALID_DATE}) AS m FROM customer_orders WHERE c_id IS NOT NULL AND {_VALID_DATE} IS NOT NULL),
f AS (SELECT c_id, m, min(m) OVER (PARTITION BY c_id) AS first FROM o),
n AS (SELECT first, count(DISTINCT c_id) AS n FROM f GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort, datediff('month', first, m)::INT AS months_after, count(*)::BIGINT AS n_customers, count(*) / any_value(n) AS share
FROM f JOIN n USING (first) GROUP BY first, m
"""
