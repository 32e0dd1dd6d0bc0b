"""Analyses of who buys: customers over any span of months, and the value of every subscriber."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.money import item_revenue
from tessera.functions.time import utc_date
from tessera.operators.rank import global_row_number
from tessera.sources.parts import read_parts, write_part

SKETCH_SIZE = 14  # log2 of the registers in a sketch; the standard error is about 0.8%


def add_monthly_customers(orders: DataFrame, path: str, name: str) -> None:
    """Store one sketch of the ordering customers for every UTC month of ``orders``.

    New orders are added under a new ``name``, without reading older ones; a month may get several
    sketches that way.  Storing the same orders again changes nothing.
    """
    dated = orders.filter(F.col("order_purchase_timestamp").isNotNull())
    month = F.trunc(utc_date("order_purchase_timestamp"), "month").alias("month")
    write_part(dated.groupBy(month).agg(F.hll_sketch_agg("customer_trx_id", F.lit(SKETCH_SIZE)).alias("customers")), path, name)


def customers_by_span(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct customers between any two stored months: first_month, last_month, est_customers.

    Sketches are merged month by month from every first month on, so no span is merged from scratch.
    """
    months = read_parts(spark, path).groupBy("month").agg(F.hll_union_agg("customers").alias("customers"))
    firsts = months.select(F.col("month").alias("first_month"))
    spans = firsts.join(months, F.col("first_month") <= F.col("month"))
    so_far = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("customers").over(so_far)).cast("double")
    return spans.select("first_month", F.col("month").alias("last_month"), estimate.alias("est_customers"))


def fifths(rows: DataFrame, column: str) -> list:
    """Values that a row must exceed to be in the second, third, fourth and fifth fifth of ``column``.

    A row is in a higher fifth when at least that share of all rows is strictly below it.
    """
    n = rows.count()
    places = [-(-j * n // 5) for j in (1, 2, 3, 4)]
    numbered = global_row_number(rows.select(F.col(column).alias("value")), [F.asc("value")], "place")
    found = {r["place"]: r["value"] for r in numbered.filter(F.col("place").isin(places)).collect()}
    return [found[place] for place in places if n]


def customer_value_scores(orders: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Latest purchase, number of orders and revenue per subscriber, each also as a score from 1 to 5.

    Lines are summed per order first.  Equal values get equal scores.
    """
    people = customers.filter(F.col("subscriber_id").isNotNull()).select("customer_trx_id", "subscriber_id").distinct()
    bought = orders.filter(F.col("order_purchase_timestamp").isNotNull()).join(people, "customer_trx_id")
    per_order = bought.groupBy("subscriber_id", "order_id").agg(F.max("order_purchase_timestamp").alias("at"))
    revenue = lines.groupBy("order_id").agg(F.sum(item_revenue()).alias("revenue"))
    values = (
        per_order.join(revenue, "order_id", "left")
        .groupBy("subscriber_id")
        .agg(
            F.max("at").alias("last_purchase_at"),
            F.count(F.lit(1)).alias("n_orders"),
            F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        )
        .checkpoint()
    )
    scores = {"recency_score": "last_purchase_at", "frequency_score": "n_orders", "money_score": "revenue"}
    above = lambda column: sum(((F.col(column) > F.lit(limit)).cast("int") for limit in fifths(values, column)), F.lit(1))
    return values.select("*", *[above(column).alias(name) for name, column in scores.items()])


# Reference SQL (DuckDB); the span counts are exact ones.
CUSTOMERS_BY_SPAN_SQL = """
WITH o AS (
  SELECT CAST(date_trunc('month', make_timestamp(epoch_us(order_purchase_timestamp))) AS DATE) AS m, customer_trx_id
  FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL
), months AS (SELECT DISTINCT m FROM o)
SELECT a.m AS first_month, b.m AS last_month, count(DISTINCT customer_trx_id)::DOUBLE AS n_customers
FROM months a JOIN months b ON a.m <= b.m JOIN o ON o.m BETWEEN a.m AND b.m GROUP BY a.m, b.m
"""

CUSTOMER_VALUE_SCORES_SQL = """
WITH bought AS (
  SELECT DISTINCT c.subscriber_id, o.order_id, o.order_purchase_timestamp AS bought_at
  FROM shop_orders o JOIN shop_customers c ON o.customer_trx_id = c.customer_trx_id
  WHERE c.subscriber_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
), revenue AS (
  SELECT order_id, sum(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS revenue FROM order_lines GROUP BY order_id
), summed AS (
  SELECT subscriber_id, count(*) AS n_orders, coalesce(sum(revenue), 0)::DOUBLE AS revenue
  FROM (SELECT DISTINCT subscriber_id, order_id FROM bought) LEFT JOIN revenue USING (order_id) GROUP BY subscriber_id
), v AS (
  SELECT subscriber_id, max(bought_at) AS last_purchase_at, any_value(n_orders) AS n_orders, any_value(s.revenue) AS revenue
  FROM bought JOIN summed s USING (subscriber_id) GROUP BY subscriber_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_purchase_at) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS money_score
FROM v
"""
