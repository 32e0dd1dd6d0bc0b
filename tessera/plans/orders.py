"""Analyses that join the shop tables: order facts, returning customers, categories per basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.money import item_revenue
from tessera.functions.scores import clean_score
from tessera.functions.time import utc_month, utc_year
from tessera.plans.commerce import CLEAN_REVIEW_SCORES_SQL


def order_facts(
    orders: DataFrame, customers: DataFrame, lines: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """One row per order id with its customer's country, items, revenue, categories and mean score.

    Of several values of an order the smallest is taken.  Lines are summed per order and product
    before they meet the products, so neither a repeated order nor a repeated product counts a
    line twice, and an order with very many lines is reduced where it is read.
    """
    countries = customers.groupBy("customer_trx_id").agg(F.min("customer_country").alias("country"))
    placed = (
        orders.select(
            "order_id", "customer_trx_id", F.col("order_status").alias("status"),
            F.col("order_purchase_timestamp").alias("purchased_at"),
            F.col("order_delivered_customer_date").alias("delivered_at"),
        )
        .join(countries, "customer_trx_id", "left")
        .groupBy("order_id")
        .agg(*[F.min(c).alias(c) for c in ("status", "country", "purchased_at", "delivered_at")])
    )
    categories = products.groupBy("product_id").agg(F.collect_set("product_category_name").alias("_categories"))
    items = (
        lines.groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("_items"), F.sum(item_revenue()).alias("_revenue"))
        .join(categories, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum("_items").alias("_items"),
            F.sum("_revenue").cast("double").alias("revenue"),
            F.size(F.array_distinct(F.flatten(F.collect_set("_categories")))).alias("_categories"),
        )
    )
    scores = reviews.groupBy("order_id").agg(F.avg(clean_score("review_score")).alias("avg_score"))
    return placed.join(items, "order_id", "left").join(scores, "order_id", "left").select(
        "order_id", "status", "country", "purchased_at", "delivered_at",
        F.coalesce("_items", F.lit(0)).cast("long").alias("n_items"),
        "revenue",
        F.coalesce("_categories", F.lit(0)).cast("long").alias("n_categories"),
        "avg_score",
    )


def of_unknown_orders(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows whose order id is null or missing from ``orders``."""
    return rows.join(orders.select("order_id"), "order_id", "left_anti").select(*rows.columns)


def customer_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Subscribers who bought again, by month of first purchase and months since.

    A subscriber's months are gathered as a set, which the length of the shop's history bounds.
    """
    ts = F.col("order_purchase_timestamp")
    bought = orders.filter(ts.isNotNull()).select("customer_trx_id", (utc_year(ts) * 12 + utc_month(ts) - 1).alias("month"))
    people = customers.filter(F.col("subscriber_id").isNotNull()).select("customer_trx_id", "subscriber_id")
    months = bought.distinct().join(people.distinct(), "customer_trx_id").groupBy("subscriber_id").agg(F.collect_set("month").alias("months"))
    counts = (
        months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
        .groupBy("first", (F.col("month") - F.col("first")).cast("int").alias("months_later"))
        .agg(F.count(F.lit(1)).alias("n_subscribers"))
    )
    sizes = months.groupBy(F.array_min("months").alias("first")).agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "first").select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"), F.lit(1)).alias("cohort_month"),
        "months_later", "n_subscribers", "cohort_size",
        (F.col("n_subscribers") / F.col("cohort_size")).alias("retention"),
    )


def categories_bought_together(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of categories in the same order, and how much more often than chance (lift).

    Orders with the same set of categories are counted first; pairs are taken from the distinct
    sets, so the work after that doesn't grow with the number of orders.
    """
    named = products.filter(F.col("product_category_name").isNotNull()).select("product_id", F.col("product_category_name").alias("category"))
    baskets = (
        lines.filter(F.col("order_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
        .join(named.distinct(), "product_id")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("category")).alias("basket"))
        .groupBy("basket")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    single = baskets.select(F.explode("basket").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("n"))
    first = baskets.select("basket", "n", F.posexplode("basket").alias("at", "category_a"))
    pairs = (
        first.select("category_a", "n", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.sum("n").alias("n_orders"))
    )
    every = baskets.agg(F.sum("n").alias("n")).scalar()
    return (
        pairs.join(single.select(F.col("category").alias("category_a"), F.col("n").alias("_a")), "category_a")
        .join(single.select(F.col("category").alias("category_b"), F.col("n").alias("_b")), "category_b")
        .select(
            "category_a", "category_b", "n_orders",
            (F.col("n_orders").cast("double") * every / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"),
        )
    )


# Reference SQL (DuckDB).
ORDER_FACTS_SQL = f"""
WITH placed AS (
  SELECT o.order_id, min(o.order_status) AS status, min(c.customer_country) AS country,
         min(o.order_purchase_timestamp) AS purchased_at, min(o.order_delivered_customer_date) AS delivered_at
  FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_trx_id = c.customer_trx_id
  GROUP BY o.order_id
), items AS (
  SELECT order_id, count(*) AS n_items,
         CAST(sum(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS DOUBLE) AS revenue
  FROM order_lines GROUP BY order_id
), kinds AS (
  SELECT l.order_id, count(DISTINCT p.product_category_name) AS n_categories
  FROM order_lines l JOIN shop_products p ON l.product_id = p.product_id GROUP BY l.order_id
), scores AS (
  SELECT order_id, avg(review_score) AS avg_score FROM ({CLEAN_REVIEW_SCORES_SQL}) GROUP BY order_id
)
SELECT p.order_id, status, country, purchased_at, delivered_at, coalesce(n_items, 0) AS n_items, revenue,
       coalesce(n_categories, 0) AS n_categories, avg_score
FROM placed p LEFT JOIN items i ON p.order_id = i.order_id LEFT JOIN kinds k ON p.order_id = k.order_id
     LEFT JOIN scores s ON p.order_id = s.order_id
"""

CUSTOMER_RETENTION_SQL = """
WITH bought AS (
  SELECT DISTINCT c.subscriber_id, CAST(date_trunc('month', make_timestamp(epoch_us(o.order_purchase_timestamp))) AS DATE) AS m
  FROM shop_orders o JOIN shop_customers c ON o.customer_trx_id = c.customer_trx_id
  WHERE c.subscriber_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
), dated AS (SELECT subscriber_id, m, min(m) OVER (PARTITION BY subscriber_id) AS cohort_month FROM bought)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INT) AS months_later, count(*) AS n_subscribers,
       cohort_size, count(*) / cohort_size AS retention
FROM dated JOIN (SELECT cohort_month, count(DISTINCT subscriber_id) AS cohort_size FROM dated GROUP BY 1) USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
"""

CATEGORIES_BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT l.order_id, p.product_category_name AS c
  FROM order_lines l JOIN shop_products p ON l.product_id = p.product_id
  WHERE l.order_id IS NOT NULL AND p.product_category_name IS NOT NULL
), single AS (SELECT c, count(*) AS n FROM held GROUP BY c)
SELECT a.c AS category_a, b.c AS category_b, count(*) AS n_orders,
       count(*) * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (x.n::DOUBLE * y.n) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.c < b.c
     JOIN single x ON x.c = a.c JOIN single y ON y.c = b.c
GROUP BY a.c, b.c, x.n, y.n
"""
