"""Shop analyses: entity counts, orders by country and month, review scores, revenue.

Money is summed exactly as ``decimal(18,2)`` and returned as a double, so totals do not depend
on row order.  Order lines are aggregated per order before they meet the orders table: that
aggregate is hash-partitioned on ``order_id`` already, so the join that follows adds no
shuffle, and a seller or product that holds many lines is collapsed map-side first.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.money import item_revenue, money_total
from tessera.functions.scores import clean_score
from tessera.functions.time import utc_month, utc_year
from tessera.operators.rank import global_row_number

DELIVERED = "delivered"
_MICROS_PER_DAY = 86_400_000_000.0


def _distinct_with_null(column: str) -> F.Column:
    """Distinct values counting null as one value of its own (like ``distinct().count()``)."""
    return F.count_distinct(column) + F.coalesce(F.max(F.col(column).isNull().cast("int")), F.lit(0))


def entity_counts(orders: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row: distinct order ids, customer ids and seller ids, each over its whole table.

    The three id columns are tagged and unioned so one distributed distinct-count serves all
    three (partial aggregation on (kind, id) first); the per-kind counts are folded into a
    single row by a global aggregate over at most three rows.
    """
    ids = (
        orders.select(F.lit("orders").alias("kind"), F.col("order_id").alias("v"))
        .unionByName(customers.select(F.lit("customers").alias("kind"), F.col("customer_trx_id").alias("v")))
        .unionByName(lines.select(F.lit("sellers").alias("kind"), F.col("seller_id").alias("v")))
    )
    per_kind = ids.groupBy("kind").agg(_distinct_with_null("v").alias("n"))

    def pick(kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("long")

    return per_kind.agg(
        pick("orders").alias("total_orders"),
        pick("customers").alias("total_customers"),
        pick("sellers").alias("total_sellers"),
    )


def orders_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders per customer country; orders of unknown or null customers are absent."""
    known = customers.filter(F.col("customer_trx_id").isNotNull()).select(
        "customer_trx_id", "customer_country"
    ).distinct()
    return (
        orders.select("order_id", "customer_trx_id")
        .join(known, "customer_trx_id")
        .groupBy(F.col("customer_country").alias("country"))
        .agg(F.count_distinct("order_id").alias("total_orders"))
    )


def orders_by_month(orders: DataFrame) -> DataFrame:
    """Order rows (non-null id, repeats counted) per UTC purchase year and month."""
    ts = F.col("order_purchase_timestamp")
    return orders.groupBy(utc_year(ts).alias("year"), utc_month(ts).alias("month")).agg(
        F.count("order_id").alias("total_orders")
    )


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders per exact status value."""
    return orders.groupBy("order_status").agg(F.count_distinct("order_id").alias("total_orders"))


def clean_review_scores(order_reviews: DataFrame) -> DataFrame:
    """Every review row with its raw score text and cleaned score (null when invalid)."""
    return order_reviews.select(
        "review_id", "order_id", F.col("review_score").alias("raw_score"),
        clean_score("review_score").alias("review_score"),
    )


def review_score_mean(order_reviews: DataFrame) -> DataFrame:
    """Mean of the valid cleaned scores; 0.0 when none is valid."""
    return order_reviews.agg(
        F.coalesce(F.avg(clean_score("review_score")), F.lit(0.0)).alias("avg_score")
    )


def review_score_histogram(order_reviews: DataFrame) -> DataFrame:
    """Rows per valid cleaned score."""
    scores = order_reviews.select(clean_score("review_score").alias("review_score"))
    return scores.filter(F.col("review_score").isNotNull()).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("n_reviews")
    )


def _year_range(year: int):
    start = datetime(year, 1, 1, tzinfo=timezone.utc)
    end = datetime(year + 1, 1, 1, tzinfo=timezone.utc)
    return start, end


def line_revenue_per_order(lines: DataFrame) -> DataFrame:
    """Per order: exact revenue of its lines (null if every line is void) and line count."""
    return lines.groupBy("order_id").agg(
        F.sum(item_revenue()).alias("_revenue"), F.count(F.lit(1)).alias("_items")
    )


def revenue_by_category(
    orders: DataFrame, lines: DataFrame, products: DataFrame, year: int = 2024
) -> DataFrame:
    """Revenue (price + freight) per product category for orders purchased in ``year`` (UTC).

    The year is a half-open timestamp range, which reaches the Parquet scan as pushed filters
    (``year(ts) = y`` would not).  Each repeated order row counts its lines again.
    """
    start, end = _year_range(year)
    ts = F.col("order_purchase_timestamp")
    copies = (
        orders.filter((ts >= F.lit(start)) & (ts < F.lit(end)))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    priced = lines.select("order_id", "product_id", item_revenue().alias("_revenue"))
    categories = products.select("product_id", F.col("product_category_name").alias("category"))
    return (
        copies.join(priced, "order_id")
        .join(categories, "product_id")
        .groupBy("category")
        .agg(money_total(F.col("_revenue") * F.col("_copies")).alias("total_revenue"))
    )


def revenue_by_month(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue and joined line count per UTC purchase year and month."""
    ts = F.col("order_purchase_timestamp")
    dated = orders.filter(ts.isNotNull()).select(
        "order_id", utc_year(ts).alias("year"), utc_month(ts).alias("month")
    )
    return (
        dated.join(line_revenue_per_order(lines), "order_id")
        .groupBy("year", "month")
        .agg(money_total(F.col("_revenue")).alias("total_revenue"), F.sum("_items").alias("n_items"))
    )


def revenue_by_country(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and distinct orders per customer country, all years and statuses."""
    placed = orders.filter(F.col("customer_trx_id").isNotNull()).select("order_id", "customer_trx_id")
    countries = customers.filter(F.col("customer_trx_id").isNotNull()).select(
        "customer_trx_id", F.col("customer_country").alias("country")
    )
    return (
        placed.join(line_revenue_per_order(lines), "order_id")
        .join(countries, "customer_trx_id")
        .groupBy("country")
        .agg(
            money_total(F.col("_revenue")).alias("total_revenue"),
            F.count_distinct("order_id").alias("n_orders"),
        )
    )


def seller_revenue_ranking(lines: DataFrame) -> DataFrame:
    """Sellers by revenue (1 = largest, ties by seller id, all-void sellers last), with their
    line and distinct order counts.  Ranked without moving all sellers into one task."""
    per_seller = lines.groupBy("seller_id").agg(
        money_total(item_revenue()).alias("total_revenue"),
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("order_id").alias("n_orders"),
    )
    return global_row_number(
        per_seller, [F.desc_nulls_last("total_revenue"), F.asc("seller_id")]
    ).select("seller_id", "total_revenue", "n_items", "n_orders", "rank")


def review_score_by_category(
    order_reviews: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Mean valid score per product category of the reviewed order; a review counts once for
    each distinct category among its order's products."""
    scored = order_reviews.select("order_id", clean_score("review_score").alias("score")).filter(
        F.col("score").isNotNull()
    )
    order_categories = (
        lines.select("order_id", "product_id")
        .join(products.select("product_id", F.col("product_category_name").alias("category")), "product_id")
        .select("order_id", "category")
        .distinct()
    )
    return scored.join(order_categories, "order_id").groupBy("category").agg(
        F.avg("score").alias("avg_score"), F.count(F.lit(1)).alias("n_reviews")
    )


def delivery_days_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean purchase-to-delivery days per customer country over distinct delivered orders.

    An order counts once in a country.  If its rows there disagree, the earliest delivery, then
    the earliest purchase, is taken.
    """
    purchase, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    done = (
        orders.filter((F.col("order_status") == DELIVERED) & purchase.isNotNull() & delivered.isNotNull())
        .select("order_id", "customer_trx_id", purchase, delivered)
        .distinct()
    )
    countries = customers.select("customer_trx_id", F.col("customer_country").alias("country")).distinct()
    once = done.join(countries, "customer_trx_id").groupBy("order_id", "country").agg(
        F.min(F.struct(delivered, purchase)).alias("times")
    )
    days = (
        F.unix_micros("times.order_delivered_customer_date") - F.unix_micros("times.order_purchase_timestamp")
    ) / _MICROS_PER_DAY
    return once.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg(days).alias("avg_days")
    )


def approx_distinct_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per UTC purchase month (HyperLogLog++, merged map-side)."""
    ts = F.col("order_purchase_timestamp")
    return (
        orders.filter(ts.isNotNull())
        .groupBy(utc_year(ts).alias("year"), utc_month(ts).alias("month"))
        .agg(F.approx_count_distinct("customer_trx_id", rsd).cast("double").alias("est_customers"))
    )


def inferred_schemas(spark: SparkSession, paths: dict[str, str], sep: str = ";") -> DataFrame:
    """Name and inferred type of every column, by position, of delimited tables with a header.

    Type inference is a distributed scan of each table; only the resulting column list (one
    entry per column, not per row) is assembled on the driver.
    """
    rows = []
    for table, path in paths.items():
        frame = spark.read.option("header", True).option("inferSchema", True).option("sep", sep).csv(path)
        rows += [(table, i + 1, name, dtype) for i, (name, dtype) in enumerate(frame.dtypes)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, dtype string")


def seller_delivery_lateness(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per seller: delivered orders with known delivery and estimate, how many arrived after
    the estimated date, and that share.  An order counts once per seller, and as late if any of
    its rows says so."""
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    done = (
        orders.filter((F.col("order_status") == DELIVERED) & delivered.isNotNull() & estimated.isNotNull())
        .groupBy("order_id")
        .agg(F.max(delivered > estimated).alias("_late"))
    )
    sellers = lines.select("seller_id", "order_id").distinct()
    return sellers.join(done, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.col("_late").cast("long")).alias("n_late"),
        F.avg(F.col("_late").cast("double")).alias("late_share"),
    )


# Reference SQL (DuckDB dialect) over tables registered as views under their own names.

_UTC = "make_timestamp(epoch_us({}))"
_YEAR = "CAST(year(" + _UTC + ") AS INTEGER)"
_MONTH = "CAST(month(" + _UTC + ") AS INTEGER)"
_REVENUE = "CAST(l.price AS DECIMAL(18,2)) + CAST(l.freight_value AS DECIMAL(18,2))"
_SCORE = (
    "CASE WHEN TRY_CAST(regexp_extract(review_score, '[0-9]+', 0) AS INTEGER) BETWEEN 1 AND 5 "
    "THEN TRY_CAST(regexp_extract(review_score, '[0-9]+', 0) AS INTEGER) END"
)

ENTITY_COUNTS_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders)) AS total_orders,
       (SELECT count(*) FROM (SELECT DISTINCT customer_trx_id FROM shop_customers)) AS total_customers,
       (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM order_lines)) AS total_sellers
"""

ORDERS_BY_COUNTRY_SQL = """
SELECT c.customer_country AS country, count(DISTINCT o.order_id) AS total_orders
FROM shop_orders o JOIN shop_customers c ON o.customer_trx_id = c.customer_trx_id
GROUP BY c.customer_country
"""

ORDERS_BY_MONTH_SQL = f"""
SELECT {_YEAR.format('order_purchase_timestamp')} AS year,
       {_MONTH.format('order_purchase_timestamp')} AS month,
       count(order_id) AS total_orders
FROM shop_orders GROUP BY 1, 2
"""

ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, count(DISTINCT order_id) AS total_orders FROM shop_orders GROUP BY 1
"""

CLEAN_REVIEW_SCORES_SQL = f"""
SELECT review_id, order_id, review_score AS raw_score, {_SCORE} AS review_score FROM order_reviews
"""

REVIEW_SCORE_MEAN_SQL = f"""
SELECT coalesce(avg({_SCORE}), 0.0) AS avg_score FROM order_reviews
"""

REVIEW_SCORE_HISTOGRAM_SQL = f"""
SELECT review_score, count(*) AS n_reviews
FROM (SELECT {_SCORE} AS review_score FROM order_reviews)
WHERE review_score IS NOT NULL GROUP BY 1
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT p.product_category_name AS category, CAST(sum({_REVENUE}) AS DOUBLE) AS total_revenue
FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
     JOIN shop_products p ON l.product_id = p.product_id
WHERE {_YEAR.format('o.order_purchase_timestamp')} = 2024
GROUP BY 1
"""

REVENUE_BY_MONTH_SQL = f"""
SELECT {_YEAR.format('o.order_purchase_timestamp')} AS year,
       {_MONTH.format('o.order_purchase_timestamp')} AS month,
       CAST(sum({_REVENUE}) AS DOUBLE) AS total_revenue, count(*) AS n_items
FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
"""

REVENUE_BY_COUNTRY_SQL = f"""
SELECT c.customer_country AS country, CAST(sum({_REVENUE}) AS DOUBLE) AS total_revenue,
       count(DISTINCT o.order_id) AS n_orders
FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
     JOIN shop_customers c ON o.customer_trx_id = c.customer_trx_id
GROUP BY 1
"""

SELLER_REVENUE_RANKING_SQL = f"""
WITH s AS (
  SELECT seller_id, CAST(sum({_REVENUE}) AS DOUBLE) AS total_revenue, count(*) AS n_items,
         count(DISTINCT order_id) AS n_orders
  FROM order_lines l GROUP BY seller_id
)
SELECT *, CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, seller_id) AS INTEGER) AS rank
FROM s
"""

REVIEW_SCORE_BY_CATEGORY_SQL = f"""
WITH r AS (SELECT order_id, {_SCORE} AS score FROM order_reviews),
     cats AS (SELECT DISTINCT l.order_id, p.product_category_name AS category
              FROM order_lines l JOIN shop_products p ON l.product_id = p.product_id)
SELECT cats.category, avg(r.score) AS avg_score, count(*) AS n_reviews
FROM r JOIN cats ON r.order_id = cats.order_id
WHERE r.score IS NOT NULL
GROUP BY 1
"""

DELIVERY_DAYS_BY_COUNTRY_SQL = """
WITH d AS (
  SELECT DISTINCT order_id, customer_trx_id, order_purchase_timestamp AS p,
         order_delivered_customer_date AS dd
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
        AND order_delivered_customer_date IS NOT NULL
), c AS (SELECT DISTINCT customer_trx_id, customer_country FROM shop_customers),
ranked AS (
  SELECT c.customer_country AS country, p, dd,
         row_number() OVER (PARTITION BY order_id, c.customer_country ORDER BY dd, p) AS n
  FROM d JOIN c ON d.customer_trx_id = c.customer_trx_id
)
SELECT country, count(*) AS n_orders, avg((epoch_us(dd) - epoch_us(p)) / 86400000000.0) AS avg_days
FROM ranked WHERE n = 1 GROUP BY 1
"""

SELLER_DELIVERY_LATENESS_SQL = """
WITH d AS (
  SELECT order_id, bool_or(order_delivered_customer_date > order_estimated_delivery_date) AS late
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
        AND order_estimated_delivery_date IS NOT NULL
  GROUP BY 1
), s AS (SELECT DISTINCT seller_id, order_id FROM order_lines)
SELECT s.seller_id, count(*) AS n_orders, CAST(sum(CAST(d.late AS BIGINT)) AS BIGINT) AS n_late,
       avg(CAST(d.late AS DOUBLE)) AS late_share
FROM s JOIN d ON s.order_id = d.order_id
GROUP BY 1
"""
