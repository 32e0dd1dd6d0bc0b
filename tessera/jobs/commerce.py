"""Shop jobs over a folder of input tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import ensure_checkpoint_dir, work_dir
from tessera.plans import commerce as plans
from tessera.plans import customers as customer_plans
from tessera.plans import orders as order_plans
from tessera.plans import related, reports
from tessera.sources.sinks import read_lines, write_sorted_text, write_table
from tessera.sources.tables import Tables


def entity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.entity_counts(t.shop_orders, t.shop_customers, t.order_lines)


def orders_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.orders_by_country(t.shop_orders, t.shop_customers)


def orders_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.orders_by_month(Tables(spark, tables_dir).shop_orders)


def order_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.order_status_counts(Tables(spark, tables_dir).shop_orders)


def review_score_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.review_score_mean(Tables(spark, tables_dir).order_reviews)


def review_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.review_score_histogram(Tables(spark, tables_dir).order_reviews)


def clean_review_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned review table; rows with an invalid score are also copied to a quarantine table."""
    cleaned = plans.clean_review_scores(Tables(spark, tables_dir).order_reviews)
    out = work_dir(spark, "order_reviews")
    write_table(cleaned, f"{out}/reviews")
    stored = spark.read.parquet(f"{out}/reviews")
    write_table(stored.filter(F.col("review_score").isNull()), f"{out}/quarantine")
    return stored


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.revenue_by_category(t.shop_orders, t.order_lines, t.shop_products, year=2024)


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.revenue_by_month(t.shop_orders, t.order_lines)


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.revenue_by_country(t.shop_orders, t.order_lines, t.shop_customers)


def seller_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.seller_revenue_ranking(Tables(spark, tables_dir).order_lines)


def review_score_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.review_score_by_category(t.order_reviews, t.order_lines, t.shop_products)


def delivery_days_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.delivery_days_by_country(t.shop_orders, t.shop_customers)


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.approx_distinct_customers(Tables(spark, tables_dir).shop_orders)


def orders_by_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = reports.orders_by_month_lines(plans.orders_by_month(Tables(spark, tables_dir).shop_orders))
    out = work_dir(spark, "orders_by_month_report")
    write_sorted_text(lines, out, [F.asc("year"), F.desc("month")])
    return read_lines(spark, out)


def seller_delivery_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.seller_delivery_lateness(t.shop_orders, t.order_lines)


def shop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shop summary as one text file: totals, countries, months, review scores, 2024 revenue."""
    jobs = (entity_counts, orders_by_country, orders_by_month, review_score_mean, review_score_histogram, revenue_by_category)
    lines = reports.shop_report_lines(*[job(spark, tables_dir) for job in jobs])
    out = work_dir(spark, "shop_report")
    write_table(lines, f"{out}/lines")
    stored = spark.read.parquet(f"{out}/lines")
    write_sorted_text(stored.select("line", "place", "line_no"), f"{out}/text", ["place", "line_no"])
    return stored.select("section", "line_no", "line")


def shop_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored row per order; lines and reviews of unknown orders go to tables beside it."""
    t = Tables(spark, tables_dir)
    out = work_dir(spark, "shop_order_facts")
    facts = order_plans.order_facts(t.shop_orders, t.shop_customers, t.order_lines, t.shop_products, t.order_reviews)
    write_table(facts, f"{out}/orders")
    for name in ("order_lines", "order_reviews"):
        write_table(order_plans.of_unknown_orders(getattr(t, name), t.shop_orders), f"{out}/unknown_{name}")
    return spark.read.parquet(f"{out}/orders")


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return order_plans.customer_retention(t.shop_orders, t.shop_customers)


def categories_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return order_plans.categories_bought_together(t.order_lines, t.shop_products)


def customers_by_month_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the monthly summaries, then answer every span from them alone."""
    path = work_dir(spark, "monthly_customers")
    customer_plans.add_monthly_customers(Tables(spark, tables_dir).shop_orders, path, "orders")
    return customer_plans.customers_by_span(spark, path)


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    t = Tables(spark, tables_dir)
    return customer_plans.customer_value_scores(t.shop_orders, t.shop_customers, t.order_lines)


def related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return related.related_products(t.order_lines, t.shop_products)
