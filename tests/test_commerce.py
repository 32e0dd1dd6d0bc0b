import os
from datetime import datetime, timezone

import pytest

from tessera.jobs import commerce as jobs
from tessera.plans import commerce as plans
from tessera.plans import orders as order_plans
from tessera.plans import reports

from .oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (jobs.entity_counts, plans.ENTITY_COUNTS_SQL),
    (jobs.orders_by_country, plans.ORDERS_BY_COUNTRY_SQL),
    (jobs.orders_by_month, plans.ORDERS_BY_MONTH_SQL),
    (jobs.order_status_counts, plans.ORDER_STATUS_COUNTS_SQL),
    (jobs.clean_review_scores, plans.CLEAN_REVIEW_SCORES_SQL),
    (jobs.review_score_mean, plans.REVIEW_SCORE_MEAN_SQL),
    (jobs.review_score_histogram, plans.REVIEW_SCORE_HISTOGRAM_SQL),
    (jobs.revenue_by_category, plans.REVENUE_BY_CATEGORY_SQL),
    (jobs.revenue_by_month, plans.REVENUE_BY_MONTH_SQL),
    (jobs.revenue_by_country, plans.REVENUE_BY_COUNTRY_SQL),
    (jobs.seller_revenue_ranking, plans.SELLER_REVENUE_RANKING_SQL),
    (jobs.review_score_by_category, plans.REVIEW_SCORE_BY_CATEGORY_SQL),
    (jobs.delivery_days_by_country, plans.DELIVERY_DAYS_BY_COUNTRY_SQL),
    (jobs.orders_by_month_report, reports.ORDERS_BY_MONTH_REPORT_SQL),
    (jobs.seller_delivery_lateness, plans.SELLER_DELIVERY_LATENESS_SQL),
    (jobs.shop_order_facts, order_plans.ORDER_FACTS_SQL),
    (jobs.customer_retention, order_plans.CUSTOMER_RETENTION_SQL),
    (jobs.categories_bought_together, order_plans.CATEGORIES_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(rows_of_spark(job(spark, tables)), rows_of_duck(duck(tables), sql))


def test_score_cleaning_rules(spark):
    # Made-up score texts covering each cleaning rule.
    raw = ["5 stars", "4.7", "-3", " 4 ", "03/01/2024", "10", "0", "abc", "five", "99999999999", "", None, "4,5"]
    reviews = spark.createDataFrame([(str(i), "o", s) for i, s in enumerate(raw)], "review_id string, order_id string, review_score string")
    got = [r.review_score for r in plans.clean_review_scores(reviews).orderBy(reviews.review_id.cast("int")).collect()]
    assert got == [5, 4, 3, 4, 3, None, None, None, None, None, None, None, 4]
    assert plans.review_score_mean(reviews.filter("review_score = 'abc'")).first().avg_score == 0.0


def test_null_counts_as_one_distinct_value(spark):
    orders = spark.createDataFrame([("a",), ("a",), (None,)], "order_id string")
    customers = spark.createDataFrame([("c",)], "customer_trx_id string")
    lines = spark.createDataFrame([("s",), ("s",)], "seller_id string")
    assert tuple(plans.entity_counts(orders, customers, lines).first()) == (2, 1, 1)
    empty = lines.limit(0)
    assert tuple(plans.entity_counts(orders, customers, empty).first()) == (2, 1, 0)


def test_revenue_is_exact_and_void_items_contribute_nothing(spark):
    ts = datetime(2024, 5, 1, tzinfo=timezone.utc)
    orders = spark.createDataFrame([("o1", "c", ts), ("o2", "c", ts)], "order_id string, customer_trx_id string, order_purchase_timestamp timestamp")
    lines = spark.createDataFrame(
        [("o1", "p", "s", 0.10, 0.20), ("o1", "p", "s", 10.0, None), ("o2", "q", "t", None, 1.0)],
        "order_id string, product_id string, seller_id string, price double, freight_value double",
    )
    products = spark.createDataFrame([("p", "toys"), ("q", None)], "product_id string, product_category_name string")
    got = {r.category: r.total_revenue for r in plans.revenue_by_category(orders, lines, products).collect()}
    assert got == {"toys": 0.30, None: None}
    ranking = [(r.seller_id, r.total_revenue, r.rank) for r in plans.seller_revenue_ranking(lines).orderBy("rank").collect()]
    assert ranking == [("s", 0.30, 1), ("t", None, 2)]


def test_global_rank_is_dense_across_partitions(spark):
    from pyspark.sql import functions as F
    from tessera.operators.rank import global_row_number

    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"))
    ranked = global_row_number(df, [F.desc("v")], partitions=7).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, 1001))
    assert [r.v for r in ranked] == list(range(999, -1, -1))


def test_global_rank_is_dense_when_ranges_are_sampled(spark):
    from pyspark.sql import functions as F
    from tessera.operators.rank import global_row_number

    n = 100_000  # enough rows for Spark to cut the ranges from a sample; ties and nulls included
    df = spark.range(0, n, 1, 16).select("id", F.when(F.col("id") % 50 > 0, F.xxhash64("id") % 3000).alias("v"))
    ranked = global_row_number(df, [F.desc_nulls_last("v"), F.asc("id")], partitions=11).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, n + 1))
    keys = [(r.v is None, -(r.v or 0), r.id) for r in ranked]
    assert keys == sorted(keys)


def test_an_order_with_disagreeing_rows_counts_once(spark):
    from datetime import datetime

    day = lambda d: datetime(2024, 1, d)
    orders = spark.createDataFrame(
        [("o1", "c", "delivered", day(2), day(3), day(4)), ("o1", "c", "delivered", day(1), day(6), day(4))],
        "order_id string, customer_trx_id string, order_status string, order_purchase_timestamp timestamp, "
        "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp",
    )
    customers = spark.createDataFrame([("c", "Germany")], "customer_trx_id string, customer_country string")
    lines = spark.createDataFrame([("s", "o1"), ("s", "o1")], "seller_id string, order_id string")
    assert [tuple(r) for r in plans.delivery_days_by_country(orders, customers).collect()] == [("Germany", 1, 1.0)]  # the earliest delivery
    assert [tuple(r) for r in plans.seller_delivery_lateness(orders, lines).collect()] == [("s", 1, 1, 1.0)]


def test_report_lines_are_fixed_width_and_ordered(spark, data_root):
    lines = [r.line for r in jobs.orders_by_month_report(spark, os.path.join(data_root, "sf0.01")).collect()]
    assert all(len(line) == 35 for line in lines)
    keys = [(int(line[:10]), -int(line[10:20])) for line in lines]
    assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_customers_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    exact = dict(
        ((y, m), n)
        for y, m, n in duck(tables).execute(
            "SELECT year(make_timestamp(epoch_us(order_purchase_timestamp))) AS y, "
            "month(make_timestamp(epoch_us(order_purchase_timestamp))) AS m, count(DISTINCT customer_trx_id) "
            "FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    )
    got = {(r.year, r.month): r.est_customers for r in jobs.approx_distinct_customers(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_shop_report_sections(spark):
    frame = spark.createDataFrame
    lines = reports.shop_report_lines(
        frame([(3, 2, 1)], "total_orders long, total_customers long, total_sellers long"),
        frame([("Peru", 1), (None, 1), ("Chad", 5)], "country string, total_orders long"),
        frame([(2024, 1, 4), (2024, 11, 2), (2023, 5, 1), (None, None, 9)], "year int, month int, total_orders long"),
        frame([(3.125,)], "avg_score double"),
        frame([(5, 1), (2, 7)], "review_score int, n_reviews long"),
        frame([("a", None), ("b", 2.5), (None, 10000000.0)], "category string, total_revenue double"),
    )
    got = [(r.section, r.line_no, r.line.rstrip()) for r in lines.orderBy("place", "line_no").collect()]
    assert got == [
        ("totals", 1, "Tong so don hang: 3"), ("totals", 2, "Tong so khach hang: 2"), ("totals", 3, "Tong so nguoi ban: 1"),
        ("countries", 1, "Chad: 5"), ("countries", 2, "None: 1"), ("countries", 3, "Peru: 1"),
        ("months", 1, "2023      5         1"), ("months", 2, "2024      11        2"), ("months", 3, "2024      1         4"),
        ("scores", 1, "Diem trung binh: 3.12"), ("scores", 2, "2: 7"), ("scores", 3, "5: 1"),
        ("revenue", 1, "None: 10000000.00"), ("revenue", 2, "b: 2.50"), ("revenue", 3, "a: None"),
    ]
