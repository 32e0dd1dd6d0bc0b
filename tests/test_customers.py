import os
from datetime import date, datetime

import pytest

from tessera.config import ensure_checkpoint_dir
from tessera.jobs import commerce as jobs
from tessera.plans import customers as plans

from .oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

ORDERS = "order_id string, customer_trx_id string, order_purchase_timestamp timestamp"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_value_scores_match_reference_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = rows_of_spark(jobs.customer_value_scores(spark, tables))
    assert_same_rows(got, rows_of_duck(duck(tables), plans.CUSTOMER_VALUE_SCORES_SQL))


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_span_estimates_are_close_to_exact_counts(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = {r[:2]: r[2] for r in rows_of_spark(jobs.customers_by_month_span(spark, tables))}
    want = {r[:2]: r[2] for r in rows_of_duck(duck(tables), plans.CUSTOMERS_BY_SPAN_SQL)}
    assert got.keys() == want.keys()
    assert all(abs(got[span] - n) <= 0.05 * n for span, n in want.items())


def test_new_orders_are_added_without_the_old_ones(spark, tmp_path):
    path = str(tmp_path / "months")
    add = lambda name, *rows: plans.add_monthly_customers(spark.createDataFrame([("o", *r) for r in rows], ORDERS), path, name)
    january, late_january, march = datetime(2024, 1, 3), datetime(2024, 1, 30), datetime(2024, 3, 1)
    add("first", ("a", january), ("b", january), (None, january), ("z", None))
    add("second", ("b", late_january), ("c", late_january), (None, march))
    add("second", ("b", late_january), ("c", late_january), (None, march))
    first, last = date(2024, 1, 1), date(2024, 3, 1)
    assert sorted(map(tuple, plans.customers_by_span(spark, path).collect())) == [(first, first, 3), (first, last, 3), (last, last, 0)]


def test_value_scores_of_a_few_subscribers(spark):
    ensure_checkpoint_dir(spark)
    at = lambda day: datetime(2024, 5, day)
    orders = [("o1", "t1", at(1)), ("o1", "t1", at(1)), ("o2", "t1", at(9)), ("o3", "t2", at(2)), ("o4", "t3", at(3)), ("o5", "t4", None), ("o6", None, at(4))]
    people = [("t1", "s1"), ("t1", "s1"), ("t2", "s2"), ("t3", "s3"), ("t4", "s4"), (None, "s5"), ("t3", None)]
    lines = [("o1", 1.1, 0.2), ("o1", 1.1, 0.2), ("o2", None, 5.0), ("o3", 2.6, 0.0), ("o9", 9.0, 9.0)]
    got = plans.customer_value_scores(
        spark.createDataFrame(orders, ORDERS),
        spark.createDataFrame(people, "customer_trx_id string, subscriber_id string"),
        spark.createDataFrame(lines, "order_id string, price double, freight_value double"),
    )
    assert sorted(map(tuple, got.collect())) == [
        ("s1", at(9), 2, 2.6, 4, 4, 2), ("s2", at(2), 1, 2.6, 1, 1, 2), ("s3", at(3), 1, 0.0, 2, 1, 1),
    ]
