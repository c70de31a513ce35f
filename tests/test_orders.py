"""Order reports: compared with SQL, and on small rows made up for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.conftest import assert_matches_sql, data_set, rows_of
from wayfare import session
from wayfare.plans import orders

CASES = [
    (orders.category_sales_by_month_job, orders.CATEGORY_SALES_BY_MONTH_SQL),
    (orders.products_bought_together_job, orders.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (orders.draft_flight_audit_job, orders.DRAFT_FLIGHT_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_matches_sql(spark, data, job, sql):
    assert_matches_sql(job(spark, data_set(data)), data_set(data), sql)


def test_day_orders_name_what_differs(spark):
    schema = ("order_id long, order_amount decimal(12,2), advance_amount decimal(12,2), "
              "order_date date, customer_id long, agent_id long")
    day = dt.date(2019, 5, 1)
    reported = spark.createDataFrame([(1, D(10), None, day, 1, 1), (1, D(10), None, day, 1, 1),
                                      (2, D(10), None, day, 1, 1), (3, D(10), D(1), day, 1, 1)], schema)
    booked = spark.createDataFrame([(1, D(10), None, day, 1, 1), (2, D(11), D(0), day, 1, 1),
                                    (4, D(1), D(1), day, 1, 1)], schema)
    assert rows_of(orders.reconcile_day_orders(reported, booked)) == [
        (1, "match", ()), (2, "differs", ("order_amount", "advance_amount")), (3, "missing", ())]


def test_pairs_of_larger_tables_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    lines = spark.createDataFrame([(i // 4, i % 5) for i in range(200)], "l_orderkey long, l_partkey long")
    got = orders.products_bought_together(lines)
    assert got.rdd.getNumPartitions() > 20
    assert rows_of(got) == [(a, b, 30, 40, 40) for a in range(5) for b in range(a + 1, 5)]
