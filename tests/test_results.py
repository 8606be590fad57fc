"""Per-order results, totals, lists and the order table against reference SQL."""

from __future__ import annotations

import pytest

from ledgerline.operators import results
from ledgerline.plans import batch
from tests import records as R
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (batch.order_results, results.ORDER_RESULTS_SQL),
        (batch.aggregate_items, results.AGGREGATE_ITEMS_SQL),
        (batch.order_totals, results.ORDER_TOTALS_SQL),
        (batch.order_item_lists, results.ORDER_ITEM_LISTS_SQL),
        (batch.current_orders, results.CURRENT_ORDERS_SQL),
    ],
)
def test_matches_reference_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


def test_flagship_on_odd_tables(spark, odd_dir):
    assert assert_same(batch.order_results(spark, odd_dir), odd_dir, results.ORDER_RESULTS_SQL) > 0


def test_golden_orders(spark):
    """Item before its order, a status change, a default quantity, a delete."""
    orders = [
        R.order(0, "B"),
        R.order(1, "A"),
        R.order(2, "D"),
        R.order(3, "A", status="complete"),
        R.order(4, "D", status=None),
    ]
    items = [
        R.item(0, "i1", "A", "10.50", "2"),
        R.item(1, "i3", "C", "5.00", "1"),
        R.item(2, "i2", "A", "0.10", "3"),
        R.item(3, "i4", "D", "99.99", "4"),
        R.item(4, "i5", "A", "7.00", None),
    ]
    out = results.order_results(
        _valid_items(spark, items), _valid_orders(spark, orders)
    )
    got = {r["order_id"]: (r["status"], [i["orderItemId"] for i in r["items"]], str(r["total_amount"])) for r in out.collect()}
    assert got == {
        "A": ("complete", ["i1", "i2", "i5"], "21.30"),
        "C": (None, ["i3"], "5.00"),
        "D": (None, ["i4"], "399.96"),
    }


def _valid_items(spark, rows):
    from ledgerline.operators.conform import valid_items

    return valid_items(R.log(spark, rows), R.trusted_types(spark))


def _valid_orders(spark, rows):
    from ledgerline.operators.conform import valid_order_records

    return valid_order_records(R.log(spark, rows), R.trusted_types(spark))


def test_flagship_plan_stays_in_the_jvm(spark, sf001):
    plan = batch.order_results_frame(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan
