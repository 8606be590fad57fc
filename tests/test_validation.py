"""Validation of raw records: each gets a typed entity or one reject reason."""

from __future__ import annotations

import pytest

from ledgerline.operators import conform
from ledgerline.plans import batch
from tests import records as R
from tests.oracle import assert_same


def _reasons(df, key="offset"):
    return {r[key]: r["reason"] for r in df.collect()}


def test_item_rules_first_failure_wins(spark):
    rows = [
        R.item(0, "i0", "A"),
        R.item(1, "i1", "A", qty=None),
        R.item(2, "i2", "A", price="1.005"),
        R.item(3, "i3", "A", price='"1.00"'),
        R.item(4, "i4", "A", qty="2.5"),
        R.item(5, "i5", "A", qty='"3"'),
        R.item(6, "i6", "A", qty="true"),
        R.item(7, "i7", "A", qty="3000000000"),
        R.record(R.ITEM_TOPIC, 0, 8, "i8", '{"orderItemId":"i8","itemPrice":1.00}'),
        R.record(R.ITEM_TOPIC, 0, 9, "i9", None),
        R.record(R.ITEM_TOPIC, 0, 10, "i10", ""),
        R.record(R.ITEM_TOPIC, 0, 11, "i11", '{"orderItemId":"i11"'),
        R.record(R.ITEM_TOPIC, 0, 12, "i12", "[1,2]"),
        R.item(13, "i13", "A", type_id=None),
        R.item(14, "i14", "A", type_id=R.ORDER_TYPE),
        R.item(15, "i15", "A", type_id="shop.model.Unknown"),
        R.item(16, "i16", "A", price="12.5", qty="null"),
        R.item(17, "i17", "A", price="7"),
        R.item(18, "i18", "A", price="12345678901234567.00"),
        R.record(R.ITEM_TOPIC, 0, 19, "i19", '{"orderItemId":"i19","orderId":5,"itemPrice":1.00}'),
        R.record(R.ITEM_TOPIC, 0, 20, None, '{"orderItemId":"i20","orderId":"A","itemPrice":1.00,"x":{"y":[1]}}'),
        R.item(21, "i21", "A", price="1.5e2"),
        R.item(22, "i22", "A", qty="3.0"),
    ]
    got = conform.conform_order_items(R.log(spark, rows), R.trusted_types(spark))
    reasons = _reasons(got)
    assert reasons == {
        0: None, 1: None, 2: "bad_price", 3: "bad_price", 4: "bad_quantity", 5: "bad_quantity",
        6: "bad_quantity", 7: "bad_quantity", 8: "missing_field", 9: "null_value", 10: "malformed",
        11: "malformed", 12: "malformed", 13: "bad_type", 14: "bad_type", 15: "bad_type", 16: None,
        17: None, 18: "bad_price", 19: "missing_field", 20: None, 21: None, 22: "bad_quantity",
    }
    typed = {r["offset"]: r for r in got.collect()}
    assert typed[1]["itemQuantity"] == 0
    assert str(typed[16]["itemPrice"]) == "12.50" and typed[16]["itemQuantity"] == 0
    assert str(typed[17]["itemPrice"]) == "7.00"
    assert str(typed[21]["itemPrice"]) == "150.00"
    assert typed[2]["orderItemId"] is None


def test_order_rules(spark):
    rows = [
        R.order(0, "A"),
        R.order(1, "A", status="shipped"),
        R.order(2, "A", status="PENDING"),
        R.order(3, "A", status=" pending"),
        R.record(R.ORDER_TOPIC, 0, 4, "A", '{"orderId":"A","status":"pending","x":1}'),
        R.order(5, "A", status=None),
        R.order(6, "A", status=None, type_id=None),
        R.record(R.ORDER_TOPIC, 0, 7, None, '{"orderId":"B","status":"pending"}'),
        R.record(R.ORDER_TOPIC, 0, 8, "C", "{bad"),
        R.record(R.ORDER_TOPIC, 0, 9, "C", '{"status":"pending"}'),
        R.record(R.ORDER_TOPIC, 0, 10, "C", '{"orderId":"C","status":null}'),
        R.order(11, "C", type_id=R.ITEM_TYPE),
        R.record(R.ORDER_TOPIC, 0, 12, "C", '{"orderId":"C","status":"complete"}', headers=[
            ("__TypeId__", b"shop.model.Unknown"), ("trace-id", b"1"), ("__TypeId__", R.ORDER_TYPE.encode())]),
    ]
    got = conform.conform_orders(R.log(spark, rows), R.trusted_types(spark))
    reasons = _reasons(got)
    assert reasons == {
        0: None, 1: "bad_status", 2: "bad_status", 3: "bad_status", 4: None, 5: None, 6: None,
        7: "no_key", 8: "malformed", 9: "no_order_id", 10: "bad_status", 11: "bad_type", 12: None,
    }
    deletes = {r["offset"] for r in got.collect() if r["is_delete"]}
    assert deletes == {5, 6}


def test_copies_count_once(spark):
    rows = [R.item(0, "i0", "A"), R.item(0, "i0", "A"), R.item(1, "i0", "A")]
    got = conform.conform_order_items(R.log(spark, rows), R.trusted_types(spark))
    assert got.count() == 2


@pytest.mark.parametrize(
    "job,sql",
    [
        (batch.conform_order_items, conform.CONFORM_ORDER_ITEMS_SQL),
        (batch.conform_orders, conform.CONFORM_ORDERS_SQL),
        (batch.quarantine_rejects, conform.QUARANTINE_REJECTS_SQL),
    ],
)
def test_matches_reference_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


def test_odd_tables(spark, odd_dir):
    assert assert_same(batch.conform_order_items(spark, odd_dir), odd_dir, conform.CONFORM_ORDER_ITEMS_SQL) > 0
    assert assert_same(batch.conform_orders(spark, odd_dir), odd_dir, conform.CONFORM_ORDERS_SQL) > 0


def test_strict_mode_fails_naming_a_record(spark, sf0001):
    with pytest.raises(Exception, match=r"rejected record topic=shop\.order-items partition=\d+ offset=\d+ reason="):
        batch.strict_decode_items(spark, sf0001).collect()


def test_strict_mode_passes_clean_input(spark):
    rows = [R.item(0, "i0", "A"), R.item(1, "i1", "A")]
    from ledgerline.operators.conform import strict_items

    assert strict_items(R.log(spark, rows), R.trusted_types(spark)).count() == 2
