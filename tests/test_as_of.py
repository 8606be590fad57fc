"""Lookups answered as of the time they were asked."""

from __future__ import annotations

import datetime as dt

from ledgerline.operators.as_of import results_as_of
from ledgerline.operators.conform import valid_items, valid_order_records
from tests import records as R


def test_status_follows_offsets_and_items_follow_time(spark):
    trusted = R.trusted_types(spark)
    # Offset 2 carries an older time than offset 1, and offset 3 deletes the order.
    orders = [R.order(0, "a"), R.order(1, "a", minutes=90), R.order(2, "a", "complete", minutes=80), R.order(3, "a", None, minutes=300)]
    items = [R.item(0, "i", "a", "1.00", "1", minutes=10), R.item(0, "i", "a", "1.00", "1", minutes=10), R.item(1, "j", "a", "2.00", "1", minutes=200)]
    asked = [("a", 9), ("a", 10), ("a", 90), ("a", 200), ("a", 300), ("b", 300), (None, 300), ("a", None)]
    rows = [(i, o, None if m is None else R.BASE_TIME + dt.timedelta(minutes=m)) for i, (o, m) in enumerate(asked)]
    requests = spark.createDataFrame(rows, "request_id long, order_id string, requested_at timestamp")
    got = results_as_of(requests, valid_items(R.log(spark, items), trusted), valid_order_records(R.log(spark, orders), trusted))
    assert sorted((r.request_id, r.status, r.item_count, str(r.total_amount)) for r in got.collect()) == [
        (1, "pending", 1, "1.00"),
        (2, "complete", 1, "1.00"),
        (3, "complete", 2, "3.00"),
        (4, None, 2, "3.00"),
    ]
