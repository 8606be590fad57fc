"""Corrected items merged into stored results, and items that wait for their order. All records are made up."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators.conform import landed_items, valid_items, valid_order_records
from ledgerline.operators.reports import dedupe_item_records
from ledgerline.operators.results import order_results
from ledgerline.plans import stream
from ledgerline.plans.corrections import CorrectedResults
from ledgerline.session import new_work_dir
from ledgerline.sources.logs import LogTables, read_log, table_path
from tests import records as R


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_corrections_report_created_emptied_and_changed_orders(spark):
    trusted = R.trusted_types(spark)
    orders = valid_order_records(R.log(spark, [R.order(1, "a"), R.order(2, "b", "complete"), R.order(3, "c"), R.order(4, "c", None)]), trusted)
    first = [R.item(1, "i1", "a", "2.00", "1"), R.item(2, "i2", "b", "3.00", "1"), R.item(3, "i3", "d", "12.5", "1"), R.item(9, "i4", "a", "1.00", "1", partition=1)]
    second = [
        R.item(4, "i2", "c", "3.00", "1"),  # moves, and leaves its order empty
        R.item(5, "i3", "d", "12.50", "1"),  # the same, written differently
        R.item(6, "i1", "a", "2.50", "2"),
        R.item(7, "i4", "a", "7.00", "1"),  # behind the stored record, which has a higher partition
        R.item(8, "i1", "a", "bad", "2"),
    ]
    table = CorrectedResults(spark, new_work_dir(spark, "corrections"))
    assert {r.change for r in table.merge(R.log(spark, first), orders, trusted).collect()} == {"created"}
    d = Decimal
    assert _rows(table.merge(R.log(spark, second), orders, trusted)) == [
        ("a", "changed", "pending", 2, 2, d("3.00"), d("6.00")),
        ("b", "emptied", "complete", 1, 0, d("3.00"), d("0.00")),
        ("c", "created", None, 0, 1, d("0.00"), d("3.00")),
    ]
    stored = _rows(table.read())
    assert [r[0] for r in stored] == ["a", "c", "d"]
    assert table.merge(R.log(spark, second), orders, trusted).isEmpty() and _rows(table.read()) == stored


def test_corrected_table_equals_one_computed_anew(spark, odd_dir):
    t = LogTables.load(spark, odd_dir)
    later = read_log(spark, table_path(odd_dir, "order_item_log_next"))
    orders = valid_order_records(t.orders, t.trusted)
    whole = lambda log: order_results(dedupe_item_records(valid_items(log, t.trusted)), orders)
    table = CorrectedResults(spark, new_work_dir(spark, "corrections"))
    table.merge(t.items, orders, t.trusted)
    before, after = whole(t.items), whole(t.items.unionByName(later))
    assert _rows(table.read()) == _rows(before)
    changes = table.merge(later, orders, t.trusted)
    assert _rows(table.read()) == _rows(after)
    differ = before.select("order_id", F.col("items").alias("old")).join(after.select("order_id", "items"), "order_id", "full")
    assert _rows(changes.select("order_id")) == _rows(differ.where(~F.col("old").eqNullSafe(F.col("items"))).select("order_id")) != []


def test_items_wait_for_their_order_across_restarts(spark):
    folder = tempfile.mkdtemp(dir="/tmp", prefix="waiting-")
    R.trusted_types(spark).write.parquet(f"{folder}/trusted_types.parquet")
    landings = [
        ("order_item_log", [R.item(1, "i1", "a"), R.item(1, "i1", "a"), R.item(2, "i2", "b"), R.item(3, "i3", "c")]),
        ("order_log", [R.order(1, "a"), R.order(2, "c", None)]),
        ("order_item_log-2", [R.item(1, "i1", "a"), R.item(4, "i1", "a"), R.item(5, "i5", "b")]),
        ("order_log-2", [R.order(3, "a", None), R.order(4, "b")]),
        ("order_item_log-3", [R.item(6, "i6", "a"), R.item(7, "i7", "A")]),
    ]
    waits = []
    for number, (name, rows) in enumerate(landings):
        R.log(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        if number:
            found = stream.hold_items_for_order(spark, folder, table=os.path.basename(folder)).select("offset", "released").collect()
            assert len({r.offset for r in found}) == len(found)
            waits.append((len(found), sorted(r.offset for r in found if not r.released)))
    assert waits == [(3, [2, 3]), (5, [2, 3, 5]), (5, [3]), (7, [3, 7])]


def test_copies_neither_change_a_merge_nor_move_twice(spark):
    trusted = R.trusted_types(spark)
    items = R.log(spark, [R.item(1, "i", "a", "2.00", "1"), R.item(2, "i", "b", "3.00", "1"), R.item(2, "i", "b", "3.00", "1")])
    landed = dedupe_item_records(landed_items(items, trusted))
    moved = [line for line in landed._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning(" in line]
    assert any("orderItemId" in line for line in moved) and not any("offset#" in line for line in moved)
    assert _rows(landed) == _rows(dedupe_item_records(valid_items(items, trusted))) != []
