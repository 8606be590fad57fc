"""Streaming jobs: final updates equal the batch results, whatever the cuts."""

from __future__ import annotations

import os
import tempfile

from ledgerline.operators.conform import valid_items, valid_order_records
from ledgerline.operators.results import order_results
from ledgerline.plans import stream
from ledgerline.plans.store import ResultStore
from ledgerline.sources.logs import LogTables
from tests import records as R


def _stage(spark, folder, name, rows):
    """Write one batch of records as a new file of log ``name``."""
    R.log(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_staging"))
    staged = [f for f in os.listdir(os.path.join(folder, "_staging")) if f.endswith(".parquet")]
    n = len([f for f in os.listdir(folder) if f.startswith(name)])
    os.rename(os.path.join(folder, "_staging", staged[0]), os.path.join(folder, f"{name}-{n:03d}.parquet"))


GOLDEN = [
    ([R.order(0, "B")], [R.item(0, "i1", "A", "10.50", "2"), R.item(1, "i3", "C", "5.00", "1")]),
    ([R.order(1, "A"), R.order(2, "D")], [R.item(2, "i2", "A", "0.10", "3"), R.item(3, "i4", "D", "99.99", "4")]),
    ([R.order(3, "A", status="complete"), R.order(4, "D", status=None)], [R.item(4, "i5", "A", "7.00", None)]),
]


def test_golden_stream_with_restarts(spark):
    folder = tempfile.mkdtemp(dir="/tmp", prefix="golden-stream-")
    R.trusted_types(spark).write.parquet(os.path.join(folder, "trusted_types.parquet"))
    store = ResultStore.create(spark, "golden")
    checkpoint = f"{store.root}/checkpoint"
    seen = []
    for orders, items in GOLDEN:
        _stage(spark, folder, "order_log", orders)
        _stage(spark, folder, "order_item_log", items)
        # A new query each batch: it resumes from the checkpoint.
        t = LogTables.load_streams(spark, folder)
        stream.keep_in_store(stream.order_result_stream(t), store, checkpoint)
        seen.append({r["order_id"]: (r["status"], str(r["total_amount"])) for r in store.read().collect()})
    assert seen[0] == {"A": (None, "21.00"), "C": (None, "5.00")}
    assert seen[1]["A"] == ("pending", "21.30") and seen[1]["D"] == ("pending", "399.96")
    assert seen[2] == {"A": ("complete", "21.30"), "C": (None, "5.00"), "D": (None, "399.96")}

    # Replaying the last batch again changes nothing.
    last = store.read().collect()
    store.write_batch(spark.createDataFrame(last, store.read().schema), 2)
    assert sorted(map(tuple, store.read().collect())) == sorted(map(tuple, last))


def test_stream_equals_batch_for_any_cut(spark):
    orders = [R.order(i, f"o{i % 5}", status=["pending", "complete", None][i % 3], minutes=i) for i in range(12)]
    items = [R.item(i, f"i{i}", f"o{i % 6}", f"{i}.25", str(i % 4), minutes=i) for i in range(20)]
    items.append(items[3])  # an exact copy of a record
    expected = order_results(
        valid_items(R.log(spark, items), R.trusted_types(spark)),
        valid_order_records(R.log(spark, orders), R.trusted_types(spark)),
    )
    for batches in (3, 1):
        folder = tempfile.mkdtemp(dir="/tmp", prefix="cut-stream-")
        R.trusted_types(spark).write.parquet(os.path.join(folder, "trusted_types.parquet"))
        for b in range(batches):
            _stage(spark, folder, "order_log", orders[b::batches])
            _stage(spark, folder, "order_item_log", items[b::batches])
        t = LogTables.load_streams(spark, folder, max_files=1)
        store = ResultStore.create(spark, "cut")
        stream.keep_in_store(stream.order_result_stream(t), store)
        got = sorted(map(tuple, store.read().collect()))
        assert got == sorted(map(tuple, expected.collect()))
