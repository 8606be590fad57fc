"""Merging slices into a result table, functions per key with stores, and item-to-order joins."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from ledgerline.operators.approx import heavy_hitters
from ledgerline.plans import stream
from ledgerline.plans.incremental import IncrementalResults
from ledgerline.session import new_work_dir
from ledgerline.streaming.joins import item_order_pairs
from ledgerline.streaming.keyed_state import process_by_key
from ledgerline.streaming.runner import PARTITIONS, run_foreach_batch
from tests import records as R


def _files(folder: str) -> dict[str, int]:
    found = [os.path.join(base, f) for base, _, files in os.walk(folder.removeprefix("file:")) for f in files]
    return {f: os.stat(f).st_mtime_ns for f in found}


def test_merge_writes_touched_orders_only_and_once(spark):
    trusted = R.trusted_types(spark)
    root = new_work_dir(spark, "merges")
    table = IncrementalResults(spark, root)
    table.merge(
        R.log(spark, [R.order(0, "a"), R.order(1, "b")]),
        R.log(spark, [R.item(0, "i0", "a", "1.00", "1"), R.item(1, "i1", "b", "2.00", "1")]),
        trusted,
    )
    before = _files(root)
    orders = R.log(spark, [R.order(1, "b"), R.order(2, "b", "complete")])
    items = R.log(spark, [R.item(1, "i1", "b", "2.00", "1"), R.item(2, "i2", "b", "3.00", "2")])
    for _ in range(2):
        got = {r.order_id: (r.status, r.item_count, str(r.total_amount)) for r in table.merge(orders, items, trusted).collect()}
        assert got == {"a": ("pending", 1, "1.00"), "b": ("complete", 2, "8.00")}
    after = _files(root)
    assert {f: after[f] for f in before} == before
    batches = spark.read.parquet(f"{root}/results/batches").groupBy("order_id").count()
    assert {tuple(r) for r in batches.collect()} == {("a", 1), ("b", 2)}


def test_function_with_two_stores_survives_a_restart(spark):
    """Keeps the longest word of each letter, and a store that every second word empties."""

    def longest(key, rows, stores):
        for batch in rows:
            for word in batch["word"]:
                if stores["best"] is None or len(word) > len(stores["best"][0]):
                    stores["best"] = (word,)
                stores["odd"] = None if stores["odd"] else (word,)
        odd = stores["odd"][0] if stores["odd"] else None
        return pd.DataFrame({"letter": [key[0]], "best": [stores["best"][0]], "odd": [odd]})

    root = new_work_dir(spark, "words")
    got = {}
    for words in (["ant", "bee"], ["asp"], ["adder", "bat"]):
        spark.createDataFrame([(w[0], w) for w in words], "letter string, word string").write.mode("append").parquet(f"{root}/in")
        events = spark.readStream.schema("letter string, word string").parquet(f"{root}/in")
        kept = process_by_key(events, "letter", longest, {"best": "word string", "odd": "word string"}, "letter string, best string, odd string")
        run_foreach_batch(kept, lambda df, _: got.update({r.letter: (r.best, r.odd) for r in df.collect()}), f"{root}/checkpoint")
    assert got == {"a": ("adder", "adder"), "b": ("bee", None)}


def test_streams_leave_the_session_as_it_was(spark):
    before = spark.conf.getAll
    folder = _landed(spark)
    stream.stream_order_totals(spark, folder)
    assert spark.conf.getAll == before
    spark.conf.unset(PARTITIONS)
    try:
        without = spark.conf.getAll
        stream.stream_order_totals(spark, folder)
        assert spark.conf.getAll == without
    finally:
        spark.conf.set(PARTITIONS, before[PARTITIONS])


def _landed(spark) -> str:
    """Item i0 belongs to an order completed after half an hour, i1 to a deleted one, i2 to none."""
    folder = tempfile.mkdtemp(dir="/tmp", prefix="joins-")
    orders = [R.order(0, "a"), R.order(1, "a", "complete", minutes=30), R.order(2, "b"), R.order(3, "b", None, minutes=5)]
    items = [R.item(0, "i0", "a", minutes=-40), R.item(1, "i1", "b"), R.item(2, "i2", "c"), R.item(2, "i2", "c")]
    R.log(spark, orders).write.parquet(f"{folder}/order_log.parquet")
    R.log(spark, items).write.parquet(f"{folder}/order_item_log.parquet")
    R.trusted_types(spark).write.parquet(f"{folder}/trusted_types.parquet")
    return folder


def test_items_meet_the_order_table(spark):
    got = stream.join_items_order_table(spark, _landed(spark)).collect()
    assert sorted((r.orderItemId, r.status) for r in got if r.status) == [("i0", "complete")]
    assert sorted(r.orderItemId for r in got) == ["i0", "i1", "i2"]


def test_items_meet_order_records_within_an_hour(spark):
    got = stream.join_item_order_streams(spark, _landed(spark)).collect()
    assert sorted((r.orderItemId, r.status, r.order_offset) for r in got) == [("i0", "pending", 0), ("i1", "pending", 2)]


def test_order_stores_and_readable_state(spark):
    folder = _landed(spark)
    kept = {r.order_id: (r.items_seen, r.last_status) for r in stream.process_keyed_state(spark, folder).collect()}
    assert kept == {"a": (1, "complete"), "b": (1, None), "c": (1, None)}
    state = {r.order_id: (r.item_count, r.quantity, str(r.total_amount)) for r in stream.read_state(spark, folder).collect()}
    assert state == dict.fromkeys("abc", (1, 2, "21.00"))


def test_heavy_hitters_in_one_pass(spark):
    keys = spark.range(100_000).selectExpr("if(id % 10 = 0, 'hot', if(id % 50 = 1, 'warm', cast(id as string))) as k")
    found = heavy_hitters(keys, "k", 0.01)
    got = {r.k: r.est_items for r in found.collect()}
    assert got.keys() == {"hot", "warm"}
    assert abs(got["hot"] - 10_000) <= 40 and abs(got["warm"] - 2_000) <= 40
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1


def test_pairs_of_one_order_are_spread_and_keep_their_bound(spark):
    """Made-up records of one order; times are tenths of seconds."""
    at = "timestamp_millis(id * 100) AS timestamp"
    items = spark.range(-300, 300, 7).selectExpr("0 AS partition", "id AS offset", "'a' AS orderId", "'i' AS orderItemId", at)
    orders = spark.range(-300, 300, 11).selectExpr("0 AS partition", "id AS offset", "'a' AS order_id", "'pending' AS status", "false AS is_delete", at)
    for bound in (0, 3):
        pairs = item_order_pairs(items, orders.hint("shuffle_hash"), bound)
        got = sorted((r.item_offset, r.order_offset) for r in pairs.collect())
        assert got == [(i, o) for i in range(-300, 300, 7) for o in range(-300, 300, 11) if abs(i - o) <= bound * 10]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert pairs.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
