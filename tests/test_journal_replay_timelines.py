"""Adjustments, named stores, quarantine replays, seeded logs, saved offsets and orders over time. All records are made up."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.functions.json_fields import parse_object
from ledgerline.functions.time import iso_utc
from ledgerline.operators import timeline
from ledgerline.operators.conform import check_items, valid_items, valid_order_records
from ledgerline.operators.results import order_results
from ledgerline.plans import batch, stream
from ledgerline.plans.incremental import IncrementalResults
from ledgerline.plans.replay import Quarantine, _rejected, new_type_pairs, replay
from ledgerline.session import new_work_dir
from ledgerline.sources.offsets import records_since, save_offsets
from ledgerline.sources.shop import exact_cents, whole_number
from ledgerline.streaming.keyed_state import last_batch, process_by_key, read_store
from ledgerline.streaming.runner import run_foreach_batch
from tests import records as R

DAY = 24 * 60


def _folder(spark, **logs) -> str:
    folder = tempfile.mkdtemp(dir="/tmp", prefix="journal-")
    R.trusted_types(spark).write.parquet(os.path.join(folder, "trusted_types.parquet"))
    for name, rows in logs.items():
        R.log(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("tail", [',"x":2', "}", "]", "] x", " x", ' {"b":2}', ',{"b":2}', ",null", '],"y":[1', "]}", " // c"])
def test_text_after_a_json_object_is_refused(spark, tail):
    values = spark.createDataFrame([('{"a":[1]}' + tail,), (' \n{"a":[1]}\t',)], "value string")
    assert [r[0] for r in values.select(parse_object(F.col("value")).isNotNull()).collect()] == [False, True]


def test_far_dates_keep_their_microseconds(spark):
    texts = ["9999-12-31T23:59:59.999999Z", "2350-02-03T04:05:06.000007Z", "1901-12-13T20:45:52.123456Z"]
    times = spark.createDataFrame([(t,) for t in texts], "text string").select("text", iso_utc(F.to_timestamp("text")).alias("again"))
    assert all(r.text == r.again for r in times.collect())


def test_resumed_table_takes_a_file_dated_long_ago(spark):
    folder = _folder(spark, order_log=[R.order(1, "o1")], order_item_log=[R.item(1, "i1", "o1")])
    name = f"late-{os.path.basename(folder)}"
    stream.stream_order_totals(spark, folder, table=name)
    late = os.path.join(folder, "order_item_log-2.parquet")
    R.log(spark, [R.item(2, "i2", "o2")]).coalesce(1).write.parquet(late)
    for file in glob.glob(f"{late}/*.parquet"):
        os.utime(file, (1_500_000_000, 1_500_000_000))
    assert {r.order_id for r in stream.stream_order_totals(spark, folder, table=name).collect()} == {"o1", "o2"}


def test_printed_ids_may_hold_line_breaks(spark):
    folder = _folder(spark, order_log=[R.order(1, "a")], order_item_log=[R.item(1, "i1", "a\\nb")])
    printed = batch.print_order_results(spark, folder).collect()
    assert [r.order_id for r in printed] == ["a\nb"] and printed[0].line.startswith('a\nb, {"order":null')


# Journal and stores


def test_journal_of_new_changed_moved_and_repeated_items(spark):
    first = [
        R.item(1, "i1", "a", "2.00", "3"),
        R.item(2, "i2", "a", "1.00", "0"),
        R.item(3, "i1", "a", "2.50", "3"),
        R.item(3, "i1", "a", "2.50", "3"),
        R.record(R.ITEM_TOPIC, 0, 4, None, '{"orderItemId":"i1","orderId":"a","itemPrice":9,"itemQuantity":1}'),
    ]
    second = [
        R.item(3, "i1", "a", "2.50", "3"),  # a copy that lands again
        R.item(5, "i1", "b", "2.50", "4"),
        R.item(6, "i1", "b", "12.345", "4"),  # refused
        R.item(7, "i1", "b", "2.5", "4"),  # the same, written differently
        R.item(8, "i1", "b", "5.00", "2"),
        R.item(5, "i1", "z", "1.00", "1", partition=1),  # another partition's item
    ]
    found = stream.item_adjustment_journal(spark, _folder(spark, order_item_log=first, order_item_log_next=second))
    assert _rows(found.select("partition", "offset", "order_id", "amount", "quantity")) == [
        (0, 1, "a", Decimal("6.00"), 3),
        (0, 3, "a", Decimal("1.50"), 0),
        (0, 4, "a", Decimal("9.00"), 1),
        (0, 5, "a", Decimal("-7.50"), -3),
        (0, 5, "b", Decimal("10.00"), 4),
        (0, 8, "b", Decimal("0.00"), -2),
        (1, 5, "z", Decimal("1.00"), 1),
    ]


def test_map_store_survives_a_restart_and_can_be_read(spark):
    """Counts the words of each letter in a map; a word that comes a third time leaves it."""

    def count(key, rows, stores):
        for word in pd.concat(rows)["word"]:
            n = (stores["seen"].get((word,)) or (0,))[0] + 1
            if n == 3:
                del stores["seen"][(word,)]
            else:
                stores["seen"][(word,)] = (n,)
        return pd.DataFrame({"letter": [key[0]], "words": [len(list(stores["seen"].items()))]})

    root, got, ends = new_work_dir(spark, "words"), {}, []
    for words in (["ant", "asp", "bee"], ["ant", "bat"], ["ant"]):
        spark.createDataFrame([(w[0], w) for w in words], "letter string, word string").write.mode("append").parquet(f"{root}/in")
        events = spark.readStream.schema("letter string, word string").parquet(f"{root}/in")
        kept = process_by_key(events, "letter", count, {"seen": ("word string", "n long")}, "letter string, words long")
        run_foreach_batch(kept, lambda df, _: got.update({r.letter: r.words for r in df.collect()}), f"{root}/checkpoint")
        ends.append(last_batch(spark, f"{root}/checkpoint"))
    store = lambda at=None: _rows(read_store(spark, f"{root}/checkpoint", "seen", at).select("entry.word", "value.n"))
    assert got == {"a": 1, "b": 2}
    assert store() == [("asp", 1), ("bat", 1), ("bee", 1)]
    assert store(ends[1]) == [("ant", 2), ("asp", 1), ("bat", 1), ("bee", 1)]
    with pytest.raises(TypeError):
        process_by_key(events, "letter", None, {}, "letter string")


# Quarantine


def test_replay_merges_what_is_trusted_now_and_only_once(spark):
    orders = R.log(spark, [R.order(1, "a", "complete", type_id="old.Order"), R.order(2, "a"), R.order(3, "b", "odd")])
    items = R.log(spark, [R.item(1, "i1", "a"), R.item(2, "i2", "a", type_id="old.Item"), R.item(3, "i3", "b", type_id="old.Item"), R.item(4, "i4", "b", type_id=None)])
    trusted, root = R.trusted_types(spark), new_work_dir(spark, "replay")
    results, quarantine = IncrementalResults(spark, f"{root}/results"), Quarantine(spark, f"{root}/quarantine")
    results.merge(orders, items, trusted)
    quarantine.replace(orders, items, trusted)
    assert quarantine.read().count() == 5
    more = trusted.union(new_type_pairs(quarantine.read(), trusted))
    for _ in range(2):
        got = replay(quarantine, results, more)
        assert _rows(got) == _rows(order_results(valid_items(items, more), valid_order_records(orders, more)))
        assert {(r.order_id, r.status, r.item_count) for r in got.collect()} == {("a", "pending", 2), ("b", None, 1)}
        assert _rows(quarantine.read().select("log", "offset", "reason")) == [("items", 4, "bad_type"), ("orders", 3, "bad_status")]


# Seeded logs and offsets


def test_shop_tables_become_logs(spark):
    amounts = [1.005, 2.675, -0.125, 1e7, 1e30, float("nan"), None]
    cents = spark.createDataFrame([(a,) for a in amounts], "a double").select(exact_cents(F.col("a")))
    assert [r[0] for r in cents.collect()] == ["1.01", "2.68", "-0.13", "10000000.00", None, None, None]
    counts = spark.createDataFrame([(3.0,), (2.5,), (None,), (float("nan"),)], "q double").select(whole_number(F.col("q")))
    assert [r[0] for r in counts.collect()] == ["3", '"2.5"', "null", '"NaN"']
    folder = _folder(spark, order_log=[], order_item_log=[])
    spark.createDataFrame([(1,), (2,)], "o_orderkey long").write.parquet(f"{folder}/orders.parquet")
    lines = [(1, 1.005, 2.0), (1, 1.005, 2.0), (1, None, 1.0), (1, 5.0, 1.5), (9, 3.0, None)]
    spark.createDataFrame(lines, "l_orderkey long, l_extendedprice double, l_quantity double").write.parquet(f"{folder}/lineitem.parquet")
    found = batch.results_from_shop_tables(spark, folder).select("order_id", "status", "item_count", "total_amount")
    assert _rows(found) == [("1", "pending", 2, Decimal("4.04")), ("9", None, 1, Decimal("0.00"))]


def test_reader_goes_on_from_saved_offsets(spark):
    path = new_work_dir(spark, "offsets")
    first = R.log(spark, [R.item(5, "i1", "a"), R.item(9, "i2", "a", price='"bad"'), R.item(3, "i3", "a", partition=1)])
    offsets = save_offsets(first, f"{path}/saved")
    later = [R.item(10, "i4", "a", minutes=-DAY), R.item(4, "i5", "a", partition=1), R.item(0, "i6", "a", partition=2)]
    first.union(R.log(spark, later)).write.parquet(f"{path}/log")
    log = spark.read.parquet(f"{path}/log")
    since = records_since(log, offsets)
    assert _rows(since.select("partition", "offset")) == [(0, 10), (1, 4), (2, 0)]
    assert "GreaterThanOrEqual(offset,10)" in since._jdf.queryExecution().toString()
    assert records_since(log, save_offsets(log, f"{path}/again")).count() == 0


# Orders over time


def test_status_counts_by_offset_among_records_up_to_a_time(spark):
    trusted = R.trusted_types(spark)
    orders = R.log(spark, [R.order(1, "a", minutes=10), R.order(3, "a", "complete", minutes=20), R.order(2, "a", minutes=30), R.order(4, "a", None, minutes=2 * DAY)])
    items = R.log(spark, [R.item(i, f"i{i}", "a", minutes=m) for i, m in enumerate([5, 10, 25, 40, 3 * DAY])] + [R.item(9, "x", "b", minutes=DAY)])
    valid, records = valid_items(items, trusted), valid_order_records(orders, trusted)
    found = timeline.items_with_order_versions(valid, records)
    assert _rows(found.select("offset", "status")) == [(0, None), (1, "pending"), (2, "complete"), (3, "complete"), (4, None), (9, None)]
    price, day = Decimal("21.00"), lambda n: dt.date(2026, 3, 2) + dt.timedelta(n)
    assert _rows(timeline.daily_backlog(valid, records)) == [
        (day(0), "complete", 1, 4, 4 * price),
        (day(1), "complete", 1, 4, 4 * price),
        (day(1), None, 1, 1, price),
        (day(2), None, 2, 5, 5 * price),
        (day(3), None, 2, 6, 6 * price),
    ]


def test_quarantine_takes_whole_envelopes_without_reading_the_log_again(spark):
    log = R.log(spark, [R.item(0, "i", "a"), R.item(1, "j", "a", type_id="other"), R.item(1, "j", "a", type_id="other")])
    held = _rejected(check_items(log, R.trusted_types(spark), ("timestampType", "headers")), "items")
    assert _rows(held) == [("items", *log.where("offset = 1").first(), "bad_type")]
    joins = [line for line in held._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert not [line for line in joins if "offset#" in line]
