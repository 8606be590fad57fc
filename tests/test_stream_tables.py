"""Streams lose no record, resume by table name, and read logs stored as folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.time import iso_utc
from ledgerline.operators.conform import check_items, check_orders, valid_items, valid_order_records
from ledgerline.operators.results import order_results
from ledgerline.plans import batch, stream
from ledgerline.plans.store import ResultStore
from tests import records as R

DAY = 24 * 60


def _folder(spark, trusted=None) -> str:
    folder = tempfile.mkdtemp(dir="/tmp", prefix="stream-tables-")
    (trusted or R.trusted_types(spark)).write.parquet(os.path.join(folder, "trusted_types.parquet"))
    return folder


def _land(spark, folder, name, rows) -> None:
    R.log(spark, rows).repartition(2).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_week_of_partitions_with_restarts_equals_batch(spark):
    """Partition by partition, each as old as a week, with a restart before each."""
    folder = _folder(spark)
    orders = [R.order(i, f"o{i}", minutes=i * DAY) for i in range(7)]
    items = [R.item(i, f"i{p}-{i}", f"o{i}", partition=p, minutes=i * DAY) for p in range(3) for i in range(7)]
    _land(spark, folder, "order_log", orders)
    for part in range(3):
        landing = [r for r in items if r[3] == part]
        _land(spark, folder, "order_item_log" if part == 0 else f"order_item_log-{part}", [*landing, items[0]])
        got = stream.stream_order_results(spark, folder, table="week")
    trusted = R.trusted_types(spark)
    expected = order_results(valid_items(R.log(spark, items), trusted), valid_order_records(R.log(spark, orders), trusted))
    assert _rows(got) == _rows(expected)
    assert {r.item_count for r in got.collect()} == {3}


def test_repeated_batch_changes_nothing(spark):
    store = ResultStore.create(spark, "repeat", schema_ddl="id string, n int")
    store.write_batch(spark.createDataFrame([("a", 1)], "id string, n int"), 0)
    store.write_batch(spark.createDataFrame([("a", 2)], "id string, n int"), 0)
    assert _rows(store.read()) == [("a", 1)]


def test_reason_counts_equal_batch(spark, sf0001):
    got = stream.stream_reject_reason_counts(spark, sf0001)
    want = batch.reject_reason_counts(spark, sf0001)
    assert _rows(got.select(*want.columns)) == _rows(want)


# Deliberately malformed values, made up for the test.
@pytest.mark.parametrize("tail", [" trailing", "}", '{"a":1}', ",1", " 2"])
def test_text_after_the_object_is_malformed(spark, tail):
    trusted = R.trusted_types(spark)
    item, order = list(R.item(0, "i", "o")), list(R.order(0, "o"))
    item[1] += tail.encode()
    order[1] += tail.encode()
    assert check_items(R.log(spark, [tuple(item)]), trusted).first().reason == "malformed"
    assert check_orders(R.log(spark, [tuple(order)]), trusted).first().reason == "malformed"


def test_twenty_thousand_allowed_types(spark):
    many = spark.range(20_000).select(
        F.concat(F.lit("type"), F.col("id")).alias("type_id"), F.lit("order_item").alias("entity"), F.lit(R.ITEM_TOPIC).alias("topic")
    )
    folder = _folder(spark, R.trusted_types(spark).union(many))
    _land(spark, folder, "order_log", [R.order(0, "a")])
    _land(spark, folder, "order_item_log", [R.item(0, "i", "a", type_id="type19999"), R.item(1, "j", "a", type_id="type20000")])
    assert [(r.key, r.type_id) for r in batch.encode_json_records(spark, folder).collect()] == [("a", R.RESULT_TYPE)]
    assert [r.reason for r in batch.quarantine_rejects(spark, folder).collect()] == ["bad_type"]


def test_utc_text_in_a_session_with_daylight_saving(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = spark.sql("select timestamp'2026-11-01 06:30:00.000001 UTC' as t").select(iso_utc(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert text == "2026-11-01T06:30:00.000001Z"


def test_strict_decoding_fails_before_any_row(spark):
    folder = _folder(spark)
    _land(spark, folder, "order_item_log", [R.item(0, "i", "a"), R.item(1, "j", "a", price="1.234")])
    _land(spark, folder, "order_log", [R.order(0, "a")])
    with pytest.raises(ValueError, match="offset=1 reason=bad_price"):
        batch.strict_decode_items(spark, folder).limit(1)


def test_item_history_marks_changes(spark):
    folder = _folder(spark)
    _land(spark, folder, "order_item_log", [R.item(0, "i", "a", "12.5"), R.item(1, "i", "a", "12.50"), R.item(2, "i", "a", "2.00")])
    _land(spark, folder, "order_item_log_next", [R.item(3, "i", "b", "2.00"), R.item(4, "i", "b", "2.00", None)])
    _land(spark, folder, "order_log", [R.order(0, "a")])
    history = batch.order_item_history(spark, folder).orderBy("version")
    assert [r.change for r in history.collect()] == ["first", "resent", "changed", "changed", "changed"]
