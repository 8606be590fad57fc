"""Streams remember the records they have seen in a few bits each. All records are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir
from ledgerline.sources.logs import scan_topic
from ledgerline.streaming.keyed_state import read_store
from ledgerline.streaming.runner import run_foreach_batch, run_to_files
from ledgerline.streaming.seen import BLOCK, first_records
from tests import records as R

DDL = "topic string, partition int, offset long, amount decimal(18,2), n long, at timestamp, note string, raw binary, flag boolean"


def _land(rows, path):
    rows.write.mode("append").parquet(path)


def test_late_copies_count_once_and_cost_a_few_bits(spark):
    """Four landings, the last one a copy of them all, with a restart before each."""
    root, n = new_work_dir(spark, "seen"), 5 * BLOCK
    record = [F.lit("t").alias("topic"), (F.col("id") % 2).cast("int").alias("partition"), F.floor(F.col("id") / 2).alias("offset")]
    every = spark.range(2 * n).where("id % 7 != 3").select(*record)  # some offsets are missing
    totals = {}
    for turn in range(4):
        _land(every if turn == 3 else every.where(F.col("offset") % 3 == turn), f"{root}/in")
        counted = first_records(spark.readStream.schema(every.schema).parquet(f"{root}/in")).groupBy("partition").count()
        run_foreach_batch(counted, lambda df, _: totals.update(dict(df.collect())), f"{root}/checkpoint")
    assert sum(totals.values()) == every.count()
    operators = spark.read.format("state-metadata").load(f"{root}/checkpoint")
    seen = operators.where("operatorName like 'transformWithState%'").select("operatorId").first()[0]
    state = spark.read.format("statestore").option("operatorId", seen).option("stateVarName", "seen_offsets").load(f"{root}/checkpoint")
    blocks, size = state.select(F.count("*"), F.sum(F.length("value.bits"))).first()
    assert blocks == 10 and size * 8 <= 1.1 * every.count()


def test_values_pass_unchanged(spark):
    root, zone = new_work_dir(spark, "seen-values"), spark.conf.get("spark.sql.session.timeZone")
    hour = [dt.datetime(2026, 11, 1, h, 30, 0, 1, tzinfo=dt.timezone.utc) for h in (5, 6)]  # one local time, twice
    rows = [
        ("t", 0, -1, Decimal("9999999999999999.99"), 2**62 + 1, hour[0], "", b"\x00\xff", True),
        ("t", 0, 2**40, None, None, hour[1], None, None, None),
        ("t", 1, 0, Decimal("-0.01"), 0, None, "é\n", b"", False),
    ]
    given = spark.createDataFrame(rows, DDL)
    _land(given.union(given), f"{root}/in")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        run_to_files(first_records(spark.readStream.schema(DDL).parquet(f"{root}/in")), f"{root}/out", f"{root}/checkpoint")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    found = spark.read.schema(DDL).parquet(f"{root}/out")
    assert found.count() == 3 and found.exceptAll(given).isEmpty()
    assert read_store(spark, f"{root}/checkpoint", "seen_offsets").count() == 3
    with pytest.raises(TypeError):
        first_records(given.withColumn("list", F.array("n")))


def test_log_stream_decodes_like_the_batch(spark):
    root = new_work_dir(spark, "scanned")
    rows = [R.item(1, "i1", "a"), R.item(1, "i1", "a"), R.item(2, "i2", "a", type_id=None), R.order(1, "a", None)]
    log = R.log(spark, rows)
    _land(log, f"{root}/in")
    run_to_files(scan_topic(spark.readStream.schema(log.schema).parquet(f"{root}/in")), f"{root}/out", f"{root}/checkpoint")
    found, want = spark.read.parquet(f"{root}/out"), scan_topic(log)
    assert found.count() == want.count() == 3 and found.exceptAll(want).isEmpty()
