"""Stored results: lookups, compaction, rebuilds and keyed publishing."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerline.plans import batch
from ledgerline.plans.store import ResultStore
from ledgerline.session import if_written, new_work_dir


def _rows(df):
    return sorted(tuple(r) for r in df.select("order_id", "status", "item_count", "total_amount").collect())


def test_only_a_missing_path_counts_as_unwritten(spark):
    assert if_written(lambda: spark.read.schema("a int").parquet(new_work_dir(spark, "absent"))) is None
    with pytest.raises(AnalysisException):
        if_written(lambda: spark.range(1).select("absent"))


def test_batches_compaction_and_replay(spark, sf0001):
    results = batch.order_results_frame(spark, sf0001)
    store = ResultStore.create(spark, "compaction")
    half = results.where(F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0)
    store.write_batch(half, 0)
    store.write_batch(results, 1)
    store.write_batch(results, 1)  # a retried batch
    before = _rows(store.read())
    assert before == _rows(results)
    store.compact()
    assert _rows(store.read()) == before
    store.write_batch(results.limit(3).withColumn("item_count", F.lit(0).cast("long")), 2)
    after = store.read()
    assert after.where(F.col("item_count") == 0).count() == 3
