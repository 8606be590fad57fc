"""User functions, generated items and approximate statistics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.processors import identity, process_each, records_as_text
from ledgerline.plans import batch
from ledgerline.sources.generate import generate_order_items
from tests import records as R


def test_identity_processor_and_missing_function(spark):
    rows = [R.item(0, "Key", "A"), R.record(R.ITEM_TOPIC, 0, 1, None, None)]
    records = records_as_text(R.log(spark, rows))
    got = {r["offset"]: (r["key"], r["value"]) for r in process_each(records, identity).collect()}
    assert got[0][0] == "Key" and got[1] == (None, None)
    with pytest.raises(ValueError):
        process_each(records, None, init=lambda ctx: None)


def test_processor_may_yield_many_rows(spark):
    def twice(key, value, ctx):
        yield key, value
        yield key, str(ctx["offset"])

    out = process_each(records_as_text(R.log(spark, [R.item(0, "a", "A")])), twice)
    assert out.count() == 2


def test_generated_items_are_bounded_and_reproducible(spark):
    orders = spark.createDataFrame([(f"o{i}",) for i in range(200)], "order_id string")
    a = generate_order_items(orders, 11)
    b = generate_order_items(orders.orderBy(F.col("order_id").desc()).repartition(3), 11)
    assert sorted(a.collect()) == sorted(b.collect())
    per = a.groupBy("orderId").count()
    assert per.count() == 200
    assert per.agg(F.min("count"), F.max("count")).first() == (1, 9) or per.agg(F.max("count")).first()[0] <= 9
    stats = a.agg(F.min("itemPrice"), F.max("itemPrice"), F.min("itemQuantity"), F.max("itemQuantity")).first()
    assert float(stats[0]) >= 0.10 and float(stats[1]) <= 99.99 and stats[2] >= 1 and stats[3] <= 4
    assert a.select("orderItemId").distinct().count() == a.count()
    assert a.where(~F.col("orderItemId").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")).count() == 0


def test_approximations_are_within_bounds(spark, sf001):
    from ledgerline.operators.approx import approx_distinct_orders
    from ledgerline.operators.conform import valid_items
    from ledgerline.sources.logs import LogTables
    from ledgerline.functions.time import utc_day

    t = LogTables.load(spark, sf001)
    items = valid_items(t.items, t.trusted)
    exact = items.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(F.countDistinct("orderId").alias("n"))
    est = approx_distinct_orders(items).join(exact, "day")
    assert est.where(F.abs(F.col("distinct_orders") - F.col("n")) > 0.05 * F.col("n")).count() == 0

    totals = batch.order_totals(spark, sf001)
    n_items = totals.agg(F.sum("item_count")).first()[0]
    hot = {r["order_id"]: r["est_items"] for r in batch.approx_hot_orders(spark, sf001).collect()}
    truth = {r["order_id"]: r["item_count"] for r in totals.collect()}
    for oid, c in truth.items():
        if c >= 0.01 * n_items:
            assert oid in hot and abs(hot[oid] - c) <= 0.005 * n_items
    for oid in hot:
        assert truth[oid] >= 0.005 * n_items

    counts = sorted(truth.values())
    q = {r["p"]: r["value"] for r in batch.approx_items_per_order_quantiles(spark, sf001).collect()}
    import math

    for p, v in q.items():
        rank = math.ceil(p * len(counts))
        lo = counts[max(0, int(rank - 0.001 * len(counts)) - 1)]
        hi = counts[min(len(counts) - 1, int(rank + 0.001 * len(counts)) - 1)]
        assert lo <= v <= hi
