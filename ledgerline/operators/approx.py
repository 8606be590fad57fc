"""Approximate order statistics with bounded memory.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna summaries of ``percentile_approx``, and heavy hitters the
frequent-items sketch of ``approx_top_k``. All merge partial sketches across
tasks, so one pass over the rows is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.time import utc_day

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 100_000
# Keys that a frequent-items sketch tracks; counts are off by at most 4 / TRACKED of all rows.
TRACKED = 10_000


def approx_distinct_orders(items: DataFrame) -> DataFrame:
    """Estimated distinct order ids per UTC day of item time."""
    return items.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("orderId", DISTINCT_RSD).cast("double").alias("distinct_orders")
    )


def approx_quantiles(values: DataFrame, column: str, probabilities: list[float]) -> DataFrame:
    """Estimated quantiles of ``column``, one row per probability."""
    qs = F.percentile_approx(F.col(column).cast("double"), probabilities, QUANTILE_ACCURACY)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    zipped = values.agg(F.arrays_zip(probs.alias("p"), qs.alias("value")).alias("_q"))
    return zipped.select(F.explode("_q").alias("_r")).select(
        F.col("_r.p").alias("p"), F.col("_r.value").cast("double").alias("value")
    )


def heavy_hitters(keys: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with estimated counts.

    Finds every key at ``share`` and none more than twice the sketch's error below it.
    """
    error = 4 / TRACKED
    most = int(1 / (share - 2 * error)) + 1  # no more keys can reach the threshold
    sketched = keys.agg(F.count("*").alias("rows"), F.expr(f"approx_top_k(`{key}`, {most}, {TRACKED})").alias("top"))
    return (
        sketched.select("rows", F.explode("top").alias("one"))
        .where(F.col("one.item").isNotNull() & (F.col("one.count") >= F.lit(share - error) * F.col("rows")))
        .select(F.col("one.item").alias(key), F.col("one.count").cast("double").alias("est_items"))
    )
