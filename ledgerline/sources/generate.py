"""Reproducible order items for a table of orders.

Every value is a hash of (seed, order id, item number), so the same input
and seed give the same rows whatever the input order or partitioning, and
a database with md5 and a 64-bit hash can recompute them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.json_fields import cents_to_amount

# Seeding ranges: items per order, price in cents, quantity (inclusive).
MIN_ITEMS, MAX_ITEMS = 1, 9
MIN_CENTS, MAX_CENTS = 10, 9999
MIN_QTY, MAX_QTY = 1, 4


def _draw(seed: int, order_id: Column, idx: Column | None, tag: str, low: int, high: int) -> Column:
    parts = [F.lit(seed), order_id] + ([idx] if idx is not None else []) + [F.lit(tag)]
    return (F.lit(low) + F.pmod(F.xxhash64(*parts), F.lit(high - low + 1))).cast("int")


def uuid_text(digest: Column) -> Column:
    """A lower-case version-4 UUID text from 32 hex digits."""
    variant = F.substring(F.lit("89ab"), (F.pmod(F.conv(F.substring(digest, 17, 1), 16, 10).cast("int"), F.lit(4)) + 1), 1)
    return F.concat(
        F.substring(digest, 1, 8),
        F.lit("-"),
        F.substring(digest, 9, 4),
        F.lit("-4"),
        F.substring(digest, 14, 3),
        F.lit("-"),
        variant,
        F.substring(digest, 18, 3),
        F.lit("-"),
        F.substring(digest, 21, 12),
    )


def generate_order_items(orders: DataFrame, seed: int, order_col: str = "order_id") -> DataFrame:
    """1 to 9 items per order with bounded, exact price and quantity."""
    oid = F.col(order_col)
    n = _draw(seed, oid, None, "n", MIN_ITEMS, MAX_ITEMS)
    exploded = orders.select(oid.alias("orderId"), F.explode(F.sequence(F.lit(1), n)).alias("_i"))
    digest = F.md5(F.concat_ws("/", F.lit(str(seed)), F.col("orderId"), F.col("_i").cast("string")))
    return exploded.select(
        uuid_text(digest).alias("orderItemId"),
        "orderId",
        cents_to_amount(_draw(seed, F.col("orderId"), F.col("_i"), "p", MIN_CENTS, MAX_CENTS)).alias("itemPrice"),
        _draw(seed, F.col("orderId"), F.col("_i"), "q", MIN_QTY, MAX_QTY).alias("itemQuantity"),
    )
