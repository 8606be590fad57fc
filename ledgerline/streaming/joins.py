"""Joining arriving items to orders.

Two readings of "join the orders in": attach the current order table to
each item as it arrives (stream-static, earlier rows never revised), or
pair each item with every order record whose record time lies within a
bound of the item's (stream-stream, state bounded by watermarks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def items_with_order_table(items: DataFrame, current: DataFrame) -> DataFrame:
    """Each valid item with its order's status in ``current``; null if absent.

    The order table is a batch DataFrame, re-read by each micro-batch.
    """
    table = current.select(F.col("order_id").alias("orderId"), "status")
    return items.join(table, "orderId", "left").select(
        "topic", "partition", "offset", "orderItemId", "orderId", "itemPrice", "itemQuantity", "status"
    )


def item_order_pairs(items: DataFrame, orders: DataFrame, bound_seconds: int = 3600) -> DataFrame:
    """Pairs of item and order record of one order within ``bound_seconds``.

    Both streams must carry a watermark on their record time, so that join
    state is dropped once neither side can still match it.

    Records meet by order and stretch of time, so that one order with many items
    is spread over tasks. An order record goes to every stretch within its bound,
    an item to its own only.
    """
    stretch = max(int(bound_seconds), 1)
    at = lambda shift: F.floor((F.unix_seconds("timestamp") + shift) / stretch)
    i = items.select(
        F.col("partition").alias("item_partition"),
        F.col("offset").alias("item_offset"),
        F.col("orderId").alias("_item_order"),
        "orderItemId",
        F.col("timestamp").alias("item_time"),
        at(0).alias("_item_stretch"),
    )
    o = orders.where(~F.col("is_delete")).select(
        F.col("partition").alias("order_partition"),
        F.col("offset").alias("order_offset"),
        "order_id",
        "status",
        F.col("timestamp").alias("order_time"),
        # Times have fractions of seconds, which may reach one second further.
        F.explode(F.sequence(at(-int(bound_seconds)), at(int(bound_seconds) + 1))).alias("_order_stretch"),
    )
    bound = F.expr(f"INTERVAL {int(bound_seconds)} SECONDS")
    cond = (
        (F.col("_item_order") == F.col("order_id"))
        & (F.col("_item_stretch") == F.col("_order_stretch"))
        & (F.col("order_time") >= F.col("item_time") - bound)
        & (F.col("order_time") <= F.col("item_time") + bound)
    )
    return i.join(o, cond, "inner").select(
        "item_partition",
        "item_offset",
        "order_partition",
        "order_offset",
        "order_id",
        "orderItemId",
        "status",
        "item_time",
        "order_time",
    )
