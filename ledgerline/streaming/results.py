"""Keeping order results current as the two logs arrive.

Spark refuses a stream-stream join in update mode, before or after an
aggregation. So both logs are unioned into one stream of per-order events
and aggregated once: item events add to the list and total, order events
compete for the latest state by (offset, partition). Whichever arrives
first, a change on either log updates its order and the update is emitted
in that micro-batch.

Exact copies of a record are dropped by record id, however late they land. One
bit for each offset remembers the records seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.conform import check_items, check_orders, item_struct
from ledgerline.operators.results import line_amount
from ledgerline.schemas import ORDER, ORDER_ITEM, RECORD_ID, TOTAL
from ledgerline.sources.logs import distinct_records, stream_distinct_records


def stream_valid_items(items: DataFrame, trusted: DataFrame, late: str | None = None) -> DataFrame:
    """Valid item records of a log stream, each record once; ``late`` bounds the state by record time."""
    valid = check_items(items, trusted).where(F.col("reason").isNull())
    cols = [*RECORD_ID, "timestamp", "orderItemId", "orderId", "itemPrice", "itemQuantity"]
    return stream_distinct_records(valid.select(*cols), late)


def stream_valid_orders(orders: DataFrame, trusted: DataFrame, late: str | None = None) -> DataFrame:
    """Valid order records and deletes of a log stream, each record once; ``late`` bounds the state by record time."""
    valid = check_orders(orders, trusted).where(F.col("reason").isNull())
    cols = [*RECORD_ID, "timestamp", "order_id", "status", "is_delete"]
    return stream_distinct_records(valid.select(*cols), late)


def stream_rejects(log: DataFrame, checker, trusted: DataFrame) -> DataFrame:
    """Rejected records of a log stream with raw bytes and reason, once each."""
    rejected = checker(log, trusted).where(F.col("reason").isNotNull())
    cols = [*RECORD_ID, "timestamp", "key", "value", "reason"]
    return distinct_records(rejected.select(*cols))


def _item_events(items: DataFrame) -> DataFrame:
    return items.select(
        F.col("orderId").alias("order_id"),
        item_struct().alias("item"),
        line_amount().alias("amount"),
        F.lit(None).cast("struct<offset:bigint,partition:int>").alias("ordering"),
        F.lit(None).cast("struct<status:string,is_delete:boolean>").alias("order_state"),
    )


def _order_events(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        F.lit(None).cast(ORDER_ITEM).alias("item"),
        F.lit(None).cast("decimal(29,2)").alias("amount"),
        F.struct("offset", "partition").alias("ordering"),
        F.struct("status", "is_delete").alias("order_state"),
    )


def order_result_updates(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per changed order: status, item count, exact total and sorted items.

    ``items`` and ``orders`` are valid, copy-free streams. Orders without
    items are kept in state but never emitted.
    """
    events = _item_events(items).unionByName(_order_events(orders))
    agg = events.groupBy("order_id").agg(
        F.array_sort(F.collect_list("item")).alias("items"),
        F.count("item").alias("item_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("total_amount"),
        F.max_by("order_state", "ordering").alias("_order"),
    )
    status = F.when(~F.col("_order.is_delete"), F.col("_order.status"))
    return agg.where(F.col("item_count") > 0).select(
        "order_id", status.alias("status"), "item_count", "total_amount", "items"
    )


def aggregate_item_updates(items: DataFrame) -> DataFrame:
    """First goal as updates: each changed order's items and total, order null."""
    agg = items.groupBy(F.col("orderId").alias("order_id")).agg(
        F.array_sort(F.collect_list(item_struct())).alias("items"),
        F.count(F.lit(1)).alias("item_count"),
        F.coalesce(F.sum(line_amount()), F.lit(0)).cast(TOTAL).alias("total_amount"),
    )
    return agg.select("order_id", F.lit(None).cast(ORDER).alias("order"), "items", "item_count", "total_amount")


def order_total_updates(items: DataFrame) -> DataFrame:
    """Count, quantity and exact total per changed order; state is constant."""
    return items.groupBy(F.col("orderId").alias("order_id")).agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum(F.col("itemQuantity").cast("long")).alias("quantity"),
        F.coalesce(F.sum(line_amount()), F.lit(0)).cast(TOTAL).alias("total_amount"),
    )


def latest_order_updates(orders: DataFrame) -> DataFrame:
    """Latest valid record per changed order id, deletes included."""
    latest = F.max_by(F.struct("status", "offset", "timestamp", "is_delete"), F.struct("offset", "partition"))
    return orders.groupBy("order_id").agg(latest.alias("_l")).select("order_id", "_l.*")
