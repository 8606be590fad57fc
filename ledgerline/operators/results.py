"""Per-order aggregation and the latest state of each order.

These are the batch forms of the three order goals: group valid items by
order id into a list with an exact total, read the order log as a table
(last record per key wins, a null value deletes), and join the two.

Plan shape: validation is narrow; copies are dropped on (topic, partition,
offset), which spreads evenly; the per-order aggregate runs partial
aggregation before its shuffle, so the hot order adds one partial row per
map task to the exchange for counts and sums. The item list of an order is
by definition one value, so its final merge is one task per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.conform import item_struct
from ledgerline.schemas import ORDER, TOTAL


def line_amount() -> Column:
    """Exact amount of one item: unit price times quantity."""
    return F.col("itemPrice") * F.col("itemQuantity")


def sorted_item_list() -> Column:
    """All items of a group, sorted by orderItemId, orderId, itemPrice, itemQuantity."""
    return F.array_sort(F.collect_list(item_struct()))


def exact_total() -> Column:
    return F.coalesce(F.sum(line_amount()), F.lit(0)).cast(TOTAL)


def order_totals(items: DataFrame) -> DataFrame:
    """Item count, quantity and exact total per order id (constant state)."""
    return items.groupBy(F.col("orderId").alias("order_id")).agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum(F.col("itemQuantity").cast("long")).alias("quantity"),
        exact_total().alias("total_amount"),
    )


def order_item_lists(items: DataFrame) -> DataFrame:
    """One sorted list of valid items per order id."""
    return items.groupBy(F.col("orderId").alias("order_id")).agg(sorted_item_list().alias("items"))


def item_results(items: DataFrame) -> DataFrame:
    """List, count and exact total per order id in one aggregation."""
    return items.groupBy(F.col("orderId").alias("order_id")).agg(
        sorted_item_list().alias("items"),
        F.count(F.lit(1)).alias("item_count"),
        exact_total().alias("total_amount"),
    )


def aggregate_items(items: DataFrame) -> DataFrame:
    """The first goal: each order's items and total, with ``order`` null."""
    return item_results(items).select(
        "order_id",
        F.lit(None).cast(ORDER).alias("order"),
        "items",
        "item_count",
        "total_amount",
    )


def latest_by_key(records: DataFrame, key: str, payload: list[str], order_by: list[str]) -> DataFrame:
    """Per ``key``, the payload of the record with the greatest ``order_by``.

    ``max_by`` is a plain aggregate, so Spark pre-aggregates it per map task
    and the hot key costs one row per task in the shuffle.
    """
    ordering = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    latest = F.max_by(F.struct(*payload), ordering).alias("_latest")
    return records.groupBy(key).agg(latest).select(key, "_latest.*")


def latest_order_records(order_records: DataFrame) -> DataFrame:
    """Latest valid record or delete per order id, by offset then partition."""
    return latest_by_key(
        order_records,
        "order_id",
        ["status", "is_delete", "partition", "offset", "timestamp"],
        ["offset", "partition"],
    )


def current_orders(order_records: DataFrame) -> DataFrame:
    """Latest state of every order id that is not deleted."""
    return latest_order_records(order_records).where(~F.col("is_delete")).select(
        "order_id", "status", "offset", "timestamp"
    )


def order_status(order_records: DataFrame) -> DataFrame:
    """(order_id, status) with status null for a deleted order."""
    return latest_order_records(order_records).select(
        "order_id", F.when(~F.col("is_delete"), F.col("status")).alias("status")
    )


def order_results(items: DataFrame, order_records: DataFrame) -> DataFrame:
    """The flagship: each order's items, count, exact total and latest status.

    A left join from the per-order items: orders without items give no row,
    items without a current order get a null status. Both sides are one row
    per order id, already hash-partitioned on it by their aggregations, so
    the join adds no shuffle of its own.
    """
    return (
        item_results(items)
        .join(order_status(order_records), "order_id", "left")
        .select("order_id", "status", "item_count", "total_amount", "items")
    )


def result_order(status: Column, order_id: Column) -> Column:
    """The nested ``order`` of a result: null when there is no status."""
    return F.when(status.isNotNull(), F.struct(order_id.alias("orderId"), status.alias("status")))


# Reference SQL (DuckDB dialect) of the per-order results, over the
# validation CTEs of ``conform.CHECKED_RECORDS_SQL``.
RESULT_CTES_SQL = """,
item_agg AS (
  SELECT orderId AS order_id, count(*) AS item_count,
         CAST(coalesce(sum(itemPrice * itemQuantity), 0) AS DECIMAL(38,2)) AS total_amount,
         sum(itemQuantity::BIGINT) AS quantity,
         list(struct_pack(orderItemId := orderItemId, orderId := orderId, itemPrice := itemPrice,
                          itemQuantity := itemQuantity) ORDER BY orderItemId, itemPrice, itemQuantity) AS items
  FROM valid_items GROUP BY orderId
), latest_order AS (
  SELECT order_id, status, is_delete, "partition", "offset", "timestamp" FROM valid_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "offset" DESC, "partition" DESC) = 1
), order_results AS (
  SELECT a.order_id, CASE WHEN l.is_delete THEN NULL ELSE l.status END AS status,
         a.item_count, a.total_amount, a.items
  FROM item_agg a LEFT JOIN latest_order l ON l.order_id = a.order_id
)"""


def _with_results(body: str) -> str:
    from ledgerline.operators.conform import CHECKED_RECORDS_SQL

    return "WITH" + CHECKED_RECORDS_SQL + RESULT_CTES_SQL + "\n" + body


ORDER_RESULTS_SQL = _with_results("SELECT order_id, status, item_count, total_amount, items FROM order_results")
ORDER_TOTALS_SQL = _with_results("SELECT order_id, item_count, quantity, total_amount FROM item_agg")
ORDER_ITEM_LISTS_SQL = _with_results("SELECT order_id, items FROM item_agg")
AGGREGATE_ITEMS_SQL = _with_results(
    "SELECT order_id, CAST(NULL AS STRUCT(orderId VARCHAR, status VARCHAR)) AS \"order\", items, item_count, "
    "total_amount FROM item_agg"
)
CURRENT_ORDERS_SQL = _with_results(
    'SELECT order_id, status, "offset", "timestamp" FROM latest_order WHERE NOT is_delete'
)
LOOKUP_BY_KEY_SQL = _with_results(
    "SELECT q.request_id, q.order_id, r.status, r.item_count, r.total_amount "
    "FROM lookup_requests q JOIN order_results r ON r.order_id = q.order_id"
)
