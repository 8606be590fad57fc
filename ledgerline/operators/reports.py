"""Reports over order results, order versions and item records.

Every report that relates items to orders first reduces the items to one
row per order (or per order and day) with partial aggregation, so the hot
order never reaches a join as millions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.time import seconds_between, utc_day
from ledgerline.operators.results import line_amount, latest_order_records
from ledgerline.schemas import RECORD_ID, TOTAL


def order_status_counts(results: DataFrame) -> DataFrame:
    """Results per status (null is its own group) with items and money."""
    return results.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("item_count").alias("items"),
        F.sum("total_amount").cast(TOTAL).alias("total_amount"),
    )


def daily_order_revenue(items: DataFrame, current: DataFrame) -> DataFrame:
    """Items, quantity and revenue per UTC day of item time and order status."""
    per_order_day = items.groupBy(utc_day(F.col("timestamp")).alias("day"), F.col("orderId").alias("order_id")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("itemQuantity").cast("long")).alias("quantity"),
        F.sum(line_amount()).alias("revenue"),
    )
    return (
        per_order_day.join(current.select("order_id", "status"), "order_id", "left")
        .groupBy("day", "status")
        .agg(
            F.sum("items").alias("items"),
            F.sum("quantity").alias("quantity"),
            F.sum("revenue").cast(TOTAL).alias("revenue"),
        )
    )


def _rank_top(df: DataFrame, k: int, order: list) -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1.

    ``orderBy().limit()`` plans a per-partition top-k and a merge of k rows
    per partition; only those k rows are then numbered.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_orders_by_total(results: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` results with the highest totals, ties by order id."""
    ranked = _rank_top(results, k, [F.col("total_amount").desc(), F.col("order_id").asc()])
    return ranked.select("rank", "order_id", "status", "item_count", "total_amount")


def busiest_orders(totals: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` orders with the most items and their share of all items."""
    all_items = totals.agg(F.sum("item_count")).scalar()
    ranked = _rank_top(totals, k, [F.col("item_count").desc(), F.col("order_id").asc()])
    return ranked.select(
        "rank",
        "order_id",
        "item_count",
        (F.col("item_count") / all_items.cast("double")).alias("share"),
    )


def items_per_order_histogram(totals: DataFrame) -> DataFrame:
    """Number of orders and their money per item count."""
    return totals.groupBy("item_count").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(TOTAL).alias("total_amount"),
    )


def order_completion_times(order_records: DataFrame) -> DataFrame:
    """Time from the first pending to the first complete record per order."""
    live = order_records.where(~F.col("is_delete"))
    per_order = live.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "pending", F.col("timestamp"))).alias("first_pending"),
        F.min(F.when(F.col("status") == "complete", F.col("timestamp"))).alias("first_complete"),
    )
    return per_order.where(F.col("first_complete").isNotNull()).select(
        "order_id",
        "first_pending",
        "first_complete",
        seconds_between(F.col("first_complete"), F.col("first_pending")).alias("seconds"),
    )


def item_order_ids(items: DataFrame) -> DataFrame:
    """Distinct order ids named by items (pre-aggregated before the shuffle)."""
    return items.select(F.col("orderId").alias("order_id")).distinct()


def orders_without_items(current: DataFrame, items: DataFrame) -> DataFrame:
    """Current orders that no valid item names."""
    return current.join(item_order_ids(items), "order_id", "left_anti").select("order_id", "status", "timestamp")


def items_without_order(results: DataFrame, order_records: DataFrame) -> DataFrame:
    """Results with no current order, and whether that order was deleted."""
    latest = latest_order_records(order_records).select("order_id", F.col("is_delete").alias("was_deleted"))
    return (
        results.where(F.col("status").isNull())
        .join(latest, "order_id", "left")
        .select(
            "order_id",
            F.coalesce(F.col("was_deleted"), F.lit(False)).alias("was_deleted"),
            "item_count",
            "total_amount",
        )
    )


def deleted_orders(order_records: DataFrame) -> DataFrame:
    """Orders whose latest valid record is a delete, with their last status."""
    ordering = F.struct("offset", "partition")
    per_order = order_records.groupBy("order_id").agg(
        F.max_by(F.struct("is_delete", "timestamp"), ordering).alias("_latest"),
        F.max_by(F.col("status"), F.when(~F.col("is_delete"), ordering)).alias("last_status"),
        F.count_if(F.col("is_delete")).alias("deletes"),
    )
    return per_order.where(F.col("_latest.is_delete")).select(
        "order_id", F.col("_latest.timestamp").alias("deleted_at"), "last_status", "deletes"
    )


def item_history(items: DataFrame) -> DataFrame:
    """Versions of each item id in log order, and whether each differs from the one before."""
    log_order = Window.partitionBy("orderItemId").orderBy(*RECORD_ID)
    said = F.struct("orderId", "itemPrice", "itemQuantity")
    before = F.lag(said).over(log_order)
    change = F.when(F.col("version") == 1, "first").when(F.col("_said") == F.col("_before"), "resent").otherwise("changed")
    numbered = items.select(
        "*", F.row_number().over(log_order).alias("version"), said.alias("_said"), before.alias("_before")
    )
    return numbered.select(
        "orderItemId", "version", *RECORD_ID, "timestamp", "orderId", "itemPrice", "itemQuantity", change.alias("change")
    )


def order_version_history(order_records: DataFrame) -> DataFrame:
    """Every valid version of every order, numbered in log order."""
    w = Window.partitionBy("order_id").orderBy("offset", "partition")
    versions = order_records.select(
        "order_id",
        F.row_number().over(w).cast("int").alias("version"),
        "offset",
        "timestamp",
        "status",
        F.lag("status").over(w).alias("previous_status"),
    )
    changed = (F.col("version") == 1) | ~F.col("status").eqNullSafe(F.col("previous_status"))
    return versions.withColumn("changed", changed)


def dedupe_item_records(items: DataFrame) -> DataFrame:
    """One row per item id: its valid record with the highest (partition, offset)."""
    latest = F.max_by(
        F.struct("orderId", "itemPrice", "itemQuantity", "partition", "offset"),
        F.struct("partition", "offset"),
    )
    return items.groupBy("orderItemId").agg(latest.alias("_l")).select("orderItemId", "_l.*")


def defaulted_quantities(items: DataFrame) -> DataFrame:
    """Per order, valid items whose quantity was absent or null."""
    return (
        items.where(F.col("qty_defaulted"))
        .groupBy(F.col("orderId").alias("order_id"))
        .agg(
            F.count(F.lit(1)).alias("defaulted"),
            F.sum("itemPrice").cast(TOTAL).alias("lost_if_one"),
        )
    )


# Reference SQL (DuckDB dialect) of the reports, over the validation and
# result CTEs of ``conform.CHECKED_RECORDS_SQL`` and ``results.RESULT_CTES_SQL``.
def _sql(body: str) -> str:
    from ledgerline.operators.results import _with_results

    return _with_results(body)


ORDER_STATUS_COUNTS_SQL = _sql(
    "SELECT status, count(*) AS orders, sum(item_count) AS items, "
    "CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount FROM order_results GROUP BY status"
)
DAILY_ORDER_REVENUE_SQL = _sql(
    """SELECT CAST(i."timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, c.status, count(*) AS items,
       sum(i.itemQuantity::BIGINT) AS quantity, CAST(sum(i.itemPrice * i.itemQuantity) AS DECIMAL(38,2)) AS revenue
FROM valid_items i
LEFT JOIN (SELECT order_id, status FROM latest_order WHERE NOT is_delete) c ON c.order_id = i.orderId
GROUP BY ALL"""
)
TOP_ORDERS_BY_TOTAL_SQL = _sql(
    """SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, order_id) AS INTEGER) AS rank,
       order_id, status, item_count, total_amount
FROM order_results ORDER BY total_amount DESC, order_id LIMIT 100"""
)
BUSIEST_ORDERS_SQL = _sql(
    """SELECT CAST(row_number() OVER (ORDER BY item_count DESC, order_id) AS INTEGER) AS rank, order_id, item_count,
       item_count / (SELECT sum(item_count) FROM item_agg)::DOUBLE AS share
FROM item_agg ORDER BY item_count DESC, order_id LIMIT 20"""
)
ITEMS_PER_ORDER_HISTOGRAM_SQL = _sql(
    "SELECT item_count, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount "
    "FROM item_agg GROUP BY item_count"
)
ORDER_COMPLETION_TIMES_SQL = _sql(
    """SELECT order_id, min("timestamp") FILTER (WHERE status = 'pending') AS first_pending,
       min("timestamp") FILTER (WHERE status = 'complete') AS first_complete,
       (epoch_us(min("timestamp") FILTER (WHERE status = 'complete'))
        - epoch_us(min("timestamp") FILTER (WHERE status = 'pending'))) / 1000000.0 AS seconds
FROM valid_orders WHERE NOT is_delete GROUP BY order_id
HAVING min("timestamp") FILTER (WHERE status = 'complete') IS NOT NULL"""
)
ORDERS_WITHOUT_ITEMS_SQL = _sql(
    """SELECT order_id, status, "timestamp" FROM latest_order
WHERE NOT is_delete AND order_id NOT IN (SELECT orderId FROM valid_items)"""
)
ITEMS_WITHOUT_ORDER_SQL = _sql(
    """SELECT r.order_id, coalesce(l.is_delete, false) AS was_deleted, r.item_count, r.total_amount
FROM order_results r LEFT JOIN latest_order l ON l.order_id = r.order_id WHERE r.status IS NULL"""
)
DELETED_ORDERS_SQL = _sql(
    """SELECT l.order_id, l."timestamp" AS deleted_at,
       (SELECT v.status FROM valid_orders v WHERE v.order_id = l.order_id AND NOT v.is_delete
        ORDER BY v."offset" DESC, v."partition" DESC LIMIT 1) AS last_status,
       (SELECT count(*) FROM valid_orders v WHERE v.order_id = l.order_id AND v.is_delete) AS deletes
FROM latest_order l WHERE l.is_delete"""
)
ORDER_VERSION_HISTORY_SQL = _sql(
    """SELECT order_id, version, "offset", "timestamp", status, previous_status,
       version = 1 OR status IS DISTINCT FROM previous_status AS changed
FROM (SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, "offset", "timestamp", status,
             lag(status) OVER w AS previous_status
      FROM valid_orders WINDOW w AS (PARTITION BY order_id ORDER BY "offset", "partition"))"""
)
DEDUPE_ITEM_RECORDS_SQL = _sql(
    """SELECT orderItemId, orderId, itemPrice, itemQuantity, "partition", "offset" FROM valid_items
QUALIFY row_number() OVER (PARTITION BY orderItemId ORDER BY "partition" DESC, "offset" DESC) = 1"""
)
ORDER_RESULTS_UPSERTED_ITEMS_SQL = _sql(
    """SELECT * FROM (WITH deduped AS (
  SELECT * FROM valid_items
  QUALIFY row_number() OVER (PARTITION BY orderItemId ORDER BY "partition" DESC, "offset" DESC) = 1
), agg AS (
  SELECT orderId AS order_id, count(*) AS item_count,
         CAST(sum(itemPrice * itemQuantity) AS DECIMAL(38,2)) AS total_amount,
         list(struct_pack(orderItemId := orderItemId, orderId := orderId, itemPrice := itemPrice,
                          itemQuantity := itemQuantity) ORDER BY orderItemId, itemPrice, itemQuantity) AS items
  FROM deduped GROUP BY orderId
)
SELECT a.order_id, CASE WHEN l.is_delete THEN NULL ELSE l.status END AS status, a.item_count, a.total_amount, a.items
FROM agg a LEFT JOIN latest_order l ON l.order_id = a.order_id)"""
)
DEFAULTED_QUANTITIES_SQL = _sql(
    "SELECT orderId AS order_id, count(*) AS defaulted, CAST(sum(itemPrice) AS DECIMAL(38,2)) AS lost_if_one "
    "FROM valid_items WHERE qty_defaulted GROUP BY orderId"
)
