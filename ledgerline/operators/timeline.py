"""Orders as they stood at earlier times: status by item time, and the backlog by day.

Of the order records up to a time, the one with the highest offset counts, which
need not be the latest in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.time import utc_day
from ledgerline.operators.results import exact_total
from ledgerline.schemas import ORDER_STATUSES, RECORD_ID, TOTAL


def _state(order_by: str) -> F.Column:
    """The record that counts among all of an order up to a value of ``order_by``, equal ones included."""
    so_far = Window.partitionBy("order_id").orderBy(order_by).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return F.max("record").over(so_far)


def _records(orders: DataFrame) -> DataFrame:
    status = F.when(~F.col("is_delete"), F.col("status")).alias("status")
    return orders.withColumn("record", F.struct("offset", "partition", status))


def items_with_order_versions(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each item with the status of its order at the item's record time; null if there was none or it was deleted.

    An order's changes of status travel as one list, so the items of a busy
    order can be joined by many tasks.
    """
    known = _records(orders).select("order_id", "timestamp", _state("timestamp")["status"].alias("status"))
    before = F.lag(F.struct("status")).over(Window.partitionBy("order_id").orderBy("timestamp"))
    changes = known.distinct().withColumn("before", before).where("before is null or not (before.status <=> status)")
    lists = changes.groupBy(F.col("order_id").alias("orderId")).agg(F.array_sort(F.collect_list(F.struct("timestamp", "status"))).alias("changes"))
    joined = items.join(lists, "orderId", "left")
    past = F.filter("changes", lambda change: change["timestamp"] <= F.col("timestamp"))
    columns = [*RECORD_ID, "timestamp", "orderItemId", "orderId", "itemPrice", "itemQuantity"]
    return joined.select(*columns, F.try_element_at(past, F.lit(-1))["status"].alias("status"))


def daily_backlog(items: DataFrame, orders: DataFrame) -> DataFrame:
    """For each day with a record: orders, items and total by the status that orders had at its end.

    Records are first reduced to one row for each order and day. Each such row
    moves its order from the sums of its former status to those of its new one;
    adding up the moves gives the standing of every day.
    """
    by_day = items.groupBy(F.col("orderId").alias("order_id"), utc_day(F.col("timestamp")).alias("day"))
    added = by_day.agg(F.count("*").alias("items"), exact_total().alias("total"))
    dated = _records(orders).groupBy("order_id", utc_day(F.col("timestamp")).alias("day")).agg(F.max("record").alias("record"))
    days = added.join(dated, ["order_id", "day"], "full")
    own = Window.partitionBy("order_id").orderBy("day")
    standing = days.select(
        "order_id",
        "day",
        F.struct(
            _state("day")["status"].alias("status"),
            F.coalesce(F.sum("items").over(own), F.lit(0)).alias("items"),
            F.coalesce(F.sum("total").over(own), F.lit(0)).cast(TOTAL).alias("total"),
        ).alias("now"),
    ).withColumn("before", F.lag("now").over(own))
    move = lambda side, sign: F.struct(
        F.col(f"{side}.status").alias("status"),
        F.when(F.col(f"{side}.items") > 0, sign).otherwise(0).alias("orders"),
        (F.col(f"{side}.items") * sign).alias("items"),
        (F.col(f"{side}.total") * sign).cast(TOTAL).alias("total"),
    )
    moves = standing.select("day", F.explode(F.array(move("now", 1), move("before", -1))).alias("move")).select("day", "move.*")
    # A zero for each status keeps days on which it did not change.
    none = standing.select("day").distinct().select("day", F.explode(F.array(*map(F.lit, ORDER_STATUSES), F.lit(None))).alias("status"))
    none = none.selectExpr("day", "status", "0 as orders", "0L as items", "cast(0 as decimal(38,2)) as total")
    sums = moves.unionByName(none).groupBy("day", "status").agg(F.sum("orders").alias("orders"), F.sum("items").alias("items"), F.sum("total").alias("total"))
    up_to = Window.partitionBy("status").orderBy("day")
    totals = [F.sum(name).over(up_to).alias(name) for name in ("orders", "items", "total")]
    return sums.select("day", "status", *totals).where("orders > 0").select(
        "day", "status", "orders", "items", F.col("total").cast(TOTAL).alias("total_amount")
    )
