"""Order results as they stood at a given time.

A running total per order would sort a hot order's records in one task. So
totals run in two steps: over the records of one order and hour, and over the
hours of one order, of which there are never more than the log spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.results import line_amount
from ledgerline.schemas import TOTAL

HOUR = 3_600_000_000  # microseconds
STATE = "struct<offset:bigint,partition:int,status:string,is_delete:boolean>"


def results_as_of(requests: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each request's order with the items and status recorded up to ``requested_at``.

    ``items`` and ``orders`` are valid records, each once. The status is that of
    the highest offset seen, null for a deleted order. Requests whose id had no
    item by then give no row, nor do those with a null id or time.
    """
    asked = requests.where(F.col("order_id").isNotNull() & F.col("requested_at").isNotNull())
    seen_items = items.select(
        F.col("orderId").alias("order_id"), F.col("timestamp").alias("at"), line_amount().alias("amount"), F.lit(1).alias("item")
    )
    state = F.struct("offset", "partition", "status", "is_delete").cast(STATE).alias("state")
    seen_orders = orders.select("order_id", F.col("timestamp").alias("at"), state)
    records = seen_items.unionByName(seen_orders, allowMissingColumns=True)
    records = records.join(asked.select("order_id").distinct(), "order_id", "left_semi")
    asks = asked.select("order_id", F.col("requested_at").alias("at"), "request_id", F.lit(True).alias("asks"))
    events = records.unionByName(asks, allowMissingColumns=True).withColumn("hour", F.floor(F.unix_micros("at") / HOUR))

    def totals(over=None):
        made = F.count("item"), F.sum("amount"), F.max("state")
        count, amount, top = made if over is None else (m.over(over) for m in made)
        return count, amount.cast(TOTAL), top

    items_in, amount_in, state_in = totals()
    hours = events.groupBy("order_id", "hour").agg(items_in.alias("n"), amount_in.alias("sum"), state_in.alias("top"))
    earlier = Window.partitionBy("order_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(
        "order_id", "hour", F.sum("n").over(earlier).alias("n"), F.sum("sum").over(earlier).cast(TOTAL).alias("sum"), F.max("top").over(earlier).alias("top")
    )

    # Records come before requests of the same time.
    so_far = Window.partitionBy("order_id", "hour").orderBy("at", F.col("asks").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    items_now, amount_now, state_now = totals(so_far)
    within = events.select(
        "order_id", "hour", "at", "request_id", "asks", items_now.alias("own_n"), amount_now.alias("own_sum"), state_now.alias("own_top")
    ).where("asks")
    none = F.lit(0)
    latest = F.greatest("top", "own_top")
    return (
        within.join(hours, ["order_id", "hour"])
        .select(
            "request_id",
            "order_id",
            F.col("at").alias("requested_at"),
            F.when(~latest.getField("is_delete"), latest.getField("status")).alias("status"),
            (F.coalesce("n", none) + F.col("own_n")).alias("item_count"),
            (F.coalesce("sum", none) + F.coalesce("own_sum", none)).cast(TOTAL).alias("total_amount"),
        )
        .where("item_count > 0")
    )
