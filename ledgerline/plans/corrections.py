"""Stored results that count each item once, corrected as items are sent again.

Two tables are kept: the last valid record of every item, and the results of all
orders. A landing replaces items by id. Only orders that gain, lose or change an
item are written again, from their stored item list and the landing; an order
whose last item moved away leaves the table.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.conform import landed_items, landed_order_records
from ledgerline.operators.reports import dedupe_item_records
from ledgerline.operators.results import item_results, order_status
from ledgerline.plans.store import ResultStore
from ledgerline.schemas import TOTAL
from ledgerline.session import new_work_dir
from ledgerline.sources.logs import LogTables, read_log, table_path

ITEM_TABLE_DDL = "orderItemId string, orderId string, itemPrice decimal(18,2), itemQuantity int, partition int, offset long"
VALUES = ["orderId", "itemPrice", "itemQuantity"]


class CorrectedResults:
    """Order results over an item table; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.items = ResultStore(spark, f"{self.root}/items", schema_ddl=ITEM_TABLE_DDL)
        self.results = ResultStore(spark, f"{self.root}/results")

    def read(self) -> DataFrame:
        # An emptied order is stored as a row without items.
        return self.results.read().where("item_count > 0")

    def _keep(self, rows: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(self.spark, name)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _newer_items(self, landed: DataFrame) -> DataFrame:
        """Items of a landing that replace their stored record, ``old``, or have none."""
        at = F.struct("partition", "offset")
        # The landing is the smaller side, so the stored table is first cut down to its ids.
        stored = self.items.read().join(landed.select("orderItemId"), "orderItemId", "left_semi")
        stored = stored.select("orderItemId", F.struct(*VALUES).alias("old"), at.alias("old_at"))
        both = landed.join(stored, "orderItemId", "left")
        return both.where(F.isnull("old_at") | (at > F.col("old_at"))).drop("old_at")

    def merge(self, items_log: DataFrame, order_records: DataFrame, trusted: DataFrame) -> DataFrame:
        """Merge a landing of items and return the orders whose items it changed, before and after.

        ``order_records`` are all valid order records, copies or not, which give
        the changed orders their status. Results are written before the item table. If a
        merge dies in between, the next one finds the same corrections and
        arrives at the same rows.
        """
        newer = self._keep(self._newer_items(dedupe_item_records(landed_items(items_log, trusted))), "newer-items")
        changed = newer.where(~F.struct(*VALUES).eqNullSafe(F.col("old")))
        touched = changed.select(F.explode(F.array("orderId", "old.orderId")).alias("order_id")).where("order_id is not null").distinct()
        before = self.read().join(touched, "order_id", "left_semi")
        left = before.select(F.explode("items").alias("item")).select("item.*").join(changed.select("orderItemId"), "orderItemId", "left_anti")
        after = item_results(left.unionByName(changed.select("orderItemId", *VALUES)))
        old = before.select("order_id", F.col("item_count").alias("items_before"), F.col("total_amount").alias("total_before"), F.col("items").alias("old_items"))
        merged = touched.join(old, "order_id", "left").join(after, "order_id", "left").join(order_status(order_records), "order_id", "left")
        merged = self._keep(merged, "corrected-orders")
        batch = time.time_ns() // 1000  # never used before, so no folder is written twice
        if not merged.isEmpty():
            rows = merged.withColumns({
                "item_count": F.coalesce("item_count", F.lit(0)),
                "total_amount": F.coalesce("total_amount", F.lit(0)).cast(TOTAL),
                "items": F.coalesce("items", F.array()),
            })
            self.results.write_batch(rows, batch)
        if not newer.isEmpty():
            self.items.write_batch(newer, batch)
        return _changes(merged)


def _changes(merged: DataFrame) -> DataFrame:
    change = F.when(F.isnull("old_items"), "created").when(F.isnull("items"), "emptied").otherwise("changed")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    total = lambda name: F.coalesce(name, F.lit(0)).cast(TOTAL)
    return merged.where(~F.col("old_items").eqNullSafe(F.col("items"))).select(
        "order_id",
        change.alias("change"),
        "status",
        count("items_before").alias("items_before"),
        count("item_count").alias("items_after"),
        total("total_before").alias("total_before"),
        total("total_amount").alias("total_after"),
    )


def merge_item_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders that the next landing of items changes in the stored results, before and after."""
    t = LogTables.load(spark, data_dir)
    orders = landed_order_records(t.orders, t.trusted)
    table = CorrectedResults(spark, new_work_dir(spark, "corrected-results"))
    table.merge(t.items, orders, t.trusted)
    return table.merge(read_log(spark, table_path(data_dir, "order_item_log_next")), orders, t.trusted)
