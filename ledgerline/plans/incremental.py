"""Merging new slices of both logs into an existing result table.

A merge adds to three parts under the table's folder::

    items/batch=<id>/     typed item records that no earlier merge held
    orders/batch=<id>/    the same for order records and deletes
    results/              the result store, with one batch of touched orders

Only orders that the slice's new records name are computed again, from all of
their typed records, and written as a batch of upserts; files of other orders
stay as they are. Records count from the moment the result batch is committed,
so a merge that dies halfway leaves nothing behind that readers or the next
merge would see, and merging a slice again changes nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.operators.conform import valid_items, valid_order_records
from ledgerline.operators.results import order_results
from ledgerline.plans.store import ResultStore
from ledgerline.schemas import RECORD_ID

ITEMS, ORDERS = "items", "orders"


class IncrementalResults:
    """A result table that accepts slices of the logs as upserts; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.results = ResultStore(spark, f"{self.root}/results")

    def read(self) -> DataFrame:
        return self.results.read()

    def _merged(self, kind: str, schema: StructType) -> DataFrame:
        """Typed records of all committed merges."""
        dated = StructType([*schema.fields, StructField("batch", LongType())])
        kept = self.spark.read.schema(dated).parquet(f"{self.root}/{kind}")
        return self.results.only_committed(kept).select(*schema.names)

    def merge(self, orders_log: DataFrame, items_log: DataFrame, trusted: DataFrame) -> DataFrame:
        """Upsert the orders that a slice of the logs touches; the first slice begins the table."""
        batch = time.time_ns() // 1000  # never used before, so no folder is written twice
        begun = self.results.exists()
        new, whole = {}, {}
        for kind, records in ((ITEMS, valid_items(items_log, trusted)), (ORDERS, valid_order_records(orders_log, trusted))):
            schema = records.schema
            if begun:
                records = records.join(self._merged(kind, schema).select(*RECORD_ID), RECORD_ID, "left_anti").select(*schema.names)
            path = f"{self.root}/{kind}/batch={batch}"
            records.write.parquet(path)
            new[kind] = self.spark.read.schema(schema).parquet(path)
            whole[kind] = new[kind].unionByName(self._merged(kind, schema)) if begun else new[kind]
        touched = new[ITEMS].select("orderId").union(new[ORDERS].select("order_id")).distinct()
        if not touched.isEmpty():
            items = whole[ITEMS].join(touched, "orderId", "left_semi")
            orders = whole[ORDERS].join(touched.withColumnRenamed("orderId", "order_id"), "order_id", "left_semi")
            self.results.write_batch(order_results(items, orders), batch)
        return self.read()
