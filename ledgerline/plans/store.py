"""The stored result table: durable, keyed by order id, readable by any job.

Layout under a store folder::

    batches/batch=<id>/bucket=<b>/   upserts written by one stream micro-batch
    commits/batch=<id>/              marker written after that batch's data
    snapshots/<name>/bucket=<b>/     a compacted full table
    pointer/v=<n>/                   one row: current snapshot and the last
                                     batch it contains

Readers take the newest pointer, its snapshot, and every committed batch
after it, and keep the latest row per order id. A batch is rewritten whole
on a retry (overwrite of its own folder) and is visible only once its
commit marker exists, so a reader never sees half a batch and a replay
changes nothing. Compaction writes a new snapshot beside the old one and
then adds a pointer version; old snapshots stay until removed by an
operator.

Rows are partitioned by ``bucket = pmod(xxhash64(order_id), buckets)``, so
a lookup of one id reads one bucket folder, and of its files, which are sorted
by key, only the pages whose range holds the id.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import RESULT_COLUMNS
from ledgerline.session import if_written, new_work_dir, work_root

BUCKETS = 64
RESULT_SCHEMA_DDL = (
    "order_id string, status string, item_count bigint, total_amount decimal(38,2), "
    "items array<struct<orderItemId:string,orderId:string,itemPrice:decimal(18,2),itemQuantity:int>>"
)


def bucket_of(order_id: Column, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(order_id), F.lit(buckets)).cast("int")


class ResultStore:
    """A keyed result table kept as snapshots plus committed batch upserts."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS, schema_ddl: str = RESULT_SCHEMA_DDL):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.schema_ddl = schema_ddl
        self.columns = spark.createDataFrame([], schema_ddl).columns

    @classmethod
    def create(cls, spark: SparkSession, name: str = "order-results", **kw) -> "ResultStore":
        return cls(spark, new_work_dir(spark, name), **kw)

    @classmethod
    def named(cls, spark: SparkSession, name: str, **kw) -> "ResultStore":
        """The table ``name`` of this working folder, which later runs find again."""
        return cls(spark, f"{work_root(spark)}/tables/{name}", **kw)

    def exists(self) -> bool:
        return self.current_pointer()[0] is not None or self._committed_batches(-1) is not None

    # Writing

    def _bucketed(self, df: DataFrame) -> DataFrame:
        """Rows with their bucket, grouped so each task writes few buckets.

        The rebalance hint lets adaptive execution split large buckets over
        several tasks and merge small ones, instead of every task writing a
        file into every bucket folder. Files are sorted by key, so their page
        statistics lead a lookup to the few pages that can hold its id.
        """
        bucketed = df.select(*self.columns).withColumn("bucket", bucket_of(F.col(self.columns[0]), self.buckets))
        return bucketed.hint("rebalance", "bucket").sortWithinPartitions("bucket", self.columns[0])

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert one batch of rows; a batch that readers already see is left as it is."""
        seen = self._committed_batches(int(batch_id) - 1)
        if seen is not None and not seen.where(F.col("batch") == int(batch_id)).isEmpty():
            return
        path = f"{self.root}/batches/batch={batch_id}"
        self._bucketed(updates).write.mode("overwrite").partitionBy("bucket").parquet(path)
        marker = self.spark.createDataFrame([(int(batch_id),)], "batch long")
        marker.write.mode("overwrite").json(f"{self.root}/commits/batch={batch_id}")

    def write_snapshot(self, table: DataFrame, through_batch: int = -1) -> str:
        """Write ``table`` as a new snapshot and switch readers to it."""
        name = f"snap-{uuid.uuid4().hex[:12]}"
        self._bucketed(table).write.mode("errorifexists").partitionBy("bucket").parquet(f"{self.root}/snapshots/{name}")
        self._publish_pointer(name, through_batch)
        return name

    def _publish_pointer(self, snapshot: str, through_batch: int) -> None:
        version = self._pointer_version() + 1
        row = json.dumps({"snapshot": snapshot, "through_batch": int(through_batch)})
        pointer = self.spark.createDataFrame([(version, row)], "version long, doc string")
        # A new version folder is only ever added, never rewritten.
        pointer.write.mode("errorifexists").json(f"{self.root}/pointer/v={version}")

    # Reading

    def _pointers(self) -> DataFrame | None:
        return if_written(lambda: self.spark.read.schema("version long, doc string").json(f"{self.root}/pointer"))

    def _pointer_version(self) -> int:
        p = self._pointers()
        if p is None:
            return 0
        v = p.agg(F.max("version")).first()[0]
        return int(v) if v is not None else 0

    def current_pointer(self) -> tuple[str | None, int]:
        p = self._pointers()
        if p is None:
            return None, -1
        row = p.orderBy(F.col("version").desc()).select("doc").first()
        if row is None:
            return None, -1
        doc = json.loads(row["doc"])
        return doc["snapshot"], int(doc["through_batch"])

    def _committed_batches(self, after: int) -> DataFrame | None:
        commits = if_written(lambda: self.spark.read.schema("batch long").json(f"{self.root}/commits"))
        return None if commits is None else commits.where(F.col("batch") > after).select("batch").distinct()

    def only_committed(self, rows: DataFrame) -> DataFrame:
        """Those of ``rows`` whose column ``batch`` names a batch that readers see."""
        committed = self._committed_batches(-1)
        return rows.limit(0) if committed is None else rows.join(committed, "batch", "left_semi")

    def _bucket_filter(self, df: DataFrame, buckets: list[int] | None) -> DataFrame:
        return df if buckets is None else df.where(F.col("bucket").isin(buckets))

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], f"{self.schema_ddl}, bucket int")

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current table: one row per key, the latest update winning."""
        snapshot, through = self.current_pointer()
        parts = []
        if snapshot is not None:
            snap = self.spark.read.schema(f"{self.schema_ddl}, bucket int").parquet(f"{self.root}/snapshots/{snapshot}")
            parts.append(self._bucket_filter(snap, buckets).withColumn("batch", F.lit(-1).cast("long")))
        committed = self._committed_batches(through)
        if committed is not None:
            dated = f"{self.schema_ddl}, batch long, bucket int"
            batches = if_written(lambda: self.spark.read.schema(dated).parquet(f"{self.root}/batches"))
            if batches is not None:
                live = self._bucket_filter(batches, buckets).where(F.col("batch") > F.lit(through))
                parts.append(live.join(committed, "batch", "left_semi"))
        if not parts:
            return self._empty().drop("bucket")
        table = parts[0]
        for p in parts[1:]:
            table = table.unionByName(p)
        if len(parts) == 1 and snapshot is not None:
            return table.select(*self.columns)
        key = self.columns[0]
        payload = [c for c in self.columns if c != key]
        latest = F.max_by(F.struct(*payload), F.col("batch")).alias("_l")
        return table.groupBy(key).agg(latest).select(key, "_l.*")

    def lookup(self, order_id: str | None) -> DataFrame:
        """The stored row of one key, read from its bucket only."""
        key = self.columns[0]
        if order_id is None:
            return self._empty().drop("bucket").limit(0)
        bucket = self.spark.range(1).select(bucket_of(F.lit(order_id), self.buckets)).first()[0]
        return self.read([int(bucket)]).where(F.col(key) == F.lit(order_id))

    def compact(self) -> str:
        """Fold every committed batch into a new snapshot and switch to it."""
        committed = self._committed_batches(-1)
        last = -1
        if committed is not None:
            m = committed.agg(F.max("batch")).first()[0]
            last = int(m) if m is not None else -1
        return self.write_snapshot(self.read(), through_batch=max(last, self.current_pointer()[1]))


def write_result_snapshot(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Write a result table into a new store and return what readers see."""
    store = ResultStore.create(spark)
    store.write_snapshot(table.select(*RESULT_COLUMNS))
    return store.read()
