"""Streaming jobs over a folder of landed logs.

Each job reads the logs as streams from their first record with explicit
schemas, keeps progress and state in a checkpoint under the session's
working folder, runs until everything available is processed, and returns
the table it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import conform
from ledgerline.plans.store import RESULT_SCHEMA_DDL, ResultStore
from ledgerline.session import new_work_dir
from ledgerline.sources.logs import NEXT_ITEM_LOG, ORDER_ITEM_LOG, LogTables
from ledgerline.streaming import results as sr
from ledgerline.streaming.journal import item_adjustments
from ledgerline.streaming.keyed_state import KEY_BUCKETS, ORDER_STORES, keyed_events, last_batch, order_stores, process_by_key, read_store
from ledgerline.streaming.keyed_state import OUTPUT_DDL as KEYED_STATE_DDL
from ledgerline.streaming.runner import run_foreach_batch, run_to_files
from ledgerline.streaming.waiting import RELEASED_DDL, released_items, waiting_items

AGGREGATE_ITEMS_DDL = (
    "order_id string, order struct<orderId:string,status:string>, "
    "items array<struct<orderItemId:string,orderId:string,itemPrice:decimal(18,2),itemQuantity:int>>, "
    "item_count bigint, total_amount decimal(38,2)"
)
ORDER_TOTALS_DDL = "order_id string, item_count bigint, quantity bigint, total_amount decimal(38,2)"
LATEST_ORDERS_DDL = "order_id string, status string, offset bigint, timestamp timestamp, is_delete boolean"
REASON_COUNTS_DDL = "id string, topic string, reason string, records bigint, first_time timestamp, last_time timestamp"
QUARANTINE_DDL = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, reason string"


def _streams(spark: SparkSession, data_dir: str) -> LogTables:
    return LogTables.load_streams(spark, data_dir)


def open_store(spark: SparkSession, job: str, table: str | None, schema_ddl: str = RESULT_SCHEMA_DDL) -> ResultStore:
    """The named table, which a later run resumes, or a new one for this run alone."""
    if table:
        return ResultStore.named(spark, table, schema_ddl=schema_ddl)
    return ResultStore.create(spark, job, schema_ddl=schema_ddl)


def keep_in_store(updates: DataFrame, store: ResultStore, checkpoint: str | None = None) -> ResultStore:
    """Run an update stream into ``store``, one committed batch per trigger."""
    run_foreach_batch(updates, store.write_batch, checkpoint or f"{store.root}/checkpoint")
    return store


def order_result_stream(t: LogTables) -> DataFrame:
    items = sr.stream_valid_items(t.items, t.trusted)
    orders = sr.stream_valid_orders(t.orders, t.trusted)
    return sr.order_result_updates(items, orders)


def _write_rejects(t: LogTables, out: str) -> DataFrame:
    rejected = sr.stream_rejects(t.orders, conform.check_orders, t.trusted).unionByName(
        sr.stream_rejects(t.items, conform.check_items, t.trusted)
    )
    run_to_files(rejected, f"{out}/table", f"{out}/checkpoint", partition_by=["topic"])
    return t.trusted.sparkSession.read.schema(QUARANTINE_DDL).parquet(f"{out}/table").select(
        "topic", "partition", "offset", "timestamp", "key", "value", "reason"
    )


def stream_order_results(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Second goal as a stream: the last update of every order's result.

    Rejected records go to ``rejects`` in the table's folder, with a reason.
    """
    store = open_store(spark, "stream-order-results", table)
    keep_in_store(order_result_stream(_streams(spark, data_dir)), store)
    _write_rejects(_streams(spark, data_dir), f"{store.root}/rejects")
    return store.read()


def materialize_order_results(
    spark: SparkSession, data_dir: str, table: str | None = None, item_log: str = ORDER_ITEM_LOG
) -> DataFrame:
    """The streamed results kept as a durable table keyed by order id.

    A run with the name of an existing table takes in only what landed since.
    """
    store = open_store(spark, "order-results-table", table)
    keep_in_store(order_result_stream(LogTables.load_streams(spark, data_dir, item_log=item_log)), store)
    return store.read()


def stream_aggregate_items(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """First goal as a stream: the last update of every order's items and total."""
    t = _streams(spark, data_dir)
    store = open_store(spark, "stream-aggregate-items", table, AGGREGATE_ITEMS_DDL)
    keep_in_store(sr.aggregate_item_updates(sr.stream_valid_items(t.items, t.trusted)), store)
    return store.read()


def stream_order_totals(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Order totals kept current over the item stream with constant state."""
    t = _streams(spark, data_dir)
    store = open_store(spark, "stream-order-totals", table, ORDER_TOTALS_DDL)
    keep_in_store(sr.order_total_updates(sr.stream_valid_items(t.items, t.trusted)), store)
    return store.read()


def stream_latest_orders(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The current order table kept up to date from the order stream."""
    t = _streams(spark, data_dir)
    store = open_store(spark, "stream-latest-orders", table, LATEST_ORDERS_DDL)
    keep_in_store(sr.latest_order_updates(sr.stream_valid_orders(t.orders, t.trusted)), store)
    return store.read().where(~F.col("is_delete")).drop("is_delete")


def stream_quarantine_rejects(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Rejected records of both log streams appended to a quarantine table.

    The file sink commits each micro-batch once through its metadata log,
    so a retried or restarted batch adds no second copy.
    """
    return _write_rejects(_streams(spark, data_dir), open_store(spark, "quarantine", table).root)


def stream_reject_reason_counts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Rejected records per topic and reason, kept current over both log streams."""
    t = _streams(spark, data_dir)
    rejected = sr.stream_rejects(t.orders, conform.check_orders, t.trusted).unionByName(
        sr.stream_rejects(t.items, conform.check_items, t.trusted)
    )
    counts = rejected.groupBy("topic", "reason").agg(
        F.count("*").alias("records"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")
    )
    store = open_store(spark, "reject-reasons", table, REASON_COUNTS_DDL)
    # The store keeps one row per first column, so topic and reason form one key.
    keep_in_store(counts.select(F.to_json(F.struct("topic", "reason")).alias("id"), "*"), store)
    return store.read().drop("id")


def read_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working state of the order-totals aggregation, read as rows.

    Runs the totals stream, then reads its state store from the checkpoint;
    sums and counts are stored as plain columns and read back directly.
    """
    t = _streams(spark, data_dir)
    store = ResultStore.create(spark, "state-of-totals", schema_ddl=ORDER_TOTALS_DDL)
    checkpoint = f"{store.root}/checkpoint"
    keep_in_store(sr.order_total_updates(sr.stream_valid_items(t.items, t.trusted)), store, checkpoint)
    state = spark.read.format("statestore").option("operatorId", _aggregation_operator(spark, checkpoint)).load(checkpoint)
    # The aggregation buffer holds count, sum of quantity, sum of amount and
    # an emptiness flag of the decimal sum, in that order.
    buffer = "struct<item_count:bigint,quantity:bigint,total_amount:decimal(38,2),sum_is_empty:boolean>"
    return state.select(
        F.col("key").getField("orderId").alias("order_id"),
        F.col("value").cast(buffer).alias("v"),
        "partition_id",
    ).select("order_id", "v.*", "partition_id")


def _aggregation_operator(spark: SparkSession, checkpoint: str) -> int:
    """Id of the streaming aggregation's state operator in a checkpoint."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    row = meta.where(F.col("operatorName") == "stateStoreSave").select("operatorId").first()
    if row is None:
        raise ValueError(f"no aggregation state in {checkpoint}")
    return int(row[0])


def join_items_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arriving valid item with its order's current status, appended.

    The order table is written once, so a micro-batch reads that and not the order log.
    """
    from ledgerline.plans.batch import current_orders
    from ledgerline.streaming.joins import items_with_order_table

    t = _streams(spark, data_dir)
    joined = items_with_order_table(sr.stream_valid_items(t.items, t.trusted), current_orders(spark, data_dir))
    out = new_work_dir(spark, "items-with-orders")
    run_to_files(joined, f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


def join_item_order_streams(spark: SparkSession, data_dir: str, bound_seconds: int = 3600, late: str = "7 days") -> DataFrame:
    """Item and order record pairs within a time bound, appended as found.

    ``late`` must exceed how late, in record time, a record may land; all state
    older than that is dropped.
    """
    from ledgerline.streaming.joins import item_order_pairs

    t = _streams(spark, data_dir)
    pairs = item_order_pairs(
        sr.stream_valid_items(t.items, t.trusted, late), sr.stream_valid_orders(t.orders, t.trusted, late), bound_seconds
    )
    out = new_work_dir(spark, "item-order-pairs")
    run_to_files(pairs, f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


def process_keyed_state(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Per order: items seen and latest status, kept in named persistent stores.

    With the name of an existing table, the stores go on from its last run.
    """
    store = open_store(spark, "keyed-state", table, KEYED_STATE_DDL)
    _run_keyed_state(_streams(spark, data_dir), store)
    return store.read()


def _run_keyed_state(t: LogTables, store: ResultStore) -> None:
    events = keyed_events(sr.stream_valid_items(t.items, t.trusted), sr.stream_valid_orders(t.orders, t.trusted))
    kept = process_by_key(events, "order_id", order_stores, ORDER_STORES, KEYED_STATE_DDL, buckets=KEY_BUCKETS, arrays=True)
    keep_in_store(kept, store)


def item_adjustment_journal(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """What each item record adds to or takes from its orders, over two landings in turn.

    The second run resumes where the first stopped, with the last record of
    every item as its stores kept it.
    """
    out = open_store(spark, "item-adjustments", table).root
    for log in (ORDER_ITEM_LOG, NEXT_ITEM_LOG):
        t = LogTables.load_streams(spark, data_dir, item_log=log)
        run_to_files(item_adjustments(t.items, t.trusted), f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


def hold_items_for_order(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every valid item record, and whether it was passed on because its order is known or still waits.

    With the name of an existing table, waiting items go on waiting from its last run.
    """
    t, out = _streams(spark, data_dir), open_store(spark, "held-items", table).root
    released = released_items(sr.stream_valid_items(t.items, t.trusted), sr.stream_valid_orders(t.orders, t.trusted))
    run_to_files(released, f"{out}/table", f"{out}/checkpoint")
    passed = spark.read.schema(RELEASED_DDL).parquet(f"{out}/table").withColumn("released", F.lit(True))
    held = waiting_items(spark, f"{out}/checkpoint").withColumn("released", F.lit(False))
    columns = ["topic", "partition", "offset", "orderItemId", "orderId", "itemPrice", "itemQuantity", "released"]
    return passed.unionByName(held).select(*columns)


def inspect_named_stores(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The stores of the keyed order function before and after the last landing of items."""
    store = open_store(spark, "keyed-state", table, KEYED_STATE_DDL)
    checkpoint = f"{store.root}/checkpoint"
    _run_keyed_state(_streams(spark, data_dir), store)
    before = last_batch(spark, checkpoint)
    _run_keyed_state(LogTables.load_streams(spark, data_dir, item_log=NEXT_ITEM_LOG), store)
    seen = lambda name, batch=None: read_store(spark, checkpoint, "items_seen", batch).select("key.order_id", F.col("value.count").alias(name))
    status = F.when(~F.col("value.is_delete"), F.col("value.status"))
    last = read_store(spark, checkpoint, "last_status").select("key.order_id", status.alias("last_status"))
    found = seen("items_now").join(seen("items_before", before), "order_id", "left").join(last, "order_id", "left")
    return found.select("order_id", "items_before", "items_now", "last_status")
