"""Batch jobs over a folder of landed logs.

Each job takes a Spark session and the folder holding ``order_log``,
``order_item_log``, ``trusted_types`` and ``lookup_requests``, and returns
the job's result as a DataFrame. Jobs whose purpose includes keeping a
table write it under the session's shared working folder and return the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.codecs import encode_value, result_json
from ledgerline.functions.json_fields import exact_int, exact_money, parse_object, string_field
from ledgerline.operators import approx, audit, conform, reports, results, timeline
from ledgerline.operators.allow_list import resolve_types, result_type_id
from ledgerline.schemas import ENTITY_ORDER_RESULT, RECORD_ID
from ledgerline.session import new_work_dir
from ledgerline.sources import logs
from ledgerline.sources.logs import LogTables, distinct_records, last_type_header, read_lookup_requests, table_path
from ledgerline.sources.offsets import records_since, save_offsets
from ledgerline.sources.shop import seed_logs


def _tables(spark: SparkSession, data_dir: str) -> LogTables:
    return LogTables.load(spark, data_dir)


def _items(t: LogTables) -> DataFrame:
    return conform.valid_items(t.items, t.trusted)


def _orders(t: LogTables) -> DataFrame:
    return conform.valid_order_records(t.orders, t.trusted)


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# Scans, validation and quarantine


def scan_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both logs as keyed records: text key and value, time and type header."""
    return logs.scan_logs(_tables(spark, data_dir))


def route_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity of each record's type header, or why it is refused."""
    t = _tables(spark, data_dir)
    records = t.orders.unionByName(t.items).select(*RECORD_ID, last_type_header(F.col("headers")).alias("type_id"))
    return audit.route_by_type(resolve_types(records, t.trusted))


def type_header_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records per topic and declared type."""
    return audit.type_header_counts(route_by_type(spark, data_dir))


def decode_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item values decoded by schema, with undecodable values kept as text."""
    t = _tables(spark, data_dir)
    present = t.items.where(F.col("value").isNotNull()).select(*RECORD_ID, "value")
    parsed = distinct_records(present).withColumn("_v", parse_object(F.col("value")))
    v = F.col("_v")
    return parsed.select(
        *RECORD_ID,
        string_field(v, "orderItemId").alias("orderItemId"),
        string_field(v, "orderId").alias("orderId"),
        exact_money(v, "itemPrice").alias("itemPrice"),
        exact_int(v, "itemQuantity").alias("itemQuantity"),
        F.when(v.isNull(), F.col("value").cast("string")).alias("corrupt_record"),
    )


def _outcome() -> F.Column:
    return F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))


def _raw_if_rejected(name: str) -> F.Column:
    return F.when(F.col("reason").isNotNull(), F.col(name)).alias(name)


def stage_orders(t: LogTables, out: str) -> DataFrame:
    """Validate the order log once; write it partitioned by outcome.

    The ``valid`` partition is the typed order table; the ``rejected``
    partition keeps raw key and value with the reason (the quarantine).
    """
    checked = conform.check_orders(t.orders, t.trusted)
    staged = distinct_records(
        checked.select(
            *RECORD_ID, "timestamp", "order_id", "status", "is_delete", "reason",
            _raw_if_rejected("key"), _raw_if_rejected("value"),
        )
    ).withColumn("outcome", _outcome())
    return _write(staged, out, ["outcome"])


def stage_items(t: LogTables, out: str) -> DataFrame:
    """Validate the item log once; write it partitioned by outcome."""
    checked = conform.check_items(t.items, t.trusted)
    staged = distinct_records(
        checked.select(
            *RECORD_ID, "timestamp", "orderItemId", "orderId", "itemPrice", "itemQuantity", "qty_defaulted",
            "reason", _raw_if_rejected("key"), _raw_if_rejected("value"),
        )
    ).withColumn("outcome", _outcome())
    return _write(staged, out, ["outcome"])


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order record as a valid order, a valid delete or a reject.

    Writes the valid records as a typed table and the rejects, raw, to a
    quarantine table, both from one pass over the log.
    """
    written = stage_orders(_tables(spark, data_dir), new_work_dir(spark, "conform-orders"))
    return written.select(*RECORD_ID, "order_id", "status", "is_delete", "reason")


def conform_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item record as a typed item or a reject reason.

    Writes valid items as a typed table and rejects, raw, to a quarantine
    table, from one pass over the log.
    """
    written = stage_items(_tables(spark, data_dir), new_work_dir(spark, "conform-items"))
    return written.select(*RECORD_ID, "orderItemId", "orderId", "itemPrice", "itemQuantity", "reason")


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected record of both logs, raw, with its reason, in a new quarantine table."""
    t = _tables(spark, data_dir)
    return _write(conform.quarantine_rejects(t.orders, t.items, t.trusted), new_work_dir(spark, "quarantine"))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per topic and reason."""
    return audit.reject_reason_counts(quarantine_rejects(spark, data_dir))


def strict_decode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid items; fails before it returns any when a record is rejected."""
    t = _tables(spark, data_dir)
    checked = conform.conform_order_items(t.items, t.trusted)
    bad = checked.where(F.col("reason").isNotNull()).orderBy(*RECORD_ID).select(*RECORD_ID, "reason").first()
    if bad is not None:
        raise ValueError(f"rejected record topic={bad.topic} partition={bad.partition} offset={bad.offset} reason={bad.reason}")
    return checked.select(*RECORD_ID, "orderItemId", "orderId", "itemPrice", "itemQuantity")


def order_item_history(spark: SparkSession, data_dir: str, item_id: str | None = None) -> DataFrame:
    """Every valid record of every item id in log order: first, sent again or changed.

    Reads the item log and its next landing as one log.
    """
    t = _tables(spark, data_dir)
    landed = t.items.unionByName(logs.read_log(spark, table_path(data_dir, f"{logs.ORDER_ITEM_LOG}_next")))
    items = conform.valid_items(landed, t.trusted)
    if item_id is not None:
        items = items.where(F.col("orderItemId") == item_id)
    return reports.item_history(items)


def rekey_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid items keyed by their order id instead of their item id."""
    return _items(_tables(spark, data_dir)).select(
        *RECORD_ID, F.col("orderId").alias("key"), "orderItemId", "itemPrice", "itemQuantity"
    )


# Per-order aggregation and the flagship


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item count, quantity and exact total per order id."""
    return results.order_totals(_items(_tables(spark, data_dir)))


def order_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's valid items as one sorted list."""
    return results.order_item_lists(_items(_tables(spark, data_dir)))


def aggregate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """First goal in batch: items and total per order, order left null."""
    return results.aggregate_items(_items(_tables(spark, data_dir)))


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order log read as a table: last value per key, null deletes."""
    t = _tables(spark, data_dir)
    keyed = t.orders.where(F.col("key").isNotNull()).select(
        F.col("key").cast("string").alias("key"), "value", "partition", "offset", "timestamp"
    )
    latest = results.latest_by_key(keyed, "key", ["value", "partition", "offset", "timestamp"], ["offset", "partition"])
    return latest.where(F.col("value").isNotNull()).select(
        "key", F.col("value").cast("string").alias("value"), "partition", "offset", "timestamp"
    )


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid state of every order id, deleted ones removed, written as a table."""
    return _write(results.current_orders(_orders(_tables(spark, data_dir))), new_work_dir(spark, "current-orders"))


def order_results_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship result as a plan, without writing it."""
    t = _tables(spark, data_dir)
    return results.order_results(_items(t), _orders(t))


def order_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: per order id its items, count, exact total and latest status.

    Reads both logs with explicit schemas and validates each record once
    against the entity rules and the allow-list, writing typed valid records
    and the quarantined rejects (raw bytes and reason) partitioned by
    outcome. The results are aggregated from the valid partitions only, so
    no JSON is parsed twice, and written under the working folder as a
    table partitioned into hash buckets of the order id, so that a lookup
    reads one bucket.
    """
    from ledgerline.plans.store import write_result_snapshot

    t = _tables(spark, data_dir)
    base = new_work_dir(spark, "order-results-input")
    valid = F.col("outcome") == F.lit("valid")
    items = stage_items(t, f"{base}/items").where(valid)
    orders = stage_orders(t, f"{base}/orders").where(valid)
    return write_result_snapshot(spark, results.order_results(items, orders))


def order_results_upserted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship over items deduplicated by item id."""
    t = _tables(spark, data_dir)
    deduped = reports.dedupe_item_records(_items(t))
    return results.order_results(deduped, _orders(t))


def dedupe_item_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item table by item id, the last valid record winning."""
    return reports.dedupe_item_records(_items(_tables(spark, data_dir)))


# Reports


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_status_counts(order_results_frame(spark, data_dir))


def daily_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.daily_order_revenue(_items(t), results.current_orders(_orders(t)))


def top_orders_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_orders_by_total(order_results_frame(spark, data_dir), 100)


def busiest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_orders(order_totals(spark, data_dir), 20)


def items_per_order_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.items_per_order_histogram(order_totals(spark, data_dir))


def order_completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_completion_times(_orders(_tables(spark, data_dir)))


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.orders_without_items(results.current_orders(_orders(t)), _items(t))


def items_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    orders = _orders(t)
    return reports.items_without_order(results.order_results(_items(t), orders), orders)


def deleted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.deleted_orders(_orders(_tables(spark, data_dir)))


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_version_history(_orders(_tables(spark, data_dir)))


def defaulted_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.defaulted_quantities(_items(_tables(spark, data_dir)))


# Log bookkeeping


def _both_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return t.orders.unionByName(t.items)


def partition_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets, counts and times per log partition; stores next start offsets."""
    ranges = audit.partition_offset_ranges(_both_logs(spark, data_dir))
    written = _write(ranges, new_work_dir(spark, "partition-offsets"))
    _write(audit.next_start_offsets(written), new_work_dir(spark, "next-offsets"))
    return written


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.late_records(_both_logs(spark, data_dir), 3600.0)


def hourly_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.hourly_record_counts(_both_logs(spark, data_dir))


def resent_item_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.resent_records(_tables(spark, data_dir).items)


def print_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct item record as one ``key, value`` line of text."""
    return _print(audit.print_lines(_tables(spark, data_dir).items), "printed-records")


# Approximate statistics


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_orders(_items(_tables(spark, data_dir)))


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_quantiles(order_results_frame(spark, data_dir), "total_amount", [0.5, 0.9, 0.99])


def approx_items_per_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_quantiles(order_totals(spark, data_dir), "item_count", [0.5, 0.99, 0.999])


def approx_hot_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    items = _items(_tables(spark, data_dir))
    return approx.heavy_hitters(items.select(F.col("orderId").alias("order_id")), "order_id", 0.01)


# Encodings


def encode_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order results as keyed records: text key, JSON value, result type."""
    t = _tables(spark, data_dir)
    res = results.order_results(_items(t), _orders(t))
    return encode_results(res, t.trusted)


def encode_results(res: DataFrame, trusted: DataFrame) -> DataFrame:
    order = results.result_order(F.col("status"), F.col("order_id"))
    return res.select(
        F.col("order_id").alias("key"),
        result_json(order, F.col("items"), F.col("total_amount")).alias("value"),
        result_type_id(trusted, ENTITY_ORDER_RESULT).alias("type_id"),
    )


def _print(lines: DataFrame, name: str) -> DataFrame:
    """Write the column ``line`` as text files and return the printed rows.

    The rows are kept beside the text, since a line may hold line breaks.
    """
    out = new_work_dir(lines.sparkSession, name)
    rows = _write(lines, f"{out}/rows")
    rows.select("line").write.text(f"{out}/text")
    return rows


def print_order_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each final result as one ``order_id, json`` line of text."""
    t = _tables(spark, data_dir)
    enc = encode_results(results.order_results(_items(t), _orders(t)), t.trusted)
    return _print(enc.select(F.col("key").alias("order_id"), F.concat("key", F.lit(", "), "value").alias("line")), "printed-results")


def convert_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup requests as record bytes chosen by column type."""
    req = read_lookup_requests(spark, table_path(data_dir, "lookup_requests"))
    types = {f.name: f.dataType for f in req.schema.fields}
    return req.select(
        "request_id",
        encode_value(F.col("request_id"), types["request_id"]).alias("key_bytes"),
        encode_value(F.col("order_id"), types["order_id"]).alias("value_bytes"),
        encode_value(F.col("requested_at"), types["requested_at"]).alias("time_bytes"),
    )


# Generators and user functions


def generate_order_items(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Seeded child items for every current order id."""
    from ledgerline.sources.generate import generate_order_items as generate

    current = results.current_orders(_orders(_tables(spark, data_dir)))
    return generate(current.select("order_id"), seed)


def process_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The identity user function over every distinct item record."""
    from ledgerline.operators.processors import identity, process_each, records_as_text

    return process_each(records_as_text(_tables(spark, data_dir).items), identity)


# Results over time and from other tables


def join_items_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item of both landings with its order's status when the item was recorded."""
    t = _tables(spark, data_dir)
    return timeline.items_with_order_versions(conform.valid_items(_both_landings(spark, data_dir), t.trusted), _orders(t))


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, items and money by status at the end of each day."""
    t = _tables(spark, data_dir)
    return timeline.daily_backlog(_items(t), _orders(t))


def _both_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.read_log(spark, table_path(data_dir, logs.NEXT_ITEM_LOG))


def totals_since_saved_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals over the items that landed after an earlier reader stopped."""
    t = _tables(spark, data_dir)
    saved = new_work_dir(spark, "reader-offsets")
    offsets = save_offsets(t.items, f"{saved}/run=1")
    log = _both_landings(spark, data_dir)
    totals = results.order_totals(conform.valid_items(records_since(log, offsets), t.trusted))
    save_offsets(log, f"{saved}/run=2")
    return totals


def results_from_shop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order results over logs that are seeded from the tables ``orders`` and ``lineitem``.

    The item log is validated into ``items`` beside the logs, where rejected
    lines stand apart with their reason.
    """
    trusted = _tables(spark, data_dir).trusted
    folder = new_work_dir(spark, "shop-logs")
    orders, lines = (spark.read.parquet(table_path(data_dir, name)) for name in ("orders", "lineitem"))
    seed_logs(spark, orders, lines, trusted, folder)
    t = LogTables(logs.read_log(spark, table_path(folder, logs.ORDER_LOG)), logs.read_log(spark, table_path(folder, logs.ORDER_ITEM_LOG)), trusted)
    items = stage_items(t, f"{folder}/items").where("outcome = 'valid'")
    return results.order_results(items, _orders(t))
