"""Validation of raw log records into typed entities or rejects.

Each record gets exactly one outcome: a typed entity with a null reason, or
a reason for rejecting it, the first failed check winning. Validation is a
narrow, per-record projection (no shuffle); exact copies of a record are
dropped afterwards on the small typed columns, so the shuffle that removes
them never carries the raw JSON.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.json_fields import (
    exact_int,
    exact_money,
    is_present,
    json_type,
    parse_object,
    string_field,
)
from ledgerline.operators.allow_list import resolve_types
from ledgerline.schemas import ORDER_STATUSES, RECORD_ID
from ledgerline.sources.logs import distinct_records, last_type_header

# Reject reasons, in the order the checks run.
BAD_TYPE = "bad_type"
NULL_VALUE = "null_value"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_PRICE = "bad_price"
BAD_QUANTITY = "bad_quantity"
NO_KEY = "no_key"
NO_ORDER_ID = "no_order_id"
BAD_STATUS = "bad_status"


_metric_ids = itertools.count()


def _observed(checked: DataFrame, name: str) -> DataFrame:
    """Publish record and reject counts of a validation step as metrics.

    The counts show in query progress (streams) and to listeners (batch).
    Filters are not pushed below an observation, so a later filter on
    ``reason`` reads the computed column instead of re-running the checks.
    """
    return checked.observe(
        f"{name}_{next(_metric_ids)}",
        F.count(F.lit(1)).alias("records"),
        F.count(F.col("reason")).alias("rejected"),
    )


def _with_type(log: DataFrame, trusted: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    records = log.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        "value",
        last_type_header(F.col("headers")).alias("type_id"),
        *also,
    )
    return resolve_types(records, trusted)


def check_items(log: DataFrame, trusted: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Validate every item record; copies are not removed here.

    Adds ``orderItemId``, ``orderId``, ``itemPrice`` (exact scale 2),
    ``itemQuantity`` (0 when absent or null), ``qty_defaulted`` and
    ``reason``. Typed fields are null on rejected rows. ``also`` names further
    columns of the log to keep.
    """
    typed = _with_type(log, trusted, also).withColumn("_v", parse_object(F.col("value")))
    v = F.col("_v")
    fields = typed.select(
        "*",
        v.isNotNull().alias("_obj"),
        string_field(v, "orderItemId").alias("_item_id"),
        string_field(v, "orderId").alias("_order_id"),
        is_present(v, "itemPrice").alias("_has_price"),
        exact_money(v, "itemPrice").alias("_price"),
        json_type(v, "itemQuantity").alias("_qty_t"),
        exact_int(v, "itemQuantity").alias("_qty"),
    )
    qty_defaulted = F.col("_qty_t").isNull() | (F.col("_qty_t") == F.lit("VOID"))
    reason = (
        F.when(F.col("type_reason").isNotNull(), F.lit(BAD_TYPE))
        .when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(~F.col("_obj"), F.lit(MALFORMED))
        .when(F.col("_item_id").isNull() | F.col("_order_id").isNull() | ~F.col("_has_price"), F.lit(MISSING_FIELD))
        .when(F.col("_price").isNull(), F.lit(BAD_PRICE))
        .when(~qty_defaulted & F.col("_qty").isNull(), F.lit(BAD_QUANTITY))
    )
    checked = fields.withColumn("reason", reason).withColumn("qty_defaulted", qty_defaulted)
    ok = F.col("reason").isNull()
    return _observed(checked.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        "value",
        "type_id",
        F.when(ok, F.col("_item_id")).alias("orderItemId"),
        F.when(ok, F.col("_order_id")).alias("orderId"),
        F.when(ok, F.col("_price")).alias("itemPrice"),
        F.when(ok, F.coalesce(F.col("_qty"), F.lit(0))).alias("itemQuantity"),
        F.when(ok, F.col("qty_defaulted")).alias("qty_defaulted"),
        "reason",
        *also,
    ), "item_checks")


def check_orders(log: DataFrame, trusted: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Validate every order record; copies are not removed here.

    ``order_id`` is the record key as text, for rejects too. A null value
    with a key is a valid delete whatever its headers. ``also`` names further
    columns of the log to keep.
    """
    typed = _with_type(log, trusted, also).withColumn("_v", parse_object(F.col("value")))
    v = F.col("_v")
    fields = typed.select(
        "*",
        F.col("key").cast("string").alias("order_id"),
        v.isNotNull().alias("_obj"),
        string_field(v, "orderId").alias("_value_order_id"),
        string_field(v, "status").alias("_status"),
    )
    is_delete = F.col("key").isNotNull() & F.col("value").isNull()
    reason = (
        F.when(F.col("key").isNull(), F.lit(NO_KEY))
        .when(is_delete, F.lit(None).cast("string"))
        .when(F.col("type_reason").isNotNull(), F.lit(BAD_TYPE))
        .when(~F.col("_obj"), F.lit(MALFORMED))
        .when(F.col("_value_order_id").isNull(), F.lit(NO_ORDER_ID))
        .when(~F.coalesce(F.col("_status").isin(*ORDER_STATUSES), F.lit(False)), F.lit(BAD_STATUS))
    )
    checked = fields.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return _observed(checked.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        "value",
        "type_id",
        "order_id",
        F.when(ok & ~is_delete, F.col("_status")).alias("status"),
        (ok & is_delete).alias("is_delete"),
        "reason",
        *also,
    ), "order_checks")


def conform_order_items(log: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row per distinct item record: typed fields, or only a reason."""
    return distinct_records(
        check_items(log, trusted).select(
            *RECORD_ID, "orderItemId", "orderId", "itemPrice", "itemQuantity", "reason"
        )
    )


def conform_orders(log: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row per distinct order record: status or delete flag, or a reason."""
    return distinct_records(
        check_orders(log, trusted).select(*RECORD_ID, "order_id", "status", "is_delete", "reason")
    )


def landed_items(log: DataFrame, trusted: DataFrame) -> DataFrame:
    """Valid item records as they landed, copies included, for steps that copies do not change."""
    return (
        check_items(log, trusted)
        .where(F.col("reason").isNull())
        .select(
            *RECORD_ID,
            "timestamp",
            "orderItemId",
            "orderId",
            "itemPrice",
            "itemQuantity",
            "qty_defaulted",
        )
    )


def valid_items(log: DataFrame, trusted: DataFrame) -> DataFrame:
    """Distinct valid item records with their record time and key columns."""
    return distinct_records(landed_items(log, trusted))


def landed_order_records(log: DataFrame, trusted: DataFrame) -> DataFrame:
    """Valid order records and valid deletes as they landed, copies included."""
    return (
        check_orders(log, trusted)
        .where(F.col("reason").isNull())
        .select(*RECORD_ID, "timestamp", "order_id", "status", "is_delete")
    )


def valid_order_records(log: DataFrame, trusted: DataFrame) -> DataFrame:
    """Distinct valid order records and valid deletes."""
    return distinct_records(landed_order_records(log, trusted))


def rejects(check: DataFrame) -> DataFrame:
    """Rejected rows of a checked log, raw bytes unchanged, one per record."""
    return distinct_records(
        check.where(F.col("reason").isNotNull()).select(
            *RECORD_ID, "timestamp", "key", "value", "reason"
        )
    )


def quarantine_rejects(orders: DataFrame, items: DataFrame, trusted: DataFrame) -> DataFrame:
    """Every rejected record of both logs with the reason it was refused."""
    return rejects(check_orders(orders, trusted)).unionByName(rejects(check_items(items, trusted)))


def strict_items(log: DataFrame, trusted: DataFrame) -> DataFrame:
    """Valid item rows, for the strict mode that refuses any bad record."""
    return conform_order_items(log, trusted).where(F.col("reason").isNull()).drop("reason")


def item_struct() -> Column:
    return F.struct("orderItemId", "orderId", "itemPrice", "itemQuantity")


# Reference SQL (DuckDB dialect) for the validation rules above, used by the
# tests to check the Spark jobs on the same tables. ``checked_items`` and
# ``checked_orders`` hold one row per distinct record with its reason.
CHECKED_RECORDS_SQL = """
item_rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_item_log
), item_parsed AS (
  SELECT topic, "partition", "offset", "timestamp", key, value,
         decode(list_extract(list_filter(headers, lambda h: h.key = '__TypeId__'), -1).value) AS type_id,
         CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS txt
  FROM item_rec
), item_typed AS (
  SELECT *,
         coalesce(EXISTS (SELECT 1 FROM trusted_types t WHERE t.type_id = p.type_id AND t.topic = p.topic), false) AS type_ok,
         CASE WHEN json_valid(txt) THEN txt END AS jtxt
  FROM item_parsed p
), item_obj AS (
  SELECT *, coalesce(json_type(jtxt) = 'OBJECT', false) AS obj,
         CASE WHEN json_type(jtxt) = 'OBJECT' THEN jtxt END AS otxt
  FROM item_typed
), item_fields AS (
  SELECT *,
         json_type(otxt, '$."orderItemId"') AS t_item,
         json_type(otxt, '$."orderId"') AS t_order,
         json_type(otxt, '$."itemPrice"') AS t_price,
         json_type(otxt, '$."itemQuantity"') AS t_qty,
         TRY_CAST(json_extract(otxt, '$."itemPrice"')::VARCHAR AS DECIMAL(38,18)) AS wide_price,
         TRY_CAST(json_extract(otxt, '$."itemQuantity"')::VARCHAR AS INTEGER) AS int_qty
  FROM item_obj
), checked_items AS (
  SELECT topic, "partition", "offset", "timestamp", key, value,
         CASE WHEN NOT type_ok THEN 'bad_type'
              WHEN value IS NULL THEN 'null_value'
              WHEN NOT obj THEN 'malformed'
              WHEN t_item IS DISTINCT FROM 'VARCHAR' OR t_order IS DISTINCT FROM 'VARCHAR'
                   OR t_price IS NULL OR t_price = 'NULL' THEN 'missing_field'
              WHEN t_price NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR wide_price IS NULL
                   OR wide_price <> round(wide_price, 2) OR abs(wide_price) >= 1e16 THEN 'bad_price'
              WHEN t_qty IS NOT NULL AND t_qty <> 'NULL'
                   AND (t_qty NOT IN ('UBIGINT', 'BIGINT') OR int_qty IS NULL) THEN 'bad_quantity'
         END AS reason,
         json_extract_string(otxt, '$."orderItemId"') AS orderItemId,
         json_extract_string(otxt, '$."orderId"') AS orderId,
         CAST(wide_price AS DECIMAL(18,2)) AS itemPrice,
         coalesce(int_qty, 0) AS itemQuantity,
         (t_qty IS NULL OR t_qty = 'NULL') AS qty_defaulted
  FROM item_fields
), valid_items AS (
  SELECT topic, "partition", "offset", "timestamp", orderItemId, orderId, itemPrice, itemQuantity, qty_defaulted
  FROM checked_items WHERE reason IS NULL
), order_rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_log
), order_parsed AS (
  SELECT topic, "partition", "offset", "timestamp", key, value,
         CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS order_id,
         decode(list_extract(list_filter(headers, lambda h: h.key = '__TypeId__'), -1).value) AS type_id,
         CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS txt
  FROM order_rec
), order_typed AS (
  SELECT *,
         coalesce(EXISTS (SELECT 1 FROM trusted_types t WHERE t.type_id = p.type_id AND t.topic = p.topic), false) AS type_ok,
         CASE WHEN json_valid(txt) THEN txt END AS jtxt
  FROM order_parsed p
), order_obj AS (
  SELECT *, coalesce(json_type(jtxt) = 'OBJECT', false) AS obj,
         CASE WHEN json_type(jtxt) = 'OBJECT' THEN jtxt END AS otxt
  FROM order_typed
), checked_orders AS (
  SELECT topic, "partition", "offset", "timestamp", key, value, order_id,
         CASE WHEN key IS NULL THEN 'no_key'
              WHEN value IS NULL THEN NULL
              WHEN NOT type_ok THEN 'bad_type'
              WHEN NOT obj THEN 'malformed'
              WHEN json_type(otxt, '$."orderId"') IS DISTINCT FROM 'VARCHAR' THEN 'no_order_id'
              WHEN json_type(otxt, '$."status"') IS DISTINCT FROM 'VARCHAR'
                   OR json_extract_string(otxt, '$."status"') NOT IN ('pending', 'complete') THEN 'bad_status'
         END AS reason,
         key IS NOT NULL AND value IS NULL AS is_delete,
         json_extract_string(otxt, '$."status"') AS raw_status
  FROM order_obj
), valid_orders AS (
  SELECT topic, "partition", "offset", "timestamp", order_id, is_delete,
         CASE WHEN is_delete THEN NULL ELSE raw_status END AS status
  FROM checked_orders WHERE reason IS NULL
)"""

CONFORM_ORDER_ITEMS_SQL = (
    "WITH"
    + CHECKED_RECORDS_SQL
    + """
SELECT topic, "partition", "offset",
       CASE WHEN reason IS NULL THEN orderItemId END AS orderItemId,
       CASE WHEN reason IS NULL THEN orderId END AS orderId,
       CASE WHEN reason IS NULL THEN itemPrice END AS itemPrice,
       CASE WHEN reason IS NULL THEN itemQuantity END AS itemQuantity,
       reason
FROM checked_items"""
)

CONFORM_ORDERS_SQL = (
    "WITH"
    + CHECKED_RECORDS_SQL
    + """
SELECT topic, "partition", "offset", order_id,
       CASE WHEN reason IS NULL AND NOT is_delete THEN raw_status END AS status,
       reason IS NULL AND is_delete AS is_delete,
       reason
FROM checked_orders"""
)

QUARANTINE_REJECTS_SQL = (
    "WITH"
    + CHECKED_RECORDS_SQL
    + """
SELECT topic, "partition", "offset", "timestamp", key, value, reason FROM checked_orders WHERE reason IS NOT NULL
UNION ALL
SELECT topic, "partition", "offset", "timestamp", key, value, reason FROM checked_items WHERE reason IS NOT NULL"""
)
