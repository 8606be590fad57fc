"""Bookkeeping over raw logs: offsets, arrival, lateness, headers, re-sends.

These look at envelopes, not entities, and run on the raw logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.time import seconds_between, utc_hour
from ledgerline.schemas import RECORD_ID
from ledgerline.sources.logs import distinct_records

# Offsets per block when computing running maxima in parallel.
OFFSET_BLOCK = 1 << 20


def partition_offset_ranges(log: DataFrame) -> DataFrame:
    """Offset range, record counts and time range per (topic, partition).

    Copies are first folded per record id (an even shuffle), then the
    per-partition figures are a small second aggregation.
    """
    per_record = log.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("timestamp").alias("timestamp"),
        F.max(F.col("key").isNull().cast("int")).alias("_null_key"),
        F.max(F.col("value").isNull().cast("int")).alias("_null_value"),
    )
    return per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeated_rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_time"),
        F.max("timestamp").alias("max_time"),
        F.sum("_null_key").cast("long").alias("null_keys"),
        F.sum("_null_value").cast("long").alias("null_values"),
    )


def next_start_offsets(ranges: DataFrame) -> DataFrame:
    """Where a replay or restart of each partition continues."""
    return ranges.select("topic", "partition", (F.col("max_offset") + 1).alias("next_offset"))


def late_records(log: DataFrame, threshold_seconds: float = 3600.0, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose time lags the running maximum of earlier offsets.

    A running maximum per topic partition would sort each whole partition in
    one task. Instead offsets are cut into blocks: the maximum of every
    block is a small aggregate, the maximum of all earlier blocks comes from
    a window over those few rows, and each block only sorts its own records.
    """
    records = distinct_records(log.select(*RECORD_ID, "timestamp")).withColumn(
        "_block", F.floor(F.col("offset") / F.lit(block))
    )
    key = ["topic", "partition", "_block"]
    block_max = records.groupBy(*key).agg(F.max("timestamp").alias("_block_max"))
    earlier = block_max.select(
        *key,
        F.max("_block_max")
        .over(Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_block"),
    )
    within = Window.partitionBy(*key).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    marked = records.withColumn("_in_block", F.max("timestamp").over(within)).join(earlier, key, "left")
    high_water = F.greatest(F.col("_in_block"), F.col("_before_block"))
    lag = seconds_between(F.col("high_water"), F.col("timestamp"))
    return (
        marked.withColumn("high_water", high_water)
        .withColumn("lag_seconds", lag)
        .where(F.col("lag_seconds") > F.lit(threshold_seconds))
        .select(*RECORD_ID, "timestamp", "high_water", "lag_seconds")
    )


def hourly_record_counts(log: DataFrame) -> DataFrame:
    """Records, value bytes and tombstones per topic and UTC hour."""
    records = distinct_records(log.select(*RECORD_ID, "timestamp", F.length("value").alias("_len")))
    return records.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("_len"), F.lit(0)).cast("long").alias("value_bytes"),
        F.count_if(F.col("_len").isNull()).alias("tombstones"),
    )


def resent_records(log: DataFrame) -> DataFrame:
    """Groups of equal key and value bytes found at more than one offset."""
    keyed = log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    groups = keyed.groupBy("key", "value").agg(
        F.count_distinct("topic", "partition", "offset").alias("copies"),
        F.min("partition").alias("partition"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return groups.where(F.col("copies") > 1).select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "partition",
        "copies",
        "first_offset",
        "last_offset",
    )


def route_by_type(resolved: DataFrame) -> DataFrame:
    """Entity and refusal reason of each distinct record's type header."""
    return distinct_records(
        resolved.select(*RECORD_ID, "type_id", "entity", F.col("type_reason").alias("reason"))
    )


def type_header_counts(routes: DataFrame) -> DataFrame:
    """Records per topic and declared type, and whether that type is allowed."""
    return routes.groupBy("topic", "type_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max(F.col("entity").isNotNull()).alias("trusted"),
    )


def reject_reason_counts(quarantined: DataFrame) -> DataFrame:
    """Rejected records per topic and reason, with first and last time."""
    return quarantined.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def print_lines(log: DataFrame) -> DataFrame:
    """Each distinct record as ``key, value`` text; null parts print as null."""
    def text(name: str):
        return F.coalesce(F.col(name).cast("string"), F.lit("null"))

    return distinct_records(log.select(*RECORD_ID, "key", "value")).select(
        *RECORD_ID, F.concat(text("key"), F.lit(", "), text("value")).alias("line")
    )


# Reference SQL (DuckDB dialect) of the log audits, over the raw logs and
# the validation CTEs of ``conform.CHECKED_RECORDS_SQL``.
_BOTH_LOGS = """(SELECT DISTINCT ON (topic, "partition", "offset") * FROM
  (SELECT * FROM order_log UNION ALL SELECT * FROM order_item_log))"""

PARTITION_OFFSET_RANGES_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS records, count(*) - count(DISTINCT "offset") AS repeated_rows,
       min("offset") AS min_offset, max("offset") AS max_offset, min("timestamp") AS min_time, max("timestamp") AS max_time,
       count(DISTINCT CASE WHEN key IS NULL THEN "offset" END) AS null_keys,
       count(DISTINCT CASE WHEN value IS NULL THEN "offset" END) AS null_values
FROM (SELECT * FROM order_log UNION ALL SELECT * FROM order_item_log) GROUP BY topic, "partition"
"""
HOURLY_RECORD_COUNTS_SQL = f"""
SELECT topic, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour, count(*) AS records,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes, count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM {_BOTH_LOGS} GROUP BY ALL
"""
RESENT_ITEM_RECORDS_SQL = """
SELECT decode(key) AS key, decode(value) AS value, min("partition") AS "partition", count(*) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_item_log)
WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key, value HAVING count(*) > 1
"""
LATE_RECORDS_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", high_water,
       (epoch_us(high_water) - epoch_us("timestamp")) / 1000000.0 AS lag_seconds
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
      FROM {_BOTH_LOGS})
WHERE epoch_us(high_water) - epoch_us("timestamp") > 3600000000
"""
LATEST_BY_KEY_SQL = """
SELECT decode(key) AS key, decode(value) AS value, "partition", "offset", "timestamp"
FROM (SELECT * FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_log) WHERE key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1)
WHERE value IS NOT NULL
"""
ROUTE_BY_TYPE_SQL = f"""
SELECT topic, "partition", "offset", type_id, entity,
       CASE WHEN entity IS NOT NULL THEN NULL WHEN type_id IS NULL THEN 'no_type'
            WHEN type_id IN (SELECT type_id FROM trusted_types) THEN 'wrong_topic' ELSE 'untrusted_type' END AS reason
FROM (SELECT r.topic, r."partition", r."offset", r.type_id,
             (SELECT t.entity FROM trusted_types t WHERE t.type_id = r.type_id AND t.topic = r.topic) AS entity
      FROM (SELECT topic, "partition", "offset",
                   decode(list_extract(list_filter(headers, lambda h: h.key = '__TypeId__'), -1).value) AS type_id
            FROM {_BOTH_LOGS}) r)
"""
TYPE_HEADER_COUNTS_SQL = (
    "SELECT topic, type_id, count(*) AS records, bool_or(entity IS NOT NULL) AS trusted FROM ("
    + ROUTE_BY_TYPE_SQL
    + ") GROUP BY topic, type_id"
)
SCAN_TOPIC_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS value,
       decode(list_extract(list_filter(headers, lambda h: h.key = '__TypeId__'), -1).value) AS type_id
FROM {_BOTH_LOGS}
"""


def _checked(body: str) -> str:
    from ledgerline.operators.conform import CHECKED_RECORDS_SQL

    return "WITH" + CHECKED_RECORDS_SQL + "\n" + body


REJECT_REASON_COUNTS_SQL = _checked(
    """SELECT topic, reason, count(*) AS records, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM (SELECT topic, reason, "timestamp" FROM checked_orders WHERE reason IS NOT NULL
      UNION ALL SELECT topic, reason, "timestamp" FROM checked_items WHERE reason IS NOT NULL)
GROUP BY topic, reason"""
)
REKEY_BY_ORDER_SQL = _checked(
    'SELECT topic, "partition", "offset", orderId AS key, orderItemId, itemPrice, itemQuantity FROM valid_items'
)
