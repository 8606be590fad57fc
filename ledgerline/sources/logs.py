"""Reading landed record logs and their companion tables.

A log is a parquet directory (or file) of record envelopes, as a Kafka
source with headers would deliver them. Reads always pass the envelope
schema, so a log with a drifted schema fails loudly instead of being
re-inferred.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import ENVELOPE, RECORD_ID, TYPE_HEADER
from ledgerline.streaming.seen import first_records

TRUSTED_TYPES = T.StructType(
    [
        T.StructField("type_id", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("topic", T.StringType()),
    ]
)

LOOKUP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

ORDER_LOG = "order_log"
ORDER_ITEM_LOG = "order_item_log"
# The item log together with its next landing, as one log.
NEXT_ITEM_LOG = "{order_item_log,order_item_log_next}"

# Files that one micro-batch reads at most from each log.
FILES_PER_BATCH = 512


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed log with the envelope schema."""
    return spark.read.schema(ENVELOPE).parquet(path)


def read_log_stream(spark: SparkSession, data_dir: str, name: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Read log ``name`` under ``data_dir`` as a stream from its first record.

    The stream takes in ``<name>.parquet`` and later landings
    ``<name>-*.parquet``, each a file or a folder of part files. ``name`` may
    hold further alternatives, as in ``{log,log_next}``.
    """
    # Files count as new however old they are: a late landing may carry an old date.
    reader = spark.readStream.schema(ENVELOPE).option("maxFilesPerTrigger", max_files).option("maxFileAge", "36500d")
    return reader.parquet(os.path.join(data_dir, name + "{,-*}.parquet"))


def read_trusted_types(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRUSTED_TYPES).parquet(path)


def read_lookup_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOOKUP_REQUESTS).parquet(path)


@dataclass(frozen=True)
class LogTables:
    """The inputs of the order jobs: both logs and the type allow-list."""

    orders: DataFrame
    items: DataFrame
    trusted: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "LogTables":
        return cls(
            orders=read_log(spark, table_path(data_dir, ORDER_LOG)),
            items=read_log(spark, table_path(data_dir, ORDER_ITEM_LOG)),
            trusted=read_trusted_types(spark, table_path(data_dir, "trusted_types")),
        )

    @classmethod
    def load_streams(
        cls, spark: SparkSession, data_dir: str, max_files: int = FILES_PER_BATCH, item_log: str = ORDER_ITEM_LOG
    ) -> "LogTables":
        return cls(
            orders=read_log_stream(spark, data_dir, ORDER_LOG, max_files),
            items=read_log_stream(spark, data_dir, item_log, max_files),
            trusted=read_trusted_types(spark, table_path(data_dir, "trusted_types")),
        )


def last_type_header(headers: Column) -> Column:
    """Value of the last ``__TypeId__`` header as UTF-8 text, null if none."""
    typed = F.filter(headers, lambda h: h["key"] == F.lit(TYPE_HEADER))
    return F.try_element_at(typed, F.lit(-1))["value"].cast("string")


def distinct_records(records: DataFrame) -> DataFrame:
    """Drop exact copies of a record, which share (topic, partition, offset).

    ``records`` must carry the record id columns, and every other column
    must be a function of the landed row. Copies are whole-row duplicates,
    so their projections are equal, and ``distinct`` over the projection
    keeps one per record id. It plans as a hash aggregate with a partial
    step before the shuffle; the record id spreads evenly over tasks.
    On a stream use :func:`stream_distinct_records`.
    """
    missing = [c for c in RECORD_ID if c not in records.columns]
    if missing:
        raise ValueError(f"record id columns missing: {missing}")
    if records.isStreaming:
        return stream_distinct_records(records)
    return records.distinct()


def stream_distinct_records(records: DataFrame, late: str | None = None) -> DataFrame:
    """Streaming form: a bitmap of the offsets seen drops later copies.

    With ``late``, how far behind the newest record time a record may land, the
    state holds record ids instead, and those older than that leave it.
    """
    if late is None:
        return first_records(records)
    return records.withWatermark("timestamp", late).dropDuplicates([*RECORD_ID, "timestamp"])


def scan_topic(log: DataFrame) -> DataFrame:
    """Decode a log into text key, text value, record time and type header.

    One row per distinct record. Works on a batch or a streaming log.
    """
    decoded = log.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        last_type_header(F.col("headers")).alias("type_id"),
    )
    return distinct_records(decoded)


def scan_logs(tables: LogTables) -> DataFrame:
    """``scan_topic`` over both logs."""
    return scan_topic(tables.orders.unionByName(tables.items))
