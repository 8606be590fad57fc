"""Seeding order and item logs from the tables of a shop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import ENTITY_ORDER, ENTITY_ORDER_ITEM, ENVELOPE, TYPE_HEADER
from ledgerline.sources.logs import ORDER_ITEM_LOG, ORDER_LOG, read_log, table_path
from ledgerline.sources.publish import log_partition


def exact_cents(amount: Column) -> Column:
    """A double as text with two decimals, null if it is null, not finite or too large.

    Rounds the shortest decimal text of the double, halves away from zero, so
    1.005 gives 1.01 although its binary value lies below.
    """
    return F.round(amount.cast("string").try_cast("decimal(38,18)"), 2).try_cast("decimal(18,2)").cast("string")


def whole_number(quantity: Column) -> Column:
    """A quantity as JSON: a whole number plainly, null as null, anything else as text, which validation refuses."""
    whole = quantity.cast("double")
    return (
        F.when(quantity.isNull(), F.lit("null"))
        .when((whole == F.floor(whole)) & (F.abs(whole) < 2.0**53), F.floor(whole).cast("long").cast("string"))
        .otherwise(F.concat(F.lit('"'), quantity.cast("string"), F.lit('"')))
    )


def write_log(records: DataFrame, path: str, trusted: DataFrame, entity: str, partitions: int = 3) -> DataFrame:
    """Write ``key`` and ``value`` (text) as envelopes with the topic and type header of ``entity``."""
    allowed = trusted.where((F.col("entity") == entity) & F.col("topic").isNotNull()).agg(F.min(F.struct("type_id", "topic"))).first()[0]
    if allowed is None:
        raise ValueError(f"no trusted type for {entity}")
    header = F.struct(F.lit(TYPE_HEADER).alias("key"), F.lit(allowed.type_id).cast("binary").alias("value"))
    envelopes = records.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(allowed.topic).alias("topic"),
        log_partition(F.col("key"), partitions).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.array(header).alias("headers"),
    )
    envelopes.select(*ENVELOPE.names).write.parquet(path)
    return read_log(records.sparkSession, path)


def seed_logs(spark: SparkSession, orders: DataFrame, lines: DataFrame, trusted: DataFrame, folder: str) -> None:
    """One pending order for each row of ``orders`` and one item for each row of ``lines``, equal rows too."""
    key = F.col("o_orderkey").cast("string")
    value = F.to_json(F.struct(key.alias("orderId"), F.lit("pending").alias("status")))
    write_log(orders.select(key.alias("key"), value.alias("value")), table_path(folder, ORDER_LOG), trusted, ENTITY_ORDER)
    order = F.col("l_orderkey").cast("string")
    item = F.concat(order, F.lit("-"), F.monotonically_increasing_id().cast("string"))
    price = F.coalesce(exact_cents(F.col("l_extendedprice")), F.lit("null"))
    text = F.format_string(
        '{"orderItemId":"%s","orderId":"%s","itemPrice":%s,"itemQuantity":%s}', "key", order, price, whole_number(F.col("l_quantity"))
    )
    items = lines.withColumn("key", item).select("key", text.alias("value"))
    write_log(items, table_path(folder, ORDER_ITEM_LOG), trusted, ENTITY_ORDER_ITEM)
