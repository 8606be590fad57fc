"""Schemas of the record envelopes, the entities and the order results.

Every read passes one of these explicitly; nothing is inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A keyed log record as landed from a topic, headers included.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType()),
                        T.StructField("value", T.BinaryType()),
                    ]
                )
            ),
        ),
    ]
)

# Columns that name one record of a log.
RECORD_ID = ["topic", "partition", "offset"]

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)

ORDER = T.StructType(
    [
        T.StructField("orderId", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

ORDER_ITEM = T.StructType(
    [
        T.StructField("orderItemId", T.StringType()),
        T.StructField("orderId", T.StringType()),
        T.StructField("itemPrice", MONEY),
        T.StructField("itemQuantity", T.IntegerType()),
    ]
)

ITEM_LIST = T.ArrayType(ORDER_ITEM)

# The JSON value of an order result record.
ORDER_RESULT = T.StructType(
    [
        T.StructField("order", ORDER),
        T.StructField("items", ITEM_LIST),
        T.StructField("totalAmount", TOTAL),
    ]
)

# Order statuses an order record may carry; case and spaces matter.
ORDER_STATUSES = ("pending", "complete")

# Header that names the value's type; the last one in a record counts.
TYPE_HEADER = "__TypeId__"

# Entity names used in the type allow-list.
ENTITY_ORDER = "order"
ENTITY_ORDER_ITEM = "order_item"
ENTITY_ORDER_RESULT = "order_result"

# Stored result table: one row per order id.
RESULT_COLUMNS = ["order_id", "status", "item_count", "total_amount", "items"]
