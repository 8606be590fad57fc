"""Hand-built log records for tests. All ids and values are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import ENVELOPE

ORDER_TOPIC = "shop.orders"
ITEM_TOPIC = "shop.order-items"
ORDER_TYPE = "shop.model.Order"
ITEM_TYPE = "shop.model.OrderItem"
RESULT_TYPE = "shop.model.OrderResult"

BASE_TIME = dt.datetime(2026, 3, 2, 12, 0, 0)


def trusted_types(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(ORDER_TYPE, "order", ORDER_TOPIC), (ITEM_TYPE, "order_item", ITEM_TOPIC), (RESULT_TYPE, "order_result", None)],
        "type_id string, entity string, topic string",
    )


def record(topic, partition, offset, key, value, type_id="default", minutes=0, headers=None):
    if headers is None:
        default = ORDER_TYPE if topic == ORDER_TOPIC else ITEM_TYPE
        tid = default if type_id == "default" else type_id
        headers = [] if tid is None else [("__TypeId__", tid.encode())]
    return (
        None if key is None else key.encode(),
        None if value is None else value.encode(),
        topic,
        partition,
        offset,
        BASE_TIME + dt.timedelta(minutes=minutes),
        0,
        [(k, v) for k, v in headers],
    )


def log(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, ENVELOPE)


def order(offset, order_id, status="pending", partition=0, minutes=0, **kw):
    value = None if status is None else f'{{"orderId":"{order_id}","status":"{status}"}}'
    return record(ORDER_TOPIC, partition, offset, order_id, value, minutes=minutes, **kw)


def item(offset, item_id, order_id, price="10.50", qty="2", partition=0, minutes=0, **kw):
    fields = [f'"orderItemId":"{item_id}"', f'"orderId":"{order_id}"', f'"itemPrice":{price}']
    if qty is not None:
        fields.append(f'"itemQuantity":{qty}')
    return record(ITEM_TOPIC, partition, offset, item_id, "{" + ",".join(fields) + "}", minutes=minutes, **kw)
