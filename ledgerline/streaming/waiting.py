"""Holding items back until their order is known.

An item may land before its order does. It then waits in a map store and is
passed on, once, when a valid record of its order arrives. A later delete of the
order does not hold its items back again.

Orders are put into buckets. A bucket's waiting items lie in blocks of bounded
size, each read and written at once, so neither many orders nor one with many
items makes a call to the store for each item or needs much memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import RECORD_ID
from ledgerline.streaming.keyed_state import MapStore, Stores, bucket_of, process_by_key, read_store

ITEM_FIELDS = ["orderItemId", "itemPrice", "itemQuantity"]
RELEASED = [*RECORD_ID, "orderId", *ITEM_FIELDS]
WAITING_STORES = {
    "known": "order_ids array<string>",
    "waiting": (
        "block int",
        "topic array<string>, partition array<int>, offset array<long>, orderId array<string>, "
        "orderItemId array<string>, itemPrice array<decimal(18,2)>, itemQuantity array<int>",
    ),
}
RELEASED_DDL = "topic string, partition int, offset long, orderId string, orderItemId string, itemPrice decimal(18,2), itemQuantity int"
# Waiting items that are read and written at once.
BLOCK_ROWS = 10_000


def _frame(block: tuple) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(RELEASED, block)), columns=RELEASED)


def _hold(items: pd.DataFrame, waiting: MapStore) -> None:
    """Put ``items`` into the last block while it has room, then into new ones."""
    last = max((block for (block,) in waiting.keys()), default=0)
    held = waiting.get((last,))
    if held is not None and len(held[0]) < BLOCK_ROWS:
        items = pd.concat([_frame(held), items], ignore_index=True)
    elif held is not None:
        last += 1
    for number, start in enumerate(range(0, len(items), BLOCK_ROWS), last):
        block = items.iloc[start : start + BLOCK_ROWS]
        waiting[(number,)] = tuple(block[column].tolist() for column in RELEASED)


def release_known(key: tuple, rows: Iterator[pd.DataFrame], stores: Stores) -> Iterator[pd.DataFrame]:
    """The items of a bucket's orders that can be passed on now; the others wait."""
    waiting, known = stores["waiting"], set(stores["known"][0] if stores["known"] else ())
    before, early, n_early = len(known), [], 0
    for batch in rows:
        is_order = batch["is_order"].to_numpy(bool)
        known.update(batch["order_id"].to_numpy()[is_order])
        items = batch[~is_order].rename(columns={"order_id": "orderId"})[RELEASED]
        able = items["orderId"].isin(known)
        if able.any():
            yield items[able]
        if not able.all():
            early.append(items[~able])
            n_early += len(early[-1])
        if n_early >= BLOCK_ROWS:
            _hold(pd.concat(early, ignore_index=True), waiting)
            early, n_early = [], 0
    if early:
        items = pd.concat(early, ignore_index=True)
        able = items["orderId"].isin(known)
        yield items[able]
        early = items[~able]
    if len(known) > before:
        stores["known"] = (sorted(known),)
        for block in waiting.keys():
            held = _frame(waiting.get(block))
            able = held["orderId"].isin(known)
            if able.any():
                yield held[able]
                if able.all():
                    del waiting[block]
                else:
                    waiting[block] = tuple(held.loc[~able, column].tolist() for column in RELEASED)
    if len(early):
        _hold(early, waiting)


def released_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Valid items of a stream as their orders become known; ``orders`` are valid order records."""
    arrived = items.select(F.col("orderId").alias("order_id"), F.lit(False).alias("is_order"), *RECORD_ID, *ITEM_FIELDS)
    known = orders.where(~F.col("is_delete")).select(
        "order_id",
        F.lit(True).alias("is_order"),
        *RECORD_ID,
        F.lit("").alias("orderItemId"),
        F.lit(0).cast("decimal(18,2)").alias("itemPrice"),
        F.lit(0).alias("itemQuantity"),
    )
    events = arrived.unionByName(known).withColumn("bucket", bucket_of(["order_id"]))
    return process_by_key(events, "bucket", release_known, WAITING_STORES, RELEASED_DDL, "append")


def waiting_items(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The items that still wait, with the columns of released ones."""
    columns = [F.col(f"value.{column}").alias(column) for column in RELEASED]
    return read_store(spark, checkpoint, "waiting").select(F.inline(F.arrays_zip(*columns)))


# Worker code of this module travels with the task, so Python workers need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
