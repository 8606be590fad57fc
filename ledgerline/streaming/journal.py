"""What each item record adds to its order, or takes from it.

An item that is sent again replaces its record before. Changing its price or
quantity adjusts its order by the difference; moving it to another order takes
it from one and adds it to the other. The last record of every item is kept in
a store, so adjustments go on across batches, stops and restarts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.conform import check_items
from ledgerline.schemas import RECORD_ID, TOTAL
from ledgerline.streaming.keyed_state import Stores, process_by_key
from ledgerline.streaming.seen import first_records

# Parts of a log partition that are worked on side by side. Each keeps the last
# records of its items as columns, read and written at once.
SHARDS = 1024

ITEM_STORES = {
    "last_record": "key array<binary>, offset array<long>, order_id array<string>, price array<decimal(18,2)>, quantity array<int>"
}
RECORD_COLUMNS = ["key", "offset", "order_id", "price", "quantity"]
REPLACED_DDL = (
    "topic string, partition int, offset long, order_id string, price decimal(18,2), quantity int, "
    "old_offset long, old_order_id string, old_price decimal(18,2), old_quantity int"
)


def replaced_records(key: tuple, rows: Iterator[pd.DataFrame], stores: Stores) -> pd.DataFrame:
    """Each new record of the items in a shard beside the one that it replaces.

    Records come in offset order from batch to batch. One that is not behind the
    last record of its item is a copy and changes nothing.
    """
    new = pd.concat(rows, ignore_index=True)[RECORD_COLUMNS].drop_duplicates("offset")
    new["key"] = new["key"].map(bytes)
    last = pd.DataFrame(dict(zip(RECORD_COLUMNS, stores["last_record"] or [[]] * len(RECORD_COLUMNS))))
    last["key"] = last["key"].map(bytes)
    new = new[~(new["offset"] <= new["key"].map(dict(zip(last["key"], last["offset"]))))]
    both = pd.concat([last.assign(new=False), new.assign(new=True)] if len(last) else [new.assign(new=True)], ignore_index=True)
    both = both.sort_values("offset", kind="stable")
    old = both.groupby("key", sort=False)[RECORD_COLUMNS[1:]].shift(1).add_prefix("old_")
    made = both.join(old)[both["new"]].drop(columns=["key", "new"]).astype({"old_offset": "Int64", "old_quantity": "Int64"})
    kept = both.drop_duplicates("key", keep="last")
    stores["last_record"] = tuple(kept[column].tolist() for column in RECORD_COLUMNS)
    made.insert(0, "topic", key[0])
    made.insert(1, "partition", key[1])
    return made


def _adjustments(replaced: DataFrame) -> DataFrame:
    """One row for each order that a record affects, without those that change nothing."""
    def of(name: str, price: Column, quantity: Column) -> Column:
        amount = (price * quantity).cast(TOTAL)
        return F.struct(F.col(name).alias("order_id"), amount.alias("amount"), quantity.cast("long").alias("quantity"))

    new = of("order_id", F.col("price"), F.col("quantity"))
    old = of("old_order_id", -F.col("old_price"), F.col("old_quantity"))
    old = old.withField("quantity", -old["quantity"])
    both = F.struct(
        F.col("order_id"), (new["amount"] + old["amount"]).cast(TOTAL).alias("amount"), (new["quantity"] + old["quantity"]).alias("quantity")
    )
    parts = (
        F.when(F.col("old_order_id").isNull(), F.array(new)).when(F.col("order_id") == F.col("old_order_id"), F.array(both)).otherwise(F.array(new, old))
    )
    return replaced.select(*RECORD_ID, F.explode(parts).alias("part")).select(*RECORD_ID, "part.*").where("amount != 0 or quantity != 0")


def item_adjustments(items_log: DataFrame, trusted: DataFrame) -> DataFrame:
    """The journal of an item log stream, to be appended to a table.

    Records without a key replace nothing and are never replaced.
    """
    valid = check_items(items_log, trusted).where(F.col("reason").isNull())
    records = valid.select(*RECORD_ID, "key", F.col("orderId").alias("order_id"), F.col("itemPrice").alias("price"), F.col("itemQuantity").alias("quantity"))
    keyed = records.where("key is not null").withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(SHARDS)).cast("int"))
    replaced = process_by_key(keyed, ["topic", "partition", "shard"], replaced_records, ITEM_STORES, REPLACED_DDL, "append")
    single = records.where("key is null").drop("key")
    return _adjustments(replaced.unionByName(first_records(single), allowMissingColumns=True))


# Worker code of this module travels with the task, so Python workers need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
