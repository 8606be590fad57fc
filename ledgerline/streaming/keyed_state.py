"""A user's function per key, with named, typed stores that persist.

``process_by_key`` calls the function once per key and micro-batch with the
key's new rows and its stores. A store holds one value, or a map whose entries
are read and written one by one. The stores live in the streaming checkpoint,
so they survive a stop and restart, and ``read_store`` shows them as rows.

Each call to a store goes to Spark and back, which takes longer than most
functions. Many keys with few rows each are therefore put into buckets, whose
stores are read and written at once.

``order_stores`` is such a function. Per order id it keeps ``items_seen`` (a
counter) and ``last_status`` (the status of the highest-offset valid order
record, with that offset; a later delete clears it). Neither depends on the
order in which the two logs interleave.
"""

from __future__ import annotations

import sys

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle


class MapStore:
    """A persistent map from tuples to tuples; only the entries asked for are read."""

    def __init__(self, state) -> None:
        self._state = state

    def get(self, key: tuple) -> tuple | None:
        return tuple(self._state.getValue(key)) if self._state.containsKey(key) else None

    def __setitem__(self, key: tuple, value: tuple) -> None:
        self._state.updateValue(key, value)

    def __delitem__(self, key: tuple) -> None:
        self._state.removeKey(key)

    def clear(self) -> None:
        self._state.clear()

    def keys(self) -> list[tuple]:
        return [tuple(key) for key in self._state.keys()]

    def items(self) -> Iterator[tuple[tuple, tuple]]:
        return ((tuple(key), tuple(value)) for key, value in self._state.iterator())


# Columns of a store's value, or of a map's keys and of its values.
StoreTypes = dict[str, str | tuple[str, str]]
# A value is a tuple of its columns, or None while it is empty.
Stores = dict[str, tuple | MapStore | None]
# A key's new rows, as frames or as arrays by column name.
Rows = Iterator[pd.DataFrame] | Iterator[dict[str, np.ndarray]]
KeyedFn = Callable[[tuple, Rows, Stores], pd.DataFrame | Iterator[pd.DataFrame] | list[tuple]]

BUCKET = "_bucket"
# Buckets for orders or items: few enough to cost little, many enough to stay small.
KEY_BUCKETS = 4096

ORDER_STORES = {
    "items_seen": "count long",
    "last_status": "status string, offset long, partition int, is_delete boolean",
}
OUTPUT_DDL = "order_id string, items_seen bigint, last_status string"


def bucket_of(keys: list[str], buckets: int = KEY_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


class _KeyedFunction(StatefulProcessor):
    """Hands a function the values of its stores and keeps what it leaves in them."""

    def __init__(self, function: KeyedFn, stores: StoreTypes, columns: list[str]) -> None:
        self.function, self.stores, self.columns = function, stores, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = {name: handle.getValueState(name, ddl) for name, ddl in self.stores.items() if isinstance(ddl, str)}
        self.maps = {name: MapStore(handle.getMapState(name, *ddl)) for name, ddl in self.stores.items() if not isinstance(ddl, str)}

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        values = {name: tuple(kept.get()) if kept.exists() else None for name, kept in self.kept.items()}
        before = dict(values)
        values |= self.maps
        made = self.function(key, rows, values)
        if isinstance(made, list):
            made = pd.DataFrame(made, columns=self.columns)
        yield from [made] if isinstance(made, pd.DataFrame) else made
        for name, kept in self.kept.items():
            if values[name] is None:
                kept.clear()
            elif values[name] != before[name]:
                kept.update(values[name])

    def close(self) -> None:
        pass


class _BucketFunction(StatefulProcessor):
    """Runs a function for every key of a bucket and keeps the values of all its keys together."""

    def __init__(self, function: KeyedFn, keys: T.StructType, stores: StoreTypes, columns: list[str], arrays: bool = False) -> None:
        self.function, self.keys, self.columns, self.arrays = function, keys.names, columns, arrays
        entry = lambda ddl: T.StructType().add("key", keys).add("value", T.StructType.fromDDL(ddl))
        self.stores = {name: T.StructType().add("entries", T.ArrayType(entry(ddl))) for name, ddl in stores.items()}

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = {name: handle.getValueState(name, schema) for name, schema in self.stores.items()}

    def _rows_by_key(self, rows: Iterator[pd.DataFrame]) -> dict[tuple, list]:
        found: dict[tuple, list] = {}
        for batch in rows:
            codes = batch.groupby(self.keys, sort=False, dropna=False).ngroup().to_numpy()
            order = np.argsort(codes, kind="stable")
            batch, starts = batch.iloc[order], np.flatnonzero(np.diff(codes[order], prepend=-1))
            keys = batch[self.keys].iloc[starts].itertuples(index=False, name=None)
            columns = {name: batch[name].to_numpy() for name in batch.columns} if self.arrays else {}
            for key, start, end in zip(keys, starts.tolist(), [*starts[1:].tolist(), len(batch)]):
                own = {name: values[start:end] for name, values in columns.items()} if self.arrays else batch.iloc[start:end]
                found.setdefault(key, []).append(own)
        return found

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        kept = {name: {tuple(k): tuple(v) for k, v in state.get()[0]} if state.exists() else {} for name, state in self.kept.items()}
        made, tuples = [], []
        for own, parts in self._rows_by_key(rows).items():
            values = {name: entries.get(own) for name, entries in kept.items()}
            found = self.function(own, iter(parts), values)
            if isinstance(found, list):
                tuples.extend(found)
            else:
                made.extend([found] if isinstance(found, pd.DataFrame) else found)
            for name, entries in kept.items():
                if values[name] is None:
                    entries.pop(own, None)
                else:
                    entries[own] = values[name]
        for name, state in self.kept.items():
            if kept[name]:
                state.update((list(kept[name].items()),))
            else:
                state.clear()
        yield from made
        if tuples:
            yield pd.DataFrame(tuples, columns=self.columns)

    def close(self) -> None:
        pass


def process_by_key(
    events: DataFrame,
    key: str | list[str],
    function: KeyedFn,
    stores: StoreTypes,
    output_ddl: str,
    output_mode: str = "update",
    buckets: int | None = None,
    arrays: bool = False,
) -> DataFrame:
    """Run ``function(key, rows, stores)`` for every key of a stream with new rows.

    ``stores`` maps store names to the DDL of their values, or to a pair of DDLs
    for a map's keys and values. The function changes what it is given; None
    empties a value. It returns the rows to emit, as one frame, several in turn or
    a list of tuples, with the columns of ``output_ddl``. In output mode ``append``
    they are final.

    ``buckets`` is for many keys with few rows each: keys are worked on in so many
    groups. A group's new rows and stores are in memory together, and its stores
    hold single values, no maps. A checkpoint keeps the number it began with.
    With ``arrays``, the function gets its rows as dicts of arrays by column name.
    Making a frame for a few rows takes longer than most functions.
    """
    if arrays and buckets is None:
        raise ValueError("rows come as arrays only with buckets")
    if not callable(function):
        raise TypeError("process_by_key needs a function of (key, rows, stores)")
    keys = [key] if isinstance(key, str) else key
    columns = (T.StructType.fromDDL(output_ddl) if isinstance(output_ddl, str) else output_ddl).names
    processor: StatefulProcessor = _KeyedFunction(function, stores, columns)
    if buckets is not None:
        processor = _BucketFunction(function, events.select(*keys).schema, stores, columns, arrays)
        events = events.withColumn(BUCKET, bucket_of(keys, buckets))
        keys = [BUCKET]
    return events.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=processor,
        outputStructType=output_ddl,
        outputMode=output_mode.capitalize(),
        timeMode="None",
    )


def read_store(spark: SparkSession, checkpoint: str, name: str, batch_id: int | None = None) -> DataFrame:
    """The store ``name`` of a stream's keyed function as rows, now or as it stood after a batch.

    Columns ``key`` and ``value``, and ``entry`` for a map, one row for each of its entries.
    """
    reader = spark.read.format("statestore").option("stateVarName", name)
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    rows = reader.load(checkpoint)
    if "user_map_key" in rows.columns:
        return rows.select("key", F.col("user_map_key").alias("entry"), F.col("user_map_value").alias("value"))
    if BUCKET in rows.schema["key"].dataType.names:
        return rows.select(F.inline("value.entries"))
    return rows.select("key", "value")


def last_batch(spark: SparkSession, checkpoint: str) -> int:
    """The last batch that a stream has finished."""
    commits = spark.read.format("text").load(f"{checkpoint}/commits")
    return int(commits.select(F.max(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).cast("long"))).first()[0])


def order_stores(key: tuple, rows: Rows, stores: Stores) -> list[tuple]:
    """Counts an order's items and tracks its latest status."""
    count = int(stores["items_seen"][0]) if stores["items_seen"] else 0
    best = stores["last_status"]
    for batch in rows:
        kinds = np.asarray(batch["kind"])
        at = np.flatnonzero(kinds == "order")
        count += len(kinds) - len(at)
        if len(at):
            status, offset, partition, is_delete = (np.asarray(batch[c])[at] for c in ("status", "offset", "partition", "is_delete"))
            top = np.lexsort((partition, offset))[-1] if len(at) > 1 else 0
            candidate = (status[top], int(offset[top]), int(partition[top]), bool(is_delete[top]))
            if best is None or candidate[1:3] > tuple(best[1:3]):
                best = candidate
    stores["items_seen"], stores["last_status"] = (count,), best
    status = None if best is None or best[3] else best[0]
    return [(key[0], count, status)]


def keyed_events(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Valid items and order records as one stream of events per order id."""
    item_events = items.select(
        F.col("orderId").alias("order_id"),
        F.lit("item").alias("kind"),
        F.lit(None).cast("string").alias("status"),
        F.col("offset"),
        F.col("partition"),
        F.lit(False).alias("is_delete"),
    )
    order_events = orders.select(
        "order_id",
        F.lit("order").alias("kind"),
        "status",
        "offset",
        "partition",
        "is_delete",
    )
    return item_events.unionByName(order_events)


# Worker code of this module travels with the task, so Python workers need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
