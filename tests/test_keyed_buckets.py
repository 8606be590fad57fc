"""Functions over many keys call their stores a few times only. All records are made up."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import types as T

from ledgerline.session import new_work_dir
from ledgerline.streaming.journal import replaced_records
from ledgerline.streaming.keyed_state import ORDER_STORES, _BucketFunction, order_stores, process_by_key, read_store
from ledgerline.streaming.runner import run_foreach_batch
from ledgerline.streaming.seen import BLOCK, _pack, new_records
from ledgerline.streaming.waiting import release_known


class CountedValue:
    """A value store in memory that counts its calls."""

    def __init__(self) -> None:
        self.value, self.calls = None, 0

    def exists(self) -> bool:
        self.calls += 1
        return self.value is not None

    def get(self) -> tuple:
        self.calls += 1
        return self.value

    def update(self, value: tuple) -> None:
        self.calls += 1
        self.value = value

    def clear(self) -> None:
        self.update(None)


def test_many_orders_share_a_few_store_calls(spark):
    columns = ["order_id", "items_seen", "last_status"]
    orders = _BucketFunction(order_stores, T.StructType.fromDDL("order_id string"), ORDER_STORES, columns)
    orders.kept = {name: CountedValue() for name in ORDER_STORES}
    item = lambda order, offset: (order, "item", None, offset, 0, False)
    first = [item(f"o{n % 500}", n) for n in range(1000)] + [("o1", "order", "pending", 5, 0, False), ("o2", "order", "complete", 9, 0, False)]
    second = [item("o1", 1000), ("o1", "order", "late", 4, 0, False), ("o2", "order", None, 10, 0, True), ("new", "order", "pending", 11, 0, False)]
    got = {}
    for rows in (first, second):
        frame = pd.DataFrame(rows, columns=["order_id", "kind", "status", "offset", "partition", "is_delete"])
        for made in orders.handleInputRows((0,), iter([frame.iloc[::2], frame.iloc[1::2]]), None):
            assert made["order_id"].is_unique
            got |= {order: state for order, *state in made.itertuples(index=False, name=None)}
    assert len(got) == 501
    assert (got["o0"], got["o1"], got["o2"], got["new"]) == ([2, None], [3, "pending"], [2, None], [0, "pending"])
    assert all(store.calls <= 6 for store in orders.kept.values())


def test_orders_get_their_rows_as_arrays():
    got = []

    def both(key, rows, stores):
        rows = list(rows)
        got.extend(type(values) for batch in rows for values in batch.values())
        return order_stores(key, iter(rows), stores)

    orders = _BucketFunction(both, T.StructType().add("order_id", "string"), {}, ["order_id", "items_seen", "last_status"], arrays=True)
    orders.kept = {name: CountedValue() for name in ORDER_STORES}
    rows = [("a", "item", None, 0, 0, False), ("b", "order", "late", 3, 0, False), ("a", "item", None, 1, 0, False), ("b", "order", "new", 4, 0, False)]
    frame = pd.DataFrame(rows, columns=["order_id", "kind", "status", "offset", "partition", "is_delete"])
    made = pd.concat(orders.handleInputRows((0,), iter([frame]), None))
    assert made.values.tolist() == [["a", 2, None], ["b", 0, "new"]]
    assert set(got) == {np.ndarray}


def test_records_of_a_block_travel_as_one_value():
    records = pa.table({"topic": ["t"] * 6, "partition": [0, 1, 0, 1, 0, 0], "offset": [0, 1, 2, 3, BLOCK, 2]})
    packed = pa.Table.from_batches(_pack(iter(records.to_batches(max_chunksize=2))))
    assert sorted(zip(*(packed[name].to_pylist() for name in ("partition", "_block")))) == [(0, 0), (0, 1), (1, 0)]
    stores = {"seen_offsets": None}
    first = packed.filter(pa.array([key == (0, 0) for key in zip(packed["partition"].to_pylist(), packed["_block"].to_pylist())]))
    rows = lambda: iter([first.select(["records"]).to_pandas()])
    kept = new_records(("t", 0, 0), rows(), stores)
    assert [pa.ipc.open_stream(value).read_all()["offset"].to_pylist() for value in kept["records"]] == [[0, 2]]
    assert len(new_records(("t", 0, 0), rows(), stores)) == 0


def test_stores_of_a_bucket_are_read_by_key_before_and_after_a_landing(spark):
    root = new_work_dir(spark, "buckets")
    for rows in ([("a", 1), ("b", 1)], [("b", 2), ("c", 3)]):
        spark.createDataFrame(rows, "letter string, n long").coalesce(1).write.mode("append").parquet(f"{root}/in")
        events = spark.readStream.schema("letter string, n long").parquet(f"{root}/in")

        def total(key, rows, stores):
            stores["sum"] = ((stores["sum"] or (0,))[0] + sum(int(batch["n"].sum()) for batch in rows),)
            return [(key[0], stores["sum"][0])]

        kept = process_by_key(events, "letter", total, {"sum": "n long"}, "letter string, n long", buckets=1)
        run_foreach_batch(kept, lambda df, _: df.collect(), f"{root}/checkpoint")
    seen = lambda at: {tuple(r) for r in read_store(spark, f"{root}/checkpoint", "sum", at).select("key.letter", "value.n").collect()}
    assert seen(0) == {("a", 1), ("b", 1)}
    assert seen(None) == {("a", 1), ("b", 3), ("c", 3)}


def test_replaced_records_are_kept_in_one_value():
    stores = {"last_record": None}
    frame = lambda rows: iter([pd.DataFrame(rows, columns=["key", "offset", "order_id", "price", "quantity"])])
    d = Decimal
    first = [(b"%d" % n, n, "a", d("1.00"), 1) for n in range(1000)] + [(b"7", 1000, "b", d("2.00"), 3)]
    assert len(replaced_records(("items", 0, 0), frame(first), stores)) == 1001
    # A copy of an earlier record, and two new ones of one item.
    again = [first[7], (b"7", 1002, "c", d("3.00"), 1), (b"7", 1001, "b", d("2.00"), 4)]
    made = replaced_records(("items", 0, 0), frame(again), stores)
    assert made[["offset", "order_id", "old_offset", "old_order_id", "old_quantity"]].values.tolist() == [[1001, "b", 1000, "b", 3], [1002, "c", 1001, "b", 4]]
    assert len(stores["last_record"][0]) == 1000


class CountedMap(dict):
    """A map store in memory that counts its calls."""

    calls = 0

    def keys(self) -> list:
        self.calls += 1
        return list(super().keys())

    def get(self, key):
        self.calls += 1
        return super().get(key)

    def __setitem__(self, key, value) -> None:
        self.calls += 1
        super().__setitem__(key, value)


def test_items_wait_in_blocks():
    columns = ["order_id", "is_order", "topic", "partition", "offset", "orderItemId", "itemPrice", "itemQuantity"]
    item = lambda n, order: (order, False, "items", 0, n, f"i{n}", Decimal("1.00"), 1)
    order = lambda name: (name, True, "orders", 0, 0, "", Decimal("0.00"), 0)
    stores = {"known": None, "waiting": CountedMap()}

    def passed(rows):
        frames = iter([pd.DataFrame(rows[at : at + 7000], columns=columns) for at in range(0, len(rows), 7000)])
        return sorted(offset for made in release_known((0,), frames, stores) for offset in made["offset"])

    held = lambda: sorted(offset for block in stores["waiting"].values() for offset in block[2])
    assert passed([item(n, "ab"[n % 2]) for n in range(25_000)]) == []
    assert passed([item(25_000, "a"), item(25_001, "c"), order("a")]) == [*range(0, 25_000, 2), 25_000]
    assert held() == [*range(1, 25_000, 2), 25_001]
    assert passed([item(25_002, "a"), order("b")]) == [*range(1, 25_000, 2), 25_002]
    assert held() == [25_001]
    assert stores["waiting"].calls < 50
