"""Dropping copies of records with a few bits of memory for each record.

A copy may land at any time, so a stream has to remember every record it has
passed on. Offsets of a log partition are dense. They are cut into blocks, and a
block's memory is one compressed bitmap: a full block takes some twenty bytes,
one with gaps at most a bit for each offset.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerline.streaming.keyed_state import Stores, process_by_key

BLOCK_BITS = 14
BLOCK = 1 << BLOCK_BITS
# Records that a task sorts into blocks at once.
GATHERED_BYTES = 16 << 20

SEEN_STORE = {"seen_offsets": "bits binary"}


def _as_stream(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, records.schema) as stream:
        stream.write_table(records)
    return sink.getvalue().to_pybytes()


def new_records(key: tuple, rows: Iterator[pd.DataFrame], stores: Stores) -> pd.DataFrame:
    """The records of a block that its bitmap does not hold yet, each once."""
    kept = stores["seen_offsets"]
    bits = np.unpackbits(np.frombuffer(zlib.decompress(kept[0]), np.uint8)) if kept else np.zeros(BLOCK, np.uint8)
    found = []
    for packed in (value for batch in rows for value in batch["records"]):
        records = pa.ipc.open_stream(packed).read_all()
        at = records["offset"].to_numpy() & (BLOCK - 1)
        new = (bits[at] == 0) & ~pd.Series(at).duplicated().to_numpy()
        bits[at] = 1
        if new.all():
            found.append(packed)
        elif new.any():
            found.append(_as_stream(records.filter(pa.array(new))))
    stores["seen_offsets"] = (zlib.compress(np.packbits(bits).tobytes()),)
    return pd.DataFrame({"records": found})


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of several batches, of about GATHERED_BYTES."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= GATHERED_BYTES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all records of a block that are met together."""
    for table in _gathered(batches):
        if not len(table):
            continue
        keys = table.select(["topic", "partition"]).append_column("_block", pa.array(table["offset"].to_numpy() >> BLOCK_BITS))
        codes = keys.to_pandas().groupby(keys.column_names, sort=False).ngroup().to_numpy()
        order = np.argsort(codes, kind="stable")
        starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
        table, sizes = table.take(pa.array(order)), np.diff(starts, append=len(order))
        packed = pa.array([_as_stream(table.slice(start, size)) for start, size in zip(starts.tolist(), sizes.tolist())], pa.binary())
        yield from keys.take(pa.array(order[starts])).append_column("records", packed).combine_chunks().to_batches()


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    singles = (part for batch in batches for packed in batch.column(0) for part in pa.ipc.open_stream(packed.as_buffer()))
    for table in _gathered(singles):
        yield from table.to_batches()


def first_records(records: DataFrame) -> DataFrame:
    """Each record of a stream once, however late a copy of it lands.

    ``records`` has the record id, never null, and columns of plain types. Spark
    hands rows to keyed functions one by one, so a block's records travel as one value.
    """
    nested = [f.name for f in records.schema if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    if nested:
        raise TypeError(f"copies are told apart among columns of plain types, not {nested}")
    blocks = records.mapInArrow(_pack, "topic string, partition int, _block long, records binary")
    new = process_by_key(blocks, ["topic", "partition", "_block"], new_records, SEEN_STORE, "records binary", "append")
    return new.mapInArrow(_unpack, records.schema)


# Worker code of this module travels with the task, so Python workers need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
