"""Best-fit packing of documents into sequences under several capacities.

``token_pieces`` turns texts into token pieces that fit a sequence; only longer
documents are cut. ``pack`` then places the pieces. Every sequence has three
capacities: tokens, documents and attention cost (the sum of squared piece
lengths). Pieces go in order of falling length. Each joins, among the open
sequences with room under all capacities, the one whose residual capacities fit
best: by the smallest weighted norm of what would be left over, or by the
largest weighted dot-product of the piece's sizes and the residuals.

Pieces are dealt evenly over tasks, each of which packs some thousands of them,
so no task grows with the corpus; the price is about one part-filled sequence
per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import map_texts
from ledgerline.llm.tokens import TokenIds

# Pieces that one task packs.
TASK_PIECES = 8192


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds at most, and how much each measure counts in the choice."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    rule: str = "norm"  # or "dot"


def token_pieces(docs: DataFrame, tokenizer: str, longest: int = 4096, end_id: int = 1) -> DataFrame:
    """Each document's ids, closed by ``end_id`` and cut into pieces of at most ``longest``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit). A null or
    empty text is the closing id alone. Rows are independent, so repeated rows
    and ids, and null ids, each give their own pieces.
    """

    def work():
        encoder = TokenIds(tokenizer)

        def pieces(texts: pa.Array) -> dict:
            ids, bounds = encoder.encode(texts)
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            starts = [np.arange(a, b, longest) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            ends = np.append(np.concatenate(starts)[1:], bounds[-1])
            values = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(0, ends) * 4), pa.py_buffer(ids)]
            )
            counts = np.append(0, np.cumsum([len(s) for s in starts]))
            return {"ids": pa.LargeListArray.from_arrays(pa.array(counts), values).cast(pa.list_(pa.binary()))}

        return pieces

    whole = map_texts(docs, work, "ids array<binary>", ["doc_id"])
    length = (F.octet_length("ids") / 4).cast("long")
    return whole.select("doc_id", F.posexplode("ids").alias("piece", "ids")).select(
        "doc_id", "piece", (F.col("piece").cast("long") * longest).alias("start"), length.alias("length"), "ids"
    )


def place(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each piece; ``lengths`` fall."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    sizes = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1) / limits
    weights = np.array(capacity.weights)
    left = np.ones((len(lengths), 3))  # residual capacities of the open sequences
    names = np.zeros(len(lengths), np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled = np.zeros(len(lengths), np.int64)
    room = 1e-12
    opened = used = 0
    for i, size in enumerate(sizes):
        if i % 256 == 0 and opened:
            # A sequence without room for the shortest piece takes no more.
            keep = np.flatnonzero((left[:opened] + room >= sizes[-1]).all(1))
            left[: len(keep)], names[: len(keep)] = left[keep], names[keep]
            opened = len(keep)
        rest = left[:opened] - size
        fits = np.flatnonzero((rest >= -room).all(1))
        if len(fits):
            score = -(rest[fits] ** 2 @ weights) if capacity.rule == "norm" else left[fits] @ (weights * size)
            at = fits[int(np.argmax(score))]
        else:
            at, names[opened] = opened, used
            left[at] = 1.0
            opened, used = opened + 1, used + 1
        name = names[at]
        left[at] -= size
        sequence[i], offset[i] = name, filled[name]
        filled[name] += lengths[i]
    return sequence, offset


def pack(pieces: DataFrame, n_pieces: int, capacity: Capacity | None = None) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    ``n_pieces``, their number, sets how many tasks share the work. Ties in
    length go by ``doc_id`` and ``piece``. A piece longer than a sequence, a null
    or a length below 1 is an error. Columns of the same names are replaced.
    """
    capacity = capacity or Capacity()
    given = pieces.drop("sequence_id", "offset", "_task")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b for b in batches if b.num_rows]
        if not own:
            return
        table = pa.Table.from_batches(own)
        task = table.column("_task")[0].as_py()
        keys = pd.DataFrame({k: table.column(k).to_numpy() for k in ("length", "doc_id", "piece")})
        if not keys.length.between(1, capacity.tokens).all() or (keys.length**2).max() > capacity.attention:
            raise ValueError("a piece does not fit an empty sequence")
        order = keys.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True]).index.to_numpy()
        table = table.take(pa.array(order)).drop_columns(["_task"])
        sequence, offset = place(keys.length.to_numpy()[order].astype(np.int64), capacity)
        table = table.append_column("sequence_id", pa.array((np.int64(task) << 32) + sequence))
        yield from table.append_column("offset", pa.array(offset)).to_batches()

    tasks = max(1, -(-n_pieces // TASK_PIECES))
    dealt = given.repartition(tasks, F.xxhash64("doc_id", "piece"))
    return dealt.withColumn("_task", F.spark_partition_id()).mapInArrow(run, f"{schema}, sequence_id long, offset long")
