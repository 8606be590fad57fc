"""Helpers for work on whole texts inside Arrow tasks.

Arrow batches hold thousands of rows, so their texts can be large together.
``text_slices`` cuts a batch into slices of a few megabytes, which bounds the
memory of array work; a single longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

# Odd multiplier of the polynomial word hash and its inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, stop) row ranges whose texts hold about ``limit`` bytes or are one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, stop
        start = stop


def map_texts(docs: DataFrame, work: Callable[[], Callable[[pa.Array], dict]], schema: str, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of ``docs`` and those that ``work`` makes from each text.

    ``work()`` runs once per task and returns a function from a string array
    without nulls (a null text is empty) to a dict of equally long columns.
    """
    given = docs.select(*keep) if text in keep else docs.select(*keep, text)
    place = given.columns.index(text)
    made = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = work()
        for batch in batches:
            texts = pc.fill_null(batch.column(place), "")
            for start, stop in text_slices(texts):
                made = apply(texts.slice(start, stop - start))
                columns = [batch.column(i).slice(start, stop - start) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(
                    columns + [x if isinstance(x, pa.Array) else pa.array(x) for x in made.values()], [*keep, *made]
                )

    return given.mapInArrow(run, StructType([*given.schema.fields[: len(keep)], *made.fields]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the n + 1 places where texts begin and end."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def _word_bytes() -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ((48, 58), (65, 91), (97, 123), (128, 256)):
        table[low:high] = True
    return table


# Words are runs of letters, digits and non-ASCII bytes.
WORD_BYTES = _word_bytes()
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


class Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice met."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = max(n + 1, SLICE_BYTES + 1)
            for name, base in (("up", BASE), ("down", INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal bytes hash equally anywhere."""
    up, down = Powers.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_spans(data: np.ndarray, bounds: np.ndarray, table: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all runs of bytes in ``table``, which never cross a text's bounds."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = table[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = np.zeros(len(data) + 1, bool)
    last[1:] = inside[:-1] & ~inside[1:]
    cuts = bounds[1:-1]
    joined = cuts[(cuts > 0) & (cuts < len(data))]
    joined = joined[inside[joined] & inside[joined - 1]]
    first[joined] = last[joined] = True
    return np.flatnonzero(first), np.flatnonzero(last)


def spans_as_values(joined: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Binary values of the given ``sizes`` cut one after another from ``joined`` bytes."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(joined))])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and the n + 1 places where texts begin and end among them."""
    data, bounds = text_bytes(pc.utf8_lower(texts))
    starts, ends = word_spans(data, bounds)
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)
