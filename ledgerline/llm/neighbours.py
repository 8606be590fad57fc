"""Nearest neighbours by inner product, found along shifted Hilbert curves.

Each curve projects all vectors to a few dimensions of its own, shifts them and
orders them by their place on a Hilbert curve, which keeps most near vectors
near. Spark sorts every curve by range; blocks of neighbouring keys are compared
with the blocks beside them, and each query merges what its curves found.

That gives good neighbours, but on vectors without clusters it misses many. The
scores found so far then bound the search through all other blocks: a block is
compared with a query only if its centre and radius allow a better score. So
the answer is exact. Tight clusters need few blocks; where vectors point evenly
in all directions, most blocks must be read for most queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import keep

CURVES = 4
AXES, BITS = 4, 10
BLOCK = 512
# Room for rounding between a matrix product and the exact sum of one pair.
SLACK = 1e-9


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of integer points (n x axes, each below 2**bits) along a Hilbert curve.

    Goes from the top bit down. In each step a point's orthant is undone by
    exchanging or inverting the lower bits, and the bits then form a Gray code.
    """
    x = cells.astype(np.int64).copy()
    axes = x.shape[1]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(axes):
            inverted = (x[:, i] >> bit) & 1 == 1
            swap = np.where(inverted, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(inverted, low, swap)
            x[:, i] ^= swap
    for i in range(1, axes):
        x[:, i] ^= x[:, i - 1]
    turn = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[:, -1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn[:, None]
    key = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(axes):
            key = (key << 1) | ((x[:, i] >> bit) & 1)
    return key


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of vectors on one curve, by direction alone."""
    random = np.random.default_rng(100 + curve)
    planes = np.linalg.qr(random.normal(size=(vectors.shape[1], min(AXES, vectors.shape[1]))))[0]
    spread = vectors @ planes / np.linalg.norm(vectors, axis=1, keepdims=True) * np.sqrt(vectors.shape[1])
    even = 1 / (1 + np.exp(-1.7 * spread))  # close to uniform for a normal spread
    shifted = (even + random.random(planes.shape[1])) / 2
    return hilbert_keys(np.minimum((shifted * (1 << BITS)).astype(np.int64), (1 << BITS) - 1), BITS)


def exact_best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of the ``k`` best ids for each query that reach its ``floor``; an id's best vector counts."""
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    distinct, code = np.unique(ids, return_inverse=True)
    if len(distinct) > k:
        best = rough
        if len(distinct) < len(ids):
            by_id = np.argsort(code, kind="stable")
            best = np.maximum.reduceat(rough[:, by_id], np.searchsorted(code[by_id], np.arange(len(distinct))), axis=1)
        floor = np.maximum(floor, np.partition(best, len(distinct) - k, axis=1)[:, len(distinct) - k] - SLACK)
    q, v = np.nonzero((rough >= floor[:, None] - SLACK) & (rough > -np.inf))
    score = (queries[q] * vectors[v]).sum(1)
    order = np.lexsort((ids[v], -score, q))
    if len(distinct) < len(ids):
        order = order[np.sort(np.unique(q[order] * len(distinct) + code[v[order]], return_index=True)[1])]
    q, v, score = q[order], v[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return query_ids[q[place < k]], ids[v[place < k]], score[place < k]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(x.as_buffer(), np.float64) for x in column])


def _sorted_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of rows in key order that do not span two curves: curve, ids, query flags, vectors."""
    held = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        while held.num_rows > BLOCK:
            yield from _cut(held.slice(0, BLOCK))
            held = held.slice(BLOCK)
    if held is not None and held.num_rows:
        yield from _cut(held)


def _cut(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    curve = table.column("curve").to_numpy()
    for own in np.unique(curve):
        part = table.filter(pa.array(curve == own))
        yield int(own), part.column("id").to_numpy(), part.column("asks").to_numpy(), _matrix(part.column("vector"))


def _window_search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = here = None
        for after in _with_end(_sorted_blocks(batches)):
            if here is not None and here[2].any():
                near = [b for b in (before, here, after) if b is not None and b[0] == here[0]]
                found = exact_best(
                    here[3][here[2]], here[1][here[2]], np.concatenate([b[3] for b in near]), np.concatenate([b[1] for b in near]), np.full(here[2].sum(), -np.inf), k
                )
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])
            before, here = here, after

    return run


def _with_end(blocks: Iterator) -> Iterator:
    yield from blocks
    yield None


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, ids, _, vectors in _sorted_blocks(batches):
        centre = vectors.mean(0)
        radius = np.linalg.norm(vectors - centre, axis=1).max()
        yield pa.RecordBatch.from_pylist([{"ids": ids.tobytes(), "vectors": vectors.tobytes(), "centre": centre.tobytes(), "radius": float(radius)}])


def _search_blocks(k: int):
    """Compares a tile of queries with a block, leaving out queries that it cannot serve better."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                floor, asked = np.frombuffer(row["floors"]), np.frombuffer(row["query_ids"], np.int64)
                queries = np.frombuffer(row["queries"]).reshape(len(asked), -1)
                most = queries @ np.frombuffer(row["centre"]) + np.linalg.norm(queries, axis=1) * row["radius"]
                open_ = most >= floor - SLACK
                if open_.any():
                    ids = np.frombuffer(row["ids"], np.int64)
                    found = exact_best(queries[open_], asked[open_], np.frombuffer(row["vectors"]).reshape(len(ids), -1), ids, floor[open_], k)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    return run


def _pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            ids, floors = part.column("id").to_numpy(), part.column("floor").to_numpy()
            yield pa.RecordBatch.from_pylist([{"query_ids": ids.tobytes(), "floors": floors.tobytes(), "queries": _matrix(part.column("vector")).tobytes()}])


def _on_curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vectors = np.stack(batch.column("vector").to_numpy(zero_copy_only=False)).astype(np.float64)
            packed = pa.array([v.tobytes() for v in vectors], pa.binary())
            for curve in range(CURVES):
                columns = [pa.array(np.full(len(vectors), curve, np.int32)), pa.array(curve_keys(vectors, curve)), batch.column("id"), batch.column("asks"), packed]
                yield pa.RecordBatch.from_arrays(columns, ["curve", "key", "id", "asks", "vector"])


def nearest(table: DataFrame, asks: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``asks`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id. Rows with a null id,
    and vectors that are null, zero, of another length than most, or hold
    null or non-finite values take no part. Rows of one id count as one, by the
    best score that any of their vectors reach. With at most ``k`` candidates, all
    are returned.
    """
    x = F.col(vector)
    fine = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))) & F.exists(x, lambda v: v != 0)
    valid = table.where(F.col(vec_id).isNotNull() & x.isNotNull() & fine)
    lengths = valid.groupBy(F.size(x).alias("length")).agg(F.count("*").alias("rows"))
    usual = lengths.orderBy(F.desc("rows"), F.desc("length")).first()
    valid = valid.where(F.size(x) == (usual.length if usual else 0)).select(
        F.col(vec_id).cast("long").alias("id"), F.coalesce(asks, F.lit(False)).alias("asks"), x.cast("array<double>").alias("vector")
    )
    placed = keep(valid.mapInArrow(_on_curves, "curve int, key long, id long, asks boolean, vector binary"), "curve-keys")
    rows = placed.count()
    tasks = max(1, -(-rows // (32 * BLOCK)))
    schema = "query_id long, vec_id long, score double"
    ordered = placed.repartitionByRange(tasks, "curve", "key", "id").sortWithinPartitions("curve", "key", "id")
    windows = keep(ordered.mapInArrow(_window_search(k), schema), "curve-windows")

    best = F.sort_array(F.collect_list(F.struct("score", "vec_id")), asc=False)
    once = windows.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    floors = once.groupBy(F.col("query_id").alias("id")).agg(F.try_element_at(best, F.lit(k)).score.alias("floor"))
    first = placed.where("curve = 0")
    blocks = first.repartitionByRange(max(1, tasks // CURVES), "key", "id").sortWithinPartitions("key", "id")
    blocks = keep(blocks.mapInArrow(_pack_blocks, "ids binary, vectors binary, centre binary, radius double"), "curve-blocks")
    queries = first.where("asks").select("id", "vector").dropDuplicates(["id", "vector"]).join(floors, "id", "left")
    tiles = queries.select("id", "vector", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
    tiles = keep(tiles.mapInArrow(_pack_queries, "query_ids binary, floors binary, queries binary"), "query-tiles")
    groups = max(1, -(-blocks.count() // 8))
    dealt = tiles.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    numbered = blocks.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))
    rest = numbered.join(dealt, "group").drop("group").mapInArrow(_search_blocks(k), schema)

    found = windows.unionByName(rest).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("away"), "vec_id"))), 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("place", "one")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("one.vec_id").alias("vec_id"), (-F.col("one.away")).alias("score")
    )
