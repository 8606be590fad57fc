"""Ranked lexical search: the documents that score highest for each query, exactly.

A document is a sparse vector over the queries' terms, a query a vector of term
weights, and the score their inner product in whole numbers. Each task arranges
its documents in ball trees. A node keeps the centroid of its documents and how
far they lie from it, which bounds the score of all of them at once. A query
visits nodes by descending bound and stops when no bound reaches its best
scores so far.

Distances are kept for slices of the terms, not for all terms at once: bounds
summed over slices are much closer, since a document is rarely unusual in the
few slices that hold a query's terms. All bounds are whole numbers rounded up,
so none is ever too low.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import keep, ranked
from ledgerline.llm.text import map_texts, spans_as_values, text_bytes, word_spans

BEST = 50
# Queries searched together. Their terms and weights travel to every task.
QUERY_BLOCK = 1000
TREE_DOCS, TREE_ENTRIES, LEAF_DOCS = 8192, 1 << 21, 64
SLICES = 1024

# A term is a run of characters that are not ASCII signs or controls.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LOWER_BYTES = np.arange(256, dtype=np.uint8)
LOWER_BYTES[65:91] += 32
TERM_BYTES = np.ones(256, bool)
for _low, _high in ((0x00, 0x30), (0x3A, 0x41), (0x5B, 0x61), (0x7B, 0x80)):
    TERM_BYTES[_low:_high] = False

# Stands for a null id inside tasks; sorts last.
NO_ID = np.iinfo(np.int64).max


def terms(text: str | Column) -> Column:
    """The terms of a text, with A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(TERM), F.lit(0))


def term_counts(docs: DataFrame, vocabulary: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text) and how often it holds terms of ``vocabulary``.

    ``at`` lists places in the vocabulary and ``tf`` the counts.
    """

    def work():
        known = pa.array([t.encode() for t in vocabulary], pa.large_binary())

        def apply(texts: pa.Array) -> dict:
            data, bounds = text_bytes(texts)
            data = LOWER_BYTES[data]
            starts, ends = word_spans(data, bounds, TERM_BYTES)
            place = np.searchsorted(starts, bounds)
            found = pc.fill_null(pc.index_in(spans_as_values(data[TERM_BYTES[data]], ends - starts), known), -1).to_numpy()
            owner = np.repeat(np.arange(len(texts)), np.diff(place))[found >= 0]
            codes, pairs = pd.factorize(owner * len(known) + found[found >= 0])
            cuts = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(known)).astype(np.int32)
            as_lists = lambda values: pa.ListArray.from_arrays(pa.array(cuts), pa.array(values.astype(np.int32)))
            return {"n": np.diff(place), "at": as_lists(pairs % max(len(known), 1)), "tf": as_lists(np.bincount(codes, minlength=len(pairs)))}

        return apply

    given = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_texts(given, work, "n long, at array<int>, tf array<int>", ["doc_id"])


@dataclass(frozen=True)
class Corpus:
    """Totals over all documents that scores depend on."""

    documents: int
    terms: int

    def weight(self, holding: int) -> int:
        """The weight of a term that ``holding`` documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1)))

    def value(self, tf: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What a term adds per unit of weight to a document of ``n`` terms that holds it ``tf`` times."""
        length = 100 - 50 + (50 * n * self.documents) // max(self.terms, 1)
        return (1_000_000_000 * tf) // (1000 * tf + 20 * length)


class Vectors:
    """Sparse vectors: row i has entries ``begins[i]`` to ``begins[i + 1]``."""

    def __init__(self, begins: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
        self.begins, self.at, self.value = begins, at, value

    def rows(self, chosen: np.ndarray) -> "Vectors":
        sizes = (self.begins[1:] - self.begins[:-1])[chosen]
        begins = np.append(0, np.cumsum(sizes))
        entries = np.repeat(self.begins[chosen] - begins[:-1], sizes) + np.arange(begins[-1])
        return Vectors(begins, self.at[entries], self.value[entries])

    def sums(self, values: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
        """Sums by row of ``values``, which belong to the entries of rows ``first`` to ``last``."""
        begins = self.begins[first:] if last is None else self.begins[first : last + 1]
        total = np.append(0, np.cumsum(values))
        return total[begins[1:] - begins[0]] - total[begins[:-1] - begins[0]]

    def scores(self, weight: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
        """Inner products of rows ``first`` to ``last`` with a dense vector."""
        own = slice(self.begins[first], self.begins[-1 if last is None else last])
        return self.sums(self.value[own] * weight[self.at[own]], first, last)


class BallTree:
    """Documents in the order of the tree's leaves; node i covers rows ``spans[i]``."""

    def __init__(self, ids: np.ndarray, vectors: Vectors, n_terms: int) -> None:
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        centroids, radii, order = [], [], []

        def grow(own: np.ndarray, start: int) -> int:
            node = len(self.spans)
            self.spans.append((start, start + len(own)))
            self.children.append(None)
            rows = vectors.rows(own)
            centroid = np.bincount(rows.at, rows.value, n_terms).astype(np.int64) // len(own)
            centroids.append(centroid)
            radii.append(self._radii(rows, centroid))
            if len(own) <= LEAF_DOCS:
                order.append(own)
                return node
            # The document farthest from the centroid, and the one farthest from that.
            norms = rows.sums(rows.value * rows.value)
            ends = [centroid]
            for _ in range(2):
                far = int(np.argmax(norms - 2 * rows.scores(ends[-1])))
                dense = np.zeros(n_terms, np.int64)
                entries = slice(rows.begins[far], rows.begins[far + 1])
                dense[rows.at[entries]] = rows.value[entries]
                ends.append(dense)
            apart = np.argsort(rows.scores(ends[2] - ends[1]), kind="stable")
            half = len(own) // 2
            self.children[node] = (grow(own[apart[:half]], start), grow(own[apart[half:]], start + half))
            return node

        grow(np.arange(len(ids)), 0)
        order = np.concatenate(order)
        self.ids, self.vectors = ids[order], vectors.rows(order)
        self.centroids, self.radii = np.stack(centroids, 1), np.stack(radii, 1)

    @staticmethod
    def _radii(rows: Vectors, centroid: np.ndarray) -> np.ndarray:
        """For each slice of the terms, at least the distance of the farthest row from the centroid."""
        n = len(rows.begins) - 1
        near = centroid[rows.at]
        owner = np.repeat(np.arange(n), np.diff(rows.begins))
        change = np.bincount(owner * SLICES + rows.at % SLICES, (rows.value - near) ** 2 - near**2, n * SLICES)
        empty = np.bincount(np.arange(len(centroid)) % SLICES, centroid**2, SLICES)
        squares = np.maximum(change.reshape(n, SLICES).max(0) + empty, 0)
        return np.ceil(np.sqrt(squares) * (1 + 1e-9)).astype(np.int64) + 1

    def search(self, query: "Query", weight: np.ndarray, best: "BestDocuments") -> None:
        """Offers ``best`` all documents that can be among them; ``weight`` is the query as a dense vector."""
        bounds = query.weight @ self.centroids[query.at] + query.norms @ self.radii[query.slices]
        waiting = [(-bounds[0], 0)]
        while waiting and -waiting[0][0] >= best.least:
            bound, node = heapq.heappop(waiting)
            if self.children[node] is None:
                first, last = self.spans[node]
                best.offer(self.vectors.scores(weight, first, last), self.ids[first:last])
            else:
                for child in self.children[node]:
                    heapq.heappush(waiting, (max(bound, -bounds[child]), child))


class Query:
    """A query's terms and weights, and the length of its vector in each slice of the terms, rounded up."""

    def __init__(self, at: np.ndarray, weight: np.ndarray) -> None:
        self.at, self.weight = at, weight
        squares = np.bincount(at % SLICES, weight.astype(float) ** 2, SLICES)
        self.slices = np.flatnonzero(squares)
        self.norms = np.ceil(np.sqrt(squares[self.slices]) * (1 + 1e-9)).astype(np.int64)


class BestDocuments:
    """The best scores above 0 met so far, ties by id."""

    def __init__(self, size: int) -> None:
        self.size, self.least = size, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.size:
            self.least = int(self.scores[-1])


def _trees(batches: Iterator[pa.RecordBatch], corpus: Corpus, n_terms: int) -> Iterator[BallTree]:
    """Ball trees of at most TREE_DOCS documents and about TREE_ENTRIES terms."""
    held: list[tuple[np.ndarray, ...]] = []

    def tree() -> BallTree:
        ids, sizes, at, value = (np.concatenate(part) for part in zip(*held, strict=True))
        held.clear()
        return BallTree(ids, Vectors(np.append(0, np.cumsum(sizes)), at, value), n_terms)

    for whole in batches:
        for start in range(0, len(whole), 1024):
            batch = whole.slice(start, 1024)
            ids = pc.fill_null(batch.column(0), NO_ID).to_numpy()
            sizes = pc.list_value_length(batch.column(2)).to_numpy().astype(np.int64)
            tf = batch.column(3).flatten().to_numpy().astype(np.int64)
            value = corpus.value(tf, np.repeat(batch.column(1).to_numpy(), sizes))
            some = sizes > 0
            held.append((ids[some], sizes[some], batch.column(2).flatten().to_numpy().astype(np.int64), value))
            if sum(len(h[0]) for h in held) > TREE_DOCS - 1024 or sum(len(h[2]) for h in held) > TREE_ENTRIES:
                if any(len(h[0]) for h in held):
                    yield tree()
    if any(len(h[0]) for h in held):
        yield tree()


def _search_block(docs: DataFrame, queries: list, best: int) -> DataFrame:
    """``item``, ``doc_id``, ``score`` of each task's best documents for ``queries`` (``item``, ``terms``)."""
    vocabulary = sorted({t for q in queries for t in q.terms})
    place = {t: i for i, t in enumerate(vocabulary)}
    counts = keep(term_counts(docs, vocabulary), "term-counts")
    totals = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    corpus = Corpus(*totals)
    holding = np.zeros(len(vocabulary), np.int64)
    for row in counts.select(F.explode("at").alias("at")).groupBy("at").count().collect():
        holding[row["at"]] = row["count"]
    weights = np.array([corpus.weight(int(h)) for h in holding], np.int64)
    own = [np.array(sorted(place[t] for t in q.terms), np.int64) for q in queries]
    items = [q.item for q in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [Query(at, weights[at]) for at in own]
        found = [BestDocuments(best) for _ in asked]
        dense = np.zeros(len(weights), np.int64)
        for tree in _trees(batches, corpus, len(weights)):
            for query, good in zip(asked, found, strict=True):
                dense[query.at] = query.weight
                tree.search(query, dense, good)
                dense[query.at] = 0
        for item, good in zip(items, found, strict=True):
            ids = pa.array(good.ids, mask=good.ids == NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), ids, pa.array(good.scores)], ["item", "doc_id", "score"])

    return counts.mapInArrow(run, "item long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, best: int = BEST, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``best`` documents above score 0 for each item of ``queries``, as ``item_id``, ``rank``, ``doc_id``, ``score``.

    Equal scores go by ascending ``doc_id``, a null one last. Repeated documents
    count each time; rows of ``queries`` that share an id are one item with all
    their terms. An item or document without terms gives no row. Queries are
    taken in blocks, each against all documents, so any number of them works.
    """
    asked = queries.select(F.col(item_id).alias("item_id"), F.explode(terms(text)).alias("term")).distinct()
    asked = asked.groupBy("item_id").agg(F.collect_list("term").alias("terms"))
    asked = keep(asked.withColumn("item", F.monotonically_increasing_id()), "search-items")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item").collect()
        part = keep(_search_block(docs, own, best), "search-best")
        found = part if found is None else found.union(part)
    top = ranked(found, ["item"], [F.desc("score"), F.asc_nulls_last("doc_id")], best)
    return top.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


# The same ranking over the tables documents and benchmark (DuckDB dialect).
RANKED_DOCUMENTS_SQL = rf"""
WITH term AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, '{UPPER}', '{LOWER}'), '{TERM}')) AS term FROM documents
), held AS (
  SELECT doc_id, term, count(*) AS tf FROM term GROUP BY ALL
), size AS (
  SELECT doc_id, count(*) AS n FROM term GROUP BY ALL
), total AS (
  SELECT count(*) AS documents, sum(n)::BIGINT AS terms FROM size
), weight AS (
  SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM held, total GROUP BY term, documents
), asked AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, '{UPPER}', '{LOWER}'), '{TERM}')) AS term FROM benchmark
), scored AS (
  SELECT item_id, doc_id,
         sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (100 - 50 + (50 * n * documents) // terms))))::BIGINT AS score
  FROM asked JOIN held USING (term) JOIN weight USING (term) JOIN size USING (doc_id), total
  GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= {BEST}
"""
