"""Near-duplicate documents by consistent weighted sampling.

A text is a weighted set of shingles of five words. A shingle weighs its number
of occurrences times the mean inverse document frequency of its words. Two
texts are linked when the weighted Jaccard similarity of these sets is at least
0.8, and classes are the connected components of the links.

Improved consistent weighted sampling draws samples that two texts share with a
probability equal to their similarity. Bands of samples form buckets, each with
one text as its leader. A text is first checked exactly against the leader, of
all its buckets, that shares most samples with it. So a group of copies costs
one check a text and ends up as one class.

Texts of different classes may still be similar: a leader can fail the check,
or resemble only one of two similar texts. So buckets that hold several classes
are searched again, and there all texts of different classes are checked exactly,
however few samples they share. Only texts without a common bucket are never
compared; at a similarity of 0.8, that is one pair in 1,300.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.tables import keep, matching_rows
from ledgerline.llm.text import map_texts, mix, text_slices, word_hashes

SIMILARITY = 0.8
SHINGLE_WORDS = 5
BANDS, BAND_SAMPLES = 10, 3
SAMPLES = BANDS * BAND_SAMPLES
# Texts in a bucket up to which its pairs are rows. Larger buckets are compared
# in parts of so many bytes of text.
PAIRED_TEXTS = 32
PART_BYTES = 2 << 20
# Words in fewer documents than this share weigh alike. It bounds the table of
# frequent words by the mean number of distinct words a document, divided by it.
RARE_SHARE = 0.01


class Draws:
    """Random values of the sampling scheme as functions of a shingle's hash."""

    def __init__(self) -> None:
        random = np.random.default_rng(11)
        self.steps = random.integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.half = random.exponential(1, 1 << 16).astype(np.float32)
        self.gamma = random.gamma(2, 1, 1 << 14).astype(np.float32)
        self.uniform = random.random(1 << 14).astype(np.float32)

    def smallest(self, shingles: np.ndarray, log_weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The winning draw of each text for each sample, as an int that tells draws apart."""
        found = np.empty((len(starts), SAMPLES), np.int32)
        low16, low14 = np.uint64(0xFFFF), np.uint64(0x3FFF)
        for k, step in enumerate(self.steps):
            h = shingles * step
            h ^= h >> np.uint64(31)
            r = self.gamma[(h >> np.uint64(32)) & low14]
            b = self.uniform[(h >> np.uint64(46)) & low14]
            c = self.half[h & low16] + self.half[(h >> np.uint64(16)) & low16]
            t = np.floor(log_weight / r + b)
            draw = np.log(c) - r * (t - b + 1)
            found[:, k] = np.minimum.reduceat(draw, starts).view(np.int32)
        return found


class Weights:
    """Inverse document frequencies of words, scaled from 1 (in every document) to 2 (rare).

    The narrow range keeps weighted similarity close to that of plain sets.
    """

    def __init__(self, words: np.ndarray, idf: np.ndarray) -> None:
        self.words, self.idf = words, idf.astype(np.float32)

    def of(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.full(len(words), 2, np.float32)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.idf[at], np.float32(2))


def weighted_shingles(texts: pa.Array, weights: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their weights, and where each text begins and ends among them.

    A text of fewer than five words has one shingle of all its words, and a
    text without words has none.
    """
    words, bounds = word_hashes(texts)
    idf = weights.of(words)
    counts = np.diff(bounds)
    long = np.maximum(counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    n = np.append(0, np.cumsum(long))
    owner = np.repeat(np.arange(len(counts)), long)
    at = np.arange(n[-1]) - n[owner] + bounds[owner]
    end = bounds[owner + 1]
    shingles, weight, inside = np.zeros(len(at), np.uint64), np.zeros(len(at), np.float32), np.zeros(len(at), np.float32)
    words, idf = np.append(words, np.zeros(SHINGLE_WORDS, np.uint64)), np.append(idf, np.zeros(SHINGLE_WORDS, np.float32))
    for i in range(SHINGLE_WORDS):
        there = at + i < end
        shingles = (shingles + np.where(there, words[at + i], 0)) * np.uint64(0x9FB21C651E98DF25)
        weight += np.where(there, idf[at + i], 0)
        inside += there
    weight /= np.maximum(inside, 1)
    shingles = mix(shingles)
    codes, _ = pd.factorize(shingles ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    times = np.bincount(codes, minlength=1)
    if len(times) < len(codes):
        first = np.zeros(len(codes), bool)
        first[np.unique(codes, return_index=True)[1]] = True
        weight = (weight * times[codes])[first].astype(np.float32)
        shingles, owner = shingles[first], owner[first]
    return shingles, weight, np.searchsorted(owner, np.arange(len(counts) + 1))


def word_weights(docs: DataFrame, text: str = "text") -> Weights:
    """Inverse document frequencies over all of ``docs``.

    Words in fewer than RARE_SHARE of them weigh alike, so only the others reach
    the tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed(parts: list[pd.Series]) -> pa.RecordBatch:
            total = pd.concat(parts).groupby(level=0).sum()
            columns = [pa.array(total.index.to_numpy(np.uint64).view(np.int64)), pa.array(total.to_numpy(np.int64))]
            return pa.RecordBatch.from_arrays(columns, ["word", "count"])

        held, parts = 0, []
        for batch in batches:
            texts = batch.column(0)
            for start, stop in text_slices(texts):
                words, bounds = word_hashes(texts.slice(start, stop - start))
                codes, distinct = pd.factorize(words)
                owner = np.repeat(np.arange(stop - start), np.diff(bounds))
                once = pd.unique(owner * max(len(distinct), 1) + codes)
                parts.append(pd.Series(np.bincount(once % max(len(distinct), 1), minlength=len(distinct)), distinct))
                held += len(distinct)
                if held > 1_000_000:
                    yield summed(parts)
                    held, parts = 0, []
        if parts:
            yield summed(parts)

    given = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    n = docs.count()
    counts = given.mapInArrow(run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))
    often = counts.where(F.col("count") >= n * RARE_SHARE).toPandas()
    words = often.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return Weights(words[order], 1 + np.log(n / often["count"].to_numpy(float)[order]) / np.log(1 / RARE_SHARE))


def digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))


def signatures(docs: DataFrame, weights: Weights) -> DataFrame:
    """``doc_id``, ``node`` (a hash that equal texts share) and ``samples``, null without words."""

    def work():
        draws = Draws()

        def apply(texts: pa.Array) -> dict:
            shingles, weight, bounds = weighted_shingles(texts, weights)
            some = np.diff(bounds) > 0
            samples = np.zeros((len(texts), SAMPLES), np.int32)
            if some.any():
                samples[some] = draws.smallest(shingles, np.log(weight), bounds[:-1][some])
            offsets = pa.array(np.append(np.where(some, np.arange(len(texts)) * SAMPLES, None), len(texts) * SAMPLES), pa.int32())
            return {"samples": pa.ListArray.from_arrays(offsets, pa.array(samples.ravel()))}

        return apply

    return map_texts(docs.select("doc_id", "text", digest().alias("node")), work, "samples array<int>", ["doc_id", "node"])


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """``key``, ``band``, ``node`` and ``samples`` of ``nodes`` (``node``, ``samples``) in buckets of two or more."""
    band = lambda i: F.xxhash64(i, F.slice("samples", i * BAND_SAMPLES + 1, BAND_SAMPLES))
    keys = nodes.select("node", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("band", "key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    return keys.join(shared, "key").join(nodes, "node").select("key", "band", "node", "samples")


def shared_samples(left: str, right: str) -> Column:
    return F.aggregate(F.zip_with(left, right, lambda x, y: (x == y).cast("int")), F.lit(0), lambda x, y: x + y)


def leader_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of every text ``b`` and the bucket leader that shares most samples with it."""
    leaders = buckets.groupBy("key").agg(F.min(F.struct("node", "samples")).alias("leader"))
    beside = buckets.join(leaders, "key").where("node != leader.node")
    beside = beside.select("node", F.struct(shared_samples("samples", "leader.samples").alias("same"), F.col("leader.node").alias("a")).alias("met"))
    return beside.groupBy("node").agg(F.max("met").alias("met")).select("met.a", F.col("node").alias("b"))


def mixed_buckets(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``buckets`` that hold several classes, with ``label``, the bucket's number ``n`` of texts and its largest class ``main``."""
    labelled = buckets.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    classes = labelled.groupBy("key", "label").agg(F.count("*").alias("n"))
    several = classes.groupBy("key").agg(F.sum("n").alias("n"), F.max_by("label", "n").alias("main"), F.count("*").alias("classes"))
    return labelled.join(several.where("classes > 1").drop("classes"), "key")


def class_pairs(mixed: DataFrame) -> DataFrame:
    """All pairs (``a``, ``b``) of texts of two classes that share a bucket of ``mixed``."""
    side = lambda name: mixed.select("key", F.col("node").alias(name), F.col("label").alias(f"label_{name}"))
    return side("a").join(side("b"), "key").where("a < b and label_a != label_b").select("a", "b").distinct()


def joining_links(rows: pa.Table, weights: Weights, least: float) -> pa.Table:
    """Links (``a``, ``b``) that join classes of a bucket, between its parts ``low`` and ``high`` or within one part.

    Every text is compared with all texts that are not yet in its class.
    """
    texts = rows["text"].combine_chunks()
    sets, begin = [], 0
    for start, stop in text_slices(texts):
        shingles, weight, bounds = weighted_shingles(texts.slice(start, stop - start), weights)
        sets.append((shingles, weight.astype(float), bounds[:-1] + begin))
        begin += len(shingles)
    shingles, weight, starts = (np.concatenate(part) for part in zip(*sets))
    ends = np.append(starts[1:], begin)
    total = np.add.reduceat(weight, starts)
    codes, distinct = pd.factorize(shingles)
    samples = rows["samples"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS, BAND_SAMPLES)
    label = pd.factorize(rows["label"].to_pandas())[0]
    node, band = rows["node"].to_pylist(), rows["band"][0].as_py()
    part, low, high = rows["part"].to_numpy(), rows["low"][0].as_py(), rows["high"][0].as_py()
    right = np.flatnonzero(part == high)
    own, found = np.zeros(len(distinct)), []
    for x in np.flatnonzero(part == low):
        others = right[label[right] != label[x]]
        if low == high:
            others = others[others > x]
        # Texts that share several buckets are compared in the first.
        others = others[(samples[others] == samples[x]).all(2).argmax(1) == band]
        if not len(others):
            continue
        mine = slice(starts[x], ends[x])
        own[codes[mine]] = weight[mine]
        sizes = ends[others] - starts[others]
        first = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(starts[others] - first, sizes)
        both = np.add.reduceat(np.minimum(own[codes[at]], weight[at]), first)
        own[codes[mine]] = 0
        linked = others[both >= least * (total[x] + total[others] - both)]
        joined, one = np.unique(label[linked], return_index=True)
        found.extend((node[x], node[y]) for y in linked[one])
        label[np.isin(label, joined)] = label[x]
    return pa.table({"a": pa.array([a for a, _ in found], pa.binary()), "b": pa.array([b for _, b in found], pa.binary())})


def bucket_links(mixed: DataFrame, texts: DataFrame, weights: Weights, least: float) -> DataFrame:
    """Links (``a``, ``b``) that join the classes of each bucket of ``mixed``, however large it is.

    A bucket is dealt into parts of about PART_BYTES, and a task compares two of
    them. Parts of the bucket's largest class only meet those of other classes.
    """
    rows = mixed.join(texts, "node").withColumn("bytes", F.octet_length("text") + 1)
    inside = F.col("label") == F.col("main")
    sizes = rows.groupBy("key").agg(F.sum("bytes").alias("all"), F.sum(F.when(inside, F.col("bytes")).otherwise(0)).alias("most"))
    parts = lambda size: F.ceil(size / PART_BYTES).cast("int")
    apart = F.col("all") > PART_BYTES
    sizes = sizes.select("key", F.when(apart, parts(F.col("most"))).otherwise(0).alias("mains"), F.when(apart, parts(F.col("all") - F.col("most"))).otherwise(1).alias("rest"))
    dealt = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    main = inside & (F.col("mains") > 0)
    placed = rows.join(sizes, "key").withColumn("part", F.when(main, dealt(F.col("mains"))).otherwise(F.col("mains") + dealt(F.col("rest"))))
    meets = F.explode(F.sequence(F.when(main, F.col("mains")).otherwise(0), F.col("mains") + F.col("rest") - 1))
    met = placed.select("key", "band", "node", "samples", "label", "text", "part", meets.alias("other"))
    met = met.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("other")
    return met.groupBy("key", "low", "high").applyInArrow(lambda rows: joining_links(rows, weights, least), "a binary, b binary")


def similarity(left: pa.Array, right: pa.Array, weights: Weights) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts."""
    sides = []
    for texts in (left, right):
        shingles, weight, bounds = weighted_shingles(texts, weights)
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        sides.append((shingles ^ mix(owner.astype(np.uint64) + np.uint64(1)), weight.astype(float), owner))
    codes, _ = pd.factorize(np.concatenate([sides[0][0], sides[1][0]]))
    size = codes.max(initial=-1) + 1
    n = len(sides[0][0])
    a, b = np.bincount(codes[:n], sides[0][1], size), np.bincount(codes[n:], sides[1][1], size)
    owner = np.zeros(size, np.int64)
    owner[codes] = np.concatenate([sides[0][2], sides[1][2]])
    both, either = (np.bincount(owner, f(a, b), len(left)) for f in (np.minimum, np.maximum))
    return both / np.maximum(either, 1e-9)


def similar_pairs(pairs: DataFrame, texts: DataFrame, weights: Weights, least: float) -> DataFrame:
    """Those ``pairs`` whose ``texts`` (``node``, ``text``) reach the similarity ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            for start, stop in text_slices(left, 1 << 20):
                found = np.concatenate(
                    [np.zeros(0)]
                    + [
                        similarity(left.slice(start + a, b - a), right.slice(start + a, b - a), weights)
                        for a, b in text_slices(right.slice(start, stop - start), 1 << 20)
                    ]
                )
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), batch.column(1).slice(start, stop - start), pa.array(found)], ["a", "b", "similarity"])

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(run, "a binary, b binary, similarity double").where(F.col("similarity") >= least)


def texts_of(wanted: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``text`` of the ``wanted`` ones (``node``) of ``nodes``."""
    needed = wanted.distinct().join(nodes.select("node", "doc_id"), "node")
    hashed = docs.select("doc_id", "text", digest().alias("node"))
    same = hashed.doc_id.eqNullSafe(needed.doc_id) & (hashed.node == needed.node)
    return keep(hashed.join(needed, same).select(hashed.node, "text").dropDuplicates(["node"]), "near-texts")


def checked_links(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, weights: Weights, least: float) -> DataFrame:
    """Those ``pairs`` of ``nodes`` whose texts in ``docs`` reach the similarity ``least``."""
    texts = texts_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")), docs, nodes)
    return similar_pairs(pairs, texts, weights, least)


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``node``.

    ``class_id`` is the smallest ``doc_id`` of the class, nulls last. That row is
    ``kept``; of rows with this id, the one with the smallest ``node``, the
    MD5 digest of the text. Rows equal in id and text are kept or not alike. Equal texts are always
    in one class, empty and null ones included; a text without words resembles
    only its equals. Repeated rows each give a row.
    """
    weights = word_weights(docs)
    rows = keep(signatures(docs, weights), "near-signatures")
    nodes = rows.groupBy("node").agg(F.min(F.struct("doc_id", "samples")).alias("first"))
    nodes = keep(nodes.select("node", "first.doc_id", "first.samples"), "near-nodes")
    buckets = keep(shared_buckets(nodes.where("samples is not null").select("node", "samples")), "near-buckets")
    pairs = keep(leader_pairs(buckets), "near-pairs")
    links = keep(checked_links(pairs, docs, nodes, weights, least).select("a", "b"), "near-links")
    mixed = keep(mixed_buckets(buckets, components(links)), "near-mixed")
    large = mixed.where(F.col("n") > PAIRED_TEXTS)
    if not large.isEmpty():
        found = keep(bucket_links(large, texts_of(large.select("node"), docs, nodes), weights, least), "near-links")
        links = links.union(found)
    others = keep(class_pairs(mixed.where(F.col("n") <= PAIRED_TEXTS)).join(pairs, ["a", "b"], "left_anti"), "near-pairs")
    if not others.isEmpty():
        links = links.union(checked_links(others, docs, nodes, weights, least).select("a", "b"))
    labels = components(links)
    labelled = rows.join(labels, "node", "left").select("doc_id", "node", F.coalesce("label", "node").alias("label"))
    order = F.struct(F.isnull("doc_id").alias("none"), "doc_id", "node")
    classes = labelled.groupBy("label").agg(F.min(order).alias("first"), F.count("*").alias("class_size"))
    return labelled.join(classes, "label").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", (order == F.col("first")).alias("kept"), "node"
    )


def without_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with the kept row of each class."""
    kept = near_duplicates(docs, least).where("kept")
    return matching_rows(docs, kept, {"doc_id": F.col("doc_id"), "node": digest()})
