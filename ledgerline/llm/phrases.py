"""Phrases that occur often and hold together, mined with three readings of a corpus.

A phrase can only be frequent if the phrases without its first and without its
last word are. A sample proposes frequent phrases. One pass over all documents
then counts, under short hashes, every phrase whose two shorter parts were
proposed. A last pass counts by their words those that reached the threshold,
and what can grow from frequent phrases that the sample missed.

Most phrases are rare, and far more of them are counted than are frequent. So
hashes travel packed, many to a row. Phrases that share a hash can only count
too high there, and the last pass counts them by their words.

Sets of phrases reach the tasks as bit tables of fixed size. A phrase let
through by a chance hit is counted like any other, which never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import keep, ranked
from ledgerline.llm.text import mix, span_hashes, spans_as_values, text_bytes, text_slices, word_spans

LONGEST = 5
LEAST_COUNT = 100
BEST = 2000
# Share of the text that proposes phrases, drawn in stretches of so many words,
# and how far below its expected count a phrase may stay there.
SAMPLE_SHARE, STRETCH, SAMPLE_SLACK = 0.1, 64, 0.3
UNKNOWN = "und"
# Text bytes that a task works on at once, and rows that it hands on at once.
BLOCK_BYTES, BATCH_ROWS = 1 << 20, 1 << 16
TABLE_BITS = 1 << 26
# Hashes are counted in so many parts. The part and 32 further bits make up a hash.
PARTS = 1 << 10

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[np.frombuffer(b".,;:!?\n\v\f\r", np.uint8)] = True
IN_WORD = ~PIECE_ENDS
IN_WORD[[9, 32]] = False

# Rows that count phrases by their words. Size 0 counts all words.
COUNTS_DDL = "lang string, size int, phrase string, count long"


class PhraseSet:
    """A set of phrase hashes as a bit table; it may hold a few more than were put in."""

    def __init__(self, hashes: DataFrame) -> None:
        """Takes the column ``hash``; Spark folds it into words of bits."""
        place = F.col("hash").bitwiseAND(TABLE_BITS - 1)
        bits = F.bit_or(F.expr(f"shiftleft(1L, cast(hash & 63 as int))")).alias("bits")
        words = hashes.groupBy(F.shiftright(place, 6).alias("at")).agg(bits).toArrow()
        table = np.zeros(TABLE_BITS // 64, np.int64)
        table[words.column("at").to_numpy()] = words.column("bits").to_numpy()
        self.table = table.view(np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        place = (hashes & np.uint64(TABLE_BITS - 1)).astype(np.uint32)
        return (self.table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


class Phrases:
    """Phrases of one size in a block of texts: where they begin, equal numbers for equal ones, and hashes."""

    def __init__(self, size: int, at: np.ndarray, ids: np.ndarray, hashes: np.ndarray) -> None:
        self.size, self.at, self.ids, self.hashes = size, at, ids, hashes

    def where(self, chosen: np.ndarray) -> "Phrases":
        return Phrases(self.size, self.at[chosen], self.ids[chosen], self.hashes[chosen])

    def distinct(self) -> tuple["Phrases", np.ndarray]:
        """One of each, and how often it occurs."""
        codes = pd.factorize(self.ids)[0]
        one = np.zeros(codes.max(initial=-1) + 1, np.int64)
        one[codes] = np.arange(len(codes))
        return self.where(one), np.bincount(codes, minlength=len(one))


class Block:
    """The words of some texts."""

    def __init__(self, texts: pa.Array, langs: pa.Array) -> None:
        data, bounds = text_bytes(texts)
        data = LOWER[data]
        starts, ends = word_spans(data, bounds, IN_WORD)
        owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds)))
        langs = langs.dictionary_encode()
        self.langs = langs.dictionary
        lang = langs.indices.to_numpy().astype(np.int64)[owner]
        coded = spans_as_values(data[IN_WORD[data]], ends - starts).dictionary_encode()
        self.values = coded.dictionary
        word = coded.indices.to_numpy().astype(np.int64)
        self.ids = word * len(self.langs) + lang
        self.hashes = self._hashes(self.values)[word] ^ mix(self._hashes(self.langs))[lang]
        pieces = np.cumsum(PIECE_ENDS[data], dtype=np.int32)[starts] if len(data) else starts
        # Whether the next word stands in the same piece.
        self.goes_on = np.zeros(len(starts), bool)
        self.goes_on[:-1] = (pieces[1:] == pieces[:-1]) & (owner[1:] == owner[:-1])

    @staticmethod
    def _hashes(values: pa.Array) -> np.ndarray:
        data, bounds = text_bytes(values.cast(pa.large_string()))
        return span_hashes(data, bounds[:-1], bounds[1:])

    def words(self) -> Phrases:
        return Phrases(1, np.arange(len(self.ids)), self.ids, self.hashes)

    def grown(self, phrases: Phrases) -> tuple[Phrases, np.ndarray]:
        """Phrases one word longer whose two shorter parts are in ``phrases``, and where the first of these stood."""
        at, size = phrases.at, phrases.size
        first = np.flatnonzero((at[1:] == at[:-1] + 1) & self.goes_on[at[1:] + size - 2]) if len(at) > 1 else np.zeros(0, np.int64)
        last = at[first] + size
        ids = pd.factorize(phrases.ids[first] * (self.ids.max(initial=0) + 1) + self.ids[last])[0].astype(np.int64)
        hashes = mix(phrases.hashes[first] * np.uint64(0x9FB21C651E98DF25) + self.hashes[last])
        return Phrases(size + 1, at[first], ids, hashes), first

    def counts(self, phrases: Phrases) -> pa.RecordBatch:
        """Rows that count ``phrases`` by their words."""
        one, count = phrases.distinct()
        parts = [self.values.take(pa.array(self.ids[one.at + step] // len(self.langs))) for step in range(one.size)]
        text = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())) if one.size > 1 else parts[0]
        return _rows(self.langs.take(pa.array(self.ids[one.at] % len(self.langs))), one.size, text, count)

    def totals(self) -> pa.RecordBatch:
        """Rows that count all words of each language."""
        n = len(self.langs)
        return _rows(self.langs, 0, pa.array([""] * n), np.bincount(self.ids % n, minlength=n))


def _rows(lang: pa.Array, size: int, text: pa.Array, count: np.ndarray) -> pa.RecordBatch:
    columns = [lang.cast(pa.string()), pa.array(np.full(len(count), size, np.int32)), text.cast(pa.string()), pa.array(count)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "count"])


def _by_block(docs: DataFrame, make: Callable[[Block], Iterator[pa.RecordBatch]], ddl: str) -> DataFrame:
    """The rows that ``make`` makes of all blocks of ``docs`` (``lang``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1), BLOCK_BYTES):
                own = batch.slice(start, stop - start)
                for rows in make(Block(pc.fill_null(own.column(1), ""), own.column(0))):
                    for first in range(0, len(rows), BATCH_ROWS):
                        yield rows.slice(first, BATCH_ROWS)

    return docs.mapInArrow(run, ddl)


def _frequent_hashes(docs: DataFrame, find: Callable[[Block], Iterator[Phrases]], least: float) -> DataFrame:
    """``hash`` (its low 42 bits) of the phrases that ``find`` meets ``least`` times or more in all blocks."""
    enough = max(int(np.ceil(least)), 1)

    def pack(block: Block) -> Iterator[pa.RecordBatch]:
        hashes = np.sort(np.concatenate([phrases.hashes for phrases in find(block)]) & np.uint64((PARTS << 32) - 1))
        # What one block repeats more often than needed is frequent anyway.
        hashes = np.append(hashes[:enough], hashes[enough:][hashes[enough:] != hashes[:-enough]])
        bounds = np.searchsorted(hashes, np.arange(PARTS + 1, dtype=np.uint64) << np.uint64(32))
        buffers = [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(hashes.astype(np.uint32))]
        packed = pa.RecordBatch.from_arrays([pa.array(np.arange(PARTS, dtype=np.int32)), pa.Array.from_buffers(pa.binary(), PARTS, buffers)], ["part", "hashes"])
        yield packed.filter(pa.array(np.diff(bounds) > 0))

    def count(rows: pa.Table) -> pa.Table:
        hashes = np.sort(np.frombuffer(b"".join(rows.column("hashes").to_pylist()), np.uint32))
        last = np.unique(hashes[enough - 1 :][hashes[enough - 1 :] == hashes[: len(hashes) - enough + 1]]) if len(hashes) >= enough else hashes[:0]
        return pa.table({"hash": last.astype(np.int64) + (rows.column("part")[0].as_py() << 32)})

    return _by_block(docs, pack, "part int, hashes binary").groupBy("part").applyInArrow(count, "hash long")


def sampled_phrases(docs: DataFrame, least: float) -> DataFrame:
    """``hash`` of the phrases, one word short of the longest at most, that a sample holds ``least`` times.

    The sample takes stretches from all documents, so that it also meets what a
    single document repeats.
    """

    def find(block: Block) -> Iterator[Phrases]:
        random = np.random.default_rng(len(block.ids))
        drawn = np.repeat(random.random(len(block.ids) // STRETCH + 1) < SAMPLE_SHARE, STRETCH)
        phrases = block.words().where(drawn[: len(block.ids)])
        for _ in range(1, LONGEST):
            yield phrases
            phrases, _ = block.grown(phrases)

    return _frequent_hashes(docs, find, least)


def possible_phrases(docs: DataFrame, proposed: PhraseSet, least: int) -> DataFrame:
    """``hash`` of all phrases that can be frequent and whose two shorter parts were ``proposed``."""

    def find(block: Block) -> Iterator[Phrases]:
        phrases = block.words()
        for _ in range(1, LONGEST):
            yield phrases
            phrases, _ = block.grown(phrases.where(proposed.holds(phrases.hashes)))
        yield phrases

    return _frequent_hashes(docs, find, least)


def phrase_counts(docs: DataFrame, proposed: PhraseSet, possible: PhraseSet) -> DataFrame:
    """Counts, by their words, of all phrases that can be frequent.

    These are the ``possible`` ones, and those that were not met when ``possible``
    was found, since one of their shorter parts was not ``proposed``.
    """

    def count(block: Block) -> Iterator[pa.RecordBatch]:
        yield block.totals()
        phrases = block.words()
        met = np.ones(len(phrases.at), bool)
        for _ in range(LONGEST):
            able = ~met | possible.holds(phrases.hashes)
            phrases, met = phrases.where(able), met[able]
            yield block.counts(phrases)
            known = met & proposed.holds(phrases.hashes)
            phrases, first = block.grown(phrases)
            met = known[first] & known[first + 1] if len(first) else np.zeros(0, bool)

    return _by_block(docs, count, COUNTS_DDL)


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, text: str = "text", lang: str = "lang") -> DataFrame:
    """All phrases of up to five words that ``docs`` hold ``least`` times or more, with exact counts by language.

    Columns ``lang``, ``size``, ``phrase`` and ``count``; the row of size 0 counts all words of a language.
    """
    given = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    proposed = PhraseSet(sampled_phrases(given, least * SAMPLE_SHARE * SAMPLE_SLACK))
    possible = PhraseSet(possible_phrases(given, proposed, least))
    counts = phrase_counts(given, proposed, possible).groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count"))
    return counts.where((F.col("count") >= least) | (F.col("size") == 0))


def _words(start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def cohesive_phrases(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``best`` phrases of each language by how much more often their parts meet than by chance.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of the cut that holds
    least, and ``n`` all words of the language. ``score`` is 1000 a n / (l r),
    rounded down. Phrases that never occur outside a longer one are left out. A
    null language is ``und`` and a null text has no words; repeated rows count
    each time.
    """
    counts = keep(frequent_phrases(docs, least, text, lang), "phrase-counts")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"), F.split("phrase", " ", -1).alias("words"))
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.select("lang", "phrase", "a", "k", _words(F.lit(1), F.col("k")).alias("first"), _words(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    known = lambda part, count: counts.where("size > 0").select("lang", F.col("phrase").alias(part), F.col("count").alias(count))
    total = F.broadcast(counts.where("size = 0").groupBy("lang").agg(F.sum("count").alias("n")))
    sized = cut.join(known("first", "l"), ["lang", "first"]).join(known("rest", "r"), ["lang", "rest"]).join(total, "lang")
    # Products of counts pass 64 bits.
    score = F.expr("(cast(1000 * a as decimal(19,0)) * cast(n as decimal(18,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    weakest = sized.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.explode(F.expr("""
        flatten(transform(sequence(2, size - 1), m ->
            transform(sequence(1, size - m + 1), i -> array_join(slice(words, i, m), ' '))))"""))
    # A phrase counts at least as often as any longer one around it.
    covered = phrases.where("size > 2").select("lang", inner.alias("phrase"), "a").distinct()
    free = weakest.join(covered, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    top = ranked(free, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], best)
    return top.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
