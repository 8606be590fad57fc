"""Quality rules: an isolation forest finds documents with unusual rule statistics.

Rules of thumb about text are measured on every whole text. Base rules reject
texts that are too short or repeat themselves. For the others, a tree of the
forest splits a small sample at random values of random statistics (word
length, signs, capitals) until each document stands alone. Unusual documents
stand alone after few splits, so a short mean path marks them. How short a path
rejects is set on documents labelled good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import map_texts, spans_as_values, text_bytes, word_spans

# Labelled documents that the forest and its threshold are fitted on at most.
SAMPLE_DOCS = 4000
TREES, TREE_DOCS, DEPTH = 200, 128, 8
# Share of the labelled good documents that the threshold may reject.
GOOD_LOST = 0.002

LEAST_WORDS = 50
MOST_REPEATED = 50  # in percent


def byte_table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(chars, np.uint8)] = True
    return table


SPACE = byte_table(b" \t\n\v\f\r")
SYMBOLS = byte_table(b"#*$%&|<>")
CAPITALS = byte_table(bytes(range(65, 91)))
LETTERS = CAPITALS | byte_table(bytes(range(97, 123)))
# First bytes of UTF-8 characters.
FIRST_BYTES = byte_table(bytes([*range(0x80), *range(0xC0, 0x100)]))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
COUNTS_DDL = ", ".join(f"{name} long" for name in COUNTS)
# Characters and symbols a word, and the share of capitals among letters.
STATISTICS = ["word_length", "symbols", "capitals"]


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _codes(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Numbers from 0 that equal pairs share."""
    return pd.factorize(left * (right.max(initial=0) + 1) + right)[0].astype(np.int64)


def repeated_lines(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many lines with a word each text has that equal an earlier line of it."""
    breaks = np.flatnonzero(data == 10)
    # Lines end at breaks and at the ends of texts; a text that ends where the next one breaks comes first.
    ends = np.sort(np.concatenate([2 * breaks + 1, 2 * bounds[1:]]))
    text_end = ends % 2 == 0
    ends //= 2
    starts = np.concatenate([[0], ends[:-1] + ~text_end[:-1]])
    owner = np.cumsum(text_end) - text_end
    solid = _sums(~SPACE[data])
    lines = _codes(spans_as_values(data[data != 10], ends - starts))
    worded = solid[ends] > solid[starts]
    lines, owner = lines[worded], owner[worded]
    n = len(bounds) - 1
    different = pd.unique(lines * n + owner) % max(n, 1)
    return np.bincount(owner, minlength=n) - np.bincount(different, minlength=n)


def repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many words of each text lie in a run of three words that it holds twice or more."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    again = np.zeros(len(words), bool)
    if len(words) > 2:
        runs = _pairs(_pairs(_pairs(words[:-2], words[1:-1]), words[2:]), owner[2:])
        inside = owner[2:] == owner[:-2]
        twice = inside & (np.bincount(runs[inside], minlength=runs.max() + 1)[runs] > 1)
        for i in range(3):
            again[i : len(again) - 2 + i] |= twice
    return np.bincount(owner[again], minlength=n)


def rule_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The columns COUNTS and STATISTICS of each text, as two tables."""
    data, bounds = text_bytes(texts)
    starts, ends = word_spans(data, bounds, ~SPACE)
    place = np.searchsorted(starts, bounds)
    words = _codes(spans_as_values(data[~SPACE[data]], ends - starts))
    per_text = lambda table: np.diff(_sums(table[data])[bounds])
    counts = np.stack(
        [np.diff(place), per_text(FIRST_BYTES & ~SPACE), per_text(SYMBOLS), repeated_lines(data, bounds), repeated_words(words, place)], 1
    )
    n_words = np.maximum(counts[:, 0], 1)
    capitals = per_text(CAPITALS) / np.maximum(per_text(LETTERS), 1)
    return counts, np.stack([counts[:, 1] / n_words, counts[:, 2] / n_words, capitals], 1)


def _expected_path(n: np.ndarray) -> np.ndarray:
    """Mean splits that set one of ``n`` points apart."""
    n = np.maximum(n, 2).astype(float)
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


@dataclass
class IsolationForest:
    """Trees as arrays: node i has children 2i + 1 and 2i + 2; a leaf's feature is -1."""

    feature: np.ndarray
    value: np.ndarray
    path: np.ndarray
    threshold: float = np.inf

    @classmethod
    def grow(cls, rows: np.ndarray, seed: int = 5) -> "IsolationForest":
        random = np.random.default_rng(seed)
        nodes = 2 ** (DEPTH + 1) - 1
        feature, value, path = np.full((TREES, nodes), -1), np.zeros((TREES, nodes)), np.zeros((TREES, nodes))
        for tree in range(TREES):
            waiting = [(0, 0, random.permutation(len(rows))[:TREE_DOCS])]
            while waiting:
                node, depth, own = waiting.pop()
                low, high = rows[own].min(0, initial=np.inf), rows[own].max(0, initial=-np.inf)
                wide = np.flatnonzero(high > low)
                if depth == DEPTH or not len(wide):
                    path[tree, node] = depth + (_expected_path(np.array(len(own))) if len(own) > 1 else 0)
                    continue
                f = random.choice(wide)
                cut = random.uniform(low[f], high[f])
                feature[tree, node], value[tree, node] = f, cut
                left = rows[own, f] <= cut
                waiting += [(2 * node + 1, depth + 1, own[left]), (2 * node + 2, depth + 1, own[~left])]
        return cls(feature, value, path)

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 (usual) and 1 (set apart at once)."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, value, path in zip(self.feature, self.value, self.path, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                f = feature[node]
                node = np.where(f < 0, node, 2 * node + 1 + (rows[every, f] > value[node]))
            total += path[node]
        return np.exp2(-total / len(self.path) / _expected_path(np.array(TREE_DOCS)))


def threshold(anomaly: np.ndarray, good: np.ndarray) -> float:
    """The least anomaly that rejects at most GOOD_LOST of the good documents; infinite without any."""
    own = np.sort(anomaly[good])[::-1]
    return float(own[int(len(own) * GOOD_LOST)]) if len(own) else np.inf


def fit(sample: DataFrame) -> IsolationForest:
    """Grows the forest on ``text`` and ``label`` (1 good, 0 bad) of a bounded sample and sets its threshold.

    The trees see good and bad documents alike. The threshold leaves out those
    that the base rules reject; without a good document nothing is rejected.
    """

    def work():
        def apply(texts: pa.Array) -> dict:
            counts, shares = rule_statistics(texts)
            return {"x": pa.array(list(shares), pa.list_(pa.float64()))} | dict(zip(COUNTS, counts.T, strict=True))

        return apply

    measured = map_texts(sample, work, f"x array<double>, {COUNTS_DDL}", ["doc_id", "label"])
    rows = measured.withColumn("failed", base_rules_failed()).toPandas().sort_values("doc_id")
    x = np.array([*rows.x], float).reshape(-1, len(STATISTICS))
    forest = IsolationForest.grow(x)
    forest.threshold = threshold(forest.anomaly(x), ((rows.label == 1) & ~rows.failed).to_numpy(bool))
    return forest


def base_rules_failed() -> Column:
    """Too few words, or more than half of them in repeated runs of three."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def check_rules(docs: DataFrame, forest: IsolationForest, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` with its rule counts, ``anomaly``, ``base_failed`` and ``kept``.

    A row is judged by its own text alone, so repeated rows are judged alike. A
    null text is empty; an empty text has no words and fails the base rules.
    """

    def work():
        def apply(texts: pa.Array) -> dict:
            counts, shares = rule_statistics(texts)
            return dict(zip(COUNTS, counts.T, strict=True)) | {"anomaly": forest.anomaly(shares)}

        return apply

    measured = map_texts(docs, work, f"{COUNTS_DDL}, anomaly double", keep or ["doc_id"])
    judged = measured.withColumn("base_failed", base_rules_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= forest.threshold))
