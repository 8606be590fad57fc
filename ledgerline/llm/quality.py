"""Document quality from lines labelled good or bad by a conditional random field.

Lines form a linear chain. A line's evidence is a set of shares (capitals,
unusual signs, repeated words and so on) of the line itself and of the lines
before and after it; a transition weight ties neighbouring labels together.
Forward-backward gives each line's probability of being good. Their mean,
weighted by line length and calibrated on labelled documents, is the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.text import map_texts, span_hashes, text_bytes, word_spans

# Labelled documents that the model is fitted on at most.
SAMPLE_DOCS = 4000

NOT_BREAK = np.ones(256, bool)
NOT_BREAK[10] = False


def _signs(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(chars, np.uint8)] = True
    return table


# Shares of a line's bytes.
BYTE_GROUPS = [
    _signs(bytes(range(65, 91))),  # capitals
    _signs(bytes(range(48, 58))),  # digits
    _signs(b" \t"),
    _signs(b".,;:'\"()-?"),  # ordinary punctuation
    _signs(b"!"),
    _signs(b"#$%&*+/<=>@[\\]^_`{|}~"),  # signs that prose rarely has
]
FEATURES = len(BYTE_GROUPS) + 5


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte lengths of all non-empty lines, and where each text begins and ends among them."""
    data, bounds = text_bytes(texts)
    starts, ends = word_spans(data, bounds, NOT_BREAK)
    size = (ends - starts).astype(np.float32)
    own = []
    for table in BYTE_GROUPS:
        sums = np.zeros(len(data) + 1, np.int32)
        np.cumsum(table[data], out=sums[1:])
        own.append((sums[ends] - sums[starts]) / size)
    first, last = word_spans(data, bounds)
    words = span_hashes(data, first, last)
    low, high = np.searchsorted(first, starts), np.searchsorted(first, ends)
    count = np.maximum(high - low, 1)
    for back in (1, 2):  # words that repeat the one or the second one before them
        again = np.zeros(len(words) + 1, np.int32)
        np.cumsum(np.append(np.zeros(min(back, len(words)), bool), words[back:] == words[:-back]), out=again[1:])
        own.append((again[high] - again[np.minimum(low + back, high)]) / count)
    own += [np.log1p(size) / 8, np.log1p(count) / 6, np.minimum(size / count / 10, 3)]
    x = np.stack(own, 1).astype(np.float32) if len(starts) else np.zeros((0, FEATURES), np.float32)
    return x, size, np.searchsorted(starts, bounds)


def with_neighbours(x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after it, and a constant."""
    before, after = np.roll(x, 1, 0), np.roll(x, -1, 0)
    edges = bounds[:-1][bounds[1:] > bounds[:-1]], bounds[1:][bounds[1:] > bounds[:-1]] - 1
    before[edges[0]], after[edges[1]] = x[edges[0]], x[edges[1]]
    return np.concatenate([x, before, after, np.ones((len(x), 1), np.float32)], 1)


def marginals(evidence: np.ndarray, ties: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected label pairs (2 x 2) over all chains.

    ``evidence`` is each line's log-odds of being good, ``ties`` the weight of
    each pair of neighbouring labels. All chains advance together.
    """
    n = np.diff(bounds)
    order = np.argsort(-n, kind="stable")
    first, n = bounds[:-1][order], n[order]
    longest = int(n[0]) if len(n) else 0
    active = np.searchsorted(-n, -np.arange(longest), "left")  # chains longer than t
    local = np.stack([np.zeros_like(evidence), evidence], 1).astype(float)
    ahead, behind = local.copy(), np.zeros_like(local)
    for t in range(1, longest):
        at = first[: active[t]] + t
        prior = ahead[at - 1]
        ahead[at] += np.logaddexp(prior[:, :1] + ties[0], prior[:, 1:] + ties[1])
        ahead[at] -= ahead[at].max(1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = first[: active[t + 1]] + t
        later = behind[at + 1] + local[at + 1]
        behind[at] = np.logaddexp(later[:, :1] + ties[:, 0], later[:, 1:] + ties[:, 1])
        behind[at] -= behind[at].max(1, keepdims=True)
    both = ahead + behind
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -50, 50)))
    inner = np.ones(len(evidence), bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] + ties + (local + behind)[at][:, None, :]
    pairs = np.exp(pairs - pairs.max((1, 2), keepdims=True))
    return good, (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


@dataclass
class QualityModel:
    weights: np.ndarray
    ties: np.ndarray
    slope: float
    shift: float

    def good_share(self, texts: pa.Array) -> np.ndarray:
        """Length-weighted mean probability that a text's lines are good; 0.5 without lines."""
        x, size, bounds = line_features(texts)
        return weighted_share(self.good_lines(x, bounds), size, bounds)

    def good_lines(self, x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return marginals(with_neighbours(x, bounds) @ self.weights, self.ties, bounds)[0]

    def calibrated(self, share: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * share + self.shift, -50, 50)))


def weighted_share(good: np.ndarray, size: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(size, dtype=float))
    kept = np.append(0, np.cumsum(good * size))
    mass = total[bounds[1:]] - total[bounds[:-1]]
    return np.where(mass > 0, (kept[bounds[1:]] - kept[bounds[:-1]]) / np.maximum(mass, 1), 0.5)


def _fit_chain(x: np.ndarray, good: np.ndarray, bounds: np.ndarray, weights: np.ndarray, ties: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Adam on the mean log-likelihood of the line labels ``good``."""
    inner = np.ones(len(x), bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[at - 1], good[at]), 1)
    values = np.concatenate([weights, ties.ravel()])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        expected, pairs = marginals(x @ values[:-4], values[-4:].reshape(2, 2), bounds)
        slope = np.concatenate([(good - expected) @ x, (seen - pairs).ravel()]) / len(x) - 1e-4 * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return values[:-4], values[-4:].reshape(2, 2)


def _fit_logistic(share: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the label's log-odds, by Newton steps with a weak prior."""
    x = np.stack([share, np.ones(len(share))], 1)
    values = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ values, -30, 30)))
        slope = x.T @ (label - p) - 0.01 * values
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        values = values + np.clip(np.linalg.solve(bend, slope), -4, 4)
    return float(values[0]), float(values[1])


def fit(sample: DataFrame) -> QualityModel:
    """Fits the model on ``text`` and ``label`` (1 good, 0 bad) of a bounded sample.

    Lines start with their document's label. Good lines inside bad documents
    are then found by the first fit and relabelled for the second. With no row, or
    only one label, the model scores by what little it saw.
    """

    def work():
        def apply(texts: pa.Array) -> dict:
            x, size, bounds = line_features(texts)
            split = lambda v, k: pa.array([a.ravel() for a in np.split(v, bounds[1:-1])], pa.list_(pa.float32()))
            return {"x": split(x, FEATURES), "size": split(size, 1)}

        return apply

    rows = map_texts(sample, work, "x array<float>, size array<float>", ["doc_id", "label"]).toPandas()
    rows = rows.sort_values("doc_id")
    label = rows.label.to_numpy(int)
    x = np.concatenate([np.zeros(0, np.float32), *rows.x]).reshape(-1, FEATURES)
    size = np.concatenate([np.zeros(0, np.float32), *rows["size"]])
    bounds = np.append(0, np.cumsum(rows["size"].map(len).to_numpy(int))).astype(int)
    full = with_neighbours(x, bounds)
    weights, ties = np.zeros(full.shape[1]), np.zeros((2, 2))
    if len(x):
        good = np.repeat(label, np.diff(bounds))
        weights, ties = _fit_chain(full, good, bounds, weights, ties, 60)
        evidence = full @ weights
        worst = np.zeros(len(x), bool)
        begins = bounds[:-1][np.diff(bounds) > 0]
        lowest = np.minimum.reduceat(evidence, begins)
        worst[evidence <= np.repeat(lowest, np.diff(np.append(begins, len(x))))] = True
        good = np.where((good == 0) & (evidence > 0) & ~worst, 1, good)
        weights, ties = _fit_chain(full, good, bounds, weights, ties, 60)
    model = QualityModel(weights, ties, 0.0, 0.0)
    share = weighted_share(model.good_lines(x, bounds), size, bounds)
    model.slope, model.shift = _fit_logistic(share, label)
    return model


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``good_share`` and ``score`` (0 to 1).

    A null text is empty; a text without lines scores as half good. Each row is
    scored by its own text alone, so repeated rows score equally.
    """

    def work():
        def apply(texts: pa.Array) -> dict:
            share = model.good_share(texts)
            return {"good_share": share, "score": model.calibrated(share)}

        return apply

    return map_texts(docs, work, "good_share double, score double", keep or ["doc_id"])
