"""SentencePiece vocabularies: N-best segmentation of texts, and decoding.

A text's lattice has an edge for every vocabulary piece found in it; a
segmentation's score is the sum of its pieces' scores. Pieces never reach from
one word into the next, so the lattice is searched word by word and the best
word segmentations are combined.

For each distinct word a forward Viterbi pass gives the best score up to every
place, and how far the second-best segmentation is behind. Only words in which a
change costs least can change in a text's N best segmentations. For these, A*
searches backward from the word's end; the forward scores are exact heuristics,
so it meets the segmentations in order of their score.
"""

from __future__ import annotations

import heapq
import itertools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerline.llm.text import BYTE_VALUES, Powers, map_texts, mix, span_hashes, text_bytes
from ledgerline.llm.tokens import PartStore

FILTER_BITS = 22
FAR = 1e18  # behind every other segmentation
# Bytes of new words that are searched at once. A longer word is searched by itself.
PORTION_BYTES = 1 << 16
# Distinct words whose segmentations a task keeps.
KEPT_WORDS, KEPT_LISTS = 200_000, 20_000
DECODED_ROWS = 500


class PieceTexts:
    """The bytes that each id of a model file stands for. A space stands for the word mark."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.bytes = [self._text(i) for i in range(self.model.get_piece_size())]
        self.lengths = np.array([len(b) for b in self.bytes])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.all_bytes = np.frombuffer(b"".join(self.bytes), np.uint8)

    def _text(self, i: int) -> bytes:
        if self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i):
            return b""
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ``ids`` stand for, in a row."""
        sizes = self.lengths[ids]
        before = np.cumsum(sizes) - sizes
        return self.all_bytes[np.repeat(self.starts[ids] - before, sizes) + np.arange(sizes.sum())]


class Vocabulary(PieceTexts):
    """Pieces with their scores, to segment texts.

    A character without a piece is written as its UTF-8 bytes, each of which
    costs 10 more than the worst piece.
    """

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.byte_ids = np.zeros(256, np.int64)
        self.pieces: dict[bytes, tuple[int, float]] = {}
        for i, own in enumerate(self.bytes):
            if self.model.is_byte(i):
                self.byte_ids[own[0]] = i
            elif own:
                self.pieces[own] = i, float(self.model.get_score(i))
        self.byte_score = min(score for _, score in self.pieces.values()) - 10
        self.longest = max(map(len, self.pieces))
        ends = np.cumsum([len(p) for p in self.pieces])
        hashes = span_hashes(np.frombuffer(b"".join(self.pieces), np.uint8), ends - [len(p) for p in self.pieces], ends)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.array([i for i, _ in self.pieces.values()])[order]
        self.scores = np.array([s for _, s in self.pieces.values()])[order]
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def edges(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All edges (start, end, id, score) of a lattice; no piece from ``i`` passes ``ends[i]``."""
        up, down = Powers.upto(len(data))
        sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * up[: len(data)]))
        begins = np.flatnonzero((data & 0xC0) != 0x80)
        width = np.diff(np.append(begins, len(data)))
        found, covered = [], np.zeros(len(data), bool)
        for length in range(1, self.longest + 1):
            at = begins[begins + length <= ends[begins]]
            hashes = mix((sums[at + length] - sums[at]) * down[at])
            likely = self.seen[hashes >> np.uint64(64 - FILTER_BITS)]
            at, hashes = at[likely], hashes[likely]
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            same = self.hashes[place] == hashes
            found.append((at[same], at[same] + length, self.ids[place[same]], self.scores[place[same]]))
        for start, end, _, _ in found:
            covered[start[width[np.searchsorted(begins, start)] == end - start]] = True
        bare = np.flatnonzero(~np.repeat(covered[begins], width))
        found.append((bare, bare + 1, self.byte_ids[data[bare]], np.full(len(bare), self.byte_score)))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def arriving(self, word: bytes, end: int) -> Iterator[tuple[int, int, float]]:
        """The edges (start, id, score) of a word's lattice that end at ``end``, longest first."""
        for start in range(max(0, end - self.longest), end):
            piece = self.pieces.get(word[start:end])
            if piece:
                yield start, *piece
        char = end - 1
        while word[char] & 0xC0 == 0x80:
            char -= 1
        lead = word[char]
        if word[char : char + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)] not in self.pieces:
            yield end - 1, int(self.byte_ids[word[end - 1]]), self.byte_score

    def forward(self, word: bytes) -> tuple[array, array, array, array]:
        """Up to each place of a word: best and second-best score, and the best one's last start and id."""
        best, second = array("d", [-FAR]) * (len(word) + 1), array("d", [-FAR]) * (len(word) + 1)
        begin, last = array("i", [0]) * (len(word) + 1), array("i", [0]) * (len(word) + 1)
        best[0] = 0.0
        for end in range(1, len(word) + 1):
            top = next_ = chosen = -FAR
            for start, i, score in self.arriving(word, end):
                value = best[start] + score
                if value > top:
                    next_, top, chosen = max(next_, top), value, second[start] + score
                    begin[end], last[end] = start, i
                else:
                    next_ = max(next_, value)
            best[end], second[end] = top, max(next_, chosen)
        return best, second, begin, last

    def viterbi(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best ids of all words in a row, their numbers, and (score, gap to the second-best) of each.

        Of equal scores the longest last piece wins. Words are searched in small
        portions, so that memory does not grow with their number or length.
        """
        found, portion, held = [], [], 0
        for word in [*words, None]:
            if portion and (word is None or held + len(word) > PORTION_BYTES):
                found.append(self._together(portion))
                portion, held = [], 0
            if word is not None and len(word) > PORTION_BYTES:
                found.append(self._alone(word))
            elif word is not None:
                portion.append(word)
                held += len(word)
        none = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros((0, 2))
        return tuple(np.concatenate(part) for part in zip(none, *found, strict=True))

    def _alone(self, word: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        best, second, begin, last = self.forward(word)
        path, at = array("I"), len(word)
        while at:
            path.append(last[at])
            at = begin[at]
        return np.array(path, np.uint32)[::-1], np.array([len(path)]), np.array([[best[-1], min(best[-1] - second[-1], FAR)]])

    def _together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``viterbi`` of several words, which all advance together, one byte at a time."""
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        word = np.repeat(np.arange(len(words)), sizes)
        start, end, ids, scores = self.edges(data, ends[word])
        first = ends - sizes
        depth = end - first[word[start]]
        # Nodes are numbered with one more per word, so that a word's end is not the next one's start.
        start, end = start + word[start], end + word[start]
        order = np.lexsort((start, end, depth))
        start, end, ids, scores, depth = start[order], end[order], ids[order], scores[order], depth[order]
        nodes = len(data) + len(words)
        best, second = np.full(nodes, -FAR), np.full(nodes, -FAR)
        best[first + np.arange(len(words))] = 0
        back = np.zeros(nodes, np.int64)
        steps = np.searchsorted(depth, np.arange(1, sizes.max(initial=0) + 2))
        for a, b in zip(steps[:-1], steps[1:], strict=True):
            if a == b:
                continue
            node = end[a:b]
            heads = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            counts = np.diff(np.append(heads, b - a))
            value = best[start[a:b]] + scores[a:b]
            top = np.maximum.reduceat(value, heads)
            chosen = np.where(value == np.repeat(top, counts), np.arange(b - a), b - a)
            chosen = np.minimum.reduceat(chosen, heads)
            best[node[heads]], back[node[heads]] = top, chosen + a
            value[chosen] = second[start[a:b][chosen]] + scores[a:b][chosen]
            second[node[heads]] = np.maximum.reduceat(value, heads)
        last = ends + np.arange(len(words))
        owner, path, at, mine = [], [], last.copy(), np.arange(len(words))
        while len(mine):
            edge = back[at]
            owner.append(mine)
            path.append(ids[edge])
            at = start[edge]
            open_ = at > (first + np.arange(len(words)))[mine]
            at, mine = at[open_], mine[open_]
        owner, path = np.concatenate([*owner, np.zeros(0, int)]), np.concatenate([*path, np.zeros(0, int)])
        turn = np.lexsort((-np.arange(len(owner)), owner))
        facts = np.stack([best[last], np.minimum(best[last] - second[last], FAR)], 1)
        return path[turn].astype(np.uint32), np.bincount(owner, minlength=len(words)), facts

    def n_best(self, word: bytes, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word, best first: (score, ids).

        The score to come is known exactly, so every open path has one best end
        of its own. No more open paths are kept than segmentations are wanted.
        """
        ahead = self.forward(word)[0]
        found: list[tuple[float, tuple[int, ...]]] = []
        # Of equal scores the path nearest to the start goes on, so one of them ends soon.
        order = itertools.count()
        queue = [(-ahead[-1], len(word), 0, None, 0.0)]
        while queue and len(found) < n:
            _, place, _, path, behind = heapq.heappop(queue)
            if place == 0:
                ids = []
                while path:
                    i, path = path
                    ids.append(i)
                found.append((behind, tuple(ids)))
                continue
            for start, i, score in self.arriving(word, place):
                if ahead[start] > -FAR / 2:
                    heapq.heappush(queue, (-(ahead[start] + score + behind), start, next(order), (i, path), score + behind))
            if len(queue) > n - len(found):
                queue = heapq.nsmallest(n - len(found), queue)
        return found


def combined(lists: list[list[float]], n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` best sums of one loss from each list (rising, from 0), with the places taken."""
    best: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
    for losses in lists:
        best = heapq.nsmallest(n, ((total + loss, (*places, i)) for total, places in best for i, loss in enumerate(losses)))
    return best


ENCODED = "ids binary, score double, others array<struct<score:double,edits:array<struct<at:int,remove:int,ids:array<int>>>>>"


def segment(docs: DataFrame, model: str, n: int = 3, keep: list[str] | None = None) -> DataFrame:
    """The ``n`` best segmentations of each text.

    ``ids`` (little-endian unsigned 32-bit) and ``score`` are the best one's.
    ``others`` are the next, best first, as edits of it: from id ``at`` on,
    ``remove`` ids give way to ``ids``. Short texts may have fewer. A null or
    empty text has no ids and no others.
    """

    def work():
        vocabulary, store = Vocabulary(model), PartStore(facts=2, limit=KEPT_WORDS)
        lists: dict[bytes, list[tuple[float, tuple[int, ...]]]] = {}

        def apply(texts: pa.Array) -> dict:
            marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
            data, bounds = text_bytes(marked)
            space = np.append(data == 32, False)
            opens = space.copy()
            opens[1:] &= ~space[:-1]
            opens[bounds[:-1][np.diff(bounds) > 0]] = True
            starts = np.flatnonzero(opens)
            ends = np.append(starts[1:], len(data))[: len(starts)]
            raw = data.tobytes()
            place = store.find(data, starts, ends, lambda a, b: vocabulary.viterbi([raw[x:y] for x, y in zip(a.tolist(), b.tolist(), strict=True)]))
            ids, before = store.ids(place)
            score, gap = store.facts[place].T
            words = np.searchsorted(starts, bounds)
            total = np.append(0, np.cumsum(score))
            others = []
            if len(lists) > KEPT_LISTS:
                lists.clear()
            for a, b in zip(words[:-1].tolist(), words[1:].tolist(), strict=True):
                few = a + np.argsort(gap[a:b], kind="stable")[: n - 1] if b - a < 4 * n else a + np.argpartition(gap[a:b], n - 2)[: n - 1] if n > 1 else []
                own = []
                for i in sorted(few):
                    word = raw[starts[i] : ends[i]]
                    if word not in lists:
                        lists[word] = vocabulary.n_best(word, n)
                    own.append((int(i), lists[word]))
                sums = combined([[s[0][0] - x for x, _ in s] for _, s in own], n)[1:]
                whole = float(total[b] - total[a])
                others.append(
                    [
                        {
                            "score": whole - loss,
                            "edits": [
                                {"at": int(before[i] - before[a]), "remove": int(before[i + 1] - before[i]), "ids": list(s[k][1])}
                                for (i, s), k in zip(own, chosen, strict=True)
                                if k
                            ],
                        }
                        for loss, chosen in sums
                    ]
                )
            offsets = (before[words] * 4).astype(np.int32)
            encoded = pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
            kind = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(pa.struct([("at", pa.int32()), ("remove", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))
            return {"ids": encoded, "score": total[words[1:]] - total[words[:-1]], "others": pa.array(others, kind)}

        return apply

    return map_texts(docs, work, ENCODED, keep or ["doc_id"])


def decode(encoded: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """Adds ``text``, the exact text that column ``ids`` stands for; null ids are an empty text."""
    columns = [c for c in encoded.columns if c != "text"]
    given = encoded.select(*columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema.fields)
    place = columns.index(ids)

    def run(batches):
        pieces = PieceTexts(os.fspath(model))
        for whole in batches:
            for first in range(0, len(whole), DECODED_ROWS):
                batch = whole.slice(first, DECODED_ROWS)
                texts = [pieces.decode(np.frombuffer(own.as_py() or b"", "<u4")).tobytes()[1:].decode() for own in batch.column(place)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*columns, "text"])

    return given.mapInArrow(run, f"{schema}, text string")
