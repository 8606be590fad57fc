"""Token ids of whole texts, fast and exactly as the tokenizer gives them.

A tokenizer that lower-cases, cuts texts at white space and then encodes word
by word gives a word the same ids wherever it stands. Such a tokenizer runs
once per distinct word of a task; repeated words come from a bounded store.
Texts with characters for which this is not certain, texts that hold a special
token's string, and all texts of other tokenizers are encoded whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ledgerline.llm.text import span_hashes, text_bytes

# Texts encoded by word: white space, printable ASCII and accented Latin letters,
# whose lower-casing and composition never depend on their neighbours.
PLAIN = r"^[\t\n\r -~À-ÖØ-öø-įı-ž]*$"
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Distinct words kept per task before starting afresh.
KEPT_WORDS = 1_000_000

SPACE, LETTER, DIGIT, OTHER = range(4)


def _byte_classes() -> np.ndarray:
    table = np.full(256, OTHER, np.uint8)
    table[[9, 10, 13, 32]] = SPACE
    table[48:58] = DIGIT
    table[97:123] = table[65:91] = table[128:] = LETTER
    return table


BYTE_CLASSES = _byte_classes()


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


def plain_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words that ``WORD_PATTERN`` finds in plain, lower-cased texts."""
    kind = np.append(BYTE_CLASSES[data], SPACE)
    opens = np.ones(len(kind), bool)
    opens[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
    opens[bounds] = True
    # An apostrophe that opens a run and stands before s, t, m, d, re, ve or ll takes them along.
    marks = np.flatnonzero(data == 39)
    marks = marks[opens[marks] & (kind[marks + 1] == LETTER) & ~np.isin(marks + 1, bounds)]
    after = np.append(data, [0, 0])
    one, two = after[marks + 1], after[marks + 2]
    inside = ~np.isin(marks + 2, bounds)
    short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
    long = inside & (((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l"))))
    opens[marks[short | long] + 1] = False
    opens[marks[short] + 2] = True
    opens[marks[long] + 3] = True
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(kind))
    words = kind[starts] != SPACE
    return starts[words], ends[words]


class PartStore:
    """Ids of text parts met so far in a task, found by the parts' hashes.

    ``facts`` are further numbers kept for each part. When more than ``limit``
    distinct parts are stored, the store starts afresh.
    """

    def __init__(self, facts: int = 0, limit: int = KEPT_WORDS) -> None:
        self.limit, self.n_facts = limit, facts
        self._forget()

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)
        self.facts = np.zeros((0, self.n_facts))

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, encode: Callable) -> np.ndarray:
        """The place of each part; ``encode(starts, ends)`` gives (ids, sizes, facts) of new ones."""
        codes, keys = pd.factorize(span_hashes(data, starts, ends))
        if len(self.place) > self.limit:
            self._forget()
        keys = keys.tolist()
        found = np.fromiter(map(self.place.get, keys, repeat(-1)), np.int64, len(keys))
        unseen = np.flatnonzero(found < 0)
        if len(unseen):
            at = np.zeros(len(keys), np.int64)
            at[codes] = np.arange(len(codes))
            ids, sizes, facts = encode(starts[at[unseen]], ends[at[unseen]])
            found[unseen] = np.arange(len(unseen)) + len(self.starts)
            self.place.update(zip([keys[i] for i in unseen], found[unseen].tolist(), strict=True))
            self.starts = np.concatenate([self.starts, np.cumsum(sizes) - sizes + len(self.pool)])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.pool = np.concatenate([self.pool, ids])
            self.facts = np.concatenate([self.facts, facts])
        return found[codes]

    def ids(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the parts at ``place`` in a row, and the n + 1 places where parts begin and end."""
        sizes = self.sizes[place]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return self.pool[np.repeat(self.starts[place] - before[:-1], sizes) + np.arange(before[-1])], before


class TokenIds:
    """Encodes texts to ids, without special tokens."""

    def __init__(self, path: str, kept_words: int = KEPT_WORDS) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self.added = [t["content"] for t in config.get("added_tokens") or []]
        self.by_word = self._works_by_word(config)
        self.letters = _byte_letters()
        self.store = PartStore(limit=kept_words)

    @staticmethod
    def _works_by_word(config: dict) -> bool:
        split, level = ((config.get("pre_tokenizer") or {}).get("pretokenizers") or [{}, {}])[:2]
        return (
            [n["type"] for n in (config.get("normalizer") or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
            and (split.get("behavior"), split.get("invert"), level.get("type")) == ("Removed", True, "ByteLevel")
            and split["pattern"].get("Regex") == WORD_PATTERN
        )

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = text_bytes(pc.utf8_lower(texts))
        starts, ends = plain_words(data, bounds)

        def encode(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            raw, model = data.tobytes(), self.tokenizer.model
            tokens = [model.tokenize(raw[a:b].decode("latin-1").translate(self.letters)) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
            sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
            return np.fromiter((t.id for own in tokens for t in own), np.uint32, int(sizes.sum())), sizes, np.zeros((len(sizes), 0))

        ids, before = self.store.ids(self.store.find(data, starts, ends, encode))
        return ids, before[np.searchsorted(starts, bounds)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the n + 1 places where texts begin and end among them."""
        plain = np.zeros(len(texts), bool)
        if self.by_word:
            plain = pc.match_substring_regex(texts, PLAIN).to_numpy(zero_copy_only=False).copy()
            for special in self.added:
                plain &= ~pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        ids, bounds = self._by_word(texts.filter(pa.array(plain))) if plain.any() else (np.zeros(0, np.uint32), [0])
        if plain.all():
            return ids, np.asarray(bounds)
        parts = iter(np.split(ids, bounds[1:-1]))
        own = [next(parts) if p else self._whole(t.as_py()) for p, t in zip(plain, texts, strict=True)]
        return np.concatenate([np.zeros(0, np.uint32), *own]), np.concatenate([[0], np.cumsum([len(x) for x in own])]).astype(np.int64)
