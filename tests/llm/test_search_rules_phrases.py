"""Ranked search, quality rules and phrase mining against brute force. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import lexical, phrases, queries, rules
from tests.oracle import assert_same

ODD_TEXTS = [
    None,
    "",
    "\n\n \t\v",
    "Same line\nsame line\nSame line\n \nSame line",
    "a b c a b c a b\x0cd a b c",
    "\nx\n\nx\ny \ny",
    "Größe ÄÖ — “q” 中文 中文 中文 中文 #*$%&|<> €",
    "endless" * 5_000,
]


# Ranked search


@pytest.mark.parametrize("folder", ["odd_dir", "sf001"])
def test_ranking_equals_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert assert_same(queries.ranked_documents(spark, data), data, lexical.RANKED_DOCUMENTS_SQL) == 40 * 50


def test_ranking_of_odd_rows(spark):
    docs = [(i, "blue stone" if i % 2 else "blue  Stone!", "x") for i in range(60)] + [(None, "blue stone", "x"), (7, "BLUE STONE", "x"), (99, None, "x"), (98, "", "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score string")
    asked = spark.createDataFrame([(1, "Stone stone"), (1, "blue"), (2, None), (3, "unheard"), (4, "")], "item_id long, text string")
    found = lexical.search(docs, asked, 62).orderBy("rank").collect()
    assert [r.doc_id for r in found] == [*range(8), *range(7, 60), None]  # all score alike; 7 occurs twice
    assert {r.item_id for r in found} == {1} and len({r.score for r in found}) == 1
    assert lexical.search(docs.limit(0), asked).count() == 0
    assert lexical.search(docs, asked.limit(0)).count() == 0


def test_ball_tree_finds_the_best_and_skips_the_rest():
    random = np.random.default_rng(1)
    n, terms = 3_000, 400
    # Groups of similar vectors over terms of their own, so that bounds can tell them apart.
    dense = np.zeros((n, terms), np.int64)
    for i in range(n):
        own = i % 10 * 40
        dense[i, own : own + 40] = random.integers(0, 1_000_000, 40) // (1 + i % 10)
    row, at = np.nonzero(dense)
    vectors = lexical.Vectors(np.searchsorted(row, np.arange(n + 1)), at, dense[row, at])
    tree = lexical.BallTree(np.arange(n), vectors, terms)
    visited = 0

    class Counted(lexical.BestDocuments):
        def offer(self, scores, ids):
            nonlocal visited
            visited += len(ids)
            super().offer(scores, ids)

    for _ in range(20):
        at = np.sort(random.choice(40, 12, replace=False))
        query, weight = lexical.Query(at, random.integers(1, 9_000, 12)), np.zeros(terms, np.int64)
        weight[at] = query.weight
        best = Counted(25)
        tree.search(query, weight, best)
        scores = dense @ weight
        wanted = np.lexsort((np.arange(n), -scores))[:25]
        assert best.ids.tolist() == wanted.tolist() and best.scores.tolist() == scores[wanted].tolist()
    assert visited < 20 * n / 2


# Quality rules


def rule_counts(text: str) -> list[int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)]


def test_rule_counts_equal_brute_force():
    random = np.random.default_rng(2)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(random.choice(list("ab \n\t|"), 80)) for _ in range(200)]
    assert rules.rule_statistics(pa.array(texts))[0].tolist() == [rule_counts(t) for t in texts]
    assert len(rules.rule_statistics(pa.array([], pa.string()))[0]) == 0


def test_rules_reject_unusual_documents(spark):
    random = np.random.default_rng(3)
    word = lambda: "".join(random.choice(list("abcdefgh"), random.integers(2, 9)))
    good = lambda: " ".join(word() for _ in range(120)).capitalize()
    # Few and different, as the forest needs them: each has a share of capitals and signs of its own.
    def bad() -> str:
        share, signs = random.uniform(0.3, 1), "$" * random.integers(1, 9)
        return " ".join(word().upper() + signs if random.random() < share else word() for _ in range(120))

    sample = spark.createDataFrame([(i, bad() if i % 25 == 0 else good(), int(i % 25 > 0)) for i in range(1000)], "doc_id long, text string, label int")
    forest = rules.fit(sample)
    docs = [(i, bad() if i % 2 else good()) for i in range(100)] + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    found = {r.doc_id: r for r in rules.check_rules(spark.createDataFrame(docs, "doc_id long, text string"), forest).collect()}
    assert sum(found[i].kept for i in range(1, 100, 2)) == 0 and sum(found[i].kept for i in range(0, 100, 2)) >= 49
    assert all(found[1000 + i].base_failed and not found[1000 + i].kept for i in range(len(ODD_TEXTS)))
    assert rules.check_rules(sample, rules.fit(sample.limit(0))).where("not base_failed and not kept").count() == 0


# Phrases


def mined(rows: list[tuple[str | None, str | None]], least: int, best: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(zip(*[words[i:] for i in range(size)]))
    found = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        covered = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i : i + size]] = max(covered[p[i : i + size]], a)
        scored = []
        for p, a in frequent.items():
            if covered[p] < a:
                score, cut = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1):
            found.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("least", [3, 40])
def test_phrases_equal_brute_force(spark, least):
    random = np.random.default_rng(4)
    words = [*"abcdefghij", "Ä", "K", "#"]
    chance = 1 / np.arange(1, len(words) + 1)
    rows = [
        (random.choice(["x", "y"]), "".join(w + random.choice([" ", " ", " ", "  ", "\t", ", ", "\n"]) for w in random.choice(words, 60, p=chance / chance.sum())))
        for _ in range(150)
    ]
    # One text repeats what no other holds; a sample can miss it.
    rows += [("x", "only here " * 45), ("x", "only here now. " * 2)] + [(None, t) for t in ODD_TEXTS] + [("und", t) for t in ODD_TEXTS]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumnRenamed("lang", "tongue").selectExpr("*", "1 as count", "'x' as phrase")
    found = phrases.cohesive_phrases(docs, least, 50, lang="tongue")
    assert sorted(tuple(r) for r in found.collect()) == mined(rows, least, 50)
    assert phrases.cohesive_phrases(docs.limit(0), least, lang="tongue").count() == 0


def test_rare_phrases_are_never_rows(spark):
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(200)]
    texts = ["once more " + " ".join(random.choice(words, 200)) for _ in range(120)]
    docs = spark.createDataFrame([("x", t) for t in texts], "lang string, text string").coalesce(1)
    proposed = phrases.PhraseSet(phrases.sampled_phrases(docs, 3))
    possible = phrases.PhraseSet(phrases.possible_phrases(docs, proposed, 60))
    found = {r.phrase: r["count"] for r in phrases.phrase_counts(docs, proposed, possible).where("size > 1").collect()}
    # Of over 20,000 pairs, few pass the bit tables by chance.
    assert found["once more"] == 120 and len(found) < 100
