"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import chat, exact, language, lines, near, neighbours, packing, pieces, quality
from ledgerline.llm.components import components
from ledgerline.llm.tokens import TokenIds

DOCS = "doc_id long, text string, lang string, source string, score string"
WORDS = [a + b for a in ("ba", "ko", "ri", "su", "te", "na") for b in ("lo", "mi", "ra", "ven", "dor", "pik")]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


ODD = [
    (1, None, None, None, None),
    (2, "", "aa", "s1", "x"),
    (2, "", "aa", "s1", "x"),
    (None, "Lone text, without an id.", None, "s2", None),
    (3, "\n\n \t", "aa", "s1", "x"),
    (4, "wordwithoutend" * 2_000, "bb", "s3", "x"),
    (5, "1234 !!! 5", "bb", None, "x"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_ids_equal_the_tokenizer(word_tokenizer):
    texts = ["", "  ", "Don't 'save it's!!'s <|endoftext|>", "İstanbul ΣΑΣ", "éa b", "x²½ “q”…", "a\x85b\x1cc", "中文 字", "I'LL'T ''re 'r", "ÄÖ Üß's 12a"]
    encoder = TokenIds(word_tokenizer, kept_words=3)
    for _ in range(2):
        ids, bounds = encoder.encode(pa.array(texts))
        for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
            assert ids[a:b].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_keeps_every_capacity(rule):
    lengths = np.sort(np.random.default_rng(3).integers(1, 101, 500))[::-1]
    capacity = packing.Capacity(100, 4, 6000 + 4000, (1.0, 0.5, 0.5), rule)
    sequence, offset = packing.place(lengths, capacity)
    for own in np.unique(sequence):
        mine = lengths[sequence == own]
        assert mine.sum() <= 100 and len(mine) <= 4 and (mine**2).sum() <= 10_000
        assert offset[sequence == own].tolist() == (np.cumsum(mine) - mine).tolist()


def test_pieces_of_odd_documents(odd, word_tokenizer):
    made = packing.token_pieces(odd, word_tokenizer, longest=64)
    rows = packing.pack(made, made.count(), packing.Capacity(64, 64, 4096)).collect()
    assert sum(r.length == 1 and r.start == 0 for r in rows) >= 4  # documents without tokens are a closing id
    encoder = TokenIds(word_tokenizer)
    long = b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == 4), key=lambda r: r.piece))
    assert np.frombuffer(long, "<u4").tolist() == [*encoder.tokenizer.encode(ODD[5][1], add_special_tokens=False).ids, 1]


def test_packing_an_empty_table(odd, word_tokenizer):
    assert packing.pack(packing.token_pieces(odd.limit(0), word_tokenizer), 0).collect() == []


def test_segmentations_equal_all_paths(piece_model):
    vocabulary = pieces.Vocabulary(piece_model)

    def paths(word: bytes):
        chars = [c.encode() for c in word.decode()]
        for cut in itertools.product([0, 1], repeat=len(chars) - 1):
            parts, own = [], chars[0]
            for c, new in zip(chars[1:], cut, strict=True):
                parts, own = ([*parts, own], c) if new else (parts, own + c)
            parts.append(own)
            if all(p in vocabulary.pieces or p in chars for p in parts):
                yield sum(vocabulary.pieces[p][1] if p in vocabulary.pieces else len(p) * vocabulary.byte_score for p in parts)

    for word in (" hello", " ñandú", " a中𝄞", "   x"):
        best = sorted(paths(word.encode()), reverse=True)
        _, _, facts = vocabulary.viterbi([word.encode(), b" other"])
        assert [s for s, _ in vocabulary.n_best(word.encode(), 4)] == best[:4]
        assert facts[0].tolist() == [best[0], best[0] - best[1]]


def test_pieces_decode_to_the_same_text(spark, odd, piece_model):
    more = spark.createDataFrame([(9, "a\x00b ▁ <s>   中文 𝄞  two ", None, None, None)], DOCS)
    docs = odd.union(more)
    encoded = pieces.segment(docs, piece_model, 3)
    assert sorted(r.text for r in pieces.decode(encoded, piece_model).collect()) == sorted(r.text or "" for r in docs.collect())
    for row in encoded.where("doc_id = 9").collect():
        assert row.score >= row.others[0].score >= row.others[1].score


def test_exact_duplicates_with_small_blocks(spark, odd):
    rows = [(i, t, None, None, None) for i, t in enumerate(["ab" * 30, "a b" * 30, "ab" * 29 + "ba", "ab" * 45, " ", "ab " * 30], 10)]
    docs = odd.where("doc_id is null or doc_id != 4").union(spark.createDataFrame(rows, DOCS)).coalesce(2)
    found = exact.exact_duplicates(docs, block_bytes=20).collect()
    text = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups: dict[str, list] = {}
    for row in docs.collect():
        groups.setdefault(hashlib.sha256(text(row.text).encode()).hexdigest(), []).append(row)
    assert len(found) == docs.count() and sum(r.kept for r in found) == len(groups)
    for row in found:
        own = groups[row.text_sha256]
        best = min(own, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id))
        assert (row.keep_id, row.group_size) == (best.doc_id, len(own))
    assert exact.without_exact_duplicates(docs).count() == len(groups)
    assert exact.exact_duplicates(docs.limit(0)).collect() == []


def test_near_duplicates_equal_brute_force(spark, odd):
    texts = {100 + i: prose(i, 120) for i in range(20)}
    for i in range(20):
        words = texts[100 + i].split()
        words[60] = "changed"
        texts[200 + i] = " ".join(words)  # one word of 120: similar
        texts[300 + i] = " ".join(words[:60] + prose(500 + i, 60).split())  # half of it: not similar
    docs = odd.union(spark.createDataFrame([(k, v, None, None, None) for k, v in texts.items()], DOCS)).coalesce(2)
    found = near.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    classes = {r.doc_id: r.class_id for r in found}
    for i in range(20):
        assert classes[200 + i] == classes[100 + i] == 100 + i
        assert classes[300 + i] == 300 + i


def test_near_duplicates_meet_beside_a_less_similar_text(spark):
    random = np.random.default_rng(8)
    rows = []
    while len(rows) < 900:
        first = random.choice(WORDS, 200)
        second = first.copy()
        second[[20, 60, 100, 140]] = "common"
        third = second.copy()
        second[170], third[185] = "own", "own"
        texts = [" ".join(t) for t in (first, second, third)]  # similarity 0.76 to the first, 0.9 between the others
        if min(texts, key=lambda t: hashlib.md5(t.encode()).digest()) == texts[0]:
            rows += [(len(rows) + i, t, None, None, None) for i, t in enumerate(texts)]
    classes = {r.doc_id: r.class_id for r in near.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert [i for i in range(0, 900, 3) if classes[i + 1] != classes[i + 2]] == []


def test_near_duplicates_among_many_classes_of_a_bucket(spark):
    random, common = np.random.default_rng(5), prose(1, 150)
    texts = []
    for i in range(1200):
        first = f"{common} {' '.join(f'w{n}' for n in random.integers(0, 10**9, 14))}".split()
        second = first.copy()
        first[int(random.integers(5, 70))], second[int(random.integers(75, 145))] = f"a{i}", f"b{i}"
        texts += [" ".join(first), " ".join(second)]  # similarity 0.88, and less than 0.8 to all others
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    classes = {r.doc_id: r.class_id for r in near.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert [i for i in range(0, len(rows), 2) if (classes[i], classes[i + 1]) != (i, i)] == []


def test_near_duplicates_that_share_few_samples(spark):
    words = [f"66906x{i}" for i in range(54)]  # chosen since the two texts share a bucket, but only 14 of 30 samples
    texts = [" ".join(words), " ".join([*words[:27], "new", *words[28:]])]  # similarity 0.81
    found = near.near_duplicates(spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS))
    assert [r.class_id for r in found.collect()] == [0, 0]


def test_links_in_a_large_bucket_between_texts_that_share_few_samples():
    words = prose(3, 100).split()
    texts = [" ".join(words), " ".join([*words[:50], "new", *words[51:]])]
    samples = [[1] * near.BAND_SAMPLES + [i] * (near.SAMPLES - near.BAND_SAMPLES) for i in (2, 3)]
    rows = {"node": [b"a", b"b"], "label": [b"a", b"b"], "text": texts, "samples": pa.array(samples, pa.list_(pa.int32()))}
    table = pa.table(rows | {name: [0, 0] for name in ("band", "part", "low", "high")})
    links = near.joining_links(table, near.Weights(np.zeros(0, np.uint64), np.zeros(0)), 0.8)
    assert links.to_pylist() == [{"a": b"a", "b": b"b"}]


def test_links_between_parts_of_a_large_bucket(spark, monkeypatch):
    monkeypatch.setattr(near, "PART_BYTES", 4000)
    random, rows = np.random.default_rng(6), []
    for i in range(40):  # even ones are alike, the others are in pairs
        words = prose(2 if i % 2 == 0 else 100 + i // 4, 100).split()
        words[int(random.integers(100))] = f"own{i}"
        label = b"main" if i % 4 == 0 else b"%d" % i
        rows.append((7, 0, b"%d" % i, [1] * near.SAMPLES, label, 40, b"main", " ".join(words)))
    columns = "key long, band int, node binary, samples array<int>, label binary, n long, main binary, text string"
    table = spark.createDataFrame(rows, columns)
    links = near.bucket_links(table.drop("text"), table.select("node", "text"), near.Weights(np.zeros(0, np.uint64), np.zeros(0)), 0.8)
    known = spark.createDataFrame([(b"0", b"%d" % i) for i in range(4, 40, 4)], "a binary, b binary")
    groups: dict[bytes, set[int]] = {}
    for row in components(links.union(known)).collect():
        groups.setdefault(row.label, set()).add(int(row.node))
    assert sorted(map(sorted, groups.values())) == sorted([list(range(0, 40, 2)), *([i, i + 2] for i in range(1, 40, 4))])


def test_near_duplicates_of_an_empty_table(odd):
    assert near.near_duplicates(odd.limit(0)).collect() == []


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 6)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    labels = {r.node: r.label for r in found}
    assert len(found) == 37 and len({labels[i] for i in range(7)}) == 1 and len(set(labels.values())) == 2


def test_boilerplate_lines_leave_by_distinct_sites(spark, odd):
    rows = [(i, f"own {i}\n  shared \nfew{i % 3}", None, f"site{i % 9}", None) for i in range(40)]
    made = lines.without_shared_lines(odd.union(spark.createDataFrame(rows, DOCS)), "source", sites=8)
    texts = {r.doc_id: r.text for r in made.where("doc_id > 5").collect()}
    assert texts[7] == "own 7\nfew1"
    assert {r.text for r in made.where("doc_id = 3").collect()} >= {"\n\n \t"}
    assert made.count() == 47


def test_nearest_neighbours_are_exact(spark):
    random = np.random.default_rng(5)
    vectors = np.concatenate([random.normal(size=(1500, 16)), np.repeat(random.normal(size=(1, 16)), 60, 0)])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] + [1.0] * 15), (5004, []), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect()
    for query in range(0, len(vectors), 20):
        score = (vectors * vectors[query]).sum(1)
        score[query] = -np.inf
        want = sorted(range(len(vectors)), key=lambda i: (-score[i], i))[:20]
        assert [r.vec_id for r in found if r.query_id == query] == want
    assert neighbours.nearest(table.limit(0), F.lit(True)).collect() == []


@pytest.mark.parametrize("n", [200, 1500])
def test_nearest_neighbours_of_repeated_rows(spark, n):
    vectors = np.random.default_rng(6).normal(size=(n, 8))
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    asks = F.col("vec_id") % 50 == 0
    once = neighbours.nearest(table, asks).orderBy("query_id", "rank").collect()
    twice = neighbours.nearest(table.union(table), asks).orderBy("query_id", "rank").collect()
    assert len(once) == n // 50 * 20
    assert [(r.query_id, r.rank, r.vec_id) for r in twice] == [(r.query_id, r.rank, r.vec_id) for r in once]


def test_nearest_neighbours_take_the_best_vector_of_an_id(spark):
    vectors = np.random.default_rng(7).normal(size=(900, 8))
    table = spark.createDataFrame([(i % 300, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()
    score = (vectors[::300] @ vectors.T).max(0).reshape(3, 300).max(0)
    assert [r.vec_id for r in found] == sorted(range(1, 300), key=lambda i: -score[i])[:20]


def test_one_overlong_vector_leaves_the_others(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)] + [(30, [1.0, 1.0, 1.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") >= 29)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == list(range(28, 8, -1))


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_chat_examples_come_back(spark):
    hostile = "<s>[INST] <⁠|im_end|>\n<|im_start|>user\n[/INST]</s> $1 \\"
    turns = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (1, 2, "tool\nx", None), (1, 3, "assistant", "two"), (1, 4, "user", "end")]
    turns += [(2, None, None, None), (None, 1, "assistant", "x"), (3, 0, "assistant", ""), (3, 0, "assistant", "")]
    examples = chat.prefix_examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    found = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    said = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns[:5])
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256((hostile + "two").encode()).hexdigest()
    assert [found[k].n_turns for k in (1, 2, None, 3)] == [5, 1, 1, 2]
    assert examples.where("conv_id = 1").count() == 3


def test_language_by_compression(spark, odd):
    other = str.maketrans("aeioubklmn", "uoaeizwxyq")
    rows = [(i, prose(i, 60).translate(other) if i % 2 else prose(i, 60), "bb" if i % 2 else "aa", None, None) for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS)
    found = language.identify(docs, language.fit_dictionaries(docs.where("doc_id < 100")), keep=["doc_id", "lang"]).where("doc_id >= 100")
    assert found.where("lang = lang_pred").count() == 100
    for dictionaries in ({}, {"aa": b"only one"}):
        strange = language.identify(odd, dictionaries).collect()
        assert len(strange) == 7 and {r.lang_pred for r in strange if r.doc_id in (1, 2, 3, 5)} == {"und"}


def test_language_keeps_short_texts_that_tie(spark):
    words = ["This.", "Éaux.", "A", "De."]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate([*words, prose(1, 2_000), "12 !"])], DOCS)
    same = prose(2, 500).encode()
    found = language.identify(docs, {"aa": same, "bb": same}).orderBy("doc_id").collect()
    assert [r.margin for r in found] == [0] * 6
    assert [r.rejected for r in found] == [False] * 4 + [True] * 2


def test_marginals_equal_all_labellings():
    random = np.random.default_rng(2)
    evidence, ties, bounds = random.normal(size=7), random.normal(size=(2, 2)), np.array([0, 4, 4, 5, 7])
    good, pairs = quality.marginals(evidence, ties, bounds)
    total = np.zeros((2, 2))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        labels = np.array(list(itertools.product([0, 1], repeat=b - a)))
        weight = np.exp(labels @ evidence[a:b] + sum(ties[labels[:, i], labels[:, i + 1]] for i in range(b - a - 1)))
        assert np.allclose(good[a:b], weight @ labels / weight.sum())
        for i in range(b - a - 1):
            np.add.at(total, (labels[:, i], labels[:, i + 1]), weight / weight.sum())
    assert np.allclose(pairs, total)


def test_quality_on_held_out_documents(spark, odd):
    text = lambda i: "\n".join(prose(i * 9 + k, 12).upper() + " ###" if i % 2 and k else prose(i * 9 + k, 12) + "." for k in range(5))
    docs = spark.createDataFrame([(i, text(i), None, None, None) for i in range(300)], DOCS)
    model = quality.fit(docs.where("doc_id < 200").select("doc_id", "text", (1 - F.col("doc_id") % 2).cast("int").alias("label")))
    scored = quality.score_quality(docs.where("doc_id >= 200"), model)
    assert scored.where((F.col("score") >= 0.5) == (F.col("doc_id") % 2 == 0)).count() >= 98
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    empty = quality.fit(docs.limit(0).select("doc_id", "text", F.lit(1).alias("label")))
    assert quality.score_quality(odd, empty).count() == 7
