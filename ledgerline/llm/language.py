"""Language identification by compression.

For each language, text of labelled documents serves as a raw-content
zstandard dictionary. A text is compressed once with every dictionary; the
language whose dictionary makes it smallest wins. Where the runner-up comes too
close in a text long enough to tell, the answer is marked as rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import map_texts

UNKNOWN = "und"

# Fitting sample: documents per language, and dictionary bytes made from them in even shares.
SAMPLE_DOCS = 220
DICTIONARY_BYTES = 110 * 1024
# Texts are compressed in blocks, so that the dictionary helps from end to end.
BLOCK_BYTES = 8192
LEVEL = 5
# Margin below which an answer is rejected, if it comes to a whole byte.
NARROW = 0.003


def fit_dictionaries(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A dictionary for each language of ``labelled`` (``text``, ``lang``; nulls take no part).

    Reads a bounded sample: the ``sample_docs`` different texts of each language
    with the smallest hash. Each gives an even share of the dictionary, and
    shorter ones all they have.
    """
    hashed = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("order"))
    # The smallest hashes of a language lie below a limit that follows from its number of texts.
    sizes = hashed.groupBy("lang").agg(F.approx_count_distinct("order").alias("n"))
    low = (F.col("order") / 2.0**63 + 1) * F.col("n") <= 4.0 * sample_docs + 64
    first = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    chosen = hashed.select("lang", "order").join(F.broadcast(sizes), "lang").where(low).select("lang", "order").distinct()
    chosen = chosen.withColumn("place", first).where(F.col("place") <= sample_docs)
    few = hashed.join(F.broadcast(chosen), ["lang", "order"]).groupBy("lang", "order").agg(F.min(F.substring("text", 1, size)).alias("text"))
    texts: dict[str, list[bytes]] = {}
    for row in few.orderBy("lang", "order").toLocalIterator():
        texts.setdefault(row.lang, []).append(row.text.lower().encode())
    return {lang: b"\n".join(text[: size // len(own)] for text in own)[:size] for lang, own in texts.items()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], narrow: float = NARROW, keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred``, ``score``, ``margin`` and ``rejected`` to columns ``keep`` of ``docs``.

    ``margin`` is how much larger the runner-up is, as a share of the smallest.
    ``score`` is 1 for a clear winner and 1 / n for a tie of n languages; ties go
    to the first in alphabetical order. Sizes are whole bytes, so in a short text,
    where the margin ``narrow`` is less than a byte, a tie says too little and
    does not reject. A null text, or one without a letter, is ``und`` with score 0
    and rejected. So is every text if no language was learned.
    """
    languages = sorted(dictionaries)

    def work():
        import zstandard

        coders = []
        for lang in languages:
            data = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            coders.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False).compress
            )

        def apply(texts: pa.Array) -> dict:
            letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            sizes = np.zeros((len(texts), max(2, len(languages))))
            for i, text in enumerate(pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()):
                blocks = [text[a : a + BLOCK_BYTES] for a in range(0, len(text), BLOCK_BYTES)] if letters[i] else []
                for k, compress in enumerate(coders):
                    sizes[i, k] = sum([len(compress(b)) for b in blocks])
            sizes[:, len(languages) :] = np.inf
            best = sizes.argmin(1)
            ordered = np.sort(sizes, 1)
            known = letters & bool(languages)
            with np.errstate(invalid="ignore", divide="ignore"):
                margin = np.where(known, (ordered[:, 1] - ordered[:, 0]) / ordered[:, 0], 0.0)
                score = np.where(known, 1 / np.exp2(ordered[:, :1] - sizes).sum(1), 0.0)
            names = np.array([*languages, UNKNOWN], object)
            return {
                "lang_pred": pa.array(names[np.where(known, best, len(languages))], pa.string()),
                "score": score,
                "margin": margin,
                "rejected": ~known | ((margin < narrow) & (ordered[:, 0] * narrow >= 1)),
            }

        return apply

    return map_texts(docs, work, "lang_pred string, score double, margin double, rejected boolean", keep or ["doc_id"])
