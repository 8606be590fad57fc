"""Exact duplicates by deterministic block naming.

Texts are equal when they are identical after deleting white space. Each
squeezed text is cut into blocks of fixed size. All distinct blocks are sorted
and numbered, so that each content has one integer name. Then the names of
adjacent blocks form pairs, distinct pairs are sorted and numbered in turn, and
so on until one name is left per text. Equal names mean equal texts: names are
given to contents, not to hashes of them.

Blocks find their names by a 128-bit key in place of their content, so contents
are shuffled only once. Whether the keys tell all contents apart is checked on
each run; if not, the run starts again with other keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import keep, matching_rows

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK_BYTES = 8192


def squeezed(text: str = "text") -> Column:
    """A text without white space, as bytes; a null text is empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary")


def _numbered(values: DataFrame) -> DataFrame:
    """Distinct rows in sorted order within tasks, each with a unique integer ``name``."""
    return values.distinct().sortWithinPartitions(*values.columns).withColumn("name", F.monotonically_increasing_id())


def _key(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(block).alias("a"), F.xxhash64(F.lit(seed), block).alias("b"))


def _blocks(size: int) -> Column:
    count = F.greatest(F.ceil(F.octet_length("bytes") / size), F.lit(1)).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substr("bytes", i * size + 1, F.lit(size)))


def _name_blocks(docs: DataFrame, size: int, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Rows with the keys of their blocks, and the integer name of each key."""
    given = docs.select("doc_id", "text", squeezed().alias("bytes"))
    rows = keep(
        given.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
            F.sha2("bytes", 256).alias("text_sha256"),
            F.transform(_blocks(size), lambda b: _key(b, seed)).alias("keys"),
        ),
        "exact-rows",
    )
    names = keep(
        _numbered(given.select(F.explode(_blocks(size)).alias("block"))).select(_key(F.col("block"), seed).alias("key"), "name"),
        "exact-blocks",
    )
    if not names.groupBy("key").count().where("count > 1").isEmpty():
        return _name_blocks(docs, size, seed + 1)
    return rows, names


def identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``row``, ``doc_id``, ``chars``, ``text_sha256``, ``identity``.

    ``identity`` is a struct (level, name) that equal texts share and no others.
    """
    rows, names = _name_blocks(docs, block_bytes)
    levels = F.ceil(F.log2(F.size("keys"))).cast("int")
    rows = rows.withColumn("levels", levels)
    blocks = rows.select("row", "levels", F.posexplode("keys").alias("place", "key"))
    named = keep(blocks.join(names, "key").select("row", "levels", "place", "name"), "exact-names")
    found = [named.where("levels = 0")]
    top = rows.agg(F.max("levels")).first()[0] or 0
    for level in range(1, top + 1):
        half = F.expr("place div 2").cast("int")
        pairs = (
            named.where(F.col("levels") >= level)
            .groupBy("row", "levels", half.alias("place"))
            .agg(
                F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )
        pairs = keep(pairs, "exact-pairs")
        named = keep(
            pairs.join(_numbered(pairs.select("left", "right")), ["left", "right"]).select("row", "levels", "place", "name"),
            "exact-names",
        )
        found.append(named.where(F.col("levels") == level))
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    identity = whole.select("row", F.struct(F.col("levels").alias("level"), "name").alias("identity"))
    return keep(rows.select("row", "doc_id", "chars", "text_sha256").join(identity, "row"), "exact-identities")


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs`` with its group of equal texts and the row that stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    and ``chars``, the original text's length.
    Of equal texts the longest original stays, then the smallest ``doc_id``;
    a null id comes last, and of rows with one id the first read stays. A null
    text counts as empty. All rows count, also repeated ones.
    """
    rows = identities(docs, block_bytes)
    order = F.struct((-F.col("chars")).alias("c"), F.isnull("doc_id").alias("n"), "doc_id", "row")
    groups = rows.groupBy("identity").agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
    return rows.join(groups, "identity").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
        "chars",
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one that ``exact_duplicates`` keeps."""
    kept = exact_duplicates(docs).where("kept")
    keys = {"doc_id": F.col("doc_id"), "text_sha256": F.sha2(squeezed(), 256), "chars": F.coalesce(F.length("text"), F.lit(0))}
    left = matching_rows(docs.withColumn("_same", F.struct(*keys.values())), kept, keys)
    return left.dropDuplicates(["_same"]).drop("_same")
