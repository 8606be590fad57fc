"""Removing boilerplate lines that many sites share.

A line is boilerplate when it stands on at least ``sites`` distinct sites. Per
line, HyperLogLog sketches of its sites merge by aggregation; this is cheap and
right for almost all lines. Lines whose estimate is near the threshold get an
exact distinct count. Boilerplate lines then leave every document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import keep

SITES = 8
SKETCH_BITS = 8
# Relative error of a sketch, 1.04 / sqrt(2**SKETCH_BITS), four times over.
NEAR = 0.26


def shared_lines(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """The ``line`` keys of ``lines`` (``line``, ``site``) found on at least ``sites`` sites; a null site is none."""
    sketches = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"))
    spread = keep(
        sketches.select("line", F.hll_sketch_estimate("sketch").alias("sites")).where(F.col("sites") >= sites * (1 - NEAR)), "line-spread"
    )
    near = spread.where(F.col("sites") <= sites * (1 + NEAR)).select("line")
    exact = lines.join(near, "line").groupBy("line", "site").agg(F.lit(1).alias("one")).groupBy("line").agg(F.count("site").alias("sites"))
    sure = spread.where(F.col("sites") > sites * (1 + NEAR)).select("line")
    return sure.union(exact.where(F.col("sites") >= sites).select("line"))


def without_shared_lines(docs: DataFrame, site: str, sites: int = SITES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text`` without boilerplate, ``lines`` and ``removed``.

    Lines are compared without white space at either end; blank lines are never
    boilerplate. A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    keys = F.transform(F.split(text, "\n"), lambda x: F.unhex(F.md5(F.trim(F.regexp_replace(x, r"^\s+|\s+$", "")).cast("binary"))))
    blank = F.unhex(F.md5(F.lit("").cast("binary")))
    rows = keep(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col(site).alias("site"), text.alias("text"), keys.alias("keys")),
        "line-rows",
    )
    lines = rows.select("row", "site", F.posexplode("keys").alias("place", "line")).where(F.col("line") != blank)
    shared = keep(shared_lines(lines.select("line", "site"), sites), "shared-lines")
    gone = lines.join(shared, "line").groupBy("row").agg(F.collect_list("place").alias("gone"))
    split = F.split("text", "\n")
    left = F.filter(split, lambda x, i: ~F.coalesce(F.array_contains("gone", i), F.lit(False)))
    return rows.join(gone, "row", "left").select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.size("keys").alias("lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("removed"),
    )
