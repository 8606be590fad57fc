"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared working folder and reads it back.

    Later steps then start from files that outlive any executor.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, also: tuple[str, ...] = ()) -> DataFrame:
    """``text``, ``label`` (int) and columns ``also`` of at most ``rows`` labelled documents.

    Takes those with the smallest id hash, so equal tables give equal samples.
    """
    few = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    few = few.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return docs.select("doc_id", "text", *also).join(F.broadcast(few), "doc_id")


def matching_rows(docs: DataFrame, chosen: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Rows of ``docs`` whose ``keys``, named expressions over them, form a row of ``chosen``; nulls are equal."""
    keyed = docs.select(F.struct("*").alias("row"), *[value.alias(name) for name, value in keys.items()])
    wanted = chosen.select(*keys).distinct()
    same = [keyed[name].eqNullSafe(wanted[name]) for name in keys]
    return keyed.join(wanted, same, "left_semi").select("row.*")


def whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as a column ``row`` beside ``text``, so that no column of theirs meets one that an operator adds."""
    return docs.select(F.struct("*").alias("row"), "text")


# Parts in which the rows of a large group are ranked first.
RANK_PARTS = 256


def ranked(df: DataFrame, group: list[str], order: list[Column], best: int) -> DataFrame:
    """The first ``best`` rows of each ``group`` by ``order``, with their ``rank`` from 1.

    Rows are first ranked within parts of their group, so that no task sorts a
    whole group. ``df`` must not have a column ``rank``.
    """
    part = F.pmod(F.xxhash64(*df.columns), F.lit(RANK_PARTS))
    for by in ([*group, part], group):
        place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        df = df.drop("rank").withColumn("rank", place).where(F.col("rank") <= best)
    return df
