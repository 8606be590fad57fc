"""Where a reader of a log goes on: the next offset of every topic and partition."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OFFSETS_DDL = "topic string, partition int, next_offset long"


def save_offsets(log: DataFrame, path: str) -> DataFrame:
    """Write one above the highest offset of each topic and partition, and return what was written."""
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    ends.coalesce(1).write.parquet(path)
    return log.sparkSession.read.schema(OFFSETS_DDL).parquet(path)


def records_since(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records of ``log`` at or above the saved ``offsets``; a partition without one from its beginning.

    There is one offset for each log partition. They become plain conditions,
    so that files and row groups that hold only earlier records are skipped.
    """
    saved = offsets.collect()
    if not saved:
        return log
    own = [(F.col("topic") == s.topic) & (F.col("partition") == s.partition) for s in saved]
    later = [place & (F.col("offset") >= s.next_offset) for place, s in zip(own, saved, strict=True)]
    # Topics are compared one by one, since a filter over pairs would not reach the files.
    return log.where(reduce(lambda a, b: a | b, later) | ~reduce(lambda a, b: a | b, own))
