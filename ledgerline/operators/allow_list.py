"""The type allow-list: which value types each topic may carry.

The list is joined to the records whatever its size; Spark broadcasts it while
it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a record's type header is refused.
NO_TYPE = "no_type"
WRONG_TOPIC = "wrong_topic"
UNTRUSTED_TYPE = "untrusted_type"


def resolve_types(records: DataFrame, trusted: DataFrame, type_col: str = "type_id") -> DataFrame:
    """Add ``entity`` and ``type_reason`` for each record's type header.

    ``entity`` is set when the (type, topic) pair is allowed. Otherwise
    ``type_reason`` is ``no_type`` (no header), ``wrong_topic`` (a trusted
    type sent to another topic) or ``untrusted_type``.
    """
    topics = trusted.groupBy(F.col("type_id").alias("_type")).agg(
        F.collect_list(F.struct(F.col("topic").alias("topic"), F.col("entity").alias("entity"))).alias("_allowed")
    )
    fitting = F.filter("_allowed", lambda a: a["topic"] == F.col("topic"))
    known = records.join(topics, F.col(type_col) == F.col("_type"), "left").withColumn(
        "entity", F.try_element_at(fitting, F.lit(1))["entity"]
    )
    reason = (
        F.when(F.col("entity").isNotNull(), F.lit(None).cast("string"))
        .when(F.col(type_col).isNull(), F.lit(NO_TYPE))
        .when(F.col("_type").isNotNull(), F.lit(WRONG_TOPIC))
        .otherwise(F.lit(UNTRUSTED_TYPE))
    )
    return known.withColumn("type_reason", reason).drop("_type", "_allowed")


def result_type_id(trusted: DataFrame, entity: str) -> Column:
    """The first type_id of ``entity`` as a literal column (null when absent)."""
    return F.lit(trusted.where(F.col("entity") == entity).agg(F.min("type_id")).first()[0]).cast("string")
