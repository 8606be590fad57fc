"""Rejected records kept for a second chance.

The quarantine holds whole envelopes with the reason for refusing them. When
more value types are trusted, a replay validates them again: accepted records
are merged into the stored results, the others stay with their present reason.

A replay first merges and then switches readers to a new quarantine table. If it
dies in between, accepted records are in both, and the next replay finds them
merged already. So no record is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.conform import check_items, check_orders
from ledgerline.plans.incremental import IncrementalResults
from ledgerline.plans.serving import TableRegistry
from ledgerline.schemas import ENVELOPE, RECORD_ID
from ledgerline.session import new_work_dir
from ledgerline.sources.logs import LogTables, last_type_header

ORDERS, ITEMS = "orders", "items"


class Quarantine:
    """Rejected envelopes of both logs with ``log`` (where they came from) and ``reason``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.versions = TableRegistry(spark, self.root)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.versions.location("quarantine"))

    def log(self, name: str) -> DataFrame:
        return self.read().where(F.col("log") == name).select(*ENVELOPE.names)

    def replace(self, orders: DataFrame, items: DataFrame, trusted: DataFrame) -> None:
        """Hold the rejected records of two logs, and nothing else, from now on."""
        path = new_work_dir(self.spark, "quarantined")
        rest = ("timestampType", "headers")
        held = _rejected(check_orders(orders, trusted, rest), ORDERS).union(_rejected(check_items(items, trusted, rest), ITEMS))
        held.write.parquet(path)
        self.versions.publish("quarantine", path)


def _rejected(checked: DataFrame, name: str) -> DataFrame:
    held = checked.where("reason is not null").select(F.lit(name).alias("log"), *ENVELOPE.names, "reason")
    return held.dropDuplicates(RECORD_ID)


def new_type_pairs(log: DataFrame, trusted: DataFrame) -> DataFrame:
    """The types, with their topic, that records carry and ``trusted`` does not know at all.

    They stand for the entity that the topic carries otherwise.
    """
    carried = log.select(last_type_header(F.col("headers")).alias("type_id"), "topic").where("type_id is not null").distinct()
    entities = trusted.where("topic is not null").groupBy("topic").agg(F.min("entity").alias("entity"))
    return carried.join(trusted, "type_id", "left_anti").join(entities, "topic").select("type_id", "entity", "topic")


def replay(quarantine: Quarantine, results: IncrementalResults, trusted: DataFrame) -> DataFrame:
    """Validate the quarantine again with ``trusted`` and return the results after merging what is valid now."""
    orders, items = quarantine.log(ORDERS), quarantine.log(ITEMS)
    table = results.merge(orders, items, trusted)
    quarantine.replace(orders, items, trusted)
    return table


def replay_quarantine(spark: SparkSession, data_dir: str, newly_trusted: DataFrame | None = None) -> DataFrame:
    """Order results after the quarantined records were replayed with further types trusted.

    ``newly_trusted`` has the columns of ``trusted_types``; without it, all types unknown so far are trusted.
    """
    t = LogTables.load(spark, data_dir)
    root = new_work_dir(spark, "replayed-results")
    results, quarantine = IncrementalResults(spark, f"{root}/table"), Quarantine(spark, f"{root}/quarantine")
    results.merge(t.orders, t.items, t.trusted)
    quarantine.replace(t.orders, t.items, t.trusted)
    if newly_trusted is None:
        newly_trusted = new_type_pairs(quarantine.read(), t.trusted)
    return replay(quarantine, results, t.trusted.unionByName(newly_trusted))
