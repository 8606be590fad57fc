"""User functions over records.

``process_each`` runs a Python function on every record with its key, value and
context, through ``mapInPandas`` in Arrow batches; an optional init hook runs
once per task before its first record. Functions per key with stores of their
own are in ``ledgerline.streaming.keyed_state``.
"""

from __future__ import annotations

import sys

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import RECORD_ID

# The context a process function sees besides key and value.
CONTEXT_COLUMNS = ["topic", "partition", "offset", "timestamp"]

ProcessFn = Callable[[Any, Any, dict], Iterable[tuple[Any, Any]]]
InitFn = Callable[[dict], None]


def process_each(records: DataFrame, process: ProcessFn | None, init: InitFn | None = None) -> DataFrame:
    """What ``process`` yields for each of ``records`` (key, value text plus context columns).

    Fails before any record is read if there is no function to run.
    """
    if process is None:
        raise ValueError("records need a process function")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        for i, batch in enumerate(batches):
            if i == 0 and init is not None:
                task = TaskContext.get()
                init({"partition_id": task.partitionId() if task else None})
            out = []
            for row in batch.itertuples(index=False):
                ctx = {c: getattr(row, c) for c in CONTEXT_COLUMNS}
                for key, value in process(row.key, row.value, ctx):
                    out.append((*ctx.values(), key, value))
            yield pd.DataFrame(out, columns=[*CONTEXT_COLUMNS, "key", "value"])

    schema = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
    return records.select(*CONTEXT_COLUMNS, "key", "value").mapInPandas(run, schema)


def records_as_text(log: DataFrame) -> DataFrame:
    """Distinct records with key and value as UTF-8 text and their context."""
    from ledgerline.sources.logs import distinct_records

    return distinct_records(
        log.select(*RECORD_ID, "timestamp", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    )


def identity(key: Any, value: Any, ctx: dict) -> Iterable[tuple[Any, Any]]:
    """Yield the record's key and value unchanged."""
    yield key, value


# Worker code of this module travels with the task, so Python workers need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
