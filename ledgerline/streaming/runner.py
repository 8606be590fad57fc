"""Running streaming jobs to completion over what has landed so far.

``trigger(availableNow=True)`` processes every record available at start,
in as many micro-batches as the source limits allow, then stops; the
checkpoint keeps progress and state, so a later run resumes where this one
stopped. The same jobs run continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _state_partitions(session: SparkSession) -> int:
    """How many parts a new stream's state has, each with a store that every batch commits.

    The session's number of shuffle partitions if one was set, else the number
    of cores: Spark's fixed default is far too many stores for a small machine
    and too few for a large cluster. A checkpoint keeps the number it began with.
    """
    own = session.conf.getAll.get(PARTITIONS)
    return int(own) if own else session.sparkContext.defaultParallelism


def start_with_disk_state(writer: DataStreamWriter, session: SparkSession, path: str | None = None) -> StreamingQuery:
    """Start a query whose state lives in RocksDB, on disk instead of in memory.

    A query takes its settings over when it starts; the session's own are then
    put back.
    """
    wanted = {STATE_STORE: ROCKSDB, PARTITIONS: str(_state_partitions(session))}
    before = {name: session.conf.getAll.get(name) for name in wanted}
    for name, value in wanted.items():
        session.conf.set(name, value)
    try:
        return writer.start(path)
    finally:
        for name, value in before.items():
            if value is None:
                session.conf.unset(name)
            else:
                session.conf.set(name, value)


def run_foreach_batch(
    updates: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    name: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``updates`` and hand each micro-batch to ``write_batch``."""
    writer = (
        updates.writeStream.outputMode(output_mode)
        .foreachBatch(lambda df, batch_id: write_batch(df, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = start_with_disk_state(writer, updates.sparkSession)
    if available_now:
        query.awaitTermination()
    return query


def run_to_files(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append a stream to a file table; the file sink commits exactly once."""
    writer = rows.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = start_with_disk_state(writer, rows.sparkSession, path)
    if available_now:
        query.awaitTermination()
    return query
