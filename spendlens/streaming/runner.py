"""Run a streaming query into a table and hand back what it wrote.

Three sink shapes cover the jobs:

* ``append``: the Parquet file sink (exactly-once through its metadata log);
* ``update``: each micro-batch's changed aggregate rows go to a change log
  (one folder per batch, rewritten on replay); readers take each key's
  latest row, so replaying a batch after a failure changes nothing;
* ``complete``: each micro-batch rewrites the (small) result table.

Bounded replays use the ``availableNow`` trigger; a stop request is a
marker file, honoured between micro-batches.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.session import storage

BATCH = "_batch"
# State on the executors' disks rather than in their memory; a batch uploads only what it changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_to_table(stream: DataFrame, target: str, checkpoint: str, mode: str = "append",
                   keys: Sequence[str] = (), available_now: bool = True,
                   on_batch: Callable[[DataFrame, int], None] | None = None,
                   processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream`` writing into ``target`` with its progress in ``checkpoint``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if mode == "append" and on_batch is None:
        writer = writer.format("parquet").option("path", target).outputMode("append")
    else:
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # The sinks read the batch more than once; keep it so the
            # micro-batch plan (and its state update) runs once.
            rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                if on_batch is not None:
                    on_batch(rows, batch_id)
                elif mode == "update":
                    append_changes(rows, target, batch_id)
                else:
                    rows.write.mode("overwrite").parquet(target)
            finally:
                rows.unpersist()

        writer = writer.outputMode(mode).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    # A query keeps the settings it started with.
    conf = stream.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def append_changes(rows: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows into its own ``_batch=<id>`` folder.

    Replaying the batch overwrites the same folder, so the log stays
    exactly-once; readers take each key's row from its latest batch
    (``latest_rows``).  Compact by rewriting ``latest_rows`` when the log
    grows long.
    """
    rows.write.mode("overwrite").parquet(f"{target}/{BATCH}={batch_id}")


def _snapshot_root(target: str) -> str:
    return f"{target.rstrip('/')}.snapshots"


def _latest_snapshot(spark: SparkSession, target: str) -> tuple[int, DataFrame] | None:
    if not has_files(spark, _snapshot_root(target)):
        return None
    snaps = spark.read.parquet(_snapshot_root(target))
    upto = snaps.agg(F.max("upto").alias("m")).first()["m"]
    if upto is None:
        return None
    return upto, snaps.where(F.col("upto") == upto).drop("upto")


def latest_rows(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame:
    """Current content of a change log: per key, the row of the latest batch (partially aggregated).

    When a snapshot exists (``compact_changes``), only the newest snapshot
    and the batches after it are read.
    """
    log = spark.read.parquet(target)
    snapshot = _latest_snapshot(spark, target)
    if snapshot is not None:
        upto, rows = snapshot
        base = rows.withColumn(BATCH, F.lit(upto).cast(log.schema[BATCH].dataType))
        log = log.where(F.col(BATCH) > upto).unionByName(base)
    others = [c for c in log.columns if c not in keys and c != BATCH]
    latest = F.max_by(F.struct(*others), F.col(BATCH)).alias("_row")
    return log.groupBy(*keys).agg(latest).select(*keys, "_row.*")


def compact_changes(spark: SparkSession, target: str, keys: Sequence[str]) -> int:
    """Write each key's latest row as a snapshot beside the change log; return the last batch it covers.

    Nothing is deleted: later reads start from the newest snapshot and skip
    the batch folders it covers, which can be expired by the storage's
    retention rules.
    """
    upto = spark.read.parquet(target).agg(F.max(BATCH).alias("m")).first()["m"]
    rows = latest_rows(spark, target, keys)
    rows.write.mode("overwrite").parquet(f"{_snapshot_root(target)}/upto={upto}")
    return upto


def run_to_table(stream: DataFrame, target: str, checkpoint: str, mode: str = "append",
                 keys: Sequence[str] = ()) -> None:
    """Process everything available now, then return."""
    start_to_table(stream, target, checkpoint, mode, keys).awaitTermination()


def read_result(spark: SparkSession, target: str, stream: DataFrame, mode: str,
                keys: Sequence[str] = ()) -> DataFrame:
    """What a ``run_to_table`` call left in ``target`` (empty if nothing was written)."""
    schema = stream.schema
    if not has_files(spark, target):
        return spark.createDataFrame([], schema)
    if mode == "update":
        return latest_rows(spark, target, keys).select(*schema.fieldNames())
    return spark.read.schema(schema).parquet(target)


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether the folder exists and holds anything but hidden files."""
    files, located = storage(spark, path)
    return files.exists(located) and any(not f.getPath().getName().startswith(".") for f in files.listStatus(located))


def stop_after(spark: SparkSession, query: StreamingQuery, batches: int, marker: str) -> None:
    """Ask ``query`` to stop once it has finished ``batches`` micro-batches, and wait until it has ended."""
    while query.isActive and len(query.recentProgress) < batches:
        time.sleep(0.05)
    request_stop(spark, marker)
    stop_when_requested(spark, query, marker)
    query.awaitTermination()


def stop_when_requested(spark: SparkSession, query: StreamingQuery, marker: str, poll_seconds: float = 0.2) -> bool:
    """Stop ``query`` between micro-batches once ``marker`` exists; True if it was stopped."""
    files, located = storage(spark, marker)
    while query.isActive:
        if files.exists(located):
            while query.isActive and query.status.get("isTriggerActive"):
                time.sleep(poll_seconds / 4)
            query.stop()
            return True
        time.sleep(poll_seconds)
    return False


def request_stop(spark: SparkSession, marker: str) -> None:
    """Create the stop marker watched by ``stop_when_requested``, on the storage that its path names."""
    files, located = storage(spark, marker)
    files.create(located).close()
