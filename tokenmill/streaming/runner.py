"""Running a streaming job to completion over the files present now."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

#: State on local disk with its changes in the checkpoint, instead of all state in JVM memory.
ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings for the streams started inside; the session's own come back
    afterwards."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def rocksdb_state(spark: SparkSession):
    """Streams started inside keep their state in RocksDB."""
    return session_settings(spark, ROCKSDB)


def run_available(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, timeout_s: int = 3600,
                  keys: int | None = None) -> None:
    """Process every file available now, then stop; rerunning with the same
    checkpoint resumes after the last committed micro-batch.

    Every micro-batch opens and commits each partition of the state, however few
    rows it has.  So the state has one partition per core, not as many as a
    batch job shuffles into for the whole table, and no more than it has ``keys``."""
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    partitions = min(partitions, keys or partitions)
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
