"""Validating conversation lines as they arrive.

Lines are de-duplicated on (file, line_no) with streaming state and
classified by the batch ingest rules; every micro-batch is written to a
``batch_id`` partition of the conversation table and of the quarantine, so a
batch replayed after a restart overwrites its own partition and no line is
appended twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenmill.plans.chat import classify_lines
from tokenmill.session import fresh_dir
from tokenmill.sources.tables import stream_table
from tokenmill.streaming.runner import rocksdb_state, run_available


def run_validated_sink(spark: SparkSession, base_dir: str, work_dir: str,
                       files_per_trigger: int = 1) -> tuple[str, str]:
    good_path = os.path.join(work_dir, "conversations")
    bad_path = os.path.join(work_dir, "quarantine")
    lines = stream_table(spark, base_dir, "chat_lines", files_per_trigger).dropDuplicates(["file", "line_no"])
    # Part of the stream, so the long expressions of the rules are built and
    # analysed once and not for every micro-batch.
    classified = classify_lines(lines, repeats=False).select("file", "line_no", "messages", "outcome")

    def write(batch: DataFrame, batch_id: int) -> None:
        c = batch.cache()
        good = c.where(F.col("outcome") == "ok").drop("outcome")
        bad = c.where(~F.col("outcome").isin("ok", "blank")).select("file", "line_no", F.col("outcome").alias("reason"))
        for df, path in ((good, good_path), (bad, bad_path)):
            df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
        c.unpersist()

    with rocksdb_state(spark):
        run_available(spark, classified.writeStream.foreachBatch(write), os.path.join(work_dir, "checkpoint"))
    return good_path, bad_path


def quarantine_counts(spark: SparkSession, bad_path: str) -> DataFrame:
    return spark.read.parquet(bad_path).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def stream_validated_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    good, _ = run_validated_sink(spark, base_dir, fresh_dir(spark, "stream_validated_sink"))
    return spark.read.parquet(good).select("file", "line_no", "messages")
