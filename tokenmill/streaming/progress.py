"""Training progress over a stream of consumed conversations.

Every micro-batch of the validated conversation stream is one step of
consumption.  Per micro-batch: conversations consumed in it, consumed so
far, completed epochs over a dataset of ``dataset_size`` conversations,
progress as consumed / size, and the last-step flag once a whole epoch has
been consumed.  The counts are read from the batch_id partitions the sink
wrote, so a micro-batch replayed after a restart is counted once.  The
running total is a window over the micro-batch table (one row per
trigger), never over conversations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenmill.plans.chat import chat_jsonl_ingest
from tokenmill.session import fresh_dir
from tokenmill.streaming.chat import run_validated_sink


def epoch_progress(consumed: DataFrame, dataset_size: int) -> DataFrame:
    """(batch_id, n_consumed, consumed, epochs_done, progress, last_step)
    from the sink's (batch_id, ...) rows."""
    per = consumed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_consumed"))
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    per = per.withColumn("consumed", F.sum("n_consumed").over(so_far).cast("long"))
    return per.select(
        F.col("batch_id").cast("long"), F.col("n_consumed").cast("long"), "consumed",
        F.floor(F.col("consumed") / F.lit(dataset_size)).cast("long").alias("epochs_done"),
        (F.col("consumed") / F.lit(float(dataset_size))).alias("progress"),
        (F.col("consumed") >= F.lit(dataset_size)).alias("last_step"))


def stream_epoch_progress(spark: SparkSession, base_dir: str, dataset_size: int | None = None,
                          files_per_trigger: int = 1) -> DataFrame:
    good, _ = run_validated_sink(spark, base_dir, fresh_dir(spark, "stream_epoch_progress"), files_per_trigger)
    if dataset_size is None:
        dataset_size = chat_jsonl_ingest(spark, base_dir).count()
    return epoch_progress(spark.read.parquet(good), max(dataset_size, 1))
