"""Summary report: per model size, one row per metric and one column per
training stage, with the CORE score first, ChatCORE last and the other
metrics in name order; a stage without the metric shows ``-``.

Metrics come from the evaluation jobs: CORE (benchmark), validation bits
per byte at the last evaluated step, and ChatCORE plus the generative task
accuracies at the last evaluated step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenmill.plans import generative, tokenizer
from tokenmill.plans.calibration import STAGES, model_parts
from tokenmill.plans.evaluation import core_eval
from tokenmill.session import scratch_root
from tokenmill.sources.tables import read_table


def _last_step(df: DataFrame, value_cols: list[str]) -> DataFrame:
    """Per model, the values at its largest step."""
    g = df.groupBy("model").agg(F.max_by(F.struct(*value_cols), "step").alias("_v"))
    return g.select("model", *[F.col("_v")[c].alias(c) for c in value_cols])


def metric_rows(core: DataFrame, bpb: DataFrame, graded: DataFrame) -> DataFrame:
    """(model, metric, value) from the evaluation outputs."""
    m_core = core.where(F.col("task") == "CORE").select("model", F.lit("CORE").alias("metric"),
                                                        F.col("centered").alias("value"))
    val = _last_step(bpb.where(F.col("split") == "val"), ["bpb"])
    m_bpb = val.select("model", F.lit("val_bpb").alias("metric"), F.col("bpb").alias("value"))
    # Per-task accuracies are small and feed two metrics: checkpointed so
    # the samples are graded once.
    scratch_root(graded.sparkSession)
    acc = generative.any_pass(graded).checkpoint(eager=True)
    chat = _last_step(generative.chat_score_from_accuracy(acc), ["chatcore"])
    m_chat = chat.select("model", F.lit("ChatCORE").alias("metric"), F.col("chatcore").alias("value"))
    last = acc.groupBy("model", "task").agg(F.max_by("accuracy", "step").alias("value"))
    m_acc = last.select("model", F.col("task").alias("metric"), "value")
    return m_core.unionByName(m_bpb).unionByName(m_acc).unionByName(m_chat)


def summary_table(metrics: DataFrame, stages=STAGES) -> DataFrame:
    """Pivot (model, metric, value) into size × metric rows with one column
    per stage; values printed with four decimals, ``-`` when absent."""
    size, stage = model_parts(F.col("model"))
    m = metrics.select(size.alias("size"), stage.alias("stage"), "metric", "value")
    wide = m.groupBy("size", "metric").pivot("stage", list(stages)).agg(F.first("value"))
    cells = [F.coalesce(F.format_number(F.col(s), 4), F.lit("-")).alias(s) for s in stages]
    order = F.when(F.col("metric") == "CORE", 0).when(F.col("metric") == "ChatCORE", 2).otherwise(1)
    return wide.select("size", "metric", *cells, order.alias("_o")).orderBy("size", "_o", "metric").drop("_o")


def report_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    graded = generative.grade(read_table(spark, base_dir, "gen_samples"), read_table(spark, base_dir, "gen_items"))
    metrics = metric_rows(core_eval(spark, base_dir), tokenizer.bits_per_byte(spark, base_dir), graded)
    return summary_table(metrics)
