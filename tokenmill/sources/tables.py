"""Declared schemas and readers for the workload's parquet tables.

Reading with a declared schema keeps jobs independent of writer quirks and
lets the scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS, B = T.TimestampType(), T.BinaryType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "web_docs": _schema(("doc_id", L), ("shard", S), ("row_idx", I), ("fetched_at", TS),
                        ("host", S), ("url", S), ("lang", S), ("text", S)),
    "token_seqs": _schema(("seq_id", L), ("shard", S), ("row_idx", I),
                          ("tokens", T.ArrayType(I))),
    "vocab": _schema(("token_id", I), ("token_bytes", B), ("special_name", S)),
    "target_losses": _schema(("model", S), ("step", I), ("split", S), ("seq_id", L),
                             ("pos", I), ("target_id", I), ("nats", D)),
    "chat_lines": _schema(("file", S), ("line_no", I), ("line", S)),
    "eval_tasks": _schema(("label", S), ("task_type", S), ("dataset_uri", S),
                          ("num_fewshot", I), ("continuation_delimiter", S),
                          ("random_baseline", D)),
    "eval_items": _schema(("item_id", L), ("task", S), ("line_no", I), ("query", S),
                          ("choices", T.ArrayType(S)), ("gold", I),
                          ("context_options", T.ArrayType(S)), ("continuation", S),
                          ("context", S)),
    "choice_losses": _schema(("model", S), ("task", S), ("item_id", L), ("choice", I),
                             ("pos", I), ("target_id", I), ("pred_id", I), ("nats", D),
                             ("span_start", I), ("span_end", I)),
    "gen_items": _schema(("item_id", L), ("task", S), ("question", S), ("answer", S),
                         ("entry_point", S)),
    "gen_samples": _schema(("model", S), ("step", I), ("item_id", L), ("sample_idx", I),
                           ("completion", S)),
    "train_steps": _schema(("run_id", L), ("step", I), ("loss", D), ("dt_sec", D),
                           ("batch_tokens", L), ("logged_at", TS)),
    "sweep_runs": _schema(("label", S), ("flops_budget", D), ("depth", I), ("model_dim", I),
                          ("params_wte", L), ("params_value_embeds", L),
                          ("params_lm_head", L), ("params_transformer", L),
                          ("params_scalars", L), ("params_total", L),
                          ("num_iterations", L), ("tokens_trained", L), ("val_bpb", D),
                          ("core_score", D), ("train_time_sec", D)),
    "exam_items": _schema(("item_id", L), ("task", S), ("subject", S), ("question", S),
                          ("letters", T.ArrayType(S)), ("choices", T.ArrayType(S)), ("answer", S)),
    "letter_logits": _schema(("model", S), ("step", I), ("item_id", L), ("letter", S), ("logit", D)),
    "run_files": _schema(("run_id", L), ("file", S), ("line_no", I), ("line", S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the workload with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int = 1) -> DataFrame:
    """Read one table as a file stream: new files become micro-batches.

    The table is ``<base_dir>/<name>.parquet``: a single file, or a folder
    that files keep arriving in."""
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("maxFilesPerTrigger", max_files_per_trigger))
    path = table_path(base_dir, name)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
