"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["web_docs", "token_seqs", "vocab", "target_losses", "chat_lines", "eval_tasks", "eval_items",
          "choice_losses", "gen_items", "gen_samples", "train_steps", "sweep_runs", "exam_items", "letter_logits",
          "run_files"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 7)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_from_spark(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def rows_from_duck(con, sql, cols):
    res = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in res), key=repr)
