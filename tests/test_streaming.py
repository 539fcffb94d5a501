"""Streaming jobs: the result after all input equals the batch job, also
when the stream is stopped and restarted on the same checkpoint while new
files arrive."""

import itertools
import os
import shutil
import time

import pyarrow.parquet as pq
import pytest

from tables import data_dir
from tokenmill.plans import chat, tokenizer
from tokenmill.streaming import chat as chat_stream, progress
from tokenmill.sources.tables import SCHEMAS, read_table


def _norm(v):
    if isinstance(v, float):
        return round(v, 7)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _rows(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def _split_table(src_base, name, dest_base, parts):
    """Copy a table as ``parts`` files inside ``<dest>/<name>.parquet/``."""
    t = pq.read_table(os.path.join(src_base, f"{name}.parquet"))
    folder = os.path.join(dest_base, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = (t.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        f = os.path.join(dest_base, f"{name}-part-{i}.parquet")
        pq.write_table(t.slice(i * step, step), f)
        files.append(f)
    return folder, files


def _arrive(folder, f):
    shutil.copy(f, os.path.join(folder, os.path.basename(f)))


def test_stream_chat_sink_appends_no_line_twice(spark, tmp_path):
    src = data_dir("sf0.01")
    base = str(tmp_path / "in")
    os.makedirs(base)
    folder, files = _split_table(src, "chat_lines", base, 3)
    work = str(tmp_path / "work")
    _arrive(folder, files[0])
    chat_stream.run_validated_sink(spark, base, work)
    for f in files[1:]:
        _arrive(folder, f)
    # The first file arrives again under another name: no line twice.
    again = files[0].replace("part-0", "part-0-again")
    shutil.copy(files[0], again)
    _arrive(folder, again)
    good, bad = chat_stream.run_validated_sink(spark, base, work)
    got = spark.read.parquet(good)
    cols = ["file", "line_no", "messages"]
    assert _rows(got, cols) == _rows(chat.chat_jsonl_ingest(spark, src), cols)
    counts = {r.reason: r.n for r in chat_stream.quarantine_counts(spark, bad).collect()}
    report = {r.outcome: r.n for r in chat.chat_validation_report(spark, src).collect()
              if r.outcome not in ("ok", "blank")}
    assert counts == report


def test_chat_sink_without_bad_lines_has_an_empty_quarantine(spark, tmp_path):
    # A conversation made up for this test.
    line = '[{"role": "user", "content": "hi"}, {"role": "assistant", "content": "hello"}]'
    spark.createDataFrame([("a", 1, line), ("a", 2, line)], SCHEMAS["chat_lines"]) \
        .write.parquet(str(tmp_path / "in" / "chat_lines.parquet"))
    good, bad = chat_stream.run_validated_sink(spark, str(tmp_path / "in"), str(tmp_path / "work"))
    assert spark.read.parquet(good).count() == 2
    assert chat_stream.quarantine_counts(spark, bad).collect() == []


def test_chat_sink_builds_its_rules_once(spark, tmp_path, monkeypatch):
    # A conversation made up for this test, in three files.
    line = '[{"role": "user", "content": "hi"}, {"role": "assistant", "content": "hello"}]'
    base, calls = str(tmp_path / "in"), []
    for file in "abc":
        spark.createDataFrame([(file, 1, line)], SCHEMAS["chat_lines"]).coalesce(1) \
            .write.mode("append").parquet(os.path.join(base, "chat_lines.parquet"))
    monkeypatch.setattr(chat_stream, "classify_lines", lambda *a, **k: calls.append(a) or chat.classify_lines(*a, **k))
    good, _ = chat_stream.run_validated_sink(spark, base, str(tmp_path / "work"))
    assert spark.read.parquet(good).select("batch_id").distinct().count() == 3
    assert len(calls) == 1


def test_stream_epoch_progress_counts_each_conversation_once(spark, tmp_path):
    src = data_dir("odd")
    base = str(tmp_path / "in")
    os.makedirs(base)
    folder, files = _split_table(src, "chat_lines", base, 3)
    work = str(tmp_path / "work")
    _arrive(folder, files[0])
    chat_stream.run_validated_sink(spark, base, work)
    for f in files[1:]:
        _arrive(folder, f)
    good, _ = chat_stream.run_validated_sink(spark, base, work)
    size = chat.chat_jsonl_ingest(spark, src).count()
    rows = progress.epoch_progress(spark.read.parquet(good), size).orderBy("batch_id").collect()
    assert [r.consumed for r in rows] == list(itertools.accumulate(r.n_consumed for r in rows))
    assert rows[-1].consumed == size and rows[-1].progress == 1.0 and rows[-1].epochs_done == 1
    assert [r.last_step for r in rows] == [False] * (len(rows) - 1) + [True]
    half = progress.epoch_progress(spark.read.parquet(good), max(size // 2, 1)).orderBy("batch_id").collect()
    assert half[-1].epochs_done == size // max(size // 2, 1)
