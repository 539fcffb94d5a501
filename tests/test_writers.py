"""Write steps: files land where and how the readers expect them, and
reruns neither duplicate nor lose rows."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tables import data_dir
from tokenmill.plans import corpus, sweeps, tokenizer
from tokenmill.sources.tables import read_table


def test_repackaged_shards_have_row_groups_of_1024(spark, tmp_path):
    base = data_dir("sf0.1")
    c, _ = corpus.ingest_corpus(read_table(spark, base, "web_docs"))
    plan = corpus.repackage_plan(c, 42, 400_000)
    out = str(tmp_path / "shards")
    corpus.write_repackaged(c, plan, out)
    folders = sorted(glob.glob(out + "/shard_no=*"))
    assert len(folders) == plan.select("shard_no").distinct().count() > 1
    for f in folders:
        for part in glob.glob(f + "/*.parquet"):
            meta = pq.ParquetFile(part).metadata
            sizes = [meta.row_group(i).num_rows for i in range(meta.num_row_groups)]
            assert all(s == 1024 for s in sizes[:-1]) and sizes[-1] <= 1024
            assert meta.row_group(0).column(0).compression == "ZSTD"
    assert spark.read.parquet(out).count() == plan.count()


def test_sweep_append_skips_present_runs(spark, tmp_path):
    base = data_dir("odd")
    runs = sweeps.sweep_ingest(spark, base)
    out = str(tmp_path / "sweep")
    first = sweeps.append_new_runs(runs.limit(3), out)
    second = sweeps.append_new_runs(runs, out)
    third = sweeps.append_new_runs(runs, out)
    assert first == 3 and second == runs.count() - 3 and third == 0
    assert spark.read.parquet(out).count() == runs.count()


def test_resume_reads_each_document_once(spark):
    base = data_dir("sf0.1")
    docs = corpus.with_scan_position(read_table(spark, base, "web_docs"), 2).where(F.col("split") == "train")
    mine = {r.doc_id for r in docs.where(F.col("rg_idx") % 2 == 1).collect()}
    for shard, group in [(0, 1), (0, 3)]:
        resumed = {r.doc_id for r in corpus.resume_filter(docs, 2, 1, shard, group).collect()}
        before = {r.doc_id for r in docs.where(
            (F.col("rg_idx") % 2 == 1) & ((F.col("shard_idx") < shard) |
                                          ((F.col("shard_idx") == shard) & (F.col("rg_idx") <= group)))).collect()}
        assert not (resumed & before) and resumed | before == mine
