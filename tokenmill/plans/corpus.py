"""Corpus jobs: ingest, shard manifest, distributed-scan positions, epochs,
repackaging into shards, per-language shards and mixtures, and the
character-budgeted selection of tokenizer training texts."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenmill.functions.text import is_blank, md5_key
from tokenmill.operators.ordering import dense_positions, running_aggregate
from tokenmill.session import scratch_root
from tokenmill.sources.tables import read_table

# ---------------------------------------------------------------- ingest


def unique_docs(web_docs: DataFrame) -> DataFrame:
    """One row per doc_id: rows sharing a doc_id are exported copies.

    ``reason`` (null when the text is usable) and ``n_chars`` are taken from
    the text before copies are removed, so a job that needs only these never
    shuffles the texts themselves."""
    reason = (F.when(F.col("text").isNull(), "null_text")
              .when(F.col("text") == "", "empty_text")
              .when(is_blank("text"), "blank_text"))
    return (web_docs.withColumn("reason", reason).withColumn("n_chars", F.length("text").cast("int"))
            .dropDuplicates(["doc_id"]))


def ingest_corpus(web_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the crawl export into (corpus, quarantine)."""
    c = unique_docs(web_docs)
    corpus = c.where(F.col("reason").isNull()).select(
        "doc_id", "shard", "row_idx", "host", "url", F.lower("lang").alias("lang"),
        "fetched_at", "text", "n_chars")
    quarantine = c.where(F.col("reason").isNotNull()).select(
        "doc_id", "shard", "row_idx", "host", "url", "lang", "fetched_at", "reason")
    return corpus, quarantine


def write_corpus(corpus: DataFrame, quarantine: DataFrame, out_dir: str) -> None:
    """Write the corpus partitioned by language and the quarantine beside it.
    A rerun overwrites both, so no document is written twice.  Adaptive
    execution splits a large language over several tasks."""
    (corpus.hint("rebalance", "lang").write.mode("overwrite").partitionBy("lang")
     .option("compression", "zstd").parquet(os.path.join(out_dir, "corpus")))
    quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))


def corpus_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    corpus, _ = ingest_corpus(read_table(spark, base_dir, "web_docs"))
    return corpus


# ---------------------------------------------------------------- shards


def build_shard_manifest(web_docs: DataFrame) -> DataFrame:
    """One row per shard, numbered in byte order of names; last = val."""
    per_shard = (unique_docs(web_docs).groupBy("shard")
                 .agg(F.count(F.lit(1)).alias("n_docs"),
                      F.coalesce(F.sum("n_chars"), F.lit(0)).cast("long").alias("n_chars")))
    # One row per shard: ordering the shard list as a whole is cheap.
    order = Window.orderBy("shard")
    numbered = per_shard.withColumn("shard_idx", (F.row_number().over(order) - 1).cast("int"))
    last = Window.partitionBy()
    return numbered.select(
        "shard", "shard_idx",
        F.when(F.col("shard_idx") == F.max("shard_idx").over(last), "val")
        .otherwise("train").alias("split"),
        "n_docs", "n_chars")


def shard_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_shard_manifest(read_table(spark, base_dir, "web_docs"))


def with_scan_position(web_docs: DataFrame, world_size: int, group_size: int = 1024) -> DataFrame:
    """Unique documents with shard_idx, split, row group and reader rank."""
    manifest = build_shard_manifest(web_docs).select("shard", "shard_idx", "split")
    rg = F.floor(F.col("row_idx") / group_size).cast("int")
    return (unique_docs(web_docs).join(manifest, "shard")
            .withColumn("rg_idx", rg)
            .withColumn("rank", F.pmod(F.col("rg_idx"), F.lit(world_size)).cast("int")))


def rank_assignment(spark: SparkSession, base_dir: str, world_size: int = 8,
                    group_size: int = 1024) -> DataFrame:
    docs = with_scan_position(read_table(spark, base_dir, "web_docs"), world_size, group_size)
    return docs.select("doc_id", "shard_idx", "split", "rg_idx", "rank")


def resume_filter(docs: DataFrame, world_size: int, rank: int, saved_shard: int,
                  saved_group: int) -> DataFrame:
    """Documents a rank still reads in its first pass after a saved
    (shard, row group): later shards whole, the saved shard from the next
    row group of this rank on; earlier shards skipped."""
    start = (saved_group // world_size + 1) * world_size + rank
    mine = F.pmod(F.col("rg_idx"), F.lit(world_size)) == rank
    later = F.col("shard_idx") > saved_shard
    same = (F.col("shard_idx") == saved_shard) & (F.col("rg_idx") >= start)
    return docs.where(mine & (later | same))


def resume_position(spark: SparkSession, base_dir: str, world_size: int = 2, rank: int = 1,
                    saved_shard: int = 1, saved_group: int = 0) -> DataFrame:
    docs = with_scan_position(read_table(spark, base_dir, "web_docs"), world_size)
    docs = docs.where(F.col("split") == "train")
    return resume_filter(docs, world_size, rank, saved_shard, saved_group) \
        .select("doc_id", "shard_idx", "rg_idx")


def epoch_expand(spark: SparkSession, base_dir: str, epochs: int = 2, sub_batch: int = 128,
                 group_size: int = 1024) -> DataFrame:
    """Each training document once per epoch with its row-group position and
    tokenizer sub-batch."""
    docs = with_scan_position(read_table(spark, base_dir, "web_docs"), 1, group_size)
    docs = docs.where((F.col("split") == "train") & F.col("reason").isNull())
    grp = Window.partitionBy("shard_idx", "rg_idx").orderBy("row_idx", "doc_id")
    docs = docs.withColumn("pos_in_group", (F.row_number().over(grp) - 1).cast("int"))
    return docs.select(
        "doc_id", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"),
        "shard_idx", "rg_idx", "pos_in_group",
        F.floor(F.col("pos_in_group") / sub_batch).cast("int").alias("sub_batch"))


# ---------------------------------------------------------------- repackaging


def _close_shards(blocks: DataFrame, char_budget: int, block_size: int) -> DataFrame:
    """Fold over blocks in order: a shard closes at the end of the first full
    block where its character total reaches the budget.  The input has one
    row per block of ``block_size`` documents, so this pass is 1/block_size
    of the corpus; the open shard's blocks are the only state kept."""
    schema = T.StructType([T.StructField("block", T.LongType()),
                           T.StructField("shard_no", T.IntegerType())])

    def run(batches):
        shard, acc, pending = 0, 0, []
        for pdf in batches:
            out_b, out_s = [], []
            for blk, n_docs, n_chars in zip(pdf["block"], pdf["n_docs"], pdf["n_chars"]):
                acc += int(n_chars)
                pending.append(int(blk))
                if n_docs == block_size and acc >= char_budget:
                    out_b.extend(pending)
                    out_s.extend([shard] * len(pending))
                    shard, acc, pending = shard + 1, 0, []
            if out_b:
                yield pd.DataFrame({"block": out_b, "shard_no": out_s})

    return blocks.repartition(1).sortWithinPartitions("block").mapInPandas(run, schema)


def repackage_plan(corpus: DataFrame, seed: int = 42, char_budget: int = 2_000_000,
                   block_size: int = 1024) -> DataFrame:
    """(doc_id, shard_no, pos) for every document written by repackaging."""
    key = md5_key(seed, "doc_id")
    # Every later step reads only (doc_id, n_chars); that small table is
    # checkpointed once, so the document texts are scanned once here and
    # not again by each of the position, block and assignment steps.
    scratch_root(corpus.sparkSession)
    docs = corpus.select("doc_id", "n_chars", key.alias("_key")).checkpoint(eager=True)
    docs = dense_positions(docs, ["_key", "doc_id"], F.substring("_key", 1, 3), out="gpos")
    docs = docs.withColumn("block", F.floor(F.col("gpos") / block_size).cast("long"))
    blocks = docs.groupBy("block").agg(F.count(F.lit(1)).alias("n_docs"),
                                       F.sum("n_chars").alias("n_chars"))
    closed = _close_shards(blocks, char_budget, block_size)
    first = closed.groupBy("shard_no").agg(F.min("block").alias("first_block"))
    assigned = docs.join(closed, "block").join(first, "shard_no")
    return assigned.select(
        "doc_id", "shard_no",
        (F.col("gpos") - F.col("first_block") * block_size).cast("int").alias("pos"))


def write_repackaged(corpus: DataFrame, plan: DataFrame, out_dir: str,
                     block_size: int = 1024) -> None:
    """One folder per shard, rows in shard order, zstd, row groups of
    ``block_size`` documents; the dropped tail is never written."""
    rows = plan.join(corpus.select("doc_id", "text"), "doc_id")
    (rows.repartition("shard_no").sortWithinPartitions("shard_no", "pos")
     .write.mode("overwrite").partitionBy("shard_no")
     .option("compression", "zstd")
     .option("parquet.block.row.count.limit", block_size)
     .option("parquet.enable.dictionary", "false")
     .parquet(out_dir))


def corpus_repackage(spark: SparkSession, base_dir: str, seed: int = 42,
                     char_budget: int = 2_000_000) -> DataFrame:
    corpus, _ = ingest_corpus(read_table(spark, base_dir, "web_docs"))
    return repackage_plan(corpus, seed, char_budget)


def long_enough(documents: DataFrame, min_chars: int = 100) -> tuple[DataFrame, DataFrame]:
    """Split documents into (kept, rejected) by the length of their text;
    white space counts, and a null text is rejected."""
    sized = documents.withColumn("n_chars", F.length("text").cast("int"))
    keep = F.coalesce(F.col("n_chars") >= min_chars, F.lit(False))
    return sized.where(keep), sized.where(~keep)


def collection_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """A second collection cut into shards like the crawled corpus, without
    documents too short to learn from.  Documents after the last closed shard
    have no shard; write_repackaged() writes the others with their texts."""
    kept, _ = long_enough(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return kept.select("doc_id", "n_chars").join(repackage_plan(kept), "doc_id", "left")


# ---------------------------------------------------------------- languages


def lang_shard_plan(corpus: DataFrame, docs_per_shard: int = 500, max_shards: int | None = 5) -> DataFrame:
    """Documents of each language in doc_id order, in shards of
    ``docs_per_shard``; the first ``max_shards`` of them, or all.  Positions
    are counted by blocks of doc_id, so no task orders a whole language."""
    ranked = dense_positions(corpus.where(F.col("lang").isNotNull()).select("lang", "doc_id"), ["doc_id"],
                             F.floor(F.col("doc_id") / 100_000), ["lang"], out="n")
    if max_shards is not None:
        ranked = ranked.where(F.col("n") < docs_per_shard * max_shards)
    return ranked.select("lang", F.floor(F.col("n") / docs_per_shard).cast("int").alias("shard_no"),
                         "doc_id", (F.col("n") % docs_per_shard).cast("int").alias("pos"))


def lang_shards(spark: SparkSession, base_dir: str, docs_per_shard: int = 500,
                max_shards: int = 5) -> DataFrame:
    corpus, _ = ingest_corpus(read_table(spark, base_dir, "web_docs"))
    return lang_shard_plan(corpus, docs_per_shard, max_shards)


def write_lang_shards(plan: DataFrame, corpus: DataFrame, out_dir: str) -> list[str]:
    """Append the shards of languages not yet present in ``out_dir``;
    returns the languages written."""
    spark = plan.sparkSession
    todo = plan
    try:
        done = spark.read.parquet(out_dir).select("lang").distinct()
        todo = plan.join(F.broadcast(done), "lang", "left_anti")
    except Exception as exc:  # first run: nothing written yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    rows = todo.join(corpus.select("doc_id", "text"), "doc_id")
    langs = [r.lang for r in todo.select("lang").distinct().collect()]
    (rows.repartition("lang", "shard_no").sortWithinPartitions("lang", "shard_no", "pos")
     .write.mode("append").partitionBy("lang", "shard_no").parquet(out_dir))
    return langs


def mix_share(spark: SparkSession, base_dir: str) -> DataFrame:
    corpus, _ = ingest_corpus(read_table(spark, base_dir, "web_docs"))
    plan = lang_shard_plan(corpus)
    per_lang = (plan.join(corpus.select("doc_id", "n_chars"), "doc_id").groupBy("lang")
                .agg(F.countDistinct("shard_no").cast("int").alias("n_shards"),
                     F.count(F.lit(1)).alias("n_docs"),
                     F.sum("n_chars").cast("long").alias("n_chars")))
    total = Window.partitionBy()
    return per_lang.withColumn("char_share", F.col("n_chars") / F.sum("n_chars").over(total))


def build_mix_plan(lang_plan: DataFrame, english: str = "en") -> DataFrame:
    """Interleave per-language shards into a numbered training mixture.

    English train shards are all English shards but the last, which is the
    validation shard.  With L other languages, g = min(fewest shards of any
    other language, English train shards div L) groups are formed; each group
    is L English shards then one shard of every other language in name order;
    the validation shard comes last.  Only shard descriptors move; this is
    arithmetic on one row per shard.
    """
    # One row per shard, kept because each step below reads it.
    scratch_root(lang_plan.sparkSession)
    shards = lang_plan.select("lang", "shard_no").distinct().checkpoint()
    en = shards.where(F.col("lang") == english)
    other = shards.where(F.col("lang") != english)
    stats = other.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    # Four scalars over the shard list (one row per shard, not per document).
    n_langs, min_shards = stats.agg(F.count(F.lit(1)), F.min("n")).first()
    n_en, val_shard = en.agg(F.count(F.lit(1)), F.max("shard_no")).first()
    n_groups = min(min_shards, (n_en - 1) // n_langs) if n_langs and n_en else 0
    schema = "mix_idx int, mix_name string, lang string, shard_no int, split string"
    if n_groups <= 0:
        return lang_plan.sparkSession.createDataFrame([], schema)
    period = 2 * n_langs
    lang_pos = stats.select("lang", (F.row_number().over(Window.orderBy("lang")) - 1).alias("lang_pos"))
    en_rows = en.where(F.col("shard_no") < n_groups * n_langs).select(
        "lang", "shard_no",
        (F.floor(F.col("shard_no") / n_langs) * period + F.col("shard_no") % n_langs).alias("mix_idx"),
        F.lit("train").alias("split"))
    ot_rows = other.join(F.broadcast(lang_pos), "lang").where(F.col("shard_no") < n_groups).select(
        "lang", "shard_no", (F.col("shard_no") * period + n_langs + F.col("lang_pos")).alias("mix_idx"),
        F.lit("train").alias("split"))
    val = en.where(F.col("shard_no") == val_shard).select(
        "lang", "shard_no", F.lit(n_groups * period).alias("mix_idx"), F.lit("val").alias("split"))
    out = en_rows.unionByName(ot_rows).unionByName(val)
    return out.select(F.col("mix_idx").cast("int").alias("mix_idx"),
                      F.format_string("shard_%06d", F.col("mix_idx").cast("int")).alias("mix_name"),
                      "lang", F.col("shard_no").cast("int").alias("shard_no"), "split")


def mix_plan(spark: SparkSession, base_dir: str, docs_per_shard: int = 50) -> DataFrame:
    """The mixture over all shards of every language."""
    corpus, _ = ingest_corpus(read_table(spark, base_dir, "web_docs"))
    return build_mix_plan(lang_shard_plan(corpus, docs_per_shard, max_shards=None))


# ---------------------------------------------------------------- tokenizer texts


def budgeted_docs(web_docs: DataFrame, doc_cap: int = 10_000, max_chars: int = 5_000_000,
                  inclusive: bool = True) -> DataFrame:
    """Training-split documents in corpus order, each counted with at most
    ``doc_cap`` code points, kept while the total before them is <=
    ``max_chars`` (``inclusive``) or < it.  The running total is blocked by
    shard; only lengths take part, no texts."""
    corpus, _ = ingest_corpus(web_docs)
    manifest = build_shard_manifest(web_docs).select("shard", "shard_idx", "split")
    docs = corpus.join(manifest, "shard").where(F.col("split") == "train")
    docs = docs.select("doc_id", "shard", "shard_idx", "row_idx",
                       F.least(F.col("n_chars"), F.lit(doc_cap)).cast("int").alias("capped_chars"))
    docs = running_aggregate(docs, F.col("capped_chars").cast("long"), "sum",
                             ["row_idx", "doc_id"], F.col("shard_idx"), out="running_total")
    before = F.col("running_total") - F.col("capped_chars")
    keep = before <= max_chars if inclusive else before < max_chars
    return docs.where(keep)


def budgeted_texts(web_docs: DataFrame, doc_cap: int = 10_000, max_chars: int = 5_000_000,
                   inclusive: bool = True) -> DataFrame:
    """The texts of budgeted_docs(), cut to ``doc_cap`` code points.

    The documents are the first ones in shard order, so only the shards up to
    the last of them are read for their texts."""
    scratch_root(web_docs.sparkSession)
    chosen = budgeted_docs(web_docs, doc_cap, max_chars, inclusive).select("doc_id", "shard").checkpoint()
    last = chosen.agg(F.max("shard")).first()[0]
    texts = web_docs.where(F.col("shard") <= F.lit(last)).select(
        "doc_id", F.substring("text", 1, doc_cap).alias("capped_text"))
    return texts.join(chosen.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])


def tokenizer_char_budget(spark: SparkSession, base_dir: str, doc_cap: int = 10_000,
                          max_chars: int = 5_000_000) -> DataFrame:
    docs = budgeted_docs(read_table(spark, base_dir, "web_docs"), doc_cap, max_chars)
    return docs.select("doc_id", "capped_chars", F.col("running_total").cast("long"))


def stride_row_groups(web_docs: DataFrame, start: int = 0, step: int = 2, split: str = "train",
                      group_size: int = 1024) -> DataFrame:
    """Documents of one split in the row groups start, start + step, ... of
    every shard: how a reader takes every step-th row group."""
    docs = with_scan_position(web_docs, 1, group_size).where(F.col("split") == split)
    keep = (F.col("rg_idx") >= start) & (F.pmod(F.col("rg_idx") - start, F.lit(step)) == 0)
    return docs.where(keep).select("doc_id", "shard_idx", "rg_idx", "row_idx")


def row_group_stride(spark: SparkSession, base_dir: str, start: int = 0, step: int = 2) -> DataFrame:
    return stride_row_groups(read_table(spark, base_dir, "web_docs"), start, step)


def corpus_size(corpus: DataFrame) -> DataFrame:
    """Per language: shards, documents, lines, characters and an estimate
    of tokens at four characters per token.  A document has one line per
    newline-separated piece, a final newline opening no new line."""
    lines = F.size(F.split("text", "\n")) - F.when(F.col("text").endswith("\n"), 1).otherwise(0)
    return corpus.groupBy("lang").agg(
        F.countDistinct("shard").cast("int").alias("n_shards"), F.count(F.lit(1)).alias("n_docs"),
        F.sum(lines).cast("long").alias("n_lines"), F.sum("n_chars").cast("long").alias("n_chars")) \
        .withColumn("approx_tokens", F.floor(F.col("n_chars") / 4).cast("long"))


def corpus_bloat(spark: SparkSession, base_dir: str) -> DataFrame:
    corpus, _ = ingest_corpus(read_table(spark, base_dir, "web_docs"))
    return corpus_size(corpus)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over the tables
# registered as views under their names; the tests compare them with the
# Spark jobs.  WS is the Unicode White_Space class (RE2 spelling).

WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_DOCS = "(SELECT DISTINCT ON (doc_id) * FROM web_docs)"

CORPUS_INGEST_SQL = f"""
SELECT doc_id, shard, row_idx, host, url, lower(lang) AS lang, fetched_at, text,
       length(text)::INTEGER AS n_chars
FROM {_DOCS} d
WHERE text IS NOT NULL AND NOT regexp_full_match(text, '{WS}*')
"""

SHARD_MANIFEST_SQL = f"""
WITH s AS (SELECT shard, count(*) AS n_docs, coalesce(sum(length(text)), 0)::BIGINT AS n_chars
           FROM {_DOCS} d GROUP BY shard),
     n AS (SELECT *, (row_number() OVER (ORDER BY shard) - 1)::INTEGER AS shard_idx FROM s)
SELECT shard, shard_idx, CASE WHEN shard_idx = max(shard_idx) OVER () THEN 'val' ELSE 'train' END AS split,
       n_docs, n_chars
FROM n
"""

RANK_ASSIGNMENT_SQL = f"""
WITH m AS ({SHARD_MANIFEST_SQL})
SELECT d.doc_id, m.shard_idx, m.split, (d.row_idx // 1024)::INTEGER AS rg_idx,
       ((d.row_idx // 1024) % 8)::INTEGER AS rank
FROM {_DOCS} d JOIN m USING (shard)
"""

RESUME_POSITION_SQL = f"""
WITH m AS ({SHARD_MANIFEST_SQL}),
     r AS (SELECT d.doc_id, m.shard_idx, m.split, (d.row_idx // 1024)::INTEGER AS rg_idx
           FROM {_DOCS} d JOIN m USING (shard))
SELECT doc_id, shard_idx, rg_idx FROM r
WHERE split = 'train' AND rg_idx % 2 = 1
  AND (shard_idx > 1 OR (shard_idx = 1 AND rg_idx >= (0 // 2 + 1) * 2 + 1))
"""

EPOCH_EXPAND_SQL = f"""
WITH m AS ({SHARD_MANIFEST_SQL}),
     r AS (SELECT d.doc_id, d.row_idx, m.shard_idx, (d.row_idx // 1024)::INTEGER AS rg_idx
           FROM {_DOCS} d JOIN m USING (shard)
           WHERE m.split = 'train' AND d.text IS NOT NULL AND NOT regexp_full_match(d.text, '{WS}*')),
     p AS (SELECT *, (row_number() OVER (PARTITION BY shard_idx, rg_idx ORDER BY row_idx, doc_id) - 1)::INTEGER
                     AS pos_in_group FROM r)
SELECT doc_id, e.epoch::INTEGER AS epoch, shard_idx, rg_idx, pos_in_group,
       (pos_in_group // 128)::INTEGER AS sub_batch
FROM p, (SELECT unnest(range(1, 3)) AS epoch) e
"""

LANG_SHARDS_SQL = f"""
WITH c AS ({CORPUS_INGEST_SQL}),
     r AS (SELECT lang, doc_id, row_number() OVER (PARTITION BY lang ORDER BY doc_id) AS n
           FROM c WHERE lang IS NOT NULL)
SELECT lang, ((n - 1) // 500)::INTEGER AS shard_no, doc_id, ((n - 1) % 500)::INTEGER AS pos
FROM r WHERE n <= 2500
"""

MIX_SHARE_SQL = f"""
WITH c AS ({CORPUS_INGEST_SQL}),
     l AS ({LANG_SHARDS_SQL}),
     g AS (SELECT l.lang, count(DISTINCT l.shard_no)::INTEGER AS n_shards, count(*) AS n_docs,
                  sum(c.n_chars)::BIGINT AS n_chars
           FROM l JOIN c USING (doc_id) GROUP BY l.lang)
SELECT *, n_chars / sum(n_chars) OVER () AS char_share FROM g
"""

TOKENIZER_CHAR_BUDGET_SQL = f"""
WITH c AS ({CORPUS_INGEST_SQL}),
     m AS ({SHARD_MANIFEST_SQL}),
     t AS (SELECT c.doc_id, m.shard_idx, c.row_idx, least(c.n_chars, 10000)::INTEGER AS capped_chars
           FROM c JOIN m USING (shard) WHERE m.split = 'train'),
     r AS (SELECT *, sum(capped_chars) OVER (ORDER BY shard_idx, row_idx, doc_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
           FROM t)
SELECT doc_id, capped_chars, running_total::BIGINT AS running_total FROM r
WHERE running_total - capped_chars <= 5000000
"""

ROW_GROUP_STRIDE_SQL = f"""
WITH m AS ({SHARD_MANIFEST_SQL})
SELECT d.doc_id, m.shard_idx, (d.row_idx // 1024)::INTEGER AS rg_idx, d.row_idx
FROM {_DOCS} d JOIN m USING (shard)
WHERE m.split = 'train' AND (d.row_idx // 1024) % 2 = 0
"""

CORPUS_BLOAT_SQL = f"""
WITH c AS ({CORPUS_INGEST_SQL})
SELECT lang, count(DISTINCT shard)::INTEGER AS n_shards, count(*) AS n_docs,
       sum(len(string_split(text, chr(10))) - CASE WHEN suffix(text, chr(10)) THEN 1 ELSE 0 END)::BIGINT AS n_lines,
       sum(n_chars)::BIGINT AS n_chars, (sum(n_chars) // 4)::BIGINT AS approx_tokens
FROM c GROUP BY lang
"""
