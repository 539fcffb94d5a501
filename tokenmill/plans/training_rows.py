"""Training rows from raw tables in one job: pretraining from the crawled
corpus, fine-tuning from conversations and exercises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenmill.operators.tokenize import VocabHandle, encode_texts
from tokenmill.plans.chat import MESSAGES, build_mixture, fold_system_message, ingest_conversations, render_conversations
from tokenmill.plans.corpus import with_scan_position
from tokenmill.plans.generative import tool_parts
from tokenmill.plans.packing import bestfit_rows
from tokenmill.session import scratch_root
from tokenmill.sources.tables import read_table


def pretraining_documents(web_docs: DataFrame, vocab: VocabHandle, world_size: int = 8) -> DataFrame:
    """Usable documents as token ids, with their split and reader rank."""
    docs = with_scan_position(web_docs, world_size).where("reason IS NULL").withColumnRenamed("shard_idx", "shard_no")
    keep = ("doc_id", "split", "rank", "shard_no", "row_idx")
    return encode_texts(docs, vocab, keep=keep, bos=vocab.special("<|bos|>"))


def pack_pretraining(docs: DataFrame, cap: int = 2049) -> DataFrame:
    """Best-fit rows per split and rank; the two splits never share a row."""
    scratch_root(docs.sparkSession)
    in_val = (F.col("split") == "val").cast("int")
    # Placement reads the lengths and assembly the ids, so texts are encoded once and written.
    docs = docs.select(F.col("doc_id").alias("seq_id"), (2 * F.col("rank") + in_val).alias("rank"),
                       F.col("shard_no").alias("shard"), "row_idx", "ids", F.col("n_tokens").alias("n")).checkpoint()
    return bestfit_rows(docs, "bestfit_crop", cap).select(
        F.when(F.col("rank") % 2 == 1, "val").otherwise("train").alias("split"), F.floor(F.col("rank") / 2).cast("int").alias("rank"),
        "row_no", "inputs", "targets")


def pretraining_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    vocab = VocabHandle(read_table(spark, base_dir, "vocab"))
    return pack_pretraining(pretraining_documents(read_table(spark, base_dir, "web_docs"), vocab))


def exercise_conversations(items: DataFrame) -> DataFrame:
    """Word problems and counting tasks as a question and an answer with its calculator calls."""
    answers = tool_parts(items).groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct("part_no", "type", "text"))).alias("parts"))
    said = F.array(
        F.struct(F.lit("user").alias("role"), F.array(F.struct(F.lit("text").alias("type"), F.col("question").alias("text"))).alias("parts")),
        F.struct(F.lit("assistant").alias("role"), F.transform("parts", lambda p: F.struct(p["type"], p["text"])).alias("parts")))
    return items.join(answers, "item_id").select(
        F.when(F.col("task") == "math_word", "math").otherwise("spell").alias("source"),
        F.col("item_id").cast("string").alias("local_key"), said.cast(MESSAGES).alias("messages"))


def rendered_conversations(chat_lines: DataFrame, items: DataFrame, vocab: VocabHandle) -> DataFrame:
    """Valid conversations and exercises, each once, as token ids and mask.

    They are read for the mixture, for lengths and for rows, so they are stored."""
    scratch_root(chat_lines.sparkSession)
    items = items.where(F.col("task").isin("math_word", "spell_count"))
    chats, _ = ingest_conversations(chat_lines)
    spoken = fold_system_message(chats).select(F.lit("chat").alias("source"), F.concat_ws(":", "file", "line_no").alias("local_key"),
                                               "messages", "file", "line_no")
    spoken = spoken.unionByName(exercise_conversations(items), allowMissingColumns=True)
    return render_conversations(spoken, vocab, keep=("source", "local_key", "file", "line_no")).select(
        "*", F.size("ids").alias("n"), F.concat("source", F.lit(":"), "local_key").alias("content")).checkpoint()


def fine_tuning_documents(chat_lines: DataFrame, items: DataFrame, vocab: VocabHandle, world_size: int = 4,
                          rendered: DataFrame | None = None) -> DataFrame:
    """Every entry of the training mixture as token ids and mask, dealt to ranks by position.

    ``rendered``: what ``rendered_conversations`` gives, if it is at hand."""
    if rendered is None:
        rendered = rendered_conversations(chat_lines, items, vocab)
    mixture = build_mixture(rendered.where(F.col("source") == "chat"), items)
    return rendered.join(mixture, ["source", "local_key"]).select(
        F.col("position").alias("seq_id"), (F.col("position") % world_size).cast("int").alias("rank"), "ids", "mask",
        "n", F.lit("").alias("shard"), F.col("position").alias("row_idx"), "content")


def sft_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = (read_table(spark, base_dir, "chat_lines"), read_table(spark, base_dir, "gen_items"),
              VocabHandle(read_table(spark, base_dir, "vocab")))
    rendered = rendered_conversations(*tables)
    return bestfit_rows(fine_tuning_documents(*tables, rendered=rendered), "bestfit_pad", contents=rendered)


def write_rows(rows: DataFrame, folder: str) -> None:
    """Write rows as a table partitioned by split, if they have one, and rank.

    A rank's rows are cut into ranges, so a large rank is written by many tasks."""
    by = [c for c in ("split", "rank") if c in rows.columns]
    (rows.repartitionByRange(*by, "row_no").sortWithinPartitions(*by, "row_no")
     .write.mode("overwrite").partitionBy(*by).parquet(folder))
