"""Tokenizer jobs: pre-token and byte-pair statistics, BPE training,
encoding, decoding, round-trip checks, token byte lengths, merge recovery,
compression per language, tokenizer comparison and bits per byte."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenmill.functions.text import pretokens, utf8_lossy
from tokenmill.operators.bpe_train import train_bpe
from tokenmill.operators.tokenize import VocabHandle, decode_ids, encode_texts
from tokenmill.plans.chat import SPECIAL_NAMES
from tokenmill.plans.corpus import budgeted_texts, ingest_corpus
from tokenmill.sources.tables import read_table

BOS_NAME = "<|bos|>"

# ---------------------------------------------------------------- statistics


def count_pretokens(texts: DataFrame, text_col: str = "capped_text") -> DataFrame:
    """Occurrences of every distinct pre-token (map-side partial counts
    absorb the Zipf head)."""
    return texts.select(F.explode(pretokens(text_col)).alias("pretoken")) \
        .groupBy("pretoken").agg(F.count(F.lit(1)).alias("n"))


def pretoken_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_pretokens(budgeted_texts(read_table(spark, base_dir, "web_docs")))


def pair_count_table(counts: DataFrame) -> DataFrame:
    """Weighted counts of adjacent UTF-8 byte pairs within pre-tokens.

    Each pre-token's bytes are written as hex; one regex match per byte
    position captures that byte and the next one (a lookahead, so matches
    overlap), giving every adjacent pair as four hex digits without a
    per-element lambda.  Pairs are summed as strings and decoded to byte
    values only once per distinct pair."""
    h = F.hex(F.col("pretoken").cast("binary"))
    pairs = F.regexp_extract_all(h, F.lit("(?=([0-9A-F]{4}))[0-9A-F]{2}"), 1)
    g = counts.select(F.explode(pairs).alias("_p"), "n").groupBy("_p").agg(F.sum("n").cast("long").alias("n"))
    return g.select(F.conv(F.substring("_p", 1, 2), 16, 10).cast("int").alias("left_byte"),
                    F.conv(F.substring("_p", 3, 2), 16, 10).cast("int").alias("right_byte"), "n")


def pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return pair_count_table(pretoken_counts(spark, base_dir))


# ---------------------------------------------------------------- training


def learned_vocab(spark: SparkSession, merges: list) -> DataFrame:
    """Vocabulary rows (token_id, token_bytes, special_name, left_id,
    right_id, merge_count): 256 bytes, the merges, then the specials.
    The list has one row per learned token, bounded by the vocabulary size."""
    tb = {i: bytes([i]) for i in range(256)}
    rows = [(i, tb[i], None, None, None, None) for i in range(256)]
    for new_id, left, right, n in merges:
        tb[new_id] = tb[left] + tb[right]
        rows.append((new_id, tb[new_id], None, left, right, n))
    nxt = 256 + len(merges)
    for k, name in enumerate(SPECIAL_NAMES.values()):
        rows.append((nxt + k, name.encode(), name, None, None, None))
    schema = ("token_id int, token_bytes binary, special_name string, left_id int, "
              "right_id int, merge_count long")
    return spark.createDataFrame(rows, schema)


def bpe_train(spark: SparkSession, base_dir: str, vocab_size: int = 32_768) -> DataFrame:
    counts = pretoken_counts(spark, base_dir)
    n_merges = vocab_size - 256 - len(SPECIAL_NAMES)
    return learned_vocab(spark, train_bpe(counts, n_merges))


# ---------------------------------------------------------------- encode / decode


def encode_corpus(corpus: DataFrame, vocab: VocabHandle) -> DataFrame:
    return encode_texts(corpus, vocab, "text", keep=("doc_id",), bos=vocab.special(BOS_NAME))


def bpe_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    corpus, _ = ingest_corpus(read_table(spark, base_dir, "web_docs"))
    return encode_corpus(corpus, VocabHandle(read_table(spark, base_dir, "vocab")))


def detokenize(token_seqs: DataFrame, vocab: VocabHandle) -> DataFrame:
    dec = decode_ids(token_seqs, vocab, "tokens", keep=("seq_id", "shard", "row_idx", "tokens"))
    return dec.select("seq_id", "shard", "row_idx", "text", F.size("tokens").alias("_n"),
                      F.col("tokens").isNull().alias("_null")) \
        .withColumn("n_tokens", F.when(F.col("_null"), F.lit(None)).otherwise(F.col("_n")).cast("int")) \
        .drop("_n", "_null")


def detokenize_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    vocab = VocabHandle(read_table(spark, base_dir, "vocab"))
    return detokenize(read_table(spark, base_dir, "token_seqs"), vocab).select("seq_id", "text", "n_tokens")


def write_detokenized(docs: DataFrame, out_dir: str) -> None:
    """Write decoded sequences in the corpus table layout."""
    out = docs.where(F.col("text").isNotNull()).select(
        F.col("seq_id").alias("doc_id"), "shard", "row_idx", F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("lang"),
        F.lit(None).cast("timestamp").alias("fetched_at"), "text",
        F.length("text").cast("int").alias("n_chars"))
    out.write.mode("overwrite").partitionBy("lang").option("compression", "zstd").parquet(out_dir)


def roundtrip_failures(corpus: DataFrame, vocab: VocabHandle) -> DataFrame:
    """Documents that encoding and decoding change.  The text rides along
    through both, so it isn't joined back."""
    kept = ("doc_id", "n_chars", "text")
    dec = decode_ids(encode_texts(corpus, vocab, "text", keep=kept), vocab, "ids", keep=kept, out="decoded")
    return dec.where(~F.col("decoded").eqNullSafe(F.col("text"))).select("doc_id", "n_chars")


def roundtrip_check(spark: SparkSession, base_dir: str) -> DataFrame:
    corpus, _ = ingest_corpus(read_table(spark, base_dir, "web_docs"))
    return roundtrip_failures(corpus, VocabHandle(read_table(spark, base_dir, "vocab")))


# ---------------------------------------------------------------- vocabulary tables


def token_byte_lengths(vocab: DataFrame) -> DataFrame:
    """Bytes a token stands for in bits-per-byte: 0 for specials, else the
    UTF-8 length of its bytes decoded with U+FFFD replacement."""
    n = F.when(F.col("special_name").isNotNull(), F.lit(0)).otherwise(
        F.octet_length(utf8_lossy("token_bytes")))
    return vocab.select("token_id", n.cast("int").alias("n_bytes"))


def token_bytes_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_byte_lengths(read_table(spark, base_dir, "vocab"))


def token_byte_stats(lengths: DataFrame) -> DataFrame:
    pos = F.when(F.col("n_bytes") > 0, F.col("n_bytes"))
    return lengths.agg(F.count(F.when(F.col("n_bytes") == 0, 1)).alias("n_special"),
                       F.min(pos).cast("int").alias("min_bytes"), F.max(pos).cast("int").alias("max_bytes"),
                       F.avg(pos).alias("mean_bytes"), F.stddev_samp(pos).alias("std_bytes"))


def token_bytes_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_byte_stats(token_bytes_table(spark, base_dir))


def recover_merges(vocab: DataFrame) -> DataFrame:
    """For each learned token: the split into two lower-ranked tokens whose
    larger id is smallest (ties: shorter left part)."""
    plain = vocab.where(F.col("special_name").isNull()).select("token_id", "token_bytes")
    lookup = plain.groupBy("token_bytes").agg(F.min("token_id").alias("id"))
    cand = plain.where(F.col("token_id") >= 256).select(
        "token_id", "token_bytes", F.explode(F.sequence(F.lit(1), F.length("token_bytes") - 1)).alias("k"))
    cand = cand.select("token_id", "k",
                       F.substring("token_bytes", 1, F.col("k")).alias("lb"),
                       F.expr("substring(token_bytes, k + 1)").alias("rb"))
    left = lookup.select(F.col("token_bytes").alias("lb"), F.col("id").alias("left_id"))
    right = lookup.select(F.col("token_bytes").alias("rb"), F.col("id").alias("right_id"))
    j = cand.join(left, "lb").join(right, "rb")
    j = j.where((F.col("left_id") < F.col("token_id")) & (F.col("right_id") < F.col("token_id")))
    best = F.min_by(F.struct("left_id", "right_id"), F.struct(F.greatest("left_id", "right_id"), "k"))
    return j.groupBy("token_id").agg(best.alias("b")).select("token_id", "b.left_id", "b.right_id")


def merges_from_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return recover_merges(read_table(spark, base_dir, "vocab"))


# ---------------------------------------------------------------- corpus-level


def compression_by_lang(corpus: DataFrame, vocab: VocabHandle) -> DataFrame:
    """UTF-8 bytes, tokens and bytes per token per language.  Language and
    byte count ride along through the encoder, so the texts are read once."""
    staged = corpus.select("doc_id", "lang", F.octet_length("text").alias("b"), "text")
    enc = encode_texts(staged, vocab, "text", keep=("doc_id", "lang", "b"), bos=vocab.special(BOS_NAME))
    j = enc.select("lang", "b", (F.col("n_tokens") - 1).alias("t"))
    return j.groupBy("lang").agg(F.sum("b").cast("long").alias("n_bytes"),
                                 F.sum("t").cast("long").alias("n_tokens")) \
        .withColumn("ratio", F.col("n_bytes") / F.col("n_tokens"))


def compression_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    corpus, _ = ingest_corpus(read_table(spark, base_dir, "web_docs"))
    return compression_by_lang(corpus, VocabHandle(read_table(spark, base_dir, "vocab")))


def compare_tokenizers(corpus: DataFrame, ours: VocabHandle, reference: VocabHandle) -> DataFrame:
    """Per language: tokens under each tokenizer, bytes per token of each,
    relative difference (reference - ours) / reference in % and the winner
    (fewer tokens), 'Tie' when equal."""
    a = compression_by_lang(corpus, ours).select("lang", "n_bytes", F.col("n_tokens").alias("ours_tokens"))
    b = compression_by_lang(corpus, reference).select("lang", F.col("n_tokens").alias("ref_tokens"))
    j = a.join(b, a["lang"].eqNullSafe(b["lang"])).drop(b["lang"])
    return j.select(
        "lang", "n_bytes", "ref_tokens", "ours_tokens",
        (F.col("n_bytes") / F.col("ref_tokens")).alias("ref_ratio"),
        (F.col("n_bytes") / F.col("ours_tokens")).alias("ours_ratio"),
        ((F.col("ref_tokens") - F.col("ours_tokens")) / F.col("ref_tokens") * 100).alias("rel_diff_pct"),
        F.when(F.col("ours_tokens") < F.col("ref_tokens"), "ours")
        .when(F.col("ours_tokens") > F.col("ref_tokens"), "reference").otherwise("Tie").alias("better"))


def tokenizer_compare(spark: SparkSession, base_dir: str, reference_size: int = 8192) -> DataFrame:
    """Our vocabulary against a smaller one: its first ``reference_size``
    ranks (merges learned earlier form a valid smaller BPE vocabulary)."""
    vocab = read_table(spark, base_dir, "vocab")
    corpus, _ = ingest_corpus(read_table(spark, base_dir, "web_docs"))
    ref = vocab.where((F.col("token_id") < reference_size) | F.col("special_name").isNotNull())
    return compare_tokenizers(corpus, VocabHandle(vocab), VocabHandle(ref))


# ---------------------------------------------------------------- bits per byte


def bits_per_byte_table(losses: DataFrame, lengths: DataFrame) -> DataFrame:
    """Per (model, step, split): nats over targets that stand for bytes,
    divided by ln 2 times their byte count; +inf when no byte is counted.
    Repeated loss rows count once."""
    return finish_bpb(loss_totals(losses.dropDuplicates(["model", "step", "seq_id", "pos"]), lengths))


def loss_totals(rows: DataFrame, lengths: DataFrame) -> DataFrame:
    """Nats and bytes per (model, step, split).  Ignored targets and missing
    losses add nothing, but their group stays."""
    j = rows.join(lengths.select(F.col("token_id").alias("target_id"), "n_bytes"), "target_id", "left") \
        .withColumn("n_bytes", F.when((F.col("target_id") != -1) & F.col("nats").isNotNull(),
                                      F.coalesce("n_bytes", F.lit(0))).otherwise(F.lit(0)))
    return j.groupBy("model", "step", "split").agg(
        F.coalesce(F.sum(F.when(F.col("n_bytes") > 0, F.col("nats"))), F.lit(0.0)).alias("total_nats"),
        F.sum("n_bytes").cast("long").alias("total_bytes"))


def finish_bpb(g: DataFrame) -> DataFrame:
    bpb = F.when(F.col("total_bytes") == 0, F.lit(float("inf"))).otherwise(
        F.col("total_nats") / (F.lit(math.log(2)) * F.col("total_bytes")))
    return g.select("model", "step", "split", "total_nats", "total_bytes", bpb.alias("bpb"))


def bits_per_byte(spark: SparkSession, base_dir: str) -> DataFrame:
    return bits_per_byte_table(read_table(spark, base_dir, "target_losses"),
                               token_bytes_table(spark, base_dir))
