"""Comparison of tokenizers that come as files.

A tokenizer file has a line ``pattern REGEX``, by which texts are cut, and a line
``BASE64 RANK`` for each token: its bytes and its id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenmill.functions.bpe import PieceEncoder
from tokenmill.functions.text import PRETOKEN_PATTERN
from tokenmill.operators.tokenize import VocabHandle, _encoder, list_offsets, list_slices

OURS = "ours"


class Tokenizer(NamedTuple):
    name: str
    pattern: str
    vocab: VocabHandle


def tokenizer_lines(pattern: str, vocab: DataFrame) -> DataFrame:
    """The lines of a tokenizer file, from token_id and token_bytes."""
    tokens = vocab.select(F.concat_ws(" ", F.base64("token_bytes"), "token_id").alias("line"))
    return vocab.sparkSession.createDataFrame([(f"pattern {pattern}",)], "line string").unionByName(tokens)


def read_tokenizer(spark: SparkSession, name: str, path: str) -> Tokenizer:
    """Load a tokenizer from a file, or a folder of parts."""
    lines = spark.read.text(path)
    pattern = lines.where(F.col("value").startswith("pattern ")).first()
    if pattern is None:
        raise ValueError(f"no pattern in {path}")
    pair = F.split("value", " ")
    tokens = lines.where(~F.col("value").startswith("pattern ") & (F.col("value") != "")).select(
        pair[1].cast("int").alias("token_id"), F.unbase64(pair[0]).alias("token_bytes"),
        F.lit(None).cast("string").alias("special_name"))
    return Tokenizer(name, pattern[0].removeprefix("pattern "), VocabHandle(tokens))


def _count(texts: pa.Array, pieces: pa.Array, encoder: PieceEncoder, token_bytes: dict[int, bytes]) -> tuple[np.ndarray, pa.Array]:
    """How many tokens each text has, and whether they decode to something else.
    Each distinct pre-token is encoded and decoded once."""
    coded, at = pieces.flatten().dictionary_encode(), list_offsets(pieces)
    ids = [encoder.encode([p]) for p in coded.dictionary.to_pylist()]
    decoded = pa.array([b"".join([token_bytes[i] for i in x]) for x in ids], pa.binary()).take(coded.indices)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(at, pa.int32()), decoded), b"")
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))[coded.indices.to_numpy(zero_copy_only=False)]
    return np.diff(np.concatenate([[0], np.cumsum(sizes)])[at]), pc.not_equal(joined, texts.cast(pa.binary()))


def count_tokens(corpus: DataFrame, tokenizers: list[Tokenizer]) -> DataFrame:
    """Per language and tokenizer: tokens, bytes, and texts that don't decode
    back to what they were.  The corpus (lang, text) is read once."""
    texts = corpus.select("lang", "text", *[
        F.regexp_extract_all("text", F.lit("(?U)" + t.pattern), 0).alias(f"pieces{i}") for i, t in enumerate(tokenizers)])
    shared = [(t.name, t.vocab.key, t.vocab.ranks_bc, t.vocab.bytes_bc) for t in tokenizers]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = [_encoder(key, ranks, keep=len(shared)) for _, key, ranks, _ in shared]
        for part in list_slices(batches, "pieces0", 1 << 20):
            text = part.column("text")
            for i, (name, _, _, token_bytes) in enumerate(shared):
                tokens, changed = _count(text, part.column(f"pieces{i}"), encoders[i], token_bytes.value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), pa.repeat(name, len(text)), pc.binary_length(text).cast(pa.int64()), pa.array(tokens),
                     changed.cast(pa.int64())], ["lang", "tokenizer", "n_bytes", "tokens", "changed"])

    rows = texts.mapInArrow(run, "lang string, tokenizer string, n_bytes long, tokens long, changed long")
    return rows.groupBy("tokenizer", "lang").agg(*[F.sum(c).alias(c) for c in ("n_bytes", "tokens", "changed")])


def compare_tokenizers(corpus: DataFrame, ours: VocabHandle, others: list[Tokenizer]) -> DataFrame:
    """Each other tokenizer against ours, per language (null is one).

    ``relative_diff`` is how many percent fewer tokens ours needs, and ``better``
    names the one with more bytes per token.  A tokenizer that changes a text
    is an error."""
    from tokenmill.session import scratch_root

    scratch_root(corpus.sparkSession)
    counts = count_tokens(corpus, [Tokenizer(OURS, PRETOKEN_PATTERN, ours), *others]).checkpoint()
    changed = {r["tokenizer"]: r["n"] for r in counts.groupBy("tokenizer").agg(F.sum("changed").alias("n")).collect() if r["n"]}
    if changed:
        raise ValueError(f"texts that don't decode back unchanged: {changed}")
    mine = counts.where(F.col("tokenizer") == OURS).select(F.col("lang").alias("_lang"), F.col("tokens").alias("our_tokens"))
    both = counts.where(F.col("tokenizer") != OURS).join(mine, F.col("lang").eqNullSafe(F.col("_lang")))
    return both.select(
        "tokenizer", "lang", "n_bytes", "tokens", "our_tokens", (F.col("n_bytes") / F.col("tokens")).alias("ratio"),
        (F.col("n_bytes") / F.col("our_tokens")).alias("our_ratio"),
        (100 * (F.col("tokens") - F.col("our_tokens")) / F.col("tokens")).alias("relative_diff"),
        F.when(F.col("tokens") < F.col("our_tokens"), F.col("tokenizer"))
        .when(F.col("tokens") > F.col("our_tokens"), OURS).otherwise("tie").alias("better"))
