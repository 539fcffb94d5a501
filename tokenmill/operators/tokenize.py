"""Encoding and decoding with a fixed vocabulary, as narrow Arrow maps.

The vocabulary is a model artefact of fixed, checked size (tens of
thousands of rows); it is shipped once to every worker as a broadcast
variable.  Pre-tokens are cut by the JVM regex; only the merge loop and the
byte join run in Python, with no shuffle.  They take a few rows of an Arrow
batch at a time, so a worker's memory doesn't follow the size of the batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenmill.functions.bpe import PieceEncoder
from tokenmill.functions.text import pretokens

# Largest vocabulary we are willing to ship to every worker.
MAX_VOCAB_ROWS = 1 << 21


class VocabHandle:
    """Broadcast view of a vocabulary table (token_id, token_bytes, special_name)."""

    def __init__(self, vocab: DataFrame):
        spark = vocab.sparkSession
        n = vocab.count()
        if n > MAX_VOCAB_ROWS:
            raise ValueError(f"vocabulary of {n} rows is larger than {MAX_VOCAB_ROWS}")
        table = vocab.select("token_id", "token_bytes", "special_name").toArrow().to_pylist()
        ranks: dict[bytes, int] = {}
        id_bytes: dict[int, bytes] = {}
        specials: dict[str, int] = {}
        for row in table:
            tid, tb, special = row["token_id"], row["token_bytes"], row["special_name"]
            id_bytes[tid] = tb
            if special is None:
                if tb not in ranks or tid < ranks[tb]:
                    ranks[tb] = tid
            else:
                specials[special] = tid
        self.specials = specials
        self.size = max(id_bytes) + 1 if id_bytes else 0
        self.ranks_bc = spark.sparkContext.broadcast(ranks)
        self.bytes_bc = spark.sparkContext.broadcast(id_bytes)
        self.key = uuid.uuid4().hex

    def special(self, name: str) -> int:
        return self.specials[name]


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(key: str, ranks_bc, keep: int = 2) -> PieceEncoder:
    """One memoising encoder per vocabulary per Python worker.  Workers outlive
    a job, so only the vocabularies used last are kept: two, or as many as the
    job takes in turn."""
    enc = _ENCODERS.pop(key, None) or PieceEncoder(ranks_bc.value)
    _ENCODERS[key] = enc
    while len(_ENCODERS) > keep:
        del _ENCODERS[next(iter(_ENCODERS))]
    return enc


def list_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the lists of ``column`` hold about ``limit`` elements
    together.  A longer list comes alone, and whole."""
    for batch in batches:
        ends = np.cumsum(batch.column(column).value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Where each list begins among the flattened elements, and the end."""
    return np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)


def as_lists(offsets: np.ndarray, values: np.ndarray, like: pa.Array) -> pa.Array:
    """Lists of ``values``, null where ``like`` is."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values), mask=like.is_null())


def encode_lists(pieces: pa.Array, enc: PieceEncoder, specials: Mapping[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of lists of pre-tokens, and where each list's ids begin.
    Each distinct pre-token is encoded once."""
    coded = pieces.flatten().dictionary_encode()
    ids = [[specials[p]] if p in specials else enc.encode([p]) for p in coded.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter((i for piece in ids for i in piece), np.int32, int(sizes.sum()))
    at = coded.indices.to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(sizes[at])]).astype(np.int64)
    shift = (np.cumsum(sizes) - sizes)[at] - ends[:-1]
    return flat[np.repeat(shift, sizes[at]) + np.arange(ends[-1])], ends[list_offsets(pieces)]


def encode_texts(df: DataFrame, vocab: VocabHandle, text_col: str = "text",
                 keep: Sequence[str] = ("doc_id",), bos: int | None = None) -> DataFrame:
    """Tokenize ``text_col``: one row per input row with ``ids`` and
    ``n_tokens`` (= size of ids).  ``bos`` is prepended when given."""
    enc = encode_pieces(df.select(*keep, pretokens(text_col).alias("_pieces")), vocab)
    if bos is not None:
        enc = enc.withColumn("ids", F.concat(F.array(F.lit(bos)), "ids"))
    return enc.withColumn("n_tokens", F.when(F.col("ids").isNotNull(), F.size("ids")))


def encode_pieces(staged: DataFrame, vocab: VocabHandle, specials: Mapping[str, int] | None = None,
                  mask: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Replace the pre-tokens ``_pieces`` by their token ``ids``.  A piece that
    is the name of one of ``specials`` becomes that token.  ``mask`` gives a
    flag for each token of several rows."""
    ranks_bc, key, specials = vocab.ranks_bc, vocab.key, specials or {}
    keep = [c for c in staged.columns if c != "_pieces"]
    schema = T.StructType([*staged.select(*keep).schema]).add("ids", T.ArrayType(T.IntegerType()))
    if mask:
        schema = schema.add("mask", T.ArrayType(T.ByteType()))
    names = schema.names

    def run(batches):
        enc = _encoder(key, ranks_bc)
        for part in list_slices(batches, "_pieces"):
            pieces = part.column("_pieces")
            ids, offsets = encode_lists(pieces, enc, specials)
            lists = [as_lists(offsets, values, pieces) for values in ((ids, mask(ids)) if mask else (ids,))]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *lists], names)

    return staged.select(*keep, "_pieces").mapInArrow(run, schema)


def decode_ids(df: DataFrame, vocab: VocabHandle, ids_col: str = "tokens",
               keep: Sequence[str] = ("seq_id",), out: str = "text") -> DataFrame:
    """Concatenate the token bytes of ``ids_col`` and decode as UTF-8, each
    maximal invalid subsequence becoming U+FFFD; null arrays give null."""
    keep = list(keep)
    staged = df.select(*keep, F.col(ids_col).alias("_ids"))
    bytes_bc = vocab.bytes_bc
    out_schema = T.StructType([f for f in staged.schema.fields if f.name in keep] + [
        T.StructField(out, T.StringType())])

    def run(batches):
        table = bytes_bc.value
        for part in list_slices(batches, "_ids"):
            lists = part.column("_ids")
            ids, at = lists.flatten().to_numpy(zero_copy_only=False), list_offsets(lists)
            texts = [b"".join([table[i] for i in ids[start:end].tolist()]).decode("utf-8", "replace") if known else None
                     for start, end, known in zip(at, at[1:], lists.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(texts, pa.string())], [*keep, out])

    return staged.mapInArrow(run, out_schema)
