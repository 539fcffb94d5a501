"""Removal of word passages that already occurred in an earlier document.

Fixed blocks of each document serve as anchors: blocks that don't overlap are
indexed, and every rolling window of the same size is looked up among them.
Around a hit the match is extended: the full-length windows that hold it are
compared, and together they cover exactly the maximal repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tokenmill.llm.repeats import Search, repeated
from tokenmill.llm.textbytes import TextBytes, hash_spans

_SCHEMA = pa.schema([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])


def _words(text: TextBytes) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, offsets = text.words()
    return hash_spans(text.data, starts, ends), offsets


def remove_repeated_passages(documents: DataFrame, window: int = 20, digest_only: bool = False) -> DataFrame:
    """Remove words that lie in a window which also starts earlier.

    A window is ``window`` consecutive words of one document; words are runs
    without ASCII white space.  Earlier means a smaller doc_id, or an earlier
    start in the same document.  Windows are judged on the input.

    Returns doc_id, n_words, n_removed and kept_text (the other words, joined
    by one space), or, with ``digest_only``, kept_sha256 in its place.  Null
    and empty texts have no words.  Rows without a doc_id are left out.  Rows
    that share a doc_id are copies of one document, and neither removes the
    other.  Other columns are ignored.
    """
    block = window // 2
    schema = _SCHEMA
    if digest_only:
        schema = pa.schema([*list(_SCHEMA)[:2], ("kept_sha256", pa.string())])

    def digest(text: TextBytes, gone: np.ndarray, offsets: np.ndarray) -> dict:
        starts, ends, _ = text.words()
        data, last = text.data.tobytes(), schema.names[-1]
        removed = np.concatenate([[0], np.cumsum(gone)])
        out = {"n_words": np.diff(offsets), "n_removed": removed[offsets[1:]] - removed[offsets[:-1]], last: []}
        starts, ends = starts[~gone].tolist(), ends[~gone].tolist()
        cuts = (offsets - removed[offsets]).tolist()
        for a, b in zip(cuts, cuts[1:]):
            kept = b" ".join([data[x:y] for x, y in zip(starts[a:b], ends[a:b])])
            out[last].append(hashlib.sha256(kept).hexdigest() if digest_only else kept.decode())
        return out

    search = Search(units=_words, length=window, piece=block, sampled=lambda at: np.ones(len(at), bool),
                    anchors=lambda at: at % block == 0, earlier_only=True)
    kept = "kept_sha256" if digest_only else "kept_text"
    return repeated(documents, search, digest, schema, f"n_words long, n_removed long, {kept} string")


def deduplicated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the words left after removing passages of 20 words seen before."""
    return remove_repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"), digest_only=True)
