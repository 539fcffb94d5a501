"""Removal of byte strings that occur more than once in the corpus.

Suffixes are sorted block by block, one bucket of suffixes at a time.  A
difference cover picks the sample: of any two positions, some equal shift
below the period takes both into it.  So two equal strings always share a
sampled suffix, whose rank class says where long ties can be at all, and only
those suffixes are compared at full length.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tokenmill.llm.repeats import Search, repeated
from tokenmill.llm.textbytes import BYTE_VALUES, TextBytes

_COUNTS = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]


#: Differences between these residues give every value modulo 133 (a perfect difference set).
PERIOD, COVER = 133, (1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121)


def remove_repeated_bytes(documents: DataFrame, length: int = 200, digest_only: bool = False) -> DataFrame:
    """Remove each byte that lies in a ``length``-byte string which also
    starts anywhere else, in the same document or another.

    Texts are UTF-8 bytes; matches never cross documents, and strings are
    judged on the input.  Every occurrence goes, the first one too.  ``length``
    must be over the cover's period.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_bytes, or, with ``digest_only``, kept_sha256 in its place.  Null and
    empty texts have no bytes.  Rows without a doc_id are left out; rows that
    share one still count as two texts.  Other columns are ignored.
    """
    if length < PERIOD + 16:
        raise ValueError(f"length must be {PERIOD + 16} or more")
    last = "kept_sha256" if digest_only else "kept_bytes"
    schema = pa.schema([*_COUNTS, (last, pa.string() if digest_only else pa.binary())])
    in_cover = np.isin(np.arange(PERIOD), COVER)

    def digest(text: TextBytes, gone: np.ndarray, offsets: np.ndarray) -> dict:
        removed = np.concatenate([[0], np.cumsum(gone)])
        opens = gone.copy()
        opens[1:] &= ~gone[:-1] | np.isin(np.arange(1, len(gone)), offsets)
        spans = np.concatenate([[0], np.cumsum(opens)])
        per_doc = [x[offsets[1:]] - x[offsets[:-1]] for x in (removed, spans)]
        kept = text.data[~gone].tobytes()
        cuts = (offsets - removed[offsets]).tolist()
        parts = [kept[a:b] for a, b in zip(cuts, cuts[1:])]
        return {"n_bytes": np.diff(offsets), "n_removed": per_doc[0], "n_spans": per_doc[1],
                last: [hashlib.sha256(x).hexdigest() for x in parts] if digest_only else parts}

    search = Search(units=lambda text: (BYTE_VALUES[text.data], text.offsets), length=length,
                    piece=length - PERIOD + 1, sampled=lambda at: in_cover[at % PERIOD],
                    anchors=lambda at: np.ones(len(at), bool), period=PERIOD)
    kind = "string" if digest_only else "binary"
    return repeated(documents, search, digest, schema,
                    f"n_bytes long, n_removed long, n_spans long, {last} {kind}")


def deduplicated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the bytes left after removing 200-byte strings found elsewhere."""
    return remove_repeated_bytes(spark.read.parquet(f"{base_dir}/documents.parquet"), digest_only=True)
