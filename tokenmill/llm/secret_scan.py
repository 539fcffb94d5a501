"""Finding credentials in texts.

One Aho-Corasick pass finds the keywords that credentials start with.  Regular
expressions run only there, anchored at the hit.  Tokens that carry their own
checksum count only if it is right.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenmill.llm.textbytes import TextBytes, rows_of, slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Prefixes of tokens that end in six base-62 digits: the CRC-32 of the thirty characters before.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
CHECKED = re.compile(rf"(?:{'|'.join(CHECKED_PREFIXES)})([A-Za-z0-9]{{30}})([A-Za-z0-9]{{6}})(?![A-Za-z0-9])")
KINDS = ("assign", "access", "hex", "checked")
KEYWORDS = {"password": 0, "passwd": 0, "secret": 0, "token": 0, "apikey": 0, "api_key": 0, "akia": 1,
            **dict.fromkeys(CHECKED_PREFIXES, 3)}

BASE_62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_ASCII_LOWER = {ord(c): c.lower() for c in string.ascii_uppercase}
_IS_HEX = np.isin(np.arange(256), np.frombuffer(b"0123456789abcdef", np.uint8))
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


def checksum(payload: str) -> str:
    """CRC-32 of a token's payload in six base-62 digits."""
    value, digits = zlib.crc32(payload.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE_62[digit] + digits
    return digits


def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def _long_hex(text: TextBytes) -> np.ndarray:
    """Which texts have 32 lower-case hex digits in a row, or two texts that touch do."""
    breaks = np.concatenate([[-1], np.flatnonzero(~_IS_HEX[text.data]), [len(text.data)]])
    runs = np.flatnonzero(np.diff(breaks) > 32)
    out = np.zeros(len(text), bool)
    doc = rows_of(text.offsets)
    for a, b in zip(breaks[runs] + 1, breaks[runs + 1]):
        out[doc[a]:doc[b - 1] + 1] = True
    return out


def spans_in(text: str, keywords: ahocorasick.Automaton, long_hex: bool = True) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret in a text, in that order."""
    low = text.lower()
    if len(low) != len(text):
        low = text.translate(_ASCII_LOWER)
    found, done = [], [0] * len(KINDS)
    for start, kind in sorted((end - size + 1, kind) for end, (kind, size) in keywords.iter(low)):
        if start < done[kind]:
            continue
        if kind == 0 and (m := ASSIGN.match(text, start)):
            good = len(m[2]) >= 8
        elif kind == 1 and (m := ACCESS.match(text, start)):
            good = len(m[0]) >= 16
        elif kind == 3 and (m := CHECKED.match(text, start)):
            good = checksum(m[1]) == m[2]
        else:
            continue
        done[kind] = m.end()
        if good:
            found.append((start, kind, m.end()))
    if long_hex:
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add ``secrets``: kind, start and end (code points, end exclusive) of each.

    Kinds: assign (a value of 8 or more characters given to a password, secret,
    token or API key), access (cloud access key ids), hex (32 or more lower-case
    hex digits) and checked (tokens with a valid checksum).  Matches of one kind
    don't overlap.  A null or empty text has none.  All columns are kept; a
    column named secrets is replaced.
    """
    own = documents.drop("secrets")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = _keywords()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in slices(batches):
            long_hex = _long_hex(TextBytes(batch.column("text"))).tolist()
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans_in(text or "", keywords, h)]
                     for text, h in zip(batch.column("text").to_pylist(), long_hex)]
            yield batch.append_column("secrets", pa.array(found, kind))

    return own.mapInArrow(scan, T.StructType([*own.schema, T.StructField("secrets", SPANS)]))


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in place of every secret; no document goes.

    Secrets that overlap become one mask.  Returns the columns of
    ``documents``; n_chars, where it is there, counts the new text."""
    clean = F.aggregate(
        "secrets", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda a, s: F.struct(
            F.when(s["start"] < a["at"], a["out"])
            .otherwise(F.concat(a["out"], F.substring("text", a["at"] + 1, s["start"] - a["at"]), F.lit(mask)))
            .alias("out"),
            F.greatest(a["at"], s["end"]).alias("at")),
        lambda a: F.concat(a["out"], F.substring("text", a["at"] + 1, F.length("text"))))
    spare = "secrets_" + "_".join(documents.columns)  # longer than any name in use
    masked = find_secrets(documents.withColumnRenamed("secrets", spare)).withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        changed = F.length("text").cast(documents.schema["n_chars"].dataType)
        masked = masked.withColumn("n_chars", F.when(F.size("secrets") > 0, changed).otherwise(F.col("n_chars")))
    return masked.drop("secrets").withColumnRenamed(spare, "secrets").select(*documents.columns)


def secrets_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, counts, positions and a digest of its secrets."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "checked")
    return find_secrets(documents).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
