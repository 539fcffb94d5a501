"""Column expressions shared by the jobs.  All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The GPT-4 style pre-token pattern with numbers split in runs of one or two
# digits.  ``(?U)`` makes ``\s`` Unicode white space (U+3000, no-break space).
PRETOKEN_PATTERN = (
    r"""'(?i:[sdmt]|ll|ve|re)|[^\r\n\p{L}\p{N}]?+\p{L}+|\p{N}{1,2}|"""
    r""" ?[^\s\p{L}\p{N}]++[\r\n]*|\s*[\r\n]|\s+(?!\S)|\s+"""
)
PRETOKEN_REGEX = "(?U)" + PRETOKEN_PATTERN


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pretokens(text) -> Column:
    """Successive leftmost pre-token matches of a text, as array<string>."""
    return F.regexp_extract_all(col_(text), F.lit(PRETOKEN_REGEX), 0)


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def rstrip_ws(c) -> Column:
    return F.regexp_replace(col_(c), r"(?U)\s+$", "")


def is_blank(c) -> Column:
    """True when a (non-null) string is empty or only white space."""
    return col_(c).rlike(r"(?U)^\s*$")


def md5_key(seed, *parts) -> Column:
    """Lower-case hex MD5 of ``seed|part1|part2...`` — a seeded shuffle key
    that any engine computes the same way."""
    pieces = [F.lit(f"{seed}|")]
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(col_(p).cast("string"))
    return F.md5(F.concat(*pieces))


def utf8_lossy(binary_col) -> Column:
    """Decode bytes as UTF-8, each maximal invalid subsequence -> U+FFFD."""
    return F.make_valid_utf8(col_(binary_col).cast("string"))


def extract_final_answer(c) -> Column:
    """Number after the first ``#### `` (optional minus, digits . ,), commas
    removed; null when there is none."""
    raw = F.regexp_extract(col_(c), r"#### (\-?[0-9\.\,]+)", 1)
    return F.when(raw == "", F.lit(None).cast("string")).otherwise(F.regexp_replace(raw, ",", ""))
