"""Ordered positions and running aggregates without single-partition windows.

A window with no PARTITION BY (or one whose partition is a hot key) sends
every row through one task.  These helpers split the order into buckets that
are monotone in it: rows are counted (or aggregated) per bucket, a small
prefix over the bucket table gives each bucket its offset, and the in-bucket
window finishes the job.  Only the bucket table, one row per bucket, is ever
ordered as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols):
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def dense_positions(df: DataFrame, order_cols: Sequence, bucket: Column,
                    partition_cols: Sequence[str] = (), out: str = "position") -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order_cols`` order
    within ``partition_cols``.

    ``bucket`` must be monotone in the order (every row of a lower bucket
    comes first); a hex-MD5 prefix, a shard number or a step block all are.
    """
    keys = list(partition_cols)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*_cols(order_cols))
    return (b.join(offsets, [*keys, "_bucket"])
            .withColumn(out, (F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
            .drop("_bucket", "_offset"))


_OPS = {"sum": F.sum, "min": F.min, "max": F.max}


def running_aggregate(df: DataFrame, value: Column, op: str, order_cols: Sequence,
                      block: Column, partition_cols: Sequence[str] = (),
                      out: str = "running", include_current: bool = True) -> DataFrame:
    """Add ``out`` = ``op`` (sum, min or max) of ``value`` over the rows of the
    partition up to and including this one, in ``order_cols`` order
    (``include_current=False``: the rows strictly before it; null for the
    first row).

    ``block`` must be monotone in the order; each block is one window
    partition and a per-block total carries the prefix across blocks.
    """
    agg = _OPS[op]
    keys = list(partition_cols)
    b = df.withColumn("_block", block).withColumn("_value", value)
    within = (Window.partitionBy(*keys, "_block").orderBy(*_cols(order_cols))
              .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1))
    b = b.withColumn("_within", agg("_value").over(within))
    totals = b.groupBy(*keys, "_block").agg(agg("_value").alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, "_block", agg("_total").over(before).alias("_carry"))
    b = b.join(carry, [*keys, "_block"])
    if op == "sum":
        res = F.when(F.col("_within").isNull() & F.col("_carry").isNull(), F.lit(None)) \
            .otherwise(F.coalesce("_carry", F.lit(0)) + F.coalesce("_within", F.lit(0)))
    elif op == "min":
        res = F.least("_carry", "_within")
    else:
        res = F.greatest("_carry", "_within")
    return b.withColumn(out, res).drop("_block", "_value", "_within", "_carry")
