"""Mixing sources to target weights along a training run.

Each source has a weight schedule over the run, a line from its start to its
end weight.  Integrated, it says how many of the source's words are due by any
point of the run.  Inverting that gives each document its training position,
and a range sort by position gives the training order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenmill.operators.ordering import running_aggregate

WORD = r"[^\x20\x09-\x0D]+"


def with_sizes(documents: DataFrame) -> DataFrame:
    """Add size: the words in each text, runs without ASCII white space."""
    return documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    sizes: source and source_size.  Sources in code point order, null last,
    take the weights in turn and share ``share`` times all words.  No target
    is above ``most`` times its source; what is over goes to the others by
    weight.  That fixes one rate: each target is weight times rate, or the
    source's limit.  The rate is the highest that any number of sources at
    their limit leaves to the rest.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(in_order) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    rate = ((share * F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            / F.sum("weight").over(after))
    return (sizes.withColumn("place", place).withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("rate", rate).withColumn("rate", F.max("rate").over(everywhere))
            .withColumn("target", F.least("limit", F.col("weight") * F.col("rate")))
            .select("source", "source_size", "place", "target"))


def training_positions(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                       most: float = 2.0, slopes: Sequence[float] = (-0.5, 0.0, 0.5), seed: int = 17) -> DataFrame:
    """Give each document its positions in a run that mixes sources to targets.

    ``documents`` have doc_id, source and size (see with_sizes()); other
    columns are passed on.

    ``share`` is the length of the run in corpus sizes (words), ``most`` the
    highest number of passes over a source.  ``slopes`` are taken in turn like
    the weights: a source's weight goes from 1 - slope to 1 + slope times its
    average over the run, so -0.5 comes early and 0.5 late.

    Adds source_size, target and positions: an array of points
    between 0 and 1, one for each time the document is read, empty if it is
    left out.  Documents of a source come in an order fixed by ``seed``, and
    the last pass ends at the document nearest to the target.  A null source is
    a source of its own.  Texts without words are never taken.
    """
    own = [c for c in documents.columns if c not in ("size", "source_size", "target", "positions")]
    rows = documents.select(*own, "size", F.xxhash64("doc_id", F.lit(seed)).alias("_order"))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    slope = F.element_at(F.array(*[F.lit(float(s)) for s in slopes]), (F.col("place") % len(slopes) + 1).cast("int"))
    ranked = running_aggregate(rows.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))),
                               F.col("size"), "sum", ["_order", "doc_id", "size"],
                               F.shiftright("_order", 52), ["_source"], out="_end")
    joined = ranked.join(targets.withColumn("slope", slope).withColumnRenamed("source", "_of"),
                         F.col("source").eqNullSafe(F.col("_of")))
    middle = F.col("_end") - F.col("size") / 2
    passes = F.transform(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1)),
                         lambda p: (p * F.col("source_size") + middle) / F.col("target"))
    due = F.when((F.col("size") > 0) & (F.col("target") > 0), F.filter(passes, lambda x: x < 1)) \
        .otherwise(F.array().cast("array<double>"))
    # Words due by point t: target * (t + slope * (t * t - t)).  This is its inverse.
    rise = 1 - F.col("slope")
    positions = F.transform(due, lambda c: F.when(F.col("slope") == 0, c).otherwise(
        (F.sqrt(rise * rise + 4 * F.col("slope") * c) - rise) / (2 * F.col("slope"))))
    return joined.select(*own, "size", "source_size", "target", positions.alias("positions"))


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """The documents of a training run in order: left out, once or repeated.

    Returns the columns of ``documents``; for the options see
    training_positions().
    """
    # The rows travel as one column, so no name of theirs can clash.
    rows = with_sizes(documents.select("doc_id", "source", "text", F.struct("*").alias("row"))).drop("text")
    return (training_positions(rows, **options).select("row", "doc_id", F.explode("positions").alias("at"))
            .orderBy("at", "doc_id").select("row.*"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the words that the mix takes, ordered by first use in training."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    sizes = with_sizes(documents).select("doc_id", "source", "size").checkpoint()
    return (training_positions(sizes).withColumn("first_position", F.get("positions", F.lit(0)))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.size("positions")).alias("taken"), "first_position")
            .orderBy(F.col("first_position").asc_nulls_last(), "doc_id"))
