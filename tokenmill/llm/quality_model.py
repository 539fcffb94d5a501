"""Document quality by a generalised additive model with pairwise interactions.

Each feature of a text falls into a bin, and each bin adds its amount to the
score.  The tables of amounts are learned by boosting: feature after feature,
round after round, a tree of one or two splits is fitted to what is still
unexplained and added to the feature's table.  Then the pairs of features that
explain most of the rest get two-way tables.  Scoring is a sum of look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenmill.llm.langid import held_out
from tokenmill.llm.linestats import DIGIT, LETTER, MARK, SHOUT, SYMBOL, UPPER, Lines, repeats
from tokenmill.llm.textbytes import TextBytes, slices

FEATURES = ("words", "word_length", "symbols", "capitals", "digits", "marks", "shouts", "repeated_windows",
            "distinct_words", "doubled_words", "repeated_lines", "line_words", "wide")


def features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text, from the whole text; an empty one has zeros."""
    text = TextBytes(texts)
    lines = Lines(text)
    words, chars = lines.n_words, np.maximum(lines.word_chars(), 1)

    def share(kind, of=chars):
        return lines.per_document(kind[text.data]) / of

    some = np.maximum(words, 1)
    doubled = np.zeros(len(lines.words), bool)
    doubled[1:] = (lines.words[1:] == lines.words[:-1]) & (lines.word_doc[1:] == lines.word_doc[:-1])
    later = repeats(lines.words, lines.word_doc)[1]
    n_lines = np.maximum(np.bincount(lines.line_doc, minlength=len(text)), 1)
    return np.column_stack([
        np.log1p(words), chars / some, share(SYMBOL), share(UPPER), share(DIGIT), share(MARK), share(SHOUT),
        lines.per_document(lines.repeated_word, lines.word_doc) / some,
        1 - lines.per_document(later, lines.word_doc) / some, lines.per_document(doubled, lines.word_doc) / some,
        lines.per_document(lines.later_line, lines.line_doc) / n_lines, words / n_lines,
        lines.per_document(text.data >= 128) / chars]) if len(text) else np.zeros((0, len(FEATURES)))


class AdditiveModel:
    """Look-up tables for binned features and for some pairs of them."""

    def __init__(self, bins: int = 32, coarse: int = 8, rounds: int = 150, pairs: int = 6, rate: float = 0.15):
        self.bins, self.coarse, self.rounds, self.n_pairs, self.rate = bins, coarse, rounds, pairs, rate

    def _bin(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(edges, col, "right") for edges, col in zip(self.edges, x.T)])

    def _tree(self, grad: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
        """The best steps over ordered bins: a split, then one more on either side."""
        bounds = [0, len(grad)]
        g, w = np.concatenate([[0], np.cumsum(grad)]), np.concatenate([[0], np.cumsum(weight)]) + 1e-9

        def value(a, b):
            return (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1)

        for _ in range(leaves - 1):
            options = [(value(a, m) + value(m, b) - value(a, b), m) for a, b in zip(bounds, bounds[1:])
                       for m in range(a + 1, b)]
            gain, cut = max(options, default=(0, 0))
            if gain <= 1e-9:
                break
            bounds = sorted([*bounds, cut])
        out = np.zeros(len(grad))
        for a, b in zip(bounds, bounds[1:]):
            out[a:b] = (g[b] - g[a]) / (w[b] - w[a] + 1)
        return out

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        self.edges = [np.unique(np.quantile(col, np.linspace(0, 1, self.bins + 1)[1:-1])) for col in x.T]
        binned = self._bin(x)
        mean = np.clip(y.mean(), 0.001, 0.999)
        self.base = float(np.log(mean / (1 - mean)))
        self.tables = np.zeros((x.shape[1], self.bins))
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables = np.zeros((0, self.coarse ** 2))
        score = np.full(len(y), self.base)

        def residual():
            p = 1 / (1 + np.exp(-score))
            return y - p, p * (1 - p)

        for _ in range(self.rounds):
            for f in range(x.shape[1]):
                grad, weight = residual()
                step = self.rate * self._tree(np.bincount(binned[:, f], grad, self.bins),
                                              np.bincount(binned[:, f], weight, self.bins))
                self.tables[f] += step
                score += step[binned[:, f]]
        grad, weight = residual()

        def cells(a, b):
            return self._cell(binned, a, b)

        def gain(pair):
            g, w = (np.bincount(cells(*pair), v, self.coarse ** 2) for v in (grad, weight))
            return (g * g / (w + 1)).sum()

        self.pairs = sorted(combinations(range(x.shape[1]), 2), key=gain, reverse=True)[:self.n_pairs]
        self.pair_tables = np.zeros((len(self.pairs), self.coarse ** 2))
        for _ in range(self.rounds // 3):
            for table, pair in zip(self.pair_tables, self.pairs):
                grad, weight = residual()
                at = cells(*pair)
                g, w = (np.bincount(at, v, self.coarse ** 2).reshape(self.coarse, -1) for v in (grad, weight))
                split = [self._tree(g[rows].sum(0), w[rows].sum(0), 2) for rows in
                         (slice(0, self.coarse // 2), slice(self.coarse // 2, None))]
                step = self.rate * np.repeat(split, self.coarse // 2, axis=0).ravel()
                table += step
                score += step[at]
        return self

    def _cell(self, binned: np.ndarray, a: int, b: int) -> np.ndarray:
        return binned[:, a] * self.coarse // self.bins * self.coarse + binned[:, b] * self.coarse // self.bins

    def score(self, x: np.ndarray) -> np.ndarray:
        binned = self._bin(x)
        total = self.base + self.tables[np.arange(x.shape[1]), binned].sum(1)
        for table, (a, b) in zip(self.pair_tables, self.pairs):
            total += table[self._cell(binned, a, b)]
        return 1 / (1 + np.exp(-total))


def with_features(documents: DataFrame) -> DataFrame:
    """Replace text by its features, as an array of doubles."""
    own = documents.drop("features")
    rest = [c for c in own.columns if c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.select(rest).append_column("features", pa.array(list(features(batch.column("text"))),
                                                                        pa.list_(pa.float64())))

    return own.mapInArrow(measure, T.StructType([
        *own.drop("text").schema, T.StructField("features", T.ArrayType(T.DoubleType()))]))


def train(measured: DataFrame, labels: DataFrame, sample: int = 20_000) -> AdditiveModel | None:
    """Learn quality (0 or 1) from at most ``sample`` labelled rows, drawn by hash."""
    rows = (measured.join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("features", "quality").toPandas())
    if rows.empty:
        return None
    return AdditiveModel().fit(np.stack(rows["features"]), rows["quality"].to_numpy(float))


def score_quality(measured: DataFrame, model: AdditiveModel | None) -> DataFrame:
    """Replace features by score, the probability of good quality (0.5 without a model)."""
    own = measured.drop("score")
    rest = [c for c in own.columns if c != "features"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, len(FEATURES))
            score = model.score(x) if model else np.full(len(x), 0.5)
            yield batch.select(rest).append_column("score", pa.array(score))

    return own.mapInArrow(add, T.StructType([*own.drop("features").schema, T.StructField("score", T.DoubleType())]))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, with the held-out ones marked."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    measured = with_features(documents).checkpoint()
    model = train(measured.where(~held_out()), spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score_quality(measured, model).select("doc_id", held_out().alias("held_out"), "score",
                                                 (F.col("score") >= 0.7).cast("int").alias("predicted"))
