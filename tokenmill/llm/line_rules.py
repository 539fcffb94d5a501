"""Keeping documents by how much of them is content, line by line.

A linear-chain conditional random field labels each line as content or
boilerplate, from the line itself and from its neighbours.  Viterbi decoding
gives the best labels of a whole document, and the share of its characters in
content lines decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenmill.llm.linestats import LETTER, SHOUT, SYMBOL, UPPER, Lines
from tokenmill.llm.textbytes import TextBytes, slices

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def line_features(lines: Lines) -> np.ndarray:
    data = lines.text.data
    size = np.maximum(lines.per_line(data != 32), 1)
    words = np.maximum(lines.last_word - lines.first_word, 1)
    symbols, capitals, shouts = (lines.per_line(kind[data]) / size for kind in (SYMBOL, UPPER, SHOUT))
    repeated = lines.words_per_line(lines.repeated_word) / words
    return np.column_stack([np.ones(len(size)), symbols > 0.05, symbols > 0.15, capitals > 0.3, shouts > 0.05,
                            repeated > 0.3, repeated > 0.7, lines.repeated_line, words < 4, words > 12,
                            lines.per_line(LETTER[data] | (data >= 128)) / size < 0.6]).astype(float)


class LineChain:
    """Scores for a line being content, and for each pair of neighbours."""

    def __init__(self):
        self.weights, self.moves = np.zeros(11), np.zeros((2, 2))

    def _states(self, x: np.ndarray) -> np.ndarray:
        score = x @ self.weights
        return np.column_stack([np.zeros(len(score)), score])

    @staticmethod
    def _steps(offsets: np.ndarray) -> Iterator[np.ndarray]:
        """The n-th lines of all documents that have one, for n = 0, 1, ..."""
        size = np.diff(offsets)
        order = np.argsort(-size, kind="stable")
        ascending = np.sort(size)
        for n in range(int(size.max(initial=0))):
            yield offsets[order[:len(size) - np.searchsorted(ascending, n, "right")]] + n

    def decode(self, x: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The most likely labels: True for content."""
        best, origin, out = self._states(x), np.zeros((len(x), 2), np.int64), np.zeros(len(x), np.int64)
        steps = list(self._steps(offsets))
        for rows in steps[1:]:
            options = best[rows - 1][:, :, None] + self.moves
            origin[rows] = options.argmax(1)
            best[rows] += options.max(1)
        for n in range(len(steps) - 1, -1, -1):
            rows = steps[n]
            on = len(steps[n + 1]) if n + 1 < len(steps) else 0
            out[rows[on:]] = best[rows[on:]].argmax(1)
            out[rows[:on]] = origin[rows[:on] + 1, out[rows[:on] + 1]]
        return out.astype(bool)

    def fit(self, x: np.ndarray, offsets: np.ndarray, labels: np.ndarray, rounds: int = 120,
            rate: float = 0.5) -> LineChain:
        """Climb the likelihood of the labels; expectations by forward-backward."""
        steps = list(self._steps(offsets))
        inner = np.setdiff1d(np.arange(len(x)), offsets)
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[inner - 1], labels[inner]), 1)
        for _ in range(rounds):
            state, moves = np.exp(np.clip(self._states(x), -30, 30)), np.exp(self.moves)
            forward, backward = state.copy(), np.ones_like(state)
            for n, rows in enumerate(steps):
                if n:
                    forward[rows] *= forward[rows - 1] @ moves
                forward[rows] /= forward[rows].sum(1, keepdims=True)
            for rows in reversed(steps[1:]):
                back = (state[rows] * backward[rows]) @ moves.T
                backward[rows - 1] = back / back.sum(1, keepdims=True)
            chance = forward * backward
            chance /= chance.sum(1, keepdims=True)
            both = forward[inner - 1][:, :, None] * moves * (state[inner] * backward[inner])[:, None, :]
            both /= both.sum((1, 2), keepdims=True)
            self.weights += rate * (x.T @ (labels - chance[:, 1]) / len(x) * 4 - 0.001 * self.weights)
            self.moves += rate * ((seen - both.sum(0)) / max(len(inner), 1) - 0.001 * self.moves)
        return self


def _offsets(lines: Lines) -> np.ndarray:
    return np.searchsorted(lines.line_doc, np.arange(len(lines.text) + 1))


def train(documents: DataFrame, labels: DataFrame, sample: int = 3000) -> LineChain | None:
    """Learn from at most ``sample`` labelled documents, drawn by hash.

    Labels are per document: all lines of a document of good quality count as
    content, and all of a poor one as boilerplate."""
    chosen = labels.where("quality IS NOT NULL").select("doc_id", "quality") \
        .orderBy("quality", F.xxhash64("doc_id"), "doc_id")
    few = chosen.where("quality = 0").limit(sample // 2).union(chosen.where("quality = 1").limit(sample // 2))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = Lines(TextBytes(batch.column("text")))
            x, cuts = line_features(lines), _offsets(lines)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "quality": batch.column("quality").cast(pa.int32()),
                "lines": [x[a:b].astype(np.float32).tobytes() for a, b in zip(cuts, cuts[1:])]})

    rows = (documents.select("doc_id", "text").join(few, "doc_id")
            .mapInArrow(measure, "doc_id long, quality int, lines binary").orderBy("doc_id", "lines").toPandas())
    data = [np.frombuffer(x, np.float32).reshape(-1, 11) for x in rows["lines"]]
    size = np.array([len(x) for x in data], int)
    if not size.sum():
        return None
    return LineChain().fit(np.concatenate(data).astype(float), np.concatenate([[0], np.cumsum(size)]),
                           np.repeat(rows["quality"].to_numpy(int), size))


def judge(documents: DataFrame, model: LineChain | None, least_content: float = 0.5) -> DataFrame:
    """Add counts, content_share, base_failed and kept to every document.

    n_words, word_chars (code points in words), n_symbols (``#*$%&|<>``),
    n_dup_lines (lines equal to an earlier one) and n_repeat_words (words in
    three-word windows that occur twice) come from the whole text.  base_failed:
    under 50 words, or over half of them repeated.  Other texts are kept if
    ``least_content`` of their characters lie in content lines.  A null or
    empty text has zeros and fails.  Without a model every line is content.
    Returns doc_id and these columns.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = TextBytes(batch.column("text"))
            lines = Lines(text)
            content = (model.decode(line_features(lines), _offsets(lines)) if model
                       else np.ones(len(lines.line_doc), bool))
            size = lines.end - lines.begin
            share = (lines.per_document(size * content, lines.line_doc)
                     / np.maximum(lines.per_document(size, lines.line_doc), 1))
            counts = (lines.n_words, lines.word_chars(), lines.per_document(SYMBOL[text.data]),
                      lines.per_document(lines.later_line, lines.line_doc),
                      lines.per_document(lines.repeated_word, lines.word_doc))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **dict(zip(COUNTS, counts)),
                                              "content_share": share})

    rated = documents.select("doc_id", "text").mapInArrow(
        rate, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, content_share double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rated.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= least_content))


def documents_passing_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line and word counts of every document, and whether it is kept."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return judge(documents, train(documents, spark.read.parquet(f"{base_dir}/labels.parquet")))
