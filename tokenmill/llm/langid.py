"""Language identification by a recurrent network over bytes.

Two gated recurrent layers, one per direction, read the bytes of each word and
label every position with language probabilities.  A document's probabilities
are the mean over all its positions.  As the state starts anew at each word,
equal words have equal labels, and a task runs the network once per distinct
word of a slice however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenmill.llm.textbytes import LOWER, TextBytes, hash_spans, slices

#: Longer words are read in parts of so many bytes.
WORD_BYTES = 24
UNDETERMINED = "und"

#: Words end at every ASCII character that isn't a letter.
_BREAKS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in four, by the CRC-32 of its id, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def word_parts(text: TextBytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, sizes and documents of all words, cut into parts."""
    starts, ends, offsets = text.words(_BREAKS)
    doc = np.repeat(np.arange(len(text)), np.diff(offsets))
    parts = -(-(ends - starts) // WORD_BYTES)
    word = np.repeat(np.arange(len(starts)), parts)
    at = starts[word] + WORD_BYTES * (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts))
    return at, np.minimum(ends[word] - at, WORD_BYTES), doc[word]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class ByteGru:
    """A bidirectional gated recurrent network with a softmax at each byte."""

    def __init__(self, languages: list[str], hidden: int = 24, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden

        def draw(*shape):
            return (rng.normal(size=shape) / np.sqrt(hidden)).astype(np.float32)

        self.weights = {"out": draw(2 * hidden, len(languages)), "out_bias": np.zeros(len(languages), np.float32)}
        for way in "fb":
            self.weights |= {f"{way}_in": draw(256, 3 * hidden), f"{way}_state": draw(hidden, 3 * hidden)}

    def _read(self, way: str, data: np.ndarray, inside: np.ndarray, learning: bool = False) -> tuple[np.ndarray, list]:
        """Run one direction; returns the states and, for learning, what going back needs."""
        n, steps, size = len(data), data.shape[1], self.hidden
        w_in, w_state = self.weights[f"{way}_in"], self.weights[f"{way}_state"]
        state, states, kept = np.zeros((n, size), np.float32), np.zeros((n, steps, size), np.float32), []
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            x, s = w_in[data[:, t]], state @ w_state
            update, reset = np.split(_sigmoid(x[:, :2 * size] + s[:, :2 * size]), 2, axis=1)
            new = np.tanh(x[:, 2 * size:] + reset * s[:, 2 * size:])
            on = inside[:, t, None]
            if learning:
                kept.append((t, state, update, reset, new, s[:, 2 * size:], on))
            state = np.where(on, update * state + (1 - update) * new, state)
            states[:, t] = state
        return states, kept

    def label(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Language probabilities at each position, zero beyond a word's end."""
        inside = np.arange(data.shape[1]) < sizes[:, None]
        states = np.concatenate([self._read(way, data, inside)[0] for way in "fb"], axis=2)
        return self._softmax(states) * inside[:, :, None]

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        x = states @ self.weights["out"] + self.weights["out_bias"]
        x = np.exp(x - x.max(2, keepdims=True))
        return x / x.sum(2, keepdims=True)

    def gradients(self, data: np.ndarray, sizes: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over positions, back through time."""
        inside, size = np.arange(data.shape[1]) < sizes[:, None], self.hidden
        runs = {way: self._read(way, data, inside, learning=True) for way in "fb"}
        states = np.concatenate([runs[way][0] for way in "fb"], axis=2)
        error = self._softmax(states)
        error[np.arange(len(data)), :, target] -= 1
        error *= inside[:, :, None] / sizes.sum()
        grads = {k: np.zeros_like(w) for k, w in self.weights.items()}
        grads["out"] = np.einsum("nts,ntl->sl", states, error, optimize=True)
        grads["out_bias"] = error.sum((0, 1))
        back = error @ self.weights["out"].T
        for way, part in (("f", slice(0, size)), ("b", slice(size, None))):
            w_state, carried = self.weights[f"{way}_state"], np.zeros((len(data), size), np.float32)
            for t, before, update, reset, new, inner, on in reversed(runs[way][1]):
                total = back[:, t, part] + carried
                d_new = total * (1 - update) * (1 - new * new)
                d_update = total * (before - new) * update * (1 - update)
                d_reset = d_new * inner * reset * (1 - reset)
                d_x = np.concatenate([d_update, d_reset, d_new], axis=1) * on
                d_s = np.concatenate([d_update, d_reset, d_new * reset], axis=1) * on
                np.add.at(grads[f"{way}_in"], data[:, t], d_x)
                grads[f"{way}_state"] += before.T @ d_s
                carried = np.where(on, total * update + d_s @ w_state.T, total)
        return grads

    def fit(self, data: np.ndarray, sizes: np.ndarray, target: np.ndarray, epochs: int = 4, batch: int = 256,
            rate: float = 0.01, seed: int = 2) -> ByteGru:
        """Train by Adam; words of like length share a batch."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = np.lexsort((rng.random(len(data)), sizes))
            groups = [order[i:i + batch] for i in range(0, len(order), batch)]
            for g in rng.permutation(len(groups)):
                rows, step = groups[g], step + 1
                for k, grad in self.gradients(data[rows, :sizes[rows].max()], sizes[rows], target[rows]).items():
                    mean[k] += 0.1 * (grad - mean[k])
                    square[k] += 0.01 * (grad * grad - square[k])
                    self.weights[k] -= (rate * (mean[k] / (1 - 0.9 ** step))
                                        / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self


def _matrix(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Lower-cased bytes of each word part, filled up with zeros."""
    steps = np.arange(int(sizes.max(initial=1)))
    out = LOWER[data[np.minimum(starts[:, None] + steps, len(data) - 1)]]
    return np.where(steps < sizes[:, None], out, 0)


def train(documents: DataFrame, documents_per_language: int = 300, words_per_document: int = 40) -> ByteGru | None:
    """Learn from words of a bounded sample of the rows with a lang.

    Documents, and words within them, are drawn by hash from all of the text.
    Without labelled text there is no model."""
    labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(order)) \
        .where(F.col("n") <= documents_per_language).select("doc_id").distinct()

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = TextBytes(batch.column("text"))
            starts, sizes, doc = word_parts(text)
            draw = np.random.default_rng(len(text.data)).random(len(doc))
            order = np.lexsort((draw, doc))
            place = np.arange(len(doc)) - np.searchsorted(doc, doc)
            picked = order[place < words_per_document]
            yield pa.RecordBatch.from_pydict({
                "lang": batch.column("lang").take(pa.array(doc[picked])),
                "word": [text.data[a:a + n].tobytes() for a, n in zip(starts[picked], sizes[picked])]})

    sample = (labelled.join(chosen, "doc_id", "left_semi").select("text", "lang")
              .mapInArrow(words, "lang string, word binary").toPandas().sort_values(["lang", "word"]))
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    sizes = sample["word"].str.len().to_numpy()
    data = np.frombuffer(b"".join(sample["word"]), np.uint8)
    target = sample["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    return ByteGru(languages).fit(_matrix(data, np.cumsum(sizes) - sizes, sizes), sizes, target)


def predict(texts: pa.Array, model: ByteGru | None) -> tuple[list[str], np.ndarray]:
    """The language of each text and its mean probability.

    A text that is null or has no letter is ``und`` with score 0; so is every
    text where there is no model."""
    text = TextBytes(texts)
    starts, sizes, doc = word_parts(text)
    mass = np.zeros((len(text), len(model.languages) if model else 1))
    if model and len(starts):
        keys = hash_spans(LOWER[text.data], starts, starts + sizes)
        _, at, word = np.unique(keys, return_index=True, return_inverse=True)
        votes = np.zeros((len(at), mass.shape[1]))
        by_size = np.argsort(sizes[at], kind="stable")
        for i in range(0, len(at), 1024):
            rows = by_size[i:i + 1024]
            part = at[rows]
            votes[rows] = model.label(_matrix(text.data, starts[part], sizes[part]), sizes[part]).sum(1)
        for language in range(mass.shape[1]):
            mass[:, language] = np.bincount(doc, votes[word, language], len(text))
    best = mass.argmax(1)
    score = mass.max(1) / np.maximum(mass.sum(1), 1e-9)
    lettered = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool)
    lettered &= model is not None
    names = [model.languages[i] if ok else UNDETERMINED for i, ok in zip(best, lettered)]
    return names, np.where(lettered, np.minimum(score, 1), 0.0)


def identify(documents: DataFrame, model: ByteGru | None) -> DataFrame:
    """Add lang_pred and score, as predict() gives them.

    All other columns are kept; columns with these two names are replaced."""
    own = documents.drop("lang_pred", "score")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, score = predict(batch.column("text"), model)
            yield batch.append_column("lang_pred", pa.array(names, pa.string())).append_column("score", pa.array(score))

    return own.mapInArrow(add, T.StructType([
        *own.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def keep_identified(documents: DataFrame, least: float = 0.0) -> DataFrame:
    """Drop documents without a language, or with a score under ``least``.

    The model learns from the lang column of ``documents``, held-out ones
    left aside.  Where that leaves nothing to learn from, every text with a
    letter stays.  Returns the columns of ``documents``."""
    model = train(documents.where(~held_out()))
    if model is None:
        return documents.where(F.col("text").rlike(r"\p{L}"))

    @F.arrow_udf("boolean")
    def identified(texts: pa.Array) -> pa.Array:
        # Only this answer comes back from Python, not the texts.
        kept = [np.zeros(0, bool)]
        for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
            names, score = predict(part.column("text"), model)
            kept.append((np.array(names) != UNDETERMINED) & (score >= least))
        return pa.array(np.concatenate(kept))

    return documents.where(identified("text"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, with the held-out ones marked."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train(documents.where(~held_out()))
    return identify(documents.drop("lang"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
