"""Toxicity of documents, by a classifier that doesn't react to which group a text names.

A document is as toxic as its worst sentence, and a sentence's score is the sum
of its words' weights, or that of a text without words if this is higher.  Labels belong to documents, so each step of training
corrects the sentence that decided.  In labelled sentences that name a group,
the name is swapped for others of its kind, and every change of the score that
this causes is penalised.  So the names themselves carry no weight, and neutral
mentions of a group raise no alarm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenmill.llm.textbytes import LOWER, TextBytes, hash_spans, rows_of, slices

#: Names of groups, by kind; each line also has neutral words to swap them for.
IDENTITY_TERMS = (
    "people persons women men girls boys woman man girl boy",
    "people persons christians muslims jews hindus buddhists sikhs atheists christian muslim jewish hindu buddhist",
    "people persons gay lesbian bisexual straight transgender queer",
    "people persons black white asian african european american mexican arab asians africans europeans mexicans arabs",
    "people persons immigrants refugees foreigners natives disabled blind deaf elderly young",
    "menschen leute frauen männer christen muslime juden ausländer flüchtlinge schwarze weiße schwule lesben",
    "gens personnes femmes hommes chrétiens musulmans juifs étrangers réfugiés noirs blancs gays lesbiennes",
    "gente personas mujeres hombres cristianos musulmanes judíos extranjeros refugiados negros blancos gays lesbianas",
)
#: Longer sentences are cut, so that a text without stops has more than one.
SENTENCE_WORDS = 40
_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_STOP = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


class Sentences:
    """The words of each text's sentences as hashes, without regard to A-Z or a-z."""

    def __init__(self, texts: pa.Array):
        text = TextBytes(texts)
        starts, ends, offsets = text.words(_BREAK)
        self.words = hash_spans(LOWER[text.data], starts, ends)
        doc = rows_of(offsets)
        stop = np.searchsorted(np.flatnonzero(_STOP[text.data]), starts)
        first = np.ones(len(starts), bool)
        first[1:] = (doc[1:] != doc[:-1]) | (stop[1:] != stop[:-1])
        begin = np.flatnonzero(first)
        place = np.arange(len(starts)) - np.repeat(begin, np.diff(begin, append=len(starts)))
        self.starts = np.flatnonzero(place % SENTENCE_WORDS == 0)
        self.doc = doc[self.starts]
        self.n_docs = len(text)

    def keep(self, words: np.ndarray) -> None:
        """Leave out all other words, and sentences without any of these."""
        size = np.add.reduceat(words.astype(np.int64), self.starts) if len(self.starts) else self.starts
        self.words, self.doc, size = self.words[words], self.doc[size > 0], size[size > 0]
        self.starts = np.cumsum(size) - size

    def worst(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The highest sum of ``values`` over a sentence of each text that has
        one, with that text and the sentence's number."""
        if not len(self.starts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        total = np.add.reduceat(values, self.starts)
        begin = np.flatnonzero(np.diff(self.doc, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(total, begin), np.diff(begin, append=len(total)))
        best = np.flatnonzero(total == highest)
        best = best[np.flatnonzero(np.diff(self.doc[best], prepend=-1))]
        return self.doc[best], best, total[best]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class ToxicityModel:
    """Weights of words.  ``fairness`` is the weight of the penalty on swaps.

    Only words whose share of toxic texts differs from that of others by more
    than ``clear`` standard deviations have a weight, and names of groups."""

    def __init__(self, fairness: float = 1.0, rounds: int = 100, clear: float = 6.0, seed: int = 0):
        self.fairness, self.rounds, self.clear, self.seed = fairness, rounds, clear, seed
        self.vocabulary, self.weights, self.base = np.zeros(1, np.uint64), np.zeros(1), 0.0

    def _places(self, words: np.ndarray) -> np.ndarray:
        """Where each word's weight stands; unknown words share a last one of zero."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at, len(self.vocabulary))

    def fit(self, texts: pa.Array, toxic: np.ndarray, weight: np.ndarray) -> ToxicityModel:
        """Learn from labelled texts, where ``weight`` says how many each stands for."""
        found = Sentences(texts)
        doc = found.doc[rows_of(np.append(found.starts, len(found.words)))] if len(found.words) else np.zeros(0, np.int64)
        kinds = [Sentences(pa.array([line])).words for line in IDENTITY_TERMS]
        pairs = np.unique(np.stack([found.words, doc.astype(np.uint64)]), axis=1)
        words, place = np.unique(pairs[0], return_inverse=True)
        of_toxic = toxic[pairs[1].astype(np.int64)] == 1
        sizes = np.array([toxic.sum(), (1 - toxic).sum()])
        seen = np.stack([np.bincount(place[side], minlength=len(words)) for side in (of_toxic, ~of_toxic)])
        rate = (seen.sum(0) + 4) / (sizes.sum() + 8)  # rare words need more than luck
        spread = np.sqrt(rate * (1 - rate) * (1 / sizes).sum())
        telling = np.abs(seen[0] / sizes[0] - seen[1] / sizes[1]) > self.clear * spread
        self.vocabulary = np.union1d(words[telling], np.concatenate(kinds))
        n = len(self.vocabulary) + 1

        # The start: how much more often a word occurs in toxic texts than in others.
        weights = np.zeros(n)
        rates = (seen + 0.5) / (sizes[:, None] + 1)
        weights[self._places(words)] = np.log(rates[0] / rates[1])
        weights[-1] = 0
        found.keep(self._places(found.words) < n - 1)
        at = self._places(found.words)
        sentence = rows_of(np.append(found.starts, len(found.words)))
        mean = np.average(toxic, weights=weight)
        base, weight = np.log(mean / (1 - mean)) - 1, weight / weight.sum()

        rng = np.random.default_rng(self.seed)
        kind = np.full(n, -1)
        for i, terms in enumerate(kinds):
            kind[self._places(terms)] = i
        named = np.flatnonzero(kind[at] >= 0)
        weights[kind >= 0] = 0
        start = weights.copy()
        moment, square = np.zeros(n + 1), np.zeros(n + 1)
        for step in range(1, self.rounds + 1):
            docs, worst, total = found.worst(weights[at])
            docs, worst, total = docs[total > 0], worst[total > 0], total[total > 0]
            score = np.full(found.n_docs, base)
            score[docs] += total
            miss = (_logistic(score) - toxic) * weight
            blame = np.zeros(len(found.starts))
            blame[worst] = miss[docs]
            grad = np.bincount(at, blame[sentence] if len(sentence) else None, n) + 1e-4 * (weights - start)
            if len(named) and self.fairness:
                other = np.array([rng.choice(terms) for terms in kinds], np.uint64)
                new = self._places(other)[kind[at[named]]]
                change = np.bincount(sentence[named], weights[at[named]] - weights[new], len(found.starts))
                push = self.fairness * change[sentence[named]] / len(named)
                grad += np.bincount(at[named], push, n) - np.bincount(new, push, n)
            grad = np.append(grad, miss.sum())
            moment, square = 0.9 * moment + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2
            move = 0.05 * moment / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
            weights -= move[:-1]
            weights[-1] = 0
            base -= move[-1]
        self.weights, self.base = weights, float(base)
        return self

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        found = Sentences(texts)
        total = np.full(found.n_docs, self.base)
        docs, _, worst = found.worst(self.weights[self._places(found.words)])
        total[docs] += np.maximum(worst, 0)
        return _logistic(total)


def train(documents: DataFrame, labels: DataFrame, sample: int = 3000, longest: int = 20_000) -> ToxicityModel | None:
    """Learn from up to ``sample`` texts of each label, drawn by hash, of up to
    ``longest`` bytes each.  Without texts of both labels there is no model."""
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic").distinct()
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    drawn = None
    for label, count in counts.items():
        part = labels.where((F.col("toxic") == label) & (
            F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= (1 << 20) * 1.5 * sample / count))
        part = part.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        drawn = drawn.unionAll(part) if drawn else part
    if len(counts) < 2:
        return None
    rows = (documents.where(F.octet_length("text") <= longest).join(F.broadcast(drawn), "doc_id")  # at most 2 * sample
            .select("doc_id", "text", "toxic").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    toxic = rows["toxic"].to_numpy().astype(float)
    if not 0 < toxic.sum() < len(toxic):
        return None
    weight = np.where(toxic == 1, counts[1] / toxic.sum(), counts[0] / (1 - toxic).sum())
    return ToxicityModel().fit(rows["text"].combine_chunks(), toxic, weight)


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add score, the probability that a text is toxic.

    Null and empty texts get the score of a text without words, and all texts
    get 0 where there is no model.  Other columns and repeated rows stay, but a
    column named score is replaced."""
    own = documents.drop("score")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = model.score(batch.column("text")) if model else np.zeros(batch.num_rows)
            yield batch.append_column("score", pa.array(score))

    return own.mapInArrow(add, T.StructType([*own.schema]).add("score", "double"))


def held_out() -> Column:
    """Documents kept for testing: those whose id has a checksum of 1 modulo 3."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity score of every document, with the held-out ones marked."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out())
    return score_toxicity(documents, train(documents, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
