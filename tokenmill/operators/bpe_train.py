"""Byte-level BPE training in few passes over the distinct pre-tokens.

The distinct pre-tokens are kept as symbol ids with their counts in a written
table.  Pairs are merged by (count desc, left id asc, right id asc).  A pair
that a merge creates always ranks below the pair that stood at the same place
before: it has no more occurrences, and on a tie its ids are larger.  So pairs
below some place in the ranking play no part in any merge above it.

Each round takes the first pairs of the ranking and cuts the words at all
others.  What is left are short chains, many of them alike, and they are all it
takes to learn the merges down to the last of these pairs, one at a time and
with exact counts.  Fewer pairs are taken until the distinct chains fit a fixed
size, so the driver's memory doesn't grow with the corpus.  Then the words are
merged, the table is written anew, and the next round goes on from there.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmill.session import scratch_root

#: Symbols in the distinct chains that one round learns from.
CHAIN_SYMBOLS = 1_500_000
WORDS = "ids array<int>, n long"
_WORDS = pa.schema([("ids", pa.list_(pa.int32())), ("n", pa.int64())])
_NEVER = 1 << 31


def merge_pair(ids: list[int], left: int, right: int, new_id: int) -> list[int]:
    """Replace each occurrence of a pair, leftmost first."""
    out, i, n = [], 0, len(ids)
    while i < n:
        if ids[i] == left and i + 1 < n and ids[i + 1] == right:
            out.append(new_id)
            i += 2
        else:
            out.append(ids[i])
            i += 1
    return out


def apply_merges(ids: list[int], learned: dict[tuple[int, int], int]) -> list[int]:
    """Merge a word's pairs in the order in which they were learned."""
    while len(ids) > 1:
        new_id, left, right = min(zip(map(learned.get, zip(ids, ids[1:]), repeat(_NEVER)), ids, ids[1:]))
        if new_id == _NEVER:
            break
        ids = merge_pair(ids, left, right, new_id)
    return ids


def cut(ids: list[int], pairs: set[tuple[int, int]]) -> Iterator[list[int]]:
    """The stretches of a word in which all adjacent pairs are in ``pairs``."""
    start = 0
    for i, pair in enumerate(zip(ids, ids[1:]), start=1):
        if pair not in pairs:
            if i - start > 1:
                yield ids[start:i]
            start = i
    if len(ids) - start > 1:
        yield ids[start:]


def learn_merges(chains: Iterable[tuple[list[int], int]], last: tuple[int, int, int], n_merges: int,
                 first_id: int) -> list[tuple[int, int, int, int]]:
    """Merge the best pair, one at a time, down to the place ``last`` =
    (-count, left, right) in the ranking.

    Returns [(new_id, left_id, right_id, count)]."""
    words, weights = map(list, zip(*chains))
    counts, places = defaultdict(int), defaultdict(set)
    for w, ids in enumerate(words):
        for pair in zip(ids, ids[1:]):
            counts[pair] += weights[w]
            places[pair].add(w)
    queue = [(-n, *pair) for pair, n in counts.items()]
    heapq.heapify(queue)
    merges = []
    while queue and queue[0] <= last and len(merges) < n_merges:
        n, left, right = heapq.heappop(queue)
        now = counts[left, right]
        if now != -n:
            # Once queued, a pair can only lose occurrences.
            if now:
                heapq.heappush(queue, (-now, left, right))
            continue
        new_id, created = first_id + len(merges), set()
        merges.append((new_id, left, right, now))
        for w in places.pop((left, right)):
            before, weight = words[w], weights[w]
            after = words[w] = merge_pair(before, left, right, new_id)
            if len(after) == len(before):
                continue
            for pair in zip(before, before[1:]):
                counts[pair] -= weight
            for pair in zip(after, after[1:]):
                counts[pair] += weight
                if new_id in pair:
                    places[pair].add(w)
                    created.add(pair)
        for pair in created:
            heapq.heappush(queue, (-counts[pair], *pair))
    return merges


def _rewritten(words: DataFrame, change: Callable[[list[int]], Iterable[list[int]]]) -> DataFrame:
    """Replace each word by those made of it that still have a pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(ids, n) for word, n in zip(*(c.to_pylist() for c in batch.columns))
                    for ids in change(word) if len(ids) > 1]
            yield pa.RecordBatch.from_pydict({"ids": [r[0] for r in rows], "n": [r[1] for r in rows]}, schema=_WORDS)

    return words.mapInArrow(run, WORDS)


def ranked_pairs(words: DataFrame) -> DataFrame:
    """All adjacent pairs, best first; each task sums its own before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for ids, n in zip(*(c.to_pylist() for c in batch.columns)):
                for pair in zip(ids, ids[1:]):
                    counts[pair] += n
        yield pa.RecordBatch.from_pydict({
            "left": pa.array([a for a, _ in counts], pa.int32()), "right": pa.array([b for _, b in counts], pa.int32()),
            "n": pa.array(counts.values(), pa.int64())})

    return (words.mapInArrow(run, "left int, right int, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "left", "right"))


def train_bpe(pretoken_counts: DataFrame, n_merges: int, candidates: int = 1 << 16,
              chain_symbols: int = CHAIN_SYMBOLS) -> list[tuple[int, int, int, int]]:
    """Learn ``n_merges`` merges from (pretoken, n), or as many as there are.

    candidates: pairs that a round takes from the ranking at most.
    chain_symbols: symbols that reach the driver in a round at most, unless
        the chains of the best pair alone have more.
    Returns [(new_id, left_id, right_id, count)] in merge order, ids from 256.
    """
    spark = pretoken_counts.sparkSession
    scratch_root(spark)
    # Dealt out by hand: the table is small enough that adaptive execution
    # would leave all the Python work to one task.
    words = (pretoken_counts.select(F.col("pretoken").cast("binary").alias("ids"), "n")
             .where(F.length("ids") > 1).repartition(max(spark.sparkContext.defaultParallelism, 1), "ids"))
    words = _rewritten(words, lambda piece: [list(piece)]).checkpoint()
    merges: list[tuple[int, int, int, int]] = []
    while len(merges) < n_merges:
        top = [(-r.n, r.left, r.right) for r in ranked_pairs(words).limit(candidates).collect()]
        if not top:
            break
        chains = words
        while True:
            taken = {pair[1:] for pair in top}
            chains = (_rewritten(chains, lambda ids, taken=taken: cut(ids, taken))
                      .groupBy("ids").agg(F.sum("n").alias("n")).checkpoint())
            if len(top) == 1 or chains.agg(F.sum(F.size("ids"))).first()[0] <= chain_symbols:
                break
            top = top[:len(top) // 2]
        table = chains.toArrow()
        new = learn_merges(zip(*(c.to_pylist() for c in table.columns)), top[-1], n_merges - len(merges),
                           256 + len(merges))
        merges += new
        if len(merges) < n_merges:
            learned = {(left, right): new_id for new_id, left, right, _ in new}
            words = _rewritten(words, lambda ids, learned=learned: [apply_merges(ids, learned)]).checkpoint()
    return merges
