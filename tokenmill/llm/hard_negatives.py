"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Each vector is cut in two halves, and each half belongs to the nearest centre
of its codebook; both codes together name the vector's cell.  The product of an
anchor's half with any half of a code is at most that with the centre plus the
anchor's length times the code's radius, so the sum of both bounds every score
in the cell.  A heap visits the cells from the highest bound down, and a search
ends once no cell that is left can change what was found.

Vectors are dealt to shards by cell, and travel once.  An anchor goes only to
the shards with a cell that can still matter to it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Codes of each half.  There are at most their square of cells.
CODES = 32
SHARD_ROWS = 16384
#: Vectors that the codebooks are fitted on.  They change the speed, never a result.
CODEBOOK_SAMPLE = 8192
LOWEST, HIGHEST = -(1 << 62), 1 << 62
WINDOWS = "array<struct<positive_id: bigint, positive_score: bigint, low: bigint, high: bigint>>"
FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def as_matrix(lists: pa.Array, dims: int) -> np.ndarray:
    """One row per list, filled up with zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), dims), np.int64)
    out[np.arange(dims) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


class Codebooks:
    """The centres of both halves, fitted by k-means."""

    def __init__(self, sample: np.ndarray, rounds: int = 8):
        self.cut = sample.shape[1] // 2
        self.centres = [self._fit(half, rounds) for half in self.halves(sample.astype(float))]

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[..., :self.cut], vectors[..., self.cut:]

    @staticmethod
    def _nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.argmin((centres ** 2).sum(1) - 2 * half @ centres.T, axis=1)

    def _fit(self, half: np.ndarray, rounds: int) -> np.ndarray:
        centres = half[np.unique(np.linspace(0, len(half) - 1, CODES).astype(int))]
        for _ in range(rounds):
            code = self._nearest(half, centres)
            size = np.bincount(code, minlength=len(centres))
            total = np.zeros_like(centres)
            np.add.at(total, code, half)
            centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
        return centres

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of both halves and their distances from the centres, a row each."""
        codes, gaps = [], []
        for half, centres in zip(self.halves(vectors.astype(float)), self.centres):
            codes.append(self._nearest(half, centres))
            gaps.append(np.linalg.norm(half - centres[codes[-1]], axis=1))
        return np.array(codes), np.array(gaps)

    def bounds(self, vector: np.ndarray, radii: list[np.ndarray]) -> list[np.ndarray]:
        """For each code of each half, what its product with ``vector`` can't exceed."""
        return [centres @ half + np.linalg.norm(half) * reach + 1e-9 * np.linalg.norm(half) * (
            np.linalg.norm(centres, axis=1) + reach) + 1e-6
            for half, centres, reach in zip(self.halves(vector.astype(float)), self.centres, radii)]


def by_falling_sum(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs (a[i] + b[j], i, j) from the highest sum down."""
    first, second = np.argsort(-a).tolist(), np.argsort(-b).tolist()
    a, b = a[first].tolist(), b[second].tolist()
    heap = [(-a[0] - b[0], 0, 0)] if a and b else []
    while heap:
        total, i, j = heapq.heappop(heap)
        yield -total, first[i], second[j]
        if j + 1 < len(b):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


class CellIndex:
    """The vectors of one shard by cell."""

    def __init__(self, books: Codebooks, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        codes, gaps = books.encode(vectors)
        order = np.lexsort((*vectors.T[::-1], labels, ids, codes[1], codes[0]))
        ids, labels, vectors, codes, gaps = ids[order], labels[order], vectors[order], codes[:, order], gaps[:, order]
        again = np.zeros(len(ids), bool)  # repeated rows count once
        again[1:] = (ids[1:] == ids[:-1]) & (labels[1:] == labels[:-1]) & (vectors[1:] == vectors[:-1]).all(1)
        self.books, self.ids, self.labels, codes = books, ids[~again], labels[~again], codes[:, ~again]
        vectors, gaps = vectors[~again], gaps[:, ~again]
        self.peak = float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
        self.whole, self.vectors = vectors, vectors.astype(float)
        self.radii = []
        for code, gap, centres in zip(codes, gaps, books.centres):
            reach = np.full(len(centres), -np.inf)
            np.maximum.at(reach, code, gap)
            self.radii.append(reach)
        cell = codes[0] * CODES + codes[1]
        starts = np.flatnonzero(np.diff(cell, prepend=-1))
        self.cells = dict(zip(cell[starts].tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(cell)])))

    def first_in_windows(self, anchor: dict, vector: np.ndarray, same: bool,
                         k: int) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        """For each window (low, high) of the anchor the ids and scores of the
        ``k`` best rows whose score lies in it, ties to the smaller id."""
        exact = self.peak * float(np.abs(vector).max(initial=0)) < 2 ** 53
        rows, query = (self.vectors, vector.astype(float)) if exact else (self.whole, vector)
        scores, places = np.zeros(len(rows), rows.dtype), np.zeros(len(rows), np.int64)
        windows = anchor["windows"]
        floors = [w["low"] for w in windows]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        least, seen, settled, step = min(floors), 0, 0, 256
        every = np.arange(len(rows))

        def settle() -> None:
            part = slice(settled, seen)
            at, score = places[part], scores[part].astype(np.int64)
            good = (score >= min(floors)) & ((self.labels[at] == anchor["label"]) == same) & (
                self.ids[at] != anchor["id"])
            ids, score = self.ids[at[good]], score[good]
            for n, window in enumerate(windows):
                inside = (score >= floors[n]) & (score <= window["high"])
                i, s = np.concatenate([best[n][0], ids[inside]]), np.concatenate([best[n][1], score[inside]])
                order = np.lexsort((i, -s))[:k]
                best[n] = i[order], s[order]
                if len(order) == k:
                    floors[n] = int(s[order[-1]])

        present = [np.flatnonzero(np.isfinite(r)) for r in self.radii]
        bounds = [b[p] for b, p in zip(self.books.bounds(vector, [np.maximum(r, 0) for r in self.radii]), present)]
        names = present[0].tolist(), present[1].tolist()
        for bound, i, j in by_falling_sum(*bounds):
            if bound < least:
                break
            cell = self.cells.get(names[0][i] * CODES + names[1][j])
            if cell:
                start, end = cell
                to = seen + end - start
                np.matmul(rows[start:end], query, out=scores[seen:to])
                places[seen:to] = every[start:end]
                seen = to
                if seen - settled >= step:
                    settle()
                    settled, step, least = seen, 2 * step, min(floors)
        settle()
        return zip(windows, *zip(*best))


def deal_cells(sizes: dict[int, int]) -> dict[int, tuple[int, int]]:
    """The first shard of each cell and the number of its shards: small cells
    share one, large ones are split."""
    dealt, used, room = {}, 0, 0
    for cell, rows in sorted(sizes.items()):
        parts = -(-rows // SHARD_ROWS)
        if rows > room:
            used, room = used + parts, SHARD_ROWS if parts == 1 else 0
        dealt[cell] = used - parts, parts
        room = max(0, room - rows)
    return dealt


def _search(books: Codebooks, dims: int, same: bool, k: int):
    """Answers the anchors of each shard, which follow its vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, index = None, [], None
        for batch in batches:
            at, asked = batch.column("shard").to_numpy(), batch.column("windows").is_valid().to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(at * 2 + asked, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(at)]):
                rows = batch.slice(start, end - start)
                if at[start] != shard:
                    shard, parts, index = at[start], [], None
                if not asked[start]:
                    parts.append((rows.column("id").to_numpy(), rows.column("label").to_numpy(),
                                  as_matrix(rows.column("vector"), dims)))
                    continue
                if parts:
                    index, parts = CellIndex(books, *map(np.concatenate, zip(*parts))), []
                if index is None:
                    continue
                out = []
                for anchor, vector in zip(rows.select(["id", "label", "windows"]).to_pylist(),
                                          as_matrix(rows.column("vector"), dims)):
                    for window, ids, scores in index.first_in_windows(anchor, vector, same, k):
                        out += [(anchor["id"], window["positive_id"], window["positive_score"], i, s)
                                for i, s in zip(ids.tolist(), scores.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] if out else
                                                 [pa.array([], pa.int64())] * 5,
                                                 ["anchor_id", "positive_id", "positive_score", "id", "score"])

    return run


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels
    whose score is ``least`` to ``most`` percent of the positive's.

    Both tables have id, label (long) and vector (array of long); scores are
    inner products.  An anchor's positives are the ``positives`` best other rows
    of its label, and up to ``negatives`` rows come back for each, ties to the
    smaller id.  Rows with a null label, vector or component take no part.  A
    shorter vector counts as filled up with zeros, repeated rows count once, and
    of anchors with the same id only the smallest row counts.  Returns
    anchor_id, positive_id, rank (from 1), negative_id and both scores.
    """
    def usable(df):
        return df.select("id", "label", "vector").where(
            "id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")

    vectors = usable(vectors)
    anchors = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    n, dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    dims = max(1, dims or 0, anchors.agg(F.max(F.size("vector"))).first()[0] or 0)
    drawn = (vectors.where(F.pmod(F.xxhash64("id"), F.lit(n // CODEBOOK_SAMPLE + 1)) == 0)
             .limit(2 * CODEBOOK_SAMPLE).select("vector").toArrow()["vector"].combine_chunks())
    books = Codebooks(as_matrix(drawn, dims) if len(drawn) else np.zeros((1, dims), np.int64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, gaps = books.encode(as_matrix(batch.column("vector"), dims))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes[0] * CODES + codes[1]), *map(pa.array, gaps)],
                                             [*batch.schema.names, "cell", "gap1", "gap2"])

    coded = vectors.mapInArrow(encode, T.StructType([*vectors.schema]).add("cell", "long").add("gap1", "double")
                               .add("gap2", "double")).checkpoint()
    cells = coded.groupBy("cell").agg(F.count("*").alias("n"), F.max("gap1"), F.max("gap2")).collect()
    dealt = deal_cells({c.cell: c.n for c in cells})
    radii = [np.zeros(len(c)) for c in books.centres]
    for cell, _, *gaps in cells:
        for reach, code, gap in zip(radii, divmod(cell, CODES), gaps):
            reach[code] = max(reach[code], gap)
    names = np.array([*dealt], np.int64)
    firsts, parts = (np.array([d[i] for d in dealt.values()], np.int64) for i in (0, 1))

    def send(only_nearest: bool):
        """Copies each anchor to the shards that can hold a row in its windows."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = zip(batch.column("id").to_pylist(), as_matrix(batch.column("vector"), dims),
                            batch.column("windows").to_pylist())
                for row, (key, vector, windows) in enumerate(lists):
                    a, b = books.bounds(vector, radii)
                    bound = a[names // CODES] + b[names % CODES]
                    if only_nearest:
                        near = int(np.argmax(bound)) if len(bound) else 0
                        to = firsts[near:near + 1] + key % parts[near:near + 1]
                    else:
                        hit = np.flatnonzero(bound >= min(w["low"] for w in windows))
                        step = np.arange(parts[hit].sum()) - np.repeat(np.cumsum(parts[hit]) - parts[hit], parts[hit])
                        to = np.unique(np.repeat(firsts[hit], parts[hit]) + step)
                    for start in range(0, len(to), 1024):
                        part = to[start:start + 1024]
                        yield batch.take(pa.array(np.full(len(part), row))).append_column("shard", pa.array(part))
        return run

    homes = F.broadcast(vectors.sparkSession.createDataFrame(  # at most CODES ** 2 rows
        [(c, *d) for c, d in dealt.items()], "cell long, first long, parts long"))
    stored = coded.join(homes, "cell").select(
        "id", "label", "vector", F.lit(None).cast(WINDOWS).alias("windows"),
        (F.col("first") + F.pmod("id", F.col("parts"))).alias("shard"))
    shards = max((a + b for a, b in dealt.values()), default=1)

    def search(asked: DataFrame, same: bool, k: int, only_nearest: bool = False) -> DataFrame:
        sent = asked.select("id", "label", "vector", "windows").mapInArrow(send(only_nearest), stored.schema)
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return (stored.unionByName(sent).repartition(shards, "shard")
                .sortWithinPartitions("shard", F.col("windows").isNotNull()).mapInArrow(_search(books, dims, same, k), FOUND)
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))

    def window(low, high, *positive):
        given = positive or (F.lit(None), F.lit(None))
        return F.struct(*[c.cast("long").alias(n) for c, n in zip(
            (*given, low, high), ("positive_id", "positive_score", "low", "high"))])

    # The nearest shard gives each anchor scores to beat.
    free = F.array(window(F.lit(LOWEST), F.lit(HIGHEST)))
    floors = (search(anchors.withColumn("windows", free), True, positives, True).where(F.col("rank") == positives)
              .select(F.col("anchor_id").alias("id"), F.col("score").alias("floor")))
    beaten = F.array(window(F.coalesce("floor", F.lit(LOWEST)), F.lit(HIGHEST)))
    found = search(anchors.join(floors, "id", "left").withColumn("windows", beaten), True, positives)
    low, high = (F.expr(f"(score * {p} + pmod(-score * {p}, 100)) div 100") if up else
                 F.expr(f"(score * {p} - pmod(score * {p}, 100)) div 100") for p, up in ((least, True), (most, False)))
    wanted = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window(
        low, high, F.col("id"), F.col("score"))).alias("windows"))
    return search(anchors.join(wanted, "id"), False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def negatives_of_embeddings(embeddings: DataFrame) -> DataFrame:
    """The hard negatives of every 50th embedding, in units of 1/256.

    Takes vec_id, label and embedding; rows with a component that is null or
    not finite take no part."""
    finite = embeddings.where("NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
    units = finite.select(F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"),
                          F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return hard_negatives(units, units.where("id % 50 = 0"))
