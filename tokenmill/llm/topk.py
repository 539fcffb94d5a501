"""Exact top-k search by inner product.

Vectors are packed in blocks by descending length.  A rotation from a singular
value decomposition puts most of each vector into its first coordinates.  The
product over those plus, by Cauchy-Schwarz, the product of the lengths of what
remains bounds a score from above, and only vectors whose bound reaches a
query's k-th best score so far are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS, QUERY_ROWS, SLAB = 8192, 1024, 1024
#: Vectors that the rotation is fitted on.  It changes the speed, never a result.
ROTATION_SAMPLE = 4096
LEADING = 16
PACKED = "block long, ids binary, vectors binary, longest double"


def _pack(df: DataFrame, rows: int, dims: int) -> DataFrame:
    """Vectors in blocks of up to ``rows``, longest first."""
    parts = -(-df.count() // rows) or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                lists = part.column("vector")
                sizes = lists.value_lengths().to_numpy()
                vectors = np.zeros((len(sizes), dims), np.int64)
                vectors[np.arange(dims) < sizes[:, None]] = lists.flatten().to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "block": [number], "ids": [part.column("id").to_numpy().tobytes()], "vectors": [vectors.tobytes()],
                    "longest": [float(np.linalg.norm(vectors.astype(float), axis=1).max())]})
                number += 1

    return (df.repartitionByRange(parts, F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
            .select("id", "vector").mapInArrow(pack, PACKED).checkpoint())


def best_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                floors: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (query row, id, score) of each query; ties to the smaller id.

    ``vectors`` come longest first.  ``floors`` holds a score for each query
    that its k-th best is known to reach."""
    top = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    exact = np.float64 if top < 2 ** 53 else np.int64
    q, v = queries.astype(float), vectors.astype(float)
    q_turned, v_turned = q @ rotation, v @ rotation
    q_rest, v_rest = (np.linalg.norm(x[:, LEADING:], axis=1) for x in (q_turned, v_turned))
    q_length, v_length = np.linalg.norm(q, axis=1), np.linalg.norm(v, axis=1)
    floors = floors.copy()
    rows, found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, len(v), SLAB):
        part = slice(start, start + SLAB)
        slack = 1e-9 * q_length * v_length[start] + 1e-6
        live = np.flatnonzero(q_length * v_length[start] + slack >= floors)
        if not len(live):
            break
        bound = q_turned[live, :LEADING] @ v_turned[part, :LEADING].T + np.outer(q_rest[live], v_rest[part])
        a, b = np.nonzero(bound + slack[live, None] >= floors[live, None])
        a, b = live[a], b + start
        if 8 * len(a) > len(live) * min(SLAB, len(v) - start):
            whole = queries[live].astype(exact) @ vectors[part].astype(exact).T
            score = whole[np.searchsorted(live, a), b - start].astype(np.int64)
        else:
            score = np.einsum("ij,ij->i", queries[a], vectors[b])
        good = (score >= floors[a]) & (ids[b] != query_ids[a])
        rows, found = np.concatenate([rows, a[good]]), np.concatenate([found, ids[b[good]]])
        scores = np.concatenate([scores, score[good]])
        order = np.lexsort((found, -scores, rows))
        rows, found, scores = rows[order], found[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last = place == k - 1
        floors[rows[last]] = np.maximum(floors[rows[last]], scores[last])
        rows, found, scores = rows[place < k], found[place < k], scores[place < k]
    return rows, found, scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product.

    Both tables have id (long) and vector (array of long).  A vector isn't
    compared with a query of its own id.  A shorter vector counts as filled up
    with zeros.  Rows without an id or vector, or with a null in it, take no
    part.  Returns query_id, rank (from 1), id and score; ties go to the
    smaller id, and there are fewer rows where there are fewer vectors.  Rows
    that repeat an id are vectors of their own.
    """
    def usable(df):
        length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
        return df.where("id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)") \
            .select("id", "vector", length.alias("length"))

    vectors, queries = usable(vectors), usable(queries)
    dims = max(1, *(df.agg(F.max(F.size("vector"))).first()[0] or 0 for df in (vectors, queries)))
    sample = [r.vector for r in vectors.select("vector").limit(ROTATION_SAMPLE).collect()]
    matrix = np.zeros((max(1, len(sample)), dims))
    for row, vector in zip(matrix, sample):
        row[:len(vector)] = vector
    rotation = np.linalg.svd(matrix.T @ matrix)[0]
    blocks, asked = _pack(vectors, BLOCK_ROWS, dims), _pack(queries, QUERY_ROWS, dims)

    def read(row, prefix=""):
        ids = np.frombuffer(row[f"{prefix}ids"], np.int64)
        return ids, np.frombuffer(row[f"{prefix}vectors"], np.int64).reshape(len(ids), dims)

    def search(batches: Iterator[pa.RecordBatch], first: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                (query_ids, query), (ids, vector) = read(row, "q_"), read(row)
                floors = np.full(len(query), -np.inf) if first else np.frombuffer(row["floors"])
                at, found, score = best_scores(query_ids, query, ids, vector, k, floors, rotation)
                if first:
                    floors, (at, n) = floors.copy(), (at, np.bincount(at, minlength=len(query)))
                    full = n[at] == k
                    floors[at[full]] = np.inf
                    np.minimum.at(floors, at[full], score[full])
                    yield pa.RecordBatch.from_pydict({"q_ids": [row["q_ids"]], "q_vectors": [row["q_vectors"]],
                                                      "q_longest": [row["q_longest"]], "floors": [floors.tobytes()],
                                                      "least": [float(floors.min())]})
                else:
                    yield pa.RecordBatch.from_pydict({"query_id": query_ids[at], "id": found, "score": score})

    asked = asked.select(*[F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "longest")])
    # The longest vectors give each query a score to beat.
    floors = (asked.join(blocks.orderBy("block").limit(1)).mapInArrow(
        lambda b: search(b, True), "q_ids binary, q_vectors binary, q_longest double, floors binary, least double")
        .checkpoint())
    reach = F.col("q_longest") * F.col("longest") * (1 + 1e-9) + 1e-6
    scored = floors.join(blocks, reach >= F.col("least")).repartition(F.col("block"), F.xxhash64("q_ids")).mapInArrow(
        lambda b: search(b, False), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def top_inner_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 best matches of every 50th embedding, in units of 1/256."""
    table = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    finite = table.where("NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
    units = finite.select(F.col("vec_id").alias("id"),
                          F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_k(units, units.where("id % 50 = 0")).withColumnRenamed("id", "vec_id")
