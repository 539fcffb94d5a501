import numpy as np
import pytest

from tokenmill.llm import topk


@pytest.mark.parametrize("block", [64, 8192])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "BLOCK_ROWS", block)
    monkeypatch.setattr(topk, "QUERY_ROWS", 16)
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(700, 24)) * rng.lognormal(sigma=1, size=(700, 1)) * np.geomspace(60, 1, 24)).astype(int)
    vectors[100:200] = vectors[100]  # many ties
    vectors[300] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1, None]), (None, [1, 2]), (1002, [5, 5]), (1003, [])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<long>")
    got = topk.top_k(table, table.where("id % 7 = 0")).collect()
    full = np.zeros((702, 24), int)
    full[:700] = vectors
    full[700, :2] = 5
    ids = np.array([*range(700), 1002, 1003])
    want = set()
    for row in np.flatnonzero(ids % 7 == 0):
        scores = full @ full[row]
        order = [i for i in np.lexsort((ids, -scores)) if i != row][:5]
        want |= {(int(ids[row]), n, int(ids[i]), int(scores[i])) for n, i in enumerate(order, 1)}
    assert {tuple(r) for r in got} == want


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [3]), (1, [2]), (2, [-4])], "id long, vector array<long>")
    assert [tuple(r) for r in topk.top_k(table, table.where("id = 0")).orderBy("rank").collect()] == [
        (0, 1, 1, 6), (0, 2, 2, -12)]
    assert topk.top_k(table.limit(0), table).count() == 0
