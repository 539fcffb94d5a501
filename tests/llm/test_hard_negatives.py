import numpy as np
import pytest

from tokenmill.llm import hard_negatives as hn


def plain(ids, labels, vectors, anchors):
    """The same search over all scores."""
    want = set()
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[a]]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            hits = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            want |= {tuple(map(int, (ids[a], ids[p], n, ids[i], scores[p], scores[i])))
                     for n, i in enumerate(hits[:3], 1)}
    return want


@pytest.mark.parametrize("shard_rows", [100, 16384])
def test_matches_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hn, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hn, "CODES", 6)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 10)) * 40
    vectors = (centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 10)) * 12).astype(int)
    vectors[200:420] = vectors[200]  # one very common vector, so many ties
    vectors[500] = 0
    labels = rng.integers(0, 4, 900)
    rows = [(i, int(c), v.tolist()) for i, (c, v) in enumerate(zip(labels, vectors))]
    odd = [(2000, None, [1] * 10), (2001, 1, None), (2002, 1, [1, None]), (None, 1, [1] * 10), (2003, 1, []), rows[7]]
    table = spark.createDataFrame(rows + odd, "id long, label long, vector array<long>")
    got = hn.hard_negatives(table, table.where("id % 9 = 0")).collect()
    ids = np.array([*range(900), 2003])
    want = plain(ids, np.append(labels, 1), np.vstack([vectors, np.zeros(10, int)]), np.arange(0, 900, 9))
    assert len(got) == len(want) > 500
    assert {tuple(r) for r in got} == want


def test_wide_scores_and_empty_tables(spark):
    big = 1 << 28
    rows = [(0, 0, [big, 1]), (1, 0, [big, 1]), (2, 1, [big * 9 // 10, 3]), (3, 1, [big * 9 // 10, 4]), (4, 1, [-big, 1])]
    table = spark.createDataFrame(rows, "id long, label long, vector array<long>")
    got = [tuple(r) for r in hn.hard_negatives(table, table.where("id = 0")).orderBy("rank").collect()]
    score = [sum(a * b for a, b in zip(rows[0][2], r[2])) for r in rows]
    assert got == [(0, 1, 1, 3, score[1], score[3]), (0, 1, 2, 2, score[1], score[2])]
    assert hn.hard_negatives(table.limit(0), table).count() == 0
    assert hn.hard_negatives(table, table.limit(0)).count() == 0


def test_cells_fill_shards_and_large_ones_are_split(monkeypatch):
    monkeypatch.setattr(hn, "SHARD_ROWS", 10)
    assert hn.deal_cells({1: 4, 2: 6, 3: 1, 4: 25, 5: 10}) == {1: (0, 1), 2: (0, 1), 3: (1, 1), 4: (2, 3), 5: (5, 1)}
