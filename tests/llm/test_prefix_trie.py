import hashlib
import random

import pytest

from tokenmill.llm import prefix_trie as trie


def plain(conversations):
    """Every node from the definition, by listing its members."""
    nodes = {}
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append((conv, len(turns)))
    children = {}
    for key in nodes:
        if key:
            children.setdefault(key[:-1], []).append(key)

    want = set()
    for key, members in nodes.items():
        tree = [k for k in nodes if k[:len(key)] == key]
        ends = ",".join(str(c) for c, n in sorted(members) if n == len(key))
        want.add((min(members)[0], len(key), min(nodes[key[:-1]])[0] if key else None, len(members),
                  len(children.get(key, [])), sum(k not in children for k in tree),
                  sum((len(nodes[k]) - 1) * len(k[-1][1]) for k in tree if k), hashlib.sha256(ends.encode()).hexdigest()))
    return want


@pytest.mark.parametrize("shard_turns", [60, 200_000])
def test_matches_definition(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(trie, "WIDTH", 3)
    rng = random.Random(2)
    # Made-up turns: few different ones, so that openings are shared at every depth.
    said = [("user", "hi"), ("user", "é世"), ("assistant", ""), ("", "hi"), ("userhi", "")]
    rows = [(i * 7 % 1009, rng.choices(said, [9, 3, 1, 1, 1], k=rng.choice([0, 1, 2, 3, 4, 8]))) for i in range(300)]
    rows += [(2000 + i, [("user", "hi")] * 4) for i in range(150)]  # one conversation many times
    rows += [(3000, [("user", "hi")] * 40), (3001, [("user", "hi")] * 39 + [("user", "é世")])]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>")
    got = [tuple(r) for r in trie.prefix_trie(table).collect()]
    want = plain(rows)
    assert len(got) == len(want)
    assert set(got) == want


def test_nulls_turnless_and_empty(spark):
    rows = [(5, None), (3, []), (None, [("user", "x")])]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>")
    root = (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())
    assert [tuple(r) for r in trie.prefix_trie(table).collect()] == [root]
    odd = spark.createDataFrame([(1, [(None, "a")]), (2, [("", "a")]), (4, [(None, None)])], table.schema)
    assert {tuple(r)[:4] for r in trie.prefix_trie(odd).collect()} == {(1, 0, None, 3), (1, 1, 1, 2), (4, 1, 1, 1)}
    assert trie.prefix_trie(table.limit(0)).count() == 0
