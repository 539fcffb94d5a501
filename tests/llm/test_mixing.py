import re

from tokenmill.llm.mixing import mix_sources, training_positions, with_sizes


def expected_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share out, cap, and share the excess again until no source is over."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, rest = {}, set(order), share * sum(sizes.values())
    while free:
        rate = rest / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * rate > most * sizes[s]}
        for s in over or free:
            target[s] = most * sizes[s] if over else weight[s] * rate
            rest -= target[s]
        free -= over or set(free)
    return target


def made_up_rows():
    rows = [(i, "word " * (i % 37), "en", f"s{min(i % 11, 6)}", 0) for i in range(600)]
    return rows + [(1000, None, None, None, None), (1001, "a b", "en", None, 0), (1002, " \n", "en", "blank", 0),
                   (1003, "x " * 3000, "en", "s2", 0)]


def test_targets_and_taken_words(documents):
    rows = made_up_rows()
    words = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    sizes = {}
    for r in rows:
        sizes[r[3]] = sizes.get(r[3], 0) + words[r[0]]
    got = training_positions(with_sizes(documents(rows))).collect()
    assert {r.doc_id: r["size"] for r in got} == words
    want = expected_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - want[r.source]) < 1e-6 * max(1, want[r.source])
        assert len(r.positions) <= 2 and all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r["size"] * len(r.positions)
    for source in sizes:
        largest = max(words[r[0]] for r in rows if r[3] == source)
        assert abs(taken[source] - want[source]) <= largest / 2 + 1e-6


def test_schedule_follows_the_slope(documents):
    rows = [(i, "a b c d", "en", f"s{i % 2}", 0) for i in range(2000)]
    got = training_positions(with_sizes(documents(rows)), weights=(1, 1), share=1, slopes=(-1, 1)).collect()
    early = [sum(p < 0.5 for r in got if r.source == s for p in r.positions) for s in ("s0", "s1")]
    assert abs(early[0] - 750) < 5 and abs(early[1] - 250) < 5


def test_mix_keeps_columns_and_repeats(documents):
    docs = documents(made_up_rows())
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert max(counts.values()) == 2 and 1000 not in counts and 1002 not in counts
    assert mix_sources(documents([])).count() == 0
