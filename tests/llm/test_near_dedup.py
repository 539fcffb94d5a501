import random
import re

from tokenmill.llm.near_dedup import connected, drop_near_duplicates, near_duplicates


def groups(rows, words, percent=80):
    sets = {}
    for doc_id, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    label = {d: d for d in sets}
    order = sorted(sets)
    changed = True
    while changed:
        changed = False
        for a in order:
            for b in order:
                if label[a] < label[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[b], changed = label[a], True
    return {d: (len(sets[d]), label[d], label[d] == d) for d in sets}


def made_up_rows():
    """Originals with edited copies, some near the limit, and odd texts."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for _ in range(25):
        original = rng.choices(words, k=rng.choice([1, 2, 5, 6, 30, 200]))
        for _ in range(rng.randint(1, 12)):
            copy = list(original)
            for _ in range(rng.randint(0, len(copy) // 14)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy).upper() if rng.random() < 0.2 else "\n".join(copy))
    rng.shuffle(rows)
    return list(enumerate([*rows, None, "", " \t", None, "É é", "é É", "a " * 5000, "a a"], start=3))


def test_matches_all_pairs(documents):
    rows = made_up_rows()
    for words in (2, 5):
        got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(documents(rows), words=words).collect()}
        assert got == groups(rows, words)


def test_pages_from_one_template(documents):
    """Most pairs fall just short of the limit, and few are links."""
    rng = random.Random(5)
    template, rows = [f"t{i}" for i in range(354)], []
    for i in range(300):
        own = [f"p{i}-{k}" for k in range(47)]
        if i and rng.random() < 0.6:
            own[:5] = rows[rng.randrange(i)][354:359]
        rows.append(template + own)
    rows = list(enumerate(map(" ".join, rows)))
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(documents(rows), words=2).collect()}
    want = groups(rows, 2)
    assert 50 < len({label for _, label, _ in want.values()}) < 250
    assert got == want


def test_one_document_of_each_group_stays(documents):
    text = " ".join(f"w{i}" for i in range(100))
    docs = documents([(4, text), (2, text), (2, text), (9, text + " more"), (5, None), (None, text)])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 5]
    assert near_duplicates(documents([])).count() == 0


def test_texts_stay_whatever_their_doc_id(documents):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcde"]
    docs = documents([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (9, texts[4]),
                      (None, texts[4])])
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]),
                                                (9, texts[4])]


def test_long_chains_connect(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101)], "a long, b long")
    assert {r.id: r.label for r in connected(links).collect()} == {**dict.fromkeys(range(1, 61), 1), 100: 100, 101: 100}
