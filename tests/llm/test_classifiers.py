import os
import random
import re
import zlib
from collections import Counter

import numpy as np

from tokenmill.llm import langid, line_rules, quality_model


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = langid.ByteGru(["a", "b", "c"], hidden=4)
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    data, sizes, target = rng.integers(97, 100, (6, 5)), np.array([5, 3, 1, 4, 5, 2]), np.array([0, 1, 2, 0, 1, 2])

    def loss():
        p = model.label(data, sizes)
        inside = np.arange(5) < sizes[:, None]
        return -np.log(p[np.arange(6), :, target][inside]).mean()

    for name, grad in model.gradients(data, sizes, target).items():
        w = model.weights[name]
        for at in list(zip(*np.nonzero(np.abs(grad) > 1e-4)))[:5]:
            w[at] += 1e-3
            up = loss()
            w[at] -= 2e-3
            down = loss()
            w[at] += 1e-3
            assert abs((up - down) / 2e-3 - grad[at]) < 2e-3


def test_language_on_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in langid.document_languages(spark, base).collect() if r.held_out]
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters(spark, documents):
    docs = documents([(1, "hello there " * 30), (2, "bonjour été " * 30), (3, None), (4, ""), (5, "12 !?"), (6, "x" * 99999),
                      (7, "世界")])
    model = langid.ByteGru(["en", "fr"])
    got = {r.doc_id: (r.lang_pred, r.score) for r in langid.identify(docs, model).collect()}
    assert {k for k, v in got.items() if v == ("und", 0.0)} == {3, 4, 5}
    assert {r.lang_pred for r in langid.identify(docs, None).collect()} == {"und"}
    assert langid.keep_identified(documents([])).count() == 0


def test_texts_stay_where_no_language_can_be_learned(documents):
    texts = [(1, "hello there"), (2, "世界"), (3, None), (4, ""), (5, "12 !?"), (None, "été")]
    unlabelled = documents([(*r, None, "src0", 0) for r in texts])
    assert {r.doc_id for r in langid.keep_identified(unlabelled).collect()} == {1, 2, None}
    held = [i for i in range(99) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert langid.keep_identified(documents([(i, "hello there") for i in held])).count() == len(held)


def test_quality_on_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    for rows in (
        [(r.doc_id, r.predicted) for r in quality_model.document_quality(spark, base).collect() if r.held_out],
        [(r.doc_id, int(r.kept)) for r in line_rules.documents_passing_rules(spark, base).collect() if r.n_words >= 50],
    ):
        hits = [[p for d, p in rows if labels.get(d) == q] for q in (0, 1)]
        print("bad ones passed", np.mean(hits[0]), "good ones passed", np.mean(hits[1]))
        assert np.mean(hits[0]) < 0.15 and np.mean(hits[1]) > 0.97


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_counts_match_plain_ones(documents):
    rng = random.Random(8)
    bits = ["a", "b", "ab", "é世", "#", "|x", " ", " ", "\n", "\n", "\t", "\r\n", "a b a b\n"]
    rows = [(i, "".join(rng.choices(bits, k=rng.randint(0, 120)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "\n\n"), (903, "be " * 40_000)]
    got = {r.doc_id: tuple(r)[1:6] + (r.base_failed,) for r in line_rules.judge(documents(rows), None).collect()}
    assert got == {d: plain_counts(t) for d, t in rows}
    assert quality_model.score_quality(quality_model.with_features(documents(rows)), None).count() == len(rows)
    assert line_rules.judge(documents([]), None).count() == 0


def test_viterbi_matches_all_paths():
    rng = np.random.default_rng(3)
    chain = line_rules.LineChain()
    chain.weights, chain.moves = rng.normal(size=11), rng.normal(size=(2, 2))
    offsets = np.array([0, 3, 3, 8, 9])
    x = rng.normal(size=(9, 11))
    got = chain.decode(x, offsets)
    for a, b in zip(offsets, offsets[1:]):
        paths = [[int(c) for c in f"{i:0{b - a}b}"] for i in range(2 ** (b - a))] if b > a else [[]]
        best = max(paths, key=lambda p: sum(x[a + i] @ chain.weights * s for i, s in enumerate(p))
                   + sum(chain.moves[s, t] for s, t in zip(p, p[1:])))
        assert got[a:b].tolist() == [bool(s) for s in best]
