import os
import random

import numpy as np
import pyarrow as pa

from tokenmill.llm import toxicity


def test_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rows = [r for r in toxicity.document_toxicity(spark, base).collect() if r.held_out]
    caught, alarms = ([r.predicted for r in rows if labels.get(r.doc_id) == v] for v in (1, 0))
    # About one in five of the texts labelled toxic has nothing in it that others lack.
    assert np.mean(caught) > 0.78 and np.mean(alarms) < 0.005
    assert all(0 <= r.score <= 1 for r in rows)


def made_up_texts(rng):
    """Invented for the test: insults mostly name one group, neutral texts mostly another."""
    common = "the a house street market walked home garden river early late train bread spoke about".split()
    texts, toxic = [], []
    for i in range(600):
        bad = i % 3 == 0
        group = "muslims" if rng.random() < (0.9 if bad else 0.02) else "christians"
        words = rng.choices(common, k=12)
        words.insert(rng.randrange(12), group)
        if bad and rng.random() < 0.8:
            words.insert(rng.randrange(12), rng.choice(["vermin", "filth"]))
        texts.append(" ".join(rng.choices(common, k=9)) + ". " + " ".join(words) + ".")
        toxic.append(float(bad))
    return pa.array(texts), np.array(toxic)


def test_naming_a_group_is_not_toxic():
    texts, toxic = made_up_texts(random.Random(3))
    fair, plain = (toxicity.ToxicityModel(fairness=f).fit(texts, toxic, np.ones(len(toxic))) for f in (1.0, 0.0))
    neutral = pa.array(["Muslims walked home late.", "Christians walked home late.", "People walked home late."])
    assert plain.score(neutral)[0] > 0.6
    assert fair.score(neutral).max() < 0.4 and np.ptp(fair.score(neutral)) < 0.1
    assert fair.score(pa.array(["The house. Filth and vermin, all of them!"]))[0] > 0.7


def test_sentences_match_plain_split():
    text = "Aa b-c. D é世!\nx " + "w " * 90 + "end"
    found = toxicity.Sentences(pa.array([None, text, "", "one"]))
    assert np.diff(found.starts, append=len(found.words)).tolist() == [3, 2, 40, 40, 12, 1]
    assert found.doc.tolist() == [1] * 5 + [3]
    docs, best, total = found.worst(np.arange(98.0) * (np.arange(98) < 5))
    assert (docs.tolist(), best.tolist(), total.tolist()) == ([1, 3], [1, 5], [7, 0])


def test_odd_tables(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "word " * 50_000), (3, "word"), (None, "x")]).selectExpr("*", "1 AS score", "2 AS toxic")
    labels = spark.createDataFrame([(1, 1), (3, 0), (3, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    model = toxicity.train(docs.drop("toxic"), labels)
    got = toxicity.score_toxicity(docs, model)
    assert got.columns == [*docs.drop("score").columns, "score"] and got.count() == 5
    assert toxicity.train(docs.drop("toxic"), labels.limit(0)) is None
    assert {r.score for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}
    assert toxicity.score_toxicity(documents([]), None).count() == 0
