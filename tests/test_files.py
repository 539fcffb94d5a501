"""Benchmark bundles, damaged corpus folders and tokenizer files."""

import os
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from tables import data_dir
from tokenmill.operators.tokenize import VocabHandle, _encoder
from tokenmill.plans import tokenizer_files
from tokenmill.plans.corpus import corpus_ingest
from tokenmill.sources.bundles import item_lines, read_items, read_tasks, write_bundle
from tokenmill.sources.tables import read_table


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_a_bundle_reads_back_unchanged(spark, tmp_path, dataset):
    tasks, items = (read_table(spark, data_dir(dataset), t) for t in ("eval_tasks", "eval_items"))
    folder = str(tmp_path / "bundle")
    write_bundle(tasks, item_lines(items), folder)
    listed = read_tasks(spark, folder)
    assert {tuple(r) for r in listed.select(tasks.columns).fillna(" ").collect()} == {
        tuple(r) for r in tasks.fillna(" ", ["continuation_delimiter"]).collect()}
    good, bad = read_items(spark, folder, listed)
    fields = ["query", "choices", "gold", "context_options", "continuation", "context"]
    known = items.withColumnRenamed("task", "label").join(tasks.select("label"), "label")
    assert sorted(map(repr, good.select("label", *fields).collect())) == sorted(map(repr, known.select("label", *fields).collect()))
    assert bad.count() == 0


def test_bad_lines_are_set_aside(spark, tmp_path):
    task = [("a", "x/a.jsonl", 2, "schema", None, 50.0), ("b", "b.jsonl", 0, "schema", "\n", 0.0)]
    tasks = spark.createDataFrame(task, "label string, dataset_uri string, num_fewshot int, task_type string, "
                                        "continuation_delimiter string, random_baseline double")
    texts = ['{"query": " é ", "gold": 1}', '{"query": "cut"', "[1]", "", '{"gold": 2} {"gold": 3}', "{}"]
    lines = spark.createDataFrame([("a", n, t) for n, t in enumerate(texts, 1)], "label string, line_no int, line string")
    folder = str(tmp_path / "bundle")
    write_bundle(tasks, lines, folder)
    good, bad = read_items(spark, folder, read_tasks(spark, folder))
    assert [(r.line_no, r.query, r.gold, r.continuation_delimiter) for r in good.orderBy("line_no").collect()] == [
        (1, " é ", 1, " "), (6, None, None, " ")]
    assert {(r.path, r.line_no, r.line) for r in bad.collect()} == {
        (f"{folder}/eval_data/x/a.jsonl", n, texts[n - 1]) for n in (2, 3, 4, 5)}


def plain_encode(text, pattern, ranks):
    """Byte-pair merges from the definition: always the pair with the lowest id, leftmost first."""
    count = 0
    for piece in regex.findall(pattern, text):
        parts = [bytes([b]) for b in piece.encode()]
        while True:
            pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
            if not pairs:
                break
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        count += len(parts)
    return count


def test_tokenizers_from_files_count_as_defined(spark, tmp_path):
    base, pattern = data_dir("sf0.001"), r" ?\p{L}+|[^\p{L}]"
    vocab = read_table(spark, base, "vocab")
    tokens = vocab.where("special_name IS NULL AND length(token_bytes) <= 4").selectExpr("token_bytes", "32758 - token_id AS token_id")
    tokenizer_files.tokenizer_lines(pattern, tokens).write.text(str(tmp_path / "other"))
    other = tokenizer_files.read_tokenizer(spark, "other", str(tmp_path / "other"))
    corpus = corpus_ingest(spark, base)
    got = {r.lang: r for r in tokenizer_files.compare_tokenizers(corpus, VocabHandle(vocab), [other]).collect()}
    ranks = {bytes(r.token_bytes): r.token_id for r in tokens.collect()}
    texts = pd.DataFrame([(r.lang, len(r.text.encode()), plain_encode(r.text, pattern, ranks)) for r in corpus.collect()],
                         columns=["lang", "n_bytes", "tokens"]).groupby("lang", dropna=False).sum()
    assert {k if isinstance(k, str) else None: tuple(map(int, v)) for k, v in zip(texts.index, texts.values)} == {
        k: (r.n_bytes, r.tokens) for k, r in got.items()}
    lossy = other._replace(pattern=r"\p{L}+")
    with pytest.raises(ValueError, match="decode back"):
        tokenizer_files.compare_tokenizers(corpus, VocabHandle(vocab), [lossy])


def test_encoders_are_kept_for_every_tokenizer_of_a_job():
    ranks = SimpleNamespace(value={b"a": 0})
    first = [_encoder(f"job {k}", ranks, keep=3) for k in range(3)]
    assert all(_encoder(f"job {k}", ranks, keep=3) is e for k, e in enumerate(first))
    _encoder("next job", ranks)
    assert _encoder("job 2", ranks) is first[2] and _encoder("job 1", ranks) is not first[1]


def test_counts_of_empty_repeated_and_unlabelled_texts(spark):
    vocab = spark.createDataFrame([(i, bytes([i]), None) for i in range(256)] + [(256, b"aa", None)],
                                  "token_id int, token_bytes binary, special_name string")
    corpus = spark.createDataFrame([("x", ""), ("x", "aaa b"), ("x", "aaa b"), (None, "\u00e9 aa"), (None, "\n"), ("y", "")],
                                   "lang string, text string").coalesce(1)
    whole = tokenizer_files.Tokenizer("whole", r"\p{L}+|\P{L}+", VocabHandle(vocab))
    tokenizers = [whole, whole._replace(name="letters", pattern=r"\p{L}+"), whole._replace(name="again")]
    got = {tuple(r) for r in tokenizer_files.count_tokens(corpus, tokenizers).collect()}
    counts = {("x", 10, 8, 0), (None, 6, 5, 0), ("y", 0, 0, 0)}
    assert got == {(n, *c) for n in ("whole", "again") for c in counts} | {
        ("letters", "x", 10, 6, 2), ("letters", None, 6, 3, 2), ("letters", "y", 0, 0, 0)}
