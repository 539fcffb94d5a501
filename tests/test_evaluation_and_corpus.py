"""Prompt rendering, spans, the result report, and corpus repackaging."""

import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tables import data_dir
from tokenmill.plans import corpus, evaluation
from tokenmill.sources.tables import read_table


def _strip(s):
    return s.strip()


def test_prompts_match_python(spark):
    base = data_dir("sf0.01")
    items = {r["item_id"]: r for r in pq.read_table(f"{base}/eval_items.parquet").to_pylist()}
    tasks = {r["label"]: r for r in pq.read_table(f"{base}/eval_tasks.parquet").to_pylist()}
    bad = {r.item_id for r in evaluation.mc_integrity(spark, base).collect()}
    good = {k: v for k, v in items.items() if k not in bad}
    by_task = defaultdict(list)
    for k, v in good.items():
        by_task[v["task"]].append(k)
    shots = {}
    for task, ids in by_task.items():
        ring = sorted(ids, key=lambda i: (hashlib.md5(f"1234|{i}".encode()).hexdigest(), i))
        k = min(tasks[task]["num_fewshot"], len(ring) - 1)
        for p, i in enumerate(ring):
            shots[i] = [ring[(p + j) % len(ring)] for j in range(1, k + 1)]

    def shot_text(it):
        d = tasks[it["task"]]["continuation_delimiter"] or " "
        tt = tasks[it["task"]]["task_type"]
        if tt == "multiple_choice":
            return it["query"] + d + it["choices"][it["gold"]]
        if tt == "schema":
            return it["context_options"][it["gold"]] + d + it["continuation"]
        return _strip(it["context"]) + d + _strip(it["continuation"])

    want = {}
    for i, it in good.items():
        d = tasks[it["task"]]["continuation_delimiter"] or " "
        tt = tasks[it["task"]]["task_type"]
        pre = "".join(shot_text(good[s]) + "\n\n" for s in shots[i])
        if tt == "multiple_choice":
            for o, c in enumerate(it["choices"]):
                want[(i, o)] = pre + it["query"] + d + c
        elif tt == "schema":
            for o, c in enumerate(it["context_options"]):
                want[(i, o)] = pre + c + d + it["continuation"]
        else:
            head = pre + _strip(it["context"]) + d
            want[(i, 0)] = head + _strip(it["continuation"])
            want[(i, 1)] = head.rstrip()
    got = {(r.item_id, r.option): r.prompt for r in evaluation.render_core_prompts(spark, base).collect()}
    assert got == want


def test_fewshot_never_picks_the_item_itself(spark):
    assert evaluation.fewshot_sample(spark, data_dir("odd")).where("item_id = shot_item_id").count() == 0


def test_answer_spans_are_inside_sequences(spark):
    for r in evaluation.answer_spans(spark, data_dir("sf0.001"), max_len=256).collect():
        assert r.n_tokens - r.cropped <= 256
        if r.span_ok:
            assert 0 <= r.span_start <= r.span_end == r.n_tokens - r.cropped


def test_report_lines_write_and_parse_back(spark, tmp_path):
    base = data_dir("sf0.01")
    scores = evaluation.core_eval(spark, base)
    lines = evaluation.report_lines(scores)
    first = lines.where("line_no = 0").first().line
    assert first == "Task".ljust(35) + ", " + "Accuracy".ljust(10) + ", " + "Centered".ljust(10)
    out = str(tmp_path / "report")
    evaluation.write_report(lines, out)
    back = {(r.model, r.task): (r.accuracy, r.centered) for r in evaluation.parse_report(spark, out).collect()}
    want = {(r.model, r.task): (r.accuracy, r.centered) for r in scores.collect()}
    assert set(back) == set(want)
    for k, (a, c) in want.items():
        assert back[k][1] == pytest.approx(c, abs=1e-6)
        assert (back[k][0] is None) == (a is None)


def test_repackage_matches_python(spark):
    base = data_dir("sf0.1")
    c, _ = corpus.ingest_corpus(read_table(spark, base, "web_docs"))
    rows = c.select("doc_id", "n_chars").collect()
    order = sorted(rows, key=lambda r: (hashlib.md5(f"42|{r.doc_id}".encode()).hexdigest(), r.doc_id))
    budget, block = 300_000, 64
    want, shard, start, acc = {}, 0, 0, 0
    for i, r in enumerate(order):
        acc += r.n_chars
        if acc >= budget and (i + 1 - start) % block == 0:
            for p in range(start, i + 1):
                want[order[p].doc_id] = (shard, p - start)
            shard, start, acc = shard + 1, i + 1, 0
    got = {r.doc_id: (r.shard_no, r.pos) for r in corpus.repackage_plan(c, 42, budget, block).collect()}
    assert got == want and shard > 1


def test_corpus_writers_rerun_without_duplicates(spark, tmp_path):
    base = data_dir("odd")
    c, q = corpus.ingest_corpus(read_table(spark, base, "web_docs"))
    out = str(tmp_path / "corpus")
    corpus.write_corpus(c, q, out)
    corpus.write_corpus(c, q, out)
    assert spark.read.parquet(out + "/corpus").count() == c.count()
    plan = corpus.lang_shard_plan(c)
    lang_out = str(tmp_path / "langs")
    first = corpus.write_lang_shards(plan, c, lang_out)
    second = corpus.write_lang_shards(plan, c, lang_out)
    assert first and second == []
    assert spark.read.parquet(lang_out).count() == plan.count()
