"""Log records, reports, score estimates and the import of a second collection."""

import numpy as np
import pytest

from tokenmill.plans import calibration, corpus, run_logs

FILES = "run_id long, file string, line_no int, line string"


def test_scrape_odd_values(spark):
    # Made-up log lines: a restart, a nan, a missing score.
    name = "scaling_1e18_d4_train.log"
    lines = ["total : 5", "note: total : 9", "num_iterations: 1,000", "batch_tokens: 10", "step 00001 | val_bpb: 0.9",
             "total: 7", "step 00002 | val_bpb: nan", "no colon"]
    rows = [(1, name, i + 1, line) for i, line in enumerate(lines)] + [(2, name, 1, "nothing"), (3, "header.md", 1, "x: 1")]
    got = {r.run_id: r for r in run_logs.scrape_logs(spark.createDataFrame(rows, FILES)).collect()}
    assert set(got) == {1, 2}
    assert (got[1].params_total, got[1].tokens_trained, got[1].val_bpb, got[1].core_score) == (7, 10_000, None, 0.0)
    assert (got[1].flops_budget, got[1].model_dim, got[2].params_total) == (1e18, 256, None)


def test_records_are_appended_once(spark, tmp_path):
    name = "scaling_1e18_d4_train.log"
    rows = [(1, name, 1, "core_score: 0.5"), (2, name, 1, "nothing")]
    records = run_logs.scrape_logs(spark.createDataFrame(rows, FILES))
    path = str(tmp_path / "results")
    assert [r.run_id for r in run_logs.append_records(records, path).collect()] == [2]
    assert run_logs.append_records(records, path).count() == 0
    assert spark.read.parquet(path).count() == 2


def test_report_text(spark):
    # Made-up section files of one run.
    rows = [(1, "header.md", 1, "Run started: 2025-01-01 10:00:00"), (1, "base-evaluation.md", 1, "## Base"),
            (1, "base-evaluation.md", 2, "timestamp: 2025-01-01 11:01:59"), (1, "base-evaluation.md", 3, "- CORE: 0.2")]
    row = run_logs.run_reports(spark.createDataFrame(rows, FILES)).first()
    lines = row.report.split("\n")
    assert lines[:2] == ["Run started: 2025-01-01 10:00:00", "## Base"]
    assert lines[-2:] == ["| CORE | 0.2 | - | - |", "Duration: 61 minutes"]
    assert "sft-evaluation.md" in row.missing and "header.md" not in row.missing


def test_reports_are_written_one_per_run(spark, tmp_path):
    # Made-up section files of two runs.
    files = spark.createDataFrame([(1, "header.md", 1, "# One"), (2, "header.md", 1, "# Two"),
                                   (2, "base-evaluation.md", 1, "- CORE: 0.2")], FILES)
    run_logs.write_run_reports(files, str(tmp_path / "reports"))
    want = {r.run_id: r.report + "\n" for r in run_logs.run_reports(files).collect()}
    for run_id, report in want.items():
        written, = (tmp_path / "reports" / f"run_id={run_id}").glob("*.txt")
        assert written.read_text() == report
    assert len(want) == 2


def test_sections_are_named_by_their_titles(spark):
    # Made-up sections: one under another name than its title, one without a heading.
    rows = [(1, "base-training.md", 1, ""), (1, "base-training.md", 2, "## Base Training"),
            (1, "base-training.md", 3, "### Later"), (1, "old.md", 1, "# New name"), (1, "old.md", 2, "- a: 1"),
            (1, "bare.md", 1, None), (1, "run.log", 1, "# no section")]
    got = {r.file: tuple(r)[2:] for r in run_logs.list_sections(spark.createDataFrame(rows, FILES)).collect()}
    assert got == {"base-training.md": ("Base Training", "base-training.md", 0),
                   "old.md": ("New name", "new-name.md", 1), "bare.md": (None, None, 0)}


def _scores(spark, models):
    rows = [(m, t, v) for m, values in models.items() for t, v in values.items()]
    return spark.createDataFrame(rows, "model string, task string, centered double")


def test_score_estimate(spark):
    tasks = spark.createDataFrame([("a", "multiple_choice"), ("b", "multiple_choice"), ("c", "schema")],
                                  "label string, task_type string")
    full = {"m1": (.1, .3, .2), "m2": (.4, .2, .5), "m3": (.6, .7, .4), "m4": (.2, .9, .3)}
    models = {m: {"a": a, "b": b, "c": c, "CORE": (a + b + c) / 3} for m, (a, b, c) in full.items()}
    models |= {"new": {"a": .5, "b": .1}, "partial": {"a": .5}}
    got = calibration.estimate_scores(_scores(spark, models), tasks).collect()
    assert [r.model for r in got] == ["new"]
    x = np.array([v[:2] for v in full.values()])
    y = np.array([sum(v) / 3 for v in full.values()])
    simple = np.polyval(np.polyfit(x.mean(1), y, 1), .3)
    centred = x - x.mean(0)
    weights = np.linalg.solve(centred.T @ centred + .01 * np.eye(2), centred.T @ (y - y.mean()))
    ridge = y.mean() + (np.array([.5, .1]) - x.mean(0)) @ weights
    assert (got[0].n_measured, got[0].mean_centered) == (4, pytest.approx(.3))
    assert (got[0].simple, got[0].ridge, got[0].estimate) == pytest.approx((simple, ridge, (simple + ridge) / 2))


def test_score_estimate_needs_two_models(spark):
    tasks = spark.createDataFrame([("a", "multiple_choice"), ("c", "schema")], "label string, task_type string")
    for full in ({}, {"m1": {"a": .1, "c": .2, "CORE": .15}}):
        row = calibration.estimate_scores(_scores(spark, full | {"new": {"a": .5}}), tasks).first()
        assert (row.n_measured, row.simple, row.ridge, row.estimate) == (len(full), None, None, None)


def test_collection_import(spark, tmp_path):
    texts = {i: "x" * (99 + i % 3) for i in range(3000)} | {3000: None, 3001: ""}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus.collection_import(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == [i for i, t in texts.items() if len(t or "") >= 100]
    assert all(r.n_chars == len(texts[r.doc_id]) and r.shard_no is None for r in got)  # the first shard never fills up
