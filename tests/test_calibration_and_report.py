"""Calibration fits against numpy on the collected per-model features, the
curriculum order against a Python sort, option letters, padded batches and
the summary report against the jobs it is built from."""

import numpy as np
import pytest

from tables import data_dir
from tokenmill.plans import calibration, chat, evaluation, report
from tokenmill.sources.tables import read_table


@pytest.fixture(scope="module")
def frame(spark):
    base = data_dir("sf0.1")
    tasks = read_table(spark, base, "eval_tasks")
    f = calibration.calibration_frame(evaluation.core_eval(spark, base), tasks)
    rows = f.collect()
    assert rows, "every model has every feature task at this scale"
    return f, rows


def _matrix(rows):
    models = sorted({r.model for r in rows})
    tasks = sorted({r.task for r in rows})
    x = np.zeros((len(models), len(tasks)))
    y = np.zeros(len(models))
    for r in rows:
        x[models.index(r.model), tasks.index(r.task)] = r.x
        y[models.index(r.model)] = r.y
    return models, tasks, x, y


def test_linear_calibration_matches_numpy(frame):
    f, rows = frame
    models, _, x, y = _matrix(rows)
    avg = x.mean(axis=1)
    slope, intercept = np.polyfit(avg, y, 1)
    pred = slope * avg + intercept
    r2 = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = {r.model: r for r in calibration.fit_on_mean(f).collect()}
    assert sorted(got) == models
    for i, m in enumerate(models):
        assert got[m].avg_centered == pytest.approx(avg[i])
        assert got[m].predicted == pytest.approx(pred[i])
        assert got[m].error == pytest.approx(pred[i] - y[i])
        assert got[m].slope == pytest.approx(slope)
        assert got[m].r2 == pytest.approx(r2)


def test_ridge_calibration_matches_numpy(frame):
    f, rows = frame
    _, tasks, x, y = _matrix(rows)
    xa = np.column_stack([np.ones(len(y)), x])
    got = {r.alpha: r for r in calibration.ridge_fits(f).collect()}
    for alpha in (0.001, 0.01, 0.1, 1.0):
        reg = alpha * np.eye(xa.shape[1])
        reg[0, 0] = 0
        coef = np.linalg.solve(xa.T @ xa + reg, xa.T @ y)
        pred = xa @ coef
        r2 = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        g = got[alpha]
        assert list(g.tasks) == tasks
        assert g.intercept == pytest.approx(coef[0], rel=1e-6, abs=1e-9)
        assert list(g.weights) == pytest.approx(list(coef[1:]), rel=1e-6, abs=1e-9)
        assert g.r2 == pytest.approx(r2, rel=1e-6, abs=1e-9)
        assert g.weight_norm == pytest.approx(np.linalg.norm(coef[1:]), rel=1e-6, abs=1e-9)


def test_task_sequence_is_ordered_concatenation(spark):
    base = data_dir("odd")
    convs = chat.chat_jsonl_ingest(spark, base)
    items = read_table(spark, base, "gen_items")
    got = [(r.source, r.local_key) for r in chat.build_sequence(convs, items).orderBy("position").collect()]
    want = [("chat", f"{r.file}:{r.line_no}") for r in sorted(convs.collect(), key=lambda r: (r.file, r.line_no))]
    for task, source in (("math_word", "math"), ("spell_count", "spell")):
        ids = sorted(r.item_id for r in items.where(items.task == task).collect())
        want += [(source, str(i)) for i in ids]
    assert got == want
    positions = sorted(r.position for r in chat.build_sequence(convs, items).collect())
    assert positions == list(range(len(want)))
    # Many small buckets per file give the same order.
    small = chat.build_sequence(convs, items, block=3).orderBy("position").collect()
    assert [(r.source, r.local_key) for r in small] == want


def test_letter_ids_are_single_byte_tokens(spark):
    got = {r.letter: (r.token_id, r.single_token) for r in evaluation.letter_ids(spark, data_dir("sf0.01")).collect()}
    assert got
    for letter, (tid, single) in got.items():
        assert single and tid == ord(letter)


def test_mc_conversation_format(spark):
    # Made-up item: a question with three options, gold the second.
    items = spark.createDataFrame(
        [(1, "t", 1, "Which?", ["red", "green", "blue"], 1, None, None, None)],
        "item_id long, task string, line_no int, query string, choices array<string>, gold int, "
        "context_options array<string>, continuation string, context string")
    tasks = spark.createDataFrame([("t", "multiple_choice", "u", 0, None, 25.0)],
                                  "label string, task_type string, dataset_uri string, num_fewshot int, "
                                  "continuation_delimiter string, random_baseline double")
    r = evaluation.mc_conversation_rows(items, tasks).collect()[0]
    user, assistant = (m.parts[0].text for m in r.messages)
    assert user == "Which?\n\nA) red\nB) green\nC) blue\n\nWhich option is right? Give its label."
    assert assistant == "B" and r.answer == "B"


def test_report_summary_cells(spark):
    base = data_dir("sf0.01")
    core = {r.model: r.centered for r in evaluation.core_eval(spark, base).where("task = 'CORE'").collect()}
    rows = report.report_summary(spark, base).collect()
    cells = {(r.size, r.metric): r for r in rows}
    for model, value in core.items():
        size, stage = model.rsplit("-", 1)
        assert getattr(cells[(size, "CORE")], stage) == f"{value:,.4f}"
    for size in {r.size for r in rows}:
        metrics = [r.metric for r in rows if r.size == size]
        assert metrics[0] == "CORE"
        middle = metrics[1:-1] if metrics[-1] == "ChatCORE" else metrics[1:]
        assert middle == sorted(middle) and "ChatCORE" not in middle


def test_score_catalog_holds_measured_and_estimated(spark, frame):
    f, _ = frame
    base = data_dir("sf0.1")
    scores = evaluation.core_eval(spark, base)
    fitted = calibration.fit_on_mean(f)
    rows = calibration.catalog_scores(scores, fitted).collect()
    measured = {r.model: r.centered for r in scores.where("task = 'CORE'").collect()}
    estimated = {r.model: r.predicted for r in fitted.collect()}
    assert {(r.model, r.source): r.core for r in rows} == {
        **{(m, "measured"): v for m, v in measured.items()}, **{(m, "estimated"): v for m, v in estimated.items()}}
    depths = [r.depth for r in rows]
    assert depths == sorted(depths)
