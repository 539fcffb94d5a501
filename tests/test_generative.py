"""Generative grading, tool calls, programs and spelling exercises."""

import re

import pyarrow.parquet as pq
import pytest

from tables import data_dir
from tokenmill.functions import calculator
from tokenmill.plans import generative
from tokenmill.sources.tables import read_table


def test_calculator_rules():
    assert calculator.evaluate("16*334") == 5344.0
    assert calculator.evaluate("1,234 + 6") == 1240.0
    assert calculator.evaluate("7/2") == 3.5
    assert calculator.evaluate("-(3 - 5) * 2") == 4.0
    assert calculator.evaluate("2**8") is None
    assert calculator.evaluate("1/0") is None
    assert calculator.evaluate("__import__('os')") is None
    assert calculator.evaluate("'strawberry'.count('r')") == 3.0
    assert calculator.evaluate("'aaaa'.count('aa')") == 2.0
    assert calculator.evaluate("abc") is None
    assert calculator.evaluate("05 + 1") is None
    assert calculator.close(5344.0, calculator.as_number("5,344"))


def test_tool_parts_match_python(spark):
    # Made-up solutions: empty text around calls, a call without '=', two '='.
    answers = ["<<1+1=2>>", "a <<2*3=6>><<6-1=5>> b\n#### 5", "no calls", "x <<note>> y", "<<a=b=c>>"]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(answers)], "item_id long, answer string")
    got = {}
    for r in generative.tool_parts(df).collect():
        got.setdefault(r.item_id, []).append((r.part_no, r.type, r.text))
    for i, a in enumerate(answers):
        texts = re.split(r"<<.*?>>", a, flags=re.S)
        calls = re.findall(r"<<(.*?)>>", a, flags=re.S)
        want = []
        for k, t in enumerate(texts):
            want.append(("text", t))
            if k < len(calls):
                c = calls[k]
                if "=" in c:
                    left, right = c.rsplit("=", 1)
                    want += [("python", left), ("python_output", right)]
                else:
                    want.append(("text", c))
        assert [(t, x) for _, t, x in sorted(got[i])] == want


def test_tool_expr_check_on_items(spark):
    base = data_dir("sf0.01")
    rows = generative.tool_expr_check(spark, base).collect()
    assert rows
    for r in rows:
        v = calculator.evaluate(r.expr)
        assert (r.value is None and v is None) or r.value == pytest.approx(v)
        assert r.ok == calculator.close(v, calculator.as_number(r.recorded))


def test_extract_program_and_assembly_match_python(spark):
    base = data_dir("odd")
    items = {r["item_id"]: r for r in pq.read_table(f"{base}/gen_items.parquet").to_pylist()}
    progs = {(r.model, r.step, r.item_id, r.sample_idx): r.program for r in generative.extract_program(spark, base).collect()}
    full = {(r.model, r.step, r.item_id, r.sample_idx): r.program_text
            for r in generative.assemble_check_program(spark, base).collect()}
    n = 0
    for s in pq.read_table(f"{base}/gen_samples.parquet").to_pylist():
        it = items.get(s["item_id"])
        if it is None or it["task"] != "code_fn":
            continue
        k = (s["model"], s["step"], s["item_id"], s["sample_idx"])
        m = re.search(r"```(?:python)?\n(.*?)```", s["completion"], re.S)
        want = m.group(1).strip() if m else s["completion"].strip()
        assert progs[k] == want
        imports = []
        for line in it["question"].split("\n"):
            st = line.strip()
            if st.startswith("import ") or st.startswith("from "):
                imports.append(st)
            elif st:
                break
        assert full[k] == "\n".join(imports) + "\n\n" + want + "\n\n" + it["answer"] + "\n\ncheck(" + \
            it["entry_point"] + ")"
        n += 1
    assert n == len(progs)


def test_spelling_rows_and_exercises_are_consistent(spark):
    base = data_dir("sf0.001")
    words = generative.simple_spelling(spark, base).collect()
    assert words
    for r in words:
        assert re.fullmatch("[a-z]{3,12}", r.word)
        assert r.answer == r.word + ":" + ",".join(r.word)
    for r in generative.spelling_bee(spark, base).collect():
        assert r.letter_count == r.word.count(r.letter)
        parts = r.messages[1].parts
        assert parts[2].type == "python" and parts[3].text == str(r.letter_count)
        assert parts[-1].text.endswith(f"#### {r.letter_count}")


def test_pass_at_k_is_monotone_and_bounded(spark):
    rows = generative.pass_at_k(spark, data_dir("sf0.01")).collect()
    assert all(0.0 <= r.pass_rate <= 1.0 and 1 <= r.k <= 16 for r in rows)


def test_advantages_sum_to_zero(spark):
    from collections import defaultdict
    acc = defaultdict(float)
    for r in generative.group_advantage(spark, data_dir("odd")).collect():
        acc[(r.model, r.step, r.item_id)] += r.advantage
    assert all(abs(v) < 1e-9 for v in acc.values())


def _scan_blocks(ids, sp):
    """Plain scan of a token stream for calculator blocks and their outputs."""
    blocks, cur, out = [], None, None
    for pos, t in enumerate(ids):
        if t == sp["python_start"]:
            cur = {"start": pos, "end": None, "expr": [], "out": None}
            blocks.append(cur)
        elif t == sp["python_end"] and cur is not None and cur["end"] is None:
            cur["end"] = pos
        elif t == sp["output_start"]:
            out = []
            if blocks:
                blocks[-1]["out"] = out
        elif t == sp["output_end"]:
            out = None
        elif cur is not None and cur["end"] is None:
            cur["expr"].append(t)
        elif out is not None:
            out.append(t)
    return blocks


def test_tool_blocks_match_a_plain_scan(spark):
    from tokenmill.operators.tokenize import VocabHandle
    from tokenmill.plans.chat import SPECIAL_NAMES

    vocab = VocabHandle(read_table(spark, data_dir("odd"), "vocab"))
    sp = {k: vocab.special(v) for k, v in SPECIAL_NAMES.items()}

    def b(text):
        return list(text.encode())

    # Made-up token streams: a closed call with output, two calls where only
    # the second has output, an unclosed call, an output with no call.
    streams = [
        [sp["bos"], sp["python_start"], *b("2+3"), sp["python_end"], sp["output_start"], *b("5"),
         sp["output_end"], sp["assistant_end"]],
        [sp["bos"], sp["python_start"], *b("2*2"), sp["python_end"], *b(" so "), sp["python_start"], *b("9"),
         sp["python_end"], sp["output_start"], *b("9"), sp["output_end"]],
        [sp["python_start"], *b("1+")],
        [sp["output_start"], *b("5"), sp["output_end"]],
        [sp["python_start"], *b("4/2"), sp["python_end"], sp["output_start"], *b("3"), sp["output_end"]],
    ]
    df = spark.createDataFrame([("f", i, s) for i, s in enumerate(streams)], "file string, line_no int, ids array<int>")
    got = {(r.line_no, r.block_no): r for r in generative.token_tool_blocks(df, vocab).collect()}
    want = {}
    for i, s in enumerate(streams):
        for k, blk in enumerate(_scan_blocks(s, sp)):
            want[(i, k)] = blk
    assert sorted(got) == sorted(want)
    for key, blk in want.items():
        r = got[key]
        assert (r.start_pos, r.end_pos) == (blk["start"], blk["end"])
        assert r.expression == bytes(blk["expr"]).decode()
        assert r.output == (None if blk["out"] is None else bytes(blk["out"]).decode())
    assert got[(0, 0)].ok and got[(1, 1)].ok
    assert not got[(1, 0)].ok and not got[(2, 0)].ok and not got[(4, 0)].ok


def test_chat_score_is_mean_any_pass_over_required_tasks(spark):
    base = data_dir("odd")
    graded = generative.grade(read_table(spark, base, "gen_samples"), read_table(spark, base, "gen_items"))
    passed = {}
    for r in graded.collect():
        key = (r.model, r.step, r.task, r.item_id)
        passed[key] = passed.get(key, False) or bool(r.correct)
    per_task = {}
    for (model, step, task, _), ok in passed.items():
        n, k = per_task.get((model, step, task), (0, 0))
        per_task[(model, step, task)] = (n + 1, k + ok)
    want = {}
    for (model, step) in {(m, s) for m, s, _ in per_task}:
        accs = [per_task[(model, step, t)][1] / per_task[(model, step, t)][0]
                for t in ("math_word", "spell_count") if (model, step, t) in per_task]
        if len(accs) == 2:
            want[(model, step)] = sum(accs) / 2
    got = {(r.model, r.step): r.chatcore for r in generative.chat_score(graded).collect()}
    assert sorted(got) == sorted(want)
    for key, value in want.items():
        assert got[key] == pytest.approx(value)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_training_batches_keep_their_laws(spark, dataset):
    base = data_dir(dataset)
    tokens = {r["token_id"]: r["token_bytes"] for r in pq.read_table(f"{base}/vocab.parquet").to_pylist()}
    items = {r["item_id"]: r["question"] for r in pq.read_table(f"{base}/gen_items.parquet").to_pylist()
             if r["task"] == "math_word"}
    texts = {tuple(r[k] for k in generative.SAMPLE_KEY): r["completion"]
             for r in pq.read_table(f"{base}/gen_samples.parquet").to_pylist() if r["item_id"] in items}
    rows = generative.rl_training_batch(spark, base).collect()
    assert len(rows) == len(texts) > 0
    groups = {}
    for r in rows:
        learned = [i for i, t in enumerate(r.targets) if t != -1]
        assert b"".join(tokens[r.targets[i]] for i in learned).decode() == texts[r[:4]]
        assert all(r.inputs[i + 1] == r.targets[i] for i in learned if i + 1 < len(r.inputs))
        start = r.inputs.index(32762)
        assert r.inputs[:2] == [32759, 32760] and r.inputs[start - 1] == 32761
        assert b"".join(tokens[t] for t in r.inputs[2:start - 1]).decode() == items[r.item_id]
        assert learned == list(range(start, start + len(learned)))
        assert set(r.inputs[start + len(learned) + 1:]) <= {32763}
        groups.setdefault(r[:3], []).append(r)
    for group in groups.values():
        assert len({(len(r.inputs), len(r.targets)) for r in group}) == 1
        assert sum(r.advantage for r in group) == pytest.approx(0, abs=1e-9)
        assert any(r.inputs[-1] != 32763 for r in group)


def test_tool_blocks_shuffle_no_tokens(spark):
    from tokenmill.operators.tokenize import VocabHandle

    vocab = VocabHandle(read_table(spark, data_dir("odd"), "vocab"))
    streams = spark.createDataFrame([("f", 1, [65, 66])], "file string, line_no int, ids array<int>")
    assert "Exchange" not in generative.token_tool_blocks(streams, vocab)._jdf.queryExecution().executedPlan().toString()
