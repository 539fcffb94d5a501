"""Conversation jobs against plain-Python statements of the rules."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex

from chat_reference import classify_line
from tables import data_dir
from tokenmill.functions.bpe import merge_piece
from tokenmill.functions.text import PRETOKEN_PATTERN
from tokenmill.plans import chat
from tokenmill.sources.tables import read_table

# Lines made up for the test, covering every outcome.
ODD_LINES = [
    '[{"role":"user","content":"hi"},{"role":"assistant","content":"hello"}]',
    '  {"messages":[{"role":"system","content":"be brief"},{"role":"user","content":"q"},'
    '{"role":"assistant","content":[{"type":"text","text":"a"},{"type":"python","text":"1+1"},'
    '{"type":"python_output","text":"2"}]}],"metadata":{"x":1}}  ',
    "",
    "   ",
    '[{"role":"user","content":"x"}',
    '"just a string"',
    '{"messages": 5}',
    '[{"role":"user","content":"only one"}]',
    '[{"role":"assistant","content":"a"},{"role":"user","content":"b"}]',
    '[{"role":"user","content":"a"},{"role":"tool","content":"b"}]',
    '[{"role":"user","content":5},{"role":"assistant","content":"b"}]',
    '[{"role":"user","content":"  "},{"role":"assistant","content":"b"}]',
    '[{"role":"user","content":[{"type":"text","text":"a"}]},{"role":"assistant","content":"b"}]',
    '[{"role":"user","content":"a"},{"role":"assistant","content":[{"type":"image","text":"b"}]}]',
    '[{"role":"user","content":"caf\\u00e9 \\ud83d\\ude00"},{"role":"assistant","content":"ok"},'
    '{"role":"user","content":"again"}]',
]


def _lines_df(spark, lines):
    return spark.createDataFrame([("f.jsonl", i + 1, l) for i, l in enumerate(lines)],
                                 "file string, line_no int, line string")


def _as_py(messages):
    return None if messages is None else [(m.role, [(p.type, p.text) for p in m.parts]) for m in messages]


@pytest.mark.parametrize("source", ["made_up", "odd", "sf0.01"])
def test_classification_matches_python(spark, source):
    if source == "made_up":
        df = _lines_df(spark, ODD_LINES)
    else:
        df = read_table(spark, data_dir(source), "chat_lines")
    got = {(r.file, r.line_no): (r.outcome, _as_py(r.messages)) for r in chat.classify_lines(df).collect()}
    want = {(r.file, r.line_no): classify_line(r.line) for r in df.collect()}
    assert got == want


def test_validation_report_counts(spark):
    df = _lines_df(spark, ODD_LINES)
    got = {r.outcome: r.n for r in chat.validation_counts(df).collect()}
    assert got == dict(Counter(classify_line(l)[0] for l in ODD_LINES))


def _limits(line):
    s = line.strip()
    try:
        v = json.loads(s)
    except ValueError:
        return None
    msgs = v if isinstance(v, list) else v.get("messages") if isinstance(v, dict) else None
    if not isinstance(msgs, list):
        return None
    if not msgs:
        return "empty"
    if len(msgs) > 500:
        return "too_many_messages"
    if any(not isinstance(m, dict) or m.get("role") not in ("user", "assistant") for m in msgs):
        return "bad_role"
    if any(not isinstance(m.get("content"), str) or m["content"] == "" for m in msgs):
        return "bad_content"
    if any(len(m["content"]) > 8000 for m in msgs):
        return "message_too_long"
    if sum(len(m["content"]) for m in msgs) > 32000:
        return "conversation_too_long"
    return "ok"


def test_request_limits_match_python(spark):
    lines = ODD_LINES + ['[{"role":"user","content":"' + "x" * 8001 + '"}]',
                         "[" + ",".join(['{"role":"user","content":"' + "y" * 7000 + '"}'] * 5) + "]",
                         "[" + ",".join(['{"role":"user","content":"z"}'] * 501) + "]", "[]"]
    got = {r.line_no: (r.ok, r.reason) for r in chat.check_request_limits(_lines_df(spark, lines)).collect()}
    want = {}
    for i, l in enumerate(lines):
        w = _limits(l)
        if w is not None:
            want[i + 1] = (w == "ok", None if w == "ok" else w)
    assert got == want


def test_system_message_is_folded(spark):
    good, _ = chat.ingest_conversations(_lines_df(spark, ODD_LINES))
    got = {r.line_no: _as_py(r.messages) for r in chat.fold_system_message(good).collect()}
    assert got[2][0] == ("user", [("text", "be brief\n\nq")])
    assert len(got[2]) == 2
    assert got[1] == [("user", [("text", "hi")]), ("assistant", [("text", "hello")])]


def _render_python(msgs, ranks, drop_last=False, cap=2048):
    rx = regex.compile(PRETOKEN_PATTERN)

    def enc(t):
        return [x for p in rx.findall(t) for x in merge_piece(p.encode(), ranks)]

    ids, mask = [32759], [0]
    for role, parts in (msgs[:-1] if drop_last else msgs):
        if role == "assistant":
            ids.append(32762)
            mask.append(0)
            for typ, text in parts:
                t = enc(text)
                seg, flag = ([32764, *t, 32765], 1) if typ == "python" else \
                    ([32766, *t, 32767], 0) if typ == "python_output" else (t, 1)
                ids += seg
                mask += [flag] * len(seg)
            ids.append(32763)
            mask.append(1)
        else:
            t = [x for _, text in parts for x in enc(text)]
            seg = [32760, *t, 32761]
            ids += seg
            mask += [0] * len(seg)
    return ids[:cap], mask[:cap]


def test_render_and_mask_spans_match_python(spark):
    base = data_dir("sf0.001")
    ranks = {}
    for r in pq.read_table(f"{base}/vocab.parquet").to_pylist():
        if r["special_name"] is None:
            ranks.setdefault(r["token_bytes"], r["token_id"])
    merged = chat.merge_system_message(spark, base).collect()
    first_file = min(r.file for r in merged)
    convs = {r.line_no: _as_py(r.messages) for r in merged if r.file == first_file}
    rendered = {(r.file, r.line_no): (list(r.ids), list(r.mask)) for r in chat.render_conversation(spark, base).collect()}
    for line_no, msgs in convs.items():
        assert rendered[(first_file, line_no)] == _render_python(msgs, ranks)
    spans = chat.mask_spans(spark, base).collect()
    total = Counter()
    for s in spans:
        total[(s.file, s.line_no)] += s.length
        ids, mask = rendered[(s.file, s.line_no)]
        assert set(mask[s.start:s.start + s.length]) == {s.mask}
    assert all(total[k] == len(v[0]) for k, v in rendered.items())
    prompts = {(r.file, r.line_no): list(r.ids) for r in chat.render_for_completion(spark, base).collect()}
    for line_no, msgs in convs.items():
        if msgs[-1][0] == "assistant":
            assert prompts[(first_file, line_no)] == _render_python(msgs, ranks, drop_last=True)[0] + [32762]


def test_sink_lines_read_back_unchanged(spark, tmp_path):
    base = data_dir("sf0.01")
    good = chat.chat_jsonl_ingest(spark, base)
    lines = chat.conversation_lines(good)
    out = str(tmp_path / "lines")
    chat.write_conversation_lines(lines, out, mode="overwrite")
    chat.write_conversation_lines(lines, out, mode="overwrite")
    written = spark.read.text(out).collect()
    assert len(written) == good.count()
    back = spark.createDataFrame([("w", i + 1, r.value) for i, r in enumerate(written)],
                                 "file string, line_no int, line string")
    again, bad = chat.ingest_conversations(back)
    assert bad.count() == 0
    want = sorted(repr(_as_py(r.messages)) for r in good.collect())
    assert sorted(repr(_as_py(r.messages)) for r in again.collect()) == want
    chat.write_conversation_lines(lines, out, mode="append")
    assert spark.read.text(out).count() == 2 * len(written)


def test_task_mixture_order_matches_python(spark):
    import hashlib
    base = data_dir("sf0.01")
    got = {(r.source, r.local_key, r.epoch): r.position for r in chat.task_mixture(spark, base).collect()}
    keys = [("chat", f"{r.file}:{r.line_no}", e) for r in chat.chat_jsonl_ingest(spark, base).collect() for e in (1, 2)]
    for r in pq.read_table(f"{base}/gen_items.parquet").to_pylist():
        if r["task"] in ("math_word", "spell_count"):
            keys.append(("math" if r["task"] == "math_word" else "spell", str(r["item_id"]), 1))
    order = sorted(keys, key=lambda k: (hashlib.md5(f"42|{k[0]}|{k[1]}|{k[2]}".encode()).hexdigest(), k))
    assert got == {k: i for i, k in enumerate(order)}


def test_incomplete_pairs_are_set_aside(spark):
    # Made-up turns: a full pair, a blank question, a blank reply and no reply.
    turns = spark.createDataFrame(
        [(1, 0, "user", " hi "), (1, 1, "assistant", "hello"), (1, 2, "user", " "), (1, 3, "assistant", "what?"),
         (2, 0, "user", "why"), (2, 1, "assistant", "\t"), (3, 5, "user", "bye"), (3, None, "user", "x")],
        "conv_id long, turn int, role string, text string")
    assert {tuple(r) for r in chat.incomplete_pairs(turns).collect()} == {
        (1, 2, "", "no_instruction"), (2, 0, "why", "no_response"), (3, 5, "bye", "no_response")}
    assert [tuple(r) for r in chat.instruction_response_pairs(turns).collect()] == [(1, 0, "hi", "hello")]
