"""Rows that used to stop a job or vanish."""

from tokenmill.plans import chat, corpus, tokenizer


def test_conversation_lines_are_single_json_values(spark):
    good = '[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]'  # made up
    lines = {"[]": "too_short", '{"messages": []}': "too_short", good: "ok", f"{good} xyz": "bad_json",
             f"{good}, {good}": "bad_json", "{": "bad_json", "3": "bad_shape", " ": "blank"}
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file string, line_no int, line string")
    got = {r.line_no: r.outcome for r in chat.classify_lines(df).collect()}
    assert [got[i] for i in range(len(lines))] == list(lines.values())
    assert {r.line_no: r.reason for r in chat.check_request_limits(df).collect()} == {0: "empty", 1: "empty", 2: None}


def test_groups_of_ignored_targets_stay(spark):
    losses = spark.createDataFrame([("m", 1, "val", 1, 0, -1, 0.0), ("m", 2, "val", 1, 0, 5, 2.0)],
                                   "model string, step int, split string, seq_id long, pos int, target_id int, nats double")
    lengths = spark.createDataFrame([(5, 2)], "token_id int, n_bytes int")
    got = {r.step: (r.total_bytes, r.bpb) for r in tokenizer.bits_per_byte_table(losses, lengths).collect()}
    assert got[1] == (0, float("inf")) and got[2][0] == 2


def test_mixture_uses_every_shard(spark):
    plan = spark.createDataFrame([("en", i) for i in range(8)] + [(x, i) for x in ("de", "fr") for i in range(3)],
                                 "lang string, shard_no int")
    got = [(r.lang, r.shard_no, r.split) for r in corpus.build_mix_plan(plan).orderBy("mix_idx").collect()]
    want = []
    for g in range(3):
        want += [("en", 2 * g, "train"), ("en", 2 * g + 1, "train"), ("de", g, "train"), ("fr", g, "train")]
    assert got == [*want, ("en", 7, "val")]


def test_instruction_pairs(spark):
    turns = [(1, 1, "user", " q "), (1, 2, "assistant", "　a"), (1, 2, "assistant", "　a"), (1, 3, "user", "x"),
             (2, 1, "user", " "), (2, 2, "assistant", "a"), (3, None, "user", "q"), (4, 1, "user", None)]  # made up
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    assert [tuple(r) for r in chat.instruction_response_pairs(df).collect()] == [(1, 1, "q", "a")]
