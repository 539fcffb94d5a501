import pytest

from tables import data_dir
from tokenmill.functions import calculator
from tokenmill.operators.tokenize import VocabHandle, decode_ids
from tokenmill.plans.chat import SPECIAL_NAMES
from tokenmill.plans.tool_replay import replay, replay_tools
from tokenmill.sources.tables import read_table

BOS, END, CALL, CALLED, OUT, DONE = 90, 91, 92, 93, 94, 95
SPECIAL = {"bos": BOS, "assistant_end": END, "python_start": CALL, "python_end": CALLED, "output_start": OUT,
           "output_end": DONE}


@pytest.mark.parametrize("drawn, tokens, mask, calls", [
    ([1, 2, END, 3], [1, 2], [1, 1], 0),
    ([1, BOS, 3], [1], [1], 0),
    ([CALL, 4, CALLED, 1, 1, 1, 1, 5], [CALL, 4, CALLED, OUT, 4, 4, DONE, 5], [1, 1, 1, 0, 0, 0, 0, 1], 1),
    # Replaced tokens neither end the sequence nor open a call.
    ([CALL, 4, CALLED, END, CALL, BOS, 1, 5, CALLED], [CALL, 4, CALLED, OUT, 4, 4, DONE, 5, CALLED],
     [1, 1, 1, 0, 0, 0, 0, 1, 1], 1),
    ([CALL, 0, CALLED, 7], [CALL, 0, CALLED, 7], [1] * 4, 0),  # no value
    ([CALL, 0, CALL, 4, CALLED, 1], [CALL, 0, CALL, 4, CALLED, OUT], [1] * 5 + [0], 1),  # opened afresh, cut short
    ([CALLED, 4], [CALLED, 4], [1, 1], 0),
    ([], [], [], 0),
])
def test_replay(drawn, tokens, mask, calls):
    assert replay(drawn, SPECIAL, lambda call: [4, 4] if call == [4] else None) == (tokens, mask, calls)


@pytest.mark.parametrize("expression, text", [
    ("2*3", "6"), ("6/3", "2.0"), ("1.50*2", "3.0"), ("99999999*99999999", "9999999800000001"), ("1,000-1", "999"),
    ("10000000000000000/1", "10000000000000000.0"), ("1/3", "0.3333333333333333"), ("'banana'.count('an')", "2"),
    ("1/0", None), ("2**3", None), ("", None)])
def test_value_texts(expression, text):
    value = calculator.result(expression)
    assert (None if value is None else calculator.as_text(value)) == text


def test_outputs_are_forced_into_token_streams(spark):
    vocab = VocabHandle(read_table(spark, data_dir("sf0.001"), "vocab"))
    s = {k: vocab.special(v) for k, v in SPECIAL_NAMES.items()}
    text = [*b"so "]
    rows = [(1, [*text, s["python_start"], *b"12*12", s["python_end"], *b"xxxxxxxxxxxx", s["assistant_end"], 65]), (2, None)]
    got = replay_tools(spark.createDataFrame(rows, "item_id long, drawn array<int>"), vocab)
    first, second = decode_ids(got, vocab, keep=("item_id", "mask", "n_calls")).orderBy("item_id").collect()
    assert first.text.startswith("so <|python_start|>12*12<|python_end|><|output_start|>144<|output_end|>xxxx")
    assert first.n_calls == 1 and first.text.endswith("x") and first.mask[:10] == [1] * 10
    assert (second.text, second.mask, second.n_calls) == ("", [], 0)
