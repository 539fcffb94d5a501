"""Replay of the calculator on the tokens that chat models drew.

While a model writes, the chat service watches for calculator calls, evaluates
them, and forces the result into the sequence in place of what the model draws
next.  Replaying this on recorded draws gives the sequences that users saw, and
a mask of the tokens that the model wrote itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tokenmill.functions import calculator
from tokenmill.operators.tokenize import VocabHandle, _encoder
from tokenmill.plans.chat import SPECIAL_NAMES


def replay(drawn: list[int], special: dict[str, int], value_ids: Callable[[list[int]], list[int] | None]
           ) -> tuple[list[int], list[int], int]:
    """The final tokens, a mask (1: drawn, 0: forced) and the number of calls
    with a value.

    ``value_ids`` gives the tokens of a call's value, or None.  A forced token
    takes the place of a drawn one, which then has no effect.  The sequence ends
    before a drawn end of the answer or begin of a text."""
    tokens, mask, calls = [], [], 0
    call, forced = None, []
    for token in drawn:
        if forced:
            tokens.append(forced.pop())
            mask.append(0)
            continue
        if token in (special["assistant_end"], special["bos"]):
            break
        tokens.append(token)
        mask.append(1)
        if token == special["python_start"]:
            call = []
        elif token == special["python_end"]:
            value = None if call is None else value_ids(call)
            if value is not None:
                forced = [special["output_start"], *value, special["output_end"]][::-1]
                calls += 1
            call = None
        elif call is not None:
            call.append(token)
    return tokens, mask, calls


def replay_tools(streams: DataFrame, vocab: VocabHandle) -> DataFrame:
    """Replay each row's ``drawn`` tokens.

    Returns the other columns and tokens, mask and n_calls.  A null stream gives
    an empty sequence."""
    special = {k: vocab.special(v) for k, v in SPECIAL_NAMES.items()}
    ranks, token_bytes, key = vocab.ranks_bc, vocab.bytes_bc, vocab.key
    rest = [c for c in streams.columns if c not in ("drawn", "tokens", "mask", "n_calls")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, table = _encoder(key, ranks), token_bytes.value

        def value_ids(call: list[int]) -> list[int] | None:
            value = calculator.result(b"".join(table[i] for i in call).decode("utf-8", "replace"))
            # Numbers are cut like any text: two digits at most, signs and points apart.
            return None if value is None else encoder.encode(re.findall(r"\d{1,2}|\D+", calculator.as_text(value)))

        for batch in batches:
            done = [replay([int(i) for i in d] if d is not None else [], special, value_ids) for d in batch["drawn"]]
            out = batch[rest].copy()
            out["tokens"], out["mask"], out["n_calls"] = (pd.Series(c, index=out.index, dtype=object) for c in zip(*done))
            yield out

    return streams.select(*rest, "drawn").mapInPandas(run, T.StructType([*streams.select(*rest).schema]).add(
        "tokens", T.ArrayType(T.IntegerType())).add("mask", T.ArrayType(T.ByteType())).add("n_calls", T.IntegerType()))
