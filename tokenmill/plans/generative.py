"""Generative evaluation and tool-use data: answer extraction and grading,
pass@k, any-pass accuracy, rollout statistics and advantages, calculator
call parsing and re-checking, code-task program assembly (never run), and
spelling exercises built from corpus words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenmill.functions import calculator
from tokenmill.functions.text import extract_final_answer, md5_key, strip_ws
from tokenmill.operators.tokenize import VocabHandle, decode_ids, encode_texts, list_offsets, list_slices
from tokenmill.plans.chat import MESSAGES, SPECIAL_NAMES
from tokenmill.plans.corpus import CORPUS_INGEST_SQL, WS, ingest_corpus
from tokenmill.sources.tables import read_table

SAMPLE_KEY = ["model", "step", "item_id", "sample_idx"]

# ---------------------------------------------------------------- grading


def extract_answers(samples: DataFrame) -> DataFrame:
    return samples.select(*SAMPLE_KEY, extract_final_answer("completion").alias("answer"))


def extract_answer(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_answers(read_table(spark, base_dir, "gen_samples"))


def grade(samples: DataFrame, items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Null-safe string comparison of the extracted answers of completion
    and reference; code tasks are left out (they need execution).  ``keep``
    names further columns of the samples to carry along."""
    it = items.where(F.col("task") != "code_fn").select(
        "item_id", "task", extract_final_answer("answer").alias("ref"))
    j = samples.join(it, "item_id")
    pred = extract_final_answer("completion")
    correct = pred.eqNullSafe(F.col("ref"))
    return j.select(*SAMPLE_KEY, "task", pred.alias("pred"), "ref", correct.alias("correct"),
                    F.when(correct, 1.0).otherwise(0.0).alias("reward"),
                    F.length("completion").alias("n_chars"), *keep)


def grade_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    g = grade(read_table(spark, base_dir, "gen_samples"), read_table(spark, base_dir, "gen_items"))
    return g.drop("n_chars")


def _graded(spark, base_dir):
    return grade(read_table(spark, base_dir, "gen_samples"), read_table(spark, base_dir, "gen_items"))


def any_pass(graded: DataFrame) -> DataFrame:
    per_item = graded.groupBy("model", "step", "task", "item_id").agg(F.max("correct").alias("passed"))
    return per_item.groupBy("model", "step", "task").agg(
        F.count(F.lit(1)).alias("n_items"), F.count(F.when(F.col("passed"), 1)).alias("n_passed")) \
        .withColumn("accuracy", F.col("n_passed") / F.col("n_items"))


def any_pass_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return any_pass(_graded(spark, base_dir))


def pass_at(graded: DataFrame, max_k: int = 16) -> DataFrame:
    """Share of items with a correct sample among the first k, for k up to
    the number drawn; an item takes part at k only if it has >= k samples."""
    per_item = graded.groupBy("model", "step", "item_id").agg(
        F.count(F.lit(1)).alias("s"), F.min(F.when(F.col("correct"), F.col("sample_idx"))).alias("f"))
    ks = per_item.select("model", "step", "f", F.explode(
        F.sequence(F.lit(1), F.least(F.col("s"), F.lit(max_k)))).alias("k"))
    return ks.groupBy("model", "step", "k").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count(F.when(F.col("f") < F.col("k"), 1)).alias("_pass")) \
        .select("model", "step", F.col("k").cast("int"), "n_items",
                (F.col("_pass") / F.col("n_items")).alias("pass_rate"))


def pass_at_k(spark: SparkSession, base_dir: str, max_k: int = 16) -> DataFrame:
    return pass_at(_graded(spark, base_dir), max_k)


def rollouts(graded: DataFrame) -> DataFrame:
    per_item = graded.groupBy("model", "step", "item_id").agg(
        F.avg("reward").alias("r"), F.count(F.lit(1)).alias("n"), F.sum("n_chars").alias("c"))
    return per_item.groupBy("model", "step").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("n").cast("long").alias("n_samples"),
        F.avg("r").alias("mean_reward"), (F.sum("c") / F.sum("n")).alias("mean_chars"))


def rollout_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollouts(_graded(spark, base_dir))


def advantages(graded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    w = Window.partitionBy("model", "step", "item_id")
    return graded.select(*SAMPLE_KEY, "reward", (F.col("reward") - F.avg("reward").over(w)).alias("advantage"), *keep)


def group_advantage(spark: SparkSession, base_dir: str) -> DataFrame:
    return advantages(_graded(spark, base_dir))


def training_batches(samples: DataFrame, items: DataFrame, vocab: VocabHandle, prompt_tokens: int = 2048) -> DataFrame:
    """Sampled answers as token inputs and targets with their advantages.

    A sequence is the item's question as a user turn, cut to
    ``prompt_tokens``, the start of the assistant's turn, and the whole
    completion.  The samples of a model, step and item are padded to the
    longest among them; targets are -1 on the prompt and on the padding."""
    special = {k: vocab.special(name) for k, name in SPECIAL_NAMES.items()}
    ask = encode_texts(items, vocab, "question", keep=("item_id",))
    prompt = F.concat(F.array(F.lit(special["bos"]), F.lit(special["user_start"])), "ids",
                      F.array(F.lit(special["user_end"])))
    prompts = ask.select("item_id", F.concat(F.slice(prompt, 1, prompt_tokens), F.array(
        F.lit(special["assistant_start"]))).alias("_prompt"))
    scored = advantages(grade(samples, items, keep=("completion",)), keep=("completion",))
    answers = encode_texts(scored, vocab, "completion", keep=(*SAMPLE_KEY, "advantage"))
    longest = F.max("n_tokens").over(Window.partitionBy("model", "step", "item_id"))
    rows = answers.withColumn("_pad", longest - F.col("n_tokens")).join(prompts, "item_id")
    sequence = F.concat("_prompt", "ids", F.array_repeat(F.lit(special["assistant_end"]), F.col("_pad")))
    unlearned = F.lit(-1)
    targets = F.concat(F.array_repeat(unlearned, F.size("_prompt") - 1), "ids", F.array_repeat(unlearned, F.col("_pad")))
    return rows.select(*SAMPLE_KEY, F.slice(sequence, F.lit(1), F.size(sequence) - 1).alias("inputs"),
                       targets.alias("targets"), "advantage")


def rl_training_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reinforcement-learning batches from the sampled answers to math word problems."""
    items = read_table(spark, base_dir, "gen_items").where(F.col("task") == "math_word")
    return training_batches(read_table(spark, base_dir, "gen_samples"), items,
                            VocabHandle(read_table(spark, base_dir, "vocab")))


def chat_score(graded: DataFrame, required_tasks=("math_word", "spell_count"),
               baselines: dict | None = None) -> DataFrame:
    """Per (model, step): mean of baseline-centred any-pass accuracies over
    the required tasks, reported only when every one of them is present.
    Generative tasks have a 0 baseline unless ``baselines`` says otherwise."""
    return chat_score_from_accuracy(any_pass(graded), required_tasks, baselines)


def chat_score_from_accuracy(accuracy: DataFrame, required_tasks=("math_word", "spell_count"),
                             baselines: dict | None = None) -> DataFrame:
    """The chat score from per (model, step, task) any-pass accuracies."""
    baselines = baselines or {}
    acc = accuracy.where(F.col("task").isin(*required_tasks))
    b = F.lit(0.0)
    for task, value in baselines.items():
        b = F.when(F.col("task") == task, F.lit(value)).otherwise(b)
    acc = acc.withColumn("centered", (F.col("accuracy") - b) / (1 - b))
    out = acc.groupBy("model", "step").agg(
        F.count(F.lit(1)).cast("int").alias("n_tasks"), F.avg("centered").alias("chatcore"),
        F.avg("accuracy").alias("mean_accuracy"))
    return out.where(F.col("n_tasks") == len(required_tasks))


def chatcore_metric(spark: SparkSession, base_dir: str) -> DataFrame:
    return chat_score(_graded(spark, base_dir))


# ---------------------------------------------------------------- tool calls


def tool_parts(items: DataFrame) -> DataFrame:
    """Split solutions on <<...>> calls: text between calls (empty included)
    is a 'text' part; a call splits at its last '=' into 'python' and
    'python_output', or stays one 'text' part without '='."""
    texts = F.split(F.col("answer"), r"(?s)<<.*?>>", -1)
    calls = F.regexp_extract_all(F.col("answer"), F.lit(r"(?s)<<(.*?)>>"), 1)
    s = items.select("item_id", texts.alias("_texts"), calls.alias("_calls"))

    def call_parts(c):
        has_eq = F.instr(c, "=") > 0
        left = F.regexp_extract(c, r"(?s)^(.*)=", 1)
        right = F.regexp_extract(c, r"(?s)^.*=(.*)$", 1)
        return F.when(has_eq, F.array(F.struct(F.lit("python").alias("type"), left.alias("text")),
                                      F.struct(F.lit("python_output").alias("type"), right.alias("text")))) \
            .otherwise(F.array(F.struct(F.lit("text").alias("type"), c.alias("text"))))

    parts = F.flatten(F.transform(F.sequence(F.lit(0), F.size("_calls")), lambda i: F.concat(
        F.array(F.struct(F.lit("text").alias("type"), F.element_at("_texts", i + 1).alias("text"))),
        F.when(i < F.size("_calls"), call_parts(F.element_at("_calls", i + 1)))
        .otherwise(F.array().cast(T.ArrayType(T.StructType([
            T.StructField("type", T.StringType(), False), T.StructField("text", T.StringType())])))))))
    return s.select("item_id", F.posexplode(parts).alias("part_no", "p")).select(
        "item_id", F.col("part_no").cast("int"), F.col("p.type").alias("type"), F.col("p.text").alias("text"))


def parse_tool_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    items = read_table(spark, base_dir, "gen_items").where(F.col("task") == "math_word")
    return tool_parts(items)


def check_calls(parts: DataFrame) -> DataFrame:
    """Pair python/python_output parts per call and re-evaluate them."""
    w = Window.partitionBy("item_id").orderBy("part_no")
    py = parts.where(F.col("type").isin("python", "python_output")) \
        .withColumn("_next", F.lead("text").over(w)).where(F.col("type") == "python")
    wc = Window.partitionBy("item_id").orderBy("part_no")
    py = py.select("item_id", (F.row_number().over(wc) - 1).cast("int").alias("call_no"),
                   F.col("text").alias("expr"), F.col("_next").alias("recorded"))
    schema = T.StructType(py.schema.fields + [T.StructField("value", T.DoubleType()),
                                              T.StructField("ok", T.BooleanType())])

    def run(batches):
        for pdf in batches:
            vals = [calculator.evaluate(e) for e in pdf["expr"]]
            oks = [calculator.close(v, calculator.as_number(r)) for v, r in zip(vals, pdf["recorded"])]
            pdf = pdf.copy()
            pdf["value"] = pd.Series(vals, dtype="float64")
            pdf["ok"] = oks
            yield pdf

    return py.mapInPandas(run, schema)


def tool_expr_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_calls(parse_tool_calls(spark, base_dir))


def calls_in(ids: np.ndarray, sp: dict[str, int]) -> Iterator[tuple[int, int | None, np.ndarray, np.ndarray | None]]:
    """The calls of one token stream: start and end marker, tokens of the
    expression and of the output that follows."""
    def seen(name):
        return np.cumsum(ids == sp[name])

    def inside(opening, closing):
        return seen(opening) > seen(closing) - (ids == sp[closing])

    starts, ends = (np.flatnonzero(ids == sp[k]) for k in ("python_start", "python_end"))
    text = ~np.isin(ids, [sp[k] for k in ("python_start", "python_end", "output_start", "output_end")])
    in_call = inside("python_start", "python_end")
    in_output = text & ~in_call & inside("output_start", "output_end")
    in_call &= text
    for start, after in zip(starts, [*starts[1:], len(ids)]):
        block, end = slice(start, after), ends[(ends > start) & (ends < after)]
        output = ids[block][in_output[block]]
        yield int(start), int(end[0]) if len(end) else None, ids[block][in_call[block]], output if len(output) else None


def token_tool_blocks(rendered: DataFrame, vocab: VocabHandle) -> DataFrame:
    """Calculator calls found in token streams (file, line_no, ids).

    A block opens at python_start and closes at python_end; the tokens
    between them are the expression.  The output block (between
    output_start and output_end) that follows a call holds its recorded
    result.  Per block: its number in the stream, the marker positions
    (end null when the block never closes), the decoded expression and
    output, the calculator's value and whether the recorded output agrees.
    Each stream is searched where it lies, so no token is shuffled."""
    sp = {k: vocab.special(v) for k, v in SPECIAL_NAMES.items()}
    conv = ["file", "line_no"]
    streams = rendered.select(*conv, "ids")
    ints = T.ArrayType(T.IntegerType())
    found = T.StructType([*streams.select(*conv).schema]).add("block_no", T.LongType()).add("start_pos", T.IntegerType()) \
        .add("end_pos", T.IntegerType()).add("expr_ids", ints).add("out_ids", ints)
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())]

    def find(batches):
        for part in list_slices(batches, "ids"):
            ids, at = part.column("ids").flatten().to_numpy(), list_offsets(part.column("ids"))
            blocks = [(row, n, *call) for row in range(len(part))
                      for n, call in enumerate(calls_in(ids[at[row]:at[row + 1]], sp))]
            if blocks:
                row, *columns = (pa.array(c, kind) for c, kind in zip(zip(*blocks), types))
                yield pa.RecordBatch.from_arrays([*(part.column(c).take(row) for c in conv), *columns], found.names)

    blocks = streams.mapInArrow(find, found)
    keep = (*conv, "block_no", "start_pos", "end_pos", "out_ids")
    blocks = decode_ids(blocks, vocab, "expr_ids", keep=keep, out="expression")
    blocks = decode_ids(blocks, vocab, "out_ids", keep=(*conv, "block_no", "start_pos", "end_pos", "expression"),
                        out="output")
    schema = T.StructType(blocks.schema.fields + [T.StructField("value", T.DoubleType()),
                                                  T.StructField("ok", T.BooleanType())])

    def run(batches):
        for pdf in batches:
            vals = [calculator.evaluate(e) for e in pdf["expression"]]
            oks = [o is not None and calculator.close(v, calculator.as_number(o))
                   for v, o in zip(vals, pdf["output"])]
            pdf = pdf.copy()
            pdf["value"] = pd.Series(vals, dtype="float64")
            pdf["ok"] = oks
            yield pdf

    return blocks.mapInPandas(run, schema)


def tool_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    from tokenmill.plans.chat import render_conversation

    vocab = VocabHandle(read_table(spark, base_dir, "vocab"))
    return token_tool_blocks(render_conversation(spark, base_dir), vocab)


# ---------------------------------------------------------------- code tasks


def programs(samples: DataFrame, items: DataFrame) -> DataFrame:
    code = items.where(F.col("task") == "code_fn").select("item_id")
    block = F.regexp_extract("completion", r"(?s)```(?:python)?\n(.*?)```", 1)
    has = F.col("completion").rlike(r"(?s)```(?:python)?\n(.*?)```")
    return samples.join(code, "item_id").select(
        *SAMPLE_KEY, F.when(has, strip_ws(block)).otherwise(strip_ws("completion")).alias("program"))


def extract_program(spark: SparkSession, base_dir: str) -> DataFrame:
    return programs(read_table(spark, base_dir, "gen_samples"), read_table(spark, base_dir, "gen_items"))


def leading_imports(question) -> "F.Column":
    """Import lines at the top of a prompt: lines starting with 'import '
    or 'from ' (after stripping) before the first other non-blank line."""
    lines = F.transform(F.split(question, "\n", -1), lambda l: strip_ws(l))
    is_imp = lambda l: l.startswith("import ") | l.startswith("from ")
    stop = F.array_position(F.transform(lines, lambda l: (~is_imp(l)) & (l != "")), True)
    head = F.when(stop == 0, lines).otherwise(F.slice(lines, 1, F.greatest(stop - 1, F.lit(0))))
    return F.array_join(F.filter(head, is_imp), "\n")


def assemble_programs(samples: DataFrame, items: DataFrame) -> DataFrame:
    progs = programs(samples, items)
    it = items.where(F.col("task") == "code_fn").select(
        "item_id", leading_imports(F.col("question")).alias("imports"), "answer", "entry_point")
    text = F.concat("imports", F.lit("\n\n"), "program", F.lit("\n\n"), "answer", F.lit("\n\n"),
                    F.lit("check("), "entry_point", F.lit(")"))
    return progs.join(it, "item_id").select(*SAMPLE_KEY, text.alias("program_text"))


def assemble_check_program(spark: SparkSession, base_dir: str) -> DataFrame:
    return assemble_programs(read_table(spark, base_dir, "gen_samples"), read_table(spark, base_dir, "gen_items"))


# ---------------------------------------------------------------- spelling


def corpus_words(corpus: DataFrame, lang: str = "en", min_len: int = 3, max_len: int = 12) -> DataFrame:
    """Distinct lower-case a-z words of a language's documents."""
    words = corpus.where(F.col("lang") == lang).select(
        F.explode(F.split(F.col("text"), r"(?U)\s+")).alias("w"))
    words = words.select(F.lower("w").alias("word"))
    return words.where(F.col("word").rlike(f"^[a-z]{{{min_len},{max_len}}}$")).distinct()


def word_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word list the spelling exercises draw from."""
    corpus, _ = ingest_corpus(read_table(spark, base_dir, "web_docs"))
    return corpus_words(corpus)


def spelling_rows(words: DataFrame) -> DataFrame:
    return words.select("word", F.concat(F.lit("Spell the word: "), "word").alias("prompt"),
                        F.concat("word", F.lit(":"), F.array_join(F.split("word", ""), ",")).alias("answer"))


def simple_spelling(spark: SparkSession, base_dir: str) -> DataFrame:
    corpus, _ = ingest_corpus(read_table(spark, base_dir, "web_docs"))
    return spelling_rows(corpus_words(corpus))


# Questions of the letter-counting exercise.
COUNT_QUESTIONS = [
    "{word}: how often is {letter} used?",
    "Tell me the count of {letter} for this word: {word}",
    "Go through {word} and total every {letter}.",
    "If I delete each {letter} from {word}, how many characters disappear?",
]


def letter_count_exercises(words: DataFrame, seed: int = 42) -> DataFrame:
    """One letter-counting conversation per word.

    A seeded hash picks the question and the letter: one of the word's own,
    or, as one choice among them, the first letter of the alphabet that it
    lacks.  The answer keeps a running total over the letters, has a
    calculator confirm it and ends with '#### n'."""
    alphabet = F.split(F.lit("abcdefghijklmnopqrstuvwxyz"), "")
    own = F.array_distinct(F.split("word", ""))
    choices = F.concat(own, F.slice(F.array_except(alphabet, own), 1, 1))

    def pick(options, salt):
        return F.element_at(options, (F.pmod(F.xxhash64("word", F.lit(seed), F.lit(salt)), F.size(options)) + 1).cast("int"))

    df = words.withColumn("letter", pick(choices, "letter"))
    hits = F.filter(F.split("word", ""), lambda c: c == F.col("letter"))
    df = df.withColumn("letter_count", F.size(hits))
    question = pick(F.array(*map(F.lit, COUNT_QUESTIONS)), "question")
    question = F.replace(F.replace(question, F.lit("{letter}"), F.col("letter")), F.lit("{word}"), F.col("word"))
    totals = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.concat_ws(
        " ", F.substring("word", i, 1), F.lit("->"),
        F.size(F.filter(F.split(F.substring("word", F.lit(1), i), ""), lambda c: c == F.col("letter"))).cast("string")))

    def part(kind, *text):
        return F.struct(F.lit(kind).alias("type"), F.concat(*text).alias("text"))

    count = F.col("letter_count").cast("string")
    parts = F.array(
        part("text", F.lit("Running total of "), "letter", F.lit(":\n"), F.array_join(totals, "\n")),
        part("text", F.lit("\nThe calculator should agree: ")),
        part("python", F.lit("'"), "word", F.lit("'.count('"), "letter", F.lit("')")),
        part("python_output", count),
        part("text", F.lit("\n#### "), count))
    messages = F.array(F.struct(F.lit("user").alias("role"), F.array(part("text", question)).alias("parts")),
                       F.struct(F.lit("assistant").alias("role"), parts.alias("parts")))
    return df.select("word", "letter", "letter_count", messages.cast(MESSAGES).alias("messages"))


def spelling_bee(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    corpus, _ = ingest_corpus(read_table(spark, base_dir, "web_docs"))
    return letter_count_exercises(corpus_words(corpus), seed)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return; the tests compare them.

_EXTRACT = "replace(nullif(regexp_extract({c}, '#### (\\-?[0-9\\.\\,]+)', 1), ''), ',', '')"

EXTRACT_ANSWER_SQL = f"""
SELECT model, step, item_id, sample_idx, {_EXTRACT.format(c='completion')} AS answer FROM gen_samples
"""

GRADE_ANSWERS_SQL = f"""
WITH g AS (SELECT s.model, s.step, s.item_id, s.sample_idx, i.task,
                  {_EXTRACT.format(c='s.completion')} AS pred, {_EXTRACT.format(c='i.answer')} AS ref,
                  length(s.completion) AS n_chars
           FROM gen_samples s JOIN gen_items i USING (item_id) WHERE i.task <> 'code_fn')
SELECT model, step, item_id, sample_idx, task, pred, ref, pred IS NOT DISTINCT FROM ref AS correct,
       CASE WHEN pred IS NOT DISTINCT FROM ref THEN 1.0 ELSE 0.0 END AS reward
FROM g
"""

ANY_PASS_ACCURACY_SQL = f"""
WITH g AS ({GRADE_ANSWERS_SQL}),
     i AS (SELECT model, step, task, item_id, bool_or(correct) AS passed FROM g GROUP BY ALL)
SELECT model, step, task, count(*) AS n_items, count(*) FILTER (WHERE passed) AS n_passed,
       count(*) FILTER (WHERE passed) / count(*) AS accuracy
FROM i GROUP BY model, step, task
"""

PASS_AT_K_SQL = f"""
WITH g AS ({GRADE_ANSWERS_SQL}),
     i AS (SELECT model, step, item_id, count(*) AS s, min(sample_idx) FILTER (WHERE correct) AS f
           FROM g GROUP BY ALL),
     k AS (SELECT model, step, f, unnest(range(1, least(s, 16) + 1)) AS k FROM i)
SELECT model, step, k::INTEGER AS k, count(*) AS n_items, count(*) FILTER (WHERE f < k) / count(*) AS pass_rate
FROM k GROUP BY model, step, k
"""

ROLLOUT_STATS_SQL = """
WITH s AS (SELECT s.model, s.step, s.item_id, length(s.completion) AS c,
                  CASE WHEN replace(nullif(regexp_extract(s.completion, '#### (\\-?[0-9\\.\\,]+)', 1), ''), ',', '')
                            IS NOT DISTINCT FROM
                            replace(nullif(regexp_extract(i.answer, '#### (\\-?[0-9\\.\\,]+)', 1), ''), ',', '')
                       THEN 1.0 ELSE 0.0 END AS reward
           FROM gen_samples s JOIN gen_items i USING (item_id) WHERE i.task <> 'code_fn'),
     i AS (SELECT model, step, item_id, avg(reward) AS r, count(*) AS n, sum(c) AS c FROM s GROUP BY ALL)
SELECT model, step, count(*) AS n_items, sum(n)::BIGINT AS n_samples, avg(r) AS mean_reward,
       sum(c) / sum(n) AS mean_chars
FROM i GROUP BY model, step
"""

GROUP_ADVANTAGE_SQL = f"""
WITH g AS ({GRADE_ANSWERS_SQL})
SELECT model, step, item_id, sample_idx, reward,
       reward - avg(reward) OVER (PARTITION BY model, step, item_id) AS advantage
FROM g
"""

WORD_LIST_SQL = f"""
WITH c AS ({CORPUS_INGEST_SQL}),
     w AS (SELECT lower(unnest(regexp_split_to_array(text, '{WS}+'))) AS word FROM c WHERE lang = 'en')
SELECT DISTINCT word FROM w WHERE regexp_full_match(word, '[a-z]{{3,12}}')
"""
