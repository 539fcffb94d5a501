"""Benchmark (CORE) evaluation jobs: item integrity, sampling, few-shot
selection, prompt rendering, answer spans, per-choice scoring from a table
of model losses, task accuracy, centred accuracy and the CORE score, and
the fixed-width result report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenmill.functions.text import md5_key, rstrip_ws, strip_ws
from tokenmill.operators.ordering import dense_positions
from tokenmill.operators.tokenize import VocabHandle, encode_texts
from tokenmill.session import scratch_root
from tokenmill.sources.tables import read_table

BOS_NAME = "<|bos|>"

# ---------------------------------------------------------------- items


def check_items(items: DataFrame, tasks: DataFrame) -> DataFrame:
    """Items with ``task_type`` and ``reason`` (null when the item fits its
    task type; otherwise the first failed check)."""
    t = tasks.select(F.col("label").alias("task"), "task_type")
    j = items.join(F.broadcast(t), "task", "left")
    ttype = F.col("task_type")

    def bad_gold(arr):
        return F.col("gold").isNull() | (F.col("gold") < 0) | (F.col("gold") >= F.size(arr))

    mc = (F.when(F.col("choices").isNull() | (F.size("choices") == 0), "no_choices")
          .when(bad_gold("choices"), "bad_gold")
          .when(F.col("query").isNull(), "no_query"))
    schema = (F.when(F.col("context_options").isNull() | (F.size("context_options") < 2), "no_choices")
              .when(bad_gold("context_options"), "bad_gold")
              .when(F.col("continuation").isNull(), "no_continuation"))
    lm = F.when(F.col("context").isNull() | F.col("continuation").isNull(), "no_continuation")
    reason = (F.when(ttype.isNull(), "unknown_task")
              .when(ttype == "multiple_choice", mc)
              .when(ttype == "schema", schema)
              .when(ttype == "language_modeling", lm)
              .otherwise("unknown_task"))
    return j.withColumn("reason", reason)


def mc_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    items = read_table(spark, base_dir, "eval_items")
    tasks = read_table(spark, base_dir, "eval_tasks")
    return check_items(items, tasks).where(F.col("reason").isNotNull()) \
        .select("item_id", "task", "reason")


def valid_items(items: DataFrame, tasks: DataFrame) -> DataFrame:
    return check_items(items, tasks).where(F.col("reason").isNull()).drop("reason")


def seeded_rank(df: DataFrame, seed: int, key_col: str, group_col: str, out: str = "rank") -> DataFrame:
    """0-based rank inside ``group_col`` by MD5(seed|key), ties by key."""
    key = md5_key(seed, key_col)
    df = df.withColumn("_k", key)
    return dense_positions(df, ["_k", key_col], F.substring("_k", 1, 3),
                           partition_cols=[group_col], out=out).drop("_k")


def capped_sample(items: DataFrame, n: int = 100, seed: int = 1337) -> DataFrame:
    """At most ``n`` items per task in a fixed-seed random order.  Spark
    applies the limit before the shuffle too, so no task gets a whole benchmark."""
    w = Window.partitionBy("task").orderBy(md5_key(seed, "item_id"), "item_id")
    return (items.select("task", "item_id").withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n).withColumn("rank", F.col("rank") - 1))


def capped_subsample(spark: SparkSession, base_dir: str, n: int = 100, seed: int = 1337) -> DataFrame:
    return capped_sample(read_table(spark, base_dir, "eval_items"), n, seed)


def slice_task(items: DataFrame, task: str, start: int, stop: int, step: int) -> DataFrame:
    """Items of one task at file index start:stop:step, re-indexed from 0."""
    idx = F.col("line_no") - 1
    keep = (F.col("task") == task) & (idx >= start) & (idx < stop) & (((idx - start) % step) == 0)
    return items.where(keep).select("item_id", ((idx - start) / step).cast("int").alias("new_idx"))


def task_slice(spark: SparkSession, base_dir: str, task: str = "story_ending",
               start: int = 10, stop: int = 400, step: int = 3) -> DataFrame:
    return slice_task(read_table(spark, base_dir, "eval_items"), task, start, stop, step)


# ---------------------------------------------------------------- few-shot


def fewshot_pairs(items: DataFrame, tasks: DataFrame, seed: int = 1234) -> DataFrame:
    """(item_id, shot_no, shot_item_id): items of a task sit on a ring in
    seeded order and each takes the K that follow it, so no item is its own
    example while K < N, and no pairwise self-join is needed."""
    t = tasks.select(F.col("label").alias("task"), "num_fewshot")
    it = items.select("item_id", "task").join(F.broadcast(t), "task")
    ranked = seeded_rank(it, seed, "item_id", "task")
    sizes = ranked.groupBy("task").agg(F.count(F.lit(1)).alias("n"))
    ranked = ranked.join(sizes, "task").withColumn(
        "k", F.least(F.col("num_fewshot"), F.col("n") - 1))
    shots = ranked.where(F.col("k") > 0).select(
        "task", "item_id", "n", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("j"),
        F.col("rank").alias("own_rank"))
    shots = shots.withColumn("rank", (F.col("own_rank") + F.col("j")) % F.col("n"))
    targets = ranked.select("task", "rank", F.col("item_id").alias("shot_item_id"))
    return shots.join(targets, ["task", "rank"]).select(
        "item_id", (F.col("j") - 1).cast("int").alias("shot_no"), "shot_item_id")


def fewshot_sample(spark: SparkSession, base_dir: str, seed: int = 1234) -> DataFrame:
    return fewshot_pairs(read_table(spark, base_dir, "eval_items"),
                         read_table(spark, base_dir, "eval_tasks"), seed)


# ---------------------------------------------------------------- prompts


def render_prompts(items: DataFrame, tasks: DataFrame, seed: int = 1234) -> DataFrame:
    """(item_id, option, prompt) for items that pass the integrity check,
    with their worked examples (drawn among valid items) first."""
    good = valid_items(items, tasks).join(
        F.broadcast(tasks.select(F.col("label").alias("task"), "continuation_delimiter")), "task")
    d = F.coalesce(F.col("continuation_delimiter"), F.lit(" "))
    ttype = F.col("task_type")
    ctx, cont = strip_ws("context"), strip_ws("continuation")
    shot_text = (F.when(ttype == "multiple_choice",
                        F.concat(F.col("query"), d, F.element_at("choices", F.col("gold") + 1)))
                 .when(ttype == "schema",
                       F.concat(F.element_at("context_options", F.col("gold") + 1), d, F.col("continuation")))
                 .otherwise(F.concat(ctx, d, cont)))
    # The valid items feed the few-shot ring, the shot texts and the three
    # prompt forms; checkpointing them (and the items with their prefixes
    # below) keeps each of those reads from re-running the integrity check.
    scratch_root(items.sparkSession)
    good = good.withColumn("shot_text", shot_text).checkpoint(eager=True)
    pairs = fewshot_pairs(good.drop("continuation_delimiter", "task_type"), tasks, seed)
    shots = pairs.join(good.select(F.col("item_id").alias("shot_item_id"), "shot_text"), "shot_item_id")
    prefix = shots.groupBy("item_id").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("shot_no", "shot_text"))),
        lambda s: F.concat(s["shot_text"], F.lit("\n\n"))), "").alias("prefix"))
    g = good.join(prefix, "item_id", "left").withColumn("prefix", F.coalesce("prefix", F.lit(""))) \
        .checkpoint(eager=True)
    mc = g.where(ttype == "multiple_choice").select(
        "item_id", F.posexplode("choices").alias("option", "choice"), "prefix", "query",
        "continuation_delimiter").select(
        "item_id", "option", F.concat("prefix", "query", d, "choice").alias("prompt"))
    sc = g.where(ttype == "schema").select(
        "item_id", F.posexplode("context_options").alias("option", "ctx"), "prefix", "continuation",
        "continuation_delimiter").select(
        "item_id", "option", F.concat("prefix", "ctx", d, "continuation").alias("prompt"))
    lm = g.where(ttype == "language_modeling").select(
        "item_id", F.concat("prefix", ctx, d).alias("_head"), cont.alias("_cont"))
    lm = lm.select("item_id", F.explode(F.array(
        F.struct(F.lit(0).alias("option"), F.concat("_head", "_cont").alias("prompt")),
        F.struct(F.lit(1).alias("option"), rstrip_ws("_head").alias("prompt")))).alias("p"))
    lm = lm.select("item_id", "p.option", "p.prompt")
    return mc.unionByName(sc).unionByName(lm).select(
        "item_id", F.col("option").cast("int").alias("option"), "prompt")


def render_core_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    return render_prompts(read_table(spark, base_dir, "eval_items"),
                          read_table(spark, base_dir, "eval_tasks"))


_PREFIX_LEN = """
if(size(opts) < 2 or aggregate(opts, 2147483647, (m, o) -> least(m, size(o.ids))) = 0, 0,
  aggregate(sequence(0, aggregate(opts, 2147483647, (m, o) -> least(m, size(o.ids))) - 1),
            named_struct('n', 0, 'go', true),
            (acc, i) -> if(acc.go and forall(opts, o -> o.ids[i] = opts[0].ids[i]),
                           named_struct('n', acc.n + 1, 'go', true),
                           named_struct('n', acc.n, 'go', false)),
            acc -> acc.n))
"""


def token_spans(prompts: DataFrame, items: DataFrame, tasks: DataFrame, vocab: VocabHandle,
                max_len: int = 2048) -> DataFrame:
    """Per rendered option: token count and the answer span [start, end).

    multiple_choice: options share a prefix, the answer is what follows it;
    schema: options share a suffix (the continuation), which is the span;
    language_modeling: the span is what option 0 adds to option 1.  A
    sequence longer than ``max_len`` keeps its last ``max_len`` tokens and the
    span shifts left; ``span_ok`` is false when the span would start before 0
    or option 1 is not a token prefix of option 0.
    """
    enc = encode_texts(prompts, vocab, "prompt", keep=("item_id", "option"),
                       bos=vocab.special(BOS_NAME))
    ttype = items.select("item_id", "task").join(
        F.broadcast(tasks.select(F.col("label").alias("task"), "task_type")), "task")
    grouped = enc.groupBy("item_id").agg(
        F.sort_array(F.collect_list(F.struct("option", "ids"))).alias("opts")).join(ttype, "item_id")
    rev = grouped.withColumn("ropts", F.transform("opts", lambda o: F.struct(
        o["option"].alias("option"), F.reverse(o["ids"]).alias("ids"))))
    with_len = rev.withColumn("prefix_len", F.expr(_PREFIX_LEN)) \
        .withColumn("suffix_len", F.expr(_PREFIX_LEN.replace("opts", "ropts")))
    opts = with_len.select("item_id", "task_type", "prefix_len", "suffix_len",
                           F.expr("try_element_at(opts, 2).ids").alias("without"),
                           F.explode("opts").alias("o"))
    n = F.size("o.ids")
    start = (F.when(F.col("task_type") == "multiple_choice", F.col("prefix_len"))
             .when(F.col("task_type") == "schema", n - F.col("suffix_len"))
             .otherwise(F.size("without")))
    ok = (F.when(F.col("task_type") == "language_modeling",
                 F.slice("o.ids", 1, F.size("without")) == F.col("without"))
          .otherwise(F.lit(True)))
    crop = F.greatest(n - max_len, F.lit(0))
    out = opts.select(
        "item_id", "task_type", F.col("o.option").alias("option"), n.alias("n_tokens"),
        crop.alias("cropped"), (start - crop).alias("span_start"), (n - crop).alias("span_end"), ok.alias("_ok"))
    # For language modelling only the full prompt (option 0) carries a span.
    out = out.where((F.col("task_type") != "language_modeling") | (F.col("option") == 0))
    return out.withColumn("span_ok", F.col("_ok") & (F.col("span_start") >= 0)).drop("_ok") \
        .select("item_id", F.col("option").cast("int"), F.col("n_tokens").cast("int"),
                F.col("cropped").cast("int"), F.col("span_start").cast("int"),
                F.col("span_end").cast("int"), "span_ok")


def answer_spans(spark: SparkSession, base_dir: str, max_len: int = 2048) -> DataFrame:
    items = read_table(spark, base_dir, "eval_items")
    tasks = read_table(spark, base_dir, "eval_tasks")
    vocab = VocabHandle(read_table(spark, base_dir, "vocab"))
    return token_spans(render_prompts(items, tasks), items, tasks, vocab, max_len)


# ---------------------------------------------------------------- scoring


def score_choices(choice_losses: DataFrame) -> DataFrame:
    """Per (model, item_id, choice): mean loss over the answer span and
    whether every predicted token in it equals the actual next token.

    One shuffle by (model, item_id) serves the copy removal, the next-token
    lookup and both aggregations."""
    w = Window.partitionBy("model", "item_id").orderBy("choice", "pos")
    prev_same = (F.lag("choice").over(w) == F.col("choice")) & (F.lag("pos").over(w) == F.col("pos"))
    cl = choice_losses.withColumn("_dup", F.coalesce(prev_same, F.lit(False)))
    cl = cl.where(~F.col("_dup"))
    w2 = Window.partitionBy("model", "item_id").orderBy("choice", "pos")
    nxt_ok = ((F.lead("choice").over(w2) == F.col("choice")) & (F.lead("pos").over(w2) == F.col("pos") + 1)
              & (F.lead("target_id").over(w2) == F.col("pred_id")))
    cl = cl.withColumn("_hit", F.coalesce(nxt_ok, F.lit(False)))
    span = cl.where((F.col("pos") >= F.col("span_start") - 1) & (F.col("pos") <= F.col("span_end") - 2))
    return span.groupBy("model", "item_id", "choice").agg(
        F.first("task").alias("loss_task"), F.avg("nats").alias("mean_loss"),
        F.bool_and("_hit").alias("exact"))


def predict_items(choice_losses: DataFrame, items: DataFrame, tasks: DataFrame) -> DataFrame:
    per_choice = score_choices(choice_losses)
    per_item = per_choice.groupBy("model", "item_id").agg(
        F.first("loss_task").alias("loss_task"),
        F.min(F.struct("mean_loss", "choice", "exact")).alias("best"),
        F.min(F.when(F.col("choice") == 0, F.struct("mean_loss", "choice", "exact"))).alias("zero"))
    meta = items.select("item_id", "task", "gold", F.coalesce(
        F.size("choices"), F.lit(0)).alias("n_choices"), F.coalesce(
        F.size("context_options"), F.lit(0)).alias("n_contexts"))
    t = tasks.select(F.col("label").alias("task"), "task_type")
    j = per_item.join(meta, "item_id", "left").withColumn("task", F.coalesce("task", "loss_task")) \
        .join(F.broadcast(t), "task", "left")
    lm = F.col("task_type") == "language_modeling"
    n_opts = F.when(F.col("task_type") == "schema", F.col("n_contexts")).otherwise(F.col("n_choices"))
    gold_ok = F.col("gold").isNotNull() & (F.col("gold") >= 0) & (F.col("gold") < n_opts)
    correct = F.when(lm, F.coalesce(F.col("zero.exact"), F.lit(False))).otherwise(
        F.coalesce(gold_ok & (F.col("best.choice") == F.col("gold")), F.lit(False)))
    return j.select(
        "model", "item_id", "task",
        F.when(lm, F.lit(0)).otherwise(F.col("best.choice")).cast("int").alias("predicted"),
        F.when(lm, F.col("zero.mean_loss")).otherwise(F.col("best.mean_loss")).alias("mean_loss"),
        correct.alias("correct"))


def choice_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return predict_items(read_table(spark, base_dir, "choice_losses"),
                         read_table(spark, base_dir, "eval_items"),
                         read_table(spark, base_dir, "eval_tasks"))


def core_scores(predictions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per (model, task) accuracy and centred accuracy, plus a 'CORE' row
    per model: the unweighted mean of its centred task scores."""
    b = tasks.select(F.col("label").alias("task"), (F.col("random_baseline") / 100.0).alias("b"))
    per_task = predictions.groupBy("model", "task").agg(
        F.count(F.lit(1)).alias("n_items"), F.avg(F.col("correct").cast("double")).alias("accuracy"))
    per_task = per_task.join(F.broadcast(b), "task", "left").withColumn(
        "centered", (F.col("accuracy") - F.col("b")) / (1 - F.col("b")))
    core = per_task.groupBy("model").agg(
        F.sum("n_items").cast("long").alias("n_items"), F.avg("centered").alias("centered")) \
        .select("model", F.lit("CORE").alias("task"), "n_items",
                F.lit(None).cast("double").alias("accuracy"), "centered")
    return per_task.select("model", "task", "n_items", "accuracy", "centered").unionByName(core)


def core_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    tasks = read_table(spark, base_dir, "eval_tasks")
    return core_scores(choice_predictions(spark, base_dir), tasks)


# ---------------------------------------------------------------- chat form of multiple choice

# Option letters, in order; the n-th option of an item gets the n-th letter.
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ANSWER_REQUEST = "Which option is right? Give its label."


def option_label(k: Column) -> Column:
    """A to Z, then AA, AB and so on."""
    last = F.substring(F.lit(LETTERS), (k % 26 + 1).cast("int"), 1)
    return F.when(k < 26, last).otherwise(F.concat(F.substring(F.lit(LETTERS), F.floor(k / 26).cast("int"), 1), last))


def mc_conversation_rows(items: DataFrame, tasks: DataFrame) -> DataFrame:
    """Valid multiple-choice items as two-message conversations.

    The user turn holds the query, the options, each on a line after its
    label, and a request for the label; the assistant turn is the gold label.
    A missing option has an empty text.  Messages have the parts that the
    conversation renderer reads.
    """
    mc = valid_items(items, tasks).where(F.col("task_type") == "multiple_choice")
    letters = F.transform(F.sequence(F.lit(0), F.size("choices") - 1), option_label)
    mc = mc.withColumn("letters", letters)
    lines = F.array_join(F.zip_with("choices", "letters",
                                    lambda c, l: F.concat(l, F.lit(") "), F.coalesce(c, F.lit("")))), "\n")
    user = F.concat_ws("\n\n", "query", lines, F.lit(ANSWER_REQUEST))
    answer = F.element_at("letters", F.col("gold") + 1)

    def message(role, text):
        part = F.struct(F.lit("text").alias("type"), text.alias("text"))
        return F.struct(F.lit(role).alias("role"), F.array(part).alias("parts"))

    messages = F.array(message("user", user), message("assistant", answer))
    return mc.select("item_id", "task", "letters", messages.alias("messages"), answer.alias("answer"))


def mc_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    return mc_conversation_rows(read_table(spark, base_dir, "eval_items"),
                                read_table(spark, base_dir, "eval_tasks"))


def letter_token_ids(items: DataFrame, tasks: DataFrame, vocab: VocabHandle) -> DataFrame:
    """Every option letter the multiple-choice items use, encoded with the
    vocabulary; ``single_token`` says whether it is one token, which
    letter-logit scoring requires."""
    letters = mc_conversation_rows(items, tasks).select(F.explode("letters").alias("letter")).distinct()
    enc = encode_texts(letters, vocab, "letter", keep=("letter",))
    return enc.select("letter", F.when(F.size("ids") == 1, F.col("ids")[0]).alias("token_id"),
                      (F.size("ids") == 1).alias("single_token"))


def letter_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return letter_token_ids(read_table(spark, base_dir, "eval_items"), read_table(spark, base_dir, "eval_tasks"),
                            VocabHandle(read_table(spark, base_dir, "vocab")))


# ---------------------------------------------------------------- report


def _pad(c, width):
    return F.when(F.length(c) >= width, c).otherwise(F.rpad(c, width, " "))


def report_lines(scores: DataFrame) -> DataFrame:
    """Fixed-width report lines per model: header, one line per task in
    task order, and the final CORE line."""
    models = scores.select("model").distinct()
    header = models.select("model", F.lit(0).alias("line_no"), F.concat(
        _pad(F.lit("Task"), 35), F.lit(", "), _pad(F.lit("Accuracy"), 10), F.lit(", "),
        _pad(F.lit("Centered"), 10)).alias("line"))
    tasks = scores.where(F.col("task") != "CORE")
    w = Window.partitionBy("model").orderBy("task")
    body = tasks.select("model", F.row_number().over(w).cast("int").alias("line_no"), F.concat(
        _pad(F.col("task"), 35), F.lit(", "),
        _pad(F.format_string("%.6f", "accuracy"), 10), F.lit(", "),
        _pad(F.format_string("%.6f", "centered"), 10)).alias("line"))
    counts = tasks.groupBy("model").agg(F.count(F.lit(1)).alias("n"))
    core = scores.where(F.col("task") == "CORE").join(counts, "model", "left").select(
        "model", (F.coalesce("n", F.lit(0)) + 1).cast("int").alias("line_no"), F.concat(
            _pad(F.lit("CORE"), 35), F.lit(", "), F.lit(" " * 10), F.lit(", "),
            _pad(F.format_string("%.6f", "centered"), 10)).alias("line"))
    return header.unionByName(body).unionByName(core)


def write_report(lines: DataFrame, out_dir: str) -> None:
    """One text file per model (folder model=<name>), lines in order."""
    (lines.repartition("model").sortWithinPartitions("model", "line_no")
     .select("model", "line").write.mode("overwrite").partitionBy("model").text(out_dir))


def parse_report(spark: SparkSession, path: str) -> DataFrame:
    """Read report files back: (model, task, accuracy, centered); the header
    and lines that do not parse are skipped; CORE has a null accuracy."""
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), ",")
    parsed = raw.select(
        "model", strip_ws(F.element_at(parts, 1)).alias("task"),
        strip_ws(F.element_at(parts, 2)).alias("_acc"), strip_ws(F.element_at(parts, 3)).alias("_cen"),
        F.size(parts).alias("_n"))
    acc = F.expr("try_cast(_acc as double)")
    cen = F.expr("try_cast(_cen as double)")
    ok = (F.col("_n") == 3) & cen.isNotNull() & ((F.col("_acc") == "") | acc.isNotNull()) \
        & (F.col("task") != "Task")
    return parsed.where(ok).select("model", "task", acc.alias("accuracy"), cen.alias("centered"))


def core_csv_report(spark: SparkSession, base_dir: str) -> DataFrame:
    scratch_root(spark)
    return report_lines(core_eval(spark, base_dir).checkpoint())


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over the tables
# registered as views under their names; the tests compare them.

MC_INTEGRITY_SQL = """
WITH j AS (SELECT i.*, t.task_type FROM eval_items i LEFT JOIN eval_tasks t ON t.label = i.task),
     r AS (SELECT item_id, task, CASE
        WHEN task_type IS NULL THEN 'unknown_task'
        WHEN task_type = 'multiple_choice' THEN CASE
            WHEN choices IS NULL OR len(choices) = 0 THEN 'no_choices'
            WHEN gold IS NULL OR gold < 0 OR gold >= len(choices) THEN 'bad_gold'
            WHEN query IS NULL THEN 'no_query' END
        WHEN task_type = 'schema' THEN CASE
            WHEN context_options IS NULL OR len(context_options) < 2 THEN 'no_choices'
            WHEN gold IS NULL OR gold < 0 OR gold >= len(context_options) THEN 'bad_gold'
            WHEN continuation IS NULL THEN 'no_continuation' END
        WHEN task_type = 'language_modeling' THEN CASE
            WHEN context IS NULL OR continuation IS NULL THEN 'no_continuation' END
        ELSE 'unknown_task' END AS reason FROM j)
SELECT * FROM r WHERE reason IS NOT NULL
"""

CAPPED_SUBSAMPLE_SQL = """
SELECT task, item_id, rank::INTEGER AS rank FROM (
  SELECT task, item_id,
         row_number() OVER (PARTITION BY task ORDER BY md5('1337|' || item_id::VARCHAR), item_id) - 1 AS rank
  FROM eval_items) WHERE rank < 100
"""

TASK_SLICE_SQL = """
SELECT item_id, ((line_no - 1 - 10) // 3)::INTEGER AS new_idx FROM eval_items
WHERE task = 'story_ending' AND line_no - 1 >= 10 AND line_no - 1 < 400 AND (line_no - 1 - 10) % 3 = 0
"""

FEWSHOT_SAMPLE_SQL = """
WITH it AS (SELECT i.item_id, i.task, t.num_fewshot FROM eval_items i JOIN eval_tasks t ON t.label = i.task),
     r AS (SELECT *, row_number() OVER (PARTITION BY task ORDER BY md5('1234|' || item_id::VARCHAR), item_id) - 1 AS rk,
                  count(*) OVER (PARTITION BY task) AS n FROM it),
     k AS (SELECT *, least(num_fewshot, n - 1) AS k FROM r),
     s AS (SELECT item_id, task, rk, n, unnest(range(1, k + 1)) AS j FROM k WHERE k > 0)
SELECT s.item_id, (s.j - 1)::INTEGER AS shot_no, r.item_id AS shot_item_id
FROM s JOIN r ON r.task = s.task AND r.rk = (s.rk + s.j) % s.n
"""

CHOICE_PREDICTIONS_SQL = """
WITH cl AS (SELECT DISTINCT * FROM choice_losses),
     nx AS (SELECT *, lead(pos) OVER w AS npos, lead(target_id) OVER w AS ntgt FROM cl
            WINDOW w AS (PARTITION BY model, item_id, choice ORDER BY pos)),
     sp AS (SELECT model, item_id, choice, any_value(task) AS ltask, avg(nats) AS mean_loss,
                   bool_and(coalesce(npos = pos + 1 AND ntgt = pred_id, false)) AS exact
            FROM nx WHERE pos >= span_start - 1 AND pos <= span_end - 2 GROUP BY model, item_id, choice),
     rk AS (SELECT *, row_number() OVER (PARTITION BY model, item_id ORDER BY mean_loss, choice) AS rn FROM sp),
     pi AS (SELECT b.model, b.item_id, b.ltask, b.choice AS best_choice, b.mean_loss AS best_loss,
                   z.mean_loss AS zero_loss, z.exact AS zero_exact
            FROM rk b LEFT JOIN sp z ON z.model = b.model AND z.item_id = b.item_id AND z.choice = 0
            WHERE b.rn = 1),
     j AS (SELECT pi.*, coalesce(i.task, pi.ltask) AS task, i.gold,
                  coalesce(len(i.choices), 0) AS n_choices, coalesce(len(i.context_options), 0) AS n_contexts
           FROM pi LEFT JOIN eval_items i USING (item_id))
SELECT j.model, j.item_id, j.task,
       (CASE WHEN t.task_type = 'language_modeling' THEN 0 ELSE best_choice END)::INTEGER AS predicted,
       CASE WHEN t.task_type = 'language_modeling' THEN zero_loss ELSE best_loss END AS mean_loss,
       CASE WHEN t.task_type = 'language_modeling' THEN coalesce(zero_exact, false)
            ELSE coalesce(gold IS NOT NULL AND gold >= 0
                          AND gold < CASE WHEN t.task_type = 'schema' THEN n_contexts ELSE n_choices END
                          AND best_choice = gold, false) END AS correct
FROM j LEFT JOIN eval_tasks t ON t.label = j.task
"""

CORE_EVAL_SQL = f"""
WITH p AS ({CHOICE_PREDICTIONS_SQL}),
     pt AS (SELECT p.model, p.task, count(*) AS n_items, avg(p.correct::DOUBLE) AS accuracy,
                   any_value(t.random_baseline) / 100.0 AS b
            FROM p LEFT JOIN eval_tasks t ON t.label = p.task GROUP BY p.model, p.task),
     c AS (SELECT model, task, n_items, accuracy, (accuracy - b) / (1 - b) AS centered FROM pt)
SELECT * FROM c
UNION ALL
SELECT model, 'CORE', sum(n_items)::BIGINT, NULL::DOUBLE, avg(centered) FROM c GROUP BY model
"""

MC_CONVERSATIONS_SQL = f"""
WITH bad AS ({MC_INTEGRITY_SQL}),
     mc AS (SELECT i.item_id, i.task, i.query, i.choices, i.gold,
                   list_transform(range(len(i.choices)), lambda k: CASE WHEN k >= 26
                       THEN substr('{LETTERS}', k // 26, 1) ELSE '' END || substr('{LETTERS}', k % 26 + 1, 1)) AS letters
            FROM eval_items i JOIN eval_tasks t ON t.label = i.task
            WHERE t.task_type = 'multiple_choice' AND i.item_id NOT IN (SELECT item_id FROM bad)),
     r AS (SELECT item_id, task, letters, letters[gold + 1] AS answer,
                  query || chr(10) || chr(10)
                  || array_to_string(list_transform(range(len(choices)),
                         lambda k: letters[k + 1] || ') ' || coalesce(choices[k + 1], '')), chr(10))
                  || chr(10) || chr(10) || '{ANSWER_REQUEST}' AS user_text
           FROM mc)
SELECT item_id, task, letters,
       [{{'role': 'user', 'parts': [{{'type': 'text', 'text': user_text}}]}},
        {{'role': 'assistant', 'parts': [{{'type': 'text', 'text': answer}}]}}] AS messages, answer
FROM r
"""
