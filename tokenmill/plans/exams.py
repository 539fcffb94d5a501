"""Multiple-choice exams answered in chat, judged by the logits of the answer letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

EXAM_TASKS = ("exam_subjects", "quiz_easy", "quiz_hard")
#: Accuracy of a guess among four options.
GUESS = 0.25


def judged_items(items: DataFrame, logits: DataFrame) -> DataFrame:
    """Whether each model answered each item right.

    The answer is the item's own letter with the highest logit, ties to the
    earliest.  Items whose answer isn't among their letters are left out, and
    repeated logit rows count once."""
    good = items.where(F.array_contains("letters", F.col("answer")))
    options = good.select("item_id", "task", "subject", "answer", F.posexplode("letters").alias("place", "letter"))
    key = ["model", "step", "item_id"]
    return (logits.where("logit IS NOT NULL").join(options, ["item_id", "letter"])
            .groupBy(*key, "task", "subject", "answer")
            .agg(F.max_by("letter", F.struct("logit", -F.col("place"))).alias("given"))
            .select(*key, "task", "subject", (F.col("given") == F.col("answer")).cast("long").alias("correct")))


def unanswerable_items(items: DataFrame) -> DataFrame:
    """The items that judged_items() leaves out: their answer is none of their letters."""
    return items.where(~F.coalesce(F.array_contains("letters", F.col("answer")), F.lit(False)))


def exam_scores(judged: DataFrame) -> DataFrame:
    """Accuracy per task, and the mean over all tasks where a model has each."""
    key = ["model", "step"]
    tasks = judged.groupBy(*key, "task").agg(F.count("*").alias("n_items"), F.avg("correct").alias("accuracy")) \
        .withColumn("centered", (F.col("accuracy") - GUESS) / (1 - GUESS))
    whole = tasks.where(F.col("task").isin(*EXAM_TASKS)).groupBy(*key).agg(
        F.sum("n_items").alias("n_items"), F.avg("centered").alias("centered"), F.count("*").alias("n")) \
        .where(F.col("n") == len(EXAM_TASKS))
    return tasks.unionByName(whole.select(*key, F.lit("ChatCORE_cat").alias("task"), "n_items",
                                          F.lit(None).cast("double").alias("accuracy"), "centered"))


def _judged(spark: SparkSession, base_dir: str) -> DataFrame:
    return judged_items(*(spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("exam_items", "letter_logits")))


def chat_eval_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    return exam_scores(_judged(spark, base_dir))


def subject_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy per subject, over the items that have one."""
    return (_judged(spark, base_dir).where("subject IS NOT NULL").groupBy("model", "step", "subject")
            .agg(F.count("*").alias("n_items"), F.sum("correct").alias("n_correct"), F.avg("correct").alias("accuracy")))


def sampling_distribution(logits: DataFrame, temperatures: tuple[float, ...], top_ks: tuple[int, ...]) -> DataFrame:
    """The probability that each letter is drawn, per temperature and top_k.

    Only the ``top_k`` letters with the highest logits can be drawn, ties to the
    first in byte order, and at temperature 0 only the best one.  Exponents are
    taken from the difference to the best logit, so large ones don't overflow.
    Null logits take no part, and repeated rows count once."""
    key = ["model", "step", "item_id"]
    item = Window.partitionBy(*key)
    ranked = logits.where("logit IS NOT NULL").select(*key, "letter", "logit").distinct().select(
        "*", F.row_number().over(item.orderBy(F.desc("logit"), "letter")).alias("place"),
        (F.col("logit") - F.max("logit").over(item)).alias("behind")).where(F.col("place") <= max(top_ks))
    settings = F.array(*[F.struct(F.lit(float(t)).alias("temperature"), F.lit(k).alias("top_k"))
                         for t in temperatures for k in top_ks])
    drawn = ranked.select("*", F.inline(settings)).where(
        (F.col("place") <= F.col("top_k")) & ((F.col("temperature") > 0) | (F.col("place") == 1)))
    weight = F.when(F.col("temperature") == 0, 1.0).otherwise(F.exp(F.try_divide("behind", "temperature")))
    return drawn.withColumn("weight", weight).select(
        *key, "temperature", "top_k", "letter",
        (F.col("weight") / F.sum("weight").over(Window.partitionBy(*key, "temperature", "top_k"))).alias("probability"))


def answer_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Letter probabilities as the models are sampled: greedy, in chat, in
    evaluation and in reinforcement learning."""
    return sampling_distribution(spark.read.parquet(f"{base_dir}/letter_logits.parquet"), (0, 0.6, 0.8, 1), (2, 50))


# The same results in DuckDB SQL, for the tests.

_JUDGED_SQL = """
WITH o AS (SELECT item_id, task, subject, answer, unnest(letters) AS letter, generate_subscripts(letters, 1) AS place
           FROM exam_items WHERE list_contains(letters, answer)),
     r AS (SELECT l.model, l.step, o.*, row_number() OVER (PARTITION BY l.model, l.step, l.item_id
                                                           ORDER BY l.logit DESC, o.place) AS n
           FROM letter_logits l JOIN o ON o.item_id = l.item_id AND o.letter = l.letter WHERE l.logit IS NOT NULL),
     j AS (SELECT *, (letter = answer)::INT AS correct FROM r WHERE n = 1)"""

CHAT_EVAL_CATEGORICAL_SQL = _JUDGED_SQL + """,
     t AS (SELECT model, step, task, count(*) AS n_items, avg(correct) AS accuracy,
                  (avg(correct) - 0.25) / 0.75 AS centered FROM j GROUP BY ALL)
SELECT * FROM t UNION ALL
SELECT model, step, 'ChatCORE_cat', sum(n_items)::BIGINT, NULL, avg(centered) FROM t GROUP BY ALL HAVING count(*) = 3
"""

SUBJECT_ACCURACY_SQL = _JUDGED_SQL + """
SELECT model, step, subject, count(*) AS n_items, sum(correct)::BIGINT AS n_correct, avg(correct) AS accuracy
FROM j WHERE subject IS NOT NULL GROUP BY ALL
"""

ANSWER_DISTRIBUTION_SQL = """
WITH l AS (SELECT DISTINCT model, step, item_id, letter, logit FROM letter_logits WHERE logit IS NOT NULL),
     r AS (SELECT *, row_number() OVER (PARTITION BY model, step, item_id ORDER BY logit DESC, encode(letter)) AS place,
                  logit - max(logit) OVER (PARTITION BY model, step, item_id) AS behind FROM l),
     s AS (SELECT r.*, t.temperature, k.top_k,
                  CASE WHEN t.temperature = 0 THEN 1 ELSE exp(behind / nullif(t.temperature, 0)) END AS weight
           FROM r, (VALUES (0::DOUBLE), (0.6), (0.8), (1)) t(temperature), (VALUES (2), (50)) k(top_k)
           WHERE place <= top_k AND (t.temperature > 0 OR place = 1))
SELECT model, step, item_id, temperature, top_k, letter,
       weight / sum(weight) OVER (PARTITION BY model, step, item_id, temperature, top_k) AS probability FROM s
"""
