"""Graded answers of all chat tasks in one table, each by its task's own rule."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenmill.plans import exams, generative
from tokenmill.sources.tables import read_table

#: Takes (spark, base_dir) and returns model, step, task, item_id, n_answers and passed.
Grader = Callable[[SparkSession, str], DataFrame]
ITEM = ["model", "step", "task", "item_id"]


def by_letter(spark: SparkSession, base_dir: str) -> DataFrame:
    """An item passes when the letter with the highest logit is its answer."""
    judged = exams.judged_items(read_table(spark, base_dir, "exam_items"), read_table(spark, base_dir, "letter_logits"))
    return judged.select(*ITEM, F.lit(1).alias("n_answers"), (F.col("correct") == 1).alias("passed"))


def by_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """An item passes when one of its samples ends in the right number."""
    graded = generative.grade(read_table(spark, base_dir, "gen_samples"), read_table(spark, base_dir, "gen_items"))
    return graded.groupBy(*ITEM).agg(F.count("*").cast("int").alias("n_answers"), F.max("correct").alias("passed"))


#: Kind and grader of each task.  Further tasks are added here or passed to grade_tasks().
GRADERS: dict[str, tuple[str, Grader]] = {
    "exam_subjects": ("categorical", by_letter),
    "quiz_easy": ("categorical", by_letter),
    "quiz_hard": ("categorical", by_letter),
    "math_word": ("generative", by_number),
    "spell_count": ("generative", by_number),
}


def grade_tasks(spark: SparkSession, base_dir: str, graders: dict[str, tuple[str, Grader]]) -> DataFrame:
    """One row per answered item of the given tasks.  Tasks that share a grader are graded together."""
    tasks: dict[tuple[str, Grader], list[str]] = {}
    for task, rule in graders.items():
        tasks.setdefault(rule, []).append(task)
    parts = [grader(spark, base_dir).where(F.col("task").isin(names))
             .select(*ITEM, F.lit(kind).alias("kind"), "n_answers", "passed")
             for (kind, grader), names in tasks.items()]
    return reduce(DataFrame.unionByName, parts)


def chat_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return grade_tasks(spark, base_dir, GRADERS)


# The same result in DuckDB SQL, for the tests.

CHAT_OUTCOMES_SQL = f"""
WITH o AS (SELECT item_id, task, answer, unnest(letters) AS letter, generate_subscripts(letters, 1) AS place
           FROM exam_items WHERE list_contains(letters, answer)),
     c AS (SELECT l.model, l.step, o.task, o.item_id, o.letter = o.answer AS passed
           FROM letter_logits l JOIN o USING (item_id, letter) WHERE l.logit IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY l.model, l.step, o.item_id ORDER BY l.logit DESC, o.place) = 1)
SELECT model, step, task, item_id, 'categorical' AS kind, 1 AS n_answers, passed FROM c
WHERE task IN ('exam_subjects', 'quiz_easy', 'quiz_hard')
UNION ALL
SELECT model, step, task, item_id, 'generative', count(*)::INTEGER, bool_or(correct)
FROM ({generative.GRADE_ANSWERS_SQL}) WHERE task IN ('math_word', 'spell_count') GROUP BY ALL
"""
