"""Calibration of the CORE score on per-task results, and stage-to-stage
comparison of models of the same size.

The inputs are the per (model, task) centred accuracies of the benchmark
job.  A fit predicts each model's CORE score from the centred accuracies
of a set of feature tasks (by default the multiple-choice tasks): one
simple regression per feature task ranked by R², one regression on the
mean of the features, and ridge regressions over all features for a sweep
of penalties.  The sums behind every fit are Spark aggregations; only the
(d+1)×(d+1) normal equations of the ridge fit are solved locally.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenmill.plans.evaluation import CORE_EVAL_SQL, core_eval
from tokenmill.sources.tables import read_table

RIDGE_ALPHAS = (0.0, 0.001, 0.01, 0.1, 1.0)


def benchmark_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per (model, task) benchmark scores, checkpointed once: the fits
    read this small table many times, and each read would otherwise score
    the whole loss table again."""
    from tokenmill.session import scratch_root

    scratch_root(spark)
    return core_eval(spark, base_dir).checkpoint(eager=True)


def _feature_tasks(tasks: DataFrame, feature_tasks) -> DataFrame:
    if feature_tasks is None:
        return tasks.where(F.col("task_type") == "multiple_choice").select(F.col("label").alias("task"))
    spark = tasks.sparkSession
    return spark.createDataFrame([(t,) for t in feature_tasks], "task string")


def calibration_frame(scores: DataFrame, tasks: DataFrame, feature_tasks=None) -> DataFrame:
    """(model, task, x, y): a feature task's centred accuracy and the
    model's CORE score, for models that have every feature task."""
    feats = _feature_tasks(tasks, feature_tasks)
    n_feats = feats.count()
    core = scores.where(F.col("task") == "CORE").select("model", F.col("centered").alias("y"))
    per_task = scores.join(F.broadcast(feats), "task").select("model", "task", F.col("centered").alias("x"))
    complete = per_task.where(F.col("x").isNotNull()).groupBy("model").agg(
        F.count(F.lit(1)).alias("_k")).where(F.col("_k") == n_feats).select("model")
    return per_task.join(complete, "model").join(core.where(F.col("y").isNotNull()), "model")


def rank_predictors(frame: DataFrame) -> DataFrame:
    """One least-squares line of CORE on each feature task, best R² first."""
    return frame.groupBy("task").agg(
        F.count(F.lit(1)).cast("int").alias("n_models"),
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2")).orderBy(F.desc_nulls_last("r2"), "task")


def predictor_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    tasks = read_table(spark, base_dir, "eval_tasks")
    return rank_predictors(calibration_frame(benchmark_scores(spark, base_dir), tasks))


def fit_on_mean(frame: DataFrame) -> DataFrame:
    """CORE regressed on the mean centred accuracy of the feature tasks:
    per model the mean, the prediction, the actual score and the error,
    with the line and its R² on every row."""
    per_model = frame.groupBy("model").agg(F.avg("x").alias("avg_centered"), F.first("y").alias("actual"))
    fit = per_model.agg(F.regr_slope("actual", "avg_centered").alias("slope"),
                        F.regr_intercept("actual", "avg_centered").alias("intercept"),
                        F.avg("actual").alias("_mean_y"))
    j = per_model.crossJoin(F.broadcast(fit))  # one row
    j = j.withColumn("predicted", F.col("slope") * F.col("avg_centered") + F.col("intercept"))
    sums = j.agg(F.sum((F.col("actual") - F.col("predicted")) ** 2).alias("_ss_res"),
                 F.sum((F.col("actual") - F.col("_mean_y")) ** 2).alias("_ss_tot"))
    r2 = sums.select(F.when(F.col("_ss_tot") > 0, 1 - F.col("_ss_res") / F.col("_ss_tot")).alias("r2"))
    return j.crossJoin(F.broadcast(r2)).select(
        "model", "avg_centered", "predicted", "actual", (F.col("predicted") - F.col("actual")).alias("error"),
        "slope", "intercept", "r2")


def linear_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    tasks = read_table(spark, base_dir, "eval_tasks")
    return fit_on_mean(calibration_frame(benchmark_scores(spark, base_dir), tasks))


def ridge_fits(frame: DataFrame, alphas=RIDGE_ALPHAS) -> DataFrame:
    """Ridge regressions of CORE on the feature tasks (intercept not
    penalised): per alpha the intercept, the weights in task-name order,
    R² over the models and the weight norm.

    XᵀX and Xᵀy are summed by Spark over one (i, j) product per model and
    feature pair; only the small normal equations are solved locally."""
    spark = frame.sparkSession
    names = [r.task for r in frame.select("task").distinct().orderBy("task").collect()]
    d = len(names)
    idx = spark.createDataFrame([(t, i + 1) for i, t in enumerate(names)], "task string, i int")
    x = frame.join(F.broadcast(idx), "task").select("model", "i", "x", "y")
    ones = x.select("model", "y").distinct().select("model", F.lit(0).alias("i"), F.lit(1.0).alias("x"), "y")
    x = x.unionByName(ones)
    a = x.alias("a").join(x.alias("b"), "model").groupBy(F.col("a.i").alias("i"), F.col("b.i").alias("j")) \
        .agg(F.sum(F.col("a.x") * F.col("b.x")).alias("v"))
    b = x.groupBy("i").agg(F.sum(F.col("x") * F.col("y")).alias("v"))
    xtx = np.zeros((d + 1, d + 1))
    for r in a.collect():
        xtx[r.i, r.j] = r.v
    xty = np.zeros(d + 1)
    for r in b.collect():
        xty[r.i] = r.v
    rows = []
    for alpha in alphas:
        reg = alpha * np.eye(d + 1)
        reg[0, 0] = 0.0
        try:
            coef = np.linalg.solve(xtx + reg, xty)
        except np.linalg.LinAlgError:
            continue
        rows.append((float(alpha), float(coef[0]), [float(c) for c in coef[1:]], names,
                     float(np.linalg.norm(coef[1:]))))
    fits = spark.createDataFrame(rows, "alpha double, intercept double, weights array<double>, "
                                       "tasks array<string>, weight_norm double")
    # R² over the models, computed by Spark from the per-model features.
    w = fits.select("alpha", F.posexplode("weights").alias("k", "w"))
    pred = x.where(F.col("i") > 0).join(F.broadcast(w), F.col("i") == F.col("k") + 1) \
        .groupBy("alpha", "model").agg(F.sum(F.col("w") * F.col("x")).alias("_wx"), F.first("y").alias("y"))
    pred = pred.join(F.broadcast(fits.select("alpha", "intercept")), "alpha") \
        .withColumn("_p", F.col("_wx") + F.col("intercept"))
    mean_y = pred.groupBy("alpha").agg(F.avg("y").alias("_my"))
    r2 = pred.join(mean_y, "alpha").groupBy("alpha").agg(
        F.sum((F.col("y") - F.col("_p")) ** 2).alias("_res"), F.sum((F.col("y") - F.col("_my")) ** 2).alias("_tot"))
    r2 = r2.select("alpha", F.when(F.col("_tot") > 0, 1 - F.col("_res") / F.col("_tot")).alias("r2"))
    return fits.join(r2, "alpha", "left").select("alpha", "intercept", "tasks", "weights", "r2", "weight_norm") \
        .orderBy("alpha")


def ridge_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    tasks = read_table(spark, base_dir, "eval_tasks")
    return ridge_fits(calibration_frame(benchmark_scores(spark, base_dir), tasks))


def catalog_scores(scores: DataFrame, fitted: DataFrame) -> DataFrame:
    """Measured CORE scores and the calibration's estimates in one table,
    tagged by source and ordered by model depth (the number in ``dN``)."""
    measured = scores.where(F.col("task") == "CORE").select(
        "model", F.lit("measured").alias("source"), F.col("centered").alias("core"))
    estimated = fitted.select("model", F.lit("estimated").alias("source"), F.col("predicted").alias("core"))
    allx = measured.unionByName(estimated)
    depth = F.regexp_extract("model", r"^d(\d+)", 1)
    allx = allx.withColumn("depth", F.when(depth != "", depth.cast("int")))
    return allx.select("model", "depth", "source", "core").orderBy(
        F.asc_nulls_last("depth"), "model", "source")


def score_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    tasks = read_table(spark, base_dir, "eval_tasks")
    scores = benchmark_scores(spark, base_dir)
    return catalog_scores(scores, fit_on_mean(calibration_frame(scores, tasks)))


def estimate_scores(scores: DataFrame, tasks: DataFrame, alpha: float = 0.01) -> DataFrame:
    """CORE estimates for models that were scored on all feature tasks but
    not on the whole benchmark: the mean of the line on the features' mean and
    of the ridge fit, both calibrated on the fully measured models."""
    labels = tasks.select(F.col("label").alias("task"), (F.col("task_type") == "multiple_choice").alias("_feature"))
    n_tasks, n_features = labels.agg(F.count("*"), F.count_if("_feature")).first()
    x = F.when(F.col("_feature"), F.col("centered"))
    models = scores.join(labels, "task").groupBy("model").agg(
        F.count("*").alias("_n"), F.count(x).alias("_k"), F.avg(x).alias("mean_centered"))
    measured = models.where(F.col("_n") == n_tasks).select("model")
    frame = calibration_frame(scores.join(measured, "model", "left_semi"), tasks).checkpoint()
    line = frame.groupBy("model").agg(F.avg("x").alias("x"), F.first("y").alias("y")).agg(
        F.regr_slope("y", "x").alias("_slope"), F.regr_intercept("y", "x").alias("_intercept"),
        F.count("*").alias("n_measured"), (F.min("x") < F.max("x")).alias("_varies"))
    ridge = ridge_fits(frame, (alpha,)).select(
        "intercept", F.explode(F.arrays_zip("tasks", "weights")).alias("w")).select(
        "intercept", F.col("w.tasks").alias("task"), F.col("w.weights").alias("weight"))
    others = models.where((F.col("_n") < n_tasks) & (F.col("_k") == n_features)).select("model", "mean_centered")
    fitted = scores.join(ridge, "task").groupBy("model").agg(
        (F.sum(F.col("weight") * F.col("centered")) + F.first("intercept")).alias("_ridge"))
    known = F.col("_varies")  # null or false with fewer than two different models
    return (others.join(fitted, "model", "left").crossJoin(line)  # one row
            .select("model", "mean_centered",
                    F.when(known, F.col("_slope") * F.col("mean_centered") + F.col("_intercept")).alias("simple"),
                    F.when(known, F.col("_ridge")).alias("ridge"), "n_measured")
            .select("model", "mean_centered", "simple", "ridge",
                    ((F.col("simple") + F.col("ridge")) / 2).alias("estimate"), "n_measured"))


def score_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    return estimate_scores(benchmark_scores(spark, base_dir), read_table(spark, base_dir, "eval_tasks"))


# ---------------------------------------------------------------- stages

# Training stages in pipeline order; a model is named <size>-<stage>.
STAGES = ["base", "mid", "sft", "rl"]


def model_parts(model) -> tuple:
    """(size, stage) parsed from a model name such as ``d20-mid``."""
    return (F.regexp_extract(model, r"^(.*)-([a-z]+)$", 1), F.regexp_extract(model, r"^(.*)-([a-z]+)$", 2))


def compare_stages(scores: DataFrame) -> DataFrame:
    """Each later stage of a model size against the base model of the same
    size on CORE: both scores, the difference and the relative change in
    percent of the base score."""
    core = scores.where(F.col("task") == "CORE")
    size, stage = model_parts(F.col("model"))
    core = core.select(size.alias("size"), stage.alias("stage"), F.col("centered").alias("core"))
    base = core.where(F.col("stage") == "base").select("size", F.col("core").alias("base_core"))
    later = core.where(F.col("stage") != "base")
    j = later.join(base, "size")
    return j.select("size", "stage", "base_core", "core", (F.col("core") - F.col("base_core")).alias("delta"),
                    F.when(F.col("base_core") != 0, 100.0 * (F.col("core") - F.col("base_core"))
                           / F.abs(F.col("base_core"))).alias("pct_change"))


def stage_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return compare_stages(core_eval(spark, base_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over the tables
# registered as views under their names; the tests compare them with the
# Spark jobs.

PREDICTOR_RANKING_SQL = f"""
WITH s AS ({CORE_EVAL_SQL}),
     f AS (SELECT label AS task FROM eval_tasks WHERE task_type = 'multiple_choice'),
     core AS (SELECT model, centered AS y FROM s WHERE task = 'CORE' AND centered IS NOT NULL),
     x AS (SELECT model, task, centered AS x FROM s JOIN f USING (task) WHERE centered IS NOT NULL),
     complete AS (SELECT model FROM x GROUP BY model HAVING count(*) = (SELECT count(*) FROM f)),
     fr AS (SELECT x.model, x.task, x.x, core.y FROM x JOIN complete USING (model) JOIN core USING (model))
SELECT task, count(*)::INTEGER AS n_models, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_r2(y, x) AS r2
FROM fr GROUP BY task
"""

STAGE_COMPARISON_SQL = f"""
WITH s AS ({CORE_EVAL_SQL}),
     c AS (SELECT regexp_extract(model, '^(.*)-([a-z]+)$', 1) AS size,
                  regexp_extract(model, '^(.*)-([a-z]+)$', 2) AS stage, centered AS core
           FROM s WHERE task = 'CORE'),
     b AS (SELECT size, core AS base_core FROM c WHERE stage = 'base')
SELECT c.size, c.stage, b.base_core, c.core, c.core - b.base_core AS delta,
       CASE WHEN b.base_core <> 0 THEN 100.0 * (c.core - b.base_core) / abs(b.base_core) END AS pct_change
FROM c JOIN b USING (size) WHERE c.stage <> 'base'
"""
