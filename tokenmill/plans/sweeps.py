"""Scaling-sweep analysis: ingest of result records, parameter
conventions, per-budget quadratic fits of loss against log model size,
compute-optimal size and tokens, power laws across budgets, and summary
ratios.  Fits are closed-form sums in one aggregation per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenmill.sources.tables import read_table

GROUP = ["label", "flops_budget"]
RUN_KEY = ["label", "flops_budget", "depth"]


def valid_runs(sweep_runs: DataFrame) -> DataFrame:
    """Repeated lines count once; failed runs (val_bpb null or <= 0) go."""
    return sweep_runs.dropDuplicates(RUN_KEY).where(F.col("val_bpb") > 0)


def ingest_sweep(sweep_runs: DataFrame) -> DataFrame:
    r = valid_runs(sweep_runs)
    n = (F.col("params_lm_head") + F.col("params_transformer")).cast("long")
    return r.select(*RUN_KEY, n.alias("n_params"), F.col("tokens_trained").alias("tokens"),
                    (F.col("tokens_trained") / n).alias("ratio"), "val_bpb", "core_score")


def sweep_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_sweep(read_table(spark, base_dir, "sweep_runs"))


def append_new_runs(new_rows: DataFrame, table_path: str) -> int:
    """Append sweep rows whose (label, budget, depth) is not yet in the
    table; returns the number appended."""
    spark = new_rows.sparkSession
    todo = new_rows
    try:
        existing = spark.read.parquet(table_path).select(*RUN_KEY)
        todo = new_rows.join(existing, RUN_KEY, "left_anti")
    except Exception as exc:  # first write: the table does not exist yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    todo = todo.cache()
    n = todo.count()
    if n:
        todo.write.mode("append").parquet(table_path)
    todo.unpersist()
    return n


def effective_param_table(sweep_runs: DataFrame) -> DataFrame:
    r = valid_runs(sweep_runs)
    p_total = F.col("params_total")
    p_no_embed = F.col("params_total") - F.col("params_wte") - F.col("params_value_embeds")
    p_mat = F.col("params_transformer") + F.col("params_lm_head")
    t = F.col("tokens_trained")
    return r.select(*RUN_KEY, p_total.cast("long").alias("p_total"), p_no_embed.cast("long").alias("p_no_embed"),
                    p_mat.cast("long").alias("p_matrices"), (t / p_total).alias("ratio_total"),
                    (t / p_no_embed).alias("ratio_no_embed"), (t / p_mat).alias("ratio_matrices"))


def effective_params(spark: SparkSession, base_dir: str) -> DataFrame:
    return effective_param_table(read_table(spark, base_dir, "sweep_runs"))


def best_runs(runs: DataFrame) -> DataFrame:
    best = F.min_by(F.struct("depth", "val_bpb", "ratio"), F.struct("val_bpb", "depth"))
    return runs.groupBy(*GROUP).agg(best.alias("b")).select(
        *GROUP, "b.depth", "b.val_bpb", "b.ratio")


def best_per_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_runs(sweep_ingest(spark, base_dir))


def spread(runs: DataFrame) -> DataFrame:
    return runs.groupBy("flops_budget", "depth").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("val_bpb").alias("mean_bpb"),
        (F.max("val_bpb") - F.min("val_bpb")).alias("spread_bpb"))


def repeat_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(sweep_ingest(spark, base_dir))


def _det3(m) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = m
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def fit_isoflops(runs: DataFrame, min_runs: int = 3) -> DataFrame:
    """Per (label, budget): least squares val_bpb = a x^2 + b x + c with
    x = log10(n_params), solved from centred moments (well conditioned)."""
    w = Window.partitionBy(*GROUP)
    r = runs.withColumn("x", F.log10("n_params")).withColumn("ld", F.log10("tokens")) \
        .withColumn("m", F.avg("x").over(w)).withColumn("u", F.col("x") - F.col("m"))
    u, y = F.col("u"), F.col("val_bpb")
    g = r.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"), F.first("m").alias("m"),
        F.sum(u).alias("s1"), F.sum(u * u).alias("s2"), F.sum(u ** 3).alias("s3"),
        F.sum(u ** 4).alias("s4"), F.sum(y).alias("sy"), F.sum(u * y).alias("suy"),
        F.sum(u * u * y).alias("su2y"),
        F.sort_array(F.collect_list(F.struct("x", "ld"))).alias("pts"),
        F.min_by(F.struct("n_params", "tokens", "val_bpb"), F.struct("val_bpb", "depth")).alias("best"))
    g = g.where(F.col("n") >= min_runs)
    s0, s1, s2, s3, s4 = (F.col(c) for c in ("n", "s1", "s2", "s3", "s4"))
    sy, suy, su2y = F.col("sy"), F.col("suy"), F.col("su2y")
    det = _det3(((s4, s3, s2), (s3, s2, s1), (s2, s1, s0)))
    A = _det3(((su2y, s3, s2), (suy, s2, s1), (sy, s1, s0))) / det
    B = _det3(((s4, su2y, s2), (s3, suy, s1), (s2, sy, s0))) / det
    C = _det3(((s4, s3, su2y), (s3, s2, suy), (s2, s1, sy))) / det
    # Centred coefficients are named qa, qb, qc: column names are not
    # case-sensitive, so A/B/C would clash with a/b/c below.
    g = g.withColumn("qa", F.when(det != 0, A)).withColumn("qb", F.when(det != 0, B)) \
        .withColumn("qc", F.when(det != 0, C))
    m = F.col("m")
    g = g.withColumn("a", F.col("qa")).withColumn("b", F.col("qb") - 2 * F.col("qa") * m) \
        .withColumn("c", F.col("qa") * m * m - F.col("qb") * m + F.col("qc"))
    fit = F.coalesce(F.col("a") > 0, F.lit(False))
    xs = m - F.col("qb") / (2 * F.col("qa"))
    g = g.withColumn("xs", F.when(fit, xs))
    interp = F.expr("""
      CASE WHEN xs <= pts[0].x THEN pts[0].ld
           WHEN xs >= pts[size(pts) - 1].x THEN pts[size(pts) - 1].ld
           ELSE (
             pts[size(filter(pts, e -> e.x < xs)) - 1].ld
             + (xs - pts[size(filter(pts, e -> e.x < xs)) - 1].x)
               * (pts[size(filter(pts, e -> e.x < xs))].ld - pts[size(filter(pts, e -> e.x < xs)) - 1].ld)
               / (pts[size(filter(pts, e -> e.x < xs))].x - pts[size(filter(pts, e -> e.x < xs)) - 1].x))
      END""")
    return g.select(
        *GROUP, "a", "b", "c",
        F.when(fit, F.pow(F.lit(10.0), F.col("xs"))).otherwise(F.col("best.n_params").cast("double")).alias("n_opt"),
        F.when(fit, F.pow(F.lit(10.0), interp)).otherwise(F.col("best.tokens").cast("double")).alias("d_opt"),
        F.when(fit, F.col("qc") - F.col("qb") * F.col("qb") / (4 * F.col("qa")))
        .otherwise(F.col("best.val_bpb")).alias("best_bpb"),
        (~fit).alias("fallback"))


def isoflop_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return fit_isoflops(sweep_ingest(spark, base_dir))


def fit_power_laws(iso: DataFrame) -> DataFrame:
    lc = F.log10("flops_budget")
    ln, ld = F.log10("n_opt"), F.log10("d_opt")
    out = iso.groupBy("label").agg(
        F.count(F.lit(1)).cast("int").alias("n_budgets"),
        F.regr_slope(ln, lc).alias("n_slope"), F.regr_intercept(ln, lc).alias("n_intercept"),
        F.regr_slope(ld, lc).alias("d_slope"), F.regr_intercept(ld, lc).alias("d_intercept"))
    return out.where(F.col("n_budgets") >= 2)


def powerlaw_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return fit_power_laws(isoflop_fit(spark, base_dir))


def summarize_ratios(iso: DataFrame, laws: DataFrame) -> DataFrame:
    per = iso.groupBy("label").agg(
        F.sqrt(F.min("flops_budget") * F.max("flops_budget")).alias("c_mid"),
        F.avg(F.col("d_opt") / F.col("n_opt")).alias("mean_ratio"),
        F.stddev_samp(F.col("d_opt") / F.col("n_opt")).alias("std_ratio"))
    j = per.join(laws, "label", "left")
    lc = F.log10("c_mid")
    pred = F.pow(F.lit(10.0), F.col("d_intercept") + F.col("d_slope") * lc) \
        / F.pow(F.lit(10.0), F.col("n_intercept") + F.col("n_slope") * lc)
    return j.select("label", pred.alias("predicted_ratio"), "mean_ratio", "std_ratio",
                    (F.col("d_slope") - F.col("n_slope")).alias("exponent_gap"))


def ratio_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    iso = isoflop_fit(spark, base_dir)
    return summarize_ratios(iso, fit_power_laws(iso))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return; the tests compare them.

_VALID = "(SELECT DISTINCT ON (label, flops_budget, depth) * FROM sweep_runs WHERE val_bpb > 0)"

SWEEP_INGEST_SQL = f"""
SELECT label, flops_budget, depth, (params_lm_head + params_transformer)::BIGINT AS n_params,
       tokens_trained AS tokens, tokens_trained / (params_lm_head + params_transformer) AS ratio,
       val_bpb, core_score
FROM {_VALID} r
"""

EFFECTIVE_PARAMS_SQL = f"""
SELECT label, flops_budget, depth, params_total::BIGINT AS p_total,
       (params_total - params_wte - params_value_embeds)::BIGINT AS p_no_embed,
       (params_transformer + params_lm_head)::BIGINT AS p_matrices,
       tokens_trained / params_total AS ratio_total,
       tokens_trained / (params_total - params_wte - params_value_embeds) AS ratio_no_embed,
       tokens_trained / (params_transformer + params_lm_head) AS ratio_matrices
FROM {_VALID} r
"""

BEST_PER_GROUP_SQL = f"""
SELECT label, flops_budget, depth, val_bpb, ratio FROM (
  SELECT *, row_number() OVER (PARTITION BY label, flops_budget ORDER BY val_bpb, depth) AS rn
  FROM ({SWEEP_INGEST_SQL})) WHERE rn = 1
"""

REPEAT_SPREAD_SQL = f"""
SELECT flops_budget, depth, count(*) AS n_runs, avg(val_bpb) AS mean_bpb,
       max(val_bpb) - min(val_bpb) AS spread_bpb
FROM ({SWEEP_INGEST_SQL}) GROUP BY flops_budget, depth
"""
