"""What training runs leave behind as text: result records scraped from the
logs of scaling runs, and a final report compiled from a run's section files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenmill.functions.text import strip_ws
from tokenmill.sources.tables import read_table

LOG_NAME = r"^scaling_(.+)_d(\d+)_train\.log$"
PARAMS = ("wte", "value_embeds", "lm_head", "transformer", "scalars", "total")

#: Metrics of the final report: training stage, its file, the metrics taken from it.
STAGE_METRICS = {
    "base": ("base-evaluation.md", ("CORE",)),
    "sft": ("sft-evaluation.md", ("exam_subjects", "quiz_easy", "quiz_hard", "math_word", "code_fn", "ChatCORE")),
    "rl": ("rl-evaluation.md", ("math_word",)),
}
#: Files whose time stamps mark how far a run came, in order.
TIMED_FILES = ("tokenizer-training.md", "base-training.md", "base-evaluation.md", "sft-training.md",
               "sft-evaluation.md")
#: Order of the sections in a report.
SECTIONS = ("header.md", *TIMED_FILES, "rl-training.md", "rl-evaluation.md")


def _last(value: Column, condition: Column) -> Column:
    """The value of the last line that meets a condition; restarts write lines again."""
    return F.max_by(value, F.when(condition, F.col("line_no")))


def scrape_logs(run_files: DataFrame) -> DataFrame:
    """One result record per log of a scaling run.

    A value that isn't a plain number is null; a missing benchmark score is 0."""
    entry = F.regexp_replace("line", r"^\s*step \d+ \| ", "")
    number = F.regexp_replace(strip_ws(F.regexp_extract("entry", r"(?s)^[^:]*:(.*)$", 1)), ",", "")
    lines = (run_files.where(F.col("file").rlike(LOG_NAME)).withColumn("entry", entry)
             .select("run_id", "file", "line_no",
                     F.when(F.contains("entry", F.lit(":")), strip_ws(F.substring_index("entry", ":", 1))).alias("key"),
                     F.when(number.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), number).alias("value")))

    def value(key: str, kind: str) -> Column:
        found = _last(F.col("value"), F.col("key") == key)
        return found.cast("decimal(38,6)").cast("long") if kind == "long" else found.cast(kind)

    records = lines.groupBy("run_id", "file").agg(
        *[value(name, "long").alias(f"params_{name}") for name in PARAMS],
        value("num_iterations", "long").alias("num_iterations"), value("batch_tokens", "long").alias("batch_tokens"),
        value("val_bpb", "double").alias("val_bpb"), value("core_score", "double").alias("core_score"))
    depth = F.regexp_extract("file", LOG_NAME, 2).cast("int")
    return records.select(
        "run_id", "file", F.regexp_extract("file", LOG_NAME, 1).try_cast("double").alias("flops_budget"),
        depth.alias("depth"), (64 * depth).alias("model_dim"), *[f"params_{name}" for name in PARAMS],
        "num_iterations", (F.col("num_iterations") * F.col("batch_tokens")).alias("tokens_trained"), "val_bpb",
        F.coalesce("core_score", F.lit(0.0)).alias("core_score"))


def train_log_scrape(spark: SparkSession, base_dir: str) -> DataFrame:
    return scrape_logs(read_table(spark, base_dir, "run_files"))


def append_records(records: DataFrame, path: str) -> DataFrame:
    """Append the records of runs that the results table lacks; return the
    new runs without a benchmark score, for the caller to warn of."""
    spark = records.sparkSession
    key = ["run_id", "file"]
    # An empty append creates the table, so that the first run needs no case of its own.
    records.limit(0).write.mode("append").parquet(path)
    new = records.join(spark.read.parquet(path).select(*key), key, "left_anti").select(*records.columns).checkpoint()
    new.write.mode("append").parquet(path)
    return new.where("core_score = 0").select(*key)


def _time_after(mark: str) -> tuple[Column, Column]:
    """The time that follows a mark at the start of a line, and whether the line has the mark."""
    text = F.regexp_extract("line", rf"^{mark}:\s*(\S+ \S+)\s*$", 1)
    return F.unix_seconds(F.concat(text, F.lit("Z")).try_cast("timestamp")), F.col("line").startswith(f"{mark}:")


def run_minutes(run_files: DataFrame) -> DataFrame:
    """Whole minutes of each run, from its header to the last of its timed files."""
    started, has_start = _time_after("Run started")
    stamp, has_stamp = _time_after("timestamp")
    ends = [F.struct(F.max(F.col("file") == name).alias("exists"),
                     _last(stamp, (F.col("file") == name) & has_stamp).alias("at")).alias(f"end_{i}")
            for i, name in enumerate(TIMED_FILES)]
    runs = run_files.where(F.col("file").endswith(".md")).groupBy("run_id").agg(
        _last(started, (F.col("file") == "header.md") & has_start).alias("start"), *ends)
    end = F.lit(None).cast("long")
    for i in range(len(TIMED_FILES)):
        end = F.when(F.col(f"end_{i}.exists"), F.col(f"end_{i}.at")).otherwise(end)
    return runs.select("run_id", F.floor((end - F.col("start")) / 60).cast("long").alias("minutes"))


def compile_metrics(run_files: DataFrame) -> DataFrame:
    """Per run, one row for each metric that a stage reports, with one column per stage."""
    pattern = r"^- ([^:]*):(.*)$"
    lines = run_files.where(F.col("line").rlike(pattern)).select(
        "run_id", "file", "line_no", strip_ws(F.regexp_extract("line", pattern, 1)).alias("metric"),
        strip_ws(F.regexp_extract("line", pattern, 2)).alias("value"))
    of_stage = {stage: (F.col("file") == file) & F.col("metric").isin(*names)
                for stage, (file, names) in STAGE_METRICS.items()}
    any_stage = F.lit(False)
    for condition in of_stage.values():
        any_stage = any_stage | condition
    table = lines.where(any_stage).groupBy("run_id", "metric").agg(
        *[F.coalesce(_last(F.col("value"), condition), F.lit("-")).alias(stage)
          for stage, condition in of_stage.items()])
    place = F.when(F.col("metric") == "CORE", 0).when(F.col("metric") == "ChatCORE", 2).otherwise(1)
    # A run has as many rows as there are metrics.
    order = Window.partitionBy("run_id").orderBy(place, "metric")
    return table.withColumn("row_no", F.row_number().over(order) - 1).join(run_minutes(run_files), "run_id", "left") \
        .select("run_id", "row_no", "metric", *STAGE_METRICS, "minutes")


def report_compile(spark: SparkSession, base_dir: str) -> DataFrame:
    return compile_metrics(read_table(spark, base_dir, "run_files"))


def run_reports(run_files: DataFrame) -> DataFrame:
    """One report text per run: its sections in order, the table of metrics
    and the duration.  ``missing`` names the section files that it lacks."""
    wanted = F.array(*[F.lit(name) for name in SECTIONS])
    sections = run_files.where(F.col("file").isin(*SECTIONS)).groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct(F.array_position(wanted, F.col("file")).alias("section"), "line_no",
                                             F.coalesce("line", F.lit("")).alias("line")))).alias("lines"),
        F.array_except(wanted, F.collect_set("file")).alias("missing"))
    row = F.concat(F.lit("| "), F.concat_ws(" | ", "metric", *STAGE_METRICS), F.lit(" |"))
    metrics = compile_metrics(run_files).groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("row_no", row.alias("row")))).alias("rows"))
    head = "| " + " | ".join(["metric", *STAGE_METRICS]) + " |\n|" + " --- |" * (1 + len(STAGE_METRICS))
    duration = F.coalesce(F.concat(F.lit("Duration: "), F.col("minutes").cast("string"), F.lit(" minutes")),
                          F.lit("Duration: unknown"))
    return (sections.join(metrics, "run_id", "left").join(run_minutes(run_files), "run_id", "left")
            .select("run_id", F.concat_ws("\n", F.col("lines.line"), F.lit(head), F.col("rows.row"), duration)
                    .alias("report"), "missing"))


def write_run_reports(run_files: DataFrame, out_dir: str) -> None:
    """One text file per run, in a folder run_id=<id>.  ``out_dir`` must be new."""
    run_reports(run_files).select("run_id", "report").write.partitionBy("run_id").text(out_dir)


def title_file(title: Column) -> Column:
    """The file name of a section: its title in lower case, with dashes for spaces."""
    return F.concat(F.replace(F.lower(title), F.lit(" "), F.lit("-")), F.lit(".md"))


def list_sections(run_files: DataFrame) -> DataFrame:
    """Per run and section file its title (the first heading, null if there is
    none), the file name that belongs to the title and the number of metrics.

    A section whose own name differs from that one isn't found by its title."""
    heading = F.regexp_extract("line", r"^#+ +(.*)$", 1)
    return (run_files.where(F.col("file").endswith(".md")).groupBy("run_id", "file")
            .agg(F.min_by(heading, F.when(heading != "", F.col("line_no"))).alias("title"),
                 F.count_if(F.coalesce(F.col("line").rlike("^- [^:]*:"), F.lit(False))).alias("n_metrics"))
            .select("run_id", "file", "title", title_file(F.col("title")).alias("title_file"), "n_metrics"))


def report_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    return list_sections(read_table(spark, base_dir, "run_files"))


# The same results in DuckDB SQL, for the tests.

REPORT_SECTIONS_SQL = """
SELECT run_id, file, arg_min(title, line_no) FILTER (title <> '') AS title,
       replace(lower(arg_min(title, line_no) FILTER (title <> '')), ' ', '-') || '.md' AS title_file,
       count(*) FILTER (regexp_matches(line, '^- [^:]*:')) AS n_metrics
FROM (SELECT *, regexp_extract(line, '^#+ +(.*)$', 1) AS title FROM run_files WHERE file LIKE '%.md')
GROUP BY run_id, file
"""

_NUMBER = "CASE WHEN regexp_full_match(v, '-?[0-9]+(\\.[0-9]+)?') THEN v END"

TRAIN_LOG_SCRAPE_SQL = f"""
WITH e AS (SELECT run_id, file, line_no, regexp_replace(line, '^\\s*step \\d+ \\| ', '') AS entry
           FROM run_files WHERE file LIKE 'scaling\\_%\\_train.log' ESCAPE '\\'),
     k AS (SELECT *, trim(split_part(entry, ':', 1)) AS key,
                  replace(trim(substr(entry, strpos(entry, ':') + 1)), ',', '') AS v
           FROM e WHERE contains(entry, ':')),
     l AS (SELECT run_id, file, key, {_NUMBER} AS v FROM k
           QUALIFY row_number() OVER (PARTITION BY run_id, file, key ORDER BY line_no DESC) = 1),
     r AS (SELECT e.run_id, e.file, {", ".join(
         f"any_value(v) FILTER (key = '{name}') AS {name}"
         for name in (*PARAMS, "num_iterations", "batch_tokens", "val_bpb", "core_score"))}
           FROM (SELECT DISTINCT run_id, file FROM e) e LEFT JOIN l USING (run_id, file) GROUP BY ALL)
SELECT run_id, file, regexp_extract(file, 'scaling_(.+)_d', 1)::DOUBLE AS flops_budget,
       regexp_extract(file, '_d(\\d+)_', 1)::INTEGER AS depth, 64 * depth AS model_dim,
       {", ".join(f"{name}::BIGINT AS params_{name}" for name in PARAMS)},
       num_iterations::BIGINT AS num_iterations,
       num_iterations::BIGINT * batch_tokens::BIGINT AS tokens_trained, val_bpb::DOUBLE AS val_bpb,
       coalesce(core_score::DOUBLE, 0.0) AS core_score
FROM r
"""

REPORT_COMPILE_SQL = """
WITH w(stage, file, metric) AS (VALUES
       ('base', 'base-evaluation.md', 'CORE'), ('sft', 'sft-evaluation.md', 'exam_subjects'),
       ('sft', 'sft-evaluation.md', 'quiz_easy'), ('sft', 'sft-evaluation.md', 'quiz_hard'),
       ('sft', 'sft-evaluation.md', 'math_word'), ('sft', 'sft-evaluation.md', 'code_fn'),
       ('sft', 'sft-evaluation.md', 'ChatCORE'), ('rl', 'rl-evaluation.md', 'math_word')),
     m AS (SELECT run_id, stage, w.metric, trim(substr(line, strpos(line, ':') + 1)) AS v
           FROM run_files f JOIN w ON f.file = w.file AND starts_with(line, '- ' || w.metric || ':')
           QUALIFY row_number() OVER (PARTITION BY run_id, stage, w.metric ORDER BY line_no DESC) = 1),
     s AS (SELECT run_id, strptime(substr(line, 14, 19), '%Y-%m-%d %H:%M:%S') AS a FROM run_files
           WHERE file = 'header.md' AND starts_with(line, 'Run started: ')
           QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC) = 1),
     o AS (SELECT run_id, file, list_position(['tokenizer-training.md', 'base-training.md', 'base-evaluation.md',
                                               'sft-training.md', 'sft-evaluation.md'], file) AS place,
                  max(CASE WHEN starts_with(line, 'timestamp: ') THEN substr(line, 12, 19) END) AS t
           FROM run_files GROUP BY ALL),
     z AS (SELECT run_id, strptime(t, '%Y-%m-%d %H:%M:%S') AS b FROM o WHERE place > 0
           QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY place DESC) = 1),
     p AS (SELECT run_id, metric, coalesce(any_value(v) FILTER (stage = 'base'), '-') AS base,
                  coalesce(any_value(v) FILTER (stage = 'sft'), '-') AS sft,
                  coalesce(any_value(v) FILTER (stage = 'rl'), '-') AS rl
           FROM m GROUP BY ALL)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY CASE metric WHEN 'CORE' THEN 0 WHEN 'ChatCORE' THEN 2
                                                                ELSE 1 END, metric) - 1)::INTEGER AS row_no,
       metric, base, sft, rl, floor(epoch(b - a) / 60)::BIGINT AS minutes
FROM p LEFT JOIN s USING (run_id) LEFT JOIN z USING (run_id)
"""
