"""Benchmark bundles: a YAML task list, CSV baselines and one JSON-lines file of items per task.

    tasks.yaml                 icl_tasks: label, dataset_uri, num_fewshot, ...
    baselines.csv              accuracy of a guess, in percent, per task
    eval_data/<dataset_uri>    one item per line
"""

from __future__ import annotations

import csv
import io
import json
import os
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ITEM = ("query string, choices array<string>, gold int, context_options array<string>, continuation string, "
        "context string")
TASKS = ("label string, dataset_uri string, num_fewshot int, task_type string, continuation_delimiter string, "
         "random_baseline double")


def _whole_file(spark: SparkSession, path: str) -> str:
    rows = spark.read.text(path, wholetext=True).collect()  # one small file
    return rows[0][0] if rows else ""


def read_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """The task list with its baselines; a missing delimiter is one space."""
    try:
        import yaml
    except ImportError as e:
        raise ImportError("reading a benchmark bundle needs PyYAML") from e

    listed = (yaml.safe_load(_whole_file(spark, f"{folder}/tasks.yaml")) or {}).get("icl_tasks") or []
    table = csv.DictReader(io.StringIO(_whole_file(spark, f"{folder}/baselines.csv")))
    baselines = {r["Eval Task"]: float(r["Random baseline"]) for r in table}
    return spark.createDataFrame([
        (t["label"], t["dataset_uri"], t["num_fewshot"][0], t["icl_task_type"], t.get("continuation_delimiter", " "),
         baselines.get(t["label"])) for t in listed], TASKS)


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a file with their numbers from 1.

    Spark may cut the file into blocks; lines are numbered within each, and the
    sizes of earlier blocks are added."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    sizes = lines.groupBy("block").count()
    before = F.sum("count").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))  # a row per block
    sizes = sizes.select("block", F.coalesce(before, F.lit(0)).alias("before"))
    return lines.join(sizes, "block").select(
        "value", (F.col("before") + F.row_number().over(Window.partitionBy("block").orderBy("at"))).cast("int").alias("line_no"))


def read_items(spark: SparkSession, folder: str, tasks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All readable items with their task's values, and the lines set aside.

    The second table has path, line_no and line of each line that isn't one
    JSON object."""
    files = {r["label"]: f"{folder}/eval_data/{r['dataset_uri']}" for r in tasks.select("label", "dataset_uri").collect()}
    empty = spark.createDataFrame([], "label string, path string, line_no int, line string")
    lines = reduce(DataFrame.unionByName, [
        _numbered_lines(spark, path).select(F.lit(label).alias("label"), F.lit(path).alias("path"), "line_no",
                                            F.col("value").alias("line")) for label, path in files.items()], empty)
    lines = lines.withColumn("good", _is_object("line"))
    item = F.from_json("line", ITEM)
    good = lines.where("good").select("label", "line_no", item.alias("item")).join(tasks, "label").select(
        "label", "line_no", "task_type", "num_fewshot", "continuation_delimiter", "random_baseline", "item.*")
    return good, lines.where("NOT good").select("path", "line_no", "line")


def _is_object(line: str) -> Column:
    """Whether a text is one JSON object.  The parser stops after the first
    value, so the text must also be good as the only element of an array."""
    alone = F.expr(f"try_variant_get(try_parse_json(concat('[', {line}, ']')), '$', 'array<variant>')")
    whole = F.try_parse_json(F.concat(F.lit('{"v":'), F.col(line), F.lit("}")))
    return F.coalesce((F.size(alone) == 1) & whole.isNotNull() & F.ltrim(F.col(line)).startswith("{"), F.lit(False))


def item_lines(items: DataFrame) -> DataFrame:
    """One JSON object per item, null fields left out, numbered per task in the
    order of (line_no, item_id)."""
    fields = [f.strip().split()[0] for f in ITEM.split(", ")]
    order = Window.partitionBy("task").orderBy("line_no", "item_id")
    return items.select(F.col("task").alias("label"), F.row_number().over(order).alias("line_no"),
                        F.to_json(F.struct(*fields)).alias("line"))


def write_bundle(tasks: DataFrame, lines: DataFrame, folder: str) -> None:
    """Write a bundle to a new folder that all machines share.

    ``tasks`` has the columns of ``read_tasks``, ``lines`` those of
    ``item_lines``.  Each task's file is written by one task of Spark, line by
    line; tasks without lines get an empty file."""
    rows = tasks.orderBy("label").collect()  # the task list, one row per benchmark task
    os.makedirs(folder)
    listed = [{"label": r["label"], "dataset_uri": r["dataset_uri"], "num_fewshot": [r["num_fewshot"]],
               "icl_task_type": r["task_type"]} | (
        {} if r["continuation_delimiter"] is None else {"continuation_delimiter": r["continuation_delimiter"]}) for r in rows]
    with open(f"{folder}/tasks.yaml", "w", encoding="utf-8") as f:
        f.write("icl_tasks:\n" + "".join(f"- {json.dumps(t, ensure_ascii=False)}\n" for t in listed))
    with open(f"{folder}/baselines.csv", "w", encoding="utf-8", newline="") as f:
        csv.writer(f).writerows([("Eval Task", "Random baseline"), *((r["label"], r["random_baseline"]) for r in rows)])
    for r in rows:
        path = f"{folder}/eval_data/{r['dataset_uri']}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        open(path, "w").close()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out = None, None
        for batch in batches:
            for uri, line in zip(batch["dataset_uri"], batch["line"]):
                if uri != path:
                    if out:
                        out.close()
                    # Opened anew, so that a repeated task starts over.
                    path, out = uri, open(f"{folder}/eval_data/{uri}", "w", encoding="utf-8", newline="\n")
                out.write(line + "\n")
        if out:
            out.close()
        yield pd.DataFrame({"files": [1]})

    (lines.join(tasks.select("label", "dataset_uri"), "label").repartition("dataset_uri")
     .sortWithinPartitions("dataset_uri", "line_no").mapInPandas(write, "files int").count())
