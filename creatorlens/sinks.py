"""Publishing score rows: a Parquet score table partitioned by (as_of, job), and CSV exports.

Every run writes a folder of its own below its (as_of, job) partition and is then
entered in the list of runs beside the table. That entry replaces the
partition at once: readers take the newest run listed, a failed write leaves the
earlier one in place, and its files stay readable. Write errors propagate.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.schemas import SCORE_TABLE_SCHEMA
from creatorlens.session import path_exists


RUN_SCHEMA = "as_of date, job string, run string, published_at timestamp"


def to_score_rows(scores: DataFrame, as_of: dt.date, job: str) -> DataFrame:
    """Scores in the score table's layout; metrics a job lacks are NULL."""
    cols = []
    for field in SCORE_TABLE_SCHEMA.fields:
        if field.name == "job":
            cols.append(F.lit(job).alias("job"))
        elif field.name == "as_of":
            cols.append(F.lit(as_of).alias("as_of"))
        elif field.name in scores.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return scores.select(*cols)


def _run_list(table_path: str) -> str:
    return f"{table_path.rstrip('/')}_runs"


def publish_scores(scores: DataFrame, table_path: str, as_of: dt.date, job: str) -> None:
    """Replace the (as_of, job) partition of the score table with ``scores``, which may be empty."""
    spark, run = scores.sparkSession, uuid.uuid4().hex
    path = f"{table_path.rstrip('/')}/as_of={as_of.isoformat()}/job={job}/run={run}"
    to_score_rows(scores, as_of, job).drop("as_of", "job").write.parquet(path)
    entry = spark.range(1).select(F.lit(as_of).alias("as_of"), F.lit(job).alias("job"), F.lit(run).alias("run"),
                                  F.current_timestamp().alias("published_at"))
    entry.write.mode("append").parquet(_run_list(table_path))


def published_runs(spark: SparkSession, table_path: str) -> list[tuple[dt.date, str, str]]:
    """(as_of, job, run) of the current run of every partition; none before the first one."""
    if not path_exists(spark, _run_list(table_path)):
        return []
    runs = spark.read.schema(RUN_SCHEMA).parquet(_run_list(table_path))
    newest = runs.groupBy("as_of", "job").agg(F.max_by("run", F.struct("published_at", "run")).alias("run"))
    return sorted(tuple(r) for r in newest.collect())


def read_scores(spark: SparkSession, table_path: str, runs: Sequence[tuple[dt.date, str]] | None = None) -> DataFrame:
    """The score table, optionally restricted to (as_of, job) runs; only their folders are read.

    What is returned stays readable when a run is published again.
    """
    base = table_path.rstrip("/")
    paths = [f"{base}/as_of={a.isoformat()}/job={j}/run={run}" for a, j, run in published_runs(spark, table_path)
             if runs is None or (a, j) in runs]
    names = [f.name for f in SCORE_TABLE_SCHEMA.fields]
    if not paths:
        return spark.createDataFrame([], SCORE_TABLE_SCHEMA).select(*names)
    return spark.read.schema(SCORE_TABLE_SCHEMA).option("basePath", base).parquet(*paths).select(*names)


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV folder with a header line, UTF-8; fields with commas, quotes or line breaks are quoted.

    Surrounding white space is kept (Spark's writer trims it by default).
    """
    (df.write.mode(mode).option("header", True).option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("quote", '"').option("escape", '"').option("lineSep", "\n").csv(path))


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV export back with its declared schema (multi-line fields allowed)."""
    return (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("quote", '"').option("escape", '"').option("multiLine", True).csv(path))
