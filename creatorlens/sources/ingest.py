"""Landing raw feeds in a typed store with a quarantine of invalid rows.

Weekly public feeds land partitioned by (year, week), daily connected feeds by
the calendar day of their load time. Ids are stored as decimal text. A row is
quarantined, with its reason, when an id is NULL or not all ASCII digits, when
a weekly row lacks its year or week, or when a count is negative. Each run
replaces only the partitions it writes (dynamic partition overwrite), so
re-landing a week or a day leaves every other partition untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.schemas import COUNT_COLUMNS, ID_COLUMNS
from creatorlens.session import cut_lineage, path_exists
from creatorlens.sources.tables import conform, read_raw

DIGITS = r"^[0-9]+\z"
EXTRA_IDS = {"post_insights": ("media_id",)}


def invalid_reason(df: DataFrame, name: str, required: Sequence[str]) -> Column:
    """First failed rule of a conformed row, or NULL for a valid row."""
    ids = [c for c in ID_COLUMNS.get(name, ()) if c in df.columns]
    rules: list[tuple[Column, str]] = []
    for c in ids:
        rules.append((F.col(c).isNull(), f"null {c}"))
        rules.append((~F.col(c).rlike(DIGITS), f"{c} not digits"))
    for c in required:
        rules.append((F.col(c).isNull(), f"null {c}"))
    for c in COUNT_COLUMNS.get(name, ()):
        rules.append((F.col(c) < 0, f"negative {c}"))
    reason = F.lit(None).cast("string")
    for cond, text in reversed(rules):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return reason


def _write(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def _empty(df: DataFrame, path: str, partitions: DataFrame) -> None:
    """Leave no rows in those ``partitions`` of a table that an earlier run stored."""
    for row in partitions.collect():  # weeks or days of one delivery
        values = {c: "__HIVE_DEFAULT_PARTITION__" if v is None else v for c, v in row.asDict().items()}
        folder = "/".join([path, *[f"{c}={v}" for c, v in values.items()]])
        if path_exists(df.sparkSession, folder):
            df.limit(0).drop(*values).write.mode("overwrite").parquet(folder)


def land(spark: SparkSession, raw: DataFrame, name: str, out_root: str, partition_cols: Sequence[str],
         derive: dict[str, Column] | None = None) -> DataFrame:
    """Land one feed; returns per-partition rows read, written and quarantined.

    A NULL partition value is invalid in a feed that arrives with its partition
    columns; where they are derived it makes a partition of its own. Every partition of the input is replaced, in the store
    and in quarantine, also where it has no valid or no invalid rows any more.
    """
    rows = conform(raw, name)
    if derive:
        rows = rows.withColumns(derive)
    rows = rows.withColumn("_reason", invalid_reason(rows, name, () if derive else partition_cols))
    store, quarantine = f"{out_root}/store/{name}", f"{out_root}/quarantine/{name}"
    counts = cut_lineage(rows.groupBy(*partition_cols).agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("_reason").isNull()).alias("rows_written"),
        F.count_if(F.col("_reason").isNotNull()).alias("rows_quarantined")), "landed")
    for path, bad, count in ((store, False, "rows_written"), (quarantine, True, "rows_quarantined")):
        part = rows.filter(F.col("_reason").isNotNull() == bad).withColumnRenamed("_reason", "reason")
        part = part if bad else part.drop("reason")
        _write(part, path, partition_cols)
        _empty(part, path, counts.filter(F.col(count) == 0).select(*partition_cols))
    return counts.select(F.lit(name).alias("table_name"), *partition_cols, "rows_read", "rows_written", "rows_quarantined")


def read_quarantine(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The invalid rows of a landed feed with their reasons."""
    return spark.read.parquet(f"{out_root}/quarantine/{name}")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_public_snapshots(spark: SparkSession, root: str, out_root: str,
                            tables: Sequence[str] = ("profiles", "profile_series", "posts", "post_counts")) -> DataFrame:
    """Land the weekly public feeds partitioned by ISO (year, week)."""
    return _union([land(spark, read_raw(spark, root, n), n, out_root, ("year", "week")) for n in tables])


def ingest_connected_snapshots(spark: SparkSession, root: str, out_root: str,
                               tables: Sequence[str] = ("profile_series", "profile_insights", "post_insights",
                                                        "follow_flows")) -> DataFrame:
    """Land the daily connected feeds partitioned by the calendar day of ``reg_date``."""
    parts = []
    for n in tables:
        raw = read_raw(spark, root, n)
        raw = raw.drop("year", "week") if n == "profile_series" else raw
        parts.append(land(spark, raw, n, out_root, ("load_date",), {"load_date": F.to_date("reg_date")}))
    return _union(parts)
