"""Declared-schema Parquet scans of the creator feeds.

A feed is stored either as one Parquet file per table or as a folder per table
(for the weekly feeds, partitioned as ``year=/week=``). Both are read the same
way with the declared schema, so a filter on ``year``/``week`` is a partition
filter on the folder layout and a pushed row-group filter on the single file.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.schemas import ID_COLUMNS, RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The feed exactly as stored, under its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Turn every id column of a feed into its decimal text."""
    casts = {c: F.col(c).cast("string") for c in ID_COLUMNS.get(name, ()) if dict(df.dtypes)[c] != "string"}
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The feed under its declared schema, ids as text."""
    return conform(read_raw(spark, root, name), name)


def read_daily_folders(spark: SparkSession, root: str, name: str, days, column: str = "load_date") -> DataFrame:
    """A daily feed stored as one folder per day, ``<root>/<name>/YYYY-MM-DD/``, for the given days.

    The folder names are not ``key=value`` partitions, so each day is read by
    its path and tagged with its date.
    """
    parts = [read_table_at(spark, f"{root.rstrip('/')}/{name}/{d.isoformat()}", name)
             .withColumn(column, F.lit(d)) for d in days]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A feed stored at an explicit path, under its declared schema, ids as text."""
    return conform(spark.read.schema(RAW_SCHEMAS[name]).parquet(path), name)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, fetch_size: int = 10000) -> DataFrame:
    """A relational table read in parallel ranges of a numeric column (or in one task without one)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


class CreatorTables:
    """Lazily read, conformed feeds below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def profiles(self) -> DataFrame:
        return self.table("profiles")

    @cached_property
    def profile_series(self) -> DataFrame:
        return self.table("profile_series")

    @cached_property
    def posts(self) -> DataFrame:
        return self.table("posts")

    @cached_property
    def post_counts(self) -> DataFrame:
        return self.table("post_counts")

    @cached_property
    def count_loads(self) -> DataFrame:
        return self.table("count_loads")

    @cached_property
    def profile_insights(self) -> DataFrame:
        return self.table("profile_insights")

    @cached_property
    def post_insights(self) -> DataFrame:
        return self.table("post_insights")

    @cached_property
    def follow_flows(self) -> DataFrame:
        return self.table("follow_flows")

    @cached_property
    def members(self) -> DataFrame:
        return self.table("members")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @cached_property
    def seller_stats(self) -> DataFrame:
        return self.table("seller_stats")

    @cached_property
    def category_labels(self) -> DataFrame:
        return self.table("category_labels")

    @cached_property
    def campaigns(self) -> DataFrame:
        return self.table("campaigns")
