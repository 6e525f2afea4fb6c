"""Shared DataFrame steps: text normalisation and totals along an order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorlens.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"  # words are separated by ASCII white space only


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else. Pure ASCII texts take the faster built-in."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))


def running_totals(df: DataFrame, order: Sequence[Column | str], values: dict[str, str]) -> DataFrame:
    """Add, per entry ``name: column`` of ``values``, the sum of ``column`` over all earlier rows in ``order``.

    ``order`` must be a total order. Rows are range-partitioned by it and written
    once; sums run inside each range and start from the ranges before it, whose
    totals (one row per partition) are broadcast. No window spans the table.
    """
    parts = cut_lineage(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "totals")
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("_range").agg(*[F.sum(c).alias(f"_sum_{n}") for n, c in values.items()])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_range", *[F.coalesce(F.sum(f"_sum_{n}").over(before), F.lit(0)).alias(f"_start_{n}")
                                       for n in values])
    sums = parts.withColumns({f"_in_{n}": F.coalesce(F.sum(c).over(inside), F.lit(0)) for n, c in values.items()})
    return (sums.join(F.broadcast(starts), "_range")
            .withColumns({n: F.col(f"_start_{n}") + F.col(f"_in_{n}") for n in values})
            .drop("_range", *[f"_{k}_{n}" for n in values for k in ("start", "in")]))


def with_file_position(stored: DataFrame, name: str) -> DataFrame:
    """Add each row's place, from 0, in a table that was written in order as Parquet and is read from its files.

    Spark packs files into partitions by size, so the order of the rows read is not the one written. The
    numbers in the names of the part files and the row numbers inside them restore it. Only the row counts of the
    files are brought together and broadcast.
    """
    number = lambda pattern: F.regexp_extract(F.col("_metadata.file_name"), pattern, 1).try_cast("long")
    file = F.struct(number(r"^part-(\d+)").alias("part"), number(r"-c(\d+)\.").alias("piece"),
                    F.col("_metadata.file_name").alias("name"))
    files = stored.select(file.alias("_file")).groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    rows = stored.select("*", file.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return rows.join(F.broadcast(starts), "_file").withColumn(name, F.col("_start") + F.col("_row")).drop(
        "_file", "_row", "_start")


def next_in_order(ids: DataFrame, column: str, name: str = "next_id") -> DataFrame:
    """Each value of the unique ``column`` with the next larger one; the last is followed by the first."""
    parts = cut_lineage(ids.select(column).repartitionByRange(column).withColumn("_range", F.spark_partition_id()),
                        "order")
    firsts = parts.groupBy("_range").agg(F.min(column).alias("_first"))
    later = Window.orderBy("_range")
    everything = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    follow = firsts.select("_range", F.coalesce(F.lead("_first").over(later),
                                                F.min("_first").over(everything)).alias("_after"))
    inside = Window.partitionBy("_range").orderBy(column)
    return (parts.withColumn("_next", F.lead(column).over(inside)).join(F.broadcast(follow), "_range")
            .select(column, F.coalesce("_next", "_after").alias(name)))
