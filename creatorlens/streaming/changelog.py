"""A change log of micro-batch results with a stored current table and compaction.

Each micro-batch writes its partial result to its own folder
``<path>/batch_id=<n>`` with overwrite, so a batch replayed after a restart
replaces its own earlier attempt instead of adding rows; Structured Streaming's
checkpoint decides which batches exist. Partials are merged by maxima and sums,
so the result depends neither on arrival order nor on batch sizes.

The merged result so far is stored in ``<path>_current``, a plain Parquet table
split by a hash of the key. Each batch is merged into the parts it touches, so its cost depends on its own rows and
on these parts, not on the batches before. Every part records the last batch in it: a replay finds those that
already have the batch and leaves them alone.

Compaction folds everything logged so far into a base snapshot
``<path>_base/upto=<n>``; readers then take the newest base and only the
batches logged after it. Nothing is deleted: older bases and batch folders
stay until an operator removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

Fold = Callable[[DataFrame], DataFrame]


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("batch_id", LongType(), True)])


def _base_schema(schema: StructType) -> StructType:
    return StructType(list(_with_batch(schema).fields) + [StructField("upto", LongType(), True)])


def _current_schema(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("upto", LongType(), True), StructField("bucket", IntegerType(), True)])


def create_log(spark: SparkSession, path: str, schema: StructType, current: StructType) -> None:
    """Create the log, its base folder and the current table (each with an empty entry) unless they exist already.

    The current table gets as many parts as the session has shuffle partitions; it keeps that number.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.range(1).select(F.lit(parts).alias("parts")).write.mode("ignore").parquet(f"{path}_parts")
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch_id=-1")
    spark.createDataFrame([], current).write.mode("ignore").parquet(f"{path}_current/bucket=-1")
    spark.createDataFrame([], _with_batch(schema)).write.mode("ignore").parquet(f"{path}_base/upto=-1")


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest base and the partials logged after it; all with ``batch_id``. An unreadable log raises."""
    bases = spark.read.schema(_base_schema(schema)).parquet(f"{path}_base")
    log = spark.read.schema(_with_batch(schema)).parquet(path)
    upto = bases.agg(F.max("upto")).first()[0]
    if upto is None:
        return log
    return (bases.filter(F.col("upto") == upto).drop("upto")
            .unionByName(log.filter(F.col("batch_id") > upto)))


def update_current(spark: SparkSession, path: str, schema: StructType, batch_id: int, key: str, merge: Fold,
                   current: StructType) -> None:
    """Merge a batch into those parts of the current table that hold its keys.

    ``merge`` turns log rows into one row per key, which has the columns of the log and any further ones of ``current``.
    """
    parts = spark.read.parquet(f"{path}_parts").first()["parts"]
    bucket = F.pmod(F.hash(key), F.lit(parts))
    batch = spark.read.schema(schema).parquet(f"{path}/batch_id={batch_id}").withColumn("bucket", bucket)
    stored = spark.read.schema(_current_schema(current)).parquet(f"{path}_current")
    touched = {r[0] for r in batch.select("bucket").distinct().collect()}  # numbers of parts
    merged = {r[0] for r in stored.filter((F.col("upto") >= batch_id) & F.col("bucket").isin(touched))
              .select("bucket").distinct().collect()} if touched else set()
    if touched - merged:
        rows = stored.select(*batch.columns).unionByName(batch).filter(F.col("bucket").isin(touched - merged)).drop("bucket")
        (merge(rows).withColumn("upto", F.lit(batch_id).cast("long")).withColumn("bucket", bucket).repartition("bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{path}_current"))


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current table as it was after the last finished batch."""
    return spark.read.schema(schema).parquet(f"{path}_current").select(*schema.fieldNames())


def compact(spark: SparkSession, path: str, schema: StructType, fold: Fold) -> int | None:
    """Fold the log into a new base snapshot; returns the last batch the newest base covers (None when empty).

    ``fold`` maps log rows to merged rows in the same layout, so later partials
    merge with the base exactly as with each other. Without a new batch since the last base nothing is written.
    """
    done = spark.read.schema(_base_schema(schema)).parquet(f"{path}_base").agg(F.max("upto")).first()[0]
    upto = spark.read.schema(_with_batch(schema)).parquet(path).agg(F.max("batch_id")).first()[0]
    if upto is None or (done is not None and upto <= done):
        return done
    (fold(read_log(spark, path, schema)).withColumn("batch_id", F.lit(upto).cast("bigint"))
     .select(*_with_batch(schema).fieldNames()).write.mode("overwrite").parquet(f"{path}_base/upto={upto}"))
    return upto
