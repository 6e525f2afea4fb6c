"""Streaming jobs over the connected feeds.

* latest post insights: the current row(s) of every post, upserted by ``media_id``;
* daily follow flows: new follows and unfollows per account and day, kept up to date;
* follower series: one current row per (account, day), merged from repeated and late loads.

Each job reads its feed as a file stream, writes partial results per
micro-batch to a change log, and stores the current result of the keys the
batch touched as a plain Parquet table. Restarting from the checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from creatorlens.operators.cleaning import latest_per_key, rows_at_max
from creatorlens.operators.metrics import FOLLOW_IN, FOLLOW_OUT
from creatorlens.schemas import RAW_SCHEMAS
from creatorlens.streaming.changelog import Fold, compact, create_log, read_current, update_current, write_batch

POST_KEY = ["media_id"]
SERIES_KEY = ["acnt_id", "base_ymd"]
SERIES_ORDER = ["reg_date", "follower_cnt", "media_cnt", "follow_cnt"]
FLOW_KEY = ["acnt_id", "base_ymd", "acnt_nm"]


def read_feed_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None,
                     file_glob: str | None = None) -> DataFrame:
    """A feed read as a stream of Parquet files under its declared schema.

    ``source`` is the folder new files arrive in; ``file_glob`` keeps only
    matching file names (for a folder holding several feeds' files).
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(stream: DataFrame, log_path: str, checkpoint: str, log_schema: StructType, partial: Fold, key: str,
           current: Fold, current_schema: StructType, available_now: bool) -> StreamingQuery:
    """Log each micro-batch's ``partial`` result, then store the ``current`` result of the keys it touched."""
    spark = stream.sparkSession
    create_log(spark, log_path, log_schema, current_schema)

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(partial(df), log_path, batch_id)
        update_current(df.sparkSession, log_path, log_schema, batch_id, key, current, current_schema)

    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# -- latest post insights ----------------------------------------------------------
def _top_rows(df: DataFrame) -> DataFrame:
    """Per post, the distinct rows at its greatest ``reg_date`` (ties that differ are all kept)."""
    return rows_at_max(df.select(*RAW_SCHEMAS["post_insights"].fieldNames()).distinct(), POST_KEY, "reg_date").distinct()


def start_post_insights_latest(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                               available_now: bool = True, max_files_per_trigger: int | None = None,
                               file_glob: str | None = None) -> StreamingQuery:
    stream = read_feed_stream(spark, source, "post_insights", max_files_per_trigger, file_glob)
    return _start(stream, log_path, checkpoint, RAW_SCHEMAS["post_insights"], _top_rows, "media_id", _top_rows,
                  RAW_SCHEMAS["post_insights"], available_now)


def current_post_insights(spark: SparkSession, log_path: str) -> DataFrame:
    return read_current(spark, log_path, RAW_SCHEMAS["post_insights"])


def compact_post_insights(spark: SparkSession, log_path: str):
    """Fold the post-insight log into a base table of the current rows."""
    return compact(spark, log_path, RAW_SCHEMAS["post_insights"], _top_rows)


# -- follower series upsert -------------------------------------------------------------
SERIES_LOG_SCHEMA = StructType([f for f in RAW_SCHEMAS["profile_series"].fields if f.name in SERIES_KEY + SERIES_ORDER])


def series_rows(df: DataFrame) -> DataFrame:
    """The current row of each account and day: the latest load, then the greatest counts."""
    return latest_per_key(df.select(*SERIES_KEY, *SERIES_ORDER), SERIES_KEY, SERIES_ORDER)


def start_profile_series_upsert(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                                available_now: bool = True, max_files_per_trigger: int | None = None,
                                file_glob: str | None = None) -> StreamingQuery:
    stream = read_feed_stream(spark, source, "profile_series", max_files_per_trigger, file_glob)
    return _start(stream, log_path, checkpoint, SERIES_LOG_SCHEMA, series_rows, "acnt_id", series_rows,
                  SERIES_LOG_SCHEMA, available_now)


def current_profile_series(spark: SparkSession, log_path: str) -> DataFrame:
    return read_current(spark, log_path, SERIES_LOG_SCHEMA).select(
        "acnt_id", "base_ymd", "follower_cnt", "follow_cnt", "media_cnt", "reg_date")


def compact_profile_series(spark: SparkSession, log_path: str):
    """Fold the follower-series log into a base table of one row per (account, day)."""
    return compact(spark, log_path, SERIES_LOG_SCHEMA, series_rows)


# -- daily follow flows --------------------------------------------------------------
FLOW_SUMS = ("in_sum", "in_n", "out_sum", "out_n", "any_n")
FLOW_LOG_SCHEMA = StructType([f for f in RAW_SCHEMAS["follow_flows"].fields if f.name in FLOW_KEY]
                             + [StructField(c, LongType(), True) for c in FLOW_SUMS])
FLOW_SCHEMA = StructType(FLOW_LOG_SCHEMA.fields + [StructField(c, DoubleType(), True) for c in ("new_follower", "unfollowed")])


def _batch_flows(df: DataFrame) -> DataFrame:
    """Sums and counts of a batch's follows and unfollows per (account, day, handle)."""
    kind, count = F.col("follow_type_nm"), F.col("follow_unfollow_cnt")
    return (df.filter(kind.isNotNull()).groupBy(*FLOW_KEY)
            .agg(F.sum(F.when(kind == FOLLOW_IN, count)).alias("in_sum"),
                 F.count(F.when(kind == FOLLOW_IN, count)).alias("in_n"),
                 F.sum(F.when(kind == FOLLOW_OUT, count)).alias("out_sum"),
                 F.count(F.when(kind == FOLLOW_OUT, count)).alias("out_n"), F.count(count).alias("any_n")))


def _added_flows(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*FLOW_KEY).agg(*[F.sum(c).alias(c) for c in FLOW_SUMS])


def _mean_flows(rows: DataFrame) -> DataFrame:
    mean = lambda side: F.coalesce(F.try_divide(F.col(f"{side}_sum").cast("double"), F.col(f"{side}_n")), F.lit(0.0))
    return (_added_flows(rows).filter(F.col("any_n") > 0)
            .withColumns({"new_follower": mean("in"), "unfollowed": mean("out")}))


def start_follow_flows_daily(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None,
                             file_glob: str | None = None) -> StreamingQuery:
    """Each batch logs its own sums, which are added to those of the days it touches; so a late row updates its day."""
    stream = read_feed_stream(spark, source, "follow_flows", max_files_per_trigger, file_glob)
    return _start(stream, log_path, checkpoint, FLOW_LOG_SCHEMA, _batch_flows, "acnt_id", _mean_flows, FLOW_SCHEMA,
                  available_now)


def current_follow_flows(spark: SparkSession, log_path: str) -> DataFrame:
    return read_current(spark, log_path, FLOW_SCHEMA).select(*FLOW_KEY, "new_follower", "unfollowed")


def compact_follow_flows(spark: SparkSession, log_path: str):
    """Fold the follow-flow log into a base table of sums per (account, day, handle)."""
    return compact(spark, log_path, FLOW_LOG_SCHEMA, _added_flows)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has read all there is; raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
