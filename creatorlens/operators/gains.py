"""What cumulative post counts gained from load to load, and what fresh posts will still gain."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.session import cut_lineage

log = logging.getLogger("creatorlens.gains")

POST = ("acnt_id", "media_id")
COUNTS = ("like", "cmnt", "share", "save", "views")
AGE_HOURS = 12  # posts of about the same age share one growth factor


def _by_load_day(insights: DataFrame, counts: Sequence[str]) -> DataFrame:
    """One row per post and load day with the day's greatest counts; repeated loads of a day are united."""
    return insights.groupBy(*POST, F.to_date("reg_date").alias("load_date")).agg(
        *[F.max(f"{c}_cnt").alias(c) for c in counts], F.min("reg_dt").alias("reg_dt"), F.max("reg_date").alias("loaded"))


def account_daily_gains(insights: DataFrame) -> DataFrame:
    """Per account and load day the posts loaded and what their counts gained since their last known values.

    A post's first value counts in full if it was posted since the first load day of the table, and otherwise gives no
    gain. Missed days and unknown counts are bridged by the last known value. A sum without any gain is null.
    """
    first_day = insights.agg(F.to_date(F.min("reg_date"))).first()[0]
    all_days = Window.partitionBy(*POST)  # one row per load day
    before = all_days.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    is_new = F.coalesce(F.min("reg_dt").over(all_days) >= F.lit(first_day).cast("timestamp_ntz"), F.lit(False))
    known = {f"_{c}": F.last(c, ignorenulls=True).over(before) for c in COUNTS}
    rows = _by_load_day(insights, COUNTS).withColumns(known | {"_new": is_new})
    gain = lambda c: F.col(c) - F.coalesce(f"_{c}", F.when(F.col("_new"), 0))
    return rows.groupBy("acnt_id", "load_date").agg(
        F.count(F.lit(1)).alias("posts"), *[F.sum(gain(c)).alias(f"{c}_gain") for c in COUNTS])


def _on(day: dt.date) -> Column:
    return F.col("load_date") == F.lit(day)


def _growth(loads: DataFrame, until: dt.date, days: int) -> DataFrame:
    """By age the factor by which likes grew within ``days``, from all pairs of loads up to ``until``."""
    later = loads.filter(F.col("load_date") <= F.lit(until)).select(
        *POST, F.date_sub("load_date", days).alias("load_date"), F.col("like").alias("later"))
    pairs = loads.join(later, [*POST, "load_date"]).filter("like > 0 AND later IS NOT NULL")
    return pairs.groupBy("age").agg((F.sum("later") / F.sum("like")).alias("factor"))


def _forecast(loads: DataFrame, day: dt.date, growth: DataFrame) -> DataFrame:
    """Likes of the posts loaded on ``day`` times the factor of their age; an age never seen takes the next older one's."""
    factors = {r.age: r.factor for r in growth.collect()}  # a few ages, as only fresh posts are read
    known = F.lit(1.0)
    for age in sorted(factors, reverse=True):
        known = F.when(F.col("age") <= age, F.lit(factors[age])).otherwise(known)
    return loads.filter(_on(day) & F.col("like").isNotNull()).withColumn("predicted", F.greatest(F.lit(0.0), F.col("like") * known))


def _errors(predicted: DataFrame, loads: DataFrame, day: dt.date) -> dict:
    """The summed error of a forecast, and of assuming no growth, against the load of ``day``."""
    truth = loads.filter(_on(day) & F.col("like").isNotNull()).select(*POST, F.col("like").alias("truth"))
    row = predicted.join(truth, list(POST)).agg(
        F.count(F.lit(1)).alias("posts"), F.sum(F.abs(F.col("predicted") - F.col("truth"))).alias("error"),
        F.sum(F.abs(F.col("like") - F.col("truth"))).alias("error_without_growth")).first()
    return row.asDict()


def forecast_post_likes(insights: DataFrame, as_of: dt.date, fresh_since: dt.date, days: int = 3) -> tuple[DataFrame, dict]:
    """Likes that fresh posts, loaded on ``as_of``, will have ``days`` later; and how well this worked before.

    The growth of likes with age is learnt from earlier loads only. Ages are counted from the earliest known posting time.
    The report, logged too, forecasts the load of ``as_of`` from the one ``days`` before with what was known the day
    before ``as_of``: posts, error and error_without_growth (summed absolute errors, null without posts).
    """
    horizon = (as_of - fresh_since).days + days + 1
    posted = F.min("reg_dt").over(Window.partitionBy(*POST))
    since = F.lit(fresh_since).cast("timestamp_ntz") - F.make_dt_interval(F.lit(horizon))
    known = insights.filter(F.col("reg_date") < F.lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz"))
    age = F.col("loaded") - F.col("posted")
    hours = F.extract(F.lit("DAY"), age) * 24 + F.extract(F.lit("HOUR"), age)
    loads = cut_lineage(_by_load_day(known, ["like"]).withColumn("posted", posted).filter(F.col("posted") >= since)
                        .withColumn("age", F.floor(hours / AGE_HOURS)), "fresh_posts")
    yesterday, before = as_of - dt.timedelta(days=1), as_of - dt.timedelta(days=days)
    report = _errors(_forecast(loads, before, _growth(loads, yesterday, days)), loads, as_of)
    log.info("likes %s days on, forecast for %s: summed error %s over %s posts, %s without growth", days, as_of,
             report["error"], report["posts"], report["error_without_growth"])
    fresh = loads.filter(F.col("posted") >= F.lit(fresh_since).cast("timestamp_ntz"))
    return _forecast(fresh, as_of, _growth(loads, as_of, days)).select(
        *POST, F.col("like").alias("like_cnt"), F.col("predicted").alias("predicted_like_cnt")), report
