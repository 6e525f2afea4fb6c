"""When creators post: unbroken spells of posting, and shop orders credited to the posts before them."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import non_empty
from creatorlens.operators.members import resolve_handles
from creatorlens.session import cut_lineage

log = logging.getLogger("creatorlens.posting")

MAX_PAUSE_DAYS = 3
CREDIT_DAYS = 7


def post_times(*feeds: DataFrame) -> DataFrame:
    """The earliest known posting time of every (acnt_id, media_id) in any feed; undated posts are left out."""
    rows = feeds[0].select("acnt_id", "media_id", "reg_dt")
    for feed in feeds[1:]:
        rows = rows.unionByName(feed.select("acnt_id", "media_id", "reg_dt"))
    return rows.groupBy("acnt_id", "media_id").agg(F.min("reg_dt").alias("posted")).filter("posted IS NOT NULL")


def _days(interval: Column) -> Column:
    return F.extract(F.lit("DAY"), interval)


def posting_streaks(posts: DataFrame, max_pause_days: int = MAX_PAUSE_DAYS) -> DataFrame:
    """Longest runs of an account's ``posts`` (acnt_id, posted) with at most ``max_pause_days`` between neighbours.

    Posts of one day always belong together, so each day is one row before an account's days are put in order: an
    account that posts every minute is no more work than one that posts daily.
    """
    days = posts.groupBy("acnt_id", F.to_date("posted").alias("day")).agg(
        F.min("posted").alias("first"), F.max("posted").alias("last"), F.count(F.lit(1)).alias("posts"))
    in_order = Window.partitionBy("acnt_id").orderBy("day")
    pause = F.col("first") - F.lag("last").over(in_order)
    begins = F.when(pause <= F.make_dt_interval(F.lit(max_pause_days)), 0).otherwise(1)
    streaks = (days.withColumn("_begins", begins).withColumn("_streak", F.sum("_begins").over(in_order))
               .groupBy("acnt_id", "_streak").agg(F.min("first").alias("streak_start"), F.max("last").alias("streak_end"),
                                                  F.sum("posts").alias("posts")))
    following = F.lead("streak_start").over(Window.partitionBy("acnt_id").orderBy("_streak"))
    return streaks.select("acnt_id", "streak_start", "streak_end", "posts",
                          _days(following - F.col("streak_end")).cast("int").alias("pause_days"))


def member_accounts(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each member's account: the connected one, else the smallest that showed the handle the member typed."""
    shown = profiles.groupBy(F.col("acnt_nm").alias("handle")).agg(F.min("acnt_id").alias("_shown"))
    connected = members.select("uid", F.when(non_empty(F.col("ig_user_id")), F.col("ig_user_id")).alias("_connected"))
    typed = resolve_handles(members).select("uid", "handle").join(shown, "handle").select("uid", "_shown")
    return (connected.join(typed, "uid", "left").select("uid", F.coalesce("_connected", "_shown").alias("acnt_id"))
            .filter("acnt_id IS NOT NULL"))


def attribute_orders(seller_stats: DataFrame, accounts: DataFrame, posts: DataFrame,
                     days: int = CREDIT_DAYS) -> tuple[DataFrame, dict]:
    """Share the orders of every statistics row among its creator's posts of the ``days`` before, newer ones more.

    ``accounts`` gives the account of each member (uid), ``posts`` their times (acnt_id, media_id, posted). A
    post's weight is ``days`` minus its whole days of age. Rows and posts meet by account and day, never as all pairs.
    The report, logged too, has all orders and those that no post could be credited with.
    """
    stats = (seller_stats.filter("regdate IS NOT NULL").select("uid", "member_uid", "regdate", "total_order")
             .join(accounts.select(F.col("uid").alias("member_uid"), "acnt_id"), "member_uid"))
    wanted = stats.withColumn("day", F.explode(F.sequence(F.date_sub(F.to_date("regdate"), days), F.to_date("regdate"))))
    age = F.col("regdate") - F.col("posted")
    near = wanted.join(posts.withColumn("day", F.to_date("posted")), ["acnt_id", "day"]).filter(
        (F.col("posted") <= F.col("regdate")) & (age < F.make_dt_interval(F.lit(days))))
    pairs = cut_lineage(near.select("uid", "acnt_id", "media_id", "total_order", (days - _days(age)).alias("weight")),
                        "order_credits")
    weights = pairs.groupBy("uid").agg(F.sum("weight").alias("weights"), F.max("total_order").alias("orders"))
    total = seller_stats.agg(F.sum("total_order")).first()[0] or 0
    report = {"orders": total, "uncredited": total - (weights.agg(F.sum("orders")).first()[0] or 0)}
    log.info("orders %(orders)s, of which %(uncredited)s could not be credited to a post", report)
    share = F.col("total_order") * F.col("weight") / F.col("weights")
    return pairs.join(weights, "uid").groupBy("acnt_id", "media_id").agg(
        F.count(F.lit(1)).alias("stats_rows"), F.sum(share).alias("credited_orders")), report
