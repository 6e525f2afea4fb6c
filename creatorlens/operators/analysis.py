"""What the account analysis service shows about a connected creator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.operators.ranking import top_k_per_group
from creatorlens.session import cut_lineage

ENGAGEMENT = ("like_cnt", "cmnt_cnt", "share_cnt", "save_cnt")
HASHTAG = r"#([\p{L}\p{Nd}_]+)"
TOP = 10


def _top(rows: DataFrame, order: list[Column], column: str, name: str) -> DataFrame:
    """The first ``TOP`` values of ``column`` per account as a list."""
    best = top_k_per_group(rows, ["acnt_id"], order, TOP)
    held = F.array_sort(F.collect_list(F.struct("position", column)))
    return best.groupBy("acnt_id").agg(held.alias("held")).select("acnt_id", F.col("held")[column].alias(name))


def account_analysis(insights: DataFrame, series: DataFrame) -> DataFrame:
    """Followers, engagement, best posting hour, strongest posts and favourite hashtags of every account with posts.

    ``series`` has one row per account and day. A post's engagement is the sum of its greatest like, comment, share and save
    counts, unknown if one of them is. An hour is as good as the mean engagement of the posts made in it; of equal
    ones the earliest counts. A hashtag counts once per post, in lower case. Unknown values are null, lists empty.
    """
    posts = cut_lineage(insights.groupBy("acnt_id", "media_id").agg(
        F.min("reg_dt").alias("posted"), *[F.max(c).alias(c) for c in ENGAGEMENT])
        .withColumn("engagement", sum((F.col(c) for c in ENGAGEMENT[1:]), F.col(ENGAGEMENT[0]))), "posts")
    rated = posts.filter("engagement IS NOT NULL")
    summary = posts.groupBy("acnt_id").agg(F.count(F.lit(1)).alias("posts"), F.avg("engagement").alias("avg_engagement"))
    hours = (rated.filter("posted IS NOT NULL").groupBy("acnt_id", F.hour("posted").alias("hour"))
             .agg(F.avg("engagement").alias("mean")).groupBy("acnt_id")
             .agg(F.min(F.struct(-F.col("mean"), "hour"))["hour"].alias("best_hour")))
    tags = (insights.select("acnt_id", "media_id", F.explode(F.regexp_extract_all("media_cn", F.lit(HASHTAG), F.lit(1))).alias("tag"))
            .withColumn("tag", F.lower("tag")).distinct().groupBy("acnt_id", "tag").agg(F.count(F.lit(1)).alias("n")))
    known = F.when(F.col("follower_cnt").isNotNull(), F.struct("base_ymd", "follower_cnt"))
    followers = series.groupBy("acnt_id").agg(F.max(known)["follower_cnt"].alias("follower_cnt"),
                                              F.min(known)["follower_cnt"].alias("_first"))
    lists = {"top_posts": _top(rated, [F.desc("engagement"), F.asc("media_id")], "media_id", "top_posts"),
             "top_hashtags": _top(tags, [F.desc("n"), F.asc("tag")], "tag", "top_hashtags")}
    out = summary.join(followers, "acnt_id", "left").join(hours, "acnt_id", "left")
    for part in lists.values():
        out = out.join(part, "acnt_id", "left")
    none = F.array().cast("array<string>")
    return out.select("acnt_id", "follower_cnt", (F.col("follower_cnt") - F.col("_first")).alias("follower_change"), "posts",
                      "avg_engagement", "best_hour", *[F.coalesce(n, none).alias(n) for n in lists])
