"""Per-account creator metrics computed from post rows, follower snapshots and flows.

Post-level inputs are reduced once, by a hash aggregate per (account, posting
day) that is combined map-side, so an account holding a large share of the
posts never lands whole in one task. Activity, hidden-count filling, post
efficiency and engagement totals are all derived from that per-day summary.
The only window runs over an account's distinct posting days, whose number the
calendar bounds, not the number of posts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import round_half_even, safe_div

E2 = ("like_cnt", "cmnt_cnt")
E4 = ("like_cnt", "cmnt_cnt", "save_cnt", "share_cnt")

MIN_GAP_INTERVAL = 0.1


def _time_of_day_us(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.to_date(ts).cast("timestamp_ntz"), ts)


def daily_post_summary(posts: DataFrame, counts: Sequence[str] = (), ts: str = "reg_dt",
                       views: str | None = None) -> DataFrame:
    """Per (account, posting day): post rows, dated rows, first and last time of day, and per count
    column its sum and number of non-NULL values. Undated rows form the account's NULL-day row.

    This is the only pass over post rows the account metrics need; being a
    hash aggregate, it is combined map-side before the shuffle. With ``views`` it also holds what the mean
    engagement per view needs: viewed posts and posts without a view count, and per engagement count
    its sum over each kind (relative to the views where they are known) and the weight of the posts that hide it.
    """
    aggs = [F.count(F.lit(1)).alias("rows"), F.count("_tod").alias("dated"),
            F.min("_tod").alias("first_tod"), F.max("_tod").alias("last_tod"),
            F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")]
    for c in counts:
        aggs += [F.sum(c).alias(f"sum_{c}"), F.count(c).alias(f"n_{c}")]
    if views:
        seen, unseen = F.when(F.col(views) != 0, F.col(views).cast("double")), F.col(views).isNull()
        aggs += [F.count(seen).alias("viewed"), F.count_if(unseen).alias("unviewed")]
        for c in E4:
            hidden = F.col(c).isNull()
            aggs += [F.coalesce(F.sum(F.col(c) / seen), F.lit(0.0)).alias(f"viewed_{c}"),
                     F.coalesce(F.sum(F.when(hidden, F.lit(1.0) / seen)), F.lit(0.0)).alias(f"viewed_hidden_{c}"),
                     F.coalesce(F.sum(F.when(unseen, F.col(c))), F.lit(0)).alias(f"unviewed_{c}"),
                     F.count_if(unseen & hidden).alias(f"unviewed_hidden_{c}")]
    extra = [views] if views and views not in counts else []
    return (posts.select("acnt_id", ts, F.to_date(ts).alias("day"), _time_of_day_us(F.col(ts)).alias("_tod"), *counts, *extra)
            .groupBy("acnt_id", "day").agg(*aggs))


def account_post_summary(daily: DataFrame, counts: Sequence[str] = (), per_view: bool = False) -> DataFrame:
    """Per account: rows, dated rows, first and last posting day, the number of day changes where
    the later post is earlier in its day than the previous post, and the count sums.

    The window runs over an account's distinct posting days, which the
    calendar bounds, never over its posts.
    """
    w = Window.partitionBy("acnt_id").orderBy("day")
    back = F.when(F.col("day").isNotNull(), (F.col("first_tod") < F.lag("last_tod").over(w)).cast("int"))
    marked = daily.withColumn("_back", back)
    aggs = [F.sum("rows").alias("rows"), F.sum("dated").alias("dated"), F.min("day").alias("first_day"),
            F.max("day").alias("last_day"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
            F.coalesce(F.sum("_back"), F.lit(0)).alias("day_changes_back")]
    for c in counts:
        aggs += [F.sum(f"sum_{c}").alias(f"sum_{c}"), F.sum(f"n_{c}").alias(f"n_{c}")]
    if per_view:
        aggs += [F.sum(k + c).alias(k + c) for k in ("viewed", "unviewed")
                 for c in ("", *[f"_{h}{t}" for t in E4 for h in ("", "hidden_")])]
    return marked.groupBy("acnt_id").agg(*aggs)


def activity_from_summary(summary: DataFrame) -> DataFrame:
    """Mean whole-day gap between consecutive dated posts and the activity score 100 / gap.

    A gap is the number of whole days elapsed since the previous post, rounded
    down. Within one calendar day every gap is 0; from the last post of a day
    to the first post of the next posting day the gap is the number of days
    between them, less one when the later post is earlier in its day. The sum
    of all gaps is therefore ``last_day - first_day`` minus the number of such
    day changes. Accounts with fewer than two dated posts get no row; a mean
    of exactly 0 counts as 0.1.
    """
    interval = upload_interval()
    return (summary.filter(F.col("dated") >= 2)
            .select("acnt_id", interval.alias("avg_upload_interval"), (F.lit(100.0) / interval).alias("activity_score")))


def upload_interval() -> Column:
    """Mean whole-day gap of a summary row (0 counts as 0.1); NULL with fewer than two dated posts."""
    gaps = F.datediff("last_day", "first_day") - F.col("day_changes_back")
    mean_gap = gaps.cast("double") / (F.col("dated") - 1).cast("double")
    return F.when(F.col("dated") >= 2, F.when(mean_gap == 0, F.lit(MIN_GAP_INTERVAL)).otherwise(mean_gap))


def posting_activity(posts: DataFrame, ts: str = "reg_dt") -> DataFrame:
    """Activity of every account in ``posts`` (see :func:`activity_from_summary`)."""
    return activity_from_summary(account_post_summary(daily_post_summary(posts, (), ts)))


def filled_total(c: str) -> Column:
    """Sum of a count column after each NULL became the ceiling of the account's mean (NULL if all were NULL)."""
    mean = F.col(f"sum_{c}").cast("double") / F.col(f"n_{c}").cast("double")
    return F.when(F.col(f"n_{c}") > 0,
                  F.col(f"sum_{c}") + (F.col("rows") - F.col(f"n_{c}")) * F.ceil(mean))


def efficiency_from_summary(summary: DataFrame, terms: Sequence[str] | None = None,
                            followers: str = "follower_cnt") -> DataFrame:
    """Mean over filled post rows of engagement per hundred followers.

    Followers are one value per account, so the mean of per-post ratios is the
    filled engagement total over followers, per post row.
    """
    eff = efficiency_column(E2 if terms is None else terms, followers)
    return (summary.select("acnt_id", eff.alias("avg_post_efficiency"))
            .filter(F.col("avg_post_efficiency").isNotNull()))


def efficiency_column(terms: Sequence[str], followers: str = "follower_cnt") -> Column:
    """Mean per-post engagement per hundred followers of a summary row."""
    total = filled_total(terms[0])
    for t in terms[1:]:
        total = total + filled_total(t)
    return (safe_div(total, F.col(followers)) * F.lit(100.0)) / F.col("rows").cast("double")


def calendar_activity_from_summary(summary: DataFrame) -> DataFrame:
    """Mean difference in calendar dates between consecutive posts and 100 over it (NULL for 0).

    Date differences telescope, so the mean is (last date - first date) / (dated posts - 1).
    """
    mean = F.datediff("last_day", "first_day").cast("double") / (F.col("dated") - 1).cast("double")
    return (summary.filter(F.col("dated") >= 2)
            .select("acnt_id", mean.alias("avg_calendar_interval"),
                    safe_div(F.lit(100.0), mean).alias("activity_score_calendar")))


def activity_variants_from_summary(summary: DataFrame) -> DataFrame:
    """Span over 24 gaps, damped inverse interval and linear interval (after the 0.1 replacement)."""
    interval = upload_interval()
    return (summary.filter(F.col("dated") >= 2)
            .select("acnt_id",
                    (F.timestamp_diff("DAY", F.col("first_ts"), F.col("last_ts")).cast("double") / F.lit(24.0))
                    .alias("span_activity"),
                    (F.lit(1.0) / (interval + F.lit(1.0))).alias("damped_activity"),
                    (interval / F.lit(100.0)).alias("linear_activity")))


def engagement_from_summary(summary: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Per account: post rows and the filled engagement total (an all-NULL column counts 0)."""
    total = F.coalesce(filled_total(terms[0]), F.lit(0))
    for t in terms[1:]:
        total = total + F.coalesce(filled_total(t), F.lit(0))
    return summary.select("acnt_id", F.col("rows").alias("post_rows"), total.alias("engagement"))


def posting_span(posts: DataFrame, ts: str = "reg_dt") -> DataFrame:
    """Per account: dated posts, whole days from the first to the last post, first and last calendar day."""
    return (posts.filter(F.col(ts).isNotNull()).groupBy("acnt_id")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.timestamp_diff("DAY", F.min(ts), F.max(ts)).alias("span_days"),
                 F.datediff(F.max(F.to_date(ts)), F.min(F.to_date(ts))).alias("calendar_days")))


def activity_calendar_days(posts: DataFrame, ts: str = "reg_dt") -> DataFrame:
    """Mean difference in calendar dates between consecutive posts and 100 over it (NULL for 0).

    Date differences telescope, so the mean is (last date - first date) / (posts - 1).
    """
    span = posting_span(posts, ts).filter(F.col("posts") >= 2)
    mean = F.col("calendar_days").cast("double") / (F.col("posts") - 1).cast("double")
    return span.select("acnt_id", mean.alias("avg_calendar_interval"),
                       safe_div(F.lit(100.0), mean).alias("activity_score_calendar"))


def follower_pair(prev: DataFrame, cur: DataFrame) -> DataFrame:
    """Accounts present in both snapshots with their earlier and later follower counts."""
    return (prev.select("acnt_id", F.col("follower_cnt").alias("fol_prev"))
            .join(cur.select("acnt_id", F.col("follower_cnt").alias("fol_cur")), "acnt_id", "inner"))


def follower_growth(pair: DataFrame) -> DataFrame:
    """Follower growth in percent; NULL when a count is unknown or the earlier count is 0."""
    rate = safe_div(F.col("fol_cur") - F.col("fol_prev"), F.col("fol_prev")) * F.lit(100.0)
    return pair.select("acnt_id", "fol_prev", "fol_cur", rate.alias("follow_growth_rate"))


def follower_growth_log(pair: DataFrame) -> DataFrame:
    """Growth of ln(1 + followers) in percent of the earlier value."""
    prev, cur = F.log1p(F.col("fol_prev").cast("double")), F.log1p(F.col("fol_cur").cast("double"))
    rate = F.when(F.col("fol_prev") != 0, safe_div(cur - prev, prev) * F.lit(100.0))
    return pair.select("acnt_id", rate.alias("log_growth_rate"))


def follower_change_metrics(pair: DataFrame) -> DataFrame:
    """Growth and retention rates of each account of a follower pair, in one projection."""
    growth = safe_div(F.col("fol_cur") - F.col("fol_prev"), F.col("fol_prev")) * F.lit(100.0)
    lost = F.when(F.col("fol_cur") < F.col("fol_prev"), F.col("fol_prev") - F.col("fol_cur")).when(
        F.col("fol_cur").isNotNull() & F.col("fol_prev").isNotNull(), F.lit(0))
    kept = safe_div(F.col("fol_prev") - lost, F.col("fol_prev")) * F.lit(100.0)
    return pair.select("acnt_id", growth.alias("follow_growth_rate"),
                       round_half_even(kept, 2).alias("follower_retention_rate"))


def follower_retention(pair: DataFrame) -> DataFrame:
    """Share of earlier followers estimated to remain, from the net change, rounded half-even to 2 places."""
    change = F.col("fol_cur") - F.col("fol_prev")
    new = F.when(change > 0, change).when(change.isNotNull(), F.lit(0)).cast("bigint")
    lost = F.when(change < 0, -change).when(change.isNotNull(), F.lit(0)).cast("bigint")
    rate = safe_div(F.col("fol_prev") - F.col("unfollowed"), F.col("fol_prev")) * F.lit(100.0)
    return (pair.select("acnt_id", "fol_prev", change.alias("follower_change"), new.alias("new_follower"),
                        lost.alias("unfollowed"))
            .select("acnt_id", "follower_change", "new_follower", "unfollowed",
                    round_half_even(rate, 2).alias("follower_retention_rate")))


FOLLOW_IN = "FOLLOWER"
FOLLOW_OUT = "NON_FOLLOWER"


def pivot_follow_flows(flows: DataFrame) -> DataFrame:
    """Mean new follows and unfollows per (account, day, handle); a missing flow type counts 0.

    Counts of other types enter neither mean but keep their row. Written as conditional means rather than ``pivot`` so the two output
    columns exist even when a flow type is absent from the whole input.
    """
    typed = flows.filter(F.col("follow_type_nm").isNotNull())
    cnt = F.col("follow_unfollow_cnt")
    t = F.col("follow_type_nm")
    return (typed.groupBy("acnt_id", "base_ymd", "acnt_nm")
            .agg(F.avg(F.when(t == FOLLOW_IN, cnt)).alias("new_follower"),
                 F.avg(F.when(t == FOLLOW_OUT, cnt)).alias("unfollowed"),
                 F.count(cnt).alias("_n"))
            .filter(F.col("_n") > 0)
            .select("acnt_id", "base_ymd", "acnt_nm",
                    F.coalesce("new_follower", F.lit(0.0)).alias("new_follower"),
                    F.coalesce("unfollowed", F.lit(0.0)).alias("unfollowed")))


def follower_net_flow(pivoted: DataFrame, fol_cur: DataFrame) -> DataFrame:
    """Unfollow rate, net gain and net gain per follower from one day's flows.

    ``pivoted`` holds one or more pivot rows per account (the earliest day,
    then the smallest handle, is used); ``fol_cur`` holds (acnt_id, follower_cnt).
    """
    first = (pivoted.groupBy("acnt_id")
             .agg(F.min(F.struct("base_ymd", "acnt_nm", "new_follower", "unfollowed")).alias("_p"))
             .select("acnt_id", F.col("_p.new_follower").alias("new_follower"),
                     F.col("_p.unfollowed").alias("unfollowed")))
    fol = fol_cur.filter(F.col("follower_cnt").isNotNull()).select("acnt_id", F.col("follower_cnt").alias("fol_cur"))
    net = F.col("new_follower") - F.col("unfollowed")
    return (first.join(fol, "acnt_id", "inner")
            .select("acnt_id", "new_follower", "unfollowed", "fol_cur",
                    (safe_div(F.col("unfollowed"), F.col("fol_cur")) * F.lit(100.0)).alias("unfollow_rate"),
                    net.alias("net_gain"),
                    (safe_div(net, F.col("fol_cur")) * F.lit(100.0)).alias("follower_retention_rate")))


def loyalty_variants(net_flow: DataFrame) -> DataFrame:
    """Alternative loyalty ratios derived from one day's follows, unfollows and followers."""
    f, n, u, g = (F.col(c).cast("double") for c in ("fol_cur", "new_follower", "unfollowed", "net_gain"))
    return net_flow.select(
        "acnt_id",
        (F.lit(100.0) - F.col("unfollow_rate")).alias("retention_complement"),
        (safe_div(g, f + n) * F.lit(100.0)).alias("net_over_total"),
        (safe_div(f - g, f) * F.lit(100.0)).alias("remaining_share"),
        (safe_div(f - u, f) * F.lit(100.0)).alias("kept_share"))


CHURN_SMOOTHING = 0.00001


def churn_band(net_flow: DataFrame) -> DataFrame:
    """Ratio of unfollows to new follows, rounded half-even, binned into right-closed bands."""
    ratio = round_half_even(F.col("unfollowed") / (F.col("new_follower") + F.lit(CHURN_SMOOTHING)), 2)
    r = F.col("churn_ratio")
    band = (F.when((r > -0.1) & (r <= 0.5), "High").when((r > 0.5) & (r <= 1), "Moderate")
            .when((r > 1) & (r <= 2), "Low").when(r > 2, "Critical"))
    return net_flow.select("acnt_id", ratio.alias("churn_ratio")).withColumn("churn_band", band)


def _engagement(terms: Sequence[str]) -> Column:
    total = F.col(terms[0])
    for t in terms[1:]:
        total = total + F.col(t)
    return total


def post_efficiency(posts: DataFrame, terms: Sequence[str] = E2, followers: str = "follower_cnt") -> DataFrame:
    """Mean over an account's posts of engagement per hundred followers (a mean of ratios)."""
    ratio = safe_div(_engagement(terms), F.col(followers)) * F.lit(100.0)
    return (posts.groupBy("acnt_id").agg(F.avg(ratio).alias("avg_post_efficiency"))
            .filter(F.col("avg_post_efficiency").isNotNull()))


def post_popularity(posts: DataFrame, zero_views: str = "skip", terms: Sequence[str] = E4) -> DataFrame:
    """Mean over viewed posts of engagement per hundred views.

    ``zero_views="skip"`` leaves zero-view posts out; ``"one"`` counts them as one view.
    """
    views = F.col("views_cnt")
    if zero_views == "skip":
        usable, den = posts.filter(views.isNotNull() & (views != 0)), views
    elif zero_views == "one":
        usable, den = posts.filter(views.isNotNull()), F.when(views == 0, F.lit(1)).otherwise(views)
    else:
        raise ValueError(f"zero_views must be 'skip' or 'one', not {zero_views!r}")
    ratio = safe_div(_engagement(terms), den) * F.lit(100.0)
    return (usable.groupBy("acnt_id").agg(F.avg(ratio).alias("avg_post_popularity"))
            .filter(F.col("avg_post_popularity").isNotNull()))


def popularity_from_summary(summary: DataFrame, views: str = "views_cnt") -> DataFrame:
    """Mean over viewed posts of engagement per hundred views, from per-account sums.

    A missing count, of views too, stands for the ceiling of the account's mean, as in the prepared posts.
    """
    mean = lambda c: F.ceil(F.col(f"sum_{c}").cast("double") / F.when(F.col(f"n_{c}") > 0, F.col(f"n_{c}")))

    def engagement(kind: str) -> Column:
        total = F.lit(0.0)
        for c in E4:
            hidden = F.col(f"{kind}_hidden_{c}")
            total = total + F.col(f"{kind}_{c}") + F.when(hidden == 0, 0.0).otherwise(mean(c) * hidden)
        return total

    usual = F.when(mean(views) > 0, mean(views))
    guessed = F.when((F.col("unviewed") > 0) & usual.isNotNull(), F.col("unviewed")).otherwise(0)
    posts = F.col("viewed") + guessed
    total = (F.when(F.col("viewed") > 0, engagement("viewed")).otherwise(0.0)
             + F.when(guessed > 0, engagement("unviewed") / usual).otherwise(0.0))
    value = total / F.when(posts > 0, posts) * F.lit(100.0)
    return summary.select("acnt_id", value.alias("avg_post_popularity")).filter(F.col("avg_post_popularity").isNotNull())


POSTS_PER_WINDOW = 25


def follower_engagement(totals: DataFrame, profile: DataFrame) -> DataFrame:
    """(engagement / 25) * media_cnt / followers * 100 per account."""
    fte = safe_div((F.col("engagement") / F.lit(float(POSTS_PER_WINDOW))) * F.col("media_cnt"),
                   F.col("follower_cnt")) * F.lit(100.0)
    return (totals.join(profile.select("acnt_id", "media_cnt", "follower_cnt"), "acnt_id", "inner")
            .select("acnt_id", fte.alias("follower_total_engagement")))


def follower_engagement_variants(totals: DataFrame, profile: DataFrame) -> DataFrame:
    """Engagement per post per hundred followers, by lifetime and by observed post count."""
    f = F.col("follower_cnt")
    return (totals.join(profile.select("acnt_id", "media_cnt", "follower_cnt"), "acnt_id", "inner")
            .select("acnt_id",
                    (safe_div(F.col("engagement"), F.col("media_cnt") * f) * F.lit(100.0)).alias("engagement_by_media_cnt"),
                    (safe_div(F.col("engagement"), F.col("post_rows") * f) * F.lit(100.0)).alias("engagement_by_posts")))


def ad_efficiency(latest_stats: DataFrame, labels: DataFrame, efficiency: DataFrame) -> DataFrame:
    """Latest shop orders per unit of post efficiency, one row per account (highest ``stat_uid``).

    Statistics join labels on the typed handle (``add1 = acnt_nm``, exact) and
    the label's account joins the efficiency table. Rows need non-zero orders
    and sales and no NULL store, visits, date or efficiency.
    """
    lab = labels.select("acnt_id", F.col("acnt_nm").alias("add1"))
    rows = (latest_stats.join(lab, "add1", "inner").join(efficiency, "acnt_id", "inner")
            .filter((F.col("total_order") != 0) & (F.col("match_total_price") != 0)
                    & F.col("storeid").isNotNull() & F.col("total_visit").isNotNull()
                    & F.col("regdate").isNotNull() & F.col("avg_post_efficiency").isNotNull()))
    best = (rows.groupBy("acnt_id")
            .agg(F.max(F.struct("stat_uid", "total_order", "avg_post_efficiency")).alias("_r")))
    return best.select("acnt_id", F.col("_r.stat_uid").alias("stat_uid"), F.col("_r.total_order").alias("total_order"),
                       F.col("_r.avg_post_efficiency").alias("avg_post_efficiency"),
                       safe_div(F.col("_r.total_order"), F.col("_r.avg_post_efficiency")).alias("ad_efficiency"))
