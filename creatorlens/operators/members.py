"""Shop members, sellers, sales statistics and category labels joined to accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.columns import canonical_interest, clean_handle, non_empty, primary_interest
from creatorlens.operators.cleaning import rows_at_max

NO_MEMBER_UID = 0
NO_MEMBER_USER_ID = "None"
NO_MEMBER_CONNECTED = "n"


def resolve_handles(members: DataFrame) -> DataFrame:
    """Bare handle of every member from the typed ``add1`` (profile URLs reduced to the handle)."""
    return members.select("uid", "add1", clean_handle(F.col("add1")).alias("handle"))


def creator_members(members: DataFrame) -> DataFrame:
    """Members that name an account: a connected id or a typed handle."""
    return members.filter(non_empty(F.col("ig_user_id")) | non_empty(F.col("add1")))


def canonicalize_interests(members: DataFrame, sellers: DataFrame) -> DataFrame:
    """Interest categories of each creator member in canonical names, plus the primary one.

    A member with several seller rows takes the smallest non-NULL value.
    """
    interest = sellers.groupBy("user_id").agg(F.min("interestcategory").alias("interestcategory"))
    canon = canonical_interest(F.col("interestcategory"))
    return (creator_members(members).select("uid", "user_id")
            .join(interest, "user_id", "left")
            .select("uid", "user_id", canon.alias("interest_category"),
                    primary_interest(canon).alias("main_interest_category")))


def member_lookup(handles: DataFrame, members: DataFrame) -> DataFrame:
    """Member details per handle for publishing, with defaults when no member matches.

    ``handles`` holds one column ``acnt_nm``. A member matches when ``add1``
    equals the handle exactly; the lowest ``uid`` wins. Without a match the
    row gets member_uid 0, user_id 'None' and is_connected 'n'; a matched
    member's NULL values stay NULL.
    """
    best = (members.filter(F.col("add1").isNotNull())
            .groupBy(F.col("add1").alias("acnt_nm"))
            .agg(F.min(F.struct("uid", "user_id", "add1_connected")).alias("_m")))
    joined = handles.select("acnt_nm").distinct().join(best, "acnt_nm", "left")
    hit = F.col("_m").isNotNull()
    return joined.select(
        "acnt_nm",
        F.when(hit, F.col("_m.uid")).otherwise(F.lit(NO_MEMBER_UID).cast("bigint")).alias("member_uid"),
        F.when(hit, F.col("_m.user_id")).otherwise(F.lit(NO_MEMBER_USER_ID)).alias("user_id"),
        F.when(hit, F.col("_m.add1_connected")).otherwise(F.lit(NO_MEMBER_CONNECTED)).alias("is_connected"),
    )


def member_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Creator members with the category labels of their connected account (left join)."""
    lab = labels.select(F.col("acnt_id").alias("ig_user_id"), "main_category", "top_3_category")
    return (creator_members(members)
            .join(lab, "ig_user_id", "left")
            .select("uid", "user_id", "ig_user_id", "add1", "main_category", "top_3_category"))


def latest_seller_stats(seller_stats: DataFrame, members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each known creator member's sales statistics at their latest ``regdate``, ties kept.

    Members join on ``member_uid = uid`` (rows of deleted members drop out) and
    must have an ``add1`` equal to some crawled handle (a semi join, so several
    matching profile rows do not repeat a statistics row).
    """
    latest = rows_at_max(seller_stats, ["member_uid"], "regdate")
    handles = profiles.select(F.col("acnt_nm").alias("add1")).filter(F.col("add1").isNotNull())
    creators = (members.select(F.col("uid").alias("member_uid"), "add1")
                .join(handles, "add1", "left_semi"))
    return (latest.join(creators, "member_uid", "inner")
            .select(F.col("uid").alias("stat_uid"), "member_uid", "user_id", "add1", "regdate", "storeid",
                    "total_visit", "total_order", "match_total_price"))


def account_categories(labels: DataFrame) -> DataFrame:
    """One label per account: smallest main_category, then top_3_category, NULLs last."""
    order = [F.col("main_category").isNull(), F.col("main_category"),
             F.col("top_3_category").isNull(), F.col("top_3_category"), F.col("acnt_nm"), F.col("is_connected")]
    picked = (labels.groupBy("acnt_id")
              .agg(F.min(F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)])).alias("_l"),
                   F.count(F.lit(1)).alias("labels")))
    return picked.select("acnt_id", F.col("_l.k4").alias("acnt_nm"), F.col("_l.k1").alias("main_category"),
                         F.col("_l.k3").alias("top_3_category"), F.col("_l.k5").alias("is_connected"), "labels")


def interest_by_handle(members: DataFrame, sellers: DataFrame) -> DataFrame:
    """Primary interest per cleaned handle of public (not connected) members; lowest uid wins."""
    public = members.filter(~non_empty(F.col("ig_user_id")))
    handles = resolve_handles(public).filter(F.col("handle").isNotNull()).select("uid", "handle")
    interests = canonicalize_interests(members, sellers).select("uid", "main_interest_category")
    return (handles.join(interests, "uid", "inner")
            .groupBy(F.col("handle").alias("acnt_nm"))
            .agg(F.min(F.struct("uid", "main_interest_category")).alias("_i"))
            .select("acnt_nm", F.col("_i.main_interest_category").alias("main_interest_category")))


def interest_by_account(members: DataFrame, sellers: DataFrame) -> DataFrame:
    """Primary interest per connected account id of members; lowest uid wins."""
    connected = members.filter(non_empty(F.col("ig_user_id"))).select("uid", F.col("ig_user_id").alias("acnt_id"))
    interests = canonicalize_interests(members, sellers).select("uid", "main_interest_category")
    return (connected.join(interests, "uid", "inner")
            .groupBy("acnt_id")
            .agg(F.min(F.struct("uid", "main_interest_category")).alias("_i"))
            .select("acnt_id", F.col("_i.main_interest_category").alias("main_interest_category")))


def connected_member_ids(members: DataFrame) -> DataFrame:
    """Account ids that some member connected (non-empty ``ig_user_id``)."""
    return members.filter(non_empty(F.col("ig_user_id"))).select(F.col("ig_user_id").alias("acnt_id")).distinct()


def handle_sightings(*feeds: DataFrame) -> DataFrame:
    """Every distinct (account, handle) that any of the feeds shows."""
    seen = feeds[0].select("acnt_id", "acnt_nm")
    for feed in feeds[1:]:
        seen = seen.unionByName(feed.select("acnt_id", "acnt_nm"))
    return seen.distinct()


def handle_history(profiles: DataFrame, profile_insights: DataFrame, post_insights: DataFrame,
                   follow_flows: DataFrame, labels: DataFrame) -> DataFrame:
    """Every (account, handle) seen, with first and last sighting and the number of feeds showing it."""
    def sightings(df: DataFrame, day, source: int) -> DataFrame:
        return df.select("acnt_id", "acnt_nm", day.alias("day"), F.lit(source).alias("source"))

    seen = (sightings(profiles, F.col("base_ymd"), 0)
            .unionByName(sightings(profile_insights, F.to_date("reg_date"), 1))
            .unionByName(sightings(post_insights, F.to_date("reg_date"), 2))
            .unionByName(sightings(follow_flows, F.to_date("reg_date"), 3))
            .unionByName(sightings(labels, F.lit(None).cast("date"), 4)))
    flags = [F.max(F.when(F.col("source") == s, 1).otherwise(0)) for s in range(5)]
    return (seen.groupBy("acnt_id", "acnt_nm")
            .agg(F.min("day").alias("first_seen"), F.max("day").alias("last_seen"),
                 sum(flags[1:], flags[0]).cast("int").alias("sources")))


__all__ = ["account_categories", "canonicalize_interests", "connected_member_ids", "creator_members",
           "handle_history", "handle_sightings", "interest_by_account", "interest_by_handle", "latest_seller_stats",
           "member_labels", "member_lookup", "resolve_handles"]
