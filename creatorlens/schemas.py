"""Declared schemas of the input feeds and the published score table.

Ids are read in the physical type each feed delivers (``post_counts.media_id``
and ``category_labels.acnt_id`` arrive as integers) and turned into text once,
when the table is conformed, so every join compares text with text.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, T = StringType(), LongType(), IntegerType(), DateType(), TimestampNTZType()
MONEY = DecimalType(18, 2)

RAW_SCHEMAS: dict[str, StructType] = {
    "profiles": _schema(("acnt_id", S), ("acnt_nm", S), ("acnt_conn_yn", S), ("follower_cnt", L),
                        ("follow_cnt", L), ("media_cnt", L), ("base_ymd", D), ("year", I), ("week", I)),
    "profile_series": _schema(("acnt_id", S), ("base_ymd", D), ("follower_cnt", L), ("follow_cnt", L),
                              ("media_cnt", L), ("reg_date", T), ("year", I), ("week", I)),
    "posts": _schema(("acnt_id", S), ("media_id", S), ("media_cn", S), ("reg_dt", T), ("year", I), ("week", I)),
    "post_counts": _schema(("media_id", L), ("base_ymd", D), ("like_cnt", L), ("cmnt_cnt", L),
                           ("year", I), ("week", I)),
    "count_loads": _schema(("media_id", L), ("base_ymd", D), ("like_cnt", L), ("cmnt_cnt", L), ("reg_date", T)),
    "profile_insights": _schema(("acnt_id", S), ("acnt_nm", S), ("base_ymd", D), ("reg_date", T)),
    "post_insights": _schema(("acnt_id", S), ("acnt_nm", S), ("media_id", S), ("media_cn", S), ("reg_dt", T),
                             ("like_cnt", L), ("cmnt_cnt", L), ("share_cnt", L), ("save_cnt", L),
                             ("views_cnt", L), ("reach_cnt", L), ("reg_date", T)),
    "follow_flows": _schema(("acnt_id", S), ("acnt_nm", S), ("base_ymd", D), ("follow_type_nm", S),
                            ("follow_unfollow_cnt", L), ("reg_date", T)),
    "members": _schema(("uid", L), ("user_id", S), ("ig_user_id", S), ("add1", S), ("add1_connected", S)),
    "sellers": _schema(("user_id", S), ("interestcategory", S)),
    "seller_stats": _schema(("uid", L), ("member_uid", L), ("user_id", S), ("regdate", T), ("storeid", S),
                            ("total_visit", L), ("total_order", L), ("match_total_price", MONEY)),
    "category_labels": _schema(("acnt_id", L), ("acnt_nm", S), ("main_category", S), ("top_3_category", S),
                               ("is_connected", S)),
    "campaigns": _schema(("acnt_nm", S), ("sell_type", S), ("total_revenue", MONEY), ("total_order_cnt", L)),
}

# Columns holding ids that are stored as text after conforming.
ID_COLUMNS: dict[str, tuple[str, ...]] = {
    "profiles": ("acnt_id",), "profile_series": ("acnt_id",), "posts": ("acnt_id", "media_id"),
    "post_counts": ("media_id",), "count_loads": ("media_id",), "profile_insights": ("acnt_id",), "post_insights": ("acnt_id", "media_id"),
    "follow_flows": ("acnt_id",), "category_labels": ("acnt_id",),
}

# Count columns that must never be negative in a valid feed row.
COUNT_COLUMNS: dict[str, tuple[str, ...]] = {
    "profiles": ("follower_cnt", "follow_cnt", "media_cnt"),
    "profile_series": ("follower_cnt", "follow_cnt", "media_cnt"),
    "posts": (),
    "post_counts": ("like_cnt", "cmnt_cnt"),
    "count_loads": ("like_cnt", "cmnt_cnt"),
    "profile_insights": (),
    "post_insights": ("like_cnt", "cmnt_cnt", "share_cnt", "save_cnt", "views_cnt", "reach_cnt"),
    "follow_flows": ("follow_unfollow_cnt",),
}

PUBLIC_FEEDS = ("profiles", "profile_series", "posts", "post_counts")
CONNECTED_FEEDS = ("profile_series", "profile_insights", "post_insights", "follow_flows")

PUBLIC_METRICS = ("activity_score", "follow_growth_rate", "follower_retention_rate", "avg_post_efficiency")
CONNECTED_METRICS = PUBLIC_METRICS + ("avg_post_popularity", "ad_efficiency")

SCORE_IDENTITY = ("acnt_id", "acnt_nm", "influencer_scale_type", "main_interest_category", "main_category",
                  "top_3_category")
MEMBER_COLUMNS = ("member_uid", "user_id", "is_connected")

PUBLIC_SCORE_COLUMNS = SCORE_IDENTITY + PUBLIC_METRICS + MEMBER_COLUMNS
CONNECTED_SCORE_COLUMNS = SCORE_IDENTITY + CONNECTED_METRICS + MEMBER_COLUMNS

# The published score table: one row per (job, acnt_id) within a run (as_of).
SCORE_TABLE_SCHEMA = StructType(
    [StructField("job", S), StructField("as_of", D)]
    + [StructField(c, S) for c in SCORE_IDENTITY]
    + [StructField(c, DoubleType()) for c in CONNECTED_METRICS]
    + [StructField("member_uid", L), StructField("user_id", S), StructField("is_connected", S)]
)
