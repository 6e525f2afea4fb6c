"""DuckDB SQL stating what the snapshot, tier, campaign and streaming reports return."""

from creatorlens.plans.connected_sql import CONNECTED_BASE_CTES, CONNECTED_ENRICH_CTES
from creatorlens.plans.public_sql import PUBLIC_BASE_CTES, PUBLIC_ENRICH_CTES, TIER_SQL, WIDE_TIER_SQL

_WEEKLY = ("profiles", "profile_series", "posts", "post_counts")

CAMPAIGN_CTES = """,
camp AS (SELECT acnt_nm, sum(total_order_cnt) AS total_order_cnt, sum(total_revenue) AS total_revenue
         FROM campaigns GROUP BY acnt_nm),
camp_eff AS (
  SELECT e.acnt_id, a.acnt_nm, c.total_order_cnt, c.total_revenue, e.avg_post_efficiency,
    c.total_order_cnt / nullif(e.avg_post_efficiency, 0) AS campaign_efficiency
  FROM efficiency e JOIN accounts a ON e.acnt_id = a.acnt_id JOIN camp c ON a.acnt_nm = c.acnt_nm),
per_post AS (
  SELECT ce.acnt_id, ce.acnt_nm, ce.total_order_cnt / nullif(m.m, 0) * 25 * 100 AS campaign_efficiency_per_post
  FROM camp_eff ce LEFT JOIN (SELECT acnt_id, avg((like_cnt + cmnt_cnt) / 25.0) AS m FROM prepared GROUP BY acnt_id) m
    ON ce.acnt_id = m.acnt_id),
fte AS (
  SELECT a.acnt_id,
    (coalesce(sum(p.like_cnt), 0) + coalesce(sum(p.cmnt_cnt), 0)) / 25.0 * a.media_cnt / nullif(a.follower_cnt, 0) * 100
      AS follower_total_engagement
  FROM accounts a JOIN prepared p ON a.acnt_id = p.acnt_id GROUP BY a.acnt_id, a.media_cnt, a.follower_cnt)
"""

ORACLE_SQL = {
    "tier_assignment": """
SELECT acnt_id, follower_cnt, """ + TIER_SQL.format(f="follower_cnt") + """ AS influencer_scale_type,
  """ + WIDE_TIER_SQL.format(f="follower_cnt") + """ AS influencer_scale_type_wide
FROM (SELECT *, row_number() OVER (PARTITION BY acnt_id ORDER BY base_ymd DESC, follower_cnt DESC NULLS LAST) AS rn
      FROM profiles) WHERE rn = 1""",
    "post_count_delta": """
WITH p AS (SELECT acnt_id, media_cnt FROM (SELECT *, row_number() OVER (PARTITION BY acnt_id ORDER BY base_ymd DESC,
             follower_cnt DESC NULLS LAST, media_cnt DESC) AS rn FROM profiles WHERE year = 2024 AND week = 52) WHERE rn = 1),
c AS (SELECT acnt_id, media_cnt FROM (SELECT *, row_number() OVER (PARTITION BY acnt_id ORDER BY base_ymd DESC,
             follower_cnt DESC NULLS LAST, media_cnt DESC) AS rn FROM profiles WHERE year = 2025 AND week = 1) WHERE rn = 1)
SELECT p.acnt_id, p.media_cnt AS media_cnt_prev, c.media_cnt AS media_cnt_cur, c.media_cnt - p.media_cnt AS influencer_activity
FROM p JOIN c ON p.acnt_id = c.acnt_id""",
    "late_counts_report": """
SELECT year, week, monday, count(*) AS rows, count(*) FILTER (WHERE base_ymd < monday) AS late_rows,
  count(*) FILTER (WHERE base_ymd > monday + 6) AS early_rows, min(base_ymd) AS oldest_base_ymd
FROM (SELECT year, week, base_ymd,
        CAST(make_date(year, 1, 4) - CAST(isodow(make_date(year, 1, 4)) - 1 AS INTEGER) + CAST(7 * (week - 1) AS INTEGER) AS DATE) AS monday
      FROM post_counts)
GROUP BY year, week, monday""",
    "snapshot_duplicate_audit": " UNION ALL ".join(
        f"""SELECT '{t}' AS table_name, year, week, count(*) AS rows, count(DISTINCT ({keys})) AS distinct_keys,
  count(*) - count(DISTINCT ({keys})) AS extra_key_rows, count(*) - count(DISTINCT {t}) AS exact_repeats
FROM {t} GROUP BY year, week"""
        for t, keys in (("profiles", "acnt_id,"), ("profile_series", "acnt_id,"),
                        ("posts", "acnt_id, media_id, media_cn"), ("post_counts", "media_id,"))),
    "weekly_snapshot_pair": " UNION ALL ".join(
        f"""SELECT DATE '{as_of}' AS as_of, '{t}' AS table_name,
  CAST(min(year * 100 + week) // 100 AS INTEGER) AS prev_year, CAST(min(year * 100 + week) % 100 AS INTEGER) AS prev_week,
  CAST(max(year * 100 + week) // 100 AS INTEGER) AS cur_year, CAST(max(year * 100 + week) % 100 AS INTEGER) AS cur_week
FROM (SELECT DISTINCT year, week FROM {t} WHERE (year, week) IN ({weeks})) HAVING count(*) = 2"""
        for as_of, weeks in (("2025-01-02", "(2024, 52), (2025, 1)"), ("2025-01-07", "(2025, 1), (2025, 2)"))
        for t in _WEEKLY),
    "daily_snapshot_pair": """
SELECT CASE WHEN CAST(reg_date AS DATE) = DATE '2025-01-01' THEN 'prev' ELSE 'cur' END AS snapshot,
  acnt_id, base_ymd, follower_cnt, follow_cnt, media_cnt, reg_date
FROM profile_series WHERE CAST(reg_date AS DATE) IN (DATE '2025-01-01', DATE '2025-01-02')""",
    "snapshot_completeness": """
WITH expected AS (
  SELECT t.table_name, w.period FROM (VALUES ('profiles'), ('profile_series'), ('posts'), ('post_counts')) t(table_name),
    (VALUES ('2024-W51'), ('2024-W52'), ('2025-W01'), ('2025-W02')) w(period)
  UNION ALL
  SELECT t.table_name, strftime(d, '%Y-%m-%d') FROM (VALUES ('profile_insights'), ('post_insights'), ('follow_flows')) t(table_name),
    range(DATE '2024-12-31', DATE '2025-01-08', INTERVAL 1 DAY) r(d)),
counts AS (
  """ + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, printf('%04d-W%02d', year, week) AS period, count(*) AS n FROM {t} GROUP BY 2"
        for t in _WEEKLY) + " UNION ALL " + " UNION ALL ".join(
        f"SELECT '{t}', strftime(CAST(reg_date AS DATE), '%Y-%m-%d'), count(*) FROM {t} GROUP BY 2"
        for t in ("profile_insights", "post_insights", "follow_flows")) + """)
SELECT e.table_name, e.period, coalesce(c.n, 0) AS row_count, coalesce(c.n, 0) > 0 AS present
FROM expected e LEFT JOIN counts c ON e.table_name = c.table_name AND e.period = c.period""",
    "campaign_efficiency": "WITH " + PUBLIC_BASE_CTES + CAMPAIGN_CTES + "SELECT * FROM camp_eff",
    "campaign_efficiency_per_post": "WITH " + PUBLIC_BASE_CTES + CAMPAIGN_CTES + "SELECT * FROM per_post",
    "campaign_efficiency_by_engagement": "WITH " + PUBLIC_BASE_CTES + CAMPAIGN_CTES + """
SELECT ce.acnt_id, ce.acnt_nm, ce.total_order_cnt / nullif(f.follower_total_engagement, 0) AS efficiency_by_engagement
FROM camp_eff ce JOIN fte f ON ce.acnt_id = f.acnt_id""",
    "campaign_leaderboard": "WITH " + PUBLIC_BASE_CTES + CAMPAIGN_CTES + """
SELECT CAST(row_number() OVER (ORDER BY campaign_efficiency DESC, acnt_id ASC) AS INTEGER) AS position,
  acnt_id, acnt_nm, campaign_efficiency
FROM camp_eff WHERE campaign_efficiency IS NOT NULL""",
    "account_funnel": "WITH " + PUBLIC_BASE_CTES + "," + PUBLIC_ENRICH_CTES + """
SELECT 1 AS stage_no, 'cohort' AS stage, count(DISTINCT acnt_id) AS accounts FROM prev_prof WHERE acnt_conn_yn = 'N'
UNION ALL SELECT 2, 'with_posts', count(DISTINCT acnt_id) FROM prev_prof
  WHERE acnt_conn_yn = 'N' AND media_cnt <> 0 AND acnt_id IN (SELECT acnt_id FROM posts WHERE year = 2025 AND week = 1)
UNION ALL SELECT 3, 'eligible', count(DISTINCT acnt_id) FROM prepared
UNION ALL SELECT 4, 'scored', count(DISTINCT acnt_id) FROM scorecard
UNION ALL SELECT 5, 'with_interest', count(DISTINCT s.acnt_id) FROM scorecard s JOIN public_interest p ON s.acnt_nm = p.acnt_nm
UNION ALL SELECT 6, 'with_category', count(DISTINCT acnt_id) FROM enriched""",
    "connected_account_funnel": "WITH " + CONNECTED_BASE_CTES + "," + CONNECTED_ENRICH_CTES + """
SELECT 1 AS stage_no, 'cohort' AS stage, count(DISTINCT acnt_id) AS accounts FROM post_insights
  WHERE CAST(reg_date AS DATE) = DATE '2025-01-02'
UNION ALL SELECT 2, 'eligible', count(DISTINCT acnt_id) FROM prepared
UNION ALL SELECT 3, 'scored', count(DISTINCT acnt_id) FROM scorecard
UNION ALL SELECT 4, 'with_interest', count(DISTINCT s.acnt_id) FROM scorecard s JOIN connected_interest c ON s.acnt_id = c.acnt_id
UNION ALL SELECT 5, 'with_category', count(DISTINCT acnt_id) FROM enriched""",
    "handle_match_audit": "WITH " + PUBLIC_BASE_CTES + "," + PUBLIC_ENRICH_CTES + """
SELECT s.acnt_id, s.acnt_nm, s.acnt_nm IN (SELECT add1 FROM members WHERE add1 IS NOT NULL) AS matched_raw,
  s.acnt_nm IN (SELECT handle FROM handles WHERE handle IS NOT NULL) AS matched_clean,
  coalesce(mp.member_uid, 0) AS member_uid_published
FROM scorecard s LEFT JOIN member_pick mp ON s.acnt_nm = mp.acnt_nm""",
    "stream_profile_series_upsert": """
SELECT acnt_id, base_ymd, follower_cnt, follow_cnt, media_cnt, reg_date FROM (
  SELECT *, row_number() OVER (PARTITION BY acnt_id, base_ymd ORDER BY reg_date DESC, follower_cnt DESC NULLS LAST,
    media_cnt DESC NULLS LAST, follow_cnt DESC NULLS LAST) AS rn FROM profile_series) WHERE rn = 1""",
    "stream_post_insights_latest": """
SELECT DISTINCT p.* FROM post_insights p
JOIN (SELECT media_id, max(reg_date) AS top FROM post_insights GROUP BY media_id) t
  ON p.media_id = t.media_id AND p.reg_date = t.top""",
}


def _scaled_all(metric: str, name: str | None = None) -> str:
    mn, mx = f"min({metric}) OVER ()", f"max({metric}) OVER ()"
    return f"CASE WHEN {mx} = {mn} THEN 0.0 ELSE 5 * ({metric} - {mn}) / ({mx} - {mn}) END AS {name or metric}"


ORACLE_SQL["scale_global"] = "WITH " + PUBLIC_BASE_CTES + """
SELECT acnt_id, """ + ", ".join(_scaled_all(m) for m in ("activity_score", "follow_growth_rate",
                                                          "follower_retention_rate", "avg_post_efficiency")) + """
FROM scorecard"""

ORACLE_SQL["campaign_scorecard"] = "WITH " + PUBLIC_BASE_CTES + CAMPAIGN_CTES + """,
cal AS (
  SELECT acnt_id, avg(CAST(reg_dt AS DATE) - CAST(prev_dt AS DATE)) AS avg_calendar_interval
  FROM gaps WHERE prev_dt IS NOT NULL GROUP BY acnt_id),
rows AS (
  SELECT ce.acnt_id, ce.acnt_nm, c.avg_calendar_interval, g.follow_growth_rate, f.follower_total_engagement,
    r.follower_retention_rate, e.avg_post_efficiency, pp.campaign_efficiency_per_post
  FROM camp_eff ce JOIN cal c ON ce.acnt_id = c.acnt_id JOIN growth g ON ce.acnt_id = g.acnt_id
  JOIN fte f ON ce.acnt_id = f.acnt_id JOIN retention r ON ce.acnt_id = r.acnt_id
  JOIN efficiency e ON ce.acnt_id = e.acnt_id JOIN per_post pp ON ce.acnt_id = pp.acnt_id
  WHERE c.avg_calendar_interval IS NOT NULL AND g.follow_growth_rate IS NOT NULL
    AND f.follower_total_engagement IS NOT NULL AND r.follower_retention_rate IS NOT NULL
    AND e.avg_post_efficiency IS NOT NULL AND pp.campaign_efficiency_per_post IS NOT NULL)
SELECT acnt_id, acnt_nm, 5 - (""" + _scaled_all("avg_calendar_interval").rsplit(" AS ", 1)[0] + """) AS upload_interval_score,
  """ + ", ".join(_scaled_all(m) for m in ("follow_growth_rate", "follower_total_engagement", "follower_retention_rate",
                                           "avg_post_efficiency", "campaign_efficiency_per_post")) + """
FROM rows"""


def _scaled_peer(expr: str, name: str, by: str = "main_category, influencer_scale_type", flip: bool = False) -> str:
    mn, mx = f"min({expr}) OVER (PARTITION BY {by})", f"max({expr}) OVER (PARTITION BY {by})"
    body = f"1 + 4 * ({expr} - {mn}) / ({mx} - {mn})"
    if flip:
        body = f"5 - ({body})"
    return f"CASE WHEN {mx} = {mn} THEN 3.0 ELSE {body} END AS {name}"


_PUBLIC_METRICS = ("activity_score", "follow_growth_rate", "follower_retention_rate", "avg_post_efficiency")
_CONNECTED_METRICS = _PUBLIC_METRICS + ("avg_post_popularity", "ad_efficiency")

ORACLE_SQL["activity_variants"] = "WITH " + PUBLIC_BASE_CTES + """
SELECT a.acnt_id,
  floor((epoch_us(max(p.reg_dt)) - epoch_us(min(p.reg_dt))) / 86400000000.0) / 24 AS span_activity,
  1 / (any_value(a.avg_upload_interval) + 1) AS damped_activity, any_value(a.avg_upload_interval) / 100 AS linear_activity
FROM activity a JOIN prepared p ON a.acnt_id = p.acnt_id WHERE p.reg_dt IS NOT NULL GROUP BY a.acnt_id"""

ORACLE_SQL["scale_log"] = "WITH " + PUBLIC_BASE_CTES + "," + PUBLIC_ENRICH_CTES + """,
logged AS (
  SELECT acnt_id, main_category, influencer_scale_type, """ + ", ".join(f"ln(1 + {m}) AS {m}" for m in _PUBLIC_METRICS) + """
  FROM enriched WHERE """ + " AND ".join(f"{m} > -1" for m in _PUBLIC_METRICS) + """)
SELECT acnt_id, main_category, influencer_scale_type, """ + ", ".join(_scaled_peer(m, m) for m in _PUBLIC_METRICS) + """
FROM logged"""

ORACLE_SQL["scale_reversed"] = "WITH " + PUBLIC_BASE_CTES + "," + PUBLIC_ENRICH_CTES + """
SELECT acnt_id, main_category, influencer_scale_type, """ + ", ".join(
    _scaled_peer(m, m, flip=(m == "activity_score")) for m in _PUBLIC_METRICS) + """
FROM enriched"""

_PUBLIC_AD = PUBLIC_BASE_CTES + """,
latest_stats AS (
  SELECT s.uid AS stat_uid, s.total_order, s.match_total_price, s.storeid, s.total_visit, s.regdate, m.add1
  FROM seller_stats s
  JOIN (SELECT member_uid, max(regdate) AS top FROM seller_stats GROUP BY member_uid) t
    ON s.member_uid = t.member_uid AND s.regdate = t.top
  JOIN members m ON s.member_uid = m.uid
  WHERE m.add1 IN (SELECT acnt_nm FROM profiles WHERE acnt_nm IS NOT NULL)),
ad AS (
  SELECT acnt_id, arg_max(total_order / nullif(avg_post_efficiency, 0), stat_uid) AS ad_efficiency
  FROM (SELECT CAST(l.acnt_id AS VARCHAR) AS acnt_id, s.stat_uid, s.total_order, e.avg_post_efficiency
        FROM latest_stats s JOIN category_labels l ON s.add1 = l.acnt_nm
        JOIN efficiency e ON CAST(l.acnt_id AS VARCHAR) = e.acnt_id
        WHERE s.total_order <> 0 AND s.match_total_price <> 0 AND s.storeid IS NOT NULL
          AND s.total_visit IS NOT NULL AND s.regdate IS NOT NULL)
  GROUP BY acnt_id)
"""

ORACLE_SQL["score_public_with_ads"] = "WITH " + _PUBLIC_AD + """
SELECT s.*, a.ad_efficiency FROM scorecard s JOIN ad a ON s.acnt_id = a.acnt_id WHERE a.ad_efficiency IS NOT NULL"""

ORACLE_SQL["metric_audit"] = ("SELECT * FROM (WITH " + PUBLIC_BASE_CTES + """,
m AS (SELECT a.acnt_id, t.activity_score, g.follow_growth_rate, r.follower_retention_rate, e.avg_post_efficiency
      FROM accounts a LEFT JOIN activity t ON a.acnt_id = t.acnt_id LEFT JOIN growth g ON a.acnt_id = g.acnt_id
      LEFT JOIN retention r ON a.acnt_id = r.acnt_id LEFT JOIN efficiency e ON a.acnt_id = e.acnt_id)
""" + " UNION ALL ".join(
    f"SELECT 'public' AS job, '{x}' AS metric, count(*) AS accounts, count({x}) AS defined, "
    f"count(*) - count({x}) AS undefined FROM m" for x in _PUBLIC_METRICS) + """)
UNION ALL
SELECT * FROM (WITH """ + CONNECTED_BASE_CTES + """,
m AS (SELECT a.acnt_id, t.activity_score, g.follow_growth_rate, n.follower_retention_rate, e.avg_post_efficiency,
        p.avg_post_popularity, d.ad_efficiency
      FROM accounts a LEFT JOIN activity t ON a.acnt_id = t.acnt_id LEFT JOIN growth g ON a.acnt_id = g.acnt_id
      LEFT JOIN net_flow n ON a.acnt_id = n.acnt_id LEFT JOIN efficiency e ON a.acnt_id = e.acnt_id
      LEFT JOIN popularity p ON a.acnt_id = p.acnt_id LEFT JOIN ad d ON a.acnt_id = d.acnt_id)
""" + " UNION ALL ".join(
    f"SELECT 'connected' AS job, '{x}' AS metric, count(*) AS accounts, count({x}) AS defined, "
    f"count(*) - count({x}) AS undefined FROM m" for x in _CONNECTED_METRICS) + ")")


def _ingest_sql(table: str, ids: tuple, counts: tuple, part: str, part_cols: str, extra: str = "") -> str:
    checks = []
    for c in ids:
        checks += [f"{c} IS NULL", f"NOT regexp_full_match(CAST({c} AS VARCHAR), '[0-9]+')"]
    checks += [f"{c} < 0" for c in counts] + list(extra and [extra] or [])
    bad = " OR ".join(f"coalesce({c}, false)" for c in checks)
    return (f"SELECT '{table}' AS table_name, {part_cols}, count(*) AS rows_read, count(*) FILTER (WHERE NOT ({bad})) "
            f"AS rows_written, count(*) FILTER (WHERE {bad}) AS rows_quarantined FROM (SELECT *, {part} FROM {table}) "
            f"GROUP BY {part_cols}")


ORACLE_SQL["ingest_public_snapshots"] = " UNION ALL ".join([
    _ingest_sql("profiles", ("acnt_id",), ("follower_cnt", "follow_cnt", "media_cnt"), "1 AS _p", "year, week",
                "year IS NULL OR week IS NULL"),
    _ingest_sql("profile_series", ("acnt_id",), ("follower_cnt", "follow_cnt", "media_cnt"), "1 AS _p", "year, week",
                "year IS NULL OR week IS NULL"),
    _ingest_sql("posts", ("acnt_id", "media_id"), (), "1 AS _p", "year, week", "year IS NULL OR week IS NULL"),
    _ingest_sql("post_counts", ("media_id",), ("like_cnt", "cmnt_cnt"), "1 AS _p", "year, week",
                "year IS NULL OR week IS NULL")])

ORACLE_SQL["ingest_connected_snapshots"] = " UNION ALL ".join([
    _ingest_sql("profile_series", ("acnt_id",), ("follower_cnt", "follow_cnt", "media_cnt"),
                "CAST(reg_date AS DATE) AS load_date", "load_date"),
    _ingest_sql("profile_insights", ("acnt_id",), (), "CAST(reg_date AS DATE) AS load_date", "load_date"),
    _ingest_sql("post_insights", ("acnt_id", "media_id"),
                ("like_cnt", "cmnt_cnt", "share_cnt", "save_cnt", "views_cnt", "reach_cnt"),
                "CAST(reg_date AS DATE) AS load_date", "load_date"),
    _ingest_sql("follow_flows", ("acnt_id",), ("follow_unfollow_cnt",), "CAST(reg_date AS DATE) AS load_date",
                "load_date")])


ORACLE_SQL["campaign_partner_shortlist"] = "WITH " + PUBLIC_BASE_CTES + CAMPAIGN_CTES + """,
cats AS (
  SELECT acnt_id, main_category FROM (
    SELECT CAST(acnt_id AS VARCHAR) AS acnt_id, main_category, row_number() OVER (
      PARTITION BY acnt_id ORDER BY main_category ASC NULLS LAST, top_3_category ASC NULLS LAST,
      acnt_nm ASC, is_connected ASC) AS rn
    FROM category_labels) WHERE rn = 1 AND main_category IS NOT NULL),
ranked AS (
  SELECT c.main_category, CAST(row_number() OVER (PARTITION BY c.main_category
      ORDER BY e.campaign_efficiency DESC, e.acnt_id ASC) AS INTEGER) AS position,
    e.acnt_id, e.acnt_nm, e.campaign_efficiency
  FROM camp_eff e JOIN cats c ON e.acnt_id = c.acnt_id WHERE e.campaign_efficiency IS NOT NULL)
SELECT * FROM ranked WHERE position <= 10"""
