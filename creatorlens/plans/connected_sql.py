"""DuckDB SQL stating what the connected job's queries return (run date 8 January 2025).

The earlier load day is 2025-01-01 and the later one 2025-01-02.
"""

from creatorlens.plans.public_sql import PUBLIC_ENRICH_CTES, TIER_SQL, scaled

CONNECTED_BASE_CTES = """
cur_posts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY reg_date DESC, acnt_id DESC, acnt_nm DESC,
      media_cn DESC NULLS LAST, reg_dt DESC NULLS LAST, like_cnt DESC NULLS LAST, cmnt_cnt DESC NULLS LAST,
      share_cnt DESC NULLS LAST, save_cnt DESC NULLS LAST, views_cnt DESC NULLS LAST, reach_cnt DESC NULLS LAST) AS rn
    FROM post_insights WHERE CAST(reg_date AS DATE) = DATE '2025-01-02') WHERE rn = 1),
ser_prev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY acnt_id ORDER BY base_ymd DESC, reg_date DESC,
      follower_cnt DESC NULLS LAST, follow_cnt DESC, media_cnt DESC) AS rn
    FROM profile_series WHERE CAST(reg_date AS DATE) = DATE '2025-01-01') WHERE rn = 1),
ser_cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY acnt_id ORDER BY base_ymd DESC, reg_date DESC,
      follower_cnt DESC NULLS LAST, follow_cnt DESC, media_cnt DESC) AS rn
    FROM profile_series WHERE CAST(reg_date AS DATE) = DATE '2025-01-02') WHERE rn = 1),
pins_cur AS (
  SELECT acnt_id, acnt_nm FROM (
    SELECT *, row_number() OVER (PARTITION BY acnt_id ORDER BY base_ymd DESC, reg_date DESC, acnt_nm DESC) AS rn
    FROM profile_insights WHERE CAST(reg_date AS DATE) = DATE '2025-01-02') WHERE rn = 1),
cohort AS (
  SELECT s.acnt_id, i.acnt_nm, s.follower_cnt, s.media_cnt,
    """ + TIER_SQL.format(f="s.follower_cnt") + """ AS influencer_scale_type
  FROM ser_prev s JOIN pins_cur i ON s.acnt_id = i.acnt_id
  WHERE s.media_cnt <> 0 AND s.acnt_id IN (SELECT acnt_id FROM cur_posts)),
raw_rows AS (SELECT * FROM cur_posts WHERE acnt_id IN (SELECT acnt_id FROM cohort)),
means AS (
  SELECT acnt_id, avg(like_cnt) AS m_like, avg(cmnt_cnt) AS m_cmnt, avg(share_cnt) AS m_share,
    avg(save_cnt) AS m_save, avg(views_cnt) AS m_views, avg(reach_cnt) AS m_reach
  FROM raw_rows GROUP BY acnt_id HAVING avg(like_cnt) > 1),
prepared AS (
  SELECT r.acnt_id, c.acnt_nm, r.media_id, r.media_cn, r.reg_dt,
    coalesce(r.like_cnt, CAST(ceil(m.m_like) AS BIGINT)) AS like_cnt,
    coalesce(r.cmnt_cnt, CAST(ceil(m.m_cmnt) AS BIGINT)) AS cmnt_cnt,
    coalesce(r.share_cnt, CAST(ceil(m.m_share) AS BIGINT)) AS share_cnt,
    coalesce(r.save_cnt, CAST(ceil(m.m_save) AS BIGINT)) AS save_cnt,
    coalesce(r.views_cnt, CAST(ceil(m.m_views) AS BIGINT)) AS views_cnt,
    coalesce(r.reach_cnt, CAST(ceil(m.m_reach) AS BIGINT)) AS reach_cnt,
    c.follower_cnt, c.influencer_scale_type
  FROM raw_rows r JOIN means m ON r.acnt_id = m.acnt_id JOIN cohort c ON r.acnt_id = c.acnt_id),
accounts AS (SELECT * FROM cohort WHERE acnt_id IN (SELECT acnt_id FROM prepared)),
gaps AS (
  SELECT acnt_id, reg_dt, lag(reg_dt) OVER (PARTITION BY acnt_id ORDER BY reg_dt) AS prev_dt
  FROM prepared WHERE reg_dt IS NOT NULL),
activity AS (
  SELECT acnt_id, CASE WHEN g = 0 THEN 0.1 ELSE g END AS avg_upload_interval,
    100.0 / CASE WHEN g = 0 THEN 0.1 ELSE g END AS activity_score
  FROM (SELECT acnt_id, avg(floor((epoch_us(reg_dt) - epoch_us(prev_dt)) / 86400000000.0)) AS g
        FROM gaps WHERE prev_dt IS NOT NULL GROUP BY acnt_id)),
pair AS (
  SELECT a.acnt_id, a.follower_cnt AS fol_prev, b.follower_cnt AS fol_cur
  FROM ser_prev a JOIN ser_cur b ON a.acnt_id = b.acnt_id WHERE a.acnt_id IN (SELECT acnt_id FROM accounts)),
growth AS (
  SELECT acnt_id, fol_prev, fol_cur, (fol_cur - fol_prev) / nullif(fol_prev, 0) * 100 AS follow_growth_rate FROM pair),
flows AS (
  SELECT acnt_id, base_ymd, acnt_nm,
    coalesce(avg(follow_unfollow_cnt) FILTER (WHERE follow_type_nm = 'FOLLOWER'), 0) AS new_follower,
    coalesce(avg(follow_unfollow_cnt) FILTER (WHERE follow_type_nm = 'NON_FOLLOWER'), 0) AS unfollowed
  FROM follow_flows
  WHERE CAST(reg_date AS DATE) = DATE '2025-01-02' AND follow_type_nm IS NOT NULL
    AND acnt_id IN (SELECT acnt_id FROM accounts)
  GROUP BY acnt_id, base_ymd, acnt_nm
  HAVING count(follow_unfollow_cnt) > 0),
first_flow AS (
  SELECT acnt_id, new_follower, unfollowed FROM (
    SELECT *, row_number() OVER (PARTITION BY acnt_id ORDER BY base_ymd, acnt_nm) AS rn FROM flows) WHERE rn = 1),
net_flow AS (
  SELECT f.acnt_id, f.new_follower, f.unfollowed, s.follower_cnt AS fol_cur,
    f.unfollowed / nullif(s.follower_cnt, 0) * 100 AS unfollow_rate,
    f.new_follower - f.unfollowed AS net_gain,
    (f.new_follower - f.unfollowed) / nullif(s.follower_cnt, 0) * 100 AS follower_retention_rate
  FROM first_flow f JOIN ser_cur s ON f.acnt_id = s.acnt_id WHERE s.follower_cnt IS NOT NULL),
efficiency AS (
  SELECT acnt_id, avg((like_cnt + cmnt_cnt + save_cnt + share_cnt) / nullif(follower_cnt, 0) * 100) AS avg_post_efficiency
  FROM prepared GROUP BY acnt_id
  HAVING avg((like_cnt + cmnt_cnt + save_cnt + share_cnt) / nullif(follower_cnt, 0) * 100) IS NOT NULL),
popularity AS (
  SELECT acnt_id, avg((like_cnt + cmnt_cnt + save_cnt + share_cnt) / views_cnt * 100) AS avg_post_popularity
  FROM prepared WHERE views_cnt IS NOT NULL AND views_cnt <> 0 GROUP BY acnt_id
  HAVING avg((like_cnt + cmnt_cnt + save_cnt + share_cnt) / views_cnt * 100) IS NOT NULL),
latest_stats AS (
  SELECT s.uid AS stat_uid, s.member_uid, s.user_id, m.add1, s.regdate, s.storeid, s.total_visit, s.total_order,
    s.match_total_price
  FROM seller_stats s
  JOIN (SELECT member_uid, max(regdate) AS top FROM seller_stats GROUP BY member_uid) t
    ON s.member_uid = t.member_uid AND s.regdate = t.top
  JOIN members m ON s.member_uid = m.uid
  WHERE m.add1 IN (SELECT acnt_nm FROM profiles WHERE acnt_nm IS NOT NULL)),
ad AS (
  SELECT acnt_id, arg_max(stat_uid, stat_uid) AS stat_uid, arg_max(total_order, stat_uid) AS total_order,
    arg_max(avg_post_efficiency, stat_uid) AS avg_post_efficiency,
    arg_max(total_order / nullif(avg_post_efficiency, 0), stat_uid) AS ad_efficiency
  FROM (SELECT CAST(l.acnt_id AS VARCHAR) AS acnt_id, s.stat_uid, s.total_order, e.avg_post_efficiency
        FROM latest_stats s JOIN category_labels l ON s.add1 = l.acnt_nm
        JOIN efficiency e ON CAST(l.acnt_id AS VARCHAR) = e.acnt_id
        WHERE s.total_order <> 0 AND s.match_total_price <> 0 AND s.storeid IS NOT NULL
          AND s.total_visit IS NOT NULL AND s.regdate IS NOT NULL AND e.avg_post_efficiency IS NOT NULL)
  GROUP BY acnt_id),
scorecard AS (
  SELECT a.acnt_id, a.acnt_nm, a.influencer_scale_type, t.activity_score, g.follow_growth_rate,
    n.follower_retention_rate, e.avg_post_efficiency, p.avg_post_popularity,
    CASE WHEN d.acnt_id IS NULL THEN 0.0 ELSE d.ad_efficiency END AS ad_efficiency
  FROM accounts a JOIN activity t ON a.acnt_id = t.acnt_id JOIN growth g ON a.acnt_id = g.acnt_id
  JOIN net_flow n ON a.acnt_id = n.acnt_id JOIN efficiency e ON a.acnt_id = e.acnt_id
  JOIN popularity p ON a.acnt_id = p.acnt_id LEFT JOIN ad d ON a.acnt_id = d.acnt_id
  WHERE t.activity_score IS NOT NULL AND g.follow_growth_rate IS NOT NULL AND n.follower_retention_rate IS NOT NULL
    AND e.avg_post_efficiency IS NOT NULL AND p.avg_post_popularity IS NOT NULL)
"""

CONNECTED_ENRICH_CTES = PUBLIC_ENRICH_CTES.split("public_interest AS (")[0] + """
connected_interest AS (
  SELECT m.ig_user_id AS acnt_id, arg_min(i.main_interest_category, m.uid) AS main_interest_category
  FROM members m JOIN member_interest i ON m.uid = i.uid
  WHERE m.ig_user_id IS NOT NULL AND m.ig_user_id <> '' GROUP BY m.ig_user_id),
labels_one AS (
  SELECT acnt_id, main_category, top_3_category FROM (
    SELECT CAST(acnt_id AS VARCHAR) AS acnt_id, main_category, top_3_category, row_number() OVER (
      PARTITION BY acnt_id ORDER BY main_category ASC NULLS LAST, top_3_category ASC NULLS LAST,
      acnt_nm ASC, is_connected ASC) AS rn
    FROM category_labels) WHERE rn = 1),
enriched AS (
  SELECT s.*, ci.main_interest_category, l.main_category, l.top_3_category
  FROM scorecard s JOIN connected_interest ci ON s.acnt_id = ci.acnt_id JOIN labels_one l ON s.acnt_id = l.acnt_id
  WHERE l.main_category IS NOT NULL AND s.ad_efficiency IS NOT NULL),
lookup AS (SELECT add1 AS acnt_nm, min(uid) AS member_uid FROM members WHERE add1 IS NOT NULL GROUP BY add1),
member_pick AS (
  SELECT l.acnt_nm, m.uid AS member_uid, m.user_id, m.add1_connected AS is_connected
  FROM lookup l JOIN members m ON m.uid = l.member_uid)
"""

CONNECTED_METRICS_SQL = ("activity_score", "follow_growth_rate", "follower_retention_rate", "avg_post_efficiency",
                         "avg_post_popularity", "ad_efficiency")


def _with(body: str, extra: str = "") -> str:
    return "WITH " + CONNECTED_BASE_CTES + ("," + extra if extra else "") + body


ORACLE_SQL = {
    "prepare_connected": _with("SELECT * FROM prepared"),
    "activity_score_connected": _with("SELECT * FROM activity"),
    "follower_growth_connected": _with("SELECT * FROM growth"),
    "follower_net_flow": _with(
        "SELECT acnt_id, new_follower, unfollowed, unfollow_rate, net_gain, follower_retention_rate FROM net_flow"),
    "post_efficiency_connected": _with("SELECT * FROM efficiency"),
    "post_popularity": _with("SELECT * FROM popularity"),
    "post_popularity_floor": _with("""
SELECT acnt_id, avg((like_cnt + cmnt_cnt + save_cnt + share_cnt) / CASE WHEN views_cnt = 0 THEN 1 ELSE views_cnt END * 100)
  AS avg_post_popularity
FROM prepared WHERE views_cnt IS NOT NULL GROUP BY acnt_id
HAVING avg((like_cnt + cmnt_cnt + save_cnt + share_cnt) / CASE WHEN views_cnt = 0 THEN 1 ELSE views_cnt END * 100) IS NOT NULL"""),
    "ad_efficiency": _with("SELECT * FROM ad"),
    "connected_scorecard": _with("SELECT * FROM scorecard"),
    "loyalty_variants": _with("""
SELECT acnt_id, 100 - unfollow_rate AS retention_complement,
  net_gain / nullif(fol_cur + new_follower, 0) * 100 AS net_over_total,
  (fol_cur - net_gain) / nullif(fol_cur, 0) * 100 AS remaining_share,
  (fol_cur - unfollowed) / nullif(fol_cur, 0) * 100 AS kept_share
FROM net_flow"""),
    "churn_band": _with("""
SELECT acnt_id, churn_ratio, CASE WHEN churn_ratio > -0.1 AND churn_ratio <= 0.5 THEN 'High'
  WHEN churn_ratio > 0.5 AND churn_ratio <= 1 THEN 'Moderate' WHEN churn_ratio > 1 AND churn_ratio <= 2 THEN 'Low'
  WHEN churn_ratio > 2 THEN 'Critical' END AS churn_band
FROM (SELECT acnt_id, round_even(unfollowed / (new_follower + 0.00001) * 100, 0) / 100 AS churn_ratio FROM net_flow)"""),
    "follower_engagement_variants": _with("""
SELECT p.acnt_id,
  (coalesce(sum(p.like_cnt), 0) + coalesce(sum(p.cmnt_cnt), 0) + coalesce(sum(p.save_cnt), 0) + coalesce(sum(p.share_cnt), 0))
    / nullif(any_value(s.media_cnt) * any_value(s.follower_cnt), 0) * 100 AS engagement_by_media_cnt,
  (coalesce(sum(p.like_cnt), 0) + coalesce(sum(p.cmnt_cnt), 0) + coalesce(sum(p.save_cnt), 0) + coalesce(sum(p.share_cnt), 0))
    / nullif(count(*) * any_value(s.follower_cnt), 0) * 100 AS engagement_by_posts
FROM prepared p JOIN ser_prev s ON p.acnt_id = s.acnt_id GROUP BY p.acnt_id"""),
    "tier_engagement_profile": _with("""
SELECT influencer_scale_type, count(*) AS posts, avg(like_cnt) AS avg_like_cnt, avg(share_cnt) AS avg_share_cnt,
  avg(save_cnt) AS avg_save_cnt, avg(views_cnt) AS avg_views_cnt
FROM prepared WHERE acnt_id IN (SELECT acnt_id FROM scorecard) GROUP BY influencer_scale_type"""),
    "score_connected": _with("""
,
scaled AS (
  SELECT acnt_id, acnt_nm, influencer_scale_type, main_interest_category, main_category, top_3_category,
    """ + ",\n    ".join(scaled(m) for m in CONNECTED_METRICS_SQL) + """
  FROM enriched)
SELECT s.*, coalesce(mp.member_uid, 0) AS member_uid,
  CASE WHEN mp.acnt_nm IS NULL THEN 'None' ELSE mp.user_id END AS user_id,
  CASE WHEN mp.acnt_nm IS NULL THEN 'n' ELSE mp.is_connected END AS is_connected
FROM scaled s LEFT JOIN member_pick mp ON s.acnt_nm = mp.acnt_nm""".replace("\n,\n", "\n", 1), CONNECTED_ENRICH_CTES),
}
