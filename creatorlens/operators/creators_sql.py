"""DuckDB SQL stating what the queries on identities, follower jumps, gains and posting return."""

from creatorlens.operators.members_sql import CLEAN_HANDLE_SQL
from creatorlens.plans.public_sql import TIER_SQL

_POST_TIMES = """posted AS (
  SELECT acnt_id, media_id, min(reg_dt) AS posted FROM (SELECT acnt_id, media_id, reg_dt FROM posts
    UNION ALL SELECT acnt_id, media_id, reg_dt FROM post_insights) GROUP BY ALL HAVING min(reg_dt) IS NOT NULL)"""


ORACLE_SQL = {
    "creator_identities": """
WITH RECURSIVE seen AS (
  SELECT DISTINCT acnt_id, acnt_nm FROM (
    SELECT acnt_id, acnt_nm FROM profiles UNION ALL SELECT acnt_id, acnt_nm FROM profile_insights
    UNION ALL SELECT acnt_id, acnt_nm FROM post_insights UNION ALL SELECT acnt_id, acnt_nm FROM follow_flows
    UNION ALL SELECT CAST(acnt_id AS VARCHAR), acnt_nm FROM category_labels)),
records AS (SELECT 'account' AS t, acnt_id AS i FROM seen WHERE acnt_id <> ''
            UNION SELECT 'handle', acnt_nm FROM seen WHERE acnt_nm <> ''),
typed AS (SELECT CAST(uid AS VARCHAR) AS uid, ig_user_id, """ + CLEAN_HANDLE_SQL + """ AS handle FROM members),
links AS (
  SELECT 'account' AS t, acnt_id AS i, 'handle' AS t2, acnt_nm AS i2 FROM seen WHERE acnt_id <> '' AND acnt_nm <> ''
  UNION SELECT 'member', uid, 'account', i FROM typed JOIN records ON t = 'account' AND i = ig_user_id
  UNION SELECT 'member', uid, 'handle', i FROM typed JOIN records ON t = 'handle' AND i = handle),
both_ways AS (SELECT * FROM links UNION SELECT t2, i2, t, i FROM links),
reach AS (
  SELECT t, i, t AS t2, i AS i2 FROM (SELECT t, i FROM records UNION SELECT t, i FROM links)
  UNION SELECT r.t, r.i, b.t2, b.i2 FROM reach r JOIN both_ways b ON r.t2 = b.t AND r.i2 = b.i)
SELECT t AS record_type, i AS record_id, min(i2) AS creator_id FROM reach WHERE t2 = 'account' GROUP BY ALL""",
    "follower_jumps": """
WITH days AS (
  SELECT acnt_id, base_ymd, follower_cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY acnt_id, base_ymd ORDER BY reg_date DESC, follower_cnt DESC NULLS LAST,
      media_cnt DESC NULLS LAST, follow_cnt DESC NULLS LAST) AS rn FROM profile_series) WHERE rn = 1 AND follower_cnt > 0),
changes AS (
  SELECT acnt_id, base_ymd, lag(follower_cnt) OVER w AS fol_prev, follower_cnt,
         CAST(base_ymd - lag(base_ymd) OVER w AS INTEGER) AS days
  FROM days WINDOW w AS (PARTITION BY acnt_id ORDER BY base_ymd)),
rated AS (
  SELECT *, """ + TIER_SQL.format(f="fol_prev") + """ AS influencer_scale_type,
         (follower_cnt - fol_prev) / fol_prev * 100 / days AS daily_change
  FROM changes WHERE fol_prev IS NOT NULL),
centred AS (SELECT *, daily_change - median(daily_change) OVER (PARTITION BY influencer_scale_type) AS off FROM rated),
spread AS (SELECT influencer_scale_type, median(abs(off)) AS spread FROM centred GROUP BY ALL)
SELECT acnt_id, base_ymd, fol_prev, follower_cnt, days, influencer_scale_type, daily_change,
       CASE WHEN spread <> 0 THEN round(off / spread, 6) END AS deviation
FROM centred JOIN spread USING (influencer_scale_type)""",
    "account_daily_gains": """
WITH days AS (
  SELECT acnt_id, media_id, CAST(reg_date AS DATE) AS load_date, min(reg_dt) AS reg_dt, max(like_cnt) AS l, max(cmnt_cnt) AS c,
         max(share_cnt) AS s, max(save_cnt) AS v, max(views_cnt) AS w FROM post_insights GROUP BY ALL),
known AS (
  SELECT *, """ + ", ".join(f"last_value({c} IGNORE NULLS) OVER before AS {c}0" for c in "lcsvw") + """,
         CASE WHEN min(reg_dt) OVER (PARTITION BY acnt_id, media_id) >= (SELECT min(load_date) FROM days) THEN 0 END AS fresh
  FROM days WINDOW before AS (PARTITION BY acnt_id, media_id ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT acnt_id, load_date, count(*) AS posts, """ + ", ".join(
        f"CAST(sum({c} - coalesce({c}0, fresh)) AS BIGINT) AS {name}_gain"
        for c, name in zip("lcsvw", ("like", "cmnt", "share", "save", "views"))) + """
FROM known GROUP BY acnt_id, load_date""",
    "posting_streaks": "WITH " + _POST_TIMES + """,
marked AS (SELECT *, CASE WHEN posted - lag(posted) OVER w <= INTERVAL 72 HOUR THEN 0 ELSE 1 END AS starts
           FROM posted WINDOW w AS (PARTITION BY acnt_id ORDER BY posted)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY acnt_id ORDER BY posted, starts DESC, media_id
                                         ROWS UNBOUNDED PRECEDING) AS streak FROM marked),
streaks AS (SELECT acnt_id, streak, min(posted) AS streak_start, max(posted) AS streak_end, count(*) AS posts
            FROM numbered GROUP BY ALL)
SELECT acnt_id, streak_start, streak_end, posts,
       CAST(floor(epoch(lead(streak_start) OVER (PARTITION BY acnt_id ORDER BY streak) - streak_end) / 86400) AS INTEGER) AS pause_days
FROM streaks""",
    "order_attribution": "WITH " + _POST_TIMES + """,
owner AS (
  SELECT uid, coalesce(nullif(ig_user_id, ''), (SELECT min(acnt_id) FROM profiles WHERE acnt_nm = handle)) AS acnt_id
  FROM (SELECT *, """ + CLEAN_HANDLE_SQL + """ AS handle FROM members)),
pairs AS (
  SELECT s.uid, p.acnt_id, p.media_id, s.total_order, 7 - floor(epoch(s.regdate - p.posted) / 86400) AS weight
  FROM seller_stats s JOIN owner o ON s.member_uid = o.uid JOIN posted p ON p.acnt_id = o.acnt_id
    AND p.posted <= s.regdate AND p.posted > s.regdate - INTERVAL 7 DAY)
SELECT acnt_id, media_id, count(*) AS stats_rows, sum(share) AS credited_orders
FROM (SELECT *, total_order * weight / sum(weight) OVER (PARTITION BY uid) AS share FROM pairs) GROUP BY ALL""",
}
