"""Reference SQL for :mod:`clicksieve.plans.bot_lists`."""

from clicksieve.plans import inputs_sql as sql

LIST_CURRENT_BOTS = """
WITH stored AS (
    SELECT 'renewed' AS bot_table, ip, written_s FROM bot_table_renewed
    UNION ALL SELECT 'fixed', ip, written_s FROM bot_table_fixed),
aged AS (SELECT *, written_s + 600 - max(written_s) OVER () AS seconds_left FROM stored)
SELECT bot_table, ip, seconds_left, count(*) OVER (PARTITION BY ip) = 2 AS in_both
FROM aged WHERE seconds_left > 0"""

BOT_TABLE_UPSERT = f"""
WITH {sql.VALID_REPORTS_CTE},
merged AS (
    SELECT ip, max(detected_s) AS written_s
    FROM (FROM valid_reports UNION ALL SELECT ip, written_s FROM bot_table_renewed) GROUP BY ip)
SELECT ip, new.written_s, new.written_s + 600 AS expires_s,
       CASE WHEN old.written_s IS NULL THEN 'inserted'
            WHEN new.written_s > old.written_s THEN 'renewed' ELSE 'kept' END AS outcome,
       new.written_s + 600 > max(new.written_s) OVER () AS is_live
FROM merged new LEFT JOIN bot_table_renewed old USING (ip)"""

_STORED_OR_FIRST = """
    SELECT ip, written_s FROM bot_table_fixed UNION ALL
    SELECT ip, min(detected_s) FROM valid_reports
    ANTI JOIN bot_table_fixed USING (ip) GROUP BY ip"""

BOT_TABLE_INSERT_IF_ABSENT = f"""
WITH RECURSIVE {sql.VALID_REPORTS_CTE}, {sql.build_accepted_cte("valid_reports", _STORED_OR_FIRST)},
written AS (
    SELECT ip, max(from_s) AS written_s,
           count(*) FILTER (from_s IS DISTINCT FROM old.written_s) AS n_accepted
    FROM accepted LEFT JOIN bot_table_fixed old USING (ip) GROUP BY ip)
SELECT ip, written_s, written_s + 600 AS expires_s, n_accepted AS accepted,
       (SELECT count(*) FROM valid_reports r WHERE r.ip = written.ip) - n_accepted AS refused
FROM written"""

_RENEWED_CTE = f"""
renewed AS (
    SELECT ip, min(detected_s) AS from_s, max(detected_s) + 600 AS to_s, count(*) AS detections
    FROM {sql.sessionize("valid_reports", "detected_s")} GROUP BY ip, run)"""

BAN_PERIODS_RENEWED = f"""
WITH {sql.VALID_REPORTS_CTE}, {_RENEWED_CTE}
SELECT *, from_s - lag(to_s) OVER (PARTITION BY ip ORDER BY from_s) AS clean_before_s
FROM renewed"""

BAN_PERIODS_FIXED = f"""
WITH RECURSIVE {sql.VALID_REPORTS_CTE}, {sql.build_accepted_cte("valid_reports")}
SELECT a.ip, from_s, from_s + 600 AS to_s,
       row_number() OVER (PARTITION BY a.ip ORDER BY from_s) AS period_no, count(*) AS detections
FROM valid_reports r ASOF JOIN accepted a ON r.ip = a.ip AND r.detected_s >= a.from_s
GROUP BY a.ip, from_s"""

ACTIVE_BOTS_TIMELINE = f"""
WITH {sql.VALID_REPORTS_CTE},
listed AS (
    SELECT DISTINCT ip, {sql.floor_to("detected_s + 59", 60)} + unnest(range(0, 600, 60)) AS as_of_s
    FROM valid_reports)
SELECT coalesce(new.as_of_s, old.as_of_s + 60) AS as_of_s, count(new.ip) AS active,
       count(*) FILTER (old.ip IS NULL) AS added, count(*) FILTER (new.ip IS NULL) AS released
FROM listed new FULL JOIN listed old ON new.ip = old.ip AND new.as_of_s = old.as_of_s + 60
GROUP BY 1"""

EXPIRY_POLICY_GAPS = f"""
WITH RECURSIVE {sql.VALID_REPORTS_CTE}, {sql.build_accepted_cte("valid_reports")}, {_RENEWED_CTE},
unlisted AS (
    SELECT ip, from_s + 600 AS from_s, lead(from_s) OVER (PARTITION BY ip ORDER BY from_s) AS to_s
    FROM accepted)
SELECT u.ip, u.from_s, least(u.to_s, r.to_s) AS to_s, least(u.to_s, r.to_s) - u.from_s AS gap_s,
       coalesce(u.to_s <= r.to_s, false) AS relisted
FROM unlisted u JOIN renewed r ON u.ip = r.ip AND u.from_s > r.from_s AND u.from_s < r.to_s
WHERE gap_s > 0"""
