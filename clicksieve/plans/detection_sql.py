"""Reference SQL for :mod:`clicksieve.plans.detection`."""

from clicksieve.plans import inputs_sql as sql

PER_SECOND_COUNTS = f"""
WITH {sql.VALID_EVENTS_CTE}
SELECT ip, unix_time, count(*) FILTER (is_click) AS clicks, count(*) FILTER (NOT is_click) AS views,
       {sql.CATEGORY_LIST} AS categories
FROM valid_events GROUP BY ALL"""

WINDOW_COUNTS = f"""
WITH {sql.VALID_EVENTS_CTE}
SELECT ip, start_s, start_s + 600 AS end_s, clicks, views, categories, n_categories FROM (
    SELECT ip, start_s, {sql.TOTALS}, {sql.CATEGORY_LIST} AS categories
    FROM {sql.explode_windows("valid_events")} GROUP BY ALL)"""

RULE_HITS = f"""
WITH {sql.WINDOWS_CTE}
SELECT * EXCLUDE (is_bot), clicks + views > 1000 AS by_volume,
       clicks // greatest(views, 1) > 5 AS by_ratio, n_categories > 5 AS by_categories
FROM windows WHERE is_bot"""

BOT_IPS = f"""
WITH {sql.WINDOWS_CTE}
SELECT ip, count(*) AS flagged_windows, min(start_s) + 600 AS first_end_s,
       max(start_s) + 600 AS last_end_s
FROM windows WHERE is_bot GROUP BY ip"""

BOT_PREVIEW = f"""
WITH {sql.WINDOWS_CTE}
SELECT start_s, row_number() OVER (PARTITION BY start_s ORDER BY ip) AS place, ip,
       count(*) OVER (PARTITION BY start_s) AS bots_in_window
FROM windows WHERE is_bot QUALIFY place <= 10"""

CLEAN_IPS = f"""
WITH {sql.WINDOWS_CTE}
FROM (SELECT ip, count(*) AS events, min(unix_time) AS first_s, max(unix_time) AS last_s
      FROM valid_events GROUP BY ip)
JOIN (SELECT ip, max(clicks + views) AS peak_events, max(n_categories) AS peak_categories
      FROM windows GROUP BY ip HAVING NOT bool_or(is_bot)) USING (ip)"""

TRAILING_COUNTS = f"WITH {sql.TRAILING_TOTALS_CTE} FROM trailing_totals"

IP_TOTALS_FROM_PARTIALS = f"""
WITH {sql.VALID_EVENTS_CTE}
SELECT ip, clicks, views, categories, n_categories, active_seconds, {sql.IS_BOT} AS is_bot FROM (
    SELECT ip, {sql.TOTALS}, {sql.CATEGORY_LIST} AS categories,
           count(DISTINCT unix_time) AS active_seconds
    FROM valid_events GROUP BY ip)"""

TAG_EVENTS = f"""
WITH {sql.TAGGED_EVENTS_CTE}
SELECT event_id, unix_time, category_id, ip, type_id, is_bot FROM tagged"""

RATE_BURSTS = f"""
WITH {sql.VALID_REQUESTS_CTE}, {sql.build_rate_limit_ctes("valid_requests")}
SELECT ip, count(*) AS trip_seconds, min(detected_s) AS first_trip_s,
       max(detected_s) AS last_trip_s, max(burst) AS peak_requests,
       first(detected_s ORDER BY burst DESC, detected_s) AS peak_s
FROM trips GROUP BY ip"""

WINDOW_CLICK_RATE_TRANSITIONS = f"""
WITH {sql.VALID_EVENTS_CTE}
SELECT ip, start_s, count(*) AS events, count(*) FILTER (is_click) / count(*) AS click_rate,
       count(*) FILTER (category_id <> previous) AS transitions
FROM (
    SELECT *, lag(category_id) OVER in_window AS previous FROM {sql.explode_windows("valid_events")}
    WINDOW in_window AS (PARTITION BY ip, start_s ORDER BY unix_time, event_id))
GROUP BY ALL"""

CATEGORY_TRANSITIONS = f"""
WITH {sql.VALID_EVENTS_CTE}, {sql.STEPS_CTE}
SELECT event_id, ip, unix_time, from_category, category_id AS to_category,
       unix_time - previous_s AS gap_s
FROM steps WHERE category_id <> from_category"""

SITE_LOG_BOTS = f"""
WITH log AS (
    SELECT user_id AS ip, {sql.epoch_s("ts")} AS unix_time, event_type = 'click' AS is_click,
           {sql.json_integer("document", "k")} AS category_id
    FROM (SELECT *, {sql.json_object("props")} AS document FROM events)),
complete AS (FROM log WHERE COLUMNS(*) IS NOT NULL)
SELECT ip AS user_id, start_s, clicks, views, n_categories
FROM {sql.aggregate_windows("complete", size=86400, slide=3600)} WHERE is_bot"""

BATCH_BOT_BACKFILL = f"""
WITH {sql.MESSAGES_CTE}
SELECT ip, start_s, start_s + 600 AS end_s, clicks, views, n_categories
FROM {sql.aggregate_windows("messages")} WHERE is_bot"""

LATE_DATA_CORRECTION = f"""
WITH {sql.WINDOWS_CTE},
punctual AS (FROM valid_events WHERE received_s - 300 < unix_time)
SELECT ip, start_s, new.clicks + new.views - coalesce(old.clicks + old.views, 0) AS late_events,
       new.clicks, new.views, new.n_categories, old.is_bot AS was_bot, new.is_bot
FROM windows new LEFT JOIN {sql.aggregate_windows("punctual")} old USING (ip, start_s)
WHERE late_events > 0"""
