"""Reference SQL for the output of :mod:`clicksieve.plans.live` once all input is processed."""

from clicksieve.plans import inputs_sql as sql

LIVE_BOT_DETECTION = f"""
WITH {sql.MESSAGES_CTE}
SELECT ip, count(*) AS flagged_windows, min(start_s) + 600 AS first_end_s,
       max(start_s) + 1200 AS expires_s
FROM {sql.aggregate_windows("messages")} WHERE is_bot GROUP BY ip"""

LIVE_BOT_DETECTION_MILLIS = f"""
WITH {sql.MESSAGES_CTE}
SELECT ip, start_s AS start_ms, clicks, views, n_categories
FROM {sql.aggregate_windows("messages", size=600_000, slide=60_000)} WHERE is_bot"""

_ARRIVAL_INSERTS_CTE = f"""{sql.MESSAGES_CTE},
detections AS MATERIALIZED (
    SELECT *, start_s + 600 AS detected_s FROM {sql.aggregate_windows("messages", "appended_s")}
    WHERE is_bot),
{sql.build_accepted_cte("detections")}"""

LIVE_ARRIVAL_BOT_DETECTION = f"""
WITH RECURSIVE {_ARRIVAL_INSERTS_CTE}
SELECT d.ip, from_s AS inserted_s, from_s + 600 AS expires_s, clicks, views, n_categories
FROM detections d JOIN accepted a ON d.ip = a.ip AND d.detected_s = a.from_s"""

LIVE_DETECTOR_HEARTBEAT = f"""
WITH RECURSIVE {_ARRIVAL_INSERTS_CTE},
arrivals AS (SELECT {sql.floor_to("appended_s", 60)} + 60 AS first_tick_s FROM messages)
SELECT tick_s, (SELECT count(*) FROM arrivals WHERE first_tick_s = tick_s) AS arrived,
       (SELECT count(*) FROM detections WHERE detected_s = tick_s) AS detected,
       (SELECT count(*) FROM accepted WHERE from_s = tick_s) AS inserted,
       (SELECT count(*) FROM accepted WHERE from_s = tick_s - 600) AS expired,
       (SELECT count(*) FROM accepted WHERE tick_s - from_s BETWEEN 0 AND 599) AS listed
FROM (SELECT DISTINCT first_tick_s + unnest(range(0, 1200, 60)) AS tick_s FROM arrivals)"""

LIVE_TAGGED_EVENT_FEED = f"""
WITH {sql.PARTNER_REQUESTS_CTE},
ticked AS (SELECT *, {sql.floor_to("landed_s", 20)} + 20 AS tick_s FROM partner_requests),
trips AS (
    SELECT DISTINCT ip, event_s AS detected_s,
           greatest(min(tick_s) OVER (PARTITION BY ip, event_s),
                    list_sort(list(tick_s) OVER burst)[21]) AS known_s
    FROM ticked WINDOW burst AS (PARTITION BY ip ORDER BY event_s RANGE 9 PRECEDING)
    QUALIFY count(*) OVER burst > 20),
judged AS (
    SELECT *, (SELECT min(known_s) FROM trips t
               WHERE t.ip = r.ip AND r.event_s - detected_s BETWEEN 0 AND 599) AS blocked_s
    FROM ticked r)
SELECT file_name, line_no, 1::BIGINT AS revision, tick_s AS sent_s, event_type, ip, event_s, url,
       coalesce(blocked_s <= tick_s, false) AS is_bot
FROM judged
UNION ALL
SELECT file_name, line_no, 2, blocked_s, event_type, ip, event_s, url, true
FROM judged WHERE blocked_s > tick_s"""

RUN_BOTH_DETECTORS = f"""
WITH {sql.MESSAGES_CTE}
SELECT ip, count(*) FILTER (detector = 'event') AS event_windows,
       count(*) FILTER (detector = 'arrival') AS arrival_windows,
       if(count(DISTINCT detector) = 2, 'both', min(detector)) AS found_by
FROM (SELECT *, 'event' AS detector FROM {sql.aggregate_windows("messages")}
      UNION ALL SELECT *, 'arrival' FROM {sql.aggregate_windows("messages", "appended_s")})
WHERE is_bot GROUP BY ip"""

DETECTION_RESTART = f"""
WITH {sql.MESSAGES_CTE},
first_run AS (
    FROM messages WHERE appended_s < (
        SELECT min(appended_s) + (max(appended_s) - min(appended_s)) // 2
        FROM (SELECT {sql.epoch_s("appended_at")} AS appended_s FROM topic_records)))
SELECT ip, start_s, whole.clicks, whole.views, whole.n_categories,
       coalesce(early.clicks + early.views, 0) AS events_before_stop
FROM {sql.aggregate_windows("messages")} whole
LEFT JOIN {sql.aggregate_windows("first_run")} early USING (ip, start_s) WHERE whole.is_bot"""

LIVE_CLOSED_WINDOWS = f"""
WITH {sql.ON_TIME_EVENTS_CTE}
FROM {sql.aggregate_windows("timely")} WHERE start_s + 600 <= (SELECT max(unix_time) - 300 FROM timely)"""

LIVE_EARLY_ALERTS = f"""
WITH {sql.VALID_EVENTS_CTE},
ticked AS (SELECT *, {sql.floor_to("received_s", 20)} + 20 AS tick_s FROM valid_events),
checks AS (
    SELECT *, {sql.IS_BOT} AS is_bot FROM (
        SELECT DISTINCT ip, start_s, tick_s, count(*) FILTER (is_click) OVER so_far AS clicks,
               count(*) FILTER (NOT is_click) OVER so_far AS views,
               count(DISTINCT category_id) OVER so_far AS n_categories
        FROM {sql.explode_windows("ticked")}
        WINDOW so_far AS (PARTITION BY ip, start_s ORDER BY tick_s)))
SELECT ip, start_s, min(tick_s) FILTER (is_bot) AS first_alert_s,
       count(*) FILTER (is_bot) AS alerts, arg_max(is_bot, tick_s) AS still_flagged
FROM checks GROUP BY ALL HAVING alerts > 0"""

LIVE_TRAILING_STATE = f"""
WITH {sql.ON_TIME_EVENTS_CTE}
SELECT *, {sql.IS_BOT} AS is_bot FROM (
    SELECT ip, last_s, {sql.TOTALS}
    FROM (SELECT *, max(unix_time) OVER (PARTITION BY ip) AS last_s FROM timely)
    WHERE unix_time >= last_s - 600 GROUP BY ALL)"""

LIVE_SESSIONS = f"""
WITH {sql.ON_TIME_EVENTS_CTE}
SELECT *, {sql.IS_BOT} AS is_bot FROM (
    SELECT ip, min(unix_time) AS first_s, max(unix_time) AS last_s, {sql.TOTALS}
    FROM {sql.sessionize("timely", "unix_time")} GROUP BY ip, run)"""

LIVE_RECENT_ACTIVITY = f"""
WITH {sql.VALID_REQUESTS_CTE},
recent AS (FROM valid_requests QUALIFY event_s >= max(event_s) OVER (PARTITION BY ip) - 600)
SELECT ip, max(event_s) AS last_s, count(*) AS requests, count(*) FILTER (is_click) AS clicks,
       clicks / requests AS click_rate, count(*) FILTER (url <> previous) AS transitions
FROM (SELECT *, lag(url) OVER (PARTITION BY ip ORDER BY event_s, request_id) AS previous
      FROM recent)
GROUP BY ip"""

LIVE_TOP_TALKERS = f"""
WITH {sql.VALID_EVENTS_CTE}
SELECT start_s, row_number() OVER (PARTITION BY start_s ORDER BY events DESC, ip) AS place, ip,
       events, events / sum(events) OVER (PARTITION BY start_s) AS traffic_share
FROM (SELECT start_s, ip, count(*) AS events
      FROM {sql.explode_windows("valid_events", "received_s")} GROUP BY ALL)
QUALIFY place <= 10"""

LIVE_EVENT_STORE = f"""
WITH {sql.PARTNER_REQUESTS_CTE}, {sql.build_rate_limit_ctes("partner_requests")}
SELECT event_type, ip, event_s, url, is_bot FROM blocked_or_not"""

LIVE_BLOCK_CHANGES = f"""
WITH {sql.ON_TIME_REQUESTS_CTE}, {sql.build_rate_limit_ctes("timely")}
SELECT ip, unnest([min(detected_s), max(detected_s) + 600]) AS at_s,
       unnest(['block', 'release']) AS change_kind
FROM {sql.sessionize("trips", "detected_s")} GROUP BY ip, run"""

LIVE_BLOCKED_TRAFFIC = f"""
WITH {sql.VALID_EVENTS_CTE}, {sql.VALID_REPORTS_CTE}
SELECT DISTINCT event_id, e.ip, unix_time, detected_s
FROM valid_events e ASOF JOIN valid_reports r ON e.ip = r.ip AND unix_time >= detected_s
WHERE unix_time < detected_s + 600"""

LIVE_CLICK_VIEW_MATCH = f"""
WITH {sql.ON_TIME_REQUESTS_CTE}
SELECT DISTINCT c.request_id, c.ip, c.event_s AS click_s,
       if(v.event_s >= c.event_s - 600, v.event_s, NULL) AS view_s, view_s IS NULL AS is_orphan
FROM (FROM timely WHERE is_click) c ASOF LEFT JOIN (FROM timely WHERE NOT is_click) v
ON c.ip = v.ip AND c.url = v.url AND c.event_s >= v.event_s"""

LIVE_DEDUP_EVENTS = f"""
SELECT DISTINCT event_id, unix_time, category_id, ip, type_id,
       {sql.epoch_s("received_at")} AS received_s
FROM ad_events"""
