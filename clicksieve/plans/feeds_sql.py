"""Reference SQL for :mod:`clicksieve.plans.feeds`."""

from clicksieve.plans import inputs_sql as sql

DECODE_MESSAGES = f"""
WITH {sql.MESSAGES_CTE}
SELECT partition_no, offset_no, unix_time, category_id, ip, type_id,
       is_click::BIGINT AS clicks, (NOT is_click)::BIGINT AS views
FROM messages"""

REJECTED_MESSAGES = rf"""
WITH {sql.MESSAGES_CTE}
SELECT partition_no, offset_no,
       CASE WHEN regexp_full_match(coalesce(msg_value, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN document IS NULL THEN 'not_object'
            WHEN list_count(document ->> ['$.unix_time', '$.category_id', '$.ip', '$.typeID']) < 4
                THEN 'missing_field'
            ELSE 'wrong_type' END AS reason,
       msg_value
FROM checked_records ANTI JOIN messages USING (partition_no, offset_no)"""

LOAD_PARTNER_FILES = f"""
WITH {sql.PARTNER_REQUESTS_CTE}
SELECT file_name, line_no, event_type, ip, event_s, url, landed_s - event_s AS lag_s
FROM partner_requests"""

UNIFIED_EVENT_LOG = f"""
WITH {sql.MESSAGES_CTE}, {sql.PARTNER_REQUESTS_CTE}
SELECT 'topic' AS feed, ip, unix_time AS event_s, is_click, category_id, NULL AS url FROM messages
UNION ALL SELECT 'partner', ip, event_s, event_type = 'click', NULL, url FROM partner_requests"""

PARTNER_FILE_QUALITY = f"""
WITH {sql.PARTNER_REQUESTS_CTE}
SELECT file_name, count(*) AS n_lines, count(event_s) AS valid_lines,
       count(*) - count(event_s) AS invalid_lines,
       count(*) - count(DISTINCT l.line_text) AS repeated_lines,
       count(*) FILTER (landed_s >= event_s + 300) AS late_lines,
       count(*) FILTER (landed_s < event_s) AS early_lines,
       min(event_s) AS first_s, max(event_s) AS last_s
FROM partner_lines l LEFT JOIN partner_requests USING (file_name, line_no) GROUP BY file_name"""

RESENT_PARTNER_FILES = """
WITH files AS (
    SELECT file_name, list(line_text ORDER BY line_no) AS content, min(landed_at) AS landed_at
    FROM partner_lines GROUP BY file_name)
SELECT file_name,
       first(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name) AS original_name,
       len(content) AS n_lines
FROM files QUALIFY file_name <> original_name"""

TOPIC_OFFSET_AUDIT = f"""
WITH ranges AS (
    SELECT partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
           count(*) AS n_records, max({sql.epoch_s("appended_at")}) AS last_appended_s
    FROM (SELECT *, row_number() OVER (PARTITION BY partition_no ORDER BY offset_no) AS place
          FROM topic_records)
    GROUP BY partition_no, offset_no - place)
SELECT * EXCLUDE (last_appended_s),
       lead(first_offset) OVER in_order - last_offset - 1 AS missing_after, last_appended_s
FROM ranges WINDOW in_order AS (PARTITION BY partition_no ORDER BY first_offset)"""

LOAD_PER_MINUTE = f"""
WITH arrivals AS (SELECT *, {sql.epoch_s("received_at")} AS received_s FROM ad_events)
SELECT {sql.floor_to("received_s", 60)} AS minute_s, count(*) AS events, count(DISTINCT ip) AS ips,
       max(in_second) AS peak_per_second, count(*) / 200000 AS capacity_used,
       quantile_disc(received_s - unix_time, 0.5) AS median_lag_s
FROM (SELECT *, count(*) OVER (PARTITION BY received_s) AS in_second FROM arrivals) GROUP BY 1"""

SENDER_CLOCK_FAULTS = f"""
WITH {sql.VALID_EVENTS_CTE},
checked AS (
    SELECT ip, CASE WHEN unix_time <= 0 THEN 'unset'
                    WHEN abs(unix_time // 1000 - received_s) <= 86400 THEN 'in_millis'
                    WHEN unix_time > received_s + 60 THEN 'ahead' END AS fault
    FROM valid_events)
SELECT ip, count(*) AS events, count(*) FILTER (fault = 'unset') AS unset,
       count(*) FILTER (fault = 'in_millis') AS in_millis,
       count(*) FILTER (fault = 'ahead') AS ahead, count(fault) / count(*) AS faulty_share
FROM checked GROUP BY ip HAVING count(fault) > 0"""

WATERMARK_LOSS = f"""
WITH {sql.VALID_EVENTS_CTE},
batched AS (
    SELECT *, {sql.floor_to("received_s", 20)} AS batch FROM valid_events
    WHERE received_s >= unix_time),
marked AS (
    SELECT ip, unix_time, max(unix_time) OVER earlier AS mark FROM batched
    WINDOW earlier AS (ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT delay_s, count(ip) AS events, count(*) FILTER (unix_time < mark - delay_s) AS lost_events,
       count(DISTINCT ip) FILTER (unix_time < mark - delay_s) AS lost_ips
FROM (SELECT unnest([0, 60, 300, 600, 1800, 3600])::BIGINT AS delay_s) LEFT JOIN marked ON true
GROUP BY delay_s"""

COMPACT_EVENT_STORE = f"""
SELECT *, ceil(count(*) OVER (PARTITION BY hour_s) / 500000)::BIGINT AS hour_files FROM (
    SELECT event_id, unix_time, category_id, ip, type_id,
           {sql.epoch_s("received_at")} AS received_s, {sql.floor_to("received_s", 3600)} AS hour_s
    FROM ad_events)"""
