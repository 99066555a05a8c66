"""Reference SQL for :mod:`clicksieve.plans.tuning`."""

from clicksieve.plans import inputs_sql as sql

RULE_QUALITY = f"""
WITH {sql.WINDOWS_CTE},
caught AS (
    UNPIVOT (SELECT ip, bool_or(clicks + views > 1000) AS volume,
                    bool_or(clicks // greatest(views, 1) > 5) AS ratio,
                    bool_or(n_categories > 5) AS categories, bool_or(is_bot) AS "any"
             FROM windows GROUP BY ip)
    ON COLUMNS(* EXCLUDE (ip)) INTO NAME rule_name VALUE fired)
SELECT rule_name, count(*) FILTER (fired AND is_bot) AS true_pos,
       count(*) FILTER (fired AND NOT is_bot) AS false_pos,
       count(*) FILTER (NOT fired AND is_bot) AS false_neg,
       count(*) FILTER (NOT fired AND NOT is_bot) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM (SELECT unnest(['volume', 'ratio', 'categories', 'any']) AS rule_name)
LEFT JOIN caught USING (rule_name) LEFT JOIN ip_labels USING (ip) GROUP BY rule_name"""

RULE_AGREEMENT = f"""
WITH {sql.WINDOWS_CTE}, requests AS (SELECT ip, unix_time AS event_s FROM valid_events),
{sql.build_rate_limit_ctes("requests")},
filling AS (
    SELECT ip, unix_time, count(*) FILTER (is_click) OVER so_far AS clicks,
           count(*) FILTER (NOT is_click) OVER so_far AS views,
           count(DISTINCT category_id) OVER so_far AS n_categories
    FROM {sql.explode_windows("valid_events")}
    SEMI JOIN (FROM windows WHERE is_bot) USING (ip, start_s)
    WINDOW so_far AS (PARTITION BY ip, start_s ORDER BY unix_time))
SELECT ip, if(rate_s IS NULL, 'windows', if(windows_s IS NULL, 'rate', 'both')) AS caught_by,
       windows_s, rate_s, windows_s - rate_s AS rate_lead_s
FROM (SELECT ip, min(unix_time) AS windows_s FROM filling WHERE {sql.IS_BOT} GROUP BY ip)
FULL JOIN (SELECT ip, min(detected_s) AS rate_s FROM trips GROUP BY ip) USING (ip)"""

THRESHOLD_SWEEP = f"""
WITH {sql.WINDOWS_CTE},
settings AS (
    SELECT *, unnest([3, 5, 8, 12])::BIGINT AS max_categories FROM (
        SELECT *, unnest([2, 3, 5, 8])::BIGINT AS max_ratio FROM (
            SELECT unnest([250, 500, 1000, 2000])::BIGINT AS max_total)))
SELECT settings.*, count(ip) AS flagged_windows, count(DISTINCT ip) AS flagged_ips,
       count(DISTINCT ip) FILTER (labels.is_bot) AS labelled_bots,
       count(DISTINCT ip) FILTER (NOT labels.is_bot) AS labelled_people
FROM settings
LEFT JOIN windows ON clicks + views > max_total OR clicks // greatest(views, 1) > max_ratio
                     OR n_categories > max_categories
LEFT JOIN ip_labels labels USING (ip) GROUP BY ALL"""

_WINDOWINGS = [(60, 20), (300, 60), (600, 60), (600, 600), (3600, 300)]
_ALL_WINDOWS = " UNION ALL ".join(
    f"SELECT {size} AS size_s, {slide} AS slide_s, ip, is_bot"
    f" FROM {sql.aggregate_windows('valid_events', size=size, slide=slide)}"
    for size, slide in _WINDOWINGS
)

WINDOW_SIZE_SWEEP = f"""
WITH {sql.WINDOWS_CTE},
baseline AS (SELECT DISTINCT ip, true AS in_baseline FROM windows WHERE is_bot)
SELECT size_s::BIGINT AS size_s, slide_s::BIGINT AS slide_s, count(ip) AS n_windows,
       count(*) FILTER (is_bot) AS flagged_windows,
       count(DISTINCT ip) FILTER (is_bot) AS flagged_ips,
       count(DISTINCT ip) FILTER (is_bot AND in_baseline IS NULL) AS gained_ips,
       (SELECT count(*) FROM baseline) - (flagged_ips - gained_ips) AS missed_ips
FROM (VALUES {", ".join(map(str, _WINDOWINGS))}) settings(size_s, slide_s)
LEFT JOIN ({_ALL_WINDOWS}) USING (size_s, slide_s) LEFT JOIN baseline USING (ip) GROUP BY 1, 2"""

DETECTION_LATENCY = f"""
WITH {sql.TRAILING_TOTALS_CTE},
caught AS (SELECT ip, min(unix_time) AS caught_s FROM trailing_totals WHERE is_bot GROUP BY ip)
SELECT ip, caught_s, min(unix_time) AS visit_start_s, caught_s - min(unix_time) AS latency_s,
       count(*) FILTER (is_click AND unix_time <= caught_s) AS clicks_before,
       count(*) FILTER (is_click AND unix_time > caught_s) AS clicks_after
FROM {sql.sessionize("valid_events", "unix_time")} JOIN caught USING (ip)
GROUP BY ip, caught_s, run HAVING bool_or(unix_time = caught_s)"""

REDELIVERY_IMPACT = f"""
WITH {sql.WINDOWS_CTE}, distinct_events AS (SELECT DISTINCT * FROM valid_events)
SELECT ip, start_s, raw.clicks AS raw_clicks, raw.views AS raw_views, raw.is_bot AS raw_flag,
       once.clicks AS once_clicks, once.views AS once_views, once.is_bot AS once_flag
FROM windows raw JOIN {sql.aggregate_windows("distinct_events")} once USING (ip, start_s)
WHERE raw.is_bot <> once.is_bot"""
