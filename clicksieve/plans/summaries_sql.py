"""Reference SQL for the exact values :mod:`clicksieve.plans.summaries` computes or estimates."""

from clicksieve.plans import inputs_sql as sql

WINDOW_QUANTILES = f"""
WITH {sql.WINDOWS_CTE},
measured AS (
    SELECT unnest(['total', 'ratio', 'categories']) AS measure_name,
           unnest([clicks + views, clicks // greatest(views, 1), n_categories]) AS value
    FROM windows),
rising AS (SELECT measure_name, list(value ORDER BY value) AS sorted FROM measured GROUP BY ALL)
SELECT measure_name, per_mille, sorted[(len(sorted) * per_mille + 999) // 1000] AS approx_value,
       len(sorted) AS n_windows
FROM (SELECT *, unnest([500, 900, 990, 999])::BIGINT AS per_mille FROM rising)"""

EXACT_WINDOW_REACH = f"""
WITH {sql.VALID_EVENTS_CTE}
SELECT category_id, start_s, count(*) AS events, count(DISTINCT ip) AS ips
FROM {sql.explode_windows("valid_events")} GROUP BY ALL"""

EXACT_HOURLY_SENDERS = f"""
WITH {sql.VALID_EVENTS_CTE}
SELECT *, (sum(events) OVER (PARTITION BY hour_s))::BIGINT AS hour_events
FROM (SELECT {sql.floor_to("received_s", 3600)} AS hour_s, ip, count(*) AS events
      FROM valid_events GROUP BY ALL)"""
