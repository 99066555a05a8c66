"""Reference SQL for :mod:`clicksieve.plans.fraud`."""

from clicksieve.plans import inputs_sql as sql

WASTED_SPEND = f"""
WITH {sql.TAGGED_EVENTS_CTE},
priced AS (
    SELECT *, if(is_click, click_micros, view_micros) AS price
    FROM tagged LEFT JOIN category_rates USING (category_id))
SELECT category_id, sector, count(*) FILTER (is_bot AND is_click) AS bot_clicks,
       count(*) FILTER (is_bot AND NOT is_click) AS bot_views,
       coalesce(sum(price) FILTER (is_bot), 0)::BIGINT AS wasted_micros,
       coalesce(sum(price), 0)::BIGINT AS total_micros, count(*) - count(price) AS unpriced_events
FROM priced GROUP BY ALL"""

PARTNER_FRAUD_REPORT = f"""
WITH {sql.VALID_REQUESTS_CTE}, {sql.build_rate_limit_ctes("valid_requests")}
SELECT partner, event_s // 3600 * 3600 AS hour_s, count(*) AS requests,
       count(*) FILTER (is_bot) AS bot_requests,
       count(*) FILTER (is_bot AND is_click) AS bot_clicks,
       count(DISTINCT ip) FILTER (is_bot) AS bot_ips, bot_requests / requests AS bot_share
FROM blocked_or_not GROUP BY 1, 2"""

TOP_ATTACKED_PAGES = f"""
WITH {sql.VALID_REQUESTS_CTE}, {sql.build_rate_limit_ctes("valid_requests")},
per_page AS (
    SELECT partner, regexp_extract(url, '^[^?#]*') AS page, count(*) AS requests,
           count(*) FILTER (is_bot) AS bot_requests, count(DISTINCT ip) FILTER (is_bot) AS bot_ips
    FROM blocked_or_not GROUP BY 1, 2)
SELECT partner, row_number() OVER (PARTITION BY partner ORDER BY bot_requests DESC, page) AS place,
       page, requests, bot_requests, bot_ips
FROM per_page WHERE bot_requests > 0 QUALIFY place <= 10"""

PAGE_CLICK_SPIKES = f"""
WITH {sql.VALID_REQUESTS_CTE},
slots AS (
    SELECT url, slot_s, sum(n)::BIGINT AS clicks, count(*) AS ips, max(n) AS top_ip_clicks
    FROM (SELECT url, event_s // 600 * 600 AS slot_s, ip, count(*) AS n
          FROM valid_requests WHERE is_click GROUP BY ALL)
    GROUP BY ALL)
SELECT url, slot_s, clicks, ips, (sum(clicks) OVER last_hour - clicks)::BIGINT AS clicks_before,
       top_ip_clicks
FROM slots WINDOW last_hour AS (PARTITION BY url ORDER BY slot_s RANGE 3600 PRECEDING)
QUALIFY clicks >= 10 AND 6 * clicks > 5 * clicks_before"""

_ADDRESSES_CTE = f"""{sql.WINDOWS_CTE},
addresses AS (
    SELECT ip, count(*) FILTER (is_bot) AS flagged_windows, sum(clicks + views) // 10 AS events,
           try_cast(string_split(ip, '.') AS UTINYINT[])::BIGINT[] AS octets,
           len(octets) = 4 AND array_to_string(octets, '.') = ip AS is_ipv4
    FROM windows GROUP BY ip)"""

SUBNET_BOT_SHARE = f"""
WITH {_ADDRESSES_CTE}
SELECT subnet, count(*) AS ips, count(*) FILTER (flagged_windows > 0) AS bot_ips,
       sum(events)::BIGINT AS events, bot_ips / ips AS bot_share
FROM (SELECT *, unnest([array_to_string(octets[:3], '.') || '.0/24',
                        array_to_string(octets[:2], '.') || '.0.0/16']) AS subnet
      FROM addresses WHERE is_ipv4)
GROUP BY subnet"""

BOT_NETWORK_LOOKUP = f"""
WITH {_ADDRESSES_CTE},
bots AS (
    SELECT *, if(is_ipv4, ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4], NULL)
                  AS number
    FROM addresses WHERE flagged_windows > 0)
SELECT ip, flagged_windows, range_id, network_name, network_kind
FROM bots LEFT JOIN network_ranges ON number BETWEEN first_addr AND last_addr
WINDOW narrowest_first AS (PARTITION BY ip ORDER BY last_addr::HUGEINT - first_addr, range_id)
QUALIFY row_number() OVER narrowest_first = 1"""
