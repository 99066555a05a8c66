"""Reference SQL for :mod:`clicksieve.plans.botnets`."""

from clicksieve.plans import inputs_sql as sql

_LOCKSTEP_PAIRS_CTE = f"""{sql.VALID_REQUESTS_CTE},
hits AS (SELECT DISTINCT ip, url, event_s FROM valid_requests WHERE is_click),
pairs AS (
    SELECT a.ip AS ip_a, b.ip AS ip_b, count(*) AS shared_hits, count(DISTINCT url) AS shared_urls,
           min(event_s) AS first_s, max(event_s) AS last_s
    FROM hits a JOIN hits b USING (url, event_s) WHERE a.ip < b.ip
    GROUP BY ALL HAVING shared_hits >= 3)"""

_LINKS_CTE = f"""{sql.VALID_REQUESTS_CTE},
links AS (SELECT DISTINCT ip, url FROM valid_requests WHERE is_click)"""

LOCKSTEP_PAIRS = f"WITH {_LOCKSTEP_PAIRS_CTE} FROM pairs"

BOTNET_COMPONENTS = f"""
WITH RECURSIVE {_LOCKSTEP_PAIRS_CTE},
edges AS (SELECT ip_a AS ip, ip_b AS other FROM pairs UNION ALL SELECT ip_b, ip_a FROM pairs),
reached(ip, origin) AS (
    SELECT ip, ip FROM edges UNION SELECT other, origin FROM reached JOIN edges USING (ip))
FROM (SELECT ip, min(origin) AS botnet, count(*) AS botnet_size FROM reached GROUP BY ip)
JOIN (SELECT ip, count(*) AS n_links FROM edges GROUP BY ip) USING (ip)"""

SIMILAR_IP_PAIRS = f"""
WITH {_LINKS_CTE},
sets AS (SELECT *, count(*) OVER (PARTITION BY ip) AS size FROM links QUALIFY size >= 5)
SELECT a.ip AS ip_a, b.ip AS ip_b, count(*) AS shared_urls,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets a JOIN sets b USING (url) WHERE a.ip < b.ip
GROUP BY a.ip, b.ip, a.size, b.size HAVING similarity >= 0.6"""

DENSE_CLICK_CORE = f"""
WITH RECURSIVE {_LINKS_CTE},
peeled(ip, url, stable) AS (
    SELECT ip, url, false FROM links
    UNION ALL
    SELECT ip, url, bool_and(strong) OVER () FROM (
        SELECT ip, url, count(*) OVER (PARTITION BY ip) >= 5
                        AND count(*) OVER (PARTITION BY url) >= 3 AS strong
        FROM peeled WHERE NOT stable)
    QUALIFY strong),
core AS (FROM peeled WHERE stable)
SELECT node_kind, node, count(stable) AS core_links, count(*) AS all_links
FROM (SELECT unnest(['ip', 'url']) AS node_kind, unnest([ip, url]) AS node, stable
      FROM links LEFT JOIN core USING (ip, url))
GROUP BY ALL HAVING core_links > 0"""

SUSPICION_SPREAD = f"""
WITH RECURSIVE {_LINKS_CTE},
bases AS (
    SELECT DISTINCT ip, coalesce(is_bot AND NOT held_out, false)::DOUBLE AS base
    FROM links LEFT JOIN ip_labels USING (ip)),
scores(ip, score, passes) AS (
    SELECT ip, base, 0 FROM bases
    UNION ALL
    SELECT ip, 0.15 * base + 0.85 * avg(mean), passes + 1
    FROM (SELECT url, passes, avg(score) AS mean FROM scores JOIN links USING (ip)
          WHERE passes < 10 GROUP BY url, passes)
    JOIN links USING (url) JOIN bases USING (ip) GROUP BY ip, base, passes)
SELECT ip, base = 1 AS is_known, score FROM scores JOIN bases USING (ip) WHERE passes = 10"""
