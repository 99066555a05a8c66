"""Reference SQL for the exactly reproducible results of :mod:`clicksieve.plans.behaviour`."""

from clicksieve.plans import inputs_sql as sql

CADENCE_PROFILE = f"""
WITH {sql.VALID_EVENTS_CTE}, {sql.STEPS_CTE},
gaps AS (
    SELECT ip, unix_time - previous_s AS gap, count(*) OVER (PARTITION BY ip, gap) AS alike
    FROM steps WHERE gap <= 600)
SELECT ip, count(*) AS n_gaps, avg(gap) AS mean_gap, stddev_pop(gap) AS stddev_gap,
       quantile_disc(gap, 0.5) AS median_gap, first(gap ORDER BY alike DESC, gap) AS usual_gap,
       max(alike) / count(*) AS usual_share
FROM gaps GROUP BY ip HAVING n_gaps >= 10"""

TRANSITION_MATRIX = f"""
WITH {sql.WINDOWS_CTE}, {sql.STEPS_CTE}
SELECT is_bot, from_category, category_id AS to_category, count(*) AS moves,
       count(DISTINCT ip) AS ips,
       count(*) / sum(count(*)) OVER (PARTITION BY is_bot, from_category) AS probability
FROM steps JOIN (SELECT ip, bool_or(is_bot) AS is_bot FROM windows GROUP BY ip) USING (ip)
WHERE category_id <> from_category GROUP BY 1, 2, 3"""

TRANSITION_MODEL_SCORES = f"""
WITH {sql.VALID_EVENTS_CTE}, {sql.STEPS_CTE},
taught AS (
    SELECT ip, from_category, category_id, if(held_out, NULL, is_bot) AS label,
           (SELECT count(DISTINCT category_id) FROM valid_events) AS v
    FROM steps LEFT JOIN ip_labels USING (ip) WHERE from_category IS NOT NULL),
rated AS (
    SELECT ip,
           (count(*) FILTER (label) OVER step + 1)
               / (count(*) FILTER (label) OVER origin + v) AS bot,
           (count(*) FILTER (NOT label) OVER step + 1)
               / (count(*) FILTER (NOT label) OVER origin + v) AS person
    FROM taught
    WINDOW step AS (PARTITION BY from_category, category_id),
           origin AS (PARTITION BY from_category))
SELECT ip, count(*) AS n_steps, avg(ln(bot)) AS bot_fit, avg(ln(person)) AS person_fit,
       exp(bot_fit - person_fit) AS odds
FROM rated GROUP BY ip"""
