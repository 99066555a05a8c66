"""Unoptimized DuckDB SQL reference implementations for :mod:`clicksieve.llm.queries`."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_CTE = rf"""
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents)"""

BACKOFF_SCORES_SQL = f"""
WITH {_WORDS_CTE},
placed AS (SELECT doc_id, unnest(words) AS c, unnest(range(len(words))) AS place FROM texts),
ngrams AS (
    SELECT *, lag(c, 2) OVER own AS a, lag(c) OVER own AS b
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
elsewhere AS (
    SELECT doc_id, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
           count(*) OVER (PARTITION BY c) - count(*) OVER (PARTITION BY doc_id, c) AS n1,
           count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY doc_id, b, c) AS n2,
           count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY doc_id, a, b, c) AS n3
    FROM ngrams),
scored AS (
    SELECT doc_id, n1, least(place, 2) - sign(n2) - sign(n3) AS backoffs,
           CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER own
                WHEN n2 > 0 THEN n2 / lag(n1) OVER own
                ELSE greatest(n1, 1) / (n0 + 1) END AS share
    FROM elsewhere WINDOW own AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(share) AS n_words, count(*) FILTER (backoffs > 0) AS n_backoffs,
       count(*) FILTER (n1 = 0) AS n_unseen,
       coalesce(sum(log10(share * pow(0.4, backoffs))), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM texts LEFT JOIN scored USING (doc_id) GROUP BY doc_id"""

DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM (
        SELECT DISTINCT doc_id, unnest(words[:greatest(len(words) - 1, 1)]) AS head,
               coalesce(unnest(words[2:]), '') AS tail
        FROM texts)),
links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b FROM shingles x JOIN shingles y USING (head, tail)
    WHERE 5 * least(x.size, y.size) >= 4 * greatest(x.size, y.size)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY doc_id, size"""
