"""Common table expressions shared by the ``*_sql`` modules, in DuckDB's dialect.

The reference SQL favours clarity over performance. It expects each archive table to be
registered as a view of the same name.
"""

IS_BOT = (
    "(clicks + views > 1000 OR clicks // greatest(views, 1) > 5 OR n_categories > 5)"
)

TOTALS = """count(*) FILTER (is_click) AS clicks, count(*) FILTER (NOT is_click) AS views,
           count(DISTINCT category_id) AS n_categories"""

CATEGORY_LIST = "array_to_string(list_sort(list(DISTINCT category_id)), ',')"


def floor_to(value: str, width: int | str) -> str:
    return f"(({value}) - ((({value}) % {width}) + {width}) % {width})"


def epoch_s(timestamp: str) -> str:
    return f"({floor_to(f'epoch_us({timestamp})', 1_000_000)} // 1000000)"


def explode_windows(
    table: str, time_col: str = "unix_time", size: int = 600, slide: int = 60
) -> str:
    """Build a subquery that repeats each row for each of its sliding windows, adding ``start_s``."""
    start_expr = (
        f"{floor_to(time_col, slide)} - {slide} * unnest(range({size // slide}))"
    )
    return f"(SELECT *, {start_expr} AS start_s FROM {table})"


def aggregate_windows(
    table: str, time_col: str = "unix_time", size: int = 600, slide: int = 60
) -> str:
    """Build a subquery that computes the totals and bot flag per IP and window."""
    return f"""(SELECT *, {IS_BOT} AS is_bot FROM (
        SELECT ip, start_s, {TOTALS} FROM {explode_windows(table, time_col, size, slide)} GROUP BY ALL))"""


def json_object(text: str) -> str:
    """Build an expression that returns ``text`` if it is a single JSON object, otherwise null."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def json_integer(document: str, field: str) -> str:
    is_integer = f"json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast({document} ->> '$.{field}' AS BIGINT) END"


def json_string(document: str, field: str) -> str:
    is_string = f"json_type({document}, '$.{field}') = 'VARCHAR'"
    return f"CASE WHEN {is_string} THEN {document} ->> '$.{field}' END"


VALID_EVENTS_CTE = f"""
valid_events AS (
    SELECT *, type_id = 'click' AS is_click, {epoch_s("received_at")} AS received_s
    FROM ad_events WHERE COLUMNS(*) IS NOT NULL)"""

ON_TIME_EVENTS_CTE = f"""{VALID_EVENTS_CTE},
timely AS (FROM valid_events WHERE unix_time BETWEEN received_s - 299 AND received_s)"""

WINDOWS_CTE = f"""{VALID_EVENTS_CTE},
windows AS {aggregate_windows("valid_events")}"""

TAGGED_EVENTS_CTE = f"""{WINDOWS_CTE},
bot_minutes AS (SELECT DISTINCT ip, start_s + unnest(range(0, 600, 60)) AS minute_s
                FROM windows WHERE is_bot),
tagged AS (
    SELECT e.*, b.ip IS NOT NULL AS is_bot FROM valid_events e
    LEFT JOIN bot_minutes b ON b.ip = e.ip AND b.minute_s = {floor_to("e.unix_time", 60)})"""

TRAILING_TOTALS_CTE = f"""{VALID_EVENTS_CTE},
trailing_totals AS (
    SELECT *, {IS_BOT} AS is_bot FROM (
        SELECT DISTINCT ip, unix_time, count(*) FILTER (is_click) OVER recent AS clicks,
               count(*) FILTER (NOT is_click) OVER recent AS views,
               count(DISTINCT category_id) OVER recent AS n_categories
        FROM valid_events
        WINDOW recent AS (PARTITION BY ip ORDER BY unix_time RANGE 600 PRECEDING)))"""

STEPS_CTE = """
steps AS (
    SELECT *, lag(category_id) OVER path AS from_category, lag(unix_time) OVER path AS previous_s
    FROM (SELECT DISTINCT * FROM valid_events)
    WINDOW path AS (PARTITION BY ip ORDER BY unix_time, event_id))"""

VALID_REQUESTS_CTE = f"""
valid_requests AS (
    SELECT *, try_cast(event_time AS BIGINT) AS event_s, event_type = 'click' AS is_click,
           {epoch_s("received_at")} AS received_s
    FROM banner_requests
    WHERE COLUMNS(*) IS NOT NULL AND regexp_full_match(event_time, '[0-9]{{1,10}}'))"""

ON_TIME_REQUESTS_CTE = f"""{VALID_REQUESTS_CTE},
timely AS (FROM valid_requests WHERE event_s BETWEEN received_s - 299 AND received_s)"""

VALID_REPORTS_CTE = """
valid_reports AS (SELECT DISTINCT ip, detected_s FROM bot_reports WHERE COLUMNS(*) IS NOT NULL)"""

MESSAGES_CTE = f"""
checked_records AS (
    SELECT *, {json_integer("document", "unix_time")} AS unix_time,
           {json_integer("document", "category_id")} AS category_id,
           {json_string("document", "ip")} AS ip, {json_string("document", "typeID")} AS type_id
    FROM (SELECT *, {json_object("msg_value")} AS document FROM topic_records)),
messages AS (
    SELECT *, type_id = 'click' AS is_click, {epoch_s("appended_at")} AS appended_s
    FROM checked_records
    WHERE COLUMNS(['unix_time', 'category_id', 'ip', 'type_id']) IS NOT NULL)"""

PARTNER_REQUESTS_CTE = f"""
partner_requests AS (
    SELECT *, try_cast(event_time AS BIGINT) AS event_s, {epoch_s("landed_at")} AS landed_s
    FROM (
        SELECT *, {json_string("document", "type")} AS event_type,
               {json_string("document", "ip")} AS ip, {json_string("document", "url")} AS url,
               {json_string("document", "event_time")} AS event_time
        FROM (SELECT *, {json_object("line_text")} AS document FROM partner_lines))
    WHERE COLUMNS(*) IS NOT NULL AND regexp_full_match(event_time, '[0-9]{{1,10}}'))"""


def build_rate_limit_ctes(requests_table: str) -> str:
    """Build ``trips`` (rate limit violations) and ``blocked_or_not`` (requests with a bot flag)."""
    return f"""
trips AS (
    SELECT DISTINCT ip, event_s AS detected_s,
           count(*) OVER (PARTITION BY ip ORDER BY event_s RANGE 9 PRECEDING) AS burst
    FROM {requests_table} QUALIFY burst > 20),
blocked_or_not AS (
    SELECT r.*, coalesce(r.event_s < t.detected_s + 600, false) AS is_bot
    FROM {requests_table} r ASOF LEFT JOIN trips t ON r.ip = t.ip AND r.event_s >= t.detected_s)"""


def sessionize(table: str, time_col: str) -> str:
    """Build a subquery that numbers each IP's sessions as ``run``, splitting on gaps over 600s."""
    return f"""(
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY {time_col}) AS run FROM (
            SELECT *, {time_col} - lag({time_col}) OVER (PARTITION BY ip ORDER BY {time_col}) > 600 AS opens
            FROM {table}))"""


def build_accepted_cte(detections_table: str, anchor_query: str | None = None) -> str:
    """Build the recursive CTE ``accepted``: the detections inserted under the fixed-TTL policy."""
    anchor_query = (
        anchor_query
        or f"SELECT ip, min(detected_s) FROM {detections_table} GROUP BY ip"
    )
    return f"""
accepted(ip, from_s) AS (
    ({anchor_query})
    UNION ALL
    SELECT a.ip, min(d.detected_s) FROM accepted a
    JOIN {detections_table} d ON d.ip = a.ip AND d.detected_s >= a.from_s + 600 GROUP BY a.ip)"""
