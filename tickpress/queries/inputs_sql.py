"""Shared common table expressions (CTEs) for the DuckDB reference SQL used to verify the queries.

The SQL favours simplicity over speed, so that it stays independent of the library's optimisations.
"""

import html
import html.entities

MEASURES = (
    "open_price, high_price, low_price, close_price, volume, dividends, stock_splits"
)
FINITE_MEASURES = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
    for name in MEASURES.split(", ")
)
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# HTML 4 named entities and Windows-1252 numeric references; the library also decodes the rarer HTML5 entities.
_HTML_ENTITIES = [
    f"&{name}"
    for name in html.entities.html5
    if name.rstrip(";") in html.entities.name2codepoint
]
_HTML_ENTITIES += [f"&#{code};" for code in range(128, 160)]
_ENTITY_CODE_POINTS = ", ".join(
    f"'{entity}': {ord(html.unescape(entity))}" for entity in _HTML_ENTITIES
)


def build_query(*parts: str) -> str:
    """Build a query from CTEs, deduplicated in order, and the final statement given as the last part."""
    return "WITH RECURSIVE" + ",".join(dict.fromkeys(parts[:-1])) + "\n" + parts[-1]


def strip_html_sql(column: str) -> str:
    """Return SQL that decodes HTML entities in `column` and strips its tags."""
    return f"""regexp_replace(array_to_string(list_transform(
        regexp_extract_all({column}, '&#?[0-9A-Za-z]+;?|[^&]+|&'),
        lambda piece: coalesce(chr(coalesce(
            MAP {{{_ENTITY_CODE_POINTS}}}[piece],
            try_cast(regexp_extract(piece, '^&#([0-9]+);?$', 1) AS INTEGER),
            try_cast('0' || nullif(regexp_extract(piece, '^&#(x[0-9A-Fa-f]+);?$', 1), '') AS INTEGER))), piece)
        ), ''), '<[^>]+>', '', 'g')"""


def parse_decimal_sql(expr: str) -> str:
    """Return SQL that casts `expr` to a double, or null if it is not a finite decimal number."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that casts `expr` to a timestamp, or null unless it fully matches `TIMESTAMP_PATTERN`."""
    return f"CASE WHEN regexp_full_match({expr}, '{TIMESTAMP_PATTERN}') THEN try_cast({expr} AS TIMESTAMP) END"


def parse_utc_offset_sql(expr: str) -> str:
    """Return SQL that parses the trailing UTC offset of `expr` as an interval, defaulting to zero."""
    offset = rf"regexp_extract({expr}, '([+-])(\d\d):?(\d\d)$', ['sign', 'hours', 'minutes'])"
    cast_prefix = f"try_cast({offset}.sign || {offset}"
    return f"to_minutes(coalesce({cast_prefix}.hours AS INTEGER) * 60 + {cast_prefix}.minutes AS INTEGER), 0))"


def correlation(x: str, y: str, min_points: int = 2) -> str:
    """Return SQL for the Pearson correlation, or null if there are too few points or either input is constant."""
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"CASE WHEN count({y}) >= {min_points} AND {has_variance} THEN corr({x}, {y}) END"


OHLC = """first(open_price ORDER BY tick_time, open_price NULLS FIRST) AS open_price,
        max(high_price) AS high_price, min(low_price) AS low_price,
        first(close_price ORDER BY tick_time DESC, close_price DESC NULLS LAST) AS close_price"""

WINDOW_START = "time_bucket(INTERVAL 5 MINUTE, tick_time)"
WINDOW_MEASURES = """stddev_pop(high_price) AS volatility, count(*) AS tick_count,
        min(low_price) AS min_min, max(high_price) AS high_high"""

HISTORY_CTE = """
history AS (SELECT * FROM tick_history)"""

BARS_FROM_HISTORY_CTE = f"""
bars AS (
    SELECT company, trade_date, {OHLC}, min(tick_time) AS first_time, max(tick_time) AS last_time
    FROM history WHERE tick_time IS NOT NULL AND trade_date IS NOT NULL GROUP BY ALL
),
financial AS (
    SELECT * EXCLUDE (first_time, last_time),
        close_price - open_price AS close_open_difference, high_price - low_price AS high_min_difference
    FROM bars WHERE trade_date >= DATE '2024-01-08'
)"""
BARS_CTES = (HISTORY_CTE, BARS_FROM_HISTORY_CTE)

MESSAGES_CTE = rf"""
payloads AS MATERIALIZED (SELECT *, try(decode(payload)) AS body FROM tick_messages),
objects AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{{') THEN body END AS object FROM payloads
),
decoded AS MATERIALIZED (
    SELECT msg_offset, broker_time, object ->> 'company_name' AS company_name, object ->> 'time' AS time_text,
        CASE WHEN regexp_full_match(replace(time_text, 'T', ' '), '{TIMESTAMP_PATTERN}(\.\d+)?(Z|[+-]\d\d:?\d\d)?')
            THEN try_cast(regexp_extract(time_text, '^.{{19}}[.0-9]*') AS TIMESTAMP) - {parse_utc_offset_sql("time_text")}
        END AS tick_time,
        {parse_decimal_sql("(object ->> 'open')")} AS open_price,
        {parse_decimal_sql("(object ->> 'high')")} AS high_price,
        {parse_decimal_sql("(object ->> 'low')")} AS low_price,
        {parse_decimal_sql("(object ->> 'close')")} AS close_price,
        {parse_decimal_sql("(object ->> 'volume')")} AS volume,
        {parse_decimal_sql("(object ->> 'dividends')")} AS dividends,
        {parse_decimal_sql("(object ->> 'stock_splits')")} AS stock_splits,
        CASE WHEN object IS NULL THEN 'malformed' WHEN tick_time IS NULL THEN 'no_time' ELSE 'ok' END AS status
    FROM objects
),
live_ticks AS (SELECT * FROM decoded WHERE status = 'ok')"""

LANDED_CTE = rf"""
file_lines AS (
    SELECT file_path, string_split(lines[1], ',') AS header, unnest(lines) AS line,
        generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM (SELECT file_path, regexp_split_to_array(file_text, '\r?\n') AS lines FROM tick_files)
    WHERE regexp_full_match(file_path, '(history|online)/[^/]+/[^/]+\.csv')
),
data_lines AS MATERIALIZED (
    SELECT file_path, line_no, split_part(file_path, '/', 2) AS company, string_split(line, ',') AS cells,
        cells[list_position(header, 'Time')] AS time_cell,
        cells[list_position(header, 'Open')] AS open_cell,
        cells[list_position(header, 'High')] AS high_cell,
        cells[list_position(header, 'Low')] AS low_cell,
        cells[list_position(header, 'Close')] AS close_cell,
        cells[list_position(header, 'Volume')] AS volume_cell,
        cells[list_position(header, 'Dividends')] AS dividends_cell,
        cells[list_position(header, 'Stock Splits')] AS splits_cell,
        {parse_timestamp_sql("time_cell")} AS tick_time,
        len(cells) = len(header) AND tick_time IS NOT NULL AS good
    FROM file_lines WHERE line_no > 1 AND line <> ''
),
landed AS (
    SELECT file_path, line_no, company, tick_time::DATE AS trade_date, tick_time,
        {parse_decimal_sql("open_cell")} AS open_price,
        {parse_decimal_sql("high_cell")} AS high_price,
        {parse_decimal_sql("low_cell")} AS low_price,
        {parse_decimal_sql("close_cell")} AS close_price,
        CASE WHEN regexp_full_match(volume_cell, ' *[+-]?\d+ *') THEN try_cast(volume_cell AS BIGINT) END AS volume,
        {parse_decimal_sql("dividends_cell")} AS dividends,
        {parse_decimal_sql("splits_cell")} AS stock_splits
    FROM data_lines WHERE good
)"""

UPSERT_CTE = """
merged AS (
    SELECT *, 'kept' AS outcome FROM tick_history ANTI JOIN winners USING (company, tick_time)
    UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN tick_history USING (company, tick_time)
    UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN tick_history USING (company, tick_time)
)"""

MERGED_CTE = f"""
winners AS (
    SELECT company, trade_date, tick_time, {MEASURES} FROM landed
    QUALIFY row_number() OVER (
        PARTITION BY company, tick_time ORDER BY split_part(file_path, '/', 3) DESC, file_path DESC, line_no DESC) = 1
),{UPSERT_CTE}"""

ARTICLES_CTE = f"""
articles AS MATERIALIZED (
    SELECT row_number() OVER () AS article_no, * REPLACE ({strip_html_sql("description")} AS description)
    FROM (
        SELECT title, link, description, pub_date, channel_code, feed_day,
            count(*) AS copies, min(fetched_at) AS first_fetched_at, list(fetched_at) AS fetches
        FROM rss_items GROUP BY ALL)
)"""

_SCORES_CTE = """
words AS (SELECT article_no, unnest(regexp_extract_all(lower(description), '[a-z]+')) AS word FROM articles),
scored AS MATERIALIZED (
    SELECT articles.*,
        CASE WHEN description IS NOT NULL THEN coalesce(word_count, 0) END AS word_count,
        CASE WHEN description IS NOT NULL THEN coalesce(scored_count, 0) END AS scored_count,
        CASE WHEN description IS NOT NULL THEN coalesce(sentiment, 0) END AS sentiment
    FROM articles LEFT JOIN (
        SELECT article_no, count(*) AS word_count, count(polarity) AS scored_count, avg(polarity) AS sentiment
        FROM words LEFT JOIN sentiment_lexicon USING (word) GROUP BY ALL) USING (article_no)
)"""
SCORED_CTES = (ARTICLES_CTE, _SCORES_CTE)

_MATCHES_CTE = """
matches AS MATERIALIZED (
    SELECT article_no, company_alias
    FROM articles JOIN company_patterns ON regexp_matches(description, name_pattern, 'i')
),
mentions AS (
    SELECT article_no, company_alias, ticker AS company FROM matches JOIN company_aliases USING (company_alias)
)"""
MENTIONS_CTES = (ARTICLES_CTE, _MATCHES_CTE)

_SCORED_MENTIONS_CTE = """
pairs AS (SELECT * FROM mentions JOIN scored USING (article_no))"""
SCORED_MENTIONS_CTES = (*SCORED_CTES, *MENTIONS_CTES, _SCORED_MENTIONS_CTE)

ANALYSIS_FROM_BARS_CTE = """
joined AS (
    SELECT financial.*, pairs.* EXCLUDE (company)
    FROM financial LEFT JOIN pairs ON pairs.company = financial.company AND feed_day = trade_date
),
media AS (
    SELECT company, trade_date, avg(sentiment) AS mean_sentiment, count(description) AS mention_count
    FROM joined GROUP BY ALL HAVING mention_count > 0
),
analysis AS MATERIALIZED (SELECT * FROM financial JOIN media USING (company, trade_date))"""
ANALYSIS_CTES = (*BARS_CTES, *SCORED_MENTIONS_CTES, ANALYSIS_FROM_BARS_CTE)

PUBLISHED_CTE = rf"""
published AS (
    SELECT pub_date, CASE
        WHEN regexp_full_match(trim(pub_date, ' '), '{TIMESTAMP_PATTERN.replace(" ", "T")}(Z|[+-]\d\d:\d\d)')
            THEN try_cast(trim(pub_date)[:19] AS TIMESTAMP) - {parse_utc_offset_sql("trim(pub_date)")}
        ELSE try_strptime(parts.clock || coalesce(nullif(parts.seconds, ''), ':00'), '%d %b %Y %H:%M:%S')
            - {parse_utc_offset_sql("parts.zone")}
            + to_hours(coalesce(MAP {{'EST': 5, 'EDT': 4, 'PST': 8, 'PDT': 7}}[parts.zone], 0))
        END AS published_at
    FROM (
        SELECT DISTINCT pub_date, regexp_extract(trim(pub_date, ' '),
            '^(?:[A-Z][a-z]{{2}}, )?(\d\d? [A-Z][a-z]{{2}} \d{{4}} \d\d:\d\d)(:\d\d)? ([+-]\d{{4}}|GMT|UTC|[EP][SD]T)$',
            ['clock', 'seconds', 'zone']) AS parts
        FROM rss_items)
)"""
