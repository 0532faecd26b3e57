"""DuckDB reference SQL for the loading queries."""

from tickpress.queries.inputs_sql import (
    TIMESTAMP_PATTERN,
    FINITE_MEASURES,
    LANDED_CTE,
    MEASURES,
    MERGED_CTE,
    UPSERT_CTE,
    parse_timestamp_sql,
    build_query,
    parse_utc_offset_sql,
)

_INITIAL_WATERMARK = "TIMESTAMP '1000-01-01'"

_QUOTES_CTE = rf"""
    quotes AS MATERIALIZED (
        SELECT *, CASE WHEN regexp_full_match(bar_time, '{TIMESTAMP_PATTERN}[+-]([01]\d|2[0-3]):[0-5]\d')
            THEN try_cast(bar_time[:19] AS TIMESTAMP) END AS wall_clock, wall_clock + INTERVAL 6 HOUR AS tick_time
        FROM quote_polls)"""

_WATERMARKS_CTE = f"""
    marks AS (SELECT company, coalesce({parse_timestamp_sql("last_time")}, {_INITIAL_WATERMARK}) AS mark FROM load_marks)"""

NORMALISE_QUOTE_TIMES = build_query(
    _QUOTES_CTE,
    f"""
    SELECT DISTINCT company, bar_time, tick_time, tick_time::DATE AS trade_date,
        wall_clock - {parse_utc_offset_sql("bar_time")} AS utc_time,
        date_diff('minute', utc_time, tick_time)::INTEGER AS clock_error_minutes
    FROM quotes""",
)

QUOTE_REVISION_REPORT = f"""
    SELECT company, bar_time, count(DISTINCT ({MEASURES})) AS version_count, count(DISTINCT polled_at) AS poll_count,
        min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
        first(close_price ORDER BY polled_at, close_price DESC NULLS LAST) AS first_close,
        first(close_price ORDER BY polled_at DESC, close_price DESC NULLS LAST) AS last_close
    FROM quote_polls GROUP BY ALL HAVING version_count > 1"""

# A recursive CTE replays the polls in order, advancing the watermark after each one.
LOAD_TICK_INCREMENT = build_query(
    _QUOTES_CTE,
    _WATERMARKS_CTE,
    f"""
    numbered AS MATERIALIZED (
        SELECT *, dense_rank() OVER (PARTITION BY company ORDER BY polled_at) AS poll_no FROM quotes),
    replay AS (
        SELECT DISTINCT company, 1 AS poll_no, coalesce(mark, {_INITIAL_WATERMARK}) AS mark
        FROM quotes LEFT JOIN marks USING (company)
        UNION ALL
        SELECT company, replay.poll_no + 1,
            coalesce(max(tick_time) FILTER (tick_time > mark AND tick_time <= polled_at), mark)
        FROM replay JOIN numbered USING (company, poll_no) GROUP BY company, replay.poll_no, mark)""",
    f"""
    SELECT company, polled_at, tick_time, {MEASURES} FROM numbered JOIN replay USING (company, poll_no)
    WHERE tick_time > mark AND tick_time <= polled_at""",
)

ADVANCE_LOAD_MARKS = build_query(
    _QUOTES_CTE,
    _WATERMARKS_CTE,
    f"""
    SELECT company, coalesce(mark, {_INITIAL_WATERMARK})::VARCHAR AS old_mark,
        greatest(coalesce(mark, {_INITIAL_WATERMARK}), max(tick_time) FILTER (tick_time <= polled_at))::VARCHAR AS new_mark,
        CASE WHEN mark IS NULL THEN 'inserted' WHEN new_mark > old_mark THEN 'advanced' ELSE 'unchanged' END AS outcome
    FROM marks FULL JOIN quotes USING (company) GROUP BY company, mark""",
)

LAST_POLLS = build_query(
    _QUOTES_CTE,
    f"""
    SELECT company, wall_clock::DATE AS slice_day, polled_at, tick_time, {MEASURES} FROM quotes
    WHERE slice_day BETWEEN DATE '2024-01-05' AND DATE '2024-02-01'
    QUALIFY polled_at = max(polled_at) OVER (PARTITION BY company, slice_day)""",
)

BACKFILL_FOUR_WEEKS = f"SELECT * EXCLUDE (polled_at) FROM ({LAST_POLLS})"

LOAD_FRESHNESS_REPORT = build_query(
    _WATERMARKS_CTE,
    f"""
    SELECT company, nullif(mark, {_INITIAL_WATERMARK}) AS mark_time, max(tick_time) AS newest_tick,
        count(DISTINCT tick_time) FILTER (nullif(mark, {_INITIAL_WATERMARK}) IS NULL OR tick_time > mark) AS ticks_after_mark,
        CASE WHEN mark_time IS NULL THEN 'never_loaded' WHEN newest_tick IS NULL THEN 'no_history'
            WHEN mark_time < newest_tick THEN 'behind' WHEN mark_time > newest_tick THEN 'ahead'
            ELSE 'current' END AS status
    FROM marks FULL JOIN (FROM tick_history WHERE company IS NOT NULL AND tick_time IS NOT NULL) USING (company)
    GROUP BY company, mark""",
)

INGEST_LANDING_FILES = build_query(LANDED_CTE, "SELECT * FROM landed")

PUBLISH_LANDED_TICKS = build_query(
    LANDED_CTE,
    """
    SELECT file_path, line_no, company AS company_name, '{' || concat_ws(',',
        '"volume":' || to_json(nullif(volume_cell, '')), '"high":' || to_json(nullif(high_cell, '')),
        '"low":' || to_json(nullif(low_cell, '')), '"dividends":' || to_json(nullif(dividends_cell, '')),
        '"stock_splits":' || to_json(nullif(splits_cell, '')), '"company_name":' || to_json(company),
        '"time":' || to_json(time_cell), '"close":' || to_json(nullif(close_cell, '')),
        '"open":' || to_json(nullif(open_cell, ''))) || '}' AS payload
    FROM data_lines WHERE good AND file_path LIKE 'online/%'""",
)

MERGE_LANDED_INTO_HISTORY = build_query(LANDED_CTE, MERGED_CTE, "SELECT * FROM merged")


def build_poll_merge_cte(source_query: str) -> str:
    """Build the `merged` CTE: the history after upserting the latest polled row per tick from `source_query`."""
    measure_columns = MEASURES.split(", ")
    return f"""
    winners AS (
        SELECT company, tick_time::DATE AS trade_date, tick_time, {FINITE_MEASURES}
        FROM (
            FROM ({source_query}) QUALIFY row_number() OVER (
                PARTITION BY company, tick_time
                ORDER BY polled_at DESC, {", ".join(f"{column} DESC NULLS LAST" for column in measure_columns)}) = 1)
    ),{UPSERT_CTE}"""


SYNC_PRICE_HISTORY = build_query(
    build_poll_merge_cte(
        f"FROM ({LOAD_TICK_INCREMENT}) UNION ALL BY NAME FROM ({LAST_POLLS})"
    ),
    "SELECT * FROM merged",
)
