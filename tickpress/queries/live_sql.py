"""DuckDB reference SQL for the output of the streaming queries once all input has been processed."""

from tickpress.queries.inputs_sql import (
    FINITE_MEASURES,
    LANDED_CTE,
    MEASURES,
    MESSAGES_CTE,
    OHLC,
    SCORED_MENTIONS_CTES,
    WINDOW_MEASURES,
    WINDOW_START,
    build_query,
)
from tickpress.queries.loading_sql import LOAD_TICK_INCREMENT

_WINDOWED_CTE = f"""
    windowed AS (
        SELECT *, {WINDOW_START} AS window_start, window_start + INTERVAL 5 MINUTE AS window_end FROM live_ticks
        WHERE window_end <= (SELECT max(tick_time) - INTERVAL 5 MINUTE FROM live_ticks)),
    closed AS (
        SELECT company_name, window_start, window_end, {WINDOW_MEASURES}, sum(volume) AS total_volume
        FROM windowed GROUP BY ALL)"""

STREAM_TICK_WINDOW_STATS = build_query(
    MESSAGES_CTE, _WINDOWED_CTE, "SELECT * FROM closed"
)

STREAM_TICK_WINDOW_RESTART = build_query(
    MESSAGES_CTE,
    _WINDOWED_CTE,
    """
    runs AS (
        SELECT *, CASE WHEN window_end <= (
            SELECT max(tick_time) - INTERVAL 5 MINUTE FROM live_ticks
            WHERE broker_time < TIMESTAMP '2024-01-31 18:02:00')
            THEN 1 ELSE 2 END AS run_no
        FROM windowed)""",
    f"""
    SELECT company_name, window_start, window_end, {WINDOW_MEASURES}, sum(volume) AS total_volume, run_no
    FROM runs WHERE run_no = 2 OR broker_time < TIMESTAMP '2024-01-31 18:02:00' GROUP BY ALL""",
)

STREAM_VOLATILITY_ALERTS = build_query(
    MESSAGES_CTE,
    _WINDOWED_CTE,
    f"""
    baselines AS (
        SELECT company AS company_name, avg(volatility) AS baseline FROM (
            SELECT company, stddev_pop(high_price) AS volatility
            FROM tick_history WHERE tick_time < TIMESTAMP '2024-01-26'
            GROUP BY company, {WINDOW_START} HAVING count(high_price) >= 2)
        GROUP BY ALL)""",
    """
    SELECT company_name, window_start, volatility, tick_count, baseline, volatility / baseline AS ratio
    FROM closed JOIN baselines USING (company_name) WHERE baseline > 0 AND volatility > 3 * baseline""",
)

STREAM_FEED_SESSIONS = build_query(
    MESSAGES_CTE,
    """
    named AS (
        SELECT *, tick_time > lag(tick_time) OVER (PARTITION BY company_name ORDER BY tick_time) + INTERVAL 10 MINUTE
            AS starts
        FROM live_ticks WHERE company_name IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY company_name ORDER BY tick_time) AS session_no
        FROM named)""",
    """
    SELECT company_name, min(tick_time) AS first_time, max(tick_time) AS last_time, count(*) AS tick_count,
        sum(volume) AS total_volume
    FROM numbered GROUP BY company_name, session_no
    HAVING last_time + INTERVAL 15 MINUTE <= (SELECT max(tick_time) FROM named)""",
)

STREAM_DAILY_BARS = build_query(
    MESSAGES_CTE,
    f"SELECT company_name, tick_time::DATE AS trade_date, {OHLC}, count(*) AS tick_count FROM live_ticks GROUP BY ALL",
)

STREAM_ARCHIVE_TICKS = build_query(
    MESSAGES_CTE,
    f"""
    SELECT DISTINCT company_name, tick_time::DATE AS trade_date, tick_time, {MEASURES}
    FROM live_ticks WHERE company_name IS NOT NULL""",
)

STREAM_LANDING_FILES = build_query(
    LANDED_CTE,
    r"""
    SELECT file_path,
        CASE WHEN NOT regexp_full_match(file_path, '(history|online)/[^/]+/[^/]+\.csv') THEN 'ignored'
            WHEN count(good) = 0 THEN 'empty' WHEN bool_and(good) THEN 'loaded'
            WHEN bool_or(good) THEN 'partial' ELSE 'rejected' END AS status,
        count(*) FILTER (good) AS good_lines, count(*) FILTER (NOT good) AS bad_lines,
        min(tick_time) FILTER (good) AS first_time, max(tick_time) FILTER (good) AS last_time
    FROM tick_files LEFT JOIN data_lines USING (file_path) GROUP BY file_path""",
)

STREAM_MEDIA_AGGREGATES = build_query(
    *SCORED_MENTIONS_CTES,
    """
    SELECT company, feed_day, count(*) AS mention_count, avg(sentiment) AS mean_sentiment
    FROM pairs WHERE feed_day IS NOT NULL GROUP BY ALL""",
)

STREAM_TICKS_WITH_NEWS = build_query(
    MESSAGES_CTE,
    *SCORED_MENTIONS_CTES,
    """
    SELECT * FROM (
        SELECT company_name AS company, date_trunc('hour', broker_time) AS hour_start, count(*) AS tick_count,
            min(low_price) AS low_price, max(high_price) AS high_price
        FROM live_ticks GROUP BY ALL)
    JOIN (
        SELECT company, date_trunc('hour', fetched_at) AS hour_start, count(*) AS item_count,
            avg(sentiment) AS mean_sentiment
        FROM (SELECT company, sentiment, unnest(fetches) AS fetched_at FROM pairs) GROUP BY ALL
    ) USING (company, hour_start)""",
)

STREAM_ONLINE_LOADER = f"""
    SELECT *, CASE WHEN polled_at < TIMESTAMP '2024-01-24 21:00:00' THEN 1 ELSE 2 END AS run_no
    FROM ({LOAD_TICK_INCREMENT})"""

RUN_LIVE_CHAIN = build_query(
    f" live_ticks AS (SELECT company AS company_name, tick_time, {FINITE_MEASURES} FROM ({LOAD_TICK_INCREMENT}))",
    _WINDOWED_CTE,
    "SELECT * REPLACE (total_volume::DOUBLE AS total_volume) FROM closed",
)

# Expected output of `compact_closed_days`, excluding the `file_count` column.
LANDED_DAYS = build_query(
    LANDED_CTE,
    """
    SELECT trade_date, CASE WHEN trade_date < DATE '2024-01-29' THEN 'closed' ELSE 'open' END AS day_state,
        count(*) AS tick_count, count(DISTINCT company) AS company_count, sum(volume)::BIGINT AS total_volume
    FROM landed GROUP BY ALL""",
)
