"""DuckDB reference SQL defining the expected results of the price queries."""

from tickpress.queries.inputs_sql import (
    BARS_CTES,
    MEASURES,
    MESSAGES_CTE,
    OHLC,
    WINDOW_MEASURES,
    WINDOW_START,
    build_query,
)

DAILY_OHLC_BARS = build_query(*BARS_CTES, "SELECT * FROM bars")

FINANCIAL_DAILY_AGGREGATES = build_query(*BARS_CTES, "SELECT * FROM financial")

HOURLY_VOLUME_BARS = f"""
    SELECT company, date_trunc('hour', tick_time) AS bar_start, {OHLC},
        coalesce(sum(volume) FILTER (counts), 0)::BIGINT AS volume,
        sum(close_price * volume) FILTER (counts) / sum(volume) FILTER (counts) AS weighted_price
    FROM (
        SELECT *, (volume > 0 AND close_price > 0) IS TRUE AS traded, traded AND row_number() OVER (
            PARTITION BY company, tick_time ORDER BY traded DESC, volume DESC, close_price DESC) = 1 AS counts
        FROM tick_history WHERE company IS NOT NULL AND tick_time IS NOT NULL)
    GROUP BY ALL"""

SCREENED_DAILY_BARS = build_query(
    f"""
    sound AS (
        SELECT * FROM tick_history WHERE tick_time::DATE = trade_date AND low_price > 0 AND coalesce(volume, 0) >= 0
            AND open_price BETWEEN low_price AND high_price AND close_price BETWEEN low_price AND high_price),
    slots AS (SELECT company, trade_date, {WINDOW_START}, min(close_price) AS lowest FROM sound GROUP BY ALL),
    levels AS (SELECT company, trade_date, median(lowest) AS usual FROM slots GROUP BY ALL),
    screened AS (
        SELECT company, trade_date, {OHLC}, count(*) AS kept FROM sound JOIN levels USING (company, trade_date)
        WHERE high_price <= usual * 1.5 AND low_price * 1.5 >= usual GROUP BY ALL),
    days AS (
        SELECT company, trade_date, count(*) AS tick_count, max(high_price) - min(low_price) AS unscreened_range
        FROM tick_history WHERE company IS NOT NULL AND trade_date IS NOT NULL AND tick_time IS NOT NULL
        GROUP BY ALL)""",
    """
    SELECT company, trade_date, open_price, high_price, low_price, close_price, tick_count,
        tick_count - coalesce(kept, 0) AS rejected_count, unscreened_range
    FROM days LEFT JOIN screened USING (company, trade_date)""",
)

HISTORY_WINDOW_STATS = f"""
    SELECT company, {WINDOW_START} AS window_start, window_start + INTERVAL 5 MINUTE AS window_end,
        {WINDOW_MEASURES}, sum(volume)::BIGINT AS total_volume
    FROM tick_history WHERE tick_time IS NOT NULL GROUP BY company, window_start"""

SPLIT_ADJUSTED_RETURNS = build_query(
    *BARS_CTES,
    """
    days AS (
        SELECT company, trade_date, split_ratio, dividend, CASE WHEN close_price > 0 THEN close_price END AS price
        FROM bars JOIN (
            SELECT company, trade_date, coalesce(max(stock_splits) FILTER (stock_splits > 0), 1) AS split_ratio,
                coalesce(max(dividends) FILTER (dividends > 0), 0) AS dividend
            FROM tick_history WHERE tick_time IS NOT NULL GROUP BY ALL) USING (company, trade_date))""",
    """
    SELECT company, trade_date, split_ratio, dividend,
        price / coalesce((
            SELECT product(later.split_ratio) FROM days later
            WHERE later.company = days.company AND later.trade_date > days.trade_date), 1) AS adjusted_close,
        (price + dividend) * split_ratio / lag(price) OVER (PARTITION BY company ORDER BY trade_date) AS growth_factor
    FROM days""",
)

ROLLING_PRICE_STABILITY = build_query(
    *BARS_CTES,
    """
    SELECT company, trade_date, move_pct,
        CASE WHEN count(*) OVER recent = 5 THEN avg(move_pct) OVER recent END AS rolling_mean,
        CASE WHEN count(*) OVER recent = 5 THEN stddev_pop(move_pct) OVER recent END AS rolling_volatility
    FROM (SELECT *, 100 * close_open_difference / open_price AS move_pct FROM financial)
    WHERE company IS NOT NULL AND open_price > 0 AND close_price > 0
    WINDOW recent AS (PARTITION BY company ORDER BY trade_date ROWS 4 PRECEDING)""",
)

TICK_HISTORY_QUALITY = f"""
    SELECT company, trade_date, count(*) AS row_count,
        count(*) FILTER (tick_time IS NULL OR tick_time::DATE <> trade_date) AS bad_time,
        count(*) FILTER (open_price + high_price + low_price + close_price IS NULL) AS missing_price,
        count(*) FILTER (
            open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 OR volume < 0) AS bad_value,
        count(*) FILTER (low_price > open_price OR low_price > close_price OR low_price > high_price
            OR high_price < open_price OR high_price < close_price) AS bad_range,
        count(*) - count(DISTINCT (tick_time, {MEASURES})) AS repeated_rows,
        count(DISTINCT tick_time) FILTER (versions > 1) AS conflicting_times
    FROM (
        SELECT *, count(DISTINCT ({MEASURES})) OVER (PARTITION BY company, trade_date, tick_time) AS versions
        FROM tick_history)
    GROUP BY ALL"""

TICK_GAP_REPORT = """
    SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
    FROM (
        SELECT company, trade_date,
            lag(tick_time) OVER (PARTITION BY company, trade_date ORDER BY tick_time) AS gap_start, tick_time AS gap_end
        FROM tick_history WHERE company IS NOT NULL AND trade_date IS NOT NULL AND tick_time IS NOT NULL)
    WHERE gap_end > gap_start + INTERVAL 5 MINUTE"""

MISSING_TRADING_DAYS = build_query(
    *BARS_CTES,
    r"""
    listings AS (
        SELECT company, regexp_extract(company, '\.([^.]*)$', 1) AS exchange,
            min(trade_date) AS first_day, max(trade_date) AS last_day
        FROM bars WHERE company IS NOT NULL GROUP BY company),
    calendar AS (
        SELECT exchange, trade_date, count(*) AS peers_trading FROM bars JOIN listings USING (company) GROUP BY ALL),
    absences AS (
        FROM listings JOIN calendar USING (exchange) ANTI JOIN bars USING (company, trade_date)
        WHERE trade_date > first_day)""",
    """
    SELECT own.company, own.exchange, trade_date AS missing_date, peers_trading,
        greatest(
            count(*) FILTER (trade_date BETWEEN peer.first_day AND peer.last_day),
            count(*) FILTER (least(trade_date, own.last_day) BETWEEN peer.first_day AND peer.last_day)
        ) AS peers_listed,
        trade_date > own.last_day AS is_trailing
    FROM absences own JOIN listings peer ON peer.exchange = own.exchange AND peer.company <> own.company
    GROUP BY ALL HAVING peers_trading > peers_listed / 2""",
)

PARSE_TICK_MESSAGES = build_query(
    MESSAGES_CTE, "SELECT * EXCLUDE (broker_time, time_text) FROM decoded"
)

LATE_TICK_AUDIT = build_query(
    MESSAGES_CTE,
    f"""
    fronts AS (
        SELECT company_name, {WINDOW_START} + INTERVAL 5 MINUTE AS window_end,
            max(tick_time) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
        FROM live_ticks)""",
    """
    SELECT company_name, delay_minutes, count(*) AS tick_count,
        count(*) FILTER (window_end <= front - to_minutes(delay_minutes)) AS late_count,
        count(DISTINCT window_end) FILTER (window_end <= front - to_minutes(delay_minutes)) AS late_windows
    FROM (SELECT *, unnest([1, 5, 15, 60]) AS delay_minutes FROM fronts) GROUP BY ALL""",
)

RECONCILE_STREAM_WITH_HISTORY = build_query(
    MESSAGES_CTE,
    """
    streamed AS (
        SELECT company_name AS company, tick_time, max(close_price) AS live_close, true AS is_live
        FROM live_ticks WHERE company_name IS NOT NULL GROUP BY ALL),
    kept AS (
        SELECT company, tick_time, max(close_price) AS kept_close, true AS is_kept FROM tick_history
        WHERE company IS NOT NULL AND tick_time::DATE IN (SELECT tick_time::DATE FROM streamed) GROUP BY ALL)""",
    """
    SELECT company, tick_time::DATE AS tick_day,
        count(*) FILTER (is_live AND is_kept AND live_close IS NOT DISTINCT FROM kept_close) AS agreeing,
        count(*) FILTER (is_live AND is_kept AND live_close IS DISTINCT FROM kept_close) AS differing,
        count(*) FILTER (is_kept IS NULL) AS stream_only, count(*) FILTER (is_live IS NULL) AS history_only
    FROM streamed FULL JOIN kept USING (company, tick_time) GROUP BY ALL""",
)
