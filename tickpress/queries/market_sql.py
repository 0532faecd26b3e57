"""DuckDB reference SQL defining the expected results of the market queries."""

from tickpress.queries.coverage_sql import MENTION_SPIKES
from tickpress.queries.inputs_sql import (
    ANALYSIS_CTES,
    ANALYSIS_FROM_BARS_CTE,
    BARS_CTES,
    BARS_FROM_HISTORY_CTE,
    LANDED_CTE,
    MENTIONS_CTES,
    MERGED_CTE,
    SCORED_MENTIONS_CTES,
    PUBLISHED_CTE,
    correlation,
    build_query,
)
from tickpress.queries.loading_sql import LAST_POLLS, build_poll_merge_cte

_IQR_FENCES_CTE = """
    fenced AS (
        SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
            close_open_difference BETWEEN lower_fence AND upper_fence AS inside
        FROM analysis JOIN (
            SELECT company, quantile_cont(close_open_difference, 0.25) AS q1,
                quantile_cont(close_open_difference, 0.5) AS median_value,
                quantile_cont(close_open_difference, 0.75) AS q3
            FROM analysis GROUP BY ALL) USING (company)
        WHERE close_open_difference IS NOT NULL)"""

JOIN_BARS_WITH_ARTICLES = build_query(
    *ANALYSIS_CTES,
    """
    SELECT company, trade_date, open_price, high_price, low_price, close_price,
        title, link, description, pub_date, sentiment, channel_code, feed_day AS rss_date
    FROM joined""",
)

MEDIA_DAILY_AGGREGATES = build_query(*ANALYSIS_CTES, "SELECT * FROM media")

MEDIA_MARKET_ANALYSIS = build_query(*ANALYSIS_CTES, "SELECT * FROM analysis")

REFRESH_MEDIA_AGGREGATES = build_query(
    *ANALYSIS_CTES,
    """
    SELECT * FROM media JOIN (
        SELECT company, trade_date, count(*) FILTER (first_fetched_at < TIMESTAMP '2024-01-24') AS previous_count
        FROM joined GROUP BY ALL) USING (company, trade_date)""",
)

REBUILD_ALL_TABLES = build_query(
    LANDED_CTE,
    MERGED_CTE,
    " history AS (FROM merged)",
    BARS_FROM_HISTORY_CTE,
    *SCORED_MENTIONS_CTES,
    ANALYSIS_FROM_BARS_CTE,
    "SELECT * FROM analysis",
)

FOLLOW_NEW_TICKERS = build_query(
    f"""
    downloads AS (
        FROM ({LAST_POLLS}) ANTI JOIN load_marks USING (company) SEMI JOIN company_aliases ON ticker = company)""",
    build_poll_merge_cte("FROM downloads"),
    " history AS (FROM merged)",
    BARS_FROM_HISTORY_CTE,
    *SCORED_MENTIONS_CTES,
    ANALYSIS_FROM_BARS_CTE,
    """
    SELECT ticker, CASE WHEN marks.company IS NULL THEN 'added' ELSE 'kept' END AS outcome,
        coalesce(marks.last_time, (SELECT max(tick_time)::VARCHAR FROM downloads WHERE company = ticker),
            '1000-01-01 00:00:00') AS last_time,
        (SELECT count(*) FROM mentions WHERE company = ticker) AS flagged_count,
        (SELECT count(*) FROM financial WHERE company = ticker) AS bar_days,
        (SELECT avg(high_min_difference) FROM financial WHERE company = ticker) AS mean_range,
        (SELECT coalesce(sum(mention_count), 0)::BIGINT FROM media WHERE company = ticker) AS mention_count
    FROM company_aliases LEFT JOIN load_marks marks ON marks.company = ticker""",
)

BACKTEST_SENTIMENT_SIGNAL = build_query(
    *ANALYSIS_CTES,
    """
    signals AS (
        SELECT company, trade_date AS signal_date, sign(round(avg(sentiment), 9)) AS side
        FROM joined WHERE first_fetched_at::DATE <= feed_day GROUP BY ALL),
    days AS (
        SELECT trade_date, count(*) FILTER (side = 1) AS long_count, count(*) FILTER (side = -1) AS short_count,
            avg(side * close_open_difference / open_price) AS strategy_return,
            avg(close_open_difference / open_price) AS benchmark_return
        FROM signals JOIN financial USING (company)
        WHERE side <> 0 AND open_price > 0 AND close_price > 0 AND trade_date = (
            SELECT min(trade_date) FROM financial WHERE company = signals.company AND trade_date > signal_date)
        GROUP BY ALL),
    grown AS (
        SELECT *, product(1 + strategy_return) OVER (ORDER BY trade_date) AS strategy_value,
            product(1 + benchmark_return) OVER (ORDER BY trade_date) AS benchmark_value
        FROM days)""",
    "SELECT *, greatest(1, max(strategy_value) OVER (ORDER BY trade_date)) AS peak_value FROM grown",
)

MENTION_RANKING_FOR_DAY = build_query(
    *ANALYSIS_CTES,
    """
    SELECT company, mention_count, mean_sentiment,
        row_number() OVER (ORDER BY mention_count, company)::INTEGER AS rank_no
    FROM analysis WHERE trade_date = DATE '2024-01-09'""",
)

TOP_MENTIONED_PER_DAY = build_query(
    *ANALYSIS_CTES,
    """
    SELECT trade_date,
        row_number() OVER (PARTITION BY trade_date ORDER BY mention_count DESC, company)::INTEGER AS rank_no,
        company, mention_count, mention_count / sum(mention_count) OVER (PARTITION BY trade_date) AS mention_share,
        mean_sentiment, close_open_difference
    FROM analysis QUALIFY rank_no <= 3""",
)

MEDIA_PRICE_CORRELATION = build_query(
    *ANALYSIS_CTES,
    f"""
    SELECT 'mentions_vs_range' AS view_name, count(*) AS point_count, avg(mention_count) AS mean_x,
        avg(high_min_difference) AS mean_y, {correlation("mention_count", "high_min_difference")} AS correlation
    FROM analysis WHERE high_min_difference IS NOT NULL
    UNION ALL
    SELECT 'sentiment_vs_move', count(*), avg(mean_sentiment), avg(close_open_difference),
        {correlation("mean_sentiment", "close_open_difference")}
    FROM analysis WHERE close_open_difference IS NOT NULL""",
)

PRICE_STABILITY_BOX_SUMMARY = build_query(
    *ANALYSIS_CTES,
    _IQR_FENCES_CTE,
    """
    SELECT company, count(*) AS day_count, q1, median_value, q3,
        min(close_open_difference) FILTER (inside) AS whisker_low,
        max(close_open_difference) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
    FROM fenced GROUP BY ALL""",
)

PRICE_BOX_OUTLIERS = build_query(
    *ANALYSIS_CTES,
    _IQR_FENCES_CTE,
    """
    SELECT company, trade_date, close_open_difference, lower_fence, upper_fence,
        CASE WHEN close_open_difference < lower_fence THEN 'low' ELSE 'high' END AS side, mention_count, mean_sentiment
    FROM fenced WHERE NOT inside""",
)

BUSY_VERSUS_QUIET_NEWS_DAYS = build_query(
    *ANALYSIS_CTES,
    """
    days AS (
        SELECT financial.*, coalesce(mention_count, 0) AS mentions
        FROM financial LEFT JOIN media USING (company, trade_date)
        WHERE company IN (SELECT ticker FROM company_aliases))""",
    """
    SELECT company, CASE WHEN mentions > usual THEN 'busy' ELSE 'quiet' END AS day_kind, count(*) AS day_count,
        avg(mentions) AS mean_mentions, avg(high_min_difference) AS mean_range,
        avg(abs(close_open_difference)) AS mean_abs_move
    FROM days JOIN (SELECT company, avg(mentions) AS usual FROM days GROUP BY ALL) USING (company) GROUP BY ALL""",
)

SENTIMENT_LEAD_LAG = build_query(
    *ANALYSIS_CTES,
    """
    numbered AS (SELECT *, row_number() OVER (PARTITION BY company ORDER BY trade_date) AS bar_no FROM financial),
    lagged AS (
        SELECT company, mean_sentiment, bar_no, unnest([-3, -2, -1, 0, 1, 2, 3]) AS lag_days
        FROM media JOIN numbered USING (company, trade_date)),
    points AS (
        SELECT lagged.company, lag_days, close_open_difference AS y,
            CASE WHEN y IS NOT NULL THEN mean_sentiment END AS x
        FROM lagged
        LEFT JOIN numbered ON numbered.company = lagged.company AND numbered.bar_no = lagged.bar_no + lag_days)""",
    f"""
    SELECT company, lag_days, count(y) AS pair_count, {correlation("x", "y", 3)} AS correlation
    FROM points GROUP BY ALL""",
)

NEXT_SESSION_MEDIA = build_query(
    *BARS_CTES,
    *SCORED_MENTIONS_CTES,
    """
    assigned AS (
        SELECT *,
            (SELECT min(trade_date) FROM bars WHERE company = pairs.company AND trade_date >= feed_day) AS trade_date
        FROM pairs)""",
    """
    SELECT company, trade_date, count(*) AS mention_count, count(*) FILTER (feed_day < trade_date) AS carried_count,
        avg(sentiment) AS mean_sentiment, close_price - open_price AS close_open_difference
    FROM assigned JOIN bars USING (company, trade_date) GROUP BY ALL""",
)

MENTION_SPIKE_RETURNS = build_query(
    *BARS_CTES,
    f"""
    spike_days AS (
        SELECT bars.company, trade_date, round(weighted_avg(mean_sentiment, mention_count), 9) AS sentiment
        FROM ({MENTION_SPIKES}) spikes ASOF JOIN bars ON spikes.company = bars.company AND feed_day <= trade_date
        GROUP BY ALL),
    moves AS (
        SELECT company, trade_date, move - median(move) OVER (PARTITION BY trade_date) AS excess,
            row_number() OVER (PARTITION BY company ORDER BY trade_date) AS bar_no
        FROM (SELECT *, 100 * (close_price - open_price) / open_price AS move FROM bars)
        WHERE open_price > 0 AND close_price > 0 AND company IN (SELECT ticker FROM company_aliases)),
    wanted AS (
        SELECT company, bar_no, unnest([-3, -2, -1, 0, 1, 2, 3]) AS lag_days,
            CASE WHEN sentiment > 0.05 THEN 'positive' WHEN sentiment < -0.05 THEN 'negative' ELSE 'neutral' END AS tone
        FROM spike_days JOIN moves USING (company, trade_date))""",
    """
    SELECT tone, lag_days, count(excess) AS event_count, avg(excess) AS mean_excess_pct,
        stddev_samp(excess) / sqrt(count(excess)) AS standard_error
    FROM wanted LEFT JOIN moves ON moves.company = wanted.company AND moves.bar_no = wanted.bar_no + lag_days
    GROUP BY ALL""",
)

ARTICLE_PRICE_REACTION = build_query(
    *SCORED_MENTIONS_CTES,
    PUBLISHED_CTE,
    """
    moments AS (
        SELECT company, published_at, count(*) AS article_count, avg(sentiment) AS mean_sentiment,
            published_at + INTERVAL 1 HOUR AS t
        FROM pairs JOIN published USING (pub_date) WHERE published_at IS NOT NULL GROUP BY ALL)""",
    """
    SELECT *, price_after - price_before AS price_change FROM (
        SELECT moments.company, published_at, article_count, mean_sentiment,
            first(close_price ORDER BY tick_time DESC, close_price DESC) FILTER (tick_time <= t) AS price_before,
            first(close_price ORDER BY tick_time DESC, close_price DESC) FILTER (tick_time > t) AS price_after
        FROM moments LEFT JOIN tick_history ON tick_history.company = moments.company AND close_price > 0
            AND tick_time > t - INTERVAL 30 MINUTE AND tick_time <= t + INTERVAL 30 MINUTE
        GROUP BY ALL)""",
)

PRICE_MOVE_CORRELATION_PAIRS = build_query(
    *BARS_CTES,
    *MENTIONS_CTES,
    """
    moves AS (
        SELECT company, trade_date, close_open_difference / open_price AS move FROM financial
        WHERE open_price > 0 AND close_price > 0 AND company IN (SELECT ticker FROM company_aliases))""",
    f"""
    SELECT *, (
        SELECT count(*) FROM mentions a JOIN mentions b USING (article_no)
        WHERE a.company = company_a AND b.company = company_b) AS shared_articles
    FROM (
        SELECT a.company AS company_a, b.company AS company_b, count(*) AS day_count,
            {correlation("a.move", "b.move")} AS correlation
        FROM moves a JOIN moves b USING (trade_date) WHERE a.company < b.company GROUP BY ALL HAVING day_count >= 5)""",
)
