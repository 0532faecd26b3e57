"""DuckDB reference SQL for the article queries."""

from tickpress.queries.inputs_sql import (
    ARTICLES_CTE,
    MENTIONS_CTES,
    PUBLISHED_CTE,
    SCORED_CTES,
    strip_html_sql,
    build_query,
)

_ENRICHED_CTE = """
    enriched AS (
        SELECT scored.*, coalesce(aliases, []) AS aliases FROM scored LEFT JOIN (
            SELECT article_no, list(company_alias ORDER BY company_alias) AS aliases FROM matches GROUP BY ALL
        ) USING (article_no))"""

_CHANNELS_CTE = r"""
    feeds AS (
        SELECT fields[1] AS url, fields[2] AS channel_code
        FROM (SELECT line_no, regexp_extract_all(line_text, '[^ \t\r\n]+') AS fields FROM feed_lines)
        WHERE len(fields) = 2 QUALIFY row_number() OVER (PARTITION BY url ORDER BY line_no) = 1),
    channels AS (
        SELECT channel_code, count(*) AS feed_count, string_agg(url, ' ' ORDER BY url) AS feed_urls
        FROM feeds GROUP BY ALL)"""

CLEAN_ARTICLE_TEXT = build_query(
    ARTICLES_CTE,
    "SELECT link, channel_code, feed_day, description AS clean_text, copies FROM articles",
)

ARTICLE_SENTIMENT = build_query(
    *SCORED_CTES,
    "SELECT link, channel_code, feed_day, word_count, scored_count, sentiment FROM scored",
)

ARTICLE_MENTIONS = build_query(
    *MENTIONS_CTES,
    "SELECT company, company_alias, title, link, channel_code, feed_day FROM mentions JOIN articles USING (article_no)",
)

ARTICLE_PUBLISH_TIMES = build_query(
    PUBLISHED_CTE,
    """
    SELECT link, rss_items.pub_date, published_at, min(fetched_at) AS first_fetched_at,
        floor((epoch_us(first_fetched_at) - epoch_us(published_at)) / 1e6)::BIGINT AS delay_seconds
    FROM rss_items LEFT JOIN published USING (pub_date) GROUP BY link, rss_items.pub_date, published_at""",
)

APPROX_UNSCORED_WORDS = build_query(
    *SCORED_CTES,
    """
    SELECT word, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS total_words
    FROM words ANTI JOIN sentiment_lexicon USING (word) GROUP BY word QUALIFY approx_count * 1000 >= total_words""",
)

ENRICH_ARTICLES = build_query(
    *SCORED_CTES,
    *MENTIONS_CTES,
    _ENRICHED_CTE,
    """
    SELECT title, link, description, pub_date, sentiment, array_to_string(aliases, ',') AS mentioned,
        feed_day, channel_code
    FROM enriched""",
)

ENRICH_ARTICLES_FOR_DAY = build_query(
    *SCORED_CTES,
    *MENTIONS_CTES,
    _ENRICHED_CTE,
    """
    SELECT feed_day, channel_code, count(*) AS article_count, sum(len(aliases))::BIGINT AS mention_total,
        avg(sentiment) AS mean_sentiment
    FROM enriched WHERE feed_day = DATE '2024-02-02' OR first_fetched_at < TIMESTAMP '2024-02-02 12:00:00'
    GROUP BY ALL""",
)

REFLAG_AFTER_DICTIONARY_CHANGE = build_query(
    *MENTIONS_CTES,
    """
    SELECT company_alias, 'is_' || company_alias || '_mentioned' AS flag_column,
        CASE WHEN company_alias IN (SELECT company_alias FROM company_aliases) THEN 'kept' ELSE 'added' END AS outcome,
        count(article_no) AS flagged_count, (SELECT count(*) FROM articles) - count(article_no) AS unflagged_count
    FROM company_patterns LEFT JOIN matches USING (company_alias) GROUP BY company_alias""",
)

UPSERT_LATEST_ARTICLES = """
    SELECT link, title, description, pub_date, channel_code, feed_day,
        min(fetched_at) OVER (PARTITION BY link) AS first_fetched_at, fetched_at AS last_fetched_at
    FROM rss_items WHERE link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY fetched_at DESC, description DESC NULLS LAST,
        title DESC NULLS LAST, pub_date DESC NULLS LAST, channel_code DESC NULLS LAST, feed_day DESC NULLS LAST) = 1"""

VALIDATE_COMPANY_DICTIONARY = build_query(
    *MENTIONS_CTES,
    """
    SELECT 'bad_alias' AS problem, company_alias AS subject
    FROM (SELECT company_alias FROM company_aliases UNION SELECT company_alias FROM company_patterns)
    WHERE NOT regexp_full_match(company_alias, '[A-Za-z0-9_]+')
    UNION SELECT 'alias_without_pattern', company_alias
        FROM company_aliases ANTI JOIN company_patterns USING (company_alias)
    UNION SELECT 'pattern_without_ticker', company_alias
        FROM company_patterns ANTI JOIN company_aliases USING (company_alias)
    UNION SELECT 'shared_alias', company_alias FROM company_aliases GROUP BY company_alias HAVING count(*) > 1
    UNION SELECT 'ticker_without_alias', company
        FROM tick_history ANTI JOIN company_aliases ON company = ticker WHERE company IS NOT NULL
    UNION SELECT 'ticker_without_prices', ticker FROM company_aliases ANTI JOIN tick_history ON company = ticker
    UNION SELECT 'never_mentioned', company_alias FROM company_patterns ANTI JOIN matches USING (company_alias)""",
)

MENTION_RULE_AUDIT = build_query(
    ARTICLES_CTE,
    rf"""
    titled AS MATERIALIZED (SELECT description, {strip_html_sql("title")} AS title FROM articles),
    tests AS (
        SELECT company_alias, regexp_matches(description, name_pattern, 'i') IS TRUE AS in_text,
            CASE WHEN in_text THEN regexp_matches(
                description, '(^|[^\pL\p{{Nd}}_])(?i:' || name_pattern || ')([^\pL\p{{Nd}}_]|$)') END AS as_word,
            regexp_matches(title, name_pattern, 'i') AS in_title
        FROM company_patterns LEFT JOIN titled ON true)""",
    """
    SELECT company_alias, count(*) FILTER (in_text) AS substring_count, count(*) FILTER (as_word) AS whole_word_count,
        count(*) FILTER (in_title AND NOT in_text) AS title_only_count
    FROM tests GROUP BY ALL""",
)

CHANNEL_DIMENSION = build_query(_CHANNELS_CTE, "SELECT * FROM channels")

CHANNEL_ACTIVITY_REPORT = build_query(
    _CHANNELS_CTE,
    """
    SELECT channel_code, coalesce(max(channels.feed_count), 0) AS feed_count, count(fetched_at) AS item_count,
        count(DISTINCT (title, link, description, pub_date, feed_day)) FILTER (fetched_at IS NOT NULL) AS article_count,
        count(DISTINCT feed_day) AS active_days, max(fetched_at) AS last_fetched_at,
        CASE WHEN item_count = 0 THEN 'silent' WHEN max(feed_urls) IS NULL THEN 'unlisted' ELSE 'active' END AS status
    FROM channels FULL JOIN rss_items USING (channel_code) GROUP BY channel_code""",
)
