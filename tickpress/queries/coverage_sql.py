"""DuckDB reference SQL for the coverage queries."""

from tickpress.queries.inputs_sql import (
    ARTICLES_CTE,
    MENTIONS_CTES,
    SCORED_MENTIONS_CTES,
    SCORED_CTES,
    build_query,
)

_STORY_TEXT_EXPR = r"trim(regexp_replace(description, '[ \t\r\n]+', ' ', 'g'), ' ')"

_CO_MENTIONS_CTE = """
    totals AS (SELECT company_alias, count(*) AS total FROM matches GROUP BY ALL),
    together AS (
        SELECT a.company_alias AS alias_a, b.company_alias AS alias_b, count(*) AS shared_count,
            count(*) / (max(a.total) + max(b.total) - count(*)) AS overlap, avg(sentiment) AS mean_sentiment
        FROM (FROM matches JOIN totals USING (company_alias)) a
        JOIN (FROM matches JOIN totals USING (company_alias)) b USING (article_no) JOIN scored USING (article_no)
        WHERE a.company_alias <> b.company_alias GROUP BY ALL)"""

CHANNEL_COMPANY_TONE = build_query(
    *SCORED_MENTIONS_CTES,
    """
    SELECT *,
        mention_count / (SELECT count(*) FROM articles WHERE channel_code IS NOT DISTINCT FROM own.channel_code)
            AS coverage_share,
        (SELECT avg(sentiment) FROM pairs
            WHERE company = own.company AND channel_code IS DISTINCT FROM own.channel_code)
            AS others_sentiment
    FROM (SELECT channel_code, company, count(*) AS mention_count, avg(sentiment) AS mean_sentiment
        FROM pairs GROUP BY ALL) own""",
)

MENTION_SPIKES = build_query(
    *SCORED_MENTIONS_CTES,
    """
    days AS (
        SELECT *, (SELECT count(*) FROM pairs WHERE company = own.company AND own.feed_day - feed_day BETWEEN 1 AND 7)
            AS week_before
        FROM (SELECT company, feed_day, count(*) AS mention_count, avg(sentiment) AS mean_sentiment
            FROM pairs GROUP BY ALL) own)""",
    """
    SELECT company, feed_day, mention_count, week_before / 7 AS baseline, mean_sentiment FROM days
    WHERE feed_day >= (SELECT min(feed_day) + 7 FROM rss_items) AND mention_count >= 3
        AND mention_count > 2 * baseline""",
)

SMOOTHED_SENTIMENT_INDEX = build_query(
    *SCORED_MENTIONS_CTES,
    """
    SELECT company, feed_day, sum(weight) AS attention, sum(weight * sentiment) / sum(weight) AS sentiment_index
    FROM (
        SELECT days.*, sentiment, pow(0.5, (days.feed_day - pairs.feed_day) / 3) AS weight
        FROM (SELECT DISTINCT company, feed_day FROM pairs) days
        JOIN pairs ON pairs.company = days.company AND pairs.feed_day <= days.feed_day)
    GROUP BY ALL""",
)

SENTIMENT_WORD_DRIVERS = build_query(
    *SCORED_MENTIONS_CTES,
    """
    SELECT company, row_number() OVER (PARTITION BY company ORDER BY abs(contribution) DESC, word)::INTEGER AS rank_no,
        word, occurrences, article_count, contribution
    FROM (
        SELECT company, word, count(*) AS occurrences, count(DISTINCT article_no) AS article_count,
            count(*) * max(polarity) AS contribution
        FROM mentions JOIN words USING (article_no) JOIN sentiment_lexicon USING (word)
        WHERE polarity <> 0 GROUP BY ALL)
    QUALIFY rank_no <= 10""",
)

COMPANY_CO_MENTIONS = build_query(
    *SCORED_CTES,
    *MENTIONS_CTES,
    _CO_MENTIONS_CTE,
    "SELECT * FROM together WHERE alias_a < alias_b",
)

COMPANY_NEWS_GROUPS = build_query(
    *SCORED_CTES,
    *MENTIONS_CTES,
    _CO_MENTIONS_CTE,
    """
    closest AS MATERIALIZED (
        SELECT company_alias, first(alias_b ORDER BY overlap DESC, alias_b) AS closest_alias
        FROM company_patterns LEFT JOIN together ON alias_a = company_alias GROUP BY ALL),
    links AS (SELECT company_alias AS member, closest_alias AS other FROM closest
        UNION SELECT closest_alias, company_alias FROM closest),
    reached AS (
        SELECT company_alias, company_alias AS member FROM closest
        UNION SELECT company_alias, other FROM reached JOIN links USING (member) WHERE other IS NOT NULL)""",
    """
    SELECT company_alias, closest_alias, min(member) AS group_alias, count(*) AS group_size
    FROM closest JOIN reached USING (company_alias) GROUP BY ALL""",
)

UNIQUE_STORY_AGGREGATES = build_query(
    *SCORED_MENTIONS_CTES,
    f"""
    stories AS (
        SELECT company, {_STORY_TEXT_EXPR} AS story, min(feed_day) AS feed_day, max(sentiment) AS sentiment
        FROM pairs GROUP BY ALL)""",
    """
    SELECT company, feed_day, mention_count, count(story) AS new_story_count, avg(sentiment) AS new_story_sentiment
    FROM (SELECT company, feed_day, count(*) AS mention_count FROM pairs WHERE feed_day IS NOT NULL GROUP BY ALL)
    LEFT JOIN stories USING (company, feed_day) GROUP BY ALL""",
)

# Finds connected components by propagating each story's minimum link until convergence.
TRACE_STORY_SPREAD = build_query(
    ARTICLES_CTE,
    f"""
    texts AS MATERIALIZED (
        SELECT DISTINCT link, md5(nullif({_STORY_TEXT_EXPR}, '')) AS text FROM articles WHERE link IS NOT NULL),
    links AS MATERIALIZED (
        SELECT link, hub FROM texts JOIN (SELECT text, min(link) AS hub FROM texts GROUP BY ALL) USING (text)),
    reached AS (
        SELECT link, link AS story FROM texts
        UNION SELECT hub, story FROM reached JOIN (FROM links UNION SELECT hub, link FROM links) USING (link)
        WHERE story < hub),
    members AS MATERIALIZED (SELECT link, min(story) AS story FROM reached GROUP BY ALL)""",
    """
    SELECT * EXCLUDE (story) FROM members JOIN (
        SELECT story, first(link ORDER BY articles.first_fetched_at, link) AS origin_link,
            min(first_fetched_at) AS first_fetched_at, count(DISTINCT link) AS link_count,
            count(DISTINCT channel_code) AS channel_count
        FROM articles JOIN members USING (link) GROUP BY ALL) USING (story)""",
)
