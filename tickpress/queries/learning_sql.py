"""DuckDB reference SQL for the model queries that have a closed-form solution."""

from tickpress.queries.inputs_sql import ANALYSIS_CTES, build_query

# Partials the mention count out of both price change and sentiment, then regresses the residuals (Frisch-Waugh-Lovell).
FIT_PRICE_MOVE_MODEL = build_query(
    *ANALYSIS_CTES,
    """
    days AS (
        SELECT company, close_open_difference AS y, mean_sentiment AS s, mention_count::DOUBLE AS m
        FROM analysis WHERE close_open_difference IS NOT NULL),
    rests AS (
        SELECT *, y - regr_intercept(y, m) OVER own - regr_slope(y, m) OVER own * m AS y_rest,
            s - regr_intercept(s, m) OVER own - regr_slope(s, m) OVER own * m AS s_rest
        FROM days WINDOW own AS (PARTITION BY company)
        QUALIFY count(*) OVER own >= 5 AND min(s) OVER own < max(s) OVER own AND min(m) OVER own < max(m) OVER own
            AND pow(corr(s, m) OVER own, 2) <= 0.999999),
    fits AS (
        SELECT company, regr_slope(y_rest, s_rest) AS sentiment_effect,
            regr_slope(y, m) - sentiment_effect * regr_slope(s, m) AS mention_effect,
            avg(y) - sentiment_effect * avg(s) - mention_effect * avg(m) AS intercept
        FROM rests GROUP BY company)""",
    """
    SELECT company, count(*) AS day_count, intercept, sentiment_effect, mention_effect,
        1 - avg(pow(y - intercept - sentiment_effect * s - mention_effect * m, 2)) / nullif(var_pop(y), 0) AS r_squared
    FROM days LEFT JOIN fits USING (company) GROUP BY ALL""",
)
