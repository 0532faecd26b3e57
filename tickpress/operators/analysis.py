"""Reports on the analysis table, which has one row per tracked company and trading day.

Window partitions stay small regardless of tick and article volume: a company partition has one row
per day, and a date partition has one row per company dictionary entry.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpress.functions.stats import pearson
from tickpress.operators.bars import BAR_KEY, compute_percent_moves

# The x and y columns of each scatter view.
SCATTER_VIEWS = {
    "mentions_vs_range": ("mention_count", "high_min_difference"),
    "sentiment_vs_move": ("mean_sentiment", "close_open_difference"),
}

_MOVE_COLUMN = "close_open_difference"


def rank_by_mentions(analysis: DataFrame) -> DataFrame:
    """Rank each day's companies by ascending mention count, for display in a bar chart."""
    rank = F.row_number().over(
        Window.partitionBy("trade_date").orderBy("mention_count", "company")
    )
    return analysis.select(
        "trade_date",
        "company",
        "mention_count",
        "mean_sentiment",
        rank.alias("rank_no"),
    )


def get_top_mentioned(analysis: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each day's `top_n` most mentioned companies, with their share of that day's total mentions."""
    date_window = Window.partitionBy("trade_date")
    return analysis.select(
        "trade_date",
        F.row_number()
        .over(date_window.orderBy(F.desc("mention_count"), "company"))
        .alias("rank_no"),
        "company",
        "mention_count",
        (F.col("mention_count") / F.sum("mention_count").over(date_window)).alias(
            "mention_share"
        ),
        "mean_sentiment",
        _MOVE_COLUMN,
    ).filter(F.col("rank_no") <= top_n)


def scatter_points(analysis: DataFrame) -> DataFrame:
    """Return the points of every scatter view as `view_name`, `x` and `y`, with company and date."""
    points = (
        F.struct(
            F.lit(name).alias("view_name"),
            F.col(x).cast("double").alias("x"),
            F.col(y).alias("y"),
        )
        for name, (x, y) in SCATTER_VIEWS.items()
    )
    return analysis.select(*BAR_KEY, F.inline(F.array(*points))).dropna(
        subset=["x", "y"]
    )


def scatter_summary(points: DataFrame) -> DataFrame:
    """Return the point count, means and correlation of each scatter view, including empty views."""
    views = points.sparkSession.range(1).select(
        F.explode(F.lit(list(SCATTER_VIEWS))).alias("view_name")
    )
    return (
        points.unionByName(views, allowMissingColumns=True)
        .groupBy("view_name")
        .agg(
            F.count("x").alias("point_count"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
            pearson(F.col("x"), F.col("y")).alias("correlation"),
        )
    )


def sample_stratified(
    analysis: DataFrame, days_per_company: int = 10, seed: int = 0
) -> DataFrame:
    """Sample up to `days_per_company` days per company, with weights that sum to the company's total day count.

    Rows are ordered by a seeded hash of their key, so the sample does not depend on partitioning.
    """
    company_window = Window.partitionBy("company")
    sample_rank = F.row_number().over(
        company_window.orderBy(F.xxhash64(F.lit(seed), *BAR_KEY), "trade_date")
    )
    day_count = F.count("*").over(company_window)
    ranked = analysis.withColumns(
        {
            "draw": sample_rank,
            "weight": day_count / F.least(day_count, F.lit(days_per_company)),
        }
    )
    return ranked.filter(F.col("draw") <= days_per_company).select(
        *BAR_KEY,
        "mention_count",
        "mean_sentiment",
        _MOVE_COLUMN,
        "high_min_difference",
        "weight",
    )


def compute_box_plot_stats(analysis: DataFrame) -> DataFrame:
    """Compute box plot statistics for each company's daily move: quartiles, whiskers and outlier count."""
    inlier_move = F.when(F.isnull("side"), F.col(_MOVE_COLUMN))
    return (
        _with_outlier_fences(analysis)
        .groupBy("company")
        .agg(
            F.count("*").alias("day_count"),
            *(
                F.first(quartile).alias(quartile)
                for quartile in ("q1", "median_value", "q3")
            ),
            F.min(inlier_move).alias("whisker_low"),
            F.max(inlier_move).alias("whisker_high"),
            F.count("side").alias("outlier_count"),
        )
    )


def box_outliers(analysis: DataFrame) -> DataFrame:
    """Return the days on which a company's move falls outside its 1.5 * IQR fences."""
    outliers = _with_outlier_fences(analysis).filter(F.isnotnull("side"))
    return outliers.select(
        *BAR_KEY,
        _MOVE_COLUMN,
        "lower_fence",
        "upper_fence",
        "side",
        "mention_count",
        "mean_sentiment",
    )


def compare_volatility_by_coverage(spreads: DataFrame, media: DataFrame) -> DataFrame:
    """Compare each company's volatility on days with above-average mention counts against its other days."""
    days = spreads.join(media, BAR_KEY, "left").fillna(0, ["mention_count"])
    is_high_coverage = F.col("mention_count") > F.avg("mention_count").over(
        Window.partitionBy("company")
    )
    return (
        days.withColumn("day_kind", F.when(is_high_coverage, "busy").otherwise("quiet"))
        .groupBy("company", "day_kind")
        .agg(
            F.count("*").alias("day_count"),
            F.avg("mention_count").alias("mean_mentions"),
            F.avg("high_min_difference").alias("mean_range"),
            F.avg(F.abs(_MOVE_COLUMN)).alias("mean_abs_move"),
        )
    )


def compute_lead_lag_correlation(
    spreads: DataFrame, media: DataFrame, max_lag: int = 3
) -> DataFrame:
    """Correlate a company's daily sentiment with its move `lag_days` trading days later."""
    days = spreads.select(
        *BAR_KEY, _build_lagged_moves(_MOVE_COLUMN, max_lag).alias("moves")
    ).join(media, BAR_KEY)
    return (
        days.select("company", "mean_sentiment", F.inline("moves"))
        .groupBy("company", "lag_days")
        .agg(
            F.count("move").alias("pair_count"),
            pearson(F.col("mean_sentiment"), F.col("move"), min_points=3).alias(
                "correlation"
            ),
        )
    )


def compute_event_returns(
    spreads: DataFrame,
    events: DataFrame,
    max_lag: int = 3,
    neutral_threshold: float = 0.05,
) -> DataFrame:
    """Compute the mean excess return by event tone for each trading day within `max_lag` days of an event.

    An event is a company and trade date with a `mean_sentiment`. The excess return is the day's percentage
    move minus that day's median across all companies in `spreads`, which removes the market-wide move.
    """
    market_return = F.percentile("move_pct", 0.5).over(Window.partitionBy("trade_date"))
    excess_returns = compute_percent_moves(spreads).withColumn(
        "excess", F.col("move_pct") - market_return
    )
    # Round so that floating-point summation order cannot change the tone of an event at the threshold.
    sentiment = F.round("mean_sentiment", 9)
    tone = (
        F.when(F.abs(sentiment) <= neutral_threshold, "neutral")
        .when(sentiment > 0, "positive")
        .otherwise("negative")
    )
    return (
        excess_returns.select(
            *BAR_KEY, _build_lagged_moves("excess", max_lag).alias("moves")
        )
        .join(events, BAR_KEY)
        .select(tone.alias("tone"), F.inline("moves"))
        .groupBy("tone", "lag_days")
        .agg(
            F.count("move").alias("event_count"),
            F.avg("move").alias("mean_excess_pct"),
            F.try_divide(F.stddev_samp("move"), F.sqrt(F.count("move"))).alias(
                "standard_error"
            ),
        )
    )


def _build_lagged_moves(column: str, max_lag: int) -> Column:
    """Build an array of (`lag_days`, `move`) structs, where `move` is the company's `column` value `lag_days` rows later."""
    company_window = Window.partitionBy("company").orderBy("trade_date")
    moves = (
        F.struct(
            F.lit(lag).alias("lag_days"),
            F.lead(column, lag).over(company_window).alias("move"),
        )
        for lag in range(-max_lag, max_lag + 1)
    )
    return F.array(*moves)


def _with_outlier_fences(analysis: DataFrame) -> DataFrame:
    """Add each company's exact quartiles, IQR fences and the outlier `side`, dropping rows with a null move."""
    quartiles = F.percentile(_MOVE_COLUMN, [0.25, 0.5, 0.75]).over(
        Window.partitionBy("company")
    )
    days = analysis.filter(F.isnotnull(_MOVE_COLUMN)).withColumn("quartiles", quartiles)
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    lower = q1 - 1.5 * (q3 - q1)
    upper = q3 + 1.5 * (q3 - q1)
    side = F.when(F.col(_MOVE_COLUMN) < lower, "low").when(
        F.col(_MOVE_COLUMN) > upper, "high"
    )
    return days.withColumns(
        {
            "q1": q1,
            "median_value": median,
            "q3": q3,
            "lower_fence": lower,
            "upper_fence": upper,
            "side": side,
        }
    )
