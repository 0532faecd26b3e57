"""Linear regressions of the daily price move on media metrics, computed from Spark aggregates."""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickpress.functions.expressions import nested_literal
from tickpress.functions.stats import has_distinct_values
from tickpress.session import materialize

# Above this squared correlation, the two predictors are treated as collinear.
_COLLINEARITY_THRESHOLD = 0.999999
# Each pass tries every step size in every search direction. Damping interpolates the direction
# between a Newton step and an iteratively reweighted least squares (IRLS) step.
_STEP_SIZES = (0.25, 0.5, 1, 2, 8)
_DAMPING_FACTORS = (1e-12, 1e-4, 1e-2, 1)
_MAX_PASSES = 200


def fit_company_regressions(analysis: DataFrame, min_days: int = 5) -> DataFrame:
    """Fit a least-squares regression of the daily move on mean sentiment and mention count for each company.

    The normal equations are solved in a single aggregation. The coefficients are null if there are
    fewer than `min_days` days, or if the predictors are constant or collinear.
    """
    move, sentiment, mentions = map(
        F.col, ("close_open_difference", "mean_sentiment", "mention_count")
    )
    covariance = F.covar_pop(sentiment, mentions)
    variance_product = F.var_pop(sentiment) * F.var_pop(mentions)
    is_solvable = (
        (F.count("*") >= min_days)
        & has_distinct_values(sentiment)
        & has_distinct_values(mentions)
        & (covariance**2 <= _COLLINEARITY_THRESHOLD * variance_product)
    )

    def solve_coefficient(predictor: Column, other_predictor: Column) -> Column:
        numerator = (
            F.covar_pop(predictor, move) * F.var_pop(other_predictor)
            - F.covar_pop(other_predictor, move) * covariance
        )
        return F.when(
            is_solvable, F.try_divide(numerator, variance_product - covariance**2)
        )

    sentiment_coef = solve_coefficient(sentiment, mentions)
    mention_coef = solve_coefficient(mentions, sentiment)
    explained_variance = sentiment_coef * F.covar_pop(
        sentiment, move
    ) + mention_coef * F.covar_pop(mentions, move)
    return (
        analysis.filter(move.isNotNull())
        .groupBy("company")
        .agg(
            F.count("*").alias("day_count"),
            (
                F.avg(move)
                - sentiment_coef * F.avg(sentiment)
                - mention_coef * F.avg(mentions)
            ).alias("intercept"),
            sentiment_coef.alias("sentiment_effect"),
            mention_coef.alias("mention_effect"),
            F.when(
                has_distinct_values(move),
                F.try_divide(explained_variance, F.var_pop(move)),
            ).alias("r_squared"),
        )
    )


def fit_huber_regression(points: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Fit a line to the `x` and `y` columns by minimizing the Huber loss, and return it as one row.

    Residuals beyond `threshold` are penalized linearly, so a few outliers cannot dominate. Spark ML's
    Huber regression also estimates a scale parameter, so it solves a different problem. Here each pass
    over the data evaluates several candidate lines at once, then takes damped Newton steps from the best
    one to generate the next candidates. The loss is piecewise quadratic, so this converges in a few passes.
    """
    points = materialize(points.select("x", "y").dropna())
    x, y = F.col("x"), F.col("y")
    point_count, mean_x, stddev_x, mean_y, slope = points.agg(
        F.count("*"),
        F.avg(x),
        F.when(has_distinct_values(x), F.stddev_pop(x)),
        F.avg(y),
        F.regr_slope(y, x),
    ).first()
    fit = dict.fromkeys(["intercept", "slope", "mean_loss"])
    if stddev_x:
        standardized = points.withColumn("x", (x - mean_x) / stddev_x)
        best = _minimize_huber_loss(standardized, [mean_y, slope * stddev_x], threshold)
        slope = best.line[1] / stddev_x
        fit = {
            "intercept": best.line[0] - slope * mean_x,
            "slope": slope,
            "mean_loss": best.loss,
        }
    fit_columns = (
        F.lit(value).cast("double").alias(name) for name, value in fit.items()
    )
    return points.sparkSession.range(1).select(
        F.lit(point_count).cast("bigint").alias("point_count"), *fit_columns
    )


def _minimize_huber_loss(
    points: DataFrame, initial_line: list[float], threshold: float
) -> Row:
    best = _select_best_line(points, [initial_line], threshold)
    for _ in range(_MAX_PASSES):
        if np.abs(best.pull).max() <= 1e-11 * threshold:
            return best
        inlier_curvature, outlier_curvature = np.reshape(
            best.inside, (2, 2)
        ), np.reshape(best.outside, (2, 2))
        directions = [
            np.linalg.lstsq(inlier_curvature + damping * outlier_curvature, best.pull)[
                0
            ]
            for damping in _DAMPING_FACTORS
        ]
        lines = [
            (best.line + step * direction).tolist()
            for direction in directions
            for step in _STEP_SIZES
        ]
        candidate = _select_best_line(points, lines, threshold)
        if candidate.loss >= best.loss:
            return best
        best = candidate
    raise ArithmeticError(f"The Huber fit did not converge in {_MAX_PASSES} passes.")


def _select_best_line(
    points: DataFrame, lines: list[list[float]], threshold: float
) -> Row:
    """Return the candidate line with the lowest mean loss.

    The row includes the negative gradient (`pull`) and the flattened 2x2 curvature matrices of the
    inliers (`inside`) and outliers (`outside`).
    """
    x, line = F.col("x"), F.col("line")
    residual = F.col("y") - line[0] - line[1] * x
    abs_residual = F.abs(residual)
    is_inlier = abs_residual <= threshold
    weight = threshold / F.greatest(abs_residual, F.lit(threshold))

    def compute_curvature(condition: Column) -> Column:
        return F.array(
            *(
                F.avg(F.when(condition, weight * term).otherwise(0))
                for term in (1, x, x, x * x)
            )
        )

    points_by_line = points.withColumn(
        "line", F.explode(nested_literal(lines, "array<array<double>>"))
    ).groupBy("line")
    results = points_by_line.agg(
        F.avg(
            F.when(is_inlier, residual * residual / 2).otherwise(
                threshold * (abs_residual - threshold / 2)
            )
        ).alias("loss"),
        F.array(F.avg(weight * residual), F.avg(weight * residual * x)).alias("pull"),
        compute_curvature(is_inlier).alias("inside"),
        compute_curvature(~is_inlier).alias("outside"),
    )
    return results.orderBy("loss", "line").first()
