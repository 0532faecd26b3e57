"""Data quality checks for ticks: reject invalid values and outliers, and detect missing trading days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickpress import schemas
from tickpress.functions.times import time_slot
from tickpress.operators.bars import BAR_KEY, WINDOW_WIDTH, filter_dated_ticks
from tickpress.operators.shaping import join_summary
from tickpress.session import materialize


def defect_conditions() -> dict[str, Column]:
    """Return the conditions that make a tick invalid, keyed by defect name. A null result is not a defect."""
    prices = [F.col(name) for name in schemas.PRICES]
    return {
        "bad_time": F.isnull("tick_time")
        | (F.col("tick_time").cast("date") != F.col("trade_date")),
        "missing_price": F.greatest(*map(F.isnull, prices)),
        "bad_value": (F.least(*prices) <= 0) | (F.col("volume") < 0),
        "bad_range": (F.col("low_price") > F.least(*prices))
        | (F.col("high_price") < F.greatest(*prices)),
    }


def build_screened_bars(ticks: DataFrame, spike_factor: float = 1.5) -> DataFrame:
    """Build daily bars from plausible ticks only, with the rejected tick count and the unscreened price range.

    A tick is rejected if it has a defect, or if a price is more than `spike_factor` times above or
    below the day's reference price. The reference price is the median of the lowest close in each
    five-minute slot. It is exact, robust to a few outliers, and computed from at most 288 values per day.
    """
    dated_ticks = filter_dated_ticks(ticks).filter(F.isnotnull("company"))
    is_valid = ~F.greatest(*defect_conditions().values())
    reference_prices = (
        dated_ticks.filter(is_valid)
        .groupBy(*BAR_KEY, time_slot(F.col("tick_time"), WINDOW_WIDTH))
        .agg(F.min("close_price").alias("close_price"))
        .groupBy(*BAR_KEY)
        .agg(F.median("close_price").alias("level"))
    )
    reference_price = F.col("level")
    is_plausible = (
        is_valid
        & (F.col("high_price") <= reference_price * spike_factor)
        & (F.col("low_price") * spike_factor >= reference_price)
    )

    def null_if_rejected(value: Column) -> Column:
        return F.when(F.col("plausible"), value)

    return (
        join_summary(dated_ticks, reference_prices, BAR_KEY, "left")
        .withColumn("plausible", is_plausible)
        .groupBy(*BAR_KEY)
        .agg(
            F.min(null_if_rejected(F.struct("tick_time", "open_price")))[
                "open_price"
            ].alias("open_price"),
            F.max(null_if_rejected(F.col("high_price"))).alias("high_price"),
            F.min(null_if_rejected(F.col("low_price"))).alias("low_price"),
            F.max(null_if_rejected(F.struct("tick_time", "close_price")))[
                "close_price"
            ].alias("close_price"),
            F.count("*").alias("tick_count"),
            F.count_if(~F.col("plausible")).alias("rejected_count"),
            (F.max("high_price") - F.min("low_price")).alias("unscreened_range"),
        )
    )


def find_missing_sessions(ticks: DataFrame) -> DataFrame:
    """Find the days on which a company has no ticks although most other companies on its exchange traded.

    The exchange is the ticker's suffix after a dot, or empty if there is none. Its trading calendar is inferred
    from the data, so no list of weekends or holidays is needed. A peer counts as listed from its first day with
    ticks to its last. Days after a company's own last day have `is_trailing` set, meaning its feed has stopped.
    For those days the peer count is at least what it was on that last day, so a single erroneous future date
    is not treated as a trading day for the whole exchange.
    """
    exchange = F.regexp_extract("company", r"\.([^.]*)\z", 1).alias("exchange")
    company_days = (
        filter_dated_ticks(ticks)
        .filter(F.isnotnull("company"))
        .select(*BAR_KEY)
        .distinct()
        .select("*", exchange)
    )
    trade_date = F.col("trade_date")
    company_window = Window.partitionBy("company")
    listing_bounds = {
        "first_day": F.min(trade_date).over(company_window),
        "last_day": F.max(trade_date).over(company_window),
    }
    sessions = materialize(company_days.withColumns(listing_bounds))
    exchange_days = sessions.groupBy("exchange", "trade_date").agg(
        F.count("*").alias("peers_trading"),
        F.count_if(trade_date == F.col("first_day")).alias("joining"),
        F.count_if(trade_date == F.col("last_day")).alias("leaving"),
    )
    still_listed_count = F.sum(F.col("joining") - F.col("leaving")).over(
        Window.partitionBy("exchange").orderBy(trade_date)
    )
    calendar = materialize(
        exchange_days.withColumn("listed", still_listed_count + F.col("leaving"))
    )
    companies = sessions.filter(trade_date == F.col("last_day")).join(
        calendar, ["exchange", "trade_date"]
    )
    companies = companies.select(
        "company",
        "exchange",
        *listing_bounds,
        (F.col("listed") - 1).alias("last_peers")
    )

    is_trailing = trade_date > F.col("last_day")
    peer_count = F.when(is_trailing, F.greatest("listed", "last_peers")).otherwise(
        F.col("listed") - 1
    )
    expected_sessions = companies.join(calendar, "exchange").filter(
        (trade_date > F.col("first_day")) & (2 * F.col("peers_trading") > peer_count)
    )
    return expected_sessions.join(sessions, BAR_KEY, "left_anti").select(
        "company",
        "exchange",
        trade_date.alias("missing_date"),
        "peers_trading",
        peer_count.alias("peers_listed"),
        is_trailing.alias("is_trailing"),
    )
