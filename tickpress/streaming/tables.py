"""Streaming jobs that incrementally update tables and accept arbitrarily late data.

The jobs keep no state in Spark. Each micro-batch is aggregated independently and merged into the affected date
partitions. The table records the batch ID in the same commit, so a batch replayed after a failure is counted once.
Duplicate checks read those partitions through a lookup column that lets Parquet skip files with no possible match.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickpress import schemas
from tickpress.functions.times import time_slot
from tickpress.operators.articles import extract_alias_mentions, mentioning
from tickpress.operators.bars import ohlc_aggregates
from tickpress.operators.market_news import NewsRules
from tickpress.operators.mentions import join_tickers, filter_tracked_companies
from tickpress.operators.messages import decode_messages, filter_timestamped_ticks
from tickpress.operators.shaping import repartition_if_small
from tickpress.session import cached, materialize
from tickpress.sinks.partitions import collect_partition_values
from tickpress.sinks.tables import FolderTable
from tickpress.streaming.running import Run

_INTERNAL_COLUMNS = ("first_time", "last_time", "time_slot", "arrival_day")
_ARCHIVE_SLOT_DURATION = dt.timedelta(minutes=1)


def read_output(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the output table of one of these jobs, dropping its internal columns."""
    return FolderTable(spark, output_path).read().drop(*_INTERNAL_COLUMNS)


def start_daily_bars(messages: DataFrame, output_path: str, run: Run) -> StreamingQuery:
    """Aggregate each micro-batch of tick messages into daily bars and upsert them into `output_path`."""
    key_cols = ["company_name", "trade_date"]

    def build_agg_exprs() -> list[Column]:
        time_aggs = [
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        ]
        return [
            *ohlc_aggregates("first_time", "last_time"),
            _sum_or_zero("tick_count"),
            *time_aggs,
        ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        tick_time = F.col("tick_time")
        bar_cols = {
            "trade_date": _to_date("tick_time"),
            "first_time": tick_time,
            "last_time": tick_time,
            "tick_count": F.lit(1),
        }
        bars = (
            filter_timestamped_ticks(repartition_if_small(batch_df))
            .withColumns(bar_cols)
            .groupBy(*key_cols)
            .agg(*build_agg_exprs())
        )
        FolderTable(spark, output_path, ("trade_date",)).upsert(
            bars, key_cols, build_agg_exprs(), run.load_id(spark, batch_id)
        )

    return run.start_batches(messages.select("payload"), process_batch)


def start_tick_archive(
    messages: DataFrame, output_path: str, errors_path: str, run: Run
) -> StreamingQuery:
    """Archive deduplicated ticks in `output_path`; route messages missing a company or timestamp to `errors_path`."""
    is_valid = F.isnotnull("company_name") & F.isnotnull("tick_time")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        archive_table = FolderTable(
            spark, output_path, ("trade_date",), lookup="time_slot"
        )
        errors_table = FolderTable(spark, errors_path)
        pruned = decode_messages(repartition_if_small(batch_df)).withColumn(
            "payload", F.when(~is_valid, F.col("payload"))
        )
        with cached(pruned) as decoded:
            rejected = decoded.filter(~is_valid).select(
                "msg_offset", "payload", "status"
            )
            if not (errors_table.exists() and rejected.isEmpty()):
                rejected = rejected.replace("ok", "no_company", "status").hint(
                    "rebalance"
                )
                errors_table.append(rejected, run.load_id(spark, batch_id))
            trade_date = _to_date("tick_time").alias("trade_date")
            slot = time_slot(F.col("tick_time"), _ARCHIVE_SLOT_DURATION)
            ticks = decoded.filter(is_valid).select(
                "company_name", trade_date, "tick_time", *schemas.MEASURES
            )
            archive_table.append_missing(
                ticks.distinct().withColumn("time_slot", slot), ticks.columns
            )

    return run.start_batches(messages.select("msg_offset", "payload"), process_batch)


def start_media_aggregates(
    feed_items: DataFrame,
    rules: NewsRules,
    mentions_path: str,
    output_path: str,
    run: Run,
) -> StreamingQuery:
    """Upsert each company's daily mention count and mean sentiment into `output_path` as feed items arrive.

    The table at `mentions_path` tracks processed articles by ID, without their text, so duplicates are dropped
    however late they arrive. Only mentions not already in that table are added to the totals.
    """
    key_cols = ["company", "feed_day"]

    def build_agg_exprs() -> list[Column]:
        return [
            _sum_or_zero("mention_count"),
            _weighted_mean_sentiment("mention_count"),
        ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        mentions_table = FolderTable(
            spark, mentions_path, ("feed_day",), lookup="article_hash"
        )
        batch_mentions = extract_alias_mentions(
            rules.scorer(mentioning(repartition_if_small(batch_df), rules.matcher)),
            "feed_day",
            "sentiment",
        )
        with cached(
            batch_mentions.withColumn("article_hash", F.xxhash64("article_id"))
        ) as hashed_mentions:
            new_mentions = materialize(
                mentions_table.missing(hashed_mentions, ["article_id", "company_alias"])
            )
        mention_metrics = new_mentions.withColumns(
            {"mention_count": F.lit(1), "mean_sentiment": F.col("sentiment")}
        )
        totals = (
            join_tickers(mention_metrics, rules.aliases)
            .groupBy(*key_cols)
            .agg(*build_agg_exprs())
        )
        # Upsert the totals before recording the mentions, so a replay sees the same new mentions until both writes succeed.
        FolderTable(spark, output_path, ("feed_day",)).upsert(
            totals, key_cols, build_agg_exprs(), run.load_id(spark, batch_id)
        )
        mentions_table.append(new_mentions)

    return run.start_batches(
        feed_items.select(*schemas.ARTICLES).filter(F.isnotnull("feed_day")),
        process_batch,
    )


def start_hourly_news_join(
    messages: DataFrame,
    feed_items: DataFrame,
    rules: NewsRules,
    output_path: str,
    run: Run,
) -> StreamingQuery:
    """Maintain each company's hourly price range and news metrics in `output_path`.

    The streams are unioned and aggregated because a row-level join would pair every tick in an hour with
    every article. Hours with only ticks or only news so far are staged in a side table under `output_path`.
    """
    key_cols = ["company", "hour_start", "arrival_day"]

    def build_agg_exprs() -> list[Column]:
        price_aggs = [
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
        ]
        return [
            _sum_or_zero("tick_count"),
            *price_aggs,
            _sum_or_zero("item_count"),
            _weighted_mean_sentiment("item_count"),
        ]

    def aggregate_hourly(events: DataFrame) -> DataFrame:
        ticks = filter_timestamped_ticks(
            events.filter("is_message").select("hour_start", "payload")
        )
        ticks = ticks.selectExpr(
            "company_name AS company",
            "hour_start",
            "1 AS tick_count",
            "low_price",
            "high_price",
        )
        news = mentioning(
            events.filter("NOT is_message").select("hour_start", *schemas.ARTICLES),
            rules.matcher,
        )
        news = join_tickers(
            rules.scorer(news).withColumn("company_alias", F.explode("mentioned")),
            rules.aliases,
        )
        news = news.selectExpr(
            "company", "hour_start", "1 AS item_count", "sentiment AS mean_sentiment"
        )
        combined = filter_tracked_companies(ticks, rules.aliases).unionByName(
            news, allowMissingColumns=True
        )
        return (
            combined.withColumn("arrival_day", _to_date("hour_start"))
            .groupBy(*key_cols)
            .agg(*build_agg_exprs())
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        output_table = FolderTable(spark, output_path, ("arrival_day",))
        staging_table = output_table.side_table("hours", output_table.partition_by)
        with cached(repartition_if_small(batch_df)) as events:
            hourly_stats = materialize(aggregate_hourly(events))
        staging_table.upsert(
            hourly_stats, key_cols, build_agg_exprs(), run.load_id(spark, batch_id)
        )
        affected_rows = staging_table.read_partitions(
            collect_partition_values(hourly_stats, "arrival_day")
        )
        output_table.replace_partitions(
            affected_rows.filter("tick_count > 0 AND item_count > 0")
        )

    def add_hour_and_source(
        df: DataFrame, arrival_col: str, is_message: bool
    ) -> DataFrame:
        hour_start = F.window(arrival_col, "1 hour")["start"]
        return df.withColumns(
            {"hour_start": hour_start, "is_message": F.lit(is_message)}
        ).drop(arrival_col)

    tick_events = add_hour_and_source(
        messages.select("broker_time", "payload"), "broker_time", True
    )
    return run.start_batches(
        tick_events.unionByName(
            add_hour_and_source(feed_items, "fetched_at", False),
            allowMissingColumns=True,
        ),
        process_batch,
    )


def _sum_or_zero(count_col: str) -> Column:
    return F.coalesce(F.sum(count_col), F.lit(0)).alias(count_col)


def _weighted_mean_sentiment(count_col: str) -> Column:
    """Return the average of `mean_sentiment`, weighted by the article count in `count_col`."""
    return F.try_divide(
        F.sum(F.col("mean_sentiment") * F.col(count_col)), F.sum(count_col)
    ).alias("mean_sentiment")


def _to_date(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")
