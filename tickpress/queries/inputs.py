"""Input tables in a data directory, and the derived DataFrames shared across queries."""

import datetime as dt
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpress import schemas
from tickpress.operators.articles import mentioning
from tickpress.operators.bars import build_daily_bars, add_price_spreads
from tickpress.operators.market_news import NewsRules, join_financial_and_media
from tickpress.operators.mentions import CompanyMatcher, filter_tracked_companies
from tickpress.operators.sentiment import Lexicon, Scorer
from tickpress.operators.shaping import repartition_if_small
from tickpress.plans.loaders import save_marks
from tickpress.plans.market import FIRST_TRADE_DATE
from tickpress.session import create_scratch_dir
from tickpress.sources.tables import read_table, stream_table
from tickpress.streaming.running import Run


@dataclass
class InputTables:
    """Lazy access to a directory containing one `<name>.parquet` per table."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read the named table and validate its schema."""
        return read_table(self.spark, self._path(name), schemas.TABLES[name])

    def stream(self, name: str) -> DataFrame:
        """Read the named table's existing data as a stream."""
        return stream_table(self.spark, self._path(name), schemas.TABLES[name])

    def spread_stream(self, name: str) -> DataFrame:
        """Read the named table as a stream, repartitioned if small so that parsing runs in parallel."""
        return repartition_if_small(self.stream(name), sized_like=self.table(name))

    def output(self, name: str) -> str:
        """Return an output path in this query's own scratch directory."""
        return f"{self._scratch}/{name}"

    def state(self) -> str:
        """Return a state directory seeded with the saved load watermarks, since the data directory is read-only."""
        save_marks(self.table("load_marks"), self.output("marks"))
        return self.output("marks")

    def run(self) -> Run:
        """Configure a streaming run over a backlog. State cannot be coalesced, so it defaults to one partition per core."""
        shuffle_partitions = self.spark.conf.get("spark.sql.shuffle.partitions", None)
        num_cores = self.spark.sparkContext.defaultParallelism
        return Run(
            self.output("checkpoint"),
            state_partitions=None if shuffle_partitions else num_cores,
        )

    def deliver(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to the named table's inbox directory and return a stream that reads from it."""
        inbox_path = self.output(f"{name}_inbox")
        columns = schemas.TABLES[name]
        df.select(*columns).write.mode("append").parquet(inbox_path)
        return stream_table(self.spark, inbox_path, columns)

    @cached_property
    def ticks(self) -> DataFrame:
        """The tick history."""
        return self.table("tick_history")

    @cached_property
    def items(self) -> DataFrame:
        """The feed items, repartitioned if small for parallel text processing."""
        return repartition_if_small(self.table("rss_items"))

    @cached_property
    def messages(self) -> DataFrame:
        """The tick messages, repartitioned if small for parallel parsing."""
        return repartition_if_small(self.table("tick_messages"))

    @cached_property
    def landing_files(self) -> DataFrame:
        """The landing files, repartitioned if small for parallel parsing."""
        return repartition_if_small(self.table("tick_files"))

    @cached_property
    def aliases(self) -> DataFrame:
        """The mapping from tracked tickers to company aliases."""
        return self.table("company_aliases")

    @cached_property
    def matcher(self) -> CompanyMatcher:
        """A matcher for the company patterns."""
        return CompanyMatcher(self.table("company_patterns"))

    @cached_property
    def lexicon(self) -> Lexicon:
        """The sentiment lexicon."""
        return Lexicon(self.table("sentiment_lexicon"))

    @cached_property
    def phrase_scorer(self) -> Scorer:
        """The rule-based scorer, configured from the intensifier and emoticon tables."""
        rules = self.lexicon.phrase_rules(
            self.table("word_intensities"), self.table("emoticon_polarities")
        )
        return partial(self.lexicon.score_phrases, rules=rules)

    @cached_property
    def rules(self) -> NewsRules:
        """The default news rules: substring matching and word-list sentiment scoring."""
        return NewsRules(self.matcher, self.lexicon.score_words, self.aliases)

    def mentioning(self) -> DataFrame:
        """Return the cleaned feed items that mention a company."""
        return mentioning(self.items, self.matcher)

    def first_feed_day(self) -> Column:
        """Return the earliest day in the news archive as a scalar subquery."""
        return self.table("rss_items").agg(F.min("feed_day")).scalar()

    def followed_spreads(self, since: dt.date | None = FIRST_TRADE_DATE) -> DataFrame:
        """Return daily price spreads for tracked tickers. Other tickers are filtered out before aggregation."""
        return add_price_spreads(
            build_daily_bars(filter_tracked_companies(self.ticks, self.aliases), since)
        )

    def dated_media(self) -> DataFrame:
        """Return mention counts and sentiment per company and day, starting at `FIRST_TRADE_DATE`."""
        return self.rules.dated_media(self.items, FIRST_TRADE_DATE)

    def analysis(self) -> DataFrame:
        """Build the analysis table in a single query plan, without writing intermediate tables."""
        return join_financial_and_media(self.followed_spreads(), self.dated_media())

    @cached_property
    def _scratch(self) -> str:
        return create_scratch_dir(self.spark)

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
