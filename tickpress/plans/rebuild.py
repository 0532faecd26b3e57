"""End-to-end batch pipeline, from landed files and raw feed items to the analysis table."""

import datetime as dt
import logging

from pyspark.sql import DataFrame

from tickpress import files, schemas
from tickpress.operators.landing import (
    parse_landed_ticks,
    parse_landing_lines,
    upsert_ticks,
    deduplicate_landed_ticks,
)
from tickpress.operators.market_news import NewsRules
from tickpress.plans import market
from tickpress.plans.articles import open_enriched_table, write_enriched
from tickpress.plans.landing import open_history_table
from tickpress.session import materialize
from tickpress.sources.tables import require_columns

STAGES = ("history", "enriched", "joined", "aggregates")
TABLES = ("history", "enriched", "joined", "media", "financial")

_log = logging.getLogger(__name__)


def rebuild_tables(
    landing_files: DataFrame,
    ticks: DataFrame,
    items: DataFrame,
    rules: NewsRules,
    root: str,
    run_id: str,
    since: dt.date = market.FIRST_TRADE_DATE,
) -> DataFrame:
    """Write the `TABLES` under the `root` folder, stage by stage, and return the analysis table.

    Each stage is recorded in `root` once its output is complete, before any downstream stage reads it.
    Rerunning with the same `run_id` resumes after the last completed stage; a different `run_id` starts over.
    """
    spark = ticks.sparkSession
    require_columns(landing_files, schemas.TABLES["tick_files"], "the landing files")
    require_columns(ticks, schemas.TICKS, "the tick history")
    require_columns(items, schemas.ARTICLES, "the feed items")
    require_columns(
        rules.aliases, schemas.TABLES["company_aliases"], "the company aliases"
    )
    history_path, enriched_path, joined_path, media_path, financial_path = (
        f"{root}/{table}" for table in TABLES
    )

    def write_history() -> None:
        latest_ticks = materialize(
            deduplicate_landed_ticks(
                parse_landed_ticks(parse_landing_lines(landing_files))
            )
        )
        open_history_table(spark, history_path).overwrite(
            upsert_ticks(ticks, latest_ticks)
        )

    def write_joined() -> None:
        merged_ticks = open_history_table(spark, history_path).read()
        articles = open_enriched_table(spark, enriched_path).read()
        market.write_joined(merged_ticks, articles, rules.aliases, joined_path, since)

    stage_writers = {
        "history": write_history,
        "enriched": lambda: write_enriched(
            items, rules.matcher, rules.scorer, enriched_path
        ),
        "joined": write_joined,
        "aggregates": lambda: market.write_aggregates(
            market.open_joined_table(spark, joined_path).read(),
            media_path,
            financial_path,
        ),
    }
    progress_path = f"{root}/_progress.json"
    completed_stages = files.read_record(spark, progress_path).get(run_id, [])
    # Overwrite the progress file first, so an older run's record cannot mark tables being replaced as complete.
    files.write_record(spark, progress_path, {run_id: completed_stages})
    for stage in STAGES[len(completed_stages) :]:
        _log.info("Run %s: writing %s", run_id, stage)
        stage_writers[stage]()
        completed_stages.append(stage)
        files.write_record(spark, progress_path, {run_id: completed_stages})
    return market.read_analysis(spark, financial_path, media_path)
