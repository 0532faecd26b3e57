"""End-to-end CLI tests, from provider quotes and raw feed items through to chart data."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LOOKUP_TABLES,
    assert_rows_equal,
    at,
    day,
    item,
    payload,
    make_quote,
    tick,
    write_dataset,
)
from tickpress import cli
from tickpress.commands import COMMANDS
from tickpress.sinks.tables import open_table
from tickpress.sources.messages import JsonLinesFolder

NEWS_ARGS = (
    "--patterns ./company_patterns.parquet --lexicon ./sentiment_lexicon.parquet"
)
ALIASES_ARGS = "--aliases ./company_aliases.parquet"
ITEMS_ARGS = "--items ./rss_items.parquet"
HISTORY_ARGS = "--history ./tick_history.parquet"
RUN_ARGS = "--checkpoint ./checkpoint --state-partitions 1"
TOPIC_ARGS = f"--source parquet:./tick_messages.parquet {RUN_ARGS}"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that uses the test's Spark session and expands `./` to a directory of small tables."""
    prices = {"09:30": 10.0, "09:31": 14.0, "09:45": 12.0}
    write_dataset(
        tmp_path,
        quote_polls=[
            make_quote("16:00", time, price) | {"open_price": price}
            for time, price in prices.items()
        ],
        rss_items=[item("Alpha is not bad"), item("alphabet soup is good", "soup")],
        tick_history=[tick("09:00", 1.0), tick("09:01", 1.5)],
        tick_messages=[
            (int(high), at("12:00"), payload(time, high=high))
            for time, high in prices.items()
        ],
        tone_labels=[("link", -1)],
        **LOOKUP_TABLES,
    )
    return lambda command_line: cli.main(
        command_line.replace("./", f"{tmp_path}/").split()
    )


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: open_table(spark, f"{tmp_path}/{name}").read()


def test_batch_jobs_exchange_data_through_catalog_tables(spark, run, read, capsys):
    spark.sql("CREATE DATABASE market")
    run(
        "backfill --quotes ./quote_polls.parquet --state ./marks --landing ./landing --day 2024-01-10"
    )
    run("merge --landing ./landing --history ./history")
    run(f"enrich {ITEMS_ARGS} {NEWS_ARGS} --output market.enriched")
    run(
        f"enrich-day {ITEMS_ARGS} {NEWS_ARGS} --phrases --whole-words --output market.enriched --day 2024-01-09"
    )
    run(
        f"join --history ./history --enriched market.enriched {ALIASES_ARGS} --output market.joined"
    )
    date_range_args = "--since 2024-01-09 --until 2024-01-09"
    run(
        f"join --history ./history --enriched market.enriched {ALIASES_ARGS} --output market.joined {date_range_args}"
    )
    run(
        "aggregate --joined market.joined --media market.media --financial market.financial"
    )
    run(
        "charts --financial market.financial --media market.media --output ./charts --day 2024-01-09"
    )
    assert_rows_equal(read("charts/ranking"), [(day(9), "A", 1, 0.25, 1)])
    assert_rows_equal(read("charts/boxes"), [("A", 1, 2.0, 2.0, 2.0, 2.0, 2.0, 0)])

    run(
        f"refresh-media {ITEMS_ARGS} --fetched-from 2024-01-09 --history ./history {NEWS_ARGS} {ALIASES_ARGS} --media market.media"
    )
    assert_rows_equal(
        spark.table("market.media").select("mention_count", "mean_sentiment"),
        [(2, 0.0)],
    )
    run("show --table market.financial")
    assert "close_open_difference" in capsys.readouterr().out


def test_streaming_jobs_consume_polled_ticks(spark, run, read, tmp_path):
    run(
        "load-increment --quotes ./quote_polls.parquet --state ./marks --landing ./landing --shift utc"
    )
    for _ in range(2):
        run(f"stream-publish --landing ./landing --sink ./topic {RUN_ARGS}")
    run("publish --landing ./landing --sink ./replay --errors ./bad")
    assert_rows_equal(
        *(
            JsonLinesFolder(f"{tmp_path}/{name}").read(spark).select("payload")
            for name in ("topic", "replay")
        )
    )
    run(
        "stream-windows --source ./topic --sink ./windows --checkpoint ./one --state-partitions 1"
    )
    assert JsonLinesFolder(f"{tmp_path}/windows").read(spark).count() == 1
    run(
        "stream-bars --source ./topic --output ./bars --checkpoint ./two --state-partitions 1"
    )
    assert_rows_equal(
        read("bars"),
        [("A", day(9), 10.0, None, None, 12.0, 3, at("14:30"), at("14:45"))],
    )


def test_incremental_load_resumes_from_imported_watermarks(run, read, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "marks.json").write_text('{"A": "2024-01-09 15:31:00"}')
    (tmp_path / "tickers.yaml").write_text("- A\n- UNPOLLED")
    run("import-marks --marks ./marks.json --state ./marks")
    run(
        "load-increment --quotes ./quote_polls.parquet --tickers ./tickers.yaml --state ./marks --landing ./landing"
    )
    run("ingest --landing ./landing --output ./ingested --errors ./bad")
    run(
        f"stream-landing --landing ./landing --output ./watched --errors ./rejected {RUN_ARGS}"
    )
    for name in ("ingested", "watched"):
        assert_rows_equal(
            read(name).select("company", "tick_time"), [("A", at("15:45"))]
        )
    assert_rows_equal(
        read("marks").drop("bucket"),
        [("A", "2024-01-09 15:45:00"), ("UNPOLLED", "1000-01-01 00:00:00")],
    )


def test_chained_commands_share_history_table(run, read):
    loader_args = "--quotes ./quote_polls.parquet --state ./marks --landing ./landing"
    run(f"stream-load {loader_args} {RUN_ARGS}")
    run(
        f"sync-history {loader_args} --history ./history --errors ./bad --checkpoint ./sync --day 2024-01-10"
    )
    run("compact --history ./history --errors ./bad --day 2024-01-10")
    run(f"enrich {ITEMS_ARGS} {NEWS_ARGS} --output ./enriched")
    derived_table_args = "--enriched ./enriched --joined ./joined --media ./media --financial ./financial"
    run(
        f"follow --patterns ./company_patterns.parquet {ALIASES_ARGS} {loader_args} --history ./history {derived_table_args}"
    )
    assert [read(name).count() for name in ("history", "media", "marks")] == [3, 1, 4]


def test_enrich_uses_trained_sentiment_model_instead_of_lexicon(run, read):
    run(
        f"train-tone {ITEMS_ARGS} --labels ./tone_labels.parquet --test-from 2024-02-01 --output ./tone"
    )
    run(
        f"enrich {ITEMS_ARGS} --patterns ./company_patterns.parquet --tone-model ./tone --output ./enriched"
    )
    assert_rows_equal(read("enriched").select("sentiment"), [(-1.0,), (-1.0,)])


def test_forecast_uses_saved_direction_model(spark, run, read, tmp_path):
    """Positive sentiment on even days precedes a price rise; negative sentiment on odd days precedes a fall."""
    sentiment = F.when(F.col("id") % 2 == 0, 1.0).otherwise(-1.0)
    daily_df = spark.range(40).withColumns(
        {"company": F.lit("A"), "trade_date": F.lit(day(0)) + F.col("id").cast("int")}
    )
    prices = {
        "open_price": F.lit(50.0),
        "close_open_difference": -sentiment,
        "high_min_difference": F.lit(None) + 1.0,
    }
    daily_df.withColumns(prices).drop("id").write.parquet(f"{tmp_path}/financial")
    daily_df.withColumns({"mean_sentiment": sentiment, "mention_count": F.lit(1)}).drop(
        "id"
    ).write.parquet(f"{tmp_path}/media")
    run(
        "train-direction --financial ./financial --media ./media --test-from 2024-02-01 --output ./model"
    )
    run(
        "forecast --financial ./financial --media ./media --model ./model --output ./forecast --day 2024-01-30"
    )
    [forecast] = read("forecast").collect()
    assert forecast.up_probability > 0.8


@pytest.mark.parametrize(
    ("command", "options", "rows"),
    [
        ("query", "article_mentions --data-dir ./", 2),
        ("decode", "--messages ./tick_messages.parquet --errors ./bad", 3),
        ("channels", "--feeds ./feeds.txt --errors ./bad", 1),
        ("upsert-articles", f"{ITEMS_ARGS} --errors ./bad", 2),
        ("stream-alerts", f"{TOPIC_ARGS} {HISTORY_ARGS}", 1),
        ("stream-sessions", TOPIC_ARGS, 0),
        ("stream-archive", f"{TOPIC_ARGS} --errors ./bad", 3),
        (
            "stream-media",
            f"{ITEMS_ARGS} {NEWS_ARGS} {ALIASES_ARGS} --state ./mentions {RUN_ARGS}",
            1,
        ),
        ("stream-hours", f"{TOPIC_ARGS} {ITEMS_ARGS} {NEWS_ARGS} {ALIASES_ARGS}", 1),
    ],
)
def test_command_writes_expected_row_count(run, read, tmp_path, command, options, rows):
    (tmp_path / "feeds.txt").write_text("https://news.example/feed wire")
    run(f"{command} {options} --output ./output")
    assert read("output").count() == rows


@pytest.mark.parametrize(
    "line",
    [
        f"enrich-day {ITEMS_ARGS} {NEWS_ARGS} --output ./enriched --day 2024-02-30",
        f"enrich {ITEMS_ARGS} --patterns ./patterns --output ./enriched",
        "stream-windows --source kafka://servers --sink ./windows --checkpoint ./checkpoint",
        "query unknown --data-dir ./",
    ],
)
def test_invalid_arguments_exit_with_usage_message(line, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(line.split())
    assert "usage:" in capsys.readouterr().err


def test_every_command_prints_help(capsys):
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"])
        assert f"usage: tickpress {name}" in capsys.readouterr().out
