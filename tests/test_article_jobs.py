"""Tests for article enrichment, enriched table maintenance, upserts, channels and dictionary validation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LOOKUP_TABLES,
    assert_rows_equal,
    at,
    get_data_file_mtimes,
    day,
    item,
    table,
    tick,
)
from tickpress.operators.channels import summarize_channel_activity
from tickpress.operators.dictionary import (
    find_dictionary_issues,
    count_flags,
    audit_mention_rules,
)
from tickpress.operators.mentions import CompanyMatcher
from tickpress.plans import articles as jobs
from tickpress.sinks.tables import FolderTable
from tickpress.sources.config import read_feed_lines

ITEMS = [
    item("<b>Al</b>pha is good"),
    item("<b>Al</b>pha is good", fetched_at=at("13:00")),
    item("Alpha is <i>good</i>"),
    item(
        '<a title="Alpha">BeeCorp</a> &amp; gamma: bad',
        feed_day=day(10),
        channel_code=None,
    ),
    item(None, title="Alpha", feed_day=None),
]
EXPECTED_ENRICHED = [
    *[("title", "link", "Alpha is good", None, 0.5, 1, 0, 0, day(9), "wire")] * 2,
    ("title", "link", "BeeCorp & gamma: bad", None, -0.5, 0, 1, 1, day(10), None),
    ("Alpha", "link", None, None, None, 0, 0, 0, None, "wire"),
]


def feed(spark, *items):
    return table(spark, "rss_items", items)


def test_enrichment_is_idempotent(spark, rules, tmp_path):
    for _ in range(2):
        enriched_df = jobs.write_enriched(
            feed(spark, *ITEMS), rules.matcher, rules.scorer, str(tmp_path)
        ).read()
    assert enriched_df.columns[5:8] == [
        "is_ALPHA_mentioned",
        "is_BETA_mentioned",
        "is_GAMMA_mentioned",
    ]
    assert_rows_equal(enriched_df, EXPECTED_ENRICHED)
    assert (tmp_path / "feed_day=2024-01-09" / "channel_code=wire").is_dir()


def test_invalid_arguments_are_rejected_before_writing(spark, rules, tmp_path):
    with pytest.raises(ValueError, match="pub_date"):
        jobs.write_enriched(
            feed(spark).drop("pub_date"), rules.matcher, rules.scorer, str(tmp_path)
        )
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        jobs.write_enriched_day(
            feed(spark, *ITEMS), rules.matcher, rules.scorer, str(tmp_path), "9.1.2024"
        )
    assert not list(tmp_path.iterdir())


def test_daily_run_overwrites_only_todays_partition(spark, rules, tmp_path):
    today = dt.date.today()
    stale_item = item("withdrawn", feed_day=today, channel_code="gone")
    jobs.write_enriched(
        feed(spark, *ITEMS, stale_item), rules.matcher, rules.scorer, str(tmp_path)
    )
    mtimes_before = get_data_file_mtimes(tmp_path / "feed_day=2024-01-09")
    items = feed(spark, *ITEMS, item("late"), item("great", feed_day=today))
    for _ in range(2):
        enriched_df = jobs.write_enriched_day(
            items, rules.matcher, rules.scorer, str(tmp_path)
        ).read()
    assert_rows_equal(
        enriched_df,
        [
            *EXPECTED_ENRICHED,
            ("title", "link", "great", None, 1.0, 0, 0, 0, today, "wire"),
        ],
    )
    assert get_data_file_mtimes(tmp_path / "feed_day=2024-01-09") == mtimes_before


@pytest.fixture
def beta_only(spark, rules, tmp_path):
    matcher = CompanyMatcher(
        table(spark, "company_patterns", LOOKUP_TABLES["company_patterns"][1:2])
    )
    return jobs.write_enriched(
        feed(spark, *ITEMS), matcher, rules.scorer, str(tmp_path)
    )


def test_daily_run_rejects_mismatched_dictionary(spark, rules, beta_only):
    with pytest.raises(ValueError, match="another dictionary"):
        jobs.write_enriched_day(
            feed(spark, *ITEMS), rules.matcher, rules.scorer, beta_only.path, day(9)
        )


def test_add_missing_flags_matches_full_rebuild(rules, beta_only):
    assert jobs.add_missing_flags(rules.matcher.patterns, beta_only.path) == [
        "ALPHA",
        "GAMMA",
    ]
    assert jobs.add_missing_flags(rules.matcher.patterns, beta_only.path) == []
    assert_rows_equal(beta_only.read(), EXPECTED_ENRICHED)
    assert_rows_equal(
        count_flags(beta_only.read()).drop("flag_column"),
        [("ALPHA", 2, 2), ("BETA", 1, 3), ("GAMMA", 1, 3)],
    )


def test_add_missing_flags_leaves_table_unchanged_on_failure(
    rules, beta_only, monkeypatch
):
    rows_before = beta_only.read().collect()
    failing_col = F.raise_error("breakdown").cast("array<string>")
    monkeypatch.setattr(
        CompanyMatcher, "tag", lambda self, df: df.withColumn("mentioned", failing_col)
    )
    with pytest.raises(Exception, match="breakdown"):
        jobs.add_missing_flags(rules.matcher.patterns, beta_only.path)
    assert_rows_equal(beta_only.read(), rows_before)


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_upsert_is_independent_of_batch_order(spark, tmp_path, order):
    noon, later = at("12:00"), at("2024-01-20")
    batches = [
        [
            item("first", "edited"),
            item("b", "tied"),
            item("once", "single"),
            item("lost", None),
        ],
        [
            item(None, "edited", fetched_at=later),
            item("a", "tied"),
            item(None, "tied"),
            item("lost", None),
        ],
    ]
    for i in order:
        current_df = jobs.upsert_articles(
            feed(spark, *batches[i]), f"{tmp_path}/current", f"{tmp_path}/unlinked"
        )
    expected = [
        ("edited", None, noon, later),
        ("tied", "b", noon, noon),
        ("single", "once", noon, noon),
    ]
    assert_rows_equal(
        current_df.select("link", "description", "first_fetched_at", "last_fetched_at"),
        expected,
    )
    assert_rows_equal(
        FolderTable(spark, f"{tmp_path}/unlinked").read().select("description"),
        [("lost",)],
    )


def test_upsert_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    current_path = tmp_path / "current"
    unlinked_path = f"{tmp_path}/unlinked"
    jobs.upsert_articles(
        feed(spark, item("text", "old")), str(current_path), unlinked_path
    )
    mtimes_before = get_data_file_mtimes(current_path).items()
    jobs.upsert_articles(
        feed(spark, item("text", "new", fetched_at=at("2024-01-20"))),
        str(current_path),
        unlinked_path,
    )
    assert mtimes_before < get_data_file_mtimes(current_path).items()


def test_feed_list_parsing_and_channel_activity(spark, tmp_path):
    (tmp_path / "feeds.txt").write_text(
        "u2 wire\n\n u1\twire \r\nu2 other\nlonely\nu3 a==b\nu4 two codes\n"
    )
    lines = read_feed_lines(spark, f"{tmp_path}/feeds.txt")
    channels = jobs.write_channels(
        lines, f"{tmp_path}/channels", f"{tmp_path}/rejects"
    ).read()
    assert_rows_equal(channels, [("wire", 2, "u1 u2"), ("a==b", 1, "u3")])
    rejects = FolderTable(spark, f"{tmp_path}/rejects").read().drop("line_text")
    assert_rows_equal(
        rejects,
        [(4, "repeated_url"), (5, "wrong_field_count"), (7, "wrong_field_count")],
    )
    expected = [
        ("wire", 2, 4, 3, 1, at("13:00"), "active"),
        ("a==b", 1, 0, 0, 0, None, "silent"),
        (None, 0, 1, 1, 1, at("12:00"), "unlisted"),
    ]
    assert_rows_equal(
        summarize_channel_activity(feed(spark, *ITEMS), channels), expected
    )


def test_find_dictionary_issues(spark, rules):
    aliases = rules.aliases.union(table(spark, "company_aliases", [("E", "E-1")]))
    ticks = table(
        spark,
        "tick_history",
        [tick("10:00", company=company) for company in ("A", "B", "D", "E", "Z", None)],
    )
    expected = [
        ("bad_alias", "E-1"),
        ("alias_without_pattern", "E-1"),
        ("alias_without_pattern", "DELTA"),
        ("pattern_without_ticker", "GAMMA"),
        ("shared_alias", "BETA"),
        ("ticker_without_alias", "Z"),
        ("ticker_without_prices", "B2"),
        ("never_mentioned", "ALPHA"),
    ]
    assert_rows_equal(
        find_dictionary_issues(rules.matcher, aliases, ticks, feed(spark, *ITEMS[3:])),
        expected,
    )


def test_audit_mention_rules(spark, rules):
    items = feed(spark, *ITEMS, item("alphabetagamma", title="Beta"))
    assert_rows_equal(
        audit_mention_rules(items, rules.matcher),
        [("ALPHA", 3, 2, 1), ("BETA", 2, 1, 0), ("GAMMA", 2, 1, 0)],
    )
