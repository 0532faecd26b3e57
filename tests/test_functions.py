"""Unit tests for column functions. All malformed markup, numbers and timestamps are synthetic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support import at, evaluate, make_df
from tickpress.functions import times
from tickpress.functions.expressions import isin_null_safe, digest
from tickpress.functions.numbers import decimal_number, whole_number
from tickpress.functions.stats import pearson
from tickpress.functions.text import clean_html, collapse_space, words


def test_clean_html_decodes_entities_once_then_strips_tags(spark):
    expected = {
        "a <b>x</b>": "a x",
        "&lt;b&gt;x&lt;/b&gt; R&amp;D": "x R&D",
        "&amp;amp; &amp;lt;i&amp;gt;": "&amp; &lt;i&gt;",
        "&copy 1 &#150; 2 &#x1F4C8; &zorb; &NotEqual;": "© 1 – 2 📈 &zorb; ≠",
        "&#0000000000065;&#0;": "A�",
        f"&#{'9' * 5000};": "�",
        '<img src="x"\n width="1"/> two  spaces ': " two  spaces ",
        "<script>run()</script>": "run()",
        "3 < 5 > 4": "3  4",
        "<> and <": "<> and <",
        "<" * 100_000: "<" * 100_000,
        "": "",
        None: None,
    }
    assert evaluate(spark, clean_html, expected) == expected


def test_clean_html_replaces_invalid_utf8(spark):
    assert evaluate(
        spark, lambda text: clean_html(F.unhex(text).cast("string")), ["61FF"]
    ) == {"61FF": "a�"}


def test_tokenization_and_whitespace_normalization(spark):
    expected = {"Isn't Café-2go": ["isn", "t", "caf", "go"], "": [], None: None}
    assert evaluate(spark, words, expected) == expected
    expected = {" a \t\r\n b\tc ": "a b c", "a\xa0b": "a\xa0b", "\n": ""}
    assert evaluate(spark, collapse_space, expected) == expected


def test_parses_only_finite_decimal_numbers(spark):
    expected = {"1.5": 1.5, " -2e3 ": -2000.0, "+.5": 0.5, "5.": 5.0}
    expected |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1d", "0x1p3", "1,5", "1\n", ".", "", None]
    )
    assert evaluate(spark, decimal_number, expected) == expected
    expected = {" +7 ": 7, "-007": -7} | dict.fromkeys(
        ["7.0", "1e3", "9" * 20, "", None]
    )
    assert evaluate(spark, whole_number, expected) == expected


def test_clock_time_parsing_is_strict(spark):
    # 02:30 on that day falls in a DST gap in the session time zone, which must not affect parsing.
    expected = {
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
        "1000-01-01 00:00:00": at("1000-01-01"),
    }
    expected |= dict.fromkeys(
        [
            "2023-02-29 10:00:00",
            "2024-01-09 24:00:00",
            "2024-1-9 10:00:00",
            "2024-01-09",
            "",
        ]
    )
    assert evaluate(spark, times.clock_time, expected) == expected


def test_message_time_accepts_iso_8601(spark):
    expected = {
        "2024-01-09 10:00:00": at("10:00"),
        "2024-01-09T10:00:00.25": at("10:00:00.25"),
        "2024-01-09T10:00:00Z": at("10:00"),
        "2024-01-09 10:00:00.5+05:30": at("04:30:00.5"),
        "2024-01-09T10:00:00-00:30": at("10:30"),
    }
    expected |= dict.fromkeys(
        [
            "2024-01-09T10:00",
            "2024-01-09 10:00:60",
            "2024-01-09 10:00:00 EST",
            "now",
            None,
        ]
    )
    assert evaluate(spark, times.message_time, expected) == expected


def test_publication_time_parsing(spark):
    expected = {
        "Tue, 09 Jan 2024 14:03:00 -0500": at("19:03"),
        "  Sun, 9 Jan 2024 14:03 PDT ": at("21:03"),
        "09 Jan 2024 14:03:07 GMT": at("14:03:07"),
        "2024-01-09T14:03:00+01:00": at("13:03"),
        "2024-01-09T14:03:00Z": at("14:03"),
    }
    expected |= dict.fromkeys(
        [
            "31 Feb 2024 14:03 GMT",
            "9 jan 2024 14:03 GMT",
            "9 Jan 2024 14:03 CET",
            "2024-01-09T14:03:00",
            "",
            None,
        ]
    )
    assert evaluate(spark, times.publication_time, expected) == expected


def test_seconds_between_floors_positive_and_negative_intervals(spark):
    def seconds_since_10am(text):
        return times.seconds_between(
            times.timestamp_ntz_literal(at("10:00")), text.cast("timestamp_ntz")
        )

    expected = {"2024-01-09 10:00:01.9": 1, "2024-01-09 09:59:59.9": -1}
    assert evaluate(spark, seconds_since_10am, expected) == expected


@pytest.mark.parametrize(
    "text", ["2024-02-30", "2024-2-3", "20240203", "today", dt.datetime(2024, 2, 3)]
)
def test_parse_day_rejects_invalid_dates(text):
    with pytest.raises(ValueError):
        times.parse_day(text)


def test_digest_distinguishes_nulls_and_field_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a:1:b", ""),
        ("a", "b:0:"),
        (None, None),
        ("-1", None),
    ]
    digests_df = make_df(spark, "x string, y string", pairs * 2).select(
        digest(F.col("x"), F.col("y"))
    )
    assert digests_df.distinct().count() == len(pairs)


def test_isin_null_safe_matches_null_when_listed(spark):
    assert evaluate(
        spark, lambda text: isin_null_safe(text, {"a", None}), ["a", "b", None]
    ) == {"a": 1, "b": 0, None: 1}


def test_pearson_is_null_on_degenerate_groups(spark):
    points = [
        ("line", 1.0, 6.0),
        ("line", 2.0, 4.0),
        ("line", 9.0, None),
        ("single", 1.0, 1.0),
    ]
    points += [("flat", float(x), 0.1) for x in range(7)]
    groups = make_df(spark, "name string, x double, y double", points).groupBy("name")
    actual = dict(groups.agg(pearson(F.col("x"), F.col("y"))).collect())
    assert actual == {"line": pytest.approx(-1), "single": None, "flat": None}
