"""Tests for matching the company dictionary against text. The company names are fictional."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, table
from tickpress.operators.mentions import (
    CompanyMatcher,
    build_flag_columns,
    matches,
    mentioned_from_flags,
    extract_literal_names,
)

PATTERNS = [
    ("ORB", "Orb"),
    ("ORBIT", "Orbit|Bit Works"),
    ("ORB_AGAIN", "ORB"),
    ("ACCENT", "Crêmé"),
    ("DOTS", r"J\.K\. & Sons"),
    ("CLASS", "Net[- ]?Fox"),
]


def tag_texts(spark, patterns, texts, **options) -> dict:
    matcher = CompanyMatcher(table(spark, "company_patterns", patterns), **options)
    return dict(
        matcher.tag(
            make_df(spark, "description string", [(text,) for text in texts])
        ).collect()
    )


@pytest.mark.parametrize("patterns_per_pass", [100, 2])
def test_matches_substrings_case_insensitively(spark, patterns_per_pass):
    expected = {
        "exORBITant": ["ORB", "ORBIT", "ORB_AGAIN"],
        "CRÊMÉ and j.k. & sons, net-fox, NETFOX": ["ACCENT", "CLASS", "DOTS"],
        "Creme, JxKx & Sons, Bit  Works, Net\nFox": [],
        "x" * 200_000 + "bit works": ["ORBIT"],
        "": [],
        None: [],
    }
    assert (
        tag_texts(spark, PATTERNS, expected, patterns_per_pass=patterns_per_pass)
        == expected
    )


def test_whole_word_matching(spark):
    expected = {
        "Orb": ["ORB", "ORB_AGAIN"],
        "absorb, then (orbit) and net fox.": ["CLASS", "ORBIT"],
        "orb_ orb2 éorb netfoxes": [],
    }
    assert tag_texts(spark, PATTERNS, expected, whole_words=True) == expected


@pytest.mark.parametrize("whole_words", [False, True])
def test_literal_matching_agrees_with_regex_matching(spark, whole_words):
    rng = random.Random(1)
    alphabet = "aAsSſkKKσΣςİıiIéÉ1_ -📈"
    patterns = [
        (f"N{i}", "".join(rng.choices(alphabet, k=rng.randint(1, 3))))
        for i in range(40)
    ]
    texts = ["".join(rng.choices(alphabet, k=20)) for _ in range(300)]
    regex_match_cols = [
        F.when(matches(F.col("text"), F.lit(name), whole_words), alias)
        for alias, name in sorted(patterns)
    ]
    expected_df = make_df(spark, "text string", zip(texts)).select(
        "text", F.array_compact(F.array(*regex_match_cols))
    )
    assert tag_texts(spark, patterns, texts, whole_words=whole_words) == dict(
        expected_df.collect()
    )


def test_handles_large_dictionary(spark):
    patterns = [(f"C{i}", f"Firm{i}x|Brand {i}y") for i in range(30_000)]
    assert tag_texts(spark, patterns, ["firm7x and BRAND 29999Y"]) == {
        "firm7x and BRAND 29999Y": ["C29999", "C7"]
    }


@pytest.mark.parametrize(
    "pattern", ["", "a|", "a.b", r"a\d", r"\ba", "a\\", "(a|b)", "a+", r"\Qa\E"]
)
def test_non_literal_patterns_fall_back_to_regex(pattern):
    assert extract_literal_names(pattern) == []


def test_escaped_punctuation_is_treated_as_literal():
    names = ["A|B", "C\\", "D. (E)"]
    assert extract_literal_names("|".join(map(re.escape, names))) == names


def test_invalid_pattern_error_includes_alias(spark):
    with pytest.raises(ValueError, match="BROKEN"):
        CompanyMatcher(
            table(spark, "company_patterns", [("FINE", "a+"), ("BROKEN", "Orb(")])
        )


def test_flag_columns_round_trip_aliases_with_special_characters(spark):
    aliases = ["A.B", "C`D", "E'F\\", "G H"]
    flags_df = make_df(spark, "mentioned array<string>", [(aliases[1:],)]).select(
        build_flag_columns(aliases)
    )
    assert tuple(flags_df.first()) == (0, 1, 1, 1)
    assert flags_df.select(mentioned_from_flags(flags_df)).first()[0] == aliases[1:]


def test_rejects_aliases_with_colliding_column_names():
    with pytest.raises(ValueError, match="differ only in case"):
        build_flag_columns(["Orb", "ORB"])
