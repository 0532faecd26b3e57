import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    numbered,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tickpress.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    jensen_shannon_distance,
    fit_language_profiles,
)

CLEAN_ROWS = [
    (n, generate_text(n, 60 + 7 * n, lang), lang)
    for n, lang in enumerate(["aa", "bb", "cc"] * 15)
]
# Synthetic junk: symbol-heavy text, all caps, a navigation menu, numbers, and a word list with no stop words.
JUNK_TEXTS = [
    generate_text(1, 200).replace(" ", "$$$ "),
    generate_text(2, 200).upper(),
    " | ".join(word for word in generate_text(3, 400).split() if len(word) > 5),
    " ".join(numbered("90", 200)),
    " ".join(word for word in generate_text(4, 900).split() if len(word) > 5),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(
        documents(
            spark,
            [
                *CLEAN_ROWS,
                *((None, text, "aa") for text in JUNK_TEXTS + EDGE_CASE_TEXTS),
            ],
        )
    )


def reference_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_brute_force(spark, profiles):
    half_repeated, over_half_repeated = (
        " ".join(numbered("r", 15) * 2 + numbered("u", n_unique))
        for n_unique in (30, 29)
    )
    duplicate_lines = "a b\n\na b\n \n \na b\r\n<c>\n<c>"
    texts = [
        *EDGE_CASE_TEXTS,
        *JUNK_TEXTS,
        half_repeated,
        over_half_repeated,
        duplicate_lines,
        "a a a a",
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(5, 400_000),
    ]
    result = apply_quality_rules(documents(spark, texts), profiles)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    metrics_df = result.select("doc_id", *count_cols, "base_failed")
    assert_rows_equal(
        metrics_df,
        [(doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)],
    )
    assert result.filter("base_failed AND kept").isEmpty()


def test_rejects_junk_and_keeps_held_out_clean_text(spark, profiles):
    held_out = [
        (100 + n, generate_text(100 + n, 55 + 9 * n, lang), lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 20)
    ]
    rows_by_id = collect_by_id(
        apply_quality_rules(
            documents(
                spark,
                [*((n, text, "aa") for n, text in enumerate(JUNK_TEXTS)), *held_out],
            ),
            profiles,
        )
    )
    assert [
        (rows_by_id[n].base_failed, rows_by_id[n].kept) for n in range(len(JUNK_TEXTS))
    ] == [(False, False)] * len(JUNK_TEXTS)
    assert all(
        rows_by_id[n].kept and rows_by_id[n].nearest_lang == lang
        for n, _, lang in held_out
    )

    profile = profiles[0]
    counts = Counter(held_out[0][1].split())
    common_word_freqs = [counts[word] / 55 for word in profile.words]
    distribution = np.array([*common_word_freqs, 0, 1 - sum(common_word_freqs)])
    assert rows_by_id[100].word_distance == pytest.approx(
        jensen_shannon_distance(distribution, profile.word_shares)
    )


@pytest.mark.parametrize(
    "junk", [JUNK_TEXTS[0], JUNK_TEXTS[2]], ids=["symbols", "menu"]
)
def test_profile_is_robust_to_one_third_duplicate_junk(spark, junk):
    clean_rows = [(n, generate_text(n, 200), None) for n in range(40)]
    docs = documents(spark, clean_rows + [(100 + n, junk, None) for n in range(20)])
    assert_rows_equal(
        apply_quality_rules(docs, fit_language_profiles(docs))
        .filter("kept")
        .select("doc_id"),
        [(n,) for n in range(40)],
    )


def test_unlabelled_mixed_language_profile_does_not_accept_junk(spark):
    docs = documents(
        spark,
        [
            *CLEAN_ROWS,
            *((100 + n, text, None) for n, text, _ in CLEAN_ROWS),
            (-1, JUNK_TEXTS[4], "aa"),
        ],
    )
    assert_rows_equal(
        apply_quality_rules(docs, fit_language_profiles(docs))
        .filter("NOT kept")
        .select("doc_id"),
        [(-1,)],
    )


def test_word_distance_check_skips_short_texts_and_unknown_languages(spark, profiles):
    foreign_text = " ".join(word[::-1] + "x" for word in generate_text(1, 200).split())
    rows = [
        (0, "$$$ ###", "aa"),
        (1, foreign_text, "zz"),
        (2, foreign_text, None),
        (3, foreign_text, "aa"),
    ]
    rows.append((4, generate_text(1, 200, "bb"), "aa"))
    rows_by_id = collect_by_id(
        apply_quality_rules(
            documents(spark, rows), profiles, QualityThresholds(min_words=1)
        )
    )
    assert [rows_by_id[n].kept for n in range(5)] == [True, True, True, False, True]
    assert (
        rows_by_id[0].char_distance,
        rows_by_id[0].word_distance,
        rows_by_id[1].word_distance,
    ) == (None, None, None)


def test_jensen_shannon_distance_matches_known_values():
    distance_to_uniform = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert jensen_shannon_distance(
        np.array([[1, 0], [0, 1], [0.5, 0.5]]), np.array([1, 0])
    ) == pytest.approx([0, 1, distance_to_uniform])


def test_handles_duplicate_rows_null_ids_and_conflicting_columns_without_profiles(
    spark,
):
    docs = with_conflicting_columns(
        documents(spark, [(1, JUNK_TEXTS[0]), (1, JUNK_TEXTS[0]), (None, None)]),
        "measures",
        "kept",
    )
    result = apply_quality_rules(docs, fit_language_profiles(docs)).select(
        "doc_id", "kept", "measures", "nearest_lang"
    )
    assert_rows_equal(
        result,
        [(1, True, "mine", None), (1, True, "mine", None), (None, False, "mine", None)],
    )


def test_empty_input(spark, profiles):
    assert fit_language_profiles(documents(spark, [])) == []
    assert apply_quality_rules(documents(spark, []), profiles).collect() == []
