import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tickpress.llm.language import detect_language, train_dictionaries

LABELLED_ROWS = [
    (n, generate_text(n, 100, lang), lang)
    for n, lang in enumerate(["aa", "bb", "cc"] * 20)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return train_dictionaries(documents(spark, LABELLED_ROWS))


def test_detects_language_of_held_out_texts_of_varying_length(spark, dictionaries):
    rows = [
        (n, generate_text(1000 + n, 5 + 11 * n, lang).upper(), lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 20)
    ]
    assert all(
        row.detected_lang == row.lang
        for row in detect_language(documents(spark, rows), dictionaries).collect()
    )


def test_long_text_is_not_truncated(spark, dictionaries):
    text = " ".join([*["ta"] * 1_000_000, generate_text(1, 500_000, "bb")])
    assert (
        detect_language(documents(spark, [text]), dictionaries).first().best_lang
        == "bb"
    )


def test_training_ignores_ids_row_order_duplicates_and_invalid_rows(
    spark, dictionaries
):
    rows = [
        (None, text, lang)
        for _, text, lang in LABELLED_ROWS[::-1] + LABELLED_ROWS[:1] * 50
    ]
    invalid_rows = [(1, None, "dd"), (2, "123", "dd"), (3, "text", None)]
    assert (
        train_dictionaries(
            with_conflicting_columns(
                documents(spark, rows + invalid_rows), "lot", "excerpt"
            )
        )
        == dictionaries
    )


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    rows_by_id = collect_by_id(
        detect_language(documents(spark, EDGE_CASE_TEXTS), dictionaries)
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert rows_by_id[doc_id].best_lang in (
            dictionaries if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= rows_by_id[doc_id].confidence <= 1


def test_tied_languages_are_undetermined(spark, dictionaries):
    identical_dictionaries = {"y": dictionaries["aa"], "x": dictionaries["aa"]}
    docs = with_conflicting_columns(
        documents(spark, [(None, generate_text(1, 50))] * 2), "language", "margin"
    )
    result = detect_language(docs, identical_dictionaries).select(
        "best_lang", "margin", "detected_lang", "language"
    )
    assert_rows_equal(result, [("x", 0.0, "und", "mine")] * 2)


def test_single_language_is_compared_with_no_dictionary_baseline(spark, dictionaries):
    result = detect_language(
        documents(spark, [generate_text(99, 40, "cc"), generate_text(99, 40, "bb")]),
        {"cc": dictionaries["cc"]},
    )
    assert_rows_equal(
        result.select("doc_id", "best_lang", "detected_lang"),
        [(0, "cc", "cc"), (1, "cc", "und")],
    )


def test_oversized_model_raises(spark):
    with pytest.raises(ValueError, match="Too many languages"):
        train_dictionaries(
            documents(spark, LABELLED_ROWS), samples=1 << 14, sample_bytes=1 << 13
        )


def test_empty_input(spark, dictionaries):
    assert train_dictionaries(documents(spark, [])) == {}
    assert detect_language(documents(spark, []), dictionaries).collect() == []
    assert detect_language(documents(spark, ["text"]), {}).first().best_lang == "und"
