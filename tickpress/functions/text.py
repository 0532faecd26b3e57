"""HTML cleaning, tokenization and multi-pattern name matching for feed text.

Spark has no built-in function for HTML entity decoding or multi-pattern search, so both run as Arrow
UDFs. When chained, they share a single round trip to the Python worker. Their helpers are nested
functions that are serialized with the task, so executors do not need this package installed.
"""

import html
from collections.abc import Collection, Mapping

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Treat anything between angle brackets as a tag, even if it spans multiple lines.
HTML_TAG_PATTERN = "<[^>]+>"


def clean_html(text: Column) -> Column:
    """Decode HTML5 character references once, then strip tags, including escaped ones. Whitespace is preserved."""

    def clean_batch(texts: pa.Array) -> pa.Array:
        has_ampersand = pc.match_substring(texts, "&").fill_null(False)
        # Truncate numeric references: Python rejects integers with thousands of digits, and eight already exceed Unicode.
        sanitized = pc.replace_substring_regex(
            texts.filter(has_ampersand), "&#0*([0-9]{1,8})[0-9]*", r"&#\1"
        )
        decoded = pa.array(
            [
                html.unescape(markup)
                for markup in sanitized.to_numpy(zero_copy_only=False)
            ],
            texts.type,
        )
        return pc.replace_substring_regex(
            pc.replace_with_mask(texts, has_ampersand, decoded), HTML_TAG_PATTERN, ""
        )

    return F.arrow_udf(clean_batch, "string")(F.make_valid_utf8(text))


def words(text: Column) -> Column:
    """Tokenize the lowercased text into runs of a-z, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0)


def collapse_space(text: Column) -> Column:
    """Collapse each run of spaces, tabs and line breaks into a single space, then trim."""
    return F.trim(F.regexp_replace(text, r"[ \t\r\n]{2,}|[\t\r\n]", " "))


def find_names(
    text: Column,
    labels_by_name: Mapping[str, Collection[str]],
    whole_words: bool = False,
) -> Column:
    """Match names case-insensitively and return a struct of their `labels` and the input `text`.

    An Aho-Corasick automaton scans the text once, so the cost does not grow with the number of names.
    Overlapping matches are included. With `whole_words`, matches adjacent to a letter, digit or underscore
    are ignored. Use the returned text downstream: `clean_html` runs twice if its output is also used elsewhere.
    """
    if not labels_by_name:
        return F.struct(
            F.array().cast("array<string>").alias("labels"), text.alias("text")
        )

    def fold_case(texts: pa.Array) -> list[str]:
        """Case-fold per character, like a case-insensitive regex: ς matches σ, but ß does not match ss."""
        return (
            pc.utf8_lower(pc.utf8_upper(texts.fill_null("")))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    automaton = ahocorasick.Automaton()
    for name, labels in zip(
        fold_case(pa.array(list(labels_by_name))), labels_by_name.values()
    ):
        _, existing_labels = automaton.get(name, (0, ()))
        automaton.add_word(name, (len(name), (*existing_labels, *labels)))
    automaton.make_automaton()

    def is_whole_word(value: str, start: int, end: int) -> bool:
        adjacent_chars = value[max(start - 1, 0) : start] + value[end : end + 1]
        return not any(
            char.isalpha() or char.isdecimal() or char == "_" for char in adjacent_chars
        )

    def find_labels(value: str) -> list[str]:
        matched_labels = set()
        for last_index, (length, labels) in automaton.iter(value):
            if not whole_words or is_whole_word(
                value, last_index + 1 - length, last_index + 1
            ):
                matched_labels.update(labels)
        return sorted(matched_labels)

    def search_batch(texts: pa.Array) -> pa.Array:
        labels = pa.array(
            [find_labels(value) for value in fold_case(texts)], pa.list_(texts.type)
        )
        return pa.StructArray.from_arrays([labels, texts], ["labels", "text"])

    return F.arrow_udf(search_batch, "labels array<string>, text string")(text)
