"""Rule-based sentiment scoring for negations, intensifiers, exclamation marks and emoticons.

"very good" scores higher than "good", "not good" is mildly negative, and "not very good" is milder still.
Exclamation marks amplify the last scored phrase, and each emoticon counts as a separate phrase.
"""

import re
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickpress.functions.expressions import bind_once, nested_literal
from tickpress.functions.stats import clamp

# Negation halves a word's score and flips its sign; each exclamation mark amplifies the score by 25%.
NEGATION_FACTOR = -0.5
EXCLAMATION_FACTOR = 1.25
NEGATIONS = ["cannot", "never", "no", "not"]

# Multiplier that each adverb applies to the polarity of the following word.
INTENSIFIERS = {
    **dict.fromkeys(
        ["absolutely", "exceptionally", "extremely", "incredibly", "utterly"], 1.5
    ),
    **dict.fromkeys(
        [
            "deeply",
            "especially",
            "highly",
            "really",
            "remarkably",
            "totally",
            "truly",
            "very",
        ],
        1.3,
    ),
    **dict.fromkeys(["fairly", "moderately", "somewhat"], 0.8),
    **dict.fromkeys(["barely", "hardly", "marginally", "scarcely", "slightly"], 0.5),
}

# Polarity of each emoticon. Keys are lowercase.
EMOTICONS = {
    **dict.fromkeys(["<3", ":d", ":-d", "=d"], 1.0),
    **dict.fromkeys([":p", ":-p"], 0.75),
    **dict.fromkeys([":)", ":-)", "=)", ":]"], 0.5),
    **dict.fromkeys([";)", ";-)"], 0.25),
    **dict.fromkeys([":/", ":-/", ":s", ":-s"], -0.25),
    **dict.fromkeys([":(", ":-(", "=(", ":["], -0.75),
    ":'(": -1.0,
}


class PhraseRules(NamedTuple):
    """Intensifier multipliers, emoticon polarities, and the polarities of intensifiers that have their own."""

    intensifiers: Mapping[str, float] = INTENSIFIERS
    emoticons: Mapping[str, float] = EMOTICONS
    own_polarities: Mapping[str, float] | None = None


def phrases(text: Column, rules: PhraseRules) -> Column:
    """Tokenize the lowercased text into emoticons, runs of exclamation marks, and words.

    Each word token includes its preceding negations and intensifiers. Their scope extends across "a"
    and "an", as in "not a good year", but not across punctuation. ASCII emoticons must be standalone
    tokens, otherwise every URL would match one; emoji can appear anywhere.
    """
    word_pattern = rf"(?:{_build_alternation_regex([*NEGATIONS, *rules.intensifiers])} +(?:an? +)?(?=[a-z]))*+[a-z]+"
    ascii_emoticons, emojis = (
        [emoticon for emoticon in rules.emoticons if emoticon.isascii() == is_ascii]
        for is_ascii in (True, False)
    )
    emoticon_pattern = rf"(?<!\S){_build_alternation_regex(ascii_emoticons)}(?![^\s.,!?])|{_build_alternation_regex(emojis)}"
    text = F.regexp_replace(F.lower(text), r"[\t\r\n\xA0]", " ")
    for contraction in ("n't", "n’t"):
        text = F.replace(text, F.lit(contraction), F.lit(" not"))
    return F.regexp_extract_all(text, F.lit(f"{emoticon_pattern}|{word_pattern}|!+"), 0)


def last_word(phrase: Column) -> Column:
    """Return the last word of a phrase, which the preceding words modify."""
    return F.when(phrase.contains(" "), F.substring_index(phrase, " ", -1)).otherwise(
        phrase
    )


def aggregate_phrase_scores(
    phrase_list: Column, polarities: Column, rules: PhraseRules
) -> Column:
    """Return a struct of `phrase_count`, `negated_count` and `sentiment` (mean phrase score, 0 if none is scored).

    `polarities` holds the polarity of each phrase's last word, or null if the word has none.
    """
    entries = F.arrays_zip(phrase_list.alias("text"), polarities.alias("polarity"))
    if rules.own_polarities:
        entries = F.transform(
            entries,
            lambda entry: _apply_intensifier_polarity(entry, rules.own_polarities),
        )

    def is_relevant(entry: Column) -> Column:
        letter_initial_emoticons = [
            emoticon for emoticon in rules.emoticons if "a" <= emoticon <= "{"
        ]
        return (
            entry["polarity"].isNotNull()
            | ~entry["text"].between("a", "{")
            | entry["text"].isin(letter_initial_emoticons)
        )

    phrase_scores = F.transform(
        F.filter(entries, is_relevant), lambda entry: _score_phrase(entry, rules)
    )
    return F.aggregate(
        phrase_scores,
        _make_accumulator(0.0, 0.0, 0, 0),
        _update_accumulator,
        _finalize_accumulator,
    )


def _apply_intensifier_polarity(
    entry: Column, polarities: Mapping[str, float]
) -> Column:
    """Fall back to the intensifier's polarity if the last word has none, e.g. score "awful weather" as "awful"."""
    modifier_text = F.regexp_replace(entry["text"], "( +an?)? +[a-z]+$", "")
    intensifier_polarity = F.try_element_at(
        nested_literal(polarities, "map<string, double>"), last_word(modifier_text)
    )
    use_fallback = (
        entry["polarity"].isNull()
        & entry["text"].contains(" ")
        & intensifier_polarity.isNotNull()
    )
    return F.when(
        use_fallback,
        F.struct(modifier_text.alias("text"), intensifier_polarity.alias("polarity")),
    ).otherwise(entry)


def _build_alternation_regex(alternatives: Iterable[str]) -> str:
    """Build a regex that matches the longest alternative, with a first-character lookahead to fail fast."""
    alternatives = sorted(filter(None, alternatives), key=len, reverse=True)
    first_chars = re.escape(
        "".join(sorted({alternative[0] for alternative in alternatives}))
    )
    return (
        f"(?=[{first_chars}])(?:{'|'.join(map(re.escape, alternatives))})"
        if alternatives
        else "(?!)"
    )


def _score_phrase(entry: Column, rules: PhraseRules) -> Column:
    """Return a struct of the phrase's score (null if unscored), negation flag and exclamation mark count."""
    text, polarity = entry["text"], entry["polarity"]
    intensifier_factors = nested_literal(rules.intensifiers, "map<string, double>")

    def apply_modifiers(modifiers: Column) -> Column:
        is_negated = F.arrays_overlap(
            modifiers, nested_literal(NEGATIONS, "array<string>")
        )
        intensity = F.aggregate(
            modifiers,
            F.lit(1.0),
            lambda acc, word: acc
            * F.coalesce(F.try_element_at(intensifier_factors, word), F.lit(1.0)),
        )
        score = F.when(
            is_negated, NEGATION_FACTOR * clamp(F.try_divide(polarity, intensity))
        )
        return _make_phrase_score(
            score.otherwise(clamp(polarity * intensity)), is_negated, F.lit(0)
        )

    modifiers = F.regexp_extract_all(text, F.lit("([a-z]+) "), 1)
    emoticon_polarity = F.try_element_at(
        nested_literal(rules.emoticons, "map<string, double>"), text
    )
    exclamation_count = F.when(text.startswith("!"), F.length(text)).otherwise(0)
    return F.when(
        polarity.isNotNull(), bind_once(modifiers, apply_modifiers)
    ).otherwise(_make_phrase_score(emoticon_polarity, F.lit(False), exclamation_count))


def _make_phrase_score(
    score: Column, is_negated: Column, exclamation_count: Column
) -> Column:
    return F.struct(
        score.alias("score"),
        is_negated.alias("negated"),
        exclamation_count.alias("marks"),
    )


def _update_accumulator(tally: Column, phrase: Column) -> Column:
    """Add a phrase to the accumulator. The last score is kept separate, as a later exclamation mark may boost it."""
    updated_acc = _make_accumulator(
        tally["earlier"] + tally["last"],
        phrase["score"],
        tally["phrases"] + 1,
        tally["negated"] + phrase["negated"].cast("int"),
    )
    boosted_score = clamp(
        tally["last"] * F.pow(F.lit(EXCLAMATION_FACTOR), phrase["marks"])
    )
    should_boost = (phrase["marks"] > 0) & (tally["last"] != 0)
    return (
        F.when(phrase["score"].isNotNull(), updated_acc)
        .when(should_boost, tally.withField("last", boosted_score))
        .otherwise(tally)
    )


def _make_accumulator(
    previous_sum: Column | float,
    last_score: Column | float,
    phrase_count: Column | int,
    negated_count: Column | int,
) -> Column:
    fields = {
        "earlier": previous_sum,
        "last": last_score,
        "phrases": phrase_count,
        "negated": negated_count,
    }
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _finalize_accumulator(tally: Column) -> Column:
    return F.struct(
        tally["phrases"].cast("bigint").alias("phrase_count"),
        tally["negated"].cast("bigint").alias("negated_count"),
        (
            (tally["earlier"] + tally["last"]) / F.greatest(tally["phrases"], F.lit(1))
        ).alias("sentiment"),
    )
