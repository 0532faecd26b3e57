"""Score text sentiment from -1 to 1 using a lexicon with `word` and `polarity` columns.

A scorer is any function that adds `sentiment` to a DataFrame with a cleaned `description`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpress.functions.expressions import array_sum, nested_literal, digest
from tickpress.functions.phrases import (
    PhraseRules,
    last_word,
    aggregate_phrase_scores,
    phrases,
)
from tickpress.functions.text import words
from tickpress.operators.shaping import join_summary, collect_if_small

Scorer = Callable[[DataFrame], DataFrame]

# A lexicon of up to this many words is inlined as a literal to avoid a shuffle. A larger one is joined.
MAX_INLINE_WORDS = 20_000
# Intensifiers and emoticons are compiled into a regular expression. Exceeding this limit for either is an error.
MAX_RULES = 10_000


class Lexicon:
    """A word polarity lookup with word-level and phrase-level sentiment scorers."""

    def __init__(self, entries: DataFrame, inline_limit: int = MAX_INLINE_WORDS):
        self.entries = entries.select("word", "polarity")
        self._inline = collect_if_small(
            self.entries.select("*", F.hash("word")), inline_limit
        )

    def look_up(self, df: DataFrame, tokens: Column) -> DataFrame:
        """Add `tokens` as `words`, and their `polarities`, with null for each word not in the lexicon."""
        df = df.withColumn("words", tokens)
        if self._inline is None:
            return self._join_polarities(df)
        return df.withColumn("polarities", F.transform("words", self._polarity))

    def score_words(self, df: DataFrame) -> DataFrame:
        """Add `sentiment` (the mean polarity of matched words, or 0 if none), `word_count` and `scored_count`."""
        df = self.look_up(df, words(F.col("description"))).withColumn(
            "scores", F.array_compact("polarities")
        )
        measures = {
            "word_count": F.array_size("words").cast("bigint"),
            "scored_count": F.array_size("scores").cast("bigint"),
            "sentiment": array_sum(F.col("scores"))
            / F.greatest(F.array_size("scores"), F.lit(1)),
        }
        return df.withColumns(measures).drop("words", "polarities", "scores")

    def phrase_rules(self, intensities: DataFrame, emoticons: DataFrame) -> PhraseRules:
        """Build phrase rules from `intensities` (`word`, `factor`) and `emoticons` (`emoticon`, `polarity`)."""
        intensifier_polarities = self.entries.join(intensities, "word", "left_semi")
        tables = [
            intensities.select("word", "factor"),
            emoticons.select("emoticon", "polarity"),
            intensifier_polarities,
        ]
        collected_tables = [collect_if_small(table, MAX_RULES) for table in tables]
        if None in collected_tables:
            raise ValueError(
                f"There can be at most {MAX_RULES:,} intensifiers, and as many emoticons."
            )
        return PhraseRules(*map(dict, collected_tables))

    def score_phrases(
        self, df: DataFrame, rules: PhraseRules = PhraseRules()
    ) -> DataFrame:
        """Add `sentiment`, accounting for negation, intensifiers, exclamation marks and emoticons.

        `phrase_count` is the number of scored phrases, and `negated_count` is how many of them were negated.
        """
        df = df.withColumn("phrases", phrases(F.col("description"), rules))
        df = self.look_up(df, F.transform("phrases", last_word))
        scored = df.withColumn(
            "tally",
            aggregate_phrase_scores(F.col("phrases"), F.col("polarities"), rules),
        )
        return scored.select("*", "tally.*").drop(
            "phrases", "words", "polarities", "tally"
        )

    def _polarity(self, word: Column) -> Column:
        """Look up a word's polarity. Spark map lookups are linear, so the lexicon is hash-bucketed into small maps."""
        bucket_mask = (1 << len(self._inline).bit_length()) - 1
        buckets = [{} for _ in range(bucket_mask + 1)]
        for lexicon_word, polarity, word_hash in self._inline:
            buckets[word_hash & bucket_mask][lexicon_word] = polarity
        hash_table = nested_literal(buckets, "array<map<string, double>>")
        return F.try_element_at(
            F.get(hash_table, F.hash(word).bitwiseAND(bucket_mask)), word
        )

    def _join_polarities(self, df: DataFrame) -> DataFrame:
        """Explode each distinct text into words, join them to the lexicon and collect the polarities in word order."""
        keyed = df.withColumn("text_id", digest(F.array_join("words", " ")))
        texts = keyed.select("text_id", "words").distinct()
        tokens = texts.select("text_id", F.posexplode("words").alias("at", "word"))
        ordered_polarities = F.sort_array(F.collect_list(F.struct("at", "polarity")))[
            "polarity"
        ]
        text_polarities = (
            tokens.join(self.entries, "word", "left")
            .groupBy("text_id")
            .agg(ordered_polarities.alias("polarities"))
        )
        polarities = F.when(F.isnotnull("words"), F.coalesce("polarities", F.array()))
        return (
            join_summary(keyed, text_polarities, ["text_id"], "left")
            .withColumn("polarities", polarities)
            .drop("text_id")
        )
