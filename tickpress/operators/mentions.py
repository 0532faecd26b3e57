"""Detect company mentions in text.

The company dictionary has two tables. `company_patterns` maps each alias to a regular expression,
matched case-insensitively anywhere in the text. `company_aliases` maps each ticker to its alias.
"""

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickpress.functions.expressions import quoted, sql_string_literal
from tickpress.functions.text import find_names
from tickpress.operators.shaping import collect_if_small
from tickpress.session import materialize

# Maximum number of patterns sent to the executors at a time (tens of megabytes once compiled).
PATTERNS_PER_PASS = 50_000

# A literal name contains no regex metacharacters other than escaped punctuation.
_LITERAL_NAME_PATTERN = r"(?:[^\\.^$*+?()\[\]{}|]|\\[^0-9A-Za-z])+"
_FLAG_COLUMN_PATTERN = re.compile("is_(.*)_mentioned", re.DOTALL)


class CompanyMatcher:
    """Tags texts with the company aliases they mention. Fails fast on an invalid regex.

    Most patterns are literal names joined by `|`, and all of those are matched in a single scan of the
    text; only true regular expressions need a separate search each. Matching requires no shuffle. A dictionary
    with more than `patterns_per_pass` entries is applied in several passes, materializing the rows in between.
    """

    def __init__(
        self,
        patterns: DataFrame,
        whole_words: bool = False,
        patterns_per_pass: int = PATTERNS_PER_PASS,
    ):
        self.patterns = patterns.select("company_alias", "name_pattern")
        self._whole_words = whole_words
        self._patterns_per_pass = patterns_per_pass
        self._only_pass = collect_if_small(self.patterns, patterns_per_pass)
        for alias, pattern in itertools.chain.from_iterable(self._passes()):
            if not extract_literal_names(pattern):
                _validate_regex(patterns.sparkSession, alias, pattern)

    def aliases(self) -> list[str]:
        """Return all aliases in code point order, for use in column names."""
        return sorted({alias for batch in self._passes() for alias, _ in batch})

    def tag(
        self, df: DataFrame, text_col: str = "description", output: str = "mentioned"
    ) -> DataFrame:
        """Add a sorted array of the aliases mentioned in `text_col`. The array may be empty but is never null."""
        batches = self._passes()
        df = self._search(df, next(batches), text_col, output)
        for batch in batches:
            df = self._search(materialize(df), batch, text_col, "more")
            df = df.withColumn(
                output, F.sort_array(F.array_union(output, "more"))
            ).drop("more")
        return df

    def _passes(self) -> Iterator[Sequence[Row]]:
        """Yield the patterns in bounded batches, using keyset pagination on the unique alias."""
        if self._only_pass is not None:
            yield self._only_pass
            return
        remaining = self.patterns
        while batch := remaining.orderBy("company_alias").take(self._patterns_per_pass):
            yield batch
            remaining = self.patterns.filter(
                F.col("company_alias") > batch[-1].company_alias
            )

    def _search(
        self, df: DataFrame, batch: Sequence[Row], text_col: str, output: str
    ) -> DataFrame:
        searched_text = F.col("searched.text")
        matched_aliases = F.col("searched.labels")
        aliases_by_name = defaultdict(list)
        regex_matches = []
        for alias, pattern in batch:
            if names := extract_literal_names(pattern):
                for name in names:
                    aliases_by_name[name].append(alias)
            else:
                regex_matches.append(
                    F.when(
                        matches(searched_text, F.lit(pattern), self._whole_words), alias
                    )
                )
        if regex_matches:
            matched_aliases = F.array_union(
                matched_aliases, F.array_compact(F.array(*regex_matches))
            )
        searched = df.withColumn(
            "searched", find_names(F.col(text_col), aliases_by_name, self._whole_words)
        )
        return searched.withColumns(
            {text_col: searched_text, output: F.sort_array(matched_aliases)}
        ).drop("searched")


def extract_literal_names(pattern: str) -> list[str]:
    """Return the unescaped names if the pattern is only literals joined by `|`, otherwise an empty list."""
    names = re.findall(_LITERAL_NAME_PATTERN, pattern)
    if "|".join(names) != pattern:
        return []
    return [re.sub(r"\\(.)", r"\1", name, flags=re.DOTALL) for name in names]


def matches(text: Column, pattern: Column, whole_words: bool = False) -> Column:
    """Return whether the regular expression matches anywhere in the text, ignoring case.

    With `whole_words`, the match must not be adjacent to a letter, digit or underscore.
    """
    if whole_words:
        pattern = F.concat(
            F.lit(r"(?<![\p{L}\p{Nd}_])(?:"), pattern, F.lit(r")(?![\p{L}\p{Nd}_])")
        )
    return F.rlike(text, F.concat(F.lit("(?iu)"), pattern))


def join_tickers(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Join on `company_alias` to produce one row per matching ticker, added as `company`."""
    return df.join(aliases.withColumnRenamed("ticker", "company"), "company_alias")


def filter_tracked_companies(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Keep the rows whose `company` is a ticker in `aliases`."""
    return df.join(
        aliases.select(F.col("ticker").alias("company")), "company", "left_semi"
    )


def flag_column_name(alias: str) -> str:
    """Return the name of an alias's 0/1 flag column in the enriched table."""
    return f"is_{alias}_mentioned"


def get_flagged_aliases(df: DataFrame) -> list[str]:
    """Return the aliases that have a flag column, in column order."""
    return [
        match[1] for match in map(_FLAG_COLUMN_PATTERN.fullmatch, df.columns) if match
    ]


def build_flag_columns(aliases: Sequence[str]) -> list[Column]:
    """Build one 0/1 flag column per alias from the `mentioned` array."""
    lowercase_counts = Counter(alias.lower() for alias in aliases)
    if collisions := [
        alias for alias in aliases if lowercase_counts[alias.lower()] > 1
    ]:
        raise ValueError(
            f"Aliases that differ only in case cannot name columns: {collisions}"
        )
    return [
        F.expr(
            f"if(array_contains(mentioned, {sql_string_literal(alias)}), 1, 0) AS {quoted(flag_column_name(alias))}"
        )
        for alias in aliases
    ]


def mentioned_from_flags(df: DataFrame) -> Column:
    """Return an array of the aliases whose flag is set."""
    flag_exprs = (
        f"if({quoted(flag_column_name(alias))} = 1, {sql_string_literal(alias)}, NULL)"
        for alias in get_flagged_aliases(df)
    )
    return F.array_compact(
        F.expr(f"array({', '.join(flag_exprs)})").cast("array<string>")
    )


def _validate_regex(spark: SparkSession, alias: str, pattern: str) -> None:
    """Compile the pattern on the JVM, since Spark uses Java regex syntax, to fail before any output is overwritten."""
    try:
        getattr(spark._jvm, "java.util.regex.Pattern").compile(pattern)
    except (IllegalArgumentException, Py4JJavaError) as error:
        raise ValueError(
            f"The pattern of {alias} is not a regular expression: {pattern}"
        ) from error
