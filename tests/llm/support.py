"""Helpers for building small test corpora. All texts, languages and junk samples are synthetic."""

import itertools
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": "ta ko mi ra nu shi ke yo wa ne".split(),
    "bb": "bel grün dor fisch zug pfad lich ung äst würz".split(),
    "cc": "при вет мир до ска за ли ство ок ну".split(),
}
VOCABULARIES = {
    lang: [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in itertools.product(syllables, repeat=length)
    ]
    for lang, syllables in SYLLABLES.items()
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  padded\ton\nall\r\nsides ",
    "no break em\x1cseparator\x85next",
    "nul\x00inside nul\x00 nul",
    "İSTANBUL ÀÉ Straße 漢字 🙂🙂",
    "12345 !!! ...",
    "x" * 3000,
]


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate text by sampling words from a Zipf distribution."""
    vocabulary = VOCABULARIES[lang]
    weights = [1 / (rank + 1) for rank in range(len(vocabulary))]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=num_words))


def numbered(prefix: str, num_words: int) -> list[str]:
    """Return sequentially numbered words that are unique to `prefix`."""
    return [f"{prefix}{i}" for i in range(num_words)]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, rows: Iterable[str | None | tuple]) -> DataFrame:
    """Create a DataFrame from plain texts (using the index as ID) or tuples of the leading SCHEMA columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(spark, SCHEMA, rows).coalesce(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add constant columns with the given names, plus a map column whose dotted name requires quoting."""
    dotted_map_col = F.create_map(F.lit(1), F.lit(2)).alias("a.b")
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in names), dotted_map_col
    )


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
