"""Query tests on the sample data. Exact results are checked against reference SQL, others against labels."""

import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import collect_by_id, split
from tests.support import assert_rows_equal
from tickpress.llm import queries, queries_sql
from tickpress.llm.tokens import get_tokenizer_path


def fraction_matching(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    "name", ["substring_dedup", "nearest_vectors", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, data_root, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_root}/sf0.01/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    result = getattr(queries, name)(spark, f"{data_root}/sf0.01").toArrow()
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(result, expected)


def test_language_predictions_are_accurate_on_held_out_documents(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    predictions_df = queries.language_predictions(spark, sf_dir).join(
        queries.read_documents(spark, sf_dir), "doc_id"
    )
    assert (
        fraction_matching(predictions_df.filter("held_out"), "lang_pred = lang") > 0.98
    )


@pytest.mark.parametrize(
    ("query", "length", "caught"),
    [(queries.quality_verdicts, "n_words", 0.95)],
)
def test_quality_filters_match_labels(spark, data_root, query, length, caught):
    labels_df = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    predictions_df = (
        query(spark, f"{data_root}/sf0.01")
        .join(labels_df, "doc_id")
        .filter(F.col(length) > 50)
    )
    assert fraction_matching(predictions_df.filter("quality = 1"), "kept") > 0.99
    assert fraction_matching(predictions_df.filter("quality = 0"), "NOT kept") > caught


@pytest.fixture(scope="module")
def sample(spark, data_root):
    """Return the smallest dataset's directory and its texts keyed by document ID."""
    sf_dir = f"{data_root}/sf0.001"
    return sf_dir, {
        doc_id: row.text
        for doc_id, row in collect_by_id(queries.read_documents(spark, sf_dir)).items()
    }


def test_source_mix_preserves_corpus_size(spark, sample):
    sf_dir, texts = sample
    rows_by_id = collect_by_id(queries.source_mix(spark, sf_dir))
    assert {doc_id: row.size for doc_id, row in rows_by_id.items()} == {
        n: len(split(text)) for n, text in texts.items()
    }
    sources = {row.source for row in rows_by_id.values()}
    assert (
        abs(sum(row.taken - row.size for row in rows_by_id.values()))
        <= len(sources) / 2
    )


def test_balanced_shards_assigns_every_document_with_correct_checksum(spark, sample):
    sf_dir, texts = sample
    rows_by_id = collect_by_id(queries.balanced_shards(spark, sf_dir))
    assert {n: row.text_crc32 for n, row in rows_by_id.items()} == {
        n: zlib.crc32(t.encode()) for n, t in texts.items()
    }
    assert {row.shard for row in rows_by_id.values()} == set(range(24))


def test_lattice_scores_holds_out_one_fifth_of_documents(spark, sample):
    sf_dir, texts = sample
    train_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 != 1
    }
    num_train_tokens = sum(len(split(texts[doc_id])) + 1 for doc_id in train_ids)
    scores_df = queries.lattice_scores(spark, sf_dir).select(
        "doc_id", "held_out", "train_tokens"
    )
    assert_rows_equal(
        scores_df,
        [(doc_id, doc_id not in train_ids, num_train_tokens) for doc_id in texts],
    )


def test_packed_piece_checksums_match_token_ids(spark, sample):
    sf_dir, texts = sample
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.PACKING_TOKENIZER)))
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected += [
            (doc_id, zlib.crc32(ids[max(end - 1024, 0) : end]))
            for end in range(len(ids), 0, -1024)
        ]
    assert_rows_equal(
        queries.packed_sequences(spark, sf_dir).select("doc_id", "ids_crc32"), expected
    )
