from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split,
    with_conflicting_columns,
)
from tickpress.llm.corpus import store
from tickpress.llm.tokens import get_tokenizer_path


def test_each_stage_produces_expected_output(spark):
    passage = generate_text(999, 70)
    texts = dict(enumerate(generate_text(n, 150) for n in range(30)))
    texts |= {10: f"{texts[10]} first\n{passage}", 11: f"{texts[11]} second\n{passage}"}
    # Synthetic cases: an exact duplicate, a near duplicate and a junk document.
    texts |= {
        30: texts[0],
        31: f"{texts[1]} ta",
        32: generate_text(32, 150).replace(" ", "$$$ "),
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 40))
    rows = [
        (n, text, "aa", "small" if 10 <= n < 13 else None) for n, text in texts.items()
    ]
    docs = documents(
        spark, [*rows, rows[5], (None, generate_text(77, 150), None, None)]
    )
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("long")),
        "kept",
        "n_words",
        "others",
        "spans",
    )

    outputs, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, ""))
        outputs.append(docs.collect())
    filtered, doc_deduped, span_deduped, mixed, pieces = outputs

    assert Counter(row.doc_id for row in filtered) == Counter([*range(32), 5, None])
    assert sorted(row.doc_id for row in doc_deduped) == list(range(30))
    assert {row.doc_id: row.text for row in span_deduped} == {
        n: texts[n] for n in range(30)
    } | {11: f"{generate_text(11, 150)} second"}
    assert sum(len(split(row.text)) for row in mixed) == sum(
        len(split(row.text)) for row in span_deduped
    )
    assert Counter(row.doc_id for row in mixed if row.source) == {10: 3, 11: 3, 12: 3}
    assert all(
        row.n_chars == len(row.text) and row.kept == row.n_words == row.others == "mine"
        for row in mixed
    )
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    decoded = Counter(
        tokenizer.decode(np.frombuffer(piece.ids, "<u4")[:-1].tolist())
        for piece in pieces
    )
    assert decoded == Counter(row.text for row in mixed)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_output_is_empty_without_valid_documents(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_long_text_is_not_truncated(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(300_000))
    documents(spark, [text, text]).write.parquet(f"{tmp_path}/documents.parquet")
    ids = b"".join(
        piece.ids
        for piece in corpus_pipeline.run(spark, str(tmp_path))
        .orderBy("piece")
        .collect()
    )
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    assert tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()) == text
