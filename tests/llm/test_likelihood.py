import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    ascii_lower,
    generate_text,
    split,
    with_conflicting_columns,
)
from tickpress.llm import weights
from tickpress.llm.lattice import Lattice, Trie
from tickpress.llm.likelihood import (
    END_PROBABILITY,
    build_piece_model,
    read_piece_model,
    score_documents,
)
from tickpress.llm.tokens import get_tokenizer_path

SCORES = {
    b" ta": -1,
    b"ta": -2,
    b"ko": -2,
    b" tako": -3,
    b"ak": -4,
    b"a": -3,
    b" ": -2,
    b"xx": -5,
    b"a b": 0,
}
MODEL = build_piece_model(SCORES)
PROBABILITIES = dict(zip(MODEL.pieces, np.exp(MODEL.log_probs)))


def enumerate_segmentations(data):
    if not data:
        yield []
    for length in range(1, len(data) + 1):
        if data[:length] in PROBABILITIES:
            yield from (
                [data[:length], *rest]
                for rest in enumerate_segmentations(data[length:])
            )


def weighted_segmentations(word):
    return [
        (pieces, math.prod(map(PROBABILITIES.get, pieces)))
        for pieces in enumerate_segmentations(f" {word}".encode())
    ]


def marginal_probability(word):
    return sum(weight for _, weight in weighted_segmentations(word))


def test_lattice_marginals_and_expected_counts_match_brute_force():
    counts = {"tako": 3, "takotako": 1, "a": 2, "é漢": 1, "xxxxx": 5}
    lattice = Lattice(pa.array(list(counts)), Trie(MODEL.pieces))
    expected = Counter()
    assert lattice.log_marginals(MODEL.log_probs) == pytest.approx(
        [math.log(marginal_probability(word)) for word in counts]
    )
    for word, count in counts.items():
        for pieces, weight in weighted_segmentations(word):
            for piece in pieces:
                expected[piece] += count * weight / marginal_probability(word)
    piece_counts = lattice.expected_uses(
        MODEL.log_probs, np.array(list(counts.values()))
    )
    assert piece_counts[:-1] == pytest.approx(
        [expected[piece] for piece in MODEL.pieces]
    )


def test_long_word_does_not_underflow():
    actual = Lattice(pa.array(["q" * 70_000]), Trie(MODEL.pieces)).log_marginals(
        MODEL.log_probs
    )
    assert actual == pytest.approx(
        [math.log(PROBABILITIES[b" "]) + 70_000 * math.log(PROBABILITIES[b"q"])]
    )


def test_zero_refits_uses_initial_vocabulary_scores(spark):
    texts = ["TAKO ta\nkota", None, "tako " * 500_000]
    rows_by_id = collect_by_id(
        score_documents(documents(spark, texts), MODEL, F.lit(True), refits=0)
    )
    for doc_id, text in enumerate(texts):
        word_counts = Counter(split(ascii_lower(text)))
        expected = sum(
            count * math.log10(marginal_probability(word))
            for word, count in word_counts.items()
        )
        assert rows_by_id[doc_id].score == pytest.approx(
            expected + math.log10(END_PROBABILITY)
        )


@pytest.mark.parametrize("trained_below", [0, 30])
def test_word_model_matches_brute_force_across_shards(
    spark, monkeypatch, trained_below
):
    for name, value in {
        "BROADCAST_KEYS": 10,
        "KEYS_PER_SHARD": 50,
        "BYTES_PER_TASK": 500,
    }.items():
        monkeypatch.setattr(weights, name, value)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 3 * n).title() for n in range(40)),
        *EDGE_CASE_TEXTS,
    ]
    tokenized_docs = [[*split(ascii_lower(text)), None] for text in texts]
    counts = Counter(
        token for tokens in tokenized_docs[:trained_below] for token in tokens
    )
    docs = with_conflicting_columns(
        documents(spark, [*texts, (3, texts[3]), (None, "no id")]),
        "trains",
        "score",
        "key",
    )
    rows_by_id = collect_by_id(
        score_documents(docs, MODEL, F.col("doc_id") < trained_below)
    )
    assert len(rows_by_id) == len(texts)
    for doc_id, tokens in enumerate(tokenized_docs):
        base_score = sum(
            math.log10(
                (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            )
            for token in tokens
        )
        num_in_vocab = sum(token in counts for token in tokens)
        assert rows_by_id[doc_id][1:5] == (
            doc_id >= trained_below,
            len(tokens),
            num_in_vocab,
            counts.total(),
        )
        assert rows_by_id[doc_id].base_score == pytest.approx(base_score, rel=1e-9)
        assert -math.inf < rows_by_id[doc_id].score < 0
    assert [rows_by_id[n].score for n in range(10)] == [
        rows_by_id[n].score for n in range(50, 60)
    ]


def test_refitting_raises_held_out_score_and_lowers_out_of_domain_score(spark):
    model = read_piece_model(get_tokenizer_path("piece_bpe_32k.model"))
    assert np.exp(model.log_probs).sum() == pytest.approx(1)
    docs = documents(
        spark,
        [
            generate_text(0, 200),
            "the weather was fine that day",
            *(generate_text(n, 200) for n in range(2, 40)),
        ],
    )
    before, after = (
        collect_by_id(score_documents(docs, model, F.col("doc_id") >= 2, refits))
        for refits in (0, 2)
    )
    assert after[0].score > 0.6 * before[0].score and after[1].score < before[1].score
    assert after[0].vocabulary_score == before[0].score


def test_empty_input(spark):
    assert score_documents(documents(spark, []), MODEL, F.lit(True)).collect() == []
