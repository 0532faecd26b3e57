import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tickpress.llm import sharding
from tickpress.llm.sharding import assign_shards, place_by_dot_product, write_shards


def generate_varied_texts(count):
    """Generate texts of widely varying length whose byte size is only weakly correlated with word count."""
    rng = random.Random(0)
    return [
        f"{n} " + ("w" * rng.choice([1, 4, 15]) + " ") * int(rng.lognormvariate(3, 1))
        for n in range(count)
    ]


def group_by_shard(assigned_df):
    shards = defaultdict(list)
    for row in assigned_df.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def relative_imbalance(shards, metric_fn):
    totals = [sum(map(metric_fn, rows)) for rows in shards.values()]
    return (max(totals) - min(totals)) / np.mean(totals)


def test_places_group_in_shard_with_matching_remaining_capacity():
    remaining_capacity = np.array([[0.9, 0.2], [0.3, 1.0]])
    assert place_by_dot_product(
        np.array([[0.0, 0.3], [0.3, 0.0]]), remaining_capacity, np.ones(2)
    ).tolist() == [1, 0]


@pytest.mark.parametrize("groups_per_lane", [50_000, 700])
def test_balances_all_metrics_and_colocates_duplicates(
    spark, monkeypatch, groups_per_lane
):
    monkeypatch.setattr(sharding, "GROUPS_PER_LANE", groups_per_lane)
    texts = generate_varied_texts(3000)
    shards = group_by_shard(assign_shards(documents(spark, texts + texts[:200] * 3), 6))
    assert sorted(shards) == list(range(6))
    assert relative_imbalance(shards, lambda row: row.size) < 0.01
    assert relative_imbalance(shards, lambda row: len(split(row.text))) < 0.02
    assert relative_imbalance(shards, lambda row: 1) < 0.03
    assert sum(len({row.text for row in rows}) for rows in shards.values()) == len(
        texts
    )


def test_skewed_duplicate_group_is_split_across_shards(spark):
    shards = group_by_shard(
        assign_shards(
            documents(spark, generate_varied_texts(4000) + ["copy " * 50] * 2000), 8
        )
    )
    assert relative_imbalance(shards, lambda row: row.size) < 0.02


def test_assignment_is_independent_of_row_order_and_partitioning(spark):
    rows = list(enumerate(generate_varied_texts(200) + ["tie a", "tie b"] * 5))
    assert_rows_equal(
        assign_shards(documents(spark, rows), 5),
        assign_shards(documents(spark, rows[::-1]).repartition(7), 5),
    )


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 600_000]),
        (3, "one"),
        (3, "one"),
        (None, None),
        (None, "no id"),
    ]
    assigned_df = assign_shards(
        with_conflicting_columns(documents(spark, rows), "digest", "run", "shard"), 24
    )
    group_by_shard(assigned_df)
    expected = [
        (doc_id, len((text or "").encode()) + 8, "mine", "mine")
        for doc_id, text in rows
    ]
    assert_rows_equal(assigned_df.select("doc_id", "size", "digest", "run"), expected)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, generate_varied_texts(100)), 3),
        f"{tmp_path}/shards",
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
