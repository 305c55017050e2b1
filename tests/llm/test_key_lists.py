"""Tests for semi-joins and anti-joins against key lists of any size."""

import pytest
from pyspark.sql import functions as F

from factorpanel.llm import key_lists
from factorpanel.llm.key_lists import (
    bloom_semi_join,
    split_by_bloom_filter,
    bloom_anti_join,
    join_sparse_lookup,
)
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import make_table

STRATEGY_CONFIGS = {
    "broadcast": {},
    "roomy filter": {"BROADCAST_KEYS": -1},
    "crowded filter": {"BROADCAST_KEYS": -1, "FILTER_WORDS": 4},
    "no filter": {"BROADCAST_KEYS": -1, "FILTER_WORDS": 1},
}


@pytest.mark.parametrize("way", STRATEGY_CONFIGS)
def test_every_join_strategy_returns_exact_results(
    spark, as_on_a_cluster, monkeypatch, way
):
    for name, value in STRATEGY_CONFIGS[way].items():
        monkeypatch.setattr(key_lists, name, value)
    rows = [(n, "own", "own") for n in [*range(-200, 200), None, None, 1, 1, 2]]
    lookup_ids = [*range(-200, 300, 3), None, 1]
    table = make_table(spark, rows, "doc_id int, _word string, _bits string")
    keys = make_table(spark, zip(lookup_ids), "doc_id long")
    assert_same_rows(
        bloom_semi_join(table, keys), [row for row in rows if row[0] in lookup_ids]
    )
    assert_same_rows(
        bloom_anti_join(table, keys), [row for row in rows if row[0] not in lookup_ids]
    )
    assert_same_rows(bloom_anti_join(table, keys.limit(0)), rows)
    assert bloom_semi_join(table, keys.limit(0)).isEmpty()
    join_keys = {"doc_id": F.col("doc_id")}
    joined = join_sparse_lookup(
        table, keys.distinct(), join_keys, lambda key: {"found": key.isNotNull()}
    )
    assert_same_rows(joined, [(*row, row[0] in lookup_ids) for row in rows])


def test_small_key_list_avoids_shuffle(spark, as_on_a_cluster):
    assert "hashpartitioning" not in get_physical_plan(
        bloom_anti_join(spark.range(99), spark.range(9))
    )


def test_bloom_filter_has_few_false_positives_at_eight_keys_per_word(
    spark, monkeypatch
):
    monkeypatch.setattr(key_lists, "FILTER_WORDS", 1_000)
    split = split_by_bloom_filter(spark.range(108_000), spark.range(8_000))
    assert 8_000 <= split.doubtful.count() < 8_000 + 5_000
