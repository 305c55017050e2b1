"""Tests for k-d tree sharding."""

from itertools import accumulate
from random import Random

import numpy as np
from pyspark.sql import functions as F

from factorpanel.llm import sharding
from factorpanel.llm.sharding import assign_shards, text_size, write_shards
from tests.helpers import get_physical_plan, sorted_rows
from tests.llm.corpora import assert_only_adds_columns, make_table


def assert_contiguous_slots(sharded) -> None:
    for _, slots in sharded.groupBy("shard").agg(F.collect_list("slot")).collect():
        assert sorted(slots) == list(range(len(slots)))


def test_grid_is_partitioned_into_quadrants(spark, tmp_path):
    grid = spark.range(400).selectExpr(
        "id AS doc_id",
        "lpad(id, 9, '0') AS text",
        "id % 20 AS x",
        "1000 * (id div 20) AS y",
    )
    sharded = assign_shards(grid, ["x", "y"], target_bytes=1_000)
    bounds = sharded.groupBy("shard").agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    )
    assert sorted_rows(bounds) == [
        (0, 0, 9, 0, 9_000),
        (1, 0, 9, 10_000, 19_000),
        (2, 10, 19, 0, 9_000),
        (3, 10, 19, 10_000, 19_000),
    ]
    plan = get_physical_plan(sharded)
    assert "Python" not in plan and "NestedLoop" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    write_shards(sharded, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards/shard=3")).count() == 100


def test_splits_hot_keys_but_not_small_duplicate_groups(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(sharding, "RUN_BYTES", 2_000)
    rng = Random(15)
    texts = [f"{n} " * rng.randint(1, 20) for n in range(600)] * 2 + ["hot " * 10] * 600
    rows = [
        (n, text, "big" if len(text) % 5 == 0 else text[0])
        for n, text in enumerate(texts)
    ]
    docs = make_table(spark, rows, "doc_id long, text string, source string")
    sharded = assign_shards(docs, ["source", F.length("text")], shards=5).cache()

    sizes = [
        size
        for _, size in sorted_rows(sharded.groupBy("shard").agg(F.sum(text_size())))
    ]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 4 * 81
    split_texts = (
        sharded.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1")
    )
    assert sorted_rows(split_texts.select("text")) == [("hot " * 10,)]
    assert_contiguous_slots(sharded)
    resharded = assign_shards(
        docs.repartition(7), ["source", F.length("text")], shards=5
    )
    assert sorted_rows(resharded) == sorted_rows(sharded)


def test_shards_match_recursive_kd_tree_leaves(spark):
    rng, expected = Random(21), {}
    points = [
        (rng.expovariate(1), rng.gauss(0, 1e6), rng.random() ** 3) for _ in range(500)
    ]
    texts = [f"{n} " * int(rng.paretovariate(1.5)) for n in range(500)]

    def split_node(doc_ids: list[int], first_shard: int, n_shards: int) -> None:
        if n_shards == 1:
            return expected.update(dict.fromkeys(doc_ids, first_shard))
        axis = np.argmax(
            np.ptp([points[n] for n in doc_ids], axis=0) / np.ptp(points, axis=0)
        )
        doc_ids, n_left = (
            sorted(doc_ids, key=lambda n: points[n][axis]),
            (n_shards + 1) // 2,
        )
        cumulative_bytes = np.array(
            [0, *accumulate(len(texts[n]) + 1 for n in doc_ids)]
        )
        split_at = np.argmin(
            abs(cumulative_bytes - cumulative_bytes[-1] * n_left / n_shards)
        )
        split_node(doc_ids[:split_at], first_shard, n_left)
        split_node(doc_ids[split_at:], first_shard + n_left, n_shards - n_left)

    split_node(list(range(500)), 0, 7)
    rows = [(n, texts[n], *points[n]) for n in range(500)]
    docs = make_table(
        spark, rows, "doc_id long, text string, x double, y double, z double"
    )
    assert (
        dict(assign_shards(docs, list("xyz"), 7).select("doc_id", "shard").collect())
        == expected
    )


def test_duplicates_that_fit_in_one_shard_are_colocated(spark):
    docs = spark.range(27 * 10).selectExpr(
        "id AS doc_id", "lpad(id % 27, 9, '0') AS text"
    )
    sharded = assign_shards(docs, [F.col("text").cast("int")], shards=8).toPandas()
    assert sharded.groupby("text").shard.nunique().max() == 1
    assert sorted(sharded.shard.value_counts()) == [30] * 5 + [40] * 3


def test_handles_edge_case_rows(odd_docs, no_docs):
    sharded = assign_shards(
        odd_docs, ["lang", "n_chars", F.lit(float("nan"))], shards=3
    )
    assert_only_adds_columns(sharded, odd_docs, "shard", "slot")
    assert_contiguous_slots(sharded)
    assert sharded.where("shard BETWEEN 0 AND 2").count() == odd_docs.count()
    assert assign_shards(no_docs, ["lang"], shards=2).isEmpty()
    assert assign_shards(no_docs, ["lang"]).isEmpty()
