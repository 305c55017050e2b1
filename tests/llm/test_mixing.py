"""Tests for mixing sources to target weights."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from factorpanel.llm.mixing import mix_to_weights, plan_budgets
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import assert_only_adds_columns, make_table

SUPPLY = [
    ("a", "x", 10),
    ("a", "y", 100),
    ("b", "x", 1_000),
    ("b", None, 1_000),
    ("c", "x", 50),
]
WEIGHTS = {"domain": {"c": 0}, "lang": {("b", "x"): 3}}


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        (16, [4, 4, 6, 2, 0]),
        (200, [10, 90, 75, 25, 0]),
        (510, [10, 100, 300, 100, 0]),
        (1_910, [10, 100, 1_000, 800, 0]),
        (9_999, [10, 100, 1_000, 1_000, 0]),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_parent_level(
    spark, total, budgets
):
    supply = make_table(spark, SUPPLY, "domain string, lang string, tokens long")
    expected = [(*leaf, budget) for leaf, budget in zip(SUPPLY, budgets, strict=True)]
    assert_same_rows(plan_budgets(supply, WEIGHTS, total, max_epochs=1), expected)


@pytest.mark.parametrize("seed", range(3))
def test_budgets_match_recursive_reference_allocation(spark, seed):
    rng = Random(seed)
    levels = ("domain", "lang", "source")
    expected = {}
    leaves = {
        tuple(rng.choices("abcd", k=3)): int(rng.paretovariate(0.7) * 50)
        for _ in range(40)
    }
    weights = {
        level: {name: rng.choice([0.5, 1, 2, 7]) for name in "abcd"} for level in levels
    }

    def allocate(path: tuple, budget: float) -> None:
        if len(path) == len(levels):
            return expected.update({path: budget})
        capacities = Counter()
        child_weights = weights[levels[len(path)]]
        for leaf, tokens in leaves.items():
            if leaf[: len(path)] == path:
                capacities[leaf[len(path)]] += 2 * tokens
        while capacities:
            rate = budget / sum(map(child_weights.get, capacities))
            saturated = [
                child
                for child in capacities
                if capacities[child] <= rate * child_weights[child]
            ]
            for child in saturated or list(capacities):
                share = min(capacities.pop(child), rate * child_weights[child])
                allocate((*path, child), share)
                budget -= share

    total = int(sum(leaves.values()) * rng.uniform(0.1, 1))
    allocate((), total)
    rows = [(*leaf, tokens) for leaf, tokens in leaves.items()]
    supply = make_table(
        spark, rows, "domain string, lang string, source string, tokens long"
    )
    budgets = {
        row[:3]: row.budget for row in plan_budgets(supply, weights, total, 2).collect()
    }
    assert sum(budgets.values()) == total and budgets == pytest.approx(
        expected, abs=len(levels)
    )


def test_budgets_for_many_siblings_are_independent_of_partitioning(
    spark, as_on_a_cluster
):
    supply = spark.range(30_000).selectExpr(
        "if(id < 10, NULL, 'en') AS lang",
        "id AS position",
        "if(id % 3 = 0, 7, 1000) AS tokens",
    )
    weights = {"lang": {"en": 0.1}, "position": {11: 0.3, 13: 1e-300}}
    budgets = plan_budgets(supply, weights, 1_000_003, max_epochs=1).collect()
    assert sum(row.budget for row in budgets) == 1_000_003
    unsaturated = {
        row.position: row.budget for row in budgets if row.budget < row.tokens
    }
    assert unsaturated.keys() == {n for n in range(10, 30_000) if n % 3}
    rate = sum(unsaturated.values()) / (len(unsaturated) - 1.7)
    assert all(
        abs(budget - rate * weights["position"].get(n, 1)) < 1
        for n, budget in unsaturated.items()
    )
    assert_same_rows(
        plan_budgets(supply.repartition(7), weights, 1_000_003, 1), budgets
    )


def test_each_leaf_selects_epoch_ordered_prefix_closest_to_budget(
    spark, without_broadcasts
):
    rng = Random(14)
    rows = [
        (n, rng.choice("abbbbbbc"), rng.choice("xxxy"), rng.randint(0, 50))
        for n in range(400)
    ]
    docs = make_table(
        spark, rows, "doc_id long, domain string, lang string, tokens long"
    )
    supply = docs.groupBy("domain", "lang").agg(F.sum("tokens").alias("tokens"))
    budgets = {
        row[:2]: row.budget for row in plan_budgets(supply, WEIGHTS, 5_001, 3).collect()
    }
    assert sum(budgets.values()) == 5_001

    doc_epochs = docs.withColumn("epoch", F.explode(F.lit([0, 1, 2])))
    cumulative_tokens, expected = Counter(), []
    for row in doc_epochs.orderBy(
        "epoch", F.xxhash64(F.lit(5), "epoch", "doc_id")
    ).collect():
        if (
            cumulative_tokens[row[1:3]] + row.tokens / 2
            <= budgets[row[1:3]]
            > 0
            < row.tokens
        ):
            expected.append(row)
        cumulative_tokens[row[1:3]] += row.tokens
    mixed = mix_to_weights(
        docs.repartition(5), WEIGHTS, 5_001, 3, seed=5, tokens=F.col("tokens")
    )
    assert_same_rows(mixed.filter("tokens > 0"), expected)


def test_mixes_edge_case_rows_without_shuffling_text(odd_docs, no_docs):
    weights = {"lang": {"en": 2}, "source": {}}
    mixed = mix_to_weights(odd_docs, weights, total_tokens=10**12)
    assert_only_adds_columns(mixed, odd_docs.union(odd_docs), "epoch")
    assert "Python" not in get_physical_plan(
        mixed
    ) and "hashpartitioning" not in get_physical_plan(mixed)
    assert mix_to_weights(no_docs, weights).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mix_to_weights(no_docs, {"lang": {"en": -1}})
