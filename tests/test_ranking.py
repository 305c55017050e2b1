"""Test distributed ranks, components and neighbours against single-node implementations."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorpanel import runtime
from factorpanel.analytics.distributions import (
    CORE_FACTORS,
    compute_sigma_clipped_ranges,
)
from factorpanel.operators import ranking
from factorpanel.operators.components import connected_components
from factorpanel.operators.keyed import with_group_aggregates
from factorpanel.plans import backtests, rankings
from factorpanel.plans.catalog import load_reference_sql
from tests.helpers import (
    assert_same_rows,
    append_input_file,
    get_physical_plan,
    sorted_rows,
    run_sql,
    session_settings,
)


@pytest.fixture
def skewed(spark, as_on_a_cluster):
    """Yield a pandas DataFrame with a hot key and many ties, with 13 shuffle partitions set."""
    rng = np.random.default_rng(2)
    is_zero = rng.random(900) < 0.5
    values = np.where(is_zero, rng.choice([0.0, -0.0], 900), rng.integers(-40, 40, 900))
    groups = rng.choice(np.array(["hot", "cold", None]), 900, p=[0.8, 0.1, 0.1])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        yield pd.DataFrame({"id": range(900), "team": groups, "value": values})


def test_positions_and_running_sums(spark, skewed):
    df = spark.createDataFrame(skewed)
    result_df = ranking.with_running_sum(df, ["team"], ["value", "id"], "value")
    sorted_pdf = skewed.sort_values(["value", "id"])
    by_team = sorted_pdf.groupby("team", dropna=False).value
    expected = [
        sorted_pdf.id,
        by_team.cumcount() + 1,
        by_team.transform("size"),
        by_team.cumsum(),
    ]
    assert_same_rows(result_df.drop("team", "value"), zip(*expected))


def test_multiple_running_sums_use_same_ordering(spark, skewed):
    df = spark.createDataFrame(skewed)
    sum_cols = {"ids": "id", "values": "value"}
    result_df = ranking.with_running_sums(df, ["team"], ["value", "id"], sum_cols)
    sorted_pdf = skewed.sort_values(["value", "id"])
    by_team = sorted_pdf.groupby("team", dropna=False)
    expected = [sorted_pdf.id, by_team.id.cumsum(), by_team.value.cumsum()]
    assert_same_rows(result_df.select("id", *sum_cols), zip(*expected))


def test_ties_across_partitions_get_same_ranks(spark, skewed):
    measures = {"up": F.col("value"), "down": -F.col("value")}
    spans_df = ranking.compute_tie_spans(
        spark.createDataFrame(skewed), ["team"], ["id"], measures
    )
    by_team = skewed.groupby("team", dropna=False).value
    methods = ("min", "max")
    ranks = [
        by_team.rank(m, ascending=asc).astype(int)
        for asc in (True, False)
        for m in methods
    ]
    assert_same_rows(spans_df.drop("team"), zip(skewed.id, *ranks))


def test_large_input_is_ranked_in_small_partitions(spark, skewed, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 25)
    df = spark.createDataFrame(skewed)
    spans_df = ranking.compute_tie_spans(df, ["team"], ["id"], {"x": F.col("value")})
    by_team = skewed.groupby("team", dropna=False).value
    ranks = [by_team.rank(method).astype(int) for method in ("min", "max")]
    assert_same_rows(spans_df.drop("team"), zip(skewed.id, *ranks))
    assert (
        max(dict(spans_df.groupBy(F.spark_partition_id()).count().collect()).values())
        < 50
    )


def test_medians_ignore_nulls(spark, skewed):
    df = spark.createDataFrame(skewed).withColumn("value", F.nullifzero("value"))
    medians = (
        ranking.with_median_values(df, ["team"], "value", ["id"])
        .groupBy("team")
        .avg("middle")
    )
    valid = skewed[skewed.value != 0].fillna({"team": "none"})
    assert (
        dict(medians.fillna("none").collect())
        == valid.groupby("team").value.median().to_dict()
    )


def test_skewed_group_is_split_across_partitions(spark, skewed):
    ranked_df = ranking.with_positions(
        spark.createDataFrame(skewed), ["team"], ["value", "id"]
    )
    partition_sizes = dict(ranked_df.groupBy(F.spark_partition_id()).count().collect())
    assert max(partition_sizes.values()) < len(skewed) / 3


def test_uses_skew_join_when_aggregates_are_too_large_to_broadcast(
    spark, as_on_a_cluster
):
    df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "id", "if(id % 50 = 0, id, 0) AS key"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        result_df = with_group_aggregates(df, ["key"], F.count("*").alias("rows"))
        assert len(result_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(result_df)


def test_kth_smallest_converges_over_multiple_passes(spark):
    squares = spark.range(1000).selectExpr("id * id * 1000 AS value")
    assert ranking.kth_smallest(squares, "value", 778, below=10**9) == 777**2 * 1000
    with pytest.raises(ValueError, match="fewer values"):
        ranking.kth_smallest(squares, "value", 1001, below=10**9)


def test_sigma_clipping_keeps_value_on_boundary(spark):
    factors = [
        f"if(id = 0, {n + 1} / 7D, 0.1D) AS {name}"
        for n, name in enumerate(CORE_FACTORS)
    ]
    screen = spark.range(10).selectExpr(
        "id AS ticker", "1 AS fiscal_year", "1 AS enterprise_value", *factors
    )
    assert (
        sorted_rows(compute_sigma_clipped_ranges(screen, 3).select("kept"))
        == [(10,)] * 4
    )


def test_buffered_portfolio_matches_reference_over_forty_years(spark, tmp_path):
    rng = np.random.default_rng(2)
    defaults = {"shares_basic": 1.0, "eoy_price": 1.0, "roa": 1.0, "roic": 1.0}
    rows = [
        dict(
            defaults,
            ticker=str(company),
            fiscal_year=year,
            ebitda=company + 30 * rng.random(),
        )
        for company in range(50)
        for year in range(1985, 2025)
    ]
    append_input_file(tmp_path, "saved_panel", rows)
    test_the_buffered_portfolio_matches_a_year_by_year_walk(spark, str(tmp_path))


def test_top_picks_match_reference_above_window_group_limit_threshold(
    spark, awkward_dir
):
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "1"}
    ):
        picks = rankings.top_picks(spark, awkward_dir)
    assert_same_rows(picks, run_sql(awkward_dir, load_reference_sql("top_picks")))


def test_the_buffered_portfolio_matches_a_year_by_year_walk(spark, data_dir):
    screen = run_sql(data_dir, load_reference_sql("screen")).to_pylist()
    candidates = defaultdict(list)
    for row in screen:
        if row["enterprise_value"] > 0:
            candidates[row["fiscal_year"]].append(
                (-row["value_quality_key"], row["ticker"])
            )

    holdings, expected = defaultdict(dict), []
    for year in sorted(candidates):
        ranked = [ticker for _, ticker in sorted(candidates[year])]
        size = math.ceil(len(ranked) / 10)
        retained = [
            ticker for ticker in ranked[: 3 * size] if ticker in holdings[year - 1]
        ][:size]
        for ticker in (retained + [other for other in ranked if other not in retained])[
            :size
        ]:
            holdings[year][ticker] = holdings[year - 1].get(ticker, year)
            expected.append(
                (year, ticker, ranked.index(ticker) + 1, holdings[year][ticker])
            )
    assert_same_rows(backtests.buffered_portfolio(spark, data_dir), expected)


def test_connected_components_on_random_graph_with_hub(spark, as_on_a_cluster):
    edges = np.random.default_rng(4).integers(0, 300, (160, 2)).tolist()
    edges += [[299, spoke] for spoke in range(220, 300)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = {
        node: min(nodes) for node, nodes in components.items() if node != min(nodes)
    }
    assert_same_rows(
        connected_components(spark.createDataFrame(edges)), expected.items()
    )
