"""Sample a training mix from hierarchical target weights, such as domain, language, source.

A node's capacity is its token count times ``max_epochs``. Budgets are allocated top-down: each node
splits its budget among its children by weight, and any excess over a child's capacity goes to its
siblings. It moves to the parent's siblings only when all children are at capacity. Each leaf then
samples its documents in a seeded random order per epoch until its budget is met. Only built-in
functions are used, and the texts are not shuffled as long as the leaves are few enough to
broadcast. A node may have any number of children, as they are never collected into one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.frames import join_lookup
from factorpanel.llm.quantiles import compute_weighted_split_points
from factorpanel.operators.keyed import join_null_safe
from factorpanel.operators.ranking import with_running_sums
from factorpanel.runtime import broadcast_if_small, materialize, stage_as_parquet

# Hierarchy columns, top level first, each mapped to the relative weights of its values. A weight
# may also be keyed by a full path, such as ("books", "en"). Unlisted values default to 1.
type Weights = Mapping[str, Mapping[str | tuple[str, ...], float]]

MAX_EPOCHS = 2
SEED = 0
# Fixed-point scale for weights, relative to a level's maximum, so that their sums are exact.
WEIGHT_SCALE = 1 << 80


def word_count() -> Column:
    """Count the words in ``text``, as a proxy when no token count is available."""
    return F.regexp_count("text", F.lit(r"\S+"))


def _node_weight(path: Sequence[str], weights: Weights) -> Column:
    """Return a node's weight relative to its siblings. ``path`` lists the columns down to it."""
    cases = []
    for values, weight in weights[path[-1]].items():
        if not 0 <= weight < float("inf"):
            raise ValueError(
                f"the weight of {values!r} must be finite and not negative"
            )
        values = values if isinstance(values, tuple) else (values,)
        matches = F.lit(True)
        for column, value in zip(path[-len(values) :], values, strict=True):
            matches &= F.equal_null(column, F.lit(value))
        cases.append((len(values), F.when(matches, float(weight))))
    longest_first = sorted(cases, key=lambda entry: -entry[0])
    return F.coalesce(*(weight for _, weight in longest_first), F.lit(1.0))


def _scaled_weight(path: Sequence[str], weights: Weights) -> Column:
    """Convert a positive :func:`_node_weight` to a fixed-point integer."""
    max_weight = max([1.0, *weights[path[-1]].values()])
    scaled = _node_weight(path, weights) / float(max_weight) * float(WEIGHT_SCALE)
    return F.greatest(scaled, F.lit(1.0)).cast("decimal(38, 0)")


def _allocate_child_budgets(children: DataFrame, path: Sequence[str]) -> DataFrame:
    """Split the parent's ``_budget`` into integer token budgets for its children that sum to it.

    Children saturate in order of capacity per unit of weight. A child is saturated if its weighted
    share of the remaining budget reaches its capacity; the others split the remainder by weight.
    """
    capacity = F.col("_capacity")
    weight = F.col("_weight")
    budget = F.col("_budget")
    cum_capacity = F.col("_supplied")
    cum_weight = F.col("_weighed")
    siblings = children.select(
        F.struct(F.lit(True).alias("_root"), *path[:-1]).alias("_family"),
        F.struct(*path).alias("_path"),
        (capacity / weight.cast("double")).alias("_lasts"),
        capacity,
        weight,
        budget,
    )
    sum_cols = {"_supplied": "_capacity", "_weighed": "_weight"}
    ranked = with_running_sums(siblings, ["_family"], ["_lasts", "_path"], sum_cols)
    ranked = join_null_safe(
        ranked, ranked.groupBy("_family").agg(F.sum(weight).alias("_all")), ["_family"]
    )

    remaining_budget = budget - cum_capacity + capacity
    remaining_weight = F.col("_all") - cum_weight + weight
    is_saturated = remaining_budget * weight.cast(
        "double"
    ) >= capacity * remaining_weight.cast("double")
    # Saturated children sort first, so the last one's running sums are their totals.
    saturated_totals = ranked.groupBy("_family").agg(
        F.max(F.when(is_saturated, cum_capacity).otherwise(0)).alias("_full_capacity"),
        F.max(F.when(is_saturated, cum_weight).otherwise(0)).alias("_full_weight"),
    )
    remainder = budget - F.col("_full_capacity")
    saturated_weight = F.col("_full_weight")

    def cumulative_share(running_weight: Column) -> Column:
        numerator, denominator = (
            (end - saturated_weight).cast("double")
            for end in (running_weight, F.col("_all"))
        )
        return F.round(remainder * (numerator / denominator)).cast("long")

    share = F.least(
        cumulative_share(cum_weight) - cumulative_share(cum_weight - weight), capacity
    )
    child_budget = F.when(cum_weight <= saturated_weight, capacity).otherwise(share)
    return materialize(
        join_null_safe(ranked, saturated_totals, ["_family"]).select(
            "_path.*", child_budget.alias("_budget")
        )
    )


def plan_budgets(
    leaf_tokens: DataFrame,
    weights: Weights,
    total_tokens: int | None = None,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Add a ``budget`` to ``leaf_tokens``, which has one row per leaf with its path and ``tokens``.

    The budgets sum to ``total_tokens`` (by default the corpus size), capped at the total capacity
    of the leaves. A node with weight 0 gets no budget, even when capacity falls short.
    """
    levels = list(weights)
    paths = [levels[: depth + 1] for depth in range(len(levels))]
    leaf_tokens = materialize(leaf_tokens)
    if total_tokens is None:
        total_tokens = leaf_tokens.agg(F.sum("tokens")).first()[0] or 0
    eligible = leaf_tokens.filter("tokens > 0")
    for path in paths:
        eligible = eligible.filter(_node_weight(path, weights) > 0)

    budgets = None
    for path in paths:
        nodes = eligible.groupBy(*path).agg(
            (F.sum("tokens") * max_epochs).alias("_capacity")
        )
        nodes = nodes.withColumn("_weight", _scaled_weight(path, weights))
        if budgets is None:
            nodes = nodes.withColumn("_budget", F.lit(total_tokens).cast("long"))
        else:
            nodes = join_null_safe(nodes, budgets, path[:-1])
        budgets = _allocate_child_budgets(nodes, path)
    budget = F.coalesce("_budget", F.lit(0)).alias("budget")
    return join_null_safe(leaf_tokens, budgets, levels, "left").select(
        *levels, "tokens", budget
    )


def mix_to_weights(
    docs: DataFrame,
    weights: Weights,
    total_tokens: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    tokens: Column | None = None,
) -> DataFrame:
    """Return the sampled documents, one row for each zero-based ``epoch`` they are sampled in.

    ``tokens`` is a document's token count, by default :func:`word_count`. Each leaf contributes
    full epochs plus the prefix of the next one that comes closest to its :func:`plan_budgets`
    budget, so it is off by at most half a document. An epoch is ordered by a hash of ``seed``, the
    epoch and ``doc_id``, so the mix does not depend on the partitioning.

    Null is treated as a regular node value. A null or empty text has no tokens and is sampled by
    its sort key like any other, but a leaf without tokens contributes no rows. Long texts are never
    truncated. Rows in a leaf with the same id, or a null id, are all counted and sampled together.
    """
    if not weights or max_epochs < 1 or (total_tokens or 0) < 0:
        raise ValueError(
            "a mix needs a level, an epoch, and a budget that is not negative"
        )
    levels = list(weights)
    token_count = F.greatest(
        (word_count() if tokens is None else tokens).cast("long"), F.lit(0)
    )
    doc_tokens = stage_as_parquet(
        docs.groupBy(*levels, "doc_id").agg(F.sum(token_count).alias("weight"))
    )
    leaf_tokens = doc_tokens.groupBy(*levels).agg(F.sum("weight").alias("tokens"))
    leaves = broadcast_if_small(
        plan_budgets(leaf_tokens, weights, total_tokens, max_epochs)
        .filter("budget > 0")
        .withColumns(
            {
                "whole": F.expr("int(budget div tokens)"),
                "goal": F.expr("budget % tokens"),
            }
        )
    )

    def sort_key(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, "doc_id")

    partial_epoch = join_null_safe(doc_tokens, leaves, levels).filter("goal > 0")
    points = partial_epoch.select(
        *levels, "goal", "weight", sort_key(F.col("whole")).alias("key")
    )
    sampling_plan = broadcast_if_small(
        join_null_safe(
            leaves, compute_weighted_split_points(points, levels), levels, "left"
        )
    )

    def build_epoch_column(leaf: Column) -> dict[str, Column]:
        before_cutoff = leaf["cut"].isNull() | (sort_key(leaf["whole"]) < leaf["cut"])
        n_epochs = leaf["whole"] + ((leaf["goal"] > 0) & before_cutoff).cast("int")
        return {"epoch": F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs - 1))}

    docs_with_epochs = join_lookup(
        docs,
        sampling_plan,
        {level: F.col(level) for level in levels},
        build_epoch_column,
    )
    return docs_with_epochs.withColumn("epoch", F.explode("epoch"))
