"""Cluster statement titles that refer to the same line, using only the filings.

Regardless of its title, a line tends to have the same position, the same neighbours and the same
ratio to its parent. These item features describe each *wording*: a title normalised for case,
spaces, punctuation and note numbers. Each wording starts in its own cluster, or *line*. Naive Bayes
then scores it against the common lines and merges it into the best match, unless its reports
already contain that line. Each pass refines the neighbour features using the updated clusters.

Wordings are compared only with the common lines, never pairwise.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.functions.names import STATEMENT_SOURCE, metric_key
from factorpanel.functions.numbers import finite
from factorpanel.operators.keyed import (
    join_null_safe,
    top_n_per_group,
    with_group_aggregates,
)
from factorpanel.operators.metrics import (
    PER_SHARE_SUFFIX,
    SHARE_COUNT_SUFFIX,
    SHARE_TITLES,
    TITLE_KEY,
)
from factorpanel.runtime import broadcast_if_small, materialize, stage_as_parquet
from factorpanel.sources.tables import DOWNLOAD_KEY

PASSES = 2
# Merge candidates: the top lines per report type that occur in at least this fraction of reports.
COMMON_LINES = 500
MIN_LINE_SHARE = 0.15
# Smoothing: the probability that an item's feature value is independent of its line.
NOISE = 0.1
# A wording's mean log-likelihood ratio per item must exceed this to merge into a line.
MIN_MATCH_SCORE = 2.5
# Maximum fraction of a wording's items whose report already contains the target line.
MAX_OVERLAP = 0.1

_REPORT_KEY = [*DOWNLOAD_KEY, "report_type"]
_NEIGHBOUR_COLUMNS = ("parent", "first_child", "preceding", "following")
# Binned item features: position, child count, sign and relative magnitude.
_NUMERIC_FEATURES = (
    "int(8 * place)",
    "least(coalesce(children, 0), 3)",
    "sign(highest)",
    "round(4 * (ln(size) - ln(parent_size)))",
    "round(2 * (ln(size) - ln(largest)))",
)


def _hash_title() -> Column:
    """Hash the report type and normalised title, keeping punctuation if nothing else remains."""
    compact = F.upper(F.replace("title", F.lit(" ")))
    normalised = F.regexp_replace(compact, r"\([^()\d]*+\d++\)|[^\p{L}\p{N}]", "")
    return F.xxhash64(
        "report_type", F.coalesce(F.nullif(normalised, F.lit("")), compact)
    )


def _extract_item_features(facts: DataFrame) -> DataFrame:
    """Return each report item's wording, neighbour wordings and numeric features (``figures``)."""
    amount = finite("amount")
    report_id = F.xxhash64(*_REPORT_KEY).alias("report")
    items = materialize(
        facts.groupBy(report_id, *TITLE_KEY, "item_no", "parent_no")
        .agg(F.max(F.abs(amount)).alias("size"), F.max(amount).alias("highest"))
        .withColumn("parent_no", F.expr("if(parent_no < item_no, parent_no, -1)"))
        .withColumn("wording", _hash_title())
        .drop("title")
    )
    parents = items.selectExpr(
        "report", "item_no AS parent_no", "wording AS parent", "size AS parent_size"
    )
    children = items.groupBy("report", F.col("parent_no").alias("item_no")).agg(
        F.count("*").alias("children"),
        F.min_by("wording", "item_no").alias("first_child"),
    )
    report_window = Window.partitionBy("report")
    sibling_window = Window.partitionBy("report", "parent_no").orderBy("item_no")
    window_columns = {
        "preceding": F.lag("wording").over(sibling_window),
        "following": F.lead("wording").over(sibling_window),
        "place": F.percent_rank().over(report_window.orderBy("item_no")),
        "largest": F.max("size").over(report_window),
    }
    numeric_features = (
        F.array(*map(F.expr, _NUMERIC_FEATURES)).cast("array<long>").alias("figures")
    )
    return stage_as_parquet(
        items.join(parents, ["report", "parent_no"], "left")
        .join(children, ["report", "item_no"], "left")
        .withColumns(window_columns)
        .select(
            "report", "report_type", "wording", *_NEIGHBOUR_COLUMNS, numeric_features
        )
    )


def _count_feature_values(items: DataFrame) -> DataFrame:
    """Count feature values per wording. ``trait`` is the feature index, with neighbours first."""
    features = F.posexplode(F.concat(F.array(*_NEIGHBOUR_COLUMNS), "figures")).alias(
        "trait", "value"
    )
    exploded = items.select("report_type", "wording", features)
    return stage_as_parquet(
        exploded.groupBy(exploded.columns).agg(F.count("*").alias("n"))
    )


def _find_best_line_matches(
    feature_counts: DataFrame, wordings: DataFrame
) -> DataFrame:
    """Find each wording's most likely common ``line`` with a more frequent representative."""
    line_sizes = wordings.groupBy("report_type", "reports", "line").agg(
        F.sum("items").alias("size")
    )
    line_sizes = line_sizes.filter(F.col("size") >= MIN_LINE_SHARE * F.col("reports"))
    common_lines = top_n_per_group(
        line_sizes, ["report_type"], [F.desc("size"), "line"], COMMON_LINES
    )
    common_lines = broadcast_if_small(common_lines.select("line", "size"))
    # Encode each neighbour by its line ID; those outside the common lines share one bucket.
    neighbours = wordings.join(common_lines, "line").selectExpr(
        "wording AS value", "line.id AS known"
    )
    is_neighbour = (F.col("trait") < len(_NEIGHBOUR_COLUMNS)) & F.isnotnull("value")
    value = F.when(is_neighbour, F.zeroifnull("known")).otherwise(F.col("value"))
    counts = materialize(
        join_null_safe(
            join_null_safe(feature_counts, neighbours, ["value"], "left"),
            wordings,
            ["report_type", "wording"],
        )
        .withColumn("feature", F.xxhash64("report_type", "trait", value))
        .groupBy("feature", "wording", "own", "line", "items", "all_items")
        .agg(F.sum("n").alias("n"))
    )
    base_rates = counts.groupBy("feature").agg(
        (F.sum("n") / F.first("all_items")).alias("usual")
    )
    line_rates = counts.join(common_lines, "line").groupBy("feature", "line")
    line_rates = line_rates.agg((F.sum("n") / F.first("size")).alias("share"))
    weight = F.log1p((1 - NOISE) / NOISE * F.col("share") / F.col("usual")).alias(
        "weight"
    )
    no_match_score = (len(_NEIGHBOUR_COLUMNS) + len(_NUMERIC_FEATURES)) * math.log(
        NOISE
    )
    # Exclude lines whose own items miss the score threshold: they are too generic to match against.
    self_score = (
        F.sum(F.expr("share * weight")).over(Window.partitionBy("line"))
        + no_match_score
    )
    weights = broadcast_if_small(
        line_rates.join(base_rates, "feature")
        .select("feature", "line", "share", weight)
        .withColumn("typical", self_score)
        .filter(F.col("typical") > MIN_MATCH_SCORE)
    )

    score = F.round(F.sum(F.expr("n * weight / items")) + no_match_score, 6).alias(
        "evidence"
    )
    matches = join_null_safe(counts.drop("line"), weights, ["feature"]).filter(
        "line > own"
    )
    matches = (
        matches.groupBy("wording", "line")
        .agg(score)
        .filter(f"evidence > {MIN_MATCH_SCORE}")
    )
    return top_n_per_group(
        matches, ["wording"], [F.desc("evidence"), F.desc("line")], 1
    )


def _reassign_groups(
    items: DataFrame, feature_counts: DataFrame, wordings: DataFrame
) -> DataFrame:
    """Run one clustering pass, recomputing every wording's line assignment."""
    matches = _find_best_line_matches(feature_counts, wordings).selectExpr(
        "wording", "line AS choice"
    )
    wordings = broadcast_if_small(wordings.join(matches, "wording", "left"))
    # An item conflicts if its report already has the target line under a more frequent wording.
    assignments = join_null_safe(
        items.select("report", "wording"), wordings, ["wording"]
    ).selectExpr("report", "own", "stack(2, line, own, choice, NULL) AS (line, holder)")
    has_conflict = F.max("holder").over(Window.partitionBy("report", "line")) > F.col(
        "own"
    )
    merges = broadcast_if_small(
        assignments.withColumn("yields", has_conflict)
        .filter("holder IS NULL AND line IS NOT NULL")
        .groupBy("own", F.col("line").alias("target"))
        .agg((F.count_if("yields") / F.count("*")).alias("overlap"))
        .filter(F.col("overlap") <= MAX_OVERLAP)
        .drop("overlap")
    )
    first_hop = join_null_safe(wordings, merges, ["own"], "left")
    second_hop = join_null_safe(
        first_hop, merges.toDF("target", "further"), ["target"], "left"
    )
    reassigned = second_hop.withColumn("line", F.coalesce("further", "target", "own"))
    return broadcast_if_small(reassigned.drop("choice", "target", "further"))


def harmonise_titles(facts: DataFrame, num_passes: int = PASSES) -> DataFrame:
    """Return each title with its ``tickers`` count and ``group_title``, its group's most used title.

    Ties go to the title that sorts first. Titles differing only in case and spaces share a group.
    """
    items = _extract_item_features(facts)
    totals = items.groupBy("report_type").agg(
        F.count_distinct("report").alias("reports"), F.count("*").alias("all_items")
    )
    # Key each line by its representative wording, in a struct that sorts by frequency.
    line_key = F.struct("items", F.col("wording").alias("id"))
    wording_counts = items.groupBy("report_type", "wording").agg(
        F.count("*").alias("items")
    )
    wording_counts = join_null_safe(
        wording_counts, broadcast_if_small(totals), ["report_type"]
    )
    feature_counts = _count_feature_values(items)
    wordings = broadcast_if_small(
        wording_counts.withColumns({"own": line_key, "line": line_key})
    )
    for _ in range(num_passes):
        wordings = _reassign_groups(items, feature_counts, wordings)

    titles = facts.groupBy(*TITLE_KEY).agg(F.count_distinct("ticker").alias("tickers"))
    lines = wordings.select("wording", "line")
    titles = materialize(
        join_null_safe(titles.withColumn("wording", _hash_title()), lines, ["wording"])
    )
    group_title = F.min(F.struct(-F.col("tickers"), "title"))["title"].alias(
        "group_title"
    )
    return with_group_aggregates(titles, ["line"], group_title).select(
        *TITLE_KEY, "tickers", "group_title"
    )


def title_to_metric_keys(title_col: str) -> Column:
    """Return the panel metric keys for ``title_col``: two for a per-share title, otherwise one."""
    is_share_title = (F.col("report_type") == "is") & F.col(title_col).isin(
        SHARE_TITLES
    )
    keys = [
        metric_key(F.concat(title_col, F.lit(suffix)), STATEMENT_SOURCE)
        for suffix in ("", PER_SHARE_SUFFIX, SHARE_COUNT_SUFFIX)
    ]
    return F.when(is_share_title, F.array(keys[1:])).otherwise(F.array(keys[0]))


def build_title_mapping(groups: DataFrame) -> DataFrame:
    """Build the panel's mapping from each title to its ``canonical_title`` and ``metric_keys``."""
    renamed = groups.withColumnRenamed("group_title", "canonical_title")
    return renamed.withColumn("metric_keys", title_to_metric_keys("canonical_title"))


def compute_pairwise_metrics(groups: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Evaluate ``groups`` on the titles that have a ``canonical_title`` in ``ground_truth``.

    ``precision`` is the fraction of same-group pairs that share a label, and ``recall`` is the
    fraction of same-label pairs that share a group. Pairs are counted without materialising them.
    """
    labelled = groups.join(
        ground_truth.select(*TITLE_KEY, "canonical_title").dropna(), TITLE_KEY
    )
    group_key = ["report_type", "group_title"]
    label_key = ["report_type", "canonical_title"]
    sizes = labelled.groupingSets(
        [group_key, label_key, [*group_key, label_key[1]]], *group_key, label_key[1]
    ).count()
    by_group = F.isnull("canonical_title")
    by_label = F.isnull("group_title")
    by_both = ~by_group & ~by_label

    def count_pairs(condition: Column) -> Column:
        return F.sum(F.when(condition, F.expr("count * (count - 1D) / 2")))

    return sizes.agg(
        F.zeroifnull(F.sum(F.when(by_both, F.col("count")))).alias("known_titles"),
        F.try_divide(count_pairs(by_both), count_pairs(by_group)).alias("precision"),
        F.try_divide(count_pairs(by_both), count_pairs(by_label)).alias("recall"),
    )
