"""Remove lines that many different sites share, such as cookie notices and licence lines.

Each task builds a partial HyperLogLog sketch of sites per line hash, and the final aggregation
merges them, so even a line found on every site costs one small sketch per task. Exact distinct
site counts are computed only for lines whose estimate is within the threshold's error margin.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.frames import alias_columns, row_key
from factorpanel.llm.key_lists import join_sparse_lookup
from factorpanel.operators.keyed import join_null_safe
from factorpanel.runtime import stage_as_parquet

MIN_SITES = 10
# A sketch has 2 ** SKETCH_BITS registers.
SKETCH_BITS = 12
# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_ERROR_MARGIN = 6


def _explode_line_hashes(docs: DataFrame, site: Column | str) -> DataFrame:
    """Return one row per non-blank line, with its hash, position, site hash and document key."""
    # Hash in a separate projection, or the full text would be rehashed for each exploded line.
    site_hash = F.when(F.isnotnull(site), F.xxhash64(site))
    keyed = docs.select(*alias_columns(row_key()), site_hash.alias("site"), "text")
    lines = F.posexplode(F.split("text", "\n")).alias("position", "line")
    exploded = keyed.select(*row_key(), "site", lines)
    trimmed = exploded.withColumn("line", F.btrim("line", F.lit(" \t\x0b\x0c\r")))
    return trimmed.filter("line <> ''").withColumn("line", F.xxhash64("line"))


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``line, n_sites, exact`` for lines with at least ``min_sites`` distinct sites.

    ``lines`` is read twice, so it should be a scan of materialized data.
    """
    margin = max(1, min_sites * SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    candidates = stage_as_parquet(
        lines.groupBy("line")
        .agg(estimate.alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites - margin)
    )
    is_above_margin = F.col("n_sites") > min_sites + margin
    exact_counts = (
        join_null_safe(
            lines, candidates.filter(~is_above_margin), ["line"], "left_semi"
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites)
    )
    return (
        candidates.filter(is_above_margin)
        .withColumn("exact", F.lit(False))
        .unionByName(exact_counts.withColumn("exact", F.lit(True)))
    )


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    copies_once: bool = False,
) -> DataFrame:
    """Remove lines found on ``min_sites`` or more sites from ``text``; add ``n_removed_lines``.

    Lines are compared after trimming whitespace. Blank lines are kept, as are lines found on too few
    sites, however often they repeat. A document duplicated across many sites loses its lines unless
    ``copies_once`` is set, which counts identical texts toward only one of their sites. Null sites
    are not counted, but their documents are still cleaned. All rows are preserved, including
    duplicates and rows without an id. Null text stays null, and very long text is not truncated.
    """
    lines = stage_as_parquet(_explode_line_hashes(docs, site))
    lines_to_count = lines
    if copies_once:
        canonical_sites = lines.groupBy("digest").agg(F.min("site").alias("site"))
        lines_to_count = stage_as_parquet(
            join_null_safe(lines, canonical_sites, ["digest", "site"], "left_semi")
        )
    boilerplate_positions = (
        lines.join(
            stage_as_parquet(
                find_boilerplate_lines(lines_to_count, min_sites, sketch_bits)
            ),
            "line",
            "left_semi",
        )
        .groupBy(*row_key())
        .agg(F.collect_set("position").alias("positions"))
    )

    def build_result_columns(match: Column) -> dict[str, Column]:
        def remove_matched_lines(all_lines: Column) -> Column:
            retained_positions = F.array_except(
                F.sequence(F.lit(0), F.size(all_lines) - 1), match["positions"]
            )
            return F.array_join(
                F.transform(retained_positions, lambda position: all_lines[position]),
                "\n",
            )

        # Bind the split result through a one-element array to avoid re-splitting for each line.
        cleaned = F.transform(F.array(F.split("text", "\n")), remove_matched_lines)[0]
        return {
            "text": F.when(match.isNull(), F.col("text")).otherwise(cleaned),
            "n_removed_lines": F.coalesce(
                F.array_size(match["positions"]), F.lit(0)
            ).cast("long"),
        }

    return join_sparse_lookup(
        docs, boilerplate_positions, row_key(), build_result_columns
    )
