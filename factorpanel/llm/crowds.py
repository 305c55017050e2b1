"""Split large candidate groups whose members overlap but do not match, such as templated texts.

Signatures cannot distinguish these sets, but rare shingles can. Shingles that occur in the same
documents are merged into one token, and tokens are ordered by ascending document frequency. For two
sets to match, their first shared token must come early enough to leave the required overlap in both
(the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). This assigns each set to a few smaller
buckets (the ``circle`` column). Buckets that are still too large are split again on the next shared
token, and so on. No similar pair is ever separated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.operators.keyed import join_null_safe, union_all
from factorpanel.runtime import broadcast_if_small, stage_as_parquet

MEMBER_COLUMNS = ["doc_id", "weight", "component", "circle"]


def _get_shared_tokens(shingle_sets: DataFrame) -> DataFrame:
    """Return the tokens that each set shares with other sets.

    ``holders`` is the token's document frequency, ``shingles`` its shingle count, and ``rest`` the
    number of shingles in the set from this token onwards.
    """
    doc_shingles = shingle_sets.select("doc_id", F.explode("shingles").alias("shingle"))
    shared_shingles = broadcast_if_small(
        doc_shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.bit_xor(F.xxhash64("doc_id")).alias("token"),
        )
        .filter("holders > 1")
    )
    suffix_window = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "token")
    return stage_as_parquet(
        join_null_safe(doc_shingles, shared_shingles, ["shingle"])
        .groupBy("doc_id", "holders", "token")
        .agg(F.count("*").alias("shingles"))
        .withColumn("rest", F.sum("shingles").over(suffix_window))
    )


def _evaluate_split_candidates(
    candidates: DataFrame, tokens: DataFrame, block_shingles: int
) -> DataFrame:
    """Return the sets that can still match, with ``pays`` flagging those worth prefix filtering.

    A set benefits if its prefix buckets are smaller in total than its candidate group, and fewer
    than the blocks that group spans. Near duplicates share even their rarest tokens, so they do
    not benefit.
    """
    in_prefix = F.col("rest") >= F.col("need")
    doc_freq = F.col("holders")
    group_size = F.max(F.when(2 * F.col("rest") >= F.col("need"), doc_freq))
    is_selective = F.sum(F.when(in_prefix, doc_freq)) < group_size
    is_cheaper = F.count_if(in_prefix) * block_shingles < group_size * F.col("weight")
    return (
        candidates.join(tokens, "doc_id")
        .groupBy(*candidates.columns)
        .agg(
            (is_selective & is_cheaper).cast("int").alias("pays"),
            F.max("rest").alias("unread"),
        )
        .filter("unread >= need")
    )


def split_oversized_groups(
    shingle_sets: DataFrame, candidates: DataFrame, block_shingles: int
) -> DataFrame:
    """Rebucket ``candidates`` so that every matching pair shares a bucket or a component.

    ``candidates`` has ``doc_id, weight, component`` and ``need``, the required shingle overlap.
    The result has :data:`MEMBER_COLUMNS` and ``alone``, which flags buckets that fit in one block
    and share few members with any other bucket.
    """
    tokens = _get_shared_tokens(
        shingle_sets.join(
            broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
        )
    )
    root_bucket = {"circle": F.lit(0), "load": F.lit(float("inf"))}
    pending = _evaluate_split_candidates(
        candidates, tokens, block_shingles
    ).withColumns(root_bucket)
    finished = []
    while not finished or not pending.isEmpty():
        assignments = stage_as_parquet(
            pending.join(tokens, "doc_id")
            .filter("rest BETWEEN need AND unread")
            .selectExpr(
                *MEMBER_COLUMNS[:-1],
                "xxhash64(circle, token) AS circle",
                "pays",
                "need - shingles AS need",
                "rest - shingles AS unread",
                "load AS former_load",
            )
        )
        total_weight = F.sum("weight")
        is_worthwhile = F.avg("pays") > 0.5
        # A set that has reached its required overlap may share no further token with its match.
        can_split = (F.min("need") > 0) & (2 * total_weight <= F.min("former_load"))
        buckets = assignments.groupBy("circle").agg(
            total_weight.alias("load"),
            (F.min("component") < F.max("component")).alias("is_open"),
            (is_worthwhile & (total_weight <= block_shingles)).alias("alone"),
            (is_worthwhile & (total_weight > block_shingles) & can_split).alias(
                "splits"
            ),
        )
        active_members = join_null_safe(
            assignments, broadcast_if_small(buckets.filter("is_open")), ["circle"]
        )
        finished.append(
            active_members.filter("NOT splits").select(*MEMBER_COLUMNS, "alone")
        )
        pending = active_members.filter("splits")
    return stage_as_parquet(union_all(finished))
