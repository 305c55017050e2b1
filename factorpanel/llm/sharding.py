"""Partition a corpus into shards of equal byte size using a k-d tree over its metadata.

Each shard covers a narrow metadata range, so readers that filter on it can skip most shards. The
tree is built level by level from a narrow table of points: all cells of a level are split at once,
each at the weighted median of its widest dimension. Documents are assigned to shards using only the
split points and are shuffled once. Only built-in functions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from factorpanel.llm.frames import unique_column_name, join_lookup
from factorpanel.llm.quantiles import compute_weighted_split_points
from factorpanel.operators.keyed import join_null_safe
from factorpanel.runtime import broadcast_if_small, stage_as_parquet

TARGET_BYTES = 512 << 20
# A shard's slots are numbered in hash buckets ("runs") of about this size, each by one task.
RUN_BYTES = 8 << 20


def text_size() -> Column:
    """Return a text's size in a shard: its UTF-8 length plus one separator byte."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _coordinates(docs: DataFrame, dimensions: Sequence[Column | str]) -> Column:
    """Build a coordinate array, hashing categorical values and nulling non-finite numbers."""
    columns = [F.col(name) if isinstance(name, str) else name for name in dimensions]
    coordinates = [
        (
            F.when(F.abs(column.cast("double")) < math.inf, column)
            if isinstance(field.dataType, NumericType)
            else F.xxhash64(column)
        )
        for column, field in zip(columns, docs.select(*columns).schema, strict=True)
    ]
    return F.array(*(coordinate.cast("double") for coordinate in coordinates))


def _key(point: Column, axis: Column) -> Column:
    """Return the sort key along an axis: nulls first, with ties broken by digest, then piece."""
    value = F.get(point["coordinates"], axis)
    return F.struct(
        value.alias("value"), point["digest"].alias("d"), point["piece"].alias("p")
    )


def _apply_tree_level(
    df: DataFrame, splits: DataFrame, point: Column, cell: str
) -> DataFrame:
    """Move each row from its ``cell``, a range of shards, to the child on its side of the split."""
    first = F.col(cell)["first"]
    count = F.col(cell)["count"]
    left_count = F.shiftright(count + 1, 1)

    def select_child(split: Column) -> dict[str, Column]:
        goes_right = _key(point, split["axis"]) >= split["cut"]
        right_child = _cell(first + left_count, count - left_count)
        return {
            cell: F.when(goes_right, right_child).otherwise(_cell(first, left_count))
        }

    return join_lookup(df, splits, {"first": first}, select_child)


def _cell(first: Column, count: Column) -> Column:
    return F.struct(first.alias("first"), count.alias("count"))


def _root(point: Column, shards: int) -> Column:
    # A literal would be constant-folded, leaving the join with the splits without a join key.
    return _cell(F.pmod(F.hash(point["digest"]), F.lit(1)), F.lit(shards))


def _axis_widths(dimensions: int) -> Column:
    axes = [F.col("point.coordinates")[axis] for axis in range(dimensions)]
    return F.array(
        *(F.coalesce(F.max(axis) - F.min(axis), F.lit(0.0)) for axis in axes)
    )


def _build_kd_tree(
    points: DataFrame, shards: int, global_widths: Sequence[float]
) -> list[DataFrame]:
    """Return each level's splits (``first, axis, cut``), scaling widths by ``global_widths``."""
    levels = []
    points = points.withColumn("cell", _root(F.col("point"), shards))
    scales = F.lit([width or 1.0 for width in global_widths])
    widths = F.zip_with(
        _axis_widths(len(global_widths)), scales, lambda width, scale: width / scale
    )
    for _ in range((shards - 1).bit_length()):
        splittable = points.select("cell.*", "point", "weight").filter("count > 1")
        cells = splittable.groupBy("first", "count").agg(
            (F.array_position(widths, F.array_max(widths)) - 1)
            .cast("int")
            .alias("axis"),
            (
                F.sum("weight") / F.col("count") * F.shiftright(F.col("count") + 1, 1)
            ).alias("goal"),
        )
        keyed = join_null_safe(
            splittable, broadcast_if_small(cells), ["first", "count"]
        ).select(
            "first",
            "axis",
            "goal",
            "weight",
            _key(F.col("point"), F.col("axis")).alias("key"),
        )
        levels.append(
            broadcast_if_small(compute_weighted_split_points(keyed, ["first", "axis"]))
        )
        points = _apply_tree_level(points, levels[-1], F.col("point"), "cell")
    return levels


def _with_shard(
    df: DataFrame, point_col: str, tree: Sequence[DataFrame], shards: int
) -> DataFrame:
    cell = unique_column_name(df, "_cell")
    df = df.withColumn(cell, _root(F.col(point_col), shards))
    for splits in tree:
        df = _apply_tree_level(df, splits, F.col(point_col), cell)
    return df.withColumn("shard", F.col(cell)["first"]).drop(cell)


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    size: Column | None = None,
    digest: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its consecutive ``slot`` within that shard, both zero-based.

    The tree has ``shards`` leaves, or by default enough for about ``target_bytes`` each. ``size``
    and ``digest`` default to :func:`text_size` and a hash of the text, and can be supplied instead
    of a text column. Each split misses its median by at most half the weight of the boundary point.

    Rows with the same digest and ``dimensions`` form one point and share a shard, unless they would
    exceed its size. Null, NaN and infinite coordinates sort first, and ties are ordered by digest,
    so a frequent value can span multiple shards. Slots are ordered by hash, which randomises row
    order within a shard. Duplicate rows get separate slots in the same shard. A null or empty text
    takes one byte, and very long texts are never split. With fewer points than shards, some shards
    are empty.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "sharding needs a dimension, and a positive count or size of shards"
        )
    point_col = unique_column_name(docs, "_point")
    docs_with_points = docs.withColumn(
        point_col,
        F.struct(
            _coordinates(docs, dimensions).alias("coordinates"),
            (F.xxhash64("text") if digest is None else digest).alias("digest"),
            F.xxhash64("doc_id").alias("id"),
            (text_size() if size is None else F.coalesce(size, F.lit(0))).alias("size"),
        ),
    )
    point = F.col(point_col)
    records = stage_as_parquet(docs_with_points.select(point_col))
    stats = records.select(point.alias("point")).agg(
        F.sum("point.size"), _axis_widths(len(dimensions))
    )
    total_bytes, global_widths = stats.first()
    shards = shards or math.ceil((total_bytes or 1) / target_bytes)
    shard_bytes = (total_bytes or 1) / shards

    # There are fewer oversized digests than shards.
    oversized_digests = broadcast_if_small(
        records.groupBy(point["digest"].alias("digest"))
        .agg(F.sum(point["size"]).alias("weight"))
        .filter(F.col("weight") > shard_bytes)
    )

    def salt_oversized(df: DataFrame) -> DataFrame:
        def add_salt(match: Column) -> dict[str, Column]:
            return {
                point_col: point.withField(
                    "piece", F.when(match.isNotNull(), point["id"])
                )
            }

        return join_lookup(df, oversized_digests, {"digest": point["digest"]}, add_salt)

    records, docs_with_points = salt_oversized(records), salt_oversized(
        docs_with_points
    )
    points = records.groupBy(point.dropFields("id", "size").alias("point"))
    tree = _build_kd_tree(
        stage_as_parquet(points.agg(F.sum(point["size"]).alias("weight"))),
        shards,
        global_widths,
    )
    records, docs_with_points = (
        _with_shard(df, point_col, tree, shards) for df in (records, docs_with_points)
    )
    return _with_slots(
        docs_with_points, records, point, math.ceil(shard_bytes / RUN_BYTES)
    ).drop(point_col)


def _with_slots(
    docs: DataFrame, records: DataFrame, point: Column, n_runs: int
) -> DataFrame:
    """Number each shard's rows, computing each run's start offset from the narrow ``records``."""
    sort_key = F.xxhash64(point["id"], point["digest"])
    run = F.pmod(sort_key, F.lit(n_runs))
    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("run"))
    counts = records.groupBy("shard", run.alias("run")).count()
    run_offsets = broadcast_if_small(
        counts.withColumn("start", cumulative_count - F.col("count"))
    )
    row_number = F.row_number().over(Window.partitionBy("shard", run).orderBy(sort_key))
    join_key = {"shard": F.col("shard"), "run": run}
    return join_lookup(
        docs,
        run_offsets,
        join_key,
        lambda match: {"slot": match["start"] + row_number - 1},
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, partitioned by shard, in slot order.

    Fails if ``path`` already exists.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
