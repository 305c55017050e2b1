"""Cluster embeddings with k-means in integer arithmetic, so that results are deterministic.

Vectors are never shuffled. Each iteration assigns them within their partitions using :mod:`shallot`
and checkpoints them with their bounds to shared storage, which truncates the lineage and survives
executor loss. Centroids are updated incrementally from the vectors that changed cluster. Each task
appends its partial sums to its output, so Spark can aggregate them without rereading the vectors.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorpanel.llm.shallot import (
    Bounds,
    Centroids,
    prepare_centroids,
    exact,
    reassign,
    squared_distances,
)
from factorpanel.runtime import (
    limit_batch_size,
    new_scratch_path,
    create_small_dataframe,
)
from factorpanel.sinks.table import Table

# Every task receives the pairwise centroid distances: 200 MB at this limit.
MAX_CLUSTERS = 4_096
# Sums are encoded as digits of this many bits, so that they stay exact at any magnitude.
_DIGIT_BITS = 60
# Storage types for components: most fit in int16, and float64 represents the rest exactly.
_SHORT, _WIDE = np.dtype("<i2"), np.dtype("<f8")
# Each checkpoint row is either a vector with its bounds or one digit of a task's partial sums.
_SEARCH_STATE_SCHEMA = (
    "vector binary, cluster int, second int, upper double, lower double"
)
_DIGIT_SCHEMA = "cell long, place long, digit long"


class KMeansConfig(NamedTuple):
    """K-means settings. Components are quantised by multiplying by ``scale`` and rounding down."""

    clusters: int = 40
    iterations: int = 5
    dimensions: int = 64
    scale: int = 256
    seed: int = 2


class ClusteringResult(NamedTuple):
    """The result of :func:`cluster_vectors`.

    ``members`` has each vector's ``vec_id``, ``cluster`` and squared ``distance``. ``centroids``
    has one row of integers per cluster.
    """

    members: DataFrame
    centroids: np.ndarray

    def report(self) -> DataFrame:
        """Return the members with ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` added.

        Inertia is the sum of squared distances, or null if that overflows a 64-bit integer.
        """
        total = F.sum(F.col("distance").cast("decimal(38, 0)"))
        total_or_null = F.when(F.count("distance") == F.count("*"), total)
        sums = dict(self.members.groupBy("cluster").agg(total_or_null).collect())
        inertia = _as_long(
            None if None in sums.values() else sum(map(int, sums.values()))
        )
        digests = [
            sha256(",".join(map(str, point)).encode())
            for point in self.centroids.tolist()
        ]
        cluster_stats = create_small_dataframe(
            self.members.sparkSession,
            [
                (i, _as_long(value), inertia, digests[i].hexdigest())
                for i, value in sums.items()
            ],
            "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
        )
        joined = self.members.join(F.broadcast(cluster_stats), "cluster")
        return joined.select(*self.members.columns, *cluster_stats.columns[1:])


def _as_long(number: int | None) -> int | None:
    return int(number) if number is not None and number < 1 << 63 else None


def _filter_valid_embeddings(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """Return ``vec_id, vector`` for embeddings with ``dimensions`` components, all finite."""
    vector = F.col("embedding").cast("array<double>")
    max_float = float(np.finfo(np.float32).max)
    # A null component makes this null, which also filters the row out.
    has_no_nan = ~F.array_contains(vector, float("nan"))
    in_range = F.greatest(F.array_max(vector), -F.array_min(vector)) <= max_float
    valid = embeddings.where(
        (F.size("embedding") == dimensions) & has_no_nan & in_range
    )
    return valid.select("vec_id", vector.alias("vector"))


def _pack_vectors(vectors: np.ndarray) -> pa.Array:
    """Pack each vector into bytes, which are much cheaper to write and read than an array."""
    dtype = _SHORT if np.abs(vectors).max() <= np.iinfo(_SHORT).max else _WIDE
    width = dtype.itemsize * vectors.shape[1]
    data = pa.py_buffer(vectors.astype(dtype))
    return pa.Array.from_buffers(pa.binary(width), len(vectors), [None, data]).cast(
        pa.binary()
    )


def _to_quantised_vectors(column: pa.Array, settings: KMeansConfig) -> np.ndarray:
    """Return quantised vectors from a column of embeddings or of :func:`_pack_vectors` output."""
    shape = (-1, settings.dimensions)
    if pa.types.is_nested(column.type):
        return exact(
            np.floor(pc.list_flatten(column).to_numpy() * settings.scale).reshape(shape)
        )
    vectors = np.empty((len(column), shape[1]))
    widths = pc.binary_length(column).to_numpy()
    for dtype in (_SHORT, _WIDE):
        mask = widths == dtype.itemsize * settings.dimensions
        data = b"".join(column.filter(mask).to_numpy(zero_copy_only=False))
        vectors[mask] = np.frombuffer(data, dtype).reshape(shape)
    return exact(vectors)


def _read_bounds(batch: pa.RecordBatch) -> Bounds:
    return Bounds(*(batch[name].to_numpy() for name in Bounds._fields))


def _compute_cluster_deltas(
    vectors: np.ndarray, old_bounds: Bounds, new_bounds: Bounds, n_clusters: int
) -> np.ndarray:
    """Compute how reassigned vectors change each cluster's sums. The last column is the count."""
    # Previously unassigned vectors are subtracted from a dummy cluster, which is then dropped.
    old_cluster = np.where(np.isinf(old_bounds.upper), n_clusters, old_bounds.cluster)
    moved = np.flatnonzero(old_cluster != new_bounds.cluster)
    augmented = np.column_stack([vectors[moved], np.ones(len(moved), np.int64)])
    deltas = np.zeros((n_clusters + 1, augmented.shape[1]), augmented.dtype)
    np.add.at(deltas, new_bounds.cluster[moved], augmented)
    np.subtract.at(deltas, old_cluster[moved], augmented)
    return deltas[:-1].astype(object)


def _split_into_digits(sums: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    signs = np.sign(sums).ravel()
    remaining = np.abs(sums).ravel()
    for place in count():
        if not len(cells := np.flatnonzero(remaining)):
            break
        digits = (signs[cells] * (remaining[cells] % (1 << _DIGIT_BITS))).astype(
            np.int64
        )
        yield {"cell": cells, "place": np.full(len(cells), place), "digit": digits}
        remaining >>= _DIGIT_BITS


def _run_lloyd_step(
    batches: Iterator[pa.RecordBatch],
    settings: KMeansConfig,
    centroids: Centroids,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's vectors with updated bounds, then its cluster deltas as digits."""

    def pad_with_nulls(columns: dict, n_rows: int) -> pa.RecordBatch:
        null_columns = {field.name: pa.nulls(n_rows, field.type) for field in schema}
        return pa.record_batch(null_columns | columns, schema=schema)

    deltas = np.zeros((len(centroids.points), settings.dimensions + 1), object)
    for batch in batches:
        vectors = _to_quantised_vectors(batch["vector"], settings)
        old_bounds = _read_bounds(batch)
        new_bounds = reassign(vectors, old_bounds, centroids)
        deltas += _compute_cluster_deltas(vectors, old_bounds, new_bounds, len(deltas))
        state = {
            "vec_id": batch["vec_id"],
            "vector": _pack_vectors(vectors),
            **new_bounds._asdict(),
        }
        yield pad_with_nulls(state, len(vectors))
    for digits in _split_into_digits(deltas):
        yield pad_with_nulls(digits, len(digits["cell"]))


def _assign_clusters(
    batches: Iterator[pa.RecordBatch], settings: KMeansConfig, centroids: Centroids
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_quantised_vectors(batch["vector"], settings)
        cluster = reassign(vectors, _read_bounds(batch), centroids).cluster
        sq_distances = squared_distances(vectors, centroids.points[cluster]).tolist()
        distance = pa.array(map(_as_long, sq_distances), pa.int64())
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "cluster": cluster, "distance": distance}
        )


def _sum_cluster_deltas(checkpoint: DataFrame, shape: tuple) -> np.ndarray:
    digits = checkpoint.where("digit IS NOT NULL")
    totals = digits.groupBy("cell", "place").agg(
        F.sum(F.col("digit").cast("decimal(38, 0)"))
    )
    sums = np.zeros(shape, object)
    for cell, place, total in totals.collect():
        sums.flat[cell] += int(total) << _DIGIT_BITS * place
    return sums


def cluster_vectors(
    embeddings: DataFrame, settings: KMeansConfig = KMeansConfig()
) -> ClusteringResult:
    """Run Lloyd's algorithm on ``vec_id, embedding``, followed by a final assignment step.

    The initial centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``. Each vector
    is assigned to its nearest centroid, with ties going to the lower index. Each centroid is
    updated to the mean of its vectors, rounded down, or left unchanged if its cluster is empty.

    Embeddings are dropped if they are null, have the wrong length, or have a component that is null
    or not a finite float. Duplicate rows each count, and vectors with a null id are chosen last as
    initial centroids. With fewer vectors than clusters, every vector is a centroid; with none, the
    result is empty. Distances that overflow 64 bits are compared exactly but reported as null.
    Other columns are ignored.
    """
    if not (
        0 < settings.clusters <= MAX_CLUSTERS
        and settings.dimensions > 0 < settings.scale
    ):
        raise ValueError(f"cannot cluster with {settings}")
    spark = embeddings.sparkSession
    id_type = dict(embeddings.dtypes)["vec_id"]
    limit_batch_size(spark)
    member_schema = f"vec_id {id_type}, cluster int, distance long"
    vectors = _filter_valid_embeddings(embeddings, settings.dimensions)
    sample_key = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), F.col("vec_id").cast("string")), 256
    )
    ordered = vectors.withColumn("lot", sample_key).orderBy(
        F.asc_nulls_last("lot"), "vector"
    )
    if not (seeds := [row.vector for row in ordered.take(settings.clusters)]):
        return ClusteringResult(
            create_small_dataframe(spark, [], member_schema),
            np.empty((0, settings.dimensions)),
        )

    points = _to_quantised_vectors(pa.array(seeds), settings).astype(object)
    centroids = prepare_centroids(points, points)
    sums = np.zeros((len(points), points.shape[1] + 1), object)
    initial_bounds = Bounds(
        cluster=0, second=min(1, len(points) - 1), upper=np.inf, lower=0.0
    )
    state = vectors.withColumns(
        {name: F.lit(value) for name, value in initial_bounds._asdict().items()}
    )
    checkpoint_schema = StructType.fromDDL(
        f"vec_id {id_type}, {_SEARCH_STATE_SCHEMA}, {_DIGIT_SCHEMA}"
    )
    run_step = partial(
        _run_lloyd_step, settings=settings, schema=to_arrow_schema(checkpoint_schema)
    )
    scratch_table = Table(spark, new_scratch_path(spark))
    for _ in range(settings.iterations):
        checkpoint = scratch_table.replace(
            state.mapInArrow(partial(run_step, centroids=centroids), checkpoint_schema)
        )
        scratch_table.discard_superseded()
        sums += _sum_cluster_deltas(checkpoint, sums.shape)
        non_empty = np.flatnonzero(sums[:, -1])
        points[non_empty] = sums[non_empty, :-1] // sums[non_empty, -1:]
        centroids = prepare_centroids(points, centroids.points)
        state = checkpoint.where("vector IS NOT NULL").select(state.columns)
    assign = partial(_assign_clusters, settings=settings, centroids=centroids)
    members = scratch_table.replace(state.mapInArrow(assign, member_schema))
    scratch_table.discard_superseded()
    return ClusteringResult(members, centroids.points)
