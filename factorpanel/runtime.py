"""Spark runtime utilities: shared scratch space, checkpointing, caching and size checks."""

import math
import operator
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum number of summary rows to collect or broadcast.
SMALL_TABLE_ROWS = 100_000
CONCURRENT_ACTIONS = 8
BATCH_BYTES = 2 << 20
# Target number of narrow rows per sort or aggregation task.
ROWS_PER_TASK = 500_000


def is_local(sc: SparkContext) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return sc.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. On a cluster such a folder
    would vanish with its machine, so there the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(sc):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="factorpanel-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{get_shared_root(spark)}/factorpanel-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """:func:`materialize` ``df`` and count its rows, or only those matching ``condition``."""
    # An Observation would avoid the second pass, but in Spark 4.1 it leaves the session unable to
    # serialize MLlib models that have a training summary.
    materialized_df = materialize(df)
    return (
        materialized_df,
        (
            materialized_df if condition is None else materialized_df.where(condition)
        ).count(),
    )


def stage_as_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet to allow column and partition pruning."""
    path = new_scratch_path(df.sparkSession)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block; lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions so that expensive per-row work uses every core.

    Large inputs already have at least one partition per core and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count targeting :data:`ROWS_PER_TASK` rows each, at least one per core.

    Spark's shuffle partition count is fixed, and AQE only reduces it based on compressed size.
    By default, per-task memory for sorting or grouping narrow rows therefore grows with the input.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to :data:`BATCH_BYTES`, unless already configured.

    Several copies of each batch are held off-heap, so Spark's 64 MB default would cost an executor
    hundreds of megabytes per core. The batch size does not affect results.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, str(BATCH_BYTES)))


def collect_bounded(
    df: DataFrame, description: str, limit: int = SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it requires no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def broadcast_by_row_count(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``rows`` is small; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if rows <= SMALL_TABLE_ROWS else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize and count ``df``, adding a broadcast hint only if it is small."""
    return broadcast_by_row_count(*materialize_and_count(df))


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run an independent Spark action per item concurrently and return results in input order."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent ``steps`` concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, operator.call, steps)
