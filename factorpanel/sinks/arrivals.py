"""Track the input files each step has processed so that it can read incrementally.

Processed files are recorded in a keyed table, and new files are found by anti-joining the file
listing against it. Only a listing digest and a bounded scan filter are collected to the driver.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.runtime import broadcast_by_row_count, stage_as_parquet
from factorpanel.sinks.folder import safe_folder_name
from factorpanel.sinks.table import KeyedTable
from factorpanel.sinks.workspace import Workspace
from factorpanel.sources.tables import (
    DOWNLOAD_KEY,
    FILE_MODIFIED,
    FILE_PATH,
    compute_files_digest,
    list_table_files,
)

# Number of hash buckets for file paths. Scans skip buckets that contain no new files.
PATH_LANES = 16_384


@dataclass(frozen=True)
class FileBatch:
    """A batch with a stable tag: ``rows`` from new files, or the full ``table`` if ``is_all``."""

    rows: DataFrame
    table: DataFrame
    is_all: bool
    tag: str

    def whole_downloads(self) -> DataFrame:
        """Return the new rows plus rows in earlier files that belong to the same downloads.

        The ``fetched_at`` range filter lets the scan skip other files using their statistics.
        """
        if self.is_all:
            return self.rows
        download_keys = stage_as_parquet(self.rows.select(*DOWNLOAD_KEY).distinct())
        bound_exprs = [
            F.min("fetched_at").cast("string"),
            F.max("fetched_at").cast("string"),
        ]
        num_downloads, *bounds = download_keys.agg(F.count("*"), *bound_exprs).first()
        in_time_range = F.col("fetched_at").between(
            *(F.lit(bound).cast("timestamp_ntz") for bound in bounds)
        )
        return self.table.filter(in_time_range).join(
            broadcast_by_row_count(download_keys, num_downloads), DOWNLOAD_KEY, "semi"
        )

    def store(
        self, table: KeyedTable, rows: DataFrame, delete: DataFrame | None = None
    ) -> None:
        """Overwrite ``table`` on a full load, otherwise upsert; skip already committed batches."""
        if table.has_tag(self.tag):
            return
        if self.is_all:
            table.replace(rows, self.tag)
        else:
            table.upsert(rows, delete, self.tag)


def _filter_by_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows of the file scan ``df`` that come from ``files``.

    Spark uses the modification time and hash bucket filter to prune files before opening them.
    The semi join then removes rows from the few false positives.
    """
    bucket_expr = f"pmod(xxhash64({{}}), {PATH_LANES})".format
    num_files, min_modified, buckets = files.selectExpr(
        "count(*)",
        "min(modified)",
        f"array_join(collect_set(string({bucket_expr('path')})), ',')",
    ).first()
    if not num_files:
        return df.limit(0)
    candidates = df.filter(
        f"{FILE_MODIFIED} >= {min_modified} AND {bucket_expr(FILE_PATH)} IN ({buckets})"
    )
    paths = broadcast_by_row_count(files.selectExpr("path AS _path"), num_files)
    return (
        candidates.withColumn("_path", F.col(FILE_PATH))
        .join(paths, "_path", "semi")
        .drop("_path")
    )


def consume(
    out: Workspace,
    step: str,
    path: str,
    read_table: Callable[[], DataFrame],
    process_batch: Callable[[FileBatch], object],
    settings: str = "",
) -> str:
    """Call ``process_batch`` on the files at ``path`` that ``step`` has not yet processed.

    ``read_table`` loads the table at ``path``. The callback is skipped if nothing has changed. It
    receives the full table on the first run, after a processed file is modified or deleted, or when
    ``settings`` change. Files are marked as processed only after it returns, so it must be
    idempotent. Returns a tag identifying the table's current state.
    """
    ledger = out.keyed(f"file_ledgers/{safe_folder_name(step)}", ["path"])
    files = list_table_files(out.spark, [path]).withColumn("settings", F.lit(settings))
    tag = hashlib.sha256(
        f"{compute_files_digest(files)} {settings}".encode()
    ).hexdigest()
    if ledger.has_tag(tag):
        return tag

    # Read after listing, so a file that arrives in between is at worst processed twice.
    table = read_table()
    processed_files = ledger.read() if ledger.exists() else None
    is_full_load = (
        processed_files is None
        or not processed_files.join(files, files.columns, "left_anti").isEmpty()
    )
    files = (
        files
        if is_full_load
        else stage_as_parquet(files.join(processed_files, "path", "left_anti"))
    )
    batch = FileBatch(
        table if is_full_load else _filter_by_files(table, files),
        table,
        is_full_load,
        tag,
    )
    process_batch(batch)
    batch.store(ledger, files)
    return tag
