"""The output directory for a job's tables, models and streaming checkpoints."""

import logging
from collections.abc import Sequence

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from factorpanel.runtime import map_concurrently, new_scratch_path
from factorpanel.sinks.column_groups import WideTable
from factorpanel.sinks.folder import Folder
from factorpanel.sinks.table import KeyedTable, Table

_log = logging.getLogger(__name__)


class Workspace:
    """The folder ``out_dir``, or without one a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = out_dir or new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the workspace."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        """Open ``name`` as a table that is fully overwritten on every write."""
        return Table(self.spark, self.path(name))

    def keyed(
        self,
        name: str,
        key: Sequence[str],
        recency: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Open ``name`` as a table that supports upserts by ``key``."""
        return KeyedTable(self.spark, self.path(name), key, recency, partition_by)

    def wide(self, name: str) -> WideTable:
        """Open ``name`` as a wide table, which supports any number of columns."""
        return WideTable(self.spark, self.path(name))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return it as read back from storage."""
        return self.table(name).replace(df)

    def save_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """:meth:`save` multiple tables concurrently."""
        saved = map_concurrently(
            self.spark, lambda name: self.save(name, tables[name]), tables
        )
        return dict(zip(tables, saved))

    def load(self, name: str) -> DataFrame:
        """Read the table ``name``, detecting whether it is a plain, keyed or wide table."""
        versions = self.table(name).versions()
        if versions and versions[-1].key:
            return self.keyed(name, versions[-1].key, versions[-1].recency).read()
        return (
            self.wide(name) if self.wide(name).exists() else self.table(name)
        ).read()

    def save_model(self, name: str, model: MLWritable) -> str:
        """Save an MLlib model as the next numbered version of ``name``, and return its path."""
        path = self.path(f"{name}/{Folder(self.spark, self.path(name)).next_number()}")
        model.save(path)
        _log.info("wrote %s", path)
        return path
