"""Versioned Parquet tables with atomic overwrites and upserts.

Plain Parquet has no MERGE, and an overwrite deletes the old data before the new data is durable.
Each write therefore goes to a new numbered directory and is committed by a marker file::

    prices/000001/       ordinary Parquet files
    prices/000001.json   commit marker, written last: the schema and the versions it builds on

An interrupted write leaves a directory without a commit marker, which readers ignore. A table
supports only one writer at a time.
"""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorpanel.operators.keyed import get_latest_records, union_all
from factorpanel.runtime import map_concurrently, create_small_dataframe
from factorpanel.sinks.folder import Folder

# Maximum number of versions merged when reading a keyed table. Must be at least 3.
MAX_LAYERS = 10

_COMMIT_MARKER_PATTERN = re.compile(r"(\d+)\.json")
_TOMBSTONE_COLUMN = "_deleted"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """A committed write: either a full snapshot or a delta on the versions in ``builds_on``."""

    name: str
    builds_on: list[str]
    schema: StructType
    tag: str | None
    key: list[str]
    recency: list[str]


class Table:
    """A table that is fully overwritten on every write."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.key: list[str] = []
        self.recency: list[str] = []
        self._folder = Folder(spark, path)
        self._written: dict[str, Version] = {}

    def versions(self) -> list[Version]:
        """Return the latest snapshot and its deltas; empty if the table does not exist."""
        markers = filter(
            None, map(_COMMIT_MARKER_PATTERN.fullmatch, self._folder.names())
        )
        if not (names := [marker[1] for marker in markers]):
            return []
        latest = self._version(max(names, key=int))
        return [*map(self._version, latest.builds_on), latest]

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions())

    def has_tag(self, tag: str) -> bool:
        """Return whether the latest version was written with ``tag``."""
        return any(version.tag == tag for version in self.versions()[-1:])

    def read(self, or_empty: StructType | str | None = None) -> DataFrame:
        """Read the current state of the table, isolated from later writes.

        If the table does not exist, raise unless ``or_empty`` gives a schema for an empty result.
        """
        if versions := self.versions():
            return self._rows(versions)
        if or_empty is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return create_small_dataframe(self.spark, [], or_empty)

    def replace(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        return self._rows([self._write(rows, beneath=[], tag=tag)])

    def ensure(self, tag: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Overwrite the table with ``build()`` unless its latest version already has ``tag``."""
        if not self.has_tag(tag):
            return self.replace(build(), tag)
        _log.info("%s is up to date", self.path)
        return self.read()

    def superseded_paths(self) -> list[str]:
        """Return the data and marker paths of committed versions that are no longer active."""
        active_names = {version.name for version in self.versions()}
        markers = filter(
            None, map(_COMMIT_MARKER_PATTERN.fullmatch, self._folder.names())
        )
        superseded = [marker for marker in markers if marker[1] not in active_names]
        return [
            f"{self.path}/{name}"
            for marker in superseded
            for name in (marker[1], marker[0])
        ]

    def discard_superseded(self) -> None:
        """Delete superseded versions, but only those written by this instance."""
        active_names = {version.name for version in self.versions()}
        for name in [name for name in self._written if name not in active_names]:
            self._folder.remove(f"{name}.json")
            self._folder.remove(name)
            del self._written[name]

    def _rows(self, versions: list[Version]) -> DataFrame:
        if len(versions) > 1:
            raise ValueError(f"{self.path} has pending changes; open it with its key")
        return self._scan(versions[0], versions[0].schema)

    def _scan(self, version: Version, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(f"{self.path}/{version.name}")
        return df.select(schema.names) if self.partition_by else df

    def _write(
        self, rows: DataFrame, beneath: list[Version], tag: str | None = None
    ) -> Version:
        builds_on = [version.name for version in beneath]
        marker = {
            "builds_on": builds_on,
            "tag": tag,
            "key": self.key,
            "recency": self.recency,
        }
        version = Version(self._folder.next_number(), schema=rows.schema, **marker)
        if self.partition_by:
            # Rebalance to avoid writing one small file per task and partition.
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.parquet(f"{self.path}/{version.name}", partitionBy=self.partition_by)
        marker["schema"] = version.schema.jsonValue()
        self._folder.write_json(f"{version.name}.json", marker)
        self._written[version.name] = version
        _log.info("wrote %s/%s", self.path, version.name)
        return version

    def _version(self, name: str) -> Version:
        if name in self._written:
            return self._written[name]
        marker = self._folder.read_json(f"{name}.json")
        schema = StructType.fromJson(marker["schema"])
        key = marker.get("key", [])
        recency = marker.get("recency", [])
        return Version(name, marker["builds_on"], schema, marker["tag"], key, recency)


class KeyedTable(Table):
    """A merge-on-read table that supports upserts by ``key``.

    An upsert writes only its own batch as a delta, so its cost is independent of table size.
    Readers merge the deltas onto the latest snapshot, and versions are compacted periodically.
    For each key, the version with the highest ``recency`` is kept, with ties going to the latest
    write, so replaying or reordering batches does not change the result. A key may have multiple
    rows, which are replaced together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        recency: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by)
        self.key = list(key)
        self.recency = list(recency)

    def upsert(
        self, rows: DataFrame, delete: DataFrame | None = None, tag: str | None = None
    ) -> DataFrame:
        """Atomically upsert ``rows`` and remove the keys in ``delete``; return the rows read back.

        The batch must contain only one version of each key, and may add new columns.
        """
        if delete is not None:
            tombstones = delete.select(
                *self.key, *self.recency, F.lit(True).alias(_TOMBSTONE_COLUMN)
            )
            rows = union_all([rows, tombstones])
        versions = self.versions()
        if len(versions) >= MAX_LAYERS:
            versions = self._fold(versions, self._first_outgrown(versions))
        new_version = self._write(rows, versions, tag)
        return _drop_tombstones(self._scan(new_version, new_version.schema))

    def compact(self) -> DataFrame:
        """Compact the table into a new snapshot that any Parquet reader can use."""
        return self._rows(self._fold(self.versions(), start=0))

    def layers(self) -> list[DataFrame]:
        """Return the latest snapshot and its deltas, each read with its own schema."""
        return [self._scan(version, version.schema) for version in self.versions()]

    def _first_outgrown(self, versions: list[Version]) -> int:
        """Return the index to compact from, skipping versions larger than their combined deltas."""
        sizes = [self._folder.size(version.name) for version in versions]
        candidates = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        return next(candidates, len(versions) - 2)

    def _fold(self, versions: list[Version], start: int) -> list[Version]:
        """Compact ``versions[start:]`` into a single version.

        Superseded files are retained until the next compaction so in-flight reads can finish.
        """
        self.discard_superseded()
        base_versions = versions[:start]
        to_compact = versions[start:]
        # Retain tombstones as long as an earlier version may still contain the deleted key.
        rows = self._overlaid(to_compact) if base_versions else self._rows(to_compact)
        return [*base_versions, self._write(rows, base_versions, to_compact[-1].tag)]

    def _overlaid(self, versions: list[Version]) -> DataFrame:
        fields = {}
        for version in versions:
            fields |= {
                field.name: field
                for field in version.schema
                if field.name not in fields
            }
        layers = [
            self._scan(version, StructType(list(fields.values())))
            for version in versions
        ]
        return merge_layers(layers, self.key, self.recency)

    def _rows(self, versions: list[Version]) -> DataFrame:
        return _drop_tombstones(self._overlaid(versions))


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(F.isnull(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
        if _TOMBSTONE_COLUMN in rows.columns
        else rows
    )


def merge_layers(
    layers: Sequence[DataFrame], key: list[str], recency: Sequence[str]
) -> DataFrame:
    """Merge the delta layers into the first (base) layer by ``key``.

    Only rows whose key appears in a delta are ranked. As long as the deltas are small, the base
    layer is not shuffled.
    """
    if len(layers) == 1:
        return layers[0]
    base, *deltas = [
        layer.withColumn("_layer", F.lit(i)) for i, layer in enumerate(layers)
    ]
    changed_keys = union_all(deltas).select(*key)
    candidates = (
        [*deltas, base.join(changed_keys, key, "left_semi")] if recency else deltas
    )
    latest_records = get_latest_records(
        union_all(candidates), key, [*recency, "_layer"]
    )
    return latest_records.unionByName(base.join(changed_keys, key, "left_anti")).drop(
        "_layer"
    )


def upsert_all(batches: Mapping[KeyedTable, DataFrame]) -> None:
    """Upsert each batch into its table concurrently."""
    spark = next(iter(batches)).spark
    map_concurrently(spark, lambda table: table.upsert(batches[table]), batches)
