"""Small-file operations on any Hadoop-compatible file system configured in Spark."""

import hashlib
import json
import re
import uuid

from pyspark.sql import SparkSession


def safe_folder_name(name: str) -> str:
    """Return ``name`` if it is path-safe, otherwise its safe prefix plus a hash of the name."""
    safe_prefix = re.match(r"[a-z0-9_]{0,100}", name)[0]
    if name and safe_prefix == name:
        return name
    return f"{safe_prefix}-{hashlib.sha256(name.encode()).hexdigest()[:16]}"


class Folder:
    """A directory on local disk, HDFS or an object store, accessed via Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        # Fetch all paths as one string; a JVM call per entry would get slower as runs accumulate.
        to_paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        to_string = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString
        if not len(paths := to_paths(self._files.listStatus(self._path))):
            return []
        parent = paths[0].toString().rpartition("/")[0]
        return sorted(f",{to_string(paths)[1:-1]}".split(f",{parent}/")[1:])

    def has(self, name: str) -> bool:
        """Return whether the entry ``name`` exists."""
        return self._files.exists(self._path_class(self._path, name))

    def next_number(self) -> str:
        """Return the next sequence number in the directory as a zero-padded name."""
        existing_numbers = [int(name) for name in self.names() if name.isdecimal()]
        return f"{max(existing_numbers, default=0) + 1:06d}"

    def size(self, name: str) -> int:
        """Return the size of an entry in bytes, including all nested files."""
        return self._files.getContentSummary(
            self._path_class(self._path, name)
        ).getLength()

    def read_json(self, name: str) -> dict:
        """Read a JSON file written by :meth:`write_json`."""
        stream = self._files.open(self._path_class(self._path, name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_path = self._path_class(self._path, f"_draft_{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path_class(self._path, name)):
            raise OSError(f"could not create {name} in {self._path}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must only delete entries they created."""
        self._files.delete(self._path_class(self._path, name), True)
