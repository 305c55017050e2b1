"""Distribute arrays from the tasks that build them to all executors as memory-mapped files.

The arrays never pass through the driver's Python process. New executors fetch the files from shared
storage, and each executor's workers share one copy in the page cache.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.runtime import new_scratch_path

SERIALISED_BATCH_SCHEMA = "image binary"


def serialise_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Serialise ``batch`` as an Arrow IPC stream in one row of :data:`SERIALISED_BATCH_SCHEMA`."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return pa.record_batch({"image": [sink.getvalue().to_pybytes()]})


def distribute_batches(batches: DataFrame) -> tuple[str, ...]:
    """Distribute each serialised batch to all executors as a file, and return the file names."""
    spark = batches.sparkSession
    output_dir = new_scratch_path(spark)
    writer = batches.select(F.col("image").cast("string")).write
    # The text writer copies the bytes verbatim. Its newline follows Arrow's end-of-stream marker.
    writer.option("maxRecordsPerFile", 1).text(output_dir, compression="none")
    paths = spark.read.text(output_dir).inputFiles()
    for path in paths:
        spark.sparkContext.addFile(path)
    return tuple(path.rpartition("/")[2] for path in paths)


def read_mapped_batches(file_names: Sequence[str]) -> list[pa.RecordBatch]:
    """Memory-map the batches written by :func:`distribute_batches`. Call this inside a task."""
    files = [pa.memory_map(SparkFiles.get(name)) for name in file_names]
    return [pa.ipc.open_stream(file).read_next_batch() for file in files if file.size()]
