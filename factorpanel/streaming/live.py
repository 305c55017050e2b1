"""Helpers for starting streaming queries and reading their output tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from factorpanel.sinks.workspace import Workspace


@dataclass(frozen=True)
class StreamingTable:
    """A running ``query`` and a ``read`` callable that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final_rows(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.read()


def build_stream_writer(
    stream: DataFrame, workspace: Workspace, name: str, interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that resumes from the checkpoint ``name``.

    The query triggers every ``interval``, such as ``"1 minute"``. Without an interval it processes
    all available input and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = workspace.path(f"checkpoints/{name}")
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    workspace: Workspace,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``process_batch``.

    Batches can be replayed, so ``process_batch`` must be idempotent.
    """
    writer = build_stream_writer(stream, workspace, name, interval).outputMode("update")
    return writer.foreachBatch(lambda batch_df, _: process_batch(batch_df)).start()


def sync_aggregate_to_table(
    aggregate: DataFrame,
    key_cols: Sequence[str],
    workspace: Workspace,
    name: str,
    interval: str | None,
) -> StreamingTable:
    """Upsert a streaming aggregate, unique on ``key_cols``, into the table ``name``."""
    table = workspace.keyed(name, key_cols)
    query = start_foreach_batch(aggregate, table.upsert, workspace, name, interval)
    return StreamingTable(query, lambda: table.read(or_empty=aggregate.schema))
