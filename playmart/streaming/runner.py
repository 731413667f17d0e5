"""Write streams to tables with exactly-once semantics per micro-batch."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.schemas import TableSpec
from playmart.session import default_settings
from playmart.storage.table import CommitMarkers, Table
from playmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Applies a micro-batch to a table in a single commit, which must include the given commit markers.
BatchHandler = Callable[[Table, DataFrame, CommitMarkers], object]

# No stream here emits on a timeout or watermark advance, so no-data micro-batches are wasted work.
_STREAM_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that write their output and checkpoints to a warehouse.

    Attributes:
        every: The trigger interval, such as ``"10 minutes"``. If unset, a query processes the
            available files and then stops; the next run resumes from the checkpoint.
    """

    warehouse: Warehouse
    every: str | None = None

    def start(
        self,
        stream: DataFrame,
        spec: TableSpec,
        handler: BatchHandler,
        *,
        mode: str = "append",
        cache: bool = True,
    ) -> StreamingQuery:
        """Apply each micro-batch of ``stream`` to a table, creating the table if needed.

        On restart, Spark replays the in-flight batch. The table records each batch ID in the same
        commit as its rows, so a batch that was already committed is skipped.

        Args:
            cache: Persist and materialize each batch before calling the handler. Disable only for
                a stateless stream whose handler reads the batch once.
        """
        table = self.warehouse[spec].create()
        # A table that has been dropped and recreated starts from a fresh checkpoint.
        checkpoint = (
            self.warehouse.location / f"_checkpoints/{spec.name}-{table.generation()}"
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            writer_id = (
                f"stream {json.loads((checkpoint / 'metadata').read_text())['id']}"
            )
            last_batch_id = table.mark(writer_id)
            if last_batch_id is None or last_batch_id < batch_id:
                handler(table, batch_df, {writer_id: batch_id})

        def cache_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                # The count also fully consumes a replayed batch, as Spark's state stores require.
                if batch_df.persist().count():
                    process_batch(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(
            cache_and_process_batch if cache else process_batch
        )
        writer = writer.outputMode(mode).trigger(**trigger)
        with default_settings(stream.sparkSession, _STREAM_SETTINGS):
            return writer.start(checkpointLocation=checkpoint.uri)

    def append(self, stream: DataFrame, spec: TableSpec) -> StreamingQuery:
        """Append every row of a stateless stream to a table."""

        def append_batch(
            table: Table, batch_df: DataFrame, marks: CommitMarkers
        ) -> None:
            table.append(batch_df, marks=marks)

        return self.start(stream, spec, append_batch, cache=False)


def await_termination(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        while running := [query for query in queries if not query.awaitTermination(1)]:
            log.debug("%d streams are running", len(running))
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        state_operators = [
            op for progress in query.recentProgress for op in progress.stateOperators
        ]
        if dropped_count := sum(op.numRowsDroppedByWatermark for op in state_operators):
            log.warning(
                "%d rows were behind the watermark: deliveries came out of order",
                dropped_count,
            )
