"""Helpers for starting, monitoring and stopping streaming queries."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickpress import files
from tickpress.session import scratch_scope, settings

_STREAM_SETTINGS = {
    # Windows are finalized one micro-batch after the watermark advances, so run that batch even without new data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Merge ticks into sessions before the shuffle to avoid skew: a busy company's ticks would all go to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_PROGRESS_LOG_INTERVAL_SECONDS = 60

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming job. Restarting with the same `checkpoint` resumes the job.

    `every` is the trigger interval, such as "10 seconds". If set, the job runs until stopped; otherwise it
    processes the available data and exits. `state_partitions` defaults to the session's shuffle partitions
    and cannot change after the first start.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the writer's query with this checkpoint and trigger."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        # A query copies the session's settings when it starts.
        with settings(spark, _STREAM_SETTINGS | shuffle_conf):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def start_batches(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Start a `foreachBatch` query that calls `process_batch` on each micro-batch.

        The callback must be idempotent, as a micro-batch can be replayed after a failure.
        Any scratch tables it creates are removed when it returns.
        """

        def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        return self.start(
            stream_df.sparkSession,
            stream_df.writeStream.foreachBatch(process_in_scratch_scope),
        )

    def load_id(self, spark: SparkSession, batch_id: int) -> str:
        """Return an idempotency key for a micro-batch that is stable across replays and unique across checkpoints."""
        query_id = json.loads(files.read_text(spark, f"{self.checkpoint}/metadata"))[
            "id"
        ]
        return f"{query_id}-{batch_id}"

    def part(self, name: str) -> "Run":
        """Return a copy with its own checkpoint subdirectory, for one stream of a multi-stream job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def await_query_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate and raise its failure, if any. Stop the query even if the wait is interrupted.

    Progress is logged every minute and on termination.
    """
    last_logged_id, terminated = -1, False
    try:
        while not terminated:
            terminated = query.awaitTermination(_PROGRESS_LOG_INTERVAL_SECONDS)
            if _log.isEnabledFor(logging.INFO):
                last_logged_id = _log_batches_after(query, last_logged_id)
    finally:
        query.stop()


def _log_batches_after(query: StreamingQuery, batch_id: int) -> int:
    """Log the recent non-empty micro-batches after `batch_id` and return the last logged batch ID."""
    for progress in query.recentProgress:
        if progress.batchId > batch_id and progress.numInputRows:
            batch_id = progress.batchId
            dropped_count = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            _log.info(
                "Micro-batch %d: %d rows read, %d late groups dropped",
                batch_id,
                progress.numInputRows,
                dropped_count,
            )
    return batch_id
