"""Helpers for starting streaming queries and detecting replayed micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from termtide.sources.notes import CommitLog, Metadata


def build_stream_writer(
    stream_df: DataFrame, checkpoint_path: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers every ``interval``, or uses ``availableNow`` if it is None."""
    trigger_options = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return stream_df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger_options
    )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, Metadata], None],
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query calling ``batch_handler(df, {"stream": ..., "trigger": ...})`` per micro-batch.

    On restart, Spark replays the last micro-batch with the same query id and batch id. The batch
    id alone is not enough to detect a replay, since it resets to 0 with a new checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, {"stream": query_id, "trigger": batch_id})

    return (
        build_stream_writer(stream_df, checkpoint_path, interval)
        .foreachBatch(process_batch)
        .start()
    )


def require_same_stream(commit_log: CommitLog, batch_metadata: Metadata) -> None:
    """Raise ValueError if the table was written by a different streaming query.

    A query that loses its checkpoint reprocesses its source from the start and would double-count.
    """
    last_commit = commit_log.last()
    if last_commit and last_commit.get("stream") != batch_metadata["stream"]:
        raise ValueError(
            f"{commit_log.path} belongs to another checkpoint; choose a new output path"
        )
