"""Shared runner that starts and resumes streaming jobs with exactly-once batch processing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from churnmart.sources.store import TableStore


def start_stream(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, TableStore], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a job. Without an `interval`, it processes the available data and stops.

    All writes by `process_batch` are committed atomically with the batch ID. After a restart, Spark
    replays the last batch with the same ID, and it is skipped if already committed. The job's
    checkpoint is therefore tied to its tables, and is kept in the store.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as txn:
            if batch_id <= txn.mark(name, -1):
                # Spark updates its state store while computing a batch, so a replay must still run.
                batch_df.write.format("noop").mode("append").save()
            else:
                process_batch(batch_df, txn)
                txn.set_mark(name, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.path("_streams", name))
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )
