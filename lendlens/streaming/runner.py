"""Run Structured Streaming queries with a foreachBatch sink."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch writer, and a reader for the output table.

    Spark replays an unfinished batch on restart, so ``write_batch`` must be idempotent.
    """

    root: str
    rows: DataFrame
    write_batch: Callable[[DataFrame, str], None]
    read: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``; if unset, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self.write_batch(
                    batch_df, f"batch_{batch_id:09d}"
                )
            )
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the output table."""
        self.start().awaitTermination()
        return self.read()
