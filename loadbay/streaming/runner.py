"""Start streaming queries whose micro-batches can be safely retried."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadbay.operators.offsets import DEFAULT_INTERVAL
from loadbay.session import default_settings
from loadbay.sinks.target import IdempotencyKey
from loadbay.storage import SharedPath, temporary_results

# Takes a micro-batch and an idempotency key. A failed batch is replayed with the same key.
BatchHandler = Callable[[DataFrame, IdempotencyKey], object]

_STREAM_SETTINGS = {
    # Let AQE coalesce a small cached batch into a few partitions, so it writes fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming job with a given ``state`` directory and trigger interval.

    If ``interval`` is None, the job processes the available input in bounded batches and stops.
    """

    state: SharedPath
    interval: timedelta | None = DEFAULT_INTERVAL

    def start(self, stream_df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs start at 0 for each checkpoint, so the query ID makes the key unique.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            if query_id is None:
                raise RuntimeError(
                    "Spark did not say which query this batch belongs to"
                )
            with temporary_results():
                handler(batch_df, IdempotencyKey(query_id, str(batch_id)))

        writer = stream_df.writeStream.foreachBatch(process_batch)
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            interval_ms = self.interval // timedelta(milliseconds=1)
            writer = writer.trigger(processingTime=f"{interval_ms} milliseconds")
        # A query copies the session's settings when it starts.
        with default_settings(spark, _STREAM_SETTINGS):
            return writer.start(checkpointLocation=str(self.state / "checkpoint"))

    def has_open_batch(self) -> bool:
        """Return whether the checkpoint has a batch that was started but not committed."""
        last_started, last_committed = (
            max(
                [
                    -1,
                    *(
                        int(entry.name)
                        for entry in self.state.glob(f"checkpoint/{log}/*[0-9]")
                    ),
                ]
            )
            for log in ("offsets", "commits")
        )
        return last_started > last_committed
