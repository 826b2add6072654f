"""Write a stream to a store with exactly-once semantics.

Records may arrive weeks late and must still replace older ones, so there is no watermark. Each
micro-batch is committed atomically with its batch ID. When Spark replays a batch after a restart,
the stored ID shows that it has already been processed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adweir.session import WIDE_ROW_SETTINGS, temporary_settings
from adweir.sources.store import Transaction, Store, Table


@dataclass(frozen=True)
class StoreStream:
    """A streaming ``source`` and the ``step`` callback that stages each micro-batch.

    ``name`` identifies the checkpoint within the store, so a stream with the same name resumes.
    The ``outputs`` tables are created at startup, even if no data ever arrives.

    If set, ``portions`` splits each micro-batch into chunks that are committed separately. Batch
    IDs are not recorded in that case, so ``step`` must be idempotent.
    """

    name: str
    source: DataFrame
    store: Store
    step: Callable[[Transaction, DataFrame], object]
    outputs: Sequence[Table]
    portions: Callable[[DataFrame], Iterable[DataFrame]] | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        with self.store.transaction() as txn:
            txn.create(*self.outputs)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint = f"{self.store.root}/streams/{self.name}"
        writer = self.source.writeStream.foreachBatch(self._publish_batch).trigger(
            **trigger
        )
        # A streaming query retains the session settings it was started with.
        with temporary_settings(self.source.sparkSession, WIDE_ROW_SETTINGS):
            return writer.option("checkpointLocation", checkpoint).start()

    def catch_up(self) -> None:
        """Process the backlog, then run once more for data that arrived in the meantime."""
        self.start().awaitTermination()
        self.start().awaitTermination()

    def _publish_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.portions:
            for chunk_df in self.portions(batch_df):
                with self.store.transaction() as txn:
                    self.step(txn, chunk_df)
            return
        # Track batch IDs per query ID, because a new checkpoint restarts them at 0.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        stream_key = f"{self.name}/{query_id}"
        with self.store.transaction() as txn:
            if batch_id > txn.stream_batches.get(stream_key, -1):
                self.step(txn, batch_df)
                txn.stream_batches[stream_key] = batch_id
            else:
                # Consume the replayed batch, since Spark only updates its state store as it is read.
                batch_df.write.format("noop").mode("append").save()
