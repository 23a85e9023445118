"""Run a stream so that each micro-batch is committed to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.frames import create_empty_df
from tillroll.storage.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that calls ``apply`` on each micro-batch inside a warehouse transaction.

    The batch id is committed atomically with the batch's writes. Spark replays a batch if the query stopped
    before checkpointing it, and the committed id is used to detect the replay.
    """

    warehouse: Warehouse
    name: str
    stream: DataFrame
    apply: Callable[[Transaction, DataFrame], None]
    output_mode: str = "append"

    def refresh(self) -> None:
        """Process all available data and block until it is committed."""
        self._start(availableNow=True).awaitTermination()
        with self.warehouse.transaction() as transaction:
            if transaction.progress(self._step) is None:
                # No data has arrived yet. Apply an empty batch so the job's tables are still created.
                self.apply(
                    transaction,
                    create_empty_df(self.warehouse.spark, self.stream.schema),
                )

    def watch(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new data in the background until the returned query is stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        checkpoint = self.warehouse.checkpoint_folder(self.name)
        if self.warehouse.snapshot().progress(
            self._step
        ) is not None and not self.warehouse.files.exists(checkpoint):
            raise RuntimeError(
                f"{checkpoint} is gone, so it is unknown which rows {self.name} has counted."
            )
        writer = self.stream.writeStream.outputMode(self.output_mode).option(
            "checkpointLocation", checkpoint
        )
        return writer.foreachBatch(self._process).trigger(**trigger).start()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.warehouse.transaction() as transaction:
            last_committed_id = transaction.progress(self._step)
            if last_committed_id is None or batch_id > last_committed_id:
                self.apply(transaction, batch_df)
                transaction.record_progress(self._step, batch_id)
            else:
                # Consume the replayed batch anyway: a stateful query only saves its state when the rows are read.
                batch_df.write.format("noop").mode("append").save()

    @property
    def _step(self) -> str:
        return f"stream {self.name}"
