"""Streaming sink that writes to the warehouse with exactly-once semantics."""

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyfleet.sources.scratch import Scratch
from tallyfleet.sources.warehouse import Transaction, Warehouse

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class Sink:
    """The checkpoint location, output location and trigger for the stream called `name`.

    Restarting under the same name resumes from the checkpoint. With an `interval`, such as
    '30 seconds', the query keeps running; otherwise it processes the available data and stops.
    """

    warehouse: Warehouse
    name: str
    interval: str | None = None

    def append(self, df: DataFrame) -> StreamingQuery:
        """Start appending rows to the stream's own Parquet table. Read it with `appended`."""
        return self._start(
            df.writeStream.format("parquet").option("path", self._path("rows"))
        )

    def appended(self) -> DataFrame:
        """Read the rows committed by `append`."""
        return self.warehouse.spark.read.parquet(self._path("rows"))

    def commit(
        self,
        df: DataFrame,
        process_batch: Callable[[Transaction, DataFrame, int], object],
        prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Start a query calling `process_batch(transaction, batch_df, row_count)` per micro-batch.

        Each batch is transformed by `prepare` and materialized to scratch, so `process_batch` can
        reuse it without recomputation. The batch ID is committed atomically with the changes,
        which makes replays after a crash idempotent.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.warehouse.refresh()
            marker_key = self._position_mark()
            with Scratch(self.warehouse.spark) as scratch:
                # Evaluate each batch exactly once, even on replay, so Spark commits its state.
                prepared_df, metrics = scratch.keep_and_measure(
                    prepare(batch_df), rows=F.count("*")
                )
                if metrics["rows"] and batch_id > self.warehouse.marks.get(
                    marker_key, -1
                ):
                    with self.warehouse.transaction() as transaction:
                        process_batch(transaction, prepared_df, metrics["rows"])
                        transaction.marks[marker_key] = batch_id

        return self._start(
            df.writeStream.outputMode("update").foreachBatch(commit_batch)
        )

    def repeat(self, job: Callable[[], object]) -> StreamingQuery:
        """Start running `job` once per trigger. It must track its own progress in the warehouse."""

        def run_job(batch_df: DataFrame, batch_id: int) -> None:
            self.warehouse.refresh()
            job()

        rate_df = self.warehouse.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1
        )
        return self._start(rate_df.writeStream.foreachBatch(run_job))

    def _position_mark(self) -> str:
        """Return the `marks` key that stores this stream's last committed batch ID.

        The key includes the query ID because batch IDs restart with a new checkpoint.
        """
        metadata = self.warehouse.root.read_text(
            f"streams/{self.name}/checkpoint/metadata"
        )
        return f"{self.name}/{json.loads(metadata)['id']}"

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _use_rocksdb_state_store(self.warehouse.spark):
            return writer.trigger(**trigger).start(
                checkpointLocation=self._path("checkpoint")
            )

    def _path(self, subdir: str) -> str:
        return self.warehouse.root.child(f"streams/{self.name}/{subdir}")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in the block, unless a provider is set.

    Their state is never evicted, so the default on-heap store would run out of memory.
    """
    with _stream_start_lock:
        configured_provider = spark.conf.get(STATE_STORE_PROVIDER_KEY, None)
        spark.conf.set(
            STATE_STORE_PROVIDER_KEY, configured_provider or ROCKSDB_PROVIDER
        )
        try:
            yield
        finally:
            if not configured_provider:
                spark.conf.unset(STATE_STORE_PROVIDER_KEY)
