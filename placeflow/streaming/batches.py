"""Exactly-once micro-batch writes to warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from placeflow.plans.latest import make_union_resolver
from placeflow.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes. Each write commits the batch ID, so a replay after a restart is skipped."""

    rows: DataFrame
    stream: str
    number: int

    def append(self, table: Table, df: DataFrame) -> None:
        if table.has_reached(self.stream, self.number):
            # A stateful operator saves its state only when its output is consumed.
            df.write.format("noop").mode("append").save()
        else:
            table.append(df, marks={self.stream: self.number})

    def amend(self, table: Table, df: DataFrame) -> None:
        """Write a merge-on-read amendment with one row per key. Use when a batch would affect every partition."""
        if not table.has_reached(self.stream, self.number):
            table.amend(df, marks={self.stream: self.number})

    def fold(
        self, table: Table, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the affected partitions by applying `reduce_fn` to the union of existing and new rows."""
        if not table.has_reached(self.stream, self.number):
            table.merge(
                df, make_union_resolver(reduce_fn), marks={self.stream: self.number}
            )


def create_stream_writer(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
) -> DataStreamWriter:
    """Create a `foreachBatch` writer that checkpoints in the warehouse, alongside the tables that record its batch IDs."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{warehouse.root.path}/streams/{name}"
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(MicroBatch(batch_df, name, batch_id))
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
