"""Helpers for writing a stream to warehouse tables in micro-batches.

Rows can arrive days late and out of order, so no watermark could safely evict Spark's own state. The
streams keep their state in time-partitioned tables instead, and each batch reads and rewrites only the
affected partitions.

On restart, Spark replays the uncommitted batch. Each table is therefore updated either by an idempotent
merge, such as a maximum, or by committing the batch ID together with the data.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tremorsight.frames import create_local_dataframe
from tremorsight.warehouse import Layout, Table, Warehouse
from tremorsight.warehouse.loading import append_missing_rows, find_partial_load_rows


@dataclass(frozen=True)
class OutputTable:
    """Definition of an output table maintained by a streaming query."""

    layer: str
    name: str
    schema: str
    layout: Layout

    def table(self, warehouse: Warehouse) -> Table:
        """Return the table, creating it if needed so that it can be read before the first batch."""
        table = warehouse.table(self.layer, self.name, self.layout)
        table.create(self.schema)
        return table

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the table's current rows, selecting only the declared columns."""
        return (
            self.table(warehouse).read().select(*StructType.fromDDL(self.schema).names)
        )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, its batch ID and the query ID from the stream's checkpoint."""

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def progress(self) -> dict:
        """Progress metadata to commit with a table to mark this batch as applied."""
        return {"stream": self.stream_id, "batch": self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return whether this batch has not yet been applied to ``table``. Guards non-idempotent updates."""
        committed_progress = table.progress()
        if committed_progress.get("stream", self.stream_id) != self.stream_id:
            raise RuntimeError(
                f"{table.path} was fed from another checkpoint; drop it to start over"
            )
        return committed_progress.get("batch", -1) < self.number

    def set_aside(self, table: Table, df: DataFrame) -> None:
        """Append rows from this batch to a side-output table, without duplicating them if the batch is replayed."""
        df = df.withColumn("batch_no", F.lit(self.number).cast("long"))
        batch_key = create_local_dataframe(
            table.spark, [(self.number,)], "batch_no BIGINT"
        )
        existing_rows = (
            None
            if table.is_empty()
            else find_partial_load_rows(
                table, batch_key, table.layout.partitions_of(df)
            )
        )
        append_missing_rows(table, df, existing_rows)


def foreach_batch_writer(
    stream_df: DataFrame, checkpoint: str, handler: Callable[[MicroBatch], None]
) -> DataStreamWriter:
    """Create a writer that calls ``handler`` per batch. Start it with any trigger or :func:`run_available_now`."""
    spark_context = stream_df.sparkSession.sparkContext

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            MicroBatch(
                batch_df,
                batch_id,
                spark_context.getLocalProperty("sql.streaming.queryId"),
            )
        )

    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        on_batch
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
