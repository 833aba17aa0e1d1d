"""Start streaming queries with exactly-once writes to warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cofferlake.plans.warehouse import Warehouse
from cofferlake.sources.tables import WriteStep


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, WriteStep], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch and a `WriteStep` to pass to every table write.

    When Spark replays the last batch after a restart, tables that have already committed it skip it.
    The checkpoint is stored in the warehouse under `streams/<name>` and must be kept with those tables.

    Args:
        every: The trigger interval, such as `1 minute`. If None, the query processes all available
            data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart at 0 with a new checkpoint, so use the new query id to distinguish them.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, WriteStep(f"{name}:{query_id}", batch_id))

    writer = stream.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    ).start()
