"""Exactly-once publishing of micro-batches to a warehouse."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from civicspark.sinks.warehouse import Change, Warehouse


def start_publishing(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    build_changes: Callable[[DataFrame, Warehouse], Sequence[Change]],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes ``build_changes(batch, snapshot)`` for each micro-batch, along with its batch id.

    On restart, Spark replays the uncommitted batch. If the recorded batch id shows that it was already published,
    it is skipped. The checkpoint is stored inside the warehouse so that the two are copied and restored together.
    """
    last_batch_key = f"last_batch_of_{name}"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = warehouse.pinned()
        if snapshot.mark(last_batch_key) != batch_id:
            snapshot.publish(build_changes(batch, snapshot), {last_batch_key: batch_id})

    return (
        stream.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", f"{warehouse.folder}/_streams/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )
