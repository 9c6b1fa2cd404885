"""Exactly-once streaming sink for the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.warehouse import BatchMarker, Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[DataFrame, BatchMarker], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch``, whose last commit must include the marker.

    The checkpoint is stored in the warehouse under ``stream_name``. After a failure Spark replays the last
    micro-batch, which is skipped if its marker is already committed. The query stops after processing all
    available data, unless ``every`` sets a trigger interval such as ``"1 minute"``.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        marker = BatchMarker(stream_name, batch_id)
        if warehouse.has_applied(marker):
            # A stateful query commits its state only if the micro-batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, marker)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.location}/_streams/{stream_name}")
        .foreachBatch(process_batch_once)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
