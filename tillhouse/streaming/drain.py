"""Run a streaming query over all currently available data, then stop."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.sources.scratch import working_space
from tillhouse.sources.table import Progress


def process_available_batches(
    stream_df: DataFrame,
    checkpoint: str,
    write_fn: Callable[[DataFrame, Progress], None],
    mode: str = "append",
) -> None:
    """Call ``write_fn`` on each available micro-batch and block until all are processed.

    After a failure, Spark replays the last batch. ``write_fn`` receives the batch ID as a progress mapping
    to pass to its tables, which skip batches they have already committed, giving exactly-once semantics.
    Any scratch data staged by ``write_fn`` is cleaned up after each batch.
    """

    @working_space()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it survives restarts and changes when batch IDs reset.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_fn(batch_df, {f"stream {query_id}": batch_id})

    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
