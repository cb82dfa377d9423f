"""Runner for streaming queries with the available-now trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def process_available(
    stream: DataFrame,
    checkpoint_dir: str,
    apply_batch: Callable[[DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Pass all data that is new since the checkpoint in `checkpoint_dir` to `apply_batch`, then stop.

    Spark replays the unfinished micro-batch after a failure, so `apply_batch` must be idempotent.
    """

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        apply_batch(batch_df)

    writer = (
        stream.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    writer.option("checkpointLocation", checkpoint_dir).start().awaitTermination()
