"""Helper for starting a streaming query with a ``foreachBatch`` sink."""

import threading
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logflow.functions.times import MILLISECOND

BATCH_INTERVAL = timedelta(seconds=5)

# Without this, a small cached batch keeps all its shuffle partitions and is written as that many
# tiny files.
_COALESCE_CACHED_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# PySpark initializes its callback server on the first foreachBatch call, which is not thread-safe.
_setup_lock = threading.Lock()


def start_micro_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame], None],
    checkpoint: str,
    interval: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with a micro-batch every ``interval``; None uses an available-now trigger."""
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{interval // MILLISECOND} milliseconds"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stream has its own copy of the session, so this does not change the caller's settings.
        batch_df.sparkSession.conf.set(_COALESCE_CACHED_CONF, "true")
        handler(batch_df)

    with _setup_lock:
        writer = writer.foreachBatch(process_batch)
    return writer.start()
