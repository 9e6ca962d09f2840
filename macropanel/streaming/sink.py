"""A by-key result table maintained from the update rows of a streaming query.

Each micro-batch appends its update rows, tagged with the batch id, as a new
Parquet folder (``foreachBatch``). The table's current content is, per key,
the rows of the greatest batch id. Replaying a batch after a restart writes an
identical copy under the same batch id, which reading collapses, so the table
neither loses nor double-counts rows whatever the point of the stop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from macropanel.sources.sinks import latest_attempts, new_attempt

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class UpdateLog:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        (updates.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("errorifexists")
         .parquet(f"{self.root}/updates/{new_attempt()}"))

    def read(self) -> DataFrame:
        """Current rows: per key, those written by the latest batch."""
        log = latest_attempts(self.spark.read.parquet(f"{self.root}/updates"), "batch_id")
        newest = F.max("batch_id").over(Window.partitionBy(*self.keys))
        return (log.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest"))
                .drop("_newest", "batch_id").distinct())


def run_to_end(updates: DataFrame, log: UpdateLog, checkpoint_dir: str) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop.

    The checkpoint holds offsets and operator state, so a later run resumes
    after the last committed batch. State lives on the executors' disks, as it
    grows with all that ever arrived.
    """
    conf = updates.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ON_DISK)
    try:
        query = (
            updates.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(log.write_batch)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        conf.set(STATE_STORE, before)
    return query
