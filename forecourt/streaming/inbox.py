"""A streaming Parquet file source, and a helper that replays archived tables through it."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.schema import Table
from forecourt.sources.store import Source, open_tables
from forecourt.streaming.state import Layout
from forecourt.workspace import is_local, new_folder, scratch_folder, scratch_scope

# Listing state never expires, so store it on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
REPLAY_DELIVERIES = 3
MAX_ID = 2**63 - 1


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to streams started in the block, without overriding the session's own settings."""
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and a single machine gains nothing from Spark's default of 200.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class Inbox:
    """A streaming job's input folder ``path`` and its trigger settings. Files are processed oldest first.

    Without a trigger ``interval`` such as '5 minutes', the job processes the available files and
    stops, to be restarted by a scheduler. ``files_per_batch`` limits the micro-batch size when
    catching up on a backlog, and the partition ``layout`` should suit that size.
    """

    path: str
    interval: str | None = None
    files_per_batch: int | None = None
    layout: Layout = Layout()

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the input folder as a stream with the declared schema of ``table``."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.schema(table.ddl).options(**options).parquet(self.path)

    def run(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], object],
        checkpoint: str,
        mode: str = "append",
    ) -> None:
        """Call ``handler`` with each micro-batch and its ID. The last batch may be reprocessed after a restart."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                handler(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _state_settings(stream_df.sparkSession):
            query = writer.option("checkpointLocation", checkpoint).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def replay(
    spark: SparkSession,
    source: Source,
    table: Table,
    job: Callable[[SparkSession, Inbox, str], DataFrame],
    num_batches: int = REPLAY_DELIVERIES,
) -> DataFrame:
    """Backfill ``job(spark, inbox, output)`` from an archived table, and return its result.

    Rows are replayed unchanged, in ID order, in batches of roughly equal size. The job stops
    after each batch and resumes from its checkpoint.
    """
    remaining_df = open_tables(spark, source)[table.name]
    id_col = F.col(table.key[0])
    percentiles = [(i + 1) / num_batches for i in range(num_batches)]
    approx_bounds = (
        remaining_df.agg(F.percentile_approx(id_col, percentiles, 100)).first()[0] or []
    )
    upper_bounds = [*approx_bounds[:-1], MAX_ID]
    inbox = Inbox(scratch_folder(spark))
    output = new_folder(spark, "replay")
    for upper_bound in upper_bounds:
        remaining_df.filter(id_col <= upper_bound).write.mode("append").parquet(
            inbox.path
        )
        remaining_df = remaining_df.filter(id_col > upper_bound)
        result_df = job(spark, inbox, output)
    return result_df
