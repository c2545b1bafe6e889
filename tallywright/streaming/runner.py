"""Run a streaming query into a journal, committing one run per micro-batch.

These streams use no watermarks, because a ledger must accept arbitrarily late rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallywright.session import cut_lineage
from tallywright.sources import files
from tallywright.sources.journal import JournalStore

FILES_PER_BATCH = 1000

# State has only one row per product or material, so it defaults to fewer partitions than the fact tables.
STATE_PARTITIONS = 4

# RocksDB keeps state on executor disks rather than on the heap. With changelog checkpointing, each batch writes only
# its state changes to the checkpoint, from which another executor can restore the state.
ROCKSDB_STATE_CONF = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
}


def create_stateful_session(
    spark: SparkSession, partitions: int = STATE_PARTITIONS
) -> SparkSession:
    """Clone the session and configure it for a stateful stream. ``partitions`` is fixed by the stream's first run."""
    stateful_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    stateful_session.conf.set("spark.sql.shuffle.partitions", partitions)
    for name, value in ROCKSDB_STATE_CONF.items():
        stateful_session.conf.set(f"spark.sql.streaming.stateStore.{name}", value)
    return stateful_session


def run_stream(
    stream_df: DataFrame,
    journal: JournalStore,
    apply_batch: Callable[[DataFrame], None],
    every: str | None = None,
    is_aggregate: bool = False,
) -> None:
    """Apply and commit each micro-batch until all currently available files are processed.

    If ``every`` is a trigger interval, such as '1 minute', the stream polls for new files until it is stopped. If
    ``is_aggregate`` is true, each batch contains only the updated groups, each with its cumulative result.
    """
    checkpoint_dir = f"{journal.root}/_stream"
    if "batch_id" in journal.progress and not files.exists(
        journal.spark, checkpoint_dir
    ):
        raise FileNotFoundError(
            f"Without {checkpoint_dir} it is not known which files are already counted."
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_aggregate:
            # Spark only commits aggregation state once the batch has been fully consumed.
            batch_df = cut_lineage(batch_df)
        # After a restart, Spark may replay the last batch even if it was already committed to the journal.
        if batch_id > journal.progress.get("batch_id", -1):
            apply_batch(batch_df)
            journal.commit(batch_id=batch_id)

    writer = stream_df.writeStream.outputMode(
        "update" if is_aggregate else "append"
    ).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.option("checkpointLocation", checkpoint_dir).start().awaitTermination()

    if journal.run == 1:
        # No files have arrived yet. Apply an empty batch so that readers find the tables in their initial state.
        apply_batch(journal.spark.read.schema(stream_df.schema).parquet())
        journal.commit()
