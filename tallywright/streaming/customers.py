"""Streaming sync of the customer table from its change feed."""

from pyspark.sql import DataFrame, SparkSession

from tallywright.replication.feeds import upsert_versions
from tallywright.sources.journal import JournalStore
from tallywright.sources.tables import Tables
from tallywright.streaming.runner import FILES_PER_BATCH, run_stream


def stream_customer_sync(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert the feed files added since the last run into a stored table of current customers.

    A late-arriving older version never overwrites a newer one.
    """
    journal = JournalStore(spark, store_dir, "customer_stream")
    stream_df = Tables(spark, source_dir).stream("customer_feed", files_per_batch)

    def upsert_customers(batch_df: DataFrame) -> None:
        upsert_versions(journal, "customer", batch_df, "customer_id", "change_no")

    run_stream(stream_df, journal, upsert_customers, every)
    return journal.read("customer")
