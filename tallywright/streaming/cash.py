"""Streaming balances from a cash movement feed that contains late and duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywright.functions.money import money_sum
from tallywright.ledgers.receivables import (
    IS_PAYMENT,
    build_receivables,
    settle_receivables,
    with_balance,
)
from tallywright.sources.journal import JournalStore
from tallywright.sources.tables import Tables
from tallywright.streaming.runner import FILES_PER_BATCH, run_stream
from tallywright.streaming.seen_ids import SeenIds

RECEIVABLE_COLUMNS = ("sale_id", "customer_id", "amount", "paid")


def stream_cash_totals(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain a stored table of inflow and outflow per cash session. Each movement is counted exactly once."""
    journal = JournalStore(spark, store_dir, "cash_stream")
    stream_df = Tables(spark, source_dir).stream("cash_movement", files_per_batch)

    def apply_movements(batch_df: DataFrame) -> None:
        changes_df = (
            SeenIds(journal, "cash_id")
            .first_deliveries(batch_df)
            .selectExpr(
                "session_id",
                "1L AS movements",
                "IF(flow = 'inflow', amount, 0) AS inflow",
                "IF(flow = 'inflow', 0, amount) AS outflow",
                "moved_at AS last_moved_at",
            )
        )
        journal.upsert("session_totals", changes_df, "session_id", _aggregate_sessions)

    run_stream(
        stream_df.select("cash_id", "session_id", "moved_at", "flow", "amount"),
        journal,
        apply_movements,
        every,
    )
    return journal.read("session_totals")


def _aggregate_sessions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("session_id").agg(
        F.sum("movements").alias("movements"),
        money_sum("inflow").alias("inflow"),
        money_sum("outflow").alias("outflow"),
        F.max("last_moved_at").alias("last_moved_at"),
    )


def stream_receivable_balances(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain a stored table of receivables as payments arrive. Each payment is counted exactly once.

    New credit sales are loaded each time the job starts, and any payments that arrived before them are applied.
    """
    tables = Tables(spark, source_dir)
    journal = JournalStore(spark, store_dir, "receivable_stream")
    new_receivables_df = build_receivables(tables).select(*RECEIVABLE_COLUMNS)
    if journal.holds("receivable"):
        new_receivables_df = settle_receivables(
            new_receivables_df.join(journal.read("receivable"), "sale_id", "left_anti"),
            journal.read("payment"),
        )
    journal.upsert("receivable", new_receivables_df, "sale_id", _aggregate_receivables)

    def apply_payments(batch_df: DataFrame) -> None:
        payments_df = SeenIds(journal, "cash_id").first_deliveries(batch_df)
        journal.append("payment", payments_df)
        journal.upsert(
            "receivable",
            payments_df.selectExpr("sale_id", "amount AS paid"),
            "sale_id",
            _aggregate_receivables,
        )

    stream_df = tables.stream("cash_movement", files_per_batch).where(IS_PAYMENT)
    run_stream(
        stream_df.selectExpr("cash_id", "ref_id AS sale_id", "amount"),
        journal,
        apply_payments,
        every,
    )
    journal.commit()
    return journal.read("receivable").drop("amount")


def _aggregate_receivables(rows: DataFrame) -> DataFrame:
    """Merge receivables and payments by sale. Payments have a null ``amount``, so unmatched ones are filtered out."""
    merged_df = rows.groupBy("sale_id").agg(
        F.max("customer_id").alias("customer_id"),
        F.max("amount").alias("amount"),
        F.sum("paid").alias("paid"),
    )
    return with_balance(merged_df.where("amount IS NOT NULL"))
