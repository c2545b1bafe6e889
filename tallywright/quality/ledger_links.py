"""Referential integrity checks for the ledgers written by jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallywright.ledgers.receivables import build_receivables, unmatched_payments
from tallywright.operators.checks import find_orphans
from tallywright.operators.joins import union_all
from tallywright.session import create_small_df
from tallywright.sources.books import OperationalStore
from tallywright.sources.folder import TableFolder

log = logging.getLogger(__name__)

# Each entry is (ledger name in the report, table, id column, foreign key column, parent table).
LEDGER_REFERENCES = (
    ("sale_return", "sale_return", "entry_id", "sale_id", "sale_header"),
    ("sale_return", "sale_return", "entry_id", "line_id", "sale_detail"),
    ("receivable", "receivable", "sale_id", "sale_id", "sale_header"),
    ("receipt", "payment", "entry_id", "sale_id", "sale_header"),
)


def check_ledgers(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find stored returns, receivables, allocated receipts and cash register payments that reference a missing row.

    A cash register payment must reference a stored receivable, or a credit sale if no receivables have been created
    yet; a null reference is also a violation. The violations and an overall pass/fail status are written to the
    'quality' layer.
    """
    store = OperationalStore(spark, source_dir, store_dir)

    def format_violations(
        ledger: str, df: DataFrame, id_column: str, fk_column: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{ledger}' AS ledger",
            f"'{fk_column}' AS column_name",
            f"{id_column} AS row_id",
            f"{fk_column} AS missing_id",
        )

    receivables_df = (
        store.read("receivable")
        if store.holds("receivable")
        else build_receivables(store)
    )
    violation_dfs = [
        format_violations(
            "payment", unmatched_payments(store, receivables_df), "cash_id", "ref_id"
        )
    ]
    for ledger, table, id_column, fk_column, parent in LEDGER_REFERENCES:
        orphans_df = find_orphans(
            store.read(table), fk_column, store.read(parent).select(fk_column)
        )
        violation_dfs.append(
            format_violations(ledger, orphans_df, id_column, fk_column)
        )

    folder = TableFolder(spark, store.store, "quality")
    all_violations_df = folder.replace("ledger_faults", union_all(violation_dfs))
    count = all_violations_df.count()
    log.log(
        logging.WARNING if count else logging.INFO,
        "ledgers: %d references have no parent",
        count,
    )
    status_df = create_small_df(
        spark, [("fail" if count else "pass", count)], "verdict string, faults long"
    )
    folder.replace("ledger_verdict", status_df)
    return all_violations_df
