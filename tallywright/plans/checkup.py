"""Operational reports reviewed after a monthly load."""

from pyspark.sql import DataFrame, SparkSession

from tallywright import reports
from tallywright.defaults import REPORTING_DATE
from tallywright.functions.dates import DateLike
from tallywright.ledgers.cash import (
    build_cash_sessions,
    cash_statement,
    with_cash_flows,
)
from tallywright.operators.joins import union_all
from tallywright.session import map_concurrently, resolve_store_dir
from tallywright.sources.books import OperationalStore
from tallywright.sources.folder import TableFolder


def _build_cash_statement(op_store: OperationalStore) -> DataFrame:
    if op_store.holds("cash_session"):
        return op_store.read("cash_session")
    return cash_statement(
        with_cash_flows(
            build_cash_sessions(op_store.read("load_entry")),
            op_store.read("cash_movement"),
        )
    )


def load_checkup(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    as_of: DateLike = REPORTING_DATE,
) -> DataFrame:
    """Build the operational reports from the current operational store and write them to the 'reports' layer.

    Returns each report's row count and the number of rows that need attention: low or depleted stock, overdue
    receivables, loss-making products, batches and months, and cash sessions with a negative balance.
    """
    store_dir = resolve_store_dir(spark, store_dir)
    op_store = OperationalStore(spark, source_dir, store_dir)
    reports_folder = TableFolder(spark, store_dir, "reports")
    checks = {
        "material_stock_alerts": (
            lambda: reports.material_stock_alerts(spark, op_store),
            "alert != 'OK'",
        ),
        "product_stock_alerts": (
            lambda: reports.product_stock_alerts(spark, op_store),
            "alert != 'OK'",
        ),
        "receivables_aging": (
            lambda: reports.receivables_aging(spark, op_store, as_of),
            "alert = 'OVERDUE'",
        ),
        "sales_by_product": (
            lambda: reports.sales_by_product(spark, op_store),
            "gross_margin < 0",
        ),
        "batch_profitability": (
            lambda: reports.batch_profitability(spark, op_store),
            "wholesale_margin < 0",
        ),
        "monthly_summary": (
            lambda: reports.monthly_summary(spark, op_store),
            "gross_profit < 0",
        ),
        "cash_statement": (
            lambda: _build_cash_statement(op_store),
            "computed_balance < 0",
        ),
    }

    def write_and_summarize(name: str) -> DataFrame:
        build_report, alert_condition = checks[name]
        return reports_folder.replace(name, build_report()).selectExpr(
            f"'{name}' AS report",
            "count(*) AS row_count",
            f"count_if({alert_condition}) AS needing_attention",
        )

    return union_all(map_concurrently(spark, write_and_summarize, checks).values())
