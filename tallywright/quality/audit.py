"""Audit a fully loaded operational store for invariants that must hold regardless of source data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallywright.functions.money import money_or_zero
from tallywright.ledgers.receivables import get_all_payments
from tallywright.operators.joins import join_lookup, union_all
from tallywright.sources.books import OperationalStore
from tallywright.sources.schemas import ENTRY_FIELDS
from tallywright.warehouse import facts
from tallywright.warehouse.star import Star


def _select_audit_amount(
    side: str, df: DataFrame, subject_expr: str, value_expr: str
) -> DataFrame:
    return df.selectExpr(
        f"{subject_expr} AS subject", f"CAST({value_expr} AS DECIMAL(18, 2)) AS {side}"
    )


def _compare_sums(
    subject_expr: str, expected: tuple[DataFrame, str], actual: tuple[DataFrame, str]
) -> DataFrame:
    """Union the values to sum from two (DataFrame, SQL expression) pairs, labeled by the SQL ``subject_expr``."""
    sides = (("expected", *expected), ("found", *actual))
    return union_all(
        _select_audit_amount(side, df, subject_expr, value_expr)
        for side, df, value_expr in sides
    )


def audit_operational_store(op_store: OperationalStore, star: Star) -> DataFrame:
    """Reconcile the entry log, the maintained balances and the marts against their underlying rows."""
    read = op_store.read
    entries = (
        read("load_entry")
        .where(col("kind").isin(*ENTRY_FIELDS))
        .select("entry_id", "kind")
        .distinct()
    )
    product_stock = read("product_stock")
    material_stock = read("material_stock")

    def read_matching(table: str, lookup_df: DataFrame) -> DataFrame:
        return join_lookup(read(table), lookup_df, lookup_df.columns[0], "left_semi")

    sale_ids = read("sale_header").select("sale_id")
    line_ids = read("sale_detail").select("line_id")
    active_flag = "int(status = 'active')"
    net_movement = (
        "CASE movement_type WHEN 'in' THEN quantity WHEN 'out' THEN -quantity END"
    )
    payments = join_lookup(
        get_all_payments(op_store),
        read("receivable").select("sale_id"),
        "sale_id",
        "left_semi",
    )
    checks = [
        _compare_sums(
            "concat(kind, ' entries accounted for')",
            (entries, "1"),
            (read("entry_log"), "1"),
        ),
        _compare_sums(
            "'rejected entries in quarantine'",
            (read("entry_log"), "int(outcome = 'rejected')"),
            (read("quarantine"), "int(line_no IS NULL)"),
        ),
        _compare_sums(
            "'units produced'",
            (read_matching("production_batch", product_stock), "quantity"),
            (product_stock, "produced"),
        ),
        _compare_sums(
            "'units sold'",
            (read_matching("sale_detail", product_stock), "quantity"),
            (product_stock, "sold - corrected"),
        ),
        _compare_sums(
            "'units returned'",
            (read("sale_return"), "quantity"),
            (product_stock, "returned"),
        ),
        _compare_sums(
            "'net material movement'",
            (read_matching("material_movement", material_stock), net_movement),
            (material_stock, "received - consumed"),
        ),
        _compare_sums(
            "'paid on receivables'", (payments, "amount"), (read("receivable"), "paid")
        ),
        _compare_sums(
            "'revenue in the marts'",
            (facts.sales_per_ticket(op_store), "subtotal"),
            (star.mart("fact_sales"), "subtotal"),
        ),
        _compare_sums(
            "'batches in the marts'",
            (read("production_batch"), "1"),
            (star.mart("fact_production"), "1"),
        ),
        _compare_sums(
            "'movements in the marts'",
            (read("material_movement"), "1"),
            (star.mart("fact_inventory"), "1"),
        ),
        _compare_sums(
            "'expenses in the marts'",
            (read("expense"), "amount"),
            (star.mart("fact_expenses"), "amount"),
        ),
        _compare_sums(
            "'customers in the marts'",
            (read("customer"), "1"),
            (star.mart("dim_customer"), "1"),
        ),
        _compare_sums(
            "'active customers in the marts'",
            (read("customer"), active_flag),
            (star.mart("dim_customer"), active_flag),
        ),
        _compare_sums(
            "'returns whose line exists'",
            (read("sale_return"), "1"),
            (read_matching("sale_return", line_ids), "1"),
        ),
        _compare_sums(
            "'receivables whose sale exists'",
            (read("receivable"), "1"),
            (read_matching("receivable", sale_ids), "1"),
        ),
    ]
    return (
        union_all(checks)
        .groupBy("subject")
        .agg(
            *[money_or_zero(F.sum(side)).alias(side) for side in ("expected", "found")]
        )
        .withColumn("passed", expr("expected = found"))
    )
