"""Reconcile the marts against their source tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, trunc

from tallywright.functions.dates import period_key
from tallywright.functions.money import to_money, money_or_zero
from tallywright.operators.checks import find_unmatched_rows
from tallywright.operators.joins import union_all
from tallywright.session import create_small_df
from tallywright.sources.tables import Tables
from tallywright.warehouse import facts
from tallywright.warehouse.star import LiveStarSchema, Star

CONTROL_AMOUNTS = {
    "fact_sales": "subtotal",
    "fact_production": "total_cost",
    "fact_inventory": "total_value",
    "fact_expenses": "amount",
}

# Maps each subject to (source table, date column, amount column, fact table).
RECONCILIATION_SUBJECTS = {
    "sales": ("sale_header", "sale_date", "total", "fact_sales"),
    "expenses": ("expense", "expense_date", "amount", "fact_expenses"),
}


def compute_monthly_fact_totals(
    star: Star, fact_names: Iterable[str] = CONTROL_AMOUNTS
) -> DataFrame:
    """Compute the ``row_count`` and control total (``amount``) of each given fact table per ``month_start``."""
    return union_all(
        star.mart(name)
        .groupBy(
            lit(name).alias("table_name"), trunc("date", "month").alias("month_start")
        )
        .agg(
            count("*").alias("row_count"), F.sum(CONTROL_AMOUNTS[name]).alias("amount")
        )
        for name in fact_names
    )


def reconcile(tables: Tables, fact_totals_df: DataFrame) -> DataFrame:
    """Compare each subject's source total with the output of ``compute_monthly_fact_totals``, overall and per month."""

    def sum_by_month(
        df: DataFrame,
        subject: str,
        date_column: str,
        amount_column: str,
        total_column: str,
    ) -> DataFrame:
        keys = (
            expr(f"'{subject}' AS subject"),
            expr(f"year({date_column}) AS year"),
            expr(f"month({date_column}) AS month"),
        )
        return df.groupBy(*keys).agg(F.sum(amount_column).alias(total_column))

    monthly_dfs = []
    for subject, (
        table,
        date_column,
        amount_column,
        fact,
    ) in RECONCILIATION_SUBJECTS.items():
        monthly_dfs.append(
            sum_by_month(
                tables.read(table), subject, date_column, amount_column, "source_total"
            )
        )
        monthly_dfs.append(
            sum_by_month(
                fact_totals_df.where(col("table_name") == fact),
                subject,
                "month_start",
                "amount",
                "mart_total",
            )
        )
    periods_df = union_all(monthly_dfs).withColumn(
        "period_key", explode(array(lit("all"), period_key()))
    )
    default_rows_df = create_small_df(
        tables.spark,
        [(name, "all") for name in RECONCILIATION_SUBJECTS],
        "subject string, period_key string",
    )
    return (
        union_all([periods_df, default_rows_df])
        .groupBy("subject", "period_key")
        .agg(
            *[
                money_or_zero(F.sum(column)).alias(column)
                for column in ("source_total", "mart_total")
            ]
        )
        .withColumn("difference", to_money("source_total - mart_total"))
        .withColumn("balanced", expr("difference = 0"))
    )


def reconcile_totals(
    spark: SparkSession, source_dir: str, marts: Star | None = None
) -> DataFrame:
    """Reconcile sales and expense totals against the fact tables, overall and per month, and flag mismatches.

    Fact tables are read from ``marts`` if given, and otherwise built from the source. Sales do not balance if a
    header's total is stale or a line references an unknown product.
    """
    tables = Tables(spark, source_dir)
    return reconcile(
        tables,
        compute_monthly_fact_totals(
            marts or LiveStarSchema(tables),
            [fact for *_, fact in RECONCILIATION_SUBJECTS.values()],
        ),
    )


def mart_builds_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sales fact rows that differ between the staged build and a direct build from the source.

    All columns are compared. Only staging fills in missing subtotals, so each such line appears twice.
    """
    tables = Tables(spark, source_dir)
    direct_df = facts.build_sales_fact_rows(
        facts.join_sale_lines(tables.read("sale_detail"), tables)
    )
    diff_df = find_unmatched_rows({"staged": facts.sales(tables), "direct": direct_df})
    return diff_df.select(
        "build", "sale_line_id", "subtotal", "total_cost", "gross_margin", "margin_pct"
    )
