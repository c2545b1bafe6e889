"""Accounts receivable reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    expr,
    greatest,
    inline,
    last_day,
    lit,
    when,
    zeroifnull,
)

from tallywright.defaults import REPORTING_DATE
from tallywright.functions.dates import (
    DateLike,
    date_literal,
    month_index_to_date,
    month_index,
)
from tallywright.functions.money import money_sum
from tallywright.ledgers.receivables import (
    get_all_payments,
    get_all_receivables,
    settle_receivables,
)
from tallywright.operators.joins import join_lookup
from tallywright.session import cut_lineage
from tallywright.sources.tables import Tables, open_tables

TOTAL_COLUMNS = ("issued", "open_count", "outstanding", "overdue")


def receivables_aging(
    spark: SparkSession, source: str | Tables, as_of: DateLike = REPORTING_DATE
) -> DataFrame:
    """Return outstanding receivables for known customers, ordered by due date, with days overdue on ``as_of``.

    All payments are applied, regardless of date. A receivable is not overdue on its due date itself.
    """
    tables = open_tables(spark, source)
    receivables_df = join_lookup(
        get_all_receivables(tables), tables.customers("customer_name"), "customer_id"
    )
    outstanding_df = settle_receivables(receivables_df, get_all_payments(tables)).where(
        "balance > 0"
    )
    days_late = greatest(datediff(date_literal(as_of), "due_date"), lit(0))
    return outstanding_df.select(
        "sale_id",
        "customer_name",
        expr("issue_date AS sale_date"),
        "amount",
        "balance",
        "due_date",
        "status",
        when(days_late > 0, "OVERDUE").otherwise("CURRENT").alias("alert"),
        days_late.alias("days_late"),
    ).orderBy("due_date", "sale_id")


def receivables_month_end(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Return issued, outstanding and overdue totals at each month end, from the first issue month to the last.

    Receivables are not exploded into one row per open month. Each emits deltas only for the months in which it
    changes the totals, and the deltas are then summed cumulatively.
    """
    deltas_df = cut_lineage(_compute_monthly_deltas(open_tables(spark, source)))
    last_issue_month = deltas_df.where("issued > 0").agg(F.max("month")).scalar()
    return (
        deltas_df.withColumn("last_issue", last_issue_month)
        .where("month <= last_issue")
        .withColumn("closing", expr("explode(sequence(month, last_issue))"))
        .groupBy(last_day(month_index_to_date(col("closing"))).alias("month_end"))
        .agg(
            money_sum("IF(closing = month, issued, 0)").alias("issued"),
            F.sum("open_count").alias("open_count"),
            money_sum("outstanding").alias("outstanding"),
            money_sum("overdue").alias("overdue"),
        )
        .orderBy("month_end")
    )


def _compute_monthly_deltas(tables: Tables) -> DataFrame:
    receivables_df = get_all_receivables(tables).select(
        "sale_id",
        "amount",
        month_index("issue_date").alias("issued_in"),
        month_index(date_add("due_date", 1)).alias("overdue_from"),
    )
    payments_df = (
        get_all_payments(tables)
        .groupBy("sale_id", month_index("paid_on").alias("paid_in"))
        .agg(money_sum("amount").alias("paid"))
    )
    # The left join yields one row per receivable and payment month, or a single row if there are no payments.
    payment_window = Window.partitionBy("sale_id").orderBy("paid_in")
    applied_payments_df = (
        receivables_df.join(payments_df, "sale_id", "left")
        .withColumn(
            "paid_before", zeroifnull(F.sum("paid").over(payment_window) - col("paid"))
        )
        .where("paid_before < amount")
        .selectExpr(
            "*",
            "IF(paid_before = 0, amount, 0) AS opened",
            "least(zeroifnull(paid), amount - paid_before) AS relief",
            "IF(paid_before + paid >= amount, 1, 0) AS closed",
        )
    )
    deltas = array(
        _delta_struct(
            "issued_in",
            issued="opened",
            open_count="IF(opened > 0, 1, 0)",
            outstanding="opened",
        ),
        _delta_struct("overdue_from", overdue="opened"),
        _delta_struct(
            "greatest(paid_in, issued_in)", open_count="-closed", outstanding="-relief"
        ),
        _delta_struct("greatest(paid_in, overdue_from)", overdue="-relief"),
    )
    return (
        applied_payments_df.select(inline(deltas))
        .groupBy("month")
        .agg(*[F.sum(name).alias(name) for name in TOTAL_COLUMNS])
    )


def _delta_struct(month_sql: str, **amounts: str) -> Column:
    return expr(
        f"struct({month_sql} AS month, {', '.join(f'{amounts.get(name, 0)} AS {name}' for name in TOTAL_COLUMNS)})"
    )
