"""Operational reports on sales and profitability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from tallywright.functions.money import to_money, money_or_zero, money_sum, percent
from tallywright.operators.joins import join_lookup
from tallywright.sources.tables import Tables, open_tables
from tallywright.warehouse.staging import fill_computed_columns, staged


def sales_detail_report(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Return sale lines with customer, customer type, sale type, product and seller names, ordered by date and sale.

    A line is dropped if any lookup other than the seller has no match.
    """
    tables = open_tables(spark, source)
    customers_df = join_lookup(
        tables.customers("customer_name", "customer_type_id"),
        tables.members("customer_type", "entry_name AS customer_type"),
        "customer_type_id",
    )
    lines_df = tables.sold_lines(
        "sale_date",
        "customer_id",
        "sale_type_id",
        "total",
        "user_id",
        customers=customers_df,
    )
    lines_df = fill_computed_columns(lines_df, "stg_sale_lines")
    lines_df = join_lookup(
        lines_df,
        tables.read("product").select("product_id", "product_name"),
        "product_id",
    )
    lines_df = join_lookup(
        lines_df, tables.members("sale_type", "entry_name AS sale_type"), "sale_type_id"
    )
    lines_df = join_lookup(
        lines_df, tables.members("user", "entry_name AS seller"), "user_id", "left"
    )
    return lines_df.selectExpr(
        "line_id",
        "sale_id",
        "sale_date",
        "customer_name",
        "customer_type",
        "sale_type",
        "product_name",
        "quantity",
        "unit_price",
        "subtotal",
        "total AS sale_total",
        "seller",
    ).orderBy("sale_date", "sale_id", "line_id")


def sales_by_product(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Return units, revenue, mean price and margin per product, ordered by revenue descending.

    The mean price is averaged over lines, not weighted by quantity. ``margin_pct`` is null if revenue is zero.
    """
    tables = open_tables(spark, source)
    product_sales_df = (
        fill_computed_columns(tables.sold_lines(), "stg_sale_lines")
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            money_sum("subtotal").alias("revenue"),
            to_money(money_sum("unit_price") / count("*")).alias("mean_price"),
        )
    )
    products_df = tables.read("product").select(
        "product_id", "product_name", "standard_cost"
    )
    gross_margin = to_money("revenue - units * standard_cost")
    return (
        join_lookup(product_sales_df, products_df, "product_id", skewed=False)
        .select(
            "product_id",
            "product_name",
            to_money("standard_cost").alias("standard_cost"),
            "units",
            "revenue",
            "mean_price",
            gross_margin.alias("gross_margin"),
            percent(gross_margin, "revenue").alias("margin_pct"),
        )
        .orderBy(desc("revenue"), "product_id")
    )


def monthly_summary(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Return income, expenses and gross profit for each accounting month that has expenses.

    Income is the sum of the stored sale header totals. Both sides are aggregated before the join to avoid fan-out.
    """
    tables = open_tables(spark, source)
    expenses_df = (
        staged(tables, "stg_expenses")
        .groupBy(expr("expense_year AS year"), expr("expense_month AS month"))
        .agg(money_sum("amount").alias("expenses"))
    )
    sales_df = (
        tables.read("sale_header")
        .groupBy(expr("year(sale_date) AS year"), expr("month(sale_date) AS month"))
        .agg(F.sum("total").alias("income"))
    )
    return (
        expenses_df.join(sales_df, ["year", "month"], "left")
        .select("year", "month", money_or_zero("income").alias("income"), "expenses")
        .withColumn("gross_profit", to_money("income - expenses"))
        .orderBy("year", "month")
    )
