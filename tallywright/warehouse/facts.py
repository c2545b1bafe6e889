"""The four fact tables of the star schema.

In addition to ``date_key``, each fact has two trailing columns: ``date`` and the partition column
``month_start``. Date filters use these two columns so that they are pushed down to the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tallywright.functions.dates import date_key
from tallywright.functions.money import to_money, money_or_zero, percent
from tallywright.operators.joins import join_lookup, union_all, filter_to_key_range
from tallywright.sources.tables import Tables
from tallywright.warehouse.staging import fill_computed_columns, staged

PARTITION_COLUMN = "month_start"
TIME_COLUMNS = ("date", PARTITION_COLUMN)
HEADER_COLUMNS = ("sale_date", "customer_id", "sale_type_id", "user_id")


def _time_columns(date_col: str) -> list[Column]:
    return [
        expr(f"{date_col} AS date"),
        expr(f"trunc({date_col}, 'month') AS {PARTITION_COLUMN}"),
    ]


def _read_sale_headers(tables: Tables) -> DataFrame:
    return tables.read("sale_header").select("sale_id", *HEADER_COLUMNS)


def _with_costs(
    joined_df: DataFrame, lines_df: DataFrame, tables: Tables, how: str = "inner"
) -> DataFrame:
    costs_df = tables.read("product").select("product_id", "standard_cost")
    return join_lookup(joined_df, costs_df, "product_id", how, keys_from=lines_df)


def join_sale_lines(
    lines_df: DataFrame, tables: Tables, how: str = "inner", increment: bool = False
) -> DataFrame:
    """Enrich sale lines with their header's date and foreign keys and their product's standard cost.

    If ``increment`` is true, only the headers within the sale id range of ``lines_df`` are read.
    """
    headers_df = (
        filter_to_key_range(lines_df, _read_sale_headers(tables), "sale_id")
        if increment
        else _read_sale_headers(tables)
    )
    return _with_costs(
        join_lookup(lines_df, headers_df, "sale_id", how), lines_df, tables, how
    )


def build_sales_fact_rows(joined_df: DataFrame) -> DataFrame:
    """Transform the output of ``join_sale_lines`` into sales fact rows."""
    total_cost = to_money("standard_cost * quantity")
    gross_margin = to_money(col("subtotal") - total_cost)
    margin_pct = money_or_zero(
        when(expr("subtotal > 0"), percent(gross_margin, "subtotal"))
    )
    return joined_df.select(
        expr("line_id AS sale_line_id"),
        date_key("sale_date").alias("date_key"),
        "customer_id",
        "product_id",
        "sale_type_id",
        "user_id",
        "sale_id",
        expr("CAST(quantity AS BIGINT) AS quantity"),
        *[
            to_money(amount_col).alias(amount_col)
            for amount_col in ("unit_price", "subtotal", "standard_cost")
        ],
        total_cost.alias("total_cost"),
        gross_margin.alias("gross_margin"),
        margin_pct.alias("margin_pct"),
        *_time_columns("sale_date"),
    )


def sales(tables: Tables) -> DataFrame:
    """Return one row per sale line that has a header and a product, costed at the current standard cost."""
    lines_df = fill_computed_columns(
        tables.sold_lines(*HEADER_COLUMNS), "stg_sale_lines"
    )
    return build_sales_fact_rows(
        _with_costs(lines_df, tables.read("sale_detail"), tables)
    )


def sales_per_ticket(tables: Tables) -> DataFrame:
    """Return the sales fact aggregated to one row per sale, for queries that do not need product detail.

    Lines are aggregated before the header join, which shuffles far fewer rows and avoids skew from large sales.
    """
    # Integer cents are as exact as high-precision decimals, and Spark sums them faster.
    costs_df = tables.read("product").selectExpr(
        "product_id", "bigint(standard_cost * 100) AS cost_cents"
    )
    sale_totals_df = (
        join_lookup(staged(tables, "stg_sale_lines"), costs_df, "product_id")
        .groupBy("sale_id")
        .agg(
            expr("1 AS distinct_sale_id"),
            expr("sum(quantity) AS quantity"),
            to_money("sum(bigint(subtotal * 100)) * 0.01").alias("subtotal"),
            to_money("sum(cost_cents * quantity) * 0.01").alias("total_cost"),
        )
    )
    return sale_totals_df.join(_read_sale_headers(tables), "sale_id").select(
        "*", *_time_columns("sale_date")
    )


def production(tables: Tables) -> DataFrame:
    """Return one row per production batch, with its order's number and owner if the order exists."""
    orders_df = staged(tables, "stg_production_orders").select(
        "order_id", "order_number", "user_id"
    )
    return join_lookup(
        staged(tables, "stg_batches"), orders_df, "order_id", "left"
    ).select(
        "batch_id",
        date_key("batch_date").alias("date_key"),
        "product_id",
        "destination_id",
        "user_id",
        "order_id",
        "order_number",
        expr("CAST(quantity AS BIGINT) AS quantity"),
        *[
            to_money(cost_col).alias(cost_col)
            for cost_col in ("material_cost", "labour_cost")
        ],
        "total_cost",
        "unit_cost",
        *_time_columns("batch_date"),
    )


def production_without_owner(tables: Tables) -> DataFrame:
    """Return the production fact without the order join, for queries that do not need the user."""
    return staged(tables, "stg_batches").select("*", *_time_columns("batch_date"))


def inventory(tables: Tables) -> DataFrame:
    """Return one row per material movement, with the supplier if the movement references a purchase."""
    suppliers_df = tables.read("material_purchase").selectExpr(
        "purchase_id AS ref_id", "supplier_id"
    )
    movements_df = staged(tables, "stg_movements")
    # Join only purchase movements: other tables' ids overlap with purchase ids, and their movements need no shuffle.
    is_purchase = expr("ref_table <=> 'purchase'")
    purchase_movements_df = join_lookup(
        movements_df.where(is_purchase), suppliers_df, "ref_id", "left"
    )
    return _build_inventory_rows(
        union_all([purchase_movements_df, movements_df.where(~is_purchase)]),
        "supplier_id",
    )


def inventory_without_supplier(tables: Tables) -> DataFrame:
    """Return the inventory fact without the purchase join, for queries that do not need the supplier."""
    return _build_inventory_rows(staged(tables, "stg_movements"))


def _build_inventory_rows(movements_df: DataFrame, *extra_keys: str) -> DataFrame:
    return movements_df.select(
        "movement_id",
        date_key("movement_date").alias("date_key"),
        "material_id",
        *extra_keys,
        "movement_type",
        *[
            to_money(amount_col).alias(amount_col)
            for amount_col in ("quantity", "unit_price", "total_value")
        ],
        "ref_id",
        "ref_table",
        "notes",
        *_time_columns("movement_date"),
    )


def expenses(tables: Tables) -> DataFrame:
    """Return one row per expense. ``year`` and ``month`` are its accounting period, which may differ from its date."""
    return staged(tables, "stg_expenses").select(
        "expense_id",
        date_key("expense_date").alias("date_key"),
        "category_id",
        "user_id",
        expr("expense_year AS year"),
        expr("expense_month AS month"),
        to_money("amount").alias("amount"),
        "detail",
        "voucher",
        *_time_columns("expense_date"),
    )
