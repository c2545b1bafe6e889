"""The staging layer: every source row, with nulls in computed columns filled in.

Staging never filters rows, and a stored value always takes precedence over a recomputed one, even if they differ.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct

from tallywright.functions.money import MONEY_TYPE, UNIT_COST_TYPE, money_sum
from tallywright.operators.joins import union_all
from tallywright.sources.metastore import BOOKS
from tallywright.sources.schemas import ENTITY_KEYS, SOURCE_SCHEMAS
from tallywright.sources.tables import Tables

TABLE_VIEWS = {
    "stg_sales": "sale_header",
    "stg_sale_lines": "sale_detail",
    "stg_products": "product",
    "stg_purchases": "material_purchase",
    "stg_movements": "material_movement",
    "stg_production_orders": "production_order",
    "stg_batches": "production_batch",
    "stg_expenses": "expense",
}
MASTER_VIEWS = {
    "stg_materials": (
        "material",
        "unit_id",
        "min_stock",
        "stock",
        "preferred_supplier_id",
    ),
    "stg_suppliers": ("supplier", "tax_number", "contact", "phone", "email", "address"),
    "stg_users": ("user", "email", "user_role AS role"),
}
VIEW_NAMES = (*TABLE_VIEWS, *MASTER_VIEWS, "stg_customers")

CONTROL_AMOUNTS = {
    "stg_sale_lines": "subtotal",
    "stg_purchases": "total",
    "stg_batches": "total_cost",
}

_LINE_AMOUNT = f"CAST(quantity * unit_price AS {MONEY_TYPE})"
_BATCH_COST = f"CAST(material_cost + labour_cost AS {MONEY_TYPE})"

# SQL expressions for the columns that each view derives from its other columns.
COMPUTED_COLUMNS = {
    "stg_sale_lines": {"subtotal": _LINE_AMOUNT},
    "stg_purchases": {"total": _LINE_AMOUNT},
    "stg_batches": {
        "total_cost": _BATCH_COST,
        "unit_cost": f"CAST(IF(quantity > 0, {_BATCH_COST} / quantity, 0) AS {UNIT_COST_TYPE})",
    },
    "stg_expenses": {
        "expense_year": "year(expense_date)",
        "expense_month": "month(expense_date)",
    },
}

# Customer columns that are updated when payments are posted.
POSTED_FIELDS = ("balance", "status")


def _get_fill_expressions(view: str) -> dict[str, str]:
    return {
        name: f"coalesce({name}, {expr})"
        for name, expr in COMPUTED_COLUMNS.get(view, {}).items()
    }


def read_source_rows(tables: Tables, view: str) -> DataFrame:
    """Read a view's source rows without filling in computed columns."""
    if view in MASTER_VIEWS:
        entity, *columns = MASTER_VIEWS[view]
        return tables.members(entity, "entry_name AS name", *columns, "active")
    df = (
        _get_customers_with_balances(tables)
        if view == "stg_customers"
        else tables.read(TABLE_VIEWS[view])
    )
    return (
        df.drop("updated_at").withColumnRenamed("owner_id", "user_id")
        if "updated_at" in df.columns
        else df
    )


def _get_customers_with_balances(tables: Tables) -> DataFrame:
    """Return each customer's current version, with the balance and status from payments posted to that version."""
    if not tables.holds("customer"):
        return tables.customers()
    join_keys = ["customer_id", "change_no"]
    posted_df = tables.read("customer").select(
        *join_keys, struct(*POSTED_FIELDS).alias("posted")
    )
    joined_df = tables.customers().join(posted_df, join_keys, "left")
    return joined_df.withColumns(
        {name: coalesce(f"posted.{name}", name) for name in POSTED_FIELDS}
    ).drop("posted")


def fill_computed_columns(df: DataFrame, view: str) -> DataFrame:
    """Fill nulls in the computed columns of ``df``, which holds source rows for ``view``."""
    filled_columns = {
        name: F.expr(expr) for name, expr in _get_fill_expressions(view).items()
    }
    return df.withColumns(filled_columns) if filled_columns else df


def staged(tables: Tables, view: str) -> DataFrame:
    """Return one of the twelve staging views as a DataFrame."""
    return fill_computed_columns(read_source_rows(tables, view), view)


def build_view_query(view: str, layer: str) -> str:
    """Build the SQL for a staging view over the published schema ``layer``, using the source tables' columns."""
    if view in MASTER_VIEWS:
        entity, *columns = MASTER_VIEWS[view]
        select_list = ", ".join(
            [
                f"master_id AS {ENTITY_KEYS[entity]}",
                "entry_name AS name",
                *columns,
                "active",
            ]
        )
        return (
            f"SELECT {select_list} FROM {layer}.master_entry WHERE entity = '{entity}'"
        )

    table = TABLE_VIEWS.get(view, "customer_feed")
    column_names = [
        name for name in SOURCE_SCHEMAS[table].names if name != "updated_at"
    ]
    select_exprs = {
        "user_id" if name == "owner_id" else name: f"given.{name}"
        for name in column_names
    } | _get_fill_expressions(view)
    from_clause = f"{layer}.{table} given"
    if view == "stg_customers":
        latest_columns = ", ".join(
            f"max_by({name}, change_no) AS {name}" for name in column_names[1:]
        )
        from_clause = f"(SELECT customer_id, {latest_columns} FROM {layer}.{table} GROUP BY customer_id) given"
        if layer == BOOKS:
            from_clause += (
                f" LEFT JOIN {layer}.customer posted USING (customer_id, change_no)"
            )
            select_exprs |= {
                name: f"coalesce(posted.{name}, given.{name})" for name in POSTED_FIELDS
            }
    return f"SELECT {', '.join(f'{expr} AS {name}' for name, expr in select_exprs.items())} FROM {from_clause}"


def staging_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the twelve staging views as temporary views and report how many rows each one fills in.

    Returns one row per view: its row count, the number of rows missing a computed value, and a control total for
    views that compute monetary amounts. Use ``publish_store`` or ``warehouse_refresh`` to create persistent views.
    """
    tables = Tables(spark, source_dir)
    summary_dfs = []
    for view in VIEW_NAMES:
        source_df, fill_exprs = read_source_rows(tables, view), _get_fill_expressions(
            view
        )
        fill_computed_columns(source_df, view).createOrReplaceTempView(view)

        null_condition = (
            " OR ".join(f"{name} IS NULL" for name in fill_exprs) or "false"
        )
        control_col = CONTROL_AMOUNTS.get(view)
        control_total = (
            money_sum(fill_exprs[control_col])
            if control_col
            else lit(None).cast(MONEY_TYPE)
        )
        summary_dfs.append(
            source_df.agg(
                lit(view).alias("view_name"),
                F.expr("count(*) AS row_count"),
                F.expr(f"count_if({null_condition}) AS filled_rows"),
                control_total.alias("amount"),
            )
        )
    return union_all(summary_dfs)
