"""Validation rules for products, customers and the small master data tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywright.operators.checks import (
    find_orphans,
    find_duplicate_values,
    find_violations,
)
from tallywright.operators.joins import join_lookup, union_all
from tallywright.sources.schemas import CUSTOMER_STATUSES, EXPENSE_KINDS, USER_ROLES
from tallywright.sources.tables import Tables, open_tables

NON_NEGATIVE_COLUMNS = {
    "product": (
        "standard_cost",
        "retail_price",
        "wholesale_price",
        "available",
        "reserved",
    )
}
NOT_NULL_COLUMNS = {
    "user": ("email", "user_role", "active"),
    "supplier": ("active",),
    "material": ("unit_id", "min_stock", "stock", "active"),
    "expense_category": ("expense_kind",),
}
ACCEPTED_VALUES = {
    "customer": {"status": CUSTOMER_STATUSES},
    "user": {"user_role": USER_ROLES},
    "expense_category": {"expense_kind": EXPENSE_KINDS},
}
UNIQUE_COLUMNS = {
    "product": "product_name",
    "supplier": "tax_number",
    "user": "email",
} | dict.fromkeys(
    (
        "customer_type",
        "sale_type",
        "destination",
        "unit",
        "expense_category",
        "material",
    ),
    "entry_name",
)
FOREIGN_KEYS = {
    "material": {"unit_id": "unit", "preferred_supplier_id": "supplier"},
    "customer": {"customer_type_id": "customer_type"},
}


def check_master_data(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Validate product, customer and master data records, active or not. Return one row per violated column and rule.

    Every record that shares a duplicated value in a unique column is reported. Nulls fail only 'not_null'.
    """
    tables = open_tables(spark, source)

    def read_entity(entity: str) -> DataFrame:
        if entity == "product":
            return tables.read("product")
        if entity == "customer":
            return tables.customers("status", "customer_type_id")
        return tables.read("master_entry").where(col("entity") == entity)

    def format_violations(entity: str, df: DataFrame, label_sql: str) -> DataFrame:
        return df.selectExpr(
            f"'{entity}' AS entity",
            f"{df.columns[0]} AS row_id",
            f"split_part({label_sql}, ' ', 1) AS column_name",
            f"split_part({label_sql}, ' ', 2) AS rule_name",
        )

    violation_dfs = []
    for entity in NON_NEGATIVE_COLUMNS | NOT_NULL_COLUMNS | ACCEPTED_VALUES:
        rules = {
            f"{column} not_negative": col(column) >= 0
            for column in NON_NEGATIVE_COLUMNS.get(entity, ())
        }
        rules |= {
            f"{column} not_null": col(column).isNotNull()
            for column in NOT_NULL_COLUMNS.get(entity, ())
        }
        for column, values in ACCEPTED_VALUES.get(entity, {}).items():
            rules[f"{column} accepted_values"] = col(column).isin(*values)
        violation_dfs.append(
            format_violations(
                entity, find_violations(read_entity(entity), rules, "label"), "label"
            )
        )
    for entity, column in UNIQUE_COLUMNS.items():
        duplicates_df = join_lookup(
            read_entity(entity),
            find_duplicate_values(read_entity(entity), column),
            column,
            "left_semi",
        )
        violation_dfs.append(
            format_violations(entity, duplicates_df, f"'{column} unique'")
        )
    for entity, parents in FOREIGN_KEYS.items():
        for column, parent in parents.items():
            orphans_df = find_orphans(
                read_entity(entity), column, tables.members(parent)
            )
            violation_dfs.append(
                format_violations(entity, orphans_df, f"'{column} relationships'")
            )
    return union_all(violation_dfs)
