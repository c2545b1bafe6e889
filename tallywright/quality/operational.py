"""Checks that report violations of the constraints a database would enforce on write."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallywright.operators.checks import (
    find_orphans,
    find_duplicate_values,
    find_violations,
)
from tallywright.operators.joins import union_all
from tallywright.session import map_concurrently
from tallywright.sources.schemas import (
    CASH_FLOWS,
    ENTITY_KEYS,
    MOVEMENT_TYPES,
    ORDER_STATUSES,
    SOURCE_SCHEMAS,
)
from tallywright.sources.tables import Tables, open_tables

UNIQUE_COLUMNS = {
    "sale_detail": "line_id",
    "production_order": "order_number",
    "cash_movement": "cash_id",
    "load_entry": "entry_id",
    "material_purchase": "invoice_number",
    "expense": "voucher",
    "customer_feed": "id_number",
}

# Maps each table's foreign key columns to the parent table or master data entity they reference.
FOREIGN_KEYS = {
    "sale_detail": {"sale_id": "sale_header", "product_id": "product"},
    "sale_header": {
        "customer_id": "customer_feed",
        "sale_type_id": "sale_type",
        "user_id": "user",
    },
    "production_order": {"product_id": "product", "owner_id": "user"},
    "production_batch": {
        "order_id": "production_order",
        "product_id": "product",
        "destination_id": "destination",
    },
    "material_purchase": {
        "supplier_id": "supplier",
        "material_id": "material",
        "user_id": "user",
    },
    "material_movement": {"material_id": "material"},
    "expense": {"category_id": "expense_category", "user_id": "user"},
}

# Each rule is a (name, SQL condition) pair, where {} is a placeholder for the column name.
POSITIVE = ("positive", "{} > 0")
NON_NEGATIVE = ("not_negative", "{} >= 0")
MAX_CODE_LENGTH_CHECK = ("length", "length({}) <= 50")
CONSTRAINTS = {
    "sale_detail": {"quantity": POSITIVE, "unit_price": NON_NEGATIVE},
    "sale_header": {"total": NON_NEGATIVE},
    "production_order": {
        "ordered_quantity": POSITIVE,
        "order_number": MAX_CODE_LENGTH_CHECK,
        "status": ("accepted_values", f"{{}} IN {ORDER_STATUSES}"),
    },
    "production_batch": {
        "quantity": POSITIVE,
        "material_cost": NON_NEGATIVE,
        "labour_cost": NON_NEGATIVE,
    },
    "material_purchase": {
        "quantity": POSITIVE,
        "unit_price": NON_NEGATIVE,
        "invoice_number": MAX_CODE_LENGTH_CHECK,
    },
    "material_movement": {
        "movement_type": ("accepted_values", f"{{}} IN {MOVEMENT_TYPES}")
    },
    "expense": {"amount": NON_NEGATIVE, "voucher": MAX_CODE_LENGTH_CHECK},
    "cash_movement": {
        "amount": POSITIVE,
        "concept": ("length", "length({}) <= 200"),
        "flow": ("accepted_values", f"{{}} IN {CASH_FLOWS}"),
    },
}

REQUIRED_FIELDS = {
    "customer": ("party_name", "type_name"),
    "sale": ("id_number", "type_name"),
    "purchase": ("party_name", "item_name", "quantity", "unit_price"),
    "order": ("order_number", "item_name", "units"),
    "order_patch": ("order_number",),
    "batch": (
        "order_number",
        "item_name",
        "type_name",
        "units",
        "amount",
        "labour_cost",
    ),
    "expense": ("type_name", "amount"),
    "receipt": ("id_number", "amount"),
    "return": ("id_number", "item_name", "sale_date", "units"),
    "line_update": ("line_id",),
    "line_delete": ("line_id",),
    "sale_delete": ("sale_id",),
    "cash_open": ("session_id",),
    "cash_close": ("session_id",),
}


def _get_id_column(table: str) -> str:
    return SOURCE_SCHEMAS[table][0].name


def check_unique_keys(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Find duplicate ids and business keys, such as an invoice that was entered twice.

    Redelivered rows count as duplicates, except for customers, where only the latest version is checked.
    """
    tables = open_tables(spark, source)

    def find_duplicate_keys(table: str, column: str) -> DataFrame:
        df = (
            tables.customers(column) if table == "customer_feed" else tables.read(table)
        )
        return find_duplicate_values(df, column).selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"string({column}) AS key_value",
            "occurrences",
        )

    return union_all(
        find_duplicate_keys(table, column) for table, column in UNIQUE_COLUMNS.items()
    )


def check_relationships(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Find rows whose foreign key has no parent row. An id from a different master data entity does not match."""
    tables = open_tables(spark, source)

    def get_parent_ids(parent: str) -> DataFrame:
        if parent in ENTITY_KEYS:
            return tables.members(parent)
        ids_df = tables.read(parent).select(_get_id_column(parent))
        return ids_df.distinct() if parent == "customer_feed" else ids_df

    def check_foreign_key(foreign_key: tuple[str, str]) -> DataFrame:
        table, column = foreign_key
        child_df = tables.read(table).selectExpr(
            f"{_get_id_column(table)} AS row_id", f"{column} AS missing_id"
        )
        orphans_df = find_orphans(
            child_df, "missing_id", get_parent_ids(FOREIGN_KEYS[table][column])
        )
        return orphans_df.selectExpr(
            f"'{table}' AS table_name", f"'{column}' AS column_name", "*"
        )

    foreign_keys = [
        (table, column) for table, columns in FOREIGN_KEYS.items() for column in columns
    ]
    return union_all(map_concurrently(spark, check_foreign_key, foreign_keys).values())


def check_constraints(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Find rows and columns that violate a sign, length or accepted values constraint. Each table is scanned once."""
    tables = open_tables(spark, source)

    def check_table(table: str, rules: dict[str, tuple[str, str]]) -> DataFrame:
        conditions = {
            f"{column} {name}": expr(sql.format(column))
            for column, (name, sql) in rules.items()
        }
        return find_violations(tables.read(table), conditions, "label").selectExpr(
            f"'{table}' AS table_name",
            "split_part(label, ' ', 1) AS column_name",
            f"{_get_id_column(table)} AS row_id",
            "split_part(label, ' ', 2) AS rule_name",
        )

    return union_all(
        check_table(table, rules) for table, rules in CONSTRAINTS.items()
    ).distinct()


def check_required_fields(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Find load entry fields that are null but required for the entry's kind. Blank strings count as present."""
    kinds_by_field: dict[str, list[str]] = {}
    for kind, fields in REQUIRED_FIELDS.items():
        for field in fields:
            kinds_by_field.setdefault(field, []).append(f"'{kind}'")
    rules = {
        field: expr(f"{field} IS NOT NULL OR kind NOT IN ({', '.join(kinds)})")
        for field, kinds in kinds_by_field.items()
    }
    violations_df = find_violations(
        open_tables(spark, source).read("load_entry"), rules, "column_name"
    )
    return violations_df.select(
        "entry_id", "column_name", "kind", "load_period"
    ).distinct()
