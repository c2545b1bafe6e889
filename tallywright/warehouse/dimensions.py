"""The nine dimensions of the star schema. They use source ids as keys and keep no history (SCD Type 1)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    month,
    quarter,
    weekofyear,
    year,
)

from tallywright.functions.dates import date_key, month_name, weekday, weekday_name
from tallywright.functions.money import to_money
from tallywright.operators.joins import join_lookup, union_all
from tallywright.sources.tables import Tables
from tallywright.warehouse.staging import staged

BUSINESS_DATES = {
    "sale_header": "sale_date",
    "production_batch": "batch_date",
    "material_movement": "movement_date",
    "expense": "expense_date",
}

# Every attribute of the date dimension is derived from the date, so facts can compute them without a join.
DATE_ATTRIBUTES = {
    "date_key": date_key,
    "date": col,
    "day": dayofmonth,
    "month": month,
    "month_name": lambda date_col: month_name(month(date_col)),
    "quarter": quarter,
    "year": year,
    "weekday": weekday,
    "weekday_name": weekday_name,
    "iso_week": weekofyear,
}


def dates(tables: Tables) -> DataFrame:
    """Return one row per date with a sale, batch, material movement or expense. Dates with no activity are omitted."""
    dates_df = union_all(
        tables.read(name).selectExpr(f"{date_col} AS date")
        for name, date_col in BUSINESS_DATES.items()
    )
    attributes = [
        attribute_fn("date").alias(name)
        for name, attribute_fn in DATE_ATTRIBUTES.items()
    ]
    return dates_df.where("date IS NOT NULL").distinct().select(*attributes)


def products(tables: Tables) -> DataFrame:
    """Return each product with its standard margin at retail and wholesale price."""
    return staged(tables, "stg_products").select(
        "product_id",
        col("product_name").alias("name"),
        *[
            to_money(price_col).alias(price_col)
            for price_col in ("standard_cost", "retail_price", "wholesale_price")
        ],
        to_money("retail_price - standard_cost").alias("retail_margin"),
        to_money("wholesale_price - standard_cost").alias("wholesale_margin"),
        "active",
    )


def customers(tables: Tables) -> DataFrame:
    """Return each customer's current version with its type. A null legal name falls back to the customer name."""
    types_df = tables.members("customer_type", "entry_name AS customer_type")
    return join_lookup(
        staged(tables, "stg_customers"), types_df, "customer_type_id", "left"
    ).select(
        "customer_id",
        col("id_number").alias("document"),
        col("customer_name").alias("name"),
        coalesce("legal_name", "customer_name").alias("legal_name"),
        "customer_type",
        "address",
        "phone",
        "email",
        to_money("credit_limit").alias("credit_limit"),
        "status",
        "active",
    )


def materials(tables: Tables) -> DataFrame:
    """Return each material with its unit of measure and minimum stock."""
    units_df = tables.members(
        "unit", "entry_name AS unit_name", "abbreviation AS unit_abbreviation"
    )
    return join_lookup(
        staged(tables, "stg_materials"), units_df, "unit_id", "left"
    ).select(
        "material_id",
        "name",
        "unit_name",
        "unit_abbreviation",
        to_money("min_stock").alias("min_stock"),
        "active",
    )


def suppliers(tables: Tables) -> DataFrame:
    """Return each supplier with its tax number and contact details."""
    return staged(tables, "stg_suppliers")


def users(tables: Tables) -> DataFrame:
    """Return each staff user with their role."""
    return staged(tables, "stg_users")


def expense_categories(tables: Tables) -> DataFrame:
    """Return each expense category with its kind (fixed or variable)."""
    return tables.members("expense_category", "entry_name AS category", "expense_kind")


def destinations(tables: Tables) -> DataFrame:
    """Return the possible destinations of a production batch."""
    return tables.members("destination", "entry_name AS destination")


def sale_types(tables: Tables) -> DataFrame:
    """Return the sale types, such as cash or credit."""
    return tables.members("sale_type", "entry_name AS sale_type")
