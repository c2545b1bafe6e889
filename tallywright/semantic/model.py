"""Attributes that reports group and filter by, and the relationships between dimensions and fact tables."""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, month

from tallywright.arguments import as_list
from tallywright.operators.joins import join_lookup
from tallywright.warehouse.dimensions import DATE_ATTRIBUTES
from tallywright.warehouse.facts import PARTITION_COLUMN
from tallywright.warehouse.schemas import get_mart_key
from tallywright.warehouse.star import Star

# Maps each attribute to its allowed value or values. None leaves the attribute unfiltered.
Filters = Mapping[str, object]


class Attribute(NamedTuple):
    """A reference to a column in a mart."""

    mart: str
    column: str


# A fact row with a null or unmatched foreign key gets null for every attribute of that dimension, including its ID.
ATTRIBUTES = {
    **{name: Attribute("dim_date", name) for name in DATE_ATTRIBUTES},
    "product_id": Attribute("dim_product", "product_id"),
    "product_name": Attribute("dim_product", "name"),
    "product_active": Attribute("dim_product", "active"),
    "customer_id": Attribute("dim_customer", "customer_id"),
    "customer_name": Attribute("dim_customer", "name"),
    "customer_type": Attribute("dim_customer", "customer_type"),
    "customer_status": Attribute("dim_customer", "status"),
    "material_id": Attribute("dim_material", "material_id"),
    "material_name": Attribute("dim_material", "name"),
    "unit_name": Attribute("dim_material", "unit_name"),
    "min_stock": Attribute("dim_material", "min_stock"),
    "supplier_id": Attribute("dim_supplier", "supplier_id"),
    "supplier_name": Attribute("dim_supplier", "name"),
    "user_id": Attribute("dim_user", "user_id"),
    "user_name": Attribute("dim_user", "name"),
    "user_role": Attribute("dim_user", "role"),
    "category": Attribute("dim_expense_category", "category"),
    "expense_kind": Attribute("dim_expense_category", "expense_kind"),
    "destination": Attribute("dim_destination", "destination"),
    "sale_type": Attribute("dim_sale_type", "sale_type"),
    "movement_type": Attribute("fact_inventory", "movement_type"),
    # The customer ID recorded on the sale, even if it has no match in the customer dimension.
    "buyer_id": Attribute("fact_sales", "customer_id"),
}

MONTHLY_ATTRIBUTES = frozenset({"year", "quarter", "month", "month_name"})

# Chart axes used to overlay different periods. They do not filter rows on their own.
AXES = {"axis_month": month, "axis_day": dayofmonth}

# Filters propagate in one direction only: from a dimension to its related fact tables.
RELATIONSHIPS = {
    "fact_sales": {
        "dim_date",
        "dim_product",
        "dim_user",
        "dim_customer",
        "dim_sale_type",
    },
    "fact_production": {"dim_date", "dim_product", "dim_user", "dim_destination"},
    "fact_inventory": {"dim_date", "dim_material", "dim_supplier"},
    "fact_expenses": {"dim_date", "dim_user", "dim_expense_category"},
}


def applies_to_mart(attribute: str, mart: str) -> bool:
    """Return whether grouping or filtering by ``attribute`` affects ``mart``."""
    return attribute in ATTRIBUTES and ATTRIBUTES[attribute].mart in {
        mart,
        *RELATIONSHIPS.get(mart, ()),
    }


def group_by_mart(attributes: Iterable[str]) -> dict[str, list[str]]:
    """Group attribute names by their source mart."""
    groups: dict[str, list[str]] = {}
    for name in attributes:
        groups.setdefault(ATTRIBUTES[name].mart, []).append(name)
    return groups


def apply_filters(
    star: Star, mart: str, df: DataFrame, where: Filters | None
) -> DataFrame:
    """Return the rows of ``df`` that match every filter applicable to ``mart``."""
    applicable_filters = {
        name: as_list(values)
        for name, values in (where or {}).items()
        if values is not None and applies_to_mart(name, mart)
    }
    for source_mart, names in group_by_mart(applicable_filters).items():
        column_filters = {
            ATTRIBUTES[name].column: applicable_filters[name] for name in names
        }
        if source_mart == mart:
            df = _filter_by_values(df, column_filters)
        elif source_mart == "dim_date":
            df = _filter_by_dates(df, column_filters)
        else:
            matching_keys = _filter_by_values(
                star.mart(source_mart), column_filters
            ).select(get_mart_key(source_mart))
            df = join_lookup(df, matching_keys, get_mart_key(source_mart), "left_semi")
    return df


def _filter_by_values(df: DataFrame, column_filters: Mapping[str, list]) -> DataFrame:
    for column, values in column_filters.items():
        df = df.where(col(column).isin(values))
    return df


def _filter_by_dates(df: DataFrame, column_filters: Mapping[str, list]) -> DataFrame:
    """Filter a fact table by date attributes, using predicates that prune month partitions and Parquet row groups."""
    for name, values in column_filters.items():
        df = df.where(
            DATE_ATTRIBUTES[name](
                PARTITION_COLUMN if name in MONTHLY_ATTRIBUTES else "date"
            ).isin(values)
        )
    if years := column_filters.get("year"):
        df = df.where(
            col("date").between(date(min(years), 1, 1), date(max(years), 12, 31))
        )
    return df
