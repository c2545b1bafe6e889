"""Staging views and the star schema built on them, with nine dimensions and four fact tables."""

from tallywright.warehouse.builds import (
    dim_customer,
    dim_date,
    dim_material,
    dim_product,
    fact_expenses,
    fact_inventory,
    fact_production,
    fact_sales,
)
from tallywright.warehouse.incremental import fact_sales_incremental_refresh
from tallywright.warehouse.staging import staging_publish

__all__ = [
    "dim_customer",
    "dim_date",
    "dim_material",
    "dim_product",
    "fact_expenses",
    "fact_inventory",
    "fact_production",
    "fact_sales",
    "fact_sales_incremental_refresh",
    "staging_publish",
]
