"""Restartable end-to-end jobs that orchestrate the loads, ledgers, warehouse and reports."""

from tallywright.plans.bootstrap import datamart_bootstrap
from tallywright.plans.checkup import load_checkup
from tallywright.plans.corrections import post_sale_corrections
from tallywright.plans.history import history_year_reload
from tallywright.plans.monthly_load import period_load
from tallywright.plans.production_cycle import production_cycle_load
from tallywright.plans.publishing import sql_catalog_publish
from tallywright.plans.reporting import report_refresh
from tallywright.plans.sales_build import colocated_sales_build
from tallywright.plans.snapshots import snapshot_refresh
from tallywright.plans.warehouse import warehouse_build

__all__ = [
    "colocated_sales_build",
    "datamart_bootstrap",
    "history_year_reload",
    "load_checkup",
    "period_load",
    "post_sale_corrections",
    "production_cycle_load",
    "report_refresh",
    "snapshot_refresh",
    "warehouse_build",
]
