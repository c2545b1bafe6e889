"""Maintenance of material stock in the operational store."""

from pyspark.sql import DataFrame

from tallywright.operators.stock import compute_material_flows, material_stock
from tallywright.sources.books import OperationalStore


def post_movements(store: OperationalStore, movements: DataFrame) -> None:
    """Append movements to the material ledger and update 'material_stock'."""
    store.append("material_movement", movements)
    if store.holds("material_stock"):
        flows = compute_material_flows(movements, so_far=store.read("material_stock"))
    else:
        flows = compute_material_flows(store.read("material_movement"))
    store.replace(
        "material_stock", material_stock(store.members("material", "stock"), flows)
    )
