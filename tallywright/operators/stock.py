"""Compute stock as an opening balance plus the sum of stock events.

Sums are order-independent, so events can be applied incrementally over any number of runs with the same result.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallywright.defaults import REORDER_POINT
from tallywright.functions.money import to_money, money_or_zero
from tallywright.operators.joins import union_all

COUNTERS = ("produced", "sold", "corrected", "returned")
FLOW_COLUMNS = ("material_id", "received", "consumed", "last_movement_date")

# Maps each table that affects finished stock to the counter it increments.
STOCK_LEDGERS = {
    "production_batch": "produced",
    "sale_detail": "sold",
    "sale_return": "returned",
}


def build_stock_events(df: DataFrame, counter: str) -> DataFrame:
    """Build one event per row, adding its ``quantity`` to the product's ``counter``, one of ``COUNTERS``."""
    counter_exprs = [
        f"CAST({'quantity' if name == counter else 'NULL'} AS BIGINT) AS {name}"
        for name in COUNTERS
    ]
    return df.selectExpr("product_id", *counter_exprs)


def build_ledger_events(
    ledgers: Mapping[str, DataFrame], so_far: DataFrame | None = None
) -> DataFrame:
    """Build events from the tables listed in ``STOCK_LEDGERS``, plus the counters of the existing stock ``so_far``."""
    events = [
        build_stock_events(df, STOCK_LEDGERS[name])
        for name, df in ledgers.items()
        if name in STOCK_LEDGERS
    ]
    return union_all(
        events if so_far is None else [so_far.select("product_id", *COUNTERS), *events]
    )


def aggregate_stock_events(events: DataFrame) -> DataFrame:
    """Sum the events into a single event per product."""
    return events.groupBy("product_id").agg(
        *[expr(f"sum({name}) AS {name}") for name in COUNTERS]
    )


def compute_finished_stock(products: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each product's stock after applying ``events``. Stock may be negative.

    ``produced`` is null for a product with no batches. ``available`` is null for a product whose stock is not
    tracked, meaning it has neither an opening balance nor a batch.
    """
    return products.join(
        aggregate_stock_events(events), "product_id", "left"
    ).selectExpr(
        "product_id",
        "product_name",
        "available AS opening",
        "produced",
        *[f"zeroifnull({name}) AS {name}" for name in COUNTERS[1:]],
        """coalesce(available + produced, available, produced)
           - zeroifnull(sold) + zeroifnull(corrected) + zeroifnull(returned) AS available""",
        "zeroifnull(reserved) AS reserved",
        f"coalesce(reorder_point, {REORDER_POINT}) AS reorder_point",
    )


def stock_alert(stock: str, threshold: str) -> Column:
    """Return 'OUT' at exactly 0, 'LOW' at or below the threshold (including negative stock), and otherwise 'OK'."""
    return expr(
        f"CASE WHEN {stock} = 0 THEN 'OUT' WHEN {stock} <= {threshold} THEN 'LOW' ELSE 'OK' END"
    )


def compute_material_flows(
    movements: DataFrame, so_far: DataFrame | None = None
) -> DataFrame:
    """Sum the quantities received and consumed per material, including the existing totals in ``so_far``.

    Only movements of type exactly 'in' or 'out' count; adjustments do not change the stock.
    """
    flows = movements.where("movement_type IN ('in', 'out')").selectExpr(
        "material_id",
        "IF(movement_type = 'in', quantity, NULL) AS received",
        "IF(movement_type = 'out', quantity, NULL) AS consumed",
        "movement_date AS last_movement_date",
    )
    if so_far is not None:
        flows = flows.union(so_far.select(*FLOW_COLUMNS))
    return flows.groupBy("material_id").agg(
        expr("sum(received) AS received"),
        expr("sum(consumed) AS consumed"),
        expr("max(last_movement_date) AS last_movement_date"),
    )


def material_stock(materials: DataFrame, flows: DataFrame) -> DataFrame:
    """Join ``materials`` to their flows and apply those to the opening ``stock``. Stock may be negative."""
    return (
        materials.join(flows, "material_id", "left")
        .withColumns({flow: money_or_zero(flow) for flow in ("received", "consumed")})
        .withColumn("stock", to_money("zeroifnull(stock) + received - consumed"))
    )
