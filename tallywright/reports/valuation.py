"""Inventory valuation report for materials."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, last_day, when

from tallywright.functions.money import UNIT_COST_TYPE, to_money, money_or_zero
from tallywright.session import cut_lineage
from tallywright.sources.tables import Tables, open_tables

_IS_PRICED = "movement_type = 'in' AND total_value IS NOT NULL"
MONTHLY_SUMS = {
    "received": "sum(quantity) FILTER (WHERE movement_type = 'in')",
    "consumed": "sum(quantity) FILTER (WHERE movement_type = 'out')",
    "priced": f"sum(quantity) FILTER (WHERE {_IS_PRICED})",
    "paid": f"sum(total_value) FILTER (WHERE {_IS_PRICED})",
}


def material_stock_valuation(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Return each material's month-end stock, valued at its cumulative weighted average purchase cost.

    The result has one row per material for every month in which any known material had an 'in' or 'out' movement;
    adjustments are excluded. Receipts with a null value increase stock but do not affect ``unit_cost``. Both
    ``unit_cost`` and ``stock_value`` are null unless the cumulative quantity of priced receipts is greater than 0.
    """
    tables = open_tables(spark, source)
    materials = tables.members("material", "zeroifnull(stock) AS opening")
    # Pre-aggregate the ledger so each window partition below has one row per month, even for skewed materials.
    monthly_flows = cut_lineage(
        tables.read("material_movement")
        .where("movement_type IN ('in', 'out')")
        .groupBy("material_id", last_day("movement_date").alias("month_end"))
        .agg(*[expr(sql).alias(name) for name, sql in MONTHLY_SUMS.items()])
        .join(materials, "material_id", "left_semi")
    )
    month_ends = monthly_flows.agg(collect_set("month_end")).scalar()
    material_months = materials.withColumn("month_end", explode(month_ends))

    cumulative_window = Window.partitionBy("material_id").orderBy("month_end")
    running = {
        name: money_or_zero(F.sum(name).over(cumulative_window))
        for name in MONTHLY_SUMS
    }
    return (
        material_months.join(monthly_flows, ["material_id", "month_end"], "left")
        .select(
            "material_id",
            "month_end",
            *[money_or_zero(flow).alias(flow) for flow in ("received", "consumed")],
            to_money(col("opening") + running["received"] - running["consumed"]).alias(
                "stock"
            ),
            when(running["priced"] > 0, running["paid"] / running["priced"])
            .cast(UNIT_COST_TYPE)
            .alias("unit_cost"),
        )
        .withColumn("stock_value", to_money("stock * unit_cost"))
    )
