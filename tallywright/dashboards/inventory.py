"""Datasets for the inventory page. Quantities are summed across materials and units of measure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from tallywright.dashboards.layouts import aggregate_by_period
from tallywright.operators.shares import with_share
from tallywright.semantic import Filters, summarize
from tallywright.warehouse.star import StarSource, open_star_schema

FLOW_MEASURES = ["material_in", "material_out", "purchase_value"]
HAS_FLOW = "material_in IS NOT NULL OR material_out IS NOT NULL"


def inventory_kpis(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Return material flows, days of inventory and turnover: overall, per year and per month.

    Balances are not carried forward: a period's stock is its inflow minus its outflow.
    """
    measures = [
        *FLOW_MEASURES,
        "purchase_to_use_ratio",
        "days_of_inventory",
        "material_turnover as turnover",
    ]
    return aggregate_by_period(open_star_schema(spark, source), measures, where)


def materials_below_minimum(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Count the materials whose net movement is below their minimum stock, per period.

    Every movement type except 'in' is subtracted. The count is null if no materials qualify.
    """
    measures = ["materials_below_minimum as materials_below"]
    return aggregate_by_period(
        open_star_schema(spark, source), measures, where, idle_too=True
    )


def inventory_by_material(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Return inflow, outflow and purchase value per material with movements, highest purchase value first."""
    summary = summarize(
        open_star_schema(spark, source),
        FLOW_MEASURES,
        ["material_id", "material_name", "unit_name"],
        where,
    )
    active_materials = summary.where(HAS_FLOW).withColumnRenamed(
        "material_name", "name"
    )
    return active_materials.orderBy(desc_nulls_last("purchase_value"), "material_id")


def inventory_by_month(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Return material inflow and outflow per month."""
    summary = summarize(
        open_star_schema(spark, source),
        FLOW_MEASURES[:2],
        ["year", "month", "month_name"],
        where,
    )
    return summary.where(HAS_FLOW).orderBy("year", "month")


def inventory_by_movement_type(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Return the movement value per year and movement type, with its share of the yearly total.

    ``purchase_value`` always refers to type 'in', so it is the same on every row of a year.
    """
    measures = [
        "movement_count as movements",
        "movement_value as type_value",
        "purchase_value",
    ]
    summary = summarize(
        open_star_schema(spark, source), measures, ["year", "movement_type"], where
    )
    return with_share(summary, "type_value", within=["year"])
