"""Datasets for the production page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, desc, explode

from tallywright.dashboards.layouts import aggregate_by_period
from tallywright.semantic import Filters, summarize
from tallywright.semantic.calendar import get_visible_dates
from tallywright.warehouse.star import StarSource, open_star_schema


def production_kpis(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Return production units, orders and costs: overall, per year and per month.

    The margin compares the actual unit cost with the mean retail price of all products, produced or not.
    """
    measures = [
        "units_produced",
        "orders_completed",
        "production_cost",
        "raw_material_cost",
        "actual_unit_cost",
        "production_margin_ratio as margin_ratio",
    ]
    return aggregate_by_period(open_star_schema(spark, source), measures, where)


def production_by_product(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Return units, costs and actual margin per product (depth 1) and its destinations (2), highest cost first."""
    measures = [
        "units_produced",
        "raw_material_cost",
        "production_cost",
        "actual_unit_cost",
        "production_margin_ratio as margin_ratio",
    ]
    group_cols = ["product_id", "destination", "product_name"]
    product_cols = ["product_id", "product_name"]
    summary = summarize(
        open_star_schema(spark, source),
        measures,
        group_cols,
        where,
        subtotals=[product_cols],
    )
    return summary.selectExpr("2 - level AS depth", "* EXCEPT (level)").orderBy(
        desc("production_cost")
    )


def products_below_reorder(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Count the products whose units produced minus units sold is below ten, per period.

    Products with no activity are included. The count is null if no products qualify.
    """
    measures = ["products_below_reorder as products_below"]
    return aggregate_by_period(
        open_star_schema(spark, source), measures, where, idle_too=True
    )


def stock_to_reorder_ratio(
    spark: SparkSession, source: StarSource, where: Filters | None = None
) -> DataFrame:
    """Return each product's yearly production minus its all-time sales, as a multiple of the reorder level."""
    star = open_star_schema(spark, source)
    years = get_visible_dates(star, where).agg(collect_set("year")).scalar()
    product_years = star.mart("dim_product").select(
        "product_id", explode(years).alias("year")
    )
    measures = [
        "units_produced as produced",
        "units_sold_all_time as sold_all_time",
        "stock_to_reorder_ratio as ratio",
    ]
    summary = summarize(
        star, measures, ["product_id", "year"], where, always=product_years
    )
    return summary.where("product_id IS NOT NULL AND ratio IS NOT NULL")
