"""Operational reports on production orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, zeroifnull

from tallywright.functions.money import to_money, money_or_zero
from tallywright.sources.tables import Tables, open_tables


def production_order_variance(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Compare each production order's planned and actual quantity, costs and end date.

    Variance is actual minus planned, or null if the estimate or date is missing. Batches are aggregated
    before the join to orders, so each estimate is counted once regardless of the number of batches.
    """
    tables = open_tables(spark, source)
    batch_totals_df = (
        tables.read("production_batch")
        .groupBy("order_id")
        .agg(
            count("*").alias("batches"),
            *[
                F.sum(name).alias(name)
                for name in ("quantity", "material_cost", "labour_cost")
            ],
        )
    )
    return (
        tables.read("production_order")
        .join(batch_totals_df, "order_id", "left")
        .select(
            "order_id",
            "order_number",
            "ordered_quantity",
            zeroifnull("batches").alias("batches"),
            zeroifnull("quantity").alias("produced"),
            expr("zeroifnull(quantity) - ordered_quantity AS quantity_variance"),
            money_or_zero("material_cost").alias("material_cost"),
            to_money("zeroifnull(material_cost) - est_material_cost").alias(
                "material_variance"
            ),
            money_or_zero("labour_cost").alias("labour_cost"),
            to_money("zeroifnull(labour_cost) - est_labour_cost").alias(
                "labour_variance"
            ),
            datediff("actual_end", "planned_end").alias("days_late"),
        )
    )
