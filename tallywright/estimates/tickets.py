"""Approximate ticket size metrics, for when exact distinct counts and quantiles are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from tallywright.functions.dates import period_key
from tallywright.functions.money import money_sum, ratio
from tallywright.sources.tables import Tables
from tallywright.warehouse.star import StarSource, open_star_schema


def approx_average_ticket(
    spark: SparkSession, source: StarSource, sketch_bits: int = 13
) -> DataFrame:
    """Estimate sale count, customer count and average ticket per product: overall, per year and per month.

    Revenue is exact. Sale lines are scanned once into HyperLogLog sketches per product and month, which are
    merged for longer periods. With the default of 2**13 registers the standard error is about 1.1%, and small
    counts are nearly exact.
    """
    distinct_count_cols = {"sale_count": "sale_id", "customer_count": "customer_id"}
    monthly_sketches = (
        open_star_schema(spark, source)
        .mart("fact_sales")
        .groupBy("product_id", expr("year(date) AS year"), expr("month(date) AS month"))
        .agg(
            F.sum("subtotal").alias("revenue"),
            *[
                hll_sketch_agg(key, sketch_bits).alias(name)
                for name, key in distinct_count_cols.items()
            ],
        )
    )
    keys = ["product_id", "year", "month"]
    period_totals = monthly_sketches.groupingSets(
        [keys, keys[:2], keys[:1]], *keys
    ).agg(
        money_sum("revenue").alias("revenue"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in distinct_count_cols
        ],
    )
    average_ticket = ratio("revenue", "sale_count").alias("average_ticket")
    return period_totals.select(
        "product_id", period_key(), "revenue", *distinct_count_cols, average_ticket
    )


def approx_ticket_quantiles(
    spark: SparkSession, source_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale totals per month and sale type.

    These show the spread that an average hides. Each is an observed sale total, with a relative rank error of
    at most ``1 / accuracy``.
    """
    return (
        Tables(spark, source_dir)
        .read("sale_header")
        .groupBy(
            expr("year(sale_date) AS year"),
            expr("month(sale_date) AS month"),
            "sale_type_id",
        )
        .agg(
            count("*").alias("sale_count"),
            percentile_approx("total", [0.5, 0.9, 0.99], accuracy).alias("at"),
        )
        .selectExpr("* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99")
    )
