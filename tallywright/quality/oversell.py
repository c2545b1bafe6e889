"""Detect sales that exceed the available stock."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zeroifnull

from tallywright.operators.joins import join_lookup, union_all
from tallywright.operators.ordered import with_running_total
from tallywright.session import map_concurrently, cut_lineage
from tallywright.sources.tables import Tables, open_tables

PRODUCT_DAY = ["product_id", "sale_date"]
LINE_COLUMNS = ["line_id", *PRODUCT_DAY, "quantity"]


def _find_at_risk_days(lines: DataFrame, tables: Tables) -> DataFrame:
    """Find the product-days on which sale lines could exceed the available stock (``stock_before``).

    Data is aggregated to one row per product and day, regardless of sales volume.
    """
    sales_df = lines.selectExpr(
        *PRODUCT_DAY, "quantity AS sold", "greatest(quantity, 0) AS taken", "0 AS made"
    )
    production_df = tables.read("production_batch").selectExpr(
        "product_id", "batch_date AS sale_date", "quantity AS made"
    )
    agg_exprs = [
        zeroifnull(F.sum(name)).alias(name) for name in ("made", "sold", "taken")
    ]
    daily_totals_df = (
        union_all([sales_df, production_df]).groupBy(*PRODUCT_DAY).agg(*agg_exprs)
    )

    opening_stock_df = tables.read("product").select("product_id", "available")
    cumulative_net = F.sum(expr("made - sold")).over(
        Window.partitionBy("product_id").orderBy("sale_date")
    )
    return (
        join_lookup(daily_totals_df, opening_stock_df, "product_id", skewed=False)
        .withColumn("stock_before", expr("available + sold") + cumulative_net)
        .where("taken > 0 AND taken > stock_before")
        .select(*PRODUCT_DAY, "stock_before")
    )


def _get_lines_for_days(days: DataFrame, tables: Tables) -> DataFrame:
    """Return the sale lines for the product-days in ``days``.

    Lines for other products and headers for other dates are filtered out before the shuffle.
    """
    filter_keys = map_concurrently(
        tables.spark, lambda key: cut_lineage(days.select(key).distinct()), PRODUCT_DAY
    )
    all_lines_df = tables.read("sale_detail")
    all_dates_df = tables.read("sale_header").select("sale_id", "sale_date")
    lines = join_lookup(
        all_lines_df, filter_keys["product_id"], "product_id", "left_semi"
    )
    dates_df = join_lookup(
        all_dates_df, filter_keys["sale_date"], "sale_date", "left_semi"
    )
    dated_lines_df = join_lookup(
        lines, dates_df, "sale_id", keys_from=all_lines_df
    ).select(*LINE_COLUMNS)
    return join_lookup(cut_lineage(dated_lines_df), days, PRODUCT_DAY)


def check_oversell(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Find sale lines that leave a product with negative stock. Only products with an opening stock are checked.

    Events are ordered by business date, with each day's batches applied before its sale lines. An oversold line is
    still deducted, so stock can stay negative. Daily aggregates rule out most days, and only at-risk products are
    re-read at line level.
    """
    tables = open_tables(spark, source)
    candidates_df = _get_lines_for_days(
        cut_lineage(_find_at_risk_days(tables.sold_lines("sale_date"), tables)), tables
    )
    return (
        with_running_total(
            candidates_df, "sold_so_far", "quantity", PRODUCT_DAY, ["line_id"]
        )
        .selectExpr(*LINE_COLUMNS, "stock_before - sold_so_far AS stock_after")
        .where("quantity > 0 AND stock_after < 0")
    )
