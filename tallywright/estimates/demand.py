"""Monthly demand forecast per product, for production planning.

A product's demand is modeled as its share of market demand, times its own annual seasonality, times the
probability that it is still on sale. The market, meaning all products combined, provides the shared seasonality
and growth trend, because the sales of a single product are too sparse to estimate them.
"""

import logging
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tallywright.defaults import TARGET_GROWTH
from tallywright.functions.dates import DateLike, month_index
from tallywright.operators.joins import join_lookup
from tallywright.session import cut_lineage, create_small_df
from tallywright.sources.folder import TableFolder
from tallywright.warehouse.star import StarSource, open_star_schema

log = logging.getLogger(__name__)

# Ridge penalty: a product's seasonality is shrunk by half when it has about twice this many sale lines.
SEASONALITY_PRIOR_LINES = 30
# Prior odds that a product is discontinued in a given month.
DISCONTINUATION_ODDS = 0.005
# Lookback period for market seasonality, in years.
SEASON_YEARS = 3

COS = "cos(2 * pi() * month / 12)"
SIN = "sin(2 * pi() * month / 12)"


def forecast_market(
    units_by_month: dict[int, float], first: int, horizon: int
) -> dict[int, float]:
    """Forecast market units for ``horizon`` months from ``first``, given historical units by month index.

    Each forecast is the mean of the same month in prior years, compounded at the market's annual growth rate.
    A calendar month with no history falls back to the mean of all months.
    """
    yoy_months = [month for month in units_by_month if month - 12 in units_by_month]
    prior_total, current_total = (
        sum(units_by_month[month - lag] for month in yoy_months) for lag in (12, 0)
    )
    growth = (
        current_total / prior_total if prior_total > 0 and current_total > 0 else 1.0
    )

    def forecast_month(month: int) -> float:
        year_lags = [
            lag
            for lag in range(1, SEASON_YEARS + 1)
            if month - 12 * lag in units_by_month
        ]
        adjusted_units = [
            units_by_month[month - 12 * lag] * growth**lag for lag in year_lags
        ]
        return fmean(adjusted_units or units_by_month.values() or [0.0])

    return {month: forecast_month(month) for month in range(first, first + horizon)}


def fit_products(history: DataFrame, market: DataFrame, first: int) -> DataFrame:
    """Fit each product's ``share``, seasonal coefficients ``wave_cos`` and ``wave_sin``, and ``on_sale`` probability."""
    sales_ranges = history.groupBy("product_id").agg(
        F.min("month").alias("born"), F.max("month").alias("last_sold")
    )
    months = sales_ranges.withColumn(
        "month", F.expr(f"explode(sequence(born, {first - 1}))")
    )
    months = join_lookup(months, market, "month", skewed=False).join(
        history, ["product_id", "month"], "left"
    )

    # Window partitions stay small: each product has one row per month, regardless of sales volume.
    def sum_per_product(expr: str):
        return F.sum(F.expr(expr)).over(Window.partitionBy("product_id"))

    exposure = sum_per_product("IF(month <= last_sold, market_units, 0)")
    rates = months.withColumns(
        {
            "share": try_divide(sum_per_product("units"), exposure),
            "line_share": try_divide(sum_per_product("lines"), exposure),
        }
    ).selectExpr(
        "*",
        "line_share * market_units AS expected_lines",
        "try_divide(zeroifnull(units), share * market_units) - 1 AS surprise",
    )

    def seasonal_coef_expr(term: str) -> str:
        """Build SQL for a ridge regression of the relative residual on one Fourier term, weighted by expected lines."""
        sums = (
            f"sum(IF(month <= last_sold, expected_lines * {term} * {x}, 0))"
            for x in ("surprise", term)
        )
        return "zeroifnull({} / ({} + {}))".format(*sums, SEASONALITY_PRIOR_LINES)

    # Poisson probability of zero sales since the last sale, given that the product is still on sale.
    no_sales_prob = "exp(-zeroifnull(sum(IF(month > last_sold, expected_lines, 0))))"
    return rates.groupBy("product_id").agg(
        F.expr("greatest(max(share), 0) AS share"),
        F.expr(f"{seasonal_coef_expr(COS)} AS wave_cos"),
        F.expr(f"{seasonal_coef_expr(SIN)} AS wave_sin"),
        F.expr(
            f"{no_sales_prob} / ({no_sales_prob} + {DISCONTINUATION_ODDS} * count_if(month > last_sold)) AS on_sale"
        ),
    )


def seasonal_demand_forecast(
    spark: SparkSession,
    source: StarSource,
    store_dir: str | None = None,
    start: DateLike = "2026-01-01",
    horizon: int = 5,
) -> DataFrame:
    """Train on sales before the month of ``start`` and forecast each product's demand for ``horizon`` months.

    Returns the forecasts with the actual units and a naive baseline of last year plus 20%. The model is saved
    to the store's 'models' layer, with the absolute errors of the model and the baseline in 'demand_errors'.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("The horizon is from 1 to 12 months.")
    start = date.fromisoformat(str(start))
    first = start.year * 12 + start.month - 1
    demand = cut_lineage(
        open_star_schema(spark, source)
        .mart("fact_sales")
        .groupBy("product_id", month_index("date").alias("month"))
        .agg(F.sum("quantity").alias("units"), count("*").alias("lines"))
    )
    history = demand.where(col("month") < first)
    past_units = dict(
        history.groupBy("month")
        .agg(F.expr("double(greatest(sum(units), 0))"))
        .collect()
    )
    market = create_small_df(
        spark,
        (past_units | forecast_market(past_units, first, horizon)).items(),
        "month int, market_units double",
    )

    model_store = TableFolder(spark, store_dir, "models")
    model = model_store.replace_all(
        {
            "demand_market": market,
            "demand_products": fit_products(history, market, first),
        }
    )
    forecasts = _forecast(
        model["demand_products"], model["demand_market"], first, horizon
    )
    scored = cut_lineage(_join_actuals(forecasts, demand))
    errors = scored.selectExpr(
        "count(*) AS forecasts",
        "sum(abs(forecast_units - actual_units)) AS model_error",
        "sum(abs(baseline_units - actual_units)) AS baseline_error",
    )
    log.info(
        "Demand forecast: %s",
        model_store.replace("demand_errors", errors).first().asDict(),
    )
    return scored


def _forecast(
    products: DataFrame, market: DataFrame, first: int, horizon: int
) -> DataFrame:
    months = products.withColumn(
        "month", F.expr(f"explode(sequence({first}, {first + horizon - 1}))")
    )
    units_expr = f"on_sale * share * market_units * greatest(1 + wave_cos * {COS} + wave_sin * {SIN}, 0)"
    # Round to remove floating-point noise that depends on summation order.
    return join_lookup(months, market, "month").selectExpr(
        "product_id", "month", f"round({units_expr}, 4) AS forecast"
    )


def _join_actuals(forecasts: DataFrame, demand: DataFrame) -> DataFrame:
    join_keys = ["product_id", "month"]
    prior_year = demand.selectExpr(
        "product_id", "month + 12 AS month", "units AS units_before"
    )
    return (
        forecasts.join(demand, join_keys, "left")
        .join(prior_year, join_keys, "left")
        .selectExpr(
            "product_id",
            "month % 12 + 1 AS month",
            "zeroifnull(units) AS actual_units",
            f"double(zeroifnull(units_before) * {TARGET_GROWTH}) AS baseline_units",
            "forecast AS forecast_units",
        )
    )
