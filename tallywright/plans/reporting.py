"""Build the dashboard datasets from the stored marts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywright import dashboards
from tallywright.semantic import summarize
from tallywright.semantic.calendar import day_axis, month_axis, get_visible_dates
from tallywright.session import map_concurrently, resolve_store_dir
from tallywright.sources.books import OperationalStore
from tallywright.sources.folder import TableFolder
from tallywright.warehouse.star import Star, StoredStar, PreaggregatedStarSchema

HEADLINE_METRICS = (
    "total_sales as revenue",
    "sales_prior_year as prior_year_revenue",
    "units_produced",
    "purchase_value",
    "total_expenses as expenses",
)


def monthly_headlines(star: Star) -> DataFrame:
    """Return one metric from each of the four fact tables, plus prior-year revenue, for every calendar month."""
    return summarize(
        star,
        HEADLINE_METRICS,
        ["year", "month", "month_name"],
        always=get_visible_dates(star),
    )


def report_refresh(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    rebuild_marts: bool = True,
) -> DataFrame:
    """Write the calendar, the axes and every dashboard dataset to the store's 'reports' layer.

    The datasets are computed from the stored marts and overwrite the previous refresh. The marts are rebuilt first
    unless ``rebuild_marts`` is false. Returns the monthly headline metrics.
    """
    store_dir = resolve_store_dir(spark, store_dir)
    marts = StoredStar(spark, store_dir)
    reports_folder = TableFolder(spark, store_dir, "reports")
    if rebuild_marts:
        marts.rebuild(OperationalStore(spark, source_dir, store_dir))

    star = PreaggregatedStarSchema(marts)
    builders = {
        name: partial(getattr(dashboards, name), spark, star)
        for name in dashboards.__all__
    }
    builders["monthly_headlines"] = partial(monthly_headlines, star)
    builders["month_axis"] = partial(month_axis, star)
    builders["day_axis"] = partial(day_axis, spark)
    return map_concurrently(
        spark, lambda name: reports_folder.replace(name, builders[name]()), builders
    )["monthly_headlines"]
