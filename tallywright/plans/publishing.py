"""Register the operational tables, staging views, marts and reports in the SQL catalog."""

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tallywright import defaults
from tallywright.functions.dates import DateLike
from tallywright.plans.monthly_load import period_load
from tallywright.replication.raw_layer import RawLayer
from tallywright.session import map_concurrently, create_small_df
from tallywright.sources import metastore
from tallywright.sources.books import OperationalStore
from tallywright.warehouse import staging
from tallywright.warehouse.schemas import MART_SCHEMAS
from tallywright.warehouse.star import StoredStar

# Each view is defined by a SQL file in ``reports/views`` and returns the same result as the job of the same name.
REPORT_VIEWS = (
    "sales_detail_report",
    "sales_by_product",
    "receivables_aging",
    "material_stock_alerts",
    "product_stock_alerts",
    "batch_profitability",
    "monthly_summary",
    "material_ledger",
)
# Without the cash movement feed, every receivable would appear unpaid.
REPORTS_WITHOUT_CASH = tuple(
    name for name in REPORT_VIEWS if name != "receivables_aging"
)


def publish_store(
    op_store: OperationalStore, as_of: DateLike = defaults.REPORTING_DATE
) -> Sequence[str]:
    """Register a store in the session's catalog, which may be new. This operation is idempotent.

    The 13 marts are built if missing and registered as tables in the 'marts' schema. The operational tables and
    ledgers become views in 'books', the staging views go in 'staging', and the operational reports in 'reports', with
    receivables aged to ``as_of``. The views reflect later commits to the operational store, and the tables reflect
    later mart builds. No data is copied: unmodified tables are read from the source. Returns the report names.
    """
    spark = op_store.spark
    marts = StoredStar(op_store.spark, op_store.store)
    if not all(map(marts.folder.holds, MART_SCHEMAS)):
        marts.rebuild(op_store)
    op_store.commit()

    metastore.claim_schemas(spark, op_store.store, metastore.BOOKS)
    op_store.point_views()
    map_concurrently(spark, marts.publish, MART_SCHEMAS)
    report_names = (
        REPORT_VIEWS if op_store.is_delivered("cash_movement") else REPORTS_WITHOUT_CASH
    )
    _define_views(spark, metastore.BOOKS, report_names, as_of)
    return report_names


def publish_raw_layer(raw_layer: RawLayer) -> None:
    """Register a raw layer as the 'raw' schema, with 'staging' and 'reports' views on top. Existing views are kept.

    The views reflect every later sync, and each mart appears in 'marts' once it is built.
    """
    metastore.claim_schemas(raw_layer.spark, raw_layer.store, metastore.RAW)
    raw_layer.point_views()
    _define_views(raw_layer.spark, metastore.RAW, REPORTS_WITHOUT_CASH)


def _define_views(
    spark: SparkSession,
    layer: str,
    report_names: Sequence[str],
    as_of: DateLike | None = None,
) -> None:
    template_params = dict(
        layer=layer,
        # Sale returns exist only in the operational store, so other layers use an empty relation.
        returns=(
            f"{layer}.sale_return"
            if layer == metastore.BOOKS
            else f"(TABLE {layer}.sale_detail LIMIT 0)"
        ),
        as_of=as_of,
        credit_sale_type=defaults.CREDIT_SALE_TYPE,
        terms_days=defaults.CREDIT_TERMS_DAYS,
        reorder_point=defaults.REORDER_POINT,
    )
    queries = {
        f"{metastore.STAGING}.{view}": staging.build_view_query(view, layer)
        for view in staging.VIEW_NAMES
    }
    for name in REPORT_VIEWS:
        if name in report_names:
            template = (
                files("tallywright.reports") / "views" / f"{name}.sql"
            ).read_text(encoding="utf-8")
            queries[f"{metastore.REPORTS}.{name}"] = template.format(**template_params)
        else:
            spark.sql(f"DROP VIEW IF EXISTS {metastore.REPORTS}.{name}")
    map_concurrently(
        spark, lambda view: metastore.define_view(spark, view, queries[view]), queries
    )


def sql_catalog_publish(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish a store to the SQL catalog, run the pending monthly loads, and rebuild the marts.

    Returns the row count of each mart and report, queried through SQL after each of the three steps. Views reflect
    loaded rows immediately, and tables only after the rebuild. Use ``publish_store`` to run just the first step.
    """
    op_store = OperationalStore(spark, source_dir, store_dir)
    catalog_objects = {
        f"{metastore.MARTS}.{name}": (name, "table") for name in MART_SCHEMAS
    }
    catalog_objects |= {
        f"{metastore.REPORTS}.{name}": (name, "view")
        for name in publish_store(op_store)
    }

    def get_row_counts() -> dict[str, int]:
        return map_concurrently(
            spark,
            lambda name: spark.sql(f"SELECT count(*) FROM {name}").first()[0],
            catalog_objects,
        )

    published_counts = get_row_counts()
    if op_store.is_delivered("load_entry"):
        period_load(spark, source_dir, op_store.store)
    loaded_counts = get_row_counts()
    StoredStar(spark, op_store.store).rebuild(
        OperationalStore(spark, source_dir, op_store.store)
    )
    rebuilt_counts = get_row_counts()
    return create_small_df(
        spark,
        [
            (
                *metadata,
                published_counts[name],
                loaded_counts[name],
                rebuilt_counts[name],
            )
            for name, metadata in catalog_objects.items()
        ],
        "object_name string, object_type string, rows_published long, rows_loaded long, rows_rebuilt long",
    )
