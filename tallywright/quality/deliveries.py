"""Report source rows that were quarantined during ingestion into the operational store."""

from pyspark.sql import DataFrame, SparkSession

from tallywright.operators.joins import union_all
from tallywright.session import create_small_df
from tallywright.sources.books import OperationalStore
from tallywright.sources.ids import ID_COLUMNS
from tallywright.sources.intake import quarantine_table_name
from tallywright.sources.schemas import get_id_column


def check_deliveries(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest source data delivered since the last job, and return the rows whose ids collide with loaded rows.

    Loads assign ids above the highest id seen in the source, but the source may later use those ids for other rows.
    Such a row is quarantined together with its child rows: a customer's sales, a sale's lines, an order's
    batches and a purchase's movements. All other rows are ingested. Quarantined rows stay in the operational store's
    'quarantined_<table>' tables until the source deletes them or changes their ids. ``datamart_bootstrap`` ingests
    all of them, since it reassigns the ids of loaded rows. An empty result means the check passed.
    """
    store = OperationalStore(spark, source_dir, store_dir)
    store.commit_deliveries()
    quarantine_dfs = [
        store.read(quarantine_table_name(name)).selectExpr(
            f"'{name}' AS table_name", f"{get_id_column(name)} AS row_id", "reason"
        )
        for name in ID_COLUMNS
        if store.holds(quarantine_table_name(name))
    ]
    return union_all(
        [
            create_small_df(spark, [], "table_name string, row_id long, reason string"),
            *quarantine_dfs,
        ]
    )
