"""Snapshot-based change data capture (CDC) from the source tables to the stored marts.

Row hashes identify the ids that changed between two snapshots. Only the fact rows affected by those ids are rebuilt
and compared, and only the month partitions that contain a difference are rewritten.
"""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, raise_error, when

from tallywright.operators.changes import (
    diff_rows,
    row_hash,
    apply_row_changes,
    filter_by_keys,
)
from tallywright.operators.joins import is_broadcastable, join_lookup, union_all
from tallywright.operators.repeats import find_repeats
from tallywright.operators.versions import get_latest_by_cursor
from tallywright.session import cut_lineage
from tallywright.sources.schemas import get_id_column
from tallywright.sources.tables import Tables
from tallywright.warehouse.dimensions import BUSINESS_DATES
from tallywright.warehouse.facts import PARTITION_COLUMN
from tallywright.warehouse.schemas import get_mart_key
from tallywright.warehouse.star import MART_BUILDERS, Star


class Lineage(NamedTuple):
    """A fact's sources: ``own`` is the table that sets its grain, and ``parents`` maps parent tables to foreign keys."""

    own: str
    parents: Mapping[str, str]


FACT_LINEAGE = {
    "fact_sales": Lineage(
        "sale_detail", {"sale_header": "sale_id", "product": "product_id"}
    ),
    "fact_production": Lineage("production_batch", {"production_order": "order_id"}),
    "fact_inventory": Lineage("material_movement", {"material_purchase": "ref_id"}),
    "fact_expenses": Lineage("expense", {}),
}

# Dimensions not listed here depend only on the master data.
DIMENSION_SOURCES = {
    "dim_date": set(BUSINESS_DATES),
    "dim_customer": {"customer_feed", "master_entry"},
    "dim_product": {"product"},
}


def get_source_tables(mart: str) -> set[str]:
    """Return the source tables that a mart is built from."""
    if mart in FACT_LINEAGE:
        return {FACT_LINEAGE[mart].own, *FACT_LINEAGE[mart].parents}
    return DIMENSION_SOURCES.get(mart, {"master_entry"})


def compute_snapshot_digests(snapshot: Tables, name: str) -> DataFrame:
    """Return each id in a source table with its row hash as ``digest``, using the latest version for customers.

    In any other table, a duplicate id fails the job that evaluates the digests.
    """
    df, key = snapshot.read(name), get_id_column(name)
    if name == "customer_feed":
        return get_latest_by_cursor(
            df.select(key, "change_no", row_hash(df)), key, "change_no"
        ).drop("change_no")
    digests_df = df.select(key, row_hash(df))
    if (
        not is_broadcastable(df)
        and find_repeats(df, key) is None
        and df.where(col(key).isNull()).isEmpty()
    ):
        return digests_df
    duplicate_error = raise_error(
        format_string(f"The snapshot of {name} has several rows with the id %s.", key)
    )
    unique_digest = when(count("*") > 1, duplicate_error).otherwise(F.min("digest"))
    return digests_df.groupBy(key).agg(unique_digest.alias("digest"))


def mart_changes(
    star: Star,
    mart: str,
    snapshot: Tables,
    changed_ids: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return the checkpointed ``diff_rows`` result between a mart and its rebuild from ``snapshot``.

    ``changed_ids`` maps each source table to the ids that changed since the mart was built, and omits unchanged
    tables. If it is not given, every row is compared.
    """
    old_df = star.mart(mart)
    if changed_ids is not None and mart in FACT_LINEAGE:
        base_table = FACT_LINEAGE[mart].own
        affected_ids_df = cut_lineage(
            _get_affected_ids(FACT_LINEAGE[mart], snapshot, changed_ids)
        )
        old_df = filter_by_keys(
            old_df, affected_ids_df.toDF(get_mart_key(mart)), get_mart_key(mart)
        )
        snapshot = _FilteredTables(
            snapshot,
            base_table,
            filter_by_keys(
                snapshot.read(base_table), affected_ids_df, get_id_column(base_table)
            ),
        )
    return cut_lineage(
        diff_rows(old_df, MART_BUILDERS[mart](snapshot), get_mart_key(mart))
    )


def get_changed_months(
    fact_df: DataFrame, changes_df: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Return the full updated contents of the month partitions affected by ``changes_df``, and those months."""
    months_df = changes_df.selectExpr(
        f"explode(array_compact(array(old.{PARTITION_COLUMN}, new.{PARTITION_COLUMN})))"
    )
    months = [row[0] for row in months_df.distinct().collect()]
    return (
        apply_row_changes(
            fact_df.where(col(PARTITION_COLUMN).isin(months)), changes_df
        ),
        months,
    )


def _get_affected_ids(
    lineage: Lineage, snapshot: Tables, changed_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ids of rows that changed or whose parent changed.

    An unchanged row has the same foreign keys in both snapshots.
    """
    key = get_id_column(lineage.own)
    affected_dfs = [changed_ids[lineage.own]] if lineage.own in changed_ids else []
    for parent, foreign_key in lineage.parents.items():
        if parent in changed_ids:
            child_keys_df = snapshot.read(lineage.own).select(key, foreign_key)
            affected_dfs.append(
                join_lookup(
                    child_keys_df,
                    changed_ids[parent].toDF(foreign_key),
                    foreign_key,
                    "left_semi",
                ).select(key)
            )
    return union_all(affected_dfs).distinct()


class _FilteredTables(Tables):
    """A ``Tables`` wrapper that replaces one table with a filtered subset of its rows."""

    def __init__(self, tables: Tables, name: str, filtered_df: DataFrame):
        super().__init__(tables.spark, tables.root)
        self._tables = tables
        self._name = name
        self._rows = filtered_df

    def read(self, name: str) -> DataFrame:
        return self._rows if name == self._name else self._tables.read(name)
