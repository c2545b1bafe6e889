"""The operational store (the books): source tables combined with all changes that jobs have loaded or posted."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallywright.defaults import RUN_TIME
from tallywright.operators.changes import filter_by_keys
from tallywright.operators.joins import join_lookup, union_all
from tallywright.operators.stock import (
    STOCK_LEDGERS,
    compute_finished_stock,
    build_ledger_events,
    compute_material_flows,
    material_stock,
)
from tallywright.session import (
    map_concurrently,
    cut_lineage,
    run_concurrently,
    resolve_store_dir,
)
from tallywright.sources import metastore
from tallywright.sources.ids import ID_COLUMNS, IdRegistry
from tallywright.sources.intake import (
    DeliveryChanges,
    SourceIngestor,
    quarantine_table_name,
)
from tallywright.sources.journal import JournalStore
from tallywright.sources.schemas import (
    AMOUNT,
    DATE,
    BOOLEAN,
    ID,
    INT,
    LONG,
    MONEY,
    PRICE,
    QUANTITY,
    SOURCE_SCHEMAS,
    TEXT,
    UNIT_COST,
    extend,
    table,
)
from tallywright.sources.tables import Tables

# The entry and monthly load period that produced a row; null for source rows.
LINEAGE_FIELDS = dict(entry_id=ID, load_period=TEXT)

# Computed amounts use wider types than in the source tables, so no valid entry can overflow them.
OPERATIONAL_SCHEMAS = SOURCE_SCHEMAS | {
    "customer_feed": extend(SOURCE_SCHEMAS["customer_feed"], **LINEAGE_FIELDS),
    "sale_header": extend(SOURCE_SCHEMAS["sale_header"], total=MONEY, **LINEAGE_FIELDS),
    "sale_detail": extend(
        SOURCE_SCHEMAS["sale_detail"],
        subtotal=MONEY,
        corrected=BOOLEAN,
        **LINEAGE_FIELDS,
    ),
    "production_order": extend(
        SOURCE_SCHEMAS["production_order"], patches=LONG, **LINEAGE_FIELDS
    ),
    "production_batch": extend(
        SOURCE_SCHEMAS["production_batch"],
        total_cost=MONEY,
        unit_cost=UNIT_COST,
        **LINEAGE_FIELDS,
    ),
    "material_purchase": extend(
        SOURCE_SCHEMAS["material_purchase"], total=MONEY, **LINEAGE_FIELDS
    ),
    "material_movement": extend(SOURCE_SCHEMAS["material_movement"], total_value=MONEY),
    "expense": extend(SOURCE_SCHEMAS["expense"], **LINEAGE_FIELDS),
    "customer": extend(
        SOURCE_SCHEMAS["customer_feed"],
        **LINEAGE_FIELDS,
        balance=MONEY,
        paid=MONEY,
        opening_balance=MONEY,
    ),
    "consumption": table(
        consumption_id=ID,
        batch_id=ID,
        line_no=INT,
        material_id=ID,
        quantity=QUANTITY,
        unit_cost=PRICE,
        total_cost=MONEY,
    ),
    "receivable": table(
        sale_id=ID,
        customer_id=ID,
        issue_date=DATE,
        due_date=DATE,
        amount=MONEY,
        payments=LONG,
        paid=MONEY,
        balance=MONEY,
        status=TEXT,
        instalment=INT,
        instalments=INT,
        opened_in_run=INT,
        load_period=TEXT,
    ),
    "receivable_adjustment": table(
        sale_id=ID, old_amount=MONEY, new_amount=MONEY, adjusted_in_run=INT
    ),
    "entry_log": table(**LINEAGE_FIELDS, kind=TEXT, outcome=TEXT),
    "quarantine": table(
        **LINEAGE_FIELDS, kind=TEXT, line_no=INT, reason=TEXT, content=TEXT
    ),
    "payment": table(
        **LINEAGE_FIELDS,
        sale_id=ID,
        paid_on=DATE,
        amount=AMOUNT,
        applied=MONEY,
        pay_method=TEXT,
    ),
    "sale_return": table(
        **LINEAGE_FIELDS,
        sale_id=ID,
        line_id=ID,
        product_id=ID,
        return_date=DATE,
        quantity=INT,
        refund=AMOUNT,
    ),
    "changed_sale": table(
        sale_id=ID, sale_date=DATE, old_total=MONEY, changed_in_run=INT
    ),
}

# Tables that support row-level updates and deletes.
MUTABLE_TABLES = {*SOURCE_SCHEMAS, "receivable"}


class _TableChange(NamedTuple):
    """A pending change to a table: the keys to delete, followed by the rows to insert."""

    removed: DataFrame | None
    added: DataFrame | None


class OperationalStore(Tables):
    """Copy-on-write store that reads each table from the source until a job modifies it.

    The source is read-only, but may be appended to or replaced externally. Opening the store ingests the source's
    inserts, updates and deletes since the last run and updates stock accordingly. Changes made by jobs are preserved
    unless the source changes the same row: the source version then overwrites a corrected row, but does not restore a
    deleted one. Source rows that use the ID of a loaded row are quarantined. A return is voided while its sale line is
    missing from the source. ``reset`` discards the state of all previous runs.

    Changes are visible to ``read`` immediately, and to other jobs atomically on ``commit``. Copies of source tables
    and the receivables are range-partitioned by ID, and a change rewrites only the affected ranges.
    """

    schemas = OPERATIONAL_SCHEMAS

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        store_dir: str | None = None,
        run_time: datetime | str = RUN_TIME,
        reset: bool = False,
    ):
        super().__init__(spark, source_dir)
        self.store = resolve_store_dir(spark, store_dir)
        self.journal = JournalStore(spark, self.store, "books")
        if reset:
            self.journal.clear()
        self.now = lit(run_time).cast("timestamp")
        self._ids = IdRegistry(self.journal.progress.setdefault("ids", {}))
        self._source = SourceIngestor(
            spark, source_dir, OPERATIONAL_SCHEMAS, self.journal, self._ids
        )
        self._changes: dict[str, list[_TableChange]] = {}
        self._take_in_deliveries()

    def holds(self, name: str) -> bool:
        """Return whether the store has a full copy of the table, either written or pending."""
        return self.journal.holds(name) or name in self._changes

    def was_given_out(self, name: str, row_id: Column) -> Column:
        """Return a boolean column that is true if a load assigned ``row_id`` to a row of the table."""
        return self._ids.was_given_out(name, row_id)

    def read(self, name: str) -> DataFrame:
        """Return the current state of a table, including pending changes. A ledger with no postings is empty."""
        df = self._changed(name, self._unchanged(name))
        if not self.journal.holds(_tombstone_table_name(name)):
            return df
        voided_keys = self.journal.read(_tombstone_table_name(name)).select(
            _get_key_column(name)
        )
        return join_lookup(
            df, voided_keys, _get_key_column(name), "left_anti", skewed=False
        )

    def last_revision(self, *names: str) -> int:
        """Return the last run in which the source made a non-append change to any of these tables, or 0."""
        return max(
            self.journal.progress.get("revisions", {}).get(name, 0) for name in names
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Its source rows are not copied to the store unless ``keep_copy`` is called."""
        if name not in MUTABLE_TABLES:
            self.journal.append(name, _conform_to_schema(name, df))
            return
        loaded_df = _conform_to_schema(
            name, df.withColumns({"created_at": self.now, "updated_at": self.now})
        )
        if name in ID_COLUMNS:
            self._ids.note_loaded(name, loaded_df)
        if self.holds(name) or name not in SOURCE_SCHEMAS:
            self._changes.setdefault(name, []).append(_TableChange(None, loaded_df))
        else:
            self.journal.append(_additions_table_name(name), loaded_df)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``."""
        if name in MUTABLE_TABLES:
            self.revise(name, self.read(name), df)
        else:
            self.journal.replace(name, _conform_to_schema(name, df))

    def revise(
        self, name: str, old_df: DataFrame, new_df: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``old_df`` from one of the ``MUTABLE_TABLES``, then insert ``new_df`` if given."""
        if name in ID_COLUMNS:
            # Record the ID high-water marks before deleting rows, so their IDs are never reused.
            self.greatest(name)
        change = _TableChange(
            old_df.select(_get_key_column(name)),
            None if new_df is None else _conform_to_schema(name, new_df),
        )
        self._changes.setdefault(name, []).append(change)

    def void(self, name: str, keys_df: DataFrame) -> DataFrame | None:
        """Soft-delete the ledger rows matching the distinct keys in ``keys_df``. Return them, or None if none match.

        The ledger is not rewritten: the rows are appended to the 'voided_<name>' tombstone table and excluded on read.
        """
        if not self.holds(name):
            return None
        voided_df = cut_lineage(
            join_lookup(self.read(name), keys_df, keys_df.columns, "left_semi")
        )
        if voided_df.isEmpty():
            return None
        self.append(_tombstone_table_name(name), voided_df)
        return voided_df

    def keep_copy(self, *names: str) -> None:
        """Mark these tables to be fully materialized in the store on the next flush."""
        for name in names:
            if not self.holds(name):
                self._changes[name] = []

    def greatest(self, name: str, *columns: str) -> list[int]:
        """Return the high-water mark of each of the given ``ID_COLUMNS``, or 0 if it has never had a value."""
        max_ids = self._ids.greatest(name, partial(self.read, name))
        return [max_ids[column] or 0 for column in columns]

    def last_id(self, name: str) -> int:
        """Return the high-water mark of a table's key column, or 0 if it has never had a value."""
        return self.greatest(name, _get_key_column(name))[0]

    def flush(self) -> None:
        """Write pending changes so that downstream steps read them instead of recomputing them."""
        copied_tables = [name for name in self._changes if name in SOURCE_SCHEMAS]
        if not all(map(self.journal.holds, copied_tables)):
            # A table's initial copy reads its loaded and quarantined rows, so those must be written first.
            self.journal.flush()
        table_writes = [partial(self._store, name) for name in self._changes]
        digest_writes = [
            partial(self._source.store_digests, name) for name in copied_tables
        ]
        run_concurrently(self.spark, self.journal.flush, *table_writes, *digest_writes)
        self._changes = {}

    def commit(self, **progress) -> None:
        """Atomically commit all changes since the last commit."""
        self.keep_copy(*self._source.tables_with_repeats())
        self.flush()
        self.journal.commit(deliveries=self._source.files_taken_in(), **progress)
        if metastore.is_published(self.spark, self.store, metastore.BOOKS):
            self.point_views()

    def commit_deliveries(self, *names: str) -> None:
        """Commit if these tables, or any read so far, have unrecorded source files. Intended for read-only jobs."""
        for name in names:
            self._source.read(name)
        if self._source.files_taken_in() != self.journal.progress.get("deliveries", {}):
            self.commit()

    def point_views(self) -> None:
        """Redefine the store's SQL views to reflect the latest commit."""

        def refresh_view(name: str) -> None:
            metastore.define_view(
                self.spark, f"{metastore.BOOKS}.{name}", self._view_query(name)
            )

        map_concurrently(self.spark, refresh_view, OPERATIONAL_SCHEMAS)

    def _view_query(self, name: str) -> str:
        """Build the SQL equivalent of ``read`` for a table's committed state."""
        build_scan_query = partial(
            metastore.scan_query, self.spark, OPERATIONAL_SCHEMAS[name]
        )

        def scan_journal(table_name: str) -> str:
            return build_scan_query(self.journal.root, self.journal.folders(table_name))

        def anti_join(query: str, exclusion_table: str) -> str:
            if not self.journal.holds(exclusion_table):
                return query
            return f"SELECT * FROM ({query}) LEFT ANTI JOIN ({scan_journal(exclusion_table)}) USING ({_get_key_column(name)})"

        if name not in SOURCE_SCHEMAS or self.journal.holds(name):
            return anti_join(scan_journal(name), _tombstone_table_name(name))
        source_query = build_scan_query(
            self.root, [self.path(name)] if self.is_delivered(name) else []
        )
        return f"{anti_join(source_query, quarantine_table_name(name))} UNION ALL {scan_journal(_additions_table_name(name))}"

    def _unchanged(self, name: str) -> DataFrame:
        if self.journal.holds(name):
            return self.journal.read(name)
        if name not in SOURCE_SCHEMAS:
            return self.spark.read.schema(OPERATIONAL_SCHEMAS[name]).parquet()
        appended_dfs = (
            [self.journal.read(_additions_table_name(name))]
            if self.holds(_additions_table_name(name))
            else []
        )
        return union_all([self._source.read(name), *appended_dfs])

    def _changed(self, name: str, df: DataFrame) -> DataFrame:
        for removed_keys, added_df in self._changes.get(name, []):
            if removed_keys is not None:
                df = join_lookup(
                    df, removed_keys, _get_key_column(name), "left_anti", skewed=False
                )
            if added_df is not None:
                df = df.unionByName(added_df)
        return df

    def _store(self, name: str) -> None:
        key = _get_key_column(name)
        if not self.journal.holds(name):
            self.journal.upsert(
                name, self._changed(name, self._unchanged(name)), key, lambda df: df
            )
            return
        # Pass only the changed keys to the journal; it supplies the stored rows of the affected ranges to the callback.
        changed_keys = union_all(
            df.select(key)
            for change in self._changes[name]
            for df in change
            if df is not None
        )
        self.journal.upsert(
            name,
            changed_keys.withColumn("_touched", lit(True)),
            key,
            lambda df: self._changed(
                name, df.where("_touched IS NULL").drop("_touched")
            ),
        )

    def _take_in_deliveries(self) -> None:
        source_changes = self._source.arrivals()
        for name, (
            is_revision,
            inserted_df,
            updated_df,
            outdated_keys,
        ) in source_changes.items():
            if is_revision:
                self.journal.progress.setdefault("revisions", {})[
                    name
                ] = self.journal.run
            if updated_df is not None:
                existing_keys = (
                    filter_by_keys(self.read(name), updated_df, _get_key_column(name))
                    .select(_get_key_column(name))
                    .distinct()
                )
                inserted_df = inserted_df.union(
                    updated_df.join(existing_keys, _get_key_column(name), "left_semi")
                )
            if outdated_keys is not None:
                self._changes[name] = [
                    _TableChange(outdated_keys, _conform_to_schema(name, inserted_df))
                ]
        if "sale_detail" in source_changes and self._follow_returned_lines(
            source_changes["sale_detail"]
        ):
            source_changes["sale_return"] = DeliveryChanges(revises=True)
        self._move_stock(source_changes)

    def _follow_returned_lines(self, line_changes: DeliveryChanges) -> bool:
        """Reset the voided returns to those whose sale line is missing. Return whether any may have changed."""
        tombstone_table = _tombstone_table_name("sale_return")
        if not self.holds("sale_return" if line_changes.revises else tombstone_table):
            return False
        if (
            not line_changes.revises
            and filter_by_keys(
                self.journal.read(tombstone_table), line_changes.inserted, "line_id"
            ).isEmpty()
        ):
            return False
        line_ids = self.read("sale_detail").select("line_id")
        orphaned_returns = cut_lineage(
            join_lookup(
                self.journal.read("sale_return"), line_ids, "line_id", "left_anti"
            )
        )
        if self.holds(tombstone_table) or not orphaned_returns.isEmpty():
            self.journal.replace(tombstone_table, orphaned_returns)
        return True

    def _move_stock(self, source_changes: dict[str, DeliveryChanges]) -> None:
        """Update existing stock tables incrementally. Revised events or changed items trigger a full recompute."""
        appended_dfs = {
            name: changes.inserted
            for name, changes in source_changes.items()
            if not changes.revises
        }
        revised_tables = source_changes.keys() - appended_dfs.keys()
        if self.holds("product_stock") and source_changes.keys() & {
            "product",
            *STOCK_LEDGERS,
        }:
            if "product" in source_changes or revised_tables & STOCK_LEDGERS.keys():
                events = build_ledger_events(
                    {name: self.read(name) for name in STOCK_LEDGERS}
                )
            else:
                events = build_ledger_events(appended_dfs, self.read("product_stock"))
            self.replace(
                "product_stock", compute_finished_stock(self.read("product"), events)
            )
        if self.holds("material_stock") and source_changes.keys() & {
            "master_entry",
            "material_movement",
        }:
            if (
                "master_entry" in source_changes
                or "material_movement" in revised_tables
            ):
                flows = compute_material_flows(self.read("material_movement"))
            else:
                flows = compute_material_flows(
                    appended_dfs["material_movement"], self.read("material_stock")
                )
            self.replace(
                "material_stock",
                material_stock(self.members("material", "stock"), flows),
            )


def _get_key_column(name: str) -> str:
    return OPERATIONAL_SCHEMAS[name][0].name


def _additions_table_name(name: str) -> str:
    return f"{name}_added"


def _tombstone_table_name(name: str) -> str:
    return f"voided_{name}"


def _conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Select and cast columns to match the table's declared schema, if any, filling missing columns with null."""
    if name not in OPERATIONAL_SCHEMAS:
        return df
    input_columns = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({field.name if field.name in input_columns else 'NULL'} AS {field.dataType.simpleString()})"
            f" AS {field.name}"
            for field in OPERATIONAL_SCHEMAS[name]
        ]
    )
