"""Incremental ingestion of a source that is delivered as appended files or as full snapshots.

File listings only determine what to scan. Changes are detected by comparing each row's hash with that of the row
previously ingested under the same id, so rows that are redelivered unchanged, or moved to other files, have no effect.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from tallywright.operators.changes import (
    diff_rows,
    count_changes,
    row_hash,
    apply_row_changes,
    filter_by_keys,
    prune_unchanged_blocks,
)
from tallywright.operators.joins import join_lookup, prefilter_by_keys
from tallywright.operators.repeats import (
    find_repeats,
    deduplicate_by_key,
    drop_duplicate_keys,
)
from tallywright.session import cut_lineage
from tallywright.sources.ids import IdRegistry
from tallywright.sources.journal import JournalStore
from tallywright.sources.schemas import ENTRY_TABLES, SOURCE_SCHEMAS, get_id_column
from tallywright.sources.tables import Tables

# Tables whose readers expect multiple rows per id, mapped to the cursor column that orders those rows.
FEED_CURSORS = {"customer_feed": "change_no", "cash_movement": None}

# Child table -> parent table. Child rows are quarantined with their parent even if their own ids do not collide.
PARENT_TABLES = {"sale_header": "customer_feed", "sale_detail": "sale_header"}


class DeliveryChanges(NamedTuple):
    """The changes that a delivery makes to a table.

    If ``revises`` is true, existing rows may have been updated or deleted; otherwise only ``inserted`` rows are added.
    If ``outdated`` is set, the table needs a stored copy in which the ``inserted`` and ``updated`` rows replace those ids.
    """

    revises: bool
    inserted: DataFrame | None = None
    updated: DataFrame | None = None
    outdated: DataFrame | None = None


def quarantine_table_name(name: str) -> str:
    """Return the name of the table that stores a source table's colliding rows, each with its ``reason``."""
    return f"quarantined_{name}"


def merge_changes(journal: JournalStore, name: str, changes_df: DataFrame) -> None:
    """Apply the output of ``diff_rows`` to a stored table, rewriting only the affected key ranges."""
    key = changes_df.columns[0]
    changed_keys_df = changes_df.select(key, lit(True).alias("_touched"))

    def apply_changes(df: DataFrame) -> DataFrame:
        return apply_row_changes(
            df.where("_touched IS NULL").drop("_touched"), changes_df
        )

    journal.upsert(name, changed_keys_df, key, apply_changes)


class SourceIngestor(Tables):
    """Source tables for the books in ``journal``, excluding redelivered duplicates and rows that collide with loads."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        schemas: dict[str, StructType],
        journal: JournalStore,
        ids: IdRegistry,
    ):
        super().__init__(spark, source_dir)
        self.schemas = schemas
        self._journal = journal
        self._ids = ids
        self._listings: dict[str, dict[str, list[int]]] = {}
        self._new_digests: dict[str, DataFrame] = {}
        self._new_quarantines: set[str] = set()
        self._repeats: dict[str, DataFrame | None] = {}

    def read(self, name: str) -> DataFrame:
        """Read a source table, excluding quarantined rows and keeping the latest version of each redelivered row."""
        df = self._delivered(name)
        if (duplicates_df := self._repeats_in(name)) is not None:
            df = drop_duplicate_keys(df, get_id_column(name), duplicates_df)
        if not self._journal.holds(quarantine_table_name(name)):
            return df
        quarantined_ids_df = self._journal.read(quarantine_table_name(name)).select(
            get_id_column(name)
        )
        return join_lookup(
            df,
            quarantined_ids_df,
            get_id_column(name),
            "left_anti",
            skewed=name in FEED_CURSORS,
        )

    def tables_with_repeats(self) -> list[str]:
        """Return the tables in ``files_taken_in`` that need a stored copy because their files contain duplicate ids."""
        uncopied_tables = [
            name for name in self._scans if not self._journal.holds(name)
        ]
        return [name for name in uncopied_tables if self._repeats_in(name) is not None]

    def files_taken_in(self) -> dict[str, dict[str, list[int]]]:
        """Return the ``delivered_files`` of each table read by this run or an earlier one."""
        current_listings = {
            name: self._listing(name)
            for name in self._scans
            if name not in ENTRY_TABLES
        }
        return self._journal.progress.get("deliveries", {}) | current_listings

    def arrivals(self) -> dict[str, DeliveryChanges]:
        """Detect changes in every table whose files have changed since the last commit, parents before children."""
        ingested_files = self._journal.progress.get("deliveries", {})
        changes_by_table = {}
        for name in SOURCE_SCHEMAS:
            parent_quarantine_changed = PARENT_TABLES.get(name) in self._new_quarantines
            if not (
                name in ingested_files or parent_quarantine_changed
            ) or not self.is_delivered(name):
                continue
            previous_files, current_files = ingested_files.get(name, {}), self._listing(
                name
            )
            is_rewritten = any(
                current_files.get(file) != metadata
                for file, metadata in previous_files.items()
            )
            if (
                name in ingested_files
                and not is_rewritten
                and not parent_quarantine_changed
            ):
                # Earlier files were already checked for duplicates; new files are compared with them during ingestion.
                self._repeats[name] = None
                if current_files == previous_files:
                    continue
            if is_rewritten or parent_quarantine_changed or name in FEED_CURSORS:
                changes_by_table[name] = self._take_snapshot(name)
            else:
                changes_by_table[name] = self._take_files(
                    name, current_files.keys() - previous_files.keys(), previous_files
                )
        return changes_by_table

    def store_digests(self, name: str) -> None:
        """Persist the hashes of a table's source rows, since its stored copy also includes changes made by jobs."""
        if not self._journal.holds(_digest_table_name(name)):
            source_df = self._delivered(name)
            self._journal.upsert(
                _digest_table_name(name),
                source_df,
                get_id_column(name),
                lambda _: _filter_accepted(self._judged(name, source_df)),
            )
        elif name in self._new_digests:
            merge_changes(
                self._journal, _digest_table_name(name), self._new_digests.pop(name)
            )

    def _listing(self, name: str) -> dict[str, list[int]]:
        if name not in self._listings:
            self._listings[name] = self.delivered_files(name)
        return self._listings[name]

    def _repeats_in(self, name: str) -> DataFrame | None:
        """Find duplicate ids in a table's files. A single file is one export, so it cannot contain redeliveries."""
        if name not in self._repeats:
            may_have_duplicates = (
                name not in (*ENTRY_TABLES, *FEED_CURSORS)
                and len(self._listing(name)) > 1
            )
            self._repeats[name] = (
                find_repeats(self._delivered(name), get_id_column(name))
                if may_have_duplicates
                else None
            )
        return self._repeats[name]

    def _take_snapshot(self, name: str) -> DeliveryChanges:
        """Ingest all of a table's files as a full snapshot, treating missing ids as deleted."""
        source_df = self._delivered(name)
        has_copy = self._journal.holds(name)
        self._ids.note_delivered(name, source_df)
        if (
            has_copy
            or self._ids.collisions(name)
            or self._has_quarantined_parents(name)
        ):
            checked_df = cut_lineage(self._judged(name, source_df))
            self._set_quarantine(name, source_df, checked_df, whole=True)
            if has_copy:
                digest_dfs = prune_unchanged_blocks(
                    self._journal.read(_digest_table_name(name)),
                    _filter_accepted(checked_df),
                    get_id_column(name),
                )
                return self._compare_with_copy(name, source_df, *digest_dfs)
        return DeliveryChanges(revises=True)

    def _take_files(
        self, name: str, new_files: Iterable[str], previous_files: Iterable[str]
    ) -> DeliveryChanges:
        """Ingest new files incrementally. They add or redeliver rows; ids they do not contain are unaffected."""
        key = get_id_column(name)
        source_df = self.read_files(name, new_files)
        self._ids.note_delivered(name, source_df)
        checked_df = cut_lineage(self._judged(name, source_df))
        self._set_quarantine(name, source_df, checked_df, whole=False)
        if self._journal.holds(name):
            stored_digests_df = filter_by_keys(
                self._journal.read(_digest_table_name(name)), checked_df, key
            )
            return self._compare_with_copy(
                name, source_df, stored_digests_df, _filter_accepted(checked_df)
            )

        accepted_df = _filter_accepted(checked_df)
        id_count, collision_count = checked_df.agg(count("*"), count("reason")).first()
        if (
            id_count == source_df.count()
            and filter_by_keys(
                self.read_files(name, previous_files), checked_df, key
            ).isEmpty()
        ):
            return DeliveryChanges(
                collision_count > 0, _get_rows_for_digests(accepted_df, source_df)
            )
        return DeliveryChanges(
            True,
            _get_rows_for_digests(accepted_df, source_df),
            outdated=accepted_df.select(key),
        )

    def _compare_with_copy(
        self,
        name: str,
        source_df: DataFrame,
        stored_digests_df: DataFrame,
        accepted_df: DataFrame,
    ) -> DeliveryChanges:
        changes_df = cut_lineage(
            diff_rows(stored_digests_df, accepted_df, get_id_column(name))
        )
        insert_count, update_count, delete_count = count_changes(changes_df)
        if not insert_count + update_count + delete_count:
            return DeliveryChanges(False, source_df.limit(0))
        self._new_digests[name] = changes_df
        upserts_df = cut_lineage(
            _get_rows_for_digests(
                changes_df.where("new IS NOT NULL").select("new.*", "change_type"),
                source_df,
            )
        )
        inserted_df, updated_df = (
            upserts_df.where(col("change_type") == change_type)[source_df.columns]
            for change_type in ("insert", "update")
        )
        return DeliveryChanges(
            update_count + delete_count > 0,
            inserted_df,
            updated_df if update_count else None,
            changes_df.select(get_id_column(name)),
        )

    def _has_quarantined_parents(self, name: str) -> bool:
        return name in PARENT_TABLES and self._journal.holds(
            quarantine_table_name(PARENT_TABLES[name])
        )

    def _judged(self, name: str, source_df: DataFrame) -> DataFrame:
        """Return each id in ``source_df`` with the ``digest`` of its latest row and its quarantine ``reason``, if any."""
        key = get_id_column(name)
        cursor = FEED_CURSORS.get(name)
        parent_key = (
            get_id_column(PARENT_TABLES[name])
            if self._has_quarantined_parents(name)
            else None
        )
        reason = coalesce(*self._ids.collisions(name), lit(None).cast("string")).alias(
            "reason"
        )
        versions_df = source_df.select(
            *filter(None, [key, cursor, parent_key]), row_hash(source_df), reason
        )
        checked_df = deduplicate_by_key(versions_df, key, cursor)
        if parent_key:
            inherited_reason = lit(
                f"belongs to a quarantined {PARENT_TABLES[name]}"
            ).alias("inherited")
            quarantined_parents_df = self._journal.read(
                quarantine_table_name(PARENT_TABLES[name])
            ).select(parent_key, inherited_reason)
            checked_df = join_lookup(
                checked_df,
                quarantined_parents_df,
                parent_key,
                "left",
                keys_from=source_df,
            )
            checked_df = checked_df.withColumn(
                "reason", coalesce("reason", "inherited")
            )
        return checked_df.select(key, "digest", "reason")

    def _set_quarantine(
        self, name: str, source_df: DataFrame, checked_df: DataFrame, whole: bool
    ) -> None:
        """Quarantine the colliding ids in ``checked_df`` and release the rest. If ``whole``, also release missing ids."""
        key = get_id_column(name)
        quarantine_table = quarantine_table_name(name)
        collisions_df = checked_df.where("reason IS NOT NULL")
        if not self._journal.holds(quarantine_table):
            if collisions_df.isEmpty():
                return
            self._journal.replace(
                quarantine_table,
                cut_lineage(_get_rows_for_digests(collisions_df, source_df)),
            )
        else:
            quarantined_df = self._journal.read(quarantine_table)
            rechecked_df = (
                quarantined_df
                if whole
                else filter_by_keys(quarantined_df, checked_df, key)
            )
            changes_df = cut_lineage(
                diff_rows(
                    rechecked_df, _get_rows_for_digests(collisions_df, source_df), key
                )
            )
            if changes_df.isEmpty():
                return
            self._journal.replace(
                quarantine_table, apply_row_changes(quarantined_df, changes_df)
            )
        self._new_quarantines.add(name)


def _digest_table_name(name: str) -> str:
    return f"{name}_digests"


def _filter_accepted(checked_df: DataFrame) -> DataFrame:
    return checked_df.where("reason IS NULL").drop("reason")


def _get_rows_for_digests(digests_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the distinct source row for each id and digest, followed by the other columns of ``digests_df``."""
    key = digests_df.columns[0]
    candidates_df = prefilter_by_keys(source_df, digests_df, key).select(
        "*", row_hash(source_df)
    )
    return (
        join_lookup(candidates_df, digests_df, [key, "digest"])
        .drop("digest")
        .distinct()
    )
