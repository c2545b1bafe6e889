"""Reload one year of the history tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from tallywright.operators.joins import join_lookup, union_all, filter_to_key_range
from tallywright.session import map_concurrently
from tallywright.sources.folder import TableFolder
from tallywright.sources.journal import JournalStore
from tallywright.sources.schemas import SOURCE_SCHEMAS, TEXT, extend
from tallywright.sources.tables import Tables

TABLE_DATE_COLUMNS = {
    "sale_header": "sale_date",
    "production_order": "start_date",
    "production_batch": "batch_date",
    "expense": "expense_date",
}
HISTORY_TABLES = ("sale_detail", "cash_movement", *TABLE_DATE_COLUMNS)

# History tables are partitioned by the years a row belongs to, e.g. 'y2025'. A cash session may have been
# opened in several years ('y2024y2025'), and orphaned child rows go to the NO_YEAR partition.
YEARS_COLUMN = "years"
NO_YEAR = "none"


def _year_label_sql(date_column: str) -> str:
    return f"concat('y', lpad(year({date_column}), 4, '0'))"


def _belongs_to_year(year: int) -> Column:
    return col(YEARS_COLUMN).contains(f"y{year:04d}")


def _get_session_years(tables: Tables, year: int | None) -> DataFrame:
    years = expr(
        f"array_join(sort_array(collect_set({_year_label_sql('entry_date')})), '') AS {YEARS_COLUMN}"
    )
    sessions = (
        tables.read("load_entry")
        .where("kind = 'cash_open'")
        .groupBy("session_id")
        .agg(years)
    )
    return sessions.where(_belongs_to_year(year)) if year else sessions


def _read_with_years(tables: Tables, name: str, year: int | None = None) -> DataFrame:
    """Read a source table and add ``YEARS_COLUMN``, optionally filtering to one ``year``."""
    if name in TABLE_DATE_COLUMNS:
        df = tables.read(name)
        date_column = TABLE_DATE_COLUMNS[name]
        if year:
            df = df.where(
                col(date_column).between(date(year, 1, 1), date(year, 12, 31))
            )
        return df.withColumn(YEARS_COLUMN, expr(_year_label_sql(date_column)))

    if name == "sale_detail":
        parent_df = _read_with_years(tables, "sale_header", year).select(
            "sale_id", YEARS_COLUMN
        )
    else:
        parent_df = _get_session_years(tables, year)
    child_df = join_lookup(
        tables.read(name), parent_df, parent_df.columns[0], "inner" if year else "left"
    )
    child_df = child_df.fillna({YEARS_COLUMN: NO_YEAR})
    return child_df.distinct() if name == "cash_movement" else child_df


def reload_year(history: TableFolder, tables: Tables, name: str, year: int) -> None:
    """Overwrite a history table's partitions for ``year`` and remove the reloaded rows from other partitions."""
    year_df = _read_with_years(tables, name, year)
    partitions = {
        f"y{year:04d}",
        *history.partitions(name, YEARS_COLUMN, f"*y{year:04d}*"),
    }
    if name == "cash_movement":
        partitions |= {
            row[0]
            for row in _get_session_years(tables, year)
            .select(YEARS_COLUMN)
            .distinct()
            .collect()
        }
    for partition in partitions:
        history.replace_partition(name, year_df, YEARS_COLUMN, partition)
    _drop_moved_rows(history, name, year)


def _stored(history: TableFolder, name: str) -> DataFrame:
    return history.read(name, extend(SOURCE_SCHEMAS[name], years=TEXT))


def _drop_moved_rows(history: TableFolder, name: str, year: int) -> None:
    """Delete stale copies of rows that moved into ``year``, such as sale lines with a late-arriving header.

    The remaining rows of the affected partitions have no other copy, so they are staged in a journal before the
    overwrite. A run that finds staged rows completes the interrupted write first.
    """
    journal = JournalStore(history.spark, history.store, f"history_moves/{name}")
    key = SOURCE_SCHEMAS[name][0].name

    def write_pending_partitions() -> None:
        if partitions := journal.progress.get("unwritten"):
            for partition in partitions:
                history.replace_partition(
                    name, journal.read("staying"), YEARS_COLUMN, partition
                )
            journal.commit(unwritten=[])

    write_pending_partitions()
    stored_df = _stored(history, name)
    other_years_df = stored_df.where(~_belongs_to_year(year))
    reloaded_keys = stored_df.where(_belongs_to_year(year)).select(key)
    moved_df = (
        filter_to_key_range(reloaded_keys, other_years_df, key)
        .select(key, YEARS_COLUMN)
        .join(reloaded_keys, key, "left_semi")
    )
    if partitions := [
        row[0] for row in moved_df.select(YEARS_COLUMN).distinct().collect()
    ]:
        journal.replace(
            "staying",
            other_years_df.where(col(YEARS_COLUMN).isin(partitions)).join(
                moved_df, key, "left_anti"
            ),
        )
        journal.commit(unwritten=partitions)
        write_pending_partitions()


def history_year_reload(
    spark: SparkSession, source_dir: str, store_dir: str | None = None, year: int = 2025
) -> DataFrame:
    """Reload one ``year`` of sales, production, expense and cash history from the source.

    Sale lines are partitioned by their sale's date, and cash movements by their session's opening date. A missing
    table is first loaded in full. The whole year is overwritten, so the job is idempotent and safe to restart.
    Returns each table's row counts for other years, for the reloaded year and in total.
    """
    tables = Tables(spark, source_dir)
    history = TableFolder(spark, store_dir, "history")

    def reload_table(name: str) -> DataFrame:
        if not history.holds(name):
            history.replace(
                name, _read_with_years(tables, name), partition_by=YEARS_COLUMN
            )
        reload_year(history, tables, name, year)
        return _stored(history, name).select(
            lit(name).alias("table_name"),
            count_if(~_belongs_to_year(year)).alias("kept"),
            count_if(_belongs_to_year(year)).alias("reloaded"),
            count("*").alias("rows_after"),
        )

    return union_all(map_concurrently(spark, reload_table, HISTORY_TABLES).values())
