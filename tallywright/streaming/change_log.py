"""A merge-on-read table that a stream updates by appending only the changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallywright.operators.versions import get_latest_by_cursor
from tallywright.sources import files
from tallywright.sources.journal import JournalStore

MIN_RUNS_TO_FOLD = 16


class ChangeLog:
    """A log of row versions written by a journal's runs. Reads resolve to the latest version of each ``key``."""

    def __init__(self, journal: JournalStore, name: str, key: str):
        self._journal = journal
        self._name = name
        self._key = key

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return get_latest_by_cursor(
            self._journal.read(self._name), self._key, "changed_in_run"
        ).drop("changed_in_run")

    def update(self, df: DataFrame) -> None:
        """Append a new version for each key in ``df``.

        Once the accumulated updates are larger than the base table, the log is compacted into a new base table. This
        keeps read cost close to the table's size, and compaction cost within that of the updates already written.
        """
        folders = self._journal.folders(self._name)
        self._journal.append(self._name, self._stamped(df))
        if len(folders) >= MIN_RUNS_TO_FOLD:
            folder_sizes = [
                files.size(self._journal.spark, folder) for folder in folders
            ]
            if sum(folder_sizes) > 2 * max(folder_sizes):
                self.replace(self.read())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the log with ``df``, discarding all earlier versions."""
        self._journal.replace(self._name, self._stamped(df))

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn("changed_in_run", lit(self._journal.run))
