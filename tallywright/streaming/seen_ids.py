"""Deduplicate streaming rows across micro-batches, with no limit on how late a duplicate can arrive.

The set of seen ids is unbounded, so it is stored in Parquet rather than in Spark's state store.
It is partitioned by id range, and a batch lists and reads only the partitions that its ids fall in. A very late
duplicate therefore costs one extra partition read, not a scan of all the history in between.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallywright.operators.joins import join_lookup, filter_to_key_range
from tallywright.session import cut_lineage
from tallywright.sources import files
from tallywright.sources.folder import TableFolder
from tallywright.sources.journal import JournalStore
from tallywright.sources.schemas import ID, LONG, table

IDS_PER_RANGE = 2**20
# Range numbers wrap around at this limit, which bounds both the partition count and the list that each batch collects.
MAX_RANGES = 2**14


class SeenIds:
    """Track the values of the id column ``key`` across the batches that a stream has committed to ``journal``."""

    def __init__(self, journal: JournalStore, key: str):
        self._journal, self._key = journal, key
        self._folder = TableFolder(journal.spark, journal.root, "seen")
        self._range = expr(f"pmod({key} DIV {IDS_PER_RANGE}, {MAX_RANGES}) AS id_range")

    def first_deliveries(self, batch_df: DataFrame) -> DataFrame:
        """Return the distinct rows with unseen ids and record those ids. They count as seen once the batch commits."""
        new_df = cut_lineage(batch_df.distinct())
        if self._committed() >= 0:
            new_df = cut_lineage(
                join_lookup(
                    new_df, self.near(new_df), self._key, "left_anti", skewed=False
                )
            )
        ids_df = new_df.select(
            self._key, expr(f"{self._committed()}L AS after_batch"), self._range
        )
        sorted_df = ids_df.hint("rebalance", "id_range").sortWithinPartitions(
            "id_range", self._key
        )
        self._folder.append(self._key, sorted_df, "id_range")
        return new_df

    def near(self, df: DataFrame) -> DataFrame:
        """Return the seen ids from the range partitions that the ids in ``df`` fall in."""
        id_ranges = [row[0] for row in df.select(self._range).distinct().collect()]
        partition_paths = [
            f"{self._folder.path(self._key)}/id_range={id_range}"
            for id_range in id_ranges
        ]
        existing_paths = [
            path for path in partition_paths if files.exists(self._journal.spark, path)
        ]
        stored_df = files.read_parquet(
            self._journal.spark,
            existing_paths,
            table(**{self._key: ID}, after_batch=LONG),
        )
        # Ignore ids written by an interrupted attempt at the next batch, because that batch will be replayed.
        committed_df = stored_df.where(col("after_batch") < self._committed()).select(
            self._key
        )
        return filter_to_key_range(df, committed_df, self._key)

    def _committed(self) -> int:
        return self._journal.progress.get("batch_id", -1)
