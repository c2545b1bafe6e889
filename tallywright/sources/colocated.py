"""Co-bucketed sale headers and lines, which let the largest join run without a shuffle.

Bucketing by ``sale_id`` alone would send all lines of a hot key to one task, skewing every downstream job. Each sale
is therefore salted into a number of parts based on its line count (one for nearly all sales). The header is
replicated for each salt value, and both tables are bucketed by ``sale_id`` and the salt, ``sale_part``.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
)

from tallywright.operators.joins import SALTS_PER_TASK, join_lookup
from tallywright.session import map_concurrently, cut_lineage
from tallywright.sources import files, metastore
from tallywright.sources.journal import JournalStore
from tallywright.sources.schemas import INT, SOURCE_SCHEMAS, extend
from tallywright.sources.tables import Tables

SALES_TABLES = ("sale_header", "sale_detail")
BUCKET_KEYS = ("sale_id", "sale_part")

# Spark only has bucketing metadata for tables registered in its catalog.
_LAYOUT_SCHEMA = "tallywright_layouts"


class ColocatedSales(Tables):
    """A source that reads sale headers and lines from a bucketed copy in the store.

    Pass it to reports and mart builds instead of the source directory. Building the copy shuffles and writes both
    tables once, so it is worthwhile when several jobs read the same sales. The copy is built if it is missing or if the
    source files or ``buckets`` have changed, and is reused across sessions. The default is one bucket per shuffle
    partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        store_dir: str | None = None,
        buckets: int | None = None,
    ):
        super().__init__(spark, source_dir)
        journal = JournalStore(spark, store_dir, "colocated_sales")
        self.buckets = (
            buckets
            or journal.progress.get("buckets")
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        expected_state = dict(
            buckets=self.buckets,
            files={name: self.delivered_files(name) for name in SALES_TABLES},
        )
        is_current = all(
            journal.progress.get(key) == value for key, value in expected_state.items()
        )
        self._layout = journal.progress["layout"] if is_current else uuid.uuid4().hex
        self._register(files.qualify_path(spark, journal.root))
        if not is_current:
            self._write()
            journal.commit(layout=self._layout, **expected_state)

    def bucketed(self, name: str) -> DataFrame:
        """Read a bucketed table as stored, including the ``sale_part`` salt and one header row per salt value."""
        return self.spark.table(self._table(name))

    def sold_lines(
        self, *columns: str, customers: DataFrame | None = None
    ) -> DataFrame:
        """Return the same rows as ``Tables.sold_lines``, using a bucketed join between lines and headers."""
        headers = self.bucketed("sale_header").select(*BUCKET_KEYS, *columns)
        if customers is not None:
            headers = join_lookup(headers, customers, "customer_id").repartition(
                self.buckets, *BUCKET_KEYS
            )
        return (
            self.bucketed("sale_detail")
            .join(headers, list(BUCKET_KEYS))
            .drop("sale_part")
        )

    def _table(self, name: str) -> str:
        return f"{_LAYOUT_SCHEMA}.{name}_{self._layout}"

    def _register(self, root: str) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_LAYOUT_SCHEMA} LOCATION {metastore.quote_sql_literal(f'{root}/_schema')}"
        )
        bucket_keys = ", ".join(BUCKET_KEYS)
        for name in SALES_TABLES:
            columns_ddl = extend(SOURCE_SCHEMAS[name], sale_part=INT).toDDL()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._table(name)} ({columns_ddl}) USING parquet"
                f" CLUSTERED BY ({bucket_keys}) SORTED BY ({bucket_keys}) INTO {self.buckets:d} BUCKETS"
                f" LOCATION {metastore.quote_sql_literal(f'{root}/{self._layout}/{name}')}"
            )

    def _write(self) -> None:
        lines = self.read("sale_detail")
        salts_per_line = self.buckets * SALTS_PER_TASK / max(lines.count(), 1)
        salt_counts = lines.groupBy("sale_id").agg(
            ceil(count("*") * min(salts_per_line, 1)).cast("int").alias("parts")
        )
        # Safe to broadcast: there are fewer than buckets * SALTS_PER_TASK hot keys, regardless of the line count.
        hot_keys = broadcast(cut_lineage(salt_counts.where("parts > 1")))
        num_salts = coalesce("parts", lit(1))
        salt_exprs: dict[str, Column] = {
            "sale_header": explode(sequence(lit(0), num_salts - 1)),
            "sale_detail": pmod(F.hash("line_id"), num_salts),
        }

        def write_table(name: str) -> None:
            df = self.read(name)
            salted_df = df.join(hot_keys, "sale_id", "left").select(
                *df.columns, salt_exprs[name].alias("sale_part")
            )
            salted_df.repartition(self.buckets, *BUCKET_KEYS).write.insertInto(
                self._table(name)
            )

        map_concurrently(self.spark, write_table, SALES_TABLES)
