"""Fix data quality issues introduced during ingestion."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from tallywright.functions.text import repair_accents, replace_prefix
from tallywright.operators.joins import join_lookup
from tallywright.sources.tables import Tables

# Old-to-new order number prefixes for each load period that was copied from another period.
ORDER_PREFIXES = {
    "2026-01": {"OP-2026-00": "OP-2026-10"},
    "2026-02": {"OP-2026-00": "OP-2026-20"},
    "2026-05": {"OP-2026-00": "OP-2026-50", "OP-2026-01": "OP-2026-51"},
}

CUSTOMER_TEXT_COLUMNS = ("customer_name", "legal_name", "address")


def repair_customer_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fix mis-decoded accented characters (mojibake) in each customer's names and address, and count the repairs."""
    customers = Tables(spark, source_dir).customers(*CUSTOMER_TEXT_COLUMNS)
    length_sql = " + ".join(
        f"CAST(zeroifnull(length({column})) AS BIGINT)"
        for column in CUSTOMER_TEXT_COLUMNS
    )
    return (
        customers.withColumn("garbled_length", expr(length_sql)).withColumns(
            {column: repair_accents(col(column)) for column in CUSTOMER_TEXT_COLUMNS}
        )
        # Each repair replaces two characters with one, so the length difference is the repair count.
        .selectExpr(
            "customer_id",
            *CUSTOMER_TEXT_COLUMNS,
            f"garbled_length - ({length_sql}) AS repairs",
        )
    )


def remap_order_number(
    prefixes: Mapping[str, Mapping[str, str]] = ORDER_PREFIXES,
) -> Column:
    """Return ``order_number`` with its prefix remapped according to the entry's ``load_period``."""
    order_number = col("order_number")
    cases = [
        when(col("load_period") == period, replace_prefix(order_number, mapping))
        for period, mapping in prefixes.items()
    ]
    return coalesce(*cases, order_number)


def remap_order_numbers(
    spark: SparkSession,
    source_dir: str,
    prefixes: Mapping[str, Mapping[str, str]] = ORDER_PREFIXES,
) -> DataFrame:
    """Remap the order numbers of copied loads and flag any remaining collisions.

    A number collides if another order entry maps to it or a stored order already uses it.
    """
    tables = Tables(spark, source_dir)
    entries = (
        tables.read("load_entry")
        .where("kind = 'order'")
        .select("entry_id", "load_period", "order_number")
    )
    remapped = entries.distinct().withColumn("new_number", remap_order_number(prefixes))
    used_numbers = remapped.select("new_number").union(
        tables.read("production_order").select("order_number")
    )
    duplicates = used_numbers.groupBy("new_number").count().where("count > 1")
    return join_lookup(remapped, duplicates, "new_number", "left").selectExpr(
        "entry_id",
        "load_period",
        "order_number AS old_number",
        "new_number",
        "count IS NOT NULL AS collides",
    )
