"""FIFO allocation of each receipt to its customer's oldest open debt.

Receipts are never split: any overpayment is discarded, not carried forward. Each allocation therefore depends on all
earlier receipts and cannot be derived from running totals alone, so each customer's rows must be processed in order.

Customers are processed in parallel, one page of receipts at a time. A receipt pays at most one debt, so a page of
receipts only needs one page of the oldest debts, which bounds the rows a task holds per customer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, unix_date, zeroifnull

from tallywright.functions.dates import month_index
from tallywright.functions.money import to_money
from tallywright.ledgers.debt_queue import ALLOCATION_SCHEMA, pay_queues
from tallywright.operators.joins import join_lookup, union_all
from tallywright.operators.ordered import (
    range_partition_rows,
    with_preceding_aggregates,
)
from tallywright.session import cut_lineage, run_concurrently
from tallywright.sources.folder import TableFolder

# A task needs about 400 MB to hold a full page of receipts and a full page of debts.
PAGE_ROWS = 2_000_000

_COLUMNS = (
    "id",
    "customer_id",
    "turn",
    "last_turn",
    "is_receipt",
    "day",
    "month",
    "cents",
)


def allocate(
    debts: DataFrame, receipts: DataFrame, page_rows: int = PAGE_ROWS
) -> DataFrame:
    """Return (receipt_id, debt_id, applied, balance_after) for each receipt matched to an open debt.

    Both inputs have columns (id, customer_id, date, amount, turn), with positive amounts. ``turn`` identifies the
    allocation round, and rounds run sequentially. A debt is payable from its ``turn`` through its ``last_turn``, if
    set. Within a round, receipts are ordered by date and id. A receipt never pays a debt from a later month.
    """
    spark = debts.sparkSession
    staging = TableFolder(spark, None, "allocation")
    page_results = []
    in_page = col("place") < page_rows
    ranked, (max_receipts,) = run_concurrently(
        spark,
        lambda: _with_queue_positions(
            cut_lineage(union_all([_rows(debts, False), _rows(receipts, True)])),
            page_rows,
        ),
        receipts.groupBy("customer_id").count().agg(zeroifnull(F.max("count"))).first,
    )
    for offset in range(page_rows, max_receipts, page_rows):
        ranked = cut_lineage(ranked)
        page_results.append(cut_lineage(_allocate_page(ranked.where(in_page))))
        pending_receipts = ranked.where(col("is_receipt") & ~in_page)
        remaining = union_all(
            [
                pending_receipts,
                _get_remaining_debts(ranked, pending_receipts, page_results[-1]),
            ]
        ).select(*_COLUMNS)
        ranked = _with_queue_positions(
            staging.replace(f"after_{offset}", remaining), page_rows
        )
    page_results.append(_allocate_page(ranked.where(in_page)))
    return union_all(page_results).select(
        "receipt_id",
        "debt_id",
        to_money("applied * 0.01").alias("applied"),
        to_money("owed * 0.01").alias("balance_after"),
    )


def _rows(df: DataFrame, is_receipt: bool) -> DataFrame:
    return df.select(
        "id",
        "customer_id",
        "turn",
        (col("last_turn") if "last_turn" in df.columns else lit(None))
        .cast("string")
        .alias("last_turn"),
        lit(is_receipt).alias("is_receipt"),
        unix_date("date").alias("day"),
        month_index("date").alias("month"),
        expr("CAST(amount * 100 AS BIGINT) AS cents"),
    )


def _with_queue_positions(df: DataFrame, page_rows: int) -> DataFrame:
    """Add ``place``, each row's position in its customer's receipt or debt queue.

    For a receipt, this counts earlier receipts. For a debt, it counts the debts that must be paid first: older debts
    with the same ``turn`` that never expire. Customers whose rows fit in one page skip ranking and get position 0.
    """
    skewed_keys = df.groupBy("customer_id").count().where(col("count") > page_rows)
    if skewed_keys.isEmpty():
        return df.withColumn("place", lit(0))
    skewed_keys = cut_lineage(skewed_keys)
    unskewed_rows, skewed_rows = (
        join_lookup(df, skewed_keys, "customer_id", how)
        for how in ("left_anti", "left_semi")
    )
    partition_cols = ["customer_id", "is_receipt", "queue"]
    order_cols = ["turn", "day", "id"]
    partitioned = range_partition_rows(
        skewed_rows.withColumn("queue", expr("IF(is_receipt, '', turn)")),
        partition_cols,
        order_cols,
    )
    ranked = with_preceding_aggregates(
        partitioned,
        partition_cols,
        order_cols,
        {"place": expr("int(last_turn IS NULL)")},
    )
    return union_all([ranked, unskewed_rows.withColumn("place", lit(0))])


def _allocate_page(page: DataFrame) -> DataFrame:
    sorted_page = (
        page.select(*_COLUMNS)
        .repartition("customer_id")
        .sortWithinPartitions("customer_id", "day", "id")
    )
    return sorted_page.drop("day").mapInArrow(pay_queues, ALLOCATION_SCHEMA)


def _get_remaining_debts(
    df: DataFrame, pending_receipts: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Return the debts still outstanding after ``allocations``, for customers with ``pending_receipts``."""
    debts = join_lookup(
        df.where("NOT is_receipt"),
        pending_receipts.select("customer_id").distinct(),
        "customer_id",
    )
    balances = allocations.groupBy(col("debt_id").alias("id")).agg(
        F.min("owed").alias("owed")
    )
    return (
        debts.join(balances, "id", "left")
        .withColumn("cents", coalesce("owed", "cents"))
        .where("cents > 0")
    )
