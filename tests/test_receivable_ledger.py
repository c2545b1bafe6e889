"""Tests that settling receivables rewrites only the sale ID range partitions that contain changes."""

from pathlib import Path

import pytest

from tallywright import ledgers
from tallywright.sources.books import OperationalStore
from tallywright.sources.journal import KEYS_PER_RANGE
from tests.building import CREDIT, write_table_file
from tests.running import list_data_files, rows, stopping_at_commit

SECOND_RANGE_ID = KEYS_PER_RANGE + 1
SECOND_RANGE_SALE = dict(sale_id=SECOND_RANGE_ID, sale_type_id=CREDIT, total=20)
SECOND_RANGE_PAYMENT = dict(
    cash_id=2, ref_table="receivable", ref_id=SECOND_RANGE_ID, amount=20
)
FIRST_RECEIVABLE = (1, 10, 1, 4, 6, "partial")


@pytest.fixture
def source(spark, business, store):
    """Create two credit sales in different key ranges and apply a partial payment to the first."""
    source_dir = business(
        sale_header=[dict(sale_type_id=CREDIT, total=10)],
        cash_movement=[dict(ref_table="receivable", ref_id=1, amount=4)],
    )
    write_table_file(source_dir, "sale_header", [SECOND_RANGE_SALE], file="far")
    ledgers.apply_payments(spark, source_dir, store)
    return source_dir


def settle_and_get_rewritten_partitions(
    spark, source: str, store: str
) -> tuple[list[tuple], set[str]]:
    files_before = list_data_files(f"{store}/books/receivable")
    receivables = rows(ledgers.apply_payments(spark, source, store))
    return receivables, {
        Path(path).parent.name
        for path in list_data_files(f"{store}/books/receivable") - files_before
    }


def test_payment_rewrites_its_partition_once_after_interrupted_run(
    spark, source, store
):
    write_table_file(source, "cash_movement", [SECOND_RANGE_PAYMENT])
    with stopping_at_commit(1):
        ledgers.apply_payments(spark, source, store)
    assert rows(
        OperationalStore(spark, source, store).read("receivable"), "sale_id", "paid"
    ) == [(1, 4), (SECOND_RANGE_ID, 0)]
    expected = [FIRST_RECEIVABLE, (SECOND_RANGE_ID, 20, 1, 20, 0, "paid")]
    assert settle_and_get_rewritten_partitions(spark, source, store) == (
        expected,
        {"key_range=1"},
    )
    assert settle_and_get_rewritten_partitions(spark, source, store) == (
        expected,
        set(),
    )


def test_updating_or_deleting_sale_does_not_rewrite_other_partitions(
    spark, source, store
):
    write_table_file(
        source, "sale_header", [SECOND_RANGE_SALE | dict(total=35)], file="far"
    )
    expected = [FIRST_RECEIVABLE, (SECOND_RANGE_ID, 35, 0, 0, 35, "pending")]
    assert settle_and_get_rewritten_partitions(spark, source, store) == (
        expected,
        {"key_range=1"},
    )
    write_table_file(source, "sale_header", [], file="far")
    assert settle_and_get_rewritten_partitions(spark, source, store) == (
        [FIRST_RECEIVABLE],
        set(),
    )
