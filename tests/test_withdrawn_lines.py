"""Tests that a return applies only while its sale line exists in the source."""

import pytest

from tallywright import ledgers, loads, quality
from tallywright.sources.books import OperationalStore
from tests.building import DEFAULT_DATE, write_table_file
from tests.running import rows

FIRST = dict(line_id=1, sale_id=1, quantity=4)
SECOND = dict(line_id=2, sale_id=2, quantity=3)
RETURN_DOCUMENT = dict(
    kind="return", id_number="007", item_name="Chair", sale_date=DEFAULT_DATE, units=1
)


@pytest.fixture
def source(spark, business, store):
    """Build a source with an opening stock of 10 chairs, sales of 4 and 3, and 1 returned from the first sale."""
    source_dir = business(
        sale_header=[{}, {}],
        load_entry=[RETURN_DOCUMENT, dict(kind="line_delete", line_id=1)],
    )
    write_table_file(source_dir, "sale_detail", [FIRST, SECOND], file="snapshot")
    ledgers.stock_after_returns(spark, source_dir, store)
    return source_dir


def get_stock_and_return_count(spark, source: str, store: str) -> tuple[int, int]:
    OperationalStore(spark, source, store).commit_deliveries()
    operational_store = OperationalStore(spark, source, store)
    return (
        operational_store.read("product_stock").first().available,
        operational_store.read("sale_return").count(),
    )


@pytest.mark.parametrize(
    ("file", "lines"), [("snapshot", [FIRST, SECOND]), ("late", [FIRST])]
)
def test_return_is_removed_and_restored_with_its_sale_line(
    spark, source, store, file, lines
):
    write_table_file(source, "sale_detail", [SECOND], file="snapshot")
    assert get_stock_and_return_count(spark, source, store) == (7, 0)
    write_table_file(source, "sale_detail", lines, file=file)
    assert get_stock_and_return_count(spark, source, store) == (4, 1)


def test_snapshot_does_not_restore_return_for_line_deleted_by_job(spark, source, store):
    loads.merge_line_corrections(spark, source, store)
    write_table_file(
        source, "sale_detail", [FIRST, SECOND | dict(quantity=5)], file="snapshot"
    )
    assert get_stock_and_return_count(spark, source, store) == (5, 0)
    assert rows(quality.check_ledgers(spark, source, store)) == []
