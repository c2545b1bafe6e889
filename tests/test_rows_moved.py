"""Tests that unchanged rows are not shuffled, even when both a table and its changes are too large to broadcast."""

from datetime import date

import pytest

from tallywright import ledgers, loads, quality
from tallywright.ledgers.line_changes import check_corrections
from tallywright.operators.joins import BROADCAST_LIMIT_SETTING, join_lookup
from tallywright.operators.repeats import deduplicate_by_key
from tallywright.plans import snapshots
from tallywright.session import settings, create_small_df
from tallywright.sources.books import OperationalStore
from tallywright.sources.entries import pending_entries
from tallywright.sources.journal import JournalStore
from tallywright.sources.tables import Tables
from tallywright.warehouse import facts, incremental
from tallywright.warehouse.star import REPARTITION_LIMIT_SETTING, StoredStar
from tests.running import (
    LARGE_DATA_CONF,
    measure_max_shuffle_rows,
    get_physical_plan,
    rows,
)

NUM_ROWS = 3000
SHUFFLE_ROW_LIMIT = NUM_ROWS // 4
TWO_STATE_BLOCK_COUNT = 2 * (NUM_ROWS // 8 + 1)
AMENDED_LINES = [dict(quantity=7)] + [{}] * (NUM_ROWS - 2)


@pytest.fixture(autouse=True)
def only_id_sets_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr("tallywright.sources.journal.KEYS_PER_RANGE", NUM_ROWS // 2)
    with settings(
        spark,
        LARGE_DATA_CONF
        | {BROADCAST_LIMIT_SETTING: "200", "spark.sql.shuffle.partitions": "2"},
    ):
        yield


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_id_set_join_matches_regular_join(spark, how):
    boundary_keys = [None, -(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    df = create_small_df(
        spark, [(key,) for key in [*boundary_keys, *range(-200, 400)]], "key long"
    )
    lookup_df = create_small_df(
        spark, [(key,) for key in {*boundary_keys, *range(-100, 300, 3)}], "key long"
    )
    joined_df = join_lookup(df, lookup_df, "key", how)
    assert "Exchange hashpartitioning" not in get_physical_plan(joined_df)
    assert rows(joined_df) == rows(df.join(lookup_df, "key", how))


def test_deduplication_keeps_last_row_for_duplicate_and_null_keys(spark, store):
    input_rows = [
        (1, "old"),
        (None, "old"),
        (500, "only"),
        (1, "new"),
        (None, "new"),
        (2, "only"),
    ]
    create_small_df(spark, input_rows, "key long, note string").coalesce(
        1
    ).write.parquet(store)
    assert rows(deduplicate_by_key(spark.read.parquet(store), "key")) == [
        (None, "new"),
        (1, "new"),
        (2, "only"),
        input_rows[2],
    ]


@pytest.fixture
def corrected_business(business) -> str:
    """Create single-line sales with a pending correction for every 30th line."""
    return business(
        sale_header=[{}] * NUM_ROWS,
        sale_detail=[dict(sale_id=n + 1) for n in range(NUM_ROWS)],
        load_entry=[
            dict(kind="line_update", line_id=n, units=7) for n in range(1, NUM_ROWS, 30)
        ],
    )


def test_table_copy_and_entry_validation_do_not_shuffle_table(
    spark, corrected_business, store
):
    operational_store = OperationalStore(spark, corrected_business, store)
    operational_store.keep_copy("sale_detail")
    assert measure_max_shuffle_rows(spark, operational_store.commit) < SHUFFLE_ROW_LIMIT
    entries_df = pending_entries(operational_store, "line_update")
    reasons = []
    assert (
        measure_max_shuffle_rows(
            spark,
            lambda: reasons.extend(
                rows(check_corrections(operational_store, entries_df), "reason")
            ),
        )
        < SHUFFLE_ROW_LIMIT
    )
    assert reasons == [(None,)] * (NUM_ROWS // 30)


def test_snapshot_ingestion_does_not_shuffle_unchanged_rows(spark, business, store):
    operational_store = OperationalStore(
        spark, business("first", sale_detail=[{}] * NUM_ROWS), store
    )
    operational_store.keep_copy("sale_detail")
    operational_store.commit()
    source = business("second", sale_detail=AMENDED_LINES)
    assert (
        measure_max_shuffle_rows(
            spark, lambda: quality.check_deliveries(spark, source, store)
        )
        <= TWO_STATE_BLOCK_COUNT
    )
    source_df = Tables(spark, source).read("sale_detail")
    assert rows(
        OperationalStore(spark, source, store).read("sale_detail"), *source_df.columns
    ) == rows(source_df)


def test_sales_fact_months_are_rebuilt_without_intermediate_materialization(
    spark, business, store, monkeypatch
):
    months = [date(2026, month, 1) for month in (1, 2, 3)]
    headers = [dict(sale_date=month) for month in months]
    star = StoredStar(spark, store)
    old_source = business(
        "first",
        sale_header=headers,
        sale_detail=[dict(sale_id=n, quantity=1) for n in (1, 2, 3)],
    )
    new_source = business(
        "second", sale_header=headers, sale_detail=[dict(sale_id=1, quantity=7)]
    )
    star.replace("fact_sales", facts.sales(Tables(spark, old_source)))
    monkeypatch.setattr(
        incremental,
        "cut_lineage",
        lambda _: pytest.fail("The months were stored twice."),
    )
    incremental.rebuild_sales_months(star, Tables(spark, new_source), months[:2])
    assert rows(star.mart("fact_sales"), "month_start", "quantity") == [
        (months[0], 7),
        (months[2], 1),
    ]


def test_large_fact_is_partitioned_by_month_without_extra_shuffle(
    spark, business, store
):
    source = business(
        expense=[dict(expense_date=date(2026, n % 3 + 1, 5)) for n in range(NUM_ROWS)]
    )
    fact_df = facts.expenses(Tables(spark, source))
    star = StoredStar(spark, store)
    with settings(spark, {REPARTITION_LIMIT_SETTING: "1000"}):
        assert (
            measure_max_shuffle_rows(
                spark, lambda: star.replace("fact_expenses", fact_df)
            )
            == 0
        )
    assert rows(star.mart("fact_expenses")) == rows(fact_df)
    assert star.folder.partitions("fact_expenses", facts.PARTITION_COLUMN, "*") == [
        "2026-01-01",
        "2026-02-01",
        "2026-03-01",
    ]


def test_merging_corrections_does_not_shuffle_unchanged_lines(
    spark, corrected_business, store
):
    assert (
        measure_max_shuffle_rows(
            spark,
            lambda: loads.merge_line_corrections(spark, corrected_business, store),
        )
        < SHUFFLE_ROW_LIMIT
    )
    lines_df = OperationalStore(spark, corrected_business, store).read("sale_detail")
    assert lines_df.count() == NUM_ROWS
    assert rows(lines_df.where("corrected"), "line_id", "quantity") == [
        (n, 7) for n in range(1, NUM_ROWS, 30)
    ]


def test_snapshot_diff_does_not_shuffle_unchanged_rows(spark, business, store):
    journal = JournalStore(spark, store, "snapshot_sync")
    captured_changes = []

    def capture_changes(name: str, lines: list[dict]) -> None:
        captured_changes.append(
            snapshots._capture_table_changes(
                journal, Tables(spark, business(name, sale_detail=lines)), "sale_detail"
            )
        )

    assert (
        measure_max_shuffle_rows(
            spark, lambda: capture_changes("first", [{}] * NUM_ROWS)
        )
        < SHUFFLE_ROW_LIMIT
    )
    assert (
        measure_max_shuffle_rows(
            spark, lambda: capture_changes("second", AMENDED_LINES)
        )
        <= TWO_STATE_BLOCK_COUNT
    )
    assert rows(captured_changes[1]) == [(1,), (NUM_ROWS,)]
    with pytest.raises(Exception, match="several rows with the id 5"):
        capture_changes("third", [*AMENDED_LINES, dict(line_id=5), dict(line_id=5)])


def test_matching_returns_does_not_shuffle_unrelated_sale_lines(spark, business, store):
    sale_date = date(2026, 1, 9)
    source = business(
        product=[dict(product_name="Desk")],
        sale_header=[dict(sale_date=date(2026, 1, 8)), dict(sale_date=sale_date)],
        sale_detail=[dict(sale_id=1)] * NUM_ROWS + [dict(sale_id=2)],
        load_entry=[
            dict(
                kind="return",
                id_number="007",
                item_name="Desk",
                sale_date=sale_date,
                units=1,
            )
        ],
    )
    assert (
        measure_max_shuffle_rows(
            spark, lambda: ledgers.match_returns(spark, source, store)
        )
        < SHUFFLE_ROW_LIMIT
    )
    assert rows(
        OperationalStore(spark, source, store).read("sale_return"), "sale_id", "line_id"
    ) == [(2, NUM_ROWS + 1)]
