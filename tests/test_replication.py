import pyarrow.parquet as pq
import pytest

from tallywright.replication import replicate_incremental_dedup
from tallywright.sources.journal import JournalStore
from tests.building import write_table_file
from tests.comparing import assert_matches_sql_definition
from tests.running import list_data_files, rows, stopping_at_commit


def test_sync_resumes_after_interruption(spark, awkward, store):
    with stopping_at_commit(2):
        replicate_incremental_dedup(spark, awkward, store, runs=3)
    assert JournalStore(spark, store, "customer_feed_sync").progress["position"]
    assert_matches_sql_definition(
        replicate_incremental_dedup(spark, awkward, store),
        replicate_incremental_dedup,
        awkward,
    )


def test_sync_applies_late_arriving_versions_and_rerun_is_noop(spark, business, store):
    def make_version(customer_id: int, change_no: int) -> dict:
        return dict(customer_id=customer_id, change_no=change_no)

    source = business(customer_feed=[make_version(1, 1), make_version(2, 9)])
    replicate_incremental_dedup(spark, source, store)
    write_table_file(source, "customer_feed", [make_version(1, 5), make_version(2, 4)])
    assert rows(
        replicate_incremental_dedup(spark, source, store), "customer_id", "change_no"
    ) == [(1, 5), (2, 9)]
    files_before = list_data_files(store)
    replicate_incremental_dedup(spark, source, store)
    assert list_data_files(store) == files_before


def test_sync_supports_custom_key_and_cursor_columns(spark, business):
    timestamps = [
        "2026-01-01 10:00:00.000001",
        "2026-01-01 10:00:00.000002",
        "2025-01-01 00:00:00",
    ]
    source = business(
        cash_movement=[
            dict(concept=key, moved_at=ts) for key, ts in zip("aab", timestamps)
        ]
    )
    latest_df = replicate_incremental_dedup(
        spark, source, feed="cash_movement", key="concept", cursor="moved_at"
    )
    assert rows(latest_df, "concept", "cash_id") == [("a", 2), ("b", 3)]
