"""Tests that streaming jobs match their batch equivalents regardless of micro-batching, input order or interruptions."""

import random
from pathlib import Path

import pytest

from tallywright import streaming
from tallywright.session import settings
from tallywright.sources.journal import JournalStore
from tallywright.sources.tables import Tables
from tallywright.streaming import change_log
from tallywright.streaming.runner import STATE_PARTITIONS, create_stateful_session
from tallywright.streaming.seen_ids import IDS_PER_RANGE, SeenIds
from tallywright.warehouse.star import LiveStarSchema
from tests.building import CREDIT, MASTER_DATA_ROWS, write_table_file
from tests.comparing import assert_tables_equal
from tests.running import list_data_files, rows, stopping_at_commit

STREAM_SOURCE_TABLES = {
    "stream_customer_sync": ["customer_feed"],
    "stream_product_stock": ["sale_detail", "production_batch"],
    "stream_material_stock": ["material_movement"],
    "stream_cash_totals": ["cash_movement"],
    "stream_receivable_balances": ["cash_movement"],
    "stream_sales_margin": ["sale_detail"],
}


def test_every_sale_line_is_loaded_into_fact_or_quarantined(spark, awkward, store):
    streaming.stream_sales_margin(spark, awkward, store, files_per_batch=1)
    journal = JournalStore(spark, store, "sales_stream")
    tables = Tables(spark, awkward)
    assert_tables_equal(
        journal.read("fact_sales"), LiveStarSchema(tables).mart("fact_sales")
    )
    assert set(rows(journal.read("unmatched_lines"), "reason")) == {
        ("no header",),
        ("unknown product",),
    }
    assert (
        journal.read("fact_sales").count() + journal.read("unmatched_lines").count()
        == 300
    )


def test_payment_is_applied_to_late_arriving_sale(spark, business, store):
    source = business(cash_movement=[dict(ref_table="receivable", ref_id=1, amount=4)])
    assert streaming.stream_receivable_balances(spark, source, store).isEmpty()
    write_table_file(source, "sale_header", [dict(sale_type_id=CREDIT, total=10)])
    assert rows(streaming.stream_receivable_balances(spark, source, store)) == [
        (1, 1, 4, 6, "partial")
    ]


def test_resuming_without_checkpoint_raises(spark, business, store):
    JournalStore(spark, store, "cash_stream").commit(batch_id=3)
    with pytest.raises(FileNotFoundError, match="already counted"):
        streaming.stream_cash_totals(spark, business(), store)


def test_returns_opening_stock_before_first_input_file(spark, tmp_path):
    write_table_file(tmp_path, "master_entry", MASTER_DATA_ROWS)
    with pytest.raises(FileNotFoundError):
        streaming.stream_material_stock(spark, str(tmp_path))
    Path(tmp_path, "material_movement.parquet").mkdir()
    assert rows(streaming.stream_material_stock(spark, str(tmp_path)), "stock") == [
        (0,),
        (10,),
    ]


def test_stateful_session_does_not_modify_shared_session(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        stateful_session = create_stateful_session(spark)
    assert stateful_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    shuffle_partitions = [
        int(session.conf.get("spark.sql.shuffle.partitions"))
        for session in (stateful_session, spark)
    ]
    assert shuffle_partitions == [STATE_PARTITIONS, 8]


def test_micro_batch_writes_only_changed_items(spark, business, store, as_if_large):
    source = business(
        product=[dict(available=9)] * 50,
        sale_detail=[dict(product_id=n) for n in range(1, 51)],
    )
    streaming.stream_product_stock(spark, source, store, state_partitions=2)
    files_before = list_data_files(store)
    write_table_file(
        source, "sale_detail", [dict(line_id=n, product_id=7) for n in (51, 52)]
    )
    stock_df = streaming.stream_product_stock(spark, source, store)
    assert stock_df.count() == 50 and rows(
        stock_df.where("available != 8"), "product_id", "available"
    ) == [(7, 6)]

    written_df = spark.read.schema("product_id long").parquet(
        *[f"{store}/{path}" for path in list_data_files(store) - files_before]
    )
    assert rows(written_df) == [(7,), (7,)]
    assert {path.parent.name for path in Path(store).rglob("*.changelog")} == {"0", "1"}


def test_earlier_events_are_applied_to_late_arriving_product(spark, business, store):
    source = business(sale_detail=[dict(product_id=2, quantity=3)])
    assert rows(streaming.stream_product_stock(spark, source, store), "product_id") == [
        (1,)
    ]
    write_table_file(source, "product", [dict(product_id=2, available=3)])
    assert rows(
        streaming.stream_product_stock(spark, source, store), "product_id", "alert"
    ) == [(1, "OK"), (2, "OUT")]


def test_change_log_is_compacted_when_updates_outgrow_base_table(
    spark, store, monkeypatch
):
    monkeypatch.setattr(change_log, "MIN_RUNS_TO_FOLD", 3)
    journal = JournalStore(spark, store, "log")
    table = change_log.ChangeLog(journal, "values", "id")
    for run in range(5):
        table.update(
            spark.range(run, run + 2, numPartitions=1).selectExpr(
                "id", f"{run} AS value"
            )
        )
        journal.commit()
    assert rows(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)]
    assert len(journal.folders("values")) == 2


def test_deduplicating_old_id_reads_only_matching_id_range_partitions(
    spark, business, store
):
    source = business(
        cash_movement=[
            dict(cash_id=range_index * IDS_PER_RANGE) for range_index in range(10)
        ]
    )
    streaming.stream_cash_totals(spark, source, store)
    batch_keys = [0, 9 * IDS_PER_RANGE + 1]
    seen_ids = SeenIds(JournalStore(spark, store, "cash_stream"), "cash_id")
    input_files = seen_ids.near(
        spark.createDataFrame([(key,) for key in batch_keys], "cash_id long")
    ).inputFiles()
    assert {Path(path).parent.name for path in input_files} == {
        "id_range=0",
        "id_range=9",
    }

    write_table_file(source, "cash_movement", [dict(cash_id=key) for key in batch_keys])
    with stopping_at_commit(1):
        streaming.stream_cash_totals(spark, source, store)
    assert rows(streaming.stream_cash_totals(spark, source, store), "movements") == [
        (11,)
    ]
