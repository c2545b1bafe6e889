from datetime import date

import pytest

from tallywright import loads, quality, warehouse
from tallywright.quality.data_tests import DataTest, count_failures, build_key_tests
from tallywright.session import create_small_df
from tallywright.sources.tables import Tables
from tallywright.warehouse.schemas import MART_SCHEMAS
from tallywright.warehouse.staging import VIEW_NAMES
from tallywright.warehouse.star import LiveStarSchema, StoredStar
from tests.building import ANN, SAWMILL
from tests.comparing import assert_tables_equal
from tests.running import list_data_files, rows


@pytest.mark.parametrize("name", MART_SCHEMAS)
def test_marts_match_declared_schemas(spark, awkward, name):
    assert (
        LiveStarSchema(Tables(spark, awkward)).mart(name).schema.toNullable()
        == MART_SCHEMAS[name]
    )


def test_staging_views_are_queryable_and_prefer_stored_values(spark, business):
    warehouse.staging_publish(
        spark, business(sale_detail=[dict(quantity=3), dict(quantity=3, subtotal=1)])
    )
    assert len(VIEW_NAMES) == 12 and all(
        spark.catalog.tableExists(view) for view in VIEW_NAMES
    )
    assert rows(spark.sql("SELECT line_id, subtotal FROM stg_sale_lines")) == [
        (1, 30),
        (2, 1),
    ]
    assert "user_id" in spark.table("stg_production_orders").columns
    assert not any("updated_at" in spark.table(view).columns for view in VIEW_NAMES)


def test_dimensions_include_supplier_tax_number_and_user_role(spark, business):
    master_entries = [
        dict(
            master_id=SAWMILL,
            entity="supplier",
            entry_name="Sawmill",
            tax_number="0042",
        ),
        dict(master_id=ANN, entity="user", entry_name="Ann", user_role="seller"),
    ]
    marts = LiveStarSchema(Tables(spark, business(master_entry=master_entries)))
    assert rows(marts.mart("dim_supplier"), "supplier_id", "name", "tax_number") == [
        (SAWMILL, "Sawmill", "0042")
    ]
    assert rows(marts.mart("dim_user"), "user_id", "name", "role") == [
        (ANN, "Ann", "seller")
    ]


def test_fact_inventory_sets_supplier_only_for_movements_matching_a_purchase(
    spark, business
):
    movements = [
        dict(ref_table=table, ref_id=ref_id)
        for table, ref_id in (("purchase", 1), ("consumption", 1), ("purchase", 2))
    ]
    source = business(
        material_purchase=[dict(supplier_id=SAWMILL)], material_movement=movements
    )
    actual = rows(warehouse.fact_inventory(spark, source), "movement_id", "supplier_id")
    assert actual == [(1, SAWMILL), (2, None), (3, None)]


def test_dim_date_uses_iso_weeks_and_numbers_sunday_as_zero(spark, business):
    source = business(
        sale_header=[dict(sale_date="2025-12-29")],
        expense=[dict(expense_date="2026-03-01")],
    )
    assert rows(warehouse.dim_date(spark, source)) == [
        (20251229, date(2025, 12, 29), 29, 12, "December", 4, 2025, 1, "Monday", 1),
        (20260301, date(2026, 3, 1), 1, 3, "March", 1, 2026, 0, "Sunday", 9),
    ]


def test_incremental_refresh_appends_late_lines_once_to_affected_partitions_only(
    spark, business, store
):
    sales = [dict(sale_date="2026-01-05"), dict(sale_date="2026-02-05")]
    initial_lines = [
        dict(sale_id=1, created_at="2026-04-30 23:59:59.999999"),
        dict(sale_id=2),
    ]
    warehouse.fact_sales_incremental_refresh(
        spark, business("before", sale_header=sales, sale_detail=initial_lines), store
    )
    initial_files = list_data_files(f"{store}/marts")

    source = business(
        sale_header=sales,
        sale_detail=[*initial_lines, dict(sale_id=1, created_at="2026-05-01 00:00:00")],
    )
    for expected_new_lines in (1, 0):
        monthly_df = warehouse.fact_sales_incremental_refresh(spark, source, store)
        assert rows(monthly_df, "month", "line_count", "new_lines") == [
            (1, 2, expected_new_lines),
            (2, 1, 0),
        ]
    assert initial_files < list_data_files(f"{store}/marts")
    assert all(
        "month_start=2026-01-01" in path
        for path in list_data_files(f"{store}/marts") - initial_files
    )
    assert_tables_equal(
        StoredStar(spark, store).mart("fact_sales"),
        LiveStarSchema(Tables(spark, source)).mart("fact_sales"),
    )


def test_fact_sales_includes_loaded_sales_after_incremental_refresh_and_rebuild(
    spark, business, store
):
    source = business(
        load_entry=[
            dict(
                kind="sale",
                id_number="007",
                type_name="Cash",
                doc_lines=[("Chair", 2, 7)],
            )
        ]
    )
    assert warehouse.fact_sales(spark, source, store).isEmpty()
    loads.load_sale_documents(spark, source, store)
    assert rows(
        warehouse.fact_sales_incremental_refresh(spark, source, store),
        "new_lines",
        "revenue",
    ) == [(1, 14)]
    assert rows(warehouse.fact_sales(spark, source, store), "subtotal") == [(14,)]


def test_counts_failures_for_each_data_test_type(spark):
    child_rows = [
        (1, 1, "a"),
        (1, 9, "x"),
        (1, 9, "x"),
        (None, None, None),
        (None, 8, "y"),
    ]
    models = {
        "child": create_small_df(
            spark, child_rows, "key long, parent_id int, kind string"
        ),
        "parent": create_small_df(spark, [(1,), (1,), (2,), (None,)], "parent_id long"),
    }
    tests = [
        *build_key_tests("child"),
        DataTest("child", "kind", "accepted_values", accepted=("a",)),
        DataTest("child", "parent_id", "relationships", parent="parent"),
    ]
    assert count_failures(spark, models.__getitem__, tests) == [1, 2, 2, 3]


def test_missing_mart_fails_its_tests_without_aborting_suite(spark, business, store):
    warehouse.dim_product(spark, business(), store)
    results_df = quality.mart_test_suite(spark, StoredStar(spark, store), store)
    assert (
        rows(results_df.where("failures IS NOT NULL"), "model", "failures")
        == [("dim_product", 0)] * 2
    )
    assert rows(spark.read.parquet(f"{store}/quality/mart_verdict.parquet")) == [
        ("fail", 54, 52)
    ]


def test_reconciliation_reports_amounts_missing_from_stored_facts(
    spark, business, store
):
    marts = StoredStar(spark, store)
    marts.rebuild(Tables(spark, business("before", expense=[dict(amount=5)])))
    result_df = quality.reconcile_totals(
        spark, business(expense=[dict(amount=5), dict(amount=2)]), marts
    )
    assert rows(result_df, "subject", "period_key", "difference") == [
        ("expenses", "2026-03", 2),
        ("expenses", "all", 2),
        ("sales", "all", 0),
    ]
