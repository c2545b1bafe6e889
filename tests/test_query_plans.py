"""Tests for physical plan properties that affect job scalability, and for report sort order."""

import inspect
import re
from typing import get_args

import pytest

from tallywright import dashboards, quality, reports
from tallywright.catalog import get_jobs
from tallywright.semantic import summarize
from tallywright.session import settings, create_small_df
from tallywright.sources.books import OperationalStore
from tallywright.sources.tables import Tables
from tallywright.warehouse.facts import join_sale_lines
from tallywright.warehouse.star import LiveStarSchema, StoredStar
from tests.building import MASTER_DATA_ROWS, SHEET
from tests.running import get_physical_plan, rows

READ_ONLY_JOBS = {
    name: job
    for name, job in get_jobs().items()
    if "store_dir" not in inspect.signature(job).parameters
}


@pytest.fixture
def source(spark, samples):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield str(samples / "sf0.001")


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_cross_join_python_udf_or_single_partition_window(
    spark, source, name
):
    plan = get_physical_plan(READ_ONLY_JOBS[name](spark, source))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas|InArrow", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_reports_and_quality_checks_resolve_against_operational_store(spark, source):
    operational_store = OperationalStore(spark, source)
    for name in (*reports.__all__, *quality.__all__):
        if Tables in get_args(get_jobs()[name].__annotations__.get("source")):
            assert get_jobs()[name](spark, operational_store).columns, name


@pytest.mark.parametrize(
    "name",
    ["executive_kpis", "sales_vs_goal", "customer_drilldown", "products_below_reorder"],
)
def test_sale_detail_is_scanned_once_for_all_periods_and_subtotals(spark, source, name):
    assert (
        len(
            find_file_scans(
                get_physical_plan(getattr(dashboards, name)(spark, source)),
                "sale_detail",
            )
        )
        == 1
    )


def test_measure_reads_only_required_tables_and_columns(spark, source):
    plan = get_physical_plan(
        summarize(LiveStarSchema(Tables(spark, source)), ["units_produced"], ["year"])
    )
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<batch_date:date,quantity:int>" in plan


def test_year_filter_is_pushed_down_to_sale_header_scan(spark, source):
    plan = get_physical_plan(
        summarize(
            LiveStarSchema(Tables(spark, source)),
            ["total_sales"],
            where={"year": [2026]},
        )
    )
    (scan,) = find_file_scans(plan, "sale_header")
    assert "GreaterThanOrEqual(sale_date,2026-01-01)" in scan


def test_incremental_join_pushes_sale_id_range_down_to_sale_header_scan(spark, source):
    tables = Tables(spark, source)
    lines_df = create_small_df(
        spark, [(1, 700, 1), (2, 750, 1)], "line_id long, sale_id long, product_id long"
    )
    (scan,) = find_file_scans(
        get_physical_plan(join_sale_lines(lines_df, tables, "left", increment=True)),
        "sale_header",
    )
    assert "GreaterThanOrEqual(sale_id,700), LessThanOrEqual(sale_id,750)" in scan


def test_month_filter_prunes_stored_fact_partitions(spark, source, store):
    marts = StoredStar(spark, store)
    marts.replace(
        "fact_sales", LiveStarSchema(Tables(spark, source)).mart("fact_sales")
    )
    (scan,) = find_file_scans(
        get_physical_plan(
            summarize(marts, ["total_sales"], where={"month_name": ["April"]})
        ),
        "fact_sales",
    )
    assert re.search(r"PartitionFilters: \[[^]]*month_start[^]]*= April", scan)


@pytest.mark.parametrize(
    ("job", "columns", "descending"),
    [
        (reports.sales_by_product, ["revenue"], True),
        (reports.sales_detail_report, ["sale_date", "sale_id"], False),
        (reports.receivables_aging, ["due_date"], False),
        (reports.product_stock_alerts, ["available"], False),
        (reports.batch_profitability, ["batch_date"], True),
        (reports.material_ledger, ["movement_date", "movement_id"], True),
        (dashboards.production_by_product, ["production_cost"], True),
    ],
)
def test_reports_are_sorted_by_expected_columns(
    spark, as_if_large, source, job, columns, descending
):
    sort_keys = [
        [row[column] for column in columns] for row in job(spark, source).collect()
    ]
    assert sort_keys == sorted(sort_keys, reverse=descending)


def test_material_alerts_are_sorted_by_severity_then_name(spark, business):
    stock_by_material = {"Zinc": 1, "Ébano": 1, "felt": 1, "Wax": -1, "Yarn": 0}
    materials = [
        dict(
            master_id=100 + n,
            entity="material",
            entry_name=name,
            stock=stock,
            unit_id=SHEET,
            active=True,
        )
        for n, (name, stock) in enumerate(stock_by_material.items())
    ]
    alerts = reports.material_stock_alerts(
        spark, business(master_entry=MASTER_DATA_ROWS[:SHEET] + materials)
    ).collect()
    assert [(row.name, row.alert) for row in alerts] == [
        ("Yarn", "OUT"),
        ("Wax", "LOW"),
        ("Ébano", "OK"),
        ("felt", "OK"),
        ("Zinc", "OK"),
    ]


def test_latest_movements_match_first_ledger_rows(spark, source, store):
    expected_df = reports.material_ledger(spark, source, store).limit(20)
    assert rows(
        spark.read.parquet(f"{store}/reports/latest_material_movements.parquet")
    ) == rows(expected_df)
