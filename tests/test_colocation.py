"""Test that bucketed sales tables match the source without shuffling sale lines or skewing buckets."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tallywright import reports
from tallywright.session import settings
from tallywright.sources.colocated import ColocatedSales
from tallywright.sources.tables import Tables
from tallywright.warehouse import facts
from tests.building import write_table_file
from tests.comparing import assert_tables_equal
from tests.running import list_data_files, get_physical_plan, rows

RESULT_BUILDERS = {
    "fact_sales": lambda spark, tables: facts.sales(tables),
    "sales_by_product": reports.sales_by_product,
    "sales_detail_report": reports.sales_detail_report,
}


@pytest.fixture(scope="module")
def colocated(spark, awkward) -> ColocatedSales:
    return ColocatedSales(spark, awkward, buckets=6)


@pytest.mark.parametrize("name", RESULT_BUILDERS)
def test_bucketed_join_does_not_shuffle_sale_lines(spark, awkward, colocated, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = RESULT_BUILDERS[name](spark, colocated)
        plan = get_physical_plan(result_df)
        assert_tables_equal(
            result_df, RESULT_BUILDERS[name](spark, Tables(spark, awkward))
        )
    assert "SortMergeJoin [sale_id" in plan and plan.count("Bucketed: true") == 2
    # Headers joined to customers are shuffled back to match the bucketing; sale lines are never shuffled.
    assert len(re.findall(r"Exchange hashpartitioning\(sale_id", plan)) <= (
        name == "sales_detail_report"
    )


def test_skewed_sale_is_distributed_across_buckets(spark, business):
    lines = [dict(sale_id=1 if n % 3 == 0 else n) for n in range(1, 3001)]
    tables = ColocatedSales(
        spark, business(sale_header=[{}] * 3000, sale_detail=lines), buckets=16
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        partition_sizes = [
            size
            for size, in rows(
                tables.sold_lines().groupBy(spark_partition_id()).count(), "count"
            )
        ]
    assert (
        sum(partition_sizes) == 3000
        and len(partition_sizes) == 16
        and max(partition_sizes) < 400
    )


def test_bucketed_tables_are_reused_after_catalog_reset_and_refreshed_on_source_change(
    spark, business, store
):
    source = business(sale_header=[{}], sale_detail=[{}])
    ColocatedSales(spark, source, store, buckets=2)
    files_before = list_data_files(store)
    for table in (
        spark.sql("SHOW TABLES IN tallywright_layouts")
        .where("NOT isTemporary")
        .collect()
    ):
        spark.sql(f"DROP TABLE tallywright_layouts.{table.tableName}")
    assert (
        ColocatedSales(spark, source, store).sold_lines().count() == 1
        and list_data_files(store) == files_before
    )
    write_table_file(source, "sale_detail", [dict(line_id=2)])
    assert ColocatedSales(spark, source, store).sold_lines().count() == 2
