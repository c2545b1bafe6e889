"""Data test suites for the staging layer and the marts."""

from pyspark.sql import DataFrame, SparkSession

from tallywright.quality.data_tests import DataTest, build_key_tests, run_suite
from tallywright.sources.schemas import EXPENSE_KINDS, MOVEMENT_TYPES
from tallywright.sources.tables import Tables
from tallywright.warehouse.schemas import MART_SCHEMAS, get_mart_key
from tallywright.warehouse.staging import VIEW_NAMES, staged
from tallywright.warehouse.star import StarSource, open_star_schema

STAGING_TESTS = [
    *(test for view in VIEW_NAMES for test in build_key_tests(view)),
    DataTest("stg_sale_lines", "sale_id", "not_null"),
    DataTest("stg_sale_lines", "product_id", "not_null"),
    DataTest(
        "stg_movements", "movement_type", "accepted_values", accepted=MOVEMENT_TYPES
    ),
]

# User and supplier foreign keys are optional in the fact tables, so they are not tested.
REQUIRED_DIMENSIONS = {
    "fact_sales": ("dim_date", "dim_customer", "dim_product", "dim_sale_type"),
    "fact_production": ("dim_date", "dim_product", "dim_destination"),
    "fact_inventory": ("dim_date", "dim_material"),
    "fact_expenses": ("dim_date", "dim_expense_category"),
}


def _build_foreign_key_tests(fact: str, dimension: str) -> list[DataTest]:
    key = get_mart_key(dimension)
    return [
        DataTest(fact, key, "not_null"),
        DataTest(fact, key, "relationships", parent=dimension),
    ]


MART_TESTS = [
    *(test for mart in MART_SCHEMAS for test in build_key_tests(mart)),
    *build_key_tests("dim_date", "date"),
    *(
        test
        for fact, dims in REQUIRED_DIMENSIONS.items()
        for dim in dims
        for test in _build_foreign_key_tests(fact, dim)
    ),
    DataTest("fact_inventory", "movement_type", "not_null"),
    DataTest(
        "fact_inventory", "movement_type", "accepted_values", accepted=MOVEMENT_TYPES
    ),
    DataTest("fact_expenses", "amount", "not_null"),
    DataTest(
        "dim_expense_category",
        "expense_kind",
        "accepted_values",
        accepted=EXPENSE_KINDS,
    ),
]


def staging_test_suite(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the 27 staging tests and write their failure counts with an overall pass/fail status.

    Customers are tested before deduplication, so a customer with multiple versions in the feed fails 'unique'.
    """
    tables = Tables(spark, source_dir)

    def read_model(view: str) -> DataFrame:
        return (
            tables.read("customer_feed")
            if view == "stg_customers"
            else staged(tables, view)
        )

    return run_suite(spark, "staging", read_model, STAGING_TESTS, store_dir)


def mart_test_suite(
    spark: SparkSession, source: StarSource, store_dir: str | None = None
) -> DataFrame:
    """Run the 54 mart tests and write their failure counts with an overall pass/fail status.

    ``source`` is either a stored star schema or a directory of operational tables to build the marts from.
    """
    return run_suite(
        spark, "mart", open_star_schema(spark, source).mart, MART_TESTS, store_dir
    )
