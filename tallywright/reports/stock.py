"""Operational reports on stock and production."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collate, desc, expr

from tallywright.functions.money import to_money, money_or_zero
from tallywright.ledgers.finished_stock import get_stock_history
from tallywright.operators.joins import join_lookup
from tallywright.operators.stock import (
    compute_finished_stock,
    compute_material_flows,
    material_stock,
    stock_alert,
)
from tallywright.sources.folder import TableFolder
from tallywright.sources.tables import Tables, open_tables
from tallywright.warehouse.staging import staged


def material_stock_alerts(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Compare each active material's stock with its minimum, sorted by alert (OUT, LOW, OK) and then by name."""
    tables = open_tables(spark, source)
    materials = staged(tables, "stg_materials").where("active")
    stock = material_stock(
        materials, compute_material_flows(tables.read("material_movement"))
    )
    stock = join_lookup(
        stock, tables.members("unit", "abbreviation AS unit"), "unit_id"
    )
    suppliers = tables.members("supplier", "entry_name").toDF(
        "preferred_supplier_id", "preferred_supplier"
    )
    return (
        join_lookup(stock, suppliers, "preferred_supplier_id", "left")
        .withColumn("min_stock", money_or_zero("min_stock"))
        .select(
            "material_id", "name", "stock", "min_stock", "unit", "preferred_supplier"
        )
        .withColumn("alert", stock_alert("stock", "min_stock"))
        .orderBy(
            expr("array_position(array('OUT', 'LOW', 'OK'), alert)"),
            collate("name", "UNICODE"),
        )
    )


def product_stock_alerts(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Compare each active product's finished stock with its reorder point, lowest stock first.

    Products whose stock is not tracked are reported with 0 available.
    """
    tables = open_tables(spark, source)
    return (
        compute_finished_stock(
            tables.read("product").where("active"), get_stock_history(tables)
        )
        .selectExpr(
            "product_id",
            "product_name",
            "zeroifnull(available) AS available",
            "reserved",
            "reorder_point",
        )
        .withColumn("alert", stock_alert("available", "reorder_point"))
        .orderBy("available", "product_id")
    )


def batch_profitability(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Return each batch's actual unit cost and its retail and wholesale margins, newest batch first.

    Margins are computed from the unit cost at its full four decimal places and rounded afterwards.
    """
    tables = open_tables(spark, source)
    prices = tables.read("product").select(
        "product_id", "product_name", "retail_price", "wholesale_price"
    )
    return (
        join_lookup(staged(tables, "stg_batches"), prices, "product_id")
        .select(
            "batch_id",
            "product_name",
            "batch_date",
            "quantity",
            "total_cost",
            to_money("unit_cost").alias("unit_cost"),
            to_money("retail_price - unit_cost").alias("retail_margin"),
            to_money("wholesale_price - unit_cost").alias("wholesale_margin"),
        )
        .orderBy(desc("batch_date"), desc("batch_id"))
    )


def material_ledger(
    spark: SparkSession,
    source: str | Tables,
    store_dir: str | None = None,
    latest: int = 20,
) -> DataFrame:
    """Return all movements with a matching material and unit, sorted by business date descending.

    Also writes the ``latest`` most recent rows to the 'latest_material_movements' table for review after
    a load.
    """
    tables = open_tables(spark, source)
    materials = join_lookup(
        tables.members("material", "entry_name AS material", "unit_id"),
        tables.members("unit", "abbreviation AS unit"),
        "unit_id",
    )
    ledger = (
        join_lookup(tables.read("material_movement"), materials, "material_id")
        .select(
            "movement_id",
            "movement_date",
            "material",
            "movement_type",
            "quantity",
            "unit",
            "unit_price",
            "total_value",
            "ref_table",
            "ref_id",
        )
        .orderBy(desc("movement_date"), desc("movement_id"))
    )
    TableFolder(spark, store_dir, "reports").replace(
        "latest_material_movements", ledger.limit(latest)
    )
    return ledger
