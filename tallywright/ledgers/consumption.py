"""Material consumption by production batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, zeroifnull

from tallywright.functions.dates import DateLike, date_literal
from tallywright.functions.money import line_amount, to_money, money_or_zero
from tallywright.ledgers.material_stock import post_movements
from tallywright.operators.joins import join_lookup
from tallywright.operators.ordered import with_sequential_ids
from tallywright.sources.books import OperationalStore
from tallywright.sources.entries import ACCEPTED, first_failed_rule, resolve_master
from tallywright.sources.folder import TableFolder
from tallywright.sources.ids import CONSUMPTION_REFERENCE
from tallywright.sources.tables import Tables

COMPONENT_RULES = {
    "unknown material": "material_id IS NOT NULL",
    "quantity is not above 0": "quantity > 0",
    "unit cost is missing or negative": "unit_cost >= 0",
}


def _read_material_lists(tables: Tables) -> DataFrame:
    return (
        tables.read("production_order")
        .where("size(material_list) > 0")
        .select("order_id", "material_list")
    )


def _validate_components(df: DataFrame, tables: Tables) -> DataFrame:
    components = df.selectExpr(
        "*", "posexplode(material_list) AS (position, element)"
    ).selectExpr(
        "* EXCEPT (material_list, position, element)",
        "position + 1 AS line_no",
        "element.*",
    )
    resolved = resolve_master(components, "material_name", tables, "material")
    return resolved.withColumn("reason", first_failed_rule(COMPONENT_RULES))


def get_batch_components(batches: DataFrame, tables: Tables) -> DataFrame:
    """Explode each batch's material list into one row per component, with a rejection ``reason`` if invalid."""
    return _validate_components(
        join_lookup(batches, _read_material_lists(tables), "order_id"), tables
    )


def compute_consumption(batches: DataFrame, tables: Tables) -> DataFrame:
    """Return one costed row per batch and valid component. Material list quantities are per batch, not per unit."""
    return (
        get_batch_components(
            batches.select("batch_id", "order_id", "batch_date"), tables
        )
        .where(ACCEPTED)
        .select(
            "batch_id",
            "line_no",
            "order_id",
            "material_id",
            "quantity",
            "unit_cost",
            line_amount("quantity", "unit_cost").alias("total_cost"),
            "batch_date",
        )
    )


def expand_consumption(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute and store each batch's consumption from its order's material list, without posting it.

    Components with an unknown material or an invalid quantity or cost go to 'rejected_materials' with the reason.
    """
    tables = Tables(spark, source_dir)
    folder = TableFolder(spark, store_dir, "ledgers")
    outputs = {
        "consumption": compute_consumption(
            tables.read("production_batch"), tables
        ).drop("batch_date"),
        "rejected_materials": _validate_components(
            _read_material_lists(tables), tables
        ).where(f"NOT {ACCEPTED}"),
    }
    return folder.replace_all(outputs)["consumption"]


def post_pending_consumption(
    store: OperationalStore, posting_date: DateLike | None = None
) -> DataFrame:
    """Record and return the consumption of unposted batches, with an 'out' movement for each row."""
    batches = store.read("production_batch")
    if store.holds("consumption"):
        batches = batches.join(
            store.read("consumption").select("batch_id").distinct(),
            "batch_id",
            "left_anti",
        )
    return consume_materials(store, batches, posting_date)


def consume_materials(
    store: OperationalStore, batches: DataFrame, posting_date: DateLike | None = None
) -> DataFrame:
    """Record and return the consumption of ``batches``, reducing stock with an 'out' movement for each row."""
    max_movement_id, max_consumption_id = store.greatest(
        "material_movement", "movement_id", CONSUMPTION_REFERENCE
    )
    consumption = with_sequential_ids(
        compute_consumption(batches, store),
        "consumption_id",
        ["batch_id", "line_no"],
        after=max_consumption_id,
    )
    movements = consumption.selectExpr(
        f"consumption_id + {max_movement_id - max_consumption_id} AS movement_id",
        "batch_date AS movement_date",
        "material_id",
        "'out' AS movement_type",
        "quantity",
        "unit_cost AS unit_price",
        "total_cost AS total_value",
        "consumption_id AS ref_id",
        "'consumption' AS ref_table",
    )
    if posting_date:
        movements = movements.withColumn("movement_date", date_literal(posting_date))
    store.append("consumption", consumption)
    post_movements(store, movements)
    return consumption


def post_consumption(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    posting_date: DateLike | None = None,
) -> DataFrame:
    """Post all pending batch consumption and return its effect on each material's stock.

    Movements are dated ``posting_date``, defaulting to the batch date. Each batch is posted only once.
    """
    store = OperationalStore(spark, source_dir, store_dir)
    consumption = post_pending_consumption(store, posting_date)
    store.commit()
    material_totals = consumption.groupBy("material_id").agg(
        expr("count(*) AS movements"),
        expr("sum(quantity) AS used"),
        expr("sum(total_cost) AS worth"),
    )
    return (
        store.read("material_stock")
        .join(material_totals, "material_id", "left")
        .select(
            "material_id",
            to_money("stock + zeroifnull(used)").alias("stock_before"),
            zeroifnull("movements").alias("movements"),
            money_or_zero("used").alias("consumed"),
            money_or_zero("worth").alias("consumed_value"),
            col("stock").alias("stock_after"),
        )
    )
