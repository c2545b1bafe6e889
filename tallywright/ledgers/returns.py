"""Sales returns processing. Returns restore stock but never reduce revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, explode, expr, min_by

from tallywright.ledgers.finished_stock import post_stock_events
from tallywright.ledgers.line_changes import get_cancelled_sales
from tallywright.operators.joins import join_lookup, prefilter_by_keys
from tallywright.operators.stock import build_stock_events
from tallywright.operators.versions import last_non_null
from tallywright.session import cut_lineage
from tallywright.sources.books import OperationalStore
from tallywright.sources.entries import (
    ACCEPTED,
    existed_at_load_sql,
    first_failed_rule,
    pending_entries,
    record_outcomes,
)

REQUEST_KEY = ["id_number", "sale_date", "item_name", "load_period"]


def check_returns(
    store: OperationalStore,
    entries: DataFrame,
    corrections: DataFrame | None = None,
    cancellations: DataFrame | None = None,
) -> DataFrame:
    """Validate return requests, matching each to the lowest ``line_id`` for its product, ID number and sale date.

    Sale lines are deduplicated on the join key before they are joined to the requests, which avoids a
    many-to-many join. ``corrections`` and ``cancellations`` are validated but not yet posted; only those
    from a request's own month or earlier apply to it.
    """
    lines = _get_requested_lines(store, entries)
    if corrections is not None:
        lines = _apply_line_corrections(lines, corrections)
    if cancellations is not None:
        lines = join_lookup(
            lines, get_cancelled_sales(cancellations), "sale_id", "left"
        )
        lines = lines.where("cancelled_in IS NULL OR load_period < cancelled_in")
    product_names = store.read("product").selectExpr(
        "product_id", "product_name AS item_name"
    )
    first_lines = (
        join_lookup(lines, product_names, "product_id")
        .groupBy(*REQUEST_KEY)
        .agg(
            *[
                min_by(name, "line_id").alias(name)
                for name in ("sale_id", "line_id", "product_id")
            ]
        )
    )
    rules = {
        "units are not above 0": "units > 0",
        "no such sale line": "line_id IS NOT NULL",
    }
    return cut_lineage(
        join_lookup(entries, first_lines, REQUEST_KEY, "left").withColumn(
            "reason", first_failed_rule(rules)
        )
    )


def _get_requested_lines(store: OperationalStore, entries: DataFrame) -> DataFrame:
    """Return the lines of the sales referenced by return requests, one row per line and request load period."""
    requests = entries.groupBy("id_number", "sale_date").agg(
        collect_set("load_period").alias("periods")
    )
    sales = store.read("sale_header").selectExpr(
        "sale_id", "customer_id", "sale_date", "load_period AS loaded_in"
    )
    # Filter to customers with a request first, so the later lookups do not join the full sales table again.
    requesters = join_lookup(
        store.customers("id_number"),
        requests.select("id_number").distinct(),
        "id_number",
        "left_semi",
    )
    sales = join_lookup(sales, requesters, "customer_id")
    sales = cut_lineage(
        join_lookup(cut_lineage(sales), requests, ["id_number", "sale_date"])
    )
    lines = store.read("sale_detail").select("line_id", "sale_id", "product_id")
    lines = join_lookup(prefilter_by_keys(lines, sales, "sale_id"), sales, "sale_id")
    return lines.withColumn("load_period", explode("periods")).where(
        existed_at_load_sql("loaded_in")
    )


def _apply_line_corrections(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply accepted product changes and deletions to each line as of its ``load_period``."""
    monthly_changes = (
        corrections.where(ACCEPTED)
        .groupBy("line_id", "load_period")
        .agg(
            last_non_null("product_id", "entry_id").alias("moved_to"),
            expr("bool_or(kind = 'line_delete') AS gone"),
        )
    )
    # The collected array is bounded: at most one element per load period.
    history = monthly_changes.groupBy("line_id").agg(
        expr("collect_list((load_period, moved_to, gone)) AS history")
    )
    return (
        join_lookup(lines, history, "line_id", "left", skewed=False)
        .withColumn(
            "history",
            expr("filter(history, month -> month.load_period <= load_period)"),
        )
        .where("exists(history, month -> month.gone) IS NOT TRUE")
        .withColumn(
            "last_move",
            expr("array_max(filter(history, month -> month.moved_to IS NOT NULL))"),
        )
        .withColumn("product_id", coalesce("last_move.moved_to", "product_id"))
    )


def _to_return_records(validated: DataFrame) -> DataFrame:
    return validated.selectExpr(
        "*",
        "entry_date AS return_date",
        "units AS quantity",
        "zeroifnull(amount) AS refund",
    )


def post_returns(store: OperationalStore, validated: DataFrame) -> None:
    """Append the accepted returns, restock their units and record the outcome of every request."""
    returns = _to_return_records(validated.where(ACCEPTED))
    store.append("sale_return", returns)
    post_stock_events(store, build_stock_events(returns, "returned"))
    record_outcomes(store, validated, "return")


def reverse_returns(store: OperationalStore, deleted_lines: DataFrame) -> None:
    """Void the returns of deleted lines. A deletion restocks the whole line, so they would be double-counted."""
    if (
        voided := store.void("sale_return", deleted_lines.select("line_id"))
    ) is not None:
        post_stock_events(
            store,
            build_stock_events(
                voided.withColumn("quantity", -col("quantity")), "returned"
            ),
        )


def match_returns(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match each pending return request to a sale line, store the matches and quarantine the rest.

    Returns every request with a positive number of units, with null IDs if unmatched. Requests are matched
    independently: several may match the same line, regardless of its quantity.
    """
    store = OperationalStore(spark, source_dir, store_dir)
    validated = check_returns(store, pending_entries(store, "return"))
    post_returns(store, validated)
    store.commit()
    return _to_return_records(validated.where("units > 0")).select(
        "entry_id",
        "sale_id",
        "line_id",
        "product_id",
        "return_date",
        "quantity",
        "refund",
    )
