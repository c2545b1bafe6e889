"""Cash sessions: inflows, outflows and closing balances per till."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from tallywright.defaults import TILL_FLOAT
from tallywright.functions.money import to_money, money_or_zero
from tallywright.operators.joins import join_lookup
from tallywright.operators.ordered import (
    range_partition_rows,
    with_preceding_aggregates,
)
from tallywright.sources.books import OperationalStore
from tallywright.sources.entries import ALREADY_PRESENT, first_failed_rule
from tallywright.sources.tables import Tables

CASH_KINDS = ("cash_open", "cash_close")


def build_cash_sessions(
    entries: DataFrame, till_float: Decimal = TILL_FLOAT
) -> DataFrame:
    """Return one row per opened session, using its first opening and closing entries and ignoring duplicates."""
    open_id_sql, close_id_sql = (
        f"IF(kind = '{kind}', entry_id, NULL)" for kind in CASH_KINDS
    )
    return (
        entries.where(col("kind").isin(*CASH_KINDS) & col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            expr(f"min_by(till, {open_id_sql}) AS till"),
            expr(f"min_by(entry_date, {open_id_sql}) AS open_date"),
            expr(f"min_by(entry_date, {close_id_sql}) AS close_date"),
            coalesce(
                to_money(f"min_by(amount, {open_id_sql})"), to_money(lit(till_float))
            ).alias("opening"),
            expr(f"min_by(user_email, {open_id_sql}) AS opened_by"),
            expr(f"min_by(user_email, {close_id_sql}) AS closed_by"),
        )
        .where("open_date IS NOT NULL")
    )


def with_cash_flows(sessions: DataFrame, movements: DataFrame) -> DataFrame:
    """Add each session's total ``inflow`` and ``outflow``. Any flow other than exactly 'inflow' is an outflow."""
    flows = (
        movements.selectExpr(
            "cash_id", "session_id", "flow = 'inflow' AS comes_in", "amount"
        )
        .distinct()
        .groupBy("session_id")
        .agg(
            expr("sum(IF(comes_in, amount, 0)) AS inflow"),
            expr("sum(IF(comes_in, 0, amount)) AS outflow"),
        )
    )
    joined = sessions.join(flows, "session_id", "left")
    return joined.withColumns(
        {flow: money_or_zero(flow) for flow in ("inflow", "outflow")}
    )


def carry_forward_balances(sessions: DataFrame) -> DataFrame:
    """Set ``opening`` to the balance of the till's previous session, if that session closed the day before.

    Other sessions keep their own ``opening`` and start a new chain. Within a chain, each opening balance is the
    chain's first opening balance plus the cumulative net flow, so sessions need not be processed sequentially.
    """
    partition_cols = ["till"]
    order_cols = ["open_date", "session_id"]
    chained = with_preceding_aggregates(
        range_partition_rows(sessions, partition_cols, order_cols),
        partition_cols,
        order_cols,
        sums={"flow_before": expr("inflow - outflow")},
        maxima={"previous": struct(*order_cols, "close_date")},
    ).withColumn("carried", expr("datediff(open_date, previous.close_date) <=> 1"))
    chain_start = when(
        ~col("carried"),
        struct(*order_cols, to_money("opening - flow_before").alias("base")),
    )
    return (
        with_preceding_aggregates(
            chained, partition_cols, order_cols, maxima={"start": chain_start}
        )
        .withColumn(
            "opening", to_money("IF(carried, start.base + flow_before, opening)")
        )
        .select(*sessions.columns, "carried")
    )


def cash_statement(sessions: DataFrame) -> DataFrame:
    """Add ``computed_balance``, ``closing`` (null while open) and ``status`` to sessions with flow totals."""
    return sessions.withColumn(
        "computed_balance", to_money("opening + inflow - outflow")
    ).selectExpr(
        "*",
        "IF(close_date IS NULL, NULL, computed_balance) AS closing",
        "IF(close_date IS NULL, 'open', 'closed') AS status",
    )


def post_sessions(store: OperationalStore, sessions: DataFrame) -> None:
    """Overwrite 'cash_session' from sessions with flow totals, and quarantine movements that match no session."""
    store.replace("cash_session", cash_statement(sessions))
    unmatched = join_lookup(
        store.read("cash_movement"),
        sessions.select("session_id"),
        "session_id",
        "left_anti",
    )
    store.replace("stray_cash_movements", unmatched.distinct())


def check_cash_entries(entries: DataFrame, history: DataFrame) -> DataFrame:
    """Validate ``entries``, accepting only the first entry per kind and session across ``history``."""
    first_entries = history.groupBy("kind", "session_id").agg(
        F.min("entry_id").alias("first_entry")
    )
    rules = {
        "no session": "session_id IS NOT NULL",
        ALREADY_PRESENT: "entry_id = first_entry",
    }
    return join_lookup(
        entries, first_entries, ["kind", "session_id"], "left"
    ).withColumn("reason", first_failed_rule(rules))


def close_cash_sessions(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    till_float: Decimal = TILL_FLOAT,
) -> DataFrame:
    """Aggregate movements per session, close the sessions that have a closing entry, and return the statement.

    The opening balance is the counted amount, defaulting to ``till_float``. Movements for sessions that were
    never opened are written to 'stray_cash_movements'.
    """
    store = OperationalStore(spark, source_dir, store_dir)
    sessions = build_cash_sessions(store.read("load_entry"), till_float)
    post_sessions(store, with_cash_flows(sessions, store.read("cash_movement")))
    store.commit()
    return store.read("cash_session").drop("opened_by", "closed_by")


def carry_cash_forward(
    spark: SparkSession, source_dir: str, till_float: Decimal = TILL_FLOAT
) -> DataFrame:
    """Return each session's opening and ending balance, carrying till balances forward from day to day.

    Counted balances are ignored: after a gap or an unclosed session, the balance resets to ``till_float``.
    """
    tables = Tables(spark, source_dir)
    sessions = build_cash_sessions(tables.read("load_entry")).withColumn(
        "opening", to_money(lit(till_float))
    )
    return carry_forward_balances(
        with_cash_flows(sessions, tables.read("cash_movement"))
    ).select(
        "session_id",
        "till",
        "open_date",
        "close_date",
        "carried",
        "opening",
        to_money("inflow - outflow").alias("net_flow"),
        to_money("opening + inflow - outflow").alias("balance"),
    )
