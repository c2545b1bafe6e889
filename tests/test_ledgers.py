"""Test the ledger jobs' results and persisted tables using worked examples."""

from datetime import date

from tallywright import ledgers, quality, reports
from tallywright.sources.books import OperationalStore
from tests.building import CREDIT, GLUE, OAK, write_table_file
from tests.running import rows, stopping_at_commit


def payment(amount, sale_id=1, payment_date="2026-03-20") -> dict:
    return dict(
        ref_table="receivable",
        ref_id=sale_id,
        amount=amount,
        moved_at=f"{payment_date} 23:59:59",
    )


def test_receivable_transitions_from_partial_to_paid(spark, business, store):
    source = business(
        sale_header=[dict(sale_type_id=CREDIT, total=365)],
        cash_movement=[payment(150), payment(1, 9)],
    )
    assert rows(ledgers.apply_payments(spark, source, store), "balance", "status") == [
        (215, "partial")
    ]
    write_table_file(
        source,
        "cash_movement",
        [payment(150), payment(1, 9), payment(215), payment(2, None)],
    )
    assert rows(
        ledgers.apply_payments(spark, source, store), "payments", "balance", "status"
    ) == [(2, 0, "paid")]
    assert rows(
        OperationalStore(spark, source, store).read("unmatched_payments"), "cash_id"
    ) == [(2,), (4,)]


def test_stored_receivables_keep_original_payment_terms(spark, business, store):
    sales = [
        dict(sale_type_id=CREDIT, total=5, sale_date=day)
        for day in ("2026-01-31", "2026-02-01")
    ]
    source = business(sale_header=sales)
    ledgers.open_receivables(
        spark, source, store, periods=[("2026-02-01", "2026-02-28")], terms_days=10
    )
    opened_df = ledgers.open_receivables(spark, source, store)
    assert rows(opened_df, "sale_id", "due_date", "opened_in_run") == [
        (1, date(2026, 3, 2), 2),
        (2, date(2026, 2, 11), 1),
    ]
    aging_df = reports.receivables_aging(
        spark, OperationalStore(spark, source, store), as_of="2026-03-02"
    )
    assert rows(aging_df, "sale_id", "alert", "days_late") == [
        (1, "CURRENT", 0),
        (2, "OVERDUE", 19),
    ]


def test_month_ends_have_no_gaps_and_overpayment_does_not_offset_other_receivables(
    spark, business
):
    sales = [
        dict(sale_type_id=CREDIT, total=100, sale_date=day)
        for day in ("2026-01-01", "2026-01-02", "2026-04-30")
    ]
    source = business(
        sale_header=sales,
        cash_movement=[payment(40, 1, "2026-02-28"), payment(500, 2, "2025-12-01")],
    )
    assert rows(reports.receivables_month_end(spark, source)) == [
        (date(2026, 1, 31), 200, 1, 100, 0),
        (date(2026, 2, 28), 0, 1, 60, 60),
        (date(2026, 3, 31), 0, 1, 60, 60),
        (date(2026, 4, 30), 100, 2, 160, 60),
    ]


def test_recompute_sale_totals_is_idempotent(spark, business, store):
    source = business(
        sale_header=[dict(total=7), dict(total=3)],
        sale_detail=[dict(subtotal=4), dict(quantity=2)],
    )
    assert rows(ledgers.recompute_sale_totals(spark, source, store)) == [
        (1, 7, 24, 17, 2),
        (2, 3, 0, -3, 0),
    ]
    assert ledgers.recompute_sale_totals(spark, source, store).isEmpty()


def test_production_batch_is_added_to_stock_exactly_once(spark, business, store):
    source = business(production_batch=[dict(batch_id=5, quantity=3)])
    with stopping_at_commit(1, after=True):
        ledgers.stock_after_production(spark, source, store)
    write_table_file(
        source, "production_batch", [dict(quantity=4), dict(product_id=2, quantity=6)]
    )
    expected = [(1, 7, 17, 0, 5, False), (2, 6, 6, 0, 5, True)]
    assert rows(ledgers.stock_after_production(spark, source, store)) == expected
    assert rows(ledgers.stock_after_production(spark, source, store)) == expected


def test_reassigning_line_to_another_product_updates_stock_of_both(spark, business):
    source = business(
        product=[dict(available=10), dict(available=10, product_name="Table")],
        sale_detail=[dict(quantity=4)],
        load_entry=[
            dict(kind="line_update", line_id=1, product_id=2),
            dict(kind="line_update", line_id=1, units=3),
        ],
    )
    assert rows(ledgers.stock_after_sale_changes(spark, source)) == [
        (1, 0, 4, 4, 10),
        (2, 0, 0, -3, 7),
    ]


def test_return_is_restocked_exactly_once(spark, business, store):
    return_entry = dict(
        kind="return",
        id_number="007",
        item_name="Chair",
        sale_date="2026-03-10",
        units=2,
    )
    entries = [
        return_entry,
        return_entry | dict(units=0),
        return_entry | dict(sale_date="2026-03-11"),
    ]
    source = business(
        sale_header=[{}], sale_detail=[dict(quantity=5)], load_entry=entries
    )
    ledgers.match_returns(spark, source, store)
    assert rows(ledgers.stock_after_returns(spark, source, store)) == [(1, 0, 5, 2, 7)]
    write_table_file(source, "load_entry", [return_entry | dict(entry_id=4)])
    assert rows(ledgers.stock_after_returns(spark, source, store)) == [(1, 0, 5, 4, 9)]
    assert rows(
        OperationalStore(spark, source, store).read("quarantine"), "entry_id", "reason"
    ) == [
        (2, "units are not above 0"),
        (3, "no such sale line"),
    ]


def test_consumption_is_posted_once_per_batch_on_the_given_date(spark, business, store):
    source = business(
        production_order=[
            dict(material_list=[("Oak", 8, 2), ("oak", 1, 1), ("Glue", 0, 1)])
        ],
        production_batch=[dict(quantity=100)],
        material_movement=[dict(material_id=GLUE, ref_table="consumption", ref_id=70)],
    )
    ledgers.post_consumption(spark, source, store)
    write_table_file(source, "production_batch", [dict(batch_id=2)])
    assert (OAK, 2, 1, 8, 16, -6) in rows(
        ledgers.post_consumption(spark, source, store, posting_date="2026-06-30")
    )
    assert (OAK, -6, 0, 0, 0, -6) in rows(
        ledgers.post_consumption(spark, source, store)
    )
    posted_df = (
        OperationalStore(spark, source, store)
        .read("material_movement")
        .where("movement_type = 'out'")
    )
    assert rows(posted_df, "movement_id", "ref_id", "string(movement_date)") == [
        (2, 71, "2026-03-10"),
        (3, 72, "2026-06-30"),
    ]

    ledgers.expand_consumption(spark, source, store)
    assert rows(
        spark.read.parquet(f"{store}/ledgers/rejected_materials.parquet"),
        "line_no",
        "reason",
    ) == [
        (2, "unknown material"),
        (3, "quantity is not above 0"),
    ]


def test_cash_is_carried_forward_only_between_consecutive_sessions(
    spark, business, store
):
    date_ranges = [
        ("2026-01-01", "2026-01-31"),
        ("2026-02-01", "2026-02-27"),
        ("2026-03-01", "2026-03-31"),
    ]
    entries = [
        dict(kind=kind, session_id=session_id, entry_date=day)
        for session_id, date_range in enumerate(date_ranges, start=1)
        for kind, day in zip(("cash_open", "cash_close"), date_range)
    ]
    movements = [
        dict(amount=500),
        dict(amount=3000, flow="INFLOW"),
        dict(session_id=2),
        dict(session_id=9),
    ]
    source = business(load_entry=entries, cash_movement=movements)
    assert rows(
        ledgers.carry_cash_forward(spark, source),
        "session_id",
        "carried",
        "opening",
        "balance",
    ) == [
        (1, False, 2000, -500),
        (2, True, -500, -499),
        (3, False, 2000, 2000),
    ]
    statement_df = ledgers.close_cash_sessions(spark, source, store, till_float=0.1)
    assert rows(statement_df, "session_id", "string(closing)") == [
        (1, "-2499.90"),
        (2, "1.10"),
        (3, "0.10"),
    ]
    assert rows(
        OperationalStore(spark, source, store).read("stray_cash_movements"),
        "session_id",
    ) == [(9,)]


def test_intraday_oversell_is_detected_when_closing_stock_is_not_negative(
    spark, business
):
    lines = [dict(quantity=quantity) for quantity in (12, 1, -5, 4)]
    source = business(
        sale_header=[{}], sale_detail=lines, production_batch=[dict(quantity=2)]
    )
    assert rows(quality.check_oversell(spark, source), "line_id", "stock_after") == [
        (2, -1)
    ]


def test_customer_becomes_active_only_after_paying_off_balance(spark, business):
    source = business(
        customer_feed=[
            dict(balance=balance, status="delinquent") for balance in (50, 50, 0)
        ],
        sale_header=[
            dict(customer_id=customer_id, sale_type_id=CREDIT, total=70)
            for customer_id in (1, 2)
        ],
        cash_movement=[payment(60, sale_id=1), payment(20, sale_id=2)],
    )
    assert rows(ledgers.customer_balances(spark, source)) == [
        (1, 50, 60, 0, "active"),
        (2, 50, 20, 30, "delinquent"),
        (3, 0, 0, 0, "delinquent"),
    ]
