"""Test that receipt allocation matches a sequential FIFO reference implementation."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallywright.catalog import get_sql_definition
from tallywright.ledgers import allocate_receipts, apply_payments
from tallywright.ledgers.allocation import PAGE_ROWS, allocate
from tallywright.session import settings, create_small_df
from tallywright.sources.books import OperationalStore
from tallywright.warehouse import dim_customer
from tests.building import CREDIT
from tests.comparing import run_sql
from tests.running import rows

SCHEMA = "id long, customer_id long, date date, amount decimal(18,2), turn string"


def allocate_sequentially(debts: list[tuple], receipts: list[tuple]) -> list[tuple]:
    balances = {debt[0]: debt[3] for debt in debts}
    allocations = []
    for receipt_id, customer_id, receipt_date, amount, turn in sorted(
        receipts, key=lambda row: (row[4], row[2], row[0])
    ):
        eligible_debts = [
            (issue_date, debt_id)
            for debt_id, debtor_id, issue_date, _, first_turn in debts
            if debtor_id == customer_id
            and balances[debt_id] > 0
            and first_turn <= turn
            and issue_date.replace(day=1) <= receipt_date
        ]
        if eligible_debts:
            _, debt_id = min(eligible_debts)
            applied_amount = min(amount, balances[debt_id])
            balances[debt_id] -= applied_amount
            allocations.append((receipt_id, debt_id, applied_amount, balances[debt_id]))
    return sorted(allocations)


@pytest.mark.parametrize(
    ("page_rows", "turns", "receipt_cents"),
    [
        (PAGE_ROWS, "a", 900),
        (PAGE_ROWS, "abc", 900),
        (14, "a", 900),
        (14, "a", 90_000),
        (12, "ab", 500),
    ],
)
def test_allocate_matches_sequential_reference(
    spark, as_if_large, page_rows, turns, receipt_cents
):
    rng = random.Random(page_rows + receipt_cents)

    def generate_rows(count: int, max_cents: int) -> list[tuple]:
        return [
            (
                row_id,
                rng.choice([1, 1, 1, 1, 2, 2, rng.randrange(3, 12)]),
                date(2025, 11, 1) + timedelta(rng.randrange(0, 120, 10)),
                Decimal(rng.randint(1, max_cents)) / 100,
                rng.choice(turns),
            )
            for row_id in rng.sample(range(-50, 500), count)
        ]

    debts = generate_rows(80, 900)
    receipts = generate_rows(90, receipt_cents)
    result_df = allocate(
        create_small_df(spark, debts, SCHEMA),
        create_small_df(spark, receipts, SCHEMA),
        page_rows,
    )
    assert rows(result_df) == allocate_sequentially(debts, receipts)


@pytest.mark.parametrize("page_rows", [PAGE_ROWS, 1])
def test_allocate_skips_expired_debts(spark, page_rows):
    day, amount = date(2026, 1, 1), Decimal(5)
    debts = [
        (n, 1, day, 2 * amount, "a", last_turn)
        for n, last_turn in enumerate(["a", "a", None, None])
    ]
    receipts = [(n, 1, day, amount, turn) for n, turn in enumerate("ab")]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        input_dfs = create_small_df(
            spark, debts, f"{SCHEMA}, last_turn string"
        ), create_small_df(spark, receipts, SCHEMA)
        assert rows(allocate(*input_dfs, page_rows)) == [(0, 0, 5, 5), (1, 2, 5, 5)]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_allocate_receipts_matches_sequential_reference(
    spark, samples, awkward, tables
):
    source = awkward if tables == "awkward" else str(samples / "sf0.01")
    debts = run_sql(
        f"""SELECT sale_id, customer_id, sale_date, balance, '' AS turn
            FROM ({get_sql_definition(apply_payments)}) JOIN sale_header USING (sale_id)""",
        source,
    )
    receipts = run_sql(
        f"""SELECT entry_id, min(customer_id) AS customer_id, entry_date, amount, '' AS turn
            FROM load_entry LEFT JOIN ({get_sql_definition(dim_customer)}) ON document = id_number
            WHERE kind = 'receipt' AND amount > 0 GROUP BY entry_id, entry_date, amount""",
        source,
    )
    debts, receipts = (
        [tuple(row.values()) for row in table.to_pylist()]
        for table in (debts, receipts)
    )
    allocations = {
        receipt_id: tuple(allocation)
        for receipt_id, *allocation in allocate_sequentially(debts, receipts)
    }
    expected = [
        (entry_id, customer_id, *allocations.get(entry_id, (None, 0, None)))
        for entry_id, customer_id, *_ in sorted(receipts)
    ]
    assert allocations and rows(allocate_receipts(spark, source)) == expected


def test_overpayment_is_discarded_and_receivables_are_updated(spark, business, store):
    source = business(
        sale_header=[dict(sale_type_id=CREDIT, total=100)] * 2,
        load_entry=[
            dict(kind="receipt", id_number="007", amount=150),
            dict(kind="receipt", id_number="007", amount=30),
            dict(kind="receipt", id_number="007", amount=5, entry_date="2026-02-28"),
        ],
    )
    allocate_receipts(spark, source, store)
    assert allocate_receipts(spark, source, store).isEmpty()
    assert rows(apply_payments(spark, source, store), "balance", "status") == [
        (0, "paid"),
        (70, "partial"),
    ]
    assert rows(
        OperationalStore(spark, source, store).read("quarantine"), "entry_id", "reason"
    ) == [(3, "nothing open")]
