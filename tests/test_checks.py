"""Test that each data quality check reports exactly the violations injected for it."""

from tallywright import ledgers, quality
from tallywright.sources.books import OperationalStore
from tallywright.warehouse import facts, star
from tests.building import CREDIT, DEFAULT_DATE, OAK, RETAIL, SHEET
from tests.running import rows


def test_unique_keys_reports_duplicates_but_ignores_customer_versions(spark, business):
    source = business(
        customer_feed=[
            dict(customer_id=1, id_number="1"),
            dict(customer_id=1, id_number="1"),
        ],
        expense=[dict(voucher="V"), dict(voucher="V"), dict(voucher="v"), {}, {}],
        cash_movement=[dict(cash_id=4)] * 3,
    )
    assert rows(quality.check_unique_keys(spark, source)) == [
        ("cash_movement", "cash_id", "4", 3),
        ("expense", "voucher", "V", 2),
    ]


def test_relationships_reports_foreign_key_to_wrong_entity(spark, business):
    source = business(
        sale_header=[dict(user_id=OAK)], sale_detail=[{}, dict(sale_id=9)]
    )
    assert rows(quality.check_relationships(spark, source)) == [
        ("sale_detail", "sale_id", 2, 9),
        ("sale_header", "user_id", 1, OAK),
    ]


def test_constraints_reports_sign_length_and_accepted_value_violations(spark, business):
    source = business(
        sale_detail=[dict(unit_price=0), dict(quantity=0, unit_price=-1)],
        expense=[dict(voucher="x" * 50), dict(voucher="x" * 51)],
        material_movement=[dict(movement_type="IN")],
    )
    assert rows(quality.check_constraints(spark, source)) == [
        ("expense", "voucher", 2, "length"),
        ("material_movement", "movement_type", 1, "accepted_values"),
        ("sale_detail", "quantity", 2, "positive"),
        ("sale_detail", "unit_price", 2, "not_negative"),
    ]


def test_required_fields_depend_on_entry_kind(spark, business):
    source = business(
        load_entry=[
            dict(kind="expense", type_name=""),
            dict(kind="sale_delete", sale_id=1),
        ]
    )
    assert rows(quality.check_required_fields(spark, source)) == [
        (1, "amount", "expense", "2026-03")
    ]


def test_master_data_reports_violations_of_every_rule(spark, business):
    def make_master_entry(master_id: int, entity: str, **fields) -> dict:
        return dict(master_id=master_id, entity=entity, entry_name="Same") | fields

    unique_name_entities = ["customer_type", "sale_type", "destination", "unit"]
    duplicates = {
        RETAIL + 10 * n + offset: entity
        for n, entity in enumerate(unique_name_entities)
        for offset in (0, 1)
    }
    master_entries = [
        *[make_master_entry(*duplicate) for duplicate in duplicates.items()],
        make_master_entry(SHEET, "unit", entry_name="same"),
        make_master_entry(50, "expense_category"),
        make_master_entry(51, "expense_category", expense_kind="Fixed"),
        make_master_entry(60, "user"),
        make_master_entry(61, "user", email="", user_role="owner", active=False),
        make_master_entry(62, "user", email="", user_role="admin", active=True),
        make_master_entry(70, "supplier", tax_number="1"),
        make_master_entry(71, "supplier", tax_number="1", active=True),
        make_master_entry(80, "material", preferred_supplier_id=70),
        make_master_entry(
            81,
            "material",
            unit_id=70,
            preferred_supplier_id=SHEET,
            min_stock=0,
            stock=-1,
            active=True,
        ),
    ]
    negative_fields = dict.fromkeys(
        ["standard_cost", "retail_price", "wholesale_price", "available", "reserved"],
        -1,
    )
    source = business(
        master_entry=master_entries,
        product=[dict(retail_price=0), negative_fields],
        customer_feed=[
            dict(status="gone"),
            dict(customer_id=1),
            dict(status="gone", customer_type_id=SHEET),
        ],
    )
    assert set(rows(quality.check_master_data(spark, source))) == {
        *[(entity, n, "entry_name", "unique") for n, entity in duplicates.items()],
        *[("expense_category", n, "entry_name", "unique") for n in (50, 51)],
        *[("material", n, "entry_name", "unique") for n in (80, 81)],
        *[("user", n, "email", "unique") for n in (61, 62)],
        *[("supplier", n, "tax_number", "unique") for n in (70, 71)],
        *[("product", n, "product_name", "unique") for n in (1, 2)],
        *[("product", 2, column, "not_negative") for column in negative_fields],
        *[
            ("user", 60, column, "not_null")
            for column in ("email", "user_role", "active")
        ],
        *[
            ("material", 80, column, "not_null")
            for column in ("unit_id", "min_stock", "stock", "active")
        ],
        ("supplier", 70, "active", "not_null"),
        ("expense_category", 50, "expense_kind", "not_null"),
        ("expense_category", 51, "expense_kind", "accepted_values"),
        ("user", 61, "user_role", "accepted_values"),
        ("customer", 3, "status", "accepted_values"),
        ("customer", 3, "customer_type_id", "relationships"),
        ("material", 81, "unit_id", "relationships"),
        ("material", 81, "preferred_supplier_id", "relationships"),
    }


def test_ledger_check_fails_on_references_to_deleted_sale(spark, business, store):
    source = business(
        sale_header=[dict(sale_id=5, sale_type_id=CREDIT, total=9)],
        sale_detail=[dict(line_id=6, sale_id=5)],
        cash_movement=[
            dict(ref_table="receivable", ref_id=sale_id) for sale_id in (5, 8, None)
        ],
        load_entry=[
            dict(
                kind="return",
                id_number="007",
                item_name="Chair",
                sale_date=DEFAULT_DATE,
                units=1,
            ),
            dict(kind="receipt", id_number="007", amount=1),
        ],
    )
    for job in (
        ledgers.match_returns,
        ledgers.apply_payments,
        ledgers.allocate_receipts,
    ):
        job(spark, source, store)
    operational_store = OperationalStore(spark, source, store)
    for name in ("sale_header", "sale_detail"):
        operational_store.revise(name, operational_store.read(name))
    operational_store.commit()
    assert rows(quality.check_ledgers(spark, source, store)) == [
        ("payment", "ref_id", 2, 8),
        ("payment", "ref_id", 3, None),
        ("receipt", "sale_id", 2, 5),
        ("receivable", "sale_id", 5, 5),
        ("sale_return", "line_id", 1, 6),
        ("sale_return", "sale_id", 1, 5),
    ]
    assert rows(spark.read.parquet(f"{store}/quality/ledger_verdict.parquet")) == [
        ("fail", 6)
    ]


def test_staging_verdict_counts_failed_tests(spark, business, store):
    for movement_type, verdict in (("in", ("pass", 27, 0)), ("IN", ("fail", 27, 1))):
        source = business(
            f"typed-{verdict[0]}", material_movement=[dict(movement_type=movement_type)]
        )
        quality.staging_test_suite(spark, source, store)
        assert rows(spark.read.parquet(f"{store}/quality/staging_verdict.parquet")) == [
            verdict
        ]


def test_reconciliation_detects_missing_sales_fact_rows(spark, business, monkeypatch):
    source = business(sale_header=[dict(total=10)], sale_detail=[{}])
    assert quality.reconcile_totals(spark, source).where("NOT balanced").isEmpty()
    monkeypatch.setitem(
        star.MART_BUILDERS, "fact_sales", lambda tables: facts.sales(tables).limit(0)
    )
    assert rows(
        quality.reconcile_totals(spark, source).where("NOT balanced"), "difference"
    ) == [(10,), (10,)]
