"""Generate a small synthetic business dataset with frequent edge cases and data quality problems.

Values are drawn from small pools, so ties, duplicate names, exact zeros and dangling foreign keys are common.
Keys are skewed: one hot key of each kind gets a third of the rows. The mojibake is intentional.
"""

import random

from tallywright.sources.schemas import ENTRY_FIELDS, SOURCE_SCHEMAS

# Year boundaries, a leap day, consecutive days and days 30 apart, with whole months and a whole year missing.
DAYS = (
    "2022-11-30 2024-01-31 2024-02-29 2024-03-01 2024-12-31 2025-01-01 2025-01-02 2025-01-31 2025-02-01 "
    "2025-02-28 2025-04-30 2025-11-30 2025-12-01 2025-12-29 2026-01-01 2026-01-31 2026-02-01 2026-03-01 "
    "2026-03-30 2026-03-31 2026-04-01 2026-04-30 2026-05-01 2026-05-31"
).split()
# Adds days and months that have no sales.
EXTENDED_DAYS = [*DAYS, "2024-07-04", "2025-03-15", "2025-05-20", "2027-02-03"]
TIMES = ["00:00:00", "02:30:00.000001", "23:59:59.999999"]
PERIODS = ["2026-01", "2026-02", "2026-05"]
TEXTS = [
    "",
    " ",
    "Bo",
    "bo",
    "Bo ",
    "NÃºÃ±ez",
    "MÃ¼ller Ã\x91",
    "Ã",
    "é",
    "a,'b\"\t\n\\",
    "🪑" * 51,
    "x" * 40_000,
]
ID_NUMBERS = [
    "007",
    "07",
    "7",
    "",
    " 7",
    "0042",
    "0043",
    "0044",
    "0045",
    "0046",
    "0047",
    "0048",
]
ORDER_NUMBERS = [
    "OP-2026-001",
    "OP-2026-101",
    "OP-2026-011",
    "op-2026-001",
    "OP-2026-00OP-2026-00",
    "N" * 51,
    "",
]
PRODUCTS = ["Chair", "chair", "Table", "Sillón", "Stool", "Shelf", "Bed", "Desk"]
ENTITIES = {
    "customer_type": ["Retail", "Wholesale", "Retail"],
    "sale_type": ["Credit", "Cash", "credit", "Credit"],
    "destination": ["Depot", "Shop", "Depot", "Credit"],
    "unit": ["Sheet", "Tin"],
    "expense_category": ["Rent", "Freight", "Tools", "Rent"],
    "user": ["Ann", "Cy", "Ann"],
    "supplier": ["Sawmill", "Oak", "Sawmill"],
    "material": ["Oak", "Glue", "Nails", "Oak", "Felt", "Wax"],
}
EMAILS = ["ann@shop.example", "cy@shop.example", "ANN@shop.example"]
AMOUNTS = [100, 50, 25, 10, 100, 50, 200, "0.01", "33.33", "0.05", 0, -10, "99999.99"]
PRICES = [10, 5, "0.05", "0.50", "12.35", 10, 20, 0, -1, "99999999.99"]
UNITS = [1, 2, 3, 1, 5, 7, 10, 8, 0, -1, 4000]
STATUSES = ["planned", "completed", "in_progress", "cancelled", "Completed"]

PRODUCT_IDS = range(1, 12)
CUSTOMER_IDS = range(-1, 14)
ORDER_IDS = range(1, 11)
SALE_IDS = [*range(1, 90), 2**40, 2**40 + 2**23]
MASTER_NAMES = [(entity, name) for entity, names in ENTITIES.items() for name in names]
TYPE_NAMES = {"customer": "customer_type", "sale": "sale_type", "batch": "destination"}


class _RandomDataGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.master_ids = self.sample(range(-3, 60), len(MASTER_NAMES))
        self.line_ids = self.sample(range(1, 400), 300)

    def hot(self, values):
        """Return a skewed choice: the first value a third of the time, otherwise a uniformly random one."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def maybe(self, values, null_rate=0.15):
        return None if self.random() < null_rate else self.hot(values)

    def moment(self):
        return f"{self.choice(DAYS)} {self.choice(TIMES)}"

    def ids_of(self, entity):
        """Return an entity's master ids, plus a random id that likely belongs to another entity."""
        entity_ids = [
            key
            for key, (kind, _) in zip(self.master_ids, MASTER_NAMES)
            if kind == entity
        ]
        return entity_ids + [self.choice(self.master_ids)]

    def elements(self, names, quantities):
        line_items = [
            (self.maybe(names), self.maybe(quantities, 0.05), self.maybe(PRICES, 0.05))
            for _ in range(self.randrange(5))
        ]
        return self.maybe([[self.maybe([item], 0.1) for item in line_items]])

    def with_repeats(self, rows):
        rows_with_duplicates = rows + [self.hot(rows) for _ in range(len(rows) // 2)]
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    master_entries = [
        _make_master_entry(rng, key, *entity_and_name)
        for key, entity_and_name in zip(rng.master_ids, MASTER_NAMES)
    ]
    customer_versions = [
        _make_customer_version(rng, change_no)
        for change_no in rng.sample(range(-5, 200), 40)
    ]
    cash_movements = [_make_cash_movement(rng, key) for key in range(1, 160)]
    return {
        "master_entry": master_entries,
        "customer_feed": rng.with_repeats(customer_versions),
        "cash_movement": rng.with_repeats(cash_movements),
        "load_entry": rng.with_repeats(
            [_make_entry(rng, index) for index in range(750)]
        ),
        "product": [_make_product_row(rng, key) for key in [*PRODUCT_IDS, 12, 13]],
        "sale_header": [_make_sale_row(rng, key) for key in SALE_IDS],
        "sale_detail": [_make_sale_line_row(rng, key) for key in rng.line_ids],
        "production_order": [_order(rng, key) for key in ORDER_IDS],
        "production_batch": [_make_batch_row(rng, key) for key in range(1, 50)],
        "material_purchase": [_make_purchase_row(rng, key) for key in range(1, 25)],
        "material_movement": [_make_movement_row(rng, key) for key in range(1, 60)],
        "expense": [_make_expense_row(rng, key) for key in [*range(-4, 36), 2**45]],
        "followup_entry": rng.with_repeats(
            [_make_followup(rng, index) for index in range(0, 750, 5)]
        ),
        "order_material": [
            dict(
                entry_id=index * 3,
                material_list=rng.elements([*ENTITIES["material"], "Sawmill"], AMOUNTS),
            )
            for index in rng.sample(range(750), 700)
        ],
    }


def _make_followup(rng: _RandomDataGenerator, index: int) -> dict:
    """Build a follow-up entry whose id collides with a load entry's and is unrelated to its load period."""
    entry = _make_entry(
        rng, index, rng.choice(["order_patch", "batch", "batch", "order"])
    )
    entry["load_period"] = rng.choice(PERIODS)
    entry["order_number"] = rng.choice(
        [entry["order_number"], "OP-2026-102", "OP-2026-201", "OP-2026-501"]
    )
    return {name: entry.get(name) for name in SOURCE_SCHEMAS["followup_entry"].names}


def _make_entry(rng: _RandomDataGenerator, index: int, kind: str | None = None) -> dict:
    kind = kind or rng.choice(
        [
            *ENTRY_FIELDS,
            "receipt",
            "cash_open",
            "cash_close",
            "return",
            "line_update",
            "Sale",
        ]
    )
    field_generators = {
        "id_number": lambda: rng.maybe([*ID_NUMBERS, "new-1", "new-2"], 0.08),
        "party_name": lambda: rng.maybe(ENTITIES["supplier"] + ["sawmill"], 0.08),
        "type_name": lambda: rng.maybe(
            ENTITIES[TYPE_NAMES.get(kind, "expense_category")] + ["Oak"], 0.08
        ),
        "item_name": lambda: rng.maybe(
            ENTITIES["material"] if kind == "purchase" else PRODUCTS, 0.08
        ),
        "order_number": lambda: rng.maybe(
            [*ORDER_NUMBERS, "OP-2026-002", "OP-2026-012", "OP-9"], 0.08
        ),
        "status": lambda: rng.maybe(STATUSES, 0.3),
        "units": lambda: rng.maybe(UNITS),
        "quantity": lambda: rng.maybe(AMOUNTS, 0.08),
        "unit_price": lambda: rng.maybe(PRICES),
        "amount": lambda: rng.maybe(AMOUNTS, 0.08),
        "labour_cost": lambda: rng.maybe(AMOUNTS, 0.08),
        "sale_date": lambda: rng.maybe(DAYS, 0.08),
        "sale_id": lambda: rng.maybe(
            [*rng.sample(SALE_IDS, 30), 90, 91, SALE_IDS[-1] + 2, SALE_IDS[-1] + 9]
        ),
        "line_id": lambda: rng.maybe([*rng.line_ids[:25], *range(399, 410)]),
        "product_id": lambda: rng.maybe([*PRODUCT_IDS, 99], 0.4),
        "session_id": lambda: rng.maybe(range(1, 40), 0.05),
        "till": lambda: rng.maybe(["T1", "t1"], 0.3),
        "doc_lines": lambda: rng.elements([*PRODUCTS, "Sofa"], UNITS),
    }
    return dict(
        entry_id=index * 3,
        load_period=PERIODS[index // 250],
        kind=kind,
        entry_date=rng.choice(DAYS),
        **{name: field_generators[name]() for name in ENTRY_FIELDS.get(kind, ())},
        user_email=rng.maybe(EMAILS),
        notes=rng.maybe(TEXTS[:-1]),
    )


def _make_master_entry(
    rng: _RandomDataGenerator, master_id: int, entity: str, entry_name: str
) -> dict:
    return dict(
        master_id=master_id,
        entity=entity,
        entry_name=entry_name,
        abbreviation=rng.maybe(["sh", "tn"]),
        expense_kind=rng.maybe(["fixed", "variable", "variable", "Fixed"]),
        email=rng.maybe(EMAILS),
        unit_id=rng.maybe(rng.ids_of("unit")),
        min_stock=rng.maybe([100, 0, -5, 25]),
        stock=rng.maybe([0, 100, -50]),
        preferred_supplier_id=rng.maybe(rng.ids_of("supplier")),
        active=rng.maybe([True, True, False]),
    )


def _make_customer_version(rng: _RandomDataGenerator, change_no: int) -> dict:
    return dict(
        change_no=change_no,
        customer_id=rng.hot(CUSTOMER_IDS),
        customer_type_id=rng.hot(rng.ids_of("customer_type")),
        id_number=rng.maybe(ID_NUMBERS),
        customer_name=rng.choice(TEXTS),
        legal_name=rng.maybe(TEXTS),
        address=rng.maybe(TEXTS),
        credit_limit=rng.choice(AMOUNTS),
        balance=rng.choice(AMOUNTS),
        status=rng.choice(["active", "inactive", "delinquent"]),
        updated_at=rng.maybe([rng.moment()]),
    )


def _make_cash_movement(rng: _RandomDataGenerator, cash_id: int) -> dict:
    return dict(
        cash_id=cash_id,
        session_id=rng.hot([*range(1, 45), 2**30]),
        moved_at=rng.moment(),
        flow=rng.hot(["inflow", "outflow", "INFLOW"]),
        concept=rng.choice([*TEXTS, "🪑" * 200]),
        amount=rng.choice(AMOUNTS),
        ref_id=rng.maybe([*SALE_IDS, 90]),
        ref_table=rng.maybe(["receivable", "sale", "Receivable"]),
    )


def _make_product_row(rng: _RandomDataGenerator, product_id: int) -> dict:
    return dict(
        product_id=product_id,
        product_name=rng.hot(PRODUCTS),
        standard_cost=rng.choice(PRICES),
        retail_price=rng.choice(PRICES),
        wholesale_price=rng.choice(PRICES),
        active=rng.hot([True, False]),
        available=rng.maybe([10, 0, 5, -2, 9000], 0.3),
        reserved=rng.maybe([0, 3], 0.3),
        reorder_point=rng.maybe([10, 0], 0.3),
    )


def _make_sale_row(rng: _RandomDataGenerator, sale_id: int) -> dict:
    return dict(
        sale_id=sale_id,
        sale_date=rng.hot(DAYS),
        customer_id=rng.hot([*CUSTOMER_IDS, 99]),
        sale_type_id=rng.hot(rng.ids_of("sale_type")),
        total=rng.choice(AMOUNTS),
        user_id=rng.maybe(rng.ids_of("user")),
        notes=rng.maybe(TEXTS),
    )


def _make_sale_line_row(rng: _RandomDataGenerator, line_id: int) -> dict:
    return dict(
        line_id=line_id,
        sale_id=rng.hot([*SALE_IDS, 90, 91]),
        product_id=rng.hot([*PRODUCT_IDS, 99]),
        quantity=rng.choice(UNITS),
        unit_price=rng.choice(PRICES),
        subtotal=rng.maybe(AMOUNTS, 0.3),
        created_at=rng.maybe([rng.moment()]),
    )


def _order(rng: _RandomDataGenerator, order_id: int) -> dict:
    return dict(
        order_id=order_id,
        order_number=rng.choice(ORDER_NUMBERS),
        start_date=rng.choice(DAYS),
        actual_end=rng.maybe(DAYS),
        product_id=rng.choice([*PRODUCT_IDS, 99]),
        ordered_quantity=rng.choice(UNITS),
        status=rng.choice(STATUSES),
        owner_id=rng.maybe(rng.ids_of("user")),
        material_list=rng.elements([*ENTITIES["material"], "Sawmill"], AMOUNTS),
        updated_at=rng.maybe([rng.moment()]),
    )


def _make_batch_row(rng: _RandomDataGenerator, batch_id: int) -> dict:
    return dict(
        batch_id=batch_id,
        order_id=rng.hot([*ORDER_IDS, 11]),
        batch_date=rng.choice(EXTENDED_DAYS),
        product_id=rng.hot([*PRODUCT_IDS[:8], 12, 98, 99]),
        quantity=rng.choice(UNITS),
        material_cost=rng.choice([*AMOUNTS, "9999999999.99"]),
        labour_cost=rng.choice(AMOUNTS),
        total_cost=rng.maybe(AMOUNTS, 0.5),
        unit_cost=rng.maybe(["9.9950", "0.0049", "10.0050"], 0.5),
        destination_id=rng.hot(rng.ids_of("destination")),
    )


def _make_purchase_row(rng: _RandomDataGenerator, purchase_id: int) -> dict:
    return dict(
        purchase_id=purchase_id,
        supplier_id=rng.maybe(rng.ids_of("supplier")),
        material_id=rng.hot(rng.ids_of("material")),
        quantity=rng.choice(AMOUNTS),
        unit_price=rng.choice(PRICES),
        total=rng.maybe(AMOUNTS, 0.5),
        invoice_number=rng.maybe(TEXTS),
        user_id=rng.maybe(rng.ids_of("user")),
    )


def _make_movement_row(rng: _RandomDataGenerator, movement_id: int) -> dict:
    return dict(
        movement_id=movement_id,
        movement_date=rng.choice(EXTENDED_DAYS),
        material_id=rng.hot(rng.ids_of("material")[1:]),
        movement_type=rng.choice(["in", "out", "in", "out", "adjustment", "IN", "in "]),
        quantity=rng.choice(AMOUNTS),
        unit_price=rng.maybe(PRICES),
        total_value=rng.maybe(AMOUNTS, 0.4),
        ref_id=rng.maybe(range(1, 28)),
        ref_table=rng.maybe(["purchase", "consumption", "Purchase"]),
        notes=rng.maybe(TEXTS),
    )


def _make_expense_row(rng: _RandomDataGenerator, expense_id: int) -> dict:
    return dict(
        expense_id=expense_id,
        expense_date=rng.choice(EXTENDED_DAYS),
        category_id=rng.hot(rng.ids_of("expense_category")),
        expense_year=rng.maybe([2025, 2026, 0], 0.6),
        expense_month=rng.maybe([1, 3, 13], 0.6),
        amount=rng.choice(AMOUNTS),
        detail=rng.maybe(TEXTS),
        voucher=rng.maybe(TEXTS),
        user_id=rng.maybe(rng.ids_of("user")),
        created_at=rng.maybe([rng.moment()]),
    )
