"""Declared schemas of the stored marts. The first column of each mart is its primary key."""

from tallywright.sources.schemas import (
    DATE,
    BOOLEAN,
    ID,
    INT,
    LONG,
    MONEY,
    TEXT,
    UNIT_COST,
    table,
)

_TIME_FIELDS = dict(date=DATE, month_start=DATE)

MART_SCHEMAS = {
    "dim_date": table(
        date_key=INT,
        date=DATE,
        day=INT,
        month=INT,
        month_name=TEXT,
        quarter=INT,
        year=INT,
        weekday=INT,
        weekday_name=TEXT,
        iso_week=INT,
    ),
    "dim_product": table(
        product_id=ID,
        name=TEXT,
        standard_cost=MONEY,
        retail_price=MONEY,
        wholesale_price=MONEY,
        retail_margin=MONEY,
        wholesale_margin=MONEY,
        active=BOOLEAN,
    ),
    "dim_customer": table(
        customer_id=ID,
        document=TEXT,
        name=TEXT,
        legal_name=TEXT,
        customer_type=TEXT,
        address=TEXT,
        phone=TEXT,
        email=TEXT,
        credit_limit=MONEY,
        status=TEXT,
        active=BOOLEAN,
    ),
    "dim_material": table(
        material_id=ID,
        name=TEXT,
        unit_name=TEXT,
        unit_abbreviation=TEXT,
        min_stock=MONEY,
        active=BOOLEAN,
    ),
    "dim_supplier": table(
        supplier_id=ID,
        name=TEXT,
        tax_number=TEXT,
        contact=TEXT,
        phone=TEXT,
        email=TEXT,
        address=TEXT,
        active=BOOLEAN,
    ),
    "dim_user": table(user_id=ID, name=TEXT, email=TEXT, role=TEXT, active=BOOLEAN),
    "dim_expense_category": table(category_id=ID, category=TEXT, expense_kind=TEXT),
    "dim_destination": table(destination_id=ID, destination=TEXT),
    "dim_sale_type": table(sale_type_id=ID, sale_type=TEXT),
    "fact_sales": table(
        sale_line_id=ID,
        date_key=INT,
        customer_id=ID,
        product_id=ID,
        sale_type_id=ID,
        user_id=ID,
        sale_id=ID,
        quantity=LONG,
        unit_price=MONEY,
        subtotal=MONEY,
        standard_cost=MONEY,
        total_cost=MONEY,
        gross_margin=MONEY,
        margin_pct=MONEY,
        **_TIME_FIELDS,
    ),
    "fact_production": table(
        batch_id=ID,
        date_key=INT,
        product_id=ID,
        destination_id=ID,
        user_id=ID,
        order_id=ID,
        order_number=TEXT,
        quantity=LONG,
        material_cost=MONEY,
        labour_cost=MONEY,
        total_cost=MONEY,
        unit_cost=UNIT_COST,
        **_TIME_FIELDS,
    ),
    "fact_inventory": table(
        movement_id=ID,
        date_key=INT,
        material_id=ID,
        supplier_id=ID,
        movement_type=TEXT,
        quantity=MONEY,
        unit_price=MONEY,
        total_value=MONEY,
        ref_id=ID,
        ref_table=TEXT,
        notes=TEXT,
        **_TIME_FIELDS,
    ),
    "fact_expenses": table(
        expense_id=ID,
        date_key=INT,
        category_id=ID,
        user_id=ID,
        year=INT,
        month=INT,
        amount=MONEY,
        detail=TEXT,
        voucher=TEXT,
        **_TIME_FIELDS,
    ),
}


def get_mart_key(mart: str) -> str:
    """Return a mart's primary key column. Facts reference a dimension by a foreign key of the same name."""
    return MART_SCHEMAS[mart][0].name
