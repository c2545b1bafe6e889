"""Declared schemas of the operational tables. The first column of each table is its id column."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
LONG = LongType()
INT = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(10, 2)
QUANTITY = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)
MONEY = DecimalType(18, 2)
UNIT_COST = DecimalType(18, 4)


def table(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns added or their types overridden."""
    return table(**{field.name: field.dataType for field in schema} | columns)


# Accepted values for enum columns. Source data may contain other values.
MOVEMENT_TYPES = ("in", "out", "adjustment")
ORDER_STATUSES = ("planned", "in_progress", "completed", "cancelled")
CASH_FLOWS = ("inflow", "outflow")
EXPENSE_KINDS = ("fixed", "variable")
CUSTOMER_STATUSES = ("active", "inactive", "delinquent")
USER_ROLES = ("admin", "seller", "production", "accountant")

# The master data entities stored in master_entry, mapped to their foreign key column in other tables.
ENTITY_KEYS = {
    "customer_type": "customer_type_id",
    "sale_type": "sale_type_id",
    "destination": "destination_id",
    "unit": "unit_id",
    "expense_category": "category_id",
    "user": "user_id",
    "supplier": "supplier_id",
    "material": "material_id",
}

# The load_entry columns common to all entries, and those populated by each kind of entry.
ENTRY_COLUMNS = ("entry_id", "load_period", "kind", "entry_date", "user_email", "notes")
ENTRY_FIELDS = {
    "customer": ("id_number", "party_name", "type_name", "amount"),
    "sale": ("id_number", "type_name", "doc_lines"),
    "purchase": ("party_name", "item_name", "quantity", "unit_price"),
    "order": ("order_number", "item_name", "units", "status"),
    "order_patch": ("order_number", "units", "status"),
    "batch": (
        "order_number",
        "item_name",
        "type_name",
        "units",
        "amount",
        "labour_cost",
    ),
    "expense": ("type_name", "amount"),
    "receipt": ("id_number", "amount", "type_name"),
    "return": ("id_number", "item_name", "sale_date", "units", "amount"),
    "line_update": ("line_id", "product_id", "units", "unit_price"),
    "line_delete": ("line_id",),
    "sale_delete": ("sale_id",),
    "cash_open": ("session_id", "till", "amount"),
    "cash_close": ("session_id",),
}

MATERIAL_LIST = ArrayType(table(material_name=TEXT, quantity=QUANTITY, unit_cost=PRICE))

# Tables that hold entries waiting to be loaded, rather than business state.
ENTRY_TABLES = ("load_entry", "order_material", "followup_entry")

SOURCE_SCHEMAS = {
    "master_entry": table(
        master_id=ID,
        entity=TEXT,
        entry_name=TEXT,
        abbreviation=TEXT,
        expense_kind=TEXT,
        user_role=TEXT,
        email=TEXT,
        tax_number=TEXT,
        contact=TEXT,
        phone=TEXT,
        address=TEXT,
        unit_id=ID,
        min_stock=QUANTITY,
        stock=QUANTITY,
        preferred_supplier_id=ID,
        active=BOOLEAN,
    ),
    "product": table(
        product_id=ID,
        product_name=TEXT,
        standard_cost=PRICE,
        retail_price=PRICE,
        wholesale_price=PRICE,
        active=BOOLEAN,
        available=INT,
        reserved=INT,
        reorder_point=INT,
        created_at=TIMESTAMP,
    ),
    "customer_feed": table(
        customer_id=ID,
        change_no=LONG,
        customer_type_id=ID,
        id_number=TEXT,
        customer_name=TEXT,
        legal_name=TEXT,
        address=TEXT,
        phone=TEXT,
        email=TEXT,
        credit_limit=AMOUNT,
        balance=AMOUNT,
        status=TEXT,
        active=BOOLEAN,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    "sale_header": table(
        sale_id=ID,
        sale_date=DATE,
        customer_id=ID,
        sale_type_id=ID,
        total=AMOUNT,
        user_id=ID,
        notes=TEXT,
        created_at=TIMESTAMP,
    ),
    "sale_detail": table(
        line_id=ID,
        sale_id=ID,
        product_id=ID,
        quantity=INT,
        unit_price=PRICE,
        subtotal=AMOUNT,
        created_at=TIMESTAMP,
    ),
    "production_order": table(
        order_id=ID,
        order_number=TEXT,
        start_date=DATE,
        planned_end=DATE,
        actual_end=DATE,
        product_id=ID,
        ordered_quantity=INT,
        produced_quantity=INT,
        status=TEXT,
        owner_id=ID,
        est_material_cost=AMOUNT,
        est_labour_cost=AMOUNT,
        material_list=MATERIAL_LIST,
        notes=TEXT,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    "production_batch": table(
        batch_id=ID,
        order_id=ID,
        batch_date=DATE,
        product_id=ID,
        quantity=INT,
        material_cost=AMOUNT,
        labour_cost=AMOUNT,
        total_cost=AMOUNT,
        unit_cost=DecimalType(10, 4),
        destination_id=ID,
        notes=TEXT,
        created_at=TIMESTAMP,
    ),
    "material_purchase": table(
        purchase_id=ID,
        purchase_date=DATE,
        supplier_id=ID,
        material_id=ID,
        quantity=QUANTITY,
        unit_price=PRICE,
        total=AMOUNT,
        invoice_number=TEXT,
        notes=TEXT,
        user_id=ID,
        created_at=TIMESTAMP,
    ),
    "material_movement": table(
        movement_id=ID,
        movement_date=DATE,
        material_id=ID,
        movement_type=TEXT,
        quantity=QUANTITY,
        unit_price=PRICE,
        total_value=AMOUNT,
        ref_id=ID,
        ref_table=TEXT,
        notes=TEXT,
        created_at=TIMESTAMP,
    ),
    "expense": table(
        expense_id=ID,
        expense_date=DATE,
        category_id=ID,
        expense_year=INT,
        expense_month=INT,
        amount=AMOUNT,
        detail=TEXT,
        voucher=TEXT,
        user_id=ID,
        created_at=TIMESTAMP,
    ),
    "cash_movement": table(
        cash_id=ID,
        session_id=ID,
        moved_at=TIMESTAMP,
        flow=TEXT,
        concept=TEXT,
        amount=AMOUNT,
        pay_method=TEXT,
        ref_id=ID,
        ref_table=TEXT,
        user_id=ID,
        created_at=TIMESTAMP,
    ),
    "load_entry": table(
        entry_id=ID,
        load_period=TEXT,
        kind=TEXT,
        entry_date=DATE,
        user_email=TEXT,
        id_number=TEXT,
        party_name=TEXT,
        type_name=TEXT,
        item_name=TEXT,
        order_number=TEXT,
        status=TEXT,
        units=INT,
        quantity=QUANTITY,
        unit_price=PRICE,
        amount=AMOUNT,
        labour_cost=AMOUNT,
        sale_date=DATE,
        sale_id=ID,
        line_id=ID,
        product_id=ID,
        session_id=ID,
        till=TEXT,
        doc_lines=ArrayType(table(product_name=TEXT, quantity=INT, unit_price=PRICE)),
        notes=TEXT,
    ),
    "order_material": table(entry_id=ID, material_list=MATERIAL_LIST),
    "followup_entry": table(
        entry_id=ID,
        load_period=TEXT,
        kind=TEXT,
        entry_date=DATE,
        user_email=TEXT,
        type_name=TEXT,
        item_name=TEXT,
        order_number=TEXT,
        status=TEXT,
        units=INT,
        amount=AMOUNT,
        labour_cost=AMOUNT,
        notes=TEXT,
    ),
}


def get_id_column(name: str) -> str:
    """Return the name of a source table's id column."""
    return SOURCE_SCHEMAS[name][0].name
