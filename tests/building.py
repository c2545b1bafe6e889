"""Helpers for writing small operational tables. All names, numbers and addresses in the tests are synthetic."""

import uuid
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallywright.sources.schemas import SOURCE_SCHEMAS

DEFAULT_DATE = "2026-03-10"
RETAIL, CASH, CREDIT, DEPOT, SHEET, RENT, FREIGHT, ANN, SAWMILL, OAK, GLUE = range(
    1, 12
)

MASTER_DATA_ROWS = [
    dict(master_id=RETAIL, entity="customer_type", entry_name="Retail"),
    dict(master_id=CASH, entity="sale_type", entry_name="Cash"),
    dict(master_id=CREDIT, entity="sale_type", entry_name="Credit"),
    dict(master_id=DEPOT, entity="destination", entry_name="Depot"),
    dict(master_id=SHEET, entity="unit", entry_name="Sheet", abbreviation="sh"),
    dict(
        master_id=RENT,
        entity="expense_category",
        entry_name="Rent",
        expense_kind="fixed",
    ),
    dict(
        master_id=FREIGHT,
        entity="expense_category",
        entry_name="Freight",
        expense_kind="variable",
    ),
    dict(
        master_id=ANN,
        entity="user",
        entry_name="Ann",
        email="ann@shop.example",
        active=True,
    ),
    dict(master_id=SAWMILL, entity="supplier", entry_name="Sawmill", active=True),
    dict(
        master_id=OAK,
        entity="material",
        entry_name="Oak",
        unit_id=SHEET,
        stock=10,
        active=True,
    ),
    dict(
        master_id=GLUE,
        entity="material",
        entry_name="Glue",
        unit_id=SHEET,
        min_stock=5,
        active=True,
    ),
]

# Default values for required columns, which tests can override. Ids auto-increment from 1.
ROW_DEFAULTS = {
    "product": dict(
        product_name="Chair",
        standard_cost=6,
        retail_price=10,
        wholesale_price=9,
        active=True,
    ),
    "customer_feed": dict(
        customer_type_id=RETAIL,
        customer_name="Bo",
        credit_limit=0,
        balance=0,
        status="active",
        active=True,
    ),
    "sale_header": dict(
        sale_date=DEFAULT_DATE, customer_id=1, sale_type_id=CASH, total=0
    ),
    "sale_detail": dict(sale_id=1, product_id=1, quantity=1, unit_price=10),
    "production_order": dict(
        order_number="OP-1",
        start_date=DEFAULT_DATE,
        product_id=1,
        ordered_quantity=1,
        produced_quantity=0,
        status="planned",
    ),
    "production_batch": dict(
        order_id=1,
        batch_date=DEFAULT_DATE,
        product_id=1,
        quantity=1,
        material_cost=0,
        labour_cost=0,
        destination_id=DEPOT,
    ),
    "material_purchase": dict(
        purchase_date=DEFAULT_DATE, material_id=OAK, quantity=1, unit_price=1
    ),
    "material_movement": dict(
        movement_date=DEFAULT_DATE, material_id=OAK, movement_type="in", quantity=1
    ),
    "expense": dict(expense_date=DEFAULT_DATE, category_id=RENT, amount=1),
    "cash_movement": dict(
        session_id=1,
        moved_at=f"{DEFAULT_DATE} 12:00",
        flow="inflow",
        concept="Till",
        amount=1,
    ),
    "load_entry": dict(load_period=DEFAULT_DATE[:7], entry_date=DEFAULT_DATE),
    "followup_entry": dict(load_period=DEFAULT_DATE[:7], entry_date=DEFAULT_DATE),
}


def _coerce_value(value, arrow_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if pa.types.is_date(arrow_type):
        return date.fromisoformat(str(value))
    if pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value).replace(tzinfo=timezone.utc)
    if pa.types.is_list(arrow_type):
        return [_coerce_value(element, arrow_type.value_type) for element in value]
    if pa.types.is_struct(arrow_type):
        return {
            field.name: _coerce_value(field_value, field.type)
            for field, field_value in zip(arrow_type, value)
        }
    return value


def write_table_file(
    source_dir: Path | str, table_name: str, rows: list[dict], file: str | None = None
) -> None:
    """Add a Parquet file to a table, or overwrite ``file``. Pass dates and times as ISO strings and structs as tuples."""
    schema = to_arrow_schema(SOURCE_SCHEMAS[table_name])
    records = []
    for row_number, row in enumerate(rows, start=1):
        assert set(row) <= set(
            schema.names
        ), f"{table_name} has no {set(row) - set(schema.names)}"
        full_row = (
            {schema.names[0]: row_number, "change_no": row_number}
            | ROW_DEFAULTS.get(table_name, {})
            | row
        )
        records.append(
            {
                field.name: _coerce_value(full_row.get(field.name), field.type)
                for field in schema
            }
        )
    table_dir = Path(source_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"{file or uuid.uuid4().hex}.parquet",
    )


def write_tables(source_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write every source table, each split across ``files`` files. Omitted tables are written empty."""
    for table_name in SOURCE_SCHEMAS:
        for file_index in range(files):
            write_table_file(
                source_dir, table_name, tables.get(table_name, [])[file_index::files]
            )
    return str(source_dir)
