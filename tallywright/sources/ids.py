"""Track ID high-water marks and assigned ID ranges, so that loads do not have to scan table history."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

PURCHASE_REFERENCE = "IF(ref_table = 'purchase', ref_id, NULL)"
CONSUMPTION_REFERENCE = "IF(ref_table = 'consumption', ref_id, NULL)"

# For each table that loads append to: its key column first, then any other columns or expressions that need a
# high-water mark. Each maps to the table it references, or None.
ID_COLUMNS = {
    "customer_feed": {"customer_id": "customer_feed", "change_no": None},
    "sale_header": {"sale_id": "sale_header"},
    "sale_detail": {"line_id": "sale_detail", "sale_id": "sale_header"},
    "production_order": {"order_id": "production_order"},
    "production_batch": {
        "batch_id": "production_batch",
        "order_id": "production_order",
    },
    "material_purchase": {"purchase_id": "material_purchase"},
    "material_movement": {
        "movement_id": "material_movement",
        PURCHASE_REFERENCE: "material_purchase",
        CONSUMPTION_REFERENCE: None,
    },
    "expense": {"expense_id": "expense"},
}


class IdRegistry:
    """Tracks high-water marks and assigned ID ranges in ``state``, part of the operational store's progress metadata."""

    def __init__(self, state: dict):
        self._greatest: dict[str, dict[str, int | None]] = state.setdefault(
            "greatest", {}
        )
        self._given: dict[str, list[list[int]]] = state.setdefault("given", {})

    def greatest(
        self, name: str, read_history: Callable[[], DataFrame]
    ) -> dict[str, int | None]:
        """Return the high-water marks of a table's ``ID_COLUMNS``, calling ``read_history`` only on first use."""
        if name not in self._greatest:
            self._greatest[name] = dict(
                zip(
                    ID_COLUMNS[name], read_history().agg(*_max_id_columns(name)).first()
                )
            )
        return self._greatest[name]

    def was_given_out(self, name: str, row_id: Column) -> Column:
        """Return a boolean column that is true if a load assigned ``row_id`` to a row of the table; false for null."""
        range_checks = [
            row_id.between(start, end) for start, end in self._given.get(name, [])
        ]
        return F.greatest(lit(False), *range_checks) if range_checks else lit(False)

    def note_loaded(self, name: str, df: DataFrame) -> None:
        """Record the contiguous ID range of newly loaded rows and update the high-water marks."""
        range_start, *max_ids = df.agg(
            F.min(df.columns[0]), *_max_id_columns(name)
        ).first()
        if range_start is None:
            return
        ranges = self._given.setdefault(name, [])
        if ranges and ranges[-1][1] == range_start - 1:
            range_start = ranges.pop()[0]
        ranges.append([range_start, max_ids[0]])
        self._raise_greatest(name, max_ids)

    def note_delivered(self, name: str, df: DataFrame) -> None:
        """Update the high-water marks from new source rows, so that loads do not reuse their IDs."""
        if name in self._greatest:
            self._raise_greatest(name, df.agg(*_max_id_columns(name)).first())

    def collisions(self, name: str) -> list[Column]:
        """Return one check per ID column that can collide with a load-assigned ID, giving the rejection reason or null.

        The source is unaware of IDs assigned by loads, so the same ID in a source row refers to a different record.
        """
        return [
            when(
                self.was_given_out(table, expr(column)),
                f"uses the id of a loaded {table}",
            )
            for column, table in ID_COLUMNS.get(name, {}).items()
            if table in self._given
        ]

    def _raise_greatest(self, name: str, max_ids: list[int | None]) -> None:
        high_water_marks = self._greatest.get(name, {})
        for column, max_id in zip(high_water_marks, max_ids):
            high_water_marks[column] = max(
                (
                    value
                    for value in (high_water_marks[column], max_id)
                    if value is not None
                ),
                default=None,
            )


def _max_id_columns(name: str) -> list[Column]:
    return [expr(f"max({column})") for column in ID_COLUMNS[name]]
