"""Executor-side logic for receipt allocation.

Each debt is paid by a contiguous range of receipts, which ends once their sum covers its balance. This takes one
binary search per debt over the receipts' cumulative sums, and all per-receipt work is vectorized.
"""

import sys
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALLOCATION_SCHEMA = "receipt_id long, debt_id long, applied long, owed long"


def pay_queues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Allocate receipts to debts. The input must be sorted by customer, day and id."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        customer_ids = batch["customer_id"].to_numpy()
        last_customer_start = int(np.searchsorted(customer_ids, customer_ids[-1]))
        if last_customer_start or (
            buffered and buffered[-1]["customer_id"][-1].as_py() != customer_ids[0]
        ):
            yield from _allocate_customer_receipts(
                pa.Table.from_batches([*buffered, batch[:last_customer_start]])
            )
            buffered = []
        buffered.append(batch[last_customer_start:])
    if buffered:
        yield from _allocate_customer_receipts(pa.Table.from_batches(buffered))


def _allocate_customer_receipts(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Run every allocation round (``turn``) in order. ``table`` must contain all rows for each of its customers."""
    ids = table["id"].to_numpy()
    is_receipt = table["is_receipt"].to_numpy()
    cents = table["cents"].to_numpy().copy()
    customer_key = np.unique(table["customer_id"].to_numpy(), return_inverse=True)[1]
    customer_month_key = (customer_key << 32) + table["month"].to_numpy()
    for round_key in sorted(pc.unique(table["turn"].filter(is_receipt)).to_pylist()):
        is_payable = pc.and_(
            pc.less_equal(table["turn"], round_key),
            pc.greater_equal(table["last_turn"].fill_null(round_key), round_key),
        )
        debt_idx = np.flatnonzero(~is_receipt & is_payable.to_numpy() & (cents > 0))
        receipt_idx = np.flatnonzero(
            is_receipt & pc.equal(table["turn"], round_key).to_numpy()
        )
        prefix_sums = np.append(0, np.cumsum(cents[receipt_idx]))
        starts, stops = _find_receipt_ranges(
            prefix_sums,
            owed=cents[debt_idx],
            earliest=np.searchsorted(
                customer_month_key[receipt_idx], customer_month_key[debt_idx]
            ),
            ends=np.searchsorted(
                customer_key[receipt_idx], customer_key[debt_idx], side="right"
            ),
        )
        matched_debts = np.repeat(np.arange(len(debt_idx)), stops - starts)
        matched_receipts = (
            np.arange(len(matched_debts))
            + (stops - np.cumsum(stops - starts))[matched_debts]
        )
        balance_before = cents[debt_idx][matched_debts] - (
            prefix_sums[matched_receipts] - prefix_sums[starts][matched_debts]
        )
        applied = np.minimum(cents[receipt_idx][matched_receipts], balance_before)
        id_columns = {
            "receipt_id": ids[receipt_idx][matched_receipts],
            "debt_id": ids[debt_idx][matched_debts],
        }
        yield pa.record_batch(
            id_columns | {"applied": applied, "owed": balance_before - applied}
        )
        cents[debt_idx] -= prefix_sums[stops] - prefix_sums[starts]


def _find_receipt_ranges(
    prefix_sums: np.ndarray, owed: np.ndarray, earliest: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each debt's receipts: after the previous range, within [earliest, ends)."""
    stops = np.empty(len(owed), np.int64)
    sums_view = memoryview(prefix_sums)
    cursor = 0
    for i, (amount, min_start, end) in enumerate(
        zip(memoryview(owed), memoryview(earliest), memoryview(ends))
    ):
        cursor = max(cursor, min_start)
        stops[i] = cursor = bisect_left(
            sums_view, sums_view[cursor] + amount, cursor, end
        )
    return np.maximum(np.append(0, stops)[:-1], earliest), stops
