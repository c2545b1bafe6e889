"""Data quality tests, business rule checks and reconciliation."""

from tallywright.quality.deliveries import check_deliveries
from tallywright.quality.ledger_links import check_ledgers
from tallywright.quality.master_data import check_master_data
from tallywright.quality.operational import (
    check_constraints,
    check_relationships,
    check_required_fields,
    check_unique_keys,
)
from tallywright.quality.oversell import check_oversell
from tallywright.quality.postings import reconcile_ledger_postings
from tallywright.quality.reconciliation import mart_builds_match, reconcile_totals
from tallywright.quality.suites import mart_test_suite, staging_test_suite

__all__ = [
    "check_constraints",
    "check_ledgers",
    "check_master_data",
    "check_oversell",
    "check_relationships",
    "check_required_fields",
    "check_unique_keys",
    "mart_builds_match",
    "mart_test_suite",
    "reconcile_ledger_postings",
    "reconcile_totals",
    "staging_test_suite",
]
