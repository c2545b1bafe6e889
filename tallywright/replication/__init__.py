"""Replicate operational tables for analytics, using snapshots or change data capture (CDC)."""

from tallywright.replication.feeds import replicate_incremental_dedup

__all__ = [
    "replicate_incremental_dedup",
]
