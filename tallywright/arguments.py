"""Helpers for normalizing job arguments."""

from collections.abc import Iterable


def as_list(values: object) -> list:
    """Convert ``values`` to a list. A scalar or string is wrapped in a single-element list."""
    return (
        list(values)
        if isinstance(values, Iterable) and not isinstance(values, str)
        else [values]
    )
