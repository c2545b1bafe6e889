"""Semantic layer: named measures that can be grouped and filtered by star schema attributes."""

from tallywright.semantic.measures import MEASURES
from tallywright.semantic.model import ATTRIBUTES, Filters
from tallywright.semantic.summary import summarize

__all__ = ["ATTRIBUTES", "MEASURES", "Filters", "summarize"]
