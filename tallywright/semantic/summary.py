"""Combine measures from multiple fact tables into one summary (drill-across)."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallywright.operators.joins import union_all
from tallywright.semantic.levels import (
    GroupingSets,
    expand_grouping_sets,
    nullify_rolled_up_attributes,
    restrict_levels,
)
from tallywright.semantic.measures import MEASURES, Formula, MemberSum, Total
from tallywright.semantic.model import ATTRIBUTES, AXES, Filters, applies_to_mart
from tallywright.semantic.totals import Question, aggregate
from tallywright.warehouse.star import Star


class _PartialSummary(NamedTuple):
    """A subset of a summary's columns, aggregated by level and ``keys``.

    Fact and calendar aggregates determine which cells exist (``makes_cells``). Aggregates over other
    dimensions, such as a mean list price, only add columns to those cells.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    makes_cells: bool = True


def summarize(
    star: Star,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Filters | None = None,
    subtotals: Sequence[Sequence[str]] = (),
    always: DataFrame | None = None,
) -> DataFrame:
    """Compute measures, grouped and filtered by attributes.

    ``measures`` lists names from ``MEASURES``, optionally aliased, e.g. 'total_sales as revenue'. Each fact
    table is aggregated separately by the attributes that apply to it, and its values are repeated across the
    other attributes. A cell (output row) is included if it is a row of ``always``, or if a fact table that
    supports every attribute in ``by`` has rows for it in the current period or a comparison period.

    ``subtotals`` lists subsets of ``by``. If given, the result has a ``level`` column that is 0 for rows
    grouped by all of ``by`` and 1, 2, ... for each subtotal in order.
    """
    measures_by_alias = {
        measure.split(" as ")[-1]: measure.split(" as ")[0] for measure in measures
    }
    where = {
        name: values for name, values in (where or {}).items() if values is not None
    }
    _require_known(measures_by_alias.values(), MEASURES, "measures")
    _require_known(by, {*ATTRIBUTES, *AXES}, "attributes to group by")
    _require_known(where, ATTRIBUTES, "attributes to filter by")
    _require_known(
        [name for level in subtotals for name in level], by, "attributes of subtotals"
    )

    cells = _compute_cells(
        star, measures_by_alias.values(), [by, *subtotals], where, always
    )
    measure_columns = [
        _measure_column(measure).alias(alias)
        for alias, measure in measures_by_alias.items()
    ]
    return cells.select(*(["level"] if subtotals else []), *by, *measure_columns)


def _require_known(
    names: Iterable[str], valid_names: Iterable[str], label: str
) -> None:
    if unknown := set(names) - set(valid_names):
        raise ValueError(
            f"Unknown {label}: {sorted(unknown)}. Choose from {sorted(valid_names)}."
        )


def _measure_column(name: str) -> Column:
    measure = MEASURES[name]
    return (
        measure.compute(*map(_measure_column, measure.inputs))
        if isinstance(measure, Formula)
        else col(name)
    )


def _get_required_aggregates(
    measure_names: Iterable[str],
) -> dict[str, Total | MemberSum]:
    aggregates = {}
    for name in measure_names:
        measure = MEASURES[name]
        aggregates |= (
            _get_required_aggregates(measure.inputs)
            if isinstance(measure, Formula)
            else {name: measure}
        )
    return aggregates


def _get_applicable_attributes(
    total: Total, attributes: Iterable[str]
) -> tuple[str, ...]:
    """Return the subset of ``attributes`` that ``total`` can be grouped or filtered by."""
    overridden = {*total.ignores, *(total.only or ())[:1]}
    return tuple(
        name
        for name in attributes
        if name == total.axis
        or (applies_to_mart(name, total.mart) and name not in overridden)
    )


def _build_partial_summaries(
    star: Star, measure_names: Iterable[str], levels: GroupingSets, where: Filters
) -> list[_PartialSummary]:
    """Build the aggregates required by the given measures, using as few scans as possible."""
    partials, totals_by_scan = [], {}
    for name, measure in _get_required_aggregates(measure_names).items():
        if isinstance(measure, MemberSum):
            partials.append(_sum_over_members(star, name, measure, levels, where))
        elif measure.axis and measure.axis not in levels[0]:
            raise ValueError(f"{name} must be grouped by {measure.axis}.")
        else:
            totals_by_scan.setdefault(
                (
                    measure.mart,
                    _get_applicable_attributes(measure, levels[0]),
                    _get_applicable_attributes(measure, where),
                ),
                {},
            )[name] = measure
    for (mart, keys, filter_attributes), totals in totals_by_scan.items():
        query = Question(
            mart,
            totals,
            restrict_levels(levels, keys),
            {name: where[name] for name in filter_attributes},
        )
        partials.append(
            _PartialSummary(
                aggregate(star, query), keys, makes_cells=applies_to_mart("date", mart)
            )
        )
    return partials


def _compute_cells(
    star: Star,
    measure_names: Iterable[str],
    levels: GroupingSets,
    where: Filters,
    always: DataFrame | None = None,
) -> DataFrame:
    """Return one row per level and cell, with a column for each aggregate required by the given measures."""
    by = tuple(levels[0])
    partials = _build_partial_summaries(star, measure_names, levels, where)
    has_facts = any(partial.makes_cells for partial in partials)

    def is_base(partial: _PartialSummary) -> bool:
        return partial.keys == by and (partial.makes_cells or not has_facts)

    base_dfs = [partial.rows for partial in partials if is_base(partial)]
    if always is not None:
        base_dfs.append(expand_grouping_sets(always.select(*by), levels))
    if not base_dfs:
        raise ValueError(f"None of the measures can be grouped by all of {list(by)}.")

    cells = (
        base_dfs[0]
        if len(base_dfs) == 1 and always is None
        else _outer_join_aggregates(base_dfs, by)
    )
    for partial in partials:
        if not is_base(partial):
            cells = _join_coarser_aggregate(cells, partial.rows, partial.keys)
    return cells


def _outer_join_aggregates(dfs: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Perform a null-safe full outer join of any number of aggregates in a single shuffle."""
    unioned = union_all(dfs)
    agg_exprs = [
        F.max(name).alias(name)
        for name in unioned.columns
        if name not in ("level", *by)
    ]
    return (
        unioned.groupBy("level", *by).agg(*agg_exprs)
        if agg_exprs
        else unioned.distinct()
    )


def _join_coarser_aggregate(
    cells: DataFrame, coarse_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a coarser-grained aggregate, repeating its values on every matching cell."""
    value_columns = [name for name in coarse_df.columns if name not in ("level", *keys)]
    if not keys:
        grand_total = (
            coarse_df.where("level = 0").select(struct(*value_columns)).scalar()
        )
        return cells.withColumn("_overall", grand_total).select(
            *cells.columns, "_overall.*"
        )
    # Null struct fields compare as equal, so the join is null-safe and cells for unknown members also match.
    join_key = struct("level", *keys)
    return cells.join(
        coarse_df.select(join_key.alias("_cell"), *value_columns),
        join_key == col("_cell"),
        "left",
    ).drop("_cell")


def _sum_over_members(
    star: Star, name: str, measure: MemberSum, levels: GroupingSets, where: Filters
) -> _PartialSummary:
    keys, *conflicting_keys = {
        _get_applicable_attributes(total, levels[0])
        for total in _get_required_aggregates(measure.inputs).values()
    }
    if conflicting_keys:
        raise ValueError(
            f"{name} can only be grouped by attributes that reach all of its facts or none."
        )
    member_levels = [
        list(dict.fromkeys([*level, *measure.member]))
        for level in restrict_levels(levels, keys)
    ]
    member_cells = _compute_cells(star, measure.inputs, member_levels, where).where(
        col(measure.member[0]).isNotNull()
    )
    member_values = member_cells.withColumn(
        name, measure.compute(*map(_measure_column, measure.inputs))
    )
    masked = nullify_rolled_up_attributes(member_values, restrict_levels(levels, keys))
    return _PartialSummary(
        masked.groupBy("level", *keys).agg(F.sum(name).alias(name)), keys
    )
