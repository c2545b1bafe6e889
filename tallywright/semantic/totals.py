"""Aggregating one mart for the cells of a report.

Facts are first summed by their own keys, which combines on the map side and leaves no key hot. Only those
sums meet the dimensions, are copied to the periods that compare with them, and are rolled up to subtotals.
So a fact is scanned and shuffled once, however many periods and subtotals a report has.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    lit,
    when,
)
from pyspark.sql.types import DecimalType

from tallywright.functions.money import to_money
from tallywright.operators.joins import join_lookup
from tallywright.semantic import periods
from tallywright.semantic.levels import (
    GroupingSets,
    expand_grouping_sets,
    nullify_rolled_up_attributes,
    restrict_levels,
)
from tallywright.semantic.measures import NON_ADDITIVE_DIMENSIONS, Total
from tallywright.semantic.model import (
    ATTRIBUTES,
    AXES,
    MONTHLY_ATTRIBUTES,
    Filters,
    apply_filters,
    group_by_mart,
)
from tallywright.warehouse.dimensions import DATE_ATTRIBUTES
from tallywright.warehouse.facts import PARTITION_COLUMN
from tallywright.warehouse.schemas import get_mart_key
from tallywright.warehouse.star import Star

DAILY_ATTRIBUTES = {*DATE_ATTRIBUTES, "axis_day"} - MONTHLY_ATTRIBUTES


@dataclass(frozen=True)
class Question:
    """Totals of one mart that heed the same grouping and filters, and can therefore share a scan."""

    mart: str
    totals: Mapping[str, Total]
    levels: GroupingSets
    where: Filters

    @property
    def by(self) -> Sequence[str]:
        """The finest grouping."""
        return self.levels[0]

    @property
    def attributes(self) -> dict[str, list[str]]:
        """The attributes that are grouped by or pinned, per mart that has them."""
        pinned = [total.only[0] for total in self.totals.values() if total.only]
        return group_by_mart(
            name for name in dict.fromkeys([*self.by, *pinned]) if name not in AXES
        )

    @property
    def joined_dimensions(self) -> list[str]:
        """The dimensions whose attributes do not follow from the mart's own columns."""
        return [mart for mart in self.attributes if mart not in (self.mart, "dim_date")]

    @property
    def date_attributes(self) -> list[str]:
        """The attributes that are derived from a fact's date."""
        return [] if self.mart == "dim_date" else self.attributes.get("dim_date", [])

    @property
    def is_shifted(self) -> bool:
        """Whether any total reads days outside its cell."""
        return any(
            total.period is not periods.current for total in self.totals.values()
        )

    @property
    def time_column(self) -> str | None:
        """The coarsest unit of time that the facts can be summed to; None if time plays no part."""
        if not (self.date_attributes or self.is_shifted):
            return None
        return (
            PARTITION_COLUMN
            if DAILY_ATTRIBUTES.isdisjoint([*self.by, *self.where])
            else "date"
        )

    @property
    def counted_ids(self) -> dict[str, str]:
        """The id column of each distinct count."""
        return {
            name: total.value
            for name, total in self.totals.items()
            if total.how == "distinct"
        }

    @property
    def kept_ids(self) -> dict[str, str]:
        """The counted ids that can recur under several keys. They are carried along and counted last."""
        split_by = {
            *self.joined_dimensions,
            *(["dim_date"] if self.time_column else []),
        }
        return {
            name: column
            for name, column in self.counted_ids.items()
            if split_by & NON_ADDITIVE_DIMENSIONS[column]
        }


def aggregate(star: Star, question: Question) -> DataFrame:
    """One row per level and cell that has facts, with a column for each total."""
    sums = _sum_by_keys(_select_rows(star, question), question)
    for dimension in question.joined_dimensions:
        sums = _join_dimension_attributes(
            sums, star, dimension, question.attributes[dimension]
        )

    finals = [_final_aggregate(name, question) for name in question.totals]
    cells = (
        _expand_to_cells(sums, star, question)
        .groupBy("level", *question.by)
        .agg(*finals)
    )
    amounts = [
        name
        for name in question.totals
        if isinstance(cells.schema[name].dataType, DecimalType)
    ]
    return (
        cells.withColumns({name: to_money(name) for name in amounts})
        if amounts
        else cells
    )


def _select_rows(star: Star, question: Question) -> DataFrame:
    needs = {
        *question.attributes,
        *group_by_mart(question.where),
        *question.counted_ids.values(),
    }
    where = question.where
    if question.is_shifted:
        # Date filters then choose the cells, through the calendar, and not the facts.
        where = {
            name: values
            for name, values in where.items()
            if name not in DATE_ATTRIBUTES
        }
    return apply_filters(
        star, question.mart, star.rows_to_total(question.mart, needs), where
    )


def _sum_by_keys(rows: DataFrame, question: Question) -> DataFrame:
    keys = {
        get_mart_key(dimension): get_mart_key(dimension)
        for dimension in question.joined_dimensions
    }
    keys |= {
        name: ATTRIBUTES[name].column
        for name in question.attributes.get(question.mart, [])
    }
    keys |= question.kept_ids
    # Even without time there is a key, or an aggregate over no rows would yield one.
    keys["_time"] = question.time_column or "NULL"

    def partial(total: Total) -> str:
        if total.how != "distinct":
            return f"{total.how}({total.value})"
        counted = f"distinct_{total.value}"
        return (
            f"sum({counted})"
            if counted in rows.columns
            else f"count(DISTINCT {total.value})"
        )

    partials = {
        name: partial(total)
        for name, total in question.totals.items()
        if name not in keys
    }
    groups, sums = (
        [expr(f"{sql} AS {name}") for name, sql in part.items()]
        for part in (keys, partials)
    )
    return rows.groupBy(*groups).agg(*sums) if sums else rows.select(*groups).distinct()


def _join_dimension_attributes(
    sums: DataFrame, star: Star, dimension: str, names: Sequence[str]
) -> DataFrame:
    key = get_mart_key(dimension)
    labels = [f"{ATTRIBUTES[name].column} AS {name}" for name in names]
    members = star.mart(dimension).selectExpr(f"{key} AS _key", *labels)
    return join_lookup(
        sums.withColumnRenamed(key, "_key"), members, "_key", "left", skewed=False
    ).drop("_key")


def _expand_to_cells(sums: DataFrame, star: Star, question: Question) -> DataFrame:
    """Repeat each sum for every level and cell that it counts in."""
    if not question.is_shifted:
        dates = [
            DATE_ATTRIBUTES[name]("_time").alias(name)
            for name in question.date_attributes
        ]
        return expand_grouping_sets(sums.select("*", *dates), question.levels)
    axes = [AXES[name]("_time").alias(name) for name in question.by if name in AXES]
    # The size of this broadcast depends on the length of the calendar alone, not on the number of facts.
    dealt = sums.join(broadcast(_map_cells_to_dates(star, question)), "_time")
    return nullify_rolled_up_attributes(dealt.select("*", *axes), question.levels)


def _map_cells_to_dates(star: Star, question: Question) -> DataFrame:
    """One row per cell of the calendar, period, and day or month that the period reads for the cell."""
    levels = restrict_levels(question.levels, question.date_attributes)
    visible = apply_filters(star, "dim_date", star.mart("dim_date"), question.where)
    cells = (
        expand_grouping_sets(visible.selectExpr("date AS _day", *levels[0]), levels)
        .groupBy("level", *levels[0])
        .agg(expr("collect_set(_day) AS _days"))
    )

    def read_by(period: periods.Period) -> Column:
        per_level = [
            when(col("level") == n, period(col("_days"), by))
            for n, by in enumerate(levels)
        ]
        days = coalesce(*per_level)
        return days if question.time_column == "date" else periods.month_starts(days)

    wanted = dict.fromkeys(total.period for total in question.totals.values())
    times = create_map(
        *[part for period in wanted for part in (lit(period.__name__), read_by(period))]
    )
    per_period = cells.select(
        "level", *levels[0], explode(times).alias("_period", "_time")
    )
    return per_period.withColumn("_time", explode("_time"))


def _final_aggregate(name: str, question: Question) -> Column:
    total, conditions = question.totals[name], []
    if total.only:
        conditions.append("{} = '{}'".format(*total.only))
    if question.is_shifted:
        conditions.append(f"_period = '{total.period.__name__}'")
    value = f"IF({' AND '.join(conditions)}, {name}, NULL)" if conditions else name
    if name in question.kept_ids:
        return expr(f"count(DISTINCT {value}) AS {name}")
    return expr(f"{'max' if total.how == 'max' else 'sum'}({value}) AS {name}")
