"""Repair conversations so that user and assistant turns alternate after at most one system message."""

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallywright.llm.columns import text_or_empty
from tallywright.llm.edit_lattice import (
    CLOSED,
    OPENING,
    EditCosts,
    EditLattice,
    replay_edits,
)
from tallywright.llm.shuffles import materialize
from tallywright.operators.joins import join_lookup
from tallywright.operators.ordered import with_sequential_ids

PAGE_ROWS = 2**11
FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_SORT_COLUMNS = ("turn", "role", "text")
_PAGE_KEY = ("conversation", "page")
_WHITESPACE = " \t\n\x0b\x0c\r"


def repair_conversations(
    turns: DataFrame,
    *,
    costs: EditCosts = EditCosts(),
    page_rows: int = PAGE_ROWS,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Apply the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    Each row is flagged with the first fault that applies: ``blank`` (only ASCII whitespace), ``duplicate`` (same role
    and text as an earlier row) or ``truncated`` (does not end with . ! or ?). Blank and duplicate rows are deleted.
    Other rows are kept, deleted or relabeled as user or assistant, and empty turns may be inserted.

    Returns ``conv_id``, ``page``, ``whole``, a count per fault type, ``gaps`` (skipped turn numbers), ``illegal``
    (adjacent rows whose role initials are not su, ua or au), ``cost``, ``audit`` (the initials of the edits, with cost
    ties broken alphabetically) and the repaired ``turns``, in which inserted turns have a null turn number.
    A conversation of up to ``page_rows`` rows yields a single ``whole`` row. Longer ones are searched and returned in
    pages, so no task holds one in full; summing the counts and concatenating the audits and turns gives the same result.

    Rows are ordered by turn (nulls first), then by role and text, so a repeated row counts as a duplicate. Null roles
    and texts are treated as empty, and rows with a null ID form one conversation. Texts are never truncated, other
    columns are ignored, and empty input returns no rows. ``turns`` is read twice, so it must be deterministic.
    """
    if page_rows < 1:
        raise ValueError("A page has at least one row.")
    lattice = EditLattice(costs)
    rows = turns.select(
        struct(col(id_col).alias("conv_id")).alias("conversation"),
        col(turn_col).cast("long").alias("turn"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    )
    long_convs = materialize(
        rows.groupBy("conversation").count().where(col("count") > page_rows),
        "long-conversations",
    )
    if long_convs.isEmpty():
        return _repair_pages(_build_single_pages(rows), lattice)
    short_rows, long_rows = (
        join_lookup(rows, long_convs, "conversation", how)
        for how in ("left_anti", "left_semi")
    )
    pages = _build_linked_pages(long_rows, page_rows, lattice)
    return _repair_pages(_build_single_pages(short_rows), lattice).union(
        _repair_pages(pages, lattice)
    )


def build_repair_report(
    repaired: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Summarize ``repair_conversations`` output as one row per conversation: counts, audit and ``repaired_sha256``.

    The digest covers the repaired turns formatted as ``role:text`` lines. Partial digests cannot be merged, so the
    pages of a long conversation are hashed sequentially. Any ``conv_id`` in ``expected`` that has no rows is
    reported as an empty conversation.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    pages = repaired.withColumn("lines", array_join(lines, "\n")).drop("turns")
    single_page = pages.where("whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    schema = single_page.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_pages = (page for batch in batches for page in batch.to_pylist())
        for conv_id, conv_pages in groupby(sorted_pages, lambda page: page["conv_id"]):
            counts, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                b"",
            )
            for page in conv_pages:
                counts = {name: count + page[name] for name, count in counts.items()}
                audits.append(page["audit"])
                if page["lines"]:
                    digest.update(separator + page["lines"])
                    separator = b"\n"
            row = dict(
                conv_id=conv_id,
                **counts,
                audit="".join(audits),
                repaired_sha256=digest.hexdigest(),
            )
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    multi_page = pages.where("NOT whole").withColumn(
        "lines", col("lines").cast("binary")
    )
    report = single_page.union(
        multi_page.repartition("conv_id")
        .sortWithinPartitions("conv_id", "page")
        .mapInArrow(merge_pages, schema)
    )
    if expected is None:
        return report
    expected_ids = expected.select("conv_id").where("conv_id IS NOT NULL").distinct()
    defaults = dict.fromkeys(COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return expected_ids.join(report, "conv_id", "full").fillna(defaults)


def extract_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode ``repair_conversations`` output into one row per turn, ready to replace the input table.

    Returns ``conv_id``, ``turn`` (consecutive from 0), ``role``, ``text``, ``inserted`` and ``original_turn``, which is
    null for inserted turns and turns that had no number. Conversations whose rows were all deleted are omitted.
    Turn offsets are computed from page sizes alone, so a long conversation's texts are never collected in one task.
    """
    pages = materialize(
        repaired.select(
            struct("conv_id").alias("conversation"), "page", "whole", "turns"
        ),
        "repaired",
    )
    preceding_pages = (
        Window.partitionBy("conversation")
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    multi_page = pages.where("NOT whole")
    offsets = multi_page.select(
        *_PAGE_KEY,
        zeroifnull(F.sum(size("turns")).over(preceding_pages)).alias("first"),
    )
    with_offsets = (
        pages.where("whole")
        .withColumn("first", lit(0))
        .unionByName(multi_page.join(offsets, list(_PAGE_KEY)))
    )
    return with_offsets.select(
        "conversation.conv_id", "first", posexplode("turns").alias("place", "row")
    ).selectExpr(
        "conv_id",
        "first + place AS turn",
        "row.role",
        "row.text",
        # Blank rows are always deleted, so only inserted turns have empty text.
        "row.text = '' AS inserted",
        "row.turn AS original_turn",
    )


def _build_single_pages(rows: DataFrame) -> DataFrame:
    pages = _aggregate_pages(
        rows.withColumns({"page": lit(0), "seen_before": lit(False)})
    )
    null_row = lit(None).cast(pages.schema["last"].dataType)
    return pages.withColumns(
        {
            "whole": lit(True),
            "entry": lit(OPENING),
            "end": lit(CLOSED),
            "before": null_row,
        }
    )


def _build_linked_pages(
    rows: DataFrame, page_rows: int, lattice: EditLattice
) -> DataFrame:
    """Split long conversations into pages, each with its preceding row and its entry and end states on the best path.

    Pages are searched in parallel for every pair of states, so the task that links a conversation's pages only
    needs about a dozen costs per page.
    """
    indexed = with_sequential_ids(rows, "place", ["conversation", *_SORT_COLUMNS])
    first_occurrences = indexed.groupBy("conversation", "role", "text").agg(
        F.min("place").alias("place")
    )
    flagged = indexed.join(
        first_occurrences.selectExpr("place", "false AS seen_before"), "place", "left"
    )
    paginated = flagged.fillna({"seen_before": True}).withColumn(
        "page", expr(f"place DIV {page_rows}")
    )
    pages = materialize(_aggregate_pages(paginated), "conversation-pages")

    def compute_transitions(signature: str) -> list:
        return [
            value for transition in lattice.crossings(signature) for value in transition
        ]

    def find_boundary_states(page_transitions: list[list[int]]) -> list[int]:
        return [
            *lattice.entries(
                [
                    list(zip(flat[::3], flat[1::3], flat[2::3]))
                    for flat in page_transitions
                ]
            ),
            CLOSED,
        ]

    page_summary = struct(
        "page",
        "last",
        _apply_rowwise(compute_transitions, "array<long>", col("signature")).alias(
            "ways"
        ),
    )
    boundaries = (
        pages.select("conversation", page_summary.alias("outline"))
        .groupBy("conversation")
        .agg(sort_array(collect_list("outline")).alias("outlines"))
        .withColumn(
            "states",
            _apply_rowwise(find_boundary_states, "array<int>", col("outlines.ways")),
        )
        .selectExpr(
            "conversation",
            """inline(transform(outlines, (own, n) -> struct(own.page AS page, n AS page_no, states[n] AS entry,
                                                             states[n + 1] AS end, get(outlines, n - 1).last AS before)))""",
        )
    )
    linked = pages.join(boundaries.hint("merge"), list(_PAGE_KEY))
    return linked.withColumns({"page": col("page_no"), "whole": lit(False)})


def _aggregate_pages(rows: DataFrame) -> DataFrame:
    """Aggregate each page into its sorted, fault-flagged ``rows``, its search ``signature`` and its ``last`` row."""
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    duplicate_rank = row_number().over(
        Window.partitionBy(*_PAGE_KEY, "role", "text").orderBy("turn", "seen_before")
    )
    fault = (
        when(last_char == "", "blank")
        .when(col("seen_before") | (col("copy_no") > 1), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )

    def encode_row(row: Column) -> Column:
        initial = when(
            _summarize_row(row)["initial"].isin(*"sua"), _summarize_row(row)["initial"]
        ).otherwise("o")
        return (
            when(row["fault"].isNull(), initial)
            .when(row["fault"] == "truncated", upper(initial))
            .otherwise("-")
        )

    return (
        rows.repartition(*_PAGE_KEY)
        .withColumn("copy_no", duplicate_rank)
        .groupBy(*_PAGE_KEY)
        .agg(
            sort_array(
                collect_list(struct(*_SORT_COLUMNS, "copy_no", fault.alias("fault")))
            ).alias("rows")
        )
        .withColumn("signature", array_join(transform("rows", encode_row), ""))
        .withColumn("last", _summarize_row(element_at("rows", -1)))
    )


def _summarize_row(row: Column) -> Column:
    """Return a row's turn number and role initial, which are needed to validate the next row."""
    return struct(
        row["turn"].alias("turn"), substring(row["role"], 1, 1).alias("initial")
    )


def _repair_pages(pages: DataFrame, lattice: EditLattice) -> DataFrame:
    """Apply each page's best edits between its entry and end states. Python receives signatures, never the texts."""

    def find_best_edits(signature: str, entry_state: int, end_state: int) -> tuple:
        cost, audit = lattice.search(signature, entry_state, end_state)
        return cost, audit, replay_edits(signature, entry_state, audit)

    def check_transition(row: Column, index: Column) -> Column:
        current = _summarize_row(row)
        previous = when(index == 0, col("before")).otherwise(
            _summarize_row(get("rows", index - 1))
        )
        is_illegal = ~concat(previous["initial"], current["initial"]).isin(
            "su", "ua", "au"
        )
        return struct(
            greatest(current["turn"] - previous["turn"] - 1, lit(0)).alias("gap"),
            is_illegal.alias("illegal"),
        )

    def build_turn(edit: Column) -> Column:
        row = get("rows", edit["place"])
        role = coalesce(edit["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(row["turn"].alias("turn"), role.alias("role"), text.alias("text"))

    path_type = (
        "struct<cost long, audit string, turns array<struct<place int, role string>>>"
    )
    path = _apply_rowwise(
        find_best_edits, path_type, *map(col, ("signature", "entry", "end")), once=True
    )
    return pages.withColumns(
        {"path": path, "steps": transform("rows", check_transition)}
    ).select(
        "conversation.conv_id",
        "page",
        "whole",
        expr("aggregate(steps.gap, 0L, (total, gap) -> total + gap) AS gaps"),
        *[
            expr(
                f"bigint(size(filter(rows.fault, fault -> fault = '{name}'))) AS {name}"
            )
            for name in FAULT_TYPES
        ],
        expr("bigint(size(filter(steps.illegal, illegal -> illegal))) AS illegal"),
        "path.cost",
        "path.audit",
        transform("path.turns", build_turn).alias("turns"),
    )


def _apply_rowwise(func, result_type: str, *args: Column, once: bool = False) -> Column:
    """Apply ``func`` to each row's ``args`` in an Arrow UDF. If ``once`` is set, memoize results within each batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        values = [column.to_pylist() for column in columns]
        return pa.array(list(map(cache(func) if once else func, *values)), arrow_type)

    return arrow_udf(process_batch, result_type)(*args)
