"""Tests for conversation repair. All chat turns here are synthetic."""

import random
import re
from collections import defaultdict
from functools import cache
from hashlib import sha256
from itertools import product

import pytest

from tallywright.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    extract_repaired_turns,
)
from tallywright.llm.edit_lattice import EditCosts, EditLattice
from tallywright.session import create_small_df
from tests.llm.corpus import LONG_TEXT, count_rows, documents

SCHEMA = "conv_id long, turn long, role string, text string"
TEXTS = ["Hi.", "Why?", "No! \n", "Well", "So. Then", "Sí…", " ", " \t\x0b", "", None]
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "User", "admin", "", None]


def brute_force_repair(rows: list[tuple], costs: EditCosts = EditCosts()) -> tuple:
    """Return (cost, audit, lines) for the cheapest repair of (role, text, fault) rows, trying every edit at every row."""

    @cache
    def find_best_repair(
        position: int, role_sequence: str, consecutive_inserts: int
    ) -> tuple:
        if not re.fullmatch("s?(ua)*u?", role_sequence):
            return (10**9,)

        def apply_edit(
            edit: str, cost: int, role: str | None = None, text: str = ""
        ) -> tuple:
            next_sequence = (
                role_sequence
                if role is None
                else (role_sequence + (role or "?")[0]).replace("uaua", "ua")
            )
            suffix = find_best_repair(
                position + (edit != "I"),
                next_sequence,
                consecutive_inserts + 1 if edit == "I" else 0,
            )
            lines = () if role is None else (f"{role}:{text}",)
            return (
                (cost + suffix[0], edit + suffix[1], lines + suffix[2])
                if len(suffix) > 1
                else suffix
            )

        candidates = [
            apply_edit("I", costs.insert, role)
            for role in ("user", "assistant")
            if consecutive_inserts < 3
        ]
        if position == len(rows):
            return min(
                [
                    *candidates,
                    (
                        (0, "", ())
                        if re.fullmatch("(s?(ua)+)?", role_sequence)
                        else (10**9,)
                    ),
                ]
            )
        role, text, fault = rows[position]
        if fault in (None, "truncated"):
            penalty = costs.truncated * bool(fault)
            candidates += [
                apply_edit("R", costs.rerole + penalty, new_role, text)
                for new_role in ("user", "assistant")
            ]
            candidates.append(apply_edit("K", penalty, role, text))
        return min([*candidates, apply_edit("D", costs.delete)])

    return find_best_repair(0, "", 0)


def build_expected_report(turns: list[tuple]) -> list[tuple]:
    """Compute the expected output of ``build_repair_report``, one conversation at a time."""
    conversations, report = defaultdict(list), []
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_turns in conversations.items():
        rows = []
        for _, _, role, text in sorted(conv_turns):
            non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
            is_duplicate = (role, text) in [row[:2] for row in rows]
            truncation_fault = (
                None if non_whitespace and non_whitespace[-1] in ".!?" else "truncated"
            )
            rows.append(
                (
                    role,
                    text,
                    (
                        "blank"
                        if not non_whitespace
                        else "duplicate" if is_duplicate else truncation_fault
                    ),
                )
            )
        turn_numbers = {
            turn for has_turn_number, turn, _, _ in conv_turns if has_turn_number
        }
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            [row[2] for row in rows].count(fault)
            for fault in ("blank", "duplicate", "truncated")
        ]
        illegal_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in zip(rows, rows[1:])
        )
        cost, audit, lines = brute_force_repair(rows)
        report.append(
            (
                conv_id,
                gaps,
                *fault_counts,
                illegal_transitions,
                cost,
                audit,
                sha256("\n".join(lines).encode()).hexdigest(),
            )
        )
    return report


@pytest.mark.parametrize(
    "costs",
    [
        EditCosts(),
        EditCosts(1, 1, 1, 0),
        EditCosts(rerole=5, delete=2, insert=3, truncated=2),
    ],
)
def test_search_finds_min_cost_audit_with_lexicographic_tie_break(costs):
    rng = random.Random(0)
    lattice = EditLattice(costs)
    short_signatures = [
        "".join(letters)
        for size in range(4)
        for letters in product("-suaoSUA", repeat=size)
    ]
    for signature in short_signatures + [
        "".join(rng.choices("-suauaoSUAO", k=rng.randint(4, 25))) for _ in range(300)
    ]:
        rows = [
            (
                char.lower(),
                "",
                "blank" if char == "-" else "truncated" if char.isupper() else None,
            )
            for char in signature
        ]
        assert (
            lattice.search(signature) == brute_force_repair(rows, costs)[:2]
        ), signature


@pytest.mark.parametrize("page_rows", [1, 4, 2048])
def test_repair_of_malformed_conversations_is_independent_of_page_size(
    spark, as_if_large, page_rows
):
    rng = random.Random(page_rows)
    turns = [
        (
            conv_id,
            rng.choice([None, *range(20)]),
            rng.choice(ROLES),
            rng.choice([*TEXTS, f"{n}.", f"{n}?", f"{n}"]),
        )
        for conv_id in [None, *range(150)]
        for n in range(rng.choice([1, 2, 3, 5, 9, 30]))
    ]
    turns += [*turns[:20], (7, 3, "user", LONG_TEXT)]
    repaired_df = repair_conversations(
        documents(spark, turns, SCHEMA), page_rows=page_rows
    )
    assert count_rows(build_repair_report(repaired_df)) == count_rows(
        build_expected_report(turns)
    )


def test_repair_preserves_turn_numbers_and_text(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hello."),
        (1, 3, "user", "Why"),
        (1, 3, "user", "Why"),
    ]
    (row,) = repair_conversations(
        documents(spark, [*turns, (1, 4, "tool", "42.")], SCHEMA)
    ).collect()
    assert (row.whole, row.gaps, row.duplicate, row.truncated, row.illegal) == (
        True,
        1,
        1,
        1,
        3,
    )
    assert (row.cost, row.audit) == (13, "KIKKDR")
    assert row.turns == [
        (0, "system", "Be brief."),
        (None, "user", ""),
        (2, "assistant", "Hello."),
        (3, "user", "Why"),
        (4, "assistant", "42."),
    ]


def test_repaired_turns_are_numbered_consecutively_across_pages(spark):
    rng = random.Random(0)
    turns = [
        (
            conv_id,
            rng.choice([None, 2 * n]),
            rng.choice(ROLES),
            rng.choice([*TEXTS, f"{n}."]),
        )
        for conv_id, size in {None: 30, 1: 60, 2: 3}.items()
        for n in range(size)
    ]
    turns += [
        (3, 7, "assistant", "Hello."),
        (4, 0, "user", None),
        *[(1, 5, "user", LONG_TEXT)] * 2,
    ]
    result_rows = (
        extract_repaired_turns(
            repair_conversations(documents(spark, turns, SCHEMA), page_rows=4)
        )
        .orderBy("turn")
        .collect()
    )
    for conv_id, *_, audit, digest in build_expected_report(turns):
        conv_rows = [row for row in result_rows if row.conv_id == conv_id]
        edits = audit.replace("D", "")
        assert [(row.turn, row.inserted) for row in conv_rows] == [
            (n, edit == "I") for n, edit in enumerate(edits)
        ]
        assert (
            sha256(
                "\n".join(f"{row.role}:{row.text}" for row in conv_rows).encode()
            ).hexdigest()
            == digest
        )
    assert [row.original_turn for row in result_rows if row.conv_id == 3] == [None, 7]


def test_empty_input_reports_only_expected_conversations(spark):
    repaired_df = repair_conversations(documents(spark, [], SCHEMA))
    assert build_repair_report(repaired_df).collect() == []
    assert extract_repaired_turns(repaired_df).collect() == []
    expected_ids_df = create_small_df(spark, [(5,), (5,), (None,)], "conv_id long")
    assert build_repair_report(repaired_df, expected_ids_df).collect() == [
        (5, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    ]
