"""Hamming-distance self-join of 64-bit fingerprints using binary tries.

Trie nodes are traversed in pairs, accumulating differing bits, and a pair is pruned once it exceeds the distance
budget. A matching pair uses at most half of the budget in one of the two 32-bit halves. Two tries are therefore built,
each starting with a different half and applying a tighter budget to it, which prunes most pairs near the root.

Spark partitions the tries only until each subtrie, or pair of subtries, fits in one task. Tasks then search locally.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    greatest,
    least,
    shiftrightunsigned,
)

from tallywright.llm.shuffles import materialize
from tallywright.operators.joins import join_lookup, union_all

# A node holds the keys of one trie with a given value under ``mask``; ``low`` and ``high`` are a node pair's values.
# The second trie is keyed by the fingerprints with their halves ``swapped``.
_TRIE_KEY = ["swapped", "lead_budget"]
_NODE_PAIR_KEY = [*_TRIE_KEY, "mask", "low", "high"]

_HALF_BITS = 32
_MAX_INTACT_BLOCKS = 4
_PAIR_BATCH_SIZE = 2**15


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_task_rows: int = 2**15
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Each task emits fewer edges than
    it reads fingerprints, regardless of how many pairs match. ``max_task_rows`` limits the number of fingerprints in
    a node pair that is searched at once, and does not affect the result.
    """
    if not 0 <= max_distance < 2 * _HALF_BITS or max_task_rows < 2:
        raise ValueError(
            "The distance must be from 0 to 63 bits, and a task must take two rows."
        )
    # Size subtries at about a quarter of the task limit, so that only heavily skewed ones need further splitting.
    partition_bits = (4 * fingerprints.count() // max_task_rows).bit_length()
    # A matching pair that exceeds the first budget in one half must be within the second budget in the other half.
    lead_budgets = max_distance // 2, (max_distance - 1) // 2
    root_structs = ", ".join(
        f"struct({swapped}L AS swapped, {budget}L AS lead_budget, {mask}L AS mask)"
        for swapped, budget in enumerate(lead_budgets)
        if budget >= 0
        for mask in root_masks(budget, partition_bits)
    )
    swap_halves_expr = f"shiftleft(fingerprint, {_HALF_BITS}) | shiftrightunsigned(fingerprint, {_HALF_BITS})"
    members = (
        fingerprints.selectExpr("fingerprint", f"inline(array({root_structs}))")
        .withColumn(
            "fingerprint", expr(f"IF(swapped = 1, {swap_halves_expr}, fingerprint)")
        )
        .selectExpr("*", "fingerprint & mask AS low", "fingerprint & mask AS high")
    )

    ready_dfs = []
    while True:
        pair_sizes = members.groupBy(*_NODE_PAIR_KEY).count()
        oversized = materialize(
            pair_sizes.where(col("count") > max_task_rows).drop("count"),
            "crowded-nodes",
        )
        if oversized.isEmpty():
            break
        ready_dfs.append(join_lookup(members, oversized, _NODE_PAIR_KEY, "left_anti"))
        members = materialize(
            _split_node_pairs(
                join_lookup(members, oversized, _NODE_PAIR_KEY, "left_semi"),
                max_distance,
            ),
            "nodes",
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (swapped, budgets, *_, keys), run_starts in _rebatch_by_node_pair(batches):
            keys = keys.astype(np.uint64)
            unswapped = np.where(
                swapped, keys << _HALF_BITS | keys >> _HALF_BITS, keys
            ).view(np.int64)
            roots = unswapped[
                cluster_by_hamming_distance(keys, run_starts, max_distance, budgets)
            ]
            yield pa.record_batch(
                {
                    "one": unswapped[unswapped != roots],
                    "other": roots[unswapped != roots],
                }
            )

    # The search is far more expensive than its input size suggests, so Spark must not coalesce these partitions.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = union_all([*ready_dfs, members]).repartition(
        num_partitions, *_NODE_PAIR_KEY
    )
    return partitioned.sortWithinPartitions(*_NODE_PAIR_KEY, "fingerprint").mapInArrow(
        search_partition, "one long, other long"
    )


def root_masks(budget: int, partition_bits: int) -> list[int]:
    """Return a small set of leading-bit masks such that any ``budget`` differing bits leave at least one unaffected.

    The trie is partitioned once per mask, so every matching pair shares at least one subtrie. Each mask has at least
    ``partition_bits`` bits, or as many as the leading half allows. With 0 bits the trie is not partitioned.
    """
    layouts = [
        (n, min(-(-partition_bits // n), _HALF_BITS // (n + budget)))
        for n in range(1, _MAX_INTACT_BLOCKS + 1)
    ]
    n_intact, width = max(
        layouts, key=lambda layout: min(layout[0] * layout[1], partition_bits)
    )
    blocks = [
        (2**width - 1) << (2 * _HALF_BITS - width * (n + 1))
        for n in range(n_intact + budget)
    ]
    masks = sorted({sum(subset) for subset in combinations(blocks, n_intact)})
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_node_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    """Split both nodes of each pair on the most balanced bit, and return the child pairs that are within budget."""
    node_value = col("fingerprint").bitwiseAND(col("mask"))
    bit_candidates = [
        f"struct(bit_get(mask, {bit}) AS used, abs(2 * sum(bit_get(fingerprint, {bit})) - count(*)) AS imbalance, "
        f"shiftleft(1L, {bit}) AS bit)"
        for bit in range(64)
    ]
    splits = members.groupBy(*_NODE_PAIR_KEY).agg(
        expr(f"least({', '.join(bit_candidates)}).bit").alias("bit"),
        ((F.min(node_value) == col("low")) & (F.max(node_value) == col("high"))).alias(
            "has_both_nodes"
        ),
    )
    partner_value = col("low").bitwiseXOR(col("high")).bitwiseXOR(node_value)
    children = join_lookup(
        members, materialize(splits.where("has_both_nodes"), "splits"), _NODE_PAIR_KEY
    ).select(
        "fingerprint",
        *_TRIE_KEY,
        col("mask").bitwiseOR(col("bit")).alias("mask"),
        explode(array(partner_value, partner_value.bitwiseOR(col("bit")))).alias(
            "partner"
        ),
    )
    diff_bits = node_value.bitwiseXOR(col("partner"))
    lead_distance = bit_count(shiftrightunsigned(diff_bits, _HALF_BITS))
    return children.where(
        (bit_count(diff_bits) <= max_distance) & (lead_distance <= col("lead_budget"))
    ).select(
        "fingerprint",
        *_TRIE_KEY,
        "mask",
        least(node_value, "partner").alias("low"),
        greatest(node_value, "partner").alias("high"),
    )


def _rebatch_by_node_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Realign sorted batches on node pair boundaries, yielding their columns and the start row of each pair."""
    buffered = np.empty((0, len(_NODE_PAIR_KEY) + 1), np.int64)
    for batch in batches:
        rows = np.vstack(
            [
                buffered,
                np.column_stack(
                    [
                        batch[name].to_numpy()
                        for name in (*_NODE_PAIR_KEY, "fingerprint")
                    ]
                ),
            ]
        )
        run_starts = np.append(
            0, np.flatnonzero((rows[1:, :-1] != rows[:-1, :-1]).any(axis=1)) + 1
        )
        if len(run_starts) > 1:
            yield rows[: run_starts[-1]].T, run_starts[:-1]
        buffered = rows[run_starts[-1] :]
    if len(buffered):
        yield buffered.T, np.zeros(1, np.int64)


class _Tries(NamedTuple):
    """Trie nodes: inclusive ranges of sorted keys, their bitwise AND (``always``) and OR (``ever``), and children."""

    first: np.ndarray
    last: np.ndarray
    always: np.ndarray
    ever: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _build_tries(
    keys: np.ndarray, run_starts: np.ndarray
) -> tuple[_Tries, list[np.ndarray]]:
    """Build a path-compressed trie for each run of sorted keys. Return the tries and their internal nodes by level."""
    padded = np.append(keys, keys[-1])
    # A node splits between the two adjacent keys that differ in the most significant bit.
    xor_order = np.argsort(padded[:-1] ^ padded[1:])
    xor_rank = np.argsort(xor_order)

    def reduce_ranges(
        ufunc: np.ufunc, values: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        return ufunc.reduceat(values, np.column_stack([starts, stops]).ravel())[::2]

    levels, internal_nodes, n_nodes = [], [], 0
    first, last = run_starts, np.append(run_starts[1:], len(keys)) - 1
    while len(first):
        is_internal = first < last
        left = n_nodes + len(first) + 2 * (np.cumsum(is_internal) - 1)
        and_bits, or_bits = (
            reduce_ranges(ufunc, padded, first, last + 1)
            for ufunc in (np.bitwise_and, np.bitwise_or)
        )
        levels.append((first, last, and_bits, or_bits, left, left + 1))
        internal_nodes.append(n_nodes + np.flatnonzero(is_internal))
        n_nodes += len(first)
        split_idx = xor_order[
            reduce_ranges(np.maximum, xor_rank, first[is_internal], last[is_internal])
        ]
        first = np.column_stack([first[is_internal], split_idx + 1]).ravel()
        last = np.column_stack([split_idx, last[is_internal]]).ravel()
    return _Tries(*map(np.concatenate, zip(*levels))), internal_nodes


def cluster_by_hamming_distance(
    keys: np.ndarray,
    run_starts: np.ndarray,
    max_distance: int,
    lead_budgets: np.ndarray | int = _HALF_BITS,
) -> np.ndarray:
    """Cluster each sorted run starting at ``run_starts``, and return the index of the first key in each key's cluster.

    Two keys are linked if they differ in at most ``max_distance`` bits overall and at most ``lead_budgets`` bits in the
    leading half. Node pairs whose keys are already all connected are pruned, so a dense cluster of near-duplicates
    costs far less than comparing all its pairs. The deepest nodes are processed first to enable this pruning.
    """
    tries, internal_nodes = _build_tries(keys, run_starts)
    node_span = tries.last - tries.first
    lead_budget = np.broadcast_to(lead_budgets, len(keys))[tries.first].astype(np.uint8)
    groups = np.arange(len(keys))
    segment_ids = groups.copy()
    stack = [(tries.left[nodes], tries.right[nodes]) for nodes in internal_nodes]
    while stack:
        nodes_a, nodes_b = stack.pop()
        if len(nodes_a) > _PAIR_BATCH_SIZE:
            stack.append((nodes_a[_PAIR_BATCH_SIZE:], nodes_b[_PAIR_BATCH_SIZE:]))
            nodes_a = nodes_a[:_PAIR_BATCH_SIZE]
            nodes_b = nodes_b[:_PAIR_BATCH_SIZE]
        diff_bits = (tries.always[nodes_a] & ~tries.ever[nodes_b]) | (
            tries.always[nodes_b] & ~tries.ever[nodes_a]
        )
        distance = np.bitwise_count(diff_bits)
        lead_distance = np.bitwise_count(diff_bits >> _HALF_BITS)
        within_budget = (distance <= max_distance) & (
            lead_distance <= lead_budget[nodes_a]
        )
        nodes_a = nodes_a[within_budget]
        nodes_b = nodes_b[within_budget]
        connected = groups[tries.first[nodes_a]] == groups[tries.first[nodes_b]]
        for nodes in (nodes_a, nodes_b):
            connected &= (
                segment_ids[tries.first[nodes]] == segment_ids[tries.last[nodes]]
            )
        nodes_a = nodes_a[~connected]
        nodes_b = nodes_b[~connected]

        larger = np.where(node_span[nodes_a] >= node_span[nodes_b], nodes_a, nodes_b)
        smaller = nodes_a + nodes_b - larger
        is_leaf_pair = node_span[larger] == 0
        if is_leaf_pair.any():
            groups = _union_groups(
                groups,
                tries.first[nodes_a[is_leaf_pair]],
                tries.first[nodes_b[is_leaf_pair]],
            )
            segment_ids = np.cumsum(np.diff(groups, prepend=0) != 0)
        if not is_leaf_pair.all():
            larger = larger[~is_leaf_pair]
            smaller = smaller[~is_leaf_pair]
            stack.append(
                (
                    np.append(tries.left[larger], tries.right[larger]),
                    np.tile(smaller, 2),
                )
            )
    return groups


def _union_groups(groups: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union each (``src``, ``dst``) pair and return ``groups``, which maps each key to its group's first member."""
    while (disjoint := groups[src] != groups[dst]).any():
        src = groups[src[disjoint]]
        dst = groups[dst[disjoint]]
        np.minimum.at(groups, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := groups[groups], groups):
            groups = grandparents
    return groups
