"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the suffixes within a single task.

Multikey quicksort orders the suffixes by their first few bytes, which resolves most of them. Suffixes that are still
tied tend to share long prefixes, so each tied group goes into a blind trie, which inspects only the branching bits
and compares a suffix in full with just one other. Both phases are vectorized across all groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallywright.llm.blocks import sizes_to_offsets, sizes_to_parent_indices, ranges

SHALLOW_BYTES = 16

_WORD_BYTES = 8
_COMPARED_BYTES = 2**19


def as_word_view(data: np.ndarray, byte_order: str = ">") -> np.ndarray:
    """Return a view of the 64-bit word starting at each byte offset of ``data``, zero-padded at the end."""
    padded = np.append(data, np.zeros(_WORD_BYTES, np.uint8))
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, shallow_bytes: int = SHALLOW_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes. Return the suffix array and a mask of ties with the previous entry.

    Every offset in ``starts`` must have at least ``depth`` bytes remaining in ``data``.
    """
    suffix_array, offsets, sizes = _multikey_quicksort(
        as_word_view(data), starts, min(shallow_bytes, depth) // _WORD_BYTES
    )
    is_tied = np.zeros(len(starts), bool)
    deep_idx = ranges(offsets, sizes)
    if len(deep_idx):
        suffix_array[deep_idx], is_tied[deep_idx] = _BlindTries(
            data, suffix_array[deep_idx], sizes, depth
        ).in_order()
    return suffix_array, is_tied


def _multikey_quicksort(
    words: np.ndarray, starts: np.ndarray, n_words: int
) -> tuple[np.ndarray, ...]:
    """Return ``starts`` sorted by their first ``n_words`` words, plus the offset and size of each tied group."""
    if not n_words or not len(starts):
        return starts.copy(), np.zeros(1, np.int64), np.array([len(starts)])
    keys = words[starts].astype(np.uint64)
    buckets = (keys >> np.uint64(48)).astype(np.uint16)
    bucket_order, sizes = np.argsort(buckets, kind="stable"), np.bincount(buckets)
    starts, keys, sizes = starts[bucket_order], keys[bucket_order], sizes[sizes > 0]
    out_offsets = sizes_to_offsets(sizes)[:-1]
    word_depths = np.zeros(len(sizes), np.int64)

    sorted_starts = np.empty_like(starts)
    tied_groups = []
    while len(sizes):
        group_offsets = sizes_to_offsets(sizes)[:-1]
        key_a, key_b, key_c = (
            keys[group_offsets + sizes * quarter // 4] for quarter in (1, 2, 3)
        )
        pivots = np.repeat(
            np.clip(key_c, np.minimum(key_a, key_b), np.maximum(key_a, key_b)), sizes
        )
        masks = keys < pivots, keys == pivots, keys > pivots
        lt_idx, eq_idx, gt_idx = map(np.flatnonzero, masks)
        n_lt, n_eq = (
            np.add.reduceat(mask, group_offsets, dtype=np.int64) for mask in masks[:2]
        )

        # Suffixes equal to their pivot are in position, unless several tie and there is another word to sort by.
        eq_starts = starts[eq_idx]
        eq_offsets = out_offsets + n_lt
        sorted_starts[ranges(eq_offsets, n_eq)] = eq_starts
        is_deep = (n_eq > 1) & (word_depths + 1 == n_words)
        tied_groups.append((eq_offsets[is_deep], n_eq[is_deep]))
        n_next = n_eq * ((n_eq > 1) & ~is_deep)
        eq_starts = eq_starts[np.repeat(n_next > 0, n_eq)]

        starts = np.concatenate([starts[lt_idx], starts[gt_idx], eq_starts])
        keys = np.concatenate(
            [
                keys[lt_idx],
                keys[gt_idx],
                words[eq_starts + _WORD_BYTES * np.repeat(word_depths + 1, n_next)],
            ]
        )
        sizes = np.concatenate([n_lt, sizes - n_lt - n_eq, n_next])
        non_empty = np.flatnonzero(sizes)
        out_offsets = np.concatenate([out_offsets, eq_offsets + n_eq, eq_offsets])[
            non_empty
        ]
        sizes, word_depths = (
            sizes[non_empty],
            np.concatenate([word_depths, word_depths, word_depths + 1])[non_empty],
        )
    return sorted_starts, *map(np.concatenate, zip(*tied_groups))


class _BlindTries:
    """A forest of binary blind tries, one per group of suffixes.

    A link stores ``n`` for the internal node created by inserting suffix ``n``, or ``~n`` for that suffix's leaf.
    The child links of node ``n`` are at ``2n`` and ``2n + 1``. The root links follow all the child links.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
    ):
        self._data = data
        self._starts = starts
        self._depth = depth
        self._roots = 2 * len(starts) + np.arange(len(sizes))
        self._heads = sizes_to_offsets(sizes)[:-1]
        self._links = np.append(np.zeros(2 * len(starts), np.int64), ~self._heads)
        self._branch_bits = np.zeros(len(starts), np.int64)
        self._leaves = np.arange(len(starts))

        suffix_roots = self._roots[sizes_to_parent_indices(sizes)]
        pending = ranges(self._heads + 1, sizes - 1)
        rng = np.random.default_rng(0)
        while len(pending):
            pending = rng.permutation(self._insert(pending, suffix_roots[pending]))

    def in_order(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each trie's start offsets in leaf order, and a mask of entries sharing the previous entry's leaf."""
        levels, nodes = [], self._links[self._roots]
        while len(nodes := nodes[nodes >= 0]):
            levels.append(nodes)
            nodes = np.append(self._links[2 * nodes], self._links[2 * nodes + 1])

        # Indexed by link value: internal nodes from the front, leaves (negative values) from the back.
        subtree_sizes = np.bincount(
            2 * len(self._starts) + ~self._leaves, minlength=2 * len(self._starts)
        )
        for nodes in reversed(levels):
            subtree_sizes[nodes] = (
                subtree_sizes[self._links[2 * nodes]]
                + subtree_sizes[self._links[2 * nodes + 1]]
            )
        ranks = np.zeros_like(subtree_sizes)
        ranks[self._links[self._roots]] = self._heads
        for nodes in levels:
            left = self._links[2 * nodes]
            right = self._links[2 * nodes + 1]
            ranks[left], ranks[right] = ranks[nodes], ranks[nodes] + subtree_sizes[left]
        order = np.argsort(ranks[~self._leaves], kind="stable")
        return self._starts[order], np.diff(self._leaves[order], prepend=-1) == 0

    def _insert(self, suffixes: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Insert a batch of suffixes. If several would split the same link, insert one and return the rest to retry."""
        total_bits = 8 * self._depth
        nearest = ~self._links[
            self._descend(suffixes, roots, np.full(len(suffixes), total_bits))
        ]
        diff_bits = self._first_difference(suffixes, nearest)
        differs = diff_bits < total_bits
        self._leaves[suffixes[~differs]] = nearest[~differs]

        suffixes = suffixes[differs]
        diff_bits = diff_bits[differs]
        links, selected = np.unique(
            self._descend(suffixes, roots[differs], diff_bits), return_index=True
        )
        nodes = suffixes[selected]
        side = self._bit(suffixes[selected], diff_bits[selected])
        self._branch_bits[nodes] = diff_bits[selected]
        self._links[2 * nodes + side], self._links[2 * nodes + 1 - side] = (
            ~nodes,
            self._links[links],
        )
        self._links[links] = nodes
        return np.delete(suffixes, selected)

    def _descend(
        self, suffixes: np.ndarray, roots: np.ndarray, bit_limits: np.ndarray
    ) -> np.ndarray:
        """Return the link where each suffix reaches a leaf, or a node that branches at or beyond its bit limit."""
        links = roots.copy()
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self._links[links[active]]
            descending = np.flatnonzero(
                (nodes >= 0) & (self._branch_bits[nodes] < bit_limits[active])
            )
            active = active[descending]
            nodes = nodes[descending]
            links[active] = 2 * nodes + self._bit(
                suffixes[active], self._branch_bits[nodes]
            )
        return links

    def _bit(self, suffixes: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
        return (
            self._data[self._starts[suffixes] + (bit_indices >> 3)]
            >> (7 - (bit_indices & 7))
        ) & 1

    def _first_difference(self, suffixes: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return the index of the first differing bit for each pair of suffixes, or ``8 * depth`` if they are equal."""
        windows = sliding_window_view(self._data, self._depth)
        left = self._starts[suffixes]
        right = self._starts[others]
        chunk_size = _COMPARED_BYTES // self._depth + 1
        chunks = [
            slice(start, start + chunk_size)
            for start in range(0, len(left), chunk_size)
        ]
        byte_idx = np.concatenate(
            [
                (windows[left[chunk]] != windows[right[chunk]]).argmax(axis=1)
                for chunk in chunks
            ]
        )
        byte_xor = self._data[left + byte_idx] ^ self._data[right + byte_idx]
        return np.where(
            byte_xor,
            8 * byte_idx + 8 - np.frexp(byte_xor.astype(np.float32))[1],
            8 * self._depth,
        )
