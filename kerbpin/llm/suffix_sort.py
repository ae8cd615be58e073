"""Vectorized deep-shallow suffix sorting (Manzini and Ferragina, 2004) for one partition of a corpus.

Multikey quicksort orders the suffixes by their first few bytes, which is enough for most of them.
The groups that still tie have long common prefixes, which quicksort would rescan repeatedly for every
suffix. Those groups are sorted with blind tries, which store only the branching positions.
Both algorithms process all their groups together, one array operation per step.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_KEY_BYTES = 8
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def deep_shallow_ranks(
    data: np.ndarray, starts: np.ndarray, depth: int, shallow_depth: int = 16
) -> np.ndarray:
    """Rank the suffixes of ``data`` at ``starts`` by counting how many of them sort before each one.

    Suffixes are compared on their first ``depth`` bytes, which must all lie in ``data``. Equal suffixes
    share a rank, and ordering ``starts`` by rank gives the suffix array to that depth.
    """
    shallow_depth = min(shallow_depth, depth) // _KEY_BYTES * _KEY_BYTES
    # Randomize the order so that any group member is a good pivot and any pending suffix a good next leaf.
    order = np.random.default_rng(0).permutation(len(starts))
    starts = starts[order]
    ranks = _multikey_quicksort(data, starts, shallow_depth)

    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if len(tied) and depth > shallow_depth:
        tails = sliding_window_view(data, depth - shallow_depth)[
            starts[tied] + shallow_depth
        ]
        ranks[tied] += _BlindTries(
            tails, np.unique(ranks[tied], return_inverse=True)[1]
        ).ranks()
    ranks_in_input_order = np.empty_like(ranks)
    ranks_in_input_order[order] = ranks
    return ranks_in_input_order


def sliding_uint64_view(data: np.ndarray, byte_order: str = ">") -> np.ndarray:
    """Return a view of ``data`` whose item ``i`` is the eight bytes at offset ``i``, read as a uint64."""
    return np.ndarray(
        (max(data.size - _KEY_BYTES + 1, 0),), f"{byte_order}u8", data, strides=(1,)
    )


def _multikey_quicksort(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Rank suffixes by three-way partitioning; only the partition equal to the pivot advances to the next key."""
    keys = sliding_uint64_view(data)
    ranks = np.zeros(len(starts), dtype=np.int64)
    indices = np.arange(len(starts) if depth else 0)
    groups = np.zeros(len(indices), dtype=np.int64)
    group_rank = np.zeros(1, dtype=np.int64)
    group_depth = np.zeros(1, dtype=np.int64)
    while len(indices):
        current_keys = keys[starts[indices] + group_depth[groups]].astype(np.uint64)
        pivots = np.empty(len(group_rank), dtype=np.uint64)
        pivots[groups] = current_keys
        pivot = pivots[groups]
        partitions = 3 * groups + (current_keys >= pivot) + (current_keys > pivot)

        sizes = np.bincount(partitions, minlength=3 * len(group_rank)).reshape(-1, 3)
        partition_rank = (group_rank[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        partition_depth = (group_depth[:, None] + (0, _KEY_BYTES, 0)).ravel()
        needs_sorting = (sizes.ravel() > 1) & (partition_depth < depth)
        ranks[indices] = partition_rank[partitions]

        is_active = needs_sorting[partitions]
        indices = indices[is_active]
        groups = (np.cumsum(needs_sorting) - 1)[partitions[is_active]]
        group_rank = partition_rank[needs_sorting]
        group_depth = partition_depth[needs_sorting]
    return ranks


class _BlindTries:
    """One compacted binary trie per group of ``tails``. An inner node stores only the bit position it tests.

    A *slot* holds an inner node's index, or the bitwise complement of a leaf's index. The first slots
    are the roots, and each inner node has two more for its children.
    """

    def __init__(self, tails: np.ndarray, groups: np.ndarray):
        self._tails, self._groups = tails, groups
        self._roots = int(groups.max()) + 1
        self._bits = 8 * tails.shape[1]
        self._slots = np.empty(self._roots + 2 * len(tails), dtype=np.int64)
        self._tested_bit = np.zeros(len(tails), dtype=np.int64)
        self._inner_nodes = 0

        pending = np.arange(len(tails))
        self._slots[groups] = ~pending
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each tail's rank within its group: the number of tails to its left in the trie."""
        ranks = np.zeros(len(self._tails), dtype=np.int64)
        indices = np.arange(len(ranks))
        nodes = self._slots[self._groups]
        while (is_inner := nodes >= 0).any():
            indices = indices[is_inner]
            nodes = nodes[is_inner]
            goes_right = self._bit(indices, self._tested_bit[nodes])
            ranks[indices] += (
                goes_right
                * np.bincount(nodes[goes_right == 0], minlength=self._inner_nodes)[
                    nodes
                ]
            )
            nodes = self._slots[self._child_slot(nodes, goes_right)]
        return ranks

    def _insert(self, indices: np.ndarray) -> np.ndarray:
        """Insert the tails at ``indices``, at most one per edge, and return the indices still pending.

        Following only the tested bits leads to a leaf with the longest common prefix, so one
        comparison with that leaf finds where a tail branches off, or shows that it is a duplicate.
        """
        leaves = ~self._slots[self._descend(indices, np.full(len(indices), self._bits))]
        difference = self._tails[indices] ^ self._tails[leaves]
        byte_offset = (difference != 0).argmax(axis=1)
        difference = difference[np.arange(len(indices)), byte_offset]
        is_new = difference != 0
        indices = indices[is_new]
        branch_bit = (8 * byte_offset + _LEADING_ZEROS[difference])[is_new]

        slots, selected = np.unique(
            self._descend(indices, branch_bit), return_index=True
        )
        nodes = self._inner_nodes + np.arange(len(slots))
        side = self._bit(indices[selected], branch_bit[selected])
        self._tested_bit[nodes] = branch_bit[selected]
        self._slots[self._child_slot(nodes, side)] = ~indices[selected]
        self._slots[self._child_slot(nodes, 1 - side)] = self._slots[slots]
        self._slots[slots] = nodes
        self._inner_nodes += len(nodes)
        return np.delete(indices, selected)

    def _descend(self, indices: np.ndarray, stop_bit: np.ndarray) -> np.ndarray:
        """Return the first slot on each tail's path that holds a leaf, or tests ``stop_bit`` or a later bit."""
        slots = self._groups[indices]
        active = np.arange(len(indices))
        while len(active):
            nodes = self._slots[slots[active]]
            should_descend = (nodes >= 0) & (self._tested_bit[nodes] < stop_bit[active])
            active = active[should_descend]
            nodes = nodes[should_descend]
            slots[active] = self._child_slot(
                nodes, self._bit(indices[active], self._tested_bit[nodes])
            )
        return slots

    def _bit(self, indices: np.ndarray, bit: np.ndarray) -> np.ndarray:
        return (self._tails[indices, bit >> 3] >> (7 - (bit & 7))) & 1

    def _child_slot(self, nodes: np.ndarray, side: np.ndarray) -> np.ndarray:
        return self._roots + 2 * nodes + side
