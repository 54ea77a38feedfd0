"""Non-recursive suffix array construction by grouping (GSACA).

See Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array Construction" (CPM 2016). The first phase
groups suffixes by their longest Lyndon prefix, and the second sorts each group by the suffix following that prefix.

Both phases process a text one group at a time, so this implementation vectorises across texts: each step handles the
next group of every text. It also sorts the few suffixes in a step instead of bucketing by count as the paper does.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillgate.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    find_runs_from_breaks,
)


class _LyndonGroups(NamedTuple):
    """One finalised group per text. Each member is one or more copies of its Lyndon prefix followed by ``rest``."""

    members: np.ndarray
    tiers: np.ndarray
    rest: np.ndarray
    ranks: np.ndarray


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the byte strings in ``data``, as positions into ``data``."""
    # Prefix each text with a sentinel that sorts before every byte and also terminates the previous text.
    sentinels = lengths_to_offsets(lengths + 1)[:-1]
    positions = concat_ranges(sentinels + 1, lengths)
    symbols = np.zeros(len(data) + len(lengths), np.uint16)
    symbols[positions] = data + np.uint16(1)

    # A suffix's remainder is in a lower group, so ascending order guarantees it has already been ranked.
    rank = np.zeros(len(symbols) + 1, np.int64)
    for groups in reversed(
        list(_descending_lyndon_groups(symbols, sentinels, lengths))
    ):
        rank[
            groups.members[(groups.tiers * len(rank) + rank[groups.rest]).argsort()]
        ] = groups.ranks

    suffix_array = np.empty(len(symbols), np.int64)
    suffix_array[rank[positions]] = np.arange(len(data))
    return suffix_array[positions]


def _descending_lyndon_groups(
    symbols: np.ndarray, sentinels: np.ndarray, lengths: np.ndarray
) -> Iterator[_LyndonGroups]:
    """Yield finalised Lyndon groups in descending order.

    The current prefixes of the unprocessed suffixes partition the text. Prefixes in the highest group cannot be
    extended further. Each run of them is appended to the preceding prefix, which starts at the previous smaller
    suffix, and that suffix is then promoted above the others in its group.
    """
    groups = _SuffixGroups(symbols, lengths_to_segment_ids(lengths + 1))
    prefix_end = np.arange(1, len(symbols) + 1)
    previous_smaller = np.arange(-1, len(symbols))

    low = sentinels[lengths > 0]
    high = (sentinels + lengths)[lengths > 0]
    while len(high):
        current = groups.ending_at[high]
        members = groups.members(current)
        sizes = groups.size[current]
        ends = prefix_end[members]
        run_starts, run_lengths = find_runs_from_breaks(
            ends[:-1] != members[1:], len(members)
        )
        run_ends = run_starts + run_lengths - 1
        parents = previous_smaller[members[run_starts]]
        remainders = ends[run_ends]

        # The remainder sorts before another copy of the prefix, so suffixes with fewer repetitions come first.
        sort_keys = (
            current.repeat(sizes)
            + run_ends.repeat(run_lengths)
            - np.arange(len(members))
        )
        yield _LyndonGroups(
            members,
            sort_keys,
            remainders.repeat(run_lengths),
            concat_ranges(current, sizes),
        )

        prefix_end[parents], previous_smaller[remainders] = remainders, parents
        groups.promote(parents, run_lengths)
        unfinished = current - 1 > low
        low = low[unfinished]
        high = current[unfinished] - 1


class _SuffixGroups:
    """Sorted suffix groups. Each group covers a contiguous range of ranks and uses the first rank as its id."""

    def __init__(self, symbols: np.ndarray, text_ids: np.ndarray) -> None:
        self.size, self.ending_at, self._group_of, self._list_start, self._list_size = (
            np.zeros((5, len(symbols)), np.int64)
        )
        # Append-only buffer of each group's initial members. A suffix is appended again whenever it changes group.
        self._lists = np.empty(2 * len(symbols), np.int64)
        self._listed = 0

        keys = text_ids * 257 + symbols
        order = symbols.argsort(kind="stable")
        run_starts, sizes = find_runs(keys[order])
        self._found(
            lengths_to_offsets(np.bincount(keys))[keys[order[run_starts]]],
            order,
            run_starts,
            sizes,
        )

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes currently in each group, ordered by position."""
        counts = self._list_size[groups]
        candidates = self._lists[concat_ranges(self._list_start[groups], counts)]
        return candidates[self._group_of[candidates] == groups.repeat(counts)]

    def promote(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move suffixes to the highest ranks of their groups, creating one new group per repeat count."""
        keys = self._group_of[suffixes] << 32 | repeat_counts
        order = keys.argsort(kind="stable")
        keys = keys[order]
        run_starts, sizes = find_runs(keys)
        old_groups = keys[run_starts] >> 32
        new_groups = (
            old_groups
            + self.size[old_groups]
            - (keys.searchsorted(old_groups + 1 << 32) - run_starts)
        )

        np.subtract.at(self.size, old_groups, sizes)
        old_groups = old_groups[self.size[old_groups] > 0]
        self.ending_at[old_groups + self.size[old_groups] - 1] = old_groups
        self._found(new_groups, suffixes[order], run_starts, sizes)

    def _found(
        self,
        groups: np.ndarray,
        members: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.size[groups] = self._list_size[groups] = sizes
        self.ending_at[groups + sizes - 1] = groups
        self._group_of[members] = groups.repeat(sizes)
        self._list_start[groups] = self._listed + offsets
        self._lists[self._listed : self._listed + len(members)] = members
        self._listed += len(members)
