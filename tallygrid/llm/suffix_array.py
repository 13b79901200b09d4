"""Non-recursive suffix array construction by Lyndon grouping (Baier, 2016).

Phase one groups suffixes by their longest Lyndon prefix. Suffixes are initially grouped by first
byte, and the groups are processed in descending order. Each member extends the prefix of its
previous smaller suffix, which moves to a new group just above its old one. Phase two processes the
groups in ascending order and sorts each one by the ranks of the suffixes that follow the prefixes,
which are already known at that point (Bertram, Ellert and Fischer, 2021).

Groups depend on each other within a text but not across texts, so texts are sorted in batches:
one vectorised NumPy step processes the current group of every text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallygrid.llm import arrays


class _GroupingStep(NamedTuple):
    """One finalised group per text.

    Each member consists of `repeats` copies of its Lyndon prefix followed by the suffix at `rest`.
    """

    first_slots: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    repeats: np.ndarray
    rest: np.ndarray


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array of each `data[offsets[i]:offsets[i + 1]]`, as indices into `data`."""
    # Insert sentinel 0 before each text and after the last. It terminates one text and is the root
    # of the next.
    symbols = np.insert(data.astype(np.int16) + 1, offsets, 0)
    sentinel_positions = offsets + np.arange(len(offsets))
    num_symbols = len(symbols)

    rank = np.zeros(num_symbols, np.int64)
    for step in reversed(list(_iter_lyndon_groups(symbols, sentinel_positions))):
        sort_key = (
            step.first_slots.repeat(step.sizes) + step.repeats
        ) * num_symbols + rank[step.rest]
        rank[step.members[sort_key.argsort()]] = arrays.concat_ranges(
            step.first_slots, step.sizes
        )

    is_byte = symbols > 0
    suffix_array = np.empty(num_symbols, np.int64)
    suffix_array[rank[is_byte]] = np.arange(len(data))
    return suffix_array[is_byte]


def _iter_lyndon_groups(
    symbols: np.ndarray, sentinel_positions: np.ndarray
) -> Iterator[_GroupingStep]:
    """Yield groups of suffixes with the same longest Lyndon prefix, in descending order."""
    groups = _SuffixGroups(symbols, sentinel_positions)
    # Doubly linked list of unprocessed suffixes. Each suffix's prefix extends to the next entry.
    prev_suffix = np.arange(-1, len(symbols) - 1)
    next_suffix = np.arange(1, len(symbols) + 1)
    sentinel_slots = sentinel_positions[:-1]
    last_slots = sentinel_positions[1:] - 1
    while (is_active := last_slots > sentinel_slots).any():
        sentinel_slots = sentinel_slots[is_active]
        last_slots = last_slots[is_active]
        first_slots, members = groups.ending_at(last_slots)

        # Members that are adjacent in the list share the same previous smaller suffix.
        predecessors = prev_suffix[members]
        is_chain_start = np.ones(len(members) + 1, bool)
        is_chain_start[1:-1] = predecessors[1:] != members[:-1]
        chain_offsets = is_chain_start.nonzero()[0]
        chain_lengths = chain_offsets[1:] - chain_offsets[:-1]
        prev_smaller = predecessors[chain_offsets[:-1]]
        successors = next_suffix[members[chain_offsets[1:] - 1]]
        next_suffix[prev_smaller], prev_suffix[successors] = successors, prev_smaller

        repeats = chain_offsets[1:].repeat(chain_lengths) - np.arange(len(members))
        yield _GroupingStep(
            first_slots,
            last_slots - first_slots + 1,
            members,
            repeats,
            successors.repeat(chain_lengths),
        )
        is_byte = symbols[prev_smaller] > 0
        groups.promote(prev_smaller[is_byte], chain_lengths[is_byte])
        last_slots = first_slots - 1


class _SuffixGroups:
    """An ordered partition of the suffixes. Each group is identified by its first slot.

    A group's member list is written once, on creation. Members that have since moved to another
    group are filtered out on read.
    """

    def __init__(self, symbols: np.ndarray, sentinel_positions: np.ndarray) -> None:
        num_symbols = len(symbols)
        (
            self._group_of,
            self._size,
            self._first_slot,
            self._list_start,
            self._list_length,
        ) = np.zeros((5, num_symbols), np.int64)
        self._lists = np.empty(2 * num_symbols, np.int64)
        self._listed = 0
        sort_key = (
            arrays.offsets_to_row_indices(np.append(sentinel_positions, num_symbols))
            * 257
            + symbols
        )
        sorted_entries = np.sort(sort_key << 32 | np.arange(num_symbols))
        run_offsets = arrays.find_run_offsets(sorted_entries >> 32)
        self._form(sorted_entries & 0xFFFFFFFF, run_offsets, run_offsets[:-1])

    def ending_at(self, last_slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first slots and members (in text order) of groups ending at `last_slots`."""
        group_ids = self._first_slot[last_slots]
        lengths = self._list_length[group_ids]
        candidates = self._lists[
            arrays.concat_ranges(self._list_start[group_ids], lengths)
        ]
        members = candidates[self._group_of[candidates] == group_ids.repeat(lengths)]
        members.sort()
        return group_ids, members

    def promote(self, suffixes: np.ndarray, chain_lengths: np.ndarray) -> None:
        """Move suffixes to new groups at the top of their old ones, by ascending chain length."""
        sort_key = self._group_of[suffixes] << 32 | chain_lengths
        order = sort_key.argsort()
        sort_key = sort_key[order]
        source_groups = sort_key >> 32
        old_offsets = arrays.find_run_offsets(source_groups)
        new_offsets = arrays.find_run_offsets(sort_key)
        old_groups = source_groups[old_offsets[:-1]]
        num_moved = old_offsets[1:] - old_offsets[:-1]
        self._size[old_groups] = num_remaining = self._size[old_groups] - num_moved
        self._first_slot[old_groups + np.maximum(num_remaining - 1, 0)] = old_groups
        slots = arrays.concat_ranges(old_groups + num_remaining, num_moved)
        self._form(suffixes[order], new_offsets, slots[new_offsets[:-1]])

    def _form(
        self, members: np.ndarray, run_offsets: np.ndarray, group_ids: np.ndarray
    ) -> None:
        sizes = run_offsets[1:] - run_offsets[:-1]
        self._group_of[members] = group_ids.repeat(sizes)
        self._size[group_ids] = self._list_length[group_ids] = sizes
        self._first_slot[group_ids + sizes - 1] = group_ids
        self._list_start[group_ids] = self._listed + run_offsets[:-1]
        self._lists[self._listed : self._listed + len(members)] = members
        self._listed += len(members)
