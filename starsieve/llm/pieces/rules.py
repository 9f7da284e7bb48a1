"""Vectorised multi-pattern search and replace, traversing a trie from all text positions at once.

Used for a model's normalisation character map (such as NFKC) and its user-defined symbols.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from starsieve.llm.arrays import get_bytes_and_offsets, lengths_to_offsets

_NOT_FOUND = -1


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array of the byte slices between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into a 16-bit integer."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


@dataclass(frozen=True, eq=False)
class ReplacementTrie:
    """A byte-level trie of patterns and their replacements.

    ``edges`` holds the sorted transition keys, encoded as ``state * 256 + byte``. For each edge,
    ``targets`` holds the next state and ``rule_nos`` the rule whose pattern ends there, if any.
    """

    root: int
    edges: np.ndarray
    targets: np.ndarray
    rule_nos: np.ndarray
    replacements: pa.Array

    @classmethod
    def keeping(cls, patterns: Sequence[str]) -> ReplacementTrie:
        """Build identity rules that match one or more patterns and leave them unchanged."""
        targets, rule_ids = {}, {}
        for rule_id, pattern in enumerate(patterns):
            state = 0
            for byte in pattern.encode():
                edge = state << 8 | byte
                state = targets.setdefault(edge, len(targets) + 1)
            rule_ids[edge] = rule_id
        table = [
            (edge, targets[edge], rule_ids.get(edge, _NOT_FOUND))
            for edge in sorted(targets)
        ]
        return cls(
            0, *np.transpose(table).copy(), pa.array(patterns, pa.large_binary())
        )

    @classmethod
    def from_character_map(cls, compiled: bytes) -> ReplacementTrie:
        """Parse a character map: a size header, a double-array trie, then the replacements."""
        size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
        replacements = compiled[4 + size :].split(b"\0")
        starts = lengths_to_offsets(
            [len(replacement) + 1 for replacement in replacements]
        )

        # A unit holds either a replacement's start (top bit set) or a byte, two flags and an offset.
        indices = np.arange(len(units))
        byte = units & 0xFF
        is_terminal = units & 0x100 != 0
        targets = indices ^ (units >> 10 << np.where(units & 0x200, 8, 0))
        rule_ids = starts.searchsorted(units.take(targets, mode="clip") & 0x7FFFFFFF)
        table = np.stack(
            [
                (indices ^ byte) << 8 | byte,
                targets,
                np.where(is_terminal, rule_ids, _NOT_FOUND),
            ]
        )
        table = table[:, (units >> 31 == 0) & (byte != 0)]
        table = table.take(table[0].argsort(), axis=1)
        return cls(int(targets[0]), *table, pa.array(replacements, pa.large_binary()))

    def _step(
        self, states: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance by one byte and return the next states and matched rules, or ``_NOT_FOUND``."""
        keys = states << 8 | next_bytes
        edge = self.edges.searchsorted(keys).clip(max=len(self.edges) - 1)
        exists = self.edges[edge] == keys
        return tuple(
            np.where(exists, values[edge], _NOT_FOUND)
            for values in (self.targets, self.rule_nos)
        )

    @cached_property
    def _may_start(self) -> np.ndarray:
        """Whether each byte pair can start a match. This prefilter rules out most positions."""
        first, second = np.divmod(np.arange(1 << 16), 256)
        states, rule_ids = self._step(np.full(1 << 16, self.root), first)
        return (rule_ids != _NOT_FOUND) | (self._step(states, second)[0] != _NOT_FOUND)

    def longest(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find the longest match at each position, without crossing text boundaries.

        Returns three rows: starts, ends and rule ids.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(
            self._may_start.take(pack_byte_pairs(np.pad(data, (0, 1))))
        )
        ends = starts.copy()
        rule_ids = np.full(len(starts), _NOT_FOUND)
        active = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), self.root)
        while len(active):
            (states, matched_rules), positions = (
                self._step(states, data[positions]),
                positions + 1,
            )
            hits = matched_rules != _NOT_FOUND
            ends[active[hits]], rule_ids[active[hits]] = (
                positions[hits],
                matched_rules[hits],
            )
            can_advance = (states != _NOT_FOUND) & ~is_boundary[positions]
            active = active[can_advance]
            positions = positions[can_advance]
            states = states[can_advance]
        return np.stack([starts, ends, rule_ids])[:, rule_ids != _NOT_FOUND]


def select_leftmost_matches(matches: np.ndarray) -> np.ndarray:
    """Greedily select non-overlapping matches from left to right, breaking ties by input order."""
    matches = matches[:, matches[0].argsort(kind="stable")]
    starts, ends, _ = matches
    overlapping = np.flatnonzero(starts[1:] < np.maximum.accumulate(ends)[:-1]) + 1
    is_selected = np.ones(len(starts), bool)
    last_end = 0
    for index in overlapping.tolist():
        if is_selected[index - 1]:
            last_end = ends[index - 1]
        is_selected[index] = starts[index] >= last_end
    return matches[:, is_selected]


def apply_replacements(texts: pa.Array, tries: Sequence[ReplacementTrie]) -> pa.Array:
    """Replace the leftmost-longest matches. At the same position, earlier tries take precedence."""
    if not tries:
        return texts
    data, text_offsets = get_bytes_and_offsets(texts)
    replacements = [trie.replacements for trie in tries]
    *rule_offsets, n_rules = lengths_to_offsets(list(map(len, replacements)))
    matches = [trie.longest(data, text_offsets) for trie in tries]
    for (_, _, rule_ids), rule_offset in zip(matches, rule_offsets, strict=True):
        rule_ids += rule_offset
    starts, ends, rule_ids = select_leftmost_matches(np.concatenate(matches, axis=1))

    split_points = np.unique(np.concatenate([text_offsets, starts, ends]))
    source_indices = n_rules + np.arange(len(split_points) - 1)
    source_indices[split_points.searchsorted(starts)] = rule_ids
    segments = pa.concat_arrays([*replacements, to_binary(data, split_points)]).take(
        source_indices
    )
    data, offsets = get_bytes_and_offsets(segments)
    return to_binary(data, offsets[split_points.searchsorted(text_offsets)]).cast(
        texts.type
    )
