"""Load a SentencePiece model file into lookup tables for encoding and decoding."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from starsieve.llm.pieces.rules import ReplacementTrie

SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# Sentinel rank for a pair of pieces that cannot be merged.
NO_RANK = (1 << 31) - 1

# Field numbers and enum values from the model file's Protocol Buffers schema.
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _MARK_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _ADDED, _UNUSED, _BYTE = range(1, 7)
_BPE_MODEL_TYPE = 2


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and raw value of each field in a Protocol Buffers message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] & 0x80:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * n for n, byte in enumerate(message[start:pos]))

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : (pos := pos + size)]


def _build_merge_tables(
    ids: Mapping[str, int], scores: Sequence[float]
) -> tuple[np.ndarray, ...]:
    """Build the ``pairs``, ``merged`` and ``ranks`` tables from the normal pieces in ``ids``."""
    merges = sorted(
        (ids[text[:split]] * len(scores) + ids[text[split:]], piece_id)
        for text, piece_id in ids.items()
        for split in range(1, len(text))
        if text[:split] in ids and text[split:] in ids
    )
    pairs, merged = np.array([*merges, (len(scores) ** 2, 0)]).T.copy()
    ranks = np.unique(np.negative(scores), return_inverse=True)[1][merged]
    return pairs, merged.astype(np.int32), ranks.astype(np.int32)


def _build_character_table(ids: Mapping[str, int]) -> np.ndarray:
    """Map each code point to its piece id, or -1 if it has none. The last entry is always -1."""
    char_ids = {ord(text): piece_id for text, piece_id in ids.items() if len(text) == 1}
    characters = np.full(max(char_ids) + 2, -1, np.int32)
    characters[list(char_ids)] = list(char_ids.values())
    return characters


def _build_joinable_table(texts: Iterable[str]) -> np.ndarray:
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    # 0xFF is a safe separator because it never occurs in UTF-8.
    encoded = np.frombuffer(b"\xff".join(map(str.encode, texts)), np.uint8)
    joinable[encoded[:-1], encoded[1:]] = True
    return joinable.ravel()


def _build_surface_forms(
    texts: Sequence[str], kinds: Sequence[int], unknown_surface: bytes, trims: bool
) -> pa.Array:
    regular_forms, initial_forms = [], []
    for text, kind in zip(texts, kinds, strict=True):
        piece_bytes = bytes.fromhex(text[3:5]) if kind == _BYTE else text.encode()
        regular_forms.append(
            {_UNKNOWN: unknown_surface, _CONTROL: b""}.get(kind, piece_bytes)
        )
        is_trimmed = trims and kind in (_NORMAL, _ADDED)
        initial_forms.append(
            piece_bytes.removeprefix(b" ") if is_trimmed else regular_forms[-1]
        )
    return pa.array(
        [*regular_forms, *initial_forms, REPLACEMENT_CHAR.encode()], pa.large_binary()
    )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The pieces and normalisation rules of a BPE model. Spaces are stored unescaped.

    ``rewriting`` holds the character map rules, preceded by the rules that exempt user-defined
    symbols from them. ``added`` matches those symbols in normalised text, and ``added_ids`` holds
    their ids. Without byte fallback, ``unknown_id`` is set and all ``byte_ids`` are equal to it.

    ``pairs`` holds the sorted keys of mergeable id pairs; ``merged`` and ``ranks`` give the
    resulting piece and its rank, which is lower for a higher score. ``joinable`` indicates whether
    two bytes are adjacent in any piece or character. ``surfaces`` holds the decoded bytes of each
    id, then the decoded bytes of each id at the start of a text, and finally ``REPLACEMENT_CHAR``.
    An id counts as being at the start of a text if ``is_silent`` is true for all preceding ids.
    """

    size: int
    adds_prefix: bool
    squeezes_spaces: bool
    rewriting: Sequence[ReplacementTrie]
    added: ReplacementTrie | None
    added_ids: np.ndarray
    unknown_id: int | None
    characters: np.ndarray
    byte_ids: np.ndarray
    is_control: np.ndarray
    is_silent: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    ranks: np.ndarray
    joinable: np.ndarray
    surfaces: pa.Array

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a model, raising ``ValueError`` if its ids cannot be reproduced exactly."""
        fields = list(_fields(Path(path).read_bytes()))
        # Repeated occurrences of a message are merged, with later fields taking precedence.
        trainer, normalizer, denormalizer = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        entries = [dict(_fields(value)) for number, value in fields if number == _PIECE]
        kinds = np.array([entry.get(_KIND, _NORMAL) for entry in entries])
        escaped_texts = [entry[_TEXT].decode() for entry in entries]
        texts = [text.replace(SPACE_SYMBOL, " ") for text in escaped_texts]
        normal_ids = {
            texts[piece_id]: piece_id
            for piece_id in np.flatnonzero(kinds == _NORMAL).tolist()
        }
        requirements = {
            "be BPE": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
            "put spaces before words": not trainer.get(_SPACE_AS_SUFFIX),
            "map no characters after decoding": not denormalizer.get(_CHARACTER_MAP),
            "mark all spaces": normalizer.get(_MARK_SPACES, 1)
            and " " not in "".join(escaped_texts),
            "have no unused pieces": _UNUSED not in kinds,
            "have a piece for each character that it uses": set("".join(normal_ids))
            <= normal_ids.keys(),
        }
        if unmet := [
            description for description, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"the model in {path} must {' and '.join(unmet)}")

        added_ids = np.flatnonzero(kinds == _ADDED).tolist()
        normalization_rules = []
        if character_map := normalizer.get(_CHARACTER_MAP):
            exemptions = (
                [
                    ReplacementTrie.keeping(
                        [escaped_texts[piece_id] for piece_id in added_ids]
                    )
                ]
                if added_ids
                else []
            )
            normalization_rules = [
                *exemptions,
                ReplacementTrie.from_character_map(character_map),
            ]
        unknown_id = kinds.tolist().index(_UNKNOWN)
        byte_ids = np.full(256, unknown_id, np.int32)
        for piece_id in np.flatnonzero(kinds == _BYTE):
            byte_ids[int(texts[piece_id][3:5], 16)] = piece_id
        adds_prefix, collapses_spaces = (
            bool(normalizer.get(number, 1))
            for number in (_DUMMY_PREFIX, _SQUEEZE_SPACES)
        )
        scores = [
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ]
        pairs, merged, ranks = _build_merge_tables(normal_ids, scores)
        unknown_surface = trainer.get(
            _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
        )
        return cls(
            size=len(texts),
            adds_prefix=adds_prefix,
            squeezes_spaces=collapses_spaces,
            rewriting=normalization_rules,
            added=(
                ReplacementTrie.keeping([texts[piece_id] for piece_id in added_ids])
                if added_ids
                else None
            ),
            added_ids=np.array(added_ids, np.int32),
            unknown_id=None if trainer.get(_BYTE_FALLBACK) else unknown_id,
            characters=_build_character_table(normal_ids),
            byte_ids=byte_ids,
            is_control=kinds == _CONTROL,
            is_silent=(kinds == _CONTROL)
            | [collapses_spaces and text == " " for text in texts],
            pairs=pairs,
            merged=merged,
            ranks=ranks,
            joinable=_build_joinable_table(normal_ids),
            surfaces=_build_surface_forms(
                texts,
                kinds.tolist(),
                unknown_surface,
                trims=adds_prefix or collapses_spaces,
            ),
        )

    def merges(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each pair's merge rank and merged id. The id is meaningless for ``NO_RANK``."""
        keys = left.astype(np.int64) * self.size + right
        indices = self.pairs.searchsorted(keys)
        return (
            np.where(self.pairs[indices] == keys, self.ranks[indices], NO_RANK),
            self.merged[indices],
        )

    def symbols(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unmerged ids of UTF-8 encoded words and the number of ids per word.

        A character without a piece of its own falls back to the pieces of its bytes.
        """
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_ids = self.characters.take(code_points, mode="clip")
        ids = self.byte_ids[data]
        keep_mask = (char_ids < 0).repeat(np.diff(starts, append=len(data)))
        known_starts = starts[char_ids >= 0]
        ids[known_starts], keep_mask[known_starts] = char_ids[char_ids >= 0], True
        positions = np.flatnonzero(keep_mask)
        return ids[positions], np.diff(positions.searchsorted(offsets))

    def symbols_of(self, piece_id: int) -> np.ndarray:
        """Decompose a piece into its unmerged ids."""
        surface = self.surfaces[piece_id].as_py()
        if len(surface) == 1:
            return np.array([piece_id], np.int32)
        return self.characters[list(map(ord, surface.decode()))]
