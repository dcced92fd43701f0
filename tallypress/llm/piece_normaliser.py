"""SentencePiece text normalisation that tracks the source offset of each output byte."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Protobuf field numbers in the model file, one line per message: model, piece, trainer spec and
# normaliser spec.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_KIND = 1, 3
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP, _DUMMY_SPACE, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
# Piece type for user-defined symbols, which are matched before normalisation.
_USER_DEFINED = 4

_SPACE = ord(" ")
_ESCAPED_SPACE = "▁".encode()


class CharacterMap:
    """Precompiled normalisation rules: a double-array trie mapping byte sequences to replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, offset=4).astype(
            np.int64
        )
        self._labels = units & (1 << 31 | 0xFF)
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 1 << 9) >> 6)
        )
        self._ends_rule = units & 1 << 8 > 0
        self._values = units & (1 << 31) - 1
        self._strings = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        self._string_ends = np.flatnonzero(self._strings == 0)

    def rewrite(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the rules using leftmost-longest matching, leaving unmatched bytes unchanged.

        Returns the rewritten text, the output byte count per input byte, and the deletion offsets.
        """
        match_lengths, replacement_offsets = self._longest_rules(
            text, np.flatnonzero(text & 0xC0 != 0x80)
        )
        # Offsets index a virtual buffer of the replacement strings followed by the input text.
        offsets = len(self._strings) + np.arange(len(text))
        sizes = np.ones(len(text), np.int64)
        match_starts, consumed = [], 0
        for start in np.flatnonzero(match_lengths).tolist():
            if start >= consumed:
                consumed = start + match_lengths[start]
                sizes[start:consumed] = 0
                match_starts.append(start)
        offsets[match_starts] = replacement_offsets[match_starts]
        ends = self._string_ends[
            np.searchsorted(self._string_ends, replacement_offsets[match_starts])
        ]
        sizes[match_starts] = ends - replacement_offsets[match_starts]
        gather_idx = np.repeat(offsets - np.cumsum(sizes) + sizes, sizes) + np.arange(
            sizes.sum()
        )
        is_replacement = gather_idx < len(self._strings)
        rewritten = text[np.maximum(gather_idx - len(self._strings), 0)]
        rewritten[is_replacement] = self._strings[gather_idx[is_replacement]]
        return rewritten, sizes, np.compress(sizes[match_starts] == 0, match_starts)

    def _longest_rules(
        self, text: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match length and its replacement offset for each position.

        Traverses the trie from all start positions at once, byte by byte, until none can advance.
        """
        match_lengths, replacement_offsets = np.zeros((2, len(text)), np.int64)
        nodes = np.full(len(starts), self._children[0])
        depth = 0
        while len(starts):
            in_bounds = starts + depth < len(text)
            starts, next_bytes = starts[in_bounds], text[starts[in_bounds] + depth]
            nodes = nodes[in_bounds] ^ next_bytes
            has_transition = self._labels[nodes] == next_bytes
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_terminal = self._ends_rule[nodes]
            nodes = self._children[nodes]
            match_lengths[starts[is_terminal]] = depth
            replacement_offsets[starts[is_terminal]] = self._values[nodes[is_terminal]]
        return match_lengths, replacement_offsets


@dataclass(frozen=True)
class Normaliser:
    """The normalisation that a SentencePiece model applies before tokenisation."""

    rules: CharacterMap | None
    space: bytes
    squeezes_spaces: bool
    adds_space: bool
    space_is_suffix: bool

    @classmethod
    def of_model(cls, model: bytes) -> Normaliser:
        """Load from a serialised model. Raises ValueError if its rules alter a user-defined piece."""
        fields = list(_iter_protobuf_fields(model))
        trainer_spec, normaliser_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_number)
                )
            )
            for spec_number in (_TRAINER, _NORMALISER)
        )
        rules = (
            CharacterMap(normaliser_spec[_CHARACTER_MAP])
            if normaliser_spec.get(_CHARACTER_MAP)
            else None
        )
        if rules:
            _validate_user_pieces(
                rules, [value for number, value in fields if number == _PIECES]
            )
        return cls(
            rules,
            _ESCAPED_SPACE if normaliser_spec.get(_ESCAPE_SPACES, 1) else b" ",
            bool(normaliser_spec.get(_SQUEEZE_SPACES, 1)),
            bool(normaliser_spec.get(_DUMMY_SPACE, 1)),
            bool(trainer_spec.get(_SPACE_AS_SUFFIX, 0)),
        )

    def align(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Normalise valid UTF-8 and return it with a source offset per byte, plus the end offset."""
        text = np.frombuffer(source, np.uint8)
        end = len(source)
        offsets = np.maximum.accumulate(
            np.arange(end, dtype=np.int32) * (text & 0xC0 != 0x80)
        )
        start, deletions = 0, []
        if self.rules:
            text, sizes, deletions = self.rules.rewrite(text)
            offsets = np.repeat(offsets, sizes)
        if self.squeezes_spaces:
            keep = text != _SPACE
            keep[1:] |= keep[:-1]
            text, offsets = text[keep], offsets[keep]
            # The first piece's span excludes leading spaces but includes deleted characters.
            start = min([*offsets[:1], *deletions[:1], end])
        if start == end:
            return b"", np.array([end], np.int32)

        normalised = text.tobytes().replace(b" ", self.space)
        offsets = np.repeat(offsets, np.where(text == _SPACE, len(self.space), 1))
        if self.adds_space and not self.space_is_suffix:
            normalised = self.space + normalised
            offsets = np.concatenate(
                [np.full(len(self.space), start, np.int32), offsets]
            )
        if self.squeezes_spaces:
            size = len(normalised.decode().rstrip(self.space.decode()).encode())
            if size < len(normalised):
                normalised, offsets, end = (
                    normalised[:size],
                    offsets[:size],
                    offsets[size],
                )
        if self.adds_space and self.space_is_suffix:
            normalised += self.space
        end_offsets = np.full(len(normalised) - len(offsets) + 1, end, np.int32)
        return normalised, np.concatenate([offsets, end_offsets])


def disable_normalisation(model: bytes) -> bytes:
    """Return a model for pre-normalised text. Appended protobuf fields override earlier values."""
    overrides = bytes(
        [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_SPACE << 3, 0, _SQUEEZE_SPACES << 3, 0]
    )
    return model + bytes([_NORMALISER << 3 | 2, len(overrides)]) + overrides


def _validate_user_pieces(rules: CharacterMap, pieces: list[bytes]) -> None:
    for piece in (dict(_iter_protobuf_fields(piece)) for piece in pieces):
        if piece.get(_PIECE_KIND) == _USER_DEFINED:
            text = np.frombuffer(piece[_PIECE_TEXT], np.uint8)
            if not np.array_equal(rules.rewrite(text)[0], text):
                raise ValueError(
                    f"The character map alters the piece {piece[_PIECE_TEXT]!r}."
                )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size
