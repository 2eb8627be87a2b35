"""SentencePiece text normalisation that tracks the source offset of every output byte."""

import re
from dataclasses import dataclass

import numpy as np

_SPACE = ord(" ")
_ESCAPED_SPACE = "▁".encode()

# Maps the start offset of a rule match to its end offset and replacement.
RuleMatches = dict[int, tuple[int, bytes]]


class CharacterMap:
    """A model's compiled rewrite rules: a double-array trie over source bytes, whose leaves point to replacements."""

    def __init__(self, precompiled_charsmap: bytes):
        trie_size = int.from_bytes(precompiled_charsmap[:4], "little")
        units = np.frombuffer(precompiled_charsmap[4 : 4 + trie_size], "<u4").astype(
            np.int64
        )
        # Unpack each unit's bit fields according to the darts-clone format.
        self._labels = units & 0x800000FF
        self._has_leaf = (units & 0x100) > 0
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self._replacements = precompiled_charsmap[4 + trie_size :]

    def longest_matches(self, source: np.ndarray) -> RuleMatches:
        """Find the longest matching rule at each position.

        The trie is traversed from all positions at once, advancing one byte per iteration.
        """
        if not len(self._offsets):
            return {}
        matches, depth = {}, 0
        starts = np.flatnonzero(source & 0xC0 != 0x80)
        nodes = np.full(len(starts), self._offsets[0])
        while len(starts):
            labels = source[starts + depth]
            nodes, depth = nodes ^ labels, depth + 1
            has_transition = self._labels[nodes] == labels
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            has_leaf = self._has_leaf[nodes]
            nodes = nodes ^ self._offsets[nodes]
            for start, replacement_offset in zip(
                starts[has_leaf].tolist(), self._values[nodes[has_leaf]].tolist()
            ):
                matches[start] = (
                    start + depth,
                    self._replacements[
                        replacement_offset : self._replacements.index(
                            0, replacement_offset
                        )
                    ],
                )
            in_bounds = starts + depth < len(source)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return matches


@dataclass(frozen=True)
class Normalizer:
    """A model's character map and whitespace settings. ``protected`` matches symbols that are never rewritten."""

    character_map: CharacterMap
    protected: re.Pattern | None
    add_dummy_space: bool
    remove_extra_spaces: bool
    escape_spaces: bool
    space_as_suffix: bool

    def __call__(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each of its bytes, plus one for its end."""
        matches, start_offset = self._matches(source), 0
        text, offsets = _apply_rewrite_rules(source, matches)
        if self.remove_extra_spaces:
            (text, offsets), start_offset = _collapse_spaces(
                text, offsets
            ), _skip_leading_spaces(source, matches)
        if not source or (self.remove_extra_spaces and not text):
            return b"", offsets[-1:]
        if self.add_dummy_space and not self.space_as_suffix:
            text = b" " + text
            offsets = np.concatenate([[start_offset], offsets], dtype=np.int32)
        space = _ESCAPED_SPACE if self.escape_spaces else b" "
        offsets = np.repeat(
            offsets,
            (np.frombuffer(text + b".", np.uint8) == _SPACE) * (len(space) - 1) + 1,
        )
        text = text.replace(b" ", space)
        end = len(text)
        while self.remove_extra_spaces and text.endswith(space, 0, end):
            end -= len(space)
        if self.add_dummy_space and self.space_as_suffix:
            return text[:end] + space, np.pad(
                offsets[: end + 1], (0, len(space)), "edge"
            )
        return text[:end], offsets[: end + 1]

    def _matches(self, source: bytes) -> RuleMatches:
        matches = self.character_map.longest_matches(np.frombuffer(source, np.uint8))
        if self.protected:
            matches |= {
                match.start(): (match.end(1), match[1])
                for match in self.protected.finditer(source)
            }
        return matches


def _apply_rewrite_rules(
    source: bytes, matches: RuleMatches
) -> tuple[bytes, np.ndarray]:
    """Apply the longest matching rules from left to right, copying unmatched characters unchanged."""
    offsets = np.arange(len(source) + 1, dtype=np.int32)
    if not source.isascii():
        offsets[:-1][np.frombuffer(source, np.uint8) & 0xC0 == 0x80] = 0
        offsets = np.maximum.accumulate(offsets)
    text_chunks, offset_chunks, cursor = [], [], 0
    for start, (end, replacement) in sorted(matches.items()):
        if start >= cursor:
            text_chunks += source[cursor:start], replacement
            offset_chunks += offsets[cursor:start], np.full(
                len(replacement), start, np.int32
            )
            cursor = end
    return b"".join([*text_chunks, source[cursor:]]), np.concatenate(
        [*offset_chunks, offsets[cursor:]]
    )


def _skip_leading_spaces(source: bytes, matches: RuleMatches) -> int:
    position = 0
    while (
        match := matches.get(position, (position + 1, source[position : position + 1]))
    )[1] == b" ":
        position = match[0]
    return position


def _collapse_spaces(text: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Remove leading spaces and collapse consecutive spaces into one."""
    data = np.frombuffer(b" " + text, np.uint8)
    keep_mask = (data[1:] != _SPACE) | (data[:-1] != _SPACE)
    return data[1:][keep_mask].tobytes(), offsets[np.append(keep_mask, True)]
