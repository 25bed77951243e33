"""Pre-tokenization for byte-level BPE: find the word boundaries that merges cannot cross.

A word is a run of letters, digits or other symbols with at most one leading space, a run of whitespace, an
English contraction, or a special token. Each boundary depends only on a few surrounding characters.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

MAX_CHARACTER_BYTES = 4

_LETTER, _DIGIT, _SIGN, _SPACE = range(4)
# Suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Unicode has letters, digits and whitespace only in its first four planes.
_N_CLASSIFIED_CODE_POINTS = 4 * 2**16
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class Splitter:
    """Pre-tokenizer that splits text by character class and at special tokens."""

    classes: np.ndarray
    specials: tuple[bytes, ...]

    @classmethod
    def of(cls, special_tokens: Sequence[bytes]) -> "Splitter":
        """Build a splitter that prefers the longest match when special tokens start at the same offset."""
        return cls(
            _character_classes(), tuple(sorted(special_tokens, key=len, reverse=True))
        )

    @property
    def lookahead(self) -> int:
        """Number of bytes needed after an offset to determine whether it is a word boundary."""
        return 2 * MAX_CHARACTER_BYTES + max(map(len, self.specials), default=0)

    def cuts(self, text: str, text_ends: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each word in the concatenated texts, followed by the end offset."""
        data = text.encode()
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        special_spans = np.searchsorted(
            byte_offsets, self._special_spans(data, text_ends)
        )
        is_hard_split = np.zeros(len(byte_offsets), bool)
        is_hard_split[[0, -1]] = is_hard_split[
            np.searchsorted(byte_offsets, text_ends)
        ] = is_hard_split[special_spans] = True

        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        is_split = is_hard_split | self._class_changes(code_points, is_hard_split)
        _split_contractions(code_points, is_hard_split, is_split)
        for start, end in special_spans:
            is_split[start + 1 : end] = False
        return byte_offsets[is_split]

    def _special_spans(self, data: bytes, text_ends: np.ndarray) -> np.ndarray:
        spans = []
        if any(token in data for token in self.specials):
            pattern = re.compile(b"|".join(map(re.escape, self.specials)))
            text_spans = pairwise([0, *text_ends, len(data)])
            spans = [
                match.span()
                for start, end in text_spans
                for match in pattern.finditer(data, start, end)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _class_changes(
        self, code_points: np.ndarray, is_hard_split: np.ndarray
    ) -> np.ndarray:
        """Mark word boundaries where the character class changes.

        The last whitespace character before a word is split from its run and, if it is a space, joins that word.
        """
        classes = self.classes.take(code_points, mode="clip")
        is_split = np.zeros(len(is_hard_split), bool)
        is_split[1:-1] = (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        is_split[:-2] |= (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_hard_split[1:-1]
        )
        return is_split


def _split_contractions(
    code_points: np.ndarray, is_hard_split: np.ndarray, is_split: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(is_split[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_hard_split[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_split[positions + 1], is_split[positions + 1 + len(suffix)] = False, True


def _character_classes() -> np.ndarray:
    """Classify code points using the Unicode version of the `tokenizers` library, which may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _DIGIT: "0", _SIGN: "!"}
    classes = np.full(_N_CLASSIFIED_CODE_POINTS + 1, _SIGN, np.uint8)
    for base in range(0, _N_CLASSIFIED_CODE_POINTS, len(_SURROGATES)):
        if base not in _SURROGATES:
            for _, (start, end) in split(
                "".join(map(chr, range(base, base + len(_SURROGATES))))
            ):
                matches = (
                    kind
                    for kind, example in examples.items()
                    if len(split(example + chr(base + end - 1))) == 1
                )
                classes[base + start : base + end] = next(matches, _SPACE)
    classes[ord(" ")] = _SPACE
    return classes
