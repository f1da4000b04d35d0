"""Vectorized pre-tokenization for byte-level BPE. Splits a whole batch into words, equivalent to matching

's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import unicodedata

import numpy as np

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_SPACE_CONTROLS = "\t\n\v\f\r\x85"


def find_word_starts(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a word-start mask over the UTF-8 bytes plus the end position. ``boundaries`` delimits the texts."""
    char_classes = _classify_bytes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is an ASCII space.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1:-1]
    )
    is_word_start[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    while (is_continuation := data[last_spaces] >> 6 == 2).any():
        last_spaces -= is_continuation
    is_word_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return is_word_start


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of its character. Each distinct character is looked up only once."""
    ascii_classes = bytes(_kind(chr(byte)) for byte in range(128)).ljust(256)
    char_classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 128)
    text = data[non_ascii].tobytes().decode(errors="surrogateescape")
    codepoints, inverse = np.unique(
        np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"),
        return_inverse=True,
    )
    characters = list(map(chr, codepoints))
    byte_lengths = np.int64(
        [len(character.encode(errors="surrogateescape")) for character in characters]
    )
    char_classes[non_ascii] = np.repeat(
        np.uint8(list(map(_kind, characters)))[inverse], byte_lengths[inverse]
    )
    return char_classes


def _kind(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cn":
        # The character may be newer than Python's Unicode database, so fall back to the tokenizers regex engine.
        from tokenizers import Regex
        from tokenizers.pre_tokenizers import Split

        splitters = {name: Split(Regex(rf"\p{{{name}}}"), "removed") for name in "LN"}
        category = next(
            (
                name
                for name, split in splitters.items()
                if not split.pre_tokenize_str(character)
            ),
            category,
        )
    if character in _SPACE_CONTROLS:
        return _SPACE
    return {"L": _LETTER, "N": _NUMBER, "Z": _SPACE}.get(category[0], _OTHER)
