"""Find top-level object boundaries in a byte range of concatenated JSON without parsing the objects.

Scanning a range requires only the :class:`ScanState` at its start. A range's state transition can be computed without
knowing that state, so the ranges of a file are read in parallel. This follows the bit-parallel scan of
Langdale and Lemire, "Parsing Gigabytes of JSON per Second".
"""

from __future__ import annotations

import sys
from codecs import BOM_UTF8
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark's size limit for a single value.
MAX_DOCUMENT_BYTES = 2**31 - 16

# Initial and maximum read sizes when searching for the end of a document. The size doubles after each read.
_FIRST_STEP, _LAST_STEP = 2**12, 2**23

_QUOTE, _BACKSLASH, _OPEN, _CLOSE, _BLANK = b'"\\{} '
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
# Bytes allowed outside strings: punctuation and the characters of numbers, true, false and null.
_IS_SYNTAX = np.isin(np.arange(256), list(b'"{}[]:,+-.0123456789Eaeflnrstu'))


class ScanState(NamedTuple):
    """Scanner state at a byte offset: whether it is inside a string, and the object nesting depth."""

    in_string: bool
    depth: int


class JsonScanner:
    """Scans a chunk of JSON from a known state. The chunk must not start immediately after a backslash."""

    def __init__(self, text: bytes, entry: ScanState):
        self._text = np.frombuffer(text, np.uint8)
        self._entry = entry
        self._quotes = _find_unescaped_quotes(self._text)
        braces = np.flatnonzero((self._text == _OPEN) | (self._text == _CLOSE))
        is_quoted = (np.searchsorted(self._quotes, braces) & 1) != entry.in_string
        depth_deltas = np.where(self._text[braces] == _OPEN, 1, -1)
        self.quoted_balance = int(depth_deltas[is_quoted].sum())
        self._braces = braces[~is_quoted]
        self._steps = depth_deltas[~is_quoted]
        self._depths = entry.depth + np.cumsum(self._steps)

    @property
    def exit(self) -> ScanState:
        """The scanner state at the end of the chunk."""
        return ScanState(
            bool(len(self._quotes) & 1) != self._entry.in_string,
            self._entry.depth + int(self._steps.sum()),
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offsets of top-level objects."""
        return self._braces[(self._depths == 1) & (self._steps == 1)]

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end offsets of top-level objects, including any that started before this chunk."""
        return self._braces[(self._depths == 0) & (self._steps == -1)] + 1

    def first_stray(self) -> int | None:
        """Return the offset of the first non-whitespace byte outside any object, or None if there is none."""
        is_outside = self._flipped_at(
            np.sort(np.append(self.starts, self.ends)), self._entry.depth == 0
        )
        outside_offsets = np.flatnonzero(is_outside)
        return next(
            map(int, outside_offsets[~_IS_SPACE[self._text[outside_offsets]]]), None
        )

    def cannot_lie_in_an_object(self) -> bool:
        """Return whether the chunk has adjacent objects, invalid bytes outside strings or control characters in one.

        One of these typically appears shortly after a truncated document.
        """
        is_quoted = self._flipped_at(self._quotes, self._entry.in_string)
        unquoted = self._text[~is_quoted & ~_IS_SPACE[self._text]]
        return bool(
            b"}{" in unquoted.tobytes()
            or not _IS_SYNTAX[unquoted].all()
            or (self._text[is_quoted] < _BLANK).any()
        )

    def _flipped_at(
        self, toggle_offsets: np.ndarray, initial_value: bool
    ) -> np.ndarray:
        run_lengths = np.diff(toggle_offsets, prepend=0, append=len(self._text))
        return np.repeat(
            (np.arange(len(run_lengths)) & 1) != initial_value, run_lengths
        )


def summarize_range(file: pa.NativeFile, span: dict) -> dict:
    """Return whether a range ``flips`` the string state, and its depth change if it starts outside or inside a string."""
    scanner = JsonScanner(
        _read_aligned_range(file, span["start_byte"], span["end_byte"])[1],
        ScanState(False, 0),
    )
    return {
        "flips": [int(scanner.exit.in_string)],
        "if_outside": [scanner.exit.depth],
        "if_inside": [scanner.quoted_balance],
    }


def documents_starting_in(file: pa.NativeFile, span: dict) -> dict:
    """Return the ``doc_start`` and full ``text`` of each top-level object starting in a range with a known state.

    Unexpected text outside objects, or an unterminated object, produces a final item with null text.
    """
    entry, starts, texts = ScanState(span["in_string"], span["depth"]), [], []
    # Any other state can only follow unexpected text outside objects, which an earlier range reports.
    if entry.depth > 0 or entry == ScanState(False, 0):
        offset, text = _read_aligned_range(file, span["start_byte"], span["end_byte"])
        scanner = JsonScanner(text, entry)
        error_offset = scanner.first_stray()
        starts = [
            start
            for start in scanner.starts.tolist()
            if error_offset is None or start < error_offset
        ]
        texts = [
            text[start:end]
            for start, end in zip(starts, scanner.ends[int(entry.depth > 0) :].tolist())
        ]
        if error_offset is not None:
            starts, texts = [*starts, error_offset], [*texts, None]
        elif len(texts) < len(starts):
            texts.append(
                _read_spanning_object(
                    file, offset + starts[-1], offset + len(text), scanner.exit
                )
            )
        starts = [offset + start for start in starts]
    return {"doc_start": starts, "item_no": range(len(starts)), "text": texts}


def _read_spanning_object(
    file: pa.NativeFile, start: int, offset: int, state: ScanState
) -> bytes | None:
    """Read the object at ``start``, which extends past its range. It is not buffered until its end is found."""
    read_size = _FIRST_STEP
    while offset < min(file.size(), start + MAX_DOCUMENT_BYTES):
        _, text = _read_aligned_range(
            file, offset, min(offset + read_size, file.size())
        )
        scanner = JsonScanner(text, state)
        if len(scanner.ends):
            size = offset + int(scanner.ends[0]) - start
            return file.read_at(size, start) if size <= MAX_DOCUMENT_BYTES else None
        if scanner.cannot_lie_in_an_object():
            return None
        offset = offset + len(text)
        state = scanner.exit
        read_size = min(2 * read_size, _LAST_STEP)
    return None


def _read_aligned_range(file: pa.NativeFile, start: int, end: int) -> tuple[int, bytes]:
    """Return a range's offset and bytes after advancing both boundaries past a byte order mark and any backslashes.

    This keeps escape sequences intact, so scanning a range needs no lookbehind.
    """
    if start < len(BOM_UTF8) and file.read_at(len(BOM_UTF8), 0) == BOM_UTF8:
        start = len(BOM_UTF8)
        end = max(end, len(BOM_UTF8))
    text = (
        file.read_at(end - start + 1, start - 1)
        if start
        else b" " + file.read_at(end, 0)
    )
    skipped_bytes = len(text) - len(text.lstrip(b"\\"))
    parts = [text[1 + skipped_bytes :]]
    while parts[-1].endswith(b"\\") and end < file.size():
        lookahead = file.read_at(_FIRST_STEP, end)
        parts.append(lookahead[: len(lookahead) - len(lookahead.lstrip(b"\\")) + 1])
        end += len(parts[-1])
    return start + skipped_bytes, b"".join(parts)


def _find_unescaped_quotes(text: np.ndarray) -> np.ndarray:
    backslashes = np.flatnonzero(text[:-1] == _BACKSLASH)
    run_starts = np.maximum.accumulate(
        np.where(np.diff(backslashes, prepend=-2) > 1, backslashes, 0)
    )
    is_quote = text == _QUOTE
    is_quote[backslashes[(backslashes - run_starts) & 1 == 0] + 1] = False
    return np.flatnonzero(is_quote)
