"""Reference parser for concatenated JSON documents. Reads sequentially and stops at the first parse error."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator


def _reject_constant(constant: str) -> None:
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    parse_constant=_reject_constant, parse_int=str, parse_float=str
)
_NOT_SPACE = re.compile("[^ \t\n\r]")


def iter_documents(content: bytes) -> Iterator[tuple[int, int, dict | None]]:
    """Yield each document's byte offset, size and value. Any unparseable remainder comes last, with value None."""
    text = content.decode(errors="surrogateescape")
    char_pos, offset = (1, 3) if text.startswith("﻿") else (0, 0)
    while match := _NOT_SPACE.search(text, char_pos):
        offset += match.start() - char_pos
        try:
            document, char_pos = _DECODER.raw_decode(text, match.start())
            size = len(text[match.start() : char_pos].encode())
        except ValueError:
            document = None
        if not isinstance(document, dict):
            yield offset, len(content) - offset, None
            return
        yield offset, size, document
        offset += size
