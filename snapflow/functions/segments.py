"""Arithmetic for splitting files into segments. Products use decimals because they overflow 64 bits for large files."""

from snapflow.functions.rule import rule

PAGE_SIZE = 4096


@rule("BIGINT", "BIGINT")
def parts_needed(amount: str, part_size: str) -> str:
    """Return ``ceil(amount / part_size)``, or null if the size is not positive."""
    return f"IF({part_size} > 0, {amount} DIV {part_size} + IF({amount} % {part_size} > 0, 1, 0), NULL)"


@rule("BIGINT", "INT", "BIGINT")
def segment_at(byte_no: str, total_segments: str, file_bytes: str) -> str:
    """Return the index of the segment containing the given byte offset."""
    long_expr, decimal_expr = (
        f"CAST({byte_no} AS {data_type}) * {total_segments} DIV {file_bytes}"
        for data_type in ("LONG", "DECIMAL(20)")
    )
    return f"int(IF(double({byte_no}) * {total_segments} < {2**62}, {long_expr}, {decimal_expr}))"


@rule("INT", "INT", "BIGINT")
def segment_start(segment_index: str, total_segments: str, file_bytes: str) -> str:
    """Return a segment's starting byte offset (the inverse of :func:`segment_at`)."""
    return f"(CAST({file_bytes} AS DECIMAL(20)) * {segment_index} + {total_segments} - 1) DIV {total_segments}"


@rule("BIGINT")
def page_starts(count: str) -> str:
    """Return the start index of each page in ``[0, count)``. Paging keeps arrays small for any count."""
    return f"IF({count} > 0, sequence(0L, {count} - 1L, {PAGE_SIZE}L), NULL)"


@rule("BIGINT", "BIGINT")
def page_numbers(page_start: str, count: str) -> str:
    """Return the indices in one page from :func:`page_starts`."""
    return f"sequence({page_start}, least({page_start} + {PAGE_SIZE}, {count}) - 1)"
