"""Throttling and backoff delays that protect consumers from message bursts."""

from snapflow.functions.rule import rule


@rule("BIGINT", "BIGINT", "INT")
def release_delay(item_no: str, item_count: str, horizon_s: str) -> str:
    """Return an item's visibility delay in seconds, spreading ``item_count`` items over about ``horizon_s``.

    ``item_no`` is zero-based. Items are released in equal batches, a whole number of seconds apart, so the last
    batches may fall beyond the horizon. Returns null unless the horizon is positive.
    """
    slots = f"({item_count} + 1L)"
    batch_index = f"{item_no} DIV (1 + {slots} DIV {horizon_s})"
    return f"IF({horizon_s} > 0, ({batch_index}) * (1 + {horizon_s} DIV {slots}), NULL)"


@rule("INT", "INT", "INT")
def backoff_seconds(attempt: str, delta_s: str, max_s: str) -> str:
    """Return the exponential retry backoff. The exponent stops at 31, which covers any 32-bit cap without overflow."""
    return f"least({max_s}, (shiftleft(1L, least({attempt}, 31)) - 1) * {delta_s})"
