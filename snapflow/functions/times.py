"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import datetime

from snapflow.functions.rule import rule

SECOND_US = 1_000_000
HOUR_US = 3600 * SECOND_US
DAY_S = 86_400


def instant(moment: datetime) -> str:
    """Return a SQL timestamp literal for ``moment``, which must be timezone-aware."""
    if moment.utcoffset() is None:
        raise ValueError(f"{moment} has no time zone, so it names no instant")
    return f"TIMESTAMP '{moment.isoformat()}'"


@rule("TIMESTAMP", "BIGINT")
def plus_seconds(moment: str, seconds: str) -> str:
    """Add elapsed seconds to a timestamp."""
    return f"timestamp_micros(unix_micros({moment}) + {seconds} * {SECOND_US}L)"


@rule("TIMESTAMP", "TIMESTAMP")
def micros_between(earlier: str, later: str) -> str:
    """Return the signed difference ``later - earlier`` in microseconds."""
    return f"unix_micros({later}) - unix_micros({earlier})"


@rule("TIMESTAMP")
def hour_start(moment: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_micros(unix_micros({moment}) - pmod(unix_micros({moment}), {HOUR_US}))"


@rule("STRING")
def stated_instant(iso_text: str) -> str:
    """Parse an ISO 8601 timestamp, returning null if it is invalid. Seconds and separators are optional."""
    extended = rf"regexp_replace({iso_text}, r'\A(\d{{4}})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d):?', '$1-$2-$3T$4:$5:')"
    with_seconds = f"regexp_replace(replace({extended}, ',', '.'), ':(?=[Z+-])', ':00')"
    return f"coalesce(try_cast({iso_text} AS TIMESTAMP), try_cast({with_seconds} AS TIMESTAMP))"


@rule("STRING")
def stated_offset(iso_text: str) -> str:
    """Extract the offset of an ISO 8601 timestamp, in minutes east of UTC."""
    sign, hours, minutes = (
        rf"regexp_extract({iso_text}, r'T.*([+-])(\d\d):?(\d\d)?\z', {n})"
        for n in (1, 2, 3)
    )
    return (
        f"IF({sign} = '-', -1, 1) * (int('0' || {hours}) * 60 + int('0' || {minutes}))"
    )
