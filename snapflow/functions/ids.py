"""Resource id normalization. Publishers format GUIDs inconsistently, which would give one resource several ids."""

from snapflow.functions.rule import rule

# Accepted GUID formats: 32 hex digits, or hyphenated and optionally wrapped in one pair of braces or parentheses.
_DIGIT = "[0-9A-Fa-f]"
_HYPHENATED = "-".join(f"{_DIGIT}{{{width}}}" for width in (8, 4, 4, 4, 12))
_PADDING = r"\p{IsWhite_Space}*+"
_GUID = rf"{_PADDING}(?:{_HYPHENATED}|{_DIGIT}{{32}}|\{{{_HYPHENATED}\}}|\({_HYPHENATED}\)){_PADDING}\z"
_NOT_NORMALIZED = r"\A(?![0-9a-f-]{36}\z)"
_GUID_GROUPS = r"\A\W*+(.{8})-?(.{4})-?(.{4})-?(.{4})-?(.{12})\W*+"


@rule("STRING")
def repair_id(resource_id: str) -> str:
    """Normalize the id's last segment to lowercase hyphenated form if it is a GUID, leaving the rest unchanged."""
    suffix = f"substring_index({resource_id}, '/', -1)"
    prefix = f"string(substring(binary({resource_id}), 1, octet_length({resource_id}) - octet_length({suffix})))"
    guid = f"lower(regexp_replace({suffix}, r'{_GUID_GROUPS}', '$1-$2-$3-$4-$5'))"
    return f"IF({suffix} RLIKE r'{_NOT_NORMALIZED}{_GUID}', concat({prefix}, {guid}), {resource_id})"


@rule("STRING")
def resource_key(resource_id: str) -> str:
    """Return the normalized, lowercase id that identifies a resource across snapshots."""
    return f"lower({repair_id.sql(resource_id)})"
