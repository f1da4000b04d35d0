"""Resolve each record's scope and hash-partition scopes into key ranges."""

from snapflow.functions.rule import rule

BUILTIN_SCOPE = "builtin"
ACCOUNT_PREFIX = "/accounts/"
HASH_BITS = 32


@rule("STRING", "STRING")
def owning_tenant(resource_home_tenant: str, home_tenant: str) -> str:
    """Return a resource's declared owner, falling back to the tenant that reported it."""
    return f"coalesce({resource_home_tenant}, {home_tenant})"


@rule("STRING", "STRING", "BOOLEAN")
def scope_type(resource_id: str, tenant: str, is_builtin: str) -> str:
    """Return the first matching scope type ('builtin', 'account' or 'tenant'), or null if the record has no scope."""
    has_prefix = (
        f"lower(left({resource_id}, {len(ACCOUNT_PREFIX)})) = '{ACCOUNT_PREFIX}'"
    )
    has_account = (
        f"substring({resource_id}, {len(ACCOUNT_PREFIX) + 1}, 1) NOT IN ('', '/')"
    )
    return f"""CASE WHEN {is_builtin} THEN '{BUILTIN_SCOPE}'
                    WHEN {has_prefix} AND {has_account} THEN 'account'
                    WHEN startswith({resource_id}, '/') AND {tenant} != '' THEN 'tenant' END"""


@rule("STRING", "STRING", "STRING")
def scope_id(resource_id: str, tenant: str, kind: str) -> str:
    """Return the lowercase scope id for scope type ``kind``."""
    account = (
        f"substring(substring_index({resource_id}, '/', 3), {len(ACCOUNT_PREFIX) + 1})"
    )
    return f"""CASE {kind} WHEN '{BUILTIN_SCOPE}' THEN '{BUILTIN_SCOPE}'
                           WHEN 'account' THEN lower({account})
                           WHEN 'tenant' THEN lower({tenant}) END"""


@rule("STRING")
def scope_hash(scope: str) -> str:
    """Return the first 32 bits of the MD5 of a lowercase scope id. Consumers can compute it without Spark."""
    return f"CAST(conv(substring(md5({scope}), 1, {HASH_BITS // 4}), 16, 10) AS BIGINT)"


@rule("BIGINT", "INT")
def hash_range(hash_value: str, range_count: str) -> str:
    """Map a scope hash to the zero-based index of one of ``range_count`` contiguous, equal-width ranges."""
    return f"CAST(shiftright({hash_value} * {range_count}, {HASH_BITS}) AS INT)"


@rule("STRING", "INT")
def key_range(scope: str, range_count: str) -> str:
    """Return the key range for a scope id, ignoring case."""
    return hash_range.sql(scope_hash.sql(f"lower({scope})"), range_count)
