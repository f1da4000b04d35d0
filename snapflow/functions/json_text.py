"""Strict JSON parsing on top of ``from_json``. These functions take and return SQL expression strings.

On its own, ``from_json`` stops after the first value and tolerates some invalid syntax, so it would silently drop the
second document on a line and accept trailing text. It also rejects long keys, and rounds numbers in objects that it
returns as text. The functions here place no limit on the length or nesting depth of a value.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable, Mapping
from functools import cache
from os.path import commonprefix

from pyspark.sql.types import DataType, MapType, StructType

from snapflow.functions.rule import quoted

_NO_LIMIT = 2**31 - 1
_STRICT_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt',
    'maxStringLen', '{_NO_LIMIT}', 'maxNumLen', '{_NO_LIMIT}', 'maxNestingDepth', '{_NO_LIMIT}')"""
_TIMESTAMP_OPTIONS = (
    r"map('timestampFormat', 'yyyy-MM-dd\'T\'HH:mm:ss.SSSSSSXXX', 'timeZone', 'UTC')"
)

# Outside a string, "}" is followed by "{" only where one top-level object ends and the next begins.
_SPACE = r"[ \t\r]*+"
_STRING = r'"[^"\\]*+(?:\\.?[^"\\]*+)*+"?'
_UP_TO_NEXT_OBJECT = (
    rf'(?s)(?!{_SPACE}\z)(?:{_STRING}|[^"}}]++|\}}(?!{_SPACE}\{{))*+\}}?'
)
_UP_TO_NEXT_BRACE = rf'(?s)\G(?:{_STRING}|[^"{{}}]++)*+[{{}}]'

# Key length is the only parser limit that is not configurable. The pattern matches keys that might approach it.
_MAX_KEY_LENGTH = 50_000
_LONG_KEY_PATTERN = rf'(?="(?:[^"\\]|\\.){{{_MAX_KEY_LENGTH // 4}}}+){_STRING}\s*+:'

# Randomized to avoid collisions with keys in the input.
_SENTINEL = f"_{secrets.token_hex(8)}"


def _let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, so the value is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_object(text: str, fields: Mapping[str, str], *extra_exprs: str) -> str:
    """Parse ``text`` into a struct of ``fields`` plus any ``extra_exprs``.

    Returns null unless the text is exactly one JSON object matching the field types. The text is wrapped in an array
    and followed by a sentinel. Finding the sentinel in second position proves that all of it was parsed as one value.
    """
    is_long = f"octet_length({text}) > {_MAX_KEY_LENGTH}"
    wrapped = f"""concat('{{"{_SENTINEL}":[', IF({is_long}, {_encode_long_keys(text)}, {text}), ',{{"{_SENTINEL}":true}}]}}')"""
    element_schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {**fields, _SENTINEL: "BOOLEAN"}.items()
    )
    parsed = f"from_json({wrapped}, '{_SENTINEL} ARRAY<STRUCT<{element_schema}>>, corrupt STRING', {_STRICT_JSON_OPTIONS})"
    payload = f"get(_json.{_SENTINEL}, 0)"
    sentinel = f"get(_json.{_SENTINEL}, 1)"
    validated = _let(
        "_json",
        parsed,
        f"IF(_json.corrupt IS NULL AND {sentinel}.{_SENTINEL}, {payload}, NULL)",
    )
    field_exprs = [
        f"{_decode_long_keys(f'_whole.{name}', _parse_ddl_type(data_type))} AS {name}"
        for name, data_type in fields.items()
    ]
    return _let(
        "_whole",
        validated,
        f"IF(_whole IS NULL, NULL, struct({', '.join([*field_exprs, *extra_exprs])}))",
    )


def parse_objects(line: str, parse: Callable[[str], str]) -> str:
    """Parse the concatenated JSON objects on ``line`` into an array; return null if it contains anything else.

    ``parse`` maps the SQL expression for one object's text to its :func:`parse_object` expression.
    """
    # Most lines contain a single object, so only scan the others for object boundaries.
    may_have_boundary = _contains_any(line, ("}{", "} ", "}\t", "}\r"))
    is_single_object = rf"startswith({line}, '{{') AND NOT ({may_have_boundary} AND {line} RLIKE r'\}}{_SPACE}\{{')"
    raw_objects = f"IF({is_single_object}, array({line}), regexp_extract_all({line}, r'{_UP_TO_NEXT_OBJECT}', 0))"
    parsed_objects = f"transform({raw_objects}, _text -> {parse('_text')})"
    return _let(
        "_objects",
        parsed_objects,
        "IF(forall(_objects, _object -> _object IS NOT NULL), _objects, NULL)",
    )


def mask_objects_named(text: str, name: str) -> str:
    """Blank out the key ``name`` wherever its value is an object, so the parser validates but skips that object."""
    # A literal search skips most of the text, whereas an escape-aware pattern must be tried at every character.
    mask_escaped, mask_literal = (
        rf"""regexp_replace({text}, r'"{key_pattern}"(?={_SPACE}:{_SPACE}\{{)', '""')"""
        for key_pattern in (_escaped_key_pattern(name), name)
    )
    return f"IF({_may_contain_escaped(text, name)}, {mask_escaped}, {mask_literal})"


def extract_raw_object(text: str, outer: str, inner: str) -> str:
    """Extract the object at ``outer.inner`` verbatim from a valid JSON document; return null if there is none.

    Uses the parser's output if it matches the source text. Otherwise, splits the text after each brace outside a
    string and locates the object by tracking nesting depth.
    """
    merge_expr = f"""CASE
        WHEN _at.last > 0 THEN _at
        WHEN endswith(_piece, '}}') THEN named_struct(
            'place', _at.place + 1, 'depth', _at.depth - 1, 'inside', _at.inside AND _at.depth > 2, 'first', _at.first,
            'last', IF(_at.first > 0 AND _at.depth = 3, _at.place, 0))
        ELSE named_struct(
            'place', _at.place + 1, 'depth', _at.depth + 1, 'inside', _at.inside OR _at.depth = 1 AND {_opens_object(outer)},
            'first', IF(_at.inside AND _at.depth = 2 AND {_opens_object(inner)}, _at.place, _at.first), 'last', 0) END"""
    initial_state = (
        "named_struct('place', 1, 'depth', 0, 'inside', false, 'first', 0, 'last', 0)"
    )
    finish_expr = "IF(_at.last > 0, '{' || array_join(slice(_pieces, _at.first + 1, _at.last - _at.first), ''), NULL)"
    chunks = f"regexp_extract_all({text}, r'{_UP_TO_NEXT_BRACE}', 0)"
    extracted = _let(
        "_pieces",
        chunks,
        f"aggregate(_pieces, {initial_state}, (_at, _piece) -> {merge_expr}, _at -> {finish_expr})",
    )
    may_contain_key = (
        f"""contains({text}, '"{inner}"') OR {_may_contain_escaped(text, inner)}"""
    )
    return f"coalesce({_extract_if_verbatim(text, outer, inner)}, IF({may_contain_key}, {extracted}, NULL))"


def to_json_string(text: str) -> str:
    """Encode text as a JSON string, preserving nulls."""
    return rf"regexp_substr(to_json(array({text})), '(?s)\".*\"')"


def to_json_object(*fields: str) -> str:
    """Serialize the given columns as a JSON object, with timestamps in UTC at microsecond precision."""
    return f"to_json(struct({', '.join(fields)}), {_TIMESTAMP_OPTIONS})"


def _extract_if_verbatim(text: str, outer: str, inner: str) -> str:
    """Return the re-serialized object if its key occurs only once and it matches the source text, otherwise null."""
    after_key = f"""regexp_extract({text}, '"{inner}"((?s).*)', 1)"""
    occurs_once = f"""NOT contains(_after, '{inner}"')"""
    is_candidate = f"startswith(_after, ':{{') AND {occurs_once} AND NOT {_may_contain_escaped(text, inner)}"
    serialized = f"get_json_object({text}, '$.{outer}.{inner}')"
    verified = _let(
        "_rendered",
        serialized,
        "IF(startswith(_after, ':' || _rendered), _rendered, NULL)",
    )
    return _let("_after", after_key, f"IF({is_candidate}, {verified}, NULL)")


def _contains_any(text: str, parts: Iterable[str]) -> str:
    return (
        "(" + " OR ".join(f"contains({text}, {quoted(part)})" for part in parts) + ")"
    )


def _may_contain_escaped(text: str, name: str) -> str:
    """Check whether ``text`` contains a Unicode escape for a character of ``name``. False positives are possible."""
    prefixes = sorted({rf"\u{ord(char) >> 4:03x}" for char in name})
    return f"({_contains_any(text, [commonprefix(prefixes)])} AND {_contains_any(text, prefixes)})"


def _escaped_key_pattern(name: str) -> str:
    """Build a regex that matches ``name`` with each character either literal or Unicode-escaped."""
    return "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)


def _opens_object(name: str) -> str:
    """Check whether ``_piece`` ends with the key ``name`` and an opening brace."""
    key_pattern = _escaped_key_pattern(name)
    return rf"""(endswith(_piece, ',"{name}":{{') OR _piece RLIKE r'"(?<!\\"){key_pattern}"{_SPACE}:{_SPACE}\{{\z')"""


def _encode_long_keys(text: str) -> str:
    """Split each member with a long key into two members that store the original key and value as their values."""
    up_to_long_key = (
        rf'(?s)\G((?:[^"]++|(?!{_LONG_KEY_PATTERN}){_STRING})*+)({_STRING})'
    )
    return f"""regexp_replace({text}, r'{up_to_long_key}', '$1"{_SENTINEL}_name":$2,"{_SENTINEL}_value"')"""


def _decode_long_keys(value: str, kind: DataType) -> str:
    """Undo :func:`_encode_long_keys` in a parsed value's maps. Structs ignore the encoded members as unknown fields."""
    if isinstance(kind, MapType):
        keys = f"transform(_entries, _entry -> IF(_entry.key = '{_SENTINEL}_name', _entry.value, _entry.key))"
        values = f"filter(_entries, _entry -> _entry.key != '{_SENTINEL}_name').value"
        decoded = (
            f"map_from_arrays(array_remove({keys}, '{_SENTINEL}_value'), {values})"
        )
        return f"IF({value}['{_SENTINEL}_name'] IS NULL, {value}, {_let('_entries', f'map_entries({value})', decoded)})"
    if isinstance(kind, StructType) and "map<" in kind.simpleString():
        fields = (
            f"{_decode_long_keys(f'{value}.{field.name}', field.dataType)} AS {field.name}"
            for field in kind
        )
        return f"IF({value} IS NULL, NULL, struct({', '.join(fields)}))"
    return value


@cache
def _parse_ddl_type(kind: str) -> DataType:
    return DataType.fromDDL(kind)
