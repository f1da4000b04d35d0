"""Tests for strict JSON parsing, with Python's json module as the reference. The corrupted lines are synthetic."""

from __future__ import annotations

import json
import random

import pytest

from snapflow.functions import json_text
from snapflow.operators.lines import (
    broken_lines,
    explode_documents,
    with_document_counts,
)
from snapflow.operators.messages import parse_messages
from snapflow.operators.records import with_document_text
from snapflow.sources.schemas import DOCUMENT_V5
from tests import made_up
from tests.compare import rows

EDGE_CASE_LINES = [
    "",
    " \t\r",
    "{}{} {}\r",
    '{"name":"}{"}{"name":"\\"}{\\\\"}',
    '{"name":"a"},{"name":"b"}',
    '{"name":"a"}] trailing',
    '{"name":"a"}],"more":[{}',
    '{"list":[{}{}]},{}',
    '{"name":"x\r,"n":2}',
    '{"name":"\\x,"n":2}',
    '{"n":01}',
    '{"n":+1}',
    '{"n":-Infinity}',
    '{"n":1}/* note */',
    "{n:1}",
    "null",
    "{}null",
    "\ufeff{}",
    "{}\x0c",
    "{}\x00",
]


def reference_names(line: str) -> list | None:
    """Return the name field of each object on the line, or None if the line is malformed."""

    def reject_constant(constant):
        raise ValueError(constant)

    decoder = json.JSONDecoder(parse_constant=reject_constant)
    names = []
    while line := line.lstrip(" \t\r"):
        try:
            value, end = decoder.raw_decode(line)
        except ValueError:
            return None
        if not isinstance(value, dict):
            return None
        names.append(value.get("name"))
        line = line[end:]
    return names


def generate_corrupted_lines(count: int) -> list[str]:
    rng = random.Random(3)
    parts = [
        '{"name":"a}{\\"b\\u00e9"}',
        '{"x":[1.5e3,{"y":null}],"name":"ü"}',
        "{}",
        '{"x":{"y":"\\\\"},"z":true}',
    ]
    lines = []
    for _ in range(count):
        line = rng.choice(["", " ", "\r"]).join(rng.choices(parts, k=rng.randint(1, 3)))
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(line) + 1)
            line = (
                line[:offset]
                + rng.choice(["", *'{}[]",:\\ \t0'])
                + line[offset + rng.randrange(2) :]
            )
        lines.append(line)
    return lines


def read_names(spark, lines: list[str]) -> list[list | None]:
    df = spark.createDataFrame(list(enumerate(lines)), "line_id INT, line_text STRING")
    names_by_line = [[] for _ in lines]
    for line_id, _, is_broken, name in rows(explode_documents(df, {"name": "STRING"})):
        names_by_line[line_id] = None if is_broken else [*names_by_line[line_id], name]
    return names_by_line


def test_line_parsing_matches_strict_reference_parser(spark):
    lines = EDGE_CASE_LINES + generate_corrupted_lines(6000)
    assert dict(zip(lines, read_names(spark, lines))) == {
        line: reference_names(line) for line in lines
    }


def test_long_and_deeply_nested_lines_are_fully_parsed(spark):
    escaped = json.dumps({"name": '"\\' * 200_000})
    nested = '{"x":' + "[" * 3000 + "]" * 3000 + ',"name":"deep"}'
    assert read_names(spark, [escaped * 2, "{}" * 20_000, nested]) == [
        ['"\\' * 200_000] * 2,
        [None] * 20_000,
        ["deep"],
    ]


def test_documents_round_trip_unchanged(spark):
    documents = [
        {},
        {"resource": {}},
        {"resource": {"properties": {}}},
        {
            "resource": {
                "tags": {},
                "properties": {"a": [1, {"b": None}], "text": 'line\n"}'},
            }
        },
        {"resource": {"name": "{", "properties": "not an object"}},
        {
            "resource_id": "/ü",
            "is_builtin": False,
            "additional": {"k": None},
            "resource": {"zones": ["1", None]},
        },
    ]
    df = spark.createDataFrame(
        list(enumerate(map(json.dumps, documents))), "n INT, line_text STRING"
    )
    serialized = [
        text
        for _, text in rows(
            with_document_text(explode_documents(df, DOCUMENT_V5)), "n", "content"
        )
    ]
    assert [json.loads(text) for text in serialized] == documents
    assert all(text.index("\n") == len(text) - 1 for text in serialized)


LONG_NAME = 'k"\U0001f642' * 20_000
EXTREME_PROPERTIES = {
    "decimals": '{"a": 12345678901234567890.123456789,"b":[0.1234567890123456789, 1.10, -0, 1e400, 1E-400]}',
    "long number": f'{{"n":{"9" * 1100}}}',
    "deep objects": '{"a":' * 1200 + "1.50" + "}" * 1200,
    "deep lists": '{"a":' + "[" * 1200 + "]" * 1200 + "}",
    "long name": json.dumps({LONG_NAME: {"x" * 50_001: 1}}),
    "lookalikes": r'{"properties":{"resource":{"properties":{}}},"text":"\"properties\":{ }} \\"}',
}


@pytest.mark.parametrize(
    "properties", EXTREME_PROPERTIES.values(), ids=EXTREME_PROPERTIES
)
def test_properties_are_preserved_and_all_parsers_accept_the_line(spark, properties):
    decoys = r'"properties":{"no":1},"x":{"resource":{"properties":{"no":2}}},"y\"resource":{"properties":{"no":3}}'
    resource = (
        f'{{"z":[{{"properties":{{}}}}],"properties" : {properties},"tags":{{}}}}'
    )
    document = rf'{{{decoys}, "res\u006Furce" : {resource}}}'
    df = spark.createDataFrame(
        [(1, 1, document * 2)], "line_id BIGINT, snapshot_id BIGINT, line_text STRING"
    )
    serialized = rows(with_document_text(explode_documents(df, DOCUMENT_V5)), "content")
    assert (
        serialized
        == [(f'{{"resource":{{"tags":{{}},"properties":{properties}}}}}\n',)] * 2
    )
    assert rows(with_document_counts(df), "document_count") == [(2,)]
    assert broken_lines(df).isEmpty()


def test_compact_properties_are_extracted_without_tokenizing_the_document(
    spark, monkeypatch
):
    monkeypatch.setattr(json_text, "_UP_TO_NEXT_BRACE", "(?!)")
    properties = '{"a":[1,{"b":null}],"text":"ü}{"}'
    df = spark.createDataFrame(
        [(f'{{"resource":{{"tags":{{}},"properties":{properties}}}}}',)],
        "line_text STRING",
    )
    assert rows(explode_documents(df).selectExpr("resource.properties")) == [
        (properties,)
    ]


def test_reserialized_properties_are_used_only_if_they_match_the_source_text(spark):
    cases = {
        '{"resource":{"properties":{"a":1.10}}}': '{"a":1.10}',
        '{"resource":{"properties":{"a": 1}}}': '{"a": 1}',
        r'{"resource":{"properties":{"a":"é\/\ud800"}}}': r'{"a":"é\/\ud800"}',
        '{"resource":{"properties":{"a":1.10}},"properties":{"a":1.1}}': '{"a":1.10}',
        r'{"resource":{"pr\u006Fperties":{"a":1.10}},"properties":{"a":1.1}}': '{"a":1.10}',
        r'{"resource":{"pr\u006Fperties":{"a":1}}}': '{"a":1}',
        '{"resource":{"x":{"properties":{"a":1}}}}': None,
        '{"resource":{},"properties":{"a":1}}': None,
        **{
            f'{{"resource":{{"properties":{source}}}}}': source
            for source in EXTREME_PROPERTIES.values()
        },
    }
    df = spark.createDataFrame(list(enumerate(cases)), "n INT, line_text STRING")
    assert rows(explode_documents(df).selectExpr("n", "resource.properties")) == list(
        enumerate(cases.values())
    )


def test_properties_under_escaped_key_have_no_nesting_limit(spark):
    properties = EXTREME_PROPERTIES["deep objects"]
    df = spark.createDataFrame(
        [(rf'{{"resource":{{"pr\u006Fperties":{properties}}}}}',)], "line_text STRING"
    )
    assert rows(
        explode_documents(df).selectExpr("is_broken", "resource.properties")
    ) == [(False, properties)]


def test_long_keys_are_preserved_in_documents_and_message_bodies(spark):
    tags = {"a": "x" * 60_000, LONG_NAME: None, "n" * 50_001: "v", "z": "1"}
    known_fields = {"additional": tags, "resource": {"tags": tags}}
    line = json.dumps({**known_fields, "u" * 60_000: [1]})
    df = spark.createDataFrame(
        [(1, line), (2, line.replace('": [1]', '"'))], "n INT, line_text STRING"
    )
    valid_row, malformed_row = rows(
        with_document_text(explode_documents(df, DOCUMENT_V5)), "is_broken", "content"
    )
    assert (json.loads(valid_row[1]), malformed_row[0]) == (known_fields, True)

    body = json.dumps(made_up.make_await_body(1, notification={"tags": tags}))
    parsed_df = parse_messages(
        spark.createDataFrame([("await_copy", body)], "stage STRING, body STRING"),
        "await_copy",
    )
    assert tuple(parsed_df.select("is_valid", "notification.tags").first()) == (
        True,
        tags,
    )
