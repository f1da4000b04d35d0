"""A small, seeded set of input tables covering the edge cases their schemas allow.

All values, including the corrupted text and the signed URLs, are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests import made_up
from tests.made_up import GUID, TYPE, at

SNAPSHOTS = [-(2**62), -7, *range(22), 2**40]
EMPTY, STALLED, UNLISTED, HUGE = 96, 97, 98, 99
ALLOW_LISTED_TYPE = "acme.net/größen"
TYPES = [TYPE] * 4 + [
    TYPE.upper(),
    ALLOW_LISTED_TYPE,
    "Acme.Net/GRÖßEN",
    "sparse",
    "closed",
    "off",
    "far",
    "zero",
]
INVALID_TYPES = [f"{TYPE} ", "unknown", "", None]
TENANTS = ["t1", "T1", "t2", "Ünal", "ünal", "t1 ", "builtin", "a:b", "", None]

FILE_NAMES = [
    "plain.json",
    "a%20b+c.tar.json",
    "s%C3%BCd.json",
    "bad%zz%20.json",
    "half%C3.json",
    "%ED%A0%80.json",
    "%EF%BF%BD%F0%9F%99%82",
    "..%2F..%2Fescape.json",
    "_under:score=1.json",
    ".json",
    "x" * 300 + ".json",
]
INVALID_URIS = [
    "out/file.json",
    "https://host/",
    "https://host",
    "https:///file",
    "h2://host/f",
    "https://h?x=/f",
    "",
    None,
]
ID_SUFFIXES = [
    GUID,
    GUID.upper(),
    GUID.replace("-", ""),
    f"{{{GUID.upper()}}}",
    f"\u2003({GUID})\u00a0\n",
    f"{{{GUID})",
    f"{{{GUID.replace('-', '')}}}",
    GUID[:-1],
    "Name",
    "name",
    "",
]
ID_PREFIXES = [
    "/accounts/A/",
    "/ACCOUNTS/a/",
    "/accounts/T1/Ü/",
    "/accounts//",
    "/accounts/",
    "/Providers/",
    "accounts/a/",
    "",
]
MALFORMED_LINES = [
    '{"resource_id":"/cut',
    '[{"a":1}]',
    "{},{}",
    "{} x",
    "{'a':1}",
    '{"a":NaN}',
    '{"a":1,}',
    "null",
    "{}}",
]
CONTAINERS = [
    "snap-boxes-2025030100",
    "snap-boxes-2025030511",
    "snap-boxes-2025030512",
    "snap-boxes-old-2025030100",
    "snap-boxes-2025022900",
    "snap-boxes-2025030124",
    "snap-Boxes-2025030100",
    "snap-boxes-2025030100\n",
    "snap--2024022923",
    "../up",
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    source_blocks, staged_blocks = _generate_blocks(rng)
    notifications = _generate_notifications(rng)
    messages = _generate_messages(rng)
    return {
        "type_settings": _generate_settings(),
        "setting_updates": _generate_updates(rng),
        "stage_policies": [
            made_up.make_policy("start_copy"),
            made_up.make_policy("block_copy", 3),
            made_up.make_policy(
                "await_copy", 80, backoff_delta_s=2**31 - 1, backoff_max_s=2**31 - 1
            ),
            made_up.make_policy("process", worker_limit=1),
        ],
        "notifications": _with_duplicates(rng, notifications),
        "source_blocks": source_blocks,
        "staged_blocks": _with_duplicates(rng, staged_blocks),
        "snapshot_lines": _generate_lines(rng),
        "resource_records": _generate_records(rng),
        "queue_messages": _with_duplicates(rng, messages),
        "delivery_attempts": _with_duplicates(
            rng, _generate_attempts(rng, notifications + messages)
        ),
        "progress_markers": _with_duplicates(rng, _generate_markers(rng)),
        "stored_blobs": _generate_blobs(rng),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    result = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(result)
    return result


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp on or near a 12-hour mark, so that ties and exact boundary values occur."""
    return at(
        hours=12 * rng.randrange(22),
        seconds=rng.choice([0, 0, 0, -600, -300, 1e-6, -1e-6, 3600]),
    )


def _random_ids(rng: random.Random, count: int) -> list[int]:
    """Return distinct IDs, some close together and some spread over the whole 64-bit range."""
    ids = set()
    while len(ids) < count:
        ids.add(
            rng.randrange(
                -(2 ** rng.choice([6, 14, 40, 63])), 2 ** rng.choice([6, 14, 40, 63])
            )
        )
    return rng.sample(sorted(ids), count)


def _generate_settings() -> list[dict]:
    return [
        made_up.settings(),
        made_up.settings(
            ALLOW_LISTED_TYPE,
            schema_version="5",
            partition_count=7,
            allowed_tenants=["T1", "t1", "ÜNAL", "", None],
        ),
        made_up.settings(
            "sparse",
            snapshot_name="",
            partition_count=2**31 - 1,
            segment_bytes=150,
            target_type=None,
            scope_id="",
            routing_type=None,
            blocks_per_message=2**31 - 1,
            batch_limit=2**31 - 1,
            process_spread_s=1,
        ),
        made_up.settings(
            "closed",
            snapshot_name="boxes-old",
            allowed_tenants=[],
            copy_spread_s=2**31 - 1,
        ),
        made_up.settings(
            "off", enabled_copy=False, enabled_process=False, copy_timeout_s=None
        ),
        made_up.settings("far", shard_index=-1, partition_count=1, schema_version=None),
        made_up.settings(
            "zero",
            partition_count=0,
            segment_bytes=0,
            batch_limit=0,
            process_spread_s=0,
        ),
        made_up.settings("huge", segment_bytes=2**58, snapshot_name=None),
    ]


def _generate_updates(rng: random.Random) -> list[dict]:
    values = {
        "enabled_copy": ["TRUE", " false "],
        "partition_count": ["+3", "007", "0", "-2"],
        "segment_mb": ["1", "2147483647"],
        "shard_index": ["0", "-0", "9"],
        "blocks_per_message": ["1", "4"],
        "allowed_tenants": ["T2, ünal ,,t2", "", "a:b"],
        "scope_id": ["/a:b", ""],
    }
    invalid_entries = [
        "no colon",
        ":1",
        f"{TYPE}:1;{TYPE.upper()} :1",
        "x:2147483648",
        "x:1.0",
        "x:\t1",
        "x:٣",
        "\t",
    ]
    rows = []
    for update_id in range(40):
        updated_at = _random_timestamp(rng)
        for setting in rng.sample(sorted(values), 2):
            types = rng.sample(
                [TYPE.title(), ALLOW_LISTED_TYPE, "closed", "unknown"],
                rng.choice([0, 2, 3, 4, 4]),
            )
            entries = [f" {name} :{rng.choice(values[setting])}" for name in types] + [
                "",
                " ",
            ]
            entries += rng.sample(invalid_entries, rng.random() < 0.2)
            rows.append(
                made_up.update(
                    update_id, setting, ";".join(entries) if types else None, updated_at
                )
            )
    return rows


def _generate_notifications(rng: random.Random) -> list[dict]:
    rows = [made_up.notification(1, HUGE, resource_type="huge")]
    for message_id in range(100, 180):
        uri = f"HTTPS://files.example/a//{rng.choice(FILE_NAMES)}"
        uri += rng.choice(["", "#a/b", "?SIG=&keysig=k&sig=x/y"])
        rows.append(
            made_up.notification(
                message_id,
                rng.choice(SNAPSHOTS[:-2] + SNAPSHOTS[-1:]),
                resource_type=rng.choice(TYPES * 2 + INVALID_TYPES),
                resource_id=rng.choice(["/feeds/a"] * 4 + ["/feeds/A", "", None]),
                data_uri=uri if rng.random() < 0.85 else rng.choice(INVALID_URIS),
                event_ts=rng.choice([made_up.START, _random_timestamp(rng)]),
                utc_offset_min=rng.choice([0, 0, 30, -840, 765]),
                origin_ts=rng.choice([None, _random_timestamp(rng)]),
                received_ts=_random_timestamp(rng),
                provider=rng.choice(["acme", "ACME", None]),
            )
        )
    return rows


def _generate_blocks(rng: random.Random) -> tuple[list[dict], list[dict]]:
    stalled = made_up.blocks(STALLED, 5, 0, 2**33, 4, 3, 2, 1)
    source_blocks = (
        made_up.blocks(HUGE, 2**61, 2**61 + 1) + made_up.blocks(EMPTY, 0) + stalled
    )
    staged_blocks = made_up.staged(
        [
            *made_up.blocks(UNLISTED, 1),
            *made_up.blocks(EMPTY, 0),
            stalled[2],
            stalled[5],
        ]
    )
    for snapshot_id in SNAPSHOTS:
        loss_rate = rng.choice([0, 0, 0, 0, 0.4, 1])
        for position in _random_ids(rng, rng.choice([0, 1, 5, 9, 14, 14])):
            name = rng.choice(["a", "A", 'q"\\', "é", *(f"n{n}" for n in range(40))])
            size = rng.choice([0, 1, 3, 90, 700])
            source_blocks.append(
                {
                    "snapshot_id": snapshot_id,
                    "block_pos": position,
                    "block_name": name,
                    "size_bytes": size,
                }
            )
            for _ in range(rng.choice([1, 1, 2])):
                staged_name = name if rng.random() >= loss_rate else f"stray {name}"
                block = {
                    **source_blocks[-1],
                    "block_name": staged_name,
                    "size_bytes": rng.choice([size] * 9 + [size // 2]),
                }
                staged_blocks += made_up.staged([block], _random_timestamp(rng))
    return source_blocks, staged_blocks


def _document(rng: random.Random) -> dict:
    def generate_resource_id() -> str | None:
        return (
            rng.choice(ID_PREFIXES) + rng.choice(ID_SUFFIXES)
            if rng.random() < 0.95
            else None
        )

    resource = {
        "id": generate_resource_id(),
        "name": rng.choice([GUID.upper(), '}{ \\" }\t{', "\U0001f642"]),
        "zones": rng.choice([None, [], ["1", None]]),
        "tags": rng.choice([None, {}, {"a": None, "A": "}"}]),
        "properties": rng.choice([None, {}, {"n": [{}, {"resource_id": 1}]}]),
    }
    return {
        "Resource_Id": "/ignored",
        "resource_id": generate_resource_id(),
        "home_tenant": rng.choice(TENANTS),
        "resource_home_tenant": rng.choice([None, None, *TENANTS]),
        "is_builtin": rng.choice([None, False, False, False, True]),
        "resource": rng.choice([resource] * 6 + [{}, None]),
        "additional": rng.choice(
            [None, {}, {"\U0001f642": "1", "\uff5e": "2", "b": None, "B": "4"}]
        ),
    }


def _generate_lines(rng: random.Random) -> list[dict]:
    rows = []
    for line_id in _random_ids(rng, 260):
        documents = [
            rng.choice([{}] + [_document(rng)] * 9)
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
        ]
        texts = (
            json.dumps(document, ensure_ascii=rng.random() < 0.5)
            for document in documents
        )
        text = (
            rng.choice(["", " "])
            + rng.choice(["", " \t", "\r"]).join(texts)
            + rng.choice(["", "", "\r"])
        )
        text += rng.choice(MALFORMED_LINES) if rng.random() < 0.06 else ""
        snapshot_id = rng.choice(SNAPSHOTS[:20] + SNAPSHOTS[-2:])
        rows.append({"line_id": line_id, "snapshot_id": snapshot_id, "line_text": text})
    return rows


def _generate_records(rng: random.Random) -> list[dict]:
    rows = []
    for record_id in _random_ids(rng, 700):
        record = {
            **_document(rng),
            "record_id": record_id,
            "snapshot_id": rng.choice(SNAPSHOTS[:4] + SNAPSHOTS[-2:]),
        }
        record["resource_type"] = rng.choice(
            [name for name in TYPES + INVALID_TYPES if name != "sparse"]
        )
        if record["resource"]:
            record["resource"] = {
                **record["resource"],
                "properties": rng.choice([None, "", "{}", "{ }"]),
            }
        rows.append(record)
    unscoped_record = {"snapshot_id": 5, "resource_type": TYPE}
    return rows + [{**unscoped_record, "record_id": 2**50 - n} for n in range(120)]


def _body(rng: random.Random, stage: str) -> dict | str | None:
    resource_type = rng.choice(TYPES + INVALID_TYPES)
    notification = rng.choice(
        [made_up.make_nested_notification(resource_type=resource_type)] * 9
        + [{}, {"resource_type": TYPE}]
    )
    container = rng.choice(CONTAINERS[:1] * 8 + CONTAINERS)
    if stage == "block_copy":
        entries = [
            (rng.choice("aAz"), rng.choice([0, 7, 2**35]))
            for _ in range(rng.randrange(4))
        ]
        path = rng.choice(["file/file.json", "blob 0"])
        body = made_up.make_copy_body(
            *entries, resource_type=resource_type, container=container, blob_path=path
        )
    elif stage == "await_copy":
        body = made_up.make_await_body(
            rng.choice([0, 1, 1, 5, 14]), notification=notification
        )
    else:
        body = made_up.make_segment_body(
            rng.randrange(-1, 4),
            rng.choice([0, 1, 3, 3, 3, 4]),
            notification=notification,
            container=container,
            folder=rng.choice(["file", "..", "a/b", "_süd", "süd 1", " "]),
            scope_id=rng.choice([None, None, "/units", "/units", ""]),
        )
    body |= {
        "version": rng.choice([None, 2]),
        "correlation_id": rng.choice([None, GUID.upper()]),
        "hint": [{}],
    }
    field_to_clear = rng.choice(sorted(body))
    text = json.dumps(body, indent=1)
    incomplete_body = {
        **body,
        field_to_clear: "" if isinstance(body[field_to_clear], str) else None,
    }
    edge_case_texts = [
        f"\n{text} ",
        text[:-9],
        f"{text}{{}}",
        f"[{text}]",
        "",
        "{}",
        None,
    ]
    return rng.choice([body] * 24 + [incomplete_body] * 4 + edge_case_texts)


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = [
        made_up.make_message(998, "await_copy", STALLED, made_up.make_await_body(1000)),
        made_up.make_message(999, "await_copy", EMPTY, made_up.make_await_body(1)),
    ]
    for message_id in range(1000, 1330):
        stage = rng.choice(
            ["block_copy"] * 6 + ["await_copy"] * 5 + ["process"] * 12 + ["Process"]
        )
        parent_ids = (
            [None] * 6
            + [message_id - 1] * 4
            + [message_id, message_id + 1, rng.randrange(100, 180), 5]
        )
        rows.append(
            made_up.make_message(
                message_id,
                stage,
                rng.choice(SNAPSHOTS),
                _body(rng, stage),
                enqueued_at=_random_timestamp(rng),
                delay_s=rng.choice([0, 0, 300, 600, 2**31 - 1]),
                ttl_s=rng.choice([None, -5, 0, 600, 43_200, 200_000]),
                replay_of=(
                    message_id - 1
                    if message_id > 1290
                    else None if message_id == 1290 else rng.choice(parent_ids)
                ),
            )
        )
    return rows


def _generate_attempts(rng: random.Random, messages: list[dict]) -> list[dict]:
    error_texts = [
        None,
        "throttled",
        "denied: 'https://h/f?sig=a b' and \"?Sig=c?sig=d\"&sig=\u00a0e\x0bf",
    ]
    rows = []
    for message in [*messages, {"message_id": 7}]:
        for attempt_number in rng.sample([1, 2, 3, 40, 79, 80], rng.randrange(4)):
            started_at = _random_timestamp(rng)
            duration_s = rng.choice([None, -1, 0, 0.25, 300, 600, 50_000])
            rows.append(
                made_up.attempt(
                    message["message_id"],
                    attempt_number,
                    rng.choice(
                        [message.get("stage", "start_copy")] * 9 + ["block_copy"]
                    ),
                    rng.choice(["ok", "OK", "error", "not_ready", "lost", None]),
                    worker=rng.choice(["w", "W", None]),
                    started_at=started_at,
                    finished_at=(
                        None
                        if duration_s is None
                        else started_at + timedelta(seconds=duration_s)
                    ),
                    error_text=rng.choice(error_texts),
                )
            )
    return rows


def _generate_markers(rng: random.Random) -> list[dict]:
    probabilities = {
        "copy_queued": 0.4,
        "copy_completed": 0.2,
        "segments_queued": 0.25,
        "completed": 0.12,
        "Completed": 0.2,
    }
    rows = [made_up.marker(STALLED, "copy_queued"), made_up.marker(HUGE, "copy_queued")]
    for snapshot_id in SNAPSHOTS:
        markers = [
            (name, None)
            for name, probability in probabilities.items()
            if rng.random() < probability
        ]
        indexes = rng.sample([-1, 0, 1, 2, 3, 2**31 - 1], rng.choice([0, 0, 1, 3, 6]))
        markers += [("completed", index) for index in indexes]
        rows += [
            made_up.marker(snapshot_id, *marker, _random_timestamp(rng))
            for marker in markers
            for _ in range(rng.choice([1, 2]))
        ]
    return rows


def _generate_blobs(rng: random.Random) -> list[dict]:
    return [
        made_up.blob(
            container,
            f"blob {number}",
            shard_index=rng.choice([1, 1, 1, 2]),
            snapshot_id=rng.choice([None, *SNAPSHOTS]),
            blob_kind=rng.choice(["copy", "partition", None]),
            size_bytes=rng.choice([0, 1000, 2500]),
        )
        for container in CONTAINERS
        for number in range(4)
    ]
