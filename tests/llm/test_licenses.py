"""Test license detection. The notices follow the wording of public licenses; the copyright holders are fictional."""

from __future__ import annotations

import random

import pytest

from snapflow.llm import queries
from snapflow.llm.license_catalog import RULES, LicenseRule
from snapflow.llm.licenses import scan_licenses
from tests.compare import rows
from tests.llm.corpus import (
    collect_by_key,
    random_text,
    run_sql,
    table,
    with_conflicting_columns,
)

BSD_GRANT = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = " * 2. Redistributions in binary form must reproduce the above copyright notice in the documentation.\n"
BSD_ADVERTISING = " * 3. All advertising materials mentioning features or use of this software must display a note.\n"
BSD_ENDORSEMENT = " * No name may be used to endorse or promote products derived from this software (permission).\n"
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software.\n#\n"
MIT_NOTICE = "# The above copyright notice and this permission notice shall be included in all copies.\n"
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is granted"""
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_GRANT = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
{}General Public License as published by the Free Software Foundation; either version {} of the License, or
(at your option) any later version."""

NOTICES = {
    BSD_GRANT + BSD_SOURCE + BSD_BINARY: ["BSD-2-Clause"],
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_ENDORSEMENT: ["BSD-3-Clause"],
    BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_ADVERTISING
    + BSD_ENDORSEMENT: ["BSD-4-Clause"],
    BSD_GRANT + BSD_BINARY + BSD_SOURCE: ["LicenseRef-All-Rights-Reserved"],
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: ["MIT"],
    MIT_GRANT + WARRANTY_DISCLAIMER: ["MIT-0"],
    MIT_GRANT + "This permission is not for companies. " + MIT_NOTICE: [],
    f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.": [
        "ISC"
    ],
    f"{ISC_GRANT}. {WARRANTY_DISCLAIMER}": ["0BSD"],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    GNU_GRANT.format("", 2): ["GPL-2.0-or-later"],
    GNU_GRANT.format("Lesser ", 2.1): ["LGPL-2.1-or-later"],
    GNU_GRANT.format("Affero ", 3): ["AGPL-3.0-or-later"],
    "Distributed under GPLv3.": ["GPL-3.0-only"],
    "Available under the GPL": ["GPL"],
    "// SPDX-License-Identifier: GPL-2.0+\nint main;": ["GPL-2.0-or-later"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
    "Name: tool\nLicence: BSD-3-Clause": ["BSD-3-Clause"],
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file.': [
        "Apache-2.0"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. More.": [
        "MPL-2.0"
    ],
    "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": [
        "CC-BY-SA-4.0"
    ],
    "LICENSED!! UNDER!! CC!! BY-NC-ND!! 2.5.!!": ["CC-BY-NC-ND-2.5"],
    "Published under CC0 1.0": ["CC0-1.0"],
    "Released under the MIT licence. Text. Released under the MIT License.": ["MIT"],
    "This is not licensed under the MIT License.": [],
    "We compared the GNU General Public License with the Apache License.": [],
    "Er kam mit der Bahn.": [],
    "Licensed under the MIT License, not the GPL.": ["MIT"],
    "This project isn't licensed under the GPL.": [],
    "It may not be distributed under the GPL, but is available under the Artistic License 2.0.": [
        "Artistic-2.0"
    ],
    "License: MIT\nDepends on zlib and the GPL tool readline": ["MIT"],
    "License: MIT\nzlib is needed": ["MIT"],
    "License:\n  ISC": ["ISC"],
    "SPDX-License-Identifier: MIT-0": ["MIT-0"],
    "SPDX-License-Identifier: (GPL-2.0-only OR 0BSD) AND LGPL-2.1+": [
        "GPL-2.0-only",
        "0BSD",
        "LGPL-2.1-or-later",
    ],
    "This project is MIT licensed.": ["MIT"],
    "This project is not GPL-licensed. GPL-licensed tools are needed.": [],
    "Licensed under the Apache License, Version 2.0 <LICENSE-APACHE> or the MIT license.": [
        "Apache-2.0",
        "MIT",
    ],
    "  GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Copyright (C) 2007": [
        "GPL-3.0-only"
    ],
}


@pytest.fixture(scope="module")
def scanned(spark):
    return collect_by_key(scan_licenses(table(spark, enumerate(NOTICES))), "text")


@pytest.mark.parametrize("text", NOTICES, ids=range(len(NOTICES)))
def test_detects_licenses_in_notice(scanned, text):
    assert scanned[text]["licenses"] == NOTICES[text], scanned[text]["sentence_ids"]


def test_reports_extra_clause_as_unknown_sentence(scanned):
    row = next(row for text, row in scanned.items() if "companies" in text)
    assert (row["sentence_ids"], row["category"]) == (
        ["MIT_GRANT", "UNKNOWN", "MIT_NOTICE"],
        "unknown",
    )


def test_earlier_rules_consume_matched_sentences(spark):
    docs_df = table(spark, [(1, MIT_GRANT + MIT_NOTICE)])
    rules = [
        LicenseRule("short", "permissive", "MIT_GRANT"),
        LicenseRule("long", "permissive", "MIT_GRANT MIT_NOTICE"),
    ]
    assert [
        scan_licenses(docs_df, ordered_rules).first().licenses
        for ordered_rules in (rules, rules[::-1])
    ] == [["short"], ["long"]]


def reference_licenses(sentence_ids: list[str]) -> list[str]:
    """Detect licenses by applying the rules in order, each matching unconsumed sentences from left to right."""
    remaining_ids = list(sentence_ids)
    matched_rules = {}
    for rule in RULES:
        pattern = rule.sentences.split()
        for pos in range(len(remaining_ids)):
            if remaining_ids[pos : pos + len(pattern)] == pattern:
                remaining_ids[pos : pos + len(pattern)], matched_rules[pos] = [
                    None
                ] * len(pattern), rule
    rules = [rule for _, rule in sorted(matched_rules.items())]
    return list(
        dict.fromkeys(
            rule.license
            for rule in [rule for rule in rules if not rule.fallback] or rules
        )
    )


def test_generated_notices_match_expected_sentence_ids_and_reference_licenses(spark):
    ids_by_license = {
        "the MIT licence": ["UNDER_MIT"],
        "a 3-clause BSD license": ["UNDER_BSD-3-Clause"],
        "the GNU LGPL v2.1 or later": ["UNDER_LGPL-2.1", "OR_LATER"],
        "GPLv3": ["UNDER_GPL-3.0"],
        "the Mozilla Public License": ["UNDER_MPL"],
        "CC BY-NC-SA 4.0": ["UNDER_CC-BY-NC-SA-4.0"],
    }
    clauses = {
        "COPYRIGHT RESERVED BSD_GRANT BSD_SOURCE": BSD_GRANT + BSD_SOURCE,
        "BSD_BINARY": BSD_BINARY,
        "BSD_ENDORSEMENT": BSD_ENDORSEMENT,
        "MIT_GRANT": MIT_GRANT,
        "MIT_NOTICE": MIT_NOTICE,
        "NO_WARRANTY": WARRANTY_DISCLAIMER,
        "": "Plain prose.",
    }
    rng = random.Random(1)

    def generate_sentence() -> tuple[str, list[str]]:
        licenses, (ids, clause) = rng.sample(
            list(ids_by_license), rng.randint(1, 3)
        ), rng.choice(list(clauses.items()))
        license_phrase = rng.choice([" or ", ", and "]).join(licenses)
        distractor = rng.choice(["", ", not zlib", ", unlike the GPL"])
        grant_template = rng.choice(
            ["It is released under {}{}.", "License: {}{}", "Use is governed by {}{}."]
        )
        return rng.choice(
            [
                *[(clause, ids.split())] * 4,
                (
                    grant_template.format(license_phrase, distractor),
                    [
                        sentence_id
                        for license_name in licenses
                        for sentence_id in ids_by_license[license_name]
                    ],
                ),
                (
                    f"It {rng.choice(['was never', 'isn’t'])} licensed under {license_phrase}.",
                    ["UNKNOWN"],
                ),
            ]
        )

    notices = [[generate_sentence() for _ in range(8)] for _ in range(300)]
    actual = collect_by_key(
        scan_licenses(
            table(
                spark,
                enumerate(
                    "\n\n".join(text for text, _ in notice) for notice in notices
                ),
            )
        )
    )
    for doc_id, notice in enumerate(notices):
        sentence_ids = [sentence_id for _, ids in notice for sentence_id in ids]
        assert actual[doc_id]["sentence_ids"] == sentence_ids
        assert actual[doc_id]["licenses"] == reference_licenses(sentence_ids)


def test_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark):
    texts = {
        "Licensed under" + " a" * 1_000_000 + " MIT License": ["MIT"],
        "Licensed under the GPL" + " license" * 50_000 + " 2": ["GPL-2.0-only"],
        "Licensed under " + "gpl " * 50_000: ["GPL"],
        "License: " + "MIT or " * 50_000: ["MIT"],
        "licensed is " * 50_000 + "<\r" * 50_000: [],
    }
    assert rows(
        scan_licenses(table(spark, enumerate(texts))), "doc_id", "licenses"
    ) == list(enumerate(texts.values()))


def test_handles_edge_case_rows(spark):
    multi_license_text = "Released under the MIT License. Licensed under CC BY-NC 4.0. Licensed under CC BY-NC-SA 3.0."
    values = [
        (1, None),
        (2, ""),
        (3, multi_license_text),
        (3, multi_license_text),
        (None, f"{random_text(1, 100_000)} all rights reserved"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, values), "license", "Category", "sentence_ids", "_fitting", "rule"
    )
    assert rows(
        scan_licenses(docs_df), "doc_id", "license", "category", "_fitting"
    ) == [
        (None, "LicenseRef-All-Rights-Reserved", "proprietary", "mine"),
        (1, None, "none", "mine"),
        (2, None, "none", "mine"),
        *[(3, "CC-BY-NC-4.0", "non-commercial", "mine")] * 2,
    ]
    assert rows(scan_licenses(table(spark, []))) == []


def test_query_detects_sample_licenses_without_python_udfs_or_shuffles(
    spark, sample_dir, capsys
):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "GNU General": "GPL-3.0-only",
    }
    licenses_df = queries.document_licenses(spark, sample_dir)
    actual = collect_by_key(licenses_df)
    for doc_id, text in rows(run_sql(sample_dir, "SELECT doc_id, text FROM documents")):
        fallback = (
            {"LicenseRef-All-Rights-Reserved"}
            if "All rights reserved" in text
            else set()
        )
        assert set(actual[doc_id]["licenses"]) == (
            {name for phrase, name in license_by_phrase.items() if phrase in text}
            or fallback
        )
    licenses_df.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Python" not in plan and "Exchange" not in plan
