"""Catalog of license sentence patterns and the sentence sequences that identify each license.

Patterns match normalized sentences: lowercased, ``licence`` spelled ``license``, punctuation replaced by single spaces,
and the words ``the`` and ``version`` removed. Licenses are named by SPDX identifier. Groups with unbounded repetition
use possessive quantifiers, because Java's regex engine otherwise uses a stack frame per repetition.
"""

from __future__ import annotations

from typing import NamedTuple

# Keyword prefilter: a sentence with no match is treated as non-legal text. Every cataloged sentence matches.
LEGAL_WORDS = (
    r"(?i)licen[cs]|copyright|©|rights|warrant|permission|redistribut|misrepresent|public\W+domain"
    r"|\bas\W+is\W+(?:and|with)|advertising\W+materials|source\W+distribution|creative\W*commons"
    r"|gpl|\bcc(?:0|\W+by)|under\W+(?:the\W+)?(?:mit|bsd|apache|mpl|isc)"
)

_NEGATION = "(?:not|cannot|never|nor|neither|no longer)"
_NOT_NEGATED = rf"(?<!\b{_NEGATION} (?:(?!only)\w{{1,12}} )?)"
_GRANTING = (
    "(?:licensed|released|distributed|published|available|provided|offered|shared|(?:modify|redistribute|use) it"
    "|licenses this file to you)"
)
_BINDING = "(?:governed by|covered by|subject to)"

# Matches a grant phrase, such as "licensed under", that introduces one or more license names.
GRANT = (
    rf"\b(?={_GRANTING}|{_BINDING}){_NOT_NEGATED}(?:{_GRANTING} (?:(?!{_NEGATION} )\w++ ){{0,4}}?under|{_BINDING})"
    "|spdx license identifier|^ license"
)

# Filler words allowed before and between the license names. Any other word ends the list.
LIST_WORDS = (
    "a an and or either both under terms conditions provisions of same following license licenses gnu dual free open "
    r"source software permissive liberal standard style international unported generic universal at your option \d\d?"
).split()

# Maps each sentence ID to a phrase unique to that sentence. Entries follow their order in the license texts.
SENTENCES = {
    "COPYRIGHT": r"\bcopyright (?:c |copyright )?(?:19|20)\d\d\b",
    "RESERVED": r"\ball rights reserved\b",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": "redistributions of source code must retain (?:above )?copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce (?:above )?copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software must display",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "this permission notice (?:including next paragraph )?shall be included in all copies",
    "BOOST_GRANT": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "BOOST_NOTICE": "copyright notices in software and this entire statement",
    "ISC_GRANT": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "ISC_NOTICE": "provided that above copyright notice and this permission notice appear in all copies",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": "origin of this software must not be misrepresented",
    "ZLIB_ALTERED": "altered source versions must be plainly marked as such",
    "ZLIB_NOTICE": "this notice may not be removed or altered from any source distribution",
    "UNENCUMBERED": "this is free and unencumbered software",
    "PUBLIC_DOMAIN": r"(?<!not )\b(?:released|placed|dedicated|is|are) (?:in|into|to) public domain\b",
    "GPL_2_TITLE": "gnu general public license 2 june 1991",
    "GPL_3_TITLE": "gnu general public license 3 29 june 2007",
    "LGPL_2_TITLE": "gnu library general public license 2 june 1991",
    "LGPL_2_1_TITLE": "gnu lesser general public license 2 1 february 1999",
    "LGPL_3_TITLE": "gnu lesser general public license 3 29 june 2007",
    "AGPL_3_TITLE": "gnu affero general public license 3 19 november 2007",
    "APACHE_2_TITLE": "apache license 2 0 january 2004",
    "APACHE_COPY": "you may obtain a copy of license at",
    "APACHE_TERMS": "see license for specific language governing permissions",
    "GNU_DETAILS": r"see gnu (?:\w+ )?general public license for more details",
    "GNU_COPY": r"you should have received a copy of gnu (?:\w+ )?general public license",
    "MPL_COPY": "if a copy of mpl was not distributed with this file",
    "NO_WARRANTY": r"\b(?:provided (?:by (?:\w+ ){1,12}?)?as is|on an as is basis|without any warranty)\b",
}

_GNU = {
    "AGPL": ("(?:affero general public license|affero gpl|agpl)", ("3.0",), "copyleft"),
    "LGPL": (
        "(?:(?:lesser|library) general public license|lesser gpl|lgpl)",
        ("2.0", "2.1", "3.0"),
        "weak-copyleft",
    ),
    "GPL": ("(?:general public license|gpl)", ("1.0", "2.0", "3.0"), "copyleft"),
}
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:s|atives|ative works))",
    "SA": "(?:sa|share ?alike)",
}
_CC = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no-derivatives",
    "BY-NC": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC-ND": "non-commercial",
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


class LicenseFamily(NamedTuple):
    """The name pattern, versions and category of a license family that can appear in a grant."""

    pattern: str
    versions: tuple[str, ...]
    category: str


def _creative_commons_pattern(terms: str) -> str:
    terms_pattern = " ".join(_CC_TERMS[term] for term in terms.split("-"))
    return rf"(?:cc|creative ?commons(?: org licenses)?) {terms_pattern}(?! (?:{'|'.join(_CC_TERMS.values())})\b)"


# Order matters: a name must precede any name that is a prefix of it, e.g. MIT-0 before MIT.
FAMILIES = {
    **{name: LicenseFamily(*family) for name, family in _GNU.items()},
    **{
        f"CC-{terms}": LicenseFamily(
            _creative_commons_pattern(terms), _CC_VERSIONS, category
        )
        for terms, category in _CC.items()
    },
    "CC0": LicenseFamily("(?:cc 0|creative commons zero)", ("1.0",), "public-domain"),
    "Apache": LicenseFamily("apache", ("1.0", "1.1", "2.0"), "permissive"),
    "MPL": LicenseFamily(
        "(?:mozilla public license|mpl)", ("1.0", "1.1", "2.0"), "weak-copyleft"
    ),
    "EPL": LicenseFamily(
        "(?:eclipse public license|epl)", ("1.0", "2.0"), "weak-copyleft"
    ),
    "GFDL": LicenseFamily(
        "(?:free documentation license|gfdl)", ("1.1", "1.2", "1.3"), "copyleft"
    ),
    "Artistic": LicenseFamily(
        "artistic(?: license|(?= [12] ))", ("1.0", "2.0"), "weak-copyleft"
    ),
    "BSL": LicenseFamily(
        "(?:boost software license|bsl(?= 1 0))", ("1.0",), "permissive"
    ),
    "BSD-4-Clause": LicenseFamily(
        "(?:bsd 4 clause|4 clause bsd|original bsd)", (), "permissive"
    ),
    "BSD-3-Clause": LicenseFamily(
        "(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)", (), "permissive"
    ),
    "BSD-2-Clause": LicenseFamily(
        "(?:bsd 2 clause|2 clause bsd|simplified bsd)", (), "permissive"
    ),
    "0BSD": LicenseFamily("(?:0bsd|bsd zero clause|zero clause bsd)", (), "permissive"),
    "BSD": LicenseFamily("bsd", (), "permissive"),
    "MIT-0": LicenseFamily("mit (?:0|no attribution)", (), "permissive"),
    "MIT": LicenseFamily("mit", (), "permissive"),
    "ISC": LicenseFamily("isc", (), "permissive"),
    "Zlib": LicenseFamily("zlib", (), "permissive"),
    "Unlicense": LicenseFamily("unlicense", (), "public-domain"),
}

# Text allowed between a license name and its version, and the "or later" suffix that can follow the version.
_AFTER_NAME = r"(?: (?:public|software|license|as published by free software foundation|either|in)\b)*+"
BEFORE_VERSION = rf"(?:(?<=general public license) [al]?gpl\b)?{_AFTER_NAME}"
OR_LATER = r"\bor (?:at your option )?(?:any )?(?:later|newer)\b"

# NAME matches one license with its version. GRANTED_LIST captures the licenses a sentence grants, either after a
# grant phrase or in the form "is MIT licensed".
NAME = (
    rf"\b(?:{'|'.join(family.pattern for family in FAMILIES.values())})\b"
    rf"(?:{BEFORE_VERSION}(?: \d\b(?! clause)){{1,2}})?(?: only\b|(?: of)?{BEFORE_VERSION} {OR_LATER})?"
)
_LIST = rf"(?: (?:{NAME}|{'|'.join(LIST_WORDS)})\b)++"
GRANTED_LIST = (
    rf"(?:{GRANT}|^(?={_LIST} licensed $)|\b(?:is|are)(?={_LIST} licensed ))({_LIST})"
)

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "weak-copyleft",
    "permissive",
    "public-domain",
)


class LicenseRule(NamedTuple):
    """A rule that matches a license when ``sentences`` appear in order with no other legal sentence between them.

    A ``fallback`` rule applies only when no regular rule matches the document.
    """

    license: str
    category: str
    sentences: str
    fallback: bool = False


def _build_named_license_rules() -> list[LicenseRule]:
    rules = []
    for name, family in FAMILIES.items():
        for full_name in (f"{name}-{version}" for version in family.versions):
            if name in _GNU:
                rules.append(
                    LicenseRule(
                        f"{full_name}-or-later",
                        family.category,
                        f"UNDER_{full_name} OR_LATER",
                    )
                )
            rules.append(
                LicenseRule(
                    full_name + "-only" * (name in _GNU),
                    family.category,
                    f"UNDER_{full_name}",
                )
            )
        rules.append(LicenseRule(name, family.category, f"UNDER_{name}"))
    return rules


# Order matters: a rule consumes the sentences it matches, so rules with more clauses must come first.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY"),
    LicenseRule("MIT", "permissive", "MIT_GRANT MIT_NOTICE"),
    LicenseRule("MIT-0", "permissive", "MIT_GRANT NO_WARRANTY"),
    LicenseRule("BSL-1.0", "permissive", "BOOST_GRANT BOOST_NOTICE"),
    LicenseRule("ISC", "permissive", "ISC_GRANT ISC_NOTICE"),
    LicenseRule("0BSD", "permissive", "ISC_GRANT NO_WARRANTY"),
    LicenseRule(
        "Zlib", "permissive", "ZLIB_GRANT ZLIB_ORIGIN ZLIB_ALTERED ZLIB_NOTICE"
    ),
    LicenseRule("Unlicense", "public-domain", "UNENCUMBERED PUBLIC_DOMAIN"),
    LicenseRule("GPL-2.0-only", "copyleft", "GPL_2_TITLE"),
    LicenseRule("GPL-3.0-only", "copyleft", "GPL_3_TITLE"),
    LicenseRule("LGPL-2.0-only", "weak-copyleft", "LGPL_2_TITLE"),
    LicenseRule("LGPL-2.1-only", "weak-copyleft", "LGPL_2_1_TITLE"),
    LicenseRule("LGPL-3.0-only", "weak-copyleft", "LGPL_3_TITLE"),
    LicenseRule("AGPL-3.0-only", "copyleft", "AGPL_3_TITLE"),
    LicenseRule("Apache-2.0", "permissive", "APACHE_2_TITLE"),
    *_build_named_license_rules(),
    LicenseRule(
        "LicenseRef-Public-Domain", "public-domain", "PUBLIC_DOMAIN", fallback=True
    ),
    LicenseRule(
        "LicenseRef-All-Rights-Reserved", "proprietary", "RESERVED", fallback=True
    ),
)
