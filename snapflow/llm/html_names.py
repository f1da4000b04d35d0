"""Classify HTML elements as content or boilerplate from their class, id and role attributes."""

from __future__ import annotations

import re
from typing import NamedTuple


def word_set(text: str) -> frozenset[str]:
    """Return the set of whitespace-separated words in ``text``."""
    return frozenset(text.split())


# Keywords for user comments and other boilerplate around an article. They apply whatever else the name contains.
_COMMENT_WORDS = word_set("comment commentlist comments disqus replies reply respond")
_BOILERPLATE_WORDS = _COMMENT_WORDS | word_set(
    "ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs complementary contentinfo footer gdpr "
    "header mainmenu masthead menubar nav navbar navigation newsletter pager pagination popup promo sidebar sidenav "
    "signup sponsored submenu subnav subscribe toolbar topbar topnav"
)
# Ambiguous words indicate boilerplate only if the rest of the name just describes position or layout.
_AMBIGUOUS_WORDS = word_set(
    "advertising alert banner consent cookie cookies copyright dialog menu modal notice overlay related share sharing "
    "social sponsor"
)
_LAYOUT_WORDS = word_set(
    "area article articles bar block blog body bottom box btn button buttons card container content desktop entry "
    "facebook form global holder icon icons info inline inner item items js label law left legal link links list main "
    "media message mobile module news outer page panel policy post posts primary privacy right secondary section side "
    "site slot sticky stories text this thread tools top twitter unit widget widgets wrap wrapper"
)
_INDICATOR_WORDS = _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS
_SUSPECT_WORDS = _INDICATOR_WORDS | word_set("widget widgets")
_WIDGET_AREA = word_set("widget area")
# Keywords for article content.
_CONTENT_WORDS = word_set(
    "abstract article body chapter conclusion content copy deck dek entry headline intro introduction lead lede outro "
    "paragraph part post prose section standfirst story subtitle summary text title"
)
# Prefixes and suffixes of class names that describe a state or topic.
_STATE_WORDS = word_set(
    "active author category current even first has is last no odd tag with without"
)
_STATE_SUFFIXES = word_set("closed collapsed disabled enabled expanded open")

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class NameHints(NamedTuple):
    """Classification hints derived from an element's class, id and role.

    ``label`` holds the classes, or the id as a fallback, with digits removed. ``is_furniture`` marks boilerplate and
    ``is_doubtful`` marks suspected boilerplate.
    """

    label: str = ""
    is_furniture: bool = False
    is_comments: bool = False
    is_header: bool = False
    is_doubtful: bool = False
    is_story_part: bool = False


def classify_names(
    classes: str, element_id: str, role: str, is_phrase: bool, is_section: bool
) -> NameHints:
    """Classify an element by its classes, id and role.

    An inline element's classes and id, and a section's id, may describe a topic, so boilerplate keywords in them are
    treated as ambiguous.
    """
    classes, ids = _normalize_names(classes), _normalize_names(element_id)
    names = [frozenset(name.split("-")) for name in (role, *classes, *ids)]
    words = frozenset().union(*names)
    structural_names = (
        [role]
        if is_phrase
        else [role, *classes] if is_section else [role, *classes, *ids]
    )

    def matches_any(keywords: frozenset[str]) -> bool:
        return any(
            name & keywords and name - keywords <= _LAYOUT_WORDS for name in names
        )

    is_boilerplate = (
        matches_any(_INDICATOR_WORDS)
        or _WIDGET_AREA in names
        or not words.isdisjoint(_COMMENT_WORDS)
    )
    is_boilerplate |= not _BOILERPLATE_WORDS.isdisjoint(
        "-".join(structural_names).split("-")
    )
    return NameHints(
        "".join(f".{name}" for name in classes) or "".join(f"#{name}" for name in ids),
        is_boilerplate,
        is_comments=not words.isdisjoint(_COMMENT_WORDS),
        is_header=words & _INDICATOR_WORDS == {"header"},
        is_doubtful=not words.isdisjoint(_SUSPECT_WORDS),
        is_story_part=matches_any(_CONTENT_WORDS | {"header"})
        and not words.isdisjoint(_CONTENT_WORDS),
    )


def _normalize_names(names: str) -> list[str]:
    tokenized = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names.split()
    )
    filtered = (
        words
        for words in tokenized
        if words and words[0] not in _STATE_WORDS and words[-1] not in _STATE_SUFFIXES
    )
    return sorted(set(map("-".join, filtered)))
