"""Parse an HTML page into elements and text, and compute a score and a generalised path for each container.

Boilerplate, such as menus and sidebars, is excluded from the text of all ancestor containers. However, a form or an
element that merely has a boilerplate-like name may wrap the article. If it is structured like a wrapper, the containers
inside it remain candidates with a reduced score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape
from operator import attrgetter

from snapflow.llm.html_names import NameHints, classify_names, word_set

# HTML element categories.
_VOID = word_set("area base br col embed hr img input link meta param source track wbr")
_RAW_TEXT = word_set("iframe noembed noframes noscript script style textarea title")
_IMPLIED = word_set("body head html")
_HEADINGS = word_set("h1 h2 h3 h4 h5 h6")
_CONTAINERS = word_set("article center div form main section td")
_BLOCKS = (
    _CONTAINERS
    | _HEADINGS
    | word_set(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup hr "
        "legend li menu nav ol p pre summary table tbody tfoot th thead tr ul"
    )
)
_BOILERPLATE_TAGS = word_set(
    "aside audio button canvas dialog footer header menu nav object select svg template video"
)

# Maps a start tag to the open elements it implicitly closes, provided only inline elements are open inside them.
_IMPLICITLY_CLOSED_BY = {
    "li": word_set("li"),
    **dict.fromkeys(["dd", "dt"], word_set("dd dt")),
    **dict.fromkeys(["td", "th"], word_set("td th")),
    "tr": word_set("td th tr"),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+ )*+) (?:>|\Z)
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Used to truncate numeric character references: eight digits already exceed the Unicode range, and Python rejects
# integer strings with thousands of digits.
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_SENTENCE_ENDS = tuple(".!?。")

_SHARE_OF_PARENT = 0.5
_ARTICLE_WEIGHT = 3
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8
_PROSE_LINK_SHARE = 0.5


@dataclass(slots=True, eq=False)
class _Element:
    """A DOM node. ``path_key`` hashes its full path, and ``cut_with`` is its nearest boilerplate ancestor-or-self."""

    tag: str
    parent: _Element | None
    path_key: bytes
    first_piece: int
    end_piece: int = 0
    naming: NameHints = NameHints()
    is_container: bool = False
    is_named: bool = False
    is_hidden: bool = False
    is_furniture: bool = False
    is_doubtful: bool = False
    may_hold_story: bool = True
    in_article_header: bool = False
    holds_article: bool = False
    holds_main: bool = False
    holds_headline: bool = False
    holds_sentence: bool = False
    holds_blocks: bool = False
    cut_with: _Element | None = None
    story: _Element | None = None
    block_above: _Element | None = None
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    prose_blocks: int = 0
    own_chars: int = 0
    inner_chars: float = 0
    kept_chars: int = 0
    headline: _Element | None = None

    @property
    def score(self) -> float:
        """The length of the element's own non-link text, plus a fraction of that of its nested containers.

        Its own text is boosted if it is an ``<article>``, and again if it has a headline. The total is penalised if
        the element or an ancestor is suspected boilerplate."""
        own_score = self.own_chars * _ARTICLE_WEIGHT ** (
            (self.tag == "article") + bool(self.headline)
        )
        return (own_score + self.inner_chars) / _ARTICLE_WEIGHT**self.is_doubtful

    @property
    def path(self) -> str:
        """The tags and labels of the containers from the root to this element."""
        segments, element = [], self
        while element.parent:
            segments += [element.tag + element.naming.label] * (
                element.tag in _CONTAINERS
            )
            element = element.parent
        return ">".join([element.tag, *reversed(segments)])


class Page:
    """A parsed page. Accepts any string, and handles unclosed, unmatched or truncated tags much as a browser does."""

    def __init__(self, html: str | None):
        root = _Element("body", None, b"", 0, is_container=True)
        self._elements = [root]
        self._open = [root]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, _Element | None]] = []
        self._gap = (" ", None)
        self._read(html or "")
        self._score()
        containers = (
            element
            for element in self._elements
            if element.is_container and element.may_hold_story
        )
        self._containers = [element for element in containers if element.kept_chars]

    def best_key(self) -> bytes | None:
        """Return the path key of the highest-scoring container, or of its enclosing ``<article>`` or ``<main>``."""
        best = max(self._containers, key=attrgetter("score"), default=None)
        return best and (best.story or best).path_key

    def keys(self) -> set[bytes]:
        """Return the candidate path keys for extraction: those of containers with non-link text.

        Every page has a body, so it does not identify a template. It is included only if it has its own text or is
        the best path.
        """
        candidate_keys = {
            element.path_key
            for element in self._containers
            if element.parent or element.own_chars
        }
        return candidate_keys | {self.best_key()} - {None}

    def path_of(self, key: bytes | None) -> str | None:
        """Return the path for a path key, or None if no container matches."""
        return next(
            (element.path for element in self._containers if element.path_key == key),
            None,
        )

    def text_at(self, key: bytes | None) -> str:
        """Return the text of the containers at a path, plus the headline and any siblings that continue the article.

        If several unnamed containers match, only the highest-scoring one is guaranteed to be included.
        """
        matches = [element for element in self._containers if element.path_key == key]
        if not matches:
            return ""
        best = max(matches, key=attrgetter("score"))
        parts = {*(matches if best.is_named else [best]), *self._parts_beside(best)}
        next_piece = 0
        texts = []
        for part in sorted(parts, key=lambda part: (part.first_piece, -part.end_piece)):
            pieces = self._pieces[max(part.first_piece, next_piece) : part.end_piece]
            next_piece = max(part.end_piece, next_piece)
            texts.append(
                "".join(
                    text
                    for text, owner in pieces
                    if owner is None or owner.cut_with is part.cut_with
                )
            )
        return " ".join(" ".join(texts).split())

    def _parts_beside(self, element: _Element) -> Iterator[_Element]:
        """Yield the preceding headline and the siblings that continue the element's content.

        Wrappers that add no text are skipped. An ``<article>`` or ``<main>`` is self-contained except for its headline.
        """
        is_self_contained = element.story is element
        while (parent := element.parent) and parent.kept_chars == element.kept_chars:
            if parent.headline or element.is_furniture:
                break
            element = parent
        if not parent:
            return
        if (
            parent.headline
            and not element.holds_headline
            and parent.headline.first_piece < element.first_piece
        ):
            yield parent.headline
        if not (is_self_contained or element.is_furniture):
            yield from (
                node
                for node in self._elements
                if node.parent is parent and _is_continuation(element, node)
            )

    def _read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            if tag is None or (tag := tag.lower()) in _IMPLIED:
                continue
            if tag in _BLOCKS or tag == "br":
                self._pieces.append(self._gap)
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT and not attributes.endswith("/"):
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
            elif tag not in _VOID and (
                tag in _BLOCKS or tag == "a" or not attributes.endswith("/")
            ):
                self._start(tag, attributes)
        self._add_text(html[pos:])
        while self._open:
            self._close_last()

    def _add_text(self, text: str) -> None:
        if not text:
            return
        if "&" in text:
            text = unescape(_LONG_NUMBER.sub(r"&#\1", text))
        owner, n_chars = self._open[-1], len(text.strip())
        owner.chars += n_chars
        owner.own_chars += n_chars
        owner.kept_chars += n_chars
        owner.holds_sentence |= text.rstrip().endswith(_SENTENCE_ENDS)
        self._pieces.append((text, owner))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS and self._block().tag == "p":
            self._end("p")
        while (block := self._block()).tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._end(block.tag)

        parent = self._open[-1]
        element = _Element(
            tag, parent, parent.path_key, len(self._pieces), block_above=block
        )
        element.holds_article, element.holds_main, element.holds_headline = (
            tag == "article",
            tag == "main",
            tag == "h1",
        )
        block.holds_blocks |= tag in _BLOCKS
        if attributes:
            self._note_attributes(element, attributes)
        if tag in _CONTAINERS:
            segment = f">{tag}{element.naming.label}".encode()
            element.is_container, element.path_key = (
                True,
                blake2b(parent.path_key + segment, digest_size=8).digest(),
            )
            element.is_named = bool(element.naming.label) or tag in (
                "article",
                "main",
                "section",
            )
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        self._open_tags[tag, block] += 1

    def _note_attributes(self, element: _Element, attributes: str) -> None:
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        if (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _INVISIBLE.search(attrs.get("style", ""))
        ):
            element.is_hidden = True
        # Ignore classes inside code blocks (used for syntax highlighting) and heading ids (generated from the text).
        if attrs.keys() & {"class", "id", "role"} and not (
            self._open_tags["pre"] or self._open_tags["code"]
        ):
            element_id = "" if element.tag in _HEADINGS else attrs.get("id", "")
            tag_flags = {
                "is_phrase": element.tag not in _BLOCKS,
                "is_section": element.tag == "section",
            }
            element.naming = classify_names(
                attrs.get("class", ""), element_id, attrs.get("role", ""), **tag_flags
            )

    def _block(self) -> _Element:
        """Return the innermost open block-level element."""
        current = self._open[-1]
        return (
            current
            if current.tag in _BLOCKS or current.parent is None
            else current.block_above
        )

    def _end(self, tag: str) -> None:
        """Handle an end tag. An inline end tag cannot close elements outside its enclosing block."""
        if self._open_tags[
            tag if tag in _BLOCKS or tag in _BOILERPLATE_TAGS else (tag, self._block())
        ]:
            while self._close_last() != tag:
                pass

    def _close_last(self) -> str:
        element = self._open.pop()
        element.end_piece = len(self._pieces)
        self._open_tags[element.tag] -= 1
        self._open_tags[element.tag, element.block_above] -= 1
        return element.tag

    def _score(self) -> None:
        """Aggregate text counts bottom-up, use them to detect boilerplate, then re-aggregate without it."""
        bottom_up = self._elements[:0:-1]
        for element in bottom_up:
            _add_counts_to_parent(element)
        for element in bottom_up:
            element.is_furniture = _is_boilerplate(element)
            if not element.is_furniture and element.tag != "a":
                _propagate_to_parent(element)
        for element in self._elements[1:]:
            _inherit_from_parent(element)


def _add_counts_to_parent(element: _Element) -> None:
    parent = element.parent
    if element.tag == "a":
        element.link_chars, element.links = element.chars, 1
    elif (
        element.tag == "div"
        and parent.is_named
        and not (element.is_named or element.holds_blocks)
    ):
        # Many sites use bare divs as paragraphs inside a named container.
        element.is_container = False
    element.prose_blocks += (
        element.tag == "p" or element.tag in _HEADINGS
    ) and element.chars > element.link_chars
    if not (element.is_hidden or element.tag in _BOILERPLATE_TAGS):
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.links += element.links
        parent.prose_blocks += element.prose_blocks
        parent.holds_article |= element.holds_article
        parent.holds_main |= element.holds_main
        parent.holds_headline |= element.holds_headline
        parent.holds_sentence |= element.holds_sentence


def _is_boilerplate(element: _Element) -> bool:
    if (
        element.is_hidden
        or element.tag in _BOILERPLATE_TAGS
        or element.tag == "form"
        or element.naming.is_furniture
    ):
        return True
    if (
        element.holds_article
        or element.holds_main
        or element.holds_headline
        or element.tag not in _BLOCKS
    ):
        return False
    if element.naming.is_doubtful:
        return element.link_chars > _PROSE_LINK_SHARE * element.chars
    is_menu = (
        element.links >= _MENU_LINKS
        and element.link_chars > _MENU_LINK_SHARE * element.chars
    )
    return is_menu and element.tag in _CONTAINERS


def _may_wrap_content(element: _Element) -> bool:
    """Return whether a boilerplate element may wrap the main content.

    User comments are often marked up as ``<article>``, so containing one does not make a comment section a wrapper.
    """
    if element.is_hidden or element.tag in _BOILERPLATE_TAGS:
        return False
    if element.holds_main or element.holds_headline and not element.naming.is_header:
        return True
    is_plain_prose = (
        element.prose_blocks > 0 or element.holds_sentence
    ) and not element.naming.is_furniture
    return (element.holds_article or is_plain_prose) and not element.naming.is_comments


def _propagate_to_parent(element: _Element) -> None:
    parent = element.parent
    parent.kept_chars += element.kept_chars
    if element.is_container:
        weight = _SHARE_OF_PARENT / _ARTICLE_WEIGHT**element.naming.is_doubtful
        parent.inner_chars += weight * (element.own_chars + element.inner_chars)
    else:
        parent.own_chars += element.own_chars
        parent.inner_chars += element.inner_chars
    if element.tag == "h1" and parent.parent and parent.chars > element.chars:
        parent.headline = element


def _inherit_from_parent(element: _Element) -> None:
    """Inherit boilerplate and article state from the parent. Headings in an article's own header count as content."""
    parent = element.parent
    element.cut_with, element.story, element.may_hold_story = (
        parent.cut_with,
        parent.story,
        parent.may_hold_story,
    )
    element.is_doubtful = parent.is_doubtful or element.naming.is_doubtful
    if element.is_furniture:
        is_header = (
            element.tag == "header"
            or element.naming.is_header
            and element.tag not in _BOILERPLATE_TAGS
        )
        in_article = (
            bool(parent.story)
            or element.naming.is_story_part
            or parent.naming.is_story_part
        )
        element.in_article_header = is_header and in_article and not element.is_hidden
        element.cut_with, element.story, element.is_doubtful = element, None, True
        element.may_hold_story &= (
            _may_wrap_content(element) and not element.in_article_header
        )
        if element.in_article_header and element.tag in _HEADINGS:
            element.cut_with, element.in_article_header = parent.cut_with, False
    elif parent.in_article_header and element.tag in _HEADINGS:
        header_parent = parent.cut_with.parent
        element.cut_with, header_parent.headline = (
            header_parent.cut_with,
            header_parent.headline or element,
        )
    else:
        element.in_article_header = parent.in_article_header
    if element.tag == "main":
        element.is_doubtful = False
    if element.tag in ("article", "main") and not (
        element.story and element.story.tag == "article"
    ):
        element.story = element


def _is_continuation(element: _Element, sibling: _Element) -> bool:
    """Return whether a sibling continues the same article.

    It must have a content-like name, or contain prose that has similar markup or no container of its own.
    """
    if sibling.is_furniture or sibling.link_chars > _PROSE_LINK_SHARE * sibling.chars:
        return False
    if sibling.naming.is_doubtful and sibling.naming != element.naming:
        return False
    is_similar = sibling.tag == element.tag and (
        sibling.naming.label == element.naming.label or sibling.tag == "section"
    )
    is_unwrapped = not sibling.is_container and sibling.parent.parent is not None
    return (
        sibling.naming.is_story_part
        or sibling.prose_blocks > 0
        and (is_similar or is_unwrapped)
    )
