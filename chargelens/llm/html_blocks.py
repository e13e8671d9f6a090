"""Parse an HTML page into text blocks, each with its tag path from the root."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Standard HTML elements, grouped by how the parser handles them.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q ruby "
    "s samp small span strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas noscript object select svg template video".split()
)
RAW_TEXT_TAGS = frozenset("iframe script style textarea title".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Keywords in a class, id or role attribute that commonly indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share side sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Class prefixes for a state or topic rather than boilerplate, e.g. "has-sidebar" or "tag-cookies".
QUALIFIERS = frozenset("category has no tag with without".split())

# As in a browser, an unclosed comment, tag or quote extends to the end of the page. The pattern
# never backtracks out of a match, so parsing stays linear even on malformed markup.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# References with thousands of digits would exceed Python's integer string conversion limit.
_OVERSIZED_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class TagPath:
    """A path from the root, shared by all elements with the same sequence of tags and classes."""

    parent: TagPath | None
    tag: str
    is_furniture: bool = False
    in_article: bool = False


class Block(NamedTuple):
    """The text between block-level tags, with its tag path and link density."""

    path: TagPath
    text: str
    linked: float


class _Element(NamedTuple):
    tag: str
    path: TagPath
    unseen: bool
    linked: bool


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return a page's tag paths (parents first) and its visible blocks in document order."""
    reader, pos = _BlockReader(), 0
    while markup := _MARKUP.search(html, pos):
        reader.add_text(html[pos : markup.start()])
        tag = (markup["tag"] or "").lower()
        pos = markup.end()
        is_closing = bool(markup["slash"]) or markup[0].endswith("/>")
        if tag in RAW_TEXT_TAGS and not is_closing:
            pos = _RAW_TEXT_ENDS[tag].search(html, pos).end()
        elif tag and not markup["slash"]:
            reader.start_tag(tag, markup["attributes"])
        if is_closing:
            reader.end_tag(tag)
    reader.add_text(html[pos:])
    reader.end_block()
    paths = list(reader.paths.values())
    for path in paths[1:]:
        path.is_furniture |= path.parent.is_furniture
    return paths, reader.blocks


class _BlockReader:
    def __init__(self):
        root = TagPath(None, "")
        self.paths = {(): root}
        self.blocks: list[Block] = []
        self._open = [_Element("", root, False, False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False
        self._found_content = False

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            self._void(tag)
        elif tag not in ("html", "head", "body"):
            pairs = _ATTRIBUTE.findall(attributes)
            self._enter(tag, {name.lower(): value for name, value in pairs})

    def end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._leave() != tag:
                pass
        elif tag == "p" and not self._open[-1].unseen:
            self.end_block()

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].unseen:
            text = unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", text))
            self._pieces.append(text)
            self._linked += self._open[-1].linked * len(text.strip())
            self._after_break &= text.isspace()

    def end_block(self) -> None:
        """Flush the buffered text as a block under the current path."""
        text = " ".join("".join(self._pieces).split())
        if text:
            self.blocks.append(
                Block(self._open[-1].path, text, min(self._linked / len(text), 1))
            )
        self._pieces, self._linked, self._after_break = [], 0, False

    def _void(self, tag: str) -> None:
        """Treat one ``<br>`` as whitespace. End the block at ``<hr>`` or consecutive ``<br>``."""
        if self._open[-1].unseen:
            return
        if tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        roles = _find_boilerplate_roles(tag, attributes)
        if tag in INLINE_TAGS or tag in HIDDEN_TAGS:
            path = self._open[-1].path
            is_hidden |= (
                tag in HIDDEN_TAGS or bool(roles) and not self._open_tags["pre"]
            )
        else:
            self._leave_implied(tag)
            if not self._open[-1].unseen:
                self.end_block()
            path = self._extend_path(tag, attributes, roles)
        parent = self._open[-1]
        in_link = parent.linked or tag == "a" and "href" in attributes
        self._open.append(_Element(tag, path, parent.unseen or is_hidden, in_link))
        self._open_tags[tag] += 1

    def _extend_path(
        self, tag: str, attributes: dict[str, str], roles: set[str]
    ) -> TagPath:
        parent = self._open[-1].path
        # A header inside an article contains its title, so it is not boilerplate.
        is_boilerplate = tag != "main" and bool(
            roles - {"header"} if parent.in_article else roles
        )
        # Key wrapper divs by id. Top-level divs are page regions and stay distinct without one.
        region_id = None if parent.parent else len(self.paths)
        wrapper_id = attributes.get("id", region_id) if tag == "div" else None
        key = parent, tag, is_boilerplate, attributes.get("class"), wrapper_id
        if key not in self.paths:
            in_article = parent.in_article or tag in ("article", "main")
            self.paths[key] = TagPath(parent, tag, is_boilerplate, in_article)
        if not self._found_content and (
            tag == "main" or tag == "h1" and parent.in_article
        ):
            self._clear_frame()
        return self.paths[key]

    def _clear_frame(self) -> None:
        """Clear the boilerplate flag on wrappers that enclose ``<main>`` or the article title."""
        self._found_content = True
        for element in self._open:
            if element.tag in ("div", "form") and not element.path.in_article:
                element.path.is_furniture = False

    def _leave_implied(self, tag: str) -> None:
        while (
            open_tag := self._open[-1].path.tag
        ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
            if self._open[-1].tag in HIDDEN_TAGS:
                break
            self._leave()

    def _leave(self) -> str:
        element = self._open[-1]
        if element.path is not self._open[-2].path and not element.unseen:
            self.end_block()
        self._open_tags[self._open.pop().tag] -= 1
        return element.tag


def _find_boilerplate_roles(tag: str, attributes: dict[str, str]) -> set[str]:
    # Ignore heading ids, which usually just repeat the heading text.
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    roles = set(BOILERPLATE_TAGS.intersection([tag]))
    for name in " ".join(attributes.get(key, "") for key in keys).split():
        parts = [part.lower() for part in _NAME_PARTS.findall(name)]
        if QUALIFIERS.isdisjoint(parts[:-1]):
            roles |= BOILERPLATE_KEYWORDS.intersection(parts)
    return roles
