"""Parse HTML into blocks of visible text and classify them by their markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</(?P=raw)\s*>|\Z)
    | <(?P<closes>/?)(?P<name>[a-z][^\s/>]*) (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) (?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# No code point has this many digits, and Python rejects very long strings in integer conversion.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{64,};?")

# HTML elements grouped by their role in text extraction.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark nobr q s samp "
    "select small span strike strong sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# In a class name such as `has-sidebar`, these describe the layout and do not mark the element itself as boilerplate.
_LAYOUT_KEYWORDS = frozenset("category has no tag with without".split())


class Zone(IntEnum):
    """The page region containing a block. Higher values are more likely main content. `FURNITURE` is boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


def _classify_zone(tag: str, attribute_text: str, parent_zone: Zone) -> Zone:
    attributes = {
        key: "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    role = attributes.get("role")
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return Zone.FURNITURE
    if "main" in (tag, role):
        return max(parent_zone, Zone.MAIN)
    boilerplate_markers = {tag} & _BOILERPLATE_TAGS | {role} & _BOILERPLATE_ROLES
    for (
        class_or_id
    ) in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = re.split("[-_]+", class_or_id)
        if _LAYOUT_KEYWORDS.isdisjoint(words):
            boilerplate_markers |= {words[0], words[-1]} & _BOILERPLATE_KEYWORDS
    if parent_zone == Zone.ARTICLE:
        # Keep a header inside an article, since it contains the title.
        boilerplate_markers.discard("header")
    if boilerplate_markers or parent_zone == Zone.FURNITURE:
        return Zone.FURNITURE
    return Zone.ARTICLE if "article" in (tag, role) else parent_zone


class _PageParser:
    """HTML parser that tracks the stack of open elements and tolerates unmatched start and end tags."""

    def __init__(self):
        self.blocks: list[tuple[Zone, str, str]] = []
        self._open: list[tuple[str, Zone]] = [("body", Zone.UNMARKED)]
        self._n_open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._has_link = self._has_plain_words = False
        self._holder = self._open[0]

    def add_text(self, text: str) -> None:
        if self._open[-1][1] != Zone.FURNITURE:
            self._texts.append(
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._has_link |= self._n_open["a"] > 0
            self._has_plain_words |= not self._n_open["a"] and any(
                map(str.isalnum, self._texts[-1])
            )

    def end_block(self) -> None:
        """Flush the current block. Link-only blocks in unmarked zones are dropped as menus, except for `h1`."""
        if self._texts:
            tag, zone = self._holder
            is_menu = (
                zone == Zone.UNMARKED
                and self._has_link
                and not self._has_plain_words
                and tag != "h1"
            )
            if not is_menu and (text := " ".join("".join(self._texts).split())):
                self.blocks.append((zone, tag, text))
            self._texts.clear()
            self._has_link = self._has_plain_words = False

    def _close(self, tag: str) -> None:
        n_remaining = max(self._n_open[tag] - 1, 0)
        while self._n_open[tag] > n_remaining:
            self._n_open[self._open.pop()[0]] -= 1

    def add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        is_block = tag not in _INLINE_TAGS
        if tag == "br":
            self.add_text(" ")
        elif is_end_tag:
            self._close(tag)
        elif (
            tag not in _VOID_TAGS
            and tag not in _DOCUMENT_TAGS
            and not (tag == "svg" and attributes.endswith("/"))
        ):
            if is_block:
                self._close("p")
            if tag in _SIBLING_CLOSED_TAGS and self._open[-1][0] == tag:
                self._close(tag)
            zone = self._open[-1][1]
            if attributes or tag in _BOILERPLATE_TAGS or tag in ("article", "main"):
                zone = (
                    zone
                    if zone == Zone.FURNITURE and not is_block
                    else _classify_zone(tag, attributes, zone)
                )
            self._open.append((tag, zone))
            self._n_open[tag] += 1
        if is_block:
            self.end_block()
            self._holder = self._open[-1]


def content_blocks(html: bytes) -> dict:
    """Return the `texts` and `tags` of a page's candidate content blocks, with `marked` set if they are in an article.

    Prefers blocks in `article` elements, then in `main`, and falls back to all blocks. Boilerplate is always excluded.
    """
    source = html.decode(errors="replace").removeprefix("\ufeff")
    parser = _PageParser()
    position = 0
    for markup in _MARKUP_PATTERN.finditer(source):
        if markup.start() > position:
            parser.add_text(source[position : markup.start()])
        position = markup.end()
        if tag_name := markup["name"]:
            parser.add_tag(
                tag_name.lower(), markup["attributes"], bool(markup["closes"])
            )
    parser.add_text(source[position:])
    parser.end_block()
    best_zone = max((zone for zone, _, _ in parser.blocks), default=Zone.UNMARKED)
    blocks = [block for block in parser.blocks if block[0] == best_zone]
    return {
        "marked": best_zone == Zone.ARTICLE,
        "tags": [tag for _, tag, _ in blocks],
        "texts": [text for _, _, text in blocks],
    }
