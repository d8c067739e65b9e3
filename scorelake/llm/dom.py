"""A lenient, single-pass, non-recursive HTML parser that builds a tree of a page's blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Block-level elements, grouped by role. Other elements are treated as inline.
_TAGS_BY_ROLE = {
    "text": "",
    "article": "article",
    "main": "main",
    "navigation": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset legend",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup summary",
    "paragraph": "p",
    "quote": "blockquote pre figure figcaption",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "box": "div section center details",
}
ROLES = tuple(_TAGS_BY_ROLE)
_ROLE_BY_TAG = {
    tag: role for role, tags in _TAGS_BY_ROLE.items() for tag in tags.split()
}
# Common keywords in class, id and role attributes, grouped by semantic hint.
_WORDS_BY_HINT = {
    "story": "article post entry story",
    "content": "content main text body prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip",
    "head": "header masthead topbar",
    "foot": "footer foot contentinfo copyright colophon legal",
    "side": "sidebar side aside complementary widget rail related recommended popular trending",
    "advert": "ad ads advert advertisement advertising adsbygoogle banner promo sponsor sponsored",
    "notice": "cookie cookies consent gdpr notice alert modal popup dialog disclaimer paywall",
    "social": "share sharing social newsletter subscribe signup login search",
    "comment": "comment comments reply replies respond responses discussion thread",
}
HINTS = tuple(_WORDS_BY_HINT)
_HINT_BIT_BY_WORD = {
    word: 1 << bit
    for bit, words in enumerate(_WORDS_BY_HINT.values())
    for word in words.split()
}
BOILERPLATE_HINTS = ("menu", "foot", "side", "advert", "notice", "social", "comment")
_BOILERPLATE_MASK = sum(1 << HINTS.index(hint) for hint in BOILERPLATE_HINTS)
# Words that carry no hint but are often concatenated with hint keywords.
_FILLER_WORDS = """area bar block bottom box container form inner left links list page right section site
    slot sub top unit user wrap wrapper""".split()
_COMPOUND_WORD_RE = re.compile(
    "({0})({0})".format("|".join([*_HINT_BIT_BY_WORD, *_FILLER_WORDS]))
)
# Modifier classes describe an element's topic or state rather than its purpose.
_MODIFIER_CLASS_RE = re.compile(
    r"^(?:category|tag|topic)-|(?:^|[-_])(?:has|with|without|no)[-_]|-(?:en|dis)abled$"
)
_CONTAINER_ROLES = {"article", "main", "box"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_FORM_CONTROL_TAGS = {"button", "input", "label", "select"}
_SKIPPED_TAGS = {
    "audio",
    "canvas",
    "object",
    "svg",
    "template",
    "video",
    *_FORM_CONTROL_TAGS,
}
_PROSE_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
# Maps a start tag to the open elements it implicitly closes. Paragraphs and headings are
# implicitly closed by any block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["tbody", "tfoot"], {"td", "th", "tr", "thead", "tbody"}),
}
_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Used to truncate numeric entities: eight digits already exceed the maximum code point, and Python
# raises an error when parsing integers with thousands of digits.
_LONG_ENTITY_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class Node:
    """A block element, or the text between two block elements. Only leaf nodes have text."""

    parent: int
    depth: int
    role: str
    hints: int = 0
    text: str = ""
    linked_chars: int = 0
    controls: int = 0


class _OpenElement(NamedTuple):
    """An unclosed element and its nearest enclosing block, which may be the element itself."""

    tag: str
    block_tag: str
    node: int
    in_link: bool
    unread: bool


def parse_html(html: str) -> list[Node]:
    """Parse a page into nodes in document order, starting with the body.

    Text in scripts, styles, form controls and hidden elements is skipped. A single ``<br>`` becomes
    a space, and two in a row end a block. An inline element between blocks is treated as a block
    if its attributes mark it as boilerplate, such as an advert. Unmatched end tags are ignored,
    and missing ones are inferred.
    """
    builder = _TreeBuilder()
    pos = int(html.startswith("\ufeff"))
    for match in _MARKUP_RE.finditer(html):
        if match.start() > pos:
            builder.add_text(html[pos : match.start()])
        _, closing, tag, attributes = match.groups()
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        pos = match.end()
    builder.add_text(html[pos:])
    builder.end_block(closing=True)
    return builder.nodes


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(-1, 0, "box")]
        self._stack = [_OpenElement("", "", 0, False, False)]
        self._unclosed: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked_chars = 0
        self._after_break = False

    def add_text(self, raw: str) -> None:
        if not self._stack[-1].unread:
            text = unescape(_LONG_ENTITY_RE.sub(r"&#\1", raw)) if "&" in raw else raw
            self._parts.append(text)
            self._after_break = self._after_break and text.isspace()
            if self._stack[-1].in_link:
                self._linked_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        top = self._stack[-1]
        self.nodes[top.node].controls += tag in _FORM_CONTROL_TAGS
        if tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self.add_text(" ")
            self._after_break = True
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        hints, is_hidden, is_self_closing = _parse_attributes(attributes)
        is_box = "-" in tag or hints & _BOILERPLATE_MASK and self._between_blocks()
        if role := _ROLE_BY_TAG.get(tag, "box" if is_box else None):
            while (
                top.block_tag in _PROSE_TAGS
                or top.block_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close(top.block_tag)
                top = self._stack[-1]
            self.end_block()
            self.nodes.append(
                Node(top.node, self.nodes[top.node].depth + 1, role, hints)
            )
        if not is_self_closing:
            block = (tag, len(self.nodes) - 1) if role else (top.block_tag, top.node)
            skip_text = top.unread or is_hidden or tag in _SKIPPED_TAGS
            self._stack.append(
                _OpenElement(tag, *block, top.in_link or tag == "a", skip_text)
            )
            self._unclosed[tag] += 1

    def close(self, tag: str) -> None:
        while self._unclosed[tag]:
            if self._stack[-1].node != self._stack[-2].node:
                self.end_block(closing=True)
            closed_tag = self._stack.pop().tag
            self._unclosed[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self, closing: bool = False) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            node_idx = self._stack[-1].node
            if not closing or node_idx != len(self.nodes) - 1:
                self.nodes.append(
                    Node(node_idx, self.nodes[node_idx].depth + 1, "text")
                )
            self.nodes[-1].text = text
            self.nodes[-1].linked_chars = min(self._linked_chars, len(text))
        self._parts, self._linked_chars, self._after_break = [], 0, False

    def _between_blocks(self) -> bool:
        in_container = self.nodes[self._stack[-1].node].role in _CONTAINER_ROLES
        return in_container and not any(map(str.strip, reversed(self._parts)))


@lru_cache(maxsize=1024)
def _parse_attributes(source: str) -> tuple[int, bool, bool]:
    """Return a start tag's hint bitmask, whether it is hidden, and whether it is self-closing."""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(source)
    }
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    names = " ".join(
        name for name in names.split() if not _MODIFIER_CLASS_RE.search(name)
    )
    words = re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", names)
    hints = sum(
        {
            _HINT_BIT_BY_WORD.get(part, 0)
            for word in words
            for part in _split_compound_word(word.lower())
        }
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    )
    return hints, is_hidden, source == "/" or source.endswith((" /", '"/', "'/"))


def _split_compound_word(word: str) -> tuple[str, ...]:
    """Split a compound such as ``commentlist`` into two words, leaving other words unchanged."""
    match = word not in _HINT_BIT_BY_WORD and _COMPOUND_WORD_RE.fullmatch(word)
    return match.groups() if match else (word,)
