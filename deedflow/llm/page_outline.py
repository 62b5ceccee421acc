"""Parse an HTML page into an outline: a tree of layout elements with text blocks as content.

Only layout elements become nodes. Paragraphs, headings and inline markup belong to the nearest
enclosing layout element, which stores all of them in a single content node. Node keys are derived
from the node's path, so the same template position has the same key on every page of a site.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from hashlib import blake2b

from deedflow.llm import html_tokens


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tag categories.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _name_set(
    "audio button canvas datalist iframe noframes noscript object select svg template video"
)
_BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
_LAYOUT_TAGS = _name_set("article center div main section") | _BOILERPLATE_TAGS
_LAYOUT_TAGS_OUTSIDE_ARTICLES = _name_set("dl ol table td tr ul")
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = (
    _LAYOUT_TAGS | _LAYOUT_TAGS_OUTSIDE_ARTICLES | _HEADING_TAGS
) | _name_set(
    "address blockquote caption dd details dt fieldset figcaption figure hr li p pre summary th"
)
_INLINE_TAGS = _name_set("a b big code em font i s small span strong sub sup u")
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}

# Keywords in class, id and role attributes that indicate boilerplate rather than main text.
_ASIDE_WORDS = _name_set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer"
    " gdpr legal login masthead menu modal nav navbar navigation newsletter notice pager pagination"
    " popup promo recommended related replies reply search share sharing side sidebar signup social"
    " sponsor sponsored subscribe toolbar topbar widget"
)
_HEADER_WORDS = _name_set("head header")
_MAIN_WORDS = _name_set("article content entry main post story")
# Classes such as "has-sidebar" or "tag-social" describe an element's contents or topic, not its role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<![a-z])(has|no|with|without|tag|category)[-_]\S+")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Role(IntEnum):
    """A subtree's role as inferred from markup. Higher values are stronger evidence of main text."""

    ASIDE = 0
    UNKNOWN = 1
    NAMED_MAIN = 2
    MAIN = 3
    ARTICLE = 4


@dataclass(slots=True, eq=False)
class Node:
    """An element or its text content.

    ``place`` is the node's index in the outline. ``parent`` is its parent's index, -1 for the root.
    """

    key: int
    parent: int
    place: int
    role: Role = Role.UNKNOWN
    in_article: bool = False
    chars: int = 0
    link_chars: int = 0
    has_headline: bool = False
    content: "Node | None" = None
    children: list[int] = field(default_factory=list)
    child_labels: Counter = field(default_factory=Counter)

    def style(self) -> int:
        """Return the node's presentation style: a hash of its ordered child keys."""
        return hash(tuple(self.children))


def stable_hash(text: str) -> int:
    """Return a signed 64-bit hash that is deterministic across processes."""
    return int.from_bytes(
        blake2b(text.encode(), digest_size=8).digest(), "little", signed=True
    )


class Outline:
    """A parsed page: ``nodes`` (parents first) and ``blocks`` as (content node index, text) pairs.

    Unclosed and unmatched tags are tolerated. A single ``<br>`` counts as whitespace, and two in a
    row end a block.
    """

    def __init__(self, site: str, html: str):
        self.nodes = [Node(stable_hash(site), parent=-1, place=0)]
        self.blocks: list[tuple[int, str]] = []
        # Stack of open elements, each with the node that receives its text (None to discard it).
        self._open: list[tuple[str, Node | None]] = [("", self.nodes[0])]
        self._open_count = Counter()
        self._pending: list[str] = []
        self._link_chars = 0
        self._after_break = False
        for token_type, value, attributes in html_tokens.tokens(html):
            if token_type == html_tokens.TEXT:
                self._add_text(value)
            elif token_type == html_tokens.START:
                self._start(value, attributes)
            else:
                self._end(value)
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close_implied(_IMPLIED_END_TAGS.get(tag, ()))
        elif tag == "br":
            self._break_line()
        is_link_target = tag == "a" and "href" not in attributes.lower()
        if (
            tag not in _VOID_TAGS
            and tag not in ("html", "head", "body")
            and not is_link_target
        ):
            self._open.append((tag, self._node_for(tag, attributes)))
            self._open_count[tag] += 1

    def _end(self, tag: str) -> None:
        if self._open_count[tag]:
            while self._close() != tag:
                pass

    def _add_text(self, text: str) -> None:
        if self._open[-1][1]:
            self._pending.append(text)
            self._after_break = self._after_break and text.isspace()
            if self._open_count["a"]:
                self._link_chars += len(text.strip())

    def _node_for(self, tag: str, attributes: str) -> Node | None:
        """Return the node that receives a newly opened element's text, or None to discard it."""
        parent = self._open[-1][1]
        names = _names_if_visible(tag, attributes)
        if not parent or tag in _NON_TEXT_TAGS or names is None:
            return None
        label, role = _classify_element(tag, names, parent.in_article)
        is_layout = tag in _LAYOUT_TAGS or (
            tag in _LAYOUT_TAGS_OUTSIDE_ARTICLES and not parent.in_article
        )
        if not is_layout and (role != Role.ASIDE or self._open_count["code"]):
            return parent
        if not is_layout and tag not in _BLOCK_TAGS:
            return None
        node = self._add_child(parent, label)
        node.role, node.in_article = role, parent.in_article or role > Role.UNKNOWN
        return node

    def _add_child(self, parent: Node, label: str) -> Node:
        parent.child_labels[label] += 1
        key = stable_hash(f"{parent.key} {parent.child_labels[label]} {label}")
        parent.children.append(key)
        self.nodes.append(Node(key, parent.place, len(self.nodes)))
        return self.nodes[-1]

    def _close_implied(self, sibling_tags: frozenset[str]) -> None:
        """Implicitly close an open paragraph or sibling, along with its unclosed inline elements."""
        close_depth = None
        for depth in range(len(self._open) - 1, max(0, len(self._open) - 16), -1):
            tag = self._open[depth][0]
            if tag == "p" or tag in sibling_tags:
                close_depth = depth
            elif tag not in _INLINE_TAGS:
                break
        while close_depth and len(self._open) > close_depth:
            self._close()

    def _close(self) -> str:
        tag = self._open[-1][0]
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._open.pop()
        self._open_count[tag] -= 1
        return tag

    def _break_line(self) -> None:
        if self._after_break:
            self._end_block()
        self._pending.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if not self._pending:
            return
        if text := " ".join("".join(self._pending).split()):
            element = next(node for _, node in reversed(self._open) if node)
            element.content = content = element.content or self._add_child(
                element, "#text"
            )
            content.chars += len(text)
            if self._open_count["h1"]:
                content.has_headline = True
            else:
                content.link_chars += min(self._link_chars, len(text))
            self.blocks.append((content.place, text))
        self._pending, self._link_chars = [], 0


@lru_cache(maxsize=256)
def _names_if_visible(tag: str, attributes: str) -> str | None:
    """Return an element's joined id, class, role and itemprop values, or None if it is hidden."""
    parsed_attrs = html_tokens.parse_attributes(attributes)
    if "hidden" in parsed_attrs or _HIDDEN_STYLE.search(parsed_attrs.get("style", "")):
        return None
    if tag in _HEADING_TAGS or tag in _INLINE_TAGS:
        # Ignore ids on these tags: they are link targets that repeat words from the text.
        parsed_attrs.pop("id", None)
    return " ".join(
        filter(None, map(parsed_attrs.get, ("id", "class", "role", "itemprop")))
    )


@lru_cache(maxsize=4096)
def _classify_element(tag: str, names: str, in_article: bool) -> tuple[str, Role]:
    """Return an element's label and role. The label omits numbers, which vary between pages."""
    words = {word.lower() for word in _WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))}
    label = " ".join([tag, *sorted(words)])
    if tag == "main":
        return label, Role.MAIN
    if words & _ASIDE_WORDS:
        return label, Role.ASIDE
    if tag == "header" or words & _HEADER_WORDS:
        is_content_header = (
            in_article or tag in _HEADING_TAGS or words & (_MAIN_WORDS - {"main"})
        )
        return label, Role.UNKNOWN if is_content_header else Role.ASIDE
    if tag in _BOILERPLATE_TAGS:
        return label, Role.ASIDE
    if tag == "article":
        return label, Role.ARTICLE
    return label, Role.NAMED_MAIN if words & _MAIN_WORDS else Role.UNKNOWN
