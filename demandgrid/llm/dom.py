"""Parse HTML into a tree of block elements, and align two such trees."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>/])[^>]*+(?:(?<=/)>|>?(.*?)(?:</\1[^>]*+>?|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)

# Tags grouped by layout. Any other tag is treated as a block element.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "select small span strike strong sub sup svg time tt u var".split()
)
_ROOT_TAGS = frozenset({"html", "head", "body"})
MAIN_CONTENT_TAGS = frozenset({"article", "main"})
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Boilerplate is detected by tag, or by a keyword in the element's class, id or role.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply search share sidebar social sponsor sponsored subscribe "
    "widget".split()
)

_MAX_DEPTH = 100

# The structure of a tree without its text: (tag, normalized class/id/role, child shapes).
TreeShape = tuple[str, str, Sequence["Shape"]]


class Element:
    """A block element. ``items`` holds its child elements and text blocks in document order."""

    __slots__ = (
        "chars",
        "furniture",
        "holds_title",
        "items",
        "link_chars",
        "links",
        "name",
        "parent",
        "slot",
        "tag",
    )

    def __init__(
        self,
        tag: str,
        name: str = "",
        is_boilerplate: bool = False,
        parent: Element | None = None,
    ):
        self.tag = tag
        self.name = name
        self.furniture = is_boilerplate
        self.parent = parent
        self.items: list[Element | str] = []
        self.holds_title = tag in ("h1", "main")
        self.chars = self.link_chars = self.links = self.slot = 0

    def blocks(self) -> Iterator[tuple[Element, str]]:
        """Yield ``(containing element, text)`` for every text block in this subtree."""
        for item in self.items:
            if isinstance(item, str):
                yield self, item
            else:
                yield from item.blocks()

    def lineage(self) -> list[Element]:
        """Return this element followed by its ancestors, innermost first."""
        return [self, *self.parent.lineage()] if self.parent else [self]


def parse_html(markup: str) -> tuple[Element, str]:
    """Return a page's body, with boilerplate removed, and its title. Malformed markup never raises."""
    builder, title, offset = _TreeBuilder(), "", 0
    for match in _MARKUP_PATTERN.finditer(markup):
        builder.text(markup[offset : match.start()])
        offset = match.end()
        raw_tag, raw_text, closing_slash, tag, attributes = match.groups()
        if raw_tag and raw_tag.lower() == "title":
            title = title or raw_text or ""
        elif tag and closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(markup[offset:])
    builder.close_down_to(1)
    builder.end_block()
    _prune_boilerplate(builder.block, builder.block.chars)
    return builder.block, title


def build_tree_shape(body: Element) -> TreeShape:
    """Return the tree's shape, collapsing consecutive siblings of the same shape into one node.

    Also sets each element's ``slot`` to the preorder index of its node in that shape.
    """
    repeated_siblings: set[Element] = set()

    def build_shape(element: Element) -> TreeShape:
        child_shapes: list[TreeShape] = []
        for child in _child_elements(element):
            shape = build_shape(child)
            # Don't collapse unnamed layout containers: only their position distinguishes them.
            if child_shapes[-1:] == [shape] and (
                child.name or child.tag not in ("div", "td")
            ):
                repeated_siblings.add(child)
            else:
                child_shapes.append(shape)
        return element.tag, element.name, tuple(child_shapes)

    def assign_slots(element: Element, slot: int) -> int:
        element.slot, next_slot = slot, slot + 1
        for child in _child_elements(element):
            slot = slot if child in repeated_siblings else next_slot
            next_slot = assign_slots(child, slot)
        return next_slot

    shape = build_shape(body)
    assign_slots(body, 0)
    return shape


def match_trees(left: TreeShape, right: TreeShape) -> tuple[int, dict]:
    """Return the score and node mapping of the best alignment, using simple tree matching (Yang, 1991).

    The alignment preserves parents and sibling order. Nodes with the same tag can match, scoring 1, or 3 if their
    normalized class/id/role also match. The mapping is ``{left child index: (right child index, subtree mapping)}``.
    """
    if left[0] != right[0]:
        return 0, {}
    # DP row: for each prefix of the right children, the best score so far and its matches as a linked list.
    row = [(0, None)] * (len(right[2]) + 1)
    for i, left_child in enumerate(left[2]):
        prev_row, row = row, [(0, None)]
        for j, right_child in enumerate(right[2]):
            best = max(prev_row[j + 1], row[j], key=lambda cell: cell[0])
            score, child_mapping = match_trees(left_child, right_child)
            if prev_row[j][0] + score > best[0]:
                best = prev_row[j][0] + score, (i, (j, child_mapping), prev_row[j][1])
            row.append(best)
    (score, matches), mapping = row[-1], {}
    while matches:
        i, mapping[i], matches = matches
    return score + (3 if left[1] == right[1] else 1), mapping


class _TreeBuilder:
    """Builds the element tree from tags and text, closing unclosed elements much as a browser does."""

    def __init__(self) -> None:
        self.block = Element("body")
        # Stack of open tags: (tag, element or None if inline, whether it suppresses its text).
        self.open: list[tuple[str, Element | None, bool]] = [
            ("body", self.block, False)
        ]
        self.pieces: list[str] = []
        self.hiding = self.linking = 0

    def text(self, raw_text: str) -> None:
        if raw_text and not self.hiding:
            self.pieces.append(_unescape_html(raw_text))
            self.block.link_chars += len(raw_text.strip()) if self.linking else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.block.items.append(text)
            self.block.chars += len(text)
        self.pieces.clear()

    def start(self, tag: str, attributes: str) -> None:
        is_block = (
            not self.hiding
            and tag not in _INLINE_TAGS
            and (tag not in _VOID_TAGS or tag in ("br", "hr"))
        )
        if is_block:
            self.end_block()
        if (
            tag in _VOID_TAGS
            or tag in _ROOT_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        while is_block and (
            self.block.tag in HEADING_TAGS
            or self.block.tag in ("p", *_IMPLICITLY_CLOSED_BY.get(tag, ()))
        ):
            self.end(self.block.tag)
        if len(self.open) >= _MAX_DEPTH * (2 if is_block else 1):
            return

        name, is_boilerplate = (
            _parse_attributes(attributes) if attributes and tag != "a" else ("", False)
        )
        is_boilerplate = is_boilerplate or tag in _BOILERPLATE_TAGS
        if is_block:
            self.block.items.append(
                element := Element(tag, name, is_boilerplate, self.block)
            )
            self.block = element
        self.open.append(
            (tag, self.block if is_block else None, is_boilerplate and not is_block)
        )
        self.hiding += is_boilerplate and not is_block
        self.linking += tag == "a"
        self.block.links += tag == "a"

    def end(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                return self.close_down_to(depth)
            if tag in _INLINE_TAGS and self.open[depth][1]:
                break
        if tag not in _INLINE_TAGS and not self.hiding:
            self.end_block()

    def close_down_to(self, depth: int) -> None:
        while len(self.open) > depth:
            tag, element, hides_text = self.open.pop()
            self.hiding -= hides_text
            self.linking -= tag == "a"
            if element:
                self.end_block()
                self.block = parent = element.parent
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.links += element.links
                parent.holds_title |= element.holds_title


def _unescape_html(raw_text: str) -> str:
    """Decode HTML character references.

    Overlong numeric references are replaced first: Python refuses to parse integers with thousands of digits, and
    they are not valid code points anyway.
    """
    return (
        html.unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", raw_text))
        if "&" in raw_text
        else raw_text
    )


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return the words in an element's class, id and role (without digits), and whether it is hidden or boilerplate."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return " ".join(words), is_hidden or not _BOILERPLATE_KEYWORDS.isdisjoint(words)


def _child_elements(element: Element) -> list[Element]:
    return [item for item in element.items if not isinstance(item, str)]


def _prune_boilerplate(element: Element, page_chars: int) -> None:
    """Remove boilerplate, menus and empty elements in place. Headings in an article's own header are kept."""
    for child in _child_elements(element):
        wraps_page = child.holds_title and (
            child.tag in MAIN_CONTENT_TAGS or 2 * child.chars > page_chars
        )
        is_menu = (
            child.links > 2
            and child.link_chars > 0.8 * child.chars
            and child.tag != "p"
        )
        if wraps_page:
            _prune_boilerplate(child, page_chars)
        elif child.furniture or is_menu:
            child.items = []
        elif child.tag == "header" or "header" in child.name.split():
            in_article = any(
                ancestor.tag in MAIN_CONTENT_TAGS for ancestor in child.lineage()
            )
            headings = dict.fromkeys(
                node
                for node, _ in child.blocks()
                if node.tag in HEADING_TAGS and in_article
            )
            child.items = child.items if child in headings else list(headings)
        else:
            _prune_boilerplate(child, page_chars)
    element.items = [
        item for item in element.items if isinstance(item, str) or item.items
    ]
