"""A lenient HTML parser that builds an element tree and infers omitted optional tags."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

# Each table records how many levels of nested tables it contains, capped at this value.
COUNTED_TABLE_LEVELS = 4

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FOREIGN_TAGS = frozenset("math svg".split())
LIST_TAGS = frozenset("menu ol ul".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer "
        "form header hgroup hr legend li main nav p pre section summary table xmp".split()
    )
)
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
_SCOPES = CELL_TAGS | {"button", "caption", "object", "select", "table", "template"}
_ITEM_SCOPES = _SCOPES | BLOCK_TAGS - {"address", "div", "p"}
_INLINE_SCOPES = _SCOPES | BLOCK_TAGS
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPES),
    "dd": ({"dd", "dt"}, _ITEM_SCOPES),
    "dt": ({"dd", "dt"}, _ITEM_SCOPES),
    "option": ({"option"}, _SCOPES),
    "optgroup": ({"optgroup"}, _SCOPES),
    "a": ({"a"}, _INLINE_SCOPES),
    **{heading: (HEADING_TAGS, _INLINE_SCOPES) for heading in HEADING_TAGS},
}
# Allowed parent tags for table rows and cells.
_PARENTS = {
    "tr": ROW_GROUP_TAGS | {"table"},
    "td": TABLE_STRUCTURE_TAGS,
    "th": TABLE_STRUCTURE_TAGS,
}

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?(?:>|\Z)|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
# A numeric character reference with more digits than any code point; Python refuses to parse very long integers.
_OVERLONG_ENTITY = re.compile(r"&#0*+[0-9]{8,}+;?|(&#)0{8,}+")


@dataclass(slots=True)
class Element:
    """An HTML element with its attributes, ordered child elements and text nodes, and nested table depth."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    inner_tables: int = 0


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    return unescape(
        _OVERLONG_ENTITY.sub(
            lambda match: "&#0" if match[1] else "\N{REPLACEMENT CHARACTER}", text
        )
    )


def _tokenize(html: str) -> Iterator[Element | str | tuple[str]]:
    """Yield start tags as elements, text as strings, and end tags as ``(name,)`` tuples.

    Self-closing syntax is recognized only in foreign content (SVG and MathML).
    """
    position = foreign_depth = 0
    while match := _MARKUP.search(html, position):
        yield _decode_entities(html[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["end"]:
            foreign_depth = max(foreign_depth - (tag in FOREIGN_TAGS), 0)
            yield (tag,)
        elif tag:
            attribute_matches = reversed(_ATTRIBUTE.findall(match["attributes"]))
            element = Element(
                tag,
                {name.lower(): "".join(values) for name, *values in attribute_matches},
            )
            is_self_closing = (foreign_depth or tag in FOREIGN_TAGS) and match[
                "attributes"
            ].endswith("/")
            foreign_depth += tag in FOREIGN_TAGS and not is_self_closing
            if tag in RAW_TEXT_TAGS and not is_self_closing:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                content = html[position : end_match.start()]
                position = end_match.end()
                element.children.append(
                    _decode_entities(content) if tag == "textarea" else content
                )
            yield element
            if is_self_closing and tag not in VOID_TAGS:
                yield (tag,)
    yield _decode_entities(html[position:])


class _TreeBuilder:
    """Maintain the stack of ``open`` elements, outermost first, with depths indexed by tag to avoid linear scans."""

    def __init__(self, body: Element):
        self.open = [body]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)

    def _deepest(self, tags) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths[tag])), default=0
        )

    def _find(self, tags, scopes) -> int:
        depth = self._deepest(tags)
        return (
            depth
            if depth in (0, len(self.open) - 1) or depth >= self._deepest(scopes)
            else 0
        )

    def _shorten(self, length: int) -> None:
        while len(self.open) > length:
            self._depths[self.open.pop().tag].pop()

    def _close(self, tags, scopes) -> bool:
        if depth := self._find(tags, scopes):
            self._shorten(depth)
        return bool(depth)

    def start(self, element: Element) -> None:
        tag = element.tag
        if tag in TABLE_PART_TAGS:
            if not (depth := self._find(_PARENTS.get(tag, {"table"}), {"template"})):
                return
            self._shorten(depth + 1)
            if tag in CELL_TAGS and self.open[-1].tag != "tr":
                self.start(Element("tr"))
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPES)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag == "table":
            for level, depth in enumerate(
                reversed(self._depths[tag][-COUNTED_TABLE_LEVELS:]), 1
            ):
                self.open[depth].inner_tables = max(
                    self.open[depth].inner_tables, level
                )
        self.open[-1].children.append(element)
        if tag not in VOID_TAGS and tag not in RAW_TEXT_TAGS:
            self._depths[tag].append(len(self.open))
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag in TABLE_PART_TAGS or tag == "table":
            self._close({tag}, {"table", "template"})
        elif tag in BLOCK_TAGS or tag in _SCOPES:
            scopes = _SCOPES | LIST_TAGS if tag == "li" else _SCOPES
            if (
                not self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, scopes)
                and tag == "p"
            ):
                self.open[-1].children.append(Element("p"))
        elif tag == "br":
            self.start(Element("br"))
        else:
            self._close({tag}, _INLINE_SCOPES)


def parse(html: str) -> Element:
    """Parse a page of any nesting depth and return its root ``html`` element.

    ``html`` and ``body`` are always implied. ``head`` is omitted, since its content is invisible wherever it appears.
    """
    body = Element("body")
    implied_elements = {
        "html": Element("html", children=[body]),
        "head": Element("head"),
        "body": body,
    }
    builder = _TreeBuilder(body)
    for token in _tokenize(
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("﻿")
    ):
        if isinstance(token, tuple):
            builder.end(*token)
        elif isinstance(token, Element):
            if token.tag in implied_elements:
                implied_elements[token.tag].attributes = (
                    token.attributes | implied_elements[token.tag].attributes
                )
            else:
                builder.start(token)
        elif token:
            builder.open[-1].children.append(token)
    return implied_elements["html"]
