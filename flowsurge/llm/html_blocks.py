"""Parse HTML into text blocks, each annotated with its tag path.

The parser tolerates unclosed and unmatched tags, and runs in time linear in the page size.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML elements grouped by their role in text extraction.
HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADINGS | _name_set(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre table tbody tfoot th "
    "thead td tr ul"
)
LAYOUT_TAGS = _name_set(
    "article aside body center details dialog div fieldset footer form header html main menu nav "
    "section summary"
)
LINE_BREAK_TAGS = _name_set("br hr")
TRANSPARENT_TAGS = _name_set(
    "area b base col em embed font head i img input link meta param source strong track u wbr"
)
RAW_TEXT_TAGS = _name_set("iframe noscript script style textarea title")
BOILERPLATE_TAGS = _name_set(
    "aside audio button canvas dialog footer label menu nav object select svg template video"
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "li": _name_set("li"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}
# Keywords in a class, id or role attribute that commonly indicate boilerplate.
BOILERPLATE_KEYWORDS = _name_set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe toolbar widget"
)

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Names like "has-sidebar" or "tag-cookies" do not describe an element's role, so are not split.
NAME_WORD = re.compile(r"(?:category|has|no|tag|with)[-_][a-z_-]*|[a-z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class TagPath:
    """A path of block elements from a page's root. Elements with equal paths share one instance.

    Attributes:
        tag: The tag of the last element.
        parent: The path without the last element.
        region: The path up to its last layout element, such as the ``article`` around a ``p``.
        declared_main: Whether the path contains an ``article`` or ``main`` element.
        children: Child paths, keyed by the child's tag and its class, id and role tokens.
    """

    tag: str = ""
    parent: "TagPath | None" = None
    region: "TagPath" = field(init=False)
    declared_main: bool = field(init=False)
    children: dict[tuple[str, ...], "TagPath"] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.region = self.parent.region if self.tag in PROSE_TAGS else self
        within_main = self.parent is not None and self.parent.declared_main
        self.declared_main = within_main or self.tag in ("article", "main")

    def child(self, tag: str, name_tokens: list[str]) -> "TagPath":
        """Get or create a child path. ``name_tokens`` only distinguishes layout elements."""
        key = (tag, *name_tokens) if tag in LAYOUT_TAGS else (tag,)
        if key not in self.children:
            self.children[key] = TagPath(tag, self)
        return self.children[key]


class Block(NamedTuple):
    """The text between two block boundaries, with its tag path and link character count."""

    path: TagPath
    text: str
    linked: int


def extract_text_blocks(page: str) -> list[Block]:
    """Return the page's text blocks in order, skipping elements marked as hidden or boilerplate."""
    parser, position = _BlockParser(), 0
    while markup := MARKUP.search(page, position):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in LINE_BREAK_TAGS:
            parser.end_block()
        elif closing:
            parser.close(tag)
        elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
            position = RAW_TEXT_END[tag].search(page, position).end()
        elif tag and tag not in TRANSPARENT_TAGS and not attributes.endswith("/"):
            parser.open(tag, attributes)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


class _Element(NamedTuple):
    tag: str
    path: TagPath
    skipped: bool
    in_form: bool
    in_link: bool


class _BlockParser:
    """Tracks the stack of open elements and accumulates text into blocks."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_Element("", TagPath(), False, False, False)]
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def open(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in PROSE_TAGS or tag in LAYOUT_TAGS
        if is_block:
            self.end_block()
            self.close("p")
            while self._open[-1].path.tag in IMPLIED_END_TAGS.get(tag, ()):
                self.close(self._open[-1].path.tag)
        parent = self._open[-1]
        attributes = dict(ATTRIBUTE.findall(raw_attributes.lower()))
        name_tokens = NAME_WORD.findall(
            " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
        )
        # Whole pages are often wrapped in a form, or in an element named after its sidebar.
        in_form = tag == "form" or (
            parent.in_form and tag not in ("body", "main", "article")
        )
        skipped = tag not in ("html", "body", "main") and (
            parent.skipped
            or _is_boilerplate(tag, name_tokens, parent.path)
            or _is_hidden(attributes)
        )
        path = parent.path.child(tag, name_tokens) if is_block else parent.path
        self._open.append(
            _Element(
                tag, path, skipped, in_form, parent.in_link or "href" in attributes
            )
        )
        self._depths[tag] += 1

    def close(self, tag: str) -> None:
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            if self._open[-1].path is not self._open[-2].path:
                self.end_block()
            self._depths[self._open.pop().tag] -= 1

    def add_text(self, raw_text: str) -> None:
        if not (self._open[-1].skipped or self._open[-1].in_form):
            text = html.unescape(OVERLONG_REFERENCE.sub("�", raw_text))
            self._pieces.append(text)
            self._linked += len(text.strip()) if self._open[-1].in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._open[-1].path, text, min(self._linked, len(text)))
            )
        self._pieces, self._linked = [], 0


def _is_boilerplate(tag: str, name_tokens: list[str], parent_path: TagPath) -> bool:
    is_page_header = "header" in (tag, *name_tokens) and not parent_path.declared_main
    return (
        is_page_header
        or tag in BOILERPLATE_TAGS
        or not BOILERPLATE_KEYWORDS.isdisjoint(name_tokens)
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )
