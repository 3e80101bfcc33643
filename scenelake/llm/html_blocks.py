"""Segment an HTML page into text blocks annotated with features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Page zones inferred from the markup. FURNITURE is boilerplate such as navigation, ads and footers.
ARTICLE = "article"
ARTICLE_HEADER = "article header"
FURNITURE = "furniture"
UNMARKED = "unmarked"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block tags start a new block, void tags have no end tag, and non-content tags contribute no page text.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Keywords in tag names, roles, class names and ids that identify page zones.
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_HEADER_WORDS = frozenset("header masthead".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer form menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_NAME_PATTERN = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and thousands would exceed Python's int conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Element:
    """An HTML element with its own zone label (`mark`), its effective `zone` after inheritance, and text statistics.

    `block_no` identifies the nearest block-level element (possibly this one), and `container_no` its enclosing block.
    """

    tag: str
    parent: "Element | None" = None
    block_tag: str = ""
    block_no: int = 0
    container_no: int = 0
    depth: int = 0
    mark: str | None = None
    is_shown: bool = True
    zone: str = UNMARKED
    chars: int = 0
    has_headline: bool = False


@dataclass
class Block:
    """A text block. `joint` is the depth of the lowest common ancestor of this block and the previous one."""

    text: str
    link_density: float
    element: Element
    joint: int


def parse_blocks(html: str) -> list[Block]:
    """Parse HTML into text blocks in document order, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    root, *elements = parser.elements
    for element in reversed(elements):
        element.parent.chars += element.chars
        element.parent.has_headline |= element.has_headline
    for element in elements:
        # Some pages wrap their main content in a form or a layout named after its sidebar; this is not boilerplate.
        is_wrapper = (
            element.mark == FURNITURE
            and element.has_headline
            and 2 * element.chars > root.chars
        )
        inherits_zone = (
            is_wrapper or element.mark is None or element.parent.zone == FURNITURE
        )
        element.zone = element.parent.zone if inherits_zone else element.mark
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements, self.blocks = [Element("")], []
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._joint = 0
        self._holder = None
        self._holder_joint = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        while (
            tag in _IMPLICITLY_CLOSED_BY.get(self._current.block_tag, ())
            and self._current.tag not in _NON_CONTENT_TAGS
        ):
            self.handle_endtag(self._current.block_tag)
        if tag == "a":
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._current.tag] -= 1
            self._current = self._current.parent
        self._joint = min(self._joint, self._current.depth)

    def handle_data(self, data: str) -> None:
        if not self._current.is_shown:
            return
        self._parts.append(data)
        if data.strip():
            self._after_break = False
            if self._holder is None:
                self._holder, self._holder_joint, self._joint = (
                    self._current,
                    self._joint,
                    self._current.depth,
                )
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unknown marked sections."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if element := self._holder:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                Block(text, self._link_chars / len(text), element, self._holder_joint)
            )
            if element.block_tag == "h1":
                element.has_headline = True
            else:
                element.chars += len(text) - self._link_chars
        self._parts, self._link_chars, self._holder = [], 0, None

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._current
        is_block = tag in _BLOCK_TAGS
        detected_zone = _detect_zone(tag, attributes, parent.zone) if is_block else None
        is_hidden = (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        self._current = Element(
            tag,
            parent,
            block_tag=tag if is_block else parent.block_tag,
            block_no=len(self.elements) if is_block else parent.block_no,
            container_no=parent.block_no if is_block else parent.container_no,
            depth=parent.depth + is_block,
            mark=detected_zone,
            is_shown=parent.is_shown and not is_hidden,
            zone=detected_zone or parent.zone,
        )
        self.elements.append(self._current)
        self._open_tags[tag] += 1


def _detect_zone(tag: str, attributes: dict[str, str], parent_zone: str) -> str | None:
    # Ignore attributes on headings (the id repeats the text) and on html/body (they describe the whole page).
    if tag in HEADINGS:
        return ARTICLE if parent_zone == ARTICLE_HEADER else None
    words = {tag}
    if attributes and tag not in ("html", "body"):
        attr_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        words.update(
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(
                _MODIFIER_NAME_PATTERN.sub("", attr_text)
            )
        )
    if words & _BOILERPLATE_WORDS:
        return FURNITURE
    if words & _HEADER_WORDS:
        return (
            ARTICLE_HEADER
            if parent_zone == ARTICLE or words & (_ARTICLE_WORDS - {"main", "content"})
            else FURNITURE
        )
    return ARTICLE if words & _ARTICLE_WORDS else None
