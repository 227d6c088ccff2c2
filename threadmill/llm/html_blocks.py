"""Split an HTML page into text blocks and classify each block's page region from the markup."""

import html
import re
from collections import defaultdict
from typing import NamedTuple

# Page regions, ordered from least to most likely to contain the main text. FURNITURE marks boilerplate.
FURNITURE, FORM, UNMARKED, MAIN, ARTICLE = range(5)

# Block elements end a text block, void elements have no content, and boilerplate elements never contain main text.
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary "
    "table td th tr ul".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer header menu nav object select svg template video".split()
)
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Any other element inherits its parent's region unless it has one of these attributes.
_REGION_HINT_ELEMENTS = _BOILERPLATE_ELEMENTS | {"article", "form", "main"}
_REGION_HINT_ATTRIBUTE_PATTERN = re.compile(
    "class|hidden|id|itemprop|role|style", re.IGNORECASE
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# A class like "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|without)[-_]\S*")


class Block(NamedTuple):
    """A text block. ``element`` holds the tag name and classes of the enclosing block element."""

    text: str
    element: str
    region: int
    is_mostly_links: bool


class _OpenElement(NamedTuple):
    """An open element. ``block`` is the stack depth of the nearest block element, which may be this one."""

    name: str
    label: str
    region: int
    block: int


def _classify_element(
    name: str, raw_attributes: str, parent_region: int
) -> tuple[str, int]:
    """Return an element's label and region based on its tag name, attributes and parent region."""
    if name not in _REGION_HINT_ELEMENTS and not _REGION_HINT_ATTRIBUTE_PATTERN.search(
        raw_attributes
    ):
        return name, parent_region
    attributes = {
        key: "".join(values)
        for key, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
    }
    label = ".".join([name, *attributes.get("class", "").split()])
    hint_text = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    boilerplate_hints = _BOILERPLATE_KEYWORDS.intersection(
        re.findall("[a-z]+", _LAYOUT_CLASS_PATTERN.sub("", hint_text))
    ) | _BOILERPLATE_ELEMENTS & {name}
    if parent_region == ARTICLE:
        boilerplate_hints -= {"header"}
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")

    if name == "main" or attributes.get("role") == "main":
        return label, max(parent_region, MAIN)
    if name in ("html", "body"):
        return label, parent_region
    # Treat a nested article as a reader comment.
    if (
        parent_region == FURNITURE
        or boilerplate_hints
        or is_hidden
        or (name == "article" and parent_region == ARTICLE)
    ):
        return label, FURNITURE
    if name == "article" or attributes.get("itemprop") == "articlebody":
        return label, ARTICLE
    return label, FORM if name == "form" else parent_region


def _collapse_whitespace(text: str) -> str:
    """Trim and collapse whitespace, skipping the split in the common case where the text has only single spaces."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


class _BlockParser:
    """Track open elements and collect text blocks, tolerating missing and unmatched end tags as browsers do."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", "", UNMARKED, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def text(self, raw_text: str) -> None:
        current = self._open[-1]
        if current.region >= self._open[current.block].region:
            self._pieces.append(html.unescape(raw_text))
            self._link_chars += (
                len(self._pieces[-1].strip()) if self._depths["a"] else 0
            )

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := _collapse_whitespace("".join(self._pieces)):
            element = self._open[self._open[-1].block]
            self.blocks.append(
                Block(
                    text,
                    element.label,
                    element.region,
                    2 * self._link_chars > len(text),
                )
            )
        self._pieces, self._link_chars = [], 0

    def start_tag(self, name: str, attributes: str) -> None:
        if name in _BLOCK_ELEMENTS:
            self.end_tag("p")
        if name in ("a", "dd", "dt", "li", "td", "th") and self._open[-1].name == name:
            self.end_tag(name)
        if name == "br":
            self.text(" ")
        if name in _VOID_ELEMENTS or attributes[-2:] in ("/", " /", '"/', "'/"):
            return
        parent, depth = self._open[-1], len(self._open)
        label, region = _classify_element(name, attributes, parent.region)
        self._open.append(
            _OpenElement(
                name, label, region, depth if name in _BLOCK_ELEMENTS else parent.block
            )
        )
        self._depths[name].append(depth)

    def end_tag(self, name: str) -> None:
        if name in _BLOCK_ELEMENTS:
            self.end_block()
        if (depths := self._depths[name]) and (
            name in _BLOCK_ELEMENTS or depths[-1] > self._open[-1].block
        ):
            depth = depths[-1]
            while len(self._open) > depth:
                self._depths[self._open.pop().name].pop()


def extract_text_blocks(page: str) -> list[Block]:
    """Return a page's non-empty blocks in order, with character references decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > position:
            parser.text(page[position : markup.start()])
        position = markup.end()
        _, slash, name, attributes = markup.groups()
        if slash:
            parser.end_tag(name.lower())
        elif name:
            parser.start_tag(name.lower(), attributes)
    parser.text(page[position:])
    parser.end_block()
    return parser.blocks
