"""Parse a page's visible text into blocks, each annotated with metadata from its markup."""

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Tag names grouped by their role in a page, based on the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody tfoot thead tr "
    "ul".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "head": {"body"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply rolealert rolesearch share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_MAX_LINK_DENSITY = 0.7
# Classes such as has-sidebar or tag-social describe an element's context or topic, not its role.
_MODIFIER_CLASS = re.compile(r"(?<![^\s_-])(?:has|with|without|no|category|tag)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RELEVANT_ATTRIBUTES = frozenset("class hidden id itemprop role style".split())

# Fast path for typical tags: lowercase names and double-quoted values without character references.
_PLAIN_START_TAG = re.compile(r'<([a-z][a-z0-9]*)((?: [a-z][a-z0-9-]*="[^"&]*")*)>')
_PLAIN_ATTRIBUTE = re.compile(r' ([^=]+)="([^"]*)"')
_PLAIN_END_TAG = re.compile(r"</([a-z][a-z0-9]*)>")
# Elements whose content HTMLParser may treat as raw text, depending on the Python version.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the blocks from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    parent: "Element | None"
    label: str = ""
    """Its name and attributes' words, which are equal wherever a template repeats it."""
    first: int = 0
    end: int = 0
    is_unseen: bool = False
    _outer_box: "Element | None" = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self._outer_box = self.parent.box if self.tag in _PROSE_TAGS else None

    @property
    def box(self) -> "Element":
        """The enclosing container for prose tags such as ``p``, otherwise the element itself."""
        return self._outer_box or self

    @property
    def is_header(self) -> bool:
        """Whether the tag or attributes mark the element as any kind of header."""
        return "header" in self.label

    @property
    def names_an_article(self) -> bool:
        """Whether the label contains an article keyword, as in ``post-header``."""
        return not _ARTICLE_KEYWORDS.isdisjoint(self.label.split())


@dataclass(slots=True)
class Block:
    """The text between two block-level tags, with the number of its characters inside links."""

    text: str
    element: Element
    linked: int

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.element.tag in _HEADING_TAGS

    @property
    def is_link(self) -> bool:
        """Whether the block exceeds the link density threshold."""
        return self.linked > _MAX_LINK_DENSITY * len(self.text)

    @property
    def is_title(self) -> bool:
        """Whether the block is a non-link ``h1``. A linked ``h1`` is usually the site name."""
        return self.element.tag == "h1" and not self.is_link

    @property
    def is_prose(self) -> bool:
        """Whether the block is body text rather than a heading or link."""
        return not (self.is_heading or self.is_link)


@dataclass
class Page:
    """A page's blocks in document order, and the elements marked up as content or boilerplate."""

    blocks: list[Block] = field(default_factory=list)
    articles: list[Element] = field(default_factory=list)
    mains: list[Element] = field(default_factory=list)
    chrome: list[Element] = field(default_factory=list)
    language: str = ""


class FlatPage(NamedTuple):
    """A page's blocks as parallel lists, for use when no tree is needed. Element ids start at 1."""

    # Per block: UTF-8 text, element id and number of characters inside links.
    texts: list[bytes]
    places: list[int]
    linked: list[int]
    # Per element.
    labels: list[str]
    parents: list[int]
    firsts: list[int]
    ends: list[int]

    notes: list

    def blocks(self) -> list[Block]:
        """Rebuild the blocks and their element tree."""
        elements = [None]
        for label, parent_id, first, end in zip(
            self.labels, self.parents, self.firsts, self.ends
        ):
            elements.append(
                Element(label.partition(" ")[0], elements[parent_id], label, first, end)
            )
        fields = zip(self.texts, self.places, self.linked)
        return [
            Block(text.decode(), elements[element_id], link_chars)
            for text, element_id, link_chars in fields
        ]


def parse_page(html: str) -> Page:
    """Parse HTML into blocks, even if malformed, skipping scripts, styles and hidden elements."""
    parser = _BlockParser()
    # Some HTMLParser versions raise on unknown marked sections; browsers skip them as comments.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    return parser.page


def serialize_page(page: Page, metadata: Sequence) -> bytes:
    """Serialize a page's blocks and ``metadata`` to a form smaller and faster to read than HTML."""
    element_ids: dict[Element | None, int] = {None: 0}

    def assign_id(element: Element) -> int:
        unassigned, current = [], element
        while current not in element_ids:
            unassigned.append(current)
            current = current.parent
        for elem in reversed(unassigned):
            element_ids[elem] = len(element_ids)
        return element_ids[element]

    fields = [
        [assign_id(block.element) for block in page.blocks],
        [block.linked for block in page.blocks],
    ]
    elements = [elem for elem in element_ids if elem]
    fields += [
        [elem.label for elem in elements],
        [element_ids[elem.parent] for elem in elements],
    ]
    fields += [
        [elem.first for elem in elements],
        [elem.end for elem in elements],
        metadata,
    ]
    # Block text never contains a newline, so it needs no escaping.
    lines = [
        json.dumps(fields, separators=(",", ":")),
        *(block.text for block in page.blocks),
    ]
    return zlib.compress("\n".join(lines).encode())


def unpack_page(packed: bytes) -> FlatPage:
    """Deserialize the blocks and metadata written by ``serialize_page``."""
    fields, *texts = zlib.decompress(packed).split(b"\n")
    return FlatPage(texts, *json.loads(fields.decode()))


class _FastTagParser(HTMLParser):
    """Parses simple tags with one regex match and falls back to the slower ``HTMLParser`` logic."""

    def parse_starttag(self, start: int) -> int:
        tag_match = _PLAIN_START_TAG.match(self.rawdata, start)
        if not tag_match or tag_match[1] in _RAW_TEXT_TAGS:
            return super().parse_starttag(start)
        tag, attributes = tag_match.groups()
        self.handle_starttag(
            tag, _PLAIN_ATTRIBUTE.findall(attributes) if attributes else []
        )
        return tag_match.end()

    def parse_endtag(self, start: int) -> int:
        tag_match = _PLAIN_END_TAG.match(self.rawdata, start)
        if not tag_match or self.cdata_elem:
            return super().parse_endtag(start)
        self.handle_endtag(tag_match[1])
        return tag_match.end()

    def updatepos(self, start: int, end: int) -> int:
        """Skip line and column tracking, since those positions are never used."""
        return end


class _BlockParser(_FastTagParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._top = Element("", None)
        self._open = defaultdict(int)
        self._pieces = []
        self._linked = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag == "html" and not self.page.language:
            self.page.language = (dict(attrs).get("lang") or "").lower()
        keywords, is_hidden = _read_attributes(attrs) if attrs else ([], False)
        check_keywords = not (tag in ("html", "body") or self._open["pre"])
        is_boilerplate = check_keywords and not _BOILERPLATE_KEYWORDS.isdisjoint(
            keywords
        )
        if tag in _INLINE_TAGS and not (
            is_hidden or is_boilerplate or self._top.is_unseen
        ):
            self._in_link |= tag == "a" and "href" in dict(attrs)
            return
        is_block = tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS
        while is_block and (
            self._top.tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(self._top.tag, ())
        ):
            self._close_top()
        skip_text = not is_block or is_hidden or self._top.is_unseen
        if not skip_text:
            self._end_block()
        label = " ".join([tag, *keywords])
        first_block = len(self.page.blocks)
        self._top = Element(tag, self._top, label, first_block, is_unseen=skip_text)
        self._classify(keywords, is_boilerplate)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag in _INLINE_TAGS and tag != "a"
        if self._open[tag]:
            while self._close_top() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._top.is_unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._in_link else 0

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, do not emit the remainder as text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        while self._top:
            self._close_top()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.page.blocks.append(Block(text, self._top, self._linked))
            self._pieces, self._linked = [], 0

    def _classify(self, keywords: list[str], is_boilerplate: bool) -> None:
        tag = self._top.tag
        if tag == "main" or "rolemain" in keywords:
            self.page.mains.append(self._top)
        # Per the HTML standard, a nested article represents a comment on the outer article.
        elif (
            is_boilerplate
            or tag in _BOILERPLATE_TAGS
            or tag == "article"
            and self._open[tag]
        ):
            self.page.chrome.append(self._top)
        if tag == "article" or "articlebody" in keywords:
            self.page.articles.append(self._top)

    def _close_top(self) -> str:
        element = self._top
        if not element.is_unseen:
            self._end_block()
        element.end, self._top = len(self.page.blocks), element.parent
        self._open[element.tag] -= 1
        return element.tag


def _read_attributes(attrs: list[tuple[str, str | None]]) -> tuple[list[str], bool]:
    """Return the keywords in an element's attributes and whether the element is hidden."""
    values = {
        name: value or "" for name, value in attrs if name in _RELEVANT_ATTRIBUTES
    }
    if not values:
        return [], False
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    keywords = [
        word.lower()
        for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", identifiers))
    ]
    if role := values.get("role"):
        keywords.append(f"role{role}")
    if values.get("itemprop") == "articleBody":
        keywords.append("articlebody")
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return keywords, is_hidden
