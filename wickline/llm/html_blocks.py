"""Parse an HTML page into text blocks, each with its position in the DOM tree and its markup features."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by how they affect text extraction. All other tags are inline.
_NON_CONTENT_TAGS = frozenset(
    "script style title noscript template svg iframe object canvas select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ROOT_TAGS = frozenset("html body".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)

# Maps each tag with an optional end tag to the open elements that its start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """banner breadcrumb breadcrumbs consent cookie cookies copyright disclaimer foot footer gdpr header login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup recommended related share sharing sidebar
    signup social subscribe toolbar topbar widget""".split()
)
# Keywords for ads and comments: third-party prose that is easily mistaken for article text.
_AD_OR_COMMENT_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts comment comments promo replies reply sponsor sponsored".split()
)
_ALL_KEYWORDS = _BOILERPLATE_KEYWORDS | _AD_OR_COMMENT_KEYWORDS
# Long keywords also match as the prefix of a compound word.
_STEM_LENGTHS = range(7, 14)

# Classes such as `has-sidebar` and `tag-social` describe an element's contents or topic, not its role.
_QUALIFIER_PATTERN = re.compile(r"(?<![A-Za-z])(has|with|without|no)[-_]\S*")
_TAXONOMY_PATTERN = re.compile(r"(?<!\S)(tag|category)-\S*")

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Name(IntEnum):
    """Boilerplate signal from a class name or id, ordered from weakest to strongest."""

    NONE = 0
    PARTLY_FURNITURE = 1
    FURNITURE = 2
    INSERT = 3

    @classmethod
    def of(cls, name: str) -> "Name":
        """Classify a single class name, id or heading text by its keywords."""
        tokens = tokenize_name(name)
        if any(_matches_keyword(token, _AD_OR_COMMENT_KEYWORDS) for token in tokens):
            return cls.INSERT
        matches = [_matches_keyword(token, _BOILERPLATE_KEYWORDS) for token in tokens]
        return (
            cls.NONE
            if not any(matches)
            else cls.FURNITURE if all(matches) else cls.PARTLY_FURNITURE
        )


@dataclass(frozen=True)
class Element:
    """A block-level element. Elements are indexed in document order, so parents precede their children."""

    tag: str
    parent: int
    landmark: str = ""
    """The ARIA role, falling back to the tag; `article` and `main` mark the main content."""
    is_furniture: bool = False
    """Whether the tag or role marks the element as boilerplate."""
    class_name: Name = Name.NONE
    id: str = ""
    first_block: int = 0
    """The index of the first block inside or after the element."""
    is_header: bool = False


@dataclass(frozen=True)
class Block:
    """A run of text between block-level tags, with HTML entities decoded and whitespace collapsed."""

    text: str
    element: int
    link_share: float


@dataclass
class Page:
    """A page's elements and non-empty blocks, in document order. Element 0 is the document root."""

    elements: list[Element] = field(default_factory=lambda: [Element("", 0)])
    blocks: list[Block] = field(default_factory=list)


def tokenize_name(name: str) -> set[str]:
    """Split a name into lowercase tokens on non-letters and camelCase boundaries."""
    return set(map(str.lower, _NAME_WORD_PATTERN.findall(name)))


def is_ad_or_comment_label(text: str) -> bool:
    """Return whether the text has tokens and all are ad or comment keywords, as in `3 Comments`."""
    return bool(tokens := tokenize_name(text)) and tokens <= _AD_OR_COMMENT_KEYWORDS


def parse_page(html: str) -> Page:
    """Parse the visible content of a page. Missing, unmatched and misnested tags are tolerated."""
    parser = _PageParser()
    # Browsers treat `<![` as the start of a comment, while older parsers raise an error on some of its forms.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.page


class _OpenTag(NamedTuple):
    """An unclosed tag and the parser state that applies to the text inside it."""

    name: str
    element: int
    is_hidden: bool
    is_link: bool
    insert: list[str] | None = None
    """Text buffer for an inline ad, which becomes its own block without splitting the enclosing one."""


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._open = [_OpenTag("", 0, is_hidden=False, is_link=False)]
        self._n_open: Counter[str] = Counter()
        self._n_unseen = 0
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS and not self._n_unseen
        if is_block:
            self._end_block()
            while (
                (open_tag := self._current.tag) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(open_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        _, element_index, is_hidden, is_link, ad_parts = self._open[-1]
        is_code = self._n_open["pre"] or self._n_open["code"]
        is_inline_ad = (
            not (is_block or is_code)
            and ad_parts is None
            and is_ad_or_comment_label(attributes.get("class", ""))
        )
        if is_block or is_inline_ad:
            self.page.elements.append(
                _build_element(tag, element_index, attributes, len(self.page.blocks))
            )
            element_index = len(self.page.elements) - 1
            ad_parts = [] if is_inline_ad else None
        is_hidden = is_hidden or tag in _NON_CONTENT_TAGS or _is_hidden(tag, attributes)
        self._open.append(
            _OpenTag(
                tag,
                element_index,
                is_hidden,
                is_link or (tag == "a" and "href" in attributes),
                ad_parts,
            )
        )
        self._n_open[tag] += 1
        self._n_unseen += tag in _NON_CONTENT_TAGS

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open tag with this name and all tags nested inside it."""
        n_open_before = self._n_open[tag]
        while n_open_before and self._n_open[tag] == n_open_before:
            name = self._open[-1].name
            if name in _BLOCK_TAGS and not self._n_unseen:
                self._end_block()
            closed_tag = self._open.pop()
            if (
                closed_tag.insert
                and self._open[-1].insert is None
                and (text := _collapse_whitespace(closed_tag.insert))
            ):
                self.page.blocks.append(Block(text, closed_tag.element, 0.0))
            self._n_open[name] -= 1
            self._n_unseen -= name in _NON_CONTENT_TAGS

    def handle_data(self, data: str) -> None:
        if (innermost := self._open[-1]).is_hidden:
            return
        if innermost.insert is not None:
            innermost.insert.append(data)
        else:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if innermost.is_link else 0

    def close(self) -> None:
        super().close()
        self._end_block()

    @property
    def _current(self) -> Element:
        return self.page.elements[self._open[-1].element]

    def _end_block(self) -> None:
        if text := _collapse_whitespace(self._parts):
            self.page.blocks.append(
                Block(
                    text, self._open[-1].element, min(1.0, self._link_chars / len(text))
                )
            )
        self._parts, self._link_chars = [], 0


def _collapse_whitespace(parts: list[str]) -> str:
    return " ".join("".join(parts).split())


def _matches_keyword(token: str, keywords: frozenset[str]) -> bool:
    return token in keywords or any(token[:n] in keywords for n in _STEM_LENGTHS)


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether the attributes hide an element. Root tags are exempt, as a script is expected to unhide them."""
    if not attributes or tag in _ROOT_TAGS:
        return False
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _build_element(
    tag: str, parent: int, attributes: dict[str, str], first_block: int
) -> Element:
    role = attributes.get("role", "").lower()
    classes, element_id = (
        ("", "")
        if tag in _ROOT_TAGS
        else (attributes.get("class", ""), attributes.get("id", ""))
    )
    classes = _QUALIFIER_PATTERN.sub(
        "", _TAXONOMY_PATTERN.sub("", classes) if tag == "article" else classes
    )
    return Element(
        tag,
        parent,
        landmark=role
        or ("article" if attributes.get("itemprop") == "articleBody" else tag),
        is_furniture=tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES,
        class_name=max(map(Name.of, classes.split()), default=Name.NONE),
        id=element_id,
        first_block=first_block,
        is_header=tag == "header"
        or tokenize_name(f"{classes} {element_id}") & _ALL_KEYWORDS == {"header"},
    )
