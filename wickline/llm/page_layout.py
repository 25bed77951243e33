"""Extract block features, boilerplate flags and structural relationships between blocks from a page's DOM tree."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise
from operator import gt, or_
from typing import NamedTuple

from wickline.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Element,
    Name,
    Page,
    tokenize_name,
    is_ad_or_comment_label,
)

_PARAGRAPH_TAGS = frozenset("p pre blockquote".split())
_SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
_TEXT_CONTAINER_TAGS = (
    _PARAGRAPH_TAGS | HEADING_TAGS | frozenset("li dd dt ul ol dl".split())
)
_SENTENCE_ENDS = tuple(".!?:…。\"'”’»)")
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|privacy policy|terms of (use|service)|advertisement|subscribe"
)
_MAX_NOTICE_CHARS = 300
_MAX_LENGTH_LEVEL = 8
_TITLE_BONUS = 3
# An element with this many characters of paragraph text is likely article content, despite its class or id.
_PROSE_CHARS = 300

# Maximum number of ancestors searched when computing tree distance. More distant pairs all get the same distance.
_MAX_STEPS = 4


class BlockFeatures(NamedTuple):
    """Feature vector for a block. Features have low cardinality, so blocks can be grouped and counted by them."""

    constant: float
    length: float
    """Log2 of the word count, capped and normalized to [0, 1]."""
    links: float
    ends_sentence: float
    is_paragraph: float
    is_title: float
    is_notice: float
    in_densest: float
    """Whether the block is inside the element with the most body text."""
    in_article: float
    beside_article: float
    """Whether the page has an article landmark and the block is outside it."""
    tagged_furniture: float
    named_furniture: float
    name_doubt: float
    """How strongly the element resembles article content despite its boilerplate class or id."""
    named_insert: float


class _Marks(NamedTuple):
    """Boilerplate flags from the markup of an element or its ancestors: the last four `BlockFeatures` fields."""

    tagged_furniture: float = 0.0
    named_furniture: float = 0.0
    name_doubt: float = 0.0
    named_insert: float = 0.0

    @property
    def sets_apart(self) -> bool:
        """Whether the element is excluded from article detection."""
        return bool(
            self.tagged_furniture
            or self.named_insert
            or self.named_furniture > 2 * self.name_doubt
        )

    def within(self, parent: "_Marks") -> "_Marks":
        """Merge with the parent's flags. If both have a boilerplate name, keep the lower `name_doubt`."""
        if not any(self):
            return parent
        uncertainty = min(
            (flags.name_doubt for flags in (self, parent) if flags.named_furniture),
            default=0.0,
        )
        return _Marks(*map(max, self, parent))._replace(name_doubt=uncertainty)


@dataclass(frozen=True)
class Layout:
    """A page with each element's boilerplate flags and its membership in the article and the densest element."""

    page: Page
    marks: list[_Marks]
    in_article: list[bool]
    in_densest: list[bool]
    has_article: bool

    @classmethod
    def of(cls, page: Page) -> "Layout":
        """Build the layout. Ignore a landmark that has no title if another element has more than twice its text."""
        elements = page.elements
        flags = _compute_element_flags(page)
        is_excluded = [element_flags.sets_apart for element_flags in flags]
        char_counts = [
            0.0 if excluded else count
            for excluded, count in zip(is_excluded, _count_non_link_chars(page))
        ]
        densest = _find_densest_element(page, char_counts)
        in_article = _flag_article_elements(page, is_excluded)
        in_densest = _propagate_to_descendants(
            elements, [i == densest for i in range(len(elements))]
        )
        has_title = any(
            element.tag == "h1" for element in compress(elements, in_article)
        )
        non_article_chars = sum(compress(char_counts, map(gt, in_densest, in_article)))
        if not has_title and non_article_chars > 2 * sum(
            compress(char_counts, in_article)
        ):
            in_article, in_densest = [False] * len(elements), list(
                map(gt, in_densest, in_article)
            )
        return cls(page, flags, in_article, in_densest, any(in_article))

    def looks(self, block: Block) -> BlockFeatures:
        """Compute a block's features. Links in titles are ignored because a title often links to its own page."""
        tag = self.page.elements[block.element].tag
        text = block.text
        in_article = self.in_article[block.element]
        is_short = len(text) <= _MAX_NOTICE_CHARS
        return BlockFeatures(
            constant=1.0,
            length=min((text.count(" ") + 1).bit_length(), _MAX_LENGTH_LEVEL)
            / _MAX_LENGTH_LEVEL,
            links=0.0 if tag == "h1" else round(block.link_share, 1),
            ends_sentence=float(text.endswith(_SENTENCE_ENDS)),
            is_paragraph=float(tag in _PARAGRAPH_TAGS),
            is_title=float(tag == "h1"),
            is_notice=float(
                is_short
                and (
                    _NOTICE_PATTERN.search(text.lower()) is not None
                    or _is_insert_heading(self.page, block)
                )
            ),
            in_densest=float(self.in_densest[block.element]),
            in_article=float(in_article),
            beside_article=float(self.has_article and not in_article),
            **self.marks[block.element]._asdict(),
        )

    def announcements(self) -> Iterator[int]:
        """Yield the indices of headings that only introduce ads or comments. Each takes the next block's label."""
        return (
            i
            for i, block in enumerate(self.page.blocks[:-1])
            if _is_insert_heading(self.page, block)
        )

    def neighbours(self) -> Iterator[tuple[int, int, int]]:
        """Yield the indices of each pair of consecutive blocks and the tree distance between their elements."""
        paths = [self._ancestry(block.element) for block in self.page.blocks]
        for i, (path, next_path) in enumerate(pairwise(paths)):
            distances = (
                hops + next_path.index(ancestor)
                for hops, ancestor in enumerate(path)
                if ancestor in next_path
            )
            yield i, i + 1, next(distances, 2 * _MAX_STEPS)

    def siblings(self) -> Iterator[tuple[int, int]]:
        """Yield index pairs linking each block to the next with the same tag and parent, adjacent or not."""
        last_seen: dict[tuple[int, str], int] = {}
        for i, block in enumerate(self.page.blocks):
            element = self.page.elements[block.element]
            if (key := (element.parent, element.tag)) in last_seen:
                yield last_seen[key], i
            last_seen[key] = i

    def _ancestry(self, element_index: int) -> list[int]:
        path = [element_index]
        while path[-1] and len(path) <= _MAX_STEPS:
            path.append(self.page.elements[path[-1]].parent)
        return path


def _propagate_to_descendants(elements: list[Element], flags: list[bool]) -> list[bool]:
    """Return whether each element or any of its ancestors is flagged."""
    flags = list(flags)
    for index, element in enumerate(elements):
        flags[index] |= flags[element.parent]
    return flags


def _sum_subtrees(elements: list[Element], values: list[float]) -> list[float]:
    """Sum the values over each element and its descendants."""
    totals = list(values)
    for index in range(len(elements) - 1, 0, -1):
        totals[elements[index].parent] += totals[index]
    return totals


def _count_non_link_chars(page: Page) -> list[float]:
    """Count the non-link characters directly contained in each element."""
    char_counts = [0.0] * len(page.elements)
    for block in page.blocks:
        char_counts[block.element] += len(block.text) * (1 - block.link_share)
    return char_counts


def _is_insert_heading(page: Page, block: Block) -> bool:
    return page.elements[
        block.element
    ].tag in _SUBHEADING_TAGS and is_ad_or_comment_label(block.text)


def _classify_element_names(page: Page) -> list[Name]:
    """Classify each element by its class, its id, or a preceding ad or comment heading.

    A multi-word id that only repeats the element's heading is treated as an anchor and ignored.
    """
    insert_headings = {
        block.element for block in page.blocks if _is_insert_heading(page, block)
    }
    names, insert_parents = [], set()
    for index, element in enumerate(page.elements):
        name = max(
            element.class_name, Name.FURNITURE if element.tag == "form" else Name.NONE
        )
        if element.id:
            tokens, first_blocks = (
                tokenize_name(element.id),
                page.blocks[element.first_block : element.first_block + 1],
            )
            if len(tokens) < 2 or not any(
                tokens <= tokenize_name(block.text[:_MAX_NOTICE_CHARS])
                for block in first_blocks
            ):
                name = max(name, Name.of(element.id))
        if element.tag in HEADING_TAGS or element.tag in _PARAGRAPH_TAGS:
            (
                insert_parents.add
                if index in insert_headings
                else insert_parents.discard
            )(element.parent)
        elif element.parent in insert_parents:
            name = Name.INSERT
        names.append(name)
    return names


def _compute_element_flags(page: Page) -> list[_Marks]:
    """Compute the boilerplate flags for each element.

    A boilerplate name is ignored if the element contains the title and is an article or holds most of the text, or if it
    is a form containing an article and most of the text. An article's own header does not flag its headings.
    """
    elements = page.elements
    direct_chars = _count_non_link_chars(page)
    total_chars = _sum_subtrees(elements, direct_chars)
    prose_chars = _sum_subtrees(
        elements,
        [
            n * (element.tag in _PARAGRAPH_TAGS)
            for element, n in zip(elements, direct_chars)
        ],
    )
    title_counts = _sum_subtrees(
        elements, [element.landmark in ("h1", "main") for element in elements]
    )
    is_article = [element.landmark in ("article", "main") for element in elements]
    article_counts = _sum_subtrees(elements, is_article)

    heading_flags = [_Marks()]
    body_flags = [_Marks()]
    article_chars = [0.0]
    for i, (element, name) in enumerate(
        zip(elements[1:], _classify_element_names(page)[1:]), 1
    ):
        enclosing_chars = article_chars[element.parent]
        article_chars.append(total_chars[i] if is_article[i] else enclosing_chars)
        is_wrapper = title_counts[i] > 0 or (
            element.tag == "form" and article_counts[i] > 0
        )
        flags = _Marks(tagged_furniture=float(element.is_furniture))
        if name and not (
            is_wrapper and (is_article[i] or 2 * total_chars[i] > total_chars[0])
        ):
            uncertainty = (
                min(round(prose_chars[i] / _PROSE_CHARS, 1), 1.0)
                if name is Name.PARTLY_FURNITURE
                else 0.0
            )
            name_flags = {
                "named_furniture": 1.0,
                "name_doubt": (
                    1.0 if 0 < enclosing_chars < 2 * total_chars[i] else uncertainty
                ),
            }
            flags = (
                flags._replace(named_insert=1.0)
                if name is Name.INSERT
                else flags._replace(**name_flags)
            )
        body_flags.append(flags.within(body_flags[element.parent]))
        heading_flags.append(
            (_Marks() if enclosing_chars and element.is_header else flags).within(
                heading_flags[element.parent]
            )
        )
    return [
        (heading_flags if element.tag in HEADING_TAGS else body_flags)[i]
        for i, element in enumerate(elements)
    ]


def _flag_article_elements(page: Page, is_boilerplate: list[bool]) -> list[bool]:
    """Flag the elements inside an `article` landmark, falling back to `main`."""
    is_excluded = list(
        map(or_, is_boilerplate, _find_teasers(page.elements, is_boilerplate))
    )
    return _propagate_to_descendants(
        page.elements, _find_landmarks(page.elements, is_excluded)
    )


def _find_landmarks(elements: list[Element], is_excluded: list[bool]) -> list[bool]:
    """Flag the non-excluded `article` landmarks, falling back to `main` if there are none."""
    for landmark in ("article", "main"):
        matches = [
            element.landmark == landmark and not excluded
            for element, excluded in zip(elements, is_excluded)
        ]
        if any(matches):
            break
    return matches


def _find_teasers(elements: list[Element], is_boilerplate: list[bool]) -> list[bool]:
    """Flag articles that are neither inside a primary landmark nor siblings of a primary article.

    A landmark is primary if it has both a title and paragraphs. Nothing is flagged if there is none.
    """
    tags = [
        None if excluded else element.tag
        for element, excluded in zip(elements, is_boilerplate)
    ]
    title_counts = _sum_subtrees(elements, [tag == "h1" for tag in tags])
    paragraph_counts = _sum_subtrees(elements, [tag in _PARAGRAPH_TAGS for tag in tags])
    is_primary = _find_landmarks(
        elements, [not all(counts) for counts in zip(title_counts, paragraph_counts)]
    )
    if not any(is_primary):
        return is_primary
    primary_parents = {
        element.parent
        for element in compress(elements, is_primary)
        if element.landmark == "article"
    }
    return [
        element.tag == "article"
        and not in_primary
        and element.parent not in primary_parents
        for element, in_primary in zip(
            elements, _propagate_to_descendants(elements, is_primary)
        )
    ]


def _find_densest_element(page: Page, char_counts: list[float]) -> int:
    """Return the index of the element with the most body text in its own paragraphs and lists.

    Text one level down has half weight. Containers with both a title and paragraphs are weighted by `_TITLE_BONUS`.
    """
    containers = list(range(len(page.elements)))
    scores = [0.0] * len(page.elements)
    for index, (element, n_chars) in enumerate(zip(page.elements, char_counts)):
        if element.tag in _TEXT_CONTAINER_TAGS:
            containers[index] = containers[element.parent]
        scores[containers[index]] += n_chars
        scores[page.elements[containers[index]].parent] += n_chars / 2
    title_containers = {
        containers[i] for i, element in enumerate(page.elements) if element.tag == "h1"
    }
    for index in title_containers & {
        containers[i]
        for i, element in enumerate(page.elements)
        if element.tag in _PARAGRAPH_TAGS
    }:
        scores[index] *= _TITLE_BONUS
    return scores.index(max(scores))
