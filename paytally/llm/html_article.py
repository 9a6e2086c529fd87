"""Extract a page's article using its markup and the frequency of each block across pages."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from paytally.llm.html_blocks import Element, Page

# Articles quote one another, so a block inside an article counts as template text only if it
# appears on most pages of the host or of one of its sections.
_TEMPLATE_RATIO = 0.6
# Many pages have no comments, so a comment section heading gets a lower threshold.
_APPENDIX_RATIO = 0.2
# Below this page count, a repeated block may come from near-duplicates and cannot override markup.
CONFIDENT_TEMPLATE_PAGES = 5
_CORE_RATIO = 0.2
_MAX_LEAD_BLOCKS = 3
# Headings of comments and related links, in English, German, French, Spanish and Portuguese.
_APPENDIX_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:readers?'? |user )?comments?|replies|leave a (?:comment|reply)|see also"
    r"|related (?:articles|posts|stories)|kommentare|commentaires|coment[aá]rios)[\W\d]*",
    re.IGNORECASE,
)

# For a group of pages: the number of pages containing each block, and the total number of pages.
Support = tuple[list[int], int]


class Outline(NamedTuple):
    """Results that depend only on a page's markup, cached to avoid recomputing them."""

    visible: list[int]
    candidates: list[int]
    is_declared: bool
    identity_hash: int
    template_hash: int


class ArticleExtractor:
    """Extracts the article from a single page. Blocks are referenced by index.

    The constructor filters blocks by markup, or restores that result from ``outline``. ``text``
    applies the remaining filters once each block's support (the number of pages containing it) is
    known.
    """

    def __init__(self, page: Page, outline: Outline | None = None) -> None:
        self._blocks = page.blocks
        self._language = page.language
        if outline:
            self._visible = outline.visible
            self._open = outline.candidates
            self._is_declared = outline.is_declared
            return
        self._visible = self._without_sections(
            self._outside_chrome(page), self._names_an_appendix
        )
        self._open = self._visible
        self._is_declared = False
        for elements in (page.mains, self._with_best_headings(page.articles)):
            depths = self._depths(elements)
            contained = [i for i in self._open if depths[i]]
            if contained and self._is_plausible(contained):
                self._open = contained
                self._is_declared = elements is not page.mains

    def outline(self) -> Outline:
        """Return the state needed to rebuild this extractor from the page's blocks."""
        signatures = "\n".join(self.identity()), self.template()
        hashes = (xxh3_64_intdigest(signature.encode()) for signature in signatures)
        return Outline(self._visible, self.candidates(), self._is_declared, *hashes)

    def identity(self) -> tuple[str, ...]:
        """Return the candidate blocks' texts, which identify duplicates of the page."""
        return tuple(self._blocks[i].text for i in self._open)

    def template(self) -> str:
        """Return a template signature: the language and the main text's container labels."""
        weights = self._weights(self._prose(self._open), [1] * len(self._blocks))
        containers = _with_ancestors(box for box, _ in weights.most_common(1))
        return "\n".join([self._language, *sorted({box.label for box in containers})])

    def candidates(self) -> list[int]:
        """Return the indices of the blocks that pass the markup filters."""
        return self._open

    def text(
        self, support: list[int], num_pages: int, sections: Iterable[Support] = ()
    ) -> str:
        """Return the article text, given each block's support among the host's ``num_pages`` pages.

        ``sections`` holds the support and page count for each site section the page belongs to.
        """
        template_threshold = max(
            CONFIDENT_TEMPLATE_PAGES if self._is_declared else 2,
            _TEMPLATE_RATIO * num_pages,
        )
        body = self._without_repeated_appendices(support, num_pages)
        selected = [i for i in body if support[i] < template_threshold]
        may_be_duplicate = self._is_declared or num_pages < CONFIDENT_TEMPLATE_PAGES
        if may_be_duplicate and not self._prose(selected):
            selected = body
        for section_support, section_size in sections:
            remaining = [
                i
                for i in selected
                if not _is_section_template(
                    section_support[i], section_size, support[i]
                )
            ]
            # If no prose remains, the section consists of near-duplicates, so skip its filter.
            if self._prose(remaining):
                selected = remaining
        if not self._is_declared:
            selected = self._around_unique_runs(selected, support)
        selected = self._without_inserts(selected, support)
        headline = [
            i
            for i in self._heading_before(selected)
            if support[i] <= support[selected[0]]
        ]
        return "\n\n".join(self._blocks[i].text for i in headline + selected)

    def _outside_chrome(self, page: Page) -> list[int]:
        """Return non-boilerplate blocks, exempting the article's wrappers and its headline."""
        count_chars = self._totals(len(block.text) for block in self._blocks)
        count_titles = self._totals(block.element.tag == "h1" for block in self._blocks)
        total_chars = sum(len(block.text) for block in self._blocks)
        content_elements = page.articles + page.mains
        large_elements = [
            elem
            for elem in page.chrome
            if not elem.is_header and 2 * count_chars(elem) > total_chars
        ]
        wrappers = _with_ancestors(
            filter(count_titles, content_elements + large_elements)
        )
        wrappers.update(
            elem for elem in _with_ancestors(content_elements) if elem.tag == "form"
        )
        boilerplate = [elem for elem in page.chrome if elem not in wrappers]
        boilerplate_depths = self._depths(boilerplate)
        in_content = self._depths(content_elements)
        headers = (elem for elem in boilerplate if elem.is_header)
        in_header = self._depths(
            h for h in headers if in_content[h.first] or h.names_an_article
        )

        def is_headline(i: int) -> bool:
            is_title = in_content[i] and self._blocks[i].element.tag == "h1"
            return boilerplate_depths[i] == 1 and (
                is_title or in_header[i] and self._blocks[i].is_heading
            )

        return [
            i
            for i in range(len(self._blocks))
            if not boilerplate_depths[i] or is_headline(i)
        ]

    def _with_best_headings(self, articles: list[Element]) -> list[Element]:
        """Prefer articles with a visible ``h1``, then those with an ``h2``, otherwise keep all.

        Comments and teasers may also be marked up as articles, but use lower-level headings.
        """
        visible = set(self._visible)
        for heading_tag in ("h1", "h2") if len(articles) > 1 else ():
            tags = enumerate(block.element.tag for block in self._blocks)
            count_headings = self._totals(
                tag == heading_tag and i in visible for i, tag in tags
            )
            if matching_articles := list(filter(count_headings, articles)):
                return matching_articles
        return articles

    def _is_plausible(self, indices: list[int]) -> bool:
        """Return whether the blocks look like the article rather than teasers or comments."""
        if len(indices) == len(self._open):
            return True
        titles = {i for i in self._open if self._blocks[i].element.tag == "h1"}
        if titles and titles.isdisjoint(indices):
            num_chars = self._size(indices)
            first_title = min(titles)
            skipped_chars = self._size(
                self._prose(i for i in self._open if first_title < i < indices[0])
            )
            if (
                2 * num_chars <= self._size(self._open)
                or skipped_chars > _CORE_RATIO * num_chars
            ):
                return False
        return bool(self._prose(indices))

    def _names_an_appendix(self, heading_idx: int) -> bool:
        return bool(_APPENDIX_HEADING.fullmatch(self._blocks[heading_idx].text))

    def _without_repeated_appendices(
        self, support: list[int], num_pages: int
    ) -> list[int]:
        """Drop sections with a recurring heading whose container labels are new to the article."""
        prose = self._prose(self._open)
        min_support = min((support[i] for i in prose), default=0)
        unique_prose = [i for i in prose if support[i] == min_support]
        first_idx_by_label = {
            self._blocks[i].element.box.label: i for i in reversed(unique_prose)
        }

        def is_appendix_heading(heading_idx: int) -> bool:
            if not unique_prose or heading_idx < unique_prose[0]:
                return False
            if support[heading_idx] < max(min_support + 1, _APPENDIX_RATIO * num_pages):
                return False
            container = self._container(heading_idx)
            section = self._section(heading_idx)
            boxes = (
                self._blocks[i].element.box for i in section if self._blocks[i].is_prose
            )
            new_box_flags = (
                box is not container
                and first_idx_by_label.get(box.label, heading_idx) >= heading_idx
                for box in boxes
            )
            return next(new_box_flags, False) and all(new_box_flags)

        return self._without_sections(self._open, is_appendix_heading)

    def _without_sections(
        self, indices: list[int], should_drop: Callable[[int], bool]
    ) -> list[int]:
        """Drop each subheading that matches ``should_drop``, along with its section."""
        selected, skip_until = [], 0
        for i in indices:
            block = self._blocks[i]
            if (
                i >= skip_until
                and block.is_heading
                and block.element.tag != "h1"
                and should_drop(i)
            ):
                skip_until = max(self._section(i), default=i) + 1
            if i >= skip_until:
                selected.append(i)
        return selected

    def _section(self, heading_idx: int) -> Iterator[int]:
        """Yield the indices of the blocks under a heading.

        Stops at a higher-level heading, a same-level heading in the same container, or the end of
        the container.
        """
        container = self._container(heading_idx)
        heading_tag = self._blocks[heading_idx].element.tag
        for i in range(heading_idx + 1, container.end):
            if self._blocks[i].is_heading:
                tag = self._blocks[i].element.tag
                if (
                    tag < heading_tag
                    or tag == heading_tag
                    and self._container(i) is container
                ):
                    return
            yield i

    def _around_unique_runs(self, indices: list[int], support: list[int]) -> list[int]:
        """Keep blocks from the headline through the first container rich in unique prose."""
        if not (prose := self._prose(indices)):
            return [i for i in indices if self._blocks[i].is_heading]
        top_container = self._weights(prose, support).most_common(1)[0][0]
        last_prose = max(i for i in prose if i < top_container.end)
        titles = [i for i in indices if self._blocks[i].is_title and i < last_prose]
        prose = [i for i in prose if not titles or i > titles[0]]
        containers = self._parts_of_article(prose, support)
        start, end = min(elem.first for elem in containers), max(
            elem.end for elem in containers
        )
        first_prose = next(i for i in prose if i >= start)
        start = max((i for i in titles if i < first_prose), default=start)
        return [
            i
            for i in indices
            if start <= i < end
            and (self._blocks[i].is_prose or self._blocks[i].is_heading)
        ]

    def _parts_of_article(self, prose: list[int], support: list[int]) -> list[Element]:
        """Return the containers that make up the article.

        These are the first container with significant weight, the main body if that container is
        only the lead, and any of their siblings with the same label.
        """
        weights = self._weights(prose, support)
        top_container, max_weight = weights.most_common(1)[0]
        has_title = self._blocks[top_container.first].is_title
        ancestors = _with_ancestors([top_container.parent] if has_title else [])
        significant = (
            elem for elem in weights if weights[elem] >= _CORE_RATIO * max_weight
        )
        containers = [
            core := next(elem for elem in significant if elem not in ancestors)
        ]
        is_lead = (
            core.end - core.first <= _MAX_LEAD_BLOCKS
            and core.parent is top_container.parent
        )
        if is_lead and any(self._blocks[i].element.box is top_container for i in prose):
            containers.append(top_container)
        # A bare div or td label is too generic to match siblings on.
        sibling_keys = {
            (elem.parent, elem.label)
            for elem in containers
            if elem.label not in ("div", "td")
        }
        return containers + [
            elem for elem in weights if (elem.parent, elem.label) in sibling_keys
        ]

    def _without_inserts(self, indices: list[int], support: list[int]) -> list[int]:
        """Drop repeated blocks styled differently from all unique blocks, such as rotating ads."""
        min_support = min((support[i] for i in indices), default=0)
        unique_elements = [
            self._blocks[i].element for i in indices if support[i] == min_support
        ]
        content_labels = {
            node.label for elem in unique_elements for node in (elem, elem.box)
        }
        chars_by_box = Counter()
        for i in indices:
            chars_by_box[self._blocks[i].element.box] += len(self._blocks[i].text)
        body = max(chars_by_box, key=chars_by_box.get, default=None)

        def has_content_style(i: int) -> bool:
            element = self._blocks[i].element
            nodes = [element] if element.box is body else [element, element.box]
            return all(
                node.label in content_labels or node.label == node.tag != "div"
                for node in nodes
            )

        return [
            i
            for i in indices
            if support[i] < CONFIDENT_TEMPLATE_PAGES or has_content_style(i)
        ]

    def _heading_before(self, indices: list[int]) -> list[int]:
        """Return the heading directly before the blocks, if any, unless they start with one."""
        if not indices or self._blocks[indices[0]].is_heading:
            return []
        preceding = self._visible[: self._visible.index(indices[0])]
        return [i for i in preceding[-1:] if self._blocks[i].is_heading]

    def _weights(self, prose: list[int], support: list[int]) -> Counter[Element]:
        """Count characters per container in page order, weighting blocks by inverse support."""
        weights = Counter()
        for i in prose:
            weights[self._container(i)] += len(self._blocks[i].text) / support[i]
        return weights

    def _container(self, block_idx: int) -> Element:
        """Return the smallest container that holds this block and at least one other."""
        box = self._blocks[block_idx].element.box
        while box.parent and box.end - box.first == 1:
            box = box.parent.box
        return box

    def _prose(self, indices: Iterable[int]) -> list[int]:
        return [i for i in indices if self._blocks[i].is_prose]

    def _size(self, indices: Iterable[int]) -> int:
        return sum(len(self._blocks[i].text) for i in indices)

    def _depths(self, elements: Iterable[Element]) -> list[int]:
        """Count how many of the given elements contain each block."""
        deltas = [0] * (len(self._blocks) + 1)
        for element in elements:
            deltas[element.first] += 1
            deltas[element.end] -= 1
        return list(accumulate(deltas))

    @staticmethod
    def _totals(values: Iterable[int]) -> Callable[[Element], int]:
        """Return a function that sums the per-block ``values`` within an element."""
        prefix_sums = [0, *accumulate(values)]
        return lambda element: prefix_sums[element.end] - prefix_sums[element.first]


def _is_section_template(
    section_support: int, section_size: int, host_support: int
) -> bool:
    """Return whether a block is template text for a site section.

    A passage quoted across the host may appear on most pages of a small section by chance, so the
    block must also be concentrated in this section or appear on all of its pages.
    """
    belongs_to_section = (
        2 * section_support >= host_support or section_support == section_size
    )
    return belongs_to_section and section_support >= max(
        CONFIDENT_TEMPLATE_PAGES, _TEMPLATE_RATIO * section_size
    )


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited
