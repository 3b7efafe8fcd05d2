"""Derive per-block classification features from a page's DOM structure."""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator
from itertools import accumulate

from tallyglass.llm.html_blocks import (
    HEADINGS,
    Block,
    ContentHint,
    Element,
    Page,
    split_name,
)

# Block classifier features and their weights before training.
INITIAL_WEIGHTS = {
    "constant": -9.0,
    "length": 2.5,
    "link share": -8.0,
    "ends a sentence": 0.5,
    "is running text": 4.5,
    "is the headline": 14.0,
    "is in the core": 5.5,
    "precedes the headline": -4.0,
    "link share of a paragraph in the core": 6.0,
    "is in furniture": -14.0,
    "is in a nested article": -8.0,
    "is in a record": -5.0,
    "its record has a heading or is a list item": 5.0,
    "the article goes on after its record": 5.0,
    "has a suspicious name": -2.5,
    "suspicion": -11.0,
    "the name is on a section of the core": 3.0,
    "prose of that section": 2.5,
    "the name is only an id": 1.5,
    "a heading repeats that id": 4.5,
}

# Pairwise penalties, in log-odds, for assigning different labels to two blocks.
SIBLING_TIE = 1.0
COUSIN_TIE = 0.4
NEIGHBOUR_TIE = 0.1

TEXT_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
GROUPING_TAGS = frozenset(
    "blockquote dl figure hgroup ol p table tbody thead tr ul".split()
)
SECTION_HEADINGS = frozenset(["h1", "h2", "h3"])
SENTENCE_ENDS = tuple('.!?…。！？"”»')

# Blocks shorter than LABEL_LENGTH may be labels. Length features saturate at FULL_LENGTH.
LABEL_LENGTH, FULL_LENGTH = 60, 400

# Maximum distance, in blocks, between a headline and its article's first prose block.
MAX_HEADLINE_DISTANCE = 4

# Each signal that a container holds the article multiplies its prose score by SIGN_FACTOR.
# A suspicion of 1 cancels SIGNS_PER_SUSPICION signals; reaching GRAVE_SUSPICION rules out a seed.
SIGN_FACTOR = 4
SIGNS_PER_SUSPICION = 6
GRAVE_SUSPICION = 0.5


class Layout:
    """Identify a page's headline, *core* (the element enclosing the article) and other regions.

    A block's *container* is its nearest ancestor that also holds other blocks and is not just a
    list, table or quotation. The core is expanded from the *seed*, the container most likely to be
    the article. *Furniture* is boilerplate identified by tag or role, such as a menu or footer.
    *Records* are similar sibling containers, such as comments or recipe steps. These regions and
    suspicious classes or ids are only classifier features; none excludes a block on its own.
    """

    def __init__(self, page: Page):
        self.blocks = page.blocks
        self._prose_before = [
            0,
            *accumulate(len(b.text) - b.linked for b in page.blocks),
        ]
        self._furniture = set()
        self._content = set()
        self._suspects = set()
        self._article, self._container = {None: None}, {}
        self._article_count = sum(element.tag == "article" for element in page.elements)
        self._read_markup(page)

        seed, records = self._locate_article(page)
        if self._suspicion[seed]:
            # Ignore names like 'comments-open' that enclose the article: they apply to all of it.
            self._suspects -= _with_ancestors([seed])
            seed, records = self._locate_article(page)
        self._core = self._article[seed] or self._widened(seed)
        # Adverts often split an article into similar sibling elements.
        similar_siblings = {
            el for el in page.elements if _are_similar_siblings(el, self._core)
        } - records
        self._in_core = _find_nearest_marked_ancestors(
            page, {self._core} | similar_siblings
        )

        seed_ancestors = _with_ancestors([seed])
        self._record = self._with_wrappers(page, records, seed_ancestors)
        nested_articles = set(filter(self._is_nested, page.elements))
        self._nested = self._with_wrappers(page, nested_articles, seed_ancestors)
        self._is_plain = [self._is_plain_core(block.element) for block in page.blocks]
        self._is_running = self._find_running_text(seed)
        self._last_prose, self._prose_of = -1, Counter()
        for index, block in enumerate(page.blocks):
            if not (_is_label(block) or _is_link(block) or self._record[block.element]):
                self._prose_of[self._suspect[block.element]] += len(block.text)
                self._last_prose = index if self._is_plain[index] else self._last_prose

    def features(self) -> list[tuple[float, ...]]:
        """Return a feature vector for each block, in ``INITIAL_WEIGHTS`` order."""
        return [self._features(index, block) for index, block in enumerate(self.blocks)]

    def marked_labels(self) -> Iterator[tuple[int, bool]]:
        """Yield (index, is_content) for unambiguous blocks if the core is an ``article``."""
        if self._core.tag != "article":
            return
        for index, block in enumerate(self.blocks):
            if not self._core.first <= index < self._core.end:
                yield index, index == self._headline
            elif (
                self._is_plain[index]
                and self._is_running[index]
                and not _is_link(block)
            ):
                yield index, True

    def ties(self) -> Iterator[tuple[int, int, float]]:
        """Yield edges linking each block to its predecessor and previous sibling of the same kind."""
        last_sibling = {}
        regions = [
            (b.element in self._furniture, self._suspect[b.element])
            for b in self.blocks
        ]
        for index, block in enumerate(self.blocks):
            container = self._container[block.element]
            sibling_key = container, regions[index], self._is_running[index]
            sibling, last_sibling[sibling_key] = last_sibling.get(sibling_key), index
            if sibling is not None:
                yield sibling, index, SIBLING_TIE
            if index and sibling != index - 1:
                prev_container = self._container[self.blocks[index - 1].element]
                is_near = not {container, container.parent}.isdisjoint(
                    {prev_container, prev_container.parent}
                )
                is_same_region = regions[index] == regions[index - 1]
                yield index - 1, index, (
                    COUSIN_TIE if is_near and is_same_region else NEIGHBOUR_TIE
                )

    def _features(self, index: int, block: Block) -> tuple[float, ...]:
        element = block.element
        link_density_sq = (block.linked / len(block.text)) ** 2
        in_core = bool(self._in_core[element])
        is_boilerplate = element in self._furniture
        may_be_content = in_core and not is_boilerplate and not self._nested[element]
        in_record, *content_signals = self._record_features(
            self._record[element], may_be_content
        )
        return (
            1.0,
            min(len(block.text) / FULL_LENGTH, 1.0),
            link_density_sq,
            block.text.endswith(SENTENCE_ENDS),
            self._is_running[index],
            index == self._headline,
            in_core,
            index < self._headline,
            link_density_sq
            * (in_core and element.tag != "li" and not _is_label(block)),
            is_boilerplate,
            bool(self._nested[element]),
            in_record,
            *content_signals,
            *self._name_features(
                self._suspect[element],
                any(content_signals) if in_record else may_be_content,
            ),
        )

    def _record_features(
        self, record: Element | None, may_be_content: bool
    ) -> tuple[float, ...]:
        if not record or not may_be_content:
            return bool(record), 0, 0
        first_block = self.blocks[record.first]
        is_item = (
            first_block.element.tag in HEADINGS or record.tag == "li"
        ) and not _is_link(first_block)
        return 1, is_item, not is_item and record.end <= self._last_prose

    def _name_features(
        self, suspect: Element | None, may_be_content: bool
    ) -> tuple[float, ...]:
        if not suspect or not may_be_content:
            return bool(suspect), self._suspicion[suspect], 0, 0, 0, 0
        first_block = self.blocks[suspect.first]
        id_words = suspect.naming.id_words
        has_heading = first_block.element.tag in HEADINGS
        is_section = has_heading or suspect.tag == "section"
        prose_score = is_section * min(self._prose_of[suspect] / FULL_LENGTH, 1.0)
        may_be_topic = bool(id_words) and suspect.naming.suspicion < 1
        is_anchor = (
            has_heading and may_be_topic and id_words <= split_name(first_block.text)
        )
        return (
            1,
            self._suspicion[suspect],
            is_section,
            prose_score,
            bool(id_words),
            is_anchor,
        )

    def _read_markup(self, page: Page) -> None:
        """Propagate content hints down the DOM tree. Parents are visited before their children."""
        contains_tag = {
            tag: _with_ancestors(
                element for element in page.elements if element.tag == tag
            )
            for tag in ("main", "article", "h1")
        }
        for element in page.elements:
            parent, hint = element.parent, element.cue
            self._article[element] = (
                element if element.tag == "article" else self._article[parent]
            )
            is_site_header = hint is ContentHint.HEADER and parent not in self._content
            is_boilerplate = is_site_header or hint is ContentHint.BOILERPLATE
            if parent in self._furniture or (
                is_boilerplate and not self._wraps(element, contains_tag)
            ):
                self._furniture.add(element)
            if element.naming.suspicion and not self._wraps(element, contains_tag):
                self._suspects.add(element)
            if hint is ContentHint.CONTENT or parent in self._content:
                self._content.add(element)
            is_fragment = (
                element.end - element.first <= 1 or element.tag in GROUPING_TAGS
            )
            is_fragment = (
                is_fragment and parent and element.tag not in ("article", "main")
            )
            is_region = element.tag in ("div", "section") and not parent.parent
            inherits_container = is_fragment and not is_region
            self._container[element] = (
                self._container[parent] if inherits_container else element
            )

    def _wraps(self, element: Element, contains_tag: dict[str, set[Element]]) -> bool:
        """Detect whole-page wrappers (a form, a 'content-sidebar' div) whose hints do not apply."""
        if element in contains_tag["main"] or (
            element in contains_tag["article"] and element in contains_tag["h1"]
        ):
            return True
        prose_length = (
            self._prose_before[element.end] - self._prose_before[element.first]
        )
        prose_ratio = prose_length / max(self._prose_before[-1], 1)
        if (
            element.tag == "div"
            and prose_ratio > 0.5
            and element in contains_tag["article"]
        ):
            return self._article_count == 1
        if element.tag == "form" and prose_ratio > 0.9 and prose_length > FULL_LENGTH:
            return True
        return (
            element.tag in ("div", "form", "section")
            and prose_ratio > 0.5
            and element in contains_tag["h1"]
        )

    def _locate_article(self, page: Page) -> tuple[Element, set[Element]]:
        """Propagate suspicion down the tree, set the headline, and return the seed and records."""
        self._suspect, self._suspicion = _find_nearest_marked_ancestors(
            page, self._suspects
        ), {None: 0.0}
        for element in page.elements:
            own_score = element.naming.suspicion if element in self._suspects else 0.0
            self._suspicion[element] = min(
                self._suspicion[element.parent] + own_score, 1.0
            )
        self._top_headings = self._find_top_headings()
        records = self._find_records(page)
        seed, self._headline = self._find_seed(page, records)
        return seed, records

    def _is_unlikely(self, element: Element) -> bool:
        return element in self._furniture or self._suspicion[element] >= GRAVE_SUSPICION

    def _is_nested(self, element: Element) -> bool:
        return element.tag == "article" and bool(self._article[element.parent])

    def _is_plain_core(self, element: Element) -> bool:
        negative_signals = (
            self._suspect[element],
            self._record[element],
            self._nested[element],
        )
        return (
            bool(self._in_core[element])
            and element not in self._furniture
            and not any(negative_signals)
        )

    def _find_top_headings(self) -> set[int]:
        """Return the block indices of the highest-level headline candidates."""
        indices_by_level = defaultdict(set)
        for index, block in enumerate(self.blocks):
            if block.element.tag in SECTION_HEADINGS and not self._is_unlikely(
                block.element
            ):
                indices_by_level[block.element.tag].add(index)
        return indices_by_level[min(indices_by_level, default=None)]

    def _find_records(self, page: Page) -> set[Element]:
        """Find similar sibling containers that start with a label, such as an author name."""
        heading_ancestors = _with_ancestors(
            self.blocks[index].element for index in self._top_headings
        )
        sibling_groups = defaultdict(list)
        for element in page.elements[1:]:
            if self._container[element] is element and element.end - element.first > 1:
                first_block = self.blocks[element.first]
                is_section = (
                    first_block.element.tag in SECTION_HEADINGS
                    or element.tag == "section"
                )
                if (
                    _is_label(first_block)
                    and not is_section
                    and element not in heading_ancestors
                ):
                    sibling_groups[
                        element.parent, element.tag, first_block.element.tag
                    ].append(element)
        return {
            element
            for group in sibling_groups.values()
            if len(group) > 1
            for element in group
        }

    def _find_seed(self, page: Page, records: set[Element]) -> tuple[Element, int]:
        """Return the container whose own prose scores highest, and its headline index or -1."""
        prose_lengths = Counter()
        first_prose_index = {}
        titled_containers = set()
        follows_heading = False
        for index, block in enumerate(self.blocks):
            follows_heading = follows_heading or index in self._top_headings
            element, container = block.element, self._container[block.element]
            in_suspect_child = self._suspect[element] is not self._suspect[container]
            if (
                in_suspect_child
                or self._is_unlikely(element)
                or element.tag in HEADINGS
                or _is_link(block)
            ):
                continue
            prose_lengths[container] += len(block.text) - block.linked
            first_prose_index.setdefault(container, index)
            if follows_heading:
                titled_containers.add(container)
                follows_heading = _is_label(block)

        def score_container(container: Element) -> float:
            signals = (container in titled_containers) + (container in self._content)
            signals += bool(self._article[container]) + (
                container.first in self._top_headings
            )
            signals -= (container in records) + 2 * self._is_nested(container)
            signals -= SIGNS_PER_SUSPICION * self._suspicion[container]
            return prose_lengths[container] * SIGN_FACTOR**signals

        if not prose_lengths:
            return page.elements[0], min(self._top_headings, default=-1)
        seed = max(prose_lengths, key=score_container)
        return seed, self._find_headline(seed, first_prose_index[seed])

    def _find_headline(self, seed: Element, first_prose_index: int) -> int:
        """Find a top heading just before the seed's first prose block, or its own ``h1`` just after.

        If the seed starts with a heading, headings from other parts of the page are ignored.
        """
        has_own_heading = self.blocks[seed.first].element.tag in HEADINGS
        for index in range(
            first_prose_index - 1, first_prose_index - 1 - MAX_HEADLINE_DISTANCE, -1
        ):
            if index in self._top_headings:
                container = self._container[self.blocks[index].element]
                if (
                    index >= seed.first
                    or not has_own_heading
                    or container is seed.parent
                ):
                    return index
        lookahead = range(
            first_prose_index, min(first_prose_index + MAX_HEADLINE_DISTANCE, seed.end)
        )
        candidates = (index for index in lookahead if index in self._top_headings)
        return next(
            (index for index in candidates if self.blocks[index].element.tag == "h1"),
            -1,
        )

    def _widened(self, seed: Element) -> Element:
        """Expand the seed to its parent if it is only one part under the parent's headline."""
        parent = seed.parent
        if not parent or not parent.first <= self._headline < seed.first:
            return seed
        is_section = (
            seed.tag == "section" or self.blocks[seed.first].element.tag in HEADINGS
        )
        parent_owns_headline = (
            self._container[self.blocks[self._headline].element] is parent
        )
        return (
            parent if is_section or (parent_owns_headline and parent.parent) else seed
        )

    def _with_wrappers(
        self, page: Page, regions: set[Element], excluded: set[Element]
    ) -> dict[Element | None, Element | None]:
        """Map each element to its enclosing region. A wrapper maps to the first region it holds."""
        region_of = {}
        for region in filter((regions - excluded).__contains__, page.elements):
            region_of[region], wrapper = region, region.parent
            while wrapper not in excluded and wrapper not in region_of:
                caption_length = (
                    self._prose_before[region.first] - self._prose_before[wrapper.first]
                )
                if caption_length > LABEL_LENGTH:
                    break
                region_of[wrapper], wrapper = region, wrapper.parent
        return {
            element: region_of.get(ancestor)
            for element, ancestor in _find_nearest_marked_ancestors(
                page, region_of
            ).items()
        }

    def _find_running_text(self, seed: Element) -> list[bool]:
        """Flag blocks that are not short labels, or that use a text tag or the seed's dominant tag."""
        length_by_tag = Counter()
        for index in range(seed.first, seed.end):
            block = self.blocks[index]
            length_by_tag[block.element.tag] += len(block.text) * self._is_plain[index]
        tags = TEXT_TAGS | {max(length_by_tag, key=length_by_tag.get, default="p")}
        return [
            b.element.tag in tags or b.element is seed or not _is_label(b)
            for b in self.blocks
        ]


def _are_similar_siblings(element: Element, other: Element) -> bool:
    """Check that siblings share a tag and classes. Without classes, each must hold one block."""
    if element.parent is not other.parent or (element.tag, element.classes) != (
        other.tag,
        other.classes,
    ):
        return False
    both_single_block = element.end - element.first == other.end - other.first == 1
    return element.tag != "article" and (bool(element.classes) or both_single_block)


def _is_link(block: Block) -> bool:
    return 2 * block.linked >= len(block.text)


def _is_label(block: Block) -> bool:
    return len(block.text) < LABEL_LENGTH and not block.text.endswith(SENTENCE_ENDS)


def _find_nearest_marked_ancestors(
    page: Page, marked: Collection[Element]
) -> dict[Element | None, Element | None]:
    """Map each element to its nearest marked ancestor, including the element itself."""
    nearest = {None: None}
    for element in page.elements:
        nearest[element] = element if element in marked else nearest[element.parent]
    return nearest


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited
