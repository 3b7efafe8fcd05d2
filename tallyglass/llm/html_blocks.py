"""Parse possibly malformed HTML into blocks of visible text with their positions in the DOM."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from typing import NamedTuple


class ContentHint(Enum):
    """An element's content category, inferred from its tag, role or sometimes its class or id."""

    CONTENT = auto()
    BOILERPLATE = auto()
    HEADER = auto()
    INVISIBLE = auto()


HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)

# Tags that are never pushed onto the stack: void elements and document-level wrappers.
UNSTACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_ENDS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys([*HEADINGS, "p"], HEADINGS),
}

# Keywords matched against an element's class, id or role.
CONTENT_WORDS = frozenset(
    "article body content entry lead main post standfirst story text".split()
)
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """alert aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookies copyright crumbs dialog discussion disclaimer foot footer gdpr legal
    login masthead menu menubar modal nav navbar navigation newsletter notice overlay pager
    pagination popup rail recommended related replies reply respond responses search share sharing
    side sidebar signup social subscribe tags toolbar topbar trending widget""".split()
)

# Ambiguous boilerplate keywords that could also be the topic of a section.
TOPIC_WORDS = frozenset(
    """alert consent copyright discussion foot legal rail responses search sharing side
    social""".split()
)

# A name that is just a boilerplate keyword scores 1. These factors reduce the score if the keyword
# can be a topic, if the name has other words, and if the element is also marked as content.
AS_TOPIC = 0.3
IN_COMPOUND = 0.8
IF_ALSO_CONTENT = 0.5

# Classes with these prefixes describe a layout or a topic, not the element.
MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

# Every alternative matches up to its terminator or the end of input, so matching takes linear time.
_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_TOKEN = re.compile(
    rf"""<(script|style|title|textarea|noscript|iframe)(?![^\s/>]){_ATTRIBUTES}>?
            .*?(?:</\1(?![^\s/>])[^>]*>?|\Z)
        |<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?
        |<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?
        |([^<]+|<)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_LINK_TAG = re.compile(r"<(/?)a[\s>]", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HINT_ATTRIBUTE = re.compile(r"class|id|role|style|itemprop|hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class BoilerplateHint(NamedTuple):
    """A boilerplate score based on class and id, plus the id's words if only the id matched."""

    suspicion: float = 0.0
    id_words: frozenset[str] = frozenset()


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element containing the blocks with indices in ``[first, end)``."""

    tag: str
    classes: str
    cue: ContentHint | None
    parent: "Element | None"
    first: int
    end: int = 0
    naming: BoilerplateHint = BoilerplateHint()


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags, with the number of its characters inside links."""

    text: str
    linked: int
    element: Element


@dataclass(slots=True)
class Page:
    """Blocks and elements in document order. The first element is the root."""

    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(
        default_factory=lambda: [Element("body", "", None, None, 0)]
    )


def parse_page(markup: str) -> Page:
    """Parse a page into text blocks, decoding character references and collapsing whitespace.

    A single ``<br>`` counts as whitespace, and two in a row end the block. A link that is not
    closed before the next one opens ends with its block.
    """
    parser = _BlockParser()
    for token in _TOKEN.finditer(markup.removeprefix("\N{BYTE ORDER MARK}")):
        _, closing, tag, attributes, text = token.groups()
        if text:
            parser.add_text(text)
        elif closing:
            parser.close(tag.lower())
        elif tag in ("a", "A") and not _is_closed(token):
            parser.open_loose_link(attributes)
        elif tag:
            parser.open(tag.lower(), attributes)
    return parser.finish()


def _is_closed(link: re.Match) -> bool:
    next_link_tag = _LINK_TAG.search(link.string, link.end())
    return bool(next_link_tag and next_link_tag[1])


class _BlockParser:
    """Builds a page using a stack of (open tag, enclosing block element, is_invisible, is_link)."""

    def __init__(self):
        self._page = Page()
        self._stack = [("", self._page.elements[0], False, False)]
        self._open = defaultdict(int)
        self._parts = []
        self._linked = 0
        self._after_break = False
        self._in_loose_link = False

    def add_text(self, text: str) -> None:
        _, _, is_invisible, is_link = self._stack[-1]
        if is_invisible:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        self._parts.append(text)
        self._linked += len(text.strip()) if is_link or self._in_loose_link else 0
        self._after_break = self._after_break and text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if tag == "br":
            self._break_line()
        elif is_block:
            self._end_block()
            implied_ends = IMPLIED_ENDS.get(tag, ())
            while (
                enclosing_tag := self._stack[-1][1].tag
            ) == "p" or enclosing_tag in implied_ends:
                self.close(enclosing_tag)
        if tag in UNSTACKED_TAGS or (
            attributes.endswith("/") and tag != "a" and not is_block
        ):
            return
        _, element, is_invisible, is_link = self._stack[-1]
        hint_attributes = attributes if _HINT_ATTRIBUTE.search(attributes) else ""
        classes, hint, boilerplate = _classify_element(tag, hint_attributes)
        if is_block:
            element = Element(
                tag, classes, hint, element, len(self._page.blocks), naming=boilerplate
            )
            self._page.elements.append(element)
        elif hint is ContentHint.BOILERPLATE or boilerplate.suspicion:
            is_link = True
        elif tag == "a":
            is_link = "href" in attributes.lower()
        self._stack.append(
            (tag, element, is_invisible or hint is ContentHint.INVISIBLE, is_link)
        )
        self._open[tag] += 1

    def open_loose_link(self, attributes: str) -> None:
        self._in_loose_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag in BLOCK_TAGS:
            self._end_block()

    def finish(self) -> Page:
        self._end_block()
        while len(self._stack) > 1:
            self._pop()
        self._page.elements[0].end = len(self._page.blocks)
        return self._page

    def _pop(self) -> str:
        tag, element, _, _ = self._stack[-1]
        if tag in BLOCK_TAGS:
            self._end_block()
            element.end = len(self._page.blocks)
        self._stack.pop()
        self._open[tag] -= 1
        return tag

    def _break_line(self) -> None:
        if self._after_break:
            self._end_block()
        self._parts.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        self._in_loose_link = False
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            self._page.blocks.append(
                Block(text, min(self._linked, len(text)), self._stack[-1][1])
            )
        self._parts, self._linked, self._after_break = [], 0, False


def split_name(name: str) -> frozenset[str]:
    """The lower-cased words of a name such as 'side-effects' or 'cookieNotice'."""
    return frozenset(word.lower() for word in _NAME_WORD.findall(name))


@lru_cache(maxsize=1024)
def _classify_element(
    tag: str, attributes: str
) -> tuple[str, ContentHint | None, BoilerplateHint]:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }

    def parse_names(*attributes: str) -> list[frozenset[str]]:
        names = " ".join(attrs.get(attribute, "") for attribute in attributes).split()
        return [
            split_name(name) for name in names if not name.startswith(MODIFIER_PREFIXES)
        ]

    # A heading's id usually repeats its text, which says nothing about its role.
    classes = parse_names("class", "itemprop")
    ids = [] if tag in HEADINGS else parse_names("id")
    hint = _infer_content_hint(
        tag, attrs, frozenset().union(*classes, *ids, *parse_names("role"))
    )
    class_score, id_score = (
        max(map(_suspicion, names), default=0.0) for names in (classes, ids)
    )
    is_content = tag in ("article", "main") or any(
        w and w <= CONTENT_WORDS for w in classes + ids
    )
    score = max(class_score, id_score) * (IF_ALSO_CONTENT if is_content else 1)
    id_words = frozenset().union(*ids) if id_score and not class_score else frozenset()
    return attrs.get("class", ""), hint, BoilerplateHint(score, id_words)


def _suspicion(words: frozenset[str]) -> float:
    if not (matches := words & BOILERPLATE_WORDS):
        return 0.0
    is_compound = bool(words - matches - CONTENT_WORDS)
    return (AS_TOPIC if matches <= TOPIC_WORDS else 1.0) * (
        IN_COMPOUND if is_compound else 1.0
    )


def _infer_content_hint(
    tag: str, attrs: dict[str, str], words: frozenset[str]
) -> ContentHint | None:
    if (
        tag in INVISIBLE_TAGS
        or "hidden" in attrs
        or _HIDING_STYLE.search(attrs.get("style", ""))
    ):
        return ContentHint.INVISIBLE
    if tag not in BLOCK_TAGS and words & ADVERT_WORDS:
        return ContentHint.INVISIBLE
    if tag in BOILERPLATE_TAGS or split_name(attrs.get("role", "")) & BOILERPLATE_WORDS:
        return ContentHint.BOILERPLATE
    if tag == "header" or ("header" in words and tag not in HEADINGS):
        return None if words & (CONTENT_WORDS - {"main"}) else ContentHint.HEADER
    has_content_name = words & CONTENT_WORDS and not words & BOILERPLATE_WORDS
    return (
        ContentHint.CONTENT if tag in ("article", "main") or has_content_name else None
    )
