"""Split an HTML page into text blocks and label each from its markup as article, boilerplate or unmarked."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hgroup hr html legend li main menu nav ol p pre section summary table td th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SIBLING_CLOSED_TAGS = frozenset("dd dt li td th".split())
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Tags, and keywords in a class, id or role, that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
AD_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
BOILERPLATE_KEYWORDS = AD_KEYWORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
    " footer header masthead menu modal nav navbar navigation newsletter notice pagination popup related replies reply"
    " share sidebar social subscribe widget".split()
)

# Boilerplate markers that sites also use on wrappers around the whole article.
LAYOUT_KEYWORDS = frozenset("form header modal sidebar widget".split())

# Words after these qualifiers describe an element's contents or topic rather than its role: has-sidebar, tag-social.
QUALIFIER_KEYWORDS = frozenset("category has no tag topic with without".split())

# Extra words allowed in a boilerplate id. An id with any other word is treated as a section anchor, like market-share.
COMPONENT_KEYWORDS = frozenset(
    "area articles bar block bottom box buttons container content left links list main page panel posts primary reader"
    " right section site slot stories thread top user wrap wrapper".split()
)

NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTMLParser fails on character references with thousands of digits, and in some versions on unknown marked sections.
NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
MARKED_SECTION_PATTERN = re.compile(r"<!\[(?!CDATA\[)")

ARTICLE = "article"
UNMARKED = "unmarked"
FURNITURE = "furniture"

# An article element without the headline is a teaser if a block elsewhere is at least this many times its total length.
TEASER_RATIO = 3


@dataclass(eq=False)
class Element:
    tag: str
    parent: "Element | None" = None
    box: "Element | None" = None
    marks: frozenset[str] = frozenset()
    declares: int = 0
    unread: bool = False
    link: bool = False
    furniture: bool = False
    article: bool = False
    holds_headline: bool = False
    characters: float = 0


class Block(NamedTuple):
    text: str
    link_density: float
    box: Element
    markup: str = UNMARKED

    def own_characters(self) -> float:
        return len(self.text) * (1 - self.link_density)


def _get_boilerplate_markers(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Return the boilerplate markers found in an element's tag, class, id and role."""
    markers = BOILERPLATE_TAGS & {tag}
    for attribute in ("class", "id", "role"):
        for name in attributes.get(attribute, "").split():
            words = set(
                takewhile(
                    lambda word: word not in QUALIFIER_KEYWORDS,
                    map(str.lower, NAME_WORD_PATTERN.findall(name)),
                )
            )
            if (
                attribute != "id"
                or words - BOILERPLATE_KEYWORDS <= COMPONENT_KEYWORDS
                or words & AD_KEYWORDS
            ):
                markers |= words & BOILERPLATE_KEYWORDS
    return frozenset() if tag in ("html", "body", "main") else markers


class _BlockParser(HTMLParser):
    """Collects elements and blocks in document order, implicitly closing unclosed tags."""

    def __init__(self):
        super().__init__()
        root = Element("")
        root.box = root
        self.elements, self.blocks = [root], []
        self.current, self.open_tags = root, Counter()
        self.pieces = []
        self.link_chars = 0
        self.after_break = False

    def end_block(self) -> None:
        if words := "".join(self.pieces).split():
            self.blocks.append(
                Block(
                    " ".join(words),
                    self.link_chars / sum(map(len, words)),
                    self.current.box,
                )
            )
        self.pieces, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self.after_break:
                self.end_block()
            self.pieces.append(" ")
            self.after_break = True
        elif tag in BLOCK_TAGS:
            self.end_block()
            self._close("p")
            if (
                tag in SIBLING_CLOSED_TAGS
                and self.current.box.tag in SIBLING_CLOSED_TAGS
            ):
                self._close(self.current.box.tag)
        elif tag == "a":
            self._close("a")
        if tag not in VOID_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self.current
        markers = _get_boilerplate_markers(tag, attributes)
        is_inline = tag not in BLOCK_TAGS
        element = Element(tag, parent, marks=markers)
        hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        element.unread = (
            parent.unread
            or tag in SKIPPED_TAGS
            or bool(hidden or (is_inline and markers & AD_KEYWORDS))
        )
        element.link = (
            parent.link
            or (tag == "a" and "href" in attributes)
            or (is_inline and bool(markers))
        )
        element.box = parent.box if is_inline else element
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        element.declares = (
            2 if is_article else int("main" in (tag, attributes.get("role")))
        )
        self.elements.append(element)
        self.current = element
        self.open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        target_open_count = self.open_tags[tag] - 1
        while 0 <= target_open_count < self.open_tags[tag]:
            if self.current.tag in BLOCK_TAGS:
                self.end_block()
            self.open_tags[self.current.tag] -= 1
            self.current = self.current.parent

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.current.unread:
            self.pieces.append(data)
            self.after_break = self.after_break and data.isspace()
            if self.current.link:
                self.link_chars += sum(map(len, data.split()))


def _compute_element_stats(elements: list[Element], blocks: Iterable[Block]) -> None:
    """Set each element's non-link character count and headline flag from the given blocks in its subtree."""
    for element in elements:
        element.characters, element.holds_headline = 0, False
    for block in blocks:
        block.box.characters += block.own_characters()
        block.box.holds_headline = block.box.tag == "h1"
    for element in reversed(elements[1:]):
        element.parent.characters += element.characters
        element.parent.holds_headline |= element.holds_headline


def _mark_boilerplate(elements: list[Element], blocks: list[Block]) -> None:
    """Flag elements with boilerplate markers and their descendants, except headings in an article's own header.

    Markers on a wrapper of the page's largest body of text are cleared if the wrapper contains the headline or is
    only used for layout.
    """
    nearest_marked = {elements[0]: None}
    chars_by_wrapper = Counter()
    in_article = {elements[0]: False}
    for element in elements[1:]:
        nearest_marked[element] = (
            element if element.marks else nearest_marked[element.parent]
        )
        in_article[element] = in_article[element.parent] or element.declares > 0
    for block in blocks:
        chars_by_wrapper[nearest_marked[block.box]] += block.own_characters() * (
            block.box.tag not in HEADING_TAGS
        )
    has_unmarked_article = any(
        in_article[block.box] and not nearest_marked[block.box] for block in blocks
    )
    ((wrapper, max_chars),) = chars_by_wrapper.most_common(1) or [(None, 0)]
    while wrapper and max_chars and not has_unmarked_article:
        is_layout = (
            wrapper.marks <= LAYOUT_KEYWORDS
            and max_chars > TEASER_RATIO * chars_by_wrapper[None]
        )
        if is_layout or wrapper.holds_headline:
            wrapper.marks = frozenset()
        wrapper = nearest_marked[wrapper.parent]

    for element in elements[1:]:
        marked = nearest_marked[element]
        is_title = (
            element.tag in HEADING_TAGS
            and marked
            and marked.marks == {"header"}
            and in_article[marked]
        )
        element.furniture = (
            marked.parent.furniture
            if is_title
            else element.parent.furniture or bool(element.marks)
        )


def _find_article_elements(
    elements: list[Element], blocks: list[Block]
) -> list[Element]:
    """Flag and return the best non-teaser article elements, ranked by markup specificity, then headline presence."""
    content_blocks = [block for block in blocks if not block.box.furniture]
    _compute_element_stats(elements, content_blocks)
    max_block_chars = max(map(Block.own_characters, content_blocks), default=0)
    scores = {
        element: (element.declares, element.holds_headline)
        for element in elements
        if element.declares
        and (
            element.holds_headline
            or max_block_chars < TEASER_RATIO * element.characters
        )
    }
    best_score = max(scores.values(), default=())
    for element in elements[1:]:
        element.article = element.parent.article or scores.get(element) == best_score
    return [element for element, score in scores.items() if score == best_score]


def extract_blocks(html: str) -> list[Block]:
    """Return all blocks in order. If there is an article element, non-headline blocks outside it are boilerplate."""
    parser = _BlockParser()
    parser.feed(
        MARKED_SECTION_PATTERN.sub("<!", NUMERIC_CHARREF_PATTERN.sub(r"&#\1", html))
    )
    parser.close()
    parser.end_block()
    _mark_boilerplate(parser.elements, parser.blocks)
    article_elements = _find_article_elements(parser.elements, parser.blocks)
    lacks_headline = not any(element.holds_headline for element in article_elements)

    def classify_markup(element: Element) -> str:
        if element.furniture or not article_elements:
            return FURNITURE if element.furniture else UNMARKED
        return (
            ARTICLE
            if element.article or (element.tag == "h1" and lacks_headline)
            else FURNITURE
        )

    return [
        block._replace(markup=classify_markup(block.box)) for block in parser.blocks
    ]
