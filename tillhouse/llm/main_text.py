"""Extract the main text of web pages by scoring the element tree.

Each paragraph adds points to its ancestors based on its length and comma count. A container's points are
discounted by its link density. The highest-scoring container is kept, along with any siblings that appear
to continue the article. Pages are independent, so the job runs in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import Columns, as_strings, with_computed_columns
from tillhouse.llm.corpus import read_table
from tillhouse.runtime import repartition_if_small

# HTML tags, grouped by their role in extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea".split()
_IGNORED_TAGS = set("noscript template svg iframe object canvas select button".split())
_BOILERPLATE_TAGS = set("nav menu header footer aside dialog form".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "p pre li dt dd caption figcaption summary address".split()
)
_GROUPING_TAGS = set("ul ol dl blockquote figure hgroup".split())
_CONTAINER_TAGS = set(
    "body main article section div center details fieldset table thead tbody tfoot tr td th".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _PARAGRAPH_TAGS | _GROUPING_TAGS | _CONTAINER_TAGS
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords in a class, id or role attribute that indicate an element's purpose.
_AD_KEYWORDS = set(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | set(
    "banner cookie cookies consent gdpr notice notices alert popup modal dialog overlay newsletter subscribe signup "
    "login search nav navbar navigation menu menus breadcrumb breadcrumbs pager pagination toolbar topbar header "
    "masthead foot footer contentinfo copyright side sidebar aside complementary widget widgets related recommended "
    "teaser share sharing social comment comments discussion reply replies".split()
)
_CONTENT_KEYWORDS = set("article content entry main post story text".split())
_NAME_WORD = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# As in a browser, unterminated markup extends to the end of the input. The standard library's parser backtracks
# instead, which takes minutes on a few thousand unterminated tags.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_SCORE = 25
_NAMED_CONTENT_FACTOR = 3

# To qualify on points, a sibling needs 20% of the best container's points and at least min(10, half of them).
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10

_SENTENCE_CHARS = 25
_PARAGRAPH_CHARS = 60


@dataclass(eq=False, slots=True)
class _Element:
    """A block-level element. Character counts include all descendants, and ``is_furniture`` flags boilerplate."""

    tag: str
    parent: _Element | None
    classes: str | None = None
    is_furniture: bool = False
    is_content: bool = False
    holds_headline: bool = False
    all_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    prose_chars: int = 0
    points: float = 0

    @property
    def link_density(self) -> float:
        return min(1, self.link_chars / max(self.chars, 1))

    @property
    def is_link_box(self) -> bool:
        return self.link_density > 0.5 and self.prose_chars < _PARAGRAPH_CHARS

    @property
    def score(self) -> float:
        article_bonus = _ARTICLE_SCORE if self.tag == "article" and self.points else 0
        return (self.points + article_bonus) * (1 - self.link_density)


class _Page:
    """A parsed page: block elements, parents first, and text blocks as (element, text, link character count)."""

    def __init__(self, html: str):
        self.elements = [_Element("", None)]
        self.blocks: list[tuple[_Element, str, int]] = []
        self._open: list[tuple[str, _Element, bool]] = [("", self.elements[0], False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        position = int(html.startswith("\N{BYTE ORDER MARK}"))
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position, (is_end_tag, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            is_self_closing = attributes[-2:].lstrip(" \"'") == "/"
            if is_end_tag:
                self._close(tag)
            elif tag in _VOID_TAGS or is_self_closing:
                self._add_text(" " if tag in ("br", "hr", "p") else "")
            elif tag in _RAW_TEXT_ENDS:
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
            elif tag:
                self._start(
                    tag,
                    {
                        name.lower(): value.strip("\"'")
                        for name, value in _ATTRIBUTE.findall(attributes)
                    },
                )
        self._add_text(html[position:])
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append((self._open[-1][1], text, self._link_chars))
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "a":
            self._close(tag)
        elif tag in _BLOCK_TAGS and self._open[-1][0] not in _IGNORED_TAGS:
            while self._open[-1][1].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, "").split(),
            ):
                self._close(self._open[-1][1].tag)
        _, element, is_hidden = self._open[-1]
        is_hidden |= "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        attribute_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        keywords = (
            set()
            if tag in ("html", "body", "main")
            else set(map(str.lower, _NAME_WORD.findall(attribute_text)))
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
            is_article_header = tag == "header" and element.tag == "article"
            is_boilerplate = (
                tag in _BOILERPLATE_TAGS
                or tag not in _HEADING_TAGS
                and bool(keywords & _BOILERPLATE_KEYWORDS)
            )
            is_content = tag in ("article", "main") or bool(
                keywords & _CONTENT_KEYWORDS
            )
            element = _Element(
                tag,
                element,
                attributes.get("class"),
                is_boilerplate and not is_article_header,
                is_content,
            )
            element.holds_headline = tag in ("h1", "main")
            self.elements.append(element)
        else:
            is_hidden |= (
                tag in _IGNORED_TAGS or tag != "a" and bool(keywords & _AD_KEYWORDS)
            )
        self._open.append((tag, element, is_hidden))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._open[-1][0] in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1][2]:
            self._pieces.append(unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", raw_text)))
            self._link_chars += (
                len(self._pieces[-1].strip()) if self._open_tags["a"] else 0
            )


def _remove_boilerplate(page: _Page) -> None:
    """Drop text blocks inside boilerplate. A wrapper containing the headline and most of the text is exempt."""
    for element, text, _ in page.blocks:
        element.all_chars += len(text)
    root, *descendants = page.elements
    for element in reversed(descendants):
        element.parent.all_chars += element.all_chars
        element.parent.holds_headline |= element.holds_headline
    for element in descendants:
        wraps_page = (
            element.holds_headline
            and element.tag != "header"
            and 2 * element.all_chars > root.all_chars
        )
        element.is_furniture = (
            element.parent.is_furniture or element.is_furniture and not wraps_page
        )
    page.blocks = [block for block in page.blocks if not block[0].is_furniture]


def _score_elements(page: _Page) -> None:
    for element, text, link_chars in page.blocks:
        element.chars += len(text)
        element.link_chars += link_chars
        element.prose_chars += len(text) if 2 * link_chars <= len(text) else 0
        points = (
            min(len(text) / _SENTENCE_CHARS, 1)
            + min(len(text) // 100, 3)
            + sum(map(text.count, ",，、،"))
        )
        container = element.parent if element.tag in _PARAGRAPH_TAGS else element
        for weight, ancestor in zip(
            _ANCESTOR_WEIGHTS, _iter_self_and_ancestors(container)
        ):
            ancestor.points += weight * points
        container.points += (_NAMED_CONTENT_FACTOR - 1) * points * container.is_content
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.prose_chars += element.prose_chars


def _iter_self_and_ancestors(element: _Element | None) -> Iterator[_Element]:
    while element:
        yield element
        element = element.parent


def _find_outermost_wrapper(element: _Element) -> _Element:
    """Return the outermost wrapper that adds no text. Grouping elements such as lists resolve to their parent."""
    while element.parent and (
        element.parent.chars == element.chars or element.tag in _GROUPING_TAGS
    ):
        element = element.parent
    return element


def _is_article_continuation(
    sibling: _Element, wrapper: _Element, best: _Element
) -> bool:
    """Return whether a sibling of the selected container appears to belong to the same article."""
    if sibling.link_density >= 0.25:
        return False
    meets_threshold = sibling.points >= max(
        _SIBLING_SHARE * best.points, min(_SIBLING_POINTS, best.points / 2)
    )
    if "article" in (best.tag, wrapper.tag) or wrapper.tag == "main":
        return meets_threshold and sibling.is_content
    has_same_markup = (sibling.tag, sibling.classes) == (
        wrapper.tag,
        wrapper.classes,
    ) and bool(wrapper.classes)
    is_prose = (
        sibling.tag in _PARAGRAPH_TAGS | _GROUPING_TAGS
        and sibling.prose_chars >= _PARAGRAPH_CHARS
    )
    return meets_threshold or has_same_markup or is_prose or sibling.tag == "h1"


def _select_content_elements(page: _Page) -> set[_Element]:
    """Select the best container, its qualifying siblings and their descendants, except link-heavy containers."""
    best = max(reversed(page.elements), key=lambda element: element.score)
    best = next(
        (
            element
            for element in _iter_self_and_ancestors(best)
            if element.tag == "article"
        ),
        best,
    )
    wrapper = _find_outermost_wrapper(best)
    if not best.score or wrapper.is_link_box:
        return set()
    selected = {wrapper}
    for element in page.elements[1:]:
        if element.parent in selected:
            should_include = (
                element.tag in _PARAGRAPH_TAGS
                or element.tag in ("td", "th")
                or not element.is_link_box
            )
        else:
            should_include = (
                element.parent is wrapper.parent
                and _is_article_continuation(element, wrapper, best)
            )
        if should_include:
            selected.add(element)
    return selected


def main_text(html: str) -> str:
    page = _Page(html)
    _remove_boilerplate(page)
    _score_elements(page)
    selected = _select_content_elements(page)
    return " ".join(text for element, text, _ in page.blocks if element in selected)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each page's main text as ``text``, replacing any existing column of that name.

    Character references are decoded, whitespace is collapsed, and blocks are joined by a space in document order.
    A null or empty page, or one without an article, yields an empty string. Markup may be malformed and nested to
    any depth; nothing is truncated. Score ties go to the later or inner container.
    Duplicate rows are preserved.
    """

    def extract_batch(batch: pa.Array) -> Columns:
        return [[main_text(page_html) for page_html in as_strings(batch)]]

    return with_computed_columns(pages, "text string", extract_batch, html)


def run_extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = repartition_if_small(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
