"""Extract the main text of web pages by scoring the tree of block elements.

Each paragraph is scored by length and comma count, and its score is propagated to its ancestors. A container's
score is discounted by its link density. The highest-scoring container is kept, along with any siblings that
look like a continuation of it.

A class or id that suggests boilerplate only penalizes the score. Ancestors of the best container are therefore never
dropped, nor is prose inside it whose longer name contains just one such word. Elements are excluded outright only if
they are identified as boilerplate by their tag, their leading heading or a comment-thread structure.
"""

import math
import re
import sys
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from patronlens.llm.tasks import make_text_udf

# HTML tags grouped by their role in a page.
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
_LIST_AND_QUOTE_TAGS = set("blockquote dl figure ol table ul".split())
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_CONTAINER_TAGS = set(
    "article body center details div fieldset form header main section td th tr".split()
)
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS | _LIST_AND_QUOTE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements implicitly closed by any block start tag, and those closed only by specific start tags.
_AUTO_CLOSING_TAGS = _HEADING_TAGS | {"p"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in an element's class, id or role that indicate content or boilerplate.
_CONTENT_HINTS = set("article content entry main post story".split())
_BOILERPLATE_HINTS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe
    widget""".split()
)
# A header inside an article contains its title, so it is not boilerplate.
_BOILERPLATE_HINTS_IN_ARTICLES = _BOILERPLATE_HINTS - {"header"}
_HINT_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
# Headings that, when matched in full, mark the element they introduce as boilerplate.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:no |readers?'? |user )?comments?|\d+ (?:replies|reply|responses?)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|most (?:popular|read)|you m(?:ay|ight) also like|share this"
    r"|advertisement|sponsored)[\W\d]*",
    re.IGNORECASE,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Markup that HTMLParser mishandles: a truncated final tag, and a numeric character reference too long to convert.
_MALFORMED_MARKUP_PATTERN = re.compile(r"</?[A-Za-z][^<>]*\Z|&#[0-9]{100,};?")

# Fraction of a paragraph's score propagated to each ancestor, nearest first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 25
# A name with only boilerplate hints cancels the content bonus. A mixed name halves the score and subtracts one point.
_BOILERPLATE_FACTOR = 0.5
_BOILERPLATE_PENALTY = 1
# Prose scores needed to override a mixed name inside an article and elsewhere, respectively. The latter is also the
# minimum score for text to count as an article.
_MIN_PROSE_SCORE = 2
_MIN_ARTICLE_SCORE = 8
# Weight of text outside paragraph tags in the prose score.
_LOOSE_TEXT_RATIO = 1 / 4
_SIBLING_SCORE_RATIO = 0.2
_MENU_LINK_DENSITY = 0.5
# Maximum length of a label or byline, in characters.
_MAX_LABEL_LENGTH = 60


@dataclass(eq=False)
class _Node:
    """A block element spanning the page's text blocks ``[start, end)``, with statistics aggregated over them.

    ``suspicion`` is the highest ratio of boilerplate hints in any of its class, id or role names. If that causes
    ``is_set_apart`` to be set, the element is excluded from its ancestors' totals. The score cap ``most_points``,
    ``factor`` and ``penalty`` also include the penalties inherited from its ancestors.
    """

    tag: str
    parent: Self | None
    start: int = 0
    classes: frozenset[str] = frozenset()
    hints: frozenset[str] = frozenset()
    is_content: bool = False
    is_furniture: bool = False
    suspicion: float = 0.0
    in_article: bool = False
    is_set_apart: bool = False
    has_children: bool = False
    has_paragraphs: bool = False
    is_kept: bool = False
    end: int = sys.maxsize
    n_chars: int = 0
    n_linked: int = 0
    points: float = 0.0
    all_points: float = 0.0
    prose_points: float = 0.0
    most_points: float = math.inf
    factor: float = 1.0
    penalty: float = 0.0

    @property
    def link_density(self) -> float:
        return self.n_linked / max(self.n_chars, 1)

    @property
    def score(self) -> float:
        base_score = (
            min(self.points, self.most_points) + _CONTENT_BONUS * self.is_content
        )
        return base_score * (1 - self.link_density) * self.factor - self.penalty

    @property
    def keeps_points(self) -> bool:
        """Whether score propagation stops at this node, so its ancestors are ranked without its points."""
        return self.is_set_apart or (self.suspicion > 0 and self.tag in _CONTAINER_TAGS)

    @property
    def outweighs_its_name(self) -> bool:
        if self.suspicion == 1 or self.tag == "form":
            return False
        if self.tag not in _CONTAINER_TAGS or self.tag in _IMPLIED_END_TAGS:
            return self.link_density < _MENU_LINK_DENSITY
        prose_score = self.prose_points * (1 - self.link_density)
        if (
            self.tag == "section"
            or self.in_article
            or (self.parent.is_content and self.parent.has_paragraphs)
        ):
            return prose_score >= _MIN_PROSE_SCORE
        return prose_score >= _MIN_ARTICLE_SCORE and (
            self.parent.has_paragraphs or self.most_points == math.inf
        )


class _TextBlock(NamedTuple):
    """A run of text with its innermost block element, link character count and score."""

    node: _Node
    text: str
    n_linked: int
    points: float

    @property
    def is_label(self) -> bool:
        return len(self.text) <= _MAX_LABEL_LENGTH and self.text[-1] not in ".!?。"


def _score_text(text: str) -> float:
    return (
        min(len(text) / 25, 1)
        + min(len(text) // 100, 3)
        + sum(map(text.count, ",，、،"))
    )


def _boilerplate_hint_ratio(
    names: Iterable[list[str]], hints: set[str] = _BOILERPLATE_HINTS
) -> float:
    """Return the highest fraction of words in any one tokenized name that appear in ``hints``."""
    return max(
        (sum(word in hints for word in words) / len(words) for words in names if words),
        default=0.0,
    )


class _OpenElement(NamedTuple):
    """An entry on the open-element stack, with its nearest block node (possibly itself) and flags for its text.

    ``block_tag`` is the tag of the innermost block element, hidden or not, that a start tag could implicitly close.
    """

    tag: str
    block: _Node
    block_tag: str = ""
    is_link: bool = False
    is_hidden: bool = False
    is_suspect: bool = False


class _PageParser(HTMLParser):
    """Parse a page into block element ``nodes`` (parents before children) and text ``blocks``."""

    def __init__(self, html: str):
        super().__init__()
        self.nodes, self.blocks = [_Node("", None)], []
        self._stack = [_OpenElement("", self.nodes[0])]
        self._n_open = Counter()
        self._pieces = []
        self._n_linked = 0
        self._after_break = False
        # HTML treats marked sections as comments, but some versions of HTMLParser reject unknown ones.
        self.feed(_MALFORMED_MARKUP_PATTERN.sub("", html).replace("<![", "<! ["))
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                _TextBlock(
                    self._stack[-1].block,
                    text,
                    min(self._n_linked, len(text)),
                    _score_text(text),
                )
            )
        self._pieces, self._n_linked = [], 0

    def _start_block(
        self, tag: str, classes: frozenset[str], names: list[list[str]]
    ) -> _Node:
        self._end_block()
        parent = self._stack[-1].block
        parent.has_children, parent.has_paragraphs = (
            True,
            parent.has_paragraphs or tag == "p",
        )
        names = [] if tag == "body" else [[tag], *names]
        boilerplate_hints = (
            _BOILERPLATE_HINTS_IN_ARTICLES
            if self._n_open["article"] or parent.is_content
            else _BOILERPLATE_HINTS
        )
        hints = frozenset(
            word
            for words in names
            if boilerplate_hints.isdisjoint(words)
            for word in words
        )
        node = _Node(
            tag,
            parent,
            len(self.blocks),
            classes,
            hints,
            bool(hints & _CONTENT_HINTS),
            tag in _BOILERPLATE_TAGS,
        )
        node.suspicion = max(
            _boilerplate_hint_ratio(names, boilerplate_hints),
            _BOILERPLATE_FACTOR * (tag == "form"),
        )
        node.in_article = self._n_open["article"] > 0
        self.nodes.append(node)
        return node

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.handle_endtag("a")
        while tag in _BLOCK_TAGS and (
            (open_tag := self._stack[-1].block_tag) in _AUTO_CLOSING_TAGS
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.handle_endtag(open_tag)
        parent = self._stack[-1]
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not parent.is_hidden:
                self._pieces.append(" ")
                if tag == "hr" or self._after_break:
                    self._end_block()
                self._after_break = True
            return
        names = _MODIFIER_CLASS_PATTERN.sub(
            "",
            " ".join(
                value
                for name, value in attrs
                if value and name in ("class", "id", "role")
            ),
        )
        names, attrs = [
            [word.lower() for word in _HINT_TOKEN_PATTERN.findall(name)]
            for name in names.split()
        ], dict(attrs)
        is_hidden = (
            parent.is_hidden
            or tag in _NON_TEXT_TAGS
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
        )
        is_hidden = is_hidden or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
        )
        block = parent.block
        block_tag = tag
        is_suspect = False
        if tag not in _BLOCK_TAGS:
            hint_ratio = (
                _boilerplate_hint_ratio(names)
                if tag != "html" and not self._n_open["pre"] + self._n_open["code"]
                else 0
            )
            is_hidden = is_hidden or (
                hint_ratio == 1 and not any(map(str.strip, reversed(self._pieces)))
            )
            block_tag = "" if tag in _NON_TEXT_TAGS else parent.block_tag
            is_suspect = parent.is_suspect or hint_ratio > 0
        elif not is_hidden:
            block = self._start_block(
                tag, frozenset((attrs.get("class") or "").split()), names
            )
        is_link = parent.is_link or (tag == "a" and "href" in attrs)
        self._stack.append(
            _OpenElement(tag, block, block_tag, is_link, is_hidden, is_suspect)
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        is_closed = not self._n_open[tag]
        while not is_closed:
            innermost = self._stack[-1]
            if innermost.tag in _BLOCK_TAGS and not innermost.is_hidden:
                if tag not in _BLOCK_TAGS:
                    return
                self._end_block()
                innermost.block.end = len(self.blocks)
            self._n_open[self._stack.pop().tag] -= 1
            is_closed = innermost.tag == tag

    def handle_data(self, data: str) -> None:
        innermost = self._stack[-1]
        if not innermost.is_hidden:
            self._pieces.append(data)
            # Short inline text with a boilerplate hint counts toward its block's link density.
            n_chars = len(data.strip())
            self._n_linked += n_chars * (
                innermost.is_link
                or (innermost.is_suspect and n_chars <= _MAX_LABEL_LENGTH)
            )
            self._after_break &= data.isspace()


def _find_boilerplate_by_heading(blocks: list[_TextBlock]) -> list[_Node]:
    """Return the elements that start with a heading such as "3 comments", unless it is the page's first text block."""
    return [
        block.node.parent
        for index, block in enumerate(blocks)
        if block.node.tag in _HEADING_TAGS
        and 0 < index == block.node.parent.start
        and block.is_label
        and _BOILERPLATE_HEADING_PATTERN.fullmatch(block.text)
    ]


def _find_comment_threads(nodes: list[_Node], blocks: list[_TextBlock]) -> list[_Node]:
    """Return the elements after the article that have several similar children, each a byline followed by text.

    The article is the smallest element containing the page title and the first prose block after it. If it has only
    one prose block it may be just a site name and tagline, so no threads are returned.
    """
    article = next((node for node in reversed(nodes) if node.tag == "h1"), None)
    if not article:
        return []
    lead_index = next(
        (
            index
            for index in range(article.end, len(blocks))
            if not blocks[index].is_label
        ),
        len(blocks),
    )
    while article.end <= lead_index:
        article = article.parent
    if (
        article.is_furniture
        or article.suspicion == 1
        or all(block.is_label for block in blocks[lead_index + 1 : article.end])
    ):
        return []
    enclosing_articles = (
        node
        for node in nodes
        if node.tag == "article" and node.start <= lead_index < node.end
    )
    article_end = max(node.end for node in (article, *enclosing_articles))
    comment_counts = Counter()
    for node in nodes:
        if node.tag in ("article", "div", "li") and article_end <= node.parent.start:
            match blocks[node.start : min(node.end, node.start + 3)]:
                case [byline, *body] if (
                    byline.is_label and byline.node.tag not in _HEADING_TAGS
                ):
                    comment_counts[node.parent, node.tag, node.classes] += not all(
                        block.is_label for block in body
                    )
    return [
        thread for (thread, *_), n_comments in comment_counts.items() if n_comments > 1
    ]


def _with_ancestors(nodes: Iterable[_Node]) -> set[_Node]:
    """Return the given nodes and all their ancestors."""
    visited = set()
    for node in nodes:
        while node and node not in visited:
            visited.add(node)
            node = node.parent
    return visited


def _mark_boilerplate(nodes: list[_Node], blocks: list[_TextBlock]) -> None:
    """Flag boilerplate nodes and propagate boilerplate hint penalties down the tree.

    Wrappers around the main content are exempt. A hinted element gets the full penalty if it has siblings with the
    same classes or contains several articles. Hinted elements after an article have their score capped so they cannot
    outscore it on length alone.
    """
    title_ancestors = _with_ancestors(node for node in nodes if node.tag == "h1")
    wrappers = _with_ancestors(
        node
        for node in nodes
        if node.tag == "main" or (node.is_content and node in title_ancestors)
    )
    for node in {
        *_find_boilerplate_by_heading(blocks),
        *_find_comment_threads(nodes, blocks),
    } - title_ancestors:
        node.is_furniture |= not node.is_content
    sibling_counts = Counter(
        (node.parent, node.classes)
        for node in nodes
        if node.suspicion and node.tag in ("div", "li")
    )
    article_counts = Counter(node.parent for node in nodes if node.tag == "article")
    block_offset, article_score = 0, 0.0
    for node in nodes[1:]:
        for block in blocks[block_offset : node.start]:
            if not (block.node.is_furniture or block.node.penalty or block.is_label):
                article_score += block.points * (1 - block.n_linked / len(block.text))
        parent, block_offset = node.parent, node.start
        if node in wrappers and node.tag != "header":
            node.suspicion = 0
        elif node.suspicion and (
            article_counts[node] > 1
            or (node.classes and sibling_counts[parent, node.classes] > 1)
        ):
            node.suspicion = 1
        node.is_furniture |= parent.is_furniture
        node.most_points, node.factor, node.penalty = (
            parent.most_points,
            parent.factor,
            parent.penalty,
        )
        if node.suspicion == 1:
            node.most_points, node.penalty = (
                min(node.most_points, _CONTENT_BONUS),
                node.penalty + _CONTENT_BONUS,
            )
        elif node.suspicion:
            node.factor, node.penalty = (
                node.factor * _BOILERPLATE_FACTOR,
                node.penalty + _BOILERPLATE_PENALTY,
            )
        if node.suspicion and article_score >= _MIN_ARTICLE_SCORE:
            node.most_points = min(
                node.most_points, _BOILERPLATE_FACTOR * article_score
            )


def _score_nodes(nodes: list[_Node], blocks: list[_TextBlock]) -> None:
    """Aggregate the statistics of every node and propagate each block's score to its ancestors."""
    for node in nodes:
        node.n_chars = node.n_linked = node.points = node.all_points = (
            node.prose_points
        ) = 0
    for node, text, n_linked, points in blocks:
        node.n_chars += len(text)
        node.n_linked += n_linked
        node.all_points += points
        node.prose_points += (
            points if node.tag in _PARAGRAPH_TAGS else _LOOSE_TEXT_RATIO * points
        )
    for node in reversed(nodes[1:]):
        node.is_set_apart = node.suspicion > 0 and not node.outweighs_its_name
        if not node.is_set_apart:
            node.parent.n_chars += node.n_chars
            node.parent.n_linked += node.n_linked
            node.parent.all_points += node.all_points
            node.parent.prose_points += node.prose_points
    for node, _, _, points in blocks:
        ancestor = (
            node
            if node.has_children
            or node.is_content
            or node.keeps_points
            or not node.parent
            else node.parent
        )
        for weight in _ANCESTOR_WEIGHTS:
            ancestor.points += weight * points
            if ancestor.keeps_points or not (ancestor := ancestor.parent):
                break


def _find_best_container(nodes: list[_Node], blocks: list[_TextBlock]) -> _Node | None:
    """Return the top-scoring node, expanded to its enclosing article, list or table, or None if no score is positive."""
    _score_nodes(nodes, blocks)
    best = ancestor = max(
        (node for node in nodes if node.points),
        key=lambda node: node.score,
        default=None,
    )
    if not best or best.score <= 0:
        return None
    if best.penalty:
        for node in _with_ancestors([best]):
            node.suspicion, node.most_points, node.factor, node.penalty = (
                0,
                math.inf,
                1,
                0,
            )
        _score_nodes(nodes, blocks)
    while best.tag != "article" and (ancestor := ancestor.parent):
        is_prose_list = (
            ancestor.tag in _LIST_AND_QUOTE_TAGS
            and ancestor.link_density < _MENU_LINK_DENSITY
        )
        if (
            ancestor.tag == "article"
            or ancestor.n_chars == best.n_chars
            or (is_prose_list and best.tag != "td")
        ):
            best = ancestor
    return best


def _is_continuation(best: _Node, sibling: _Node) -> bool:
    """Return whether ``sibling`` continues ``best``. Only a high-scoring sibling can extend an ``<article>``."""
    if sibling.suspicion and sibling.tag in _CONTAINER_TAGS - {"section"}:
        return False
    is_similar = (sibling.is_content, sibling.has_children) == (
        best.is_content,
        best.has_children,
    )
    if (
        is_similar
        and sibling.all_points * (1 - sibling.link_density)
        >= _SIBLING_SCORE_RATIO * best.score
    ):
        return True
    has_same_names = (sibling.classes, sibling.hints) == (best.classes, best.hints)
    is_next_part = (has_same_names and not best.hints <= {"div", "td", "tr"}) or (
        is_similar and sibling.is_content
    )
    return best.tag != "article" and (
        is_next_part or sibling.tag in _PARAGRAPH_TAGS | _LIST_AND_QUOTE_TAGS
    )


def parse_main_text(html: str) -> str:
    """Return the text blocks of a page's article in document order, one per line, with whitespace collapsed."""
    page = _PageParser(html)
    _mark_boilerplate(page.nodes, page.blocks)
    blocks = [block for block in page.blocks if not block.node.is_furniture]
    if not (best := _find_best_container(page.nodes, blocks)):
        return ""
    lacks_title = page.blocks[best.start].node.tag not in _HEADING_TAGS
    for node in page.nodes:
        is_menu = node.link_density > _MENU_LINK_DENSITY
        if node is best:
            node.is_kept = node.link_density < 1
        elif node.is_set_apart:
            continue
        elif node.parent is best.parent:
            is_title = lacks_title and node.tag == "h1" and node.end == best.start
            node.is_kept = not is_menu and (is_title or _is_continuation(best, node))
        elif node.parent and node.parent.is_kept:
            node.is_kept = (
                not is_menu
                or node.tag in _PARAGRAPH_TAGS
                or node.tag in _IMPLIED_END_TAGS
            )
    return "\n".join(block.text for block in blocks if block.node.is_kept)


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    keep: tuple[str, ...] = ("page_id", "url"),
) -> DataFrame:
    """Return the ``keep`` columns, the :func:`parse_main_text` result as ``text``, and its length ``n_chars`` per row.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are removed, and
    character references are decoded. Pages are parsed in full regardless of length, depth or malformed nesting. The
    text is empty if the page is null, empty or has no article. Ties between containers go to the first one. Nulls and
    duplicates in other columns get no special handling, and empty input gives empty output. Columns not listed in
    ``keep`` may have any name.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        raw_pages = html_batch.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(
            [
                parse_main_text(raw_page.decode(errors="replace"))
                for raw_page in raw_pages
            ],
            pa.string(),
        )

    extracted_df = pages.select(
        *keep, make_text_udf(extract_batch, "string")(html_column).alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))
