"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, link density and stop word density.
The second resolves undecided blocks from their nearest decided neighbours. Both passes run on every
page. Blocks marked up as boilerplate are labelled bad. An <article> or <main> element is only a
positive signal for undecided blocks inside it and never penalizes blocks outside it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from netcord.llm.words import STOP_WORDS, make_text_udf

# HTML tags grouped by their role in a page.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
    "p": _BLOCK_TAGS,
}
# Keywords in a class, id or role that indicate boilerplate.
_ADVERT_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_NAMES = _ADVERT_NAMES | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies dialog footer masthead menu modal nav navbar navigation newsletter notice notices
    pagination popup related replies reply share sidebar social subscribe""".split()
)
_HEADER_NAMES = frozenset("header page-header site-header".split())
# Names containing these words, like "has-sidebar" or "tag-cookies", do not describe the element.
_QUALIFIERS = frozenset("category has layout no open tag with without".split())
# Comment section headings in English, German, French and Spanish.
_COMMENT_HEADING = re.compile(
    r"""(?: \d+ \s | readers?'? \s | user \s | (?: add | leave | post) \s a \s)?
        (?: comments? | reply | replies | kommentare? | commentaires? | comentarios?)
        (?: \s? \( \d+ \))? :?""",
    re.IGNORECASE | re.VERBOSE,
)

# Unterminated markup extends to the end of the page, as in a browser, so no input is rescanned.
_MARKUP = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z))
           | (?P<raw> script | style | textarea | title) (?= [\s/>])
             (?: [^>]*/> | .*? (?: </(?P=raw) (?= [\s/>]) [^>]* >? | \Z))
           | (?P<end> /?) (?P<tag> [a-z] [^\s/>]*)
             (?P<attributes> (?: [^>=]+ | =\s*+ "[^"]*" | =\s*+ '[^']*' | = )*+) >?
           | [!?/] [^>]* >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_REFERENCE = re.compile(r"&#(?:0{8,}([0-9]{1,8})|([0-9]{16}))[0-9]*")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_UNMARKED, _MAIN, _ARTICLE = range(3)
_GOOD = "good"
_BAD = "bad"
_LIKELY = "likely"
_SHORT = "short"


@dataclass(eq=False)
class _Span:
    """An element's block index range. `stop` is exclusive and is set when the element closes."""

    start: int
    stop: int = -1
    may_frame: bool = False
    holds_surroundings: bool = False


class _Context(NamedTuple):
    """Parser state for text inside an open element, derived from the element and its ancestors.

    `surrounding` is the innermost boilerplate element, if any, and `marked` is the innermost
    article or main element.
    """

    tag: str = ""
    block: str = ""
    region: int = _UNMARKED
    surrounding: _Span | None = None
    invisible: bool = False
    link: bool = False
    span: _Span | None = None
    parent: _Span | None = None
    marked: _Span | None = None


class _Block(NamedTuple):
    text: str
    link_density: float
    context: _Context

    def set_apart_by(self, element: _Span | None) -> _Block:
        return self._replace(context=self.context._replace(surrounding=element))


@dataclass(frozen=True)
class BlockRules:
    """Thresholds and rules for classifying text blocks.

    Lengths are in characters. Densities are fractions of a block's characters or words.
    """

    short: int = 70
    long: int = 200
    max_link_density: float = 0.35
    max_link_density_in_article: float = 0.8
    min_stop_word_density: float = 0.15
    stop_words: frozenset[str] = STOP_WORDS

    def extract(self, html: str) -> str:
        """Extract the main text of a single page."""
        blocks = list(_mark_comment_sections(self._unframe(_BlockParser().read(html))))
        labels = [self._judge(block) for block in blocks]
        markup_hints = _get_markup_hints(blocks, labels)
        labels = _promote_candidate_blocks(blocks, labels, markup_hints)
        in_article = map(
            any, zip(markup_hints, _shares_container_with_good_block(blocks, labels))
        )
        # Drop boilerplate inside the article, such as adverts, so it cannot affect its neighbours.
        labelled_blocks = [
            (block, label, is_in_article)
            for block, label, is_in_article in zip(blocks, labels, in_article)
            if not (block.context.surrounding and is_in_article)
        ]
        content_blocks = (
            _classify_by_neighbours(*zip(*labelled_blocks)) if labelled_blocks else ()
        )
        return " ".join(block.text for block in content_blocks)

    def _unframe(self, blocks: list[_Block]) -> list[_Block]:
        """Disregard a form, or a name like "content-sidebar-wrap", that frames the whole page.

        A frame has a title, prose and surroundings of its own, and leaves no article outside.
        """
        prose_contexts = [
            b.context for b in blocks if b.context.region or len(b.text) >= self.short
        ]
        if not all(context.surrounding for context in prose_contexts):
            return blocks
        title_containers = {
            b.context.surrounding for b in blocks if b.context.block == "h1"
        }
        wrappers = {
            element
            for element in title_containers
            & {context.surrounding for context in prose_contexts}
            if element.may_frame and element.holds_surroundings
        }
        return [
            b.set_apart_by(None) if b.context.surrounding in wrappers else b
            for b in blocks
        ]

    def _judge(self, block: _Block) -> str:
        if block.context.surrounding:
            return _BAD
        if block.link_density > self.max_link_density:
            within_limit = block.link_density <= self.max_link_density_in_article
            is_heading = block.context.block in _HEADING_TAGS
            return (
                _SHORT
                if block.context.region and (within_limit or is_heading)
                else _BAD
            )
        if len(block.text) < self.short:
            return _SHORT
        words = block.text.lower().split()
        density = sum(map(self.stop_words.__contains__, words)) / len(words)
        is_prose = density >= self.min_stop_word_density
        is_long = len(block.text) >= self.long
        if is_prose and is_long:
            return _GOOD
        return _LIKELY if is_prose or is_long else _SHORT


def extract_main_text(html: Column | str, rules: BlockRules = BlockRules()) -> Column:
    """Extract a page's article text, removing menus, adverts, comments, scripts and markup.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order
    with a single space. Malformed markup is parsed on a best-effort basis. Returns '' if the page
    is null, empty or has no main text. Text is never truncated, and the result does not depend on
    other columns or rows.
    """

    def extract(chunk: pa.Array) -> pa.Array:
        return pa.array(map(rules.extract, chunk.to_pylist()), pa.string())

    return make_text_udf(extract, "string")(html)


def _mark_comment_sections(blocks: Sequence[_Block]) -> Iterator[_Block]:
    """Mark sections with headings like "3 comments" as boilerplate, within the heading's parent.

    A single-word heading like "Comments" that follows a sibling block is treated as an article
    topic and left unmarked.
    """
    heading = None
    for i, block in enumerate(blocks):
        tag = block.context.block
        parent = block.context.parent
        if heading and heading.parent and i == heading.parent.stop:
            heading = None
        if tag in _HEADING_TAGS and not (heading and tag > heading.block):
            follows_sibling = (
                parent and i > 0 and parent is blocks[i - 1].context.parent
            )
            is_topic = tag == "h1" or (follows_sibling and block.text.isalpha())
            is_comment_heading = not is_topic and _COMMENT_HEADING.fullmatch(block.text)
            heading = block.context if is_comment_heading else None
        yield block.set_apart_by(heading.span) if heading else block


def _get_markup_hints(blocks: Sequence[_Block], labels: Sequence[str]) -> list[bool]:
    """Flag the blocks that an article or main element marks as likely content.

    An element with no good blocks is ignored as a teaser if the page's title and prose are
    elsewhere.
    """
    in_container = _shares_container_with_good_block(blocks, labels)
    has_titled_prose = any(
        is_in_container and label != _BAD and block.context.block == "h1"
        for block, label, is_in_container in zip(blocks, labels, in_container)
    )
    return [
        bool(block.context.marked) and (is_in_container or not has_titled_prose)
        for block, is_in_container in zip(blocks, in_container)
    ]


def _promote_candidate_blocks(
    blocks: Sequence[_Block], labels: Sequence[str], markup_hints: Sequence[bool]
) -> list[str]:
    """Promote likely blocks inside an article or main element to good.

    Candidates are the non-bad blocks with a markup hint, or all non-bad blocks if none has a hint.
    If no candidate is good after promotion, the longest is promoted, with ties going to the first.
    """
    labels = [
        _GOOD if label == _LIKELY and block.context.marked else label
        for block, label in zip(blocks, labels)
    ]
    candidates = [i for i, label in enumerate(labels) if label != _BAD]
    candidates = [i for i in candidates if markup_hints[i]] or candidates
    if candidates and all(labels[i] != _GOOD for i in candidates):
        labels[max(candidates, key=lambda i: len(blocks[i].text))] = _GOOD
    return labels


def _shares_container_with_good_block(
    blocks: Sequence[_Block], labels: Sequence[str]
) -> list[bool]:
    """Flag blocks inside a good block's parent (excluding body) or its article or main element."""
    depth_deltas = [0] * (len(blocks) + 1)
    for block, label in zip(blocks, labels):
        if label == _GOOD:
            for element in filter(None, (block.context.parent, block.context.marked)):
                depth_deltas[element.start] += 1
                depth_deltas[element.stop] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _classify_by_neighbours(
    blocks: Sequence[_Block], labels: Sequence[str], in_article: Sequence[bool]
) -> Iterator[_Block]:
    """Yield content blocks, resolving likely and then short ones by nearest decided neighbours.

    A short block needs one good neighbour if it is in the article or is a top-level paragraph, and
    a heading only needs a good block after it. Other short blocks need two. An h1 in the article's
    <article> or <main> element needs none.
    """
    labels = [
        (_GOOD if _GOOD in neighbours else _BAD) if label == _LIKELY else label
        for label, neighbours in zip(labels, _nearest_decided_labels(labels))
    ]
    neighbour_labels = _nearest_decided_labels(labels)
    for block, label, is_in_article, neighbours in zip(
        blocks, labels, in_article, neighbour_labels
    ):
        tag = block.context.block
        parent = block.context.parent
        if label != _SHORT:
            is_content = label == _GOOD
        elif is_in_article and tag == "h1" and block.context.marked:
            is_content = True
        elif is_in_article or (tag == "p" and not parent):
            is_content = _GOOD in neighbours
        else:
            is_content = neighbours[1] == _GOOD and (
                neighbours[0] == _GOOD or tag in _HEADING_TAGS
            )
        if is_content:
            yield block


def _nearest_decided_labels(labels: Sequence[str]) -> Iterable[tuple[str, str]]:
    def forward_fill(values: Iterable[str]) -> list[str]:
        return list(
            accumulate(
                values, lambda acc, x: x if x in (_GOOD, _BAD) else acc, initial=_BAD
            )
        )

    return zip(forward_fill(labels), forward_fill(reversed(labels))[-2::-1])


class _BlockParser:
    """Splits a page's visible text into blocks at block-level tags."""

    def __init__(self):
        self._open = [_Context()]
        self._open_tags = Counter()
        self._blocks = []
        self._pieces = []
        self._linked = 0

    def read(self, html: str) -> list[_Block]:
        # Shorten overlong character references: Python rejects ints with thousands of digits.
        html = _OVERLONG_REFERENCE.sub(
            r"&#\1\2", html.removeprefix("\N{BYTE ORDER MARK}")
        )
        position = 0
        for markup in _MARKUP.finditer(html):
            self._text(html[position : markup.start()])
            position = markup.end()
            if markup["end"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._text(html[position:])
        self._end_block()
        return self._blocks

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block, ()):
                self._close(self._open[-1].block)
        if tag == "br":
            self._text(" ")
        elif tag not in _VOID_TAGS and not (
            tag in _INVISIBLE_TAGS and attributes.endswith("/")
        ):
            pairs = _ATTRIBUTE.findall(attributes)
            values = {name.lower(): value.strip("\"'") for name, value in pairs}
            self._open.append(
                _build_child_context(self._open[-1], tag, values, len(self._blocks))
            )
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            context = self._open[-1]
            if context.tag in _BLOCK_TAGS:
                self._end_block()
                if context.span:
                    context.span.stop = len(self._blocks)
            self._open_tags[self._open.pop().tag] -= 1
            if context.tag == tag:
                break

    def _text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].invisible:
            self._pieces.append(unescape(raw_text))
            if self._open[-1].link:
                self._linked += len(" ".join(self._pieces[-1].split()))

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._blocks.append(
                    _Block(text, self._linked / len(text), self._open[-1])
                )
            self._pieces, self._linked = [], 0


def _build_child_context(
    parent_context: _Context,
    tag: str,
    attributes: dict[str, str],
    next_block_index: int,
) -> _Context:
    (
        _,
        block,
        region,
        boilerplate_span,
        is_hidden,
        is_link,
        span,
        parent,
        content_span,
    ) = parent_context
    if tag in ("html", "body"):
        block, span, parent = tag, None, None
    elif tag in _BLOCK_TAGS:
        block, span, parent = tag, _Span(next_block_index), span
        names = " ".join(
            attributes.get(key, "") for key in ("class", "id", "role")
        ).split()
        is_header = tag == "header" or not _HEADER_NAMES.isdisjoint(names)
        if tag == "main" or attributes.get("role") == "main":
            region = max(region, _MAIN)
            boilerplate_span = None
            content_span = span
        elif (
            tag in _BOILERPLATE_TAGS
            or _matches_keywords(names)
            or (is_header and region != _ARTICLE)
        ):
            if boilerplate_span:
                boilerplate_span.holds_surroundings = True
            boilerplate_span, span.may_frame = (
                span,
                tag in ("div", "form") and not is_header,
            )
        elif tag == "article":
            region, content_span = _ARTICLE, span
    elif "-" in tag:
        is_hidden = is_hidden or _matches_keywords([tag])
    elif tag in ("ins", "span"):
        is_hidden = is_hidden or _matches_keywords(
            attributes.get("class", "").split(), _ADVERT_NAMES
        )
    if tag in _INVISIBLE_TAGS or "hidden" in attributes:
        is_hidden = True
    elif "style" in attributes and _NOT_DISPLAYED.search(attributes["style"]):
        is_hidden = True
    is_link = is_link or (tag == "a" and "href" in attributes)
    return _Context(
        tag,
        block,
        region,
        boilerplate_span,
        is_hidden,
        is_link,
        span,
        parent,
        content_span,
    )


def _matches_keywords(
    names: Iterable[str], keywords: frozenset[str] = _BOILERPLATE_NAMES
) -> bool:
    token_sets = (
        {token.lower() for token in _NAME_PARTS.findall(name)} for name in names
    )
    return any(tokens & keywords and not tokens & _QUALIFIERS for tokens in token_sets)
