"""Parse an HTML page into a flat list of text blocks."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML elements that start a block, group blocks, are headings, have no end tag, or contain no readable text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
GROUP_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Tag names, roles and class or id tokens that mark an element as boilerplate or as main content.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog footer form masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())

UNMARKED, CONTENT, ARTICLE = range(3)

_NAME_PARTS = re.compile("[A-Z]?[a-z]+")
_STATE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_UNFINISHED_TAG = re.compile("<[A-Za-z!/?]")
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{1000,};?")


class Block(NamedTuple):
    """A run of text between block-level tags.

    `container` ranks how strongly its ancestors mark it as content: `UNMARKED`, `CONTENT` or `ARTICLE`.
    `furniture` is true if they mark it as boilerplate, such as a menu, advert or comment. `group` identifies
    its nearest grouping ancestor, such as a `div`.
    """

    text: str
    words: int
    link_density: float = 0.0
    heading: bool = False
    container: int = UNMARKED
    furniture: bool = False
    group: int = 0


class _Scope(NamedTuple):
    """The parser state for an open element, including properties inherited from its ancestors."""

    tag: str = ""
    unseen: bool = False
    link: bool = False
    heading: bool = False
    container: int = UNMARKED
    furniture: bool = False
    group: int = 0


def parse_text_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, with character references decoded and whitespace collapsed.

    Unclosed elements end with their parent. Unmatched end tags are ignored, as is a truncated tag
    or comment at the end of the page.
    """
    if truncated_tag := _UNFINISHED_TAG.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    parser = _BlockParser()
    # HTMLParser raises on unknown `<![` sections and huge numeric references, and treats unclosed comments as text.
    parser.feed(_OVERSIZED_CHAR_REF.sub("�", html).replace("<![", "<! [") + "<!---->")
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._scopes = [_Scope()]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_words = 0
        self._elements = count(1)

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self.end_block()
            self._close("p")
            if tag == self._scopes[-1].tag and tag in (
                "dd",
                "dt",
                "li",
                "td",
                "th",
                "tr",
            ):
                self._close(tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS:
            attributes = {name: value or "" for name, value in attrs}
            self._scopes.append(
                _enter_scope(self._scopes[-1], tag, attributes, next(self._elements))
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data):
        scope = self._scopes[-1]
        if not scope.unseen:
            self._parts.append(data)
            if scope.link:
                self._link_words += len(data.split())

    def end_block(self):
        if words := "".join(self._parts).split():
            scope = self._scopes[-1]
            link_density = min(1.0, self._link_words / len(words))
            markup = scope.heading, scope.container, scope.furniture, scope.group
            self.blocks.append(
                Block(" ".join(words), len(words), link_density, *markup)
            )
        self._parts, self._link_words = [], 0

    def _close(self, tag):
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            if self._scopes[-1].tag in BLOCK_TAGS:
                self.end_block()
            self._open_tags[self._scopes.pop().tag] -= 1


def _enter_scope(
    parent: _Scope, tag: str, attributes: dict[str, str], element_id: int
) -> _Scope:
    container = parent.container
    is_boilerplate = parent.furniture
    if tag in BLOCK_TAGS and tag not in ("html", "body"):
        names = (
            {tag}
            if tag in HEADING_TAGS or not attributes
            else {tag, *_names(attributes)}
        )
        if tag == "main":
            is_boilerplate = False
        elif (
            tag == "article"
            and container == ARTICLE
            or "header" in names
            and container == UNMARKED
        ):
            is_boilerplate = True
        else:
            is_boilerplate = is_boilerplate or not names.isdisjoint(BOILERPLATE_NAMES)
        container = max(
            container,
            (
                ARTICLE
                if tag == "article"
                else CONTENT if names & CONTENT_NAMES else UNMARKED
            ),
        )
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    return _Scope(
        tag,
        unseen=parent.unseen or is_hidden or tag in HIDDEN_TAGS,
        link=parent.link or tag == "a" and "href" in attributes,
        heading=parent.heading or tag in HEADING_TAGS,
        container=container,
        furniture=is_boilerplate,
        group=element_id if tag in GROUP_TAGS else parent.group,
    )


def _names(attributes: dict[str, str]) -> list[str]:
    """Tokenize an element's role, id and classes, skipping names like `has-sidebar` that describe other elements."""
    labels = " ".join(
        attributes.get(name, "") for name in ("role", "id", "class")
    ).split()
    filtered_labels = " ".join(
        label for label in labels if not label.startswith(_STATE_PREFIXES)
    )
    return [part.lower() for part in _NAME_PARTS.findall(filtered_labels)]
