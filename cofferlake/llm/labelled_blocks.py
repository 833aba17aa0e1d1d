"""Training data for the block classifier: hand-labelled synthetic pages covering common layouts.

Each row is `(is_main_text, block)`, in page order; a block's text is only a descriptive placeholder.
The first pages have semantic markup (elements or class names). The later ones do not, so classification
relies on the word counts and link densities of each block, its neighbours and its group.
"""

from cofferlake.llm.html_blocks import ARTICLE, CONTENT, Block

NEWS_ARTICLE = [
    (False, Block("cookie notice", 34, 0.06, furniture=True)),
    (False, Block("site name", 2, heading=True, furniture=True)),
    (False, Block("menu entry", 1, 1.0, furniture=True)),
    (False, Block("menu entry", 2, 1.0, furniture=True)),
    (False, Block("advert", 11, furniture=True)),
    (True, Block("headline", 9, heading=True, container=ARTICLE)),
    (True, Block("lead", 31, container=ARTICLE)),
    (True, Block("paragraph", 74, 0.04, container=ARTICLE)),
    (False, Block("advert between paragraphs", 22, container=ARTICLE, furniture=True)),
    (True, Block("paragraph", 58, container=ARTICLE)),
    (True, Block("one-word answer", 1, container=ARTICLE)),
    (True, Block("closing sentence", 6, container=ARTICLE)),
    (False, Block("copyright line", 14, furniture=True)),
]

BLOG_POST_WITH_COMMENTS = [
    (False, Block("skip link", 3, 1.0)),
    (False, Block("tagline", 8)),
    (True, Block("title", 2, heading=True, container=ARTICLE)),
    (True, Block("greeting", 2, container=ARTICLE)),
    (True, Block("paragraph with sources", 41, 0.39, container=ARTICLE)),
    (True, Block("list item", 3, container=ARTICLE)),
    (True, Block("list item with a link", 4, 0.5, container=ARTICLE)),
    (True, Block("list item", 5, container=ARTICLE)),
    (False, Block("tag links", 5, 0.8, container=ARTICLE)),
    (
        False,
        Block("comments heading", 2, heading=True, container=ARTICLE, furniture=True),
    ),
    (False, Block("long comment", 96, container=ARTICLE, furniture=True)),
    (False, Block("comment", 47, container=ARTICLE, furniture=True)),
    (False, Block("short comment", 4, container=ARTICLE, furniture=True)),
    (False, Block("comment", 63, 0.03, container=ARTICLE, furniture=True)),
    (False, Block("about the author", 52, furniture=True)),
    (False, Block("disclaimer", 71)),
]

MANUAL_PAGE = [
    (False, Block("release announcement", 27, 0.07)),
    (False, Block("breadcrumbs", 6, 0.67, container=CONTENT, furniture=True)),
    (True, Block("title", 1, heading=True, container=CONTENT)),
    (True, Block("summary", 12, container=CONTENT)),
    (False, Block("entry of the contents", 3, 1.0, container=CONTENT)),
    (False, Block("entry of the contents", 2, 1.0, container=CONTENT)),
    (True, Block("instruction", 7, container=CONTENT)),
    (True, Block("command", 3, container=CONTENT)),
    (True, Block("table cell", 1, container=CONTENT)),
    (True, Block("table cell", 2, container=CONTENT)),
    (False, Block("link to the next page", 4, 0.75, container=CONTENT)),
    (False, Block("feedback question", 5)),
    (False, Block("licence terms", 44, 0.09)),
    (False, Block("trademark notice", 38)),
]

BRIEF_AMONG_TEASERS = [
    (False, Block("subscription offer", 45, 0.04)),
    (False, Block("section name", 1, heading=True, container=CONTENT)),
    (False, Block("menu entry", 1, 1.0, container=CONTENT, furniture=True)),
    (True, Block("the whole brief", 9, container=ARTICLE)),
    (False, Block("teaser title", 8, 1.0, heading=True, container=CONTENT)),
    (False, Block("teaser", 33, container=CONTENT)),
    (False, Block("teaser", 57, container=CONTENT)),
    (False, Block("sidebar column", 140, furniture=True)),
    (False, Block("newsletter form", 18, furniture=True)),
    (False, Block("imprint", 60, 0.05, furniture=True)),
]

PLAIN_ESSAY = [
    (False, Block("site name", 3, group=1)),
    (False, Block("menu", 7, 0.86, group=1)),
    (True, Block("title", 6, heading=True, group=2)),
    (True, Block("paragraph", 88, group=2)),
    (True, Block("short paragraph", 5, group=2)),
    (True, Block("paragraph", 64, 0.14, group=2)),
    (True, Block("subheading", 3, heading=True, group=3)),
    (True, Block("paragraph", 60, 0.02, group=3)),
    (True, Block("closing sentence", 9, group=3)),
    (False, Block("link to the top", 3, 1.0, group=3)),
    (False, Block("copyright line", 7, group=4)),
]

TABLE_LAYOUT = [
    (False, Block("date", 4, group=1)),
    (False, Block("login prompt", 6, 0.33, group=2)),
    (False, Block("menu heading", 1, heading=True, group=3)),
    (False, Block("menu entry", 1, 1.0, group=3)),
    (False, Block("menu entry of this page", 2, group=3)),
    (False, Block("menu entry", 2, 1.0, group=3)),
    (True, Block("opening paragraph", 24, group=4)),
    (True, Block("paragraph", 37, 0.27, group=4)),
    (False, Block("link to another story", 11, 0.82, group=4)),
    (True, Block("paragraph", 49, group=4)),
    (True, Block("quotation", 13, group=5)),
    (True, Block("paragraph", 21, group=4)),
    (False, Block("list of headlines", 42, 0.9, group=6)),
    (False, Block("postal address", 12, group=7)),
    (False, Block("visitor counter", 4, group=7)),
]

PLAIN_NOTE = [
    (False, Block("menu", 5, 1.0, furniture=True, group=1)),
    (True, Block("title", 4, heading=True)),
    (True, Block("the only paragraph", 19)),
    (False, Block("copyright line", 9, furniture=True, group=2)),
]

PLAIN_INTERVIEW = [
    (False, Block("cookie notice", 26, 0.08, group=1)),
    (False, Block("menu", 9, 1.0, group=2)),
    (False, Block("advert", 12, group=3)),
    (True, Block("title", 13, heading=True, group=4)),
    (True, Block("introduction", 75, 0.06, group=4)),
    (True, Block("question", 7, group=4)),
    (True, Block("short answer", 2, group=4)),
    (True, Block("question", 11, group=4)),
    (True, Block("answer", 97, group=4)),
    (False, Block("sharing links", 5, 0.8, group=4)),
    (False, Block("commenter's name", 3, 0.33, group=5)),
    (False, Block("comment", 44, group=5)),
    (False, Block("commenter's name", 3, group=6)),
    (False, Block("comment", 17, group=6)),
    (False, Block("heading of further links", 2, heading=True, group=7)),
    (False, Block("further link", 7, 1.0, group=7)),
    (False, Block("legal links", 13, 0.46, group=8)),
]

PARAGRAPHS_AS_BOXES = [
    (False, Block("menu", 6, 1.0, group=1)),
    (False, Block("slogan", 7, group=2)),
    (False, Block("breadcrumbs", 5, 0.8, group=3)),
    (True, Block("title", 5, heading=True, group=4)),
    (True, Block("paragraph", 52, group=5)),
    (True, Block("short paragraph", 14, group=6)),
    (True, Block("long paragraph", 130, 0.03, group=7)),
    (True, Block("paragraph", 36, group=8)),
    (True, Block("paragraph", 28, 0.11, group=9)),
    (True, Block("one sentence", 8, group=10)),
    (True, Block("last paragraph", 57, group=11)),
    (False, Block("copyright line", 8, group=12)),
]

LINK_DIRECTORY = [
    (False, Block("link", 4, 1.0)),
    (False, Block("link with a date", 8, 0.62)),
    (False, Block("link", 25, 1.0)),
    (False, Block("page numbers", 10, 0.9)),
]

BARE_SENTENCE = [(True, Block("the only block", 6))]

BARE_PARAGRAPH = [(True, Block("the only block", 40))]

LABELLED_PAGES = [
    NEWS_ARTICLE,
    BLOG_POST_WITH_COMMENTS,
    MANUAL_PAGE,
    BRIEF_AMONG_TEASERS,
    PLAIN_ESSAY,
    TABLE_LAYOUT,
    PLAIN_NOTE,
    PLAIN_INTERVIEW,
    PARAGRAPHS_AS_BOXES,
    LINK_DIRECTORY,
    BARE_SENTENCE,
    BARE_PARAGRAPH,
]
