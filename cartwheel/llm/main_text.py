"""Extract the main text of web pages.

A page is read as a flat row of text blocks. Each block is described by its
number of words and its link density, by those of the blocks before and
after it, and by what the elements around it and their names say. A decision tree, grown from
the small labelled table below, tells main text from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.word_arrays import slices

#: Elements that start a new block of text.
BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split())
#: Elements whose content is no text of the page.
SILENT_TAGS = "script|style|noscript|template|svg|iframe|textarea|select|title|object|canvas"
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are never the article.
OTHER_TAGS = frozenset("nav aside footer button menu dialog".split())
ARTICLE_TAGS = frozenset(["article", "main"])
#: Whole class, id or role names of what is put beside or into an article: adverts, notices, comments, forms.
REMARK_NAMES = frozenset("""ad ads advert adverts advertisement advertisements comment comments comment-list comments-area consent
    cookie cookies cookie-banner cookie-consent cookie-notice disclaimer disqus disqus-thread gdpr newsletter notice notices
    popup promo promos replies reply respond share share-buttons sharing signup social social-links social-share sponsor
    sponsored subscribe""".split())
#: Names of the page's layout that speak against an article; "no-sidebar" or "related-work" are other names.
OTHER_NAMES = frozenset("""banner banners breadcrumb breadcrumbs complementary contentinfo footer header main-menu masthead menu
    modal nav nav-menu navbar navigation pagination related related-articles related-posts sidebar site-footer site-header
    site-nav toolbar widget widgets""".split())
ARTICLE_NAMES = frozenset("""article article-body article-content content entry entry-content main main-content post
    post-body post-content story story-body""".split())

#: What elements and layout names say, from "not the article" to "the article". Names only hint: words and links decide.
OTHER, NAMED_OTHER, UNMARKED, NAMED_ARTICLE, ARTICLE = (-1, 0), (0, -1), (0, 0), (0, 1), (1, 0)

#: Labelled blocks: words before, here and after; link density before, here and after; what elements and layout names say;
#: is it in a remark (advert, notice, comment)?; main text?
LABELLED_BLOCKS = np.array([
    # paragraphs, headings and short lines of articles
    (0, 8, 60, 0, 0, 0, *ARTICLE, 0, 1), (8, 60, 45, 0, 0, 0, *ARTICLE, 0, 1), (60, 2, 45, 0, 0, 0, *ARTICLE, 0, 1),
    (45, 30, 4, 0, 0, 1, *ARTICLE, 0, 1), (1, 9, 80, 1, 0, 0, *ARTICLE, 0, 1), (40, 1, 0, 0, 0, 0, *ARTICLE, 0, 1),
    (12, 3, 5, 0, 1, 0, *ARTICLE, 0, 1), (70, 25, 10, 0.1, 0.3, 0, *ARTICLE, 0, 1), (5, 6, 5, 0, 0.5, 0, *ARTICLE, 0, 1),
    (2, 120, 3, 1, 0.05, 1, *ARTICLE, 0, 1), (6, 5, 7, 1, 1, 1, *ARTICLE, 0, 0), (0, 1, 1, 0, 0, 0, *ARTICLE, 0, 1),
    (1, 3, 12, 1, 0, 0, *ARTICLE, 0, 1), (12, 1, 2, 0, 0, 0, *ARTICLE, 0, 1), (3, 3, 3, 0, 0, 0, *ARTICLE, 0, 1),
    (2, 4, 3, 1, 0, 1, *ARTICLE, 0, 1), (4, 5, 0, 0, 0, 0, *ARTICLE, 0, 1), (2, 3, 2, 1, 1, 1, *ARTICLE, 0, 0),
    (60, 4, 2, 0, 0.9, 1, *ARTICLE, 0, 1), (3, 25, 4, 1, 0.8, 1, *ARTICLE, 0, 1), (0, 2, 2, 0, 1, 1, *ARTICLE, 0, 1),
    (2, 2, 40, 1, 1, 0, *ARTICLE, 0, 1), (40, 12, 30, 0, 0.7, 0, *ARTICLE, 0, 1), (1, 15, 1, 1, 0.6, 1, *ARTICLE, 0, 1),
    (1, 2, 1, 1, 1, 1, *ARTICLE, 0, 0), (12, 9, 14, 1, 1, 1, *ARTICLE, 0, 0),  # but not lists of links
    # menus, sidebars, footers: long or short, with links or without
    (0, 1, 1, 0, 1, 1, *OTHER, 0, 0), (1, 1, 9, 1, 1, 0, *OTHER, 0, 0), (3, 12, 8, 1, 0, 0, *OTHER, 0, 0),
    (50, 40, 35, 0, 0, 0, *OTHER, 0, 0), (80, 10, 0, 0, 0, 0, *OTHER, 0, 0), (20, 90, 60, 0, 0, 0, *OTHER, 0, 0),
    (4, 6, 70, 0, 0.2, 0, *OTHER, 0, 0), (60, 3, 4, 0, 0, 1, *OTHER, 0, 0), (30, 25, 20, 0, 0.1, 0, *OTHER, 0, 0),
    (1, 200, 1, 1, 0, 1, *OTHER, 0, 0), (9, 2, 9, 0, 0, 0, *OTHER, 0, 0), (0, 15, 0, 0, 0, 0, *OTHER, 0, 0),
    (60, 70, 55, 0, 0, 0, *OTHER, 0, 0), (50, 45, 60, 0, 0.05, 0, *OTHER, 0, 0), (5, 60, 70, 0, 0, 0, *OTHER, 0, 0),
    (70, 65, 4, 0, 0, 0, *OTHER, 0, 0), (0, 40, 35, 0, 0, 0, *OTHER, 0, 0), (40, 35, 50, 0, 0.05, 0, *OTHER, 0, 0),
    (35, 5, 40, 0, 0, 0, *OTHER, 0, 0), (6, 60, 2, 0, 0.1, 1, *OTHER, 0, 0), (50, 18, 3, 0, 0, 1, *OTHER, 0, 0),
    (25, 14, 30, 0, 0, 0, *OTHER, 0, 0), (2, 22, 2, 1, 0, 1, *OTHER, 0, 0), (3, 7, 55, 1, 0, 0, *OTHER, 0, 0),
    # names that speak against an article: short texts go, long ones stay
    (0, 1, 1, 0, 1, 1, *NAMED_OTHER, 0, 0), (3, 12, 8, 1, 0, 0, *NAMED_OTHER, 0, 0), (60, 3, 4, 0, 0, 1, *NAMED_OTHER, 0, 0),
    (9, 2, 9, 0, 0, 0, *NAMED_OTHER, 0, 0), (0, 15, 0, 0, 0, 0, *NAMED_OTHER, 0, 0), (1, 25, 9, 1, 0, 0, *NAMED_OTHER, 0, 0),
    (45, 20, 40, 0, 0, 0, *NAMED_OTHER, 0, 0), (1, 30, 1, 1, 0, 1, *NAMED_OTHER, 0, 0),
    (40, 60, 50, 0, 0.7, 0, *NAMED_OTHER, 0, 0), (60, 70, 55, 0, 0, 0, *NAMED_OTHER, 0, 1),
    (50, 45, 60, 0, 0.05, 0, *NAMED_OTHER, 0, 1), (5, 60, 70, 0, 0, 0, *NAMED_OTHER, 0, 1), (70, 65, 4, 0, 0, 0, *NAMED_OTHER, 0, 1),
    (3, 12, 70, 1, 0, 0, *NAMED_OTHER, 0, 0), (60, 10, 70, 0, 0, 0, *NAMED_OTHER, 0, 0), (60, 25, 60, 0, 0, 0, *NAMED_OTHER, 0, 0),
    (0, 2, 90, 0, 0, 0, *NAMED_OTHER, 0, 0), (80, 30, 90, 0, 0, 0, *NAMED_OTHER, 0, 0), (60, 65, 60, 0, 0.8, 0, *NAMED_OTHER, 0, 0),
    # names that speak for an article: link lists go, short lines stay
    (0, 8, 60, 0, 0, 0, *NAMED_ARTICLE, 0, 1), (8, 60, 45, 0, 0, 0, *NAMED_ARTICLE, 0, 1), (60, 2, 45, 0, 0, 0, *NAMED_ARTICLE, 0, 1),
    (45, 30, 4, 0, 0, 1, *NAMED_ARTICLE, 0, 1), (3, 3, 3, 0, 0, 0, *NAMED_ARTICLE, 0, 1), (4, 5, 0, 0, 0, 0, *NAMED_ARTICLE, 0, 1),
    (40, 12, 30, 0, 0.5, 0, *NAMED_ARTICLE, 0, 1), (2, 4, 3, 1, 0, 1, *NAMED_ARTICLE, 0, 1), (2, 3, 2, 1, 1, 1, *NAMED_ARTICLE, 0, 0),
    (40, 2, 2, 0, 1, 1, *NAMED_ARTICLE, 0, 0), (3, 25, 4, 1, 0.8, 1, *NAMED_ARTICLE, 0, 0), (0, 2, 2, 0, 1, 1, *NAMED_ARTICLE, 0, 0),
    (2, 2, 40, 1, 1, 0, *NAMED_ARTICLE, 0, 0),
    # pages that mark neither: running text against link lists and scraps
    (0, 40, 35, 0, 0, 0, *UNMARKED, 0, 1), (40, 35, 50, 0, 0.05, 0, *UNMARKED, 0, 1), (35, 5, 40, 0, 0, 0, *UNMARKED, 0, 1), (6, 60, 2, 0, 0.1, 1, *UNMARKED, 0, 1),
    (3, 7, 55, 1, 0, 0, *UNMARKED, 0, 1), (50, 18, 3, 0, 0, 1, *UNMARKED, 0, 1), (25, 14, 30, 0, 0, 0, *UNMARKED, 0, 1), (2, 22, 2, 1, 0, 1, *UNMARKED, 0, 1),
    (0, 2, 2, 0, 1, 1, *UNMARKED, 0, 0), (2, 3, 2, 1, 1, 1, *UNMARKED, 0, 0), (2, 2, 40, 1, 1, 0, *UNMARKED, 0, 0), (60, 4, 2, 0, 0.9, 1, *UNMARKED, 0, 0),
    (3, 25, 4, 1, 0.8, 1, *UNMARKED, 0, 0), (2, 4, 3, 1, 0, 1, *UNMARKED, 0, 0), (4, 5, 0, 0, 0, 0, *UNMARKED, 0, 0), (3, 3, 3, 0, 0, 0, *UNMARKED, 0, 0),
    (40, 12, 30, 0, 0.7, 0, *UNMARKED, 0, 0), (1, 15, 1, 1, 0.6, 1, *UNMARKED, 0, 0),
    (2, 2, 80, 1, 1, 0, *UNMARKED, 0, 0), (70, 4, 80, 0, 1, 0, *UNMARKED, 0, 0), (2, 30, 0, 1, 0, 0, *UNMARKED, 0, 1), (40, 20, 0, 0, 0, 0, *UNMARKED, 0, 1),
    (0, 18, 30, 0, 0, 0, *UNMARKED, 0, 1), (60, 25, 60, 0, 0, 0, *UNMARKED, 0, 1), (80, 30, 90, 0, 0, 0, *UNMARKED, 0, 1), (1, 30, 1, 1, 0, 1, *UNMARKED, 0, 1),
    (0, 1, 40, 0, 0, 0, *UNMARKED, 0, 0), (0, 2, 60, 0, 0, 0, *UNMARKED, 0, 0),  # the site's name
    # remarks are never main text, inside an article or elsewhere
    *((before, here, after, 0, density, 0, *around, 1, 0) for around in (ARTICLE, NAMED_ARTICLE, UNMARKED, NAMED_OTHER)
      for before, here, after in ((60, 3, 60), (70, 30, 80), (60, 70, 55), (0, 200, 9)) for density in (0, 0.2)),
], dtype=float)


@dataclass
class Tree:
    """A decision tree over rows of numbers; leaves hold the share of main text."""

    share: float
    column: int = 0
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None:
            return np.full(len(rows), self.share > 0.5)
        low = rows[:, self.column] <= self.limit
        result = np.empty(len(rows), dtype=bool)
        result[low], result[~low] = self.low.predict(rows[low]), self.high.predict(rows[~low])
        return result


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 12) -> Tree:
    """Split where the Gini impurity falls most; ties go to the first column and limit."""
    share = labels.mean()
    impurity = lambda part: len(part) * part.mean() * (1 - part.mean())
    best = (impurity(labels) - 1e-9, None, None)
    for column in range(rows.shape[1]) if depth else ():
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            best = min(best, (impurity(labels[low]) + impurity(labels[~low]), column, limit), key=lambda x: x[0])
    if best[1] is None:
        return Tree(share)
    low = rows[:, best[1]] <= best[2]
    return Tree(share, best[1], best[2], grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1))


_MARKUP = re.compile(
    rf"<!--.*?(?:-->|$)|<({SILENT_TAGS})\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def text_blocks(html: str) -> list[tuple[str, int, int, tuple[int, int, int]]]:
    """The page's blocks in order: text, words, words in links and what the markup around it says."""
    blocks: list[tuple[str, int, int, tuple[int, int, int]]] = []
    texts: list[str] = []
    open_elements: list[tuple[str, tuple[int, int, int]]] = []  # block elements around this place, with what they say
    nothing = (*UNMARKED, 0)
    kind, in_link, linked = nothing, False, 0

    def close_block() -> None:
        nonlocal linked
        words = "".join(texts).split()
        if words:
            blocks.append((" ".join(words), len(words), min(linked, len(words)), kind))
        texts.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            piece = unescape(piece) if "&" in piece else piece
            texts.append(piece)
            linked += len(piece.split()) if in_link else 0

    at = 0
    for markup in _MARKUP.finditer(html):
        add(html[at:markup.start()])
        at = markup.end()
        tag = (markup[3] or "").lower()
        if tag == "a":
            in_link = not markup[2]
        elif tag == "br":
            texts.append(" ")
        elif tag in BLOCK_TAGS or tag == "button":
            close_block()
            names = [name for name, _ in open_elements]
            if markup[2]:
                if tag in names:
                    del open_elements[len(names) - 1 - names[::-1].index(tag):]
            elif tag not in VOID_TAGS:
                if names and names[-1] == "p":  # a paragraph ends where the next block starts
                    open_elements.pop()
                around = open_elements[-1][1] if open_elements else nothing
                open_elements.append((tag, _kind(tag, markup[4], around)))
            kind = open_elements[-1][1] if open_elements else nothing
    add(html[at:])
    close_block()
    return blocks


def _kind(tag: str, attributes: str, around: tuple[int, int, int]) -> tuple[int, int, int]:
    """What an element says about its text, from its tag, its names and the elements around it."""
    names = {name for found in _NAMES.findall(attributes) for name in "".join(found).lower().replace("_", "-").split()} if attributes else ()
    in_favour = not ARTICLE_NAMES.isdisjoint(names)
    remark = around[2] if tag != "main" else 0
    if tag in ("body", "html"):
        return around
    if not REMARK_NAMES.isdisjoint(names) and not in_favour:
        remark = 1
    return *_place(tag, not OTHER_NAMES.isdisjoint(names), in_favour, around[:2]), remark


def _place(tag: str, against: bool, in_favour: bool, around: tuple[int, int]) -> tuple[int, int]:
    if tag in ARTICLE_TAGS:  # starts afresh, whatever is around it
        if against and not in_favour:
            return NAMED_OTHER
        return NAMED_ARTICLE if around == OTHER and tag == "article" else ARTICLE  # asides hold teasers as articles
    if around == OTHER or tag in OTHER_TAGS:
        return OTHER
    if against != in_favour:
        if against:
            return NAMED_OTHER
        return UNMARKED if around == NAMED_OTHER else max(around, NAMED_ARTICLE)
    if tag == "form" or (tag == "header" and around <= UNMARKED):
        return NAMED_OTHER  # some pages are one form, so its words and links decide
    return around


def _describe(pages: list[list[tuple[str, int, int, tuple[int, int, int]]]]) -> np.ndarray:
    """The columns of ``LABELLED_BLOCKS`` for the blocks of all pages; no block is a neighbour across pages."""
    rows = []
    for blocks in pages:
        own = [(words, linked / words) for _, words, linked, _ in blocks]
        for (w0, d0), (w1, d1), (w2, d2), block in zip([(0, 0.0), *own], own, [*own[1:], (0, 0.0)], blocks):
            rows.append((w0, w1, w2, d0, d1, d2, *block[3]))
    return np.array(rows, dtype=float).reshape(-1, LABELLED_BLOCKS.shape[1] - 1)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks of main text stand in page order, one per line, with character
    references decoded and white space reduced to single spaces. A page
    without main text, an empty or a NULL page gives empty text. Broken
    markup is read as far as it goes. Repeated rows give repeated results.
    """
    tree = grow_tree(LABELLED_BLOCKS[:, :-1], LABELLED_BLOCKS[:, -1])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "html")):
            blocks = [text_blocks(html or "") for html in batch.column("html").to_pylist()]
            main = iter(tree.predict(_describe(blocks)))
            texts = ["\n".join([block[0] for block in page if next(main)]) for page in blocks]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {id_type}, url string, text string, n_chars bigint")
