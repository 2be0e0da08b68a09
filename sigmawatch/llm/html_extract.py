"""Main text of web pages from flat text blocks.

A page is cut into blocks of text at block-level tags.  Each block is described by its own and
its neighbours' word counts and link densities, by how much the names of the elements around it speak
of boilerplate (a menu, footer, advert, comment list and so on), and by whether it is inside an
article.  A small decision tree, trained on the labelled table below, weighs all of these and says
which blocks belong to the main text.  So a list of links goes inside an article too, and a
paragraph stays in an element whose name merely has "share" in it.

Pages are read in one forward scan, in time proportional to their length.

Defined results: a null or empty page, and one without main text, gives an empty text.
Unclosed tags and comments reach to the end of the page or of the element around them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Where markup starts: a comment, a tag with its name, or a declaration.
OPENING = re.compile(r"<(?:(!--)|(/?)([a-z][a-z0-9:-]*)|[!?/])", re.IGNORECASE)
#: The rest of a tag, whose quoted values may hold its end mark.
QUOTED_REST = re.compile(r"((?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)>")
#: After so many tags with an unclosed quote, the quotes of a page mean nothing any more.
BROKEN_QUOTES = 20
#: Elements whose content is never text.
HIDDEN = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE)
          for tag in "script style noscript template textarea select svg iframe title object button".split()}
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
NAME_PART = re.compile(r"[a-z]+|[A-Z][a-z]*")

#: Tags that end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form frameset "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form head menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disclaimer disqus footer menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())

#: ``marked``: how much the elements around speak of boilerplate, from 0 to 1; ``article``: 1 inside an article.
FEATURES = ("marked", "article", "words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after")
#: Blocks labelled by hand: the features above, then 1 for main text.
LABELLED = (
    # Menus, footers, adverts, notices and comments, long ones and those inside articles too.
    (1, 0, 1, 1.0, 0, 0.0, 1, 1.0, 0), (1, 0, 4, 0.0, 1, 1.0, 60, 0.0, 0), (1, 0, 40, 0.0, 55, 0.0, 0, 0.0, 0), (1, 1, 12, 0.0, 1, 1.0, 9, 0.0, 0),
    (1, 0, 90, 0.0, 80, 0.0, 75, 0.0, 0), (1, 0, 25, 0.4, 30, 0.0, 12, 0.9, 0), (1, 1, 300, 0.0, 200, 0.0, 4, 0.0, 0), (1, 0, 2, 0.0, 120, 0.0, 0, 0.0, 0),
    (0.5, 0, 35, 0.0, 60, 0.0, 20, 0.0, 0), (0.5, 1, 6, 0.0, 70, 0.0, 55, 0.0, 0), (0.5, 0, 120, 0.0, 4, 0.0, 90, 0.0, 0), (0.5, 1, 3, 1.0, 40, 0.0, 2, 1.0, 0),
    # Headings and paragraphs of articles, short ones too, and single links between them.
    (0, 1, 8, 0.0, 10, 0.0, 70, 0.0, 1), (0, 1, 70, 0.0, 8, 0.0, 45, 0.0, 1), (0, 1, 1, 0.0, 60, 0.0, 33, 0.0, 1), (0, 1, 3, 0.0, 9, 0.0, 6, 0.0, 1),
    (0, 1, 25, 0.3, 40, 0.1, 50, 0.0, 1), (0, 1, 5, 1.0, 40, 0.0, 62, 0.0, 1), (0, 1, 400, 0.0, 2, 0.0, 15, 0.0, 1), (0, 1, 2, 0.0, 1, 1.0, 1, 0.0, 1),
    (0, 1, 1, 0.0, 3, 0.0, 7, 0.0, 1), (0, 1, 60, 0.0, 30, 0.0, 20, 0.0, 1), (0, 1, 6, 1.0, 5, 0.0, 4, 0.0, 1), (0, 1, 9, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 1, 4, 0.0, 3, 1.0, 2, 1.0, 1), (0, 1, 9, 1.0, 0, 0.0, 40, 0.0, 1), (0, 1, 30, 0.0, 4, 1.0, 5, 1.0, 1),
    (0, 1, 3, 1.0, 55, 0.0, 60, 0.0, 1), (0, 1, 2, 1.0, 30, 0.0, 45, 0.0, 1), (0, 1, 1, 1.0, 70, 0.0, 8, 0.0, 1),
    # Lists of links inside articles.
    (0, 1, 1, 1.0, 2, 1.0, 1, 1.0, 0), (0, 1, 3, 1.0, 0, 0.0, 2, 1.0, 0), (0, 1, 2, 1.0, 3, 1.0, 65, 0.0, 0), (0, 1, 7, 0.9, 50, 0.0, 6, 1.0, 0),
    (0, 1, 14, 0.8, 9, 1.0, 12, 0.9, 0), (0, 1, 4, 1.0, 5, 0.8, 0, 0.0, 0), (0, 1, 1, 1.0, 80, 0.0, 1, 1.0, 0),
    (0, 1, 9, 1.0, 6, 1.0, 50, 0.0, 0), (0, 1, 5, 1.0, 4, 1.0, 70, 0.0, 0),
    # Elements whose names only touch on boilerplate: their text decides.
    (0.33, 1, 40, 0.0, 30, 0.0, 20, 0.0, 1), (0.33, 0, 60, 0.1, 8, 0.0, 70, 0.0, 1), (0.33, 1, 9, 0.0, 50, 0.0, 45, 0.0, 1), (0.33, 1, 4, 1.0, 3, 1.0, 5, 1.0, 0),
    # Outside articles: paragraphs and the headings next to them.
    (0, 0, 55, 0.0, 7, 0.0, 48, 0.0, 1), (0, 0, 80, 0.1, 62, 0.0, 3, 0.5, 1), (0, 0, 24, 0.0, 66, 0.0, 51, 0.05, 1), (0, 0, 18, 0.1, 35, 0.0, 40, 0.0, 1),
    (0, 0, 35, 0.2, 4, 1.0, 70, 0.0, 1), (0, 0, 7, 0.0, 3, 1.0, 58, 0.0, 1), (0, 0, 6, 0.0, 72, 0.0, 64, 0.0, 1), (0, 0, 45, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 0, 5, 0.0, 30, 0.0, 44, 0.0, 1), (0, 0, 120, 0.05, 6, 0.0, 2, 1.0, 1),
    # Outside articles: link lists, bylines between links, and closing lines.
    (0, 0, 3, 1.0, 2, 1.0, 4, 1.0, 0), (0, 0, 2, 1.0, 0, 0.0, 3, 1.0, 0), (0, 0, 14, 0.9, 8, 1.0, 11, 0.8, 0), (0, 0, 30, 0.8, 25, 0.9, 5, 1.0, 0),
    (0, 0, 5, 0.0, 3, 1.0, 2, 1.0, 0), (0, 0, 8, 0.0, 70, 0.0, 0, 0.0, 0), (0, 0, 4, 0.0, 2, 0.0, 3, 0.0, 0), (0, 0, 6, 0.5, 50, 0.0, 4, 1.0, 0),
    (0, 0, 3, 1.0, 60, 0.0, 2, 1.0, 0), (0, 0, 9, 0.0, 1, 1.0, 6, 0.0, 0), (0, 0, 22, 0.7, 60, 0.0, 9, 1.0, 0),
    # Link lists right before or after long text.
    (0, 0, 3, 1.0, 2, 1.0, 52, 0.0, 0), (0, 0, 12, 0.9, 5, 1.0, 90, 0.0, 0), (0, 0, 50, 0.8, 3, 1.0, 65, 0.0, 0), (0, 0, 44, 0.9, 80, 0.0, 70, 0.0, 0),
    (0, 0, 2, 1.0, 85, 0.0, 60, 0.0, 0), (0, 0, 70, 0.75, 61, 0.0, 5, 1.0, 0),
)


def _impurity(labels: np.ndarray) -> float:
    share = labels.mean() if len(labels) else 0.0
    return len(labels) * share * (1 - share)


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 8):
    """A binary decision tree by least Gini impurity: a label, or (feature, threshold, low side, high side)."""
    if depth == 0 or labels.min() == labels.max():
        return int(2 * labels.sum() > len(labels))
    best = None
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            low = rows[:, f] < cut
            cost = _impurity(labels[low]) + _impurity(labels[~low])
            if best is None or cost < best[0] - 1e-9:
                best = cost, f, cut
    if best is None:
        return int(2 * labels.sum() > len(labels))
    _, f, cut = best
    low = rows[:, f] < cut
    return f, cut, grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


@lru_cache(maxsize=1)
def trained_tree():
    table = np.array(LABELLED, float)
    return grow_tree(table[:, :-1], table[:, -1])


def classify(tree, rows: np.ndarray) -> np.ndarray:
    """Whether each row of features is main text."""
    if isinstance(tree, int):
        return np.full(len(rows), tree == 1)
    feature, cut, low, high = tree
    out, is_low = np.empty(len(rows), bool), rows[:, feature] < cut
    out[is_low], out[~is_low] = classify(low, rows[is_low]), classify(high, rows[~is_low])
    return out


def _marked(attributes: str) -> float:
    """The largest share of boilerplate words in any name that an element's attributes give it."""
    shares = [0.0]
    for _, value in ATTRIBUTE.findall(attributes):
        for name in value.strip("\"'").split():
            parts = [part.lower() for part in NAME_PART.findall(name)]
            shares.append(sum(part in BOILERPLATE_NAMES for part in parts) / max(len(parts), 1))
    return max(shares)


def _region(tag: str, attributes: str, around: tuple[float, int]) -> tuple[float, int]:
    """What the text inside an element is marked as: how much as boilerplate, and whether as an article."""
    marked, article = around
    if tag in BOILERPLATE_TAGS or (tag == "header" and not article):
        marked = 1.0
    elif attributes and tag not in ("html", "body"):
        marked = max(marked, _marked(attributes))
    return marked, int(article or tag in ("article", "main"))


def markup(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """The page's tags, comments and hidden elements in order: start, end, ``/`` if closing, tag name (none for the
    latter two) and attributes."""
    at, broken = 0, 0
    while found := OPENING.search(page, at):
        comment, closing, tag = found.group(1, 2, 3)
        rest = QUOTED_REST.match(page, found.end()) if tag and broken < BROKEN_QUOTES else None
        broken += bool(tag and not rest)
        end = rest.end() if rest else page.find("-->" if comment else ">", found.end()) + (3 if comment else 1)
        at = end if end > found.end() else len(page)
        attributes, tag = page[found.end():at - 1] if tag else "", (tag or "").lower()
        if tag in HIDDEN and not closing:
            over = HIDDEN[tag].search(page, at)
            at, tag = over.end() if over else len(page), ""
        yield found.start(), at, closing or "", tag, attributes


def text_blocks(page: str) -> list[tuple[str, float, int, int, int]]:
    """The page's blocks in order: text, its two marks, words and words inside links."""
    blocks: list[tuple[str, float, int, int, int]] = []
    pieces: list[str] = []
    linked: list[str] = []
    open_elements: list[tuple[str, tuple[float, int]]] = []
    open_tags: Counter[str] = Counter()
    region, in_link, at = (0.0, 0), False, 0

    def close_block() -> None:
        if pieces:
            words = html.unescape("".join(pieces)).split()
            if words:
                blocks.append((" ".join(words), *region, len(words), len(html.unescape(" ".join(linked)).split())))
            pieces.clear()
            linked.clear()

    for start, end, closing, tag, attributes in markup(page):
        if start > at:
            text = page[at:start]
            pieces.append(text)
            if in_link:
                linked.append(text)
        at = end
        if not tag:
            continue
        if tag in BLOCK_TAGS:
            close_block()
            in_link = False
        elif tag == "br":
            pieces.append("\n")
        elif tag == "a":
            in_link = not closing
        if tag in VOID_TAGS:
            continue
        if closing:
            while open_tags[tag]:
                name, _ = open_elements.pop()
                open_tags[name] -= 1
                if name == tag:
                    break
        else:
            if tag == "p" and open_elements and open_elements[-1][0] == "p":
                open_elements.pop()
                open_tags["p"] -= 1
            around = open_elements[-1][1] if open_elements else (0.0, 0)
            inner = _region(tag, attributes, around)
            if inner != around and tag not in BLOCK_TAGS:
                close_block()
            if inner != around or tag in BLOCK_TAGS:
                open_elements.append((tag, inner))
                open_tags[tag] += 1
        now = open_elements[-1][1] if open_elements else (0.0, 0)
        if now != region:
            close_block()
            region = now
    pieces.append(page[at:])
    close_block()
    return blocks


def main_texts(pages: list[str | None]) -> list[str]:
    """The main text of each page, its blocks joined by newlines."""
    blocks = [text_blocks(p or "") for p in pages]
    sizes = [len(b) for b in blocks]
    owner = np.repeat(np.arange(len(pages)), sizes)
    shape = np.array([x[1:] for b in blocks for x in b], float).reshape(-1, 4)
    own = np.stack([shape[:, 2], shape[:, 3] / np.maximum(shape[:, 2], 1)], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = (owner[1:] == owner[:-1])[:, None]
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    keep = iter(classify(trained_tree(), np.hstack([shape[:, :2], own, before, after])).tolist())
    return ["\n".join([x[0] for x in b if next(keep)]) for b in blocks]


def extract(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Per page its id, url, main ``text`` and ``n_chars``, the length of the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = main_texts(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"), F.col(page).alias("html"))
    return rows.mapInArrow(run, f"page_id {rows.schema[0].dataType.simpleString()}, url string, text string, n_chars long")
