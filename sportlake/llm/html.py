"""Main text of web pages by the maximum-scoring subsequence.

A page is a sequence of words and tags.  Words score positive, tags negative,
each tag by how rarely it stands inside the main text of labelled pages; one
linear scan finds the contiguous region with the highest sum.  Elements that
never hold main text (menus, forms, scripts and the like, by tag name or by
class and id) are taken out before the scan.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportlake.llm.words import slices, texts_of

_ITEM = re.compile(r"<!--.*?(?:-->|\Z)|<[/!?]?[a-zA-Z](?:[^>\"']|\"[^\"]*\"|'[^']*')*>|<[/!?]?[a-zA-Z][^>]*>|[^<]+|<", re.S)
_NAME = re.compile(r"</?([a-zA-Z][a-zA-Z0-9-]*)")
_ROLE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements whose content is text to a parser, so that tags inside them are none.
RAW = ("script", "style", "textarea", "title", "noscript", "template", "iframe")
#: Elements without main text.
OUTSIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "dialog", "menu", *RAW}
#: Words in class, id or role that mark an element without main text.
OUTSIDE_ROLES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                 "consent", "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter",
                 "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe"}
#: Words that say where or how an element stands, and may accompany those above: a site-footer, an ad-box.
LAYOUT_WORDS = {"area", "article", "bar", "block", "bottom", "box", "container", "global", "inner", "left", "list", "main",
                "page", "post", "reader", "right", "section", "site", "top", "user", "widget", "wrapper"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}

#: Score of a word, and of a tag that no labelled page has.
WORD, UNKNOWN_TAG = 1.0, -1.0
#: Prefix of the names of tags inside an article, and their score if no labelled page has them.
WITHIN, WITHIN_ARTICLE = "article ", -0.05
#: Scores that stand in where there are no labelled pages.
USUAL_TAGS = {"p": -0.1, "br": -0.1, "b": -0.1, "i": -0.1, "em": -0.1, "strong": -0.1, "h1": -0.1, "h2": -0.1,
              "article": -0.1, "li": -2.0, "a": -1.0, "footer": -6.0, "nav": -6.0}


def _is_outside(name: str, tag: str, in_article: bool) -> bool:
    if name in OUTSIDE or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main", "article"):
        return False
    # Every part of a name must fit: "no-ads" and "share-price" say something else.
    roles = [set(re.findall("[a-z]+", role)) for found in _ROLE.findall(tag) for role in "".join(found).lower().split()]
    return any(role & OUTSIDE_ROLES and role <= OUTSIDE_ROLES | LAYOUT_WORDS for role in roles)


def page_items(html: str) -> list[tuple[str, str]]:
    """``(tag name, "")`` and ``("", text)`` in page order, without the elements that hold no main text.

    Tags inside an article have names of their own, so that its lists and tables need not pay as much as a menu's.

    An element taken out leaves its tag, scripts and the like leave nothing.  An unclosed one ends with the page,
    but a paragraph or list item with the next of its kind.
    """
    items, left, depth, in_article, position = [], "", 0, 0, 0
    while match := _ITEM.match(html, position):
        token, position = match[0], match.end()
        named = _NAME.match(token)
        if not named:
            if not left and not token.startswith("<!"):
                items.append(("", token))
            continue
        name, closing = named[1].lower(), token[1] == "/"
        if left:
            if name == left and not closing and left in ("p", "li"):
                left = ""
            elif name == left:
                depth += -1 if closing else 1
                left = left if depth else ""
                continue
            else:
                continue
        if name in RAW:
            if not closing:
                end = re.compile(rf"</{name}\s*>", re.I).search(html, position)
                position = end.end() if end else len(html)
            continue
        in_article += (name in ("article", "main")) * (-1 if closing else 1)
        if not (closing or name in VOID or token.endswith("/>")) and _is_outside(name, token, in_article > 0):
            left, depth = name, 1
            # Inside an article, what is taken out only ends the block before it.
            name = "br" if in_article > 0 else name
        items.append((WITHIN + name if in_article > 0 else name, ""))
    return items


def best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum; the first and longest of equals."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > best or total == best > 0 and start == region[0]:
            best, region = total, (start, i + 1)
    return region


def main_text(html: str, tags: dict[str, float]) -> str:
    """Blocks of the best region, one a line, with character references decoded and white space made single."""
    items = page_items(html)
    first, last = best_region(
        tags.get(name, WITHIN_ARTICLE if name.startswith(WITHIN) else UNKNOWN_TAG) if name else WORD * len(text.split())
        for name, text in items)
    blocks = [""]
    for name, text in items[first:last]:
        if name and name.removeprefix(WITHIN) not in INLINE:
            blocks.append("")
        else:
            blocks[-1] += unescape(text)
    return "\n".join(line for line in (" ".join(block.split()) for block in blocks) if line)


def learn_tags(labelled: Iterable[tuple[str, str]]) -> dict[str, float]:
    """Scores of tags from pages and their main texts; always negative, the lower the rarer inside the text."""
    inside, outside = Counter(), Counter()
    for html, text in labelled:
        items, known = page_items(html), " ".join(text.split())
        own = [i for i, (_, words) in enumerate(items) if words.split() and " ".join(unescape(words).split()) in known]
        if own:
            for i, (name, _) in enumerate(items):
                (inside if own[0] <= i <= own[-1] else outside)[name] += 1
    if not inside:
        return USUAL_TAGS
    shares = {name: (inside[name] + 0.5) / (inside[name] + outside[name] + 1) for name in {*inside, *outside} - {""}}
    return {name: max(-6.0, 2 * math.log(share)) if share < 0.5 else -0.05 for name, share in shares.items()}


def extract_text(pages: DataFrame, labelled: DataFrame | None = None, most_labelled: int = 300) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``.

    ``labelled(html, text)`` holds pages with known main text; the driver reads
    up to ``most_labelled`` of them, the first by a hash.  Without any, usual
    scores apply.  A null or empty page, or one without words outside menus
    and the like, has the empty text.  Repeated rows keep their rows; other
    columns are ignored.
    """
    known = [] if labelled is None else (
        labelled.where("html is not null and text is not null")
        .orderBy(F.xxhash64("html"), "html").limit(most_labelled).select("html", "text").collect())
    tags = learn_tags((row.html, row.text) for row in known)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html.decode("utf-8", "replace"), tags) for html in texts_of(batch.column("html"))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string")
