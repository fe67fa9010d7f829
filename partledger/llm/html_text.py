"""Extract the main text of web pages, with templates deduced from pages of the same host.

A page is read as tokens: element roles (the path of names and classes from the root) and
pieces of text within a role. Tokens with the same occurrences on all pages of a host form
an equivalence class. A class that spans several pages and holds both an element and its
text belongs to the host's template; the template nests by the roles' paths. What is left
in its slots is the page's own. Of that, the article is kept, without the parts whose
element or class says that they are something else.

Inside an article, whole boxes (such as div and section elements) belong to the template:
those in which every text recurs with the box, and those that are named like comments or
adverts and hold a recurring text, such as a heading. So a paragraph that several articles
share stays, and reader comments go although each is different.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.sources.staging import materialize

#: Different pages on which a text must recur to be part of a template.
TEMPLATE_PAGES = 5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<svg\b(?:"[^"]*"|'[^']*'|[^'">])*(?<=/)>"""
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_CLASS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements that end when another of the same name begins beside them.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
ASIDE_ELEMENTS = frozenset("head nav footer aside button select menu dialog".split())
#: Whole class names and roles; a compound such as has-sidebar or related-work may say anything.
ASIDE_CLASSES = re.compile(
    r"(?<!\S)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|form|menu|nav\w*|"
    r"newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?!\S)", re.IGNORECASE)
#: Elements that carry an article's own prose; other block elements inside an article are boxes.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table caption thead tbody tfoot tr td th figure figcaption hr".split())
#: First parts of the names of boxes that are no part of an article if the template confirms it.
BOX_NAMES = re.compile(
    r"(?<!\S)(?:ads?|advert\w*|banner|comments?|consent|cookies?|disclaimer|newsletter|notices?|popup|promo\w*|"
    r"related(?![-_]works?\b)|share|sharing|social|sponsor\w*|subscribe)(?:[-_]\S*)?(?!\S)", re.IGNORECASE)


class Place(NamedTuple):
    """Where a text stands: its element's role and mark, and 1 in main or 2 in an article.

    In an article, ``box`` numbers the innermost box, ``box_role`` is its role, and ``named`` is
    the outermost box whose name tells that it is something else; 0 stands for none.
    """

    role: int = 0
    aside: int = 0
    article: int = 0
    box: int = 0
    box_role: int = 0
    named: int = 0
    heading: bool = False


def _role(parent: int, name: str, classes: str) -> int:
    return xxhash.xxh64_intdigest(f"{parent}/{name}.{classes}") >> 1


#: Marks of what is set aside: WRAPPED may still hold the page's article, as a form around the whole page does.
WRAPPED, ASIDE = 1, 2


def _aside_mark(name: str, classes: str, inherited: int, article: int) -> int:
    """Mark of an element. An article or main element clears WRAPPED, unless it is part of another article."""
    if name in ASIDE_ELEMENTS:
        return ASIDE
    if name in ("article", "main"):
        return 0 if inherited == WRAPPED and article < 2 else inherited
    told = name == "form" or (name == "header" and not article) or (name not in ("html", "body") and ASIDE_CLASSES.search(classes))
    return max(inherited, WRAPPED if told else 0)


def _enter(place: Place, name: str, attributes: str, number: int) -> Place:
    """The place inside a new element, the ``number``-th character of the page."""
    found = _CLASS.findall(attributes) if "=" in attributes else ()
    classes = " ".join("".join(f[1:]) for f in found)
    telling = " ".join("".join(f[1:]) for f in found if f[0].lower() != "id")
    role = _role(place.role, name, classes)
    article = max(place.article, {"main": 1, "article": 2}.get(name, 0))
    box, box_role, named = place.box, place.box_role, place.named
    if name in ("article", "main") and article > place.article:
        box = box_role = named = 0
    elif article and name not in INLINE and name not in PROSE:
        box, box_role = number, role
        named = named or (number if BOX_NAMES.search(classes) else 0)
    return Place(role, _aside_mark(name, telling, place.aside, place.article), article, box, box_role, named,
                 place.heading or name in ("h1", "h2", "h3", "h4", "h5", "h6"))


def read_page(page: str) -> Iterator[tuple[str | None, bool, Place | None]]:
    """Texts and tags of a page in order: text (None for a tag), whether a new block begins, and the place (None for an end tag)."""
    stack: list[tuple[str, Place]] = [("", Place())]
    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            yield page[at:token.start()], False, stack[-1][1]
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            # A line break parts words, but is no new block.
            yield "\n", False, stack[-1][1]
            continue
        if token["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                del stack[depth:]
            yield None, name not in INLINE, None
            continue
        if name in SELF_ENDING:
            # An open element of the same name ends, unless a container has begun inside it.
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
                if stack[i][0] not in INLINE:
                    break
        place = _enter(stack[-1][1], name, token["rest"], at)
        if name not in VOID:
            stack.append((name, place))
        yield None, name not in INLINE, place
    if at < len(page):
        yield page[at:], False, stack[-1][1]


def _text_token(role: int, text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), role) >> 1


def page_tokens(page: str) -> tuple[int | None, dict[tuple[int, bool, int], int]]:
    """A digest of the page's article (None without one), and how often each token occurs on the page.

    A token is its hash, whether it is an element, and the role of the article's box that a text stands in.
    """
    counts: dict[tuple[int, bool, int], int] = {}
    article = xxhash.xxh64()
    found = False
    for text, _, place in read_page(page):
        if place is None or (text is not None and text.isspace()):
            continue
        if text is None:
            key = (place.role, True, 0)
        else:
            key = (_text_token(place.role, text.strip()), False, place.box_role)
            if place.article and not place.aside:
                found = True
                article.update(text.encode("utf-8", "replace"))
        counts[key] = counts.get(key, 0) + 1
    return article.intdigest() >> 1 if found else None, counts


def _template_boxes(texts: list[tuple[str, Place]], template: frozenset[int]) -> set[int]:
    """Boxes of an article that belong to the template; none if nothing but headings would be left."""
    whole: dict[int, bool] = {}
    boxes = set()
    for text, place in texts:
        if place.box and not text.isspace():
            recurs = _text_token(place.role, text.strip()) in template
            whole[place.box] = whole.get(place.box, True) and recurs
            if recurs and place.named:
                boxes.add(place.named)
    boxes |= {box for box, recurs in whole.items() if recurs}
    left = any(not (text.isspace() or place.heading or place.box in boxes or place.named in boxes) for text, place in texts)
    return boxes if left else set()


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """The article of a page, or without one all text that is not set aside; blocks are lines.

    Texts of the ``template`` are left out; in an article, whole boxes of it are.
    """
    tokens = [(text, block, place) for text, block, place in read_page(page) if text is None or not place.aside]
    boxes = _template_boxes([(text, place) for text, _, place in tokens if text is not None and place.article], template) if template else set()
    articles: list[list[str]] = [[]]
    others: list[list[str]] = [[]]
    for text, block, place in tokens:
        if text is None:
            if block:
                articles.append([])
                others.append([])
        elif place.article:
            if place.box not in boxes and place.named not in boxes:
                articles[-1].append(text)
        elif not template or _text_token(place.role, text.strip()) not in template:
            others[-1].append(text)
    for blocks in (articles, others):
        lines = [" ".join(html.unescape("".join(block)).split()) for block in blocks]
        if any(lines):
            return "\n".join(filter(None, lines))
    return ""


def open_texts(page: str) -> set[int]:
    """Tokens of the texts that the template may take: those in an article's boxes, or without an article all."""
    boxed, others = set(), set()
    article = False
    for text, _, place in read_page(page):
        if text is None or place.aside or text.isspace():
            continue
        if place.article:
            article = article or bool(html.unescape(text).strip())
            if place.box:
                boxed.add(_text_token(place.role, text.strip()))
        else:
            others.add(_text_token(place.role, text.strip()))
    return boxed if article else others


def host_of(url: Column) -> Column:
    """Host of a URL in lower case; empty for a null URL and for one without a host."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1))


def deduce_templates(pages: DataFrame, min_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """The recurring texts of each host, as ``host`` and ``token``, from ``pages`` (host, page, html).

    Occurrence vectors are compared by a sum of hashes over a host's different pages, which
    partial aggregation reduces before anything moves. Pages with the same article, or without
    one the same ``page``, count once: copies of an article are no template. A text in an
    article's box belongs to the template only if the box has the same occurrences. The texts of one class stand on the same pages, so no more
    come together than a page holds.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                found = [page_tokens(page.as_py() or "") for page in part.column("html")]
                row = pa.array([i for i, (_, counts) in enumerate(found) for _ in counts], pa.int64())
                keys = [key for _, counts in found for key in counts]
                content = pa.array([page if article is None else article
                                    for (article, _), page in zip(found, part.column("page").to_pylist(), strict=True)], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("host").take(row), content.take(row), pa.array([k[0] for k in keys], pa.int64()),
                     pa.array([k[1] for k in keys], pa.bool_()), pa.array([k[2] for k in keys], pa.int64()),
                     pa.array([n for _, counts in found for n in counts.values()], pa.int64())],
                    ["host", "page", "token", "element", "box", "n"])

    tokens = pages.select("host", "page", "html").mapInArrow(read, "host string, page long, token long, element boolean, box long, n long")
    vectors = (tokens.distinct().groupBy("host", "token", "element", "box")
               .agg(F.count(F.lit(1)).alias("pages"), F.sum(F.xxhash64("page", "n").cast("decimal(38,0)")).alias("vector"))
               .where(F.col("pages") >= min_pages))
    return (vectors.groupBy("host", "vector")
            .agg(F.collect_set(F.when(F.col("element"), F.col("token"))).alias("elements"),
                 F.collect_list(F.when(~F.col("element"), F.struct("token", "box"))).alias("texts"))
            .where(F.size("elements") > 0).select("host", "elements", F.explode("texts").alias("text"))
            .where((F.col("text.box") == 0) | F.array_contains("elements", F.col("text.box"))).select("host", "text.token"))


def page_templates(pages: DataFrame, min_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``host``, ``page`` and ``template``: the texts that a page may lose and that belong to its host's template."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(open_texts(page.as_py() or "")) for page in batch.column("html")]
            row = pa.array([i for i, tokens in enumerate(found) for _ in tokens], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("host").take(row), batch.column("page").take(row), pa.array([t for tokens in found for t in tokens], pa.int64())],
                ["host", "page", "token"])

    texts = pages.select("host", "page", "html").mapInArrow(read, "host string, page long, token long")
    return (texts.join(deduce_templates(pages, min_pages), ["host", "token"])
            .groupBy("host", "page").agg(F.collect_set("token").alias("template")))


def extract_text(pages: DataFrame, min_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages`` (page_id, url, html).

    Character references are decoded; white space inside a block becomes one space, and blocks
    are joined by line breaks. A null or empty page gives an empty text. Repeated rows each
    give a row; other columns are ignored.
    """
    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"), F.xxhash64("html").alias("page"))
    templates = materialize(page_templates(hosted, min_pages), "page-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", frozenset(template.as_py() or ()))
                     for page, template in zip(batch.column("html"), batch.column("template"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return hosted.join(templates, ["host", "page"], "left").mapInArrow(extract, f"page_id {kind}, url string, text string")
