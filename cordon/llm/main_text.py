"""Main text of web pages, less the template that a site repeats on its pages.

Every container element of a page is hashed. Spark counts, per host, on how many differently
titled pages each hash occurs, and elements that recur on a good part of them are deleted: menus,
notices and footers, whatever their markup. What a site with few pages does not repeat often
enough is recognised by its element name or class.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cordon.llm.batches import map_rows, map_slices

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|noscript|template|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^>"'])*+|[^>]*)>|<[!?/][^>]*>""", re.S | re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
_ATTRIBUTES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_MAIN = {"article", "main"}
_ASIDE = {"nav", "header", "footer", "aside", "menu", "dialog", "button", "select"}
_CONTAINERS = _MAIN | _ASIDE | {"form", "div", "section", "ul", "ol", "dl", "table", "details", "figure"}
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
              "strong sub sup time tt u var wbr".split())
# Whole names, as classes, ids or roles, of what may consist of articles too but is none of the main text ...
_OTHER_NAMES = set("ad ads advert adverts advertisement sponsored promo comment comments related related-posts "
                   "related-articles".split())
# ... and of what stands round a main text.
_ASIDE_NAMES = _OTHER_NAMES | set(
    "sidebar side-bar cookie cookies cookie-banner cookie-notice consent notice banner menu nav navigation navbar breadcrumb "
    "breadcrumbs newsletter subscribe share social footer site-footer header site-header popup modal complementary "
    "contentinfo search search-form form".split())


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(text.split()).encode()) - 2**63


def read_page(html: str, template: frozenset[int] | set[int] = frozenset()) -> tuple[str, list[int]]:
    """The main text of a page, less elements in ``template``; and the hashes of its container elements.

    The main text stands in ``article`` or ``main`` elements, or, where a page has none, in all
    of it. Elements that hold such an element are never deleted as template, nor for their class, id
    or role or as a form, except comments, advertisements and related articles behind a main text.
    A class, id or role counts as a whole: ``related-work`` is not ``related``.
    """
    pieces: list[tuple[int, int, str]] = []  # where a text stands, which main element it is in, the text
    hashes: list[int] = []
    deleted: list[tuple[int, int]] = []  # ranges of ``pieces`` that belong to the template or stand aside
    open_: list[list] = []  # name, start in html, start in pieces, aside, holds main, aside unless it does
    aside = main = at = 0
    had_main = False

    def close(end: int) -> None:
        nonlocal aside, main, had_main
        name, start, first, is_aside, holds, named = open_.pop()
        aside -= is_aside
        main -= name in _MAIN
        had_main |= name in _MAIN and not aside
        if holds:
            if open_:
                open_[-1][4] = True
            return
        key = _hash(html[start:end])
        hashes.append(key)
        if named or key in template:
            deleted.append((first, len(pieces)))

    for tag in _TAG.finditer(html):
        if tag.start() > at and not aside:
            pieces.append((at, main, html[at:tag.start()]))
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name and name not in _INLINE and not aside:
            pieces.append((at, main, " "))
        if name in _CONTAINERS:
            if not tag["end"]:
                named = {n for m in _ATTRIBUTES.findall(tag["rest"]) for n in m.strip("\"'").lower().split()}
                by_name = name == "form" or (name not in _MAIN and bool(named & _ASIDE_NAMES))
                is_aside = name in _ASIDE or (by_name and had_main and bool(named & _OTHER_NAMES))
                open_.append([name, tag.start(), len(pieces), is_aside, name in _MAIN, by_name])
                aside += is_aside
                main += name in _MAIN
            elif any(o[0] == name for o in open_):
                while open_[-1][0] != name:
                    close(tag.start())
                close(at)
    if at < len(html) and not aside:
        pieces.append((at, main, html[at:]))
    while open_:
        close(len(html))
    for first, last in deleted:
        pieces[first:last] = [(0, 0, "")] * (last - first)
    within = any(inside for _, inside, _ in pieces)
    text = unescape("".join(t for _, inside, t in pieces if inside or not within))
    return " ".join(text.split()), hashes


def main_texts(pages: DataFrame, least_pages: int = 10, least_percent: int = 10) -> DataFrame:
    """(page_id, url, text) per row of ``pages`` (page_id, url, html).

    An element belongs to a site's template if it recurs on ``least_pages`` or more pages of one
    host with different titles, so copies of one page do not make its content a template, and on
    ``least_percent`` of the host's titles, so what a few of many articles share stays. White
    space is turned into single spaces. A null or empty page gives an empty text; pages with a
    null url share no host and lose no template. Repeated rows each get their text.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1))

    def elements(rows: dict[str, list]) -> dict:
        out: dict[str, list] = {"page_id": [], "host": [], "element": [], "title": []}
        for page_id, at, html in zip(rows["page_id"], rows["host"], rows["html"], strict=True):
            found = set(read_page(html)[1])
            title = _TITLE.search(html)
            out["page_id"] += [page_id] * len(found)
            out["host"] += [at] * len(found)
            out["element"] += found
            out["title"] += [_hash(title[1]) if title else 0] * len(found)
        return out

    hosted = pages.select("page_id", F.xxhash64(host).alias("host"), "html").where((host != "") & F.col("html").isNotNull())
    found = map_rows(hosted, "page_id long, host long, element long, title long", elements)
    title = F.regexp_extract("html", r"(?is)<title\b[^>]*>(.*?)</title", 1)
    titles = hosted.select("host", F.xxhash64(title).alias("title")).distinct().groupBy("host").agg(F.count("*").alias("titles"))
    template = (
        found.select("host", "element", "title").distinct().groupBy("host", "element").count()
        .where(F.col("count") >= least_pages).join(titles, "host")
        .where(100 * F.col("count") >= least_percent * F.col("titles")).select("host", "element")
    )
    lost = found.join(template, ["host", "element"]).groupBy(F.col("page_id").alias("_page")).agg(
        F.collect_set("element").alias("_template"))
    marked = pages.select("page_id", "url", "html").join(lost, F.col("page_id") == F.col("_page"), "left").drop("_page")

    def texts(rows: pa.RecordBatch) -> dict:
        pairs = zip(rows["html"].to_pylist(), rows["_template"].to_pylist(), strict=True)
        made = [read_page(html or "", set(template or ()))[0] for html, template in pairs]
        return {"page_id": rows["page_id"], "url": rows["url"], "text": made}

    return map_slices(marked, "page_id long, url string, text string", texts)
