"""The main text of web pages, with page furniture found by comparing neighbours.

Pages of one host share menus, notices and footers, most of all pages whose
URLs lie next to each other. Pages are therefore paired by URL path within
their host, the text lines of both are aligned by their longest common
subsequence, and shared lines are deleted.

Every page is compared in this way. Markup is evidence beside it: lines in menus,
footers, sidebars, forms, adverts or comments always go, and lines of a marked
article stay even if the neighbour quotes them too. Comparison decides for all
other lines, such as a headline above the article.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from operator import eq

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.storage import Workspace
from carelens.llm.url_filter import host_and_path
from carelens.operators.ranking import rank_within_groups

HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "canvas"}
FURNITURE = {"nav", "footer", "aside", "form", "dialog", "button", "select", "textarea", "menu"}
ARTICLE = {"article", "main"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "br", "caption", "center", "dd", "details", "dialog",
          "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
          "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "section",
          "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that may stand in a head; any other start tag ends a head left open.
HEAD_CONTENT = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Start tags that end an element whose end tag was left out.
ENDED_BY = {
    "p": BLOCKS - {"body", "br", "caption", "html", "legend", "option", "summary"},
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
}
#: Words in a class, id or role that mark page furniture.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sharing",
    "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Those that also mark furniture inside an article when a longer name starts with them, as
#: in "share-buttons". Page builders use the others in names of text blocks.
FURNITURE_STARTS = {
    "ad", "ads", "advert", "advertisement", "adverts", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
    "cookies", "disqus", "newsletter", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe",
}
COMMENT_NAMES = {"comment", "comments", "disqus"}
#: What markup says of a line. ``ASIDE`` is furniture by name only: names may tell what a
#: wrapper has beside its article. An article in there is ``SPARE``: it counts if the page
#: has no other, and may else be a teaser.
GONE, ASIDE, SPARE, KEPT, OPEN = "gone", "aside", "spare", "kept", "open"


class PageLines(HTMLParser):
    """Splits a page into text lines, one per block, and notes what markup says of each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, str]] = []
        self.stack: list[tuple[str, str]] = []
        self.text: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        while self.stack and (tag in ENDED_BY.get(self.stack[-1][0], ())
                              or self.stack[-1][0] == "head" and tag not in HEAD_CONTENT):
            self.stack.pop()
        if tag in VOID:
            return
        state = self.stack[-1][1] if self.stack else OPEN
        if state != GONE and (tag in HIDDEN or tag in FURNITURE or tag == "header" and state == OPEN):
            state = GONE
        elif state != GONE and tag not in ("body", "html"):
            names = self.furniture_names(attrs, state in (KEPT, SPARE))
            if not COMMENT_NAMES.isdisjoint(names) or names and state in (KEPT, SPARE):
                state = GONE
            elif tag in ARTICLE and state in (OPEN, ASIDE):
                state = KEPT if state == OPEN or tag == "main" else SPARE
            elif names:
                state = GONE if "hidden" in names else ASIDE
        self.stack.append((tag, state))

    @staticmethod
    def furniture_names(attrs: list[tuple[str, str | None]], in_article: bool) -> set[str]:
        """Words in an element's names that mark furniture, and ``hidden`` if it is."""
        found = set()
        for name, value in attrs:
            if name == "hidden":
                found.add(name)
            if name in ("class", "id", "role"):
                for part in (value or "").lower().split():
                    words = re.split(r"[^a-z]+", part)
                    if in_article:
                        found |= {part} & FURNITURE_NAMES | {words[0]} & FURNITURE_STARTS | {words[-1]} & COMMENT_NAMES
                    # "has-sidebar" names what a wrapper holds, not what it is.
                    elif words[0] not in ("has", "no", "not", "with", "without"):
                        found |= FURNITURE_NAMES.intersection(words)
        return found

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k][0] == tag:
                del self.stack[k:]
                break

    def handle_data(self, data: str) -> None:
        if not self.stack or self.stack[-1][1] not in (GONE, ASIDE):
            self.text.append(data)

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text = []
        if line:
            self.lines.append((line, self.stack[-1][1] if self.stack else OPEN))


def page_lines(html: str | None) -> list[tuple[str, str]]:
    """The visible lines of a page in order, each ``kept`` by markup or ``open``."""
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.lines


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Positions in ``own`` of a longest common subsequence with ``other``."""
    # Equal starts and ends belong to it; only what lies between has to be aligned.
    same = list(map(eq, own, other))
    start = same.index(False) if False in same else len(same)
    most = min(len(own), len(other)) - start
    end = next((k for k in range(most) if own[-1 - k] != other[-1 - k]), most)
    last = len(own) - end
    return {*range(start), *range(last, len(own)),
            *(start + k for k in _aligned(own[start:last], other[start:len(other) - end]))}


def _aligned(own: list[str], other: list[str]) -> set[int]:
    places = defaultdict(list)
    for k, line in enumerate(other):
        places[line].append(k)
    # ends[n]: the earliest place in ``other`` where a common run of n + 1 lines ends.
    ends: list[int] = []
    runs: list[tuple] = []
    for at, line in enumerate(own):
        for place in reversed(places.get(line, ())):
            n = bisect_left(ends, place)
            run = (at, runs[n - 1] if n else None)
            ends[n:n + 1], runs[n:n + 1] = [place], [run]
    found, run = set(), runs[-1] if runs else None
    while run:
        found.add(run[0])
        run = run[1]
    return found


def main_lines(lines: list[tuple[str | int, str]], neighbour: list[tuple[str | int, str]]) -> list[int]:
    """Positions of the main text in ``lines``, whose texts may be given by their hashes.

    Lines that the neighbour shares are deleted, then markup is heard: a marked article
    stays whole. If no line outside it is shared, or none is left, the neighbour has another
    layout or is a copy. It then can't tell text from furniture, so the article is the main
    text, or all lines if none is marked.
    """
    shared = shared_lines([text for text, _ in lines], [text for text, _ in neighbour])
    states = [state for _, state in lines]
    wanted = KEPT if KEPT in states else SPARE
    others = {k for k, state in enumerate(states) if state == OPEN}
    own = others - shared
    if len(own) == len(others) or not own:
        own = set() if wanted in states else others
    return [k for k, state in enumerate(states) if state == wanted or k in own]


def main_text(lines: list[tuple[str, str]], neighbour: list[tuple[str, str]]) -> str:
    """The text of a page's main lines, see ``main_lines``."""
    return " ".join(lines[k][0] for k in main_lines(lines, neighbour))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [page_lines(html.as_py()) for html in batch.column("html")]
        yield (batch.drop_columns(["html"])
                    .append_column("texts", pa.array([[text for text, _ in page] for page in lines], pa.list_(pa.string())))
                    .append_column("states", pa.array([[state for _, state in page] for page in lines],
                                                      pa.list_(pa.string()))))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for group in batch.column("pages").to_pylist():
            lines = [list(zip(page["prints"], page["states"])) for page in group]
            found += [(page["page_id"], page["print"], main_lines(own, lines[k - 1] if k else (lines[1:2] or [[]])[0]))
                      for k, (page, own) in enumerate(zip(group, lines))]
        ids, prints, main = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(prints, pa.int64()),
                                          pa.array(main, pa.list_(pa.int32()))], ["page_id", "print", "main"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (page_id, url, html).

    Pages are numbered by path within their host and paired by number; the last
    of an odd number joins the pair before it. Null and empty pages have empty
    texts; pages without a host are neighbours of each other. Repeated rows count
    as one page.

    Neighbours are compared by hashes of their lines, which are small. Pages are then
    read again, and their texts move once, to meet the positions of their main lines.
    """
    work = Workspace(pages.sparkSession, "page-text")
    host, path = host_and_path("url")
    # With its id, a page's fingerprint tells it from all others.
    rows = pages.select("page_id", "url", F.xxhash64(F.coalesce("url", F.lit("")), "html").alias("print"), "html")
    read = rows.mapInArrow(_read, "page_id long, url string, print long, texts array<string>, states array<string>")
    prints = work.save(read.select("page_id", "print", host.alias("host"), path.alias("path"), "states",
                                   F.transform("texts", lambda text: F.xxhash64(text)).alias("prints")).distinct(), "prints")
    ranked = rank_within_groups(prints.select("page_id", "print", "host", "path"), ["host"],
                                [F.col("path"), F.col("page_id"), F.col("print")], "_rank")
    pair = F.least(F.expr("(_rank - 1) DIV 2"), F.greatest(F.expr("group_rows DIV 2 - 1"), F.lit(0)))
    pairs = ranked.select(F.col("page_id").alias("_page"), F.col("print").alias("_print"), "_rank", pair.alias("_pair"))
    same = [F.col("page_id").eqNullSafe(F.col("_page")), F.col("print") == F.col("_print")]
    groups = (prints.join(pairs, same).groupBy("host", "_pair")
                    .agg(F.sort_array(F.collect_list(F.struct("_rank", "page_id", "print", "prints", "states"))).alias("pages")))
    found = work.save(groups.select("pages").mapInArrow(_compare, "page_id long, print long, main array<int>"), "main")
    found = found.select(F.col("page_id").alias("_page"), F.col("print").alias("_print"), "main")
    # Hash tables of positions spare the texts a sort.
    joined = read.select("page_id", "url", "print", "texts").join(found.hint("shuffle_hash"), same)
    text = F.array_join(F.transform("main", lambda k: F.get("texts", k)), " ")
    return joined.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a folder."""
    return extract_text(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
