"""Main text of web pages, with a style tree per site.

The pages of a host are merged into one tree: a node is a path of elements with their
class and id.  A node whose pages all hold the same text, in the same arrangement, is part
of the site's frame; one whose content changes from page to page carries articles.  Both
are measured by entropy, and branches of low importance are cut from every page.

A site of few pages says little about itself.  What HTML names outright therefore counts
whatever the entropy says: ``article`` and ``main`` hold the text, while ``nav``, ``footer``,
``aside`` or a class such as ``sidebar`` or ``comment-list`` have no importance, nor has an
article within them.  Entropy decides about the other branches, but not within an article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.spark_tools import join_checked, saved
from basketry.sources.tables import read_table

#: A branch is cut below this importance, once that many pages of its host have it.
MIN_IMPORTANCE, MIN_PAGES = 0.05, 20
#: How fast the weight of a node's own arrangement grows with the number of arrangements.
DAMPING = 0.9

# Elements that never hold article text.
_FRAME = frozenset("aside dialog footer form head header input label menu nav title".split())
# The same within a line of text, which goes on after them.
_EMBEDDED = frozenset("button canvas embed iframe noscript object script select style svg template textarea".split())
# A class, id or role names such a part if it has one of these words,
_FRAME_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer form header login masthead menu modal nav navbar navigation newsletter notice popup promo "
    "related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# and besides them only words for its place or shape.
_SHAPE_WORDS = frozenset(
    "area article bar block body bottom box button buttons container entry global group icons inner item items links list "
    "panel post posts section site slot thread top unit wrap wrapper".split()
)
# The header of an article holds its title.
_TITLED = frozenset(("article", "entry", "post"))
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
    "td th time tt u var wbr".split()
)
_CELLS = ("td", "th")
# Names of these elements tell about the page or a few words, not about a part of the page.
_UNNAMED = _INLINE - {*_CELLS} | {"html", "body", "article", "main", "h1", "h2", "h3", "h4", "h5", "h6"}
# A new element of the first kind ends an open one of the second.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}, "td": {"td", "th"}, "th": {"td", "th"}}
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


#: Elements nested deeper belong to the branch of the last one above.
DEEPEST = 100

# A form can wrap a whole page, so an article within it counts; what is within other frame parts does not.
_LOOSE, _FIRM = 1, 2


def _names_frame(name: str, in_article: bool) -> bool:
    """Whether a class, id or role names a part without article text."""
    words = {w.lower() for w in _WORDS.findall(name)}
    if "header" in words and (in_article or words & _TITLED):
        words -= {"header"}
    return bool(words & _FRAME_WORDS) and words <= _FRAME_WORDS | _SHAPE_WORDS


class _Element(NamedTuple):
    """An open element: its branch, how surely it is frame, and whether its text is left out of the line around it."""

    tag: str
    path: str
    frame: int
    article: bool
    children: list[str]
    hidden: bool


_NOWHERE = _Element("", "", 0, False, [], False)


class _Page(HTMLParser):
    """Collects text blocks (path, frame, in article, text) and arrangements (path, children)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.blocks: list[tuple[str, int, bool, str]] = []
        self.arrangements: list[tuple[str, str]] = []
        self.text: list[str] = []
        self.blank = True  # whether the block has had white space alone so far
        self.place = _NOWHERE

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.place.path, self.place.frame, self.place.article, text))
        self.text, self.blank = [], True

    def _close(self, depth: int) -> None:
        for tag, path, frame, _, children, hidden in reversed(self.open[depth:]):
            if hidden:
                continue
            if tag not in _INLINE:
                self._end_block()
                self.arrangements.append((path, " ".join(children)))
            elif frame and tag in _CELLS:
                self._end_block()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        above = self.open[-1] if self.open else _NOWHERE
        if above.hidden or tag in _EMBEDDED:
            if tag not in _VOID:
                self.open.append(above._replace(tag=tag, hidden=True))
            return
        if tag == "br" or tag in _CELLS:
            self.text.append(" ")
        if tag in _CELLS:
            for depth in range(len(self.open) - 1, -1, -1):
                name = self.open[depth].tag
                if name in _CELLS:
                    self._close(depth)
                if name in _CELLS or name not in _INLINE:
                    break
        if tag not in _INLINE and tag != "br":
            self._end_block()
            ends = _ENDS.get(tag, ()) or ("p",)
            for depth in range(len(self.open) - 1, -1, -1):
                name = self.open[depth].tag
                if name in ends:
                    self._close(depth)
                    break
                if name not in _INLINE and name != "p":
                    break
        above = self.open[-1] if self.open else _NOWHERE
        if tag not in _INLINE:
            above.children.append(tag)
        if tag in _VOID:
            return
        names = [name for k, v in attrs if v and k in ("class", "id", "role") for name in v.split()] if attrs else []
        main = tag == "main" or bool(names) and ("role", "main") in attrs
        framed = 0
        if tag in _FRAME and not (tag == "header" and above.article):
            framed = _LOOSE if tag == "form" else _FIRM
        elif names and tag not in _UNNAMED and not main and any(_names_frame(name, above.article) for name in names):
            framed = _FIRM
        path, frame, article = above.path, max(above.frame, framed), above.article
        if tag not in _INLINE and len(self.open) < DEEPEST:
            words = sorted({w.lower() for name in names for w in _WORDS.findall(name)})
            path = ".".join((f"{path}/{tag}", *words))
        if not article and (main or tag == "article" and frame < _FIRM):
            frame, article = 0, True
        if framed and tag in _CELLS:
            self._end_block()  # the row's other cells are read without it
        self.open.append(_Element(tag, path, frame, article, [] if tag not in _INLINE else above.children, False))

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)
        if tag in _EMBEDDED and self.open and self.open[-1].tag == tag:
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag == tag:
                self._close(depth)
                return
            if tag in _INLINE and self.open[depth].tag not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        above = self.open[-1] if self.open else _NOWHERE
        if above.hidden:
            return
        if self.blank:
            self.place = above
            self.blank = not data.strip()
        self.text.append(data)


def parse_page(html: str | None) -> _Page:
    """Blocks and arrangements of one page; none for null or empty html."""
    page = _Page()
    if html:
        page.feed(html)
        page.close()
        page._close(0)
        page._end_block()
    return page


def _host(url: str) -> F.Column:
    """Host of an address, lower-cased; the empty string where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def site_tree(pages: DataFrame) -> DataFrame:
    """The merged tree of every host: host, path, pages, importance.

    ``pages`` has url and html.  The importance of a node's content is the entropy of its texts
    over the ``m`` pages, in logarithms of base ``m``: 0 if all pages share one text, 1 if each
    has its own.  Branches average what they hold.  The importance of a node's presentation is
    the entropy of its arrangements of children, and weighs more, the more of them there are.
    Pages of a host that differ in their frames at most count as one.
    """

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for host, html in zip(frame["host"], frame["html"]):
                page = parse_page(html)
                same = xxhash.xxh3_64_intdigest("\n".join(f"{b[0]} {b[3]}" for b in page.blocks if not b[1])) >> 1
                rows += [(host, path, True, h, same) for path, h in {(b[0], xxhash.xxh3_64_intdigest(b[3]) >> 1) for b in page.blocks}]
                rows += [(host, path, False, h, same) for path, h in {(p, xxhash.xxh3_64_intdigest(c) >> 1) for p, c in page.arrangements}]
            yield pd.DataFrame(rows, columns=["host", "path", "content", "feature", "page"])

    fields = "host string, path string, content boolean, feature bigint, page bigint"
    rows = pages.select(_host("url").alias("host"), "html").mapInPandas(features, fields)
    shared = rows.groupBy("host", "path", "content", "feature").agg(F.count_distinct("page").alias("d"))
    nodes = saved(
        shared.groupBy("host", "path", "content").agg(
            F.sum("d").alias("m"), F.count(F.lit(1)).alias("kinds"), F.sum(F.col("d") * F.log("d")).alias("weighted")
        )
    )
    # Each node's texts also count for all branches above it.
    steps = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(2), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    spread = F.when(F.col("m") > 1, 1 - F.col("weighted") / F.col("m") / F.log("m")).otherwise(1.0)
    texts = nodes.where("content and path <> ''").select("host", F.explode(above).alias("path"), "m", spread.alias("spread"))
    texts = texts.groupBy("host", "path").agg((F.sum(F.col("spread") * F.col("m")) / F.sum("m")).alias("content_importance"))
    shapes = nodes.where("not content").select("host", "path", F.col("m").alias("pages"), spread.alias("spread"), "kinds")
    weight = F.pow(F.lit(DAMPING), F.col("kinds") - 1)
    importance = (1 - weight) * F.col("spread") + weight * F.coalesce("content_importance", F.lit(0.0))
    return shapes.join(texts, ["host", "path"], "left").select("host", "path", "pages", importance.alias("importance"))


def _main_text(html: str | None, cut: frozenset[str]) -> str:
    blocks = parse_page(html).blocks
    inside = any(article and not frame for _, frame, article, _ in blocks)
    repeated = lambda path: any(path == c or path.startswith(c + "/") for c in cut)
    return "\n".join(text for path, frame, article, text in blocks if not frame and (article if inside else not repeated(path)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    Blocks keep their order, one to a line, with white space turned into single spaces.
    Null or empty html and pages without an article have an empty text.  Pages without a
    host form one site.
    """
    low = site_tree(pages).where((F.col("pages") >= MIN_PAGES) & (F.col("importance") < MIN_IMPORTANCE))
    # Seen on many pages, these branches are the site's templates: a short list per host.
    cuts = saved(low.groupBy("host").agg(F.sort_array(F.collect_set("path")).alias("cut")))
    rows = join_checked(pages.select("page_id", "url", "html", _host("url").alias("host")), cuts, "host", "left", rows=20_000)

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [_main_text(h, frozenset() if c is None else frozenset(c)) for h, c in zip(frame["html"], frame["cut"])]
            yield frame[["page_id", "url"]].assign(text=texts)

    texts = rows.select("page_id", "url", "html", "cut").mapInPandas(extract, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def run_main_text(spark, folder: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))
