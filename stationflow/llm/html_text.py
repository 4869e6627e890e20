"""The main text of web pages, with templates deduced from the pages of each host.

A page is read as blocks of text, each with the path of elements around it. Pages made from
one template repeat its tokens, here a path or a path with its text: tokens that occur
equally often on every page of a host form an equivalence class. A class is recognized by a
sum of hashes of its occurrences, so the occurrence vectors themselves are never gathered.
Classes that run through most pages of a host and hold elements as well as texts are its
template. What stands in the remaining slots is the content, unless its elements say that it
is navigation, an advert or the like.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.joins import checked_broadcast
from stationflow.sources.tables import read_table

# Comments, declarations, elements whose content is not text (also unclosed), and the start of tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)", re.S | re.I)
TAG_MARKS = re.compile(r"""[>"']""")
BLOCKS = frozenset(
    "address article aside blockquote body button caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 head header hr html legend li main nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CLOSED_BY_NEXT = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
                  "th": {"td", "th", "tr"}, "option": {"option"}}
ASIDE = frozenset("aside button dialog footer form head header menu nav select".split())
MAIN = frozenset(("article", "main"))
# Words in class, id or role attributes that mark what is not the article.
ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|nav|navbar|navigation|"
    r"newsletter|notices?|popup|promo|promoted|related|replies|respond|share|sharing|sidebar|social|sponsored|subscribe|widget)(?=$|[\s_-])", re.I)
# Of these, words for what can itself be made of articles.
OTHER_ARTICLES = re.compile(r"ad|comment|disqus|promo|related|repl|respond|sponsored", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPACES = re.compile(r"\s+")


@dataclass(slots=True, eq=False)
class Element:
    """An open element; what holds for all around it is carried along, so no block looks at the whole stack."""

    name: str
    parent: Element | None
    path: int  # a hash of the names from the root
    inside: bool  # whether it is or stands in an article or main element
    aside_tag: bool
    aside_names: list[str]
    block: Element | None  # the nearest element, itself included, that ends a text
    holds: set[str] = field(default_factory=set)
    aside: bool = False

    @property
    def named_aside(self) -> bool:
        """Whether its class, id or role marks an aside, as far as is known from what it holds."""
        return bool(self.aside_names) and self.name not in ("html", "body") and "main" not in self.holds


def _tag_end(page: str, at: int, unpaired: set[str]) -> int:
    """Where the attributes of a tag end; ``unpaired`` collects quotes that no later one closes."""
    while mark := TAG_MARKS.search(page, at):
        if mark[0] == ">":
            return mark.start()
        close = -1 if mark[0] in unpaired else page.find(mark[0], mark.end())
        if close < 0:
            unpaired.add(mark[0])
        at = max(close + 1, mark.end())
    return len(page)


def page_blocks(page: str | None) -> list[tuple[int, str, bool, bool]]:
    """``(path, text, in an article, aside)`` of each block of text, in page order.

    ``path`` is a hash of the elements around the text. Line breaks and inline elements don't
    end a block. Unclosed and wrongly nested elements are closed as browsers do, roughly; a
    page cut short ends where it is cut. Class names often tell of a layout, such as
    ``has-sidebar``, so they don't count on the whole page, around a main element, or around
    articles where no other article stands free. Takes time in proportion to the page.
    """
    root = Element("", None, 0, False, False, [], None)
    top, elements, blocks, parts, at, free = root, [root], [], [], 0, False
    n_open: dict[str, int] = {}  # open elements by name
    hiding = 0  # open elements that mark an aside

    def finish() -> None:
        text = SPACES.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            blocks.append((text, top))

    def close(last: Element) -> None:
        """Close all open elements up to ``last``."""
        nonlocal top, hiding
        if top.block is not last.parent.block:
            finish()
        while True:
            closed, top = top, top.parent
            n_open[closed.name] -= 1
            hiding -= closed.aside_tag or closed.named_aside
            if closed is last:
                return

    page, unpaired = page or "", set()
    while tag := MARKUP.search(page, at):
        parts.append(page[at:tag.start()])
        at, name = tag.end(), (tag[3] or "").lower()
        if not name:
            continue
        end = _tag_end(page, at, unpaired)
        attributes, at = page[at:end], end + 1
        if tag[2]:
            if n_open.get(name):
                last = top
                while last.name != name:
                    last = last.parent
                close(last)
            continue
        if name == "br":
            parts.append(" ")
        if name in BLOCKS:
            finish()
            if top.block and name in CLOSED_BY_NEXT.get(top.block.name, ()):
                close(top.block)
        if name in VOID or attributes.rstrip().endswith("/"):
            continue
        named = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if "=" in attributes else ""
        words = [w for w in ASIDE_NAME.findall(named) if not (top.inside and w.lower() == "header")]
        top = Element(name, top, xxhash.xxh64_intdigest(name, top.path), top.inside or name in MAIN,
                      name in ASIDE and not (name == "header" and top.inside), words, top.block)
        if name in BLOCKS:
            top.block = top
        elements.append(top)
        n_open[name] = n_open.get(name, 0) + 1
        hiding += top.aside_tag or top.named_aside
        if name in MAIN:
            around = top
            while around is not root and name not in around.holds:  # further out it is known already
                hiding -= around.aside_tag or around.named_aside
                around.holds.add(name)
                hiding += around.aside_tag or around.named_aside
                around = around.parent
            free |= name == "article" and not hiding
    parts.append(page[at:])
    finish()

    for e in elements[1:]:
        by_name = e.named_aside and (free or "article" not in e.holds or any(OTHER_ARTICLES.match(w) for w in e.aside_names))
        e.aside = e.parent.aside or e.aside_tag or by_name
    return [(e.path - (1 << 63), text, e.inside, e.aside) for text, e in blocks]


def blocks_of(page: Column) -> Column:
    """The blocks of an HTML column that aren't marked as aside.

    Where a page has an article, only the blocks within one.
    """
    @F.pandas_udf("array<struct<path:long,text:string,main:boolean>>")
    def parse(pages: pd.Series) -> pd.Series:
        out = []
        for one in pages:
            blocks = [b for b in page_blocks(one) if not b[3]]
            inside = any(b[2] for b in blocks)
            out.append([{"path": p, "text": t, "main": main} for p, t, main, _ in blocks if main or not inside])
        return pd.Series(out)

    return parse(page)


def template_tokens(blocks: DataFrame, least_pages: int = 3, least_share: float = 0.5) -> DataFrame:
    """``host`` and the hashed ``template`` texts, from ``host``, ``page`` (a hash of its texts) and hashed ``blocks``.

    Equal pages count once. Only hosts with ``least_pages`` pages have a template; its
    texts are on ``least_share`` of them and occur as often as an element does.
    """
    tokens = blocks.dropDuplicates(["host", "page"]).select("host", "page", F.explode("blocks").alias("b"))
    paths = tokens.select("host", "page", F.col("b.path").alias("token"), F.lit(False).alias("is_text"))
    texts = tokens.select("host", "page", F.col("b.text").alias("token"), F.lit(True).alias("is_text"))
    counts = paths.unionByName(texts).groupBy("host", "page", "token", "is_text").agg(F.count("*").alias("n"))
    vectors = counts.groupBy("host", "token", "is_text").agg(
        F.sum(F.xxhash64("page", "n").cast("decimal(38,0)")).alias("vector"), F.count("*").alias("pages")).where(F.col("pages") >= least_pages * least_share)
    pages = blocks.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("of"))
    classes = vectors.groupBy("host", "vector", "pages").agg(
        F.collect_set(F.when(F.col("is_text"), F.col("token"))).alias("texts"), F.count_if(~F.col("is_text")).alias("elements"))
    valid = classes.join(pages, "host").where((F.col("of") >= least_pages) & (F.col("pages") >= F.col("of") * least_share) & (F.col("elements") > 0))
    return valid.groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("template")).where(F.size("template") > 0)


def main_texts(pages: DataFrame, key: str = "page_id", url: str = "url", content: str = "html") -> DataFrame:
    """``key``, ``url`` and the main ``text`` of each page, blocks joined by a blank line.

    A null or empty page has an empty text. Template texts are left out within articles too;
    pages with equal texts count once, so that copies of an article keep it.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    read = pages.select(F.col(key).alias(key), F.col(url).alias(url), host.alias("host"), blocks_of(F.col(content)).alias("blocks")).checkpoint()
    hashed = F.transform("blocks", lambda b: F.struct(F.xxhash64(b["path"]).alias("path"), F.xxhash64(b["path"], b["text"]).alias("text")))
    texts = read.select("host", F.xxhash64(F.transform("blocks", lambda b: b["text"])).alias("page"), hashed.alias("blocks"))
    templates = checked_broadcast(template_tokens(texts).checkpoint(), 10_000)
    kept = F.filter("blocks", lambda b: F.col("template").isNull() | ~F.array_contains("template", F.xxhash64(b["path"], b["text"])))
    return read.join(templates, "host", "left").select(key, url, F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return main_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
