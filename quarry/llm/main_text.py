"""The main text of web pages, without what their site repeats around it.

A page is read into blocks of text, each with the path of elements that it stands in. The
pages of a host are made from a few templates. To find these, every element and every text
in it is a token, and its occurrence vector says how often each page of the host has it.
Tokens with equal vectors form a class: they come from the same piece of a template. An
class that holds elements of nearly all pages is their template, and the texts in it, a site
name or a notice, say the same everywhere. What remains are the template's slots. The main
text fills those that are neither menus nor other parts with a telling name, and only those
within an article, if there is one.

A vector is never built. Each token keeps the XOR of a hash of every page and count, which
is equal for equal vectors, so a host of any size needs one small row for each token.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import write_version

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em embed font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
"""Elements that do not interrupt a line of text."""

EMPTY = frozenset("area base br col hr link meta param source track".split())
"""Other elements without content."""

UNSEEN = frozenset("head title script style noscript template iframe object svg math select option textarea button datalist canvas audio video".split())
"""Elements whose content is no text of the page."""

AROUND = frozenset("nav aside footer menu dialog".split())
"""Elements for what surrounds the main text, wherever they stand."""

OUTSIDE = frozenset("header form".split())
"""Elements that surround the main text unless they belong to the article or hold it."""

AROUND_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo promotion related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
"""Words in a class or id that name such parts."""

HOLDER_WORDS = frozenset("article container content has main page with wrap wrapper".split())
"""Words in a class or id of elements that hold the main text, perhaps with such parts beside it."""

CLOSED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
"""Elements that a start tag ends, if they are still open. Every block ends a paragraph."""

UNWANTED, PLAIN, ARTICLE = 0, 1, 2
"""What a block belongs to, by the names of the elements around it."""

MIN_PAGES = 5
"""Pages of a host from which on its template is looked for."""

TEMPLATE_SHARE = 0.9
"""Share of a host's pages that have the elements of its template."""

SHARES = 32
"""Parts that the pages of each host are split into when they meet their template."""

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element(NamedTuple):
    """An open element: its path with the names of those around it, and what its text belongs to (None: no text)."""

    tag: str
    path: str
    part: int | None
    around: bool


class PageReader(HTMLParser):
    """Collects a page's blocks of text as (path, part, text), and counts its elements by path."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, str]] = []
        self.elements: Counter[str] = Counter()
        self.open = [Element("", "", PLAIN, False)]
        self.text: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append((self.open[-1].path, self.open[-1].part, text))

    def _opened(self, tag: str, attrs: list[tuple[str, str | None]]) -> Element:
        outer = self.open[-1]
        given = {k: v for k, v in attrs if v and k in ("class", "id", "role")}
        words = {w.lower() for v in given.values() for w in _NAME_WORD.findall(v)}
        path = f"{outer.path}/{'.'.join([tag, *sorted(words)])}"
        if outer.part is None or tag in UNSEEN:
            return Element(tag, path, None, False)
        named = not words.isdisjoint(AROUND_WORDS) and words.isdisjoint(HOLDER_WORDS) and tag not in ("html", "body")
        if outer.around or named or tag in AROUND:
            return Element(tag, path, UNWANTED, True)
        if tag in ("article", "main") or given.get("role") == "main":
            return Element(tag, path, ARTICLE, False)
        return Element(tag, path, UNWANTED if tag in OUTSIDE and outer.part != ARTICLE else outer.part, False)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            return
        if tag not in UNSEEN:
            self._end_block()
            while self.open[-1].tag == "p" and tag not in EMPTY or self.open[-1].tag in CLOSED_BY.get(tag, ()):
                self.open.pop()
        if tag not in EMPTY:
            self.open.append(self._opened(tag, attrs))
            self.elements[self.open[-1].path] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            return
        if tag not in UNSEEN:
            self._end_block()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].part is not None:
            self.text.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def read_page(html: str | None) -> dict[str, list[dict]]:
    """A page's blocks (token, part, text), and its tokens with their counts: elements, and texts that may be wanted."""

    def token(*names: str) -> int:
        return xxhash.xxh64_intdigest("\n".join(names)) - (1 << 63)

    page = PageReader()
    page.feed(html or "")
    page.close()
    blocks = [{"token": token(path, text), "part": part, "text": text} for path, part, text in page.blocks]
    sizes = {b["token"]: len(b["text"]) for b in blocks if b["part"] != UNWANTED}
    found = Counter(b["token"] for b in blocks if b["part"] != UNWANTED)
    tokens = [{"token": token(path), "n": n, "size": 0} for path, n in page.elements.items()]
    return {"blocks": blocks, "tokens": tokens + [{"token": t, "n": n, "size": sizes[t]} for t, n in found.items()]}


PAGE_TYPE = "struct<blocks: array<struct<token: long, part: int, text: string>>, tokens: array<struct<token: long, n: int, size: int>>>"


def _read_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    block = pa.struct({"token": pa.int64(), "part": pa.int32(), "text": pa.string()})
    token = pa.struct({"token": pa.int64(), "n": pa.int32(), "size": pa.int32()})
    page = pa.struct({"blocks": pa.list_(block), "tokens": pa.list_(token)})
    for batch in batches:
        yield pa.array([read_page(html.as_py()) for html in batch], page)


def template_texts(pages: DataFrame) -> DataFrame:
    """For each host, the tokens of the texts that belong to its template: host, fixed.

    ``pages`` has host, row (a number of its own for each page) and tokens. Hosts with few
    pages have no template. If more than half of a host's text is the same on its pages,
    they are copies of one article rather than different articles in one template.
    """
    counted = pages.where("host IS NOT NULL").select("host", "row", F.explode("tokens").alias("t")).select("host", "row", "t.*")
    vector, size = F.bit_xor(F.xxhash64("row", "n")), F.sum(F.col("n") * F.col("size"))
    tokens = counted.groupBy("host", "token").agg(vector.alias("vector"), F.count("*").alias("pages"), size.alias("size"))
    tokens = write_version(tokens, "page_tokens")
    hosts = tokens.groupBy("host").agg(F.max("pages").alias("all_pages"), F.sum("size").alias("all_text")).where(F.col("all_pages") >= MIN_PAGES)
    common = tokens.join(hosts, "host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages"))
    classes = common.where("size = 0").select("host", "vector").distinct()
    fixed = common.where("size > 0").join(classes, ["host", "vector"])
    fixed = fixed.groupBy("host").agg(F.collect_list("token").alias("fixed"), F.sum("size").alias("size"), F.first("all_text").alias("all_text"))
    return fixed.where(2 * F.col("size") <= F.col("all_text")).select("host", "fixed")


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html) with ``text``, the main text of each, in place of ``html`` and any column of that name.

    Character references are decoded, white space within a block of text becomes one space,
    and blocks are joined by one. NULL and empty pages, and those without a main text, have
    ''. Pages without a host in their url are read by themselves. Repeated rows stay.
    """
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    kept = F.struct(*[c for c in pages.columns if c not in ("html", "text")])
    read = pages.select(kept.alias("page"), host.alias("host"), F.arrow_udf(_read_pages, PAGE_TYPE)("html").alias("read"))
    read = read.select("page", "host", "read.*", F.monotonically_increasing_id().alias("row"))
    read = write_version(read, "page_blocks")

    # Stored, so that their size is known: usually they are small enough to go to the pages.
    templates = write_version(template_texts(read), "page_templates").withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    read = read.drop("tokens").withColumn("share", F.pmod(F.xxhash64("row"), F.lit(SHARES)).cast("int"))
    joined = read.join(templates, ["host", "share"], "left")
    fixed = F.coalesce("fixed", F.array().cast("array<long>"))
    slots = joined.select("page", F.filter("blocks", lambda b: (b["part"] != UNWANTED) & ~F.array_contains(fixed, b["token"])).alias("slots"))
    in_article = F.filter("slots", lambda b: b["part"] == ARTICLE)
    text = F.array_join(F.when(F.size(in_article) > 0, in_article["text"]).otherwise(F.col("slots.text")), " ")
    return slots.select("page.*", text.alias("text"))
