"""Main text of web pages, with the parts removed that a site repeats on its pages.

Every element outside the prose of an article is hashed with all that it contains. Spark counts next to
how many different main texts of a host each such subtree occurs; text inside a recurring subtree is
site template and goes. Markup that names its purpose (menus, footers, adverts, forms) goes at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from forumlens.session import stored

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output q "
             "ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption dl dt dd ul ol li table tbody thead tr td th".split())
FURNITURE_TAGS = set("head script style noscript template nav footer aside form button select textarea iframe svg canvas "
                     "dialog menu object audio video".split())
#: A class or id with one of these parts, unless it begins by saying what the page has or lacks, as in no-sidebar.
FURNITURE_NAMES = re.compile(
    r"(?:^|\s)(?!(?:no|not|has|with|without|is|hide|show)[_-])(?:[^\s_-]+[_-]+)*(?:ads?|advert\w*|sponsor\w*|promo\w*|banners?|cookies?|consent|notices?|nav\w*|menus?|sidebars?|"
    r"breadcrumbs?|footers?|comments?|share|social|related|newsletter|popup|modal)(?:$|[\s_-])", re.IGNORECASE)
COMMENT_NAMES = {"comment", "comments", "reply", "replies"}
FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog"}

MODEL = StructType([
    StructField("blocks", ArrayType(StructType([StructField("text", StringType()), StructField("inside", ArrayType(LongType()))]))),
    StructField("subtrees", ArrayType(LongType())),
    StructField("main", LongType()),
])
#: The longest blocks that make up this share of a page are its main text; the rest may be counters, dates and other small print.
MAIN_SHARE = 0.8


def main_text_hash(blocks: list[str]) -> int:
    """Equal for copies of a text whose pages differ in small print only."""
    left, least = MAIN_SHARE * sum(map(len, blocks)), 0
    for size in sorted(map(len, blocks), reverse=True):
        if left <= 0:
            break
        left, least = left - size, size
    return xxhash.xxh64_intdigest("\0".join(b for b in blocks if len(b) >= least)) - (1 << 63)


class Element:
    """An open element: what its subtree holds so far and the blocks of text that began in it."""

    def __init__(self, tag: str, dropped: bool, named: bool, place: int, counted: bool):
        self.tag, self.dropped, self.named, self.place, self.counted = tag, dropped, named, place, counted
        self.content, self.first_block = [tag], 0


#: Where a block stands: outside all articles, in one inside an element whose name speaks against it, or in another one.
OUTSIDE, DOUBTFUL, ARTICLE = range(3)


class PageParser(HTMLParser):
    """Collects a page's blocks of text and the hashes of the subtrees around each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, False, OUTSIDE, False)]
        self.text: list[str] = []
        #: Text, hashes of the subtrees around it, where it stands.
        self.blocks: list[tuple[str, list[int], int]] = []
        self.subtrees: set[int] = set()

    def _end_block(self) -> None:
        if self.text:
            text, top = " ".join("".join(self.text).split()), self.open[-1]
            self.text = []
            if text:
                top.content.append(text)
                if not top.dropped and not top.named:
                    self.blocks.append((text, [], top.place))

    def _close(self) -> None:
        """Close the innermost element: hash its subtree and mark the blocks inside with it."""
        self._end_block()
        element = self.open.pop()
        digest = xxhash.xxh64_intdigest("\0".join(element.content))
        self.open[-1].content.append(f"{digest:x}")
        if element.counted:
            digest -= 1 << 63
            self.subtrees.add(digest)
            for _, inside, _ in self.blocks[element.first_block:]:
                inside.append(digest)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            return
        self._end_block()
        if self.open[-1].tag == "p":
            self._close()
        if tag in VOID:
            return
        around = self.open[-1]
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id"))
        marks = tag in ("article", "main")
        furniture = (tag in FURNITURE_TAGS or tag == "header" and not around.place or marks and not COMMENT_NAMES.isdisjoint(names.lower().split())
                     or not marks and any(name == "hidden" or name == "role" and value in FURNITURE_ROLES for name, value in attrs))
        named, place = around.named or bool(names and FURNITURE_NAMES.search(names)), around.place
        if tag in ("html", "body") or marks:
            named = around.named and (place > OUTSIDE or not marks)
        if marks and place == OUTSIDE:
            place = DOUBTFUL if around.named else ARTICLE
        element = Element(tag, around.dropped or furniture and tag not in ("html", "body"), named, place,
                          tag not in ("html", "head", "body", "article", "main") and not (around.place and tag in PROSE))
        element.first_block = len(self.blocks)
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in VOID:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                while len(self.open) > depth:
                    self._close()
                return
        self._end_block()

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def finish(self) -> dict:
        """The blocks of the article if the page marks one, else all; every counted subtree; a hash of the main text.

        An article that stands in an element named like a site part counts if the page has none elsewhere, and less text outside.
        """
        self.close()
        while len(self.open) > 1:
            self._close()
        self._end_block()
        chars = [sum(len(text) for text, _, place in self.blocks if place == at) for at in (OUTSIDE, DOUBTFUL, ARTICLE)]
        chosen = ARTICLE if chars[ARTICLE] else DOUBTFUL if chars[DOUBTFUL] > chars[OUTSIDE] else OUTSIDE
        blocks = [{"text": text, "inside": inside} for text, inside, place in self.blocks if place == chosen]
        return {"blocks": blocks, "subtrees": list(self.subtrees), "main": main_text_hash([b["text"] for b in blocks])}


def parse_page(html: str | None) -> dict:
    parser = PageParser()
    parser.feed(html or "")
    return parser.finish()


def extract_main_text(pages: DataFrame, min_pages: int = 4, min_share: float = 0.05) -> DataFrame:
    """One row per page: page_id, url and ``text``, its blocks joined by line feeds (empty if none).

    A subtree is template if it stands next to at least ``min_pages`` different main texts of one host, and to
    at least ``min_share`` of all that the host has. Copies of an article thus make no template, whatever
    else differs between their pages, nor does a passage that a few pages of a large host share. Paragraphs, headings, lists and tables of a marked article are never
    counted. Null html is an empty page; pages without a url count as one host.
    """
    columns = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    fields = [f for f in columns.schema.fields if f.name != "html"] + [StructField("content", LongType()), *MODEL.fields]
    schema = StructType(fields)
    arrow = to_arrow_schema(MODEL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = batch.column(2).to_pylist()
            content = pa.array([xxhash.xxh64_intdigest(h) - (1 << 63) for h in html], pa.int64())
            model = pa.RecordBatch.from_pylist([parse_page(h) for h in html], schema=arrow)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], content, *model.columns], [f.name for f in fields])

    parsed = stored(columns.mapInArrow(run, schema), "parsed-pages")
    host = F.lower(F.coalesce(F.regexp_extract("url", "^[^/]*//([^/:]*)", 1), F.lit("")))
    subtrees = parsed.select(host.alias("host"), "main", F.explode("subtrees").alias("subtree"))
    repeated = (subtrees.distinct().groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("pages"))
                .where(F.col("pages") >= min_pages))
    hosts = parsed.select(host.alias("host"), "main").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("all_pages"))
    template = repeated.join(hosts, "host").where(F.col("pages") >= min_share * F.col("all_pages")).select("host", "subtree")
    # Most articles stand in no counted subtree; only the other pages have to look theirs up.
    settled = F.forall("blocks", lambda block: F.size(block["inside"]) == 0)
    looked_up = parsed.where(~settled)
    around = (looked_up.select("page_id", "content", host.alias("host"), F.explode(F.array_distinct(F.flatten("blocks.inside"))).alias("subtree"))
              .distinct())
    recurring = (around.join(stored(template, "site-templates"), ["host", "subtree"])
                 .groupBy(F.col("page_id").alias("page"), F.col("content").alias("page_content")).agg(F.collect_set("subtree").alias("recurring")))
    cleaned = (looked_up.join(recurring, F.col("page_id").eqNullSafe(F.col("page")) & (F.col("content") == F.col("page_content")), "left")
               .select("page_id", "url", F.filter("blocks", lambda b: ~F.coalesce(F.arrays_overlap(b["inside"], "recurring"), F.lit(False))).alias("blocks")))
    return (parsed.where(settled).select("page_id", "url", "blocks").unionByName(cleaned)
            .select("page_id", "url", F.array_join("blocks.text", "\n").alias("text")))
