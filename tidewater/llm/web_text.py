"""Main text of web pages, found by deducing the template that a host's pages share."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import materialize, slices
from tidewater.sources.tables import load

# A string belongs to a template only if this many pages of its host show it.
FEWEST_PAGES = 3

_SLICE_BYTES = 8_000_000
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[!?/][^>]*+>""",
    re.S | re.I | re.X,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_MAIN = {"article", "main"}
# Elements and names of classes that surround an article.
_FURNITURE = set("head nav header footer aside form button select dialog menu".split())
_FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsors sponsored promo promos promotion banner cookie cookies consent"
    " notice popup modal comment comments sidebar menu nav navbar navigation breadcrumb breadcrumbs header footer share social related newsletter"
    " contentinfo complementary cookie-banner cookie-notice cookie-consent share-buttons social-share related-posts site-header site-footer".split()
)
# Elements that no class name turns into furniture.
_WHOLE = _MAIN | {"html", "body"}


@dataclass
class Page:
    """The slots of a page: strings inside its article and elsewhere, each with its token."""

    tags: dict[int, int] = field(default_factory=dict)
    article: list[tuple[int, str]] = field(default_factory=list)
    elsewhere: list[tuple[int, str]] = field(default_factory=list)
    has_article: bool = False


def _state(name: str, attributes: str, around: str) -> str:
    """Whether an element holds the article, page furniture, or what the element around it holds."""
    if name in _MAIN:
        return "article"
    named = {word for groups in _NAMED.findall(attributes) for word in "".join(groups).lower().split()} if "=" in attributes else set()
    furniture = named & _FURNITURE_NAMES if name not in _WHOLE else set()
    if name in _FURNITURE:
        furniture.add(name)
    if around == "article":
        furniture.discard("header")  # the headline of the article
    return "furniture" if furniture else around


def read_page(source: str) -> Page:
    """Split a page at its tags; a tag's token depends on the elements around it.

    Lines of an article have a token only if they could be notices of the site:
    they hold a link and are no headings.  Others never belong to a template.
    """
    page, at = Page(), 0
    line: list[str] = []  # text of the article since the last tag that breaks a line
    line_path, linked = 0, False
    stack: list[tuple[str, int, str]] = [("", 0, "open")]

    def text(piece: str) -> None:
        nonlocal line_path
        _, path, state = stack[-1]
        if state == "article":
            line_path = line_path if line else path
            line.append(html.unescape(piece))
        elif state == "open" and not piece.isspace():
            piece = html.unescape(piece)
            page.elsewhere.append((xxhash.xxh3_64_intdigest(piece, path) >> 1, piece))

    def gap() -> None:
        nonlocal linked
        words = " ".join("".join(line).split())
        line.clear()
        if words:
            block = next(name for name, _, _ in reversed(stack) if name not in _INLINE) if linked else ""
            notice = linked and block not in _HEADINGS
            page.article.append((xxhash.xxh3_64_intdigest(words, line_path) >> 1 if notice else 0, words))
        linked = False
        page.article.append((0, " "))
        page.elsewhere.append((0, " "))

    for tag in _TAG.finditer(source):
        if tag.start() > at:
            text(source[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            gap()
        if name in _EMPTY:
            continue
        if tag["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
            continue
        if name == "p" and stack[-1][0] == "p":
            stack.pop()
        state = _state(name, tag["attributes"], stack[-1][2])
        page.has_article |= state == "article"
        path = stack[-1][1] if name in _INLINE else xxhash.xxh3_64_intdigest(name + state, stack[-1][1]) >> 1
        if name not in _INLINE:
            page.tags[path] = page.tags.get(path, 0) + 1
        linked |= name == "a"
        stack.append((name, path, state))
    if at < len(source):
        rest = source[at:]
        cut = re.search(r"<[a-z/!][^<]*\Z", rest, re.I)  # a tag that the end of the page cuts off
        text(rest[: cut.start()] if cut else rest)
    gap()
    return page


def main_text(source: str | None, template: set[int]) -> str:
    """The text in the slots that ``template`` leaves, with white space made single.

    An article that would lose all its text, such as a list of links that a host
    has many copies of, is returned whole.
    """
    page = read_page(source or "")
    slots = page.article if page.has_article else page.elsewhere
    text = " ".join("".join(piece for token, piece in slots if not token or token not in template).split())
    return text or " ".join("".join(piece for _, piece in page.article).split())


def _occurrences(pages: DataFrame) -> DataFrame:
    """Per host and token: pages that have it, how often in all, and a digest of its count on each page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", _SLICE_BYTES):
            sums: dict[tuple[str, int], list[int]] = {}
            for page_id, host, source in zip(*(batch.column(c).to_pylist() for c in ("page_id", "host", "html")), strict=True):
                page = read_page(source or "")
                counts = dict(page.tags)
                counts[0] = 1  # stands for the page
                for token, _ in page.article + page.elsewhere:
                    if token:
                        counts[token] = counts.get(token, 0) + 1
                digests = {n: xxhash.xxh32_intdigest(f"{page_id}:{n}") for n in set(counts.values())}
                for token, n in counts.items():
                    total = sums.setdefault((host, token), [0, 0, 0])
                    total[0] += 1
                    total[1] += n
                    total[2] += digests[n]
            columns = [[h for h, _ in sums], [t for _, t in sums], *(list(c) for c in zip(*sums.values(), strict=True))] if sums else [[]] * 5
            kinds = [pa.string(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["host", "token", "pages", "total", "vector"])

    rows = pages.mapInArrow(run, "host string, token bigint, pages bigint, total bigint, vector bigint")
    return rows.groupBy("host", "token").agg(F.sum("pages").alias("pages"), F.sum("total").alias("total"), F.sum("vector").alias("vector"))


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and the tokens of its ``template``.

    Tokens with the same count on every page form a class.  A class is valid if
    at least half of the host's pages, and three, have it and it has two tokens
    or more, so a string counts only along with the tags that it sits among.
    A template has at most twice as many tokens as the host's average page.
    """
    tokens = _occurrences(pages).where(F.col("pages") >= FEWEST_PAGES)
    tokens = materialize(tokens, "page-tokens")
    hosts = tokens.where("token = 0").select("host", F.col("pages").alias("host_pages"))
    frequent = tokens.join(hosts, "host").where("2 * pages >= host_pages")
    classes = frequent.groupBy("host", "pages", "total", "vector").agg(F.collect_list("token").alias("tokens")).where(F.size("tokens") >= 2)
    return classes.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page.

    ``pages`` needs those columns and ``html``; other columns are ignored.  The
    template of each host is deduced from all its pages.  What it leaves are
    slots; those of menus, headers, footers, sidebars, notices, adverts, forms
    and comments are left out by the elements and class names around them.  If a
    page marks its article, only slots inside it count.  Lines with a link that the
    host repeats there, such as "tell your friends", belong to its template too;
    headings and plain text of an article always stay.

    Null and empty pages have an empty text; pages without a URL share one
    template; repeated rows are each returned.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    templates = materialize(host_templates(rows), "host-templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, set[int]] = {}
        for batch in slices(batches, "html", _SLICE_BYTES):
            texts = []
            for row, (host, source) in enumerate(zip(batch.column("host").to_pylist(), batch.column("html"), strict=True)):
                if host not in known:
                    if len(known) >= 1000:
                        known.clear()
                    known[host] = set(batch.column("template")[row].as_py() or ())
                texts.append(main_text(source.as_py(), known[host]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return rows.join(templates, "host", "left").mapInArrow(run, "page_id bigint, url string, text string")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for the whole ``pages`` table."""
    return extract_main_text(load(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
