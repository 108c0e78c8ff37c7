"""Extracts the main text of web pages.

Two things decide.  The page's own structure: what stands inside an article or main element is
text, except for menus, forms, adverts, comments and the like, which are known by their element,
role or class; without such an element, all text outside them is taken.  Then the page's host: whole
blocks inside long strings that most of the host's pages repeat, found by suffix order, are
boilerplate wherever they stand.  Articles that a host publishes twice count once.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crewscore.llm.repeats import remove_repeats
from crewscore.llm.shared import checkpointed, free_name

#: Bytes that another page of the host must repeat for a string to count as boilerplate.
REPEATED_BYTES = 64
#: Share of a host's pages that hold its boilerplate.
MOST_PAGES = 0.75
#: Parts in which a host's pages meet its boilerplate, as one host may hold much of the table.
HOST_PARTS = 16

#: Elements whose content is not markup.
RAW = ("script", "style", "textarea", "title", "noscript", "iframe", "template", "svg")
#: Elements that never hold the main text.
OUTSIDE = {*RAW, "head", "nav", "menu", "aside", "footer", "form", "button", "select", "dialog", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog", "menu"}
#: Words in a class or ID that mark page furniture.
FURNITURE = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "widget", "related",
    "footer", "masthead", "cookie", "cookies", "consent", "notice", "notices", "alert", "popup", "modal",
    "newsletter", "subscribe", "share", "sharing", "social", "comment", "comments", "reply", "replies",
    "respond", "disqus"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{'|'.join(RAW)})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in OUTSIDE or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "article", "main") and "comment" not in attributes.lower():
        return False
    for attribute, *values in _ATTRIBUTE.findall(attributes):
        value = "".join(values).lower()
        attribute = attribute.lower()
        if attribute in ("class", "id"):
            if not FURNITURE.isdisjoint(re.split(r"[^a-z]+", value)):
                return True
        elif attribute == "role":
            if value in ROLES:
                return True
        elif value != "false":
            return True
    return False


def blocks(page: str) -> list[str]:
    """The text blocks of the page's article or main elements, or else all outside its furniture."""
    inside: list[str] = []
    outside: list[str] = []
    open_elements: list[tuple[str, bool, bool]] = []  # name, furniture, within an article
    furniture = article = False
    block: list[str] = []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(block)).split())
        if text:
            (inside if article else outside).append(text)
        block.clear()

    at = 0
    for token in _TOKEN.finditer(page):
        if not furniture:
            block.append(page[at:token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close_block()
        elif name in ("br", "wbr"):
            block.append(" " if name == "br" else "")
        if name in VOID:
            continue
        if token["end"]:
            for depth in range(len(open_elements) - 1, -1, -1):
                if open_elements[depth][0] == name:
                    del open_elements[depth:]
                    _, furniture, article = open_elements[-1] if open_elements else ("", False, False)
                    break
        elif not token["attributes"].endswith("/") or name not in ("svg", "path"):
            furniture = furniture or _is_furniture(name, token["attributes"], article)
            article = article or name in ("article", "main")
            open_elements.append((name, furniture, article))
    if not furniture:
        block.append(page[at:])
    close_block()
    return inside or outside


def _page_texts(pages: pa.Array) -> pa.Array:
    return pa.array(["\n".join(blocks(page.as_py() or "")) for page in pages], pa.string())


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """All pages with their main text in ``text``, in place of the HTML.

    White space inside a block becomes one space, blocks are joined by a line break in page
    order, and a page without text, or without HTML, has an empty one.  A column already named
    text is replaced.  Page IDs play no part, so they may repeat or be missing.

    Pages also lose the blocks that their host repeats: whole blocks inside long strings that most
    of the host's pages share.  Pages with the same text count as one, and pages without a host
    share nothing.  A marked article that is nothing but such blocks keeps them.
    """
    host, marked, common = (free_name(pages, name) for name in ("page_host", "page_marked", "page_common"))
    names = [name for name in pages.columns if name not in (html_column, "text")]
    texts = pages.select(
        *names, F.arrow_udf(_page_texts, "string")(html_column).alias("text"),
        F.coalesce(F.col(html_column).rlike(r"(?i)<(article|main)[\s>]"), F.lit(False)).alias(marked),
        F.coalesce(F.try_parse_url(F.col(url_column), F.lit("HOST")), F.lit("")).alias(host))
    boilerplate = _repeated_blocks(texts.select(F.col(host).alias("host"), "text"))
    own = _with_blocks(texts, boilerplate.select(F.col("host").alias(host), F.col("blocks").alias(common)), host,
                       [id_column, url_column], "left")
    repeated = lambda block: F.coalesce(F.array_contains(common, F.xxhash64(block)), F.lit(False))
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda block: ~repeated(block)), "\n")
    text = F.when(F.col(marked) & (rest == ""), F.col("text")).otherwise(rest)
    return own.select(*names, text.alias("text"))


def _with_blocks(pages: DataFrame, blocks: DataFrame, host: str, keys: list[str], how: str) -> DataFrame:
    """The pages joined to their host's blocks, each host in several parts."""
    part = free_name(pages, "host_part")
    parts = blocks.withColumn(part, F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    return (pages.withColumn(part, F.pmod(F.xxhash64(*keys), F.lit(HOST_PARTS)).cast("int"))
            .join(parts, [host, part], how).drop(part))


def _on_most_pages(blocks: DataFrame, pages: DataFrame) -> DataFrame:
    """(host, blocks): the blocks in an (host, block) row for at least two and most of the host's pages."""
    held = blocks.groupBy("host", "block").agg(F.count("*").alias("held"))
    return (held.join(pages.groupBy("host").agg(F.count("*").alias("pages")), "host")
            .filter(F.col("held") >= F.greatest(F.lit(2), F.col("pages") * MOST_PAGES))
            .groupBy("host").agg(F.collect_list("block").alias("blocks")))


def _repeated_blocks(texts: DataFrame) -> DataFrame:
    """(host, blocks): hashes of the blocks that repeated strings cover on most of a host's pages.

    No host has many: each of them stands on most pages, so they are fewer than two pages' blocks.
    Only blocks that stand on most pages can be covered there, so all others are left out of the
    search for repeated strings; a mark that occurs nowhere else takes their place.
    """
    pages = texts.filter("host != '' AND text != ''").withColumn("id", F.xxhash64("host", "text"))
    hashes = F.array_distinct(F.transform(F.split("text", "\n"), lambda block: F.xxhash64(block)))
    hashed = checkpointed(pages.select("host", "id", hashes.alias("own")).dropDuplicates(["host", "id"]))
    frequent = _on_most_pages(hashed.select("host", F.explode("own").alias("block")), hashed)
    shared = lambda block: F.array_contains("blocks", F.xxhash64(block))
    marked = F.transform(F.split("text", "\n"), lambda block, place: F.when(shared(block), block).otherwise(
        F.concat_ws(" ", F.lit("\0"), "id", place)))
    runs = (_with_blocks(pages, frequent, "host", ["id"], "inner").filter(F.exists(F.split("text", "\n"), shared))
            .select("host", "id", F.array_join(marked, "\n").alias("text")).dropDuplicates(["host", "id"]))
    runs = checkpointed(runs)
    rest = remove_repeats(runs, REPEATED_BYTES, keep_first=False, id_column="id", group_column="host")
    left = F.split(F.make_valid_utf8(F.col("kept").cast("string")), "\n")
    gone = F.array_distinct(F.filter(F.split("text", "\n"), lambda block: ~(
        F.array_contains("left", block) | block.startswith("\0"))))
    covered = runs.join(rest.select("id", left.alias("left")), "id").select("host", F.explode(gone).alias("block"))
    return _on_most_pages(covered.select("host", F.xxhash64("block").alias("block")), hashed)
