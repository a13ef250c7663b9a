"""Extract the main text of web pages by comparing each page with its nearest neighbours.

Pages of a host are ordered by URL path, and each is paired with the next one.  Their text lines are
aligned by a longest common subsequence; what they share is the site's frame, not the article, and is
deleted.  Pages that hold copies of one article are not compared with each other, but take over what
the others find.  Markup decides where it says what a part is: lines marked as main content stay even if a
neighbour repeats them, and menus, adverts and the like go even if no neighbour has the same ones.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.rows import stage, with_columns_from
from tidemark.sources.files import read_table

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*)(?:>|\Z)|[^<]+|<""", re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
#: Elements whose content is no text of the page.
HIDDEN = {"script", "style", "title", "textarea", "template", "noscript", "svg", "iframe", "object", "select"}
#: Those of them that may hold others of their name.
NESTED = {"template", "svg", "object"}
TAGS_OF = {name: re.compile(rf"<(/?){name}(?=[\s/>])[^>]*>?", re.IGNORECASE) for name in HIDDEN}
#: Elements that do not part the text they stand in.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
MAIN = {"article", "main"}
FRAME = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "head"}
#: Words in a class, id or role that mark a part as no article text.
FRAME_WORDS = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                  "disqus footer header login masthead menu nav navbar navigation newsletter notice popup promo related "
                  "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())


#: Elements that end where one of these begins, unless a list or table that the latter belongs to began in between.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
LISTS = {"ul", "ol", "menu", "dl", "table"}
#: Elements that no class, id or role turns into frame: theirs tell of the page (has-sidebar), not of the part.
CONTENT = MAIN | {"html", "body"}
#: Two pages hold the same article if less than this share of the text of either is its own.
OWN_SHARE = 0.1


class Line(NamedTuple):
    text: str
    is_main: bool
    is_frame: bool


def page_lines(html: str | None) -> list[Line]:
    """The text blocks of a page in order, with references decoded and white space made single.

    Parts of a line that are no article text themselves are left out of it.
    """
    html = html or ""
    out, parts, opened, at = [], [], [], 0

    def close_line() -> None:
        if text := " ".join("".join(parts).split()):
            kinds = [kind for _, kind in opened]
            out.append(Line(text, "main" in kinds and "frame" not in kinds, "frame" in kinds))
        parts.clear()

    def end(names: set[str], stays: Callable[[str], bool] = lambda name: False) -> None:
        """End the last open element of these names with all in it, unless something that `stays` is open in it."""
        for i in reversed(range(len(opened))):
            if opened[i][0] in names:
                del opened[i:]
                return
            if stays(opened[i][0]):
                return

    while found := MARKUP.match(html, at):
        closing, name, rest, at = found[1], (found[2] or "").lower(), found[3] or "", found.end()
        if not name:
            if not found[0].startswith(("<!", "<?")) and not any(kind == "frame" and name in INLINE for name, kind in opened):
                parts.append(entities.unescape(found[0]))
        elif name in HIDDEN:
            at = at if closing or rest.endswith("/") else _end_of(name, html, at)
        elif name == "br":
            parts.append(" ")
        elif name in INLINE:
            if closing:
                last = next((i for i in reversed(range(len(opened))) if opened[i][0] == name), None)
                if last is not None:
                    del opened[last]
            elif name not in VOID and not rest.endswith("/"):
                opened.append((name, _kind(name, rest)))
        else:
            close_line()
            if closing:
                end({name})
            elif name not in VOID:
                end({"p"}, lambda inner: inner not in INLINE)
                end(ENDED_BY.get(name, set()), LISTS.__contains__)
                opened.append((name, _kind(name, rest)))
    close_line()
    return out


def _end_of(name: str, html: str, at: int) -> int:
    """Where the hidden element `name` ends whose content starts at `at`.  What it holds is not read as markup."""
    depth, first = 1, None
    for tag in TAGS_OF[name].finditer(html, at):
        if tag[1]:
            depth, first = depth - 1, first or tag.end()
        elif name in NESTED and not tag[0].endswith("/>"):
            depth += 1
        if not depth:
            return tag.end()
    return first or len(html)


def _kind(name: str, attributes: str) -> str | None:
    names = {n for value in ATTRIBUTE.findall(attributes) for n in value.lower().strip("\"'").split()}
    words = {w for n in names for w in re.split(r"[^a-z]+", n)}
    # What a name begins with says what the part is (comment-list), what follows may say what it has (has-sidebar).
    kinds = {re.split(r"[^a-z]+", n)[0] for n in names}
    if name in FRAME and not (name == "header" and words & {"article", "entry", "post"}) or name not in CONTENT and kinds & FRAME_WORDS:
        return "frame"
    return "main" if name in MAIN or "main" in words and not words & FRAME_WORDS else None


def common_lines(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """Positions in `a` and in `b` of a longest common subsequence (Hirschberg's method, linear memory)."""
    if not len(a) or not len(b):
        return [], []
    if len(a) == 1:
        at = np.flatnonzero(b == a[0])
        return ([0], [int(at[0])]) if len(at) else ([], [])
    half = len(a) // 2
    ahead, behind = _lengths(a[:half], b), _lengths(a[half:][::-1], b[::-1])[::-1]
    cut = int(np.argmax(ahead + behind))
    (a1, b1), (a2, b2) = common_lines(a[:half], b[:cut]), common_lines(a[half:], b[cut:])
    return a1 + [i + half for i in a2], b1 + [i + cut for i in b2]


def _lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of `a` and each beginning of `b`."""
    row = np.zeros(len(b) + 1, np.int64)
    for value in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == value)))
    return row


def neighbours(pages: DataFrame, order: list[str], within: str) -> DataFrame:
    """Each row as struct `a` with the row after it as struct `b`, where both have the same `within`.

    Rows are ranged over all partitions, so a large `within` does not meet in one task.
    """
    placed = stage(pages.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    # The last row of a partition is followed by the first of the next one that has rows.
    ends = placed.groupBy(F.shiftright("_at", 33).alias("part")).agg(F.min("_at").alias("first"), F.max("_at").alias("_at"))
    after = ends.select("_at", F.lead("first").over(Window.orderBy("part")).alias("_after"))
    before = placed.join(after, "_at", "left").select(F.struct(*pages.columns).alias("a"), F.coalesce("_after", F.col("_at") + 1).alias("_at"))
    return before.join(placed.select("_at", F.struct(*pages.columns).alias("b")), "_at").where(f"a.{within} = b.{within}").select("a", "b")


def line_ids(lines: list[Line]) -> list[int | None]:
    """Per line a hash of its text and of how often that stood before; None for lines marked as frame."""
    seen, out = Counter(), []
    for line in lines:
        out.append(None if line.is_frame else xxhash.xxh3_64_intdigest(line.text, seen[line.text]) - (1 << 63))
        seen[line.text] += not line.is_frame
    return out


def shared_lines(pages: DataFrame) -> DataFrame:
    """page (MD5 of url and html) and `shared`: ids of its lines that a neighbour with another article has as well.

    Pages of a host with equal lines are compared once.
    """
    def describe(html: str | None) -> tuple[list[int], list[int], str]:
        lines = page_lines(html)
        known = [(i, len(line.text)) for i, line in zip(line_ids(lines), lines, strict=True) if i is not None]
        ids = [i for i, _ in known]
        return ids, [n for _, n in known], xxhash.xxh3_128_hexdigest(np.array(ids, np.int64).tobytes())

    site = F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)([^?#]*)", 2)
    described = stage(with_columns_from(pages, ["html"], "lines array<bigint>, chars array<int>, same string", describe).select(
        "page", site.alias("host"), path.alias("path"), "lines", "chars", F.concat_ws(" ", "same", site).alias("node")))
    bodies = described.where("size(lines) > 0").groupBy("node").agg(
        F.first("host").alias("host"), F.min("path").alias("path"), F.first("lines").alias("lines"), F.first("chars").alias("chars"))

    def align(a: dict, b: dict) -> tuple[bool, list[int]]:
        one, two = np.array(a["lines"], np.int64), np.array(b["lines"], np.int64)
        in_one, in_two = np.flatnonzero(np.isin(one, two)), np.flatnonzero(np.isin(two, one))
        at, _ = common_lines(one[in_one], two[in_two])
        shared = in_one[at]
        common = int(np.array(a["chars"])[shared].sum())
        return common > (1 - OWN_SHARE) * min(sum(a["chars"]), sum(b["chars"])), one[shared].tolist()

    pairs = stage(with_columns_from(neighbours(bodies, ["host", "path", "node"], "host"), ["a", "b"], "alike boolean, shared array<bigint>", align)
                  .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), "alike", "shared"))
    articles = components(pairs.where("alike").select("a", "b"))
    article = F.coalesce("component", "node").alias("article")
    found = (pairs.where("not alike").select(F.explode(F.array("a", "b")).alias("node"), "shared").join(articles, "node", "left")
             .select(article, F.explode("shared").alias("line")).groupBy("article").agg(F.collect_set("line").alias("shared")))
    return described.select("page", "node").distinct().join(articles, "node", "left").select("page", article).join(found, "article").select("page", "shared")


def main_text(pages: DataFrame) -> DataFrame:
    """`pages` (page_id, url, html) with their `text`: the article's blocks joined by one space.

    A null or empty page has an empty text.  A page whose host has no other article is judged by
    its markup alone.
    """
    keyed = pages.select("page_id", "url", "html", F.md5(F.to_json(F.struct("url", "html"))).alias("page"))
    # Written first, so that Spark knows its size and spares the pages a shuffle where it is small.
    shared = stage(shared_lines(keyed))

    def keep(html: str | None, shared: list[int] | None) -> tuple[str]:
        lines, gone = page_lines(html), set(shared or ())
        ids = line_ids(lines) if gone else [0] * len(lines)
        return (" ".join(line.text for i, line in zip(ids, lines, strict=True) if line.is_main or not line.is_frame and i not in gone),)

    return with_columns_from(keyed.join(shared, "page", "left"), ["html", "shared"], "text string", keep).select("page_id", "url", "html", "text")


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    return main_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
