"""Main text of web pages, by comparing pages that lie next to each other on a site.

Pages of a host are put in order of their URL path.  A page is compared with its
nearest neighbour there: their text lines are aligned by longest common
subsequence, and shared lines, which are menus, notices and the like, are
deleted.  Markup then settles what comparison can't: parts that are marked as
furniture go even if no neighbour has them, and prose inside the page's marked
article stays even if a neighbour quotes it too.

Only line hashes travel between pages, so the comparison is small whatever the
size of the texts.
"""

from __future__ import annotations

import bisect
import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideview.operators.scan import number_rows
from tideview.session import run_folder

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg\b(?:[^<>"']|"[^"]*"|'[^']*')*/>"""
    r"|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
_MARKED = re.compile(r"""(?<![\w-])(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
          "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Tags that end an open paragraph when they begin.
BLOCKS = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "fieldset", "figcaption",
          "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p",
          "pre", "search", "section", "summary", "table", "ul"}
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
ARTICLE = {"article", "main"}
# Names of a class, id, role or label that mark a part as page furniture.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe",
}
# Words that such a name may hold besides: `related-posts` is furniture, `related-work` is a chapter.
PART_NAMES = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "global", "header", "icons", "inner",
    "item", "items", "left", "links", "list", "main", "media", "page", "post", "posts", "primary", "right", "secondary", "section",
    "site", "slot", "thread", "top", "unit", "widget", "wrap", "wrapper",
}

# A line: its text, whether it lies in furniture, and whether it lies in an article.
Line = tuple[str, bool, bool]


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", *ARTICLE) or not attributes.strip():
        return False
    for kind, *value in _MARKED.findall(attributes):
        text = "".join(value).lower()
        for name in [text] if kind.lower() == "aria-label" else text.split():
            words = set(re.findall(r"[^\W\d_]+", name))
            if words & FURNITURE_NAMES and words <= FURNITURE_NAMES | PART_NAMES:
                return True
    return bool(_HIDDEN.search(attributes))


def page_lines(page: str) -> list[Line]:
    """Text lines of a page in order, one for each block."""
    lines: list[Line] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool]] = []
    furniture = article = False
    # Size of the stack where furniture began with a form.
    form = None

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append((text, furniture, article))

    at = 0
    for m in _TOKEN.finditer(page):
        parts.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            # Only marked inline parts change what their text is.
            if not m[2] and tag not in EMPTY and not furniture and _is_furniture(tag, m[4], article):
                flush()
                stack.append((tag, furniture, article))
                furniture = True
            elif m[2] and stack and stack[-1][0] == tag:
                flush()
                _, furniture, article = stack.pop()
            elif furniture and not m[2] and stack and stack[-1][0] == tag:
                stack.append((tag, furniture, article))
            continue
        flush()
        if not m[2] and stack and (stack[-1][0] == "p" and tag in BLOCKS or stack[-1][0] == tag == "li"):
            _, furniture, article = stack.pop()
        if m[2]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                _, furniture, article = stack[depth]
                del stack[depth:]
        elif tag not in EMPTY and tag not in ("p", "li", "br") or _MARKED.search(m[4]) and tag not in EMPTY:
            stack.append((tag, furniture, article))
            if not furniture and _is_furniture(tag, m[4], article):
                furniture, form = True, len(stack) if tag == "form" else None
            elif furniture and form is not None and tag in ARTICLE:
                # A form around the article is the page's frame.
                furniture = False
            article = article or tag in ARTICLE
    parts.append(page[at:])
    flush()
    return lines


def common_lines(own: list[int], other: list[int]) -> set[int]:
    """Positions in ``own`` that lie on a longest common subsequence with ``other``."""
    places = defaultdict(list)
    for j, value in enumerate(other):
        places[value].append(j)
    # Longest rising run of matching places (Hunt and Szymanski).
    tails: list[int] = []
    chains: list[tuple | None] = []
    for i, value in enumerate(own):
        for j in reversed(places.get(value, ())):
            k = bisect.bisect_left(tails, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(tails):
                tails.append(j)
                chains.append(chain)
            else:
                tails[k], chains[k] = j, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [
            [xxhash.xxh64_intdigest(text) - (1 << 63) for text, _, in_article in page_lines(page.as_py() or "") if not in_article]
            for page in batch["html"]
        ]
        yield pa.RecordBatch.from_arrays(
            [batch["page"], batch["host"], batch["path"], pa.array(hashes, pa.list_(pa.int64()))], ["page", "host", "path", "hashes"]
        )


def _shared_with(own: pd.Series, other: pd.Series) -> pd.Series:
    shared = []
    for a, b in zip(own, other):
        a = [] if a is None else list(a)
        shared.append(sorted({a[i] for i in common_lines(a, [] if b is None else list(b))}))
    return pd.Series(shared)


def shared_page_lines(pages: DataFrame) -> DataFrame:
    """Hashes of the lines that each page shares with its nearest neighbour, as (page, shared).

    ``pages`` has page (a key), host, path and html.
    """
    spark = pages.sparkSession
    folder = run_folder(spark, "pages")
    pages.mapInArrow(_line_hashes, "page long, host string, path string, hashes array<long>").dropDuplicates(["page"]).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    # Ranges of the URL order are numbered apart, so a large host is no single task.
    ranged = lines.repartitionByRange("host", "path", "page").withColumn("range", F.spark_partition_id())
    ranged.write.parquet(f"{folder}/ranges")
    order = number_rows(spark.read.parquet(f"{folder}/ranges"), F.col("range"), ["host", "path", "page"])
    order.select("page", "host", "path", "hashes", "position").write.parquet(f"{folder}/order")
    placed = spark.read.parquet(f"{folder}/order")

    def beside(step: int, name: str) -> DataFrame:
        return placed.select((F.col("position") + step).alias("position"), F.struct("host", "path", "hashes").alias(name))

    both = placed.join(beside(1, "before"), "position", "left").join(beside(-1, "after"), "position", "left")
    # Nearness: how many leading path segments two pages of one host share.
    near = lambda name: F.expr(f"""
        case when {name}.host <=> host then aggregate(
          sequence(1, greatest(1, least(size(split(path, '/')), size(split({name}.path, '/'))))), 0,
          (n, i) -> if(n = i - 1 and split(path, '/')[i - 1] <=> split({name}.path, '/')[i - 1], i, n)) else -1 end
    """)
    nearest = F.when(near("before") >= near("after"), F.struct(near("before").alias("near"), F.col("before.hashes").alias("hashes"))).otherwise(
        F.struct(near("after").alias("near"), F.col("after.hashes").alias("hashes"))
    )
    paired = both.withColumn("nearest", nearest).where("nearest.near >= 0")
    return paired.select("page", F.pandas_udf(_shared_with, "array<long>")("hashes", "nearest.hashes").alias("shared"))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, shared in zip(batch["html"], batch["shared"]):
            lines = page_lines(page.as_py() or "")
            deleted = set(shared.as_py() or ())
            texts.append(" ".join(
                text for text, furniture, in_article in lines
                if not furniture and (in_article or xxhash.xxh64_intdigest(text) - (1 << 63) not in deleted)
            ))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html).

    Returns page_id, url and text: the lines of the main text joined by spaces,
    empty if there are none.  Pages without a URL count as one site.  A page that
    is alone on its site is settled by markup only.  Repeated rows give repeated
    results and are not compared with each other.
    """
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[?#].*$", "")
    keyed = pages.select(
        "page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("page"),
        F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/]*)", 1)).alias("host"),
        F.regexp_replace(url, r"^(?:[a-zA-Z][\w+.-]*:)?//[^/]*", "").alias("path"),
    )
    shared = shared_page_lines(keyed.select("page", "host", "path", "html"))
    joined = keyed.select("page_id", "url", "html", "page").join(shared, "page", "left").select("page_id", "url", "html", "shared")
    id_type = pages.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(_texts, f"page_id {id_type}, url string, text string")
