"""Main text of web pages by consensus of the pages of a host.

Pages of one host share a template, so the place of the article is decided for
the host and not for each page:

1. every page scores its containers by how much running text they hold, and
   votes for their *paths*: tags and classes from the root, without numbers;
2. Spark sums the votes per host and path, and the best path wins;
3. every page is read again, and the text under the winning path is taken.  A
   page without that path uses its own best container.

Scores are summed per task before the shuffle, so a host with very many pages
costs no more than its number of paths.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.html_dom import Element, parse
from adtrail.llm.texts import slices
from adtrail.session import ship_package, written
from adtrail.sources.cards import read_table

SKIPPED_TAGS = frozenset(
    "head script style noscript template nav footer aside form button select textarea input iframe svg menu dialog".split()
)
ARTICLE_TAGS = frozenset(["article", "main"])
BLOCK_TAGS = frozenset(
    "address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr li "
    "main ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Words in a class, id or role that mark what surrounds an article.
SURROUNDINGS = re.compile(
    r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|breadcrumbs?|topbar|masthead|site-header|page-header|footer|sidebar|"
    r"ads?|adverts?|advertisement|adsbygoogle|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notices?|alert|"
    r"popup|modal|overlay|newsletter|subscribe|signup|login|search|forms?|comments?|respond|disqus|replies|"
    r"share|sharing|social|related|recommended|widget|pagination|pager)(?:$|[\s_-])"
)
# Class names that tell how a page is laid out, not what the element is.
LAYOUT = re.compile(r"(?:^|(?<=\s))(?:(?:has|no|with|without|is)[_-]\S+|\S+[_-](?:wrap|wrapper|layout|open|closed|enabled|disabled))(?=\s|$)")
CONTENT = re.compile(r"(?:^|[\s_-])(?:article|content|post|entry|story|main|text|body)(?:$|[\s_-])")
LEAST_SHARE = 0.5
REGION_SHARE = 0.05


def is_named_surrounding(element: Element) -> bool:
    """Whether class, id or role say that an element surrounds the article, or it is a form."""
    if element.tag == "form":
        return True
    if element.tag in ("html", "body"):
        return False
    names = LAYOUT.sub("", " ".join(element.get(name) or "" for name in ("class", "id", "role")).lower()).strip()
    return bool(names) and (names == "header" or bool(SURROUNDINGS.search(names)))


def wrappers(root: Element) -> frozenset[int]:
    """The ``id`` of every element that holds the article although its name or tag speaks against it.

    Such elements divide a page into regions: the text outside of them, the text
    in one but outside of those within it, and so on.  The article is in the
    outermost region that has an article, main or first-level heading with
    text, or a fair share of the running text; of several, in the longest.
    Comments and notices thus never win over an article outside of them,
    however long they are.
    """
    texts: dict[int, int] = defaultdict(int)
    titled: set[int] = set()
    regions: list[tuple[int, Element]] = [(0, root)]
    stack: list[tuple[Element, int, Element, bool, bool]] = [(root, 0, root, False, False)]
    while stack:
        element, level, region, in_link, in_article = stack.pop()
        for child in element.children:
            if isinstance(child, str):
                size = 0 if in_link else len(child.strip())
                texts[id(region)] += size
                if in_article and size:
                    titled.add(id(region))
            elif child.tag == "form" or child.tag not in SKIPPED_TAGS:
                own = (level, region, in_link or child.tag == "a", in_article or child.tag in ARTICLE_TAGS or child.tag == "h1")
                if is_named_surrounding(child):
                    regions.append((level + 1, child))
                    own = (level + 1, child, own[2], child.tag in ARTICLE_TAGS)
                stack.append((child, *own))
    whole = sum(texts.values())
    fair = [r for r in regions if id(r[1]) in titled or texts[id(r[1])] > REGION_SHARE * whole]
    if not fair:
        return frozenset()
    _, above = min(fair, key=lambda r: (r[0], -texts[id(r[1])]))
    found = set()
    while above is not None:
        found.add(id(above))
        above = above.parent
    return frozenset(found)


def is_surrounding(element: Element, around: frozenset[int]) -> bool:
    """Whether an element is a menu, header, footer, sidebar, notice, advert, form, script or comment section.

    ``around`` are the page's :func:`wrappers`.
    """
    if element.tag == "header" and not _inside_article(element):
        return True
    if id(element) in around:
        return False
    return element.tag in SKIPPED_TAGS or is_named_surrounding(element)


def _inside_article(element: Element) -> bool:
    above = element.parent
    while above is not None and above.tag not in ARTICLE_TAGS:
        above = above.parent
    return above is not None


def path_of(element: Element) -> str:
    """Tags and classes from the root, with numbers left out."""
    steps = []
    while element is not None and element.parent is not None:
        classes = sorted({re.sub(r"\d+", "", name) for name in element.classes} - {""})
        steps.append(".".join([element.tag, *classes]))
        element = element.parent
    return ">".join(reversed(steps))


def containers(root: Element, around: frozenset[int]) -> list[tuple[float, Element]]:
    """(score, element) for every container with at least half of the page's running text."""
    lengths: dict[int, int] = defaultdict(int)
    order: list[Element] = []
    stack: list[tuple[Element, bool]] = [(root, False)]
    while stack:
        element, in_link = stack.pop()
        order.append(element)
        for child in element.children:
            if isinstance(child, str):
                lengths[id(element)] += 0 if in_link else len(child.strip())
            elif not is_surrounding(child, around):
                stack.append((child, in_link or child.tag == "a"))
    for element in reversed(order[1:]):
        lengths[id(element.parent)] += lengths[id(element)]
    whole = lengths[id(root)]
    found = []
    for element in order[1:]:
        share = lengths[id(element)] / whole if whole else 0.0
        if share >= LEAST_SHARE and element.tag in BLOCK_TAGS and element.tag not in ("p", "li"):
            names = f"{element.get('class') or ''} {element.get('id') or ''}".lower()
            weight = 2.0 if element.tag in ARTICLE_TAGS else 1.5 if CONTENT.search(names) else 1.0
            found.append((share * weight * (0.5 if element.tag == "body" else 1.0), element))
    return found


def blocks_of(element: Element, around: frozenset[int]) -> list[str]:
    """The text blocks under an element in page order, with white space joined to single spaces."""
    blocks, own = [], []

    def close() -> None:
        if text := " ".join("".join(own).split()):
            blocks.append(text)
        own.clear()

    stack: list[Element | str | None] = [element]
    while stack:
        node = stack.pop()
        if node is None:
            close()
        elif isinstance(node, str):
            own.append(node)
        elif node is element or not is_surrounding(node, around):
            if node.tag in BLOCK_TAGS:
                close()
                stack.append(None)
            elif node.tag in ("br", "td", "th"):
                own.append(" ")
            stack.extend(reversed(node.children))
    close()
    return blocks


def main_text(html: str | None, path: str | None) -> str:
    """The text under ``path``, or under the page's own best container when the path is missing."""
    root = parse(html or "")
    around = wrappers(root)
    found = [e for e in root.descendants() if path_of(e) == path] if path else []
    if not found:
        found = [element for _, element in sorted(containers(root, around), key=lambda c: -c[0])[:1]] or [root]
    return "\n".join(block for element in found for block in blocks_of(element, around))


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1))
    return pages.select("page_id", "url", "html", host.alias("host"))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the container path that the pages of each host agree on."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            votes: dict[tuple[str, str], float] = defaultdict(float)
            for host, html in zip(*(column.to_pylist() for column in batch.columns)):
                root = parse(html or "")
                for score, element in containers(root, wrappers(root)):
                    votes[host, path_of(element)] += score
            rows = [(host, path, score) for (host, path), score in votes.items()]
            columns = zip(*rows) if rows else ([], [], [])
            kinds = [pa.string(), pa.string(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, kinds)], names=["host", "path", "score"])

    ship_package(pages.sparkSession)
    votes = _with_host(pages).where("host != ''").select("host", "html").mapInArrow(vote, "host string, path string, score double")
    summed = votes.groupBy("host", "path").agg(F.round(F.sum("score"), 6).alias("score"))
    return summed.groupBy("host").agg(F.max(F.struct("score", "path"))["path"].alias("path"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``.

    Blocks of text are joined by newlines.  A NULL or empty page has an empty
    text; a page whose url has no host uses its own best container; repeated
    rows stay repeated.  Columns other than page_id, url and html play no part.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [main_text(html, path) for html, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, type=pa.string())], names=["page_id", "url", "text"])

    winners = written(host_paths(pages), "host-paths")  # Spark broadcasts it only below its own size limit
    placed = _with_host(pages).join(winners, "host", "left").select(F.col("page_id").cast("bigint"), "url", "html", "path")
    return placed.mapInArrow(extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_pages(read_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
