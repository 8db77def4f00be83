"""The main text of web pages, by their markup and by comparison with the nearest page of the site.

The distinct pages of a host are sorted by path, so a page's neighbour has the
nearest url. Lines that a page shares with its neighbour belong to the site, not
to the page, and are deleted. A page with an article element is that article:
its paragraphs, headings, lists and tables are its text even if the neighbour
repeats them, and only boxes among them can belong to the site.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import join_counted, stored
from orderlake.llm.url_filter import host_and_path

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|head)\b[^>]*+>.*?</(?P=raw)\s*+>"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?][^>]*+>",
    re.S | re.I,
)
#: Elements that never hold main text.
_ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "script", "style", "iframe"}
#: Elements that do not end a line.
_INLINE = set("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that hold text of any kind, such as a paragraph or a notice.
_BOX = {"div", "section"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Names in class, id and role that mark menus, notices, adverts and comments: ``cookie-notice``, but not ``no-sidebar``.
_WORD = (
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|footer|menu|nav|navbar|navigation|newsletter|notice"
    r"|popup|promo|related|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)"
)
_LABEL = re.compile(rf"{_WORD}(?:[-_]+{_WORD})*", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _labelled(attributes: str) -> bool:
    return any(_LABEL.fullmatch(name) for values in _NAMES.findall(attributes) for name in "".join(values).split())


#: Where a line stands: outside the article, at the start of a box in it, or elsewhere in it.
OUTSIDE, BOXED, PROSE = 0, 1, 2


def page_lines(page: str) -> list[tuple[str, int]]:
    """The lines of ``page`` outside menus, adverts and the like, each with its place: ``OUTSIDE``, ``BOXED`` or ``PROSE``.

    If every article stands inside such elements, those around it are wrappers and are kept.
    """
    marks = list(_MARKUP.finditer(page))
    lines = _lines(page, marks, {})
    if any(inside for _, inside in lines):
        return lines
    around = _around_articles(marks)
    return _lines(page, marks, around) if around else lines


def _around_articles(marks: list[re.Match]) -> set[int]:
    """Where the elements start that hold an article or main element."""
    around: set[int] = set()
    opened: dict[str, list[int]] = {}
    articles = [m.start() for m in marks if not m["end"] and (m["name"] or "").lower() in ("article", "main")]
    if not articles:
        return around
    for mark in marks:
        name = (mark["name"] or "").lower()
        if mark["end"]:
            start, end = opened[name].pop() if opened.get(name) else None, mark.start()
            if start is not None and (k := bisect_left(articles, start)) < len(articles) and articles[k] < end:
                around.add(start)
        elif name and not mark["more"].endswith("/"):
            opened.setdefault(name, []).append(mark.start())
    return around | {start for starts in opened.values() for start in starts if start < articles[-1]}


def _lines(page: str, marks: list[re.Match], kept: set[int]) -> list[tuple[str, int]]:
    """The lines outside skipped elements; those that start at ``kept`` are only skipped inside an article."""
    ends = Counter(m["name"].lower() for m in marks if m["end"])
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    at, skipped, depth, article, boxed = 0, "", 0, 0, False

    def close() -> None:
        if line := " ".join(html.unescape("".join(parts)).split()):
            lines.append((line, OUTSIDE if not article else BOXED if boxed else PROSE))
        parts.clear()

    for mark in marks:
        if not skipped:
            parts.append(page[at : mark.start()])
        at, name = mark.end(), (mark["name"] or "").lower()
        if not name:
            continue
        ends[name] -= bool(mark["end"])
        if skipped:
            if name == skipped and not mark["more"].endswith("/"):
                depth += -1 if mark["end"] else 1
                skipped = skipped if depth else ""
            continue
        if name not in _INLINE:
            close()
            if name not in _VOID:
                boxed = name in _BOX and not mark["end"]
        if name in ("article", "main"):
            article = max(0, article + (-1 if mark["end"] else 1))
        elif mark["end"] or name in _VOID or name in ("html", "body") or not ends[name] or not article and mark.start() in kept:
            continue
        elif name in _ASIDE or mark["more"] and _labelled(mark["more"]):
            close()
            skipped, depth = name, 1
    if not skipped:
        parts.append(page[at:])
    close()
    return lines


def shared_lines(lines: list[int], other: list[int]) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``other``.

    The n-th copy of a line is matched with the n-th copy in the other page,
    which keeps the work near-linear.
    """
    seen: Counter[int] = Counter()
    place = {}
    for j, line in enumerate(other):
        place[line, seen[line]] = j
        seen[line] += 1
    seen.clear()
    tails: list[int] = []
    last: list[int] = []
    before: dict[int, int] = {}
    for i, line in enumerate(lines):
        j = place.get((line, seen[line]))
        seen[line] += 1
        if j is None:
            continue
        k = bisect_left(tails, j)
        tails[k:] = [j, *tails[k + 1 :]] if k < len(tails) else [j]
        last[k:] = [i, *last[k + 1 :]] if k < len(last) else [i]
        before[i] = last[k - 1] if k else -1
    found, i = set(), last[-1] if last else -1
    while i >= 0:
        found.add(i)
        i = before[i]
    return found


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` with the main text of each row of ``pages(page_id, url, html)``.

    A null page and one without main text give an empty text. Copies of a page
    on its host get the same text. A page that has no different page on its
    host is judged by its markup alone. An article that loses more than half of
    its lines to its neighbour is another version of the same one and stays
    whole. Extra columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", "url", "html", host.alias("host"), path.alias("path"))
    parsed = stored(rows.mapInArrow(_parse, _PARSED), "page-lines")
    own = stored(_near_pages(parsed).where("n > 0").mapInArrow(_own_lines, "host string, page binary, n long, own array<boolean>"), "own-lines")
    compared = join_counted(parsed.where("compared"), own, ["host", "page"])
    kept = F.filter("lines", lambda _, i: F.get("places", i).isNull() | F.get("own", F.get("places", i)))
    kept = F.when(F.col("article") & (2 * F.size(kept) < F.size("lines")), F.col("lines")).otherwise(kept)
    alone = parsed.where("not compared").select("page_id", "url", F.array_join("lines", " ").alias("text"))
    return compared.select("page_id", "url", F.array_join(kept, " ").alias("text")).unionByName(alone)


_PARSED = (
    "page_id long, url string, host string, path string, page binary, compared boolean, article boolean,"
    " lines array<string>, places array<int>, hashes array<long>"
)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's lines, or those of its article, with a hash of every line and one of the page.

    ``places`` says which hash belongs to a line that the comparison may delete; it is null for the others.
    """
    kinds = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("host", pa.string()), ("path", pa.string())]
        + [("page", pa.binary()), ("compared", pa.bool_()), ("article", pa.bool_())]
        + [("lines", pa.list_(pa.string())), ("places", pa.list_(pa.int32())), ("hashes", pa.list_(pa.int64()))]
    )
    for batch in batches:
        found = []
        for page in batch.column("html"):
            lines = page_lines(page.as_py() or "")
            digests = [xxhash.xxh3_64_digest(line.encode()) for line, _ in lines]
            article = any(place for _, place in lines)
            kept = [i for i, (_, place) in enumerate(lines) if place or not article]
            places = [None if lines[i][1] == PROSE else i for i in kept]
            hashes = [int.from_bytes(d, "big", signed=True) for d in digests]
            compared = any(i is not None for i in places)
            found.append((xxhash.xxh3_128_digest(b"".join(digests)), compared, article, [lines[i][0] for i in kept], places, hashes))
        made = [pa.array([row[i] for row in found], kinds.field(4 + i).type) for i in range(6)]
        yield pa.RecordBatch.from_arrays([batch.column(n).cast(kinds.field(n).type) for n in ("page_id", "url", "host", "path")] + made, schema=kinds)


def _near_pages(parsed: DataFrame) -> DataFrame:
    """``(host, page, n, hashes, near)`` of each distinct page, with the lines of the one before it on its host, or else after it.

    ``n`` counts the copies with lines that the comparison may delete. A host may span many slices of
    the sorted pages, so each slice is given the pages at its borders.
    """
    place = ["host", "path", "page_id", "page"]
    first = F.min(F.struct("path", "page_id")).alias("first")
    distinct = parsed.where(F.size("hashes") > 0).groupBy("host", "page").agg(first, F.count_if("compared").alias("n"), F.any_value("hashes").alias("hashes"))
    ranged = distinct.select("host", "first.*", "page", "n", "hashes").repartitionByRange(*place)
    sliced = stored(ranged.withColumn("slice", F.spark_partition_id()), "distinct-pages")
    row = F.struct(*place, "hashes")
    borders = sliced.groupBy("slice").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    slices, inside = Window.orderBy("slice"), Window.partitionBy("slice").orderBy(*place)
    borders = borders.select("slice", F.lag("last").over(slices).alias("earlier"), F.lead("first").over(slices).alias("later"))
    near = sliced.withColumns({"before": F.lag(row).over(inside), "after": F.lead(row).over(inside)}).join(F.broadcast(borders), "slice")
    before, after = F.coalesce("before", "earlier"), F.coalesce("after", "later")
    lines = F.when(before["host"] == F.col("host"), before["hashes"]).when(after["host"] == F.col("host"), after["hashes"])
    return near.select("host", "page", "n", "hashes", lines.alias("near"))


def _own_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which lines the near page does not share."""
    for batch in batches:
        own = []
        for lines, near in zip(batch.column("hashes").to_pylist(), batch.column("near").to_pylist()):
            shared = shared_lines(lines, near or [])
            own.append([i not in shared for i in range(len(lines))])
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("host", "page", "n")), pa.array(own, pa.list_(pa.bool_()))], ["host", "page", "n", "own"])
