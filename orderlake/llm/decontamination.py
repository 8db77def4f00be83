"""Finding benchmark items inside training documents, in Spark SQL functions only.

Every 13-word window of an item is looked up in the documents. A window can
only occur where its longest word does, so documents are scanned word by word
for those words, and whole windows are built and compared just around them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of digits, letters and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Up to this many marker words and windows are sent to every task; beyond it
#: all windows are built and matched by a shuffled join.
BROADCAST_ITEMS = 200_000


def words_of(text: Column) -> Column:
    """The words of ``text`` in order, as written; none for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(f"({WORD})")), F.array().cast("array<string>"))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """``(window, words, marker, items)``: the distinct windows of ``benchmark(item_id, text)``.

    An item with fewer than ``size`` words, but not none, is one window.
    ``marker`` is the window's longest word; ``items`` are the items that hold it.
    """
    items = benchmark.select("item_id", words_of(_lower_ascii(F.col("text"))).alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    parts = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("part"))
    longest = F.array_max(F.transform("part", lambda w: F.struct(F.length(w), w.alias("word")))).getField("word")
    windows = parts.select("item_id", F.array_join("part", " ").alias("window"), F.size("part").alias("words"), longest.alias("marker"))
    return windows.groupBy("window", "words", "marker").agg(F.collect_set("item_id").alias("items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13, broadcast_items: int = BROADCAST_ITEMS) -> DataFrame:
    """Which words of ``docs(doc_id, text)`` lie inside windows of ``benchmark(item_id, text)``.

    Returns one row per doc_id: ``n_words``, ``n_hit`` (words inside any
    occurring window), ``items`` (ids of the items with occurring windows) and
    ``contaminated``: at least one word in twenty is hit. Null and empty texts
    have no words; an empty benchmark hits nothing; repeated rows of a doc_id
    count once and extra columns are ignored.
    """
    windows = benchmark_windows(benchmark, size)
    lengths = [r["words"] for r in windows.select("words").distinct().collect()]
    markers = [r["marker"] for r in windows.select(F.lower("marker").alias("marker")).distinct().limit(broadcast_items + 1).collect()]
    small = len(markers) <= broadcast_items and windows.limit(broadcast_items + 1).count() <= broadcast_items

    held = docs.select("doc_id", words_of(F.col("text")).alias("w"))
    if small:
        marked = F.transform("w", lambda w, i: F.when(F.lower(w).isin(markers), i + 1))
        at = F.filter(marked, lambda i: i.isNotNull())
    else:
        at = F.when(F.size("w") > 0, F.sequence(F.lit(1), F.size("w"))).otherwise(F.array().cast("array<int>"))
    held = held.withColumn("at", at)
    none = F.array().cast("array<struct<start:int,words:int,window:string>>")
    found = F.concat(none, *(_windows_around("at", "w", n) for n in lengths))
    rows = held.select("doc_id", F.size("w").alias("n_words"), F.explode_outer(found).alias("near"))
    rows = rows.select("doc_id", "n_words", "near.*")
    known = windows.select("window", "items")
    hits = rows.join(F.broadcast(known) if small else known, "window", "left")

    span = F.when(F.col("items").isNotNull(), F.struct("start", "words"))
    by_doc = hits.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.collect_set(span).alias("spans"), F.collect_set("items").alias("items")
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["words"] - 1)))
    n_hit = F.size(F.array_distinct(covered)).cast("long")
    return by_doc.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.array_distinct(F.flatten("items")).alias("items")
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def _windows_around(at: str, words: str, size: int) -> Column:
    """The windows of ``size`` words that hold a word at one of the positions ``at``, in lower case."""
    last = F.size(words) - size + 1
    near = F.transform(
        F.filter(at, lambda p: F.greatest(p - size + 1, F.lit(1)) <= F.least(p, last)),
        lambda p: F.sequence(F.greatest(p - size + 1, F.lit(1)), F.least(p, last)),
    )
    return F.transform(
        F.array_distinct(F.flatten(near)),
        lambda start: F.struct(
            start.alias("start"), F.lit(size).alias("words"), _lower_ascii(F.array_join(F.slice(words, start, size), " ")).alias("window")
        ),
    )
