"""Removal of text that repeats anywhere in the corpus, keeping the first occurrence.

The units compared are runs of whole lines. One starts at every line and ends as
soon as it has ``min_words`` words, so short lines count together with their
neighbours: a phrase that many documents happen to use stays, a passage that
was copied goes, short lines included.

A copied passage may also start and end inside lines or be wrapped differently.
To find it, the text is cut a second time at words chosen by their own hash, so
that copies are cut alike wherever they stand, and runs of these pieces are
compared in the same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import stored


#: Of so many neighbouring words, one at least starts a piece.
PIECE_WORDS = 24
_WORD = re.compile(r"\S+")


def line_digests(docs: DataFrame, min_words: int = 1, passages: bool = False) -> DataFrame:
    """``(doc_id, start, end, digest)`` of each run of lines with at least ``min_words`` words.

    Offsets count code points, ``end`` exclusive, without the last newline. Lines
    are compared in lower case with white space collapsed; blank ones are passed
    over. Lines too near the end for a run of their own are in one that ends with
    the text. A text with fewer words is one run. With ``passages``, the runs of
    pieces that don't depend on lines are added.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                runs = _runs(_lines(text), min_words) + (_runs(_pieces(text), min_words) if passages else [])
                ids += [doc_id] * len(runs)
                found += runs
            starts, ends, hashes = zip(*found) if found else ((), (), ())
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(c, k) for c, k in zip((ids, starts, ends, hashes), kinds)], ["doc_id", "start", "end", "digest"])

    return docs.select("doc_id", "text").mapInArrow(digests, "doc_id long, start long, end long, digest binary")


def _lines(text: str) -> list[tuple[int, int, int, bytes]]:
    """Start, end, number of words and digest of each line that isn't blank."""
    lines, at = [], 0
    for line in text.split("\n"):
        if words := line.lower().split():
            lines.append((at, at + len(line), len(words), xxhash.xxh3_128_digest(" ".join(words).encode())))
        at += len(line) + 1
    return lines


def _pieces(text: str) -> list[tuple[int, int, int, bytes]]:
    """The same of pieces of at most ``PIECE_WORDS`` words; where they start depends on the words around only."""
    spans = [word.span() for word in _WORD.finditer(text)]
    if not spans:
        return []
    hashes = np.array([xxhash.xxh3_64_intdigest(text[a:b].lower().encode()) for a, b in spans], np.uint64)
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[1:]
    cuts = {0, len(spans)}
    if len(pairs) >= PIECE_WORDS:
        least = np.lib.stride_tricks.sliding_window_view(pairs, PIECE_WORDS).argmin(axis=1)
        cuts.update(np.unique(least + np.arange(len(least))).tolist())
    edges = sorted(cuts)
    return [(spans[i][0], spans[j - 1][1], j - i, xxhash.xxh3_128_digest(hashes[i:j].tobytes())) for i, j in zip(edges, edges[1:])]


def _runs(lines: list[tuple[int, int, int, bytes]], min_words: int) -> list[tuple[int, int, bytes]]:
    """Start, end and digest of each run of ``lines``."""
    edges, last, held = [], 0, 0
    for first in range(len(lines)):
        while last < len(lines) and held < min_words:
            held += lines[last][2]
            last += 1
        if held < min_words:
            break
        edges.append((first, last))
        held -= lines[first][2]
    if lines and (not edges or edges[-1][1] < len(lines)):
        first, held = len(lines), 0
        while first > 0 and held < min_words:
            first -= 1
            held += lines[first][2]
        edges.append((first, len(lines)))
    return [(lines[i][0], lines[j - 1][1], xxhash.xxh3_128_digest(b"".join(x[3] for x in lines[i:j]))) for i, j in edges]


def remove_repeated_lines(docs: DataFrame, min_words: int = 1, passages: bool = False) -> DataFrame:
    """``docs(doc_id, text)`` without runs of lines that occurred before, by doc_id and then by position.

    A run is as long as it takes for ``min_words`` words; with 1, each line is
    compared on its own. An occurrence that overlaps the first one stays.

    With ``passages``, copied text inside lines goes too. A passage that others
    surround may keep some words at its edges, fewer than two pieces on each side.

    Returns ``doc_id, text, n_removed, removed``: what is left, with the
    newline of a removed line gone too, and the ``start, end`` of each removed
    line, or part of one, in the original text. Blank lines outside removed runs and a null text
    stay. Rows that share a doc_id share the removals, rows without one keep
    all lines; extra columns are ignored.
    """
    lines = stored(line_digests(docs, min_words, passages), "line-digests")
    counted = lines.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "end")).alias("first"))
    first = stored(counted.where("n > 1").select("digest", F.struct("first.doc_id", "first.end").alias("first")), "repeated-lines")
    later = lines.join(first, "digest").where(F.struct("doc_id", "start") > F.col("first"))
    removed = later.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("runs"))

    @F.pandas_udf("text string, removed array<struct<start:bigint,end:bigint>>")
    def without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, runs in batches:
            yield pd.DataFrame([(t, []) if t is None or r is None else _cut(t, r) for t, r in zip(texts, runs)], columns=["text", "removed"])

    found = docs.select("doc_id", "text").join(removed, "doc_id", "left")
    found = found.select("doc_id", "text", F.when(F.col("runs").isNotNull(), without("text", "runs")).alias("cut"))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return found.select(
        "doc_id",
        F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.col("cut.text")).alias("text"),
        F.coalesce(F.size("cut.removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("cut.removed", none).alias("removed"),
    )


def _cut(text: str, runs: list[dict]) -> tuple[str, list[dict]]:
    """``text`` without the lines of ``runs``, which are sorted and may overlap, and where these lines were."""
    merged: list[list[int]] = []
    for run in runs:
        if merged and run["start"] <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], run["end"])
        else:
            merged.append([run["start"], run["end"]])
    kept, lines, at = [], [], 0
    for start, end in merged:
        kept.append(text[at:start])
        at = start
        for line in text[start:end].split("\n"):
            lines.append({"start": at, "end": at + len(line)})
            at += len(line) + 1
    return "".join([*kept, text[at:]]), lines
