"""Removal of every byte that lies in a long string occurring elsewhere in the corpus.

Sorting all suffixes of a corpus takes many times its size on disk, so the
order is induced from a sample of them. Sampled suffixes start at anchors:
positions picked by the text around them alone, so that equal strings of the
sought length hold the same anchor at the same place. Anchors that occur once
rule out all strings around them. Where an anchor repeats, the sorted suffixes
and prefixes at it, with the lengths that neighbours have in common, tell for
every start before the anchor whether the same string starts anywhere else.

Spark's external sort and shuffle do the sorting by anchor, so no step has to
hold more than one batch of anchors in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import join_counted, stored

#: Length in bytes of an anchor.
GRAM = 16
#: Distinct surroundings of anchors that one batch holds in memory.
BATCH_ROWS = 100_000
#: Long texts are searched for anchors in overlapping parts of this many bytes.
_PART_BYTES = 1 << 23
_OFFSET = np.uint64((1 << 24) - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE_HASH = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)


def anchor_runs(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Assign every start of a ``length``-byte string in ``data`` to its anchor.

    The anchor is the 16-byte piece with the least hash inside the string, the
    first one on ties. Yields arrays: the anchors' hashes and positions, and the
    first start of each run and the one after its last.
    """
    for base in range(0, max(1, len(data) - length + 1), _PART_BYTES):
        part = np.frombuffer(data, np.uint8)[base : base + _PART_BYTES + length - 1]
        if len(part) < length:
            return
        hashes, step = _BYTE_HASH[part], 1
        while step < GRAM:
            hashes = hashes[:-step] * _MIX + (hashes[step:] ^ (hashes[step:] >> np.uint64(29)))
            step *= 2
        hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
        least, wide, step = (hashes & ~_OFFSET) | np.arange(len(hashes), dtype=np.uint64), length - GRAM + 1, 1
        while step * 2 <= wide:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        if wide > step:
            least = np.minimum(least[: step - wide], least[wide - step :])
        cuts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1], [True])))
        anchors = (least[cuts[:-1]] & _OFFSET).astype(np.int64)
        yield hashes[anchors].view(np.int64), anchors + base, cuts[:-1] + base, cuts[1:] + base


def remove_repeated_substrings(docs: DataFrame, length: int = 200, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else.

    ``docs(doc_id, text)`` is judged as UTF-8 and as given, not after removals;
    strings never cross documents. Returns per row ``doc_id, n_bytes,
    n_removed, n_spans, kept_sha256`` and ``removed``, the maximal removed runs
    as byte offsets ``start, end``. Null and short texts lose nothing. Rows
    that repeat a doc_id and its text repeat each other and so lose all that is
    long enough; extra columns are ignored.
    """
    found = stored(_anchors(docs, length), "anchors")
    keys = found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("context") != F.max("context")).alias("mixed"))
    keys = stored(keys.where("n > 1"), "repeated-anchors")
    repeated = stored(join_counted(found, keys, ["anchor"]), "repeated-places")
    place = F.struct("doc_id", "start", "starts", "back")
    contexts = repeated.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(place).alias("at"), F.first("mixed").alias("mixed"))
    contexts = stored(contexts.select("anchor", "context", "n", "at.*", "mixed"), "contexts")

    whole = join_counted(repeated, contexts.where("n > 1").select("anchor", "context", "n"), ["anchor", "context"])
    whole = whole.select("doc_id", "start", (F.col("start") + F.col("starts") + length - 1).alias("end"))
    partly = _induce(_surroundings(docs, contexts.where("mixed"), length), length, batch_rows)
    spans = whole.unionByName(partly).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start:long,end:long>>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"]
        for texts, spans in batches:
            yield pd.DataFrame([_cut((t or "").encode(), s) for t, s in zip(texts, spans)], columns=names)

    left = docs.select("doc_id", "text").alias("d").join(spans.alias("s"), F.expr("d.doc_id <=> s.doc_id"), "left")
    return left.select("d.doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """One row per anchor of each document, with a digest of all the strings assigned to it."""
    names = ["doc_id", "anchor", "context", "start", "starts", "back"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                data = (text.as_py() or "").encode()
                for hashes, places, first, after in anchor_runs(data, length):
                    back = places - first
                    spans = zip(first.tolist(), (after + length - 1).tolist(), back.tolist())
                    context = np.array([digest(data[i:j], seed) for i, j, seed in spans], np.uint64).view(np.int64)
                    columns = [pa.repeat(doc_id.cast(pa.int64()), len(places)), hashes, context, first, after - first, back]
                    yield pa.record_batch([pa.array(c).cast(k) for c, k in zip(columns, kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(anchors, "doc_id long, anchor long, context long, start long, starts int, back int")


_PIECE = "anchor long, low int, high int, n long, doc_id long, start long, starts int, back int, piece binary"


def _surroundings(docs: DataFrame, contexts: DataFrame, length: int) -> DataFrame:
    """The text around one place of each distinct context."""
    wanted = contexts.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "n", "start", "starts", "back")).alias("places"))
    both = docs.select("doc_id", "text").alias("d").join(wanted.alias("w"), F.expr("d.doc_id <=> w.doc_id")).select("d.doc_id", "text", "places")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("anchor", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("n", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("starts", pa.int32()), ("back", pa.int32()), ("piece", pa.binary())])
        for batch in batches:
            for doc_id, text, places in zip(*(batch.column(i) for i in range(3))):
                data, key = text.as_py().encode(), doc_id.as_py()
                rows = [
                    p | {"doc_id": key, "low": 0, "high": length - GRAM, "piece": data[p["start"] : p["start"] + p["starts"] + length - 1]}
                    for p in places.as_py()
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return both.mapInArrow(pieces, _PIECE)


def _induce(pieces: DataFrame, length: int, batch_rows: int) -> DataFrame:
    """Spans ``doc_id, start, end`` of contexts that occur once but share strings with others of their anchor.

    An anchor with more contexts than a batch holds is divided: strings that
    hold it in the first and in the second half of the possible places go
    apart, each half keyed by the text that all of its strings share.
    """
    pieces, out = stored(pieces, "surroundings"), []
    while True:
        large = pieces.groupBy("anchor").count().where(F.col("count") > batch_rows).select("anchor")
        large = stored(large, "large-anchors")
        if large.isEmpty():
            break
        apart = stored(_halve(pieces.join(large, "anchor"), length), "divided-anchors")
        pieces = pieces.join(large, "anchor", "left_anti")
        single = apart.where("low = high")
        twice = single.groupBy("anchor").count().where("count > 1").select("anchor")
        at = F.col("start") + F.col("back") - F.col("low")
        out.append(single.where("n = 1").join(twice, "anchor").select("doc_id", at.alias("start"), (at + length).alias("end")))
        pieces = pieces.unionByName(apart.where("low < high"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            if sum(map(len, held)) < batch_rows:
                continue
            rows = pa.concat_tables(held)
            anchors = rows.column("anchor").to_numpy()
            full = int(np.searchsorted(anchors, anchors[-1]))
            if full:
                yield _shared_spans(rows.slice(0, full), length)
            held = [rows.slice(full)]
        if held:
            yield _shared_spans(pa.concat_tables(held), length)

    spans = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(solve, "doc_id long, start long, end long")
    for more in out:
        spans = spans.unionByName(more)
    return spans


def _halve(pieces: DataFrame, length: int) -> DataFrame:
    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                middle = (row["low"] + row["high"]) // 2
                for low, high in ((row["low"], middle), (middle + 1, row["high"])):
                    if low <= row["back"] and high > row["back"] - row["starts"] and low <= high:
                        shared = _between(row["piece"], row["back"] - low, row["back"] - high + length)
                        key = xxhash.xxh3_64_intdigest(shared, low * length + high)
                        rows.append(row | {"anchor": key - (1 << 63), "low": low, "high": high})
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    return pieces.select(*(part.split()[0] for part in _PIECE.split(", "))).mapInArrow(halves, _PIECE)


def _between(piece: bytes, start: int, end: int) -> bytes:
    return piece[max(0, start) : end]


def _shared_spans(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Compare the contexts of each anchor in ``rows`` and report what single ones share.

    A string that starts ``d`` bytes before the anchor is shared when two
    contexts agree on the ``d`` bytes before it and on the rest after it. Both
    are classes of a sorted order, read off the common lengths of neighbours.
    """
    group = np.unique(rows.column("anchor").to_numpy(), return_inverse=True)[1]
    low, high, n, start, starts, back = (rows.column(c).to_numpy() for c in ("low", "high", "n", "start", "starts", "back"))
    reach = length - GRAM
    before, after = np.zeros((2, len(group), reach), np.uint8)
    for i, (piece, at) in enumerate(zip(rows.column("piece").to_pylist(), back.tolist())):
        data = np.frombuffer(piece, np.uint8)
        before[i, : min(at, reach)] = data[:at][::-1][:reach]
        rest = data[at + GRAM : at + GRAM + reach]
        after[i, : len(rest)] = rest
    prefixes, suffixes = _common_lengths(group, before), _common_lengths(group, after)
    shared = np.zeros((len(group), reach + 2), np.int8)
    for d in range(reach + 1):
        here = np.flatnonzero((d <= np.minimum(back, high)) & (d >= np.maximum(back - starts + 1, low)))
        if not len(here):
            continue
        both = _classes(*prefixes, d)[here] * len(group) + _classes(*suffixes, reach - d)[here]
        order = np.argsort(both)
        equal = both[order[1:]] == both[order[:-1]]
        shared[here[order[1:][equal]], reach - d + 1] = shared[here[order[:-1][equal]], reach - d + 1] = 1
    shared[n > 1] = 0
    edges = np.diff(np.pad(shared, ((0, 0), (0, 1))), axis=1)
    row, first = np.nonzero(edges == 1)
    last = np.nonzero(edges == -1)[1]
    anchor = start[row] + back[row]
    doc_ids = rows.column("doc_id").combine_chunks().take(pa.array(row))
    return pa.record_batch([doc_ids, pa.array(anchor - reach + first), pa.array(anchor - reach + last - 1 + length)], ["doc_id", "start", "end"])


def _common_lengths(group: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of ``texts`` within groups, and how many bytes each shares with the one before."""
    keyed = np.concatenate([group.astype(">u4").view(np.uint8).reshape(-1, 4), texts], axis=1)
    order = np.argsort(np.ascontiguousarray(keyed).view(f"S{keyed.shape[1]}").ravel(), kind="stable")
    differ = keyed[order[1:]] != keyed[order[:-1]]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), keyed.shape[1]) - 4
    return order, np.concatenate(([-1], np.where(common < 0, -1, common)))


def _classes(order: np.ndarray, common: np.ndarray, size: int) -> np.ndarray:
    """Numbers that are equal where the group and the first ``size`` bytes are."""
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(common < size) - 1
    return out


def _cut(data: bytes, spans: np.ndarray | None) -> tuple:
    merged: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans) if spans is not None else ():
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    kept, at = hashlib.sha256(), 0
    for start, end in merged:
        kept.update(data[at:start])
        at = end
    kept.update(data[at:])
    removed = [{"start": s, "end": e} for s, e in merged]
    return len(data), sum(e - s for s, e in merged), len(merged), kept.hexdigest(), removed
