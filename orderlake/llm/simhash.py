"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

Each text gets a 64-bit fingerprint: a bit is set when more than half of the
hashes of its word shingles set it. Fingerprints that differ in few bits link
their documents. Links are found by walking a binary trie against itself: a
pair of trie nodes carries the number of bits its two prefixes differ in, and
the walk drops the pair once that number exceeds the allowance.

Fingerprints that differ in at most three bits agree in one of their four
quarters. Each is therefore turned so that every quarter comes first once, and
only tries with equal first bits are walked: four copies of each fingerprint,
however many there are, in tries that are independent of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.storage import stored

#: Fingerprints are dealt over so many tries that one holds about this many.
TRIE_ROWS = 1 << 14
#: At least this many first bits are equal in a trie, so small inputs run in parallel too.
LEAST_DEPTH = 3
_HASH_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16
_LEAF_ROWS = 16
_PAIRS_COMPARED = 1 << 9
_PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: str | None, words: int) -> int:
    """The signed 64-bit SimHash of ``text`` over shingles of ``words`` words; 0 without words."""
    tokens = (text or "").encode().lower().split()
    if len(tokens) < words:
        shingles: list[bytes] = [b" ".join(tokens)] if tokens else []
    else:
        shingles = list(map(b" ".join, zip(*(tokens[i:] for i in range(words)))))
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for start in range(0, len(shingles), _SHINGLES_AT_ONCE):
        part = [digest(s, _HASH_SEED) for s in shingles[start : start + _SHINGLES_AT_ONCE]]
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(shingles)).view(">i8")[0])


def simhash(text: Column, words: int) -> Column:
    """A long column with the fingerprint of each text."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return fingerprints(text)


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs(doc_id, text)``.

    ``fingerprint`` is the signed 64-bit SimHash; ``component_id`` is the least
    doc_id that can be reached over fingerprints at most ``max_bits`` apart,
    the document's own included. Null and empty texts have fingerprint 0 and
    link like any other; rows with a null doc_id keep a null component unless
    their fingerprint links to others. Repeated rows give repeated results and
    extra columns are ignored.
    """
    prints = stored(docs.select("doc_id", simhash(F.col("text"), words).alias("fingerprint")), "fingerprints")
    least = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(least, max_bits))
    named = least.join(groups, least.least_id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "least_id").alias("component_id")
    )
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def link_fingerprints(least: DataFrame, max_bits: int, trie_rows: int = TRIE_ROWS) -> DataFrame:
    """Edges ``(a, b)`` that connect the ``least_id`` of fingerprints at most ``max_bits`` apart.

    ``least`` holds distinct fingerprints. Each task returns a spanning forest
    of the links it finds, not every pair, so a dense group stays small.
    """
    parts = max_bits + 1
    depth = min(64 // parts, max(LEAST_DEPTH, (least.count() // trie_rows).bit_length()))
    turns = [64 * part // parts for part in range(parts)]
    turned = [F.shiftleft("fingerprint", by).bitwiseOR(F.shiftrightunsigned("fingerprint", (64 - by) % 64)) for by in turns]
    dealt = least.where("least_id is not null").select("least_id", F.posexplode(F.array(*turned)).alias("part", "turned"))

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(turned=rows.turned.to_numpy().astype(np.uint64)).drop_duplicates("turned").sort_values("turned")
        ids, roots = rows.least_id.to_numpy(), _walk(rows.turned.to_numpy(), max_bits)
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        return pd.DataFrame({"a": ids[linked], "b": ids[roots[linked]]})

    return dealt.groupBy("part", F.shiftrightunsigned("turned", 64 - depth)).applyInPandas(solve, "a long, b long")


def _walk(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Roots of the link forest over sorted, distinct ``prints``.

    A frontier of node pairs goes down one bit at a time. Nodes are ranges of
    the sorted array. Pairs of small nodes are compared directly; the others
    are split into their children, in blocks so that memory stays bounded.
    """
    parent = np.arange(len(prints))
    stack = [(0, np.array([[0, len(prints), 0, len(prints)]], np.int64))]
    while stack:
        depth, pairs = stack.pop()
        if len(pairs) > _PAIRS_AT_ONCE:
            stack += [(depth, pairs[i : i + _PAIRS_AT_ONCE]) for i in range(0, len(pairs), _PAIRS_AT_ONCE)]
            continue
        small = np.maximum(pairs[:, 1] - pairs[:, 0], pairs[:, 3] - pairs[:, 2]) <= _LEAF_ROWS
        _compare(prints, pairs[small], max_bits, parent)
        pairs = pairs[~small]
        if not len(pairs):
            continue
        bit = np.uint64(1 << (63 - depth))
        above = np.uint64((~((1 << (64 - depth)) - 1)) & 0xFFFFFFFFFFFFFFFF)
        a, b = (_children(prints, pairs[:, k], pairs[:, k + 1], above, bit) for k in (0, 2))
        twin = (pairs[:, 0] == pairs[:, 2]) & (pairs[:, 1] == pairs[:, 3])
        down = []
        for i in (0, 1):
            for j in (0, 1):
                new = np.stack([*a[i], *b[j]], axis=1)
                keep = (new[:, 0] < new[:, 1]) & (new[:, 2] < new[:, 3]) & ~(twin & (i > j))
                down.append(new[keep])
        new = np.concatenate(down)
        prefix = np.uint64((~((1 << (63 - depth)) - 1)) & 0xFFFFFFFFFFFFFFFF)
        differ = np.bitwise_count((prints[new[:, 0]] ^ prints[new[:, 2]]) & prefix)
        if len(new := new[differ <= max_bits]):
            stack.append((depth + 1, new))
    return parent


def _children(prints: np.ndarray, low: np.ndarray, high: np.ndarray, above: np.uint64, bit: np.uint64) -> list:
    """The ranges of both children of trie nodes."""
    cut = np.clip(np.searchsorted(prints, (prints[low] & above) | bit), low, high)
    return [(low, cut), (cut, high)]


def _compare(prints: np.ndarray, pairs: np.ndarray, max_bits: int, parent: np.ndarray) -> None:
    """Compare the members of each small node pair and merge those that link.

    Every node is read at full leaf width. What lies beyond its end are other
    fingerprints of the same arrays, whose links are just as real.
    """
    across = np.arange(_LEAF_ROWS)
    for start in range(0, len(pairs), _PAIRS_COMPARED):
        part = pairs[start : start + _PAIRS_COMPARED]
        i = np.minimum(part[:, :1] + across, len(prints) - 1)
        j = np.minimum(part[:, 2:3] + across, len(prints) - 1)
        near = np.bitwise_count(prints[i][:, :, None] ^ prints[j][:, None, :]) <= max_bits
        pair, x, y = np.unravel_index(np.flatnonzero(near), near.shape)
        _merge(parent, i[pair, x], j[pair, y])


def _merge(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    while len(i):
        low, high = np.minimum(parent[i], parent[j]), np.maximum(parent[i], parent[j])
        apart = low != high
        i, j, low, high = i[apart], j[apart], low[apart], high[apart]
        if not len(i):
            return
        np.minimum.at(parent, high, low)
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up
