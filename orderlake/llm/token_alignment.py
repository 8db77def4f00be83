"""Which tokens of two tokenizers cover the same text, document by document.

Both tokenizers cut the same bytes. In each batch, ``merge_asof`` finds for the
start of every token the other side's token that covers it, in both directions;
together these are all pairs of overlapping tokens. Where tokens of both sides
end at the same byte, the text falls into groups that match as a whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import join_counted, stored

BATCH_CHARS = 1_000_000  # texts that are aligned together hold about so many characters
BROADCAST_PAIRS = 2_000_000  # up to so many different pairs of token ids are sent to every task
ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,n:int>>"
#: How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class TokenizerFiles:
    """A byte-level vocabulary (JSON) and a sentence-piece model with byte fallback that puts a space before the text."""

    byte_level: str
    piece: str

    @classmethod
    def in_folder(cls, folder: str | None = None) -> TokenizerFiles:
        """The two public vocabularies in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        return cls(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


class Side:
    """One tokenizer's ids as bytes, and as text that is followed by a mark."""

    def __init__(self, encode, token_bytes: list[bytes], marks: str):
        self.encode, self.token_bytes = encode, token_bytes
        self.lengths = np.array([len(t) for t in token_bytes])
        self.texts = np.array([f"{i}{mark}" for mark in marks for i in range(len(token_bytes))], dtype=object)

    def frame(self, ids: list[list[int]]) -> pd.DataFrame:
        """One row per token: its document, its id and the bytes it covers, counted over the whole batch."""
        flat = np.concatenate([np.asarray(i, dtype=np.int64) for i in ids])
        end = np.cumsum(self.lengths[flat])
        doc = np.repeat(np.arange(len(ids)), [len(i) for i in ids])
        return pd.DataFrame({"doc": doc, "start": end - self.lengths[flat], "id": flat, "end": end})


@lru_cache(maxsize=2)
def _sides(files: TokenizerFiles) -> tuple[Side, Side]:
    return _byte_level(files.byte_level), _pieces(files.piece)


def _byte_level(path: str) -> Side:
    """The byte-level vocabulary, whose ids must follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    shown = [b for b in range(256) if chr(b).isprintable() and b != ord(" ")]
    hidden = [b for b in range(256) if b not in shown]
    as_byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    order = [model["vocab"][m] for m in merged]
    if order != sorted(order):
        raise ValueError(f"{path}: the ids of the vocabulary don't follow the order of its merges")
    ranks = {bytes(as_byte[c] for c in t): model["vocab"][t] for t in [*as_byte, *merged]}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    token_bytes = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        token_bytes[i] = token
    return Side(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], token_bytes, ",|")


def _pieces(path: str) -> Side:
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def token(i: int) -> bytes:
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    return Side(lambda texts: model.encode(texts, num_threads=1), [token(i) for i in range(len(model))], ",;")


def align_tokens(docs: DataFrame, files: TokenizerFiles, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the two tokenizers' cuts of every text fit together; one row for each row of ``docs``.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the smallest stretches
    that both sides cover with whole tokens. ``groups`` lists their ids, as in
    ``a1,a2|b1;a3|b2,b3``. ``links`` are the pairs of ids whose tokens overlap,
    with the number ``n`` of such pairs of tokens.

    Null and empty texts have no tokens, nor have texts that one of the
    tokenizers doesn't give back byte for byte. ``key`` may be null or repeat;
    other columns are left out.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _sides(files)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            place = np.cumsum([len(t or "") for t in texts]) // BATCH_CHARS
            edges = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(texts)]
            for start, end in zip(edges, edges[1:]):
                found = align_texts(texts[start:end], a, b)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), *found.columns], ["key", *found.schema.names])

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(align, f"key {key_type}, {ALIGNED}").withColumnRenamed("key", key)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, count, best``: how many links of all documents hold each pair of ids.

    ``best`` tells whether no other pair with the same ``b`` has more links.
    """
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count"))
    counts = stored(counts, "pairs")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``aligned`` without ``links`` but with ``n_links``, ``n_best`` and ``count_sum``.

    These are the number of links, of links that hold their ``b`` id's most
    frequent pair, and the sum of the pairs' counts over the links.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    pairs = stored(pair_counts(rows), "pairs")
    links = rows.select("_row", F.inline("links")).withColumnRenamed("n", "times")
    if pairs.count() <= broadcast_pairs:
        known = links.join(F.broadcast(pairs), ["a", "b"])
    else:
        known = join_counted(links, pairs.withColumn("n", F.col("count")), ["a", "b"])
    sums = known.groupBy("_row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    return rows.drop("links").join(sums, "_row", "left").drop("_row").fillna(0, ["n_links", "n_best", "count_sum"])


def align_texts(texts: list[str | None], a: Side, b: Side) -> pa.RecordBatch:
    """Group and link the tokens of each text; see ``align_tokens`` for the columns."""
    ids_a, ids_b = a.encode([t or "" for t in texts]), b.encode([t or "" for t in texts])
    for i, text in enumerate(texts):
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join([s.token_bytes[t] for t in ids[i]]) != whole for s, ids in ((a, ids_a), (b, ids_b))):
            ids_a[i], ids_b[i] = [], []
    one, two = a.frame(ids_a), b.frame(ids_b)

    covering = pd.merge_asof(one, two, on="start", by="doc", suffixes=("_a", "_b"))
    other = two.assign(at=two["start"])
    inside = pd.merge_asof(other, one.assign(first=one["start"]), on="start", by="doc", suffixes=("_b", "_a"))
    inside = inside[inside["first"] != inside["at"]]
    links = pd.concat([covering[["doc", "id_a", "id_b"]], inside[["doc", "id_a", "id_b"]]])

    cuts = np.intersect1d(one["end"], two["end"], assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, one["end"]), np.searchsorted(cuts, two["end"])
    last_a, last_b = np.isin(one["end"], cuts), np.isin(two["end"], cuts)
    marked = np.empty(len(one) + len(two), dtype=object)
    marked[np.arange(len(one)) + np.searchsorted(group_b, group_a)] = a.texts[one["id"] + last_a * len(a.lengths)]
    marked[np.arange(len(two)) + np.searchsorted(group_a, group_b, side="right")] = b.texts[two["id"] + last_b * len(b.lengths)]

    n_a, n_b = np.array([len(i) for i in ids_a]), np.array([len(i) for i in ids_b])
    n_groups = np.bincount(one["doc"][last_a], minlength=len(texts))
    edges = np.append(0, np.cumsum(n_a + n_b))
    groups = ["".join(marked[s:e].tolist())[:-1] for s, e in zip(edges, edges[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(groups), _counted(links, len(texts), len(b.lengths))],
        ["n_a", "n_b", "n_groups", "groups", "links"],
    )


def _counted(links: pd.DataFrame, docs: int, width: int) -> pa.ListArray:
    """Each document's different pairs of ids, with how many of its links hold them."""
    doc, pair = links["doc"].to_numpy(), links["id_a"].to_numpy() * width + links["id_b"].to_numpy()
    keys, n = np.unique((doc << 40) + pair, return_counts=True)
    pair = keys & ((1 << 40) - 1)
    fields = [pa.array(x.astype(np.int32)) for x in (pair // width, pair % width, n)]
    starts = np.searchsorted(keys >> 40, np.arange(docs + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(starts), pa.StructArray.from_arrays(fields, ["a", "b", "n"]))
