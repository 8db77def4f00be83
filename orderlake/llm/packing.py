"""Best-fit packing of tokenized documents into fixed-length training sequences.

The plan is made over how many pieces have each length, not over documents:
at most ``capacity`` counts, whatever the size of the corpus. Pieces then take
the planned places by their rank among the pieces of equal length.
"""

from __future__ import annotations

import functools
import json
import os
import re
import string
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.llm.storage import stored

#: Word encodings that a worker keeps; the store is emptied when it is full.
CACHED_WORDS = 1 << 19
#: Pieces of one length are ranked in groups of about this many.
RANKED_TOGETHER = 1 << 17
_TEXTS_AT_ONCE = 1000
_TAIL = ".,!?$%&*#"
#: Control characters that ``str.split`` takes for white space and tokenizers do not.
_NO_SPACE = "\x1c\x1d\x1e\x1f"
_SPACE = re.compile(f"[^\\S{_NO_SPACE}]+")
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordEncoder:
    """Token ids of texts under a BPE tokenizer that drops white space and marks word ends.

    Such a tokenizer treats white-space separated words independently, so each
    distinct word is encoded once. A word of letters followed by plain
    punctuation is split there first, since the tokenizer splits there too.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._plain = _plain_words(json.loads(tokenizer_json)["model"])
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        # A to Z first: the tokenizer does the same, and fewer different words are left to learn.
        split = [_words(text.encode().lower().decode()) for text in texts]
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        self._learn(set().union(*split).difference(self._known))
        return [b"".join(map(self._known.__getitem__, words)) for words in split]

    def _learn(self, words: set[str]) -> None:
        known, plain, letters, others, later = self._known, set(), set(), set(), []
        for word in words:
            stem = word.rstrip(_TAIL)
            lower = stem.lower()
            if not lower.isalpha():
                others.add(word)
                continue
            if stem.isascii():
                stem = lower
                if stem not in known:
                    plain.add(stem)
            elif stem not in known:
                letters.add(stem)
            if stem != word:
                tail = word[len(stem) :]
                if tail and tail not in known:
                    others.add(tail)
                later.append((word, stem, tail))
        marked = "".join([word[:-1] + word[-1].upper() for word in plain])
        self._keep_runs(list(plain), self._plain.encode_ordinary(marked))
        others |= self._encode_letters(list(letters))
        left = list(others)
        for word, encoding in zip(left, self._tokenizer.encode_batch(left, add_special_tokens=False)):
            known[word] = array("I", encoding.ids).tobytes()
        for word, stem, tail in later:
            known[word] = known[stem] + known[tail] if tail else known[stem]

    def _encode_letters(self, words: list[str]) -> set[str]:
        """Encode words of letters in one call; each is one run of ids closed by a word-end id.

        Returns the words still to be encoded: all of them if the runs don't match the words.
        """
        return set() if self._keep_runs(words, self._tokenizer.encode(" ".join(words), add_special_tokens=False).ids) else set(words)

    def _keep_runs(self, words: list[str], found: list[int]) -> bool:
        """Deal the ids ``found`` for all ``words`` to them; false if there aren't as many runs as words."""
        ids = np.array(found, "<u4")
        ends = (4 * np.flatnonzero(self._ends[ids]) + 4).tolist()
        if len(ends) != len(words):
            return False
        data = ids.tobytes()
        self._known.update(zip(words, (data[start:end] for start, end in zip([0, *ends], ends))))
        return True


def _plain_words(model: dict) -> tiktoken.Encoding:
    """An encoder of words of the letters a to z, run together, each with its last letter in upper case.

    The vocabulary has no upper case, so an upper-case letter can stand for one
    that ends a word. Merges apply in the order of their ids.
    """
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    order = [model["vocab"][m] for m in merged]
    if order != sorted(order):
        raise ValueError("the ids of the tokenizer's vocabulary don't follow the order of its merges")
    letters = [c + end for c in string.ascii_lowercase for end in ("", "</w>")]
    ranks = {}
    for token in letters + merged:
        stem = token.removesuffix("</w>")
        if stem.isascii() and stem.isalpha():
            ranks[(stem if stem == token else stem[:-1] + stem[-1].upper()).encode()] = model["vocab"][token]
    return tiktoken.Encoding("words", pat_str="[a-z]*[A-Z]", mergeable_ranks=ranks, special_tokens={})


def _words(text: str) -> list[str]:
    return [w for w in _SPACE.split(text) if w] if any(c in text for c in _NO_SPACE) else text.split()


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder, kept from task to task."""
    return WordEncoder(tokenizer_json)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and cut what is longer than ``capacity``.

    Each document's ids end with ``separator``; a null text counts as empty and
    so is one piece of length 1. Returns ``doc_id, piece, start, length,
    ids_crc32``, where the checksum covers the piece's little-endian 32-bit ids.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        end, width = np.array([separator], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            out: list[tuple] = []
            parts = (batch.slice(i, _TEXTS_AT_ONCE) for i in range(0, len(batch), _TEXTS_AT_ONCE))
            encoded = chain.from_iterable(encoder.encode([text or "" for text in part.column(1).to_pylist()]) for part in parts)
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded):
                ids += end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*out) if out else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def plan_sequences(lengths: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best-fit decreasing over ``lengths`` (length -> number of pieces).

    Sequences with equal room are kept as one run. A piece goes to the run with
    the least room that still fits it, and keeps going there while it fits.
    Returns runs ``length, rank, per, sequence, offset``: pieces of ``length``
    from ``rank`` on fill ``per`` places in each sequence from ``sequence`` on,
    the first place at ``offset``.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    runs, opened = [], 0
    for length in sorted(lengths, reverse=True):
        left, rank = lengths[length], 0
        free = sorted(r for r in room if r >= length)
        while left:
            if free:
                space = free[0]
                first, many = room[space].pop()
                if not room[space]:
                    del room[space]
                    free.pop(0)
            else:
                space, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            per = min(space // length, left)
            full = min(many, left // per)
            if full < many:
                room.setdefault(space, []).append((first + full, many - full))
                if space not in free:
                    free.insert(0, space)
            runs.append((length, rank, per, first, capacity - space))
            if rest := space - per * length:
                room.setdefault(rest, []).append((first, full))
            rank, left = rank + full * per, left - full * per
            free = [r for r in free if r in room]
    return pd.DataFrame(runs, columns=["length", "rank", "per", "sequence", "offset"])


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each row of ``pieces`` a ``sequence_id`` and its ``offset`` there.

    ``pieces`` holds ``doc_id, piece, start, length, ids_crc32`` with lengths
    from 1 to ``capacity``. Sequences fill from offset 0 without gaps. Only
    counts by length and, for ranks, by length and group reach the driver or a
    broadcast. Repeated rows are packed like any other; an empty table gives an
    empty result.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    runs = spark.sparkContext.broadcast({k: v.to_numpy() for k, v in plan.groupby("length")[["rank", "per", "sequence", "offset"]]})
    groups = max(1, sum(counts.values()) // RANKED_TOGETHER)

    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("length", "group").count()
    sizes = sizes.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = grouped.withColumn("nth", F.row_number().over(within) - 1).join(sizes, ["length", "group"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for value, at in length.groupby(length).indices.items():
            starts, per, sequence, offset = runs.value[value].T
            ranks = rank.to_numpy()[at]
            run = np.searchsorted(starts, ranks, side="right") - 1
            into = ranks - starts[run]
            out[at, 0] = sequence[run] + into // per[run]
            out[at, 1] = offset[run] + into % per[run] * value
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = ranked.withColumn("place", place("length", F.col("nth") + F.col("ahead")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Tokenize, cut and pack ``docs(doc_id, text)``; see ``token_pieces`` and ``pack``."""
    return pack(token_pieces(docs, tokenizer_path, capacity), capacity)
