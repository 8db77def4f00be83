"""Order-independent fingerprints of documents, in Spark SQL functions only.

Every paragraph is hashed to a wide vector of 32-bit numbers, and a document's
fingerprint is the sum of its paragraphs' vectors modulo 2**32. The sum doesn't
depend on the order of the paragraphs, and a paragraph that is inserted or
deleted changes the fingerprint by its own vector (``add_fingerprints``,
``remove_fingerprints``), so an edited document needs no second reading.

A paragraph's vector has two parts. The first eight numbers are the SHA-256 of
the paragraph and decide equality. The others count, over the paragraph's word
pairs, the bits of the pairs' hashes. Shared word pairs make these counts
deviate from one half in the same way, so the cosine of the deviations tells
how much of their text two documents share (``likeness``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODULUS = 1 << 32
IDENTITY = 8  # numbers from the SHA-256 of each paragraph
HASHES = 2  # 64-bit hashes of each word pair, one counted number for each bit
_TWO_BITS = (1 << 32) + 1


def fingerprints(docs: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (array of longs): one row per value of ``keys``.

    Paragraphs are the lines of the text, words are parted by blanks. Rows that
    share their keys, null keys included, are parts of one document, so their
    fingerprints add up. A null text counts as an empty one, which is one empty
    paragraph. Other columns are ignored; an empty table gives no rows.
    """
    named = {k: f"_key{i}" for i, k in enumerate(keys)}
    paragraphs = docs.select(
        *[F.col(f"`{k}`").alias(n) for k, n in named.items()],
        F.explode(F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), "\n")).alias("paragraph"),
    )
    digest = F.sha2("paragraph", 256)
    numbers = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(IDENTITY)]
    identity = [F.shiftleft(numbers[i], 32).bitwiseOR(numbers[i + 1]).alias(f"_digest{i}") for i in range(0, IDENTITY, 2)]
    rows = paragraphs.select(*named.values(), *identity, F.split("paragraph", " ").alias("words"))
    pairs = F.transform("words", lambda w, i: F.when(w != "", F.xxhash64(w, F.get("words", i + 1))))
    rows = rows.select(*named.values(), *[f"_digest{i}" for i in range(0, IDENTITY, 2)], F.posexplode(pairs).alias("at", "pair"))
    rows = rows.withColumns({f"_hash{i}": F.when(F.col("pair").isNull(), 0).otherwise(F.xxhash64("pair", F.lit(i))) for i in range(HASHES)})

    # A paragraph's digest counts once, with its first word.
    halves = [h for i in range(0, IDENTITY, 2) for h in (F.shiftrightunsigned(f"_digest{i}", 32), F.col(f"_digest{i}").bitwiseAND(F.lit(MODULUS - 1)))]
    once = [F.sum(F.when(F.col("at") == 0, half).otherwise(0)).alias(f"_id{i}") for i, half in enumerate(halves)]
    # Each sum counts two bits of the hash: one in its lower half, one in its upper half.
    bits = [
        F.sum(F.shiftrightunsigned(f"_hash{h}", b).bitwiseAND(F.lit(_TWO_BITS))).alias(f"_bit{h}_{b}") for h in range(HASHES) for b in range(32)
    ]
    sums = rows.groupBy(*named.values()).agg(*once, F.count("pair").alias("_pairs"), *bits)
    counted = [f"_bit{h}_{b}" for h in range(HASHES) for b in range(32)]
    lanes = [
        *(F.col(f"_id{i}") % MODULUS for i in range(IDENTITY)),
        F.col("_pairs") % MODULUS,
        *(F.col(c).bitwiseAND(F.lit(MODULUS - 1)) for c in counted),
        *(F.shiftrightunsigned(c, 32) for c in counted),
    ]
    return sums.select(*[F.col(n).alias(k) for k, n in named.items()], F.array(*lanes).alias("fingerprint"))


def add_fingerprints(a: Column, b: Column) -> Column:
    """The fingerprint of a document that holds the paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: (x + y) % MODULUS)


def remove_fingerprints(a: Column, b: Column) -> Column:
    """The fingerprint of what is left of ``a`` once the paragraphs of ``b`` are deleted from it."""
    return F.zip_with(a, b, lambda x, y: (x - y + MODULUS) % MODULUS)


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as a short text (base 64), equal for equal fingerprints."""
    return F.base64(F.unhex(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), "")))


def likeness(a: Column, b: Column) -> Column:
    """The share of text that two documents have in common, from 0 to 1, estimated from their fingerprints.

    It is 1 for equal fingerprints and 0 if only one of the documents has words.
    Otherwise the standard error is about 0.09 for documents without common
    text and falls as they share more.
    """
    x, y = _deviations(a), _deviations(b)
    cosine = F.try_divide(_dot(x, y), F.sqrt(_dot(x, x)) * F.sqrt(_dot(y, y)))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0)))))


def _deviations(fingerprint: Column) -> Column:
    """Twice how far each counted bit is from being set in half of the word pairs."""
    pairs = F.get(fingerprint, F.lit(IDENTITY))
    return F.transform(F.slice(fingerprint, IDENTITY + 2, 64 * HASHES), lambda x: (2 * x - pairs).cast("double"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
