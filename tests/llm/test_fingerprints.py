"""Document fingerprints against a plain sum over paragraphs, on small rows made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from orderlake.llm import fingerprints as fp

SCHEMA = "doc_id long, text string, identity string"


def paragraph(rng, words=12):
    return " ".join("".join(rng.choices("abcdefgé", k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    lines = [paragraph(rng) for _ in range(30)]
    rows = {1: lines[:10], 2: lines[9::-1], 3: lines[:9], 4: lines[9:10], 5: lines[:5] + lines[20:25], 6: lines[20:30]}
    texts = {i: "\n".join(part) for i, part in rows.items()}
    return texts | {7: None, 8: "", 9: "  \n\n", 10: "word", 11: "\n".join(lines * 300), 12: texts[1]}


@pytest.fixture(scope="module")
def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in texts.items()], SCHEMA)
    return {r["doc_id"]: r["fingerprint"] for r in fp.fingerprints(docs).collect()}


def apply(spark, function, a, b):
    row = spark.createDataFrame([(a, b)], "a array<long>, b array<long>").select(function(F.col("a"), F.col("b")).alias("r"))
    return row.first()["r"]


def test_digests_add_up_over_paragraphs(found, texts):
    assert set(found) == set(texts)
    for doc_id, text in texts.items():
        digests = [hashlib.sha256(p.encode()).digest() for p in (text or "").split("\n")]
        sums = [sum(int.from_bytes(d[4 * i : 4 * i + 4], "big") for d in digests) % 2**32 for i in range(fp.IDENTITY)]
        assert found[doc_id][: fp.IDENTITY] == sums
        assert found[doc_id][fp.IDENTITY] == len((text or "").split())


def test_order_of_paragraphs_does_not_matter_but_their_number_does(found):
    assert found[1] == found[2] == found[12]
    assert found[7] == found[8]
    assert len({tuple(f) for f in found.values()}) == len(found) - 3


def test_inserting_and_deleting_paragraphs(spark, found):
    assert apply(spark, fp.add_fingerprints, found[3], found[4]) == found[1]
    assert apply(spark, fp.remove_fingerprints, found[1], found[4]) == found[3]


def test_likeness_follows_shared_text(spark, found):
    assert apply(spark, fp.likeness, found[1], found[2]) == 1.0
    assert apply(spark, fp.likeness, found[8], found[1]) == 0.0
    assert apply(spark, fp.likeness, found[8], found[9]) == 0.0
    assert apply(spark, fp.likeness, found[1], found[3]) > 0.8
    assert 0.25 < apply(spark, fp.likeness, found[1], found[5]) < 0.75
    assert apply(spark, fp.likeness, found[1], found[6]) < 0.35


def test_rows_with_equal_keys_are_parts_of_one_document(spark, texts):
    a, b = texts[3], texts[4]
    docs = spark.createDataFrame([(1, a), (1, b), (None, a), (None, b), (2, a + "\n" + b)], "doc_id long, text string")
    parts = {r["doc_id"]: r["fingerprint"] for r in fp.fingerprints(docs).collect()}
    assert parts[1] == parts[None] == parts[2]


def test_text_form_and_empty_table(spark, found):
    rows = spark.createDataFrame([(found[1],), (found[2],), (found[3],)], "f array<long>").select(fp.as_text(F.col("f")).alias("t")).collect()
    assert rows[0] == rows[1] != rows[2]
    assert fp.fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0
