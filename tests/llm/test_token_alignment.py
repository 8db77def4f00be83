"""Aligned tokens against a plain comparison of all pairs of tokens, on small texts made up for the test."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from orderlake.llm import token_alignment as ta

FILES = ta.TokenizerFiles.in_folder()
SCHEMA = "doc_id long, text string, links string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = ["tokenization", "naïve", "ünder", "42", "3.14", "don't", "\n", "  ", "日本語", "🙂", "<s>", "<|endoftext|>", "a\tb", "Straße", "x" * 40]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(40)]
    odd = [None, "", " ", "\n", "has ▁ inside", "\x00\x01", "é", "word", "word", " ".join(rng.choices(words, k=6000))]
    return texts + odd


def decoded(text):
    """Tokens with their byte ranges, by each library's own offsets of single tokens."""
    byte_level = Tokenizer.from_file(FILES.byte_level)
    byte_level.encode_special_tokens = True
    piece = sentencepiece.SentencePieceProcessor(model_file=FILES.piece)
    shown = {b: chr(b) for b in range(33, 127)} | {b: chr(b) for b in range(161, 256) if b != 173}
    rest = [b for b in range(256) if b not in shown]
    back = {c: b for b, c in (shown | {b: chr(256 + i) for i, b in enumerate(rest)}).items()}
    encoded = byte_level.encode(" " + text, add_special_tokens=False)
    one = [(i, bytes(back[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
    ids = piece.encode(text)
    two = [(i, bytes([int(t[3:5], 16)]) if piece.is_byte(i) else t.replace("▁", " ").encode()) for i, t in zip(ids, piece.id_to_piece(ids))]
    whole = (" " + text).encode()
    if any(b"".join(t for _, t in side) != whole for side in (one, two)):
        return [], []
    return tuple([(i, sum(len(t) for _, t in side[:k]), sum(len(t) for _, t in side[: k + 1])) for k, (i, _) in enumerate(side)] for side in (one, two))


def expected(text):
    one, two = decoded(text) if text else ([], [])
    links = Counter((a, b) for a, s, e in one for b, s2, e2 in two if s < e2 and s2 < e)
    groups, start = [], 0
    for cut in sorted({e for *_, e in one} & {e for *_, e in two}):
        groups.append("|".join(",".join(str(i) for i, _, e in side if start < e <= cut) for side in (one, two)))
        start = cut
    return {"n_a": len(one), "n_b": len(two), "n_groups": len(groups), "groups": ";".join(groups), "links": links}


def test_tokens_groups_and_links(spark, texts):
    short = texts[:-1]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(short)], SCHEMA)
    found = {r["doc_id"]: r.asDict() for r in ta.align_tokens(docs, FILES).collect()}
    assert len(found) == len(short)
    for i, text in enumerate(short):
        row = found[i] | {"links": {(x["a"], x["b"]): x["n"] for x in found[i]["links"]}}
        assert {k: row[k] for k in ("n_a", "n_b", "n_groups", "groups", "links")} == expected(text), text
    assert found[short.index("has ▁ inside")]["n_a"] == 0


@pytest.mark.parametrize("broadcast_pairs", [0, 10**6])
def test_counts_over_all_documents(spark, texts, broadcast_pairs):
    keys = [None if i % 7 == 0 else i // 2 for i in range(len(texts))]
    docs = spark.createDataFrame([(k, t, "extra") for k, t in zip(keys, texts)], SCHEMA).repartition(3)
    aligned = ta.align_tokens(docs, FILES)
    rows = [(r["groups"], {(x["a"], x["b"]): x["n"] for x in r["links"]}) for r in aligned.collect()]
    total = Counter()
    for _, links in rows:
        total.update(links)
    best = {}
    for (_, b), n in total.items():
        best[b] = max(best.get(b, 0), n)
    right = Counter(
        (groups, sum(links.values()), sum(n for p, n in links.items() if total[p] == best[p[1]]), sum(n * total[p] for p, n in links.items()))
        for groups, links in rows
    )
    found = ta.with_link_counts(aligned, broadcast_pairs).collect()
    assert Counter((r["groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in found) == right
    assert Counter(r["doc_id"] for r in found) == Counter(keys)


def test_texts_are_aligned_alike_in_small_batches(texts):
    sides = ta._sides(FILES)
    together = ta.align_texts(texts, *sides).to_pylist()
    assert together == [ta.align_texts([t], *sides).to_pylist()[0] for t in texts]


def test_empty_table(spark):
    aligned = ta.align_tokens(spark.createDataFrame([], SCHEMA), FILES)
    assert ta.with_link_counts(aligned).count() == 0


def test_folder_comes_from_the_environment():
    assert FILES.byte_level.startswith(os.environ["TOKENIZER_DIR"])
