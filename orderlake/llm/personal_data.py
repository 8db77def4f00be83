"""Finding and masking personal data with patterns and a skip-chain random field.

Fixed patterns find mail addresses, IP addresses, card and phone numbers. A
conditional random field over the tokens with digits or ``@`` then labels what
the patterns leave open: neighbouring tokens and repeated mentions of the same
value share potentials, and loopy message passing makes their labels agree
across each document. Its weights are learned from the patterns' own finds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Documents the weights are learned from, drawn by a hash of their id.
SAMPLE_DOCS = 3000
#: A token joins a kind when the field is this sure.
LEAST_BELIEF = 0.95
_ROUNDS = 12

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_EDGE = "\"'()[]{}<>.,;:!?"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Field(NamedTuple):
    """Weights of token features per label, and of label pairs on neighbours and on repeats."""

    features: np.ndarray
    neighbours: np.ndarray
    repeats: np.ndarray


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The leftmost, non-overlapping finds of each pattern that pass its check, by kind and start."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at):
            start = at
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                end = domain.end()
                found.append(Span("email", start, end))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in m[0].split(".")):
            found.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(Span("phone", *m.span()))
    return found


def _tokens(text: str) -> list[tuple[int, int, str]]:
    """Tokens with a digit or ``@``, without the marks around them: start, end and text."""
    out = []
    for m in _TOKEN.finditer(text):
        core = m[0].rstrip(_EDGE)
        start = m.end() - len(m[0].lstrip(_EDGE))
        if len(core) > start - m.start():
            out.append((start, m.start() + len(core), text[start : m.start() + len(core)]))
    return out


def _features(token: str, before: str) -> list[float]:
    digits = "".join(c for c in token if "0" <= c <= "9")
    letters = any(c.isalpha() for c in token)
    parts = token.split(".")
    octets = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)
    n = len(digits)
    return [
        1.0, "@" in token, "@" in token and "." in token.rpartition("@")[2], octets, letters, "=" in token, "-" in token,
        n <= 2, 3 <= n <= 5, 6 <= n <= 9, 10 <= n <= 15, 16 <= n <= 19, n > 19,
        16 <= n <= 19 and not letters and passes_luhn(digits), token[0] == "+", before == "(",
    ]


def _links(tokens: list[tuple[int, int, str]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs of neighbouring tokens, and of each value's mentions in a row."""
    near = [(i, i + 1) for i in range(len(tokens) - 1) if tokens[i + 1][0] - tokens[i][1] <= 3]
    last: dict[str, int] = {}
    again = []
    for i, (_, _, token) in enumerate(tokens):
        digits = "".join(c for c in token if c.isdigit())
        key = digits if len(digits) >= 7 and not any(c.isalpha() for c in token) else token.lower()
        if key in last:
            again.append((last[key], i))
        last[key] = i
    return near, again


def _graph(text: str) -> tuple[list, np.ndarray, list, list]:
    tokens = _tokens(text)
    near, again = _links(tokens)
    features = [_features(t, text[s - 1 : s] if s else "") for s, _, t in tokens]
    return tokens, np.array(features, float), near, again


def fit_field(texts: list[str]) -> Field:
    """Learn the field from the patterns' finds in ``texts``."""
    rows, labels, pairs = [], [], {"near": np.ones((5, 5)), "again": np.ones((5, 5)) + 4 * np.eye(5)}
    for text in texts:
        tokens, features, near, again = _graph(text)
        spans = pattern_spans(text)
        own = [next((KINDS.index(s.kind) + 1 for s in spans if s.start < end and start < s.end), 0) for start, end, _ in tokens]
        rows += features.tolist()
        labels += own
        for name, links in (("near", near), ("again", again)):
            for i, j in links:
                pairs[name][own[i], own[j]] += 1
                pairs[name][own[j], own[i]] += name == "again"
    x = np.array(rows).reshape(-1, len(_features("0", "")))
    y = np.eye(5)[np.array(labels, int)]
    weights = np.zeros((x.shape[1], 5))
    weights[0, 0] = 1.0
    for _ in range(400 if len(x) else 0):
        weights += 2.0 * (x.T @ (y - _softmax(x @ weights)) / len(x) - 1e-4 * weights)
    potentials = []
    for counts in pairs.values():
        share = counts / counts.sum()
        potentials.append(np.clip(np.log(share / (share.sum(1)[:, None] * share.sum(0))), -2, 2))
    return Field(weights, *potentials)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _beliefs(field: Field, features: np.ndarray, near: list, again: list) -> np.ndarray:
    """Label probabilities of each token after loopy message passing over both kinds of links."""
    own = features @ field.features
    links = [(i, j, w) for some, w in ((near, field.neighbours), (again, field.repeats)) for i, j in some]
    if not links:
        return _softmax(own)
    source = np.array([i for i, _, _ in links] + [j for _, j, _ in links])
    target = np.array([j for _, j, _ in links] + [i for i, _, _ in links])
    weight = np.exp(np.array([w for _, _, w in links] + [w.T for _, _, w in links]))
    back = np.roll(np.arange(len(source)), len(links))
    sent = np.zeros((len(source), 5))
    for _ in range(_ROUNDS):
        total = own.copy()
        np.add.at(total, target, sent)
        new = np.log(np.einsum("ea,eab->eb", _softmax(total[source] - sent[back]), weight))
        new -= new.mean(axis=1, keepdims=True)
        if np.abs(new - sent).max() < 1e-3:
            break
        sent = 0.5 * sent + 0.5 * new
    total = own.copy()
    np.add.at(total, target, sent)
    return _softmax(total)


def find_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and all spans with those that the field adds, each by kind and start."""
    base = pattern_spans(text)
    tokens, features, near, again = _graph(text)
    if not tokens:
        return base, base
    beliefs = _beliefs(field, features, near, again)
    label = np.where(beliefs.max(axis=1) >= LEAST_BELIEF, beliefs.argmax(axis=1), 0)
    taken = sorted((s.start, s.end) for s in base)
    added: list[Span] = []
    joined, at = set(near), 0
    for i, (start, end, _) in enumerate(tokens):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if not label[i] or any(s < end and start < e for s, e in taken[at : at + len(KINDS)]):
            continue
        kind = KINDS[label[i] - 1]
        if added and added[-1].kind == kind and (i - 1, i) in joined and added[-1].end == tokens[i - 1][1]:
            added[-1] = Span(kind, added[-1].start, end)
        else:
            added.append(Span(kind, start, end))
    return base, sorted(base + added, key=lambda s: (KINDS.index(s.kind), s.start))


def learn_field(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Field:
    """Fit the field on at most ``sample_docs`` texts of ``docs(doc_id, text)`` that hold digits or ``@``."""
    some = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", F.xxhash64("doc_id").alias("at"))
    some = some.orderBy("at", "doc_id").limit(sample_docs).select("doc_id").distinct()
    texts = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").orderBy("doc_id")
    return fit_field([r["text"] or "" for r in texts.toLocalIterator()])


def personal_data(text: Column, field: Field) -> Column:
    """A struct ``base, spans``: arrays of ``kind, start, end`` in code points, ``end`` exclusive.

    ``base`` holds the patterns' finds, ``spans`` those and what the field
    adds. Null and empty texts hold nothing.
    """
    kind = "array<struct<kind:string,start:long,end:long>>"

    @F.pandas_udf(f"base {kind}, spans {kind}")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [find_spans(t or "", field) for t in texts]
            yield pd.DataFrame({n: [[s._asdict() for s in f[i]] for f in found] for i, n in enumerate(("base", "spans"))})

    return spans(text)


def mask_personal_data(text: Column, field: Field) -> Column:
    """``text`` with each span replaced by its kind in square brackets; null stays null."""

    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([t if t is None else _mask(t, find_spans(t, field)[1]) for t in texts], dtype="object")

    return masked(text)


def _mask(text: str, spans: list[Span]) -> str:
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s.start, -s.end)):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
