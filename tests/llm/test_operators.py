"""Every corpus operator against a plain brute-force version, on small made-up rows.

The rows include nulls, empty texts, ties, repeated rows, one long text and an
extra column whose name the operators use inside.
"""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from orderlake.llm import (
    components,
    decontamination,
    packing,
    page_text,
    personal_data,
    quality,
    repeated_lines,
    repeated_substrings,
    simhash,
    url_filter,
    vector_search,
)
from orderlake.llm.storage import join_counted

SCHEMA = "doc_id long, text string, start string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [words(rng, 90) for _ in range(5)]
    rows = [(0, None), (1, ""), (2, "a" * 500), (3, "ab" * 150), (4, " \n\t"), (5, words(rng, 20_000))]
    for i in range(6, 50):
        text = list(rng.choice(base) + "\n" + words(rng, rng.randint(0, 40)) + "\n" + rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            text[rng.randrange(len(text))] = "Z"
        rows.append((i, "".join(text)))
    return dict(rows)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in texts.items()], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("batch_rows", [100_000, 7])
def test_repeated_substrings(docs, texts, batch_rows):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[p : p + 200] for b in data.values() for p in range(len(b) - 199))
    want = {}
    for i, b in data.items():
        hit = bytearray(len(b))
        for p in range(len(b) - 199):
            if seen[b[p : p + 200]] > 1:
                hit[p : p + 200] = b"\1" * 200
        kept = bytes(c for c, h in zip(b, hit) if not h)
        want[i] = (len(b), sum(hit), len(re.findall(b"\1+", hit)), hashlib.sha256(kept).hexdigest())
    got = repeated_substrings.remove_repeated_substrings(docs, 200, batch_rows).collect()
    assert {r["doc_id"]: tuple(r)[1:5] for r in got} == want


def test_repeated_lines_keep_the_first(docs, texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        kept = []
        for line in (text or "").split("\n"):
            key = " ".join(line.lower().split())
            if not key or key not in seen:
                kept.append(line)
            seen.add(key)
        want[i] = None if text is None else "\n".join(kept)
    got = {r["doc_id"]: r for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert {i: r["text"] if not r["text"] else r["text"].rstrip("\n") for i, r in got.items()} == {
        i: t if not t else t.rstrip("\n") for i, t in want.items()
    }
    assert all(r["n_removed"] == len(r["removed"]) for r in got.values())


def test_repeated_short_lines_are_removed(spark):
    rows = [(1, "one\n\nAll rights reserved.", ""), (2, "two\n\nall  rights reserved.\nOne\nthree", "")]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("two\n\nthree", 2)}


def test_repeated_runs_of_short_lines(spark):
    rng = random.Random(2)
    phrases = [words(rng, rng.randint(1, 6)) for _ in range(12)]
    texts = ["\n".join(rng.choices([*phrases, ""], k=rng.randint(1, 14))) for _ in range(60)] + ["", " \n", phrases[0], phrases[0]]
    texts += ["\n".join(phrases[:6]), "new start\n" + "\n".join(phrases[:6]), "\n".join([phrases[1]] * 40)]
    runs = []
    for i, text in enumerate(texts):
        lines = [(k, line.lower().split()) for k, line in enumerate(text.split("\n")) if line.strip()]
        for a in range(len(lines)):
            ends = [b for b in range(a, len(lines)) if sum(len(w) for _, w in lines[a : b + 1]) >= 10]
            if ends:
                runs.append((i, lines[a][0], lines[ends[0]][0], [w for _, w in lines[a : ends[0] + 1]]))
        tails = [a for a in range(len(lines)) if sum(len(w) for _, w in lines[a:]) >= 10] or [0]
        if lines:
            runs.append((i, lines[tails[-1]][0], lines[-1][0], [w for _, w in lines[tails[-1] :]]))
    first, gone = {}, {i: set() for i in range(len(texts))}
    for i, a, b, held in sorted(runs, key=lambda r: r[:3]):
        doc, _, last = first.setdefault(str(held), (i, a, b))
        if i > doc or a > last:
            gone[i] |= set(range(a, b + 1))
    got = repeated_lines.remove_repeated_lines(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA), 10).collect()
    for r in got:
        lines = texts[r["doc_id"]].split("\n")
        assert r["n_removed"] == len(gone[r["doc_id"]])
        assert r["text"].rstrip("\n") == "\n".join(x for k, x in enumerate(lines) if k not in gone[r["doc_id"]]).rstrip("\n")
        assert [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["removed"]] == [lines[k] for k in sorted(gone[r["doc_id"]])]
    assert any(gone.values())


def test_passages_repeated_inside_lines(spark):
    rng = random.Random(8)
    passages = [words(rng, 60 + 10 * i) for i in range(20)]
    rows = [(i, f"{words(rng, 30)} {p} {words(rng, 30)}", "") for i, p in enumerate(passages)]
    around = {100 + i: (words(rng, 25), words(rng, 25)) for i in range(20)}
    rows += [(100 + i, around[100 + i][0] + " " + p.replace(" ", "\n", 3) + " " + around[100 + i][1], "") for i, p in enumerate(passages)]
    rows += [(200 + i, words(rng, 200), "") for i in range(20)]
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA), 20, passages=True).collect()
    texts = {i: t for i, t, _ in rows}
    for r in found:
        if r["doc_id"] in around:
            before, after = around[r["doc_id"]]
            assert r["n_removed"] > 0 and r["text"].startswith(before) and r["text"].endswith(after)
            assert len(r["text"].split()) < 50 + 4 * repeated_lines.PIECE_WORDS
        else:
            assert (r["text"], r["n_removed"]) == (texts[r["doc_id"]], 0)


def test_near_duplicates(docs, texts):
    def bits(text):
        w = (text or "").encode().lower().split()
        parts = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: bits(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 12) for i in prints}
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs, 3, 12).collect()}
    assert {i: r["fingerprint"] & (1 << 64) - 1 for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == group


def test_trie_walk_finds_every_link():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**64, 40, np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(1600)]
    prints = np.unique(np.repeat(centres, 40) ^ np.array(flips, np.uint64))
    want = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    while not np.array_equal(new := np.where(near, want, len(prints)).min(axis=1), want):
        want = new
    assert simhash._walk(prints, 3).tolist() == want.tolist()


@pytest.mark.parametrize(("max_bits", "trie_rows"), [(0, 4), (3, 4), (3, 1 << 14), (7, 20)])
def test_links_over_many_tries_equal_all_pairs(spark, max_bits, trie_rows):
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(30)] + [0, (1 << 64) - 1]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, max_bits))) for c in centres for _ in range(20)})
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    edges = simhash.link_fingerprints(spark.createDataFrame(signed, "fingerprint long, least_id long"), max_bits, trie_rows).collect()
    assert all((prints[e["a"]] ^ prints[e["b"]]).bit_count() > 0 for e in edges)

    def groups(pairs):
        group = list(range(len(prints)))
        for a, b in pairs:
            if group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
        return group

    near = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= max_bits]
    assert groups(map(tuple, edges)) == groups(near)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (None, 3), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_packing_is_gapless_and_tight(docs, texts):
    path = packing.default_tokenizer()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    sizes = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    rows = packing.pack_documents(docs, path, 512).collect()
    total, places = Counter(), {}
    for r in rows:
        total[r["doc_id"]] += r["length"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert total == sizes
    for held in places.values():
        ends = [0, *(o + n for o, n in sorted(held))]
        assert [o for o, _ in sorted(held)] == ends[:-1] and ends[-1] <= 512
    assert len(places) <= 1.05 * sum(sizes.values()) / 512 + 1


@pytest.mark.parametrize("text", ["don't it's O'Neil's.", "Ünï ÉCOLE, ß ΣΑΣ. x!!y 12,3.4 中文。ok", "can't.!! we'll, <|endoftext|>, a", "a\x1cb \x1f. c", "İ* İ. x"])
def test_word_encoder_equals_the_tokenizer(text):
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    want = encoder._tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == want


@pytest.mark.parametrize("broadcast_items", [200_000, 0])
def test_contamination(spark, docs, texts, broadcast_items):
    long = re.findall(r"[^\W_]+", texts[10])
    # Made-up items: a passage of a document, a short one, an empty one and one found nowhere.
    items = [(1, " ".join(long[5:30]).upper().replace("É", "é")), (2, " ".join(long[50:53])), (3, None), (4, "q " * 20)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({i: i + 32 for i in range(65, 91)}))
    want = {}
    for i, text in texts.items():
        have, hit, found = split(text), set(), set()
        for item, wanted in items:
            w = split(wanted)
            for part in {tuple(w[k : k + 13]) for k in range(max(1, len(w) - 12))} if w else ():
                for p in range(len(have) - len(part) + 1):
                    if tuple(have[p : p + len(part)]) == part:
                        hit |= set(range(p, p + len(part)))
                        found.add(item)
        want[i] = (len(have), len(hit), found, bool(hit) and 20 * len(hit) >= len(have))
    got = decontamination.find_contamination(docs, bench, 13, broadcast_items).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], set(r["items"]), r["contaminated"]) for r in got} == want


@pytest.mark.parametrize("cell_rows, query_rows", [(50_000, 50_000), (20, 50_000), (50_000, 5)])
def test_nearest_vectors(spark, cell_rows, query_rows):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-9, 9, 6).astype(float).tolist()) for i in range(150)]
    rows += [(i, rows[0][1]) for i in range(150, 230)] + [(500, None), (501, [1.0, None]), (502, [float("nan")])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = {}
    for r in vector_search.nearest(vectors, "vec_id % 20 = 0", 5, cell_rows, query_rows).collect():
        got[r["query_id"], r["rank"]] = (r["vec_id"], r["score"])
    want = {}
    for i, q in rows[:230:20]:
        best = sorted((-int(np.dot(q, v)), j) for j, v in rows[:230] if j != i)[:5]
        want |= {(i, k + 1): (j, -s) for k, (s, j) in enumerate(best)}
    assert got == want


def test_nearest_vectors_all_point_away(spark):
    vectors = spark.createDataFrame([(0, [1000.0])] + [(i, [-1000.0 - i]) for i in range(1, 6)], "vec_id long, vector array<double>")
    got = vector_search.nearest(vectors, "vec_id = 0", 3).collect()
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in got) == [(i, i, -1_000_000 - 1000 * i) for i in (1, 2, 3)]


def test_personal_data_patterns_and_mask(spark):
    # Made-up personal data.
    text = "mail a.b@c.example.org_x@d.io, ip 10.0.0.256 1.2.3.4.5 card 4111 1111 1111 1111 tel +1 (988) 555-2485."
    spans = [(s.kind, text[s.start : s.end]) for s in personal_data.pattern_spans(text)]
    assert spans == [
        ("email", "a.b@c.example.org"), ("email", "_x@d.io"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (988) 555-2485"),
    ]
    docs = spark.createDataFrame([(1, text, ""), (2, None, ""), (3, "1" * 300_000 + "a" * 300_000, "")], SCHEMA)
    field = personal_data.learn_field(docs)
    masked = {r[0]: r[1] for r in docs.select("doc_id", personal_data.mask_personal_data(docs.text, field)).collect()}
    assert masked[2] is None and "4111" not in masked[1] and "555" not in masked[1]


def test_numbers_with_thousands_of_zeros():
    # Made-up address: its last part is too long for Python to read as a number at once.
    text = "at 1.2.3." + "0" * 5000 + " and 1.2.3." + "0" * 5000 + "256"
    assert [(s.kind, s.start, s.end) for s in personal_data.pattern_spans(text)] == [("ip", 3, 5009)]


def test_plus_sign_is_evidence_for_a_phone_number():
    # Made-up numbers.
    samples = [f"call +{i}9885552{i} now, order {i}9885553{i} of {i} parts" for i in range(10, 99)]
    field = personal_data.fit_field(samples)
    (_, features, _, _), phone = personal_data._graph("+419885551234 or 419885551235"), personal_data.KINDS.index("phone") + 1
    beliefs = personal_data._beliefs(field, features, [], [])
    assert beliefs[0][phone] > 0.5 > beliefs[-1][phone]


def test_repeated_values_share_a_label():
    # Made-up numbers: the second mention lacks the plus sign that tells a phone number.
    samples = [f"call +{i} 988 555 24{i} now, version 3.{i} of {i} parts" for i in range(10, 60)]
    field = personal_data.fit_field(samples)
    near, again = [], [(0, 1)]
    features = np.array([personal_data._features("+9885552485", ""), personal_data._features("9885552485", "")])
    apart = personal_data._beliefs(field, features, near, [])
    together = personal_data._beliefs(field, features, near, again)
    assert abs(together[0] - together[1]).sum() <= abs(apart[0] - apart[1]).sum()


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, 60) if i % 2 else "!! ".join(words(rng, 60).upper().split()), "") for i in range(200)] + [(999, None, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert all((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in scored if 100 <= r["doc_id"] < 200)
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert quality.fit_quality(docs, labels.limit(0)) is None


def test_url_rules_and_templates(spark):
    rules = [url_filter.Rule("com", "/", "allow"), url_filter.Rule("example.com", "/en/", "block"), url_filter.Rule("net", "/es/", "block")]
    urls = ["HTTP://A.Example.COM/en/1?x#y", "http://b.com", "http://b.com/", None, "no scheme", "http://x.net/es/4", "http://notexample.com/en/"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    got = {r["page_id"]: tuple(r)[1:4] for r in rows}
    assert got == {
        0: ("a.example.com", "/en/1", "example.com/en/"), 1: ("b.com", "", None), 2: ("b.com", "/", "com/"), 3: ("", "", None),
        4: ("", "", None), 5: ("x.net", "/es/4", "net/es/"), 6: ("notexample.com", "/en/", "com/"),
    }
    assert {r["verdict"] for r in rows} <= {"allow", "block"}


def test_url_templates_block_what_is_mostly_blocked(spark):
    rules = [url_filter.Rule("a.net", "/x/y/bad/1", "block"), url_filter.Rule("b.net", "/es/", "block")]
    urls = [f"http://a.net/x/y/bad/1{i}" for i in range(20)] + [f"http://b.net/es/{i}" for i in range(20)]
    blocked = ["http://a.net/x/y/bad/2", "http://a.net/x/y/bad/3?q", "http://b.net/es"]
    allowed = [f"http://{at}/{i}" for at in ("a.net/x/y/good", "b.net/en", "c.net/es") for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls + blocked + allowed)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(["block"] * len(urls + blocked) + ["allow"] * len(allowed)))


def test_page_text(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav>menu {0}</nav><div class='cookie-notice'>ok</div>"
        "<article><h1>A &amp; B</h1><p>one <b>t</b>wo<br>three</p><form>send</form><div id='comments'><div>hi</div> there</div></article><footer>f</footer>"
    )
    plain = "<p>site line</p><p>own {0}</p><p>last</p>"
    rows = [(1, "http://a/1", page), (2, "http://b/1", plain.format(1)), (3, "http://b/2", plain.format(2)), (4, None, None)]
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B one two three", 2: "own 1", 3: "own 2", 4: ""}


@pytest.mark.parametrize(
    "page, text",
    [
        ("<body class='page no-sidebar'><p>a</p></body>", "a"),
        ("<html class=menu><body id=widget><p>a</p></body></html>", "a"),
        ("<div class='has-sidebar'><article>a</article></div>", "a"),
        ("<div class='sidebar'><div id='menu'>x</div><div class='widget'><main>a<div class='share'>x</div></main></div></div>", "a"),
        ("<article>a<div class='comments'><article>x</article></div></article><div class='related'><article>x</article></div>", "a"),
        ("<p>a</p><div class='big cookie-notice'>x</div><div role=navigation>x</div>", "a"),
    ],
)
def test_page_keeps_what_surrounds_its_text(page, text):
    lines = page_text.page_lines(page)
    assert " ".join(t for t, inside in lines if inside or not any(i for _, i in lines)) == text


def test_articles_lose_boxes_that_the_next_page_repeats(spark):
    page = "<article><div>We use <b>cookies</b></div><h1>Title {0}</h1><p>same paragraph</p><div>own {0}</div><div>first<br>{1}</div></article>"
    version = "<article><div>one</div><div>two</div><div>three</div><div>printed {0}</div></article>"
    rows = [(1, "http://a/1", page.format(1, "x")), (2, "http://a/2", page.format(2, "y")), (3, "http://a/2", page.format(2, "y"))]
    rows += [(4, "http://b/1", version.format("here")), (5, "http://b/2", version.format("there"))]
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {
        1: "Title 1 same paragraph own 1 x",
        2: "Title 2 same paragraph own 2 y",
        3: "Title 2 same paragraph own 2 y",
        4: "one two three printed here",
        5: "one two three printed there",
    }


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_copies_and_slices_of_pages_lose_the_same_lines(spark, coalesce):
    page = "<p>site line</p><p>own {0}</p><p>last</p>"
    rows = [(i, f"http://a/{i:02}", page.format(i // 4)) for i in range(24)] + [(99, "http://b/", page.format("b"))]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert {r["page_id"]: r["text"] for r in found} == {i: f"own {i // 4}" for i in range(24)} | {99: "site line own b last"}


def test_empty_tables(spark, empty):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert repeated_substrings.remove_repeated_substrings(empty).count() == 0
    assert repeated_lines.remove_repeated_lines(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert packing.pack_documents(empty, packing.default_tokenizer()).count() == 0
    assert decontamination.find_contamination(empty, bench).count() == 0
    assert vector_search.nearest(spark.createDataFrame([], "vec_id long, vector array<double>"), "true", 3).count() == 0
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), []).count() == 0
    assert empty.select(personal_data.mask_personal_data(empty.text, personal_data.learn_field(empty))).count() == 0


@pytest.mark.parametrize("frequent", [1, 3, 4096])
def test_join_with_counted_keys_keeps_every_row(spark, frequent):
    rows = spark.createDataFrame([("a", i) for i in range(40)] + [("b", 40), ("b", 41), ("c", 42)], "k string, i int")
    counts = spark.createDataFrame([("a", 40, 1), ("b", 2, 2)], "k string, n long, v int")
    got = join_counted(rows, counts, ["k"], frequent)
    assert sorted(map(tuple, got.collect())) == [("a", i, 1) for i in range(40)] + [("b", 40, 2), ("b", 41, 2)]
