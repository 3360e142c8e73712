"""Corpus operations on texts, against plain versions that compare everything.  All texts are made up."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from cinelake.llm import near_copies, passages, phrases, pii, similar
from cinelake.llm.components import connected_components
from cinelake.storage import run_dir

DOCS = "doc_id long, text string, key string, text_id int, row_id int"  # the last three clash with names used inside


def table(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "k", 1, 2) for i, t in zip(ids, texts)], DOCS)


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_words_are_runs_of_letters_digits_and_characters_beyond_ascii():
    for text in ("Ab1-c_d É.é x", "", None, "...", "a\tb\x7fc　d"):
        assert [w.decode() for w in phrases.words(text)] == plain_words(text)


@pytest.mark.parametrize("width", [1, 3])
def test_phrases_are_found_where_a_scan_finds_them(spark, width):
    rng = random.Random(width)
    texts = [prose(rng, rng.randrange(40), 6) for _ in range(60)] + [None, "", "W1, w2;  W3!"]
    items = [("a", prose(rng, 5, 6)), ("b", "w1"), ("c", ""), ("d", None), ("e", "w1 w2 w3"), ("f", "w1 w2 w3")]
    folder = run_dir(spark, "test-index")
    phrases.write_index(table(spark, texts), folder)
    found = phrases.find_phrases(spark, folder, spark.createDataFrame(items, "item_id string, text string"), width=width)
    hit = {(r["key"], r["item"], i) for r in found.collect() for i in range(r["start"], r["stop"])}
    want = set()
    for doc, (item, text) in itertools.product(range(len(texts)), items):
        of, own = plain_words(texts[doc]), plain_words(text)
        for window in {tuple(own[i : i + width]) for i in range(max(1, len(own) - width + 1))} - {()}:
            for at in range(len(of) - len(window) + 1):
                if tuple(of[at : at + len(window)]) == window:
                    want |= {(doc, item, at + i) for i in range(len(window))}
    assert hit == want
    assert {r["key"]: r["n_words"] for r in phrases.indexed_documents(spark, folder).collect()} == {
        i: len(plain_words(t)) for i, t in enumerate(texts)
    }


def test_near_phrases_allow_words_to_stand_off_their_place(spark):
    folder = run_dir(spark, "test-index")
    phrases.write_index(table(spark, ["one two big three", "one x x x three two", "two three"]), folder)
    items = spark.createDataFrame([("a", "one two three")], "item_id string, text string")
    find = lambda slop: {r["key"] for r in phrases.find_phrases(spark, folder, items, width=3, slop=slop).collect()}
    assert find(0) == set()
    assert find(1) == {0}


def plain_spans(text):
    """The plain patterns, each scanned as it is written."""
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in kinds.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            double = [sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))]
            if {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and sum(double) % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }[kind]:
                yield kind, m.start(), m.end()


def test_personal_data_has_every_plain_match():
    rng = random.Random(3)
    # Made-up fragments, so that random texts hold valid and broken values next to each other.
    parts = ["ann.b@mail.example", "@x.org", "a@b", "10.0.0.255", "1.2.3.256", "4111 1111 1111 1111", "4111111111111112",
             "+49 (30) 1234-5678", "+1", "7", " ", " ", ".", "-", "é", "\n", "378282246310005", "word"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        got = [(s.kind, s.start, s.stop) for s in pii.find_spans(text) if s.base]
        order = ["email", "ip", "card", "phone"]
        assert got == sorted(plain_spans(text), key=lambda s: (s[1], order.index(s[0]))), text


def test_checksums_and_context_decide_on_narrow_forms():
    kinds = lambda text: [s.kind for s in pii.find_spans(text)]
    assert kinds("IBAN DE89 3704 0044 0532 0130 00") == ["iban"]
    assert kinds("IBAN DE88 3704 0044 0532 0130 00") == []
    assert kinds("ssn 078-05-1120") == ["ssn"]
    assert kinds("part 078-05-1120") == []
    assert pii.redact_text("to ann@mail.example, é") == "to <EMAIL>, é"
    assert pii.redact_text(None) is None
    assert pii.find_spans("a" * 300_000 + "1" * 300_000 + "+ " * 100_000) == []


def test_personal_data_of_null_and_empty_texts(spark):
    rows = pii.personal_data(table(spark, [None, "", "x@y.zz"])).collect()
    assert [[tuple(s)[:3] for s in r["spans"]] for r in rows] == [[], [], [("email", 0, 6)]]


def jaccard_links(texts):
    """For every text the rows with an equal or similar text, by comparing all of them."""
    sets = []
    for text in texts:
        of = plain_words(text)
        sets.append({tuple(of[i : i + 5]) for i in range(max(1, len(of) - 4))} - {()})
    same = lambda a, b: (texts[a] or "") == (texts[b] or "")
    near = lambda a, b: bool(sets[a]) and bool(sets[b]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    return {a: {b for b in range(len(texts)) if a != b and (same(a, b) or near(a, b))} for a in range(len(texts))}


def classes_of(links):
    """The smallest row that each one is connected with."""
    of = {}
    for first in links:
        new = [] if first in of else [first]
        while new:
            at = new.pop()
            of[at] = first
            new += [b for b in links[at] if b not in of]
    return of


def varied(seed):
    """Texts with equal copies, near copies on both sides of the threshold, chains of them and odd rows."""
    rng = random.Random(seed)
    texts = [None, "", "", "...", "one", "One!", "one two", None]
    for _ in range(12):
        at = prose(rng, rng.choice([6, 40, 120])).split()
        for _ in range(rng.randrange(1, 12)):
            texts.append(" ".join(at))
            for _ in range(rng.randrange(3)):
                at[rng.randrange(len(at))] = f"n{rng.randrange(9999)}"
    return texts


@pytest.mark.parametrize("block", [2048, 5])
def test_near_copies_are_those_of_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK", block)  # small blocks cut every group
    texts = varied(block)
    want = jaccard_links(texts)
    found = {r["key"]: r for r in near_copies.near_copies(table(spark, texts)).collect()}
    assert {k: r["n_links"] for k, r in found.items()} == {k: len(v) for k, v in want.items()}
    assert {k: r["class_id"] for k, r in found.items()} == classes_of(want)


def test_shared_passages_are_found_and_removed(spark):
    rng = random.Random(8)
    shared = prose(rng, 80)
    changed = shared.replace(shared.split()[40], "other", 1)
    own = [prose(rng, 70, 10**6) for _ in range(4)]
    texts = [f"{own[0]}\n{shared}", f"{shared}\n{own[1]}", f"short\n{own[2]}\n{changed}", own[3], None, "", f"{own[3][:50]}"]
    docs = table(spark, texts)
    found = passages.shared_passages(docs)
    rows = {(r["key"], r["paragraph"]): r for r in found.collect()}
    assert set(rows) == {(0, 1), (1, 0), (2, 2)}
    assert all(r["n_documents"] == 3 and texts[k][r["start"] : r["stop"]] in (shared, changed) for (k, _), r in rows.items())
    assert [k for k, r in rows.items() if r["first"]] == [(0, 1)]
    rest = passages.without_passages(docs, found)
    assert rest.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in rest.collect()} == dict(enumerate([texts[0], own[1], f"short\n{own[2]}", *texts[3:]]))


def test_shared_runs_are_found_inside_long_lines_and_across_short_ones(spark):
    rng = random.Random(9)
    own = lambda n: prose(rng, n, 10**6)
    shared = [own(73).split(), own(60).split(), own(50).split()]
    one = " ".join
    texts = [
        f"{own(300)} {one(shared[0])} {own(200)}\néè {own(20)}",
        f"ü {own(100)} {one(shared[0]).upper()}, {own(300)}",
        f"{own(9)}\n" + "\n".join(one(shared[1][i : i + 12]) for i in range(0, 60, 12)) + f"\n{own(9)}",
        f"{own(80)} " + "\n".join(one(shared[1][i : i + 7]) for i in range(0, 60, 7)) + f".\n{own(9)}",
        f"{own(70)} {one(shared[2])} {own(70)}", f"{own(90)} {one(shared[2])}", f"{own(90)} {one(shared[2][1:])} {own(90)}",
        f"{own(40)} {one(shared[0][20:])} {one(shared[1])}",
    ]
    docs = table(spark, texts)
    found = passages.shared_passages(docs)
    rows = found.collect()
    spans = {(r["key"], tuple(plain_words(texts[r["key"]][r["start"] : r["stop"]]))): r for r in rows}
    want = {0: [shared[0]], 1: [shared[0]], 2: [shared[1]], 3: [shared[1]], 4: [shared[2]], 5: [shared[2]], 7: [shared[0][20:], shared[1]]}
    assert set(spans) == {(k, tuple(s)) for k, of in want.items() for s in of} and len(rows) == len(spans)
    assert {r["key"] for r in rows if r["first"]} == {0, 2, 4}
    assert {(r["key"], r["n_documents"]) for r in rows} == {(0, 3), (1, 3), (2, 3), (3, 3), (4, 2), (5, 2), (7, 3)}
    assert all(r["paragraph"] == texts[r["key"]][: r["start"]].count("\n") for r in rows)
    rest = {r["doc_id"]: r["text"] for r in passages.without_passages(docs, found).collect()}
    assert [rest[k] for k in (0, 2, 4, 6)] == [texts[k] for k in (0, 2, 4, 6)]
    assert [len(plain_words(rest[k])) for k in (1, 3, 5, 7)] == [401, 89, 90, 40]


@pytest.mark.parametrize("least", [5, 8])
def test_shared_runs_are_those_of_a_full_comparison(spark, least):
    rng = random.Random(least)
    parts = [prose(rng, rng.randrange(3, 15), 30) for _ in range(12)]
    texts = [rng.choice(" \n").join(rng.choices(parts, k=rng.randrange(1, 5)) + [prose(rng, 6)]) for _ in range(40)]
    texts += [texts[0], "a b " * 20, "b a " * 20, None, ""]
    of = [plain_words(t) for t in texts]
    holders = {}
    for k, found in enumerate(of):
        for i in range(len(found) - least + 1):
            holders.setdefault(tuple(found[i : i + least]), set()).add(k)
    want = {
        (k, i + j) for k, found in enumerate(of) for i in range(len(found) - least + 1)
        if len(holders[tuple(found[i : i + least])]) > 1 for j in range(least)
    }
    covered = set()
    for r in passages.shared_runs(table(spark, texts), least_words=least).collect():
        start = len(plain_words(texts[r["key"]][: r["start"]]))
        covered |= {(r["key"], start + j) for j in range(len(plain_words(texts[r["key"]][r["start"] : r["stop"]])))}
    assert covered == want


def test_connected_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3), (300, None)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200}
    assert {r["node"]: r["component"] for r in found.collect()} == want


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, [])
    assert near_copies.near_copies(docs).count() == 0
    assert passages.shared_passages(docs).count() == 0
    assert pii.personal_data(docs).count() == 0
