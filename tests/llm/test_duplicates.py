"""Operators that compare documents, against plain comparisons of all of them."""

import random
import re
from itertools import combinations

import pytest

from bolspark.llm import decontamination, repeated_passages, shingle_join
from bolspark.llm.components import connected_components

DOCS = "doc_id long, text string, n_links string"


def corpus():
    """Made-up texts: near copies, exact copies, a shared passage, and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=120) for _ in range(6)]
    texts = [" ".join(b) for b in base] + [" ".join(base[0])] * 3
    for k in range(12):
        copy = list(base[1])
        for _ in range(k % 5):
            copy[rng.randrange(120)] = f"new{k}"
        texts.append(" ".join(copy))
    passage = base[2][:40]
    texts += [" ".join(rng.choices(words, k=30) + passage + rng.choices(words, k=30)) for _ in range(2)]
    texts += [None, "", "  \n ", "Two Words", "two words", "a a a a a a " * 20, " ".join(words * 30)]
    return [(i, t, "own column") for i, t in enumerate(texts)]


def shingles(text, width=4):
    w = (text or "").lower().split()
    return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set()


def test_near_duplicates(spark):
    rows = corpus()
    sets = {i: shingles(t) for i, t, _ in rows}
    root, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {k: new if v == old else v for k, v in root.items()}
    got = shingle_join.near_duplicates(spark.createDataFrame(rows, DOCS), width=4, percent=85).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), root[i], links[i]) for i in sets}
    assert shingle_join.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_large_families_are_split(spark, monkeypatch):
    rows = corpus()
    want = shingle_join.near_duplicates(spark.createDataFrame(rows, DOCS), width=4, percent=85).collect()
    monkeypatch.setattr(shingle_join, "LEAF_SHINGLES", 300)
    got = shingle_join.near_duplicates(spark.createDataFrame(rows, DOCS), width=4, percent=85).collect()
    assert sorted(got) == sorted(want)


def test_connected_components(spark):
    edges = [(5, 4), (4, 3), (3, 2), (2, 1), (9, 9), (7, 8), (8, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in got} == {(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (9, 9), (7, 7), (8, 7)}


def test_repeated_passages(spark):
    rows = corpus()
    words = {i: (t or "").split() for i, t, _ in rows}
    starts: dict = {}
    for i, w in words.items():
        for k in range(len(w) - 34):
            starts.setdefault(tuple(w[k:k + 35]), []).append((i, k))
    gone = {(i, k + j) for places in starts.values() if len(places) > 1 for i, k in places for j in range(35)}
    docs = spark.createDataFrame(rows, DOCS)
    got = repeated_passages.remove_repeated_passages(docs, keep_layout=False).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed, r.n_links) for r in got} == {
        i: (" ".join(x for k, x in enumerate(w) if (i, k) not in gone), len(w), sum((i, k) in gone for k in range(len(w))),
            "own column") for i, w in words.items()}
    same = {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert same[23] is None and same[25] == "  \n "
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_contamination(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, text.upper()), (2, "short item"), (3, None), (3, "?!")], "item_id long, text string")
    docs = [(1, f"x {text}!"), (2, " ".join(text.split()[:9])), (3, "a Short, item; short item"), (4, None), (5, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.mark_contamination(frame, items).collect()}
    assert got == {1: (12, [1]), 2: (0, []), 3: (4, [2]), 4: (0, []), 5: (0, [])}
    counts = frame.select(decontamination.word_count(frame.text)).collect()
    assert [c[0] for c in counts] == [13, 9, 5, 0, 0]
    assert decontamination.mark_contamination(frame, items.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("broadcast", [True, False])
def test_contamination_against_brute_force(spark, monkeypatch, broadcast):
    """Also with a benchmark too large to broadcast; few different words, so groups repeat within a window."""
    if not broadcast:
        monkeypatch.setattr(decontamination, "broadcast_if_small", lambda df: df)
        monkeypatch.setattr(decontamination, "written", lambda df, _: df)
    rng = random.Random(12)
    items = [(i, " ".join(rng.choices(["a", "b"] if i % 2 else "abcdefgh", k=rng.choice([0, 1, 4, 9, 10, 14, 30])))) for i in range(14)]
    docs = [(100, None), (101, ""), (102, "?!"), (103, "a " * 3000)]
    for i in range(60):
        words = rng.choices(["a", "b"] if i % 3 == 0 else "abcdefgh", k=rng.randrange(40))
        part = rng.choice(items)[1].split()
        cut = rng.randrange(len(part) + 1)
        docs.append((i, " ".join(words + part[cut // 2:] + words[:5])))
    got = {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.mark_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    for doc, text in docs:
        words = re.findall("[a-z]+", text or "")
        hit, names = set(), set()
        for item, passage in items:
            passage = passage.split()
            width = min(10, len(passage))
            windows = {tuple(passage[k:k + width]) for k in range(len(passage) - width + 1)} if passage else set()
            for k in range(len(words) - width + 1):
                if tuple(words[k:k + width]) in windows:
                    hit.update(range(k, k + width))
                    names.add(item)
        assert got[doc] == (len(hit), sorted(names)), text
