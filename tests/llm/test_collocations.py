"""Strong phrases against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from bolspark.llm.collocations import strongest_phrases

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def expected(rows, top, least):
    f, out = defaultdict(Counter), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(5):
                f[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - max(size, 1) + 1))
    for lang, counts in f.items():
        known = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in known.items():
            if any(100 * b >= 80 * a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in known.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, counts[()], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top,least", [(5, 2), (10_000, 2)])
def test_equals_plain_count(spark, top, least):
    rng = random.Random(top)
    parts = ["New York", "new york city", "the", "of", "The", "é", "漢字", "a", "b", "c", "in the end"]
    seps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r", "!", "   "]
    rows = [(rng.choice(["en", "en", "fr", None, "und"]),
             "".join(rng.choice(parts) + rng.choice(seps) for _ in range(rng.randrange(30)))) for _ in range(150)]
    rows += [("en", None), ("fr", ""), ("lone", "one word"), *[("copy", "six words that stand here often")] * 5]
    docs = spark.createDataFrame([(i // 2, *r, 1) for i, r in enumerate(rows)], "doc_id long, lang string, text string, phrase int").repartition(3)
    assert sorted(map(tuple, strongest_phrases(docs, top=top, least=least).collect())) == expected(rows, top, least)


def test_long_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "en", "left right " * 200_000)], "doc_id long, lang string, text string")
    got = strongest_phrases(docs).collect()
    assert {(r.phrase, r.a, r.n) for r in got} == {("left right left right", 199_999, 400_000),
                                                   ("right left right left", 199_998, 400_000)}
    assert strongest_phrases(docs.limit(0)).collect() == []
