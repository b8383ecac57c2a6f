"""Outputs that repeat themselves, against a plain search."""

import random

import pytest

from bolspark.operators.loops import loop_report, repeats_itself
from bolspark.operators.scoring import corpus_wer, scored_pairs

from test_word_errors import predictions


def test_repeats_equal_plain_search():
    rng = random.Random(3)
    texts = [rng.choices("ab", k=rng.randrange(14)) for _ in range(400)] + ["a b a b a b a b".split(), "a b a b a b a".split()]
    for words in texts:
        for repeats in (2, 3, 4):
            want = any(words[i:i + n] * repeats == words[i:i + n * repeats]
                       for n in range(1, len(words) + 1) for i in range(len(words) - n * repeats + 1))
            assert repeats_itself(words, repeats) == want
    assert repeats_itself([str(i) for i in range(50)] * 4, 4)


def test_share_of_the_error_rate(spark):
    rows = [("r", "1", "one two", "one two"), ("r", "2", "one two", "one " + "so it goes " * 4), ("r", "3", "three", None),
            ("r", "3", "three", None), ("alone", "1", "one", "no no no no")]
    df = predictions(spark, rows)
    got = {(r.run_name, r["mode"]): r for r in loop_report(df).collect()}
    r = got["r", "indic"]
    assert (r.samples, r.looping, r.errors, r.loop_errors, r.ref_words) == (4, 1, 14, 12, 6)
    assert (r.wer, r.wer_without_loops) == pytest.approx((14 / 6, 2 / 4))
    alone = [r for (run, _), r in got.items() if run == "alone"]
    assert [(r.looping, r.wer_without_loops) for r in alone] == [(1, 0.0)] * 2
    for r in corpus_wer(scored_pairs(df)).collect():
        if r["mode"] in ("indic", "whisper"):
            assert got[r.run_name, r["mode"]].wer == r.wer
    assert loop_report(df.limit(0)).count() == 0
