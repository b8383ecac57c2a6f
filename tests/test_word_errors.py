"""Differing words and paired runs, with results worked out by hand."""

import random
import time
import tracemalloc

import pytest

from bolspark.functions.align import align_words
from bolspark.operators import paired_runs

from test_scoring import PRED_SCHEMA


def every_alignment(ref, hyp):
    """(errors, substitutions, steps, differing words) of all alignments; steps sort pairs first, insertions last."""
    if not ref and not hyp:
        yield 0, 0, (), []
    if ref and hyp:
        differs = ref[0] != hyp[0]
        for e, s, steps, words in every_alignment(ref[1:], hyp[1:]):
            yield e + differs, s + differs, (0, *steps), [(ref[0], hyp[0])] * differs + words
    if ref:
        for e, s, steps, words in every_alignment(ref[1:], hyp):
            yield e + 1, s, (1, *steps), [(ref[0], ""), *words]
    if hyp:
        for e, s, steps, words in every_alignment(ref, hyp[1:]):
            yield e + 1, s, (2, *steps), [("", hyp[0]), *words]


def predictions(spark, rows):
    """Made-up predictions: (run, uid, reference, prediction)."""
    return spark.createDataFrame([(uid, "d", "test", "s", ref, ref, hyp, 1.0, 0.1, run, None) for run, uid, ref, hyp in rows],
                                 PRED_SCHEMA)


def test_paired_runs(spark):
    rows = [("base_zero_shot", str(i), "one two", "one" if i % 2 else "one two") for i in range(40)]
    rows += [("r", str(i), "one two", "one two") for i in range(40)]
    rows += [("r", "0", "one two", "one two"),  # written twice: counts once
             ("r", "1", "one two", "other"),  # a second, different row: the utterance is left out
             ("r", "alone", "one two", "")]
    got = {r.mode: r for r in paired_runs.paired_run_comparison(predictions(spark, rows)).collect()}["indic"]
    assert (got.pairs, got.better, got.worse, got.equal) == (39, 19, 0, 20)
    assert (got.base_wer, got.run_wer, got.wer_delta) == pytest.approx((19 / 78, 0, -19 / 78))
    # Half a word of two is lost or not: the rate varies like a coin tossed 39 times.
    spread = 1.96 * (0.25 / 39) ** 0.5 / 2
    assert (got.delta_low, got.delta_high) == pytest.approx((-19 / 78 - spread, -19 / 78 + spread), abs=0.2 * spread)
