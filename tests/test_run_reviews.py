"""Consensus transcripts, reviewed corrections and word recall, against plain Python and each other's totals."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from bolspark.functions.align import align_words
from bolspark.operators import consensus, correction
from bolspark.plans import correction_jobs, scoring_jobs

from test_scoring import PRED_SCHEMA


def test_consensus_against_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for u in range(40):  # made-up transcripts
        for run in rng.sample("abcde", rng.randrange(1, 6)):
            for _ in range(rng.choice([1, 1, 2])):
                text = " ".join(rng.choices(["ka", "kha", "ga"], k=rng.randrange(0, 5)))
                rows.append((f"u{u}", "d", "test", "s", rng.choice(["ka ga", "kha"]), "raw", text or None, 1.0, 1.0, run, None))
    rows += rows[:30]
    got = consensus.consensus_transcripts(spark.createDataFrame(rows, PRED_SCHEMA)).collect()
    groups = defaultdict(list)
    for r in set(rows):
        groups[r[0]].append((r[9], r[6] or "", r[4]))
    assert len(got) == len(groups)
    for r in got:
        group = groups[r.uid]
        total, run, hyp, ref = min((sum(align_words(h.split(), o[1].split())[0] for o in group), run, h, ref) for run, h, ref in group)
        assert (r.candidates, r.run_name, r.prediction, r.disagreement) == (len(group), run, hyp, total)
        assert (r.errors, r.ref_words) == (align_words(ref.split(), hyp.split())[0], len(ref.split()))


def test_consensus_without_rows(spark):
    assert consensus.consensus_transcripts(spark.createDataFrame([], PRED_SCHEMA)).collect() == []


def test_review_lists_changed_words(spark):
    rows = spark.createDataFrame([  # made-up corrections
        ("r_llm", "u1", "d", "a c", "", "a a b", "a c"), ("r_llm", "u2", "d", "a b", "", "b a", "a b"),
        ("r_llm", "u3", "d", "a b", "", "a  b", "a b"), ("r_llm", "u4", "d", None, "x", None, "x")],
        "run_name string, uid string, dataset string, reference string, reference_raw string, "
        "prediction_before_llm string, prediction string")
    got = {r.uid: (r.reference, r.before, r.errors_before, r.errors_after, r.removed_words, r.added_words)
           for r in correction.correction_review(rows).collect()}
    assert got == {"u1": ("a c", "a a b", 2, 0, ["a", "b"], ["c"]), "u2": ("a b", "b a", 2, 0, [], []),
                   "u4": ("x", "", 1, 0, [], ["x"])}


def test_reviewed_changes_add_up_to_the_report(spark, odd):
    review = correction_jobs.changed_words(spark, odd).groupBy("run_name").agg(F.sum(F.expr("errors_after - errors_before")).alias("n"))
    errors = F.expr("substitutions + deletions + insertions")
    report = correction_jobs.correction_report(spark, odd).where("mode = 'indic' and subset = 'all'").groupBy("run_name").agg(
        F.sum(F.when(F.col("stage") == "after", errors).otherwise(-errors)).alias("n"))
    assert {tuple(r) for r in review.collect()} == {tuple(r) for r in report.collect()}


def test_recalled_words_add_up_to_the_hits(spark, odd):
    got = scoring_jobs.word_recall_by_training(spark, odd).groupBy("run_name", "mode").agg(F.sum("occurrences"), F.sum("recognized"))
    totals = Counter()
    for r in scoring_jobs.utterance_edit_ops_rows(spark, odd).groupBy("run_name", "mode").agg(
            F.sum("ref_words"), F.sum("hits")).collect():
        totals[tuple(r)] += 1
    assert Counter(tuple(r) for r in got.collect()) == totals
