"""One transcript per utterance from several runs: the one that the runs agree on most."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bolspark.functions import align, text
from bolspark.operators import scoring
from bolspark.operators.sizing import spread

UTTERANCE = ("dataset", "split", "uid", "reference_raw")


def closest_to_all(texts: list[list[str]], counts: list[int]) -> tuple[int, int]:
    """Index of the first text with the smallest summed word distance to all others, and that sum.

    Text k stands for ``counts[k]`` candidates.
    """
    totals = [0] * len(texts)
    for i, one in enumerate(texts):
        for j in range(i):
            distance = align.align_words(one, texts[j])[0]
            totals[i] += distance * counts[j]
            totals[j] += distance * counts[i]
    best = min(range(len(texts)), key=totals.__getitem__)
    return best, totals[best]


@F.pandas_udf(T.StructType([T.StructField("at", T.IntegerType()), T.StructField("disagreement", T.LongType())]))
def _closest(texts: pd.Series, counts: pd.Series) -> pd.DataFrame:
    found = [closest_to_all([t.split() for t in group], [int(c) for c in n]) for group, n in zip(texts, counts)]
    return pd.DataFrame(found, columns=["at", "disagreement"])


def consensus_transcripts(predictions: DataFrame) -> DataFrame:
    """The prediction with the fewest word differences to all others of its utterance, and its errors.

    Rows written twice count once.  Differences are those of the indic normal
    form; candidates with the same form are compared as one, so what is
    gathered per utterance are its different texts, at most about one per run.
    Of equally close candidates the smallest run name wins, then text, then
    reference.  References have no other part in the choice.
    """
    rows = scoring.score_reference(predictions.distinct())
    normed = rows.select(*UTTERANCE, F.struct("run_name", "hyp", "ref").alias("first"),
                         text.from_raw(text.light_cleanup(F.col("hyp")), "indic").alias("text"))
    texts = normed.groupBy(*UTTERANCE, "text").agg(F.min("first").alias("first"), F.count("*").alias("n"))
    groups = texts.groupBy(*UTTERANCE).agg(F.sum("n").alias("candidates"),
                                           F.sort_array(F.collect_list(F.struct("first", "text", "n"))).alias("all"))
    best = _closest(F.transform("all", lambda t: t["text"]), F.transform("all", lambda t: t["n"]))
    chosen = spread(groups).withColumn("best", best).select(
        *UTTERANCE, "candidates", F.col("best.disagreement").alias("disagreement"), F.expr("all[best.at].first").alias("chosen")).select(
            *UTTERANCE, "candidates", "disagreement", "chosen.*")
    kept = (*UTTERANCE, "candidates", "run_name", "hyp", "disagreement")
    scored = scoring.normalised_pairs(chosen, ["indic"], kept)
    return scored.select(*UTTERANCE, "candidates", "run_name", F.col("hyp").alias("prediction"), "disagreement",
                         align.word_edit_ops(F.col("ref_text"), F.col("hyp_text"))["cost"].alias("errors"),
                         F.size(text.words(F.col("ref_text"))).cast("long").alias("ref_words"))
