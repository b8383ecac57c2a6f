"""Outputs in which a recognizer got stuck and repeated itself.

A few such outputs can hold most of a run's wrong words, all insertions, and
hide how well it does otherwise.  The report counts them, and gives the word
error rate with and without them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bolspark.functions import text
from bolspark.operators.scoring import PAIR_KEYS, attach_counters, normalised_pairs, pooled_rate, score_reference
from bolspark.operators.sizing import spread

MODES = ("whisper", "indic")


def repeats_itself(words: list[str], repeats: int) -> bool:
    """Whether some phrase stands at least ``repeats`` times in direct succession.

    That is so when, for a phrase of n words, each word of a long enough
    stretch equals the one n places before it.
    """
    ids = np.unique(words, return_inverse=True)[1] if len(words) >= repeats else np.zeros(0, int)
    for n in range(1, len(ids) // repeats + 1):
        equal = ids[n:] == ids[:-n]
        needed = n * (repeats - 1)
        if np.count_nonzero(equal) >= needed:
            breaks = np.concatenate([[-1], np.flatnonzero(~equal), [len(equal)]])
            if np.diff(breaks).max() > needed:
                return True
    return False


def loops(normalised: Column, repeats: int) -> Column:
    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([repeats_itself(t.split(), repeats) for t in texts], dtype=bool)

    return found(normalised)


def loop_report(predictions: DataFrame, repeats: int = 4) -> DataFrame:
    """Looping outputs and their errors per run, split, dataset and mode.

    An output loops when, in its ``indic`` form, a phrase of one or more words
    stands at least ``repeats`` times in direct succession; it then counts as
    looping in every mode.  Rates pool all words of a group.  Columns:
    ``run_name, split, dataset, mode, samples, looping, errors, loop_errors,
    ref_words, wer, wer_without_loops``.
    """
    if repeats < 2:
        raise ValueError("a phrase must be repeated at least once")
    pairs = score_reference(spread(predictions))
    marked = pairs.withColumn("looping", loops(text.from_raw(text.light_cleanup(F.col("hyp")), "indic"), repeats))
    scored = attach_counters(normalised_pairs(marked, MODES, keep=[*PAIR_KEYS, "looping"]))
    in_loops = {c: F.coalesce(F.sum(F.when(F.col("looping"), F.col(c))), F.lit(0)) for c in ("cost", "ref_words")}
    totals = scored.groupBy("run_name", "split", "dataset", "mode").agg(
        F.count("*").alias("samples"), F.count_if("looping").alias("looping"), F.sum("cost").alias("errors"),
        in_loops["cost"].alias("loop_errors"), F.sum("ref_words").alias("ref_words"), in_loops["ref_words"].alias("_loop_words"))
    return totals.withColumns({
        "wer": pooled_rate(F.col("errors"), F.col("ref_words")),
        "wer_without_loops": pooled_rate(F.col("errors") - F.col("loop_errors"), F.col("ref_words") - F.col("_loop_words")),
    }).drop("_loop_words")
