"""Runs compared on the utterances that both transcribed.

Two corpus error rates over different utterances can differ by chance or by
choice of utterances.  Here each run is paired with the base run utterance by
utterance, and the difference gets an interval from resampled pairs.

Resampling needs no second look at the texts: pairs with the same counts are
interchangeable, so the table of distinct counts with their frequency is all
that is drawn from, and it grows far slower than the predictions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bolspark.operators import scoring
from bolspark.operators.sizing import spread
from bolspark.session import written

#: Resampled sets of pairs behind each interval.
DRAWS = 4000
KEYS = ["run_name", "split", "mode"]
COUNTS = ["base_errors", "base_words", "run_errors", "run_words"]


def pair_outcomes(predictions: DataFrame, base_run: str) -> DataFrame:
    """Distinct error and word counts of the pairs, with their number (``pairs``).

    Equal rows count once; an utterance for which a run has several different
    rows is left out for that run.
    """
    rows = spread(predictions.withColumn("row", scoring.row_hash(predictions)))
    scored = scoring.attach_counters(scoring.normalised_pairs(
        scoring.score_reference(rows), keep=("run_name", "split", "uid", "row")))
    single = scored.groupBy(*KEYS, "uid").agg(
        F.min("row").alias("least"), F.max("row").alias("most"),
        F.first("cost").alias("errors"), F.first("ref_words").alias("words")).where("least = most")
    is_base = F.col("run_name") == base_run
    # One entry per run: the list is as long as there are runs.
    utterances = single.groupBy("split", "mode", "uid").agg(
        F.max(F.when(is_base, F.struct("errors", "words"))).alias("base"),
        F.collect_list(F.when(~is_base, F.struct("run_name", "errors", "words"))).alias("runs")).where("base IS NOT NULL")
    pairs = utterances.select("split", "mode", F.col("base.errors").alias("base_errors"),
                              F.col("base.words").alias("base_words"), F.inline("runs"))
    return pairs.withColumnsRenamed({"errors": "run_errors", "words": "run_words"}).groupBy(*KEYS, *COUNTS).agg(
        F.count("*").alias("pairs"))


def _draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Summed counts of each resampled set, over the pairs of one task.

    How often a pair is drawn follows a Poisson law, so tasks need not know
    each other's pairs.  Seeds come from the row: a repeated task draws alike.
    """
    sums: dict[tuple, np.ndarray] = {}
    for batch in batches:
        for row in batch[[*KEYS, *COUNTS, "pairs"]].itertuples(index=False):
            times = np.random.default_rng(zlib.crc32(repr(tuple(row)).encode())).poisson(row.pairs, DRAWS)
            total = sums.setdefault(tuple(row[:3]), np.zeros((len(COUNTS), DRAWS), dtype=np.int64))
            total += np.outer(np.array(row[3:7], dtype=np.int64), times)
    for key, total in sums.items():
        yield pd.DataFrame(dict(zip(KEYS, key)) | {"draw": np.arange(DRAWS)} | dict(zip(COUNTS, total)))


def _rates() -> tuple:
    return (scoring.pooled_rate(F.col("base_errors"), F.col("base_words")),
            scoring.pooled_rate(F.col("run_errors"), F.col("run_words")))


def paired_run_comparison(predictions: DataFrame, base_run: str = "base_zero_shot") -> DataFrame:
    """Error rates of each run and the base run over their common utterances,
    who did better how often, and a 95 % interval of the difference."""
    outcomes = written(pair_outcomes(predictions, base_run), "pair-outcomes")
    base_wer, run_wer = _rates()
    drawn = outcomes.mapInPandas(_draw, "run_name string, split string, mode string, draw long, "
                                 + ", ".join(f"{c} long" for c in COUNTS))
    bounds = (drawn.groupBy(*KEYS, "draw").agg(*[F.sum(c).alias(c) for c in COUNTS])
              .groupBy(*KEYS).agg(F.percentile(run_wer - base_wer, [0.025, 0.975]).alias("bounds")))

    def count(condition):
        return F.sum(F.when(condition, F.col("pairs")).otherwise(0))

    totals = outcomes.groupBy(*KEYS).agg(
        F.sum("pairs").alias("n"), count(F.col("run_errors") < F.col("base_errors")).alias("better"),
        count(F.col("run_errors") > F.col("base_errors")).alias("worse"),
        count(F.col("run_errors") == F.col("base_errors")).alias("equal"),
        *[F.sum(F.col(c) * F.col("pairs")).alias(c) for c in COUNTS])
    return totals.join(bounds, KEYS, "left").select(
        *KEYS, F.col("n").alias("pairs"), base_wer.alias("base_wer"), run_wer.alias("run_wer"),
        (run_wer - base_wer).alias("wer_delta"), "better", "worse", "equal",
        F.col("bounds")[0].alias("delta_low"), F.col("bounds")[1].alias("delta_high"))
