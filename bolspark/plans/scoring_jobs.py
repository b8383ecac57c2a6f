"""Scoring reports over a ``predictions`` table.

Each function takes a session and the folder holding the parquet tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bolspark.operators import confusions, consensus, loops, paired_runs, scoring, word_recall
from bolspark.operators.sizing import spread
from bolspark.plans import prepare
from bolspark.session import read_table


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return scoring.scored_pairs(read_table(spark, root, "predictions"))


def score_reference_rows(spark: SparkSession, root: str) -> DataFrame:
    return scoring.score_reference(read_table(spark, root, "predictions")).select("run_name", "uid", "ref", "hyp")


def utterance_edit_ops_rows(spark: SparkSession, root: str) -> DataFrame:
    return scoring.utterance_edit_ops(_scored(spark, root))


def char_distance_rows(spark: SparkSession, root: str) -> DataFrame:
    return scoring.char_distance(_scored(spark, root))


def corpus_wer_by_run(spark: SparkSession, root: str) -> DataFrame:
    return scoring.corpus_wer(_scored(spark, root))


def corpus_cer_by_run(spark: SparkSession, root: str) -> DataFrame:
    return scoring.corpus_cer(_scored(spark, root))


def exact_match_by_run(spark: SparkSession, root: str) -> DataFrame:
    return scoring.exact_match(_scored(spark, root))


def edit_ops_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    return scoring.edit_ops_totals(_scored(spark, root))


def token_classes_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    return scoring.token_classes(_scored(spark, root))


def code_mixed_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    return scoring.code_mixed(_scored(spark, root))


def speaker_wer_by_run(spark: SparkSession, root: str) -> DataFrame:
    return scoring.speaker_wer(_scored(spark, root))


def number_token_frequencies(spark: SparkSession, root: str) -> DataFrame:
    pairs = scoring.score_reference(read_table(spark, root, "predictions"))
    return scoring.number_tokens(scoring.normalised_pairs(pairs))


def word_confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    pairs = scoring.score_reference(spread(read_table(spark, root, "predictions")))
    return confusions.word_confusions(scoring.normalised_pairs(pairs))


def paired_comparison(spark: SparkSession, root: str, base_run: str = "base_zero_shot") -> DataFrame:
    return paired_runs.paired_run_comparison(read_table(spark, root, "predictions"), base_run)


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics per run, split, mode and dataset plus each run's 'overall'."""
    return scoring.group_metrics(_scored(spark, root))


def run_rtf(spark: SparkSession, root: str) -> DataFrame:
    return scoring.run_totals(read_table(spark, root, "predictions"))


def dataset_rtf_by_run(spark: SparkSession, root: str) -> DataFrame:
    return scoring.dataset_rtf(read_table(spark, root, "predictions"))


def prediction_pair_audit(spark: SparkSession, root: str) -> DataFrame:
    return scoring.pair_audit(read_table(spark, root, "predictions"))


def deduplicated_predictions(spark: SparkSession, root: str) -> DataFrame:
    return scoring.prediction_dedupe(read_table(spark, root, "predictions")).select(
        "run_name", "uid", "prediction", "copies")


def reference_error_categories(spark: SparkSession, root: str) -> DataFrame:
    return scoring.error_categories(read_table(spark, root, "predictions"))


def recognizer_loops(spark: SparkSession, root: str) -> DataFrame:
    return loops.loop_report(read_table(spark, root, "predictions"))


def consensus_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """One transcript per utterance, the one that all runs agree on most, with its errors."""
    return consensus.consensus_transcripts(read_table(spark, root, "predictions"))


def word_recall_by_training(spark: SparkSession, root: str) -> DataFrame:
    """Recall of every reference word per run, beside its occurrences in the prepared training data."""
    pairs = scoring.score_reference(spread(read_table(spark, root, "predictions")))
    return word_recall.word_recall(scoring.normalised_pairs(pairs), prepare.prepared_split(spark, root, "train"))


__all__ = [name for name in dir() if not name.startswith("_") and name not in ("F", "DataFrame", "SparkSession")]
