"""Reports over raw manifest lines, hub rows and source specs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bolspark.functions import text
from bolspark.operators import manifest_ops as M
from bolspark.operators import speakers as S
from bolspark.session import read_table
from bolspark.sources import hub, specs as SP


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "utterance_manifest")


def _distinct(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Distinct lines, narrowed to the columns a report needs before the
    de-duplicating shuffle.

    Text work follows, whose time depends on rows and not on bytes, so the
    shuffle keeps its number of tasks instead of merging small ones.
    """
    lines = _lines(spark, root).select(*M.LINE_KEY, *cols)
    tasks = max(4 * spark.sparkContext.defaultParallelism, lines.rdd.getNumPartitions())
    return M.distinct_lines(lines.repartition(tasks, *M.LINE_KEY))


def manifest_union(spark: SparkSession, root: str) -> DataFrame:
    return M.with_provenance(_lines(spark, root))


def resolved_audio_paths(spark: SparkSession, root: str) -> DataFrame:
    return M.resolved_paths(_distinct(spark, root, "audio_path"))


def manifest_segment_bounds(spark: SparkSession, root: str) -> DataFrame:
    return M.segment_bounds(_distinct(spark, root, "start_seconds", "end_seconds"))


def manifest_duration_filter(spark: SparkSession, root: str) -> DataFrame:
    return M.duration_filter(_distinct(spark, root, "start_seconds", "end_seconds"))


def manifest_role_map(spark: SparkSession, root: str) -> DataFrame:
    return M.role_map(_lines(spark, root))


def manifest_valid_text(spark: SparkSession, root: str) -> DataFrame:
    return M.valid_text(_distinct(spark, root, "transcript"))


def transcripts_nfc(spark: SparkSession, root: str) -> DataFrame:
    return _distinct(spark, root, "transcript").select(*M.LINE_KEY, text.nfc(F.col("transcript")).alias("text_nfc"))


def transcripts_raw(spark: SparkSession, root: str) -> DataFrame:
    return M.transcript_forms(_distinct(spark, root, "transcript"), ("raw",))


def transcripts_indic(spark: SparkSession, root: str) -> DataFrame:
    return M.transcript_forms(_distinct(spark, root, "transcript"), ("indic",))


def transcripts_whisper(spark: SparkSession, root: str) -> DataFrame:
    return M.transcript_forms(_distinct(spark, root, "transcript"), ("whisper",))


def transcript_words(spark: SparkSession, root: str) -> DataFrame:
    return M.tokenized(_distinct(spark, root, "transcript"))


def lines_without_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Manifest lines without those of dev and test speakers who also speak in train; prints how many go."""
    lines = S.role_lines(_lines(spark, root))
    leaked = S.leaked_speakers(lines).groupBy("source").agg(F.sum("dev_lines").alias("dev"), F.sum("test_lines").alias("test"))
    for r in leaked.orderBy("source").collect():  # one row per source
        print(f"{r['source']}: {r['dev']} dev and {r['test']} test lines leak and are dropped")
    return S.drop_leakage(lines).select(
        "manifest_file", "line_no", "source", "role", "speaker")


def leaked_speaker_report(spark: SparkSession, root: str) -> DataFrame:
    return S.leaked_speakers(S.role_lines(_lines(spark, root)))


def speaker_safe_split(spark: SparkSession, root: str) -> DataFrame:
    return S.speaker_split(_lines(spark, root))


def speaker_hash_split(spark: SparkSession, root: str) -> DataFrame:
    return S.speaker_split_hash(_lines(spark, root))


def train_speaker_counts(spark: SparkSession, root: str) -> DataFrame:
    return S.train_speakers(S.role_lines(_lines(spark, root)))


def source_gate_table(spark: SparkSession, root: str) -> DataFrame:
    return SP.source_gate(read_table(spark, root, "source_specs"))


def source_description(spark: SparkSession, root: str) -> DataFrame:
    return SP.source_table(read_table(spark, root, "source_specs"))


def source_readiness(spark: SparkSession, root: str) -> DataFrame:
    return SP.source_audit(read_table(spark, root, "source_specs"), _lines(spark, root),
                           read_table(spark, root, "hub_rows"))


def hub_array_durations(spark: SparkSession, root: str) -> DataFrame:
    return hub.array_durations(read_table(spark, root, "hub_rows"))


def hub_head_per_source(spark: SparkSession, root: str) -> DataFrame:
    return hub.head_per_source(read_table(spark, root, "source_specs"),
                               read_table(spark, root, "hub_rows").select("row_index", "source_id", "source_split"))
