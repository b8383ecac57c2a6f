"""Corpus export jobs over ``corpus_clips`` and ``clip_durations`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bolspark.session import job_dir, read_table
from bolspark.sources import corpus

def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "corpus_clips"), read_table(spark, root, "clip_durations")


def clip_durations_lookup(spark: SparkSession, root: str) -> DataFrame:
    return corpus.duration_lookup(*_inputs(spark, root))


def corpus_files_report(spark: SparkSession, root: str) -> DataFrame:
    return corpus.files_check(*_inputs(spark, root))


def build_corpus_manifest(clips: DataFrame, durations: DataFrame, out_path: str,
                          include_other: bool = False) -> DataFrame:
    """Build, check, write and summarise the corpus manifest; returns the
    manifest read back from the written CSV."""
    spark = clips.sparkSession
    names = {"train.tsv", "dev.tsv", "test.tsv"} | ({"other.tsv"} if include_other else set())
    if clips.where(F.col("tsv_file").isin(*names)).limit(1).count() == 0:
        raise corpus.CorpusError("no split file has rows")
    manifest = corpus.build_manifest(clips, durations, include_other)
    corpus.write_manifest(manifest, out_path)
    written = corpus.read_manifest(spark, out_path)
    for r in corpus.manifest_stats(written).orderBy("split").collect():  # one row per split
        print(f"{r['split']}: {r['rows']} rows, {r['hours'] or 0.0:.2f} h")
    return written


def corpus_manifest(spark: SparkSession, root: str, include_other: bool = False) -> DataFrame:
    clips, durations = _inputs(spark, root)
    return build_corpus_manifest(clips, durations, job_dir(spark, "corpus_manifest"), include_other)


def corpus_manifest_stats(spark: SparkSession, root: str) -> DataFrame:
    return corpus.manifest_stats(corpus.build_manifest(*_inputs(spark, root)))


def written_corpus_manifest(spark: SparkSession, root: str, include_other: bool = False) -> DataFrame:
    """The manifest as later jobs find it: written as CSV, then opened anew from its folder."""
    folder = job_dir(spark, "corpus_manifest")
    clips, durations = _inputs(spark, root)
    corpus.write_manifest(corpus.build_manifest(clips, durations, include_other), folder)
    return corpus.read_manifest(spark, folder)
