"""Read-speech corpus export: split TSV files plus a clip duration file.

The export lists clips per split file (train/dev/test/other .tsv) and their
durations in a separate file whose later lines correct earlier ones.  The
builder turns it into a local manifest with the standard manifest columns.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bolspark.functions import text
from bolspark.sources.files import finished, path_exists
from bolspark.sources.quoted_csv import read_quoted

SPLIT_FILES = {"train.tsv": "train", "dev.tsv": "dev", "test.tsv": "test"}
OTHER_FILE = "other.tsv"
CLIP_PREFIX = "../hi/clips/"
CORPUS_DOMAIN = "common_voice_official"
CORPUS_LANGUAGE = "hindi"
REQUIRED_COLUMNS = ("path", "sentence")
DURATION_FILE = "clip_durations.tsv"
MANIFEST_SCHEMA = ("audio_path STRING, transcript STRING, speaker_id STRING, split STRING, domain STRING, "
                   "language_mix STRING, duration_ms BIGINT")


class CorpusError(RuntimeError):
    """The corpus export cannot be turned into a manifest."""


#: Options under which a delimited file gives back every text as it was:
#: quotes are doubled, line breaks quoted, outer blanks and '' kept.
EXACT_TEXT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def exact_text(reader_or_writer, sep: str = ","):
    return reader_or_writer.options(sep=sep, header=True, **EXACT_TEXT)


def tab_separated(reader_or_writer):
    return exact_text(reader_or_writer, sep="\t")


def read_split_tsv(spark: SparkSession, folder: str, names=(*SPLIT_FILES, OTHER_FILE)) -> DataFrame:
    """Scan the split TSV files of an export folder (missing files skipped).

    Every column is read as text; the file name becomes ``tsv_file``.  Texts
    may hold quoted line breaks.  A split can also be a folder of that name
    with several files in it.
    """
    frames = []
    for name in names:
        path = f"{folder.rstrip('/')}/{name}"
        if not path_exists(spark, path):
            continue
        df = read_quoted(spark, path, EXACT_TEXT | {"sep": "\t", "mode": "FAILFAST"})
        missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
        if missing:
            raise CorpusError(f"{name} lacks required columns {missing}")
        if "client_id" not in df.columns:
            df = df.withColumn("client_id", F.lit(None).cast("string"))
        frames.append(df.select("path", F.lit(name).alias("tsv_file"), "sentence", "client_id"))
    if not frames:
        raise CorpusError(f"no split file found under {folder}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_clip_durations(spark: SparkSession, folder: str) -> DataFrame:
    """``clip, duration_ms, line_no`` of the duration file; ``line_no`` only sorts as the lines do.

    A line's place is its file, its block and its order in the block, so large
    files are read by many tasks.
    """
    lines = tab_separated(spark.read).options(mode="FAILFAST").csv(f"{folder.rstrip('/')}/{DURATION_FILE}")
    place = F.struct("_metadata.file_name", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    return lines.select("clip", F.col("`duration[ms]`").cast("long").alias("duration_ms"), place.alias("line_no"))


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Clips of all split files with their durations, from the files of an export folder."""
    clips = read_split_tsv(spark, folder).select(
        "path", "tsv_file", F.coalesce("sentence", F.lit("")).alias("sentence"),
        F.when(F.col("client_id") != "", F.col("client_id")).otherwise("unknown").alias("client_id"))
    durations = latest_durations(read_clip_durations(spark, folder)).withColumnRenamed("clip", "path")
    return clips.join(durations, "path", "left")


def latest_durations(durations: DataFrame) -> DataFrame:
    """One duration per clip: the line with the largest line number wins.

    ``max_by`` aggregates partially per task, so a clip repeated many times
    shuffles one row per task.
    """
    return durations.groupBy("clip").agg(F.max_by("duration_ms", "line_no").alias("duration_ms"))


def duration_lookup(clips: DataFrame, durations: DataFrame) -> DataFrame:
    d = latest_durations(durations)
    return clips.select("path").join(d, clips["path"] == d["clip"], "left").select("path", "duration_ms")


def files_check(clips: DataFrame, durations: DataFrame) -> DataFrame:
    """Per split file: rows, blank sentences, clips without a duration and
    rows without a speaker; whether the default build uses it."""
    missing = [c for c in REQUIRED_COLUMNS if c not in clips.columns]
    if missing:
        raise CorpusError(f"split files lack required columns {missing}")
    known = durations.select(F.col("clip").alias("path")).distinct().withColumn("_has", F.lit(True))
    j = clips.where(F.col("tsv_file").isin(*SPLIT_FILES, OTHER_FILE)).join(known, "path", "left")
    return j.groupBy("tsv_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(text.is_blank(F.col("sentence"))).cast("long").alias("blank_sentences"),
        F.count_if(F.col("_has").isNull()).cast("long").alias("no_duration"),
        F.count_if(F.col("client_id").isNull()).cast("long").alias("null_client"),
    ).withColumn("used", F.col("tsv_file") != OTHER_FILE)


def build_manifest(clips: DataFrame, durations: DataFrame, include_other: bool = False) -> DataFrame:
    """Manifest rows from the split files; clips without a duration or with a
    blank sentence are dropped."""
    mapping = dict(SPLIT_FILES)
    if include_other:
        mapping[OTHER_FILE] = "train"
    split = F.lit(None).cast("string")
    for name, role in mapping.items():
        split = F.when(F.col("tsv_file") == name, F.lit(role)).otherwise(split)
    rows = clips.where(F.col("tsv_file").isin(*mapping)).withColumn("split", split)
    d = latest_durations(durations)
    j = rows.join(d, rows["path"] == d["clip"], "inner")
    transcript = F.coalesce(F.col("sentence"), F.lit(""))
    return (j.where(~text.is_blank(transcript))
            .select(F.concat(F.lit(CLIP_PREFIX), F.col("path")).alias("audio_path"),
                    transcript.alias("transcript"),
                    F.coalesce(F.col("client_id"), F.lit("unknown")).alias("speaker_id"),
                    "split", F.lit(CORPUS_DOMAIN).alias("domain"), F.lit(CORPUS_LANGUAGE).alias("language_mix"),
                    "duration_ms"))


def manifest_stats(manifest: DataFrame) -> DataFrame:
    return manifest.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.bround(F.sum("duration_ms") / 3600000.0, 2).alias("hours"))


def write_manifest(manifest: DataFrame, root: str) -> None:
    """CSV files with a header in a new version folder under ``root``, which replaces earlier versions for readers."""
    exact_text(manifest.write.mode("errorifexists")).csv(f"{root.rstrip('/')}/version={time.time_ns():020d}")


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The newest completely written manifest under ``root``."""
    versions = finished(spark, f"{root.rstrip('/')}/version=*")
    if not versions:
        raise CorpusError(f"no manifest was written under {root}")
    return exact_text(spark.read.schema(MANIFEST_SCHEMA)).options(
        multiLine=True, mode="FAILFAST", nullValue=None).csv(versions[-1])


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over corpus_clips and clip_durations.
# --------------------------------------------------------------------------

_LATEST_SQL = "SELECT clip, arg_max(duration_ms, line_no) AS duration_ms FROM clip_durations GROUP BY clip"

DURATION_LOOKUP_SQL = f"""
SELECT c.path, d.duration_ms FROM corpus_clips c LEFT JOIN ({_LATEST_SQL}) d ON c.path = d.clip
"""

_BLANK_SENTENCE_SQL = ("NOT regexp_matches(coalesce(sentence, ''), '[^" + text.WS_CHARS + "]')")

CORPUS_FILES_CHECK_SQL = f"""
SELECT tsv_file, count(*) AS rows, count(*) FILTER (WHERE {_BLANK_SENTENCE_SQL}) AS blank_sentences,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM clip_durations d WHERE d.clip = c.path)) AS no_duration,
       count(*) FILTER (WHERE client_id IS NULL) AS null_client, tsv_file <> 'other.tsv' AS used
FROM corpus_clips c WHERE tsv_file IN ('train.tsv', 'dev.tsv', 'test.tsv', 'other.tsv') GROUP BY tsv_file
"""

CORPUS_MANIFEST_BUILD_SQL = f"""
SELECT '../hi/clips/' || c.path AS audio_path, coalesce(c.sentence, '') AS transcript,
       coalesce(c.client_id, 'unknown') AS speaker_id,
       CASE c.tsv_file WHEN 'train.tsv' THEN 'train' WHEN 'dev.tsv' THEN 'dev' ELSE 'test' END AS split,
       'common_voice_official' AS domain, 'hindi' AS language_mix, d.duration_ms
FROM corpus_clips c JOIN ({_LATEST_SQL}) d ON c.path = d.clip
WHERE c.tsv_file IN ('train.tsv', 'dev.tsv', 'test.tsv') AND NOT ({_BLANK_SENTENCE_SQL})
"""

MANIFEST_STATS_SQL = f"""
SELECT split, count(*) AS rows, round_even(sum(duration_ms) / 3600000.0, 2) AS hours
FROM ({CORPUS_MANIFEST_BUILD_SQL}) GROUP BY split
"""
