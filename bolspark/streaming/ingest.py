"""Streaming ingestion of manifest lines.

Lines arrive as new files in a folder.  Each line is de-duplicated on its key
(manifest file, line number) in the streaming state store, classified, and
written per micro-batch: good lines, standardised, to the ``standardized``
table, unusable ones with their reason to the ``quarantine`` table.

Exactly once: the query's checkpoint records processed offsets and the
de-duplication state; each micro-batch writes to folders named by its epoch,
a replayed epoch that was finished writes nothing, and what a stopped attempt
left behind is never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bolspark.functions import text
from bolspark.operators import manifest_ops as M
from bolspark.sources.files import read_epochs, write_epoch

QUARANTINE_REASONS = ("no_split", "no_audio", "blank_text", "bad_bounds")


def classify(lines: DataFrame) -> DataFrame:
    """Add status, reason (first that applies) and role, plus standardised
    columns.  Works the same on a static and on a streaming DataFrame."""
    start = M.start_seconds(F.col("start_seconds"))
    end = M.end_seconds(F.col("end_seconds"))
    raw = text.light_cleanup(F.col("transcript"))
    std = lines.select(
        *M.LINE_KEY, "split", "audio_path", "speaker_id",
        M.source_of(F.col("manifest_file")).alias("source"),
        M.resolve_audio(F.col("audio_path"), M.folder_of(F.col("manifest_file"))).alias("audio"),
        start.alias("start"), end.alias("end"), raw.alias("transcript_raw"))
    std = std.withColumn("transcript_indic", text.indic_rules(F.col("transcript_raw")))
    dur = F.col("end") - F.col("start")
    reason: Column = (
        F.when(F.col("split").isNull(), F.lit("no_split"))
        .when(F.col("audio_path").isNull() | (F.col("audio_path") == ""), F.lit("no_audio"))
        .when(text.is_blank(F.col("transcript_indic")), F.lit("blank_text"))
        .when(F.col("end").isNotNull() & ~F.coalesce(M.in_bounds(dur), F.lit(False)), F.lit("bad_bounds")))
    return (std.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("quarantined")))
            .withColumn("role", F.when(F.col("reason").isNull(), M.role_of(F.col("split")))))


def ingest_batch(lines: DataFrame) -> DataFrame:
    """Batch form: one row per distinct line key with its classification."""
    return classify(M.distinct_lines(lines)).select(*M.LINE_KEY, "status", "reason", "role")


def _write_epoch(out_root: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        classified = classify(batch).persist()  # both writes read it
        write_epoch(classified.where(F.col("status") == "ok").select(
            *M.LINE_KEY, "source", "role", M.speaker_or_unknown(F.col("speaker_id")).alias("speaker_id"),
            "audio", F.col("start").alias("start_seconds"), F.col("end").alias("end_seconds"),
            "transcript_raw", "transcript_indic"), f"{out_root}/standardized", epoch_id)
        write_epoch(classified.where(F.col("status") == "quarantined").select(
            *M.LINE_KEY, "reason", "split", "audio_path", "speaker_id"), f"{out_root}/quarantine", epoch_id)
        classified.unpersist()
    return write


def start_ingest(spark: SparkSession, source_folder: str, schema, out_root: str, checkpoint: str,
                 available_now: bool = True):
    """Start the ingestion query over files arriving in ``source_folder``.

    The keys of all lines seen are kept as state, on the executors' disks, so
    that a line sent again is dropped however late it comes.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source_folder)
              .dropDuplicates(list(M.LINE_KEY)))
    writer = (stream.writeStream.foreachBatch(_write_epoch(out_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, out_root: str) -> DataFrame:
    """Both tables as (manifest_file, line_no, status, reason, role)."""
    ok = read_epochs(spark, f"{out_root}/standardized").select(
        *M.LINE_KEY, F.lit("ok").alias("status"), F.lit(None).cast("string").alias("reason"), "role")
    bad = read_epochs(spark, f"{out_root}/quarantine").select(
        *M.LINE_KEY, F.lit("quarantined").alias("status"), "reason", F.lit(None).cast("string").alias("role"))
    return ok.unionByName(bad)
