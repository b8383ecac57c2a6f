"""Streaming corpus WER / CER per run and mode while predictions arrive.

The per-pair counters are the batch scoring counters; the running sums live
in the streaming state store (complete output of a tiny aggregate: one row per
run and mode).  Each micro-batch writes the current totals to a folder named
by its epoch; a replayed epoch that already committed writes nothing, so a
restart from the checkpoint never double counts.  The newest epoch folder is
the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bolspark.operators import scoring
from bolspark.sources.files import read_epochs, write_epoch


def running_totals(predictions: DataFrame) -> DataFrame:
    """Aggregate usable on static and streaming inputs."""
    scored = scoring.scored_pairs(predictions)
    return scored.groupBy("run_name", "mode").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(F.col("substitutions") + F.col("deletions") + F.col("insertions")).cast("long").alias("errors"),
        F.sum("ref_words").cast("long").alias("ref_words"),
        F.sum("distance").cast("long").alias("distance"),
        F.sum("ref_chars").cast("long").alias("ref_chars"))


def with_rates(totals: DataFrame) -> DataFrame:
    return totals.select("run_name", "mode", "samples", "errors", "ref_words",
                         scoring.pooled_rate(F.col("errors"), F.col("ref_words")).alias("wer"),
                         "distance", "ref_chars",
                         scoring.pooled_rate(F.col("distance"), F.col("ref_chars")).alias("cer"))


def _write_epoch(out_root: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, out_root, epoch_id)
    return write


def start_scoring(spark: SparkSession, source_folder: str, schema, out_root: str, checkpoint: str,
                  available_now: bool = True):
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source_folder)
    writer = (running_totals(stream).writeStream.outputMode("complete")
              .foreachBatch(_write_epoch(out_root)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_current(spark: SparkSession, out_root: str) -> DataFrame:
    """Totals of the newest committed epoch, with rates."""
    return with_rates(read_epochs(spark, out_root, newest_only=True).drop("epoch"))
