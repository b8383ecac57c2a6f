"""Streaming jobs run to completion over a table folder (availableNow)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bolspark.session import job_dir, read_table
from bolspark.streaming import ingest, score


def _table_path(root: str, name: str) -> str:
    """A glob naming the table's file(s): the file source watches a folder or
    a glob, and a one-file table is neither."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def manifest_stream(spark: SparkSession, root: str) -> DataFrame:
    schema = read_table(spark, root, "utterance_manifest").schema
    work = job_dir(spark, "manifest_stream")
    q = ingest.start_ingest(spark, _table_path(root, "utterance_manifest"), schema, f"{work}/out",
                            f"{work}/checkpoint")
    q.awaitTermination()
    return ingest.read_ingested(spark, f"{work}/out")


def prediction_score_stream(spark: SparkSession, root: str) -> DataFrame:
    schema = read_table(spark, root, "predictions").schema
    work = job_dir(spark, "score_stream")
    q = score.start_scoring(spark, _table_path(root, "predictions"), schema, f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return score.read_current(spark, f"{work}/out")
