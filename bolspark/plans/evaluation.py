"""Evaluation job: score predictions per mode and dataset, write metric
documents and prediction exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bolspark.operators import scoring
from bolspark.session import job_dir, read_table, written
from bolspark.sources import metric_docs, predictions_io


def run_totals_with_checkpoint(predictions: DataFrame) -> DataFrame:
    totals = scoring.run_totals(predictions)
    ckpt = predictions.groupBy("run_name", "split").agg(F.first("checkpoint", ignorenulls=True).alias("checkpoint"))
    return totals.join(ckpt, ["run_name", "split"], "left")


def evaluate(predictions: DataFrame, out_folder: str) -> DataFrame:
    """Score, write metrics (parquet), one JSON document per run and split,
    and CSV / JSON-lines prediction exports; return the metrics read back."""
    spark = predictions.sparkSession
    metrics = scoring.group_metrics(scoring.scored_pairs(predictions))
    metrics.write.mode("errorifexists").parquet(f"{out_folder}/metrics_table")
    table = spark.read.parquet(f"{out_folder}/metrics_table")
    docs = metric_docs.build_documents(table, run_totals_with_checkpoint(predictions))
    metric_docs.write_documents(docs, f"{out_folder}/metrics")
    predictions_io.write_predictions(predictions, f"{out_folder}/predictions")
    return table


def evaluate_runs(spark: SparkSession, root: str) -> DataFrame:
    return evaluate(read_table(spark, root, "predictions"), job_dir(spark, "evaluation"))


def metric_documents_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents, read them back, return indic WER per document."""
    predictions = read_table(spark, root, "predictions")
    folder = job_dir(spark, "metric_documents")
    metrics = written(scoring.group_metrics(scoring.scored_pairs(predictions)), "metrics")
    docs = metric_docs.build_documents(metrics, run_totals_with_checkpoint(predictions))
    metric_docs.write_documents(docs, folder)
    back = metric_docs.parse_documents(metric_docs.read_documents(spark, folder))
    return back.select(F.col("doc.run_name").alias("run_name"), F.col("doc.split").alias("split"),
                       F.col("file_path").alias("file"),
                       F.col("doc.modes")["indic"]["wer"].alias("indic_wer"))


def prediction_export_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export predictions and count rows written vs read back per run/split."""
    predictions = read_table(spark, root, "predictions")
    folder = job_dir(spark, "predictions_export")
    predictions_io.write_predictions(predictions, folder)
    back = predictions_io.read_predictions_csv(spark, folder)
    w = predictions.groupBy("run_name", "split").agg(F.count(F.lit(1)).alias("rows_written"))
    r = back.groupBy("run_name", "split").agg(F.count(F.lit(1)).alias("rows_read"))
    return w.join(r, ["run_name", "split"], "full").select(
        "run_name", "split", F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
        F.coalesce("rows_read", F.lit(0)).alias("rows_read"))
