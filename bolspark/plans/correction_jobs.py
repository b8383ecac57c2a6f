"""Correction jobs: guard corrector responses and rescore predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bolspark.operators import correction as C
from bolspark.operators.scoring import METRIC_COLUMNS
from bolspark.session import job_dir, read_table, written
from bolspark.sources import metric_docs, predictions_io

DEFAULT_RUN = "lora_r16_e3"


def response_edit_ratios(spark: SparkSession, root: str) -> DataFrame:
    return C.edit_ratios(read_table(spark, root, "corrections"))


def guarded_responses(spark: SparkSession, root: str, max_ratio: float = C.MAX_EDIT_RATIO) -> DataFrame:
    return C.correction_guard(read_table(spark, root, "corrections"), max_ratio)


def identity_corrected(spark: SparkSession, root: str, run_name: str = DEFAULT_RUN) -> DataFrame:
    out = C.identity_correction(read_table(spark, root, "predictions"), run_name)
    return out.select("uid", "dataset", "reference", "prediction_before_llm", "prediction", "run_name")


def correction_prompts(spark: SparkSession, root: str, run_name: str = DEFAULT_RUN,
                       template: str = C.PROMPT_TEMPLATE) -> DataFrame:
    rows = read_table(spark, root, "predictions").where(F.col("run_name") == run_name)
    return rows.select("uid", C.render_prompt(F.col("prediction"), template).alias("prompt"))


def correct_and_rescore(predictions: DataFrame, corrections: DataFrame, out_folder: str,
                        max_ratio: float = C.MAX_EDIT_RATIO) -> DataFrame:
    """Apply guarded responses, write the corrected predictions and one
    correction metric document per run, return all scores before and after."""
    spark = predictions.sparkSession
    corrected = C.corrected_predictions(C.paired_corrections(predictions, corrections), max_ratio)
    cols = [*predictions_io.PREDICTION_COLUMNS, "prediction_before_llm"]
    corrected.select(*cols).write.mode("errorifexists").parquet(f"{out_folder}/predictions")
    # Scores read the written table: the guard ran once, lineage is cut here.
    scores = C.before_after_scores(spark.read.parquet(f"{out_folder}/predictions"))
    scores.write.mode("errorifexists").parquet(f"{out_folder}/scores")
    result = spark.read.parquet(f"{out_folder}/scores")
    metric = F.struct(*METRIC_COLUMNS, "num_samples")
    per_mode = result.where("subset = 'all'").groupBy("run_name", "mode").agg(
        F.max(F.when(F.col("stage") == "before", metric)).alias("before"),
        F.max(F.when(F.col("stage") == "after", metric)).alias("after"),
        F.max("delta_wer").alias("delta_wer"))
    docs = per_mode.groupBy("run_name").agg(
        F.map_from_entries(F.collect_list(F.struct("mode", F.struct("before", "after", "delta_wer")))).alias("modes"))
    metric_docs.write_documents(docs.select(F.concat("run_name", F.lit(".json")).alias("file"),
                                            F.to_json(F.struct("run_name", "modes")).alias("body")), f"{out_folder}/metrics")
    return result


def correction_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether correction pays: all metrics before and after, overall and on the harder references."""
    return correct_and_rescore(read_table(spark, root, "predictions"), read_table(spark, root, "corrections"),
                               job_dir(spark, "correction"))


def corrected_run_scores(spark: SparkSession, root: str) -> DataFrame:
    return correction_report(spark, root).where("subset = 'all'").select(
        "run_name", "mode", "stage", "wer", "cer", "exact_match", "num_samples", "delta_wer")


def changed_words(spark: SparkSession, root: str, max_ratio: float = C.MAX_EDIT_RATIO) -> DataFrame:
    """Every correction that changed a prediction's words, to check by hand that its meaning stayed."""
    paired = C.paired_corrections(read_table(spark, root, "predictions"), read_table(spark, root, "corrections"))
    # Written first, so that the guard compares each pair of texts once.
    return C.correction_review(written(C.corrected_predictions(paired, max_ratio), "corrected"))
