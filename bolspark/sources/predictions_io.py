"""Prediction files: CSV (with header) and JSON lines per run and split.

CSV options are chosen for an exact round trip: RFC-4180 quoting (a quote is
escaped by doubling it), no trimming of leading / trailing blanks on write,
multi-line values allowed on read, null written as an empty field and the
empty string as a quoted empty field, so '' and null stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREDICTION_COLUMNS = ("uid", "dataset", "split", "speaker_id", "reference", "reference_raw", "prediction",
                      "duration_seconds", "decode_seconds", "run_name", "checkpoint")
PREDICTION_SCHEMA = ("uid STRING, dataset STRING, split STRING, speaker_id STRING, reference STRING, "
                     "reference_raw STRING, prediction STRING, duration_seconds DOUBLE, "
                     "decode_seconds DOUBLE, run_name STRING, checkpoint STRING")

_CSV = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "nullValue": ""}


def write_predictions(predictions: DataFrame, folder: str) -> None:
    """CSV under ``<folder>/csv`` and JSON lines under ``<folder>/jsonl``, one
    sub-folder per (run, split); rows keep the 11 columns in table order."""
    keyed = (predictions.select(*PREDICTION_COLUMNS)
             .withColumn("_run", F.col("run_name")).withColumn("_split", F.col("split")))
    (keyed.write.mode("errorifexists").options(**_CSV).partitionBy("_run", "_split").csv(f"{folder}/csv"))
    (keyed.write.mode("errorifexists").partitionBy("_run", "_split")
     .option("ignoreNullFields", "false").json(f"{folder}/jsonl"))


# A quoted empty field reads as this marker (an unquoted one as null), so the
# empty string and null stay apart; the marker is mapped back to ''.
_EMPTY_MARK = "\u0000empty\u0000"


def read_predictions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV export back with the prediction schema."""
    df = (spark.read.options(**_CSV).option("emptyValue", _EMPTY_MARK)
          .schema(PREDICTION_SCHEMA + ", _run STRING, _split STRING").csv(f"{folder}/csv"))
    cols = []
    for field in df.schema.fields:
        if field.name not in PREDICTION_COLUMNS:
            continue
        c = F.col(field.name)
        if field.dataType.simpleString() == "string":
            c = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols).select(*PREDICTION_COLUMNS)


def read_predictions_json(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PREDICTION_SCHEMA).json(f"{folder}/jsonl").select(*PREDICTION_COLUMNS)
