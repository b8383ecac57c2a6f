"""Rows that are easily lost or doubled: each case keeps what it should."""

import pytest
from pyspark.sql import functions as F

from bolspark.operators import correction, scoring
from bolspark.operators.indexing import positional_index
from bolspark.plans import prepare
from bolspark.session import read_table
from bolspark.sources import corpus, manifest_files
from bolspark.sources.files import read_epochs, write_epoch


def test_null_group_is_numbered(spark):
    df = spark.createDataFrame([("a", 1), (None, 5), (None, 2)], "g string, o long")
    assert sorted((r.o, r.idx) for r in positional_index(df, ["g"], ["o"]).collect()) == [(1, 0), (2, 0), (5, 1)]


def test_broken_json_line_is_kept(spark, tmp_path):
    # The second line is cut off on purpose.
    (tmp_path / "m.jsonl").write_text('{"transcript": "a"}\n{"transcript": "b\n{"transcript": "c"}\n')
    lines = manifest_files.read_jsonl_manifests(spark, str(tmp_path / "m.jsonl"))
    assert [(r.line_no, r.broken_line) for r in manifest_files.broken_lines(lines).collect()] == [(2, '{"transcript": "b')]
    assert lines.count() == 3


def test_unreadable_split_file_fails(spark, tmp_path):
    (tmp_path / "train.tsv").write_text("path\tother\nx\ty\n")
    with pytest.raises(corpus.CorpusError):
        corpus.read_split_tsv(spark, str(tmp_path))


def test_stopped_epoch_is_written_once(spark, tmp_path):
    root = str(tmp_path / "out")
    rows = spark.range(5)
    # What an attempt leaves that was stopped before its success mark.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{root}/epoch=000000000000/attempt=stopped")
    write_epoch(rows, root, 0)
    write_epoch(rows, root, 0)
    assert read_epochs(spark, root).count() == 5


def test_pair_audit_counts_uids(spark):
    rows = [("base_zero_shot", "test", "a", "x"), ("base_zero_shot", "test", "b", "x"),
            ("r", "test", "a", "x"), ("r", "dev", "a", "y"), ("r", "test", "c", "z"), ("r", "test", "c", "z")]
    df = spark.createDataFrame(rows, "run_name string, split string, uid string, prediction string")
    got = {r.run_name: tuple(r)[1:] for r in scoring.pair_audit(df).collect()}
    assert got == {"base_zero_shot": (2, 2, 0, 0, 0, 0), "r": (4, 2, 2, 1, 1, 1)}


def test_correction_of_repeated_uid(spark):
    columns = ["run_name", "uid", "dataset", "split", "speaker_id", "reference", "reference_raw", "prediction",
               "duration_seconds", "decode_seconds", "checkpoint"]
    preds = spark.createDataFrame([("r", "a", "one"), ("r", "a", "two"), ("r", "b", "three")],
                                  "run_name string, uid string, prediction string")
    preds = preds.select(*[c if c in preds.columns else F.lit(None).cast("string").alias(c) for c in columns])
    fixes = spark.createDataFrame([("r", "a", "two", "2"), ("r", "a", "none", "0"), ("r", "b", "other", "3")],
                                  "run_name string, uid string, original string, corrected string")
    got = sorted((r.prediction, r.corrected) for r in correction.paired_corrections(preds, fixes).collect())
    assert got == [("three", "3"), ("two", "2")]


def test_source_names_its_own_columns(spark, small):
    lines = read_table(spark, small, "utterance_manifest").withColumnRenamed("transcript", "spoken")
    specs = read_table(spark, small, "source_specs").withColumn("text_column", F.lit("spoken"))
    same = prepare.standardized_manifest_lines(lines, specs, with_uid=False)
    assert same.where("transcript_raw <> ''").count() > 0
