import json
from pathlib import Path

import pytest
from bolspark.session import job_dir
from bolspark.sources import predictions_io
from bolspark.sources.files import read_named_files, write_named_files

from test_scoring import PRED_SCHEMA

# Invented values with quotes, commas, line breaks, blanks and Devanagari.
ODD = [
    ("a-test-0", "d", "test", "s", 'say "hi", ok', "line one\nline two", "", 1.5, 0.25, "r", None),
    ("a-test-1", "डेटा", "test", "s", None, "नमस्ते, दुनिया", None, None, None, "r", "ck"),
    ("a-test-1", "डेटा", "test", "s", None, "नमस्ते, दुनिया", None, None, None, "r", "ck"),
    ("a-dev-0", "d", "dev", "s", "  padded  ", "\\back\\slash", "nan", 0.1, 1e-9, "r2", ""),
]


def test_prediction_csv_round_trip(spark):
    df = spark.createDataFrame(ODD, PRED_SCHEMA)
    folder = job_dir(spark, "export-test")
    predictions_io.write_predictions(df, folder)
    back = predictions_io.read_predictions_csv(spark, folder)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ODD, key=repr)
    js = predictions_io.read_predictions_json(spark, folder)
    assert sorted(map(tuple, js.collect()), key=repr) == sorted(ODD, key=repr)


def test_named_files(spark, tmp_path):
    rows = [("a b.json", "one"), ("ü=1:2.json", "two\nlines\n"), ("x/y%.json", ""), ("n+1.json", "{}")]
    folder = str(tmp_path / "docs")
    write_named_files(spark.createDataFrame(rows, "file string, body string"), folder)
    got = {r.file: r.body for r in read_named_files(spark, folder).collect()}
    assert got == {name.replace("/", "%2F").replace(":", "%3A"): body for name, body in rows}
    assert [p.name for p in tmp_path.iterdir()] == ["docs"]
    with pytest.raises(FileExistsError):
        write_named_files(spark.createDataFrame(rows, "file string, body string"), folder)
    with pytest.raises(FileExistsError):
        write_named_files(spark.createDataFrame([("a", "1"), ("a", "2")], "file string, body string"), folder + "2")
    assert not Path(folder + "2").exists()
