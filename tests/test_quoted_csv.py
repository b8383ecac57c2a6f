"""Quoted line breaks across file blocks, against Python's own CSV reader."""

import csv
import io
import random

import pytest

from bolspark.sources.manifest_files import read_csv_manifests
from bolspark.sources.quoted_csv import read_quoted

# Invented texts that make block borders hard to find.
PIECES = ["a", "\n", "\r\n", '"', ",", " ", "\n\n", "हिन्दी", '"\n"', "\\", "NA", "x" * 50]


@pytest.fixture
def small_blocks(spark):
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    old = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def write(path, rows, end):
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=end).writerows([("audio_path", "transcript", "split"), *rows])
    path.write_bytes(out.getvalue().encode())


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_equals_sequential_reader(spark, tmp_path, small_blocks, end):
    rng, want = random.Random(len(end)), {}
    for name in ("a", "b"):
        rows = [(f"{name}{i}", "".join(rng.choices(PIECES, k=rng.randrange(12))), rng.choice(["train", "dev"])) for i in range(300)]
        rows[150] = (f"{name}150", "one\nlong\nvalue\n" * 200, "dev")  # longer than several blocks
        write(tmp_path / f"{name}.csv", rows, end)
        want |= {(name, i + 2): (r[0], r[1] or None, r[2]) for i, r in enumerate(rows)}
    lines = read_csv_manifests(spark, str(tmp_path / "*.csv"), multi_line=True)
    assert lines.rdd.getNumPartitions() > 10
    got = lines.collect()
    assert {(r.manifest_file[-5], r.line_no): (r.audio_path, r.transcript, r.split) for r in got} == want and len(got) == len(want)


def test_blank_lines_and_missing_end(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x,y\n\n1,2\n\n\n3,"4\n\n5"\n6,7')
    got = read_quoted(spark, str(tmp_path / "a.csv"), {"escape": '"'}).orderBy("_record").collect()
    assert [(r.x, r.y, r._record) for r in got] == [("1", "2", 2), ("3", "4\n\n5", 3), ("6", "7", 4)]
    (tmp_path / "b.csv").write_text("x,y\n")
    assert read_quoted(spark, str(tmp_path / "b.csv"), {"escape": '"'}).count() == 0
