"""Corpus exports, manifests and audio as files."""

import wave

import pytest
from pyspark.sql.types import IntegerType

from bolspark.sources import corpus

# Invented texts that delimited files easily change.
TEXTS = ["", "NA", "null", " padded ", "tab\there", 'a "quoted" one', '"', "two\nlines", "two\r\nlines", "back\\slash\\", "a,b", " हिन्दी"]


def test_export_texts_come_back(spark, tmp_path):
    rows = [(f"{i}.mp3", t, t) for i, t in enumerate(TEXTS)] + [("null.mp3", None, None)]
    df = spark.createDataFrame(rows, "path string, sentence string, client_id string")
    corpus.tab_separated(df.write).csv(str(tmp_path / "dev.tsv"))
    (tmp_path / "clip_durations.tsv").write_text("clip\tduration[ms]\n0.mp3\t10\n1.mp3\t5\n0.mp3\t7\n")
    got = {r.path: r for r in corpus.read_export(spark, str(tmp_path)).collect()}
    assert {p: (r.sentence, r.client_id) for p, r in got.items()} == {p: (t or "", c or "unknown") for p, t, c in rows}
    assert [got[p].duration_ms for p in ("0.mp3", "1.mp3", "2.mp3")] == [7, 5, None]


def test_newest_manifest_replaces_others(spark, tmp_path):
    def manifest(texts):
        return spark.createDataFrame([(str(i), t, "s", "train", "d", "l", i) for i, t in enumerate(texts)], corpus.MANIFEST_SCHEMA)

    with pytest.raises(corpus.CorpusError):
        corpus.read_manifest(spark, str(tmp_path))
    corpus.write_manifest(manifest(["old"]), str(tmp_path))
    corpus.write_manifest(manifest(TEXTS), str(tmp_path))
    assert sorted(r.transcript for r in corpus.read_manifest(spark, str(tmp_path)).collect()) == sorted(TEXTS)
