import pytest

from bolspark.plans import prepare
from bolspark.session import job_dir, read_table


def _inputs(spark, root):
    return (read_table(spark, root, "utterance_manifest"), read_table(spark, root, "hub_rows"),
            read_table(spark, root, "source_specs"))


def test_split_sizes_law(spark, odd):
    sizes = prepare.split_sizes(*_inputs(spark, odd)).collect()
    assert sizes
    for r in sizes:
        assert r.loaded == r.kept + r.dropped_text + r.dropped_duration + r.dropped_leak


def test_leaked_rows_are_logged_per_split(spark, odd, caplog):
    import logging

    lines, hub_rows, specs = _inputs(spark, odd)
    with caplog.at_level(logging.INFO, logger="bolspark.plans.prepare"):
        df = prepare.prepare_dataset(lines, hub_rows, specs, job_dir(spark, "prepared-log"))
    logged = {r.args[1]: r.args[0] for r in caplog.records if "speaker leakage" in r.getMessage()}
    union = prepare.prepare_local_manifests(lines, specs).unionByName(prepare.prepare_hub_sources(hub_rows, specs))
    before = {r["split"]: r["count"] for r in union.groupBy("split").count().collect()}
    after = {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}
    assert logged == {s: before[s] - after.get(s, 0) for s in before}
    assert logged["train"] == 0 and logged["test"] > 0


def _shuffled(frame, capsys, key):
    """Columns of the rows that ``frame`` deals out by ``key``."""
    capsys.readouterr()
    frame.explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    return [step.split("\n")[1] for step in steps if ") Exchange" in step and f"hashpartitioning({key}" in step]


@pytest.fixture
def no_broadcast(spark):
    """Small tables are planned like large ones."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, old)


def _made_up_tables(spark, folder):
    """Two lines with text, one without, and their source; all made up."""
    file = "data/raw/talks/manifests/a.csv"
    rows = [(file, 2, "a.wav", "एक दो", "s1", "train"), (file, 3, "b.wav", "\u200b \u00ad", "s1", "train"),
            (file, 4, "c.wav", "\u0929\u092f\u093e \u0972\u092a\u2026", "s2", "dev")]
    spark.createDataFrame(rows, "manifest_file string, line_no long, audio_path string, transcript string, speaker_id string, "
                                "split string").write.parquet(f"{folder}/lines")
    specs = spark.createDataFrame([("talks", "local_manifest", True, None, None, "transcript", None, None)],
                                  "id string, kind string, enabled boolean, domain string, access_note string, text_column string, "
                                  "audio_column string, speaker_column string")
    return spark.read.parquet(f"{folder}/lines"), specs


def test_unused_texts_are_not_shuffled(spark, tmp_path, capsys, no_broadcast):
    rows = prepare.prepare_local_manifests(*_made_up_tables(spark, tmp_path))
    dealt = _shuffled(rows.select("uid", "audio"), capsys, "_row_file")
    assert dealt and not any("transcript" in columns for columns in dealt)
    assert sorted((r.uid, r.audio, r.transcript_indic) for r in rows.collect()) == [
        ("talks-dev-0", "data/raw/talks/manifests/c.wav", "\u0928\u093c\u092f\u093e \u090f\u0945\u092a..."),
        ("talks-train-0", "data/raw/talks/manifests/a.wav", "एक दो")]


def test_audio_is_checked_before_rows_are_shuffled(spark, tmp_path, capsys, no_broadcast):
    lines, specs = _made_up_tables(spark, tmp_path)
    folder = tmp_path / "data/raw/talks/manifests"
    folder.mkdir(parents=True)
    (folder / "a.wav").write_text("no audio")  # made up: a file of unknown length
    rows = prepare.prepare_checked_audio(lines, specs, tmp_path.as_uri())
    dealt = _shuffled(rows, capsys, "_row_file")
    assert dealt and any("file_seconds" in columns or "_facts" in columns or "pythonUDF" in columns for columns in dealt)
    assert [(r.uid, r.file_seconds) for r in rows.collect()] == [("talks-train-0", None)]
