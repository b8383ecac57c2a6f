import csv
import json
import os
import tempfile

from bolspark.sources.manifest_files import read_manifests


def _write_files(folder):
    # made-up manifest rows for the test, with odd values: empty, quoted commas, Devanagari, padding
    rows = []
    for i in range(600):
        text = ["नमस्ते दुनिया", "hello, world", "", "  padded  ", "NA"][i % 5]
        rows.append({"audio_path": f"clips/{i:05d}.wav", "transcript": text,
                     "speaker_id": "" if i % 7 == 0 else f"spk{i % 11}", "split": ["train", "test", "Test"][i % 3]})
    os.makedirs(os.path.join(folder, "a"), exist_ok=True)
    with open(os.path.join(folder, "a", "m.csv"), "w", newline="", encoding="utf-8") as fh:
        w = csv.DictWriter(fh, fieldnames=list(rows[0]))
        w.writeheader()
        w.writerows(rows[:400])
    with open(os.path.join(folder, "a", "m.jsonl"), "w", encoding="utf-8") as fh:
        for r in rows[400:]:
            fh.write(json.dumps({**r, "start_seconds": 1.5}, ensure_ascii=False) + "\n")
    return rows


def test_line_numbers_across_blocks(spark):
    folder = tempfile.mkdtemp(prefix="manifests-")
    rows = _write_files(folder)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")  # several blocks per file
    try:
        df = read_manifests(spark, csv_paths=os.path.join(folder, "a", "*.csv"),
                            jsonl_paths=os.path.join(folder, "a", "*.jsonl"))
        got = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r["manifest_file"]), {})[r["line_no"]] = r
    csv_rows, json_rows = by_file["m.csv"], by_file["m.jsonl"]
    assert sorted(csv_rows) == list(range(2, 402))
    assert sorted(json_rows) == list(range(1, 201))
    for k, want in enumerate(rows[:400]):
        r = csv_rows[k + 2]
        # a bare empty CSV field is null, as in other CSV readers
        assert (r["audio_path"], r["transcript"], r["speaker_id"], r["split"]) == \
            (want["audio_path"], want["transcript"] or None, want["speaker_id"] or None, want["split"])
        assert r["start_seconds"] is None
    for k, want in enumerate(rows[400:]):
        r = json_rows[k + 1]
        assert (r["audio_path"], r["transcript"], r["speaker_id"], r["start_seconds"]) == \
            (want["audio_path"], want["transcript"], want["speaker_id"], "1.5")
