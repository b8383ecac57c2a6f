from pyspark.sql import functions as F

from bolspark.operators import scoring

PRED_SCHEMA = ("uid STRING, dataset STRING, split STRING, speaker_id STRING, reference STRING, "
               "reference_raw STRING, prediction STRING, duration_seconds DOUBLE, decode_seconds DOUBLE, "
               "run_name STRING, checkpoint STRING")

# Invented rows covering blank references, null / padded predictions, a
# repeated row and a dataset literally named 'overall'.
ROWS = [
    ("u1", "d1", "test", "s1", "hello world", "Hello world", "hello", 2.0, 0.5, "r", None),
    ("u2", "d1", "test", "s1", "   ", "मेरा नाम राहुल है", "  मेरा नाम है ", 3.0, 0.3, "r", None),
    ("u3", "d2", "test", "s2", None, "", None, None, None, "r", None),
    ("u4", "d2", "test", "s2", "आज meeting कितने बजे है", "x", "आज मीटिंग कितने बजे", 1.0, 0.1, "r", "c"),
    ("u4", "d2", "test", "s2", "आज meeting कितने बजे है", "x", "आज मीटिंग कितने बजे", 1.0, 0.1, "r", "c"),
    ("u5", "overall", "test", "s3", "1,000 rupees", "", "1000 rupees", 0.0, 0.0, "r", None),
]


#: Made-up pairs whose counts are easy to work out: one substitution and one
#: deletion in five words, an exact match, and one English word that is lost.
COUNTED = [
    ("c1", "d1", "test", "s1", "the cat sat on mat", "", "the cat sit on", 2.0, 1.0, "r", None),
    ("c2", "d1", "test", "s2", "hello world", "", "Hello, world!", 2.0, 1.0, "r", None),
    ("c3", "d2", "test", "s2", "आज meeting 10", "", "आज 10", 4.0, 1.0, "r", None),
]


def test_counted_metrics(spark):
    df = spark.createDataFrame(COUNTED, PRED_SCHEMA)
    m = {r.dataset: r for r in scoring.group_metrics(scoring.scored_pairs(df)).collect() if r.mode == "whisper"}
    one, two, both = m["d1"], m["d2"], m["overall"]
    assert (one.substitutions, one.deletions, one.insertions, one.hits, one.num_reference_words) == (1, 1, 0, 5, 7)
    assert (one.wer, one.cer, one.exact_match) == (2 / 7, 5 / 29, 0.5)
    assert (two.deletions, two.wer, two.english_reference_words, two.number_reference_words) == (1, 1 / 3, 1, 1)
    assert (two.code_mixed_samples, both.code_mixed_samples, both.num_reference_words) == (1, 1, 10)
    assert (both.wer, both.english_reference_words, both.num_samples) == (3 / 10, 8, 3)


def test_group_metrics_overall_is_pooled(spark):
    df = spark.createDataFrame(ROWS, PRED_SCHEMA)
    m = {(r.mode, r.dataset): r for r in scoring.group_metrics(scoring.scored_pairs(df)).collect()}
    assert {d for _, d in m} == {"d1", "d2", "overall"}  # the real 'overall' dataset is superseded
    for mode in ("whisper", "indic"):
        parts = [m[(mode, d)] for d in ("d1", "d2")]
        o = m[(mode, "overall")]
        assert o.num_samples == 6
        assert o.num_reference_words >= sum(p.num_reference_words for p in parts)


def test_pooled_rate_rules(spark):
    df = spark.createDataFrame([(0, 0), (3, 0), (1, 4)], "n long, d long")
    got = [r[0] for r in df.select(scoring.pooled_rate(F.col("n"), F.col("d"))).collect()]
    assert got == [0.0, None, 0.25]


def test_hello_world_deletion(spark):
    df = spark.createDataFrame([ROWS[0]], PRED_SCHEMA)
    r = [x for x in scoring.scored_pairs(df).collect() if x.mode == "whisper"][0]
    assert (r.deletions, r.substitutions, r.insertions) == (1, 0, 0)


def test_rtf_null_without_audio(spark):
    df = spark.createDataFrame([ROWS[2]], PRED_SCHEMA)
    r = scoring.run_totals(df).first()
    assert r.num_samples == 1 and r.total_audio_seconds == 0.0 and r.rtf is None


def test_metrics_plan_has_no_distance_table_per_row(spark):
    df = spark.createDataFrame(ROWS, PRED_SCHEMA)
    plan = scoring.group_metrics(scoring.scored_pairs(df))._jdf.queryExecution().executedPlan().toString()
    assert "levenshtein" not in plan
    assert plan.count("ArrowEvalPython") == 1  # words and characters share one trip to Python
