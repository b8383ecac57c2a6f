import pytest
from pyspark.sql import functions as F

from bolspark.functions import text
from bolspark.plans import manifest_jobs
from bolspark.session import read_table


# Hindi / Unicode edge rows; the joiner, no-break space and compatibility
# characters are written as escapes.
EDGE_ROWS = [
    "  hello   [noise]   world !! ",
    "HELLO, India!",
    "आज meeting कितने बजे है",
    "मेरा नाम राहुल है",
    "payment failed दिखा रहा है",
    "क्\u200dष ।। ठीक\u00a0है ।",
    "hi\u00a0there  !?",
    "x <UNK> (y) ज़रूर",
    "[music",
    "naïve Straße ½ ² ①",
    "१२ 1,000 10:30 3-4 v2",
    "",
    "   ",
    "NA",
    "a|b क: ‘q’ “w” – — … ॲ ऩ \ufeffz\u200b",
    "tab\there\u2003em\u3000ideo",
    "(laughs) [Laughter here] <noise> <inaudible x>",
    "?? ,, . ! ।। a , b",
]


def _apply(spark, rows, fn):
    df = spark.createDataFrame([(r,) for r in rows] + [(None,)], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_reference_goldens(spark):
    assert _apply(spark, ["  hello   [noise]   world !! "], text.normalize_raw)[0] == "hello world!"
    assert _apply(spark, ["HELLO, India!"], text.normalize_whisper)[0] == "hello india"
    assert _apply(spark, ["नमस्ते   दुनिया"], text.normalize_indic)[0] != ""


def test_fixture_examples(spark):
    assert _apply(spark, ["hi\u00a0there  !?"], text.normalize_raw)[0] == "hi there?"
    assert _apply(spark, ["naïve Straße ½ ² ①"], text.normalize_whisper)[0] == "naive strasse 1 2 2 1"
    assert _apply(spark, ["x <UNK> (y) ज़रूर"], text.normalize_whisper)[0] == "x जरर"
    assert _apply(spark, ["[music"], text.normalize_raw)[0] == "[music"


#: Text and its three forms, written out by hand.
FORMS = [
    ("a  [noise] b", "a b", "a b", "a b"),
    ("ok <UNK> then !!", "ok then!", "ok then!", "ok then"),
    ("wait ,, what ??", "wait, what?", "wait, what?", "wait what"),
    ("‘q’ “w”", "‘q’ “w”", "'q' \"w\"", "q w"),
    ("क:", "क:", "कः", "क"),
    ("x (laughs) y", "x (laughs) y", "x (laughs) y", "x y"),
    ("Straße ½", "Straße ½", "Straße ½", "strasse 1 2"),
    ("tab\there", "tab here", "tab here", "tab here"),
    ("   ", "", "", ""),
    (None, "", "", ""),
]


@pytest.mark.parametrize("place,mode", [(1, "raw"), (2, "indic"), (3, "whisper")])
def test_forms(spark, place, mode):
    df = spark.createDataFrame([(f[0],) for f in FORMS], "t string")
    assert [r[0] for r in df.select(text.normalize(F.col("t"), mode)).collect()] == [f[place] for f in FORMS]


def test_python_unicode_backend_agrees(spark, small):
    df = read_table(spark, small, "utterance_manifest").select("transcript")
    jvm = [r[0] for r in df.select(text.normalize_whisper(F.col("transcript"))).collect()]
    text.set_unicode_backend("python")
    try:
        py = [r[0] for r in df.select(text.normalize_whisper(F.col("transcript"))).collect()]
    finally:
        text.set_unicode_backend("jvm")
    assert jvm == py


def test_whitespace_class_equals_python(spark):
    chars = [chr(c) for c in range(0x3100) if not 0xD800 <= c <= 0xDFFF]
    df = spark.createDataFrame([(c,) for c in chars], "c string")
    got = [r[0] for r in df.select(F.regexp_like("c", F.lit(text.WS)).alias("w")).collect()]
    assert got == [c.isspace() for c in chars]


@pytest.mark.parametrize("mode", ["raw", "indic", "whisper"])
def test_idempotent(spark, small, mode):
    df = read_table(spark, small, "utterance_manifest").select(text.normalize(F.col("transcript"), mode).alias("a"))
    twice = df.select("a", text.normalize(F.col("a"), mode).alias("b")).where(F.col("a") != F.col("b"))
    assert twice.count() == 0


def test_words_and_token_classes(spark):
    df = spark.createDataFrame([("१२ 1,000 10:30 3-4 v2 Hello don't x-ray",), ("",), ("   ",)], "t string")
    rows = df.select(text.words(F.col("t")).alias("w")).collect()
    assert rows[1].w == [] and rows[2].w == []
    nums = df.limit(1).select(text.count_matching(text.words(F.col("t")), text.NUMBER_TOKEN)).first()[0]
    eng = df.limit(1).select(text.count_matching(text.words(F.col("t")), text.ENGLISH_TOKEN)).first()[0]
    assert nums == 4
    assert eng == 3


def test_words_of_normal_forms(spark):
    df = spark.createDataFrame([("",), ("one",), ("one दो three",)], "t string")
    assert [r.w for r in df.select(text.clean_words(F.col("t")).alias("w")).collect()] == [[], ["one"], ["one", "दो", "three"]]


def test_text_work_on_lines_uses_all_cores(spark, small):
    assert manifest_jobs.transcript_words(spark, small).rdd.getNumPartitions() >= 4 * spark.sparkContext.defaultParallelism


def test_only_white_space_that_needs_it_changes(spark):
    # made-up texts; a blank before a mark goes only once the white space around it is one blank
    rows = ["a b", " a  b ", "a\t b　", "a  . .b", "\x1c", "a b", "[NOISE] x <Unk> y", "[ noise]", "a?!. b"]
    assert _apply(spark, rows, text.normalize_raw)[:-1] == ["a b", "a b", "a b", "a..b", "", "a b", "x y", "[ noise]", "a. b"]
    assert _apply(spark, ["　 a\tb\x85", "\n", ""], text.strip_ws) == ["a\tb", "", "", None]
