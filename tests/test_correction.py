from bolspark.operators import correction

# Invented corrector responses: quoted, padded, empty, unrelated chatter.
ROWS = [
    ("r", "1", "hello world", '  "hello world."  '),
    ("r", "2", "hello world", "   "),
    ("r", "3", "hello world", None),
    ("r", "4", "abc", "Sure! Here is the corrected text: xyz completely different"),
    ("r", "5", None, "new"),
    ("r", "6", "abcd", "abxy"),
]


def test_guard_decisions(spark):
    df = spark.createDataFrame(ROWS, "run_name string, uid string, original string, corrected string")
    got = {r.uid: (r.final, r.decision) for r in correction.correction_guard(df).collect()}
    assert got["1"] == ("hello world.", "accepted")
    assert got["2"] == ("hello world", "empty")
    assert got["3"] == ("hello world", "empty")
    assert got["4"] == ("abc", "rejected")
    assert got["5"] == ("", "rejected")
    # ratio exactly 0.5 <= 0.5 is accepted
    assert correction.correction_guard(df.where("uid = '6'"), 0.5).first().decision == "accepted"
    assert correction.correction_guard(df.where("uid = '6'"), 0.49).first().decision == "rejected"


def test_prompt_substitutes_once(spark):
    df = spark.createDataFrame([("{text} and more",), (None,)], "prediction string")
    got = [r[0] for r in df.select(correction.render_prompt(df.prediction)).collect()]
    head, _, tail = correction.PROMPT_TEMPLATE.partition("{text}")
    assert got == [head + "{text} and more" + tail, head + tail]
