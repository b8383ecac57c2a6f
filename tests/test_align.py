import random
import time
from difflib import SequenceMatcher

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bolspark.functions.align import align_words, char_distance, edit_ratio


def brute(ref, hyp):
    """Plain DP over (cost, substitutions) pairs compared lexicographically."""
    n, m = len(ref), len(hyp)
    d = [[(j, 0) for j in range(m + 1)]]
    for i in range(1, n + 1):
        row = [(i, 0)]
        for j in range(1, m + 1):
            c, s = d[i - 1][j - 1]
            diag = (c, s) if ref[i - 1] == hyp[j - 1] else (c + 1, s + 1)
            up = (d[i - 1][j][0] + 1, d[i - 1][j][1])
            left = (row[j - 1][0] + 1, row[j - 1][1])
            row.append(min(diag, up, left))
        d.append(row)
    return d[n][m]


words = st.lists(st.sampled_from(["a", "b", "c", "क", "ख", "d"]), max_size=12)


@settings(max_examples=400, deadline=None)
@given(words, words)
def test_matches_brute_force(ref, hyp):
    assert align_words(ref, hyp) == brute(ref, hyp)


@settings(max_examples=200, deadline=None)
@given(words, words)
def test_laws(ref, hyp):
    cost, s = align_words(ref, hyp)
    n, m = len(ref), len(hyp)
    d = (cost - s + n - m) // 2
    i = (cost - s - n + m) // 2
    h = n - s - d
    assert (cost - s + n - m) % 2 == 0 and min(d, i, h, s) >= 0
    assert h + s + d == n and h + s + i == m
    assert align_words(hyp, ref) == (cost, s)


def test_known_cases():
    assert align_words([], []) == (0, 0)
    assert align_words("hello world".split(), "hello".split()) == (1, 0)
    assert align_words("a b c".split(), "a b c".split()) == (0, 0)
    assert align_words([], ["x", "y"]) == (2, 0)


def test_edit_ratio(spark):
    # Matching blocks: "abc" of "abcd" and "abce" make 2 * 3 / 8 similar.
    rows = [("", "", 0.0), ("", "abc", 1.0), ("abc", None, 1.0), ("abcd", "abce", 0.25), ("same", "same", 0.0)]
    df = spark.createDataFrame(rows, "a string, b string, want double")
    assert [r[0] for r in df.select(edit_ratio(F.col("a"), F.col("b"))).collect()] == [r[2] for r in rows]



def char_brute(a, b):
    prev = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        cur = [i]
        for j, y in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (x != y)))
        prev = cur
    return prev[-1]


chars = st.text(alphabet="abक्ख  ा‍", max_size=90)


@settings(max_examples=500, deadline=None)
@given(chars, chars)
def test_char_distance_matches_brute_force(a, b):
    assert char_distance(a, b) == char_brute(a, b)


def test_long_pair_distance_equals_spark_levenshtein(spark):
    from pyspark.sql import functions as F

    from bolspark.functions.align import LONG_PAIR_CELLS, long_pair_char_distance

    # made-up long texts in the shape of a recognizer repetition loop
    a = "हम घर जा रहे हैं " * 120 + "ok"
    b = "हम घर जा रहे " * 150
    assert len(a) * len(b) > LONG_PAIR_CELLS
    df = spark.createDataFrame([(a, b), ("short", "shirt"), ("", "x")], "r STRING, h STRING")
    rows = df.select(long_pair_char_distance(F.col("r"), F.col("h")).alias("mine"),
                     F.levenshtein("r", "h").alias("spark")).collect()
    assert rows[0]["mine"] == rows[0]["spark"] == char_brute(a, b)
    assert rows[1]["mine"] is None and rows[2]["mine"] is None


long_words = st.lists(st.sampled_from(["a", "b", "c", "क", "ख", "d"]), min_size=1, max_size=90)


@settings(max_examples=200, deadline=None)
@given(long_words, long_words)
def test_small_and_vector_tables_agree(ref, hyp):
    from bolspark.functions import align

    if len(ref) < len(hyp):
        ref, hyp = hyp, ref
    w = len(ref) + 1
    assert align._small_table(ref, hyp, w) == align._vector_table(ref, hyp, w)
    assert align_words(ref, hyp) == brute(ref, hyp)


def test_equal_ends_are_not_compared():
    ref = [str(k) for k in range(3000)]
    hyp = [*ref[:1500], "other", *ref[1501:]]
    began = time.process_time()
    assert [align_words(ref, hyp) for _ in range(20)] == [(1, 1)] * 20
    assert time.process_time() - began < 0.3


def test_pairs_compared_together_equal_single_ones():
    from bolspark.functions import align

    rng = random.Random(4)
    for longest in (0, 1, 6, 70, 300):
        # made-up texts with a zero character and one beyond 16 bits
        texts = [["".join(rng.choices("ab\0 क😀", k=rng.randrange(longest + 1))) for _ in range(40)] for _ in range(2)]
        assert align.char_distances(*texts).tolist() == [char_brute(a, b) for a, b in zip(*texts)]
        items = [[list(t) for t in side] for side in texts]
        assert align.align_pairs(*items).tolist() == [[*brute(a, b)] for a, b in zip(*items)]
    assert len(align.char_distances([], [])) == len(align.align_pairs([], [])) == 0


def test_character_distance_of_every_pair_in_one_batch(spark):
    from bolspark.functions.align import long_pair_char_distance, short_pair_char_distance

    rows = [("", ""), ("", "x"), ("क्या", "कया"), ("a" * 700, "b" * 300), ("a" * 300, ""), (None, "x"), ("x", None)]
    df = spark.createDataFrame(rows, "r string, h string")
    both = F.coalesce(long_pair_char_distance(F.col("r"), F.col("h")), short_pair_char_distance(F.col("r"), F.col("h")))
    assert [r[0] for r in df.select(both).collect()] == [0, 1, 1, 700, 300, None, None]


def test_long_texts_with_few_errors():
    ref = [str(k) for k in range(6000)]
    hyp = ["first", *ref[1:3000], "more", *ref[3000:-2], "last"]
    assert align_words(ref, hyp) == (4, 2)
