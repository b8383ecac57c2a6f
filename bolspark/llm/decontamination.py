"""Find benchmark passages in training documents by winnowing.

Of every window of consecutive words only the smallest hash of its short word
groups is kept as a fingerprint; neighbouring windows mostly share theirs.
Equal windows have equal fingerprints, so every shared window is met when the
fingerprints of documents and benchmark are joined.  A meeting counts if the
whole window around it is the same, word by word.  All of it runs as DataFrame
expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bolspark.operators.sizing import broadcast_if_small
from bolspark.session import read_table, written

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII characters that separate words: all but digits and lower-case letters.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of the groups whose hashes are compared.
GROUP_WORDS = 5


def words_of(text: Column) -> Column:
    """Lower-case words; the first and last may be empty where the text starts or ends with a separator."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), _GAP)


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    words = F.size(F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    starts = F.coalesce(text, F.lit("")).rlike(r"\A([\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]|\z)")
    ends = text.rlike(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]\z")
    return F.greatest(words - starts.cast("int") - F.coalesce(ends.cast("int"), F.lit(0)), F.lit(0)).cast("long")


def _groups(words: str, width: int) -> tuple[str, int, int]:
    """SQL for the marked hashes of a text's word groups, how many of them a window holds, and the range of marks.

    The lowest bits of each hash hold the group's place, so that the smallest
    one of a window also says where it stands.
    """
    group = min(GROUP_WORDS, width)
    inside = width - group + 1
    marks = 1 << inside.bit_length()  # more than a window's groups, so neighbours' marks differ
    parts = ", ".join(f"get({words}, i + {k})" for k in range(group))
    return (f"transform(sequence(0, size({words}) - {group}), i -> (xxhash64({parts}) & {-marks}L) | (i & {marks - 1}))", inside, marks)


def _fingerprints(texts: DataFrame, width: int) -> DataFrame:
    """``id, hash, at``: the word groups of ``texts(id, words)`` that are the smallest of some window; each place once."""
    groups, inside, marks = _groups("words", width)
    least = ", ".join(f"get(groups, i + {k})" for k in range(inside))
    smallest = f"transform(sequence(0, size(groups) - {inside}), i -> {f'least({least})' if inside > 1 else least})"
    picked = texts.where(F.size("words") >= width).withColumn("groups", F.expr(groups)).withColumn("picks", F.expr(smallest))
    # Neighbouring windows mostly share their smallest group.
    once = picked.select("id", F.posexplode(F.expr("transform(picks, (v, i) -> if(i > 0 and get(picks, i - 1) = v, null, v))")).alias(
        "start", "pick")).where("pick is not null")
    return once.select("id", F.expr(f"pick & {-marks}L").alias("hash"),
                       F.expr(f"cast(start + pmod((pick & {marks - 1}) - start, {marks}) as int)").alias("at"))


def _item_windows(items: DataFrame, width: int) -> DataFrame:
    """``hash, item_id, place, window``: each window of ``items(id, words)`` and where its smallest group stands in it.

    A group may stand in a window twice; each place gives a row, as a text's fingerprint may come from any of them.
    """
    groups, inside, marks = _groups("window", width)
    windows = items.where(F.size("words") >= width).select(F.col("id").alias("item_id"), F.explode(F.expr(
        f"transform(sequence(1, size(words) - {width - 1}), i -> slice(words, i, {width}))")).alias("window")).distinct()
    hashes = windows.withColumn("hashes", F.expr(f"transform({groups}, g -> g & {-marks}L)"))
    return hashes.select("item_id", "window", F.array_min("hashes").alias("hash"), F.posexplode("hashes").alias("place", "other")).where(
        "hash = other").drop("other")


def find_benchmark_passages(docs: DataFrame, items: DataFrame, width: int = 10, short_items: bool = True) -> DataFrame:
    """``row_key, n_hit, items``: documents that hold a window of ``items(item_id, text)``.

    A window is ``width`` consecutive words of an item; an item of fewer
    words, but at least one, is a single window, or none without
    ``short_items``.  ``n_hit`` counts the document's words inside any occurrence of
    a window, ``items`` lists the items whose windows occur.  ``docs`` needs ``row_key`` and
    ``text``.  Null texts have no words; repeated items are listed once.
    """
    items = written(items.select(F.col("item_id").alias("id"), F.array_remove(words_of(F.col("text")), "").alias("words"))
                    .where("size(words) > 0"), "benchmark-words")
    shorter = [r[0] for r in items.where(F.size("words") < width).select(F.size("words")).distinct().collect()] if short_items else []
    texts = docs.select(F.col("row_key").alias("id"), "text")
    words = texts.select("id", words_of(F.col("text")).alias("words"))
    met = []
    for length in [width, *sorted(shorter)]:
        own = items if length == width else items.where(F.size("words") == length)
        known = written(_item_windows(own, length), "benchmark-windows")
        met.append(_fingerprints(words, length).join(broadcast_if_small(known), "hash").select(
            "id", F.struct((F.col("at") - F.col("place")).alias("start"), "item_id", "window").alias("meeting")))
    # Only texts that meet an item are read again, to compare whole windows word by word.
    meetings = written(reduce(DataFrame.union, met).groupBy("id").agg(F.collect_set("meeting").alias("meetings")), "benchmark-meetings")
    again = texts.join(broadcast_if_small(meetings.select("id")), "id", "left_semi")
    found = again.join(meetings, "id").withColumn("words", words_of(F.col("text"))).select("id", F.inline(F.expr(
        "filter(meetings, m -> m.start >= 0 and slice(words, m.start + 1, size(m.window)) = m.window)")))
    return found.select("id", "item_id", F.explode(F.expr("sequence(start, start + size(window) - 1)")).alias("word")).groupBy(
        F.col("id").alias("row_key")).agg(
            F.size(F.collect_set("word")).cast("long").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))


def mark_contamination(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` with ``n_hit long`` and ``items array`` added: benchmark words and items found in each text.

    See :func:`find_benchmark_passages`.  Documents without a hit have 0 and
    an empty list.  Columns of ``docs`` named like the new ones, or
    ``row_key``, are replaced.
    """
    docs = docs.drop("n_hit", "items", "row_key").withColumn("row_key", F.xxhash64("doc_id", "text"))
    found = find_benchmark_passages(docs, items, width)
    kind = dict(found.dtypes)["items"]
    return docs.join(found, "row_key", "left").drop("row_key").withColumns({
        "n_hit": F.coalesce("n_hit", F.lit(0).cast("long")),
        "items": F.coalesce("items", F.array().cast(kind))})


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages of ten words and more in every ``documents`` text.

    Columns: ``doc_id, n_words, n_hit, n_items, items_sha256`` (item ids
    sorted as text and joined by commas) ``, contaminated``.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text").withColumn("n_words", word_count(F.col("text")))
    marked = mark_contamination(docs, read_table(spark, tables, "benchmark"), width=10)
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
