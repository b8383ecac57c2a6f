"""Phrases whose words belong together, the strongest of each language.

A phrase is strong when its parts rarely occur without each other: at its
weakest cut, the score compares how often the whole occurs with how often the
two parts do.

*Growth.*  Phrases grow from shorter ones.  A first pass over the texts counts
words and word pairs, a second one the phrases of three and four words all of
whose pairs are frequent.  Only hashes are counted; which pairs are frequent
is told to the tasks by a bit filter of fixed size, whose errors let some more
phrases be counted but lose none.  With each count goes one text that holds the
phrase, and a third pass reads the words of each frequent phrase there.

*Branch and bound.*  The count of a phrase limits the score of everything that
begins with it: no such phrase is more frequent, while the first word stays as
frequent as it is.  Phrases are therefore examined best bound first.  Once
enough of them survive, the last survivor's score is a threshold, and only
branches whose bound reaches it are still opened, ties included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bolspark.llm.words import CHUNK_BYTES, WordChunk, mix, text_column
from bolspark.operators.sizing import broadcast_if_small
from bolspark.session import read_table, written

#: Words of the longest phrases.
LONGEST = 4
#: Bits of the filter of frequent phrases (8 MB), as a power of two.
FILTER_BITS = 26

#: Hashes that a task gathers before it counts them.
_HELD = 1 << 21
#: Best phrases examined first, as a multiple of the number wanted.
_FIRST_LOOK = 4

_BREAK = 10
_MARKS = np.arange(256, dtype=np.uint8)
_MARKS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = _BREAK


class Phrases:
    """Runs of words within one piece of text, for consecutive rows of a batch."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, docs: np.ndarray):
        self.data = _MARKS[data]
        self.words = WordChunk(self.data, offsets, lower=True)
        self.piece = np.cumsum(self.data == _BREAK)[self.words.start]
        self.language, self.doc = (np.repeat(c, np.diff(self.words.first)) for c in (languages, docs))

    def pairs(self) -> np.ndarray:
        """First words of all pairs."""
        start, _ = self.words.windows(2)
        return start[self.piece[start] == self.piece[start + 1]]

    def longer(self, pairs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Sizes and first words of the phrases of three words and more that consist of the given pairs."""
        grows = np.zeros(len(self.piece) + LONGEST, bool)
        grows[pairs] = True
        for size in range(3, LONGEST + 1):
            pairs = pairs[grows[pairs + size - 2]]
            yield size, pairs

    def keys(self, start: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the phrases of ``size`` words at the given places, different for each language."""
        return mix(self.words.spans.hashes(start, start + size) + self.language[start])

    def phrase(self, start: int, size: int) -> str:
        a, b = self.words.start[start], self.words.stop[start + size - 1]
        return b" ".join(self.data[a:b].tobytes().lower().split()).decode()


def _phrases(batch: pa.RecordBatch) -> Iterator[tuple[int, Phrases]]:
    """The words of a batch by chunks of about ``CHUNK_BYTES``, each with its first row."""
    data, offsets = text_column(batch, "text")
    languages, docs = (batch.column(c).to_numpy().view(np.uint64) for c in ("key", "doc"))
    a = 0
    while a < batch.num_rows:
        b = min(batch.num_rows, max(a + 1, int(np.searchsorted(offsets, offsets[a] + CHUNK_BYTES, "right")) - 1))
        if offsets[b] > offsets[a]:
            yield a, Phrases(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], languages[a:b], docs[a:b])
        a = b


class KeyFilter:
    """Tells which keys may be in a set; a fixed number of bits, never wrong about members.

    A member has one bit named by the key's high bits and one by its low bits.
    """

    def __init__(self, keys: DataFrame, key: Column):
        bits = F.array(F.shiftrightunsigned(key, 64 - FILTER_BITS), key.bitwiseAND(F.lit((1 << FILTER_BITS) - 1)))
        cells = keys.select(F.explode(bits).alias("bit")) \
            .select(F.shiftright("bit", 6).alias("cell"), (F.col("bit") % 64).cast("int").alias("bit")) \
            .groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
        self.bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
        self.bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)

    def _holds(self, bit: np.ndarray) -> np.ndarray:
        return (self.bits[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        held = self._holds(keys >> np.uint64(64 - FILTER_BITS))
        held[held] = self._holds(keys[held] & np.uint64((1 << FILTER_BITS) - 1))
        return held


def _frequent(texts: DataFrame, find, least: int) -> DataFrame:
    """``key, n, doc`` of the phrases that ``find`` yields at least ``least`` times; ``doc`` is a text with one."""

    def totals(held):
        keys, docs = map(np.concatenate, zip(*held))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        columns = keys[first].view(np.int64), np.diff(np.append(first, len(keys))), docs[order[first]].view(np.int64)
        return pa.record_batch([pa.array(c) for c in columns], ["key", "n", "doc"])

    def count(batches):
        held, size = [], 0
        for batch in batches:
            for _, phrases in _phrases(batch):
                for words, start in find(phrases):
                    held.append((phrases.keys(start, words), phrases.doc[start]))
                    size += len(start)
                if size >= _HELD:
                    yield totals(held)
                    held, size = [], 0
        if size:
            yield totals(held)

    counted = texts.mapInArrow(count, "key long, n long, doc long").groupBy("key").agg(
        F.sum("n").alias("n"), F.min("doc").alias("doc"))
    return written(counted.where(F.col("n") >= least), "phrase-counts")


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, size, n`` of the phrases of up to ``LONGEST`` words that occur at least ``least`` times.

    The empty phrase (size 0) stands before every word, so its ``n`` is the
    number of words.  Phrases are told apart by 64-bit hashes.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("key"), F.xxhash64("doc_id").alias("doc"), "text")

    def short(phrases):
        words = np.arange(len(phrases.piece))
        return [(0, words), (1, words), (2, phrases.pairs())]

    first = _frequent(texts, short, least)
    known = KeyFilter(first, F.col("key"))

    def long(phrases):
        pairs = phrases.pairs()
        return phrases.longer(pairs[known(phrases.keys(pairs, 2))])

    counts = first.union(_frequent(texts, long, least))
    places = KeyFilter(counts, F.col("key").bitwiseXOR(F.col("doc")))

    def read(batches):
        for batch in batches:
            rows = []
            for a, phrases in _phrases(batch):
                for size, start in [*short(phrases), *long(phrases)]:
                    keys = phrases.keys(start, size)
                    here = np.flatnonzero(places(keys ^ phrases.doc[start]))
                    keys, first = np.unique(keys[here], return_index=True)
                    for key, at in zip(keys.view(np.int64).tolist(), start[here[first]].tolist()):
                        row = a + int(np.searchsorted(phrases.words.first, at, "right")) - 1
                        rows.append((key, batch.column("lang")[row].as_py(), phrases.phrase(at, size) if size else "", size))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, _READ_TYPES)],
                                  ["key", "lang", "phrase", "size"])

    spelled = texts.mapInArrow(read, "key long, lang string, phrase string, size long")
    return spelled.groupBy("key").agg(F.min(F.struct("lang", "phrase", "size")).alias("p")).join(counts, "key") \
        .select("p.*", "n")


_READ_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64()]


def _score(a: Column, parts: Column) -> Column:
    """``floor(2000000 * a / parts)``, exact beyond 64 bits."""
    return F.call_function("div", a.cast("decimal(19,0)") * F.lit(2_000_000), parts.cast("decimal(19,0)"))


def _joined(words: Column, start: int | Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def strongest_phrases(docs: DataFrame, top: int = 2000, least: int = 30, covered_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words of each language.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line
    ends; phrases stay within a piece.  A phrase must occur ``least`` times.
    Its score is ``floor(2000000 * a / (l + r))`` with its own count ``a`` and
    those of the parts ``l`` and ``r``, at the cut where that is least (of
    equal ones the first).  A phrase is left out when a longer one around it
    occurs at least ``covered_percent`` as often.

    Columns: ``lang, rank, phrase, a, l, r, n, score``; ``n`` is the number of
    words in the language.  Equal scores are ordered by count, then by phrase.
    A null ``lang`` counts as ``und``, a null text as empty; repeated rows
    count as often as they occur; an empty table gives no rows.  Other columns
    of ``docs`` than ``doc_id, lang, text`` change nothing.
    """
    found = written(frequent_phrases(docs, least), "phrases")
    counts = broadcast_if_small(found.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("uses")))
    words = F.split("phrase", " ")
    candidates = found.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    # One more word on either side is enough: a longer phrase is never more frequent than one between the two.
    around = found.where("size > 2").select("lang", "n", F.explode(F.array(
        _joined(words, 1, F.col("size") - 1), _joined(words, 2, F.col("size") - 1))).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    first = candidates.withColumn("part", words[0]).join(counts, ["lang", "part"])
    bounded = written(first.withColumn("bound", _score(F.col("a"), F.col("uses") + F.col("a"))).drop("part", "uses")
                      .join(around, ["lang", "phrase"], "left"), "phrase-bounds")

    def survivors(branch: DataFrame) -> DataFrame:
        """Phrases of a branch that no longer one covers, with their exact scores."""
        free = branch.where(F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("a")))
        cuts = free.select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("size") - 1)).alias("cut"))
        left = cuts.withColumn("part", _joined(words, 1, F.col("cut"))).join(counts, ["lang", "part"]) \
            .withColumnRenamed("uses", "l")
        both = left.withColumn("part", _joined(words, F.col("cut") + 1, F.col("size") - F.col("cut"))) \
            .join(counts, ["lang", "part"]).withColumnRenamed("uses", "r")
        scored = both.withColumn("score", _score(F.col("a"), F.col("l") + F.col("r")))
        return scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("s")) \
            .select("lang", "phrase", "a", "s.l", "s.r", "s.score")

    def ranked(rows: DataFrame, *order: Column, limit: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
        return rows.withColumn("rank", place.cast("long")).where(F.col("rank") <= limit)

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    look = ranked(bounded, F.desc("bound"), F.desc("a"), F.asc("phrase"), limit=_FIRST_LOOK * top).drop("rank")
    settled = written(ranked(survivors(look), *best, limit=top).where(F.col("rank") == top)
                      .select("lang", F.col("score").alias("settled")), "phrase-thresholds")
    open_branches = bounded.join(broadcast_if_small(settled), "lang", "left") \
        .where(F.col("settled").isNull() | (F.col("bound") >= F.col("settled")))
    totals = broadcast_if_small(found.where("size = 0").select("lang", "n"))
    return ranked(survivors(open_branches), *best, limit=top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of each language in ``documents`` (see :func:`strongest_phrases`)."""
    return strongest_phrases(read_table(spark, tables, "documents").select("doc_id", "lang", "text"))
