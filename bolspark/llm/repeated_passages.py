"""Remove passages that occur more than once in a corpus.

Every run of ``width`` words that starts in two places, in one document or in
two, is removed wherever it occurs.  Three passes find all of them without
moving every window of the corpus:

1. *Recurring anchors.*  Each window names the smallest hash among its
   short word groups.  Equal windows name equal anchors, and neighbouring
   windows mostly share one, so a few numbers per hundred words are counted.
2. *Confirmed passages.*  Only windows whose anchor recurs are counted
   themselves.  Runs of repeated windows are the corpus's repeated passages.
3. *Automata.*  Documents are dealt into shards of bounded size.  Each shard
   compiles its passages into one Aho-Corasick automaton and streams its
   documents through it to locate every occurrence.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bolspark.llm.words import CHUNK_BYTES, WordChunk, list_array, text_column, word_chunks
from bolspark.session import read_table, written

#: Words of the groups that serve as anchors; windows are longer.
ANCHOR_WORDS = 8


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:]) if len(values) > span else values[:0]
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if 0 < rest < len(values) else values[:0] if rest else values


def window_anchors(words: WordChunk, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window that stays in one row: its first word, the word its anchor starts at, the anchor's hash."""
    group = min(ANCHOR_WORDS, width)
    start, _ = words.windows(width)
    if not len(start):
        return start, start, np.zeros(0, np.uint64)
    at = np.arange(len(words.hashes) - group + 1)
    hashes = words.spans.hashes(at, at + group)
    # Smallest hash, then leftmost place: high bits hold the one, low bits the other.
    low = np.uint64((1 << len(at).bit_length()) - 1)
    least = _sliding_minimum((hashes & ~low) | at.astype(np.uint64), width - group + 1)[start]
    place = (least & low).astype(np.int64)
    return start, place, hashes[place]


def remove_repeated_passages(docs: DataFrame, width: int = 35, keep_layout: bool = True) -> DataFrame:
    """``docs`` with ``text`` cut and the columns ``n_words`` and ``n_removed`` added.

    A word goes when a window of ``width`` consecutive words covers it whose
    words also stand, in the same order, at any other start in the corpus;
    all occurrences go.  Windows are judged on the given texts, not on what is
    left.  The kept words are joined by one space; with ``keep_layout`` a text
    that loses nothing stays as it is.  A null text has no words and becomes
    empty (or stays null with ``keep_layout``); texts shorter than a window
    lose nothing.  Repeated rows repeat their windows, so both lose them.
    Columns of ``docs`` named like the two new ones are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "__text_hash__").withColumn("__text_hash__", F.xxhash64("text"))

    def anchors(batches):
        for batch in batches:
            found = []
            for a, b, words in word_chunks(batch, "text"):
                start, place, hashes = window_anchors(words, width)
                new = np.ones(len(place), bool)
                new[1:] = place[1:] != place[:-1]
                bounds = np.searchsorted(start[new], words.first)
                found += [hashes[new][x:y] for x, y in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch([batch.column("__text_hash__"), batch.column("doc_id"), list_array(found)],
                                  ["__text_hash__", "doc_id", "anchors"])

    marked = written(docs.select("__text_hash__", F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        anchors, "__text_hash__ long, doc_id long, anchors array<long>"), "passage-anchors")
    seen = marked.select("__text_hash__", F.explode("anchors").alias("anchor"))
    recurring = seen.groupBy("anchor").count().where("count > 1").select("anchor")
    # Equal texts are looked at once, by way of the smallest id, and count as often as they occur.
    copies = marked.groupBy("__text_hash__").agg(F.min("doc_id").alias("_first"), F.count("*").alias("copies"))
    suspects = seen.join(recurring, "anchor").groupBy("__text_hash__").agg(F.collect_set("anchor").alias("anchors")).join(copies, "__text_hash__")

    def windows(batches):
        for batch in batches:
            lists = batch.column("anchors")
            starts, found = [], []
            for a, b, words in word_chunks(batch, "text"):
                start, _, hashes = window_anchors(words, width)
                bounds = np.searchsorted(start, words.first)
                for r in range(b - a):
                    own = slice(bounds[r], bounds[r + 1])
                    known = lists[a + r].values.to_numpy().view(np.uint64)
                    at = start[own][np.isin(hashes[own], known)]
                    starts.append(at - words.first[r])
                    found.append(words.spans.hashes(at, at + width))
            yield pa.record_batch([batch.column("__text_hash__"), batch.column("copies"), list_array(starts), list_array(found)],
                                  ["__text_hash__", "copies", "starts", "hashes"])

    near = written(docs.select("__text_hash__", "doc_id", "text").join(suspects, "__text_hash__").where("doc_id <=> _first").mapInArrow(
        windows, "__text_hash__ long, copies long, starts array<long>, hashes array<long>"), "passage-windows")
    near = near.select("__text_hash__", "copies", F.explode(F.arrays_zip("starts", "hashes")).alias("w")) \
        .select("__text_hash__", "copies", F.col("w.starts").alias("start"), F.col("w.hashes").alias("hash"))
    repeated = near.groupBy("hash").agg(F.sum("copies").alias("uses")).where("uses > 1").select("hash")
    passages = near.drop("copies").join(repeated, "hash").groupBy("__text_hash__").agg(F.collect_set("start").alias("__passage_starts__"))

    schema = T.StructType([f for f in docs.schema if f.name != "__text_hash__"]
                          + [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def cut(batches):
        for batch in batches:
            yield _without_passages(batch, width, keep_layout, schema.names)

    return docs.join(passages, "__text_hash__", "left").drop("__text_hash__").mapInArrow(cut, schema)


def _without_passages(batch: pa.RecordBatch, width: int, keep_layout: bool, names: list[str]) -> pa.RecordBatch:
    """One batch with its passages removed; about ``CHUNK_BYTES`` of text make a shard with an automaton of its own."""
    data, offsets = text_column(batch, "text")
    texts, counts, removed = [], [], []
    starts, given = batch.column("__passage_starts__"), batch.column("text")
    a = 0
    while a < batch.num_rows:
        b = min(batch.num_rows, max(a + 1, int(np.searchsorted(offsets, offsets[a] + CHUNK_BYTES, "right")) - 1))
        lines = [data[offsets[r]: offsets[r + 1]].tobytes().split() for r in range(a, b)]
        phrases = ahocorasick.Automaton()
        for r, words in zip(range(a, b), lines):
            if starts[r].is_valid:
                at = np.sort(starts[r].values.to_numpy())
                breaks = np.flatnonzero(np.diff(at) > 1) + 1
                for run in np.split(at, breaks):
                    phrase = words[run[0]: run[-1] + width]
                    phrases.add_word(f" {b' '.join(phrase).decode()} ", len(phrase))
        if len(phrases):
            phrases.make_automaton()
        for r, words in zip(range(a, b), lines):
            covered = np.zeros(len(words) + 1, np.int64)
            if len(phrases) and len(words) >= width:
                text = f" {b' '.join(words).decode()} "
                hits = list(phrases.iter(text))
                if hits:
                    end, length = np.array(hits).T
                    gaps = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
                    last = np.searchsorted(gaps, end)
                    np.add.at(covered, last - length, 1)
                    np.add.at(covered, last, -1)
            gone = np.cumsum(covered[:-1]) > 0
            n = int(gone.sum())
            counts.append(len(words))
            removed.append(n)
            if keep_layout and not n:
                texts.append(given[r].as_py())
            else:
                texts.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if n else words).decode())
        a = b
    new = {"text": pa.array(texts, pa.string()), "n_words": pa.array(counts, pa.int64()),
           "n_removed": pa.array(removed, pa.int64())}
    return pa.record_batch([new[c] if c in new else batch.column(c) for c in names], names)


def repeated_passage_report(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of each ``documents`` text once repeated 35-word passages are gone.

    Columns: ``doc_id, n_words, n_removed, kept_sha256`` (kept words joined by one space).
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, width=35, keep_layout=False).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))
