"""Delimited files with line breaks inside quoted values, read by many tasks.

Spark splits a text file into blocks at line ends, but whether a line end also
ends a record depends on the quotes before it, back to the start of the file.
Quotes add up, so every block can be counted by itself:

1. each task counts the quotes of its blocks, and how many records begin there
   if the block starts outside a quoted value, and how many if inside;
2. a running sum over this table, which has one row per block, tells each
   block's true state and the number of its first record;
3. each task then puts together the records that begin in its blocks.  The end
   of a record that runs into the next block is read there beforehand; few
   blocks begin inside a value.

No row is shuffled.  Quotes inside a value must be doubled, as usual; lines end
in ``\\n`` or ``\\r\\n``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of the longest record; more mean that a quote is missing.
LONGEST_RECORD = 1 << 26


class BlockStart(NamedTuple):
    """What is known where a block begins, and the end of its last record if that lies in later blocks."""

    inside: int
    records: int
    rest: str | None = None


class Lines(NamedTuple):
    """Consecutive lines of one block; ``before`` counts the quotes between the block's start and each line."""

    file: str
    block: int
    values: pa.Array
    quotes: np.ndarray
    before: np.ndarray
    blank: np.ndarray


def _block_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Lines]:
    """Lines of a task in the order of the files, cut where a new block begins."""
    place, seen = None, 0
    for batch in batches:
        files, blocks = batch.column("file").dictionary_encode(), batch.column("block").to_numpy()
        codes = files.indices.to_numpy()
        new = np.flatnonzero((np.diff(codes) != 0) | (np.diff(blocks) != 0)) + 1
        for a, b in zip([0, *new.tolist()], [*new.tolist(), batch.num_rows]):
            if a == b:
                continue
            values = batch.column("value").slice(a, b - a)
            here = files.dictionary[int(codes[a])].as_py(), int(blocks[a])
            if here != place:
                place, seen = here, 0
            quotes = pc.count_substring(values, '"').to_numpy(zero_copy_only=False).astype(np.int64)
            ends = seen + np.cumsum(quotes)
            blank = pc.is_in(values, value_set=pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
            yield Lines(*here, values, quotes, ends - quotes, blank)
            seen = int(ends[-1])


def _count_blocks(batches):
    """``file, block, quotes, outside, inside``: records that begin in lines reached outside or inside of quotes."""
    for lines in _block_lines(batches):
        odd = lines.before % 2 == 1
        row = lines.file, lines.block, int(lines.quotes.sum()), int((~odd & ~lines.blank).sum()), int((odd & ~lines.blank).sum())
        yield pa.RecordBatch.from_pylist([dict(zip(("file", "block", "quotes", "outside", "inside"), row))])


def _first_ends(batches):
    """Lines up to the end of the value in which a block begins, and whether it ends in the block."""
    done = None
    for lines in _block_lines(batches):
        if done == (lines.file, lines.block):
            continue
        closing = np.flatnonzero((lines.before + lines.quotes) % 2 == 1)
        stop = int(closing[0]) + 1 if len(closing) else len(lines.values)
        if len(closing):
            done = lines.file, lines.block
        yield pa.RecordBatch.from_pylist([{"file": lines.file, "block": lines.block, "line": int(lines.before[0]),
                                           "text": "\n".join(lines.values[:stop].to_pylist()), "closed": bool(len(closing))}])


def _block_starts(lines: DataFrame) -> dict[tuple[str, int], BlockStart]:
    """The state at the start of every block: one entry per block of the files."""
    counted = lines.mapInArrow(_count_blocks, "file string, block long, quotes long, outside long, inside long")
    totals = counted.groupBy("file", "block").agg(*(F.sum(c).alias(c) for c in ("quotes", "outside", "inside"))).collect()
    starts, file, inside, records = {}, None, 0, 0
    for row in sorted(totals):
        if row.file != file:
            file, inside, records = row.file, 0, 0
        starts[file, row.block] = BlockStart(inside, records)
        records += row.inside if inside else row.outside
        inside = (inside + row.quotes) % 2
    cut = [{"file": f, "block": b} for (f, b), start in starts.items() if start.inside]
    if cut:
        blocks = lines.sparkSession.createDataFrame(cut, "file string, block long")
        texts: dict[tuple[str, int], tuple[str, bool]] = {}
        found = lines.join(F.broadcast(blocks), ["file", "block"], "left_semi").mapInArrow(
            _first_ends, "file string, block long, line long, text string, closed boolean")
        for row in found.collect():
            text, _ = texts.get((row.file, row.block), (None, False))
            texts[row.file, row.block] = row.text if text is None else f"{text}\n{row.text}", row.closed
        rest, closed_by = None, None
        for place in sorted(starts, reverse=True):
            if closed_by != place[0]:
                rest, closed_by = None, place[0]
            starts[place] = starts[place]._replace(rest=rest)
            if place in texts:
                text, closed = texts[place]
                rest = text if closed or rest is None else f"{text}\n{rest}"
            else:
                rest = None
    return starts


def _records(batches, starts: dict[tuple[str, int], BlockStart]):
    """``file, record, text`` of the records that begin in the task's blocks, numbered from 1 in each file."""
    open_lines: list[str] = []
    place, number = None, 0

    def out(file, numbers, texts):
        return pa.record_batch([pa.array([file] * len(numbers), pa.string()), pa.array(numbers, pa.int64()),
                                pa.array(texts, pa.string())], ["file", "record", "text"])

    def last_of_block():
        rest = starts[place].rest
        return out(place[0], [number], ["\n".join(open_lines + ([rest] if rest is not None else []))])

    for lines in _block_lines(batches):
        here = lines.file, lines.block
        if here != place:
            if open_lines:
                yield last_of_block()
                open_lines = []
            if here not in starts:
                raise RuntimeError(f"{lines.file} was split differently than when it was counted; read it again")
            place, number = here, starts[here].records
        state = (starts[here].inside + lines.before) % 2
        begins = (state == 0) & ~lines.blank
        numbers = number + np.cumsum(begins)
        ends = (state + lines.quotes) % 2 == 0
        alone = begins & ends
        if alone.any():
            yield out(lines.file, numbers[alone], lines.values.filter(pa.array(alone)))
        for at in np.flatnonzero(~alone & ~((state == 0) & lines.blank)).tolist():
            if begins[at]:
                open_lines = [lines.values[at].as_py()]
            elif open_lines:
                open_lines.append(lines.values[at].as_py())
                if ends[at]:
                    yield out(lines.file, [int(numbers[at])], ["\n".join(open_lines)])
                    open_lines = []
            if len(open_lines) % 10_000 == 9_999 and sum(map(len, open_lines)) > LONGEST_RECORD:
                raise ValueError(f"{lines.file}: record {int(numbers[at])} does not end; a quote is missing")
        number = int(numbers[-1])
    if open_lines:
        yield last_of_block()


def read_quoted(spark: SparkSession, paths: str | Sequence[str], options: dict[str, str]) -> DataFrame:
    """Delimited files with a header as text columns, with ``_file`` and ``_record`` (the header is record 1).

    ``options`` are those of Spark's CSV reader.  All files have the columns
    of the first.  Blank lines between records are no records.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    # Files must be split alike each time, however many executors there are at the moment.
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    options = {k: v for k, v in options.items() if v is not None} | {"multiLine": "true"}
    columns = spark.read.options(**options, header=True, inferSchema=False).csv(paths).columns
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    starts = _block_starts(lines)
    records = lines.mapInArrow(lambda batches: _records(batches, starts), "file string, record long, text string")
    schema = ", ".join(f"`{c.replace('`', '``')}` STRING" for c in columns)
    parsed = F.from_csv(F.regexp_replace("text", r"\r\z", ""), F.lit(schema), options)
    return records.where("record > 1").select(parsed.alias("_row"), "file", "record").select(
        "_row.*", F.col("file").alias("_file"), F.col("record").alias("_record"))
