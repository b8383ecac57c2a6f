"""Local manifest files (CSV with a header, or JSON lines) read as manifest lines.

The result has the shape of an ``utterance_manifest`` table: ``manifest_file``
(the file's path), ``line_no`` (its line in that file; a CSV header is line
1, a JSON-lines file starts at 1) and every manifest column as text, so the
preparation jobs run on it unchanged.  Files of several layouts are unioned
by column name, missing columns null.

Line numbers come without reading a file in one task: Spark splits large
files into blocks, and each row carries its file and block start
(``_metadata``).  A row's line is its position within its block (a window
over one block, which is bounded by the split size) plus the rows of all
earlier blocks of the same file (a running sum over a table with one row
per block, joined back behind a size check).  Records are counted, so a CSV
with quoted line breaks must be read with ``multi_line=True`` (see
:mod:`~bolspark.sources.quoted_csv`) and blank lines are not counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bolspark.operators.sizing import broadcast_if_small
from bolspark.sources.files import glob_matches
from bolspark.sources.quoted_csv import read_quoted


def _with_line_numbers(df: DataFrame, first_line: int) -> DataFrame:
    data_cols = [c for c in df.columns]
    tagged = df.select(*data_cols, F.col("_metadata.file_path").alias("manifest_file"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_read_order"))
    in_block = Window.partitionBy("manifest_file", "_block").orderBy("_read_order")
    positioned = tagged.withColumn("_pos", F.row_number().over(in_block) - 1)
    blocks = tagged.groupBy("manifest_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("manifest_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("manifest_file", "_block",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    joined = positioned.join(broadcast_if_small(offsets), ["manifest_file", "_block"], "inner")
    line_no = (F.col("_offset") + F.col("_pos") + F.lit(first_line)).cast("long").alias("line_no")
    return joined.select("manifest_file", line_no, *[F.col(c).cast("string").alias(c) for c in data_cols])


def read_csv_manifests(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """CSV manifests with a header; every value read as text, "" kept apart from null."""
    # Spark reads text equal to nullValue as null, so that must not be "".
    options = {"escape": '"', "emptyValue": "", "nullValue": "\0", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    if multi_line:
        rows = read_quoted(spark, paths, options)
        return rows.select(F.col("_file").alias("manifest_file"), F.col("_record").alias("line_no"),
                           *(c for c in rows.columns if c not in ("_file", "_record")))
    df = spark.read.options(header=True, inferSchema=False, **options).csv(paths if isinstance(paths, str) else list(paths))
    return _with_line_numbers(df, first_line=2)


def read_jsonl_manifests(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """JSON-lines manifests; numbers and booleans read as their text.

    A line that is not valid JSON keeps its place and its text in the column
    ``broken_line``, which only files with such lines have; see
    :func:`broken_lines`.
    """
    df = (spark.read.option("primitivesAsString", True).option("columnNameOfCorruptRecord", "broken_line")
          .json(paths if isinstance(paths, str) else list(paths)))
    return _with_line_numbers(df, first_line=1)


def broken_lines(lines: DataFrame) -> DataFrame:
    """``manifest_file, line_no, broken_line`` of the lines that could not be read."""
    if "broken_line" not in lines.columns:
        return lines.select("manifest_file", "line_no", F.lit(None).cast("string").alias("broken_line")).limit(0)
    # Spark reads this column only together with others of the file.
    any_value = F.coalesce(*[c for c in lines.columns if c not in ("manifest_file", "line_no", "broken_line")], "broken_line")
    return lines.where(F.col("broken_line").isNotNull() & any_value.isNotNull()).select(
        "manifest_file", "line_no", "broken_line")


def _present(spark: SparkSession, paths: str | Sequence[str] | None) -> list[str]:
    if not paths:
        return []
    return [p for p in ([paths] if isinstance(paths, str) else list(paths)) if glob_matches(spark, p)]


def read_manifests(spark: SparkSession, csv_paths: str | Sequence[str] | None = None,
                   jsonl_paths: str | Sequence[str] | None = None, multi_line: bool = False) -> DataFrame:
    """All manifest lines of the given CSV and JSON-lines files (paths or
    globs; those matching nothing are skipped), unioned by name."""
    parts = []
    csv_found, jsonl_found = _present(spark, csv_paths), _present(spark, jsonl_paths)
    if csv_found:
        parts.append(read_csv_manifests(spark, csv_found, multi_line))
    if jsonl_found:
        parts.append(read_jsonl_manifests(spark, jsonl_found))
    if not parts:
        raise ValueError(f"no manifest files found: {csv_paths!r}, {jsonl_paths!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
