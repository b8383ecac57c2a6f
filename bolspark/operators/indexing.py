"""Positional numbering within groups without a single-task window.

``row_number() over (partition by g order by o)`` sends each whole group to
one task.  When one group holds a large share of all rows (a dominant source
or dataset) that task does all the work.  :func:`positional_index` gives the
same 0-based positions with work spread over every task:

1. range-partition and sort on (group, order) - range boundaries fall inside
   a hot group, so it is split over many tasks;
2. write that sorted frame once as a parquet table in the shared folder.
   Task ``k`` writes file ``part-0000k``, so the file name gives the range
   order and ``_metadata.row_index`` the sorted order inside the file; both
   are facts of the written files, the same in every branch that reads them
   and after a lost executor, however the files are later split into read
   tasks (an adaptive re-plan or a recomputed shuffle could otherwise lay
   rows out differently in each branch);
3. aggregate per (file, group): row count and first row index - at most
   ``#files + #groups`` rows, from a scan of the written files that reads
   only the group columns and file metadata;
4. a running sum over files gives each group's offset; position =
   offset + (row index - first row index of the group in its file).  The
   offsets are broadcast behind the size check of
   :func:`~bolspark.operators.sizing.broadcast_if_small`.

Rows with equal (group, order) values take consecutive positions in an
unspecified order, exactly as the window would.

Rows that know where they come from (:func:`with_row_id`) are numbered by
their keys alone: only group, order and row id are sorted and written, and the
positions are joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bolspark.operators.sizing import broadcast_if_small
from bolspark.session import written

_FILE_ORDER = r"^part-(\d+)-.*-c(\d+)"

#: File (as a hash of its path) and position in it: a short, stable name of each row of a parquet table.
ROW_ID = ("_row_file", "_row_at")


def with_row_id(table: DataFrame) -> DataFrame:
    """``table`` with the columns ``ROW_ID`` if it is read from parquet files, else as it is.

    To be called before joins, which may repeat rows.
    """
    place = F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")
    try:
        return table.select("*", *(c.alias(name) for c, name in zip(place, ROW_ID)))
    except AnalysisException:
        return table


def positional_index(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], name: str = "idx",
                     num_partitions: int | None = None, row_id: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: 0-based position of each row within its group.

    ``row_id`` names columns that tell all rows of ``df`` apart and hold no
    null; other columns than these and the keys are then not written.
    """
    keys = [*group_cols, *order_cols]
    if row_id:
        numbered = positional_index(df.select(*dict.fromkeys([*keys, *row_id])), group_cols, order_cols, name, num_partitions)
        return df.join(numbered.select(*row_id, name), list(row_id)).select(*df.columns, name)
    # A numbered repartition is never split by AQE, so size it from the input:
    # at least as many ranges as the input has splits (a file scan has about
    # input bytes / spark.sql.files.maxPartitionBytes of them).
    n = num_partitions or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                              df.rdd.getNumPartitions())
    fixed = written(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys), "positions")
    file_name = F.col("_metadata.file_name")
    tagged = fixed.select("*", F.regexp_extract(file_name, _FILE_ORDER, 1).cast("long").alias("_part"),
                          F.regexp_extract(file_name, _FILE_ORDER, 2).cast("long").alias("_sub"),
                          F.col("_metadata.row_index").alias("_row"))
    chunk = ["_part", "_sub"]
    per_file = tagged.groupBy(*chunk, *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    w = Window.partitionBy(*group_cols).orderBy(*chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    keys = [*chunk, *group_cols]
    offsets = broadcast_if_small(offsets.withColumnsRenamed({k: f"{k}_of" for k in keys}))
    # A null group is a group like any other.
    joined = tagged.join(offsets, [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in keys], "inner").drop(
        *[f"{k}_of" for k in keys])
    return (joined.withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first")).cast("long"))
            .drop("_part", "_sub", "_row", "_first", "_offset"))
