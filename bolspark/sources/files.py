"""Small file-system checks through Spark's Hadoop configuration, so they see
the same storage (HDFS, object stores, local) as the jobs' reads and writes."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` completed (``_SUCCESS`` present)."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching the glob ``pattern`` in which a Spark write completed."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{pattern.rstrip('/')}/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(str(f.getPath().getParent().toString()) for f in found)


def write_epoch(batch: DataFrame, root: str, epoch_id: int) -> None:
    """Write a micro-batch under ``root`` unless its epoch is already there.

    Every attempt has a folder of its own.  One that was stopped half way
    lacks the success mark and is never read, so nothing appears twice.
    """
    epoch = f"{root.rstrip('/')}/epoch={epoch_id:012d}"
    if not finished(batch.sparkSession, f"{epoch}/attempt=*"):
        batch.write.mode("errorifexists").parquet(f"{epoch}/attempt={uuid.uuid4().hex}")


def read_epochs(spark: SparkSession, root: str, newest_only: bool = False) -> DataFrame:
    """Rows of the finished epochs under ``root``, with the column ``epoch``."""
    folders = finished(spark, f"{root.rstrip('/')}/epoch=*/attempt=*")
    if not folders:
        raise FileNotFoundError(f"no finished epoch under {root}")
    return spark.read.option("basePath", root).parquet(*(folders[-1:] if newest_only else folders)).drop("attempt")


def glob_matches(spark: SparkSession, pattern: str) -> bool:
    """True when the Hadoop glob ``pattern`` matches at least one path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return found is not None and len(found) > 0


def write_named_files(texts: DataFrame, folder: str) -> None:
    """Write each row of ``texts(file, body)`` as one file of that name in the new folder ``folder``.

    Spark writes the texts beside the folder first, which leaves one copy of
    each however often a task was repeated.  They then get their names and
    appear together, by one renaming.  In names, ``/`` becomes ``%2F`` and
    ``:`` becomes ``%3A``.  Two rows with one name are an error.  The names are handled one by one, so
    this is for reports, not for rows of data.
    """
    spark = texts.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    store = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(path(folder)):
        raise FileExistsError(folder)
    attempt = f"{folder.rstrip('/')}.{uuid.uuid4().hex}"
    try:
        # One row a file, so that a repeated name shows as a second file.
        texts.select("file", "body").repartition("file").write.options(maxRecordsPerFile=1, lineSep="\n") \
            .mode("errorifexists").partitionBy("file").text(f"{attempt}/parts")
        store.mkdirs(path(f"{attempt}/named"))
        for part in store.globStatus(path(f"{attempt}/parts/file=*/part-*")) or []:
            name = unquote(part.getPath().getParent().getName().removeprefix("file="))
            target = path(path(f"{attempt}/named"), name.replace("/", "%2F").replace(":", "%3A"))
            if store.exists(target) or not store.rename(part.getPath(), target):
                raise FileExistsError(f"{name} is there twice")
        if not store.rename(path(f"{attempt}/named"), path(folder)):
            raise OSError(f"cannot create {folder}")
    finally:
        store.delete(path(attempt), True)


def read_named_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file, body`` of all files in a folder."""
    # The name comes as in an address, in which a plus sign stands for itself.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return spark.read.text(folder, wholetext=True).select(
        name.alias("file"), F.regexp_replace("value", r"\n\z", "").alias("body"))
