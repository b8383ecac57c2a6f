"""Spark session defaults and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session settings the jobs are tuned for.  AQE re-plans joins and coalesces
#: shuffle partitions at run time; skew handling splits a hot speaker / dataset
#: partition instead of letting one task take it all.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Text rows are CPU-heavy per byte: keep AQE from merging shuffle output
    # into a few large partitions that would leave cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.session.timeZone": "UTC",
}

#: Settings applied whatever was given: these jobs open no web server.
FIXED_CONF = {
    "spark.ui.enabled": "false",
}


def build_session(app: str = "bolspark", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above.

    The defaults fill gaps only: a setting already given to the application
    (``spark-submit --conf``, ``spark-defaults.conf``) is kept.  Arguments
    passed here (``shuffle_partitions``, ``extra``) are explicit and win, and
    :data:`FIXED_CONF` always applies.
    """
    from pyspark import SparkConf, SparkContext

    explicit = dict(FIXED_CONF)
    if shuffle_partitions:
        explicit["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    explicit.update(extra or {})
    # Start (or join) the JVM first, with the explicit settings - JVM-level
    # ones such as driver memory only apply at launch - so that the conf read
    # next sees what spark-submit and spark-defaults.conf gave.
    launch = SparkConf(loadDefaults=False).setAll(list(explicit.items()))
    if master:
        launch.setMaster(master)
    SparkContext._ensure_initialized(conf=launch)
    given = SparkConf()
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {k: v for k, v in DEFAULT_CONF.items() if not given.contains(k)}
    conf.update(explicit)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one parquet table ``<root>/<name>.parquet``.

    Also makes sure Python workers can import this package (see
    :func:`ship_package`), since most jobs end in an Arrow-batched function.
    """
    if spark.conf.get("bolspark.ship", "true") == "true":
        ship_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_base(spark: SparkSession) -> str:
    """Folder shared by all executors for job outputs and lineage cuts.

    Uses ``bolspark.output.dir`` when set, else the cluster's checkpoint folder
    (``spark.checkpoint.dir``).  Only a local session with neither gets a
    fresh private folder, registered as checkpoint dir; on a cluster that is
    an error, since a machine-local folder is not shared by the executors.
    """
    base = spark.conf.get("bolspark.output.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            spark.sparkContext.setCheckpointDir(base)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir (or bolspark.output.dir) to a folder every executor "
                             "can reach; jobs write outputs and lineage cuts there")
        base = tempfile.mkdtemp(prefix="bolspark-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def written(df: DataFrame, purpose: str = "cut") -> DataFrame:
    """``df`` written once as parquet in a new folder under :func:`shared_base`
    and read back: a lineage cut that survives lost executors.

    Every later use reads the same files, so a plan that reads the frame in
    two branches sees the same rows in both, and file-level facts (file
    name, row position in the file) are stable.  Unlike an RDD checkpoint,
    the frame is computed once (no count pass before the write).
    """
    folder = job_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def job_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique output folder under :func:`shared_base` for one run."""
    return f"{shared_base(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make Python workers ready for this package's jobs (like ``--py-files``).

    Zips the installed package once per session and registers the archive
    with ``addPyFile``; a no-op when it was already shipped.  Also bounds the
    rows of an Arrow batch, unless the application sets that itself: whole
    texts are long rows, and each worker holds several batches at a time.
    """
    import os
    import zipfile

    if spark.conf.get("bolspark.shipped", "false") == "true":
        return
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not spark.sparkContext.getConf().contains(rows):
        spark.conf.set(rows, DEFAULT_CONF[rows])
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="bolspark-pkg-"), "bolspark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("bolspark.shipped", "true")
