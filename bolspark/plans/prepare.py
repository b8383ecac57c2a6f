"""Preparation job: raw sources -> one prepared utterance table split by role.

Plan, all lazy until the commit:

* local manifest lines of enabled manifest sources, tagged with role and a
  positional uid, standardised to the 12 prepared columns and validated
  (non-blank indic transcript, segment bounds);
* hub rows of loaded (source, role, split) entries, capped before
  validation, standardised and validated (array duration bounds);
* the union loses dev / test rows whose (dataset, speaker) also occurs in
  train (one join against the distinct train pairs);
* the result is written partitioned by role and committed as a new version.

The spec table is configuration-sized; it is broadcast behind a row-count check.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bolspark.functions import text
from bolspark.operators import manifest_ops as M
from bolspark.operators.features import audio_features
from bolspark.operators.indexing import ROW_ID, positional_index, with_row_id
from bolspark.operators.sizing import broadcast_if_small, spread
from bolspark.operators.speakers import drop_leakage, leakage_flags, prepared_speaker_overlap, train_pairs, with_speaker_roles
from bolspark.session import job_dir, read_table, written
from bolspark.sources import audio, corpus, hub, prepared
from bolspark.sources.specs import HUB_KIND, MANIFEST_KIND, is_enabled
from bolspark.sources.specs import SOURCE_GATE_SQL as SPECS_GATE_SQL

LOG = logging.getLogger(__name__)

#: Manifest columns read where a source names none.
DEFAULT_COLUMNS = {"text_column": "transcript", "audio_column": "audio_path", "speaker_column": "speaker_id"}


def configured_value(lines: DataFrame, setting: str) -> Column:
    """Value of the manifest column that the line's source names in ``setting``.

    A source without that setting, or one that names a column the lines lack,
    uses the default column.
    """
    default = DEFAULT_COLUMNS[setting]
    value = F.col(default) if default in lines.columns else F.lit(None).cast("string")
    for name, kind in lines.dtypes:
        if kind == "string" and name != default:
            value = F.when(F.col(f"_{setting}") == name, F.col(name)).otherwise(value)
    return value


def _spec_columns(specs: DataFrame) -> DataFrame:
    return specs.select(
        "id",
        F.coalesce(F.col("domain"), F.col("id")).alias("_domain"),
        F.coalesce(F.col("access_note"), F.lit("")).alias("_note"),
        *[F.col(c).alias(f"_{c}") for c in DEFAULT_COLUMNS])


def _standard(uid: Column, dataset: Column, role: Column, source_split: Column, speaker: Column,
              audio: Column, start: Column, end: Column, raw: Column) -> list[Column]:
    return [uid.alias("uid"), dataset.alias("dataset"), role.alias("split"),
            source_split.alias("source_split"), speaker.alias("speaker_id"), audio.alias("audio"),
            start.alias("start_seconds"), end.alias("end_seconds"), raw.alias("transcript_raw")]


def _tagged_lines(lines: DataFrame) -> DataFrame:
    """Lines with a split, tagged with source and role."""
    return (lines.where(F.col("split").isNotNull())
            .withColumn("source", M.source_of(F.col("manifest_file")))
            .withColumn("role", M.role_of(F.col("split"))))


def numbered_manifest_lines(lines: DataFrame) -> DataFrame:
    """Lines with a split, tagged with source and role and a 0-based position
    within (source, role) ordered by file and line number."""
    row_id = [c for c in ROW_ID if c in lines.columns]
    return positional_index(_tagged_lines(lines), ["source", "role"], ["manifest_file", "line_no"], name="idx",
                            row_id=row_id).drop(*ROW_ID)


def line_positions(lines: DataFrame) -> DataFrame:
    """The positions of :func:`numbered_manifest_lines` by row: ``ROW_ID`` and ``idx``."""
    keys = _tagged_lines(lines).select("source", "role", "manifest_file", "line_no", *ROW_ID)
    return positional_index(keys, ["source", "role"], ["manifest_file", "line_no"], name="idx").select(*ROW_ID, "idx")


def uid_index(lines: DataFrame) -> DataFrame:
    n = numbered_manifest_lines(lines.select("manifest_file", "line_no", "split"))
    return n.select(F.concat_ws("-", "source", "role", F.col("idx").cast("string")).alias("uid"),
                    "source", "role", "manifest_file", "line_no", "idx")


def standardized_manifest_lines(lines: DataFrame, specs: DataFrame, with_uid: bool = True,
                                check: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """All standardised lines of enabled manifest sources with their
    validation flags (``has_text``, ``in_bounds``), before any filter.

    ``with_uid=False`` leaves ``uid`` null and skips the positional numbering
    (a range shuffle and a checkpoint) for reports that only count lines.
    ``check`` may drop lines and add columns; it sees the lines where they are
    read, so that what it drops is never shuffled.
    """
    cols = lines.columns
    if with_uid:
        lines = with_row_id(lines)
    wanted = (specs.where((F.col("kind") == MANIFEST_KIND) & is_enabled()))
    spec_cols = _spec_columns(wanted)
    # Lines of other sources need no number: positions count within a source.
    lines = lines.join(broadcast_if_small(spec_cols.select("id")), M.source_of(F.col("manifest_file")) == F.col("id"),
                       "left_semi")
    row_id = [c for c in ROW_ID if c in lines.columns]
    if with_uid and row_id:
        numbered = _tagged_lines(lines)
    elif with_uid:
        numbered = numbered_manifest_lines(lines)
    else:
        numbered = _tagged_lines(spread(lines.where(F.col("split").isNotNull()))).withColumn("idx", F.lit(None).cast("long"))
    joined = numbered.join(broadcast_if_small(spec_cols), numbered["source"] == spec_cols["id"], "inner")
    start_col = "start_seconds" if "start_seconds" in cols else ("start" if "start" in cols else None)
    end_col = "end_seconds" if "end_seconds" in cols else ("end" if "end" in cols else None)
    start = M.start_seconds(F.col(start_col)) if start_col else F.lit(0.0)
    end = M.end_seconds(F.col(end_col)) if end_col else F.lit(None).cast("double")
    speaker = M.speaker_or_unknown(configured_value(lines, "speaker_column"))
    place = row_id if with_uid and row_id else ["idx"]
    std = joined.select(
        *_standard(F.lit(None).cast("string"), F.col("source"), F.col("role"), F.col("split"), speaker,
                   M.resolve_audio(configured_value(lines, "audio_column"), M.folder_of(F.col("manifest_file"))),
                   start, end, text.light_cleanup(configured_value(lines, "text_column")))[1:],
        F.col("_domain").alias("domain"), F.col("_note").alias("access_note"), *place)
    dur = F.col("end_seconds") - F.col("start_seconds")
    std = std.withColumns({
        "has_text": ~text.is_indic_blank(F.col("transcript_raw")),
        "in_bounds": F.when(F.col("end_seconds").isNull(), F.lit(True)).otherwise(F.coalesce(M.in_bounds(dur), F.lit(False)))})
    if check:
        std = check(std)
    if with_uid and row_id:
        # Joined last, so that only the columns and rows that are asked for meet their numbers.
        std = std.join(line_positions(lines), row_id)
    return std.select(
        F.when(F.col("idx").isNotNull(), F.concat_ws("-", "dataset", "split", F.col("idx").cast("string"))).alias("uid"),
        *[c for c in std.columns if c not in (*ROW_ID, "idx")],
        text.indic_rules(F.col("transcript_raw")).alias("transcript_indic"))


def standardized_hub_rows(hub_rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Standardised rows of loaded hub entries (capped) with validation flags."""
    narrow = hub_rows.select("row_index", "source_id", "source_split", "text", "speaker", "path",
                             hub.array_duration(F.col("audio")).alias("_duration"))
    loaded = hub.loaded_hub_rows(specs, narrow)
    spec_cols = _spec_columns(specs.where(F.col("kind") == HUB_KIND))
    joined = loaded.join(broadcast_if_small(spec_cols), loaded["source_id"] == spec_cols["id"], "inner")
    std = joined.select(
        *_standard(F.concat_ws("-", "source_id", "role", F.col("position").cast("string")),
                   F.col("source_id"), F.col("role"), F.col("source_split"),
                   M.speaker_or_unknown(F.col("speaker")), F.col("path"), F.lit(0.0),
                   F.lit(None).cast("double"), text.light_cleanup(F.col("text"))),
        "_domain", "_note", "_duration", "row_index")
    std = (std.withColumn("transcript_indic", text.indic_rules(F.col("transcript_raw")))
           .withColumn("domain", F.col("_domain")).withColumn("access_note", F.col("_note")))
    return (std.withColumn("has_text", ~text.is_indic_blank(F.col("transcript_raw")))
            .withColumn("in_bounds", F.coalesce(M.in_bounds(F.col("_duration")), F.lit(False)))
            .drop("_domain", "_note", "_duration"))


def _valid(std: DataFrame, *more: str) -> DataFrame:
    return std.where(F.col("has_text") & F.col("in_bounds")).select(*prepared.PREPARED_COLUMNS, *more)


def prepare_local_manifests(lines: DataFrame, specs: DataFrame) -> DataFrame:
    return _valid(standardized_manifest_lines(lines, specs))


def prepare_checked_audio(lines: DataFrame, specs: DataFrame, folder: str, root: str = "file:///") -> DataFrame:
    """Local manifest rows whose audio file exists, with its length.

    A whole-file row also needs a file of allowed length; a length that can't
    be read passes.  ``folder`` and ``root`` are where relative and absolute
    paths start.
    """
    def check(rows: DataFrame) -> DataFrame:
        rows = audio.with_file_facts(rows.where(F.col("has_text") & F.col("in_bounds")), folder, root)
        length = F.col("file_seconds")
        return rows.where(F.col("file_exists") & (F.col("end_seconds").isNotNull() | length.isNull() | M.in_bounds(length)))

    return _valid(standardized_manifest_lines(lines, specs, check=check), "file_seconds")


def prepare_unsplit_source(table: DataFrame, specs: DataFrame, source_id: str) -> DataFrame:
    """Prepared rows of a source that has no split column: each speaker gets one role.

    The source's spec names the columns to read.  ``table`` also holds
    ``length_seconds``; rows of unknown length pass.
    """
    spec = specs.where(F.col("id") == source_id).first()
    if spec is None:
        raise ValueError(f"unknown source: {source_id}")
    used = {setting: next((c for c in (spec[setting], default) if c in table.columns), None)
            for setting, default in DEFAULT_COLUMNS.items()}
    for setting in ("text_column", "audio_column"):
        if used[setting] is None:
            raise ValueError(f"source {source_id}: no {setting} among {table.columns}")
    speaker = F.col(used["speaker_column"]) if used["speaker_column"] else F.lit(None).cast("string")
    table = with_row_id(table)
    rows = table.select(F.lit(source_id).alias("source"), speaker.alias("speaker_id"), "length_seconds",
                        F.col(used["audio_column"]).alias("path"), F.col(used["text_column"]).alias("text"),
                        *(c for c in ROW_ID if c in table.columns))
    row_id = [c for c in ROW_ID if c in rows.columns]
    # Asked of the joined rows, the number of splits would cost their shuffles.
    splits = max(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), table.rdd.getNumPartitions())
    numbered = positional_index(with_speaker_roles(rows), ["role"], ["path"], num_partitions=splits, row_id=row_id)
    place = F.when(F.col("path").startswith("/"), F.col("path")).otherwise(
        F.concat(F.lit(f"{spec['path']}/" if spec["path"] else ""), F.col("path")))
    std = numbered.where(F.col("length_seconds").isNull() | M.in_bounds(F.col("length_seconds"))).select(
        *_standard(F.concat_ws("-", "source", "role", F.col("idx").cast("string")), F.col("source"), F.col("role"),
                   F.col("role"), M.speaker_or_unknown(F.col("speaker_id")), place, F.lit(0.0),
                   F.lit(None).cast("double"), text.light_cleanup(F.col("text"))),
        F.lit(spec["domain"] or source_id).alias("domain"), F.lit(spec["access_note"] or "").alias("access_note"))
    std = std.withColumn("transcript_indic", text.indic_rules(F.col("transcript_raw")))
    return std.where(~text.is_indic_blank(F.col("transcript_raw"))).select(*prepared.PREPARED_COLUMNS)


def prepare_hub_sources(hub_rows: DataFrame, specs: DataFrame, *more: str) -> DataFrame:
    """Valid rows of the hub sources; ``more`` may name ``row_index``, which leads back to the decoded audio."""
    return _valid(standardized_hub_rows(hub_rows, specs), *more)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a table written to the session's shared folder.

    Used where a costly frame (normalised, numbered rows) feeds two branches
    of one plan, e.g. the train-pair table and the rows it filters; without
    it both branches would recompute the frame.
    """
    return written(df, "prepared_input")


def prepared_union(lines: DataFrame, hub_rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Valid rows of both source kinds, written once (leakage not yet removed)."""
    return materialize(prepare_local_manifests(lines, specs).unionByName(prepare_hub_sources(hub_rows, specs)))


def without_leakage(union: DataFrame) -> DataFrame:
    """``union``, a written table, without leaked rows; its training speakers are found once, whatever reads the result."""
    names = {"key": "dataset", "speaker": "speaker_id", "role": "split"}
    # Few speakers are sent to the rows; the rows with their texts then stay where they are.
    pairs = broadcast_if_small(written(train_pairs(union, **names), "train-speakers"))
    return drop_leakage(union, **names, pairs=pairs).select(*prepared.PREPARED_COLUMNS)


def prepared_rows(lines: DataFrame, hub_rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Union of both source kinds with speaker leakage removed."""
    return without_leakage(prepared_union(lines, hub_rows, specs))


def leaked_per_split(union: DataFrame, committed: DataFrame) -> dict[str, int]:
    """Rows dropped as leaked, per role: valid rows minus committed rows.

    Both sides are written tables, so this reads only their ``split``
    column; the result has one entry per role.
    """
    before = union.groupBy("split").agg(F.count(F.lit(1)).alias("_before"))
    after = committed.groupBy("split").agg(F.count(F.lit(1)).alias("_after"))
    diff = before.join(after, "split", "left").select(
        "split", (F.col("_before") - F.coalesce(F.col("_after"), F.lit(0))).alias("leaked"))
    return {r["split"]: r["leaked"] for r in diff.collect()}  # one row per role


def split_sizes(lines: DataFrame, hub_rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Rows loaded, dropped by each rule, and kept, per dataset and role.

    One pass: every loaded row carries its validation flags and its leakage
    flag; a single aggregation counts them.
    """
    counted = ["dataset", "split", "speaker_id", "has_text", "in_bounds"]
    std = materialize(standardized_manifest_lines(lines, specs, with_uid=False).select(counted)
                      .union(standardized_hub_rows(hub_rows, specs).select(counted)))
    valid = std.where(F.col("has_text") & F.col("in_bounds"))
    flagged = leakage_flags(valid, key="dataset", speaker="speaker_id", role="split").select(
        "dataset", "split", "leaked")
    dropped = (std.where(~(F.col("has_text") & F.col("in_bounds")))
               .select("dataset", "split", F.lit(None).cast("boolean").alias("leaked"),
                       (~F.col("has_text")).alias("_no_text")))
    rows = flagged.withColumn("_no_text", F.lit(False)).unionByName(dropped)
    return rows.groupBy("dataset", "split").agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(F.col("_no_text")).cast("long").alias("dropped_text"),
        F.count_if(F.col("leaked").isNull() & ~F.col("_no_text")).cast("long").alias("dropped_duration"),
        F.count_if(F.coalesce(F.col("leaked"), F.lit(False))).cast("long").alias("dropped_leak"),
        F.count_if(~F.coalesce(F.col("leaked"), F.lit(True))).cast("long").alias("kept"))


def prepare_dataset(lines: DataFrame, hub_rows: DataFrame, specs: DataFrame, out_root: str) -> DataFrame:
    """Build, commit and read back the prepared dataset under ``out_root``."""
    spark = lines.sparkSession
    skipped = (specs.where(~is_enabled() | ~F.col("kind").isin(HUB_KIND, MANIFEST_KIND))
               .select("id", F.when(~is_enabled(), F.lit("disabled"))
                       .otherwise(F.concat(F.lit("unknown kind "), F.col("kind"))).alias("reason")))
    for r in skipped.collect():  # configuration rows only
        LOG.warning("Skipping source %s: %s", r["id"], r["reason"])
    union = prepared_union(lines, hub_rows, specs)
    # Leakage takes no train row, and dev rows are few: both can be checked before anything is written.
    kept = without_leakage(union)
    for role in prepared.REQUIRED_ROLES:
        if not kept.where(F.col("split") == role).limit(1).count():
            raise prepared.PreparedDataError(f"No usable {role} samples were prepared; nothing was written.")
    folder = prepared.commit_prepared(kept, out_root)
    committed = spark.read.schema(prepared.PREPARED_SCHEMA).option("basePath", folder).parquet(folder).select(
        *prepared.PREPARED_COLUMNS)
    for split, n in sorted(leaked_per_split(union, committed).items()):
        LOG.info("Dropped %d rows of split %s as speaker leakage", n, split)
    return committed


def eval_head(rows: DataFrame, n: int = 64) -> DataFrame:
    """First ``n`` rows ordered by dataset, then the numeric uid suffix.

    ``orderBy().limit()`` plans as a per-task top-n followed by one merge.
    """
    idx = F.substring_index(F.col("uid"), "-", -1).cast("long")
    return rows.orderBy(F.col("dataset"), idx, F.col("uid")).limit(n)


# --------------------------------------------------------------------------
# Jobs over the tables folder
# --------------------------------------------------------------------------

def _tables(spark: SparkSession, root: str):
    return (read_table(spark, root, "utterance_manifest"), read_table(spark, root, "hub_rows"),
            read_table(spark, root, "source_specs"))


def local_manifest_rows(spark: SparkSession, root: str) -> DataFrame:
    lines, _, specs = _tables(spark, root)
    return prepare_local_manifests(lines, specs)


def hub_source_rows(spark: SparkSession, root: str) -> DataFrame:
    _, hub_rows, specs = _tables(spark, root)
    return prepare_hub_sources(hub_rows, specs)


def prepared_dataset(spark: SparkSession, root: str) -> DataFrame:
    lines, hub_rows, specs = _tables(spark, root)
    return prepare_dataset(lines, hub_rows, specs, job_dir(spark, "prepared"))


def prepared_split(spark: SparkSession, root: str, split: str = "test") -> DataFrame:
    lines, hub_rows, specs = _tables(spark, root)
    out = job_dir(spark, "prepared")
    prepare_dataset(lines, hub_rows, specs, out)
    return prepared.read_prepared_split(spark, out, split)


def shared_speakers(spark: SparkSession, root: str) -> DataFrame:
    """Speakers of the committed dataset in more than one role; those of train break the leakage law and are logged."""
    out = job_dir(spark, "prepared")
    prepare_dataset(*_tables(spark, root), out)
    shared = written(prepared_speaker_overlap(prepared.read_prepared(spark, out)), "shared-speakers")
    broken = shared.where("train_rows > 0").count()
    if broken:
        LOG.warning("%d speakers of the training rows are also in dev or test", broken)
    return shared


def unsplit_source_rows(spark: SparkSession, root: str, source_id: str = "corpus_tsv_hi") -> DataFrame:
    """A corpus export prepared by speaker, whatever split files its clips came from."""
    clips = read_table(spark, root, "corpus_clips")
    lengths = corpus.latest_durations(read_table(spark, root, "clip_durations"))
    table = clips.join(lengths, clips["path"] == lengths["clip"], "left").withColumn(
        "length_seconds", F.col("duration_ms") / 1000.0)
    return prepare_unsplit_source(table, read_table(spark, root, "source_specs"), source_id)


def evaluation_head(spark: SparkSession, root: str, split: str = "test", n: int = 64) -> DataFrame:
    rows = prepared_split(spark, root, split)
    return eval_head(rows, n).select("uid", "dataset", "speaker_id", "audio", "transcript_indic",
                                     "transcript_raw")


def hub_features(spark: SparkSession, root: str) -> DataFrame:
    """Recognizer features and labels of every prepared hub utterance, written for training; returns their summary.

    Columns: ``uid, split, label, frames, band_means``.  Leakage is judged per
    source, so the hub sources can be prepared without the manifests.
    """
    hub_rows, specs = read_table(spark, root, "hub_rows"), read_table(spark, root, "source_specs")
    valid = materialize(prepare_hub_sources(hub_rows, specs, "row_index"))
    kept = drop_leakage(valid, key="dataset", speaker="speaker_id", role="split").select(
        "row_index", "uid", "split", F.col("transcript_indic").alias("label"))
    utterances = spread(hub_rows.select("row_index", "audio")).join(broadcast_if_small(kept), "row_index")
    return written(audio_features(utterances), "features").drop("features")


def prepared_split_sizes(spark: SparkSession, root: str) -> DataFrame:
    return split_sizes(*_tables(spark, root))


def uid_numbering(spark: SparkSession, root: str) -> DataFrame:
    return uid_index(read_table(spark, root, "utterance_manifest"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over utterance_manifest, hub_rows and source_specs.
# --------------------------------------------------------------------------

_ROLE = ("CASE WHEN split IN ('valid', 'validation') THEN 'dev' WHEN split IN ('train', 'dev', 'test') "
         "THEN split ELSE 'train' END")
_SRC = "nullif(regexp_extract(manifest_file, 'data/raw/([^/]+)', 1), '')"

UID_INDEX_SQL = f"""
WITH l AS (SELECT manifest_file, line_no, {_SRC} AS source, {_ROLE} AS role FROM utterance_manifest
           WHERE split IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY source, role ORDER BY manifest_file, line_no) - 1 AS idx FROM l)
SELECT source || '-' || role || '-' || idx AS uid, source, role, manifest_file, line_no, idx FROM n
"""

_SEG = M.SEGMENT_BOUNDS_SQL

PREPARE_LOCAL_MANIFESTS_SQL = f"""
WITH u AS ({UID_INDEX_SQL}),
s AS (SELECT id, coalesce(domain, id) AS dom, coalesce(access_note, '') AS note FROM source_specs
      WHERE kind = 'local_manifest' AND coalesce(enabled, true)),
b AS ({_SEG}),
l AS (SELECT DISTINCT m.* FROM utterance_manifest m WHERE split IS NOT NULL),
x AS (SELECT u.uid, u.source AS dataset, u.role AS split, l.split AS source_split,
             coalesce(nullif(l.speaker_id, ''), 'unknown') AS speaker_id,
             CASE WHEN l.audio_path IS NULL THEN NULL WHEN starts_with(l.audio_path, '/') THEN l.audio_path
                  WHEN regexp_extract(l.manifest_file, '^(.*)/[^/]*$', 1) = '' THEN l.audio_path
                  WHEN l.audio_path = '' THEN regexp_extract(l.manifest_file, '^(.*)/[^/]*$', 1)
                  ELSE regexp_extract(l.manifest_file, '^(.*)/[^/]*$', 1) || '/' || l.audio_path END AS audio,
             b.start_seconds, b.end_seconds,
             {text.RAW_FORM_SQL.replace("{x}", "l.transcript")} AS transcript_raw,
             {text.INDIC_FORM_SQL.replace("{x}", "l.transcript")} AS transcript_indic,
             s.dom AS domain, s.note AS access_note
      FROM u JOIN l ON u.manifest_file = l.manifest_file AND u.line_no = l.line_no
      JOIN s ON s.id = u.source
      JOIN b ON b.manifest_file = l.manifest_file AND b.line_no = l.line_no)
SELECT * FROM x
WHERE {text.NOT_BLANK_SQL.replace("{x}", "transcript_indic")}
  AND (end_seconds IS NULL OR (NOT isnan(end_seconds - start_seconds)
       AND end_seconds - start_seconds BETWEEN 0.2 AND 30.0))
"""

PREPARE_HUB_SOURCES_SQL = f"""
WITH g AS (SELECT * FROM ({SPECS_GATE_SQL}) WHERE loaded AND source_split IS NOT NULL),
s AS (SELECT id, coalesce(domain, id) AS dom, coalesce(access_note, '') AS note FROM source_specs WHERE kind = 'hf'),
j AS (SELECT h.*, g.role, g.cap,
             row_number() OVER (PARTITION BY g.id, g.role ORDER BY h.row_index) - 1 AS pos
      FROM hub_rows h JOIN g ON h.source_id = g.id AND h.source_split = g.source_split),
d AS (SELECT j.*, coalesce(nullif(struct_extract(audio, 'sampling_rate'), 0), 16000) AS rate FROM j
      WHERE cap IS NULL OR pos < cap),
x AS (SELECT source_id || '-' || role || '-' || pos AS uid, source_id AS dataset, role AS split, source_split,
             coalesce(nullif(speaker, ''), 'unknown') AS speaker_id, path AS audio, 0.0 AS start_seconds,
             NULL::DOUBLE AS end_seconds,
             {text.RAW_FORM_SQL.replace("{x}", "text")} AS transcript_raw,
             {text.INDIC_FORM_SQL.replace("{x}", "text")} AS transcript_indic,
             s.dom AS domain, s.note AS access_note,
             CASE WHEN audio IS NULL OR struct_extract(audio, 'array') IS NULL THEN 0.0 WHEN rate < 0 THEN 0.0
                  ELSE len(struct_extract(audio, 'array'))::DOUBLE / rate END AS dur
      FROM d JOIN s ON s.id = d.source_id)
SELECT * EXCLUDE (dur) FROM x
WHERE {text.NOT_BLANK_SQL.replace("{x}", "transcript_indic")} AND dur BETWEEN 0.2 AND 30.0 AND NOT isnan(dur)
"""

PREPARE_DATASET_SQL = f"""
WITH u AS (SELECT * FROM ({PREPARE_LOCAL_MANIFESTS_SQL}) UNION ALL SELECT * FROM ({PREPARE_HUB_SOURCES_SQL})),
t AS (SELECT DISTINCT dataset, speaker_id FROM u WHERE split = 'train' AND speaker_id NOT IN ('unknown', ''))
SELECT * FROM u WHERE NOT (split IN ('dev', 'test')
                           AND EXISTS (SELECT 1 FROM t WHERE t.dataset = u.dataset AND t.speaker_id = u.speaker_id))
"""

PREPARED_SPLIT_READ_SQL = f"SELECT * FROM ({PREPARE_DATASET_SQL}) WHERE split = 'test'"

EVAL_HEAD_SQL = f"""
SELECT uid, dataset, speaker_id, audio, transcript_indic, transcript_raw FROM ({PREPARED_SPLIT_READ_SQL})
ORDER BY dataset, TRY_CAST(regexp_extract(uid, '[^-]*$', 0) AS BIGINT), uid LIMIT 64
"""

SHARED_SPEAKERS_SQL = f"""
SELECT dataset, speaker_id, count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'dev') AS dev_rows, count(*) FILTER (WHERE split = 'test') AS test_rows
FROM ({PREPARE_DATASET_SQL}) WHERE speaker_id <> 'unknown'
GROUP BY dataset, speaker_id HAVING count(DISTINCT split) > 1
"""

UNSPLIT_SOURCE_SQL = f"""
WITH sp AS (SELECT spk, row_number() OVER (ORDER BY md5(spk || ':1337'), spk) AS rank, count(*) OVER () AS n
            FROM (SELECT DISTINCT coalesce(client_id, 'unknown') AS spk FROM corpus_clips)),
r AS (SELECT c.*, CASE WHEN n < 3 THEN 'train' WHEN client_id IS NULL THEN 'test'
                       WHEN rank <= greatest(1, floor(0.9::DOUBLE * n)) THEN 'train'
                       WHEN rank <= greatest(greatest(1, floor(0.9::DOUBLE * n)) + 1, floor(0.95::DOUBLE * n)) THEN 'dev'
                       ELSE 'test' END AS role
      FROM corpus_clips c JOIN sp ON spk = coalesce(client_id, 'unknown')),
i AS (SELECT *, row_number() OVER (PARTITION BY role ORDER BY path) - 1 AS idx FROM r),
x AS (SELECT s.id || '-' || role || '-' || idx AS uid, s.id AS dataset, role AS split, role AS source_split,
             coalesce(nullif(client_id, ''), 'unknown') AS speaker_id,
             CASE WHEN starts_with(i.path, '/') THEN i.path ELSE s.path || '/' || i.path END AS audio,
             0.0 AS start_seconds, NULL::DOUBLE AS end_seconds,
             {text.RAW_FORM_SQL.replace("{x}", "sentence")} AS transcript_raw,
             {text.INDIC_FORM_SQL.replace("{x}", "sentence")} AS transcript_indic,
             coalesce(s.domain, s.id) AS domain, coalesce(s.access_note, '') AS access_note, duration_ms / 1000.0 AS length
      FROM i JOIN source_specs s ON s.id = 'corpus_tsv_hi'
      LEFT JOIN (SELECT path, duration_ms FROM ({corpus.DURATION_LOOKUP_SQL})) d ON d.path = i.path)
SELECT * EXCLUDE (length) FROM x
WHERE {text.NOT_BLANK_SQL.replace("{x}", "transcript_indic")} AND (length IS NULL OR length BETWEEN 0.2 AND 30.0)
"""
