"""Column rules for raw manifest lines.

Manifest lines arrive as text in every column.  These functions turn them
into typed, standardised columns: provenance (source, folder, format),
resolved audio paths, segment bounds with their fallbacks, the split-to-role
map, transcript forms and duration checks.  All are narrow projections; only
the de-duplication of repeated lines shuffles (on the line key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bolspark.functions import text

LINE_KEY = ("manifest_file", "line_no")
ROLES = ("train", "dev", "test")
DEV_ALIASES = ("valid", "validation")
MIN_SECONDS = 0.2
MAX_SECONDS = 30.0

# What Python's float() accepts, so only such text is parsed (Spark's cast
# would also take forms like '1.5d' or hex floats).
_NUMBER_TEXT = (r"(?i)^" + text.WS + r"*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|inf|infinity)"
                + text.WS + r"*$")


def source_of(manifest_file: Column) -> Column:
    """Folder name after ``data/raw/`` in the manifest path."""
    return F.nullif(F.regexp_extract(manifest_file, r"data/raw/([^/]+)", 1), F.lit(""))


def folder_of(path: Column) -> Column:
    """Path without its last '/'-part ('' when there is no '/')."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_format_of(manifest_file: Column) -> Column:
    return F.when(F.lower(manifest_file).endswith(".jsonl"), F.lit("jsonl")).otherwise(F.lit("csv"))


def with_provenance(lines: DataFrame) -> DataFrame:
    """Add source, manifest_dir and file_format in front of the line columns."""
    return lines.select(source_of(F.col("manifest_file")).alias("source"),
                        folder_of(F.col("manifest_file")).alias("manifest_dir"),
                        file_format_of(F.col("manifest_file")).alias("file_format"),
                        *lines.columns)


def resolve_audio(audio_path: Column, manifest_dir: Column) -> Column:
    """Absolute paths stay; relative ones are joined to the manifest folder;
    an empty path gives the folder itself; null stays null."""
    return (F.when(audio_path.isNull(), F.lit(None).cast("string"))
            .when(audio_path.startswith("/"), audio_path)
            .when(manifest_dir == "", audio_path)
            .when(audio_path == "", manifest_dir)
            .otherwise(F.concat(manifest_dir, F.lit("/"), audio_path)))


def parse_seconds(value: Column) -> Column:
    """Decimal text (outer blanks ignored, 'nan' -> NaN) as DOUBLE, else null."""
    cleaned = text.strip_ws(value)
    return F.when(F.regexp_like(value, F.lit(_NUMBER_TEXT)), cleaned.try_cast("double"))


def start_seconds(value: Column) -> Column:
    return F.coalesce(parse_seconds(value), F.lit(0.0))


def end_seconds(value: Column) -> Column:
    return parse_seconds(value)


def role_of(split: Column) -> Column:
    """valid/validation -> dev; train/dev/test stay; other text -> train;
    null -> null.  Exact match: case and blanks matter."""
    return (F.when(split.isNull(), F.lit(None).cast("string"))
            .when(split.isin(*DEV_ALIASES), F.lit("dev"))
            .when(split.isin(*ROLES), split)
            .otherwise(F.lit("train")))


def speaker_or_unknown(speaker: Column) -> Column:
    """null or '' -> 'unknown'."""
    return F.coalesce(F.nullif(speaker, F.lit("")), F.lit("unknown"))


def in_bounds(duration: Column, lo: float = MIN_SECONDS, hi: float = MAX_SECONDS) -> Column:
    """Inclusive bounds; NaN fails; null is not decided here (returns null)."""
    return F.when(F.isnan(duration), F.lit(False)).otherwise(duration.between(lo, hi))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (manifest_file, line_no); repeated lines are exact copies."""
    return lines.dropDuplicates(list(LINE_KEY))


def segment_bounds(lines: DataFrame) -> DataFrame:
    start = start_seconds(F.col("start_seconds"))
    end = end_seconds(F.col("end_seconds"))
    return (lines.select(*LINE_KEY, start.alias("start_seconds"), end.alias("end_seconds"))
            .withColumn("segment_seconds", F.col("end_seconds") - F.col("start_seconds"))
            .withColumn("whole_file", F.col("end_seconds").isNull()))


def duration_filter(lines: DataFrame, lo: float = MIN_SECONDS, hi: float = MAX_SECONDS) -> DataFrame:
    seg = segment_bounds(lines)
    return seg.select(*LINE_KEY, F.col("segment_seconds").alias("duration"),
                      F.coalesce(in_bounds(F.col("segment_seconds"), lo, hi), F.lit(True)).alias("in_bounds"))


def role_map(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("split").agg(F.count(F.lit(1)).alias("lines"))
            .select("split", role_of(F.col("split")).alias("role"), "lines"))


def valid_text(lines: DataFrame) -> DataFrame:
    indic = text.normalize_indic(F.col("transcript"))
    return (lines.select(*LINE_KEY, indic.alias("transcript_indic"))
            .withColumn("has_text", ~text.is_blank(F.col("transcript_indic"))))


def resolved_paths(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE_KEY, resolve_audio(F.col("audio_path"), folder_of(F.col("manifest_file"))).alias("audio"))


def transcript_forms(lines: DataFrame, modes=("raw", "indic", "whisper")) -> DataFrame:
    """Transcript in each normal form as columns ``transcript_<mode>``;
    the raw form is computed once and the others derive from it."""
    base = lines.select(*LINE_KEY, text.light_cleanup(F.col("transcript")).alias("_raw"))
    cols = [text.from_raw(F.col("_raw"), m).alias(f"transcript_{m}") for m in modes]
    return base.select(*LINE_KEY, *cols)


def tokenized(lines: DataFrame) -> DataFrame:
    """One row per line and mode with the word list of that normal form."""
    forms = transcript_forms(lines)
    per_mode = F.array(*[F.struct(F.lit(m).alias("mode"), F.col(f"transcript_{m}").alias("text"))
                         for m in ("raw", "indic", "whisper")])
    return (forms.select(*LINE_KEY, F.inline(per_mode))
            .select(*LINE_KEY, "mode", text.clean_words(F.col("text")).alias("words"))
            .withColumn("n_words", F.size("words").cast("long")))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the manifest reports return.
# --------------------------------------------------------------------------

_SRC_SQL = "nullif(regexp_extract(manifest_file, 'data/raw/([^/]+)', 1), '')"
_DIR_SQL = "regexp_extract(manifest_file, '^(.*)/[^/]*$', 1)"
_ROLE_SQL = ("CASE WHEN split IS NULL THEN NULL WHEN split IN ('valid', 'validation') THEN 'dev' "
             "WHEN split IN ('train', 'dev', 'test') THEN split ELSE 'train' END")
_NUM_SQL = _NUMBER_TEXT.replace("'", "''")


def _parse_sql(x: str) -> str:
    strip = text.STRIP_WS_SQL.replace("{x}", x)
    return f"CASE WHEN regexp_matches({x}, '{_NUM_SQL}') THEN TRY_CAST({strip} AS DOUBLE) END"


UNION_MANIFESTS_SQL = f"""
SELECT {_SRC_SQL} AS source, {_DIR_SQL} AS manifest_dir,
       CASE WHEN lower(manifest_file) LIKE '%.jsonl' THEN 'jsonl' ELSE 'csv' END AS file_format,
       manifest_file, line_no, audio_path, transcript, speaker_id, split, domain, language_mix,
       start_seconds, end_seconds
FROM utterance_manifest
"""

RESOLVE_PATHS_SQL = f"""
WITH d AS (SELECT DISTINCT manifest_file, line_no, audio_path, {_DIR_SQL} AS dir FROM utterance_manifest)
SELECT manifest_file, line_no,
       CASE WHEN audio_path IS NULL THEN NULL
            WHEN starts_with(audio_path, '/') THEN audio_path
            WHEN dir = '' THEN audio_path
            WHEN audio_path = '' THEN dir
            ELSE dir || '/' || audio_path END AS audio
FROM d
"""

SEGMENT_BOUNDS_SQL = f"""
WITH d AS (SELECT DISTINCT manifest_file, line_no, start_seconds AS s, end_seconds AS e FROM utterance_manifest),
p AS (SELECT manifest_file, line_no, coalesce({_parse_sql('s')}, 0.0) AS start_seconds,
             {_parse_sql('e')} AS end_seconds FROM d)
SELECT manifest_file, line_no, start_seconds, end_seconds, end_seconds - start_seconds AS segment_seconds,
       end_seconds IS NULL AS whole_file
FROM p
"""

DURATION_FILTER_SQL = f"""
WITH s AS ({SEGMENT_BOUNDS_SQL})
SELECT manifest_file, line_no, segment_seconds AS duration,
       CASE WHEN segment_seconds IS NULL THEN true WHEN isnan(segment_seconds) THEN false
            ELSE segment_seconds BETWEEN 0.2 AND 30.0 END AS in_bounds
FROM s
"""

ROLE_MAP_SQL = f"""
SELECT split, {_ROLE_SQL} AS role, count(*) AS lines FROM utterance_manifest GROUP BY split
"""

NORMALIZE_UNICODE_SQL = """
SELECT DISTINCT manifest_file, line_no, nfc_normalize(coalesce(transcript, '')) AS text_nfc FROM utterance_manifest
"""

NORMALIZE_RAW_SQL = ("SELECT DISTINCT manifest_file, line_no, " + text.RAW_FORM_SQL.replace("{x}", "transcript")
                     + " AS transcript_raw FROM utterance_manifest")

NORMALIZE_INDIC_SQL = ("SELECT DISTINCT manifest_file, line_no, " + text.INDIC_FORM_SQL.replace("{x}", "transcript")
                       + " AS transcript_indic FROM utterance_manifest")

VALID_TEXT_SQL = (f"WITH n AS ({NORMALIZE_INDIC_SQL}) SELECT manifest_file, line_no, transcript_indic, "
                  + text.NOT_BLANK_SQL.replace("{x}", "transcript_indic") + " AS has_text FROM n")
