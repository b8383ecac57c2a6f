"""Scoring of recognizer predictions against references.

The plan is the same for every scoring report:

1. :func:`score_reference` picks the scoring reference and the trimmed
   hypothesis of each prediction row (narrow projection, no shuffle).
2. :func:`scored_pairs` computes the ``raw`` form once per side, derives the
   whisper and indic forms from it, fans the row out to one row per mode and
   attaches all per-pair counters: word edit operations and character
   distance (Arrow UDFs, one Python round trip), token classes, exact match.
3. Reports are plain aggregations of integer counters, so Spark's partial
   (map-side) aggregation reduces every task to a handful of rows before the
   only shuffle.  Error rates are one division of pooled sums.

Counts are BIGINT; a rate is 0.0 when numerator and denominator are both 0 and
null when only the denominator is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bolspark.functions import align, text
from bolspark.operators.sizing import spread

PAIR_KEYS = ("run_name", "uid", "dataset", "split", "speaker_id")


def pooled_rate(num: Column, den: Column) -> Column:
    """num / den with the 0/0 -> 0.0 and x/0 -> null rule."""
    return (F.when(den == 0, F.when(num == 0, F.lit(0.0)))
            .otherwise(num.cast("double") / den.cast("double")))


def score_reference(predictions: DataFrame) -> DataFrame:
    """Add ``ref`` (reference, else raw reference, else '') and ``hyp``
    (prediction with outer white space removed, null -> '')."""
    ref = (F.when(~text.is_blank(F.col("reference")), F.col("reference"))
           .when(~text.is_blank(F.col("reference_raw")), F.col("reference_raw"))
           .otherwise(F.lit("")))
    hyp = F.coalesce(text.strip_ws(F.col("prediction")), F.lit(""))
    return predictions.withColumn("ref", ref).withColumn("hyp", hyp)


def normalised_pairs(pairs: DataFrame, modes: Sequence[str] = text.SCORING_MODES,
                     keep: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """One row per (pair, mode) with ``ref_text`` / ``hyp_text`` in that mode.

    ``pairs`` holds ``ref`` and ``hyp``.  The raw form is computed once per
    side and the mode forms are derived from it.
    """
    keep = [c for c in keep if c in pairs.columns]
    base = pairs.select(*keep, text.light_cleanup(F.col("ref")).alias("_ref_raw"),
                        text.light_cleanup(F.col("hyp")).alias("_hyp_raw"))
    per_mode = F.array(*[
        F.struct(F.lit(m).alias("mode"),
                 text.from_raw(F.col("_ref_raw"), m).alias("ref_text"),
                 text.from_raw(F.col("_hyp_raw"), m).alias("hyp_text"))
        for m in modes])
    return base.select(*keep, F.inline(per_mode))


def attach_counters(normed: DataFrame) -> DataFrame:
    """Per-pair counters on a (pair, mode) frame holding ref_text / hyp_text."""
    ref_tokens = text.clean_words(F.col("ref_text"))
    out = (normed
           .withColumn("_ops", align.word_edit_ops(F.col("ref_text"), F.col("hyp_text")))
           .withColumn("_long_chars", align.long_pair_char_distance(F.col("ref_text"), F.col("hyp_text")))
           .withColumn("_short_chars", align.short_pair_char_distance(F.col("ref_text"), F.col("hyp_text")))
           .withColumn("_ref_tokens", ref_tokens)
           .withColumn("ref_words", F.size("_ref_tokens").cast("long"))
           .withColumn("hyp_words", F.size(text.clean_words(F.col("hyp_text"))).cast("long"))
           .withColumn("cost", F.col("_ops.cost"))
           .withColumn("substitutions", F.col("_ops.substitutions")))
    n, m, cost, s = (F.col("ref_words"), F.col("hyp_words"), F.col("cost"), F.col("substitutions"))
    deletions = ((cost - s + n - m) / 2).cast("long")
    return (out
            .withColumn("deletions", deletions)
            .withColumn("insertions", ((cost - s - n + m) / 2).cast("long"))
            .withColumn("hits", n - s - deletions)
            .withColumn("distance", F.coalesce("_long_chars", "_short_chars"))
            .withColumn("ref_chars", F.char_length("ref_text").cast("long"))
            .withColumn("hyp_chars", F.char_length("hyp_text").cast("long"))
            .withColumn("english_words", text.count_matching(F.col("_ref_tokens"), text.ENGLISH_TOKEN).cast("long"))
            .withColumn("number_words", text.count_matching(F.col("_ref_tokens"), text.NUMBER_TOKEN).cast("long"))
            .withColumn("code_mixed", text.any_matching(F.col("_ref_tokens"), text.ENGLISH_TOKEN)
                        & text.has_devanagari(F.col("ref_text")))
            .withColumn("exact", F.col("ref_text") == F.col("hyp_text"))
            .drop("_ops", "_long_chars", "_short_chars", "_ref_tokens"))


def scored_pairs(predictions: DataFrame, modes: Sequence[str] = text.SCORING_MODES) -> DataFrame:
    """Prediction rows fanned out per mode with every per-pair counter."""
    if not predictions.isStreaming:
        predictions = spread(predictions)
    return attach_counters(normalised_pairs(score_reference(predictions), modes))


# --------------------------------------------------------------------------
# Per-row views
# --------------------------------------------------------------------------

def utterance_edit_ops(scored: DataFrame) -> DataFrame:
    return scored.select("run_name", "uid", "mode", "ref_words", "hyp_words", "cost",
                         "substitutions", "deletions", "insertions", "hits")


def char_distance(scored: DataFrame) -> DataFrame:
    return scored.select("run_name", "uid", "mode", "ref_chars", "hyp_chars", "distance")


# --------------------------------------------------------------------------
# Aggregates
# --------------------------------------------------------------------------

def _errors() -> Column:
    return F.col("substitutions") + F.col("deletions") + F.col("insertions")


def corpus_wer(scored: DataFrame) -> DataFrame:
    agg = scored.groupBy("run_name", "mode").agg(
        F.sum(_errors()).cast("long").alias("errors"),
        F.sum("ref_words").cast("long").alias("ref_words"))
    return agg.withColumn("wer", pooled_rate(F.col("errors"), F.col("ref_words")))


def corpus_cer(scored: DataFrame) -> DataFrame:
    agg = scored.groupBy("run_name", "mode").agg(
        F.sum("distance").cast("long").alias("distance"),
        F.sum("ref_chars").cast("long").alias("ref_chars"))
    return agg.withColumn("cer", pooled_rate(F.col("distance"), F.col("ref_chars")))


def exact_match(scored: DataFrame) -> DataFrame:
    agg = scored.groupBy("run_name", "mode").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("exact")).cast("long").alias("matches"))
    return agg.withColumn("exact_match", F.col("matches") / F.col("samples"))


def edit_ops_totals(scored: DataFrame) -> DataFrame:
    return scored.groupBy("run_name", "split", "dataset", "mode").agg(
        F.sum("substitutions").cast("long").alias("substitutions"),
        F.sum("deletions").cast("long").alias("deletions"),
        F.sum("insertions").cast("long").alias("insertions"),
        F.sum("hits").cast("long").alias("hits"),
        F.sum("ref_words").cast("long").alias("reference_words"))


def token_classes(scored: DataFrame) -> DataFrame:
    return scored.groupBy("run_name", "dataset", "mode").agg(
        F.sum("ref_words").cast("long").alias("reference_words"),
        F.sum("english_words").cast("long").alias("english_words"),
        F.sum("number_words").cast("long").alias("number_words"))


def code_mixed(scored: DataFrame) -> DataFrame:
    return scored.groupBy("run_name", "dataset", "mode").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("code_mixed")).cast("long").alias("code_mixed_samples"))


def speaker_wer(scored: DataFrame) -> DataFrame:
    agg = scored.groupBy("run_name", "mode", "speaker_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(_errors()).cast("long").alias("errors"),
        F.sum("ref_words").cast("long").alias("ref_words"))
    return agg.withColumn("wer", pooled_rate(F.col("errors"), F.col("ref_words")))


def number_tokens(normed: DataFrame) -> DataFrame:
    """Distinct number words of normalised references with their frequency.

    Words are exploded only after the number filter, so the shuffle carries
    number words alone and is combined map-side first.
    """
    nums = normed.select("mode", F.explode(F.filter(text.clean_words(F.col("ref_text")),
                                                    lambda t: F.regexp_like(t, F.lit(text.NUMBER_TOKEN))))
                         .alias("word"))
    return nums.groupBy("mode", "word").agg(F.count(F.lit(1)).alias("occurrences"))


METRIC_COLUMNS = ("wer", "cer", "exact_match", "substitutions", "deletions", "insertions", "hits",
                  "num_reference_words", "english_reference_words", "number_reference_words",
                  "code_mixed_samples")


def _metric_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("num_samples"),
        F.sum(_errors()).cast("long").alias("_errors"),
        F.sum("distance").cast("long").alias("_distance"),
        F.sum("ref_chars").cast("long").alias("_ref_chars"),
        F.count_if(F.col("exact")).cast("long").alias("_matches"),
        F.sum("substitutions").cast("long").alias("substitutions"),
        F.sum("deletions").cast("long").alias("deletions"),
        F.sum("insertions").cast("long").alias("insertions"),
        F.sum("hits").cast("long").alias("hits"),
        F.sum("ref_words").cast("long").alias("num_reference_words"),
        F.sum("english_words").cast("long").alias("english_reference_words"),
        F.sum("number_words").cast("long").alias("number_reference_words"),
        F.count_if(F.col("code_mixed")).cast("long").alias("code_mixed_samples"),
    ]


def _finish_metrics(agg: DataFrame, keys: Sequence[str]) -> DataFrame:
    return agg.select(
        *keys, "num_samples",
        pooled_rate(F.col("_errors"), F.col("num_reference_words")).alias("wer"),
        pooled_rate(F.col("_distance"), F.col("_ref_chars")).alias("cer"),
        (F.col("_matches") / F.col("num_samples")).alias("exact_match"),
        "substitutions", "deletions", "insertions", "hits", "num_reference_words",
        "english_reference_words", "number_reference_words", "code_mixed_samples")


def metrics_by(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The eleven run metrics (plus num_samples) per ``keys``."""
    return _finish_metrics(scored.groupBy(*keys).agg(*_metric_aggs()), keys)


def group_metrics(scored: DataFrame, keys: Sequence[str] = ("run_name", "split", "mode")) -> DataFrame:
    """Metrics per ``keys`` + dataset and per ``keys`` alone (dataset 'overall').

    One GROUPING SETS aggregation: each scored row is read once, not once per
    grouping.  A real dataset literally named 'overall' is superseded by the
    overall entry.
    """
    keys = list(keys)
    agg = scored.groupingSets([keys + ["dataset"], keys], *keys, "dataset").agg(
        *_metric_aggs(), F.grouping("dataset").alias("_all"))
    agg = (agg.where(~((F.col("_all") == 0) & (F.col("dataset") == "overall")))
           .withColumn("dataset", F.when(F.col("_all") == 1, F.lit("overall")).otherwise(F.col("dataset"))))
    return _finish_metrics(agg, keys + ["dataset"])


# --------------------------------------------------------------------------
# Run-level bookkeeping that needs no normalisation
# --------------------------------------------------------------------------

def _rtf_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("num_samples"),
        F.coalesce(F.sum("duration_seconds"), F.lit(0.0)).alias("total_audio_seconds"),
        F.coalesce(F.sum("decode_seconds"), F.lit(0.0)).alias("total_decode_seconds"),
    ]


def _rtf(audio: Column, decode: Column) -> Column:
    return F.when(audio == 0, F.lit(None).cast("double")).otherwise(decode / audio)


def run_totals(predictions: DataFrame) -> DataFrame:
    """Samples, audio seconds, decode seconds and real-time factor per run/split."""
    agg = predictions.groupBy("run_name", "split").agg(*_rtf_aggs())
    return agg.withColumn("rtf", _rtf(F.col("total_audio_seconds"), F.col("total_decode_seconds")))


def dataset_rtf(predictions: DataFrame) -> DataFrame:
    """Per-dataset RTF beside the run-level RTF and sample count.

    One grouping-sets pass computes both levels; the run level is joined back
    on (run_name, split), a join of two aggregates with one row per group.
    """
    agg = predictions.groupingSets([["run_name", "split", "dataset"], ["run_name", "split"]],
                                   "run_name", "split", "dataset").agg(
        *_rtf_aggs(), F.grouping("dataset").alias("_all"))
    agg = agg.withColumn("rtf", _rtf(F.col("total_audio_seconds"), F.col("total_decode_seconds")))
    per_ds = agg.where(F.col("_all") == 0).select(
        "run_name", "split", "dataset", F.col("num_samples").alias("samples"),
        F.col("total_audio_seconds").alias("audio_seconds"),
        F.col("total_decode_seconds").alias("decode_seconds"), "rtf")
    per_run = agg.where(F.col("_all") == 1).select(
        "run_name", "split", F.col("rtf").alias("run_rtf"), F.col("num_samples").alias("run_samples"))
    return per_ds.join(per_run, ["run_name", "split"], "left")


def row_hash(df: DataFrame) -> Column:
    """Hash of all columns; the null flags tell ('a', null) from (null, 'a')."""
    return F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])


def pair_audit(predictions: DataFrame, base_run: str = "base_zero_shot") -> DataFrame:
    """Per run: rows, distinct / repeated uids, exact repeats, and uid coverage
    against the base run.

    Missing uids are those of the base run in a split that this run has too;
    extra uids are in no split of the base run.  Rows are compared by a hash
    of all columns, so texts are not shuffled.
    """
    rows = predictions.select("run_name", "split", "uid", row_hash(predictions).alias("row"))
    uids = rows.groupBy("run_name", "uid").agg(F.count("*").alias("n"), F.count_distinct("row").alias("different"))
    base = uids.where(F.col("run_name") == base_run).select("uid", F.lit(True).alias("in_base"))
    counts = uids.join(base, "uid", "left").groupBy("run_name").agg(
        F.sum("n").alias("rows"), F.count("*").alias("distinct_uids"), F.count_if(F.col("n") > 1).alias("repeated_uids"),
        F.sum(F.col("n") - F.col("different")).alias("exact_repeats"),
        F.count_if(F.col("in_base").isNull()).alias("extra_vs_base"))
    present = rows.select("run_name", "split", "uid").distinct()
    expected = present.select("run_name", "split").distinct().join(
        present.where(F.col("run_name") == base_run).select("split", "uid"), "split")
    missing = expected.join(present, ["run_name", "split", "uid"], "left_anti").groupBy("run_name").agg(
        F.count("*").alias("missing"))
    return counts.join(missing, "run_name", "left").select(
        "run_name", "rows", "distinct_uids", "repeated_uids", "exact_repeats",
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing_vs_base"), "extra_vs_base")


def prediction_dedupe(predictions: DataFrame) -> DataFrame:
    """Distinct full prediction rows (nulls equal) with their copy count."""
    return predictions.groupBy(*predictions.columns).agg(F.count(F.lit(1)).alias("copies"))


def error_categories(predictions: DataFrame, run_name: str = "base_zero_shot") -> DataFrame:
    """References of one run holding English words, number words and
    proper-noun candidates (raw text, split on white space)."""
    refs = (predictions.where(F.col("run_name") == run_name)
            .select("run_name", "uid", "reference").distinct()
            .select(text.words(F.coalesce(F.col("reference"), F.lit(""))).alias("t")))
    agg = refs.agg(
        F.count_if(text.any_matching(F.col("t"), text.ENGLISH_TOKEN)).cast("long").alias("english_terms"),
        F.count_if(text.any_matching(F.col("t"), text.NUMBER_TOKEN)).cast("long").alias("numbers"),
        F.count_if(text.any_matching(F.col("t"), text.PROPER_NOUN_TOKEN)).cast("long").alias("proper_noun_candidates"))
    return (agg.unpivot([], ["english_terms", "numbers", "proper_noun_candidates"], "category", "samples")
            .where(F.col("samples") > 0))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports that need no normalisation.
# --------------------------------------------------------------------------

_PRED_COLS = ("uid, dataset, split, speaker_id, reference, reference_raw, prediction, duration_seconds, "
              "decode_seconds, run_name, checkpoint")

RUN_TOTALS_SQL = """
SELECT run_name, split, count(*) AS num_samples, coalesce(sum(duration_seconds), 0.0) AS total_audio_seconds,
       coalesce(sum(decode_seconds), 0.0) AS total_decode_seconds,
       CASE WHEN coalesce(sum(duration_seconds), 0.0) = 0 THEN NULL
            ELSE coalesce(sum(decode_seconds), 0.0) / coalesce(sum(duration_seconds), 0.0) END AS rtf
FROM predictions GROUP BY run_name, split
"""

DATASET_RTF_SQL = f"""
WITH d AS (SELECT run_name, split, dataset, count(*) AS samples, coalesce(sum(duration_seconds), 0.0) AS audio_seconds,
                  coalesce(sum(decode_seconds), 0.0) AS decode_seconds FROM predictions GROUP BY ALL),
r AS ({RUN_TOTALS_SQL})
SELECT d.run_name, d.split, d.dataset, d.samples, d.audio_seconds, d.decode_seconds,
       CASE WHEN d.audio_seconds = 0 THEN NULL ELSE d.decode_seconds / d.audio_seconds END AS rtf,
       r.rtf AS run_rtf, r.num_samples AS run_samples
FROM d LEFT JOIN r ON d.run_name = r.run_name AND d.split = r.split
"""

PAIR_AUDIT_SQL = f"""
WITH per_uid AS (SELECT run_name, split, uid, count(*) AS n FROM predictions GROUP BY ALL),
counts AS (SELECT run_name, sum(n)::BIGINT AS rows, count(*) FILTER (WHERE n > 1) AS repeated_uids
           FROM (SELECT run_name, uid, count(*) AS n FROM predictions GROUP BY ALL) GROUP BY run_name),
dist AS (SELECT run_name, count(DISTINCT uid) AS distinct_uids FROM predictions GROUP BY run_name),
ex AS (SELECT run_name, sum(c - 1)::BIGINT AS exact_repeats
       FROM (SELECT run_name, count(*) AS c FROM predictions GROUP BY {_PRED_COLS}) GROUP BY run_name),
base AS (SELECT DISTINCT split, uid FROM per_uid WHERE run_name = 'base_zero_shot'),
mine AS (SELECT DISTINCT run_name, split, uid FROM per_uid),
rs AS (SELECT DISTINCT run_name, split FROM per_uid),
missing AS (SELECT rs.run_name, count(*) AS n FROM rs JOIN base ON rs.split = base.split
            WHERE NOT EXISTS (SELECT 1 FROM mine WHERE mine.run_name = rs.run_name AND mine.split = base.split
                              AND mine.uid = base.uid) GROUP BY rs.run_name),
extra AS (SELECT run_name, count(DISTINCT uid) AS n FROM mine
          WHERE NOT EXISTS (SELECT 1 FROM base WHERE base.uid = mine.uid) GROUP BY run_name)
SELECT counts.run_name, counts.rows, dist.distinct_uids, counts.repeated_uids,
       coalesce(ex.exact_repeats, 0) AS exact_repeats, coalesce(missing.n, 0) AS missing_vs_base,
       coalesce(extra.n, 0) AS extra_vs_base
FROM counts JOIN dist USING (run_name) LEFT JOIN ex USING (run_name) LEFT JOIN missing USING (run_name)
LEFT JOIN extra USING (run_name)
"""

PREDICTION_DEDUPE_SQL = f"""
SELECT run_name, uid, prediction, count(*) AS copies FROM predictions GROUP BY {_PRED_COLS}
"""

_REF_SQL = ("CASE WHEN " + text.NOT_BLANK_SQL.replace("{x}", "reference") + " THEN reference WHEN "
            + text.NOT_BLANK_SQL.replace("{x}", "reference_raw") + " THEN reference_raw ELSE '' END")

SCORE_REFERENCE_SQL = ("SELECT run_name, uid, " + _REF_SQL + " AS ref, coalesce("
                       + text.STRIP_WS_SQL.replace("{x}", "prediction") + ", '') AS hyp FROM predictions")

_TOKENS_SQL = ("list_filter(regexp_split_to_array(coalesce(reference, ''), '[" + text.WS_CHARS
               + "]+'), lambda t: t <> '')")

ERROR_CATEGORIES_SQL = f"""
WITH r AS (SELECT DISTINCT run_name, uid, reference FROM predictions WHERE run_name = 'base_zero_shot'),
t AS (SELECT {_TOKENS_SQL} AS t FROM r),
c AS (SELECT count(*) FILTER (WHERE len(list_filter(t, lambda w: regexp_full_match(w, '[A-Za-z][A-Za-z''\\-]*'))) > 0)
                 AS english_terms,
             count(*) FILTER (WHERE len(list_filter(t, lambda w: regexp_full_match(w, '\\p{{Nd}}+(?:[.,:/\\-]\\p{{Nd}}+)*'))) > 0)
                 AS numbers,
             count(*) FILTER (WHERE len(list_filter(t, lambda w: regexp_full_match(w, '[A-Z][A-Za-z''\\-]*'))) > 0)
                 AS proper_noun_candidates
      FROM t)
SELECT * FROM (UNPIVOT c ON english_terms, numbers, proper_noun_candidates INTO NAME category VALUE samples)
WHERE samples > 0
"""
