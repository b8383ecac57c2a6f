"""Post-correction of predictions: guard, identity correction, prompts and
before/after scoring.

A corrector (a text service) proposes a new prediction.  The guard keeps the
original when the response is empty or changed too much (edit ratio above the
maximum), which protects against chatter and hallucinated rewrites.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bolspark.functions import align, text
from bolspark.operators import scoring
from bolspark.operators.sizing import spread

MAX_EDIT_RATIO = 0.55

# Request text sent to the corrector; ``{text}`` is replaced by the prediction.
PROMPT_TEMPLATE = """The line below was written down by a speech recognizer from Hindi speech with some English words.
Return the same line with misheard or misspelt words put right, and nothing else. When in doubt, leave a word alone.

{text}
"""


def clean_response(corrected: Column) -> Column:
    """Outer white space removed, then outer '"' characters; null -> ''."""
    return F.regexp_replace(text.strip_ws(F.coalesce(corrected, F.lit(""))), r'^"+|"+$', "")


def edit_ratios(corrections: DataFrame) -> DataFrame:
    a = F.coalesce(F.col("original"), F.lit(""))
    return corrections.select("run_name", "uid", align.edit_ratio(a, clean_response(F.col("corrected"))).alias("edit_ratio"))


def guard(original: Column, corrected: Column, max_ratio: float = MAX_EDIT_RATIO) -> Column:
    """Struct(final, decision) for one corrector response."""
    orig = F.coalesce(original, F.lit(""))
    cleaned = clean_response(corrected)
    ratio = align.edit_ratio(orig, cleaned)
    decision = (F.when(cleaned == "", F.lit("empty"))
                .when(ratio > F.lit(max_ratio), F.lit("rejected"))
                .otherwise(F.lit("accepted")))
    final = F.when(decision == "accepted", cleaned).otherwise(orig)
    return F.struct(final.alias("final"), decision.alias("decision"))


def correction_guard(corrections: DataFrame, max_ratio: float = MAX_EDIT_RATIO) -> DataFrame:
    g = corrections.select("run_name", "uid", guard(F.col("original"), F.col("corrected"), max_ratio).alias("g"))
    return g.select("run_name", "uid", "g.final", "g.decision")


def identity_correction(predictions: DataFrame, run_name: str) -> DataFrame:
    """Provider 'none': predictions pass unchanged under ``<run>_llm``."""
    rows = predictions.where(F.col("run_name") == run_name)
    return rows.withColumn("prediction_before_llm", F.col("prediction")) \
        .withColumn("prediction", F.coalesce(F.col("prediction"), F.lit(""))) \
        .withColumn("run_name", F.concat(F.col("run_name"), F.lit("_llm")))


def render_prompt(prediction: Column, template: str = PROMPT_TEMPLATE) -> Column:
    """Template with the prediction substituted once for ``{text}``."""
    head, sep, tail = template.partition("{text}")
    if not sep:
        raise ValueError("template has no {text} placeholder")
    return F.concat(F.lit(head), F.coalesce(prediction, F.lit("")), F.lit(tail))


def paired_corrections(predictions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections joined to their prediction rows on (run_name, uid).

    When a uid has several prediction rows, only those count whose prediction
    equals the corrector's original (null equal to null); a single one counts
    in any case.
    """
    preds = predictions.select("run_name", "uid", "dataset", "split", "speaker_id", "reference",
                               "reference_raw", "prediction", "duration_seconds", "decode_seconds",
                               "checkpoint")
    corr = corrections.withColumn("_cid", F.monotonically_increasing_id())
    j = corr.join(preds, ["run_name", "uid"], "inner")
    eq = F.col("prediction").eqNullSafe(F.col("original"))
    w = Window.partitionBy("_cid")
    return j.withColumn("_eq", eq).withColumn("_n", F.count("*").over(w)) \
        .where(F.col("_eq") | (F.col("_n") == 1)).drop("_eq", "_n", "_cid")


def corrected_predictions(paired: DataFrame, max_ratio: float = MAX_EDIT_RATIO) -> DataFrame:
    """Prediction rows with the guarded correction applied."""
    g = guard(F.col("original"), F.col("corrected"), max_ratio)
    return (paired.withColumn("_g", g)
            .withColumn("prediction_before_llm", F.col("original"))
            .withColumn("prediction", F.col("_g.final"))
            .withColumn("run_name", F.concat(F.col("run_name"), F.lit("_llm")))
            .drop("_g", "original", "corrected"))


def before_after_scores(corrected: DataFrame) -> DataFrame:
    """All run metrics per (run, mode, subset, stage) with the change of both rates.

    Both stages are scored in one plan: each row is duplicated into a
    ``before`` and an ``after`` pair and the stage is a grouping key.  Subsets
    are all pairs, those with a code-mixed reference, and those with a number
    word in it; a pair may be in several.
    """
    stages = F.array(
        F.struct(F.lit("before").alias("stage"), F.coalesce(F.col("prediction_before_llm"), F.lit("")).alias("p")),
        F.struct(F.lit("after").alias("stage"), F.coalesce(F.col("prediction"), F.lit("")).alias("p")))
    rows = spread(corrected).select("run_name", "reference", "reference_raw", F.inline(stages)).withColumnRenamed(
        "p", "prediction")
    normed = scoring.normalised_pairs(scoring.score_reference(rows), keep=("run_name", "stage"))
    subsets = F.array_compact(F.array(F.lit("all"), F.when(F.col("code_mixed"), "code_mixed"),
                                      F.when(F.col("number_words") > 0, "numbers")))
    scored = scoring.attach_counters(normed).withColumn("subset", F.explode(subsets))
    keys = ["run_name", "mode", "subset"]
    metrics = scoring.metrics_by(scored, [*keys, "stage"])

    def change(rate: str) -> Column:
        at = {s: F.max(F.when(F.col("stage") == s, F.col(rate))).over(Window.partitionBy(*keys)) for s in ("before", "after")}
        return (at["after"] - at["before"]).alias(f"delta_{rate}")

    return metrics.select(*keys, "stage", "num_samples", *scoring.METRIC_COLUMNS, change("wer"), change("cer"))


@F.pandas_udf(T.StructType([T.StructField(c, T.ArrayType(T.StringType())) for c in ("removed", "added")]))
def _word_changes(before: pd.Series, after: pd.Series) -> pd.DataFrame:
    changes = []
    for old, new in zip(before, after):
        old, new = Counter(old), Counter(new)
        changes.append((sorted((old - new).elements()), sorted((new - old).elements())))
    return pd.DataFrame(changes, columns=["removed", "added"], dtype=object)


def correction_review(corrected: DataFrame) -> DataFrame:
    """Corrections that changed words or their order, with the words removed and added, for a manual check.

    ``corrected`` comes from :func:`corrected_predictions`.  Words are those of
    the indic normal form; a word counts as often as it occurs.  Errors are
    counted against the scoring reference before and after the correction.
    """
    rows = scoring.score_reference(corrected.withColumns({
        "before": F.coalesce("prediction_before_llm", F.lit("")), "after": F.coalesce("prediction", F.lit(""))}))
    normed = rows.withColumns({f"_{c}": text.from_raw(text.light_cleanup(F.col(c)), "indic") for c in ("ref", "before", "after")})
    changed = normed.withColumns({"_old": text.words(F.col("_before")), "_new": text.words(F.col("_after"))}).where("_old != _new")
    return changed.withColumn("_words", _word_changes("_old", "_new")).select(
        "run_name", "uid", "dataset", F.col("ref").alias("reference"), "before", "after",
        align.word_edit_ops(F.col("_ref"), F.col("_before"))["cost"].alias("errors_before"),
        align.word_edit_ops(F.col("_ref"), F.col("_after"))["cost"].alias("errors_after"),
        F.col("_words.removed").alias("removed_words"), F.col("_words.added").alias("added_words"))


def correct_with(predictions: DataFrame, corrector_factory: Callable[[], Callable[[str], str]],
                 max_ratio: float = MAX_EDIT_RATIO) -> DataFrame:
    """Run a pluggable corrector over distinct prediction texts and guard it.

    ``corrector_factory`` is called once per task and returns text -> text.
    Texts are de-duplicated first so each distinct prediction is sent once;
    the responses are joined back on the text.
    """
    texts = predictions.select(F.coalesce(F.col("prediction"), F.lit("")).alias("original")).distinct()

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = corrector_factory()
        for pdf in batches:
            yield pd.DataFrame({"original": pdf["original"],
                                "corrected": [fn(t) for t in pdf["original"]]})

    responses = texts.mapInPandas(call, "original STRING, corrected STRING")
    keyed = predictions.withColumn("original", F.coalesce(F.col("prediction"), F.lit("")))
    joined = keyed.join(responses, "original", "left")
    g = guard(F.col("original"), F.col("corrected"), max_ratio)
    return (joined.withColumn("_g", g).withColumn("prediction_before_llm", F.col("prediction"))
            .withColumn("prediction", F.col("_g.final")).withColumn("decision", F.col("_g.decision"))
            .withColumn("run_name", F.concat(F.col("run_name"), F.lit("_llm")))
            .drop("_g", "original", "corrected"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports without similarity scoring.
# --------------------------------------------------------------------------

CORRECT_IDENTITY_SQL = """
SELECT uid, dataset, reference, prediction AS prediction_before_llm, coalesce(prediction, '') AS prediction,
       run_name || '_llm' AS run_name
FROM predictions WHERE run_name = 'lora_r16_e3'
"""

_HEAD, _, _TAIL = PROMPT_TEMPLATE.partition("{text}")

PROMPT_RENDER_SQL = ("SELECT uid, " + "'" + _HEAD.replace("'", "''") + "' || coalesce(prediction, '') || '"
                     + _TAIL.replace("'", "''") + "' AS prompt FROM predictions WHERE run_name = 'lora_r16_e3'")
