"""Batch transcription with a pluggable recognizer.

The recognizer is built once per task by ``recognizer_factory`` (loading a
model is expensive) and called per utterance on its decoded samples; the
wall time of each call is recorded as ``decode_seconds``.  Output rows follow
the prediction table's columns, so they feed the scoring jobs directly.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from bolspark.sources.predictions_io import PREDICTION_SCHEMA

Recognizer = Callable[[np.ndarray, int], str]


def transcribe(utterances: DataFrame, recognizer_factory: Callable[[], Recognizer], run_name: str,
               checkpoint: str | None = None) -> DataFrame:
    """One timed prediction per utterance.

    ``utterances`` holds uid, dataset, split, speaker_id, transcript_indic,
    transcript_raw, samples ARRAY<FLOAT>, sampling_rate INT.
    """
    cols = ["uid", "dataset", "split", "speaker_id", "transcript_indic", "transcript_raw", "samples",
            "sampling_rate"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        recognize = recognizer_factory()
        for pdf in batches:
            preds, decode, dur = [], [], []
            for samples, rate in zip(pdf["samples"], pdf["sampling_rate"]):
                x = np.asarray(samples if samples is not None else [], dtype=np.float32)
                r = int(rate) if rate and rate > 0 else 16000
                t0 = time.perf_counter()
                preds.append(recognize(x, r))
                decode.append(time.perf_counter() - t0)
                dur.append(len(x) / float(r))
            yield pd.DataFrame({
                "uid": pdf["uid"], "dataset": pdf["dataset"], "split": pdf["split"],
                "speaker_id": pdf["speaker_id"], "reference": pdf["transcript_indic"],
                "reference_raw": pdf["transcript_raw"], "prediction": preds,
                "duration_seconds": dur, "decode_seconds": decode,
                "run_name": run_name, "checkpoint": checkpoint})

    return utterances.select(*cols).mapInPandas(run, PREDICTION_SCHEMA)
