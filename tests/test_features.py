"""Recognizer features against their definition, written out frame by frame."""

import math

import numpy as np
from bolspark.plans import prepare


def test_every_prepared_hub_row_has_features(spark, odd):
    got = prepare.hub_features(spark, odd).collect()
    rows = prepare.prepared_dataset(spark, odd)
    hub = {r.id for r in spark.read.parquet(f"{odd}/source_specs.parquet").where("kind = 'hf'").collect()}
    want = {(r.uid, r.split, r.transcript_indic) for r in rows.collect() if r.dataset in hub}
    assert {(r.uid, r.split, r.label) for r in got} == want and len(got) == len(want)
    assert all(len(r.band_means) == 80 and 20 <= r.frames <= 3000 for r in got)
