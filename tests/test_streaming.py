from pyspark.sql import functions as F

from bolspark.operators import scoring
from bolspark.session import job_dir, read_table
from bolspark.streaming import ingest, score


def _copy(spark, df, folder, name):
    df.write.parquet(f"{folder}/{name}")


def test_score_stream_equals_batch_and_restarts(spark, small):
    preds = read_table(spark, small, "predictions")
    work = job_dir(spark, "stream-test")
    src = f"{work}/in"
    a, b = preds.randomSplit([0.5, 0.5], seed=7)
    _copy(spark, a, src, "part-a")
    q = score.start_scoring(spark, src, preds.schema, f"{work}/out", f"{work}/ck")
    q.awaitTermination()
    _copy(spark, b, src, "part-b")
    q = score.start_scoring(spark, src, preds.schema, f"{work}/out", f"{work}/ck")  # restart
    q.awaitTermination()
    got = {(r.run_name, r.mode): (r.samples, r.errors, r.ref_words, r.distance, r.ref_chars)
           for r in score.read_current(spark, f"{work}/out").collect()}
    scored = scoring.scored_pairs(preds)
    wer = {(r.run_name, r.mode): (r.errors, r.ref_words) for r in scoring.corpus_wer(scored).collect()}
    cer = {(r.run_name, r.mode): (r.distance, r.ref_chars) for r in scoring.corpus_cer(scored).collect()}
    n = {(r.run_name,): r.c for r in preds.groupBy("run_name").agg(F.count("*").alias("c")).collect()}
    assert set(got) == set(wer)
    for k, v in got.items():
        assert v == (n[(k[0],)], *wer[k], *cer[k])


def test_ingest_stream_equals_batch(spark, odd):
    lines = read_table(spark, odd, "utterance_manifest")
    work = job_dir(spark, "ingest-test")
    lines.write.parquet(f"{work}/in/a")
    q = ingest.start_ingest(spark, f"{work}/in", lines.schema, f"{work}/out", f"{work}/ck")
    q.awaitTermination()
    lines.limit(50).write.parquet(f"{work}/in/b")  # repeated lines arrive again
    q = ingest.start_ingest(spark, f"{work}/in", lines.schema, f"{work}/out", f"{work}/ck")
    q.awaitTermination()
    got = sorted(map(tuple, ingest.read_ingested(spark, f"{work}/out").collect()), key=repr)
    want = sorted(map(tuple, ingest.ingest_batch(lines).collect()), key=repr)
    assert got == want
