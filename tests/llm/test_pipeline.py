"""The corpus pipeline on made-up documents, each planted for one stage."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)

    def words(n):
        return ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n)]

    copied, passage, item = words(100), words(60), words(20)
    texts = {i: words(100) for i in range(1, 21)} | {
        30: copied, 31: copied, 32: [*copied[:-1], "other"],
        40: words(50) + passage + words(50), 41: words(50) + passage + words(50),
        50: words(50) + item + words(50)}
    rows = [(i, " ".join(t), "aa", "s", 0) for i, t in texts.items()] + [(60, None, "aa", "s", 0), (61, "12 !?", None, "s", 0)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", " ".join(item)), ("q2", None)], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))

    def decoded(doc):
        """Words of the decoded symbols, whose last one in each word is marked."""
        return got[doc].decoded.replace(" ", "").replace("</w>", " ").split()

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(got) == [*range(1, 21), 30, 40, 41]
    for i in range(1, 21):
        assert decoded(i) == texts[i] and got[i].n_tokens == len(got[i].ids)
    for i in (40, 41):
        assert decoded(i) == texts[i][:50] + texts[i][110:]


def test_short_benchmark_items_drop_no_document(spark, tmp_path):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "yes it is", "aa", "s", 9), (2, f"so {item} yes", "aa", "s", 9)], DOCS)
    spark.createDataFrame([("q1", "Yes"), ("q2", item)], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    assert [r.doc_id for r in corpus_pipeline.drop_benchmark_texts(spark, docs, str(tmp_path)).collect()] == [1]


def test_corpus_without_languages_and_with_other_columns(spark, tmp_path):
    extra = ["row_key", "lang_pred", "lang_score", "n_words", "n_removed", "_starts", "component_id"]
    rows = [(i, f"text number {i} é", None, "s", 0, *extra) for i in range(3)] + [(9, "12 !?", None, "s", 0, *extra)]
    schema = DOCS + "".join(f", {c} string" for c in extra)
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for labels in (None, "aa"):
        docs = spark.createDataFrame([(*r[:2], labels, *r[3:]) for r in rows], schema)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path))
        got = docs.collect()
        assert sorted(r.doc_id for r in got) == [0, 1, 2]
        assert all([r[c] for c in extra] == extra and r.lang == labels for r in got)
