"""From raw documents to token ids for training, in five stages.

``run`` applies the stages in order to the ``documents`` table.  Each takes
the documents that its predecessor kept, written as Parquet, so a stage can be
run again by itself.  All but the last return the columns of ``documents``.
Every stage also takes empty tables, null or empty texts, repeated rows and
further columns, which it passes on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bolspark.llm.bpe import encode_texts
from bolspark.llm.decontamination import find_benchmark_passages
from bolspark.llm.language_id import UNDETERMINED, identify_languages, train_language_network
from bolspark.llm.repeated_passages import remove_repeated_passages
from bolspark.llm.shingle_join import near_duplicates
from bolspark.session import read_table, ship_package, written


#: Name for a column of a stage's own, beside those of the documents.
NEW = "__corpus_pipeline__"


def set_apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all other columns renamed, so that none is taken for one that an operator adds."""
    return docs.withColumnsRenamed({c: f"{NEW}{c}" for c in docs.columns if c not in used})


def put_back(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names."""
    return result.select(*(F.col(c if c in result.columns and f"{NEW}{c}" not in result.columns else f"{NEW}{c}").alias(c)
                           for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a recognisable language (null, or no letters); fill in missing ``lang`` values.

    Without a single labelled document no language can be learned; every text
    with a letter then stays, and ``lang`` stays null.
    """
    ship_package(spark)
    network = train_language_network(docs.select("doc_id", "text", "lang"))
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(set_apart(docs, "text", "lang"), network).where(F.col("lang_pred") != UNDETERMINED)
    return put_back(found.withColumn("lang", F.coalesce("lang", "lang_pred")), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates (80 % of five-word shingles)."""
    ship_package(spark)
    groups = written(near_duplicates(docs, width=5, percent=80), "near-duplicates")
    kept = docs.join(groups.where("component_id != doc_id").select("doc_id").distinct(), "doc_id", "left_anti")
    if groups.groupBy("doc_id").count().where("count > 1").limit(1).count():
        kept = kept.dropDuplicates(["doc_id", "text"])
    return kept.select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of 50 words and more that occur more than once; a text may end up empty."""
    ship_package(spark)
    cut = put_back(remove_repeated_passages(set_apart(docs, "doc_id", "text"), width=50), docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold ten or more consecutive words of a ``benchmark`` item.

    Shorter items drop nothing: their words also stand in texts that have nothing to do with them.
    """
    keyed = docs.withColumn(NEW, F.xxhash64("doc_id", "text"))
    found = find_benchmark_passages(keyed.select(F.col(NEW).alias("row_key"), "text"), read_table(spark, tables, "benchmark"),
                                    width=10, short_items=False)
    marked = written(found.select(F.col("row_key").alias(NEW)), "benchmark-documents")
    return keyed.join(marked, NEW, "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document and the text they decode to: ``doc_id, lang, source, n_tokens, ids, decoded``."""
    ship_package(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(docs.select("doc_id", "text", "lang", "source"), vocabulary).select(
        "doc_id", "lang", "source", "n_tokens", "ids", "decoded")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_texts),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table; what each keeps is written to the shared folder."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
