"""From raw documents to token ids: the stages of a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, works on all that the one before
kept, and returns the columns of ``documents``; the last one adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm import bpe, language
from starcube.llm.components import stored
from starcube.llm.contamination import find_benchmark_items
from starcube.llm.lines import remove_repeated_lines
from starcube.llm.queries import byte_bpe, table
from starcube.llm.similar_documents import similar_documents

# Below this probability a text resembles none of the learned languages.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter or in none of the labelled languages."""
    found = language.identify(docs, language.learn(docs))
    return found.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines seen before, and documents that consist of such lines only."""
    cleaned = remove_repeated_lines(docs).filter("n_removed_lines = 0 OR trim(text) != ''")
    return cleaned.withColumn("n_chars", F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(
        F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    copies = similar_documents(docs, words=5, percent=80).filter("component_id != doc_id").select("doc_id")
    return docs.join(stored(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_benchmark_items(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def add_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts for training."""
    return bpe.encode(docs, bpe.compile_tokenizer(docs, byte_bpe()))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near copies", keep_one_of_similar),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", add_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
