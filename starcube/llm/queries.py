"""The operators with production settings on whole tables.

Each function reads the Parquet tables of a folder and returns one result row
per input row, with digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm import bpe, language
from starcube.llm.chat import format_conversations, read_conversations
from starcube.llm.collocations import mine_phrases
from starcube.llm.contamination import find_benchmark_items
from starcube.llm.lines import remove_repeated_lines
from starcube.llm.prefix_trie import build_trie, end_digests
from starcube.llm.pseudonyms import pseudonymise
from starcube.llm.repeats import remove_repeats
from starcube.llm.secrets import find_secrets, learn_detector
from starcube.llm.similar_documents import similar_documents
from starcube.llm.token_counts import count_edited
from starcube.llm.vectors import link_vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_bpe(folder: str | None = None) -> str:
    """Path of the byte-level BPE file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    found = language.identify(documents.select("doc_id", "text"), language.learn(documents.filter(part != 1)))
    return found.select("doc_id", F.coalesce(part == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of conversations and their loss texts, read back from training text."""
    windows = format_conversations(conversations)
    sizes = windows.groupBy("conv_id").agg(F.sum(F.length("text")).cast("long").alias("formatted_chars"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss", "")
    return read_conversations(windows).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256")).alias("t").join(
        sizes.alias("s"), F.expr("t.conv_id <=> s.conv_id")).select("t.*", "formatted_chars")


def pseudonymised_documents(spark: SparkSession, folder: str, key: str = "starcube") -> DataFrame:
    """Every document with keyed pseudonyms in place of personal data."""
    return pseudonymise(table(spark, folder, "documents").select("doc_id", "text"), key)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other values."""
    return find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of embeddings within each label."""
    return link_vectors(table(spark, folder, "embeddings"), 0.93)


def edited_token_counts(documents: DataFrame, compiled: str) -> DataFrame:
    """Token counts of every document before and after its ``edits``."""
    n_edits = F.size(F.coalesce("edits", F.array())).cast("long")
    return count_edited(documents.select("doc_id", "text", "edits", n_edits.alias("n_edits")), compiled).select(
        "doc_id", "n_tokens_before", "n_tokens", "n_edits", "n_reencoded")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and decoded text."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    compiled = bpe.compile_tokenizer(documents, byte_bpe())
    return bpe.decode(bpe.encode(documents, compiled).drop("text"), compiled).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without long strings seen earlier."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", (F.octet_length("kept") + _removed_bytes()).cast("long").alias("n_bytes"),
        _removed_bytes().alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def _removed_bytes():
    return F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that repeat an earlier one."""
    return remove_repeated_lines(table(spark, folder, "documents")).select("doc_id", "n_removed_lines", "text")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(table(spark, folder, "documents"), words=3, percent=90)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return mine_phrases(table(spark, folder, "documents"))


def shared_openings(conversations: DataFrame) -> DataFrame:
    """All nodes of the conversations' prefix trie, with a digest of the ids that end there."""
    trie = build_trie(conversations)
    return trie.nodes.join(end_digests(trie), ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all spans as text."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(documents, learn_detector(documents))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"),
        listed("secrets").alias("spans"))
