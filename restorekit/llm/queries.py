"""One job per operator over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restorekit.llm.bpe import check_round_trip
from restorekit.llm.chat import format_conversations, summarize_formatted
from restorekit.llm.decontamination import find_contamination
from restorekit.llm.languages import fit_languages, identify_languages
from restorekit.llm.near_duplicates import near_duplicates
from restorekit.llm.neighbours import nearest_neighbours
from restorekit.llm.quality import score_quality
from restorekit.llm.secrets import find_secrets
from restorekit.llm.sharding import assign_shards
from restorekit.llm.token_files import read_token_files, write_token_files
from restorekit.llm.toxicity import fit_toxicity, score_toxicity
from restorekit.session import work_dir
from restorekit.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """A fixed number from 0 to ``parts`` - 1 for each doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 40 of nearly equal bytes, and its slot there."""
    return assign_shards(read_table(spark, folder, "documents"), n_shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return check_round_trip(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside one of three folds."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(_fold(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(documents, fit_toxicity(documents, labels))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items, and of which."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its formatted text, ids and loss mask."""
    path = tokenizer_file("byte_bpe_50k.json")
    return summarize_formatted(format_conversations(conversations, path), path)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, and the spans."""
    found = find_secrets(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a new folder under the shared one, and read each back."""
    target = work_dir(spark, "token-ids")
    files = write_token_files(read_table(spark, folder, "documents"), target, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(files, target)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside one of five folds."""
    labels = read_table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors for every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the rows outside one of four folds."""
    documents = read_table(spark, folder, "documents")
    found = identify_languages(documents, fit_languages(documents.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")
