"""Turn a table of documents into clean, deduplicated training tokens.

Each stage reads what the one before it kept. ``run`` writes every stage's
result as Parquet into a new folder under the shared checkpoint folder, so a
lost executor never costs more than one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restorekit.llm import near_duplicates
from restorekit.llm.bpe import check_round_trip
from restorekit.llm.decontamination import drop_contaminated
from restorekit.llm.queries import tokenizer_file
from restorekit.llm.secrets import redact_secrets
from restorekit.llm.toxicity import drop_toxic, fit_toxicity
from restorekit.session import work_dir
from restorekit.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the labelled ones among them show to be toxic."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return drop_toxic(docs, fit_toxicity(docs, labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates, that with the smallest doc_id."""
    return near_duplicates.keep_one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out secrets and count the characters anew."""
    clean = redact_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of what they decode to."""
    return check_round_trip(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secrets", redact),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
