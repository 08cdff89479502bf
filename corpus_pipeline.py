"""From raw documents to training sequences, in five stages.

Each stage takes what the one before kept, is written as Parquet and read back, so
a lost executor costs one stage at most. ``run`` applies them to a folder of stored
tables: documents, labels and benchmark. Rows without a doc_id are kept by every
filter, and rows that share one stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgap.llm import decontamination, line_dedup, packing, simhash, text_pieces, toxicity
from fleetgap.sources.storage import fresh_dir, store_parquet


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents but for those in ``rejected``, whose ids are stored first so that their size is known."""
    ids = store_parquet(rejected.select("doc_id").distinct(), fresh_dir(docs.sparkSession, "rejected"))
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; a fifth of the labels is never learnt from."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    return toxicity.without_toxic(docs, toxicity.fit(docs, labels))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each less the passages that an earlier one has."""
    cleaned = line_dedup.remove_repeated_passages(docs).drop("removed_words")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates: 4-word shingles, 4 bits."""
    groups = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    return _without(docs, groups.filter("doc_id != component_id"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with under a twentieth of their words in benchmark passages of 13 words."""
    overlap = decontamination.benchmark_overlap(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), window=13)
    return _without(docs, overlap.filter(decontamination.is_contaminated(F.col("n_hit"), F.col("n_words"))))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document goes in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, text_pieces.tokenizer_file("word_bpe_49k.json"), capacity=2048, end_id=0)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_passages),
    ("SimHash near-dedup", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed training sequences of the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = store_parquet(stage(spark, docs, folder), fresh_dir(spark, "corpus-stage"))
    return docs
