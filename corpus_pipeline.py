"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder
of the source tables, and returns a DataFrame. All but the last return the
columns of the documents table, so stages can be left out or put in another order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from caudal.llm import byte_bpe, compression_quality, personal_data, simhash, tiling
from caudal.llm.common import documents, tokenizer_file, written


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text compresses like the bad labelled ones."""
    model = compression_quality.fit(docs, _table(spark, sf_dir, "labels"))
    return docs.where(compression_quality.is_good(spark, model))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, reordered or not."""
    return docs.where(~tiling.covers_passage(spark, _table(spark, sf_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters again."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return byte_bpe.round_trip(docs, byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each reads what the one before has written."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
