"""A corpus pipeline: from raw documents to token ids.

Every stage takes (spark, docs, folder) and returns a DataFrame.  `run` writes
each stage's result as Parquet to the cluster's shared folder and reads it
again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ingestry.llm.bpe import rank_file, with_tokens
from ingestry.llm.contamination import drop_contaminated
from ingestry.llm.language import drop_unknown_language
from ingestry.llm.personal_data import mask_personal_data
from ingestry.llm.simhash import keep_one_of_each_group
from ingestry.llm.tables import saved


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are in a language."""
    return drop_unknown_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark table."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def masked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked in their texts."""
    return mask_personal_data(docs)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their token ids and the bytes that these decode to."""
    return with_tokens(docs, rank_file())


STAGES = [
    ("language", known_language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontaminated),
    ("personal_data", masked),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"stage-{name}")
    return docs
