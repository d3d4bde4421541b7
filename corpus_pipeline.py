"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on all documents that the one
before kept, and returns documents again; the last returns packed pieces with
their token ids.  Between stages the documents are written as Parquet, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import mixing, ngram_join, packing, substring_dedup, toxicity
from tessera.llm.stored import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Toxic documents go."""
    return toxicity.without_toxic(spark, docs, folder)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return ngram_join.without_copies(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of 35 words or more that occur more than once are cut from the texts."""
    return substring_dedup.without_repeats(docs)


def sample_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample whose sources, languages and topics are more even."""
    return mixing.sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of 4,096."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_passages),
    ("mixing", sample_mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "documents")
    return STAGES[-1][1](spark, docs, folder)
