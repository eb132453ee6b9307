"""From raw documents to packed training sequences, one stored step at a time.

Low-quality documents go, one document of each near-copy group stays, secrets
are hidden, the sources are mixed to their target weights, and what the mix
takes is tokenised and packed. Every stage reads all that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubcast.llm import mixing, packing, quality, secrets, simhash
from hubcast.llm.shared import read_whole, staged


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality.keep_good(docs, read_whole(spark, root, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return simhash.one_of_each(docs, shingle=4, max_bits=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return secrets.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("near-copy removal", drop_near_copies),
    ("secret scan", hide_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is stored and read again."""
    docs = read_whole(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
