"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), works on all that the one before it
kept, and returns documents with the same columns; the last returns the packed
pieces.  ``run`` writes every stage's result to the shared work folder, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.llm import language, packing, quality, simhash
from telemetra.session import cut, read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is known; fill in missing languages."""
    return language.in_known_language(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents within the normal range of their language and source."""
    return quality.good_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.packed_table(docs)


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
