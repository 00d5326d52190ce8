"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder) that works on what the one
before it kept.  Results are written to the shared checkpoint folder between
stages, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoframe.llm.language_id import identified_documents
from meteoframe.llm.line_dedup import without_repeated_lines
from meteoframe.llm.ngram_join import without_near_duplicates
from meteoframe.llm.sequence_packing import pack_documents
from meteoframe.llm.source_mixing import mixed_documents
from meteoframe.llm.tables import read
from meteoframe.session import written_table


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return identified_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one occurrence of lines that repeat across the corpus."""
    return without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of documents that share most of their word n-grams."""
    return without_near_duplicates(docs)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source up to its target, some of them twice."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack token ids into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", language),
    ("line_dedup", lines),
    ("near_duplicates", near_duplicates),
    ("mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written_table(stage(spark, docs, folder), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, folder)
