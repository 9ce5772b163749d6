"""Turn a table of documents into packed training sequences.

Each stage takes the session, the documents the stage before it left, and the folder of tables.
All but the last return documents with the same columns. ``run`` applies them in order and keeps
each stage's result in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.exactdedup import exact_duplicates
from ledgerloom.llm.mixing import mixed_documents
from ledgerloom.llm.packing import packed_documents, read_ranks
from ledgerloom.llm.quality import fit_quality_scorer, score_quality
from ledgerloom.llm.queries import SOURCE_WEIGHTS
from ledgerloom.llm.rows import keep_documents
from ledgerloom.llm.simhash import simhash_groups
from ledgerloom.llm.storage import stored


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality scorer accepts."""
    return score_quality(docs, fit_quality_scorer(docs)).where("__good >= 0.5").drop("__good")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text, white space aside."""
    return keep_documents(docs, exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_documents(docs, simhash_groups(docs, shingle=4, max_bits=4).where("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages drawn so that the sources have their target weights."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every passage with their place in sequences of 2048 tokens."""
    return packed_documents(docs, read_ranks())


STAGES = [
    ("quality", drop_poor_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
