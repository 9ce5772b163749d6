"""The training-text operators applied to a folder of tables, with production settings.

Every function takes the session and the folder and covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.exactdedup import exact_duplicates
from ledgerloom.llm.importance import draw_like_target
from ledgerloom.llm.minhash import fingerprint_neighbours
from ledgerloom.llm.mixing import mixture
from ledgerloom.llm.packing import packed_documents, read_ranks
from ledgerloom.llm.personal import KINDS, personal_data
from ledgerloom.llm.quality import fit_quality_scorer, score_quality
from ledgerloom.llm.repeats import remove_repeats
from ledgerloom.llm.simhash import simhash_groups
from ledgerloom.llm.vectorcopies import near_vectors

#: Weights of the sources in code point order; they start again when they run out.
SOURCE_WEIGHTS = [1.0, 2.0, 3.0]


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all documents with the same text."""
    return exact_duplicates(_documents(spark, folder)).drop("text_key")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with set source weights takes."""
    sized, mixed = mixture(_documents(spark, folder), SOURCE_WEIGHTS)
    taken = mixed.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.sum("words").alias("taken"))
    same = sized.doc_id.eqNullSafe(taken["_id"]) & (sized.text_key == taken["_key"])
    return sized.join(taken, same, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every tokenised document, or piece of one, in sequences of 2048 tokens."""
    return packed_documents(_documents(spark, folder), read_ranks(), with_ids=False)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash_groups(_documents(spark, folder)).select("doc_id", "fingerprint", "component_id", "kept")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is good text, and whether it is kept."""
    docs = _documents(spark, folder).select("doc_id", "text")
    scored = score_quality(docs, fit_quality_scorer(docs))
    return scored.select("doc_id", F.col("__good").alias("good"), (F.col("__good") >= 0.5).alias("kept"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a passage of 50 words which an earlier document holds."""
    cleaned = remove_repeats(_documents(spark, folder), window=50)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cleaned.select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they and the next are."""
    marks = fingerprint_neighbours(_documents(spark, folder), with_text=False)
    return marks.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the fixed patterns and all spans found."""
    found = personal_data(_documents(spark, folder))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [counted(kind) for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents of 20 words and more that is most like the benchmark's texts."""
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    drawn = draw_like_target(_documents(spark, folder), target, percent=10, min_words=20, buckets=10_000, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label whose cosine is 0.98 or more, and the groups that they form."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), min_cosine=0.98)
