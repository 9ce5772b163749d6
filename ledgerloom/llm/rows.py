"""Carry a decision about documents back to the documents themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_row(id_col: str = "doc_id", text_key: str = "text_key") -> Column:
    """Ordering value of a document: smallest id first, NULL ids last, then by text."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(text_key).alias("key"))


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` named in ``kept`` (``doc_id``, ``text_key``), one row each.

    ``text_key`` is the hash of the text as it stands, which tells apart rows that share an id.
    Rows that repeat in both id and text leave one row.
    """
    keyed = docs.withColumn("__key", F.xxhash64("text"))
    names = kept.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__text_key"))
    found = keyed.join(names, keyed.doc_id.eqNullSafe(names["__id"]) & (keyed["__key"] == names["__text_key"]), "left_semi")
    copies = Window.partitionBy("doc_id", "__key").orderBy("__key")
    return found.withColumn("__copy", F.row_number().over(copies)).where("__copy = 1").drop("__key", "__copy")
