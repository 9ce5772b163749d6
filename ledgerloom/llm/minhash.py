"""Compact document fingerprints by one-permutation MinHash.

Every run of five words is hashed once; the top bits choose a bin and each bin keeps its smallest
hash. An empty bin borrows from a filled one, picked by an order that is fixed for the bin
(optimal densification), so two documents with the same filled bins borrow alike. Only the low
bits of each bin are stored. Two unrelated bins agree on them by chance in a known share of
cases, which the likeness takes off again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

SHINGLE = 5
BINS = 512
BITS = 4


def borrowing_order(bins: int = BINS) -> np.ndarray:
    """For each bin, the order in which it asks the others when it is empty."""
    return np.random.default_rng(5).permuted(np.tile(np.arange(bins), (bins, 1)), axis=1)


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """One hash per run of ``size`` words; fewer words make a single run."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i : len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def fingerprint(text: str | None, order: np.ndarray) -> str:
    """512 bins of four bits as hex digits; empty for a text without words."""
    hashes = np.sort(shingles(text))
    if not len(hashes):
        return ""
    bins = (hashes >> np.uint64(55)).astype(np.int64)
    first = np.r_[True, bins[1:] != bins[:-1]]
    least, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    least[bins[first]] = hashes[first]
    filled[bins[first]] = True
    empty, width = np.flatnonzero(~filled), 16
    while len(empty):
        asked = filled[order[empty, :width]]
        found = asked.any(axis=1)
        least[empty[found]] = least[order[empty[found], asked[found].argmax(axis=1)]]
        empty, width = empty[~found], BINS
    # The bits depend on the bin too: else short texts, which fill few bins, agree by chance in all.
    values = (((least ^ np.arange(BINS, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(60)).astype(np.uint8)
    return np.packbits(np.unpackbits(values[:, None], axis=1)[:, 4:]).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated share of common word runs, 0 to 1. Two texts without words are alike."""
    if not a or not b:
        return float(a == b)
    x, y = (np.frombuffer(bytes.fromhex(v), np.uint8) for v in (a, b))
    differing = x ^ y
    equal = ((differing >> 4 == 0).sum() + (differing & 15 == 0).sum()) / BINS
    chance = 1 / (1 << BITS)
    return float(max(0.0, (equal - chance) / (1 - chance)))


def edited_text(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many characters from the start of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def fingerprint_neighbours(
    docs: DataFrame, with_text: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint every document, its edited text, and compare both with the next document.

    Columns: ``doc_id``, ``n_chars``, ``fingerprint``, ``edited_text``, ``edited_fingerprint``,
    ``near_edited``, ``near_next``. Documents follow each other by id, NULL ids last, equal ids by
    text; after the last comes the first. A NULL text counts as empty. Without ``with_text`` the
    edited text is given by its SHA-256 only, as ``edited_sha256``, and takes no space on the way.

    The documents are sorted in ranges, one per task. A task holds one document at a time besides
    its batch; the last of each range meets the first of the next in a second, small step.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    place = [F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64("text")]
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = source.repartitionByRange(ranges, *place).sortWithinPartitions(*place).withColumn("part", F.spark_partition_id())
    id_type = source.schema["doc_id"].dataType.simpleString()
    edited_col = "edited_text" if with_text else "edited_sha256"
    result = (
        f"doc_id {id_type}, n_chars long, fingerprint binary, {edited_col} string, edited_fingerprint binary, "
        "near_edited double, near_next double"
    )

    def compared(doc_id: object, text: str, mark: str, following: str, next_mark: str, order: np.ndarray) -> tuple:
        edited = edited_text(text, following)
        edited_mark = fingerprint(edited, order)
        near = likeness(mark, edited_mark), likeness(mark, next_mark)
        shown = edited if with_text else hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        return doc_id, len(text), bytes.fromhex(mark), shown, bytes.fromhex(edited_mark), *near

    names = ["doc_id", "n_chars", "fingerprint", edited_col, "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        order, last, part = borrowing_order(), None, None
        more = ["part", "first_text", "last_text"]
        for batch in batches:
            out = []
            for doc_id, text, part in zip(batch["doc_id"].astype(object), batch["text"], batch["part"], strict=True):
                mark = fingerprint(text, order)
                if last is None:
                    out.append((None,) * len(names) + (part, text, None))
                else:
                    out.append(compared(*last, text, mark, order) + (None,) * 3)
                last = doc_id, text, mark
            yield pd.DataFrame(out, columns=names + more).astype({c: "Int64" for c in ("n_chars", "part")})
        if last is not None:
            yield pd.DataFrame([(last[0], *(None,) * 6, part, None, last[1])], columns=names + more).astype({"n_chars": "Int64", "part": "Int64"})

    table = stored(ranged.mapInPandas(run, f"{result}, part long, first_text string, last_text string"), "fingerprints")
    # At most two rows per range are left over: its first text and its last document.
    firsts = table.where("first_text is not null").select("part", "first_text")
    lasts = table.where("last_text is not null").select("part", "doc_id", "last_text")
    heads = firsts.select(F.col("part").alias("next"), F.col("first_text").alias("following"))
    every = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select("part", F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(every)).alias("next"))
    ends = lasts.join(after, "part")

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        order = borrowing_order()
        for batch in batches:
            rows = zip(batch["doc_id"].astype(object), batch["last_text"], batch["following"], strict=True)
            out = [compared(i, t, fingerprint(t, order), f, fingerprint(f, order), order) for i, t, f in rows]
            yield pd.DataFrame(out, columns=names)

    closed = ends.join(heads, "next").select("doc_id", "last_text", "following").mapInPandas(close, result)
    marks = table.where("part is null").select(*names).unionByName(closed)
    return marks.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})
