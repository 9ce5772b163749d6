"""Draw the documents that look most like a target collection.

Words are hashed into buckets. A bucket's gain says how much more often the target uses it than the
documents do, and a document's weight is the mean gain of its words. Adding Gumbel noise to the
weights and keeping the highest scores draws without replacement in proportion to the weights. The
lowest score that is still drawn comes from a weighted median of medians: no global sort is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

# Letters become small, digits and all bytes of non-ASCII characters stay, the rest parts words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def feature_buckets(text: bytes | None, buckets: int, max_run: int = 1) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``max_run`` words, repeats included."""
    words = (text or b"").translate(WORD_BYTES).split()
    runs: Iterable[bytes] = words
    if max_run > 1:
        runs = [b" ".join(words[i : i + n]) for n in range(1, max_run + 1) for i in range(len(words) - n + 1)]
    return len(words), np.fromiter(map(crc32, runs), np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int, max_run: int = 1) -> np.ndarray:
    """Features per bucket over all rows of the only column of ``texts``.

    Every task adds up its own rows first, so a bucket that holds most words costs no more than
    any other. The driver receives one number per bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                totals += np.bincount(feature_buckets(text, buckets, max_run)[1], minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "features"])

    source = texts.select(F.col(texts.columns[0]).cast("binary").alias("text")).where("text is not null")
    found = source.mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features")).collect()
    totals = np.zeros(buckets, np.int64)
    for bucket, features in found:
        totals[bucket] = features
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much likelier the target uses each bucket, rounded down."""
    n, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    ratios = [(t + 1) * (s_all + n) / ((s + 1) * (t_all + n)) for s, t in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def importance_scores(
    docs: DataFrame,
    target: DataFrame,
    buckets: int = 10_000,
    max_run: int = 1,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row.

    A NULL or empty text has no features and weight 0. The noise follows from seed and id, so
    reruns agree, and rows that share an id share their noise.
    """
    gains = bucket_gains(
        bucket_counts(docs.select(text_col), buckets, max_run), bucket_counts(target.select(target_text_col), buckets, max_run)
    )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                n_words, used = feature_buckets(text, buckets, max_run)
                found.append((n_words, len(used), int(gains[used].sum()) // max(len(used), 1)))
            counts = np.array(found, np.int64).reshape(-1, 3)
            columns = [batch.column("doc_id"), batch.column("text_key"), *map(pa.array, counts.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_words", "n_features", "weight"])

    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("binary").alias("text")
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    weighed = rows.mapInArrow(weigh, f"doc_id {id_type}, text_key long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000.0 * F.ln(-F.ln(share))))


def kth_highest(values: DataFrame, k: int) -> int:
    """The ``k``-th highest value of a column of whole numbers without NULLs (``k`` from 1).

    Every task reports the median and the number of its values above and below a pivot. The next
    pivot is the median of those medians, each weighted by the number of values it stands for:
    at least a quarter of what is left lies on either side of it, and one side is discarded. What
    reaches the driver is two medians a task.
    """
    name = values.columns[0]
    values = values.select(F.col(name).cast("long").alias("value"))

    def halves(pivot: int | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = np.concatenate([np.zeros(0, np.int64), *(b.column(0).to_numpy() for b in batches)])
            above, below = (held, held[:0]) if pivot is None else (held[held > pivot], held[held < pivot])
            rows = [(len(part), int(np.partition(part, len(part) // 2)[len(part) // 2]) if len(part) else 0) for part in (above, below)]
            columns = [pa.array([x], pa.int64()) for x in (*rows[0], *rows[1], len(held) - len(above) - len(below))]
            yield pa.RecordBatch.from_arrays(columns, ["n_above", "above", "n_below", "below", "n_equal"])

        return run

    left, pivot = values, None
    while True:
        parts = left.mapInArrow(halves(pivot), "n_above long, above long, n_below long, below long, n_equal long").collect()
        n_above, n_equal = sum(p.n_above for p in parts), sum(p.n_equal for p in parts)
        if k <= n_above:
            medians = sorted((p.above, p.n_above) for p in parts if p.n_above)
            left = left if pivot is None else left.where(F.col("value") > pivot)
        elif k <= n_above + n_equal:
            return pivot
        else:
            k -= n_above + n_equal
            medians = sorted((p.below, p.n_below) for p in parts if p.n_below)
            if not medians:
                raise ValueError("k exceeds the number of values")
            left = left.where(F.col("value") < pivot)
        reached = np.cumsum([n for _, n in medians])
        pivot = medians[int(np.searchsorted(reached, reached[-1] / 2))][0]


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    **scoring,
) -> DataFrame:
    """Every row's :func:`importance_scores` and its ``rank`` among the drawn ones, else NULL.

    ``percent`` of the rows with at least ``min_words`` words are drawn (rounded down), highest
    score first, ties to the smaller id. Repeated rows count and may be drawn one by one. Pass the
    ranked rows to :func:`~ledgerloom.llm.rows.keep_documents` to get whole documents.
    """
    scored = stored(importance_scores(docs, target, **scoring), "importance")
    fit = F.col("n_words") >= min_words
    wanted = scored.where(fit).count() * percent // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    cutoff = kth_highest(scored.where(fit).select("score"), wanted)
    winner = fit & (F.col("score") >= cutoff)
    # Scores are whole numbers in a narrow range: the few distinct ones are numbered first, and the
    # rows of each are sorted on their own.
    sizes = scored.where(winner).groupBy(F.col("score").alias("_score")).agg(F.count("*").alias("_n"))
    higher = Window.orderBy(F.desc("_score")).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_score", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "text_key"))
    ranked = scored.where(winner).join(before, F.col("score") == F.col("_score")).withColumn("rank", place)
    drawn = ranked.select(*scored.columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    return drawn.unionByName(scored.where(~winner).withColumn("rank", F.lit(None).cast("long")))
