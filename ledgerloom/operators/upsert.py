"""Keyed upsert: one row per record key, the row with the greatest precombine value wins.

The storage-engine upsert of a keyed table is re-expressed as DataFrame operations: the
incoming batch is reduced to one row per key with an aggregation that has a map-side partial
step (a key repeated many times is reduced before the shuffle), then joined to the stored
table on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], precombine: str = "OpTs") -> DataFrame:
    """One row per key: the greatest ``precombine``; among equals, the greatest remaining row.

    The tie-break makes the result deterministic and idempotent: running the same batch again
    gives the same row.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != precombine]
    picked = df.groupBy(*keys).agg(
        F.max(F.struct(F.col(precombine).alias("_p"), *rest)).alias("_row")
    )
    return picked.select(
        *keys, F.col("_row._p").alias(precombine), *[F.col(f"_row.{c}").alias(c) for c in rest]
    ).select(*df.columns)


def upsert(
    target: DataFrame | None, batch: DataFrame, keys: Sequence[str], precombine: str = "OpTs"
) -> DataFrame:
    """Insert new keys, replace keys whose incoming row has a greater or equal precombine
    value, keep all other stored rows.

    The batch is first reduced to one row per key (:func:`latest_per_key`), then meets the
    stored table in one full outer join on the key, so the stored table, which already holds
    one row per key, is never re-aggregated, and is not shuffled at all when it is stored
    partitioned or bucketed by the key. On a precombine tie the incoming row wins, so re-sending
    a row with the same stamp replaces it; replaying an older batch changes nothing.
    """
    best = latest_per_key(batch, keys, precombine)
    if target is None:
        return best
    keys = list(keys)
    cols = batch.columns
    t = target.select(*keys, F.struct(*cols).alias("_t"))
    b = best.select(*keys, F.struct(*cols).alias("_b"))
    joined = t.join(b, keys, "full_outer")
    take_batch = F.col("_t").isNull() | (
        F.col("_b").isNotNull() & (F.col(f"_b.{precombine}") >= F.col(f"_t.{precombine}"))
    )
    row = F.when(take_batch, F.col("_b")).otherwise(F.col("_t"))
    return joined.select(row.alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in cols])
