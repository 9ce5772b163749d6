"""Running totals over groups of any size.

A window over a whole group puts the group into one task. Here the rows of a group are dealt
into slices by a hash of their order columns; the totals of the slices are summed first, and
each slice then runs its own window. A group's largest task holds one slice of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1024


def running_total(
    df: DataFrame, keys: list[str], order: list[str], amount: Column, name: str, slices: int = SLICES
) -> DataFrame:
    """Add ``name``: the total of ``amount`` over the earlier rows of the same ``keys``.

    "Earlier" means an order fixed by ``order`` alone (by hash, then by value), so reruns agree
    as long as no two rows of a group have equal ``order`` values. NULL is a key like any other.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices))).withColumn("_amount", amount)
    totals = sliced.groupBy(*keys, "_slice").agg(F.sum("_amount").alias("_total"))
    before = totals.select(
        *[F.col(k).alias(f"_key_{k}") for k in keys],
        F.col("_slice").alias("_its_slice"),
        (F.sum("_total").over(Window.partitionBy(*keys).orderBy("_slice")) - F.col("_total")).alias("_before"),
    )
    match = F.col("_slice") == F.col("_its_slice")
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    own = Window.partitionBy(*keys, "_slice").orderBy(*order)
    return (
        sliced.join(before, match)
        .withColumn(name, F.col("_before") + F.sum("_amount").over(own.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_amount"))
        .drop("_slice", "_amount", "_before", "_its_slice", *[f"_key_{k}" for k in keys])
    )
