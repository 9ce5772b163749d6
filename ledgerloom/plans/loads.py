"""Delivered loads as DataFrames: cleaned customers, cleaned orders and their summary.

Loads are processed together wherever the semantics allow: carrying ``LoadNo`` and ``LoadTs``
through cleaning and joins makes every dedup and join per load, without a job per load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.enrich import order_summary_join
from ledgerloom.operators.history import repeated_keys, replay_history
from ledgerloom.operators.quality import clean_table, dedup_rows, drop_null_rows, drop_null_tokens
from ledgerloom.sources.tables import CUSTOMER_COLUMNS, ORDER_COLUMNS

LOAD_COLUMNS = ["LoadNo", "LoadTs"]
SUMMARY_KEY = ["CustId", "OrderId", "ItemName"]
CUSTOMER_KEY = ["CustId"]


def clean_customer_loads(
    snapshots: DataFrame, load: int | None = None, with_load_time: bool = True
) -> DataFrame:
    """Cleaned customer rows of every load (or of one), with LoadNo and, unless
    ``with_load_time`` is false, LoadTs."""
    if load is not None:
        snapshots = snapshots.filter(F.col("LoadNo") == load)
    load_cols = LOAD_COLUMNS if with_load_time else ["LoadNo"]
    return clean_table(snapshots.select(*CUSTOMER_COLUMNS, *load_cols), CUSTOMER_COLUMNS)


def clean_order_loads(
    order_lines: DataFrame, load: int | None = None, cluster_by: Sequence[str] = SUMMARY_KEY
) -> DataFrame:
    """Cleaned order lines of every load (or of one), with LoadNo and LoadTs.

    The lines are first hash-partitioned by ``cluster_by``: a task then holds the distinct lines of
    one shuffle partition, not those of a whole file split, and later steps keyed by these
    columns need no shuffle of their own.
    """
    if load is not None:
        order_lines = order_lines.filter(F.col("LoadNo") == load)
    order_lines = order_lines.repartition(*cluster_by)
    return clean_table(order_lines.select(*ORDER_COLUMNS, *LOAD_COLUMNS), ORDER_COLUMNS)


def summary_loads(
    snapshots: DataFrame,
    order_lines: DataFrame,
    load: int | None = None,
) -> DataFrame:
    """The order summary of every load (or of one): cleaned orders joined to the same load's
    cleaned customers on CustId, nine business columns plus LoadNo and LoadTs.

    The order lines are clustered by the summary key: when the customer side is broadcast, the
    summary comes out already clustered for the history windows.
    """
    cust = clean_customer_loads(snapshots, load, with_load_time=False)
    orders = clean_order_loads(order_lines, load)
    return order_summary_join(cust, orders, extra_keys=["LoadNo"])


def order_history(snapshots: DataFrame, order_lines: DataFrame, through_load: int | None = None) -> DataFrame:
    """Type 2 history of customer-order lines after replaying loads 1..``through_load``
    (all loads by default). Keys repeated within a load are left out of that load."""
    if through_load is not None:
        snapshots = snapshots.filter(F.col("LoadNo") <= through_load)
        order_lines = order_lines.filter(F.col("LoadNo") <= through_load)
    # Repeated lines are dropped after the join, where the one shuffle by the summary key brings them
    # together anyway; before it, they would cost a shuffle of their own when customers are too many to broadcast.
    lines = drop_null_rows(order_lines.select(*ORDER_COLUMNS, *LOAD_COLUMNS), ORDER_COLUMNS)
    customers = clean_customer_loads(snapshots, with_load_time=False)
    summary = order_summary_join(customers, drop_null_tokens(lines, ORDER_COLUMNS), extra_keys=["LoadNo"])
    return replay_history(dedup_rows(summary.repartition(*SUMMARY_KEY)), SUMMARY_KEY)


LINE_KEY = ["CustId", "OrderId", "ItemName"]


def order_line_history(order_lines: DataFrame) -> DataFrame:
    """Type 2 history of the order lines alone over all loads, whether or not their customer is known.

    ``IsFirst`` marks each line's first version. It is told here, where the versions are still clustered by line.
    """
    versions = replay_history(clean_order_loads(order_lines, cluster_by=LINE_KEY), LINE_KEY)
    earlier = F.lag(F.lit(1)).over(Window.partitionBy(*LINE_KEY).orderBy("StartDate"))
    return versions.withColumn("IsFirst", earlier.isNull())


def lines_waiting(lines: DataFrame, customers: DataFrame, loads: list[tuple[int, dt.datetime]]) -> DataFrame:
    """``LoadNo`` and ``n_waiting``: lines known after each load whose customer is not known yet.

    ``lines`` and ``customers`` are their histories (:func:`order_line_history`, :func:`customer_history`).
    """
    first_line = lines.where("IsFirst").select("CustId", F.col("StartDate").alias("_line"))
    first_seen = customers.groupBy("CustId").agg(F.min("StartDate").alias("_customer"))
    # Null-safe, so that the lines of one large customer can be split.
    both = first_line.join(first_seen.withColumnRenamed("CustId", "_id"), F.col("CustId").eqNullSafe(F.col("_id")), "left")
    counts = [
        F.count_if((F.col("_line") <= F.lit(ts)) & F.coalesce(F.col("_customer") > F.lit(ts), F.lit(True))).alias(str(n)) for n, ts in loads
    ]
    listed = [F.struct(F.lit(n).alias("LoadNo"), F.col(f"`{n}`").alias("n_waiting")) for n, _ in loads]
    return both.agg(*counts).select(F.inline(F.array(*listed)))


def customer_history(snapshots: DataFrame) -> DataFrame:
    """Type 2 history of customer attributes keyed by CustId over all snapshots."""
    return replay_history(clean_customer_loads(snapshots.repartition(*CUSTOMER_KEY)), CUSTOMER_KEY)


def unique_keys_per_load(df: DataFrame, keys: list[str]) -> DataFrame:
    kept, _ = repeated_keys(df, keys, ["LoadNo"])
    return kept


def load_times(table: DataFrame) -> list[tuple[int, dt.datetime]]:
    """The (LoadNo, LoadTs) pairs of a delivered table, in load order.

    This is one small aggregate (a row per load) brought to the driver, used to pass each
    load's run time to per-load steps as a constant.
    """
    rows = table.groupBy("LoadNo").agg(F.max("LoadTs").alias("LoadTs")).orderBy("LoadNo").collect()
    return [(r["LoadNo"], r["LoadTs"]) for r in rows]


def load_time(table: DataFrame, load: int) -> dt.datetime:
    row = table.filter(F.col("LoadNo") == load).agg(F.max("LoadTs").alias("t")).collect()[0]
    if row["t"] is None:
        raise ValueError(f"load {load} is not in the table")
    return row["t"]
