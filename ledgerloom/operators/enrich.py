"""Derived columns and joins between customers and orders.

Skew note: one customer can hold a large share of all orders. Per-customer counts are
therefore computed with an aggregation (map-side partial counts) and joined back, never with a
window over the customer, which would put all of that customer's rows in one task. The joins
themselves are plain equi-joins; adaptive execution splits a skewed join partition and turns a
small side into a broadcast once its real size is known.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import full_name


def with_full_name(df: DataFrame, first: str = "fname", last: str = "lname") -> DataFrame:
    """Add ``full_name``: trimmed, title-cased first and last names joined by one space."""
    return df.withColumn("full_name", full_name(first, last))


def with_processed_date(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Add ``processed_date``, the UTC calendar date of the run time.

    The date is computed once from ``run_ts`` so every row and every write of a run agree.
    """
    return df.withColumn("processed_date", F.lit(utc_date(run_ts)))


def map_columns(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Project source columns to target columns one to one, in the declared order.

    ``mapping`` lists (source, target) pairs; a source column that is missing raises, so a
    renamed upstream column cannot silently become NULL.
    """
    missing = [src for src, _ in mapping if src not in df.columns]
    if missing:
        raise ValueError(f"mapping names columns the source lacks: {missing}")
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def with_process_time(df: DataFrame, run_ts: dt.datetime, name: str = "PROCESS_DATE") -> DataFrame:
    """Stamp every row with the run's processing time (a timestamp, equal on every row)."""
    return df.withColumn(name, F.lit(run_ts).cast("timestamp"))


# Columns of the published tables in order: name, and source column or None for the run's time.
TABLE_MAPPINGS: dict[str, list[tuple[str, str | None]]] = {
    "customer": [("CustId", "CustId"), ("Name", "Name"), ("EmailId", "EmailId"), ("Region", "Region"), ("PROCESS_DATE", None)],
    "order": [
        ("OrderId", "OrderId"), ("ItemName", "ItemName"), ("PricePerUnit", "PricePerUnit"), ("Qty", "Qty"),
        ("Date", "Date"), ("CustId", "CustId"), ("PROCESS_DATE", None),
    ],
    "spend": [("Name", "Name"), ("Date", "Date"), ("TotalAmount", "TotalAmount"), ("PROCESS_DATE", None)],
}


def source_columns(mapping: Sequence[tuple[str, str | None]]) -> list[str]:
    return [source for _, source in mapping if source is not None]


def build_table(df: DataFrame, mapping: Sequence[tuple[str, str | None]], run_ts: dt.datetime) -> DataFrame:
    """The target table of a mapping such as those of :data:`TABLE_MAPPINGS`: its columns in its
    order, other source columns dropped. A source column that is missing raises."""
    out = map_columns(df, [(source, name) for name, source in mapping if source is not None])
    for name in (name for name, source in mapping if source is None):
        out = with_process_time(out, run_ts, name)
    return out.select(*[name for name, _ in mapping])


def utc_date(run_ts: dt.datetime) -> dt.date:
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    return run_ts.astimezone(dt.timezone.utc).date()


def customer_order_join(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join of kept orders to kept customers on ``cid``.

    Output columns: cid, fname, lname, full_name, oid, oname. Orders of unknown customers and
    customers without orders drop out.
    """
    named = with_full_name(customers.select("cid", "fname", "lname"))
    return _joined_on_customer(orders, named).select("cid", "fname", "lname", "full_name", "oid", "oname")


def _joined_on_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join on ``cid`` that Spark can split for a customer with very many orders.

    The customers are already grouped by ``cid``, and an ordinary join would reuse that layout,
    which cannot be split. A null-safe one shuffles both sides anew.
    """
    known = customers.withColumnRenamed("cid", "_cid")
    lines = orders.select("oid", "cid", "oname").where("cid is not null")
    return lines.join(known, F.col("cid").eqNullSafe(F.col("_cid"))).drop("_cid")


def with_key_count(
    df: DataFrame, key: str, counted: str, name: str, null_key_is_group: bool = True
) -> DataFrame:
    """Add to every row the number of rows sharing its ``key`` with a non-NULL ``counted``.

    Counted with a grouped aggregation and joined back (null-safe, so NULL keys form one group),
    which keeps a dominant key from landing in a single task.
    """
    counts = df.groupBy(key).agg(F.count(counted).alias(name))
    if null_key_is_group:
        k = f"_{key}_k"
        joined = df.join(
            counts.withColumnRenamed(key, k), df[key].eqNullSafe(F.col(k)), "inner"
        ).drop(k)
    else:
        joined = df.join(counts, key, "inner")
    return joined.select(*df.columns, name)


def customer_orders_snapshot(
    customers: DataFrame, orders: DataFrame, run_ts: dt.datetime
) -> DataFrame:
    """Validated customers joined to validated orders with full name, the customer's order
    count and the run's processed date.

    The order count is the number of kept orders of the customer, which equals the number of
    joined rows per cid because customers are unique per cid. It is aggregated from the order
    side and attached to the (unique-per-cid) customer side first, so the only join touching
    the skewed order side is the final one.
    """
    counts = orders.groupBy("cid").agg(F.count("oid").alias("order_count"))
    named = with_full_name(customers.select("cid", "fname", "lname")).join(counts, "cid", "inner")
    out = _joined_on_customer(orders, named).select(
        "cid", "fname", "lname", "full_name", "oid", "oname", "order_count"
    )
    return with_processed_date(out, run_ts)


def order_summary_join(
    customers: DataFrame, orders: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Cleaned customers inner-joined to cleaned order lines on ``CustId`` (exact text).

    ``extra_keys`` (such as ``LoadNo``) are added to the join so several loads can be joined
    at once, each load's orders meeting only that load's customers. Output: the nine summary
    columns followed by ``extra_keys`` and any of the order side's other columns.
    """
    keys = ["CustId", *extra_keys]
    cust = customers.select(*keys, "Name", "EmailId", "Region")
    return orders.join(cust, keys, "inner").select(
        "CustId", "Name", "EmailId", "Region", "OrderId", "ItemName", "PricePerUnit", "Qty", "Date",
        *[c for c in orders.columns if c not in {"CustId", "OrderId", "ItemName", "PricePerUnit", "Qty", "Date"}],
    )


def orphan_order_customers(order_lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Customer ids on order lines that no snapshot ever delivered.

    Order lines are first reduced to one row per CustId (partial aggregation absorbs the
    dominant account), then anti-joined to the distinct delivered ids.
    """
    per_cust = (
        order_lines.filter(F.col("CustId").isNotNull())
        .groupBy("CustId")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("LoadNo").alias("first_load"))
    )
    known = snapshots.select("CustId").filter(F.col("CustId").isNotNull()).distinct()
    return per_cust.join(known, "CustId", "left_anti")


def customers_without_orders(snapshots: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Delivered customer ids that no order line refers to, with their last load and number
    of delivering loads."""
    per_cust = (
        snapshots.filter(F.col("CustId").isNotNull())
        .groupBy("CustId")
        .agg(F.max("LoadNo").alias("last_load"), F.count_distinct("LoadNo").alias("n_loads"))
    )
    referenced = order_lines.select("CustId").filter(F.col("CustId").isNotNull()).distinct()
    return per_cust.join(referenced, "CustId", "left_anti")
