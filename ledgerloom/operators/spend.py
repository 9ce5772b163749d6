"""Spend: exact line amounts and their aggregates.

Amounts are decimals end to end: ``decimal(10,2) * int`` is ``decimal(21,2)``, its sum
``decimal(31,2)``, and the mean unit price ``decimal(14,6)`` rounded half-up. Every aggregate
is a grouped sum with a map-side partial step, so a dominant customer or name costs no more
than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start


def line_amount(price: str = "PricePerUnit", qty: str = "Qty") -> Column:
    """Unit price times quantity, exact; NULL when either is NULL."""
    return F.col(price) * F.col(qty)


def with_line_total(df: DataFrame, name: str = "TotalSpend") -> DataFrame:
    return df.withColumn(name, line_amount())


def order_spend(lines: DataFrame) -> DataFrame:
    """Per ``OrderId``: total spend, number of lines, mean unit price, largest and smallest
    quantity, over already cleaned lines."""
    return lines.groupBy("OrderId").agg(
        F.sum(line_amount()).alias("TotalOrderSpend"),
        F.count(F.lit(1)).alias("ItemCount"),
        F.avg("PricePerUnit").alias("AvgPricePerUnit"),
        F.max("Qty").alias("MaxQty"),
        F.min("Qty").alias("MinQty"),
    )


def spend_by(
    rows: DataFrame,
    group_cols: Sequence[str | Column],
    amount_name: str = "TotalAmount",
    count_name: str | None = None,
    skip_null_amounts: bool = True,
) -> DataFrame:
    """Exact total of line amounts per group, optionally with the number of rows."""
    if skip_null_amounts:
        rows = rows.filter(line_amount().isNotNull())
    aggs = [F.sum(line_amount()).alias(amount_name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return rows.groupBy(*group_cols).agg(*aggs)


def daily_spend_by_name(active: DataFrame) -> DataFrame:
    """Total per (Name, Date) as exact text; customers sharing a name are summed together."""
    return spend_by(active, ["Name", "Date"])


def monthly_spend_by_name(active: DataFrame) -> DataFrame:
    """Total per (Name, first day of month) over rows whose Date is a real ``yyyy-MM-dd`` day."""
    dated = active.withColumn("Month", month_start("Date")).filter(F.col("Month").isNotNull())
    return spend_by(dated, ["Name", "Month"])


def spend_violations(spend: DataFrame, active: DataFrame) -> DataFrame:
    """Checks of a published daily spend table against the active history it came from.

    One row per violation: ``negative_total`` (Name, Date), ``missing_name`` (Name) and
    ``row_count`` when the table's size differs from the number of distinct (Name, Date) of
    the active rows. The two counts are compared inside one aggregation, not on the driver.
    """
    negative = spend.filter(F.col("TotalAmount") < 0).select(
        F.lit("negative_total").alias("check"), "Name", "Date"
    )
    names = active.select("Name").distinct()
    missing = names.join(spend.select("Name").distinct(), "Name", "left_anti").select(
        F.lit("missing_name").alias("check"), "Name", F.lit(None).cast("string").alias("Date")
    )
    expected = active.select("Name", "Date").distinct()
    counts = (
        spend.select(F.lit(1).alias("_s"), F.lit(0).alias("_e"))
        .unionByName(expected.select(F.lit(0).alias("_s"), F.lit(1).alias("_e")))
        .agg(F.sum("_s").alias("_s"), F.sum("_e").alias("_e"))
    )
    row_count = counts.filter(F.coalesce(F.col("_s"), F.lit(0)) != F.coalesce(F.col("_e"), F.lit(0))).select(
        F.lit("row_count").alias("check"),
        F.lit(None).cast("string").alias("Name"),
        F.lit(None).cast("string").alias("Date"),
    )
    return negative.unionByName(missing).unionByName(row_count)


def customer_lifetime(lines: DataFrame) -> DataFrame:
    """Per CustId: distinct orders, lines and exact total spend of curated order lines."""
    return lines.groupBy("CustId").agg(
        F.count_distinct("OrderId").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(line_amount()).alias("total_spend"),
    )
