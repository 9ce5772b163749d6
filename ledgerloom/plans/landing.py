"""Curated customers, orders and their summary from folders of landed CSV files.

A run takes any set of landed files and merges them into the standing tables. What a file adds
depends on the file and its arrival alone, so files may come in any order, in one run or in many,
and a run that failed can simply be repeated. Runs must not overlap.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import NULL_TOKENS
from ledgerloom.operators.enrich import order_summary_join
from ledgerloom.operators.quality import clean_table
from ledgerloom.operators.upsert import latest_per_key
from ledgerloom.plans.jobs import JobReport
from ledgerloom.session import cut_lineage
from ledgerloom.sources.csvfiles import read_csv_text, type_order_fields
from ledgerloom.sources.landed import judge_files
from ledgerloom.sources.tables import CUSTOMER_COLUMNS, ORDER_COLUMNS, read_if_written

log = logging.getLogger("ledgerloom.landing")


@dataclass(frozen=True)
class Landing:
    """A folder of headered CSV files.

    ``name`` and ``arrived`` tell a file's name and arrival time; by default they are those of the
    file system. Columns of the folder's partitions can stand in, as ``F.col("arrived_at")``.
    """

    folder: str
    name: Column | None = None
    arrived: Column | None = None

    def with_file(self, rows: DataFrame) -> DataFrame:
        name = F.col("_metadata.file_path") if self.name is None else self.name
        arrived = F.col("_metadata.file_modification_time") if self.arrived is None else self.arrived
        return rows.select("*", name.alias("_file"), arrived.alias("_arrived"))


def landed_files(spark: SparkSession, landing: Landing, entity: str, files: Sequence[str] | None = None) -> DataFrame:
    """``path``, ``arrived_at`` (first arrival) and the source check's verdict of every landed file.

    ``files`` restricts the result to some names. A missing folder and one without files raise.
    """
    text = spark.read.text(landing.folder)
    if not text.inputFiles():
        raise ValueError(f"{landing.folder} holds no files")
    # Ids rise with the lines of a file part, and only a file's first part holds its header.
    first_part = F.col("_metadata.file_block_start") == 0
    lines = landing.with_file(text.withColumns({"_line": F.monotonically_increasing_id(), "_first": first_part}))
    if files is not None:
        lines = lines.where(F.col("_file").isin(list(files)))
    per_arrival = lines.groupBy("_file", "_arrived").agg(
        F.min(F.when(F.col("_first"), F.struct("_line", "value")))["value"].alias("header"), F.count_if(F.col("value") != "").alias("_lines")
    )
    first = per_arrival.groupBy("_file").agg(F.min(F.struct("_arrived", "header", "_lines")).alias("_f"))
    heads = first.select(
        F.col("_file").alias("path"), F.lit(entity).alias("entity"), F.col("_f._arrived").alias("arrived_at"), F.col("_f.header").alias("header"),
        (F.col("_f._lines") - F.when(F.col("_f.header") != "", 1).otherwise(0)).alias("n_rows"),
    )
    return judge_files(heads)


def _rows_of(spark: SparkSession, landing: Landing, columns: list[str], accepted: DataFrame) -> DataFrame:
    """Text fields of the data lines of ``accepted`` files, with the file's arrival."""
    rows = landing.with_file(read_csv_text(spark, landing.folder, columns)).select(*columns, "_file", "_arrived")
    known = accepted.select(F.col("path").alias("_file"), F.col("arrived_at").alias("_arrived"))
    return rows.join(known, ["_file", "_arrived"], "left_semi").select(*columns, F.col("_arrived").alias("ArrivedAt"))


def merge_by_bucket(new: DataFrame, path: str, key: str, combine: Callable[[DataFrame], DataFrame], buckets: int) -> DataFrame:
    """Combine ``new`` with the table at ``path`` and return the table.

    The table is partitioned by a hash of ``key``. Only partitions that ``new`` has rows for are
    read and replaced, each once all new files are written.
    """
    spark = new.sparkSession
    dealt = new.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    table = read_if_written(spark, path)
    if table is not None:
        touched = [r.bucket for r in dealt.select("bucket").distinct().collect()]
        dealt = dealt.unionByName(table.where(F.col("bucket").isin(touched)))
    merged = combine(dealt).hint("rebalance", "bucket")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
    return spark.read.schema(dealt.schema).parquet(path)


def curate_landed_files(
    spark: SparkSession,
    customers: Landing,
    orders: Landing,
    customers_path: str,
    orders_path: str,
    summary_path: str,
    files: Sequence[str] | None = None,
    buckets: int = 64,
) -> JobReport:
    """Merge landed files (all, or the named ``files``) into curated customers, curated orders and
    the orders with their customer's attributes.

    A file that fails the source check adds nothing. All verdicts are added to the table
    ``<summary_path>_files``; the first refused files are also in the report's ``violations``. Only the first arrival of
    a file counts. Rows with a NULL or a null token are dropped. A customer is taken from the file
    that arrived last; an order row is kept once. ``buckets`` is fixed by the first run.
    """
    report = JobReport("landed curation")
    verdicts = cut_lineage(
        landed_files(spark, customers, "customers", files).unionByName(landed_files(spark, orders, "orders", files))
    )
    verdicts.write.mode("append").parquet(f"{summary_path.rstrip('/')}_files")
    refused = verdicts.where("verdict != 'ok'")
    report.violations = [tuple(r) for r in refused.select("path", "verdict").orderBy("path").limit(1000).collect()]
    report.counts = {r.verdict: r["count"] for r in verdicts.groupBy("verdict").count().collect()}
    for path, verdict in report.violations[:20]:
        log.warning("%s refused: %s", path, verdict)
    accepted = verdicts.where("verdict = 'ok'")
    texts = _rows_of(spark, customers, CUSTOMER_COLUMNS, accepted.where("entity = 'customers'"))
    texts = texts.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in CUSTOMER_COLUMNS})
    new_customers = cut_lineage(clean_table(texts, CUSTOMER_COLUMNS, NULL_TOKENS))
    lines = type_order_fields(_rows_of(spark, orders, ORDER_COLUMNS, accepted.where("entity = 'orders'")))
    new_orders = cut_lineage(clean_table(lines.select(*ORDER_COLUMNS)))
    known = merge_by_bucket(new_customers, customers_path, "CustId", lambda df: latest_per_key(df, ["CustId"], "ArrivedAt"), buckets)
    kept = merge_by_bucket(new_orders, orders_path, "OrderId", DataFrame.distinct, buckets)
    summary = order_summary_join(known.select(*CUSTOMER_COLUMNS), kept)
    summary.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(summary_path)
    report.outputs = {"customers": customers_path, "orders": orders_path, "summary": summary_path}
    log.info("%s: %s", report.job, report.counts)
    return report
