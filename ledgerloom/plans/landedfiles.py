"""Jobs that take landed files as they arrive, kept as lines (see :mod:`ledgerloom.sources.landed`).

A run takes the files that no earlier run took and stores their rows with the file's path and arrival.
All else is derived from the stored rows, so the result depends on the files alone: not on how they
were dealt over runs, nor on runs that failed and were repeated. Runs must not overlap.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.history import join_histories
from ledgerloom.plans.jobs import CUSTOMER_ATTRIBUTES, JobReport, spend_job
from ledgerloom.plans.loads import customer_history, order_line_history
from ledgerloom.session import cut_lineage, work_dir
from ledgerloom.sinks import publish_table
from ledgerloom.sources.landed import LANDED_HEADERS, first_arrivals, rows_by_header, with_header_check
from ledgerloom.sources.tables import read_if_written

log = logging.getLogger("ledgerloom.landedfiles")

#: How many refused files a report names; all of them are in the stored list of files.
NAMED_FILES = 1000


def _not_in(files: DataFrame, path: str) -> DataFrame:
    """The ``files`` whose path the table at ``path`` does not hold yet."""
    stored = read_if_written(files.sparkSession, path)
    return files if stored is None else files.join(stored.select("path").distinct(), "path", "left_anti")


def recover_refused_files(spark: SparkSession, lines: DataFrame, root: str) -> JobReport:
    """Add the rows of refused files whose header names every expected column, in another order or
    case, to ``<root>/orders`` and ``<root>/customers``.

    Files that these tables already hold add nothing. ``<root>/refused`` lists the files that stay
    refused, with the names that are missing and unknown.
    """
    report = JobReport("refused file recovery")
    refused = cut_lineage(with_header_check(first_arrivals(lines)).where("verdict = 'bad_header'"))
    for entity in LANDED_HEADERS:
        path = f"{root.rstrip('/')}/{entity}"
        files = cut_lineage(_not_in(refused.where(F.col("complete") & (F.col("entity") == entity)), path))
        rows_by_header(lines, files, entity).write.mode("append").parquet(path)
        report.counts[f"{entity}_recovered"] = files.count()
        report.outputs[entity] = path
    report.outputs["refused"] = f"{root.rstrip('/')}/refused"
    staying = refused.where(~F.col("complete")).select("path", "entity", "missing", "unknown")
    staying.write.mode("overwrite").parquet(report.outputs["refused"])
    report.violations = [tuple(r) for r in staying.orderBy("path").limit(NAMED_FILES).collect()]
    report.counts["still_refused"] = staying.count()
    log.info("%s: %s", report.job, report.counts)
    return report


def landed_history_job(
    spark: SparkSession, lines: DataFrame, history_name: str, spend_name: str, root: str
) -> tuple[JobReport, DataFrame]:
    """Bring the order history ``history_name`` up to date with the files in ``lines``.

    Files that arrive at one time form a load. A customer file changes the active lines of its
    customers, and order lines wait until a file brings their customer. Refused files add nothing
    and are named in the report once. When new files came, the history and the daily spend
    ``spend_name`` are published anew; a run that fails before leaves both as they were, and the next
    one takes the same files again. Stored rows and the list of files taken lie under ``root``.
    """
    report, root = JobReport("landed history"), root.rstrip("/")
    taken = f"{root}/files"
    new = cut_lineage(_not_in(with_header_check(first_arrivals(lines)), taken))
    report.counts = {r["verdict"]: r["count"] for r in new.groupBy("verdict").count().collect()}
    refused = new.where("verdict != 'ok'").select("path", "verdict").orderBy("path")
    report.violations = [tuple(r) for r in refused.limit(NAMED_FILES).collect()]
    for path, verdict in report.violations[:20]:
        log.warning("%s refused: %s", path, verdict)
    if not report.counts:
        return report, spark.table(history_name)
    feeds = {}
    for entity in LANDED_HEADERS:
        path = f"{root}/{entity}"
        rows = rows_by_header(lines, _not_in(new.where("verdict = 'ok'"), path), entity)
        loads = {"LoadNo": F.unix_micros("arrived_at"), "LoadTs": F.col("arrived_at")}
        rows.withColumns(loads).drop("arrived_at").write.mode("append").parquet(path)
        feeds[entity] = spark.read.parquet(path)
    columns = ["CustId", *CUSTOMER_ATTRIBUTES, "OrderId", "ItemName", "PricePerUnit", "Qty", "Date"]
    history = join_histories(order_line_history(feeds["orders"]), customer_history(feeds["customers"]), "CustId", columns)
    published = publish_table(history, history_name, work_dir(spark, "landed-history"))
    latest = new.agg(F.max("arrived_at")).first()[0]
    spend_job(spark, published, latest, spend_name, work_dir(spark, "landed-spend"))
    new.select("path", "entity", "arrived_at", "verdict").write.mode("append").parquet(taken)
    report.outputs = {"history": history_name, "spend": spend_name, "files": taken}
    log.info("%s: %s", report.job, report.counts)
    return report, published
