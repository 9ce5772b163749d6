"""The batch jobs: each one entry point, paths and the run time as arguments.

* :func:`customer_orders_job` validates the id-keyed customer and order feeds, quarantines
  rejects, joins, adds full name and order count and publishes a dated snapshot.
* :func:`curation_job` reads and cleans one delivered load, upserts customers and orders into keyed
  tables with history columns and publishes per-order spend.
* :func:`ingest_job` checks, cleans, stamps and publishes one delivered load as a named table.
* :func:`history_load_job` merges one load into the type 2 order-summary history.
* :func:`customer_refresh_job` re-versions history lines of customers whose attributes changed.
* :func:`spend_job` publishes daily spend per customer name from the active history.
* :func:`landed_orders_job` parses landed order files and writes quarantined lines beside them.
* :func:`history_cycle` runs one load through ingest, history merge, refresh and spend publication.

Jobs raise on any failed read, check or write, and register a table name only after its
files are written, so readers never see a half-written result. Row counts are logged from
aggregations the job needs anyway or from observations on its writes.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.csvfields import CSV_DIALECT
from ledgerloom.operators.enrich import (
    TABLE_MAPPINGS,
    build_table,
    customer_orders_snapshot,
    source_columns,
    utc_date,
    with_full_name,
)
from ledgerloom.operators.history import (
    current,
    join_histories,
    merge_load,
    refresh_changed_keys,
    repeated_keys,
    replay_presence,
    snapshot_changes,
    stamp_history,
)
from ledgerloom.operators.quality import (
    clean_table,
    cleaning_audit,
    dedup_rows,
    drop_null_rows,
    drop_null_tokens,
    keep_one_per_key,
    order_rule,
    person_rule,
)
from ledgerloom.operators.spend import daily_spend_by_name, order_spend, spend_violations
from ledgerloom.operators.upsert import upsert
from ledgerloom.plans.historytable import HistoryTable
from ledgerloom.plans.loads import (
    SUMMARY_KEY,
    clean_customer_loads,
    clean_order_loads,
    customer_history,
    lines_waiting,
    load_times,
    order_line_history,
)
from ledgerloom.session import cut_lineage, work_dir
from ledgerloom.sinks import (
    append_rejects,
    overwrite_partition,
    read_rejects,
    publish_table,
    show_table,
    write_parquet,
)
from ledgerloom.sources.csvfiles import require_columns, require_rows
from ledgerloom.sources.landed import (
    accepted_order_lines,
    file_verdicts,
    parse_landed_orders,
    quarantine_order_lines,
    require_ok_files,
)
from ledgerloom.sources.tables import (
    CUSTOMER_COLUMNS,
    CUSTOMER_SCHEMA,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    PERSON_ORDER_SCHEMA,
    PERSON_SCHEMA,
    lowercase_columns,
    read_format,
)

log = logging.getLogger("ledgerloom.jobs")

CUSTOMER_ATTRIBUTES = ["Name", "EmailId", "Region"]


@dataclass
class JobReport:
    """Counts and outcome of one job run."""

    job: str
    counts: dict[str, int] = field(default_factory=dict)
    outputs: dict[str, str] = field(default_factory=dict)
    violations: list[tuple] = field(default_factory=list)


def _run_id(run_ts: dt.datetime) -> str:
    """A run's identity in folder names: its run time in UTC, to the microsecond."""
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc)
    return run_ts.strftime("%Y%m%dT%H%M%S%fZ")


# ---------------------------------------------------------------------------------------------
# Validated customer orders, published as a dated snapshot


class RejectRateExceeded(RuntimeError):
    """A feed has too many invalid rows. ``report`` holds the counts of the refused run."""

    def __init__(self, message: str, report: JobReport):
        super().__init__(message)
        self.report = report


def _read_feed(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """A feed in any format. Headered CSV is read with ``schema``; its header must match."""
    if fmt != "csv":
        return read_format(spark, path, fmt)
    reader = spark.read.schema(schema).options(**CSV_DIALECT).option("header", "true")
    return reader.option("enforceSchema", "false").csv(path)


def customer_orders_job(
    spark: SparkSession,
    customers_path: str,
    orders_path: str,
    output_path: str,
    reject_path: str,
    run_ts: dt.datetime,
    fmt: str = "parquet",
    validate: bool = True,
    dedup: bool = True,
    max_error_pct: float | None = None,
) -> JobReport:
    """Validate, quarantine, join and publish the customer-orders snapshot of ``run_ts``'s date.

    Rejected rows (the exact complement of each validity rule, before dedup) are appended as
    CSV under ``<reject_path>/<entity>/run_date=...`` when there are any. The result is
    written as Parquet partitioned by ``processed_date``, replacing only that date's
    partition, which is empty when nothing joins. ``fmt`` may be headered CSV. With ``max_error_pct`` set, the run fails after writing its reject log when an
    entity's reject share exceeds it. ``validate`` and ``dedup`` switch those steps off.
    """
    report = JobReport("customer_orders")
    run_date = utc_date(run_ts)
    customers = lowercase_columns(_read_feed(spark, customers_path, fmt, PERSON_SCHEMA))
    orders = lowercase_columns(_read_feed(spark, orders_path, fmt, PERSON_ORDER_SCHEMA))
    feeds = {
        "customers": (customers, person_rule() if validate else F.lit(True), "cid"),
        "orders": (orders, order_rule() if validate else F.lit(True), "oid"),
    }
    kept = {}
    for entity, (df, rule, key) in feeds.items():
        flagged = df.withColumn("_ok", F.coalesce(rule, F.lit(False)))
        valid_rows = F.count_distinct(F.when(F.col("_ok"), F.col(key))) if dedup else F.count_if("_ok")
        stats = flagged.agg(
            F.count(F.lit(1)).alias("read"), F.count_if(~F.col("_ok")).alias("rejected"), valid_rows.alias("kept")
        ).collect()[0]
        report.counts[f"{entity}_read"] = stats["read"]
        report.counts[f"{entity}_rejected"] = stats["rejected"]
        report.counts[f"{entity}_kept"] = stats["kept"]
        if stats["rejected"]:
            append_rejects(
                flagged.filter(~F.col("_ok")).drop("_ok"), reject_path, entity, run_date, _run_id(run_ts)
            )
        valid = flagged.filter("_ok").drop("_ok")
        kept[entity] = keep_one_per_key(valid, [key]) if dedup else valid
    if max_error_pct is not None:
        for entity in feeds:
            read, rej = report.counts[f"{entity}_read"], report.counts[f"{entity}_rejected"]
            if read and rej * 100 > read * max_error_pct:
                report.counts.update(joined=0, written=0)
                raise RejectRateExceeded(f"{entity}: {rej} of {read} rows rejected, above {max_error_pct}%", report)
    joined = Observation("joined")
    result = customer_orders_snapshot(kept["customers"], kept["orders"], run_ts).observe(joined, F.count(F.lit(1)).alias("joined"))
    overwrite_partition(result, output_path, "processed_date", run_date)
    written = spark.read.parquet(f"{output_path.rstrip('/')}/processed_date={run_date}").count()
    # Spark skips the join, and with it the observation, once one side turns out to be empty.
    report.counts["joined"] = joined.get["joined"] if written else 0
    report.counts["written"] = written
    report.outputs = {"snapshot": output_path, "rejects": reject_path}
    log.info("customer_orders %s: %s", run_date, report.counts)
    return report


@dataclass(frozen=True)
class Delivery:
    """One full delivery of the id-keyed feeds."""

    run_ts: dt.datetime
    customers_path: str
    orders_path: str


def replay_customer_orders(
    spark: SparkSession,
    deliveries: list[Delivery],
    output_path: str,
    reject_path: str,
    fmt: str = "csv",
    max_error_pct: float = 10.0,
) -> list[JobReport]:
    """Run :func:`customer_orders_job` for every delivery in turn and report on each.

    A delivery with more than ``max_error_pct`` percent invalid rows in a feed publishes nothing:
    its rejects are logged, its report says ``passed`` 0, and the next delivery runs. A date shows
    its last passing delivery. Any other failure stops the replay; published dates stay whole, and
    running the same deliveries again gives the same result.
    """
    reports = []
    for delivery in deliveries:
        paths = (delivery.customers_path, delivery.orders_path, output_path, reject_path)
        try:
            report = customer_orders_job(spark, *paths, delivery.run_ts, fmt=fmt, max_error_pct=max_error_pct)
            report.counts["passed"] = 1
        except RejectRateExceeded as refused:
            log.warning("delivery of %s refused: %s", delivery.run_ts, refused)
            report = refused.report
            report.counts["passed"] = 0
        report.job = f"customer_orders {_run_id(delivery.run_ts)}"
        reports.append(report)
    return reports


# ---------------------------------------------------------------------------------------------
# Curation of one delivered load into keyed tables


def curation_job(
    spark: SparkSession,
    job_name: str,
    customers_path: str,
    orders_path: str,
    curated_customers_path: str,
    curated_orders_path: str,
    spend_path: str,
    run_ts: dt.datetime,
    database: str,
    fmt: str = "parquet",
    load_no: int | None = None,
) -> JobReport:
    """Curate one load from files: read both feeds and hand them to :func:`curate_load`.

    ``fmt`` is the format of the feeds, which may be headered CSV. With ``load_no`` only rows with
    that ``LoadNo`` are taken, for feeds that keep all their loads.
    """
    feeds = [_read_feed(spark, customers_path, fmt, CUSTOMER_SCHEMA), _read_feed(spark, orders_path, fmt, ORDER_SCHEMA)]
    if load_no is not None:
        feeds = [feed.filter(F.col("LoadNo") == load_no) for feed in feeds]
    return curate_load(
        spark, job_name, *feeds, curated_customers_path, curated_orders_path, spend_path, run_ts, database
    )


def curate_load(
    spark: SparkSession,
    job_name: str,
    customers: DataFrame,
    orders: DataFrame,
    curated_customers_path: str,
    curated_orders_path: str,
    spend_path: str,
    run_ts: dt.datetime,
    database: str,
    buckets: int | None = None,
) -> JobReport:
    """Clean one load and upsert it into ``curated_customers`` and ``curated_orders`` of
    ``database``; ``order_spend`` there becomes the load's spend per order.

    Cleaning drops rows with NULLs, with text columns holding a null token, and exact repeats.
    Upserts are keyed by CustId and OrderId with ``OpTs`` as precombine. Each run writes tables of
    its own under the three paths, the keyed ones bucketed by key, so that the next upsert shuffles
    the incoming load only. The three names switch to them after the last write: a run that fails
    before changes none, and repeating a run that failed while switching completes it.
    """
    report = JobReport(job_name)
    if not spark.catalog.databaseExists(database):
        raise ValueError(f"database {database!r} does not exist")
    cust = require_columns(customers, CUSTOMER_COLUMNS, "customers").select(*CUSTOMER_COLUMNS)
    ords = require_columns(orders, ORDER_COLUMNS, "orders").select(*ORDER_COLUMNS)
    # Row counts are observed while the upserts are written, not by extra passes.
    obs = {name: Observation(name) for name in ("c_read", "c_clean", "o_read", "o_clean")}
    one = F.count(F.lit(1))
    c_clean = clean_table(cust.observe(obs["c_read"], one.alias("customers_read"))).observe(
        obs["c_clean"], one.alias("customers_cleaned")
    )
    o_clean = clean_table(ords.observe(obs["o_read"], one.alias("orders_read"))).observe(
        obs["o_clean"], one.alias("orders_cleaned")
    )
    run = uuid.uuid4().hex[:12]
    n_buckets = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    for name, key, root, load in (
        ("curated_customers", "CustId", curated_customers_path, c_clean),
        ("curated_orders", "OrderId", curated_orders_path, o_clean),
    ):
        known = spark.table(f"{database}.{name}") if spark.catalog.tableExists(f"{database}.{name}") else None
        merged = upsert(known, stamp_history(load, run_ts), [key])
        path = f"{root.rstrip('/')}/run_{run}"
        merged.write.bucketBy(n_buckets, key).sortBy(key).option("path", path).saveAsTable(f"{database}.{name}__{run}")
        report.outputs[name] = path
    for o in obs.values():
        report.counts.update(o.get)
    report.outputs["order_spend"] = f"{spend_path.rstrip('/')}/run_{run}"
    order_spend(clean_table(ords)).write.option("path", report.outputs["order_spend"]).saveAsTable(f"{database}.order_spend__{run}")
    for name in report.outputs:
        show_table(spark, f"{database}.{name}", f"SELECT * FROM `{database}`.`{name}__{run}`")
    log.info("%s: %s", job_name, report.counts)
    return report


# ---------------------------------------------------------------------------------------------
# Ingest of one load as a named table


def ingest_job(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    run_ts: dt.datetime,
    table_name: str,
    path: str,
) -> JobReport:
    """Check the source, remove null, null-token and repeated rows, build the ``table`` that
    :data:`~ledgerloom.operators.enrich.TABLE_MAPPINGS` defines and publish it as the catalog table
    ``table_name`` (the database must exist)."""
    report = JobReport(f"ingest {table_name}")
    columns = source_columns(TABLE_MAPPINGS[table])
    require_columns(source, columns, table_name)
    src = require_rows(source.select(*columns), table_name)
    audit = cleaning_audit(src, columns, group_cols=()).collect()[0]
    report.counts.update({k: audit[k] for k in ("rows_read", "removed_null", "removed_token", "removed_repeat", "rows_kept")})
    # Shuffled before repeats are dropped, so that no task holds the rows of a whole file split.
    out = build_table(clean_table(src.repartition(*columns)), TABLE_MAPPINGS[table], run_ts)
    publish_table(out, table_name, path)
    remaining = cleaning_audit(spark.table(table_name), columns, group_cols=()).collect()[0]
    if remaining["removed_null"] or remaining["removed_repeat"]:
        raise RuntimeError(f"{table_name}: cleaning left {remaining.asDict()}")
    report.outputs = {"table": table_name, "path": path}
    log.info("%s: %s", report.job, report.counts)
    return report


def ingest_landed_orders(
    spark: SparkSession, lines: DataFrame, paths: list[str], run_ts: dt.datetime, table_name: str, path: str
) -> JobReport:
    """Ingest the landed order files ``paths`` (see :func:`ingest_job`). A file with a wrong header
    or without rows fails the job before anything is written; the message names it."""
    chosen = lines.filter(F.col("path").isin(paths))
    require_ok_files(file_verdicts(chosen))
    return ingest_job(spark, parse_landed_orders(chosen), "order", run_ts, table_name, path)


# ---------------------------------------------------------------------------------------------
# Type 2 order-summary history, one load per run


def history_load_job(
    spark: SparkSession,
    customers: DataFrame,
    orders: DataFrame,
    run_ts: dt.datetime,
    history_root: str,
    quarantine_root: str,
    table_name: str,
    load_no: int,
    buckets: int | None = None,
    refresh: bool = False,
) -> JobReport:
    """Merge one load's order summary into the history published as ``table_name``.

    The history is a :class:`~ledgerloom.plans.historytable.HistoryTable`: a run reads and writes
    active versions only, shuffles only the incoming load, and publishes only what breaks no
    invariant. Of two runs at once, one fails. Keys repeated within the load are quarantined
    (overwriting that load's quarantine partition, so a rerun adds nothing twice) and left out.
    Replaying a load leaves the history unchanged.

    With ``refresh`` the merged history is also brought up to the load's customers before it is
    stored: active lines whose customer now has another name, e-mail or region get a new version,
    whether or not the load sent the line again. Customers with several rows in the load are left out.
    """
    report = JobReport(f"history load {load_no}")
    table = HistoryTable(spark, table_name, history_root, SUMMARY_KEY, buckets)
    cust = clean_table(customers.select(*CUSTOMER_COLUMNS))
    # Repeated lines are dropped after the join, where the shuffle by version key brings them together
    # anyway. That key also spreads the lines of a customer with very many of them.
    lines = drop_null_tokens(drop_null_rows(orders.select(*ORDER_COLUMNS)))
    summary = lines.join(cust, "CustId", "inner").select(
        "CustId", "Name", "EmailId", "Region", "OrderId", "ItemName", "PricePerUnit", "Qty", "Date"
    )
    rows, active_run = summary.withColumn("_sent", F.lit(True)), table.run()
    if refresh and active_run:
        rows = rows.unionByName(_lines_to_refresh(table.active(), cust, run_ts).withColumn("_sent", F.lit(False)))
    in_load = Window.partitionBy(*SUMMARY_KEY)
    counted = dedup_rows(rows.repartition(table.buckets, *SUMMARY_KEY)).withColumn("_n", F.count_if("_sent").over(in_load))
    with table.staged(counted) as load:
        # A line to refresh gives way to the line that the load sent, unless that one is left out.
        incoming = load.where("_sent = (_n = 1)").drop("_n", "_sent")
        repeated = load.where("_sent and _n > 1").drop("_n", "_sent")
        write_parquet(
            repeated.withColumn("LoadNo", F.lit(load_no)),
            f"{quarantine_root.rstrip('/')}/LoadNo={load_no}",
            "overwrite",
        )

        def merged(active: DataFrame | None) -> DataFrame:
            return merge_load(active, incoming, SUMMARY_KEY, run_ts)

        report.violations = list(table.advance(merged, run_ts, str(load_no), read_run=active_run).violations.items())
        if refresh:
            report.counts = _refreshed_counts(load.where("not _sent and _n != 1"))
            log.info("%s: %s", report.job, report.counts)
    report.outputs = {"history": history_root, "table": table_name}
    return report


def _lines_to_refresh(active: DataFrame, customers: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Active lines whose customer now has other attributes, with the new ones.

    The customers are first compared with the attributes that the active lines hold, known by a
    64-bit hash. Only the lines of those that differ are moved, not the whole history.
    """
    spark, before = active.sparkSession, active.where(F.col("StartDate") < F.lit(run_ts))
    held = before.select(F.col("CustId").alias("_id"), F.xxhash64(*CUSTOMER_ATTRIBUTES).alias("_held")).distinct()
    now = _single_customers(customers)
    other = now.join(held, F.col("CustId") == F.col("_id")).where(F.xxhash64(*CUSTOMER_ATTRIBUTES) != F.col("_held"))
    # Stored, so that its size is known before the lines are joined and a small one is broadcast.
    path = work_dir(spark, "changed-customers")
    write_parquet(other.select(F.col("CustId").alias("_id"), F.struct(*CUSTOMER_ATTRIBUTES).alias("_now")).distinct(), path)
    # Null-safe, so that the lines of one large customer can be split.
    lines = before.join(spark.read.parquet(path), F.col("CustId").eqNullSafe(F.col("_id")))
    differs = F.struct(*CUSTOMER_ATTRIBUTES) != F.col("_now")
    return lines.where(differs).select("CustId", "_now.*", "OrderId", "ItemName", "PricePerUnit", "Qty", "Date")


def _single_customers(customers: DataFrame) -> DataFrame:
    """The cleaned customers that have one row only."""
    rows = customers.groupBy("CustId").agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*CUSTOMER_ATTRIBUTES)).alias("_v"))
    return rows.filter("_n = 1").select("CustId", "_v.*")


def _refreshed_counts(refreshed: DataFrame) -> dict[str, int]:
    stats = refreshed.agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("CustId").alias("customers")).first()
    return {"refreshed_customers": stats["customers"], "refreshed_lines": stats["lines"]}


def _changed_customers(previous_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    both = clean_table(
        previous_snapshot.select(*CUSTOMER_COLUMNS).withColumn("LoadNo", F.lit(1))
    ).unionByName(clean_table(new_snapshot.select(*CUSTOMER_COLUMNS).withColumn("LoadNo", F.lit(2))))
    return snapshot_changes(both).select("CustId", *CUSTOMER_ATTRIBUTES)


def refresh_history_table(
    table: HistoryTable, previous_snapshot: DataFrame, new_snapshot: DataFrame, run_ts: dt.datetime
) -> JobReport:
    """Re-version the active lines of customers whose attributes changed between two snapshots and
    publish the history again. With no change the published history stays as it is."""
    report = JobReport("customer_refresh", {"refreshed_customers": 0, "refreshed_lines": 0})
    changed = cut_lineage(_changed_customers(previous_snapshot, new_snapshot))
    if table.active() is not None and not changed.isEmpty():

        def refreshed(active: DataFrame) -> DataFrame:
            versions = refresh_changed_keys(active, changed, "CustId", CUSTOMER_ATTRIBUTES, run_ts)
            return versions.where("IsActive").repartition(table.buckets, *SUMMARY_KEY)

        run = table.advance(refreshed, run_ts)
        report.violations = list(run.violations.items())
        report.counts = _refreshed_counts(table.active().filter(F.col("StartDate") == F.lit(run_ts)))
    log.info("%s: %s", report.job, report.counts)
    return report


def customer_refresh_job(
    spark: SparkSession,
    history: DataFrame,
    previous_snapshot: DataFrame,
    new_snapshot: DataFrame,
    run_ts: dt.datetime,
    output_path: str,
) -> tuple[JobReport, DataFrame]:
    """Re-version the active history lines of customers whose attributes changed between two
    snapshots. With no change the history is returned untouched and nothing is written."""
    report = JobReport("customer_refresh")
    changed = _changed_customers(previous_snapshot, new_snapshot)
    affected = history.filter("IsActive").join(changed.select("CustId"), "CustId", "left_semi")
    stats = (
        changed.select(F.lit(1).alias("c"), F.lit(0).alias("a"))
        .unionByName(affected.select(F.lit(0).alias("c"), F.lit(1).alias("a")))
        .agg(F.sum("c").alias("changed"), F.sum("a").alias("affected"))
        .collect()[0]
    )
    report.counts = {"changed_customers": stats["changed"] or 0, "affected_lines": stats["affected"] or 0}
    log.info("customer_refresh: %s", report.counts)
    if not report.counts["changed_customers"]:
        return report, history
    refreshed = refresh_changed_keys(history, changed, "CustId", CUSTOMER_ATTRIBUTES, run_ts)
    write_parquet(refreshed, output_path)
    report.outputs = {"history": output_path}
    return report, spark.read.parquet(output_path)


def spend_job(
    spark: SparkSession, history: DataFrame, run_ts: dt.datetime, table_name: str, path: str
) -> tuple[JobReport, DataFrame]:
    """Overwrite the daily spend table from the active history, register it and report
    reconciliation violations."""
    report = JobReport("customer_spend")
    active = current(history)
    spend = build_table(daily_spend_by_name(active), TABLE_MAPPINGS["spend"], run_ts)
    published = publish_table(spend, table_name, path)
    violations_path = f"{path.rstrip('/')}_violations"
    write_parquet(spend_violations(published, active), violations_path)
    by_check = (
        spark.read.parquet(violations_path).groupBy("check").count().collect()
    )
    report.counts = {r["check"]: r["count"] for r in by_check}
    if report.counts:
        log.warning("customer_spend violations by check: %s", report.counts)
    report.outputs = {"table": table_name, "path": path, "violations": violations_path}
    return report, published


# ---------------------------------------------------------------------------------------------
# Reject log of the id-keyed feeds

REJECT_LOG_COLUMNS = ["entity", "cid", "fname", "lname", "oid", "oname", "run_date"]


def quarantine_invalid(
    people: DataFrame, person_orders: DataFrame, root: str, run_date: dt.date, run_id: str | None = None
) -> None:
    """Append the invalid rows of each id-keyed feed to its reject log under ``run_date``.

    A row is rejected when any rule is false or cannot be evaluated; repeated rows are each
    rejected. Nothing is written for a feed without rejects.
    """
    append_rejects(people.filter(~person_rule()), root, "customers", run_date, run_id)
    append_rejects(person_orders.filter(~order_rule()), root, "orders", run_date, run_id)


def read_reject_log(spark: SparkSession, root: str) -> DataFrame:
    """Both entities' reject logs in one frame, values as read, with ``entity``."""
    parts = []
    for entity, schema in (("customers", PERSON_SCHEMA), ("orders", PERSON_ORDER_SCHEMA)):
        try:
            df = read_rejects(spark, root, entity, schema)
            df.schema  # resolves the path; a log that was never written is skipped
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        parts.append(df.withColumn("entity", F.lit(entity)))
    if not parts:
        return spark.createDataFrame([], "entity string, cid bigint, fname string, lname string, oid bigint, oname string, run_date date")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    for c, t in (("cid", "bigint"), ("fname", "string"), ("lname", "string"), ("oid", "bigint"), ("oname", "string")):
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(t))
    return out.select(*REJECT_LOG_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Landed order files: typed rows beside quarantined lines


def landed_orders_job(lines: DataFrame, parsed_path: str, quarantine_path: str) -> JobReport:
    """Parse the first delivery of every landed order file into the typed order layout and
    write the lines that cannot be bound (wrong field count, bad price or quantity text) with
    their reasons and raw text beside the parsed rows."""
    report = JobReport("landed_orders")
    parsed_obs, quarantine_obs = Observation("parsed"), Observation("quarantined")
    write_parquet(
        accepted_order_lines(lines).observe(parsed_obs, F.count(F.lit(1)).alias("parsed")), parsed_path
    )
    write_parquet(
        quarantine_order_lines(lines).observe(quarantine_obs, F.count(F.lit(1)).alias("quarantined")),
        quarantine_path,
    )
    report.counts = {**parsed_obs.get, **quarantine_obs.get}
    report.outputs = {"parsed": parsed_path, "quarantine": quarantine_path}
    log.info("landed_orders: %s", report.counts)
    return report


# ---------------------------------------------------------------------------------------------
# Histories of all loads at once


def late_customer_history_job(
    snapshots: DataFrame, order_lines: DataFrame, table_name: str, path: str, quarantine_path: str
) -> tuple[JobReport, DataFrame]:
    """Publish the history of order lines joined to their customers, whichever came first.

    A line waits for its customer instead of being dropped; the report counts the waiting lines
    after each load. Keys that repeat within a load are left out of it and written to
    ``quarantine_path``. The table is registered once it is written.
    """
    report = JobReport("late customer history")
    loads = load_times(order_lines)
    customers, lines = cut_lineage(customer_history(snapshots)), cut_lineage(order_line_history(order_lines))
    _, repeated_customers = repeated_keys(clean_customer_loads(snapshots), ["CustId"], ["LoadNo"])
    _, repeated_lines = repeated_keys(clean_order_loads(order_lines), SUMMARY_KEY, ["LoadNo"])
    write_parquet(repeated_customers, f"{quarantine_path.rstrip('/')}/customers")
    write_parquet(repeated_lines, f"{quarantine_path.rstrip('/')}/orders")
    waiting = lines_waiting(lines, customers, loads).collect()
    report.counts = {f"waiting_after_{r.LoadNo}": r.n_waiting for r in waiting}
    columns = ["CustId", *CUSTOMER_ATTRIBUTES, "OrderId", "ItemName", "PricePerUnit", "Qty", "Date"]
    published = publish_table(join_histories(lines, customers, "CustId", columns), table_name, path)
    log.info("%s: %s", report.job, report.counts)
    return report, published


def customer_orders_history_job(
    people: DataFrame, orders: DataFrame, table_name: str, path: str, reject_path: str, max_error_pct: float = 10.0
) -> tuple[list[JobReport], DataFrame]:
    """Publish one history of the customer orders in dated full deliveries.

    It shows when each order appeared, changed or was cancelled. A delivery with more than
    ``max_error_pct`` percent invalid rows in a feed changes nothing. Rejected rows are logged under
    each delivery's date. Reports, one per delivery: orders added, changed and closed, and ``passed``.
    """
    feeds = {"customers": (people, person_rule()), "orders": (orders, order_rule())}
    failed = set()
    for feed, rule in feeds.values():
        rates = feed.groupBy("LoadNo").agg(F.count(F.lit(1)).alias("n"), F.count_if(~rule).alias("bad")).collect()
        failed |= {r.LoadNo for r in rates if r.bad * 100 > r.n * max_error_pct}
    times = dict(load_times(people)) | dict(load_times(orders))
    for load, ts in sorted(times.items()):
        for entity, (feed, rule) in feeds.items():
            rejects = feed.where((F.col("LoadNo") == load) & ~rule).drop("LoadNo", "LoadTs")
            append_rejects(rejects, reject_path, entity, utc_date(ts), _run_id(ts))
    passing = [(load, ts) for load, ts in sorted(times.items()) if load not in failed]
    passed = F.col("LoadNo").isin([load for load, _ in passing])
    customers = keep_one_per_key(people.where(person_rule() & passed).select("LoadNo", "cid", "fname", "lname"), ["LoadNo", "cid"])
    valid = keep_one_per_key(orders.where(order_rule() & passed).select("LoadNo", "oid", "cid", "oname"), ["LoadNo", "oid"])
    named = with_full_name(customers).select(F.struct("LoadNo", "cid").alias("_key"), "fname", "lname", "full_name")
    # Null-safe, so that the orders of one large customer can be split.
    joined = valid.join(named, F.struct("LoadNo", "cid").eqNullSafe(F.col("_key")))
    history = replay_presence(joined.select("LoadNo", "cid", "fname", "lname", "full_name", "oid", "oname"), ["oid"], passing)
    published = publish_table(history, table_name, path)
    opened = published.select(F.col("StartDate").alias("at"), "oid", F.lit(1).alias("o"), F.lit(0).alias("c"))
    ended = published.where("EndDate is not null").select(F.col("EndDate").alias("at"), "oid", F.lit(0).alias("o"), F.lit(1).alias("c"))
    per_order = opened.unionByName(ended).groupBy("at", "oid").agg(F.sum("o").alias("o"), F.sum("c").alias("c"))
    kinds = {"added": "o = 1 and c = 0", "changed": "o = 1 and c = 1", "closed": "o = 0 and c = 1"}
    moves = per_order.groupBy("at").agg(*[F.count_if(F.expr(rule)).alias(name) for name, rule in kinds.items()])
    found = {r["at"]: r.asDict() for r in moves.collect()}
    reports = []
    for load, ts in sorted(times.items()):
        counts = {name: found.get(ts, {}).get(name, 0) for name in ("added", "changed", "closed")}
        reports.append(JobReport(f"customer orders history {load}", counts | {"passed": int(load not in failed)}))
        log.info("%s: %s", reports[-1].job, reports[-1].counts)
    return reports, published


# ---------------------------------------------------------------------------------------------
# One load through ingest, history and spend


def history_cycle(
    spark: SparkSession,
    customers: DataFrame,
    orders: DataFrame,
    load_no: int,
    run_ts: dt.datetime,
    database: str,
    root: str,
) -> dict[str, JobReport]:
    """Run one delivered load through the chain of jobs: ingest customers and orders as named
    tables, merge the ingested load into the order-summary history, refresh the lines of changed
    customers, and publish daily spend from the new history. Each job reads what the previous one published by name."""
    reports = {}
    reports["customers"] = ingest_job(
        spark, customers, "customer", run_ts, f"{database}.customers_raw", f"{root}/customers_raw/{load_no}"
    )
    reports["orders"] = ingest_job(
        spark, orders, "order", run_ts, f"{database}.orders_raw", f"{root}/orders_raw/{load_no}"
    )
    reports["history"] = history_load_job(
        spark,
        spark.table(f"{database}.customers_raw"),
        spark.table(f"{database}.orders_raw"),
        run_ts,
        f"{root}/history",
        f"{root}/quarantine",
        f"{database}.order_history",
        load_no,
        refresh=True,
    )
    reports["spend"], _ = spend_job(
        spark, spark.table(f"{database}.order_history"), run_ts, f"{database}.customer_spend", f"{root}/spend/{load_no}"
    )
    return reports
