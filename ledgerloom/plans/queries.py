"""Named queries over a folder of delivered tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Queries that publish files write them
to a fresh folder under the cluster's shared folder (``spark.checkpoint.dir``) and return what
they published, read back.

Tables: ``cust_snapshots`` (one customer snapshot per load), ``order_lines`` (order lines per
load), ``people`` and ``person_orders`` (id-keyed feeds) and ``landed_lines`` (raw CSV lines).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import enrich, history, quality, spend, upsert
from ledgerloom.plans import jobs, landedfiles
from ledgerloom.plans.loads import (
    CUSTOMER_KEY,
    SUMMARY_KEY,
    clean_customer_loads,
    clean_order_loads,
    customer_history,
    load_time,
    load_times,
    order_history,
    summary_loads,
    unique_keys_per_load,
)
from ledgerloom.session import cut_lineage, work_dir
from ledgerloom.sinks import publish_table, read_back, read_csv, write_csv, write_format
from ledgerloom.sources.tables import (
    CUSTOMER_COLUMNS,
    ORDER_COLUMNS,
    ORDER_TEXT_COLUMNS,
    lowercase_columns,
    read_format,
    read_table,
)

UTC = dt.timezone.utc
# The run time of the id-keyed customer-orders job when none is given.
DEFAULT_RUN_TS = dt.datetime(2025, 3, 1, 2, 0, tzinfo=UTC)
# Instants at which the history is shown as it stood.
HISTORY_AS_OF_TS = dt.datetime(2025, 4, 1, 2, 0, tzinfo=UTC)
SPEND_AS_OF_TS = dt.datetime(2025, 5, 15, 0, 0, tzinfo=UTC)
# Time of the run that maps the order table.
MAPPING_RUN_TS = dt.datetime(2025, 7, 1, 2, 0, tzinfo=UTC)
DEFAULT_LOAD = 1
CATALOG_DATABASE = "curated"

SUMMARY_COLUMNS = ["CustId", "Name", "EmailId", "Region", "OrderId", "ItemName", "PricePerUnit", "Qty", "Date"]


def _tables(spark: SparkSession, folder: str):
    return lambda name: read_table(spark, folder, name)


def ensure_database(spark: SparkSession, name: str = CATALOG_DATABASE) -> str:
    """Create the catalog database the publishing queries register into, if missing."""
    if not spark.catalog.databaseExists(name):
        location = work_dir(spark, f"db-{name}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


# ---------------------------------------------------------------------------------------------
# Cleaning and quality of the delivered loads


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with no NULL in any column; blanks, tokens and zeros stay."""
    return quality.drop_null_rows(read_table(spark, folder, "order_lines"))


def drop_null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose text columns hold no spelled-out null token (numeric columns are never compared with text)."""
    return quality.drop_null_tokens(read_table(spark, folder, "order_lines"), ORDER_TEXT_COLUMNS)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """All order lines without NULLs and null tokens, exact repeats (all eight columns) kept once."""
    return quality.clean_table(read_table(spark, folder, "order_lines").repartition(*SUMMARY_KEY))


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """All customer snapshot rows without NULLs and null tokens, exact repeats kept once."""
    return quality.clean_table(read_table(spark, folder, "cust_snapshots"))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and load: rows read, removed as NULL, as null token and as repeat, and kept."""
    t = _tables(spark, folder)
    cust = quality.cleaning_audit(t("cust_snapshots"), CUSTOMER_COLUMNS).withColumn(
        "table_name", F.lit("cust_snapshots")
    )
    orders = quality.cleaning_audit(t("order_lines"), ORDER_COLUMNS).withColumn(
        "table_name", F.lit("order_lines")
    )
    cols = ["table_name", "LoadNo", "rows_read", "removed_null", "removed_token", "removed_repeat", "rows_kept", "empty_warning"]
    return cust.select(*cols).unionByName(orders.select(*cols))


def business_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line flagged valid when price and quantity are positive and the date is a real yyyy-MM-dd day."""
    return quality.flag_valid(read_table(spark, folder, "order_lines"), quality.order_line_rule())


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line failing a rule, with all its reasons sorted."""
    return quality.reject_reasons(read_table(spark, folder, "order_lines"))


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected order lines per load and reason."""
    rejected = quality.reject_reasons(read_table(spark, folder, "order_lines"))
    return quality.reason_counts(rejected).select("LoadNo", "reason", "n_lines")


def order_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned order lines per load by months of lateness of their order date."""
    lines = clean_order_loads(read_table(spark, folder, "order_lines"))
    return quality.lateness_by_load(lines).select("LoadNo", "months_late", "n_lines")


def conflicting_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids delivered with two or more different rows inside one load."""
    cleaned = clean_customer_loads(read_table(spark, folder, "cust_snapshots"))
    return quality.conflicting_keys(cleaned.drop("LoadTs"), "CustId")


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids on order lines that no snapshot ever delivered, with line count and first load."""
    t = _tables(spark, folder)
    return enrich.orphan_order_customers(t("order_lines"), t("cust_snapshots")).select(
        "CustId", "n_lines", "first_load"
    )


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered customer ids that no order line refers to, with last load and number of loads."""
    t = _tables(spark, folder)
    return enrich.customers_without_orders(t("cust_snapshots"), t("order_lines")).select(
        "CustId", "last_load", "n_loads"
    )


def line_total(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with its exact amount, unit price times quantity."""
    return spend.with_line_total(read_table(spark, folder, "order_lines"))


def order_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per-order spend over all loads; a line re-sent unchanged counts once."""
    lines = read_table(spark, folder, "order_lines").select(*ORDER_COLUMNS)
    cleaned = quality.clean_table(lines.repartition("OrderId"))
    return spend.order_spend(cleaned)


# ---------------------------------------------------------------------------------------------
# Id-keyed feeds: validation, dedup, join


def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The id-keyed order feed with exact repeated rows kept once."""
    return quality.dedup_rows(read_table(spark, folder, "person_orders"))


def validate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Valid id-keyed customers (positive id, non-blank names), one per id."""
    return quality.valid_people(read_table(spark, folder, "people"))


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Valid id-keyed orders (positive ids, non-blank label), one per order id."""
    return quality.valid_person_orders(read_table(spark, folder, "person_orders"))


def reject_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every id-keyed order row flagged valid or not; the two parts cover the feed exactly."""
    return quality.flag_valid(read_table(spark, folder, "person_orders"), quality.order_rule())


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer id of the raw id-keyed feed, without validation."""
    return quality.keep_one_per_key(read_table(spark, folder, "people"), ["cid"])


def full_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every id-keyed customer with its display name."""
    return enrich.with_full_name(read_table(spark, folder, "people"))


def customer_order_join(spark: SparkSession, folder: str) -> DataFrame:
    """Valid orders joined to valid customers with the customer's display name."""
    t = _tables(spark, folder)
    return enrich.customer_order_join(
        quality.valid_people(t("people")), quality.valid_person_orders(t("person_orders"))
    )


def order_count_window(spark: SparkSession, folder: str) -> DataFrame:
    """Every id-keyed order row with the number of orders of its customer."""
    return enrich.with_key_count(read_table(spark, folder, "person_orders"), "cid", "oid", "order_count")


def customer_orders_snapshot(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The customer-orders result without publishing it."""
    t = _tables(spark, folder)
    return enrich.customer_orders_snapshot(
        quality.valid_people(t("people")), quality.valid_person_orders(t("person_orders")), run_ts
    )


def error_rate_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rejected rows per id-keyed feed, passed against a 10 percent ceiling."""
    t = _tables(spark, folder)
    return quality.error_rates(
        {
            "customers": (t("people"), quality.person_rule()),
            "orders": (t("person_orders"), quality.order_rule()),
        }
    )


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each stage of the customer-orders job, in one small table."""
    t = _tables(spark, folder)
    return quality.stage_counts(t("people"), t("person_orders"))


def customer_orders_job(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Run the customer-orders job into a fresh folder and return the published date."""
    out = work_dir(spark, "customer-orders")
    jobs.customer_orders_job(
        spark,
        f"{folder.rstrip('/')}/people.parquet",
        f"{folder.rstrip('/')}/person_orders.parquet",
        f"{out}/snapshot",
        f"{out}/rejects",
        run_ts,
    )
    run_date = enrich.utc_date(run_ts)
    return (
        spark.read.parquet(f"{out}/snapshot")
        .filter(F.col("processed_date") == F.lit(run_date))
        .select("cid", "fname", "lname", "full_name", "oid", "oname", "order_count", "processed_date")
    )


def reject_log(spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Quarantine invalid rows of both id-keyed feeds under the run date and read the log."""
    root = work_dir(spark, "reject-log")
    t = _tables(spark, folder)
    jobs.quarantine_invalid(t("people"), t("person_orders"), root, enrich.utc_date(run_ts))
    return jobs.read_reject_log(spark, root)


# ---------------------------------------------------------------------------------------------
# Landed CSV lines


def typed_parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Run the landing job (typed rows beside quarantined lines) and return the quarantine."""
    out = work_dir(spark, "landed-orders")
    report = jobs.landed_orders_job(
        read_table(spark, folder, "landed_lines"), f"{out}/parsed", f"{out}/quarantine"
    )
    return spark.read.parquet(report.outputs["quarantine"]).select("path", "line_no", "line", "reasons")


def refused_file_recovery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows of landed files that were refused only for the order or case of their columns."""
    report = landedfiles.recover_refused_files(spark, read_table(spark, folder, "landed_lines"), work_dir(spark, "recovered"))
    return spark.read.parquet(report.outputs["orders"]).drop("arrived_at")


def landed_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order history kept by the landed customer and order files, in two runs as they arrived."""
    lines, out = read_table(spark, folder, "landed_lines"), work_dir(spark, "landed-history-run")
    db = ensure_database(spark, f"landed_{out.rsplit('-', 1)[-1]}")
    half = lines.agg(F.expr("timestamp_micros(cast(avg(unix_micros(arrived_at)) as bigint))")).first()[0]
    for landed_by_now in (lines.where(F.col("arrived_at") <= F.lit(half)), lines):
        _, history = landedfiles.landed_history_job(spark, landed_by_now, f"{db}.order_history", f"{db}.customer_spend", out)
    return history


# ---------------------------------------------------------------------------------------------
# Stored tables, CSV export and the catalog


def lowercase_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The customer snapshot table read by format name with lower-case column names."""
    path = f"{folder.rstrip('/')}/cust_snapshots.parquet"
    return lowercase_columns(read_format(spark, path, "parquet"))


def csv_export_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The customer snapshot table exported as CSV and read back unchanged."""
    table = read_table(spark, folder, "cust_snapshots")
    path = work_dir(spark, "csv-export")
    write_csv(table, path, "overwrite")
    return read_csv(spark, path, table.schema)


def format_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The order-line table written in each storage format and read back from all of them."""
    table = read_table(spark, folder, "order_lines")
    read = []
    for fmt in ("parquet", "csv", "json", "orc"):
        path = work_dir(spark, f"format-{fmt}")
        write_format(table, path, fmt, "overwrite")
        read.append(read_back(spark, path, table.schema, fmt).select(F.lit(fmt).alias("format"), *table.columns))
    return reduce(DataFrame.unionAll, read)


def column_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """The order table built from its column mapping, with the time of the run added."""
    return enrich.build_table(read_table(spark, folder, "order_lines"), enrich.TABLE_MAPPINGS["order"], MAPPING_RUN_TS)


def catalog_register(spark: SparkSession, folder: str) -> DataFrame:
    """The order-line table published as a named catalog table and read back by name."""
    db = ensure_database(spark)
    table = read_table(spark, folder, "order_lines")
    return publish_table(table, f"{db}.order_lines", work_dir(spark, "order-lines"))


# ---------------------------------------------------------------------------------------------
# Keyed upserts over the six loads


def _stamped_loads(df: DataFrame) -> DataFrame:
    return history.stamp_history(df.drop("LoadNo"), F.col("LoadTs")).drop("LoadTs")


def customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Customers keyed by CustId after upserting loads 1..6 in order (latest delivery wins).

    All loads are reduced in one aggregation; this equals applying the loads one by one
    because the greatest load time wins either way.
    """
    loads = clean_customer_loads(read_table(spark, folder, "cust_snapshots"))
    return _write_keyed(spark, upsert.latest_per_key(_stamped_loads(loads), CUSTOMER_KEY), "customers")


def order_line_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines keyed by (OrderId, ItemName) after upserting loads 1..6: corrections replace, replays change nothing."""
    loads = clean_order_loads(read_table(spark, folder, "order_lines"), cluster_by=["OrderId", "ItemName"])
    return _write_keyed(spark, upsert.latest_per_key(_stamped_loads(loads), ["OrderId", "ItemName"]), "order-lines")


def order_upsert_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Orders keyed by OrderId alone after upserting loads 1..6: one surviving line per order."""
    loads = clean_order_loads(read_table(spark, folder, "order_lines"), cluster_by=["OrderId"])
    return _write_keyed(spark, upsert.latest_per_key(_stamped_loads(loads), ["OrderId"]), "orders")


def _write_keyed(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = work_dir(spark, f"keyed-{name}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_lifetime_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: orders, lines and spend of the curated order-line table."""
    loads = clean_order_loads(read_table(spark, folder, "order_lines"), cluster_by=["OrderId", "ItemName"])
    curated = upsert.latest_per_key(_stamped_loads(loads), ["OrderId", "ItemName"])
    return spend.customer_lifetime(curated)


def curation_job(spark: SparkSession, folder: str, load: int = DEFAULT_LOAD) -> DataFrame:
    """Run the curation job on one delivered load and return the published per-order spend."""
    root = folder.rstrip("/")
    out = work_dir(spark, "curation")
    # Standing tables of its own: other loads curated in this session do not mix in.
    db = ensure_database(spark, f"curation_{out.rsplit('-', 1)[-1]}")
    jobs.curation_job(
        spark,
        f"curation-load-{load}",
        f"{root}/cust_snapshots.parquet",
        f"{root}/order_lines.parquet",
        f"{out}/customers",
        f"{out}/orders",
        f"{out}/spend",
        load_time(read_table(spark, folder, "order_lines").filter(F.col("LoadNo") == load), load),
        db,
        load_no=load,
    )
    return spark.table(f"{db}.order_spend")


# ---------------------------------------------------------------------------------------------
# Ingest jobs


def customer_ingest_job(spark: SparkSession, folder: str, load: int = DEFAULT_LOAD) -> DataFrame:
    """One customer snapshot ingested (checked, cleaned, stamped) as a named table."""
    db = ensure_database(spark)
    snap = read_table(spark, folder, "cust_snapshots").filter(F.col("LoadNo") == load)
    jobs.ingest_job(spark, snap, "customer", load_time(snap, load), f"{db}.customers_raw", work_dir(spark, "customers-raw"))
    return spark.table(f"{db}.customers_raw")


def order_ingest_job(spark: SparkSession, folder: str, load: int = DEFAULT_LOAD) -> DataFrame:
    """One order load ingested (checked, cleaned, stamped) as a named table."""
    db = ensure_database(spark)
    lines = read_table(spark, folder, "order_lines").filter(F.col("LoadNo") == load)
    jobs.ingest_job(spark, lines, "order", load_time(lines, load), f"{db}.orders_raw", work_dir(spark, "orders-raw"))
    return spark.table(f"{db}.orders_raw")


# ---------------------------------------------------------------------------------------------
# Order summary and its type 2 history


def order_summary_join(spark: SparkSession, folder: str, load: int = DEFAULT_LOAD) -> DataFrame:
    """One load's cleaned customers joined to its cleaned order lines."""
    t = _tables(spark, folder)
    return summary_loads(t("cust_snapshots"), t("order_lines"), load).select(*SUMMARY_COLUMNS)


def scd2_stamp(spark: SparkSession, folder: str, load: int = DEFAULT_LOAD) -> DataFrame:
    """One delivered customer load with the four history columns appended."""
    snap = read_table(spark, folder, "cust_snapshots").filter(F.col("LoadNo") == load)
    return history.stamp_history(snap.select(*CUSTOMER_COLUMNS, "LoadTs"), F.col("LoadTs")).drop("LoadTs")


def _history(
    spark: SparkSession, folder: str, through_load: int | None = None, stored: bool = False
) -> DataFrame:
    """The order-summary history; with ``stored`` it is written once to the shared checkpoint
    folder, so a query that reads it several times does not rebuild it for each read."""
    t = _tables(spark, folder)
    h = order_history(t("cust_snapshots"), t("order_lines"), through_load)
    return cut_lineage(h) if stored else h


def order_history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the order-summary history after all loads, built in one pass."""
    return _history(spark, folder)


def change_classify(spark: SparkSession, folder: str, load: int = 2) -> DataFrame:
    """Each key of a load's order summary labelled new, changed, unchanged or duplicate against the active history."""
    t = _tables(spark, folder)
    active = history.current(_history(spark, folder, load - 1))
    incoming = summary_loads(t("cust_snapshots"), t("order_lines"), load).select(*SUMMARY_COLUMNS)
    tracked = [c for c in SUMMARY_COLUMNS if c not in SUMMARY_KEY]
    return history.classify_changes(active, incoming, SUMMARY_KEY, tracked)


def scd2_merge(spark: SparkSession, folder: str, load: int = 2) -> DataFrame:
    """Merge load ``load`` into the history left by the loads before it."""
    t = _tables(spark, folder)
    before = _history(spark, folder, load - 1)
    summary = summary_loads(t("cust_snapshots"), t("order_lines"), load)
    incoming = unique_keys_per_load(summary, SUMMARY_KEY).select(*SUMMARY_COLUMNS)
    return history.merge_load(before, incoming, SUMMARY_KEY, load_time(t("order_lines"), load))


def _history_runs(spark: SparkSession, folder: str, through_load: int | None = None) -> tuple[str, str, dict[int, jobs.JobReport]]:
    """Run the per-load history job for each load in order: table name, its folder, and reports by load."""
    db = ensure_database(spark)
    t = _tables(spark, folder)
    snap, lines = t("cust_snapshots"), t("order_lines")
    root = work_dir(spark, "order-history")
    name = f"{db}.order_history_{root.rsplit('-', 1)[-1]}"
    reports = {}
    for load, ts in load_times(lines):
        if through_load is None or load <= through_load:
            in_load = F.col("LoadNo") == load
            reports[load] = jobs.history_load_job(
                spark, snap.filter(in_load), lines.filter(in_load), ts, f"{root}/versions", f"{root}/quarantine", name, load
            )
    return name, f"{root}/versions", reports


def order_summary_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the per-load history job for loads 1..6 in order and return the published table."""
    return spark.table(_history_runs(spark, folder)[0])


def late_customer_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """History of order lines with their customers, lines waiting for customers that come later."""
    t, db, root = _tables(spark, folder), ensure_database(spark), work_dir(spark, "late-customers")
    name = f"{db}.late_customer_history"
    return jobs.late_customer_history_job(t("cust_snapshots"), t("order_lines"), name, f"{root}/history", f"{root}/quarantine")[1]


def customer_orders_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """When each id-keyed customer order appeared, changed or was cancelled over the dated deliveries."""
    t, db, root = _tables(spark, folder), ensure_database(spark), work_dir(spark, "customer-orders-history")
    name = f"{db}.customer_orders_history"
    return jobs.customer_orders_history_job(t("people_loads"), t("person_order_loads"), name, f"{root}/history", f"{root}/rejects")[1]


def history_cycle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run loads 1..6 through ingest, history merge, customer refresh and daily spend; return the history."""
    t = _tables(spark, folder)
    snap, lines = t("cust_snapshots"), t("order_lines")
    root = work_dir(spark, "history-cycle")
    db = ensure_database(spark, f"{CATALOG_DATABASE}_cycle_{root.rsplit('-', 1)[-1]}")
    for load, ts in load_times(lines):
        in_load = F.col("LoadNo") == load
        jobs.history_cycle(spark, snap.filter(in_load), lines.filter(in_load), load, ts, db, root)
    return spark.table(f"{db}.order_history")


def customer_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of customer attributes over all snapshots."""
    return customer_history(read_table(spark, folder, "cust_snapshots"))


def customer_history_as_of(spark: SparkSession, folder: str, ts: dt.datetime = HISTORY_AS_OF_TS) -> DataFrame:
    """Customer attributes as they stood at an instant, from the customer type 2 history."""
    return history.as_of(customer_history(read_table(spark, folder, "cust_snapshots")), ts)


def customer_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Customers new or changed between consecutive snapshots."""
    cleaned = clean_customer_loads(read_table(spark, folder, "cust_snapshots")).drop("LoadTs")
    return history.snapshot_changes(cleaned).select("LoadNo", "CustId", "change")


def affected_orders(spark: SparkSession, folder: str, load: int = 2) -> DataFrame:
    """Active history lines of customers whose attributes changed in a load."""
    h = _history(spark, folder, load - 1)
    cleaned = clean_customer_loads(read_table(spark, folder, "cust_snapshots")).drop("LoadTs")
    changed = history.snapshot_changes(cleaned.filter(F.col("LoadNo").isin(load - 1, load))).filter(
        F.col("LoadNo") == load
    )
    return h.filter("IsActive").join(changed.select("CustId"), "CustId", "left_semi")


def scd2_current(spark: SparkSession, folder: str) -> DataFrame:
    """The active version of every customer-order line."""
    return history.current(_history(spark, folder))


def scd2_as_of(spark: SparkSession, folder: str, ts: dt.datetime = HISTORY_AS_OF_TS) -> DataFrame:
    """The history as it stood at an instant."""
    return history.as_of(_history(spark, folder), ts)


def scd2_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of the type 2 invariants in the history as each load's run stored it."""
    reports = _history_runs(spark, folder)[2]
    found = [(load, check, count) for load, report in reports.items() for check, count in report.violations]
    return spark.createDataFrame(found, "LoadNo int, check string, violations bigint")


def spend_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Per load, the published daily spend figures that it changed or removed."""
    return history.restated_totals(
        _history(spark, folder), ["Name", "Date"], spend.line_amount(), load_times(read_table(spark, folder, "order_lines"))
    )


def order_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Per load time: order lines re-sent with another price or quantity, and the change of
    their line amounts."""
    from ledgerloom.operators.spend import line_amount

    fixes = history.value_corrections(
        _history(spark, folder), SUMMARY_KEY, ["PricePerUnit", "Qty"], line_amount()
    )
    return fixes.groupBy("StartDate").agg(
        F.count(F.lit(1)).alias("n_corrected"), F.sum("amount_change").alias("amount_change")
    ).select(F.col("StartDate").alias("LoadTs"), "n_corrected", "amount_change")


def date_partitioned_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the active history partitioned by order date and read it back by name, every Date
    as its exact text."""
    db = ensure_database(spark)
    active = _history(spark, folder).filter("IsActive")
    return publish_table(active, f"{db}.history_by_date", work_dir(spark, "history-by-date"), partition_by=["Date"])


# ---------------------------------------------------------------------------------------------
# Spend from the history


def _active(spark: SparkSession, folder: str) -> DataFrame:
    return history.current(_history(spark, folder))


def customer_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish daily spend per customer name from the active history as a named table and return it."""
    db = ensure_database(spark)
    lines = read_table(spark, folder, "order_lines")
    last_load = load_times(lines)[-1][1]
    _, published = jobs.spend_job(
        spark, _history(spark, folder, stored=True), last_load, f"{db}.customer_spend", work_dir(spark, "customer-spend")
    )
    return published


def customer_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per customer name and order date over the active history."""
    return spend.daily_spend_by_name(_active(spark, folder))


def region_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per region and order date over the active history; the region is the version's own."""
    return spend.spend_by(_active(spark, folder), ["Region", "Date"])


def customer_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per customer name and calendar month over the active history."""
    return spend.monthly_spend_by_name(_active(spark, folder))


def customer_total_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and active line count per customer name."""
    return spend.spend_by(_active(spark, folder), ["Name"], count_name="n_lines", skip_null_amounts=False)


def customer_spend_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and active line count per customer id and order date."""
    return spend.spend_by(_active(spark, folder), ["CustId", "Date"], count_name="n_lines", skip_null_amounts=False)


def spend_as_of(spark: SparkSession, folder: str, ts: dt.datetime = SPEND_AS_OF_TS) -> DataFrame:
    """Daily spend per customer name from the history as it stood at an instant."""
    return spend.daily_spend_by_name(history.as_of(_history(spark, folder), ts))


def spend_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the published daily spend against the active history."""
    active = history.current(_history(spark, folder, stored=True))
    return spend.spend_violations(spend.daily_spend_by_name(active), active)
