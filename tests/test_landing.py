"""Landed files merged into curated tables, and deliveries replayed date by date."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerloom.operators import quality
from ledgerloom.operators.enrich import TABLE_MAPPINGS, build_table
from ledgerloom.plans import jobs
from ledgerloom.plans.landing import Landing, curate_landed_files
from ledgerloom.session import work_dir
from ledgerloom.sinks import overwrite_partition
from tests.helpers import rows_of

UTC = dt.timezone.utc
CUSTOMERS, ORDERS = "CustId,Name,EmailId,Region", "OrderId,ItemName,PricePerUnit,Qty,Date,CustId"
# Made-up files: folder, day of arrival, name, lines.
FILES = [
    ("customers", 3, "b.csv", [CUSTOMERS, "C1,Ann New,a@x,North", "C2,Null,b@x,East", "C3, Cy ,c@x,West"]),
    ("customers", 1, "a.csv", [CUSTOMERS, "C1,Ann Old,a@x,South", "C2,Bo,b@x,East", ""]),
    ("customers", 5, "a.csv", [CUSTOMERS, "C1,Ann Late,a@x,South"]),  # the same name again adds nothing
    ("customers", 6, "lower.csv", [CUSTOMERS.lower(), "C1,Refused,a@x,South"]),
    ("orders", 2, "o1.csv", ["﻿" + ORDERS, "O1,pen,1.50,2,2025-01-01,C1", "O1,pen,1.50,2,2025-01-01,C1", "O2,ink,x,1,2025-01-01,C2"]),
    ("orders", 4, "o2.csv", [ORDERS, "O1,pen,1.50,2,2025-01-01,C1", "O3,cap,3,1,2025-01-02,C3", "O4,cap,3,1,2025-01-02,C9"]),
    ("orders", 4, "o3.csv", [ORDERS]),
]


@pytest.fixture(scope="module")
def landings(spark):
    root = work_dir(spark, "landing")
    for entity in ("customers", "orders"):
        rows = [(dt.datetime(2025, 1, day, tzinfo=UTC), name, "\n".join(lines)) for e, day, name, lines in FILES if e == entity]
        table = spark.createDataFrame(rows, "arrived_at timestamp, file string, value string")
        table.repartition("arrived_at", "file").write.partitionBy("arrived_at", "file").text(f"{root}/{entity}")
    return [Landing(f"{root}/{entity}", F.col("file"), F.col("arrived_at")) for entity in ("customers", "orders")]


EXPECTED = {("C1", "Ann New", "North", "O1", "pen"), ("C3", " Cy ", "West", "O3", "cap")}


@pytest.mark.parametrize("order", [None, ["o2.csv", "b.csv", "lower.csv", "a.csv", "o3.csv", "o1.csv"], ["a.csv", "o1.csv", "o2.csv", "b.csv", "a.csv"]])
def test_files_may_come_in_any_order(spark, landings, order):
    out = work_dir(spark, "curated")
    paths = (f"{out}/customers", f"{out}/orders", f"{out}/summary")
    runs = [None] if order is None else [[name] for name in order]
    refused = [v for files in runs for v in curate_landed_files(spark, *landings, *paths, files=files, buckets=4).violations]
    summary = spark.read.parquet(paths[2]).select("CustId", "Name", "Region", "OrderId", "ItemName").collect()
    assert len(summary) == 2 and {tuple(r) for r in summary} == EXPECTED
    assert spark.read.parquet(paths[0]).count() == 3
    if order is None or len(order) == 6:
        assert sorted(refused) == [("lower.csv", "bad_header"), ("o3.csv", "empty")]


def test_missing_or_empty_landing_folder_fails(spark, landings, tmp_path):
    out = work_dir(spark, "curated")
    paths = (f"{out}/customers", f"{out}/orders", f"{out}/summary")
    with pytest.raises(PySparkException):
        curate_landed_files(spark, Landing(f"{out}/nowhere"), landings[1], *paths)
    with pytest.raises(ValueError, match="holds no files"):
        curate_landed_files(spark, landings[0], Landing(str(tmp_path)), *paths)


def test_names_and_times_of_plain_files(spark, tmp_path):
    for entity, header, row in (("customers", CUSTOMERS, "C1,Ann,a@x,North"), ("orders", ORDERS, "O1,pen,1.50,2,2025-01-01,C1")):
        (tmp_path / entity).mkdir()
        (tmp_path / entity / "one.csv").write_text(f"{header}\n{row}\n")
    out = work_dir(spark, "curated")
    feeds = [Landing(str(tmp_path / entity)) for entity in ("customers", "orders")]
    report = curate_landed_files(spark, *feeds, f"{out}/customers", f"{out}/orders", f"{out}/summary")
    assert report.counts == {"ok": 2} and spark.read.parquet(f"{out}/summary").count() == 1


def delivery(spark, day: int, hour: int, n_bad: int, names: str) -> jobs.Delivery:
    out = work_dir(spark, "delivery")
    people = spark.createDataFrame([(i, "ann", "lee") for i in range(1, 11)], "cid bigint, fname string, lname string")
    orders = [(i, i, "" if i <= n_bad else f"{names}{i}") for i in range(1, 11)]
    for name, feed in (("people", people), ("orders", spark.createDataFrame(orders, "oid bigint, cid bigint, oname string"))):
        feed.coalesce(1).write.option("header", "true").csv(f"{out}/{name}")
    return jobs.Delivery(dt.datetime(2025, 3, day, hour, tzinfo=UTC), f"{out}/people", f"{out}/orders")


def test_refused_delivery_changes_no_date(spark):
    out, rejects = work_dir(spark, "snapshot"), work_dir(spark, "rejects")
    deliveries = [delivery(spark, 1, 2, 1, "first"), delivery(spark, 1, 9, 2, "refused"), delivery(spark, 2, 2, 0, "next")]
    reports = jobs.replay_customer_orders(spark, deliveries, out, rejects)
    assert [(r.counts["passed"], r.counts["orders_rejected"], r.counts["written"]) for r in reports] == [(1, 1, 9), (0, 2, 0), (1, 0, 10)]
    shown = spark.read.parquet(out)
    labels = {(r.processed_date.day, r.oname.rstrip("0123456789")) for r in shown.collect()}
    assert labels == {(1, "first"), (2, "next")}
    assert jobs.read_reject_log(spark, rejects).count() == 3
    before = rows_of(shown)
    jobs.replay_customer_orders(spark, deliveries, out, rejects)
    assert rows_of(spark.read.parquet(out)) == before


def test_failed_write_keeps_the_published_date(spark):
    out = work_dir(spark, "dated")
    rows = spark.range(10).withColumn("day", F.lit("d1"))
    overwrite_partition(rows, out, "day", "d1")
    overwrite_partition(rows, out, "day", "d2")
    broken = rows.withColumn("id", F.when(F.col("id") == 9, F.raise_error(F.lit("broken row"))).otherwise(F.col("id")).cast("bigint"))
    with pytest.raises(PySparkException):
        overwrite_partition(broken, out, "day", "d1")
    assert spark.read.parquet(out).count() == 20
    overwrite_partition(rows.limit(0), out, "day", "d1")
    assert {r.day for r in spark.read.parquet(out).collect()} == {"d2"}


def test_each_feed_is_read_once_for_the_stage_counts(spark, sf001):
    feeds = [spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("people", "person_orders")]
    plan = quality.stage_counts(*feeds)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2


def test_every_table_has_its_mapping(spark):
    ts = dt.datetime(2025, 7, 1, tzinfo=UTC)
    source = spark.createDataFrame([("x", "N", 1, "2025-01-01")], "extra string, Name string, TotalAmount int, Date string")
    spend = build_table(source, TABLE_MAPPINGS["spend"], ts)
    assert spend.columns == ["Name", "Date", "TotalAmount", "PROCESS_DATE"]
    with pytest.raises(ValueError, match="CustId"):
        build_table(source, TABLE_MAPPINGS["customer"], ts)
