"""The batch jobs end to end on small tables, through real files in a fresh folder."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.quality import clean_table
from ledgerloom.plans import jobs
from ledgerloom.plans.queries import ensure_database
from ledgerloom.plans.loads import load_times, order_history
from ledgerloom.session import work_dir
from ledgerloom.sinks import publish_table
from ledgerloom.sources.tables import CUSTOMER_COLUMNS, ORDER_COLUMNS, read_table
from tests.helpers import diff, rows_of

UTC = dt.timezone.utc


def _write(df, name, spark):
    path = work_dir(spark, name)
    df.write.parquet(path)
    return path


@pytest.fixture()
def id_feeds(spark):
    people = spark.createDataFrame(
        [(1, "ann", "lee"), (2, "bob", "ng"), (3, "cy", "ray"), (None, "x", "y"), (4, "", "z")],
        "cid bigint, fname string, lname string",
    )
    orders = spark.createDataFrame(
        [(10, 1, "a"), (11, 1, "b"), (12, 2, "c"), (13, 3, "d"), (14, 3, "e"), (15, 9, "orphan"), (None, 1, "bad")],
        "oid bigint, cid bigint, oname string",
    )
    return _write(people, "people", spark), _write(orders, "orders", spark), orders


def test_customer_orders_rerun_replaces_only_its_date(spark, id_feeds):
    people, orders_path, orders = id_feeds
    out = work_dir(spark, "snapshot")
    rej = work_dir(spark, "rejects")
    day1 = dt.datetime(2025, 3, 1, 2, tzinfo=UTC)
    report = jobs.customer_orders_job(spark, people, orders_path, out, rej, day1)
    assert report.counts["joined"] == report.counts["written"] == 5
    assert report.counts["customers_rejected"] == 2 and report.counts["orders_rejected"] == 1
    jobs.customer_orders_job(spark, people, orders_path, out, rej, dt.datetime(2025, 3, 2, 2, tzinfo=UTC))
    fewer = _write(orders.filter("oid IS NULL OR oid % 2 = 0"), "even", spark)
    jobs.customer_orders_job(spark, people, fewer, out, rej, dt.datetime(2025, 3, 1, 6, tzinfo=UTC))
    snap = spark.read.parquet(out)
    per_day = {r.processed_date: r["count"] for r in snap.groupBy("processed_date").count().collect()}
    assert per_day == {dt.date(2025, 3, 1): 3, dt.date(2025, 3, 2): 5}
    counts = {r.oid: r.order_count for r in snap.filter(F.col("processed_date") == dt.date(2025, 3, 1)).collect()}
    assert counts == {10: 1, 12: 1, 14: 1}
    log = jobs.read_reject_log(spark, rej)
    assert log.count() == 3 * 3
    # A run repeated with the same run time replaces its own rejects instead of adding them.
    jobs.customer_orders_job(spark, people, orders_path, out, rej, day1)
    assert jobs.read_reject_log(spark, rej).count() == 3 * 3


def test_error_rate_gate_fails_after_writing_rejects(spark, id_feeds):
    people, orders_path, _ = id_feeds
    rej = work_dir(spark, "rejects")
    with pytest.raises(jobs.RejectRateExceeded):
        jobs.customer_orders_job(
            spark, people, orders_path, work_dir(spark, "s"), rej, dt.datetime(2025, 3, 1, tzinfo=UTC), max_error_pct=10
        )
    assert jobs.read_reject_log(spark, rej).count() == 3


def test_history_job_equals_replay(spark, data_root):
    folder = f"{data_root}/sf0.001"
    snap, lines = read_table(spark, folder, "cust_snapshots"), read_table(spark, folder, "order_lines")
    ensure_database(spark, "jobtest")
    root = work_dir(spark, "history")
    name = "jobtest.order_history"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    loads = load_times(lines)
    for n, ts in loads:
        jobs.history_load_job(
            spark, snap.filter(F.col("LoadNo") == n), lines.filter(F.col("LoadNo") == n), ts,
            f"{root}/v", f"{root}/q", name, n,
        )
    stepwise = rows_of(spark.table(name))
    replayed = rows_of(order_history(snap, lines))
    assert stepwise == replayed, diff(stepwise, replayed)
    n, ts = loads[-1]
    jobs.history_load_job(
        spark, snap.filter(F.col("LoadNo") == n), lines.filter(F.col("LoadNo") == n), ts,
        f"{root}/v", f"{root}/q", name, n,
    )
    assert rows_of(spark.table(name)) == stepwise


def test_ingest_job_checks_source(spark):
    ensure_database(spark, "jobtest")
    good = spark.createDataFrame(
        [("C1", "a", "e", "N"), ("C1", "a", "e", "N"), ("C2", None, "e", "N"), ("C3", "NULL", "e", "N")],
        "CustId string, Name string, EmailId string, Region string",
    )
    ts = dt.datetime(2025, 2, 1, 2, tzinfo=UTC)
    cols = ["CustId", "Name", "EmailId", "Region"]
    report = jobs.ingest_job(spark, good, "customer", ts, "jobtest.customers", work_dir(spark, "c"))
    assert report.counts == {"rows_read": 4, "removed_null": 1, "removed_token": 1, "removed_repeat": 1, "rows_kept": 1}
    assert spark.table("jobtest.customers").count() == 1
    with pytest.raises(ValueError):
        jobs.ingest_job(spark, good.drop("Region"), "customer", ts, "jobtest.customers", work_dir(spark, "c"))
    with pytest.raises(ValueError):
        jobs.ingest_job(spark, good.limit(0), "customer", ts, "jobtest.customers", work_dir(spark, "c"))
    with pytest.raises(ValueError):
        jobs.ingest_job(spark, good, "customer", ts, "missing_db.customers", work_dir(spark, "c"))


def test_bad_landed_file_is_refused_by_name(spark):
    ensure_database(spark, "jobtest")
    ts = dt.datetime(2025, 2, 1, 2, tzinfo=UTC)
    header = "OrderId,ItemName,PricePerUnit,Qty,Date,CustId"
    lines = spark.createDataFrame(
        [("landing/orders/a.csv", 1, header, ts), ("landing/orders/a.csv", 2, "O1,pen,1.50,2,2025-01-01,C1", ts),
         ("landing/orders/b.csv", 1, header.lower(), ts), ("landing/orders/b.csv", 2, "O2,ink,1.00,1,2025-01-01,C1", ts)],
        "path string, line_no int, line string, arrived_at timestamp",
    )
    good, bad = "landing/orders/a.csv", "landing/orders/b.csv"
    report = jobs.ingest_landed_orders(spark, lines, [good], ts, "jobtest.landed", work_dir(spark, "landed"))
    assert report.counts["rows_kept"] == 1
    with pytest.raises(ValueError, match="1 landed files.*b.csv: bad_header"):
        jobs.ingest_landed_orders(spark, lines, [good, bad], ts, "jobtest.landed", work_dir(spark, "landed"))
    assert [r.OrderId for r in spark.table("jobtest.landed").collect()] == ["O1"]


def test_curation_job(spark):
    cust = spark.createDataFrame(
        [("C001", "a", "e", "N"), ("C002", "Null", "e", "N"), ("C001", "a", "e", "N")],
        "CustId string, Name string, EmailId string, Region string",
    )
    orders = spark.createDataFrame(
        [("O1", "pen", Decimal("100.00"), 2, "2025-01-01", "C001"), ("O1", "ink", Decimal("50.00"), 1, "2025-01-01", "C001"),
         ("O2", "cap", None, 1, "2025-01-01", "C001")],
        "OrderId string, ItemName string, PricePerUnit decimal(10,2), Qty int, Date string, CustId string",
    )
    out = work_dir(spark, "curation")
    db = ensure_database(spark, "curation_small")
    ts = dt.datetime(2025, 2, 1, tzinfo=UTC)
    report = jobs.curate_load(spark, "t", cust, orders, f"{out}/c", f"{out}/o", f"{out}/spend", ts, db)

    def published():
        return {name: rows_of(spark.table(f"{db}.{name}")) for name in ("curated_customers", "curated_orders", "order_spend")}

    spend = spark.table(f"{db}.order_spend").collect()
    assert [(r.OrderId, r.TotalOrderSpend, r.ItemCount) for r in spend] == [("O1", Decimal("250.00"), 2)]
    assert spark.table(f"{db}.curated_customers").count() == 1
    assert spark.table(f"{db}.curated_orders").count() == 1
    assert spark.read.parquet(report.outputs["curated_orders"]).count() == 1
    assert report.counts["orders_read"] == 3 and report.counts["orders_cleaned"] == 2
    # A run that fails after its customers were written changes no published table.
    before = published()
    broken = orders.withColumn("OrderId", F.raise_error(F.lit("unreadable order")).cast("string"))
    with pytest.raises(Exception, match="unreadable order"):
        jobs.curate_load(spark, "t", cust.limit(0), broken, f"{out}/c", f"{out}/o", f"{out}/spend", ts, db)
    assert published() == before


def test_refresh_without_change_is_a_no_op(spark, data_root):
    folder = f"{data_root}/sf0.001"
    snap, lines = read_table(spark, folder, "cust_snapshots"), read_table(spark, folder, "order_lines")
    h = order_history(snap, lines, 1)
    one = snap.filter("LoadNo = 1")
    path = work_dir(spark, "refresh")
    report, out = jobs.customer_refresh_job(spark, h, one, one, dt.datetime(2025, 3, 1, 2, tzinfo=UTC), path)
    assert report.counts["changed_customers"] == 0
    assert out is h


def replayed_by_hand(snap, lines) -> list[tuple]:
    """The history of all loads, merged and refreshed key by key in plain Python."""
    attributes, history, active = ["Name", "EmailId", "Region"], [], {}

    def open_version(key, row, at):
        if key in active:
            active[key].update(IsActive=False, EndDate=at, OpTs=at)
        active[key] = {**row, "IsActive": True, "StartDate": at, "EndDate": None, "OpTs": at}
        history.append(active[key])

    for n, ts in load_times(lines):
        at, by_id, sent = int(ts.timestamp()), {}, {}
        for r in clean_table(snap.filter(F.col("LoadNo") == n).select(*CUSTOMER_COLUMNS)).collect():
            by_id.setdefault(r.CustId, []).append(r.asDict())
        for r in clean_table(lines.filter(F.col("LoadNo") == n).select(*ORDER_COLUMNS)).collect():
            for customer in by_id.get(r.CustId, []):
                sent.setdefault((r.CustId, r.OrderId, r.ItemName), []).append({**customer, **r.asDict()})
        for key, rows in sent.items():
            if len(rows) == 1 and (key not in active or any(active[key][c] != v for c, v in rows[0].items())):
                open_version(key, rows[0], at)
        for key, version in list(active.items()):
            now = by_id.get(key[0], [])
            if len(now) == 1 and any(version[c] != now[0][c] for c in attributes):
                row = {c: version[c] for c in (*CUSTOMER_COLUMNS, *ORDER_COLUMNS)}
                open_version(key, {**row, **now[0]}, at)
    return history


def test_history_cycle_merges_and_refreshes(spark, data_root):
    from ledgerloom.plans import queries

    folder = f"{data_root}/sf0.001"
    snap, lines = read_table(spark, folder, "cust_snapshots"), read_table(spark, folder, "order_lines")
    got = queries.history_cycle_job(spark, folder)
    seconds = {c: F.unix_timestamp(c) for c in ("StartDate", "EndDate", "OpTs")}
    expected = [tuple(v[c] for c in got.columns) for v in replayed_by_hand(snap, lines)]
    assert sorted(map(repr, map(tuple, got.withColumns(seconds).collect()))) == sorted(map(repr, expected))
    # Without the refresh, lines that are not sent again keep their customer's old attributes.
    assert len(expected) > order_history(snap, lines, 6).count()


def test_curation_over_six_loads_equals_bulk_upsert(spark, data_root):
    from ledgerloom.plans import queries

    folder = f"{data_root}/sf0.001"
    snap, lines = read_table(spark, folder, "cust_snapshots"), read_table(spark, folder, "order_lines")
    out, db = work_dir(spark, "curation-loads"), ensure_database(spark, "curation_loads")
    for n, ts in load_times(lines):
        jobs.curation_job(
            spark, f"load-{n}", f"{folder}/cust_snapshots.parquet", f"{folder}/order_lines.parquet",
            f"{out}/c", f"{out}/o", f"{out}/spend", ts, db, load_no=n,
        )
    prev_c, prev_o = spark.table(f"{db}.curated_customers"), spark.table(f"{db}.curated_orders")
    assert rows_of(prev_c) == rows_of(queries.customer_upsert(spark, folder))
    assert rows_of(prev_o) == rows_of(queries.order_upsert_by_order(spark, folder))


def test_refresh_equals_full_merge_when_only_customers_change(spark, data_root):
    from ledgerloom.operators import history
    from ledgerloom.plans.loads import SUMMARY_KEY, clean_customer_loads, clean_order_loads
    from ledgerloom.operators.enrich import order_summary_join

    folder = f"{data_root}/sf0.001"
    snap, lines = read_table(spark, folder, "cust_snapshots"), read_table(spark, folder, "order_lines")
    h = order_history(snap, lines, 1)
    ts2 = load_times(lines)[1][1]
    # Load 1's order lines delivered again with load 2's customers: only customers changed.
    orders = clean_order_loads(lines, 1).drop("LoadNo", "LoadTs")
    customers = clean_customer_loads(snap, 2, with_load_time=False).drop("LoadNo")
    summary = order_summary_join(customers, orders)
    incoming, _ = history.repeated_keys(summary, SUMMARY_KEY)
    # A refresh re-versions lines already in the history; lines of customers that first become
    # joinable in load 2 are a merge's inserts, not a refresh's, so the law covers known lines.
    known = incoming.join(h.select(*SUMMARY_KEY).distinct(), SUMMARY_KEY, "left_semi").select(*incoming.columns)
    merged = history.merge_load(h, known, SUMMARY_KEY, ts2)
    _, refreshed = jobs.customer_refresh_job(
        spark, h, snap.filter("LoadNo = 1"), snap.filter("LoadNo = 2"), ts2, work_dir(spark, "refresh")
    )
    assert rows_of(refreshed) == rows_of(merged), diff(rows_of(refreshed), rows_of(merged))


def test_curation_with_bucketed_tables(spark, data_root):
    import re

    from ledgerloom.operators.history import stamp_history
    from ledgerloom.operators.upsert import upsert
    from ledgerloom.plans import queries

    folder = f"{data_root}/sf0.001"
    snap, lines = read_table(spark, folder, "cust_snapshots"), read_table(spark, folder, "order_lines")
    ensure_database(spark, "curbkt")
    out = work_dir(spark, "curation-bucketed")
    for n, ts in load_times(lines):
        jobs.curate_load(
            spark, f"load-{n}", snap.filter(F.col("LoadNo") == n), lines.filter(F.col("LoadNo") == n),
            f"{out}/c", f"{out}/o", f"{out}/spend", ts, "curbkt",
        )
    prev_c, prev_o = spark.table("curbkt.curated_customers"), spark.table("curbkt.curated_orders")
    assert rows_of(prev_c) == rows_of(queries.customer_upsert(spark, folder))
    assert rows_of(prev_o) == rows_of(queries.order_upsert_by_order(spark, folder))
    # The stored table is read bucketed by its key: only the batch side is shuffled.
    from ledgerloom.operators.quality import clean_table
    from ledgerloom.sources.tables import ORDER_COLUMNS

    last, last_ts = load_times(lines)[-1]
    fresh = clean_table(lines.filter(F.col("LoadNo") == last).select(*ORDER_COLUMNS))
    batch = stamp_history(fresh, last_ts)
    plan = upsert(prev_o, batch, ["OrderId"])._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_ingest_shuffles_before_it_drops_repeats(spark, monkeypatch):
    ensure_database(spark, "jobtest")
    plans = []

    def publish(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return publish_table(df, *args)

    monkeypatch.setattr(jobs, "publish_table", publish)
    source = spark.createDataFrame([("C1", "Ann", "a@x.example", "North")] * 2, "CustId string, Name string, EmailId string, Region string")
    run_ts = dt.datetime(2025, 2, 1, 2, tzinfo=UTC)
    jobs.ingest_job(spark, source, "customer", run_ts, "jobtest.shuffled", work_dir(spark, "shuffled"))
    assert "Aggregate" not in plans[0][plans[0].rindex("Exchange") :]  # nothing is grouped below the shuffle
    assert spark.table("jobtest.shuffled").count() == 1


def shuffles_by_line(df) -> int:
    import re

    return len(re.findall(r"Exchange hashpartitioning\([^)]*ItemName", df._jdf.queryExecution().executedPlan().toString()))


def test_history_shuffles_lines_by_key_once(spark, data_root):
    folder, before = f"{data_root}/sf0.001", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with very many customers
    try:
        assert shuffles_by_line(order_history(read_table(spark, folder, "cust_snapshots"), read_table(spark, folder, "order_lines"))) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_waiting_lines_are_not_grouped_again(spark, data_root):
    from ledgerloom.plans.loads import customer_history, lines_waiting, order_line_history
    from ledgerloom.session import cut_lineage

    folder = f"{data_root}/sf0.001"
    snap, lines = read_table(spark, folder, "cust_snapshots"), read_table(spark, folder, "order_lines")
    assert shuffles_by_line(lines_waiting(cut_lineage(order_line_history(lines)), customer_history(snap), load_times(lines))) == 0


def test_refresh_moves_only_lines_of_changed_customers(spark):
    # Made-up customers and order lines; the second load sends no line again.
    ensure_database(spark, "jobtest")
    out, ddl = work_dir(spark, "refreshed"), "CustId string, Name string, EmailId string, Region string"
    lines = spark.createDataFrame(
        [("O1", "pen", 1, 1, "2025-01-01", "C1"), ("O2", "pen", 1, 1, "2025-01-01", "C2")],
        "OrderId string, ItemName string, PricePerUnit int, Qty int, Date string, CustId string",
    ).withColumn("PricePerUnit", F.col("PricePerUnit").cast("decimal(10,2)"))
    old = spark.createDataFrame([("C1", "Ann", "a@x.example", "North"), ("C2", "Bob", "b@x.example", "South")], ddl)
    new = spark.createDataFrame([("C1", "Ann", "a@x.example", "West"), ("C2", "Bob", "b@x.example", "South")], ddl)
    name = f"jobtest.refreshed_{out.rsplit('-', 1)[-1]}"
    counts = []
    for load, customers, orders in ((1, old, lines), (2, new, lines.limit(0)), (2, new, lines.limit(0))):
        run_ts = dt.datetime(2025, load, 1, 2, tzinfo=UTC)
        report = jobs.history_load_job(spark, customers, orders, run_ts, f"{out}/h", f"{out}/q", name, load, refresh=True)
        counts.append(report.counts["refreshed_lines"])
    assert counts == [0, 1, 0]  # the last run repeats the load and changes nothing
    assert sorted((r.OrderId, r.Region, r.IsActive) for r in spark.table(name).collect()) == [
        ("O1", "North", False), ("O1", "West", True), ("O2", "South", True)
    ]
