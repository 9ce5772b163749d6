"""Histories of whole feeds against applying one delivery after another in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.quality import clean_table, order_rule, person_rule
from ledgerloom.plans import jobs, queries
from ledgerloom.plans.loads import load_times
from ledgerloom.session import work_dir
from ledgerloom.sources.tables import CUSTOMER_COLUMNS, ORDER_COLUMNS, read_table


class Versions:
    """Versions of keyed rows, opened and closed by hand."""

    def __init__(self):
        self.all, self.active = [], {}

    def close(self, key, at):
        if key in self.active:
            self.active.pop(key).update(IsActive=False, EndDate=at, OpTs=at)

    def show(self, key, row, at):
        if key not in self.active or any(self.active[key][c] != v for c, v in row.items()):
            self.close(key, at)
            self.active[key] = {**row, "IsActive": True, "StartDate": at, "EndDate": None, "OpTs": at}
            self.all.append(self.active[key])

    def matches(self, df) -> bool:
        seconds = {c: F.unix_timestamp(c) for c in ("StartDate", "EndDate", "OpTs")}
        got = sorted(map(repr, map(tuple, df.withColumns(seconds).collect())))
        return len(got) > 0 and got == sorted(repr(tuple(v[c] for c in df.columns)) for v in self.all)


def single_rows(df, keys) -> dict:
    found = defaultdict(list)
    for r in df.collect():
        found[tuple(r[k] for k in keys)].append(r.asDict())
    return {key: rows[0] for key, rows in found.items() if len(rows) == 1}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_lines_wait_for_their_customers(spark, data_root, which):
    folder = f"{data_root}/{which}"
    snap, lines = read_table(spark, folder, "cust_snapshots"), read_table(spark, folder, "order_lines")
    versions, customers, known, waiting = Versions(), {}, {}, []
    for load, ts in load_times(lines):
        in_load = F.col("LoadNo") == load
        customers |= single_rows(clean_table(snap.where(in_load).select(*CUSTOMER_COLUMNS)), ["CustId"])
        known |= single_rows(clean_table(lines.where(in_load).select(*ORDER_COLUMNS)), ["CustId", "OrderId", "ItemName"])
        for key, line in known.items():
            if (key[0],) in customers:
                versions.show(key, {**customers[key[0],], **line}, int(ts.timestamp()))
        waiting.append(sum((key[0],) not in customers for key in known))
    name, out = f"{queries.ensure_database(spark, 'jobtest')}.late_customers", work_dir(spark, "late")
    report, published = jobs.late_customer_history_job(snap, lines, name, f"{out}/h", f"{out}/q")
    assert list(report.counts.values()) == waiting and max(waiting) > 0
    assert versions.matches(published)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_cancelled_and_returning_orders(spark, data_root, which):
    folder = f"{data_root}/{which}"
    people, orders = read_table(spark, folder, "people_loads"), read_table(spark, folder, "person_order_loads")
    versions, passed = Versions(), []
    for load, ts in load_times(people):
        in_load, feeds = F.col("LoadNo") == load, []
        for feed, rule in ((people, person_rule()), (orders, order_rule())):
            rows = feed.where(in_load).drop("LoadNo", "LoadTs").withColumn("ok", rule).collect()
            feeds.append((len(rows), [r for r in rows if r.ok]))
        passed.append(int(all(10 * (n - len(ok)) <= n for n, ok in feeds)))
        if not passed[-1]:
            continue
        names, found = {}, {}
        for r in sorted(feeds[0][1], key=lambda r: (r.fname, r.lname), reverse=True):
            names[r.cid] = r
        for r in sorted(feeds[1][1], key=lambda r: (r.cid, r.oname), reverse=True):
            found[r.oid] = r
        shown = {oid: r for oid, r in found.items() if r.cid in names}
        at = int(ts.timestamp())
        for oid in set(versions.active) - set(shown):
            versions.close(oid, at)
        for oid, r in shown.items():
            who = names[r.cid]
            full = " ".join(" ".join(w[:1].upper() + w[1:].lower() for w in n.strip(" ").split(" ")) for n in (who.fname, who.lname))
            versions.show(oid, {"cid": r.cid, "fname": who.fname, "lname": who.lname, "full_name": full, "oid": oid, "oname": r.oname}, at)
    name, out = f"{queries.ensure_database(spark, 'jobtest')}.order_presence", work_dir(spark, "presence")
    reports, published = jobs.customer_orders_history_job(people, orders, name, f"{out}/h", f"{out}/r")
    assert [r.counts["passed"] for r in reports] == passed and 0 in passed
    assert sum(r.counts["closed"] for r in reports) > 0
    assert versions.matches(published)
