"""Type 2 history: per-load merge and one-pass replay agree, and the history keeps its
invariants through changes, reverts, NULLs, missing keys and replays."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from ledgerloom.operators import history
from tests.helpers import rows_of

UTC = dt.timezone.utc
TS = {n: dt.datetime(2025, n + 1, 1, 2, 0, tzinfo=UTC) for n in range(1, 7)}
DDL = "CustId string, Name string, EmailId string, Region string, LoadNo int, LoadTs timestamp"


def _loads(spark, rows):
    return spark.createDataFrame([(*r[:4], r[4], TS[r[4]]) for r in rows], DDL)


def _iterate(spark, loads_df, keys):
    h = None
    loads = sorted({r.LoadNo for r in loads_df.select("LoadNo").distinct().collect()})
    for n in loads:
        batch = loads_df.filter(F.col("LoadNo") == n).drop("LoadNo", "LoadTs")
        incoming, _ = history.repeated_keys(batch, keys)
        h = history.merge_load(h, incoming, keys, TS[n])
        h = spark.createDataFrame(h.collect(), h.schema)
    return h


SCENARIO = [
    # C1 changes region and reverts: three versions.
    ("C1", "ann", "a@x", "North", 1),
    ("C1", "ann", "a@x", "South", 2),
    ("C1", "ann", "a@x", "North", 3),
    # C2 is missing from load 2 and returns unchanged: one version.
    ("C2", "bob", "b@x", "East", 1),
    ("C2", "bob", "b@x", "East", 3),
    # C3 is delivered twice with different values in load 2: that load is left out for it.
    ("C3", "cy", "c@x", "West", 1),
    ("C3", "cy", "c@x", "East", 2),
    ("C3", "cy", "c@x", "South", 2),
    ("C3", "cy", "c@x", "West", 3),
    # C4 goes to NULL and back.
    ("C4", "dee", None, "West", 1),
    ("C4", "dee", "d@x", "West", 2),
    ("C4", "dee", None, "West", 3),
]


def test_scenario_versions(spark):
    h = history.replay_history(_loads(spark, SCENARIO), ["CustId"])
    per_key = Counter(r.CustId for r in h.collect())
    assert per_key == {"C1": 3, "C2": 1, "C3": 1, "C4": 3}
    c1 = sorted(h.filter("CustId = 'C1'").collect(), key=lambda r: r.StartDate)
    assert [r.Region for r in c1] == ["North", "South", "North"]
    assert [r.IsActive for r in c1] == [False, False, True]
    assert c1[0].EndDate == c1[1].StartDate and c1[0].OpTs == c1[0].EndDate
    assert c1[2].EndDate is None and c1[2].OpTs == c1[2].StartDate


def test_merge_equals_replay_on_scenario(spark):
    loads = _loads(spark, SCENARIO)
    assert rows_of(_iterate(spark, loads, ["CustId"])) == rows_of(history.replay_history(loads, ["CustId"]))


def test_merge_equals_replay_random(spark):
    rnd = random.Random(7)
    rows = []
    for n in range(1, 7):
        for k in range(40):
            if rnd.random() < 0.2:
                continue
            for _ in range(2 if rnd.random() < 0.05 else 1):
                rows.append((f"C{k}", rnd.choice(["a", "b"]), rnd.choice(["x", None]), rnd.choice(["N", "S", "E"]), n))
    loads = _loads(spark, rows)
    assert rows_of(_iterate(spark, loads, ["CustId"])) == rows_of(history.replay_history(loads, ["CustId"]))


def test_replaying_a_load_changes_nothing(spark):
    loads = _loads(spark, SCENARIO)
    h = history.replay_history(loads, ["CustId"])
    again = loads.filter("LoadNo = 3").drop("LoadNo", "LoadTs")
    incoming, _ = history.repeated_keys(again, ["CustId"])
    assert rows_of(history.merge_load(h, incoming, ["CustId"], TS[3])) == rows_of(h)
    older = loads.filter("LoadNo = 2").drop("LoadNo", "LoadTs")
    incoming, _ = history.repeated_keys(older, ["CustId"])
    assert rows_of(history.merge_load(h, incoming, ["CustId"], TS[2])) == rows_of(h)


def test_as_of_boundaries(spark):
    h = history.replay_history(_loads(spark, SCENARIO), ["CustId"])
    at_two = {r.CustId: r.Region for r in history.as_of(h, TS[2]).collect()}
    assert at_two["C1"] == "South"
    before = history.as_of(h, TS[1] - dt.timedelta(microseconds=1))
    assert before.count() == 0
    assert rows_of(history.as_of(h, TS[6]).drop("StartDate")) == rows_of(history.current(h))


def test_invariants_hold_after_each_load(spark):
    h = history.replay_history(_loads(spark, SCENARIO), ["CustId"])
    snaps = history.histories_after_loads(h, [(n, TS[n]) for n in (1, 2, 3)])
    out = history.history_violations(snaps, ["CustId"]).collect()
    assert len(out) == 18 and all(r.violations == 0 for r in out)


def test_invariants_catch_broken_history(spark):
    h = history.replay_history(_loads(spark, SCENARIO), ["CustId"])
    broken = h.withColumn("IsActive", F.lit(True)).withColumn("LoadNo", F.lit(1))
    out = {r.check: r.violations for r in history.history_violations(broken, ["CustId"]).collect()}
    assert out["active_with_end"] > 0 and out["two_active"] == 2


def test_snapshot_changes(spark):
    cleaned = _loads(spark, SCENARIO).drop("LoadTs")
    got = sorted((r.LoadNo, r.CustId, r.change) for r in history.snapshot_changes(cleaned).collect())
    # C2 is absent from load 2, so it is new again in load 3; C3 is repeated in load 2, so it
    # is left out of both comparisons that touch load 2.
    assert got == [(2, "C1", "changed"), (2, "C4", "changed"), (3, "C1", "changed"), (3, "C2", "new"), (3, "C4", "changed")]


def test_refresh_changed_keys(spark):
    h = history.replay_history(_loads(spark, SCENARIO[:4]), ["CustId"])
    changed = spark.createDataFrame([("C2", "bobby", "b@y", "East")], "CustId string, Name string, EmailId string, Region string")
    out = history.refresh_changed_keys(h, changed, "CustId", ["Name", "EmailId", "Region"], TS[4])
    c2 = sorted(out.filter("CustId = 'C2'").collect(), key=lambda r: r.StartDate)
    assert [(r.Name, r.IsActive) for r in c2] == [("bob", False), ("bobby", True)]
    assert c2[0].EndDate == c2[1].StartDate == c2[0].OpTs
    assert out.filter("CustId = 'C1'").count() == h.filter("CustId = 'C1'").count()


def test_classify_changes(spark):
    active = spark.createDataFrame([("K1", "a"), ("K2", "b")], "k string, v string")
    incoming = spark.createDataFrame([("K1", "a"), ("K2", "z"), ("K3", "n"), ("K4", "d"), ("K4", "e")], "k string, v string")
    got = {r.k: r.change for r in history.classify_changes(active, incoming, ["k"], ["v"]).collect()}
    assert got == {"K1": "unchanged", "K2": "changed", "K3": "new", "K4": "duplicate"}
