"""Keyed upsert: latest delivery wins; replays and stale batches change nothing; applying
loads one by one equals reducing them all at once."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerloom.operators import history, upsert
from tests.helpers import rows_of

UTC = dt.timezone.utc
DDL = "CustId string, Name string"


def _batch(spark, rows, n):
    df = spark.createDataFrame(rows, DDL)
    return history.stamp_history(df, dt.datetime(2025, n, 1, tzinfo=UTC))


def test_insert_update_stale_replay(spark):
    t1 = upsert.upsert(None, _batch(spark, [("C1", "a"), ("C2", "b")], 1), ["CustId"])
    t2 = upsert.upsert(t1, _batch(spark, [("C2", "bb"), ("C3", "c")], 2), ["CustId"])
    got = {r.CustId: r.Name for r in t2.collect()}
    assert got == {"C1": "a", "C2": "bb", "C3": "c"}
    stale = upsert.upsert(t2, _batch(spark, [("C2", "old")], 1), ["CustId"])
    assert rows_of(stale) == rows_of(t2)
    replay = upsert.upsert(t2, _batch(spark, [("C2", "bb"), ("C3", "c")], 2), ["CustId"])
    assert rows_of(replay) == rows_of(t2)


def test_tie_goes_to_incoming(spark):
    t1 = upsert.upsert(None, _batch(spark, [("C1", "a")], 1), ["CustId"])
    t2 = upsert.upsert(t1, _batch(spark, [("C1", "fix")], 1), ["CustId"])
    assert t2.collect()[0].Name == "fix"


def test_iterative_equals_bulk(spark):
    rnd = random.Random(3)
    batches = [
        _batch(spark, [(f"C{rnd.randrange(30)}", rnd.choice("abcd")) for _ in range(25)], n) for n in range(1, 7)
    ]
    t = None
    for b in batches:
        t = upsert.upsert(t, b, ["CustId"])
        t = spark.createDataFrame(t.collect(), t.schema)
    bulk = batches[0]
    for b in batches[1:]:
        bulk = bulk.unionByName(b)
    assert rows_of(t) == rows_of(upsert.latest_per_key(bulk, ["CustId"]))
    assert t.select("CustId").distinct().count() == t.count()
    assert t.filter(~F.col("IsActive")).count() == 0
