"""Names, joins, per-customer counts and spend aggregates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import DecimalType

from ledgerloom.operators import enrich, spend


def test_full_name_rules(spark):
    rows = [
        (1, "  o'neil ", "mary-ann"),
        (2, "ANNE  marie", "lee"),
        (3, None, "x"),
        (4, "\tkim", "ng"),
        (5, "élodie", "ÇA"),
    ]
    df = spark.createDataFrame(rows, "cid bigint, fname string, lname string")
    got = {r.cid: r.full_name for r in enrich.with_full_name(df).collect()}
    assert got == {1: "O'neil Mary-ann", 2: "Anne  Marie Lee", 3: None, 4: "\tkim Ng", 5: "Élodie Ça"}


def test_join_drops_unmatched(spark):
    cust = spark.createDataFrame([(1, "a", "b"), (2, "c", "d"), (3, "e", "f")], "cid bigint, fname string, lname string")
    orders = spark.createDataFrame([(10, 1, "x"), (11, 1, "y"), (12, 2, "z"), (13, 9, "orphan")], "oid bigint, cid bigint, oname string")
    out = enrich.customer_order_join(cust, orders)
    assert sorted(r.oid for r in out.collect()) == [10, 11, 12]


def test_order_counts(spark):
    cust = spark.createDataFrame([(1, "a", "b"), (2, "c", "d"), (3, "e", "f")], "cid bigint, fname string, lname string")
    orders = spark.createDataFrame(
        [(10, 1, "x"), (11, 1, "y"), (12, 2, "z"), (13, 3, "p"), (14, 3, "q"), (15, 3, "r")],
        "oid bigint, cid bigint, oname string",
    )
    out = enrich.customer_orders_snapshot(cust, orders, dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc))
    counts = {r.cid: r.order_count for r in out.collect()}
    assert counts == {1: 2, 2: 1, 3: 3}
    assert {r.processed_date for r in out.collect()} == {dt.date(2025, 3, 1)}


def test_key_count_null_group(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (2, None, "b"), (None, None, "c"), (3, 7, "d"), (3, 7, "d")],
        "oid bigint, cid bigint, oname string",
    )
    out = enrich.with_key_count(df, "cid", "oid", "order_count").collect()
    assert len(out) == 5
    from collections import Counter

    assert Counter((r.cid, r.order_count) for r in out) == Counter({(None, 2): 3, (7, 2): 2})


def test_order_spend_case(spark):
    rows = [("O1", "pen", Decimal("100.00"), 2), ("O1", "ink", Decimal("50.00"), 1), ("O2", "cap", Decimal("0.01"), 3)]
    df = spark.createDataFrame(rows, "OrderId string, ItemName string, PricePerUnit decimal(10,2), Qty int")
    out = {r.OrderId: r for r in spend.order_spend(df).collect()}
    o1 = out["O1"]
    assert (o1.TotalOrderSpend, o1.ItemCount, o1.AvgPricePerUnit, o1.MaxQty, o1.MinQty) == (
        Decimal("250.00"), 2, Decimal("75.000000"), 2, 1
    )
    types = {f.name: f.dataType for f in spend.order_spend(df).schema.fields}
    assert types["TotalOrderSpend"] == DecimalType(31, 2) and types["AvgPricePerUnit"] == DecimalType(14, 6)


def test_mean_price_rounds_half_up(spark):
    rows = [("O", "a", Decimal("0.01"), 1), ("O", "b", Decimal("0.00"), 1), ("O", "c", Decimal("0.00"), 1)]
    df = spark.createDataFrame(rows, "OrderId string, ItemName string, PricePerUnit decimal(10,2), Qty int")
    assert spend.order_spend(df).collect()[0].AvgPricePerUnit == Decimal("0.003333")
    rows = [("O", "a", Decimal("0.02"), 1), ("O", "b", Decimal("0.00"), 1), ("O", "c", Decimal("0.00"), 1)]
    df = spark.createDataFrame(rows, "OrderId string, ItemName string, PricePerUnit decimal(10,2), Qty int")
    assert spend.order_spend(df).collect()[0].AvgPricePerUnit == Decimal("0.006667")


def test_spend_violations(spark):
    spend_rows = spark.createDataFrame(
        [("ann", "2025-01-01", Decimal("-5.00"))], "Name string, Date string, TotalAmount decimal(31,2)"
    )
    active = spark.createDataFrame(
        [("ann", "2025-01-01", Decimal("-5.00"), 1), ("bob", "2025-01-02", Decimal("3.00"), 1)],
        "Name string, Date string, PricePerUnit decimal(10,2), Qty int",
    )
    got = sorted(tuple(r) for r in spend.spend_violations(spend_rows, active).collect())
    assert got == sorted([("negative_total", "ann", "2025-01-01"), ("missing_name", "bob", None), ("row_count", None, None)])


def test_map_columns(spark):
    import pytest

    df = spark.createDataFrame([("C1", "ann", "x")], "cust_id string, cust_name string, other string")
    out = enrich.map_columns(df, [("cust_name", "Name"), ("cust_id", "CustId")])
    assert out.columns == ["Name", "CustId"] and out.collect()[0] == ("ann", "C1")
    with pytest.raises(ValueError):
        enrich.map_columns(df, [("missing", "X")])
