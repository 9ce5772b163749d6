"""Cleaning, validation and quality reports on small hand-built rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators import quality

ORDER_DDL = "OrderId string, ItemName string, PricePerUnit decimal(10,2), Qty int, Date string, CustId string"


def test_null_tokens_only_exact_text(spark):
    # Made-up order lines for the test, with null tokens in several spellings.
    rows = [
        ("O1", "a", Decimal("1.00"), 1, "2025-01-01", "C1"),
        ("O2", "NULL", Decimal("1.00"), 1, "2025-01-01", "C1"),
        ("O3", "nULL", Decimal("1.00"), 1, "2025-01-01", "C1"),
        ("O4", " NULL", Decimal("1.00"), 1, "2025-01-01", "C1"),
        ("O5", None, None, None, "null", "C1"),
        ("O6", None, None, None, None, "C1"),
    ]
    df = spark.createDataFrame(rows, ORDER_DDL)
    kept = {r.OrderId for r in quality.drop_null_tokens(df).collect()}
    assert kept == {"O1", "O3", "O4", "O6"}


def test_clean_orders_keeps_numeric_rows(spark):
    # Numeric columns are never compared with the tokens, so clean rows survive.
    rows = [
        ("O001", "pen", Decimal("2.50"), 2, "2025-01-01", "C001"),
        ("O002", "ink", None, 1, "2025-01-01", "C002"),
        ("O003", "cap", Decimal("1.00"), 1, "Null", "C003"),
        ("O004", "pad", Decimal("4.00"), 3, "2025-01-02", "C004"),
        ("O004", "pad", Decimal("4.00"), 3, "2025-01-02", "C004"),
    ]
    out = quality.clean_table(spark.createDataFrame(rows, ORDER_DDL))
    assert sorted(r.OrderId for r in out.collect()) == ["O001", "O004"]


def test_validate_customers_case(spark):
    rows = [
        (1, "ann", "lee"),
        (2, "bob", "\t"),  # a tab-only name is not blank
        (None, "cy", "ray"),
        (3, "", "x"),
        (4, "dee", None),
        (5, "eve", "ng"),
        (5, "eve", "ng"),
        (0, "zed", "zero"),
        (-1, "neg", "ative"),
        (6, "   ", "space"),
    ]
    df = spark.createDataFrame(rows, "cid bigint, fname string, lname string")
    kept = sorted(r.cid for r in quality.valid_people(df).collect())
    assert kept == [1, 2, 5]


def test_invalid_twin_never_wins(spark):
    rows = [(7, "aa", "x"), (7, "", "x"), (7, "bb", "y")]
    df = spark.createDataFrame(rows, "cid bigint, fname string, lname string")
    out = quality.valid_people(df).collect()
    assert len(out) == 1 and out[0].fname in {"aa", "bb"}


def test_reject_complement_covers_input(spark):
    rows = [(1, 1, "a"), (None, 1, "a"), (2, None, "b"), (3, 3, None), (4, 4, " "), (5, -5, "c"), (1, 1, "a")]
    df = spark.createDataFrame(rows, "oid bigint, cid bigint, oname string")
    valid, rejected = quality.split_valid(df, quality.order_rule())
    assert valid.count() + rejected.count() == df.count()
    assert sorted(r.oid for r in valid.collect()) == [1, 1]


def test_error_rate_exactly_at_ceiling_passes(spark):
    rows = [(i, i, "ok") for i in range(1, 10)] + [(None, 1, "bad")]
    df = spark.createDataFrame(rows, "oid bigint, cid bigint, oname string")
    out = quality.error_rates({"orders": (df, quality.order_rule())}).collect()[0]
    assert out.rows_read == 10 and out.rows_rejected == 1
    assert out.error_pct == 10.0 and out.passed
    over = df.unionByName(spark.createDataFrame([(None, 2, "bad")], df.schema))
    assert not quality.error_rates({"orders": (over, quality.order_rule())}).collect()[0].passed


def test_cleaning_audit_law(spark):
    rows = [
        ("C1", "a", "e", "N", 1),
        ("C1", "a", "e", "N", 1),
        ("C2", None, "e", "N", 1),
        ("C3", "null", "e", "N", 1),
        ("C4", "b", "e", "N", 2),
    ]
    df = spark.createDataFrame(rows, "CustId string, Name string, EmailId string, Region string, LoadNo int")
    out = {r.LoadNo: r for r in quality.cleaning_audit(df, ["CustId", "Name", "EmailId", "Region"]).collect()}
    one = out[1]
    assert (one.rows_read, one.removed_null, one.removed_token, one.removed_repeat, one.rows_kept) == (5 - 1, 1, 1, 1, 1)
    for r in out.values():
        assert r.rows_read == r.removed_null + r.removed_token + r.removed_repeat + r.rows_kept
        assert r.empty_warning == (r.rows_kept == 0)


def test_business_rules_dates(spark):
    rows = [
        ("O1", "a", Decimal("1.00"), 1, "2024-02-29", "C"),
        ("O2", "a", Decimal("1.00"), 1, "2025-02-29", "C"),
        ("O3", "a", Decimal("1.00"), 1, "2025-1-01", "C"),
        ("O4", "a", Decimal("1.00"), 1, " 2025-01-01", "C"),
        ("O5", "a", Decimal("0.00"), 1, "2025-01-01", "C"),
        ("O6", "a", Decimal("1.00"), None, "2025-01-01", "C"),
        ("O7", "a", Decimal("1.00"), 1, "01/03/2025", "C"),
    ]
    df = spark.createDataFrame(rows, ORDER_DDL)
    flags = {r.OrderId: r.valid for r in quality.flag_valid(df, quality.order_line_rule()).collect()}
    assert flags == {"O1": True, "O2": False, "O3": False, "O4": False, "O5": False, "O6": False, "O7": False}


def test_reject_reasons(spark):
    # Made-up dirty order lines for the test.
    rows = [
        ("O1", "a", Decimal("-1.00"), 0, "2025-02-30", "C", 1),
        ("O1", "a", Decimal("-1.00"), 0, "2025-02-30", "C", 1),
        ("O2", "NULL", None, 2, "2025-01-01", "C", 1),
        ("O3", "b", Decimal("1.00"), 1, "2025-01-01", "C", 1),
    ]
    df = spark.createDataFrame(rows, ORDER_DDL + ", LoadNo int").withColumn("LoadTs", F.current_timestamp())
    out = sorted((r.OrderId, tuple(r.reasons)) for r in quality.reject_reasons(df).collect())
    assert out == [
        ("O1", ("bad_date", "bad_price", "bad_qty")),
        ("O1", ("bad_date", "bad_price", "bad_qty", "duplicate")),
        ("O2", ("null_token", "null_value")),
    ]


def test_keep_one_per_key_groups_null(spark):
    rows = [(None, "a", "b"), (None, "c", "d"), (1, "x", "y")]
    df = spark.createDataFrame(rows, "cid bigint, fname string, lname string")
    out = quality.keep_one_per_key(df, ["cid"]).collect()
    assert len(out) == 2


def test_order_lines_are_shuffled_once_before_they_are_grouped(spark, sf001):
    from ledgerloom.operators.upsert import latest_per_key
    from ledgerloom.plans import queries as q
    from ledgerloom.plans.loads import clean_order_loads

    lines = spark.read.parquet(f"{sf001}/order_lines.parquet")
    keyed = [
        latest_per_key(clean_order_loads(lines, cluster_by=keys), keys, "LoadTs") for keys in (["OrderId"], ["OrderId", "ItemName"])
    ]
    for df in (q.clean_orders(spark, sf001), q.reject_reasons(spark, sf001), clean_order_loads(lines), *keyed):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 1
        assert "Aggregate" not in plan[plan.index("Exchange ") :]


def test_audit_shuffles_before_it_groups(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, None, "x"), (1, None, "x"), (1, "null", "x"), (2, "a", "x")]
    audit = quality.cleaning_audit(spark.createDataFrame(rows, "LoadNo int, k string, v string"), ["k", "v"])
    plan = audit._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.rindex("Exchange") :]  # nothing is grouped below the first shuffle
    assert sorted(tuple(r) for r in audit.collect()) == [(1, 5, 2, 1, 1, 1, False), (2, 1, 0, 0, 0, 1, False)]


def test_reason_counts_shuffle_no_texts(spark, sf001):
    from ledgerloom.plans import queries as q

    plan = q.reject_reason_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("ItemName" in line for line in shuffles)


def test_a_null_elsewhere_is_no_repeat(spark):
    rows = [(None, "a", None, 1, "2025-01-01", "C"), ("a", None, None, 1, "2025-01-01", "C")]
    found = quality.reject_reasons(spark.createDataFrame(rows, ORDER_DDL)).collect()
    assert [r.reasons for r in found] == [["null_value"], ["null_value"]]
