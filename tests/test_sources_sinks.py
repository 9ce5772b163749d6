"""Readers and writers: CSV lines, exact CSV round trips, catalog tables, partitioned
publishing and reject logs. Each test writes into its own fresh folder."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerloom import sinks
from ledgerloom.plans.queries import ensure_database
from ledgerloom.session import work_dir
from ledgerloom.sources.tables import lowercase_columns, read_format, read_table
from tests.helpers import diff, rows_of

UTC = dt.timezone.utc
LINES_DDL = "path string, line_no int, line string, arrived_at timestamp"
T0 = dt.datetime(2025, 3, 1, tzinfo=UTC)


def _lines(spark, files, arrived=T0):
    rows = []
    for path, text in files.items():
        for i, line in enumerate(text, start=1):
            rows.append((path, i, line, arrived))
    return spark.createDataFrame(rows, LINES_DDL)


def _brute_force_quarantine(rows):
    """Line-by-line reference with Python's csv module."""
    out = {}
    price_re = re.compile(r"^-?[0-9]{1,8}(\.[0-9]{1,2})?$")
    qty_re = re.compile(r"^-?[0-9]+$")
    for path, line_no, line in rows:
        fields = next(csv.reader(io.StringIO(line), delimiter=",", quotechar='"', escapechar="\\", doublequote=False))
        reasons = []
        if len(fields) > 2 and fields[2] != "" and not price_re.match(fields[2]):
            reasons.append("bad_price")
        if len(fields) > 3 and fields[3] != "" and not (qty_re.match(fields[3]) and -(2**31) <= int(fields[3]) < 2**31):
            reasons.append("bad_qty")
        if len(fields) != 6:
            reasons.append("field_count")
        if reasons:
            out[(path, line_no)] = (line, tuple(sorted(reasons)))
    return out


def test_csv_round_trip_is_exact(spark, odd):
    table = read_table(spark, odd, "cust_snapshots")
    # Made-up rows for the test with padding, quotes, commas, backslashes and NULLs.
    extra = spark.createDataFrame(
        [(" pad ", "", "a,b", '"q"', 1, dt.datetime(2025, 1, 1, 0, 0, 0, 123456, tzinfo=UTC)),
         ("\tt\t", None, "back\\slash", "Zévéñ", None, None)],
        table.schema,
    )
    source = table.unionByName(extra)
    path = work_dir(spark, "csv-test")
    sinks.write_csv(source, path)
    back = sinks.read_csv(spark, path, source.schema)
    assert rows_of(back) == rows_of(source), diff(rows_of(back), rows_of(source))


def test_lowercase_scan_raises_on_missing_path(spark, sf001):
    df = lowercase_columns(read_format(spark, f"{sf001}/cust_snapshots.parquet"))
    assert df.columns == ["custid", "name", "emailid", "region", "loadno", "loadts"]
    with pytest.raises(AnalysisException):
        read_format(spark, f"{sf001}/no_such_table.parquet")


def test_register_replaces_and_needs_database(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    with pytest.raises(ValueError):
        sinks.publish_table(df, "no_such_db.t", work_dir(spark, "t"))
    ensure_database(spark, "regtest")
    path = work_dir(spark, "t")
    sinks.publish_table(df, "regtest.t", path)
    sinks.publish_table(df.limit(1), "regtest.t", path)
    assert spark.table("regtest.t").count() == 1


def test_failed_registration_leaves_the_published_table(spark):
    ensure_database(spark, "regtest")
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    sinks.publish_table(df, "regtest.kept", work_dir(spark, "t"))
    with pytest.raises(Exception, match="no_such_format"):
        sinks.register_table(spark, "regtest.kept", work_dir(spark, "t"), fmt="no_such_format")
    assert rows_of(spark.table("regtest.kept")) == rows_of(df)
    wider = df.withColumn("w", F.lit(2))
    for _ in range(3):
        assert rows_of(sinks.publish_table(wider, "regtest.kept", work_dir(spark, "t"))) == rows_of(wider)


def test_empty_and_null_partition_texts_stay_apart(spark):
    ensure_database(spark, "regtest")
    rows = [("a", "", 1), ("b", None, 1), ("c", "2025-01-01", None), ("d", "", None)]
    df = spark.createDataFrame(rows, "k string, Date string, part int")
    for parts in (["Date"], ["part", "Date"]):
        back = sinks.publish_table(df, "regtest.empty_dates", work_dir(spark, "by-date"), partition_by=parts)
        assert back.columns == df.columns
        assert rows_of(back) == rows_of(df)
    assert [r.k for r in back.where("Date = '' and part = 1").collect()] == ["a"]
    plan = back.where("Date = '2025-01-01'")._jdf.queryExecution().executedPlan().toString()
    assert "(Date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_partitioned_publish_keeps_odd_dates(spark):
    ensure_database(spark, "regtest")
    df = spark.createDataFrame(
        [("a", "2025-01-01"), ("b", "12/03/2025"), ("c", "nULL"), ("d", " 2025-01-02 "), ("e", "a=b%c")],
        "k string, Date string",
    )
    path = work_dir(spark, "by-date")
    back = sinks.publish_table(df, "regtest.by_date", path, partition_by=["Date"])
    assert rows_of(back.select("k", "Date")) == rows_of(df)
    one = spark.read.schema(df.schema).parquet(path).filter(F.col("Date") == "12/03/2025")
    assert [r.k for r in one.collect()] == ["b"]


def test_reject_log_appends_by_date(spark):
    from ledgerloom.plans.jobs import quarantine_invalid, read_reject_log

    people = spark.createDataFrame([(1, "a", "b"), (None, " x ", ""), (0, "y", None)], "cid bigint, fname string, lname string")
    orders = spark.createDataFrame([(1, 1, "ok")], "oid bigint, cid bigint, oname string")
    root = work_dir(spark, "rejects")
    quarantine_invalid(people, orders, root, dt.date(2025, 3, 1))
    quarantine_invalid(people, orders, root, dt.date(2025, 3, 2))
    log = read_reject_log(spark, root)
    got = Counter((r.entity, r.cid, r.fname, r.lname, r.run_date) for r in log.collect())
    assert got == Counter(
        [("customers", None, " x ", "", dt.date(2025, 3, d)) for d in (1, 2)]
        + [("customers", 0, "y", None, dt.date(2025, 3, d)) for d in (1, 2)]
    )


def test_write_format_by_name(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id int, v string, part string")
    for fmt in ("json", "orc", "parquet"):
        path = work_dir(spark, f"fmt-{fmt}")
        sinks.write_format(df, path, fmt, partition_by=["part"] if fmt == "parquet" else None)
        back = read_format(spark, path, fmt).select("id", "v", "part")
        assert rows_of(back) == rows_of(df)


def test_exact_csv_keeps_line_breaks_backslashes_and_the_null_text(spark, tmp_path):
    rows = [(1, "two\nlines"), (2, "\\N"), (3, None), (4, ""), (5, "a\\nb\\b\r\\"), (6, ' "q", ')]
    source = spark.createDataFrame(rows, "id int, text string")
    for fmt in ("csv", "json"):
        sinks.write_format(source, str(tmp_path / fmt), fmt)
        assert sorted(map(tuple, sinks.read_back(spark, str(tmp_path / fmt), source.schema, fmt).collect())) == rows


def test_text_formats_are_written_compressed(spark, tmp_path):
    for fmt in ("csv", "json"):
        sinks.write_format(spark.range(5), str(tmp_path / fmt), fmt)
        assert all(file.endswith(".gz") for file in spark.read.text(str(tmp_path / fmt)).inputFiles())


def test_inferred_columns_hold_their_own_values(spark, tmp_path):
    from ledgerloom.sources.csvfiles import read_csv_inferred

    files = {
        "a b%20.csv": "id,name,price\n1,one,2.5\n2,NULL,3\n",
        "deep/b.csv": "\ufeffNAME,Id,price\nnull,3,4\n\"x, y\",4,NULL\n",
        "c.csv": "id,name\n5,five\n",
        "d.csv": "id,name,price\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8")
    df = read_csv_inferred(spark, str(tmp_path))
    assert dict(df.dtypes) == {"id": "int", "name": "string", "price": "double"}
    rows = sorted(tuple(r) for r in df.select("id", F.coalesce("name", F.lit("-")), F.coalesce("price", F.lit(0.0))).collect())
    assert rows == [(1, "one", 2.5), (2, "-", 3.0), (3, "-", 4.0), (4, "x, y", 0.0), (5, "five", 0.0)]


def test_inferred_types_fit_every_value(spark, tmp_path):
    from ledgerloom.sources.csvfiles import read_csv_inferred

    (tmp_path / "a.csv").write_text("Id,day,big,flag,mixed,none\n1,2025-01-31,5000000000,true,7,\nid,,,,,\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("flag,Id,mixed\nfalse,2,x7,surplus\n\nFalse\n", encoding="utf-8")
    df = read_csv_inferred(spark, str(tmp_path))
    assert dict(df.dtypes) == {"Id": "string", "big": "bigint", "day": "date", "flag": "boolean", "mixed": "string", "none": "string"}
    rows = sorted((r.Id or "", r.flag, r.mixed, r.big) for r in df.collect())
    assert rows == [("", False, None, None), ("1", True, "7", 5000000000), ("2", False, "x7", None), ("id", None, None, None)]
    with pytest.raises(ValueError, match="no CSV file"):
        (tmp_path / "none").mkdir()
        (tmp_path / "none" / "blank.csv").write_text("\n")
        read_csv_inferred(spark, str(tmp_path / "none"))
