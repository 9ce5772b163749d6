"""Laws that must hold for any input: splits cover the input exactly, cleaning and upserts
are idempotent, and results do not depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerloom.operators import history, quality, upsert
from tests.helpers import rows_of

UTC = dt.timezone.utc
# Made-up names for the test, including blanks, tabs, padding and null tokens.
NAMES = st.sampled_from(["ann", " ann ", "ANN", "", " ", "\t", "Null", "null", "NULL", "nULL", "o'neil", None])
IDS = st.one_of(st.none(), st.integers(min_value=-3, max_value=12))
PEOPLE = st.lists(st.tuples(IDS, NAMES, NAMES), min_size=0, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=PEOPLE)
def test_valid_and_rejected_cover_the_input(spark, rows):
    df = spark.createDataFrame(rows, "cid bigint, fname string, lname string")
    valid, rejected = quality.split_valid(df, quality.person_rule())
    assert rows_of(valid) + rows_of(rejected) == rows_of(df)
    kept = quality.valid_people(df)
    assert kept.count() == valid.select("cid").distinct().count()


@SETTINGS
@given(rows=PEOPLE)
def test_cleaning_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "cid bigint, fname string, lname string")
    once = quality.clean_table(df)
    assert rows_of(quality.clean_table(once)) == rows_of(once)


@SETTINGS
@given(rows=PEOPLE, parts=st.integers(min_value=1, max_value=7))
def test_results_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "cid bigint, fname string, lname string")
    shuffled = df.repartition(parts)
    assert rows_of(quality.keep_one_per_key(shuffled, ["cid"])) == rows_of(quality.keep_one_per_key(df, ["cid"]))
    stamped = history.stamp_history(df, dt.datetime(2025, 1, 1, tzinfo=UTC))
    assert rows_of(upsert.latest_per_key(stamped.repartition(parts), ["cid"])) == rows_of(
        upsert.latest_per_key(stamped, ["cid"])
    )


LOADS = st.lists(
    st.tuples(st.sampled_from(["K1", "K2", "K3"]), st.sampled_from(["a", "b", None]), st.integers(1, 4)),
    min_size=0,
    max_size=30,
)


@SETTINGS
@given(rows=LOADS, parts=st.integers(min_value=1, max_value=5))
def test_history_replay_is_stable_and_sound(spark, rows, parts):
    ts = {n: dt.datetime(2025, n, 1, tzinfo=UTC) for n in range(1, 5)}
    df = spark.createDataFrame([(k, v, n, ts[n]) for k, v, n in rows], "k string, v string, LoadNo int, LoadTs timestamp")
    h = history.replay_history(df, ["k"])
    assert rows_of(history.replay_history(df.repartition(parts), ["k"])) == rows_of(h)
    snaps = history.histories_after_loads(h, sorted(ts.items()))
    assert all(r.violations == 0 for r in history.history_violations(snaps, ["k"]).collect())
    # Replaying the last load changes nothing.
    if rows:
        last = max(n for _, _, n in rows)
        batch = df.filter(f"LoadNo = {last}").drop("LoadNo", "LoadTs")
        incoming, _ = history.repeated_keys(batch, ["k"])
        assert rows_of(history.merge_load(h, incoming, ["k"], ts[last])) == rows_of(h)


def test_scale_settings():
    from ledgerloom.session import scale_settings

    small = scale_settings(10)
    assert small["spark.sql.shuffle.partitions"] == "8"
    big = scale_settings(100 * 1024**4)  # 100 TiB
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


BROKEN = st.lists(
    st.tuples(
        st.sampled_from(["K1", "K2", "K3"]),
        st.integers(0, 6),
        st.one_of(st.none(), st.integers(0, 6)),
    ),
    min_size=0,
    max_size=25,
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=BROKEN)
def test_linear_invariant_check_equals_expanded(spark, rows):
    # Made-up, deliberately inconsistent histories for the test: overlapping versions, ends
    # before starts, versions starting before the first load or between loads.
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)

    def at(d):
        return None if d is None else base + dt.timedelta(days=30 * d)

    h = spark.createDataFrame(
        [(k, at(s), at(e), e is None, at(s)) for k, s, e in rows],
        "k string, StartDate timestamp, EndDate timestamp, IsActive boolean, OpTs timestamp",
    )
    loads = [(n, base + dt.timedelta(days=30 * n + 15 * (n % 2))) for n in range(1, 5)]
    expanded = history.history_violations(history.histories_after_loads(h, loads), ["k"])
    linear = history.violations_after_loads(h, ["k"], loads)
    got = {(r.LoadNo, r.check): r.violations for r in linear.collect()}
    want = {(r.LoadNo, r.check): r.violations for r in expanded.collect()}
    present = {n for (n, _), _ in want.items()}
    assert {k: v for k, v in got.items() if k[0] in present} == want


def test_linear_invariant_check_finds_violations(spark):
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)
    day = dt.timedelta(days=1)
    # Made-up broken history for the test: K1 has two open versions, K2 ends before it starts.
    h = spark.createDataFrame(
        [("K1", base, None, True, base), ("K1", base + 40 * day, None, True, base + 40 * day),
         ("K2", base + 10 * day, base + 5 * day, False, base + 5 * day)],
        "k string, StartDate timestamp, EndDate timestamp, IsActive boolean, OpTs timestamp",
    )
    loads = [(1, base + 20 * day), (2, base + 50 * day)]
    got = {(r.LoadNo, r.check): r.violations for r in history.violations_after_loads(h, ["k"], loads).collect()}
    assert got[(1, "two_active")] == 0 and got[(2, "two_active")] == 1
    assert got[(1, "end_before_start")] == 1 and got[(2, "end_before_start")] == 1


def test_invariant_checks_read_the_stored_values(spark):
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)
    day = dt.timedelta(days=1)
    # Made-up broken history for the test: one fault in each row.
    h = spark.createDataFrame(
        [("K1", base, base + 30 * day, True, base), ("K2", base, None, False, base), ("K3", base, None, True, None)],
        "k string, StartDate timestamp, EndDate timestamp, IsActive boolean, OpTs timestamp",
    )
    loads = [(1, base + 20 * day), (2, base + 50 * day)]
    got = {(r.LoadNo, r.check): r.violations for r in history.violations_after_loads(h, ["k"], loads).collect()}
    assert [got[n, "active_with_end"] for n in (1, 2)] == [0, 1]
    assert [got[n, "closed_without_end"] for n in (1, 2)] == [1, 1]
    assert [got[n, "missing_opts"] for n in (1, 2)] == [1, 1]
