"""Type 2 (slowly changing) history of keyed rows.

A history row is a version of a key with ``IsActive``, ``StartDate``, ``EndDate`` and ``OpTs``.
Versions are half-open intervals ``[StartDate, EndDate)``; the active version has no end.

Two ways to build the same history:

* :func:`merge_load` merges one load into an existing history: new keys get a version,
  changed keys have their active version closed at the run time and a new one opened,
  unchanged and missing keys are left alone. It is what a scheduled per-load job runs.
* :func:`replay_history` builds the history of many loads in one pass. Since nothing is ever
  deleted, a key's active version after load ``n`` carries the values of its latest appearance
  up to ``n``; a version therefore starts at every appearance whose values differ from the
  previous appearance, and ends where the next version starts. That is two window functions
  over one shuffle on the key, instead of one full join per load. Both ways give the same
  rows; the tests check it.

Keys repeated inside one load cannot be merged (which row would win is undefined); both
builders leave them out of that load, and :func:`repeated_keys` reports them for quarantine.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ("IsActive", "StartDate", "EndDate", "OpTs")


def _ts(value: dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def _differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs; NULL equals NULL."""
    return reduce(
        lambda a, b: a | b, [~l.eqNullSafe(r) for l, r in zip(left, right)], F.lit(False)
    )


def stamp_history(df: DataFrame, run_ts: dt.datetime | Column) -> DataFrame:
    """Append, in order, ``IsActive`` = true, ``StartDate`` = run time, ``EndDate`` = NULL and
    ``OpTs`` = run time. ``run_ts`` is a fixed instant or a column such as the load time."""
    ts = _ts(run_ts)
    return df.withColumns(
        {
            "IsActive": F.lit(True),
            "StartDate": ts,
            "EndDate": F.lit(None).cast("timestamp"),
            "OpTs": ts,
        }
    )


def business_columns(history: DataFrame) -> list[str]:
    return [c for c in history.columns if c not in HISTORY_COLUMNS]


def repeated_keys(
    df: DataFrame, keys: Sequence[str], group_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """(kept, repeated): rows whose key occurs once per group, and the rows of repeated keys."""
    w = Window.partitionBy(*group_cols, *keys)
    counted = df.withColumn("_n", F.count(F.lit(1)).over(w))
    return (
        counted.filter(F.col("_n") == 1).drop("_n"),
        counted.filter(F.col("_n") > 1).drop("_n"),
    )


def replay_history(
    rows: DataFrame,
    keys: Sequence[str],
    load_col: str = "LoadNo",
    ts_col: str = "LoadTs",
) -> DataFrame:
    """The history left by merging every load of ``rows`` in load order.

    ``rows`` holds all loads' cleaned rows plus ``load_col`` and ``ts_col`` (the load's run time).
    All other columns are tracked. Keys occurring more than once in a load are left out of
    that load. The result has the business columns in input order plus the four history
    columns.
    """
    keys = list(keys)
    out_cols = [c for c in rows.columns if c not in (load_col, ts_col)]
    tracked = [c for c in out_cols if c not in keys]
    # Every window is partitioned by the key alone, so the whole replay needs rows clustered
    # by key once; rows already partitioned by the key upstream are not shuffled again. The
    # range frame counts a key's rows in the same load.
    by_key = Window.partitionBy(*keys).orderBy(load_col)
    in_load = by_key.rangeBetween(0, 0)
    appearances = rows.withColumn("_n", F.count(F.lit(1)).over(in_load)).filter(F.col("_n") == 1)
    prev = [F.lag(F.col(c)).over(by_key) for c in tracked]
    first = F.lag(F.lit(1)).over(by_key).isNull()
    starts = appearances.withColumn(
        "_start", first | _differs([F.col(c) for c in tracked], prev)
    ).filter("_start")
    end = F.lead(F.col(ts_col)).over(by_key)
    versions = starts.withColumn("EndDate", end)
    return versions.select(
        *out_cols,
        F.col("EndDate").isNull().alias("IsActive"),
        F.col(ts_col).alias("StartDate"),
        "EndDate",
        F.coalesce(F.col("EndDate"), F.col(ts_col)).alias("OpTs"),
    )


def replay_presence(
    rows: DataFrame, keys: Sequence[str], deliveries: Sequence[tuple[int, dt.datetime]], load_col: str = "LoadNo"
) -> DataFrame:
    """The history of a feed whose deliveries are complete: a key that a delivery lacks is closed.

    ``rows`` holds each key at most once per delivery; ``deliveries`` lists (number, time) of those
    that count, in order. A version lasts over successive deliveries with equal values; a key that
    returns gets a new one.
    """
    keys, deliveries = list(keys), sorted(deliveries)
    out_cols = [c for c in rows.columns if c != load_col]
    tracked = [c for c in out_cols if c not in keys]
    times = F.array(*[F.lit(ts).cast("timestamp") for _, ts in deliveries])
    place = F.array_position(F.array(*[F.lit(n) for n, _ in deliveries]), F.col(load_col)).cast("int")
    by_key = Window.partitionBy(*keys).orderBy("_at")
    placed = rows.withColumn("_at", place).where(F.col("_at") > 0)
    lasts = (F.lag("_at").over(by_key) == F.col("_at") - 1) & ~_differs([F.col(c) for c in tracked], [F.lag(c).over(by_key) for c in tracked])
    starts = placed.withColumn("_starts", ~F.coalesce(lasts, F.lit(False)))
    numbered = starts.withColumn("_version", F.count_if("_starts").over(by_key))
    spans = numbered.groupBy(*keys, "_version").agg(
        F.min("_at").alias("_from"), F.max("_at").alias("_to"), F.first(F.struct(*out_cols)).alias("_row")
    )
    ended = F.col("_to") < len(deliveries)
    start, end = F.element_at(times, F.col("_from")), F.when(ended, F.element_at(times, F.least(F.col("_to") + 1, F.lit(len(deliveries)))))
    return spans.select(
        *[F.col(f"_row.{c}").alias(c) for c in out_cols],
        (~ended).alias("IsActive"), start.alias("StartDate"), end.alias("EndDate"), F.coalesce(end, start).alias("OpTs"),
    )


def join_histories(lines: DataFrame, owners: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The history of ``lines`` joined to their owners as both stood at any time.

    Both are histories whose keys never end, only change. A joined version lasts while neither side
    changes; a line has none before its owner is known, whichever of them came first.
    """
    start, end, known = (F.col(c).alias(f"_{c}") for c in ("StartDate", "EndDate", key))
    attributes = [c for c in owners.columns if c not in (*HISTORY_COLUMNS, key)]
    other = owners.select(known, start, end, *attributes)
    overlap = (F.coalesce(F.col("EndDate") > F.col("_StartDate"), F.lit(True))) & (F.coalesce(F.col("_EndDate") > F.col("StartDate"), F.lit(True)))
    joined = lines.join(other, (F.col(key) == F.col(f"_{key}")) & overlap)
    began, ended = F.greatest("StartDate", "_StartDate"), F.least("EndDate", "_EndDate")
    return joined.select(
        *columns, ended.isNull().alias("IsActive"), began.alias("StartDate"), ended.alias("EndDate"), F.coalesce(ended, began).alias("OpTs")
    )


def history_after(history: DataFrame, run_ts: dt.datetime | Column) -> DataFrame:
    """The history as the merge of the load run at ``run_ts`` left it.

    Versions opened later are dropped, and versions closed later are shown still active. This
    holds because every open and close happens at a load's run time.
    """
    ts = _ts(run_ts)
    closed = F.col("EndDate").isNotNull() & (F.col("EndDate") <= ts)
    return history.filter(F.col("StartDate") <= ts).select(
        *business_columns(history),
        (~closed).alias("IsActive"),
        "StartDate",
        F.when(closed, F.col("EndDate")).cast("timestamp").alias("EndDate"),
        F.when(closed, F.col("EndDate")).otherwise(F.col("StartDate")).alias("OpTs"),
    )


def histories_after_loads(history: DataFrame, loads: Sequence[tuple[int, dt.datetime]]) -> DataFrame:
    """:func:`history_after` for several loads at once, with a ``LoadNo`` column.

    ``loads`` is the short list of (load number, run time); each version is repeated for the
    loads at or after its start.
    """
    load_array = F.array(
        *[F.struct(F.lit(n).alias("LoadNo"), F.lit(ts).cast("timestamp").alias("_ts")) for n, ts in loads]
    )
    expanded = history.select("*", F.explode(load_array).alias("_load")).filter(
        F.col("StartDate") <= F.col("_load._ts")
    )
    ts = F.col("_load._ts")
    closed = F.col("EndDate").isNotNull() & (F.col("EndDate") <= ts)
    return expanded.select(
        F.col("_load.LoadNo").alias("LoadNo"),
        *business_columns(history),
        (~closed).alias("IsActive"),
        "StartDate",
        F.when(closed, F.col("EndDate")).cast("timestamp").alias("EndDate"),
        F.when(closed, F.col("EndDate")).otherwise(F.col("StartDate")).alias("OpTs"),
    )


def merge_load(
    history: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    run_ts: dt.datetime,
) -> DataFrame:
    """Merge one load into a history (``None`` or empty for the first load).

    ``incoming`` holds the load's business columns with each key at most once (see
    :func:`repeated_keys`). Closed versions are passed through untouched; only active versions
    meet the load, in one full outer join on the key, and each joined row emits one or two
    versions. A change is applied only when ``run_ts`` is after the active version's start,
    so replaying the latest load, or an older one, changes nothing.
    """
    keys = list(keys)
    out_cols = list(incoming.columns)
    tracked = [c for c in out_cols if c not in keys]
    ts = _ts(run_ts)
    stamped = stamp_history(incoming, ts)
    if history is None:
        return stamped
    history = history.select(*out_cols, *HISTORY_COLUMNS)
    closed = history.filter(~F.col("IsActive"))
    active = history.filter(F.col("IsActive"))
    a = active.select(*keys, F.struct(*active.columns).alias("_a"))
    i = stamped.select(*keys, F.struct(*stamped.columns).alias("_i"))
    j = a.join(i, keys, "full_outer")
    differs = _differs([F.col(f"_a.{c}") for c in tracked], [F.col(f"_i.{c}") for c in tracked])
    close = F.struct(
        *[F.col(f"_a.{c}").alias(c) for c in out_cols],
        F.lit(False).alias("IsActive"),
        F.col("_a.StartDate").alias("StartDate"),
        ts.alias("EndDate"),
        ts.alias("OpTs"),
    )
    versions = (
        F.when(F.col("_a").isNull(), F.array(F.col("_i")))
        .when(F.col("_i").isNull(), F.array(F.col("_a")))
        .when(differs & (ts > F.col("_a.StartDate")), F.array(close, F.col("_i")))
        .otherwise(F.array(F.col("_a")))
    )
    merged = j.select(F.inline(versions))
    return closed.unionByName(merged)


def current(history: DataFrame) -> DataFrame:
    """The active version of every key, business columns only."""
    return history.filter(F.col("IsActive")).select(*business_columns(history))


def as_of(history: DataFrame, ts: dt.datetime | Column) -> DataFrame:
    """Versions valid at ``ts``: started at or before it and not yet ended (half-open), with
    their business columns and ``StartDate``."""
    t = _ts(ts)
    valid = (F.col("StartDate") <= t) & (F.col("EndDate").isNull() | (t < F.col("EndDate")))
    return history.filter(valid).select(*business_columns(history), "StartDate")


def classify_changes(
    active: DataFrame, incoming: DataFrame, keys: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Label each distinct incoming key ``duplicate``, ``new``, ``changed`` or ``unchanged``
    against the active versions (NULL equals NULL). Active keys absent from the load are not
    listed."""
    keys, tracked = list(keys), list(tracked)
    inc = incoming.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*tracked)).alias("_i")
    )
    act = active.select(*keys, F.struct(*tracked).alias("_a"))
    j = inc.join(act, keys, "left")
    differs = _differs([F.col(f"_a.{c}") for c in tracked], [F.col(f"_i.{c}") for c in tracked])
    change = (
        F.when(F.col("_n") > 1, "duplicate")
        .when(F.col("_a").isNull(), "new")
        .when(differs, "changed")
        .otherwise("unchanged")
    )
    return j.select(*keys, change.alias("change"))


def snapshot_changes(
    snapshots: DataFrame,
    key: str = "CustId",
    tracked: Sequence[str] = ("Name", "EmailId", "Region"),
    load_col: str = "LoadNo",
) -> DataFrame:
    """Keys that are new or changed between consecutive snapshots.

    ``snapshots`` holds cleaned rows of several loads with ``load_col``. For each load ``n`` after
    the first, a key present once in ``n`` is ``new`` if absent from ``n-1``, ``changed`` if its
    tracked values differ from its single row in ``n-1``; keys occurring more than once in
    either snapshot are left out. Output: load, key, change and the key's tracked values in
    ``n``.
    """
    tracked = list(tracked)
    per_load = (
        snapshots.repartition(key)
        .groupBy(key, load_col)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*tracked)).alias("_v"))
    )
    w = Window.partitionBy(key).orderBy(load_col)
    prev = F.lag(F.struct(F.col(load_col).alias("load"), "_n", "_v")).over(w)
    with_prev = per_load.withColumn("_p", prev)
    in_previous = F.col("_p").isNotNull() & (F.col("_p.load") == F.col(load_col) - 1)
    differs = _differs([F.col(f"_v.{c}") for c in tracked], [F.col(f"_p._v.{c}") for c in tracked])
    change = F.when(~in_previous, "new").when((F.col("_p._n") == 1) & differs, "changed")
    return (
        with_prev.filter((F.col(load_col) > 1) & (F.col("_n") == 1))
        .filter(~in_previous | (F.col("_p._n") == 1))
        .select(F.col(load_col), F.col(key), change.alias("change"), *[F.col(f"_v.{c}").alias(c) for c in tracked])
        .filter(F.col("change").isNotNull())
    )


def refresh_changed_keys(
    history: DataFrame,
    changed: DataFrame,
    key: str,
    attributes: Sequence[str],
    run_ts: dt.datetime,
    only_differing: bool = False,
) -> DataFrame:
    """Re-version the active rows of changed keys with new attribute values.

    ``changed`` holds one row per key with the new ``attributes``. Each active history row of a
    changed key is closed at ``run_ts`` and followed by a new active version carrying the new
    attributes; every other row is returned as it is. With ``only_differing`` rows that carry the
    new attributes already are left alone too. One left join on the key; adaptive execution
    broadcasts ``changed`` when it is small and splits a dominant key otherwise.
    """
    attributes = list(attributes)
    cols = history.columns
    ts = _ts(run_ts)
    # Null-safe, so that both sides are shuffled anew and a dominant key can be split.
    c = changed.where(F.col(key).isNotNull()).select(F.col(key).alias("_k"), F.struct(*attributes).alias("_c"))
    j = history.join(c, F.col(key).eqNullSafe(F.col("_k")), "left").drop("_k")
    hit = F.col("_c").isNotNull() & F.col("IsActive") & (ts > F.col("StartDate"))
    if only_differing:
        hit = hit & _differs([F.col(x) for x in attributes], [F.col(f"_c.{x}") for x in attributes])
    as_is = F.struct(*[F.col(x) for x in cols])
    closed = F.struct(
        *[
            (F.lit(False) if x == "IsActive" else ts if x in ("EndDate", "OpTs") else F.col(x)).alias(x)
            for x in cols
        ]
    )
    opened = F.struct(
        *[
            (
                F.col(f"_c.{x}")
                if x in attributes
                else F.lit(True)
                if x == "IsActive"
                else ts
                if x in ("StartDate", "OpTs")
                else F.lit(None).cast("timestamp")
                if x == "EndDate"
                else F.col(x)
            ).alias(x)
            for x in cols
        ]
    )
    return j.select(F.inline(F.when(hit, F.array(closed, opened)).otherwise(F.array(as_is))))


def history_violations(
    snapshots: DataFrame, keys: Sequence[str], load_col: str = "LoadNo", check_lost: bool = True
) -> DataFrame:
    """Violation counts of the type 2 invariants for each history snapshot in ``snapshots``.

    ``snapshots`` holds one or more histories tagged by ``load_col``. Checks: active_with_end,
    closed_without_end, end_before_start, missing_opts, two_active (keys with more than one
    active version) and lost_version (versions of the previous snapshot absent from this one;
    0 for the first; skipped with ``check_lost=False``). Output: one row per (load, check);
    zero means sound.
    """
    keys = list(keys)
    # Row checks and the active count per key come from one aggregation keyed by (load, key),
    # then summed per load.
    per_key = snapshots.groupBy(load_col, *keys).agg(
        F.count_if(F.col("IsActive") & F.col("EndDate").isNotNull()).alias("_awe"),
        F.count_if(~F.col("IsActive") & F.col("EndDate").isNull()).alias("_cwe"),
        F.count_if(F.col("EndDate") < F.col("StartDate")).alias("_ebs"),
        F.count_if(F.col("OpTs").isNull()).alias("_mo"),
        F.count_if("IsActive").alias("_a"),
    )
    base = per_key.groupBy(load_col).agg(
        F.sum("_awe").alias("active_with_end"),
        F.sum("_cwe").alias("closed_without_end"),
        F.sum("_ebs").alias("end_before_start"),
        F.sum("_mo").alias("missing_opts"),
        F.count_if(F.col("_a") > 1).alias("two_active"),
    )
    if check_lost:
        version = [*keys, "StartDate"]
        prev = snapshots.select(*version, (F.col(load_col) + 1).alias(load_col))
        lost = (
            prev.join(snapshots.select(*version, load_col), [*version, load_col], "left_anti")
            .groupBy(load_col)
            .agg(F.count(F.lit(1)).alias("lost_version"))
        )
        wide = base.join(lost, load_col, "left")
    else:
        wide = base.withColumn("lost_version", F.lit(0))
    checks = [
        "active_with_end",
        "closed_without_end",
        "end_before_start",
        "missing_opts",
        "two_active",
        "lost_version",
    ]
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("violations"))
                for c in checks
            ]
        )
    )
    return wide.select(load_col, stacked.alias("_c")).select(load_col, "_c.check", "_c.violations")


def value_corrections(
    history: DataFrame, keys: Sequence[str], watched: Sequence[str], amount: Column | None = None
) -> DataFrame:
    """Versions whose ``watched`` values differ from the key's previous version, one row per
    correction with the load time it arrived (``StartDate``), the previous and new values and,
    when ``amount`` is given, the change of that amount. A history built by
    :func:`replay_history` is already clustered by key, so this adds no shuffle."""
    keys, watched = list(keys), list(watched)
    w = Window.partitionBy(*keys).orderBy("StartDate")
    prev = {c: F.lag(F.col(c)).over(w) for c in watched}
    with_prev = history.select(
        *keys, "StartDate", *watched, *[prev[c].alias(f"prev_{c}") for c in watched],
        *([amount.alias("_amt"), F.lag(amount).over(w).alias("_prev_amt")] if amount is not None else []),
        F.lag(F.lit(1)).over(w).isNotNull().alias("_has_prev"),
    )
    changed = F.col("_has_prev") & _differs([F.col(c) for c in watched], [F.col(f"prev_{c}") for c in watched])
    out = with_prev.filter(changed)
    if amount is not None:
        out = out.withColumn("amount_change", F.col("_amt") - F.col("_prev_amt"))
    return out.drop("_has_prev", "_amt", "_prev_amt")


def restated_totals(
    history: DataFrame, group_cols: Sequence[str], amount: Column, loads: Sequence[tuple[int, dt.datetime]]
) -> DataFrame:
    """Totals per group that a load changed or removed after they had been published.

    Totals are published after every load over the versions active then. Each version adds its
    ``amount`` at the load that opens it and takes it away at the load that closes it, so the
    running sum of these changes gives every published total without building any of them. Columns:
    ``LoadNo``, the group columns, ``old_amount`` and ``new_amount`` (NULL when the group is gone).
    Versions without an amount don't count.
    """
    group_cols, loads = list(group_cols), sorted(loads)
    times = F.array(*[F.lit(ts).cast("timestamp") for _, ts in loads])
    numbers = F.array(*[F.lit(n) for n, _ in loads])

    def since(ts: Column) -> Column:
        # 1-based position of the first load at or after ts.
        return F.size(F.filter(times, lambda t: t < ts)) + 1

    def change(ts: str, sign: int) -> Column:
        return F.struct(since(F.col(ts)).alias("at"), (F.col("_amount") * sign).alias("amount"), F.lit(sign).alias("n"))

    changes = F.array(change("StartDate", 1), F.when(F.col("EndDate").isNotNull(), change("EndDate", -1)))
    per_load = (
        history.withColumn("_amount", amount)
        .where(F.col("_amount").isNotNull() & F.col("StartDate").isNotNull())
        .select(*group_cols, F.explode(F.array_compact(changes)).alias("_c"))
        .where(F.col("_c.at") <= len(loads))
        .groupBy(*group_cols, F.col("_c.at").alias("_at"))
        .agg(F.sum("_c.amount").alias("_change"), F.sum("_c.n").alias("_n"))
    )
    so_far = Window.partitionBy(*group_cols).orderBy("_at")
    swept = per_load.select(
        *group_cols, "_at", "_change", "_n", F.sum("_change").over(so_far).alias("_new"), F.sum("_n").over(so_far).alias("_left")
    )
    total = next(f.dataType for f in per_load.schema if f.name == "_change")
    held = F.col("_left") - F.col("_n") > 0
    restated = held & ((F.col("_left") == 0) | (F.col("_change") != 0))
    return swept.where(restated).select(
        F.element_at(numbers, F.col("_at").cast("int")).alias("LoadNo"),
        *group_cols,
        (F.col("_new") - F.col("_change")).cast(total).alias("old_amount"),
        F.when(F.col("_left") > 0, F.col("_new")).cast(total).alias("new_amount"),
    )


def violations_after_loads(
    history: DataFrame, keys: Sequence[str], loads: Sequence[tuple[int, dt.datetime]]
) -> DataFrame:
    """Invariant violations of the history as it stood after each load, without building
    each load's snapshot.

    Equal to ``history_violations(histories_after_loads(history, loads), keys)`` but linear in
    the number of versions: a version is visible from the first load at or after its start and
    active until the first load at or after its end, so it is an interval of load positions.
    The checks on one version read its stored flag, end and stamp and count it from the load that
    made it so: ``active_with_end`` from the load of its end, ``closed_without_end``,
    ``missing_opts`` and ``end_before_start`` from the load it becomes visible. ``two_active``
    counts keys whose active intervals overlap, per load. Only violations are expanded to loads.
    ``lost_version`` compares two stored histories, which one table cannot show; see
    :func:`history_violations`.
    """
    keys = list(keys)
    loads = sorted(loads)
    spark = history.sparkSession
    times = F.array(*[F.lit(ts).cast("timestamp") for _, ts in loads])
    numbers = F.array(*[F.lit(n) for n, _ in loads])
    n_loads = len(loads)

    def position(ts: Column) -> Column:
        # 1-based position of the first load at or after ts (n_loads + 1 when there is none).
        return F.size(F.filter(times, lambda t: t < ts)) + 1

    spans = history.filter(F.col("StartDate").isNotNull()).select(
        *keys,
        position(F.col("StartDate")).alias("_from"),
        F.when(F.col("EndDate").isNull(), F.lit(n_loads + 1)).otherwise(position(F.col("EndDate"))).alias("_to"),
        (F.col("EndDate") < F.col("StartDate")).alias("end_before_start"),
        (F.col("IsActive") & F.col("EndDate").isNotNull()).alias("active_with_end"),
        (~F.coalesce("IsActive", F.lit(False)) & F.col("EndDate").isNull()).alias("closed_without_end"),
        F.col("OpTs").isNull().alias("missing_opts"),
    ).filter(F.col("_from") <= n_loads)

    def load_no(pos: Column) -> Column:
        return F.element_at(numbers, pos)

    per_version = ["active_with_end", "closed_without_end", "end_before_start", "missing_opts"]
    since = F.when(F.col("active_with_end"), F.greatest("_from", "_to")).otherwise(F.lit(n_loads + 1))
    broken = (
        spans.filter(" or ".join(per_version))
        .withColumn("_ended", since)
        .withColumn("_pos", F.explode(F.sequence(F.col("_from"), F.lit(n_loads))))
        .withColumn("active_with_end", F.col("active_with_end") & (F.col("_pos") >= F.col("_ended")))
        .groupBy(load_no(F.col("_pos")).alias("LoadNo"))
        .agg(*[F.count_if(c).alias(c) for c in per_version])
    )
    # Sweep each key's +1/-1 events over load positions; positions with two or more active
    # versions are the overlaps.
    events = spans.filter(F.col("_from") < F.col("_to")).select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col("_from").alias("pos"), F.lit(1).alias("d")),
                F.struct(F.col("_to").alias("pos"), F.lit(-1).alias("d")),
            )
        ).alias("_e"),
    ).groupBy(*keys, F.col("_e.pos").alias("pos")).agg(F.sum("_e.d").alias("d"))
    w = Window.partitionBy(*keys).orderBy("pos")
    swept = events.withColumn("_active", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    swept = swept.withColumn("_next", F.lead("pos").over(w))
    overlaps = (
        swept.filter((F.col("_active") >= 2) & F.col("_next").isNotNull())
        .select(*keys, F.explode(F.sequence(F.col("pos"), F.col("_next") - 1)).alias("_pos"))
        .filter(F.col("_pos") <= n_loads)
        .select(*keys, "_pos")
        .distinct()
        .groupBy(load_no(F.col("_pos")).alias("LoadNo"))
        .agg(F.count(F.lit(1)).alias("two_active"))
    )
    base = spark.createDataFrame([(n,) for n, _ in loads], "LoadNo int")
    wide = base.join(broken, "LoadNo", "left").join(overlaps, "LoadNo", "left")
    checks = ["active_with_end", "closed_without_end", "end_before_start", "missing_opts", "two_active", "lost_version"]
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("check"),
                    (F.lit(0) if c == "lost_version" else F.coalesce(F.col(c), F.lit(0)))
                    .cast("bigint")
                    .alias("violations"),
                )
                for c in checks
            ]
        )
    )
    return wide.select("LoadNo", stacked.alias("_c")).select("LoadNo", "_c.check", "_c.violations")
