"""Cleaning, validation, deduplication and data-quality reports.

Cleaning removes rows with NULLs, rows whose text columns hold a spelled-out null token, and
exact repeats. Validation splits a feed into valid and rejected rows with one predicate whose
NULL result counts as failure, so the two parts always cover the input. Reports (audit counts,
business-rule flags, reject reasons, error rates) are single aggregations over the data; none
runs an extra Spark action just to log.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerloom.functions.dates import strict_iso_date
from ledgerloom.functions.text import NULL_TOKENS, any_null, any_token, non_blank


def string_columns(df: DataFrame, cols: Sequence[str] | None = None) -> list[str]:
    """Names of the string-typed columns of ``df`` (restricted to ``cols`` when given)."""
    wanted = set(cols) if cols is not None else None
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, StringType) and (wanted is None or f.name in wanted)
    ]


# ---------------------------------------------------------------------------------------------
# Cleaning


def drop_null_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop every row with a NULL in any of ``cols`` (default: all columns).

    Empty strings, null tokens, zero and negative numbers are values and stay.
    """
    cols = list(cols) if cols is not None else df.columns
    return df.filter(~any_null(cols))


def drop_null_tokens(
    df: DataFrame, cols: Sequence[str] | None = None, tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Drop rows where a text column equals a null token exactly.

    Only string columns are compared, so numeric columns are never cast to text (which would
    fail under ANSI mode or silently drop every row without it). A NULL is not a token.
    """
    return df.filter(~any_token(string_columns(df, cols), tokens))


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each set of rows equal in every column (NULLs compare equal)."""
    return df.distinct()


def clean_table(
    df: DataFrame, check_cols: Sequence[str] | None = None, tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Drop rows with NULLs, then rows with null tokens, then exact repeats.

    NULLs and tokens are looked for in ``check_cols`` (default: all columns); repeats are judged
    on all columns of ``df``, so carrying a load number makes the dedup per load.
    """
    cols = list(check_cols) if check_cols is not None else df.columns
    return dedup_rows(drop_null_tokens(drop_null_rows(df, cols), cols, tokens))


def value_hashes(cols: Sequence[str | Column]) -> list[Column]:
    """Two 64-bit hashes, ``_hash_a`` and ``_hash_b``, that together stand for the values of ``cols``."""
    return [F.xxhash64(*cols).alias("_hash_a"), F.xxhash64(F.lit("b"), *cols).alias("_hash_b")]


def cleaning_audit(
    df: DataFrame,
    cols: Sequence[str],
    group_cols: Sequence[str] = ("LoadNo",),
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Per group, rows read and rows removed as NULL, as null token and as repeat, and rows kept.

    One pass: rows are first counted per distinct value set, then the counts are summed per group.
    A value set is known by two 64-bit hashes, which take a fraction of its room, and the hashes
    are shuffled before they are counted, so that no task holds those of a whole file split. The law
    ``rows_read = removed_null + removed_token + removed_repeat + rows_kept`` holds by
    construction. ``empty_warning`` flags a group where nothing survives.
    """
    group_cols = list(group_cols)
    cols = list(cols)
    is_null = any_null(cols)
    is_token = any_token(string_columns(df, cols), tokens)
    hashed = df.select(*group_cols, is_null.alias("_null"), is_token.alias("_token"), *value_hashes(cols))
    values = hashed.repartition("_hash_a", "_hash_b")
    per_value = values.groupBy(*hashed.columns).agg(F.count(F.lit(1)).alias("_n"))
    kept = ~F.col("_null") & ~F.col("_token")
    return per_value.groupBy(*group_cols).agg(
        F.sum("_n").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("removed_null"),
        F.coalesce(
            F.sum(F.when(~F.col("_null") & F.col("_token"), F.col("_n"))), F.lit(0)
        ).alias("removed_token"),
        F.coalesce(F.sum(F.when(kept, F.col("_n") - 1)), F.lit(0)).alias("removed_repeat"),
        F.count_if(kept).alias("rows_kept"),
    ).withColumn("empty_warning", F.col("rows_kept") == 0)


# ---------------------------------------------------------------------------------------------
# Validation of the id-keyed feeds


def person_rule(cid: str = "cid", fname: str = "fname", lname: str = "lname") -> Column:
    """A person is valid with a positive id and non-blank first and last names."""
    return F.coalesce(
        F.col(cid).isNotNull() & (F.col(cid) > 0) & non_blank(fname) & non_blank(lname),
        F.lit(False),
    )


def order_rule(oid: str = "oid", cid: str = "cid", oname: str = "oname") -> Column:
    """An order is valid with positive order and customer ids and a non-blank label.

    Whether the customer exists is not checked here; the join decides that.
    """
    return F.coalesce(
        F.col(oid).isNotNull()
        & (F.col(oid) > 0)
        & F.col(cid).isNotNull()
        & (F.col(cid) > 0)
        & non_blank(oname),
        F.lit(False),
    )


def flag_valid(df: DataFrame, rule: Column, name: str = "valid") -> DataFrame:
    """Add a boolean column that is true where ``rule`` holds; a NULL rule result is false."""
    return df.withColumn(name, F.coalesce(rule, F.lit(False)))


def split_valid(df: DataFrame, rule: Column) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): rejected is the exact complement of valid, so nothing is lost."""
    ok = F.coalesce(rule, F.lit(False))
    return df.filter(ok), df.filter(~ok)


def keep_one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct key (NULL is one key value).

    When a key's rows differ, the smallest row by the remaining columns (NULLs first) is kept,
    so the choice is deterministic and independent of partitioning. It is one aggregation with
    a map-side partial step, so a repeated key is reduced before the shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in rest]).select(
        *df.columns
    )


def valid_people(people: DataFrame) -> DataFrame:
    """Valid persons, one per cid; names as read."""
    valid, _ = split_valid(people, person_rule())
    return keep_one_per_key(valid, ["cid"])


def valid_person_orders(orders: DataFrame) -> DataFrame:
    """Valid orders, one per oid; values as read."""
    valid, _ = split_valid(orders, order_rule())
    return keep_one_per_key(valid, ["oid"])


def error_rates(
    feeds: dict[str, tuple[DataFrame, Column]], ceiling_pct: float = 10.0
) -> DataFrame:
    """Share of rejected rows per feed and a pass flag against a ceiling in percent.

    ``feeds`` maps an entity name to (frame, validity rule). Exactly the ceiling passes; the
    comparison is done on integers so it is exact.
    """
    parts = []
    for entity, (df, rule) in feeds.items():
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(~F.coalesce(rule, F.lit(False))).alias("rows_rejected"),
            ).select(F.lit(entity).alias("entity"), "rows_read", "rows_rejected")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    pct = F.when(F.col("rows_read") > 0, F.col("rows_rejected") * 100.0 / F.col("rows_read"))
    ceiling = F.lit(str(ceiling_pct)).cast("decimal(12,6)")
    passed = F.col("rows_rejected").cast("decimal(20,0)") * F.lit(100) <= (
        F.col("rows_read").cast("decimal(20,0)") * ceiling
    )
    return out.select(
        "entity",
        "rows_read",
        "rows_rejected",
        F.coalesce(pct, F.lit(0.0)).cast("double").alias("error_pct"),
        passed.alias("passed"),
    )


def stage_counts(people: DataFrame, orders: DataFrame) -> DataFrame:
    """``stage`` and ``row_count`` of each stage of the customer-orders job, reading each feed once.

    Both feeds are grouped together: first by their own key, which counts rows and picks each
    order's kept row, then by customer, which tells the kept orders that have a kept customer. The
    job writes exactly the joined rows, so ``loaded`` equals ``joined``.
    """
    none = F.lit(None).cast("bigint")
    feeds = people.select(
        F.lit(True).alias("_person"), F.col("cid").alias("_key"), F.col("cid"), F.lit(None).cast("string").alias("oname"), person_rule().alias("_ok")
    ).unionByName(orders.select(F.lit(False).alias("_person"), F.col("oid").alias("_key"), "cid", "oname", order_rule().alias("_ok")))
    per_key = feeds.groupBy("_person", "_key").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("_ok").alias("_valid_rows"),
        F.min(F.when(F.col("_ok"), F.struct("cid", "oname")))["cid"].alias("_cid"),
    )
    person, valid = F.col("_person"), F.col("_valid_rows") > 0

    def total(of: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, value)), F.lit(0))

    rows, rejected = F.col("_rows"), F.col("_rows") - F.col("_valid_rows")
    per_customer = per_key.groupBy(F.when(valid, F.col("_cid")).otherwise(none).alias("_cid")).agg(
        total(person, rows).alias("customers_read"),
        total(person, rejected).alias("customers_rejected"),
        F.count_if(person & valid).alias("customers_valid"),
        total(~person, rows).alias("orders_read"),
        total(~person, rejected).alias("orders_rejected"),
        F.count_if(~person & valid).alias("orders_valid"),
    )
    stages = ["customers_read", "customers_rejected", "customers_valid", "orders_read", "orders_rejected", "orders_valid"]
    joined = F.coalesce(F.sum(F.when(F.col("customers_valid") > 0, F.col("orders_valid"))), F.lit(0))
    totals = per_customer.agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in stages], joined.alias("joined")).withColumn("loaded", F.col("joined"))
    listed = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("row_count")) for s in totals.columns])
    return totals.select(F.inline(listed))


# ---------------------------------------------------------------------------------------------
# Business rules and reject reasons for order lines


def order_line_rule(price: str = "PricePerUnit", qty: str = "Qty", date: str = "Date") -> Column:
    """Recommended rules: positive price and quantity and a real ``yyyy-MM-dd`` date."""
    return F.coalesce(
        (F.col(price) > 0) & (F.col(qty) > 0) & strict_iso_date(date).isNotNull(), F.lit(False)
    )


def reject_reasons(
    df: DataFrame,
    value_cols: Sequence[str] = ("OrderId", "ItemName", "PricePerUnit", "Qty", "Date", "CustId"),
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Every rejected row with all its reasons, sorted alphabetically.

    Reasons: ``null_value``, ``null_token``, ``duplicate`` (all but one of each set of equal
    rows), ``bad_price``, ``bad_qty``, ``bad_date``. A NULL yields ``null_value`` only. Equal rows
    are numbered within their value set, which keeps every input row. A value set is known by two
    64-bit hashes, so that only columns the caller uses are moved.
    """
    cols = df.columns
    # A hash passes over NULLs, so it also covers where they are.
    hashes = value_hashes([*cols, *[F.col(c).isNull() for c in cols]])
    copies = Window.partitionBy("_hash_a", "_hash_b").orderBy("_hash_a")
    checks = [
        ("null_value", any_null(value_cols)),
        ("null_token", any_token(string_columns(df, value_cols), tokens)),
        ("bad_price", F.coalesce(F.col("PricePerUnit") <= 0, F.lit(False))),
        ("bad_qty", F.coalesce(F.col("Qty") <= 0, F.lit(False))),
        (
            "bad_date",
            F.col("Date").isNotNull() & strict_iso_date("Date").isNull(),
        ),
    ]
    # Told before the shuffle, one bit for each check.
    failed = reduce(lambda a, b: a + b, [F.when(cond, 1 << i).otherwise(0) for i, (_, cond) in enumerate(checks)])
    numbered = df.select(*cols, failed.alias("_failed"), *hashes).withColumn("_copy", F.row_number().over(copies))
    found = [F.when(F.col("_failed").bitwiseAND(1 << i) != 0, name) for i, (name, _) in enumerate(checks)]
    reasons = F.array_sort(F.array_compact(F.array(*found, F.when(F.col("_copy") > 1, "duplicate"))))
    return numbered.where("_failed != 0 or _copy > 1").select(*cols, reasons.alias("reasons"))


def reason_counts(rejected: DataFrame, group_cols: Sequence[str] = ("LoadNo",)) -> DataFrame:
    """Number of rejected rows per group and reason (a row counts once for each of its
    reasons), for watching feed quality load by load."""
    return (
        rejected.select(*group_cols, F.explode("reasons").alias("reason"))
        .groupBy(*group_cols, "reason")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def lateness_by_load(lines: DataFrame, date_col: str = "Date", load_ts: str = "LoadTs") -> DataFrame:
    """Order lines per load by how many months their order date lies before the month the
    load covers (the month before its delivery). 0 is on time, positive is late, negative is
    ahead; lines without a real ``yyyy-MM-dd`` date are counted under NULL.

    Load months are taken in the session time zone, which should be UTC.
    """
    covered = F.add_months(F.trunc(F.to_date(F.col(load_ts)), "month"), -1)
    order_month = F.trunc(strict_iso_date(date_col), "month")
    months_late = F.months_between(covered, order_month).cast("int")
    return lines.groupBy("LoadNo", months_late.alias("months_late")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def conflicting_keys(
    cleaned: DataFrame, key: str, group_cols: Sequence[str] = ("LoadNo",)
) -> DataFrame:
    """Keys delivered with two or more different rows inside one group (load)."""
    return (
        cleaned.groupBy(*group_cols, key)
        .agg(F.count(F.lit(1)).alias("n_versions"))
        .filter(F.col("n_versions") >= 2)
    )
