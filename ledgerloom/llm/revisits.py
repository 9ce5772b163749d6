"""Resolve "not modified" records of a web archive to the page they stand for.

A crawler that asks for a page it knows may get the answer 304, not modified, and stores a revisit
record with headers but no body. Each such record is joined to the latest earlier full response
for the same canonical URL. If the validators of the two agree, the stored body is the page at
the time of the revisit, and the new headers update the stored ones as HTTP caching rules allow.

The join works on the times alone: every URL's timeline is cut into slices of fixed length, so a
URL with very many records is spread over many tasks. Headers and bodies are joined afterwards,
to the records that need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe one connection, or the stored bytes, and so never come from a 304 answer.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "keep-alive", "proxy-authenticate",
    "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """Lower-case host without ``www.`` and default port, path, and sorted query; no fragment.

    The scheme is left out: ``http`` and ``https`` name the same page.
    """
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^(?:[^@]*@)?(?:www\d*\.)?", ""), r":(?:80|443)?$", "")
    path = F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*([^?]*)", 1)
    query = F.regexp_extract(plain, r"\?(.*)$", 1)
    sorted_query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: p != "")), "&")
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(sorted_query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)))


def header(headers: Column, name: str) -> Column:
    """First value of a header (an array of ``name`` and ``value``), or NULL."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def validators_agree(new: Column, old: Column) -> Column:
    """Whether a 304 answer confirms a stored response: by entity tag, else by modification time.

    Tags are compared weakly, as for a request for a whole page. An answer without any validator
    confirms only a response that has none either.
    """

    def tag(headers: Column) -> Column:
        return F.regexp_replace(F.trim(header(headers, "etag")), "^W/", "")

    def time(headers: Column) -> Column:
        return F.trim(header(headers, "last-modified"))

    return (
        F.when(tag(new).isNotNull(), F.coalesce(tag(new) == tag(old), F.lit(False)))
        .when(time(new).isNotNull(), F.coalesce(time(new) == time(old), F.lit(False)))
        .otherwise(tag(old).isNull() & time(old).isNull())
    )


def merged_headers(new: Column, old: Column) -> Column:
    """Stored headers updated by those of a 304 answer, except the ones it may not change.

    Besides ``FIXED_HEADERS`` these are the headers that its ``Connection`` header lists.
    """
    listed = F.split(F.lower(F.coalesce(header(new, "connection"), F.lit(""))), r"\s*,\s*")
    allowed = F.filter(
        new, lambda h: ~F.lower(h["name"]).isin(FIXED_HEADERS) & ~F.array_contains(listed, F.lower(h["name"]))
    )
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(old, lambda h: ~F.array_contains(names, F.lower(h["name"]))), allowed)


def resolve_revisits(records: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """One row per revisit record, with the page it stands for.

    ``records`` has ``record_id``, ``url``, ``fetched_at``, ``status``, ``headers`` (array of name
    and value) and ``body``; 200 is a full response, 304 a revisit, all else is ignored. Columns:
    ``record_id``, ``url``, ``fetched_at``, ``state``, ``base_id``, ``headers``, ``body``. The
    state is ``resolved``, ``changed`` (the validators differ; no body is given) or ``unknown``
    (no earlier response, or no URL or time). Of responses at one time the one with the smallest
    id counts; one at the very time of the revisit is not earlier. A full response stored more than
    once under its id counts once; of different contents the first in sorted order does.
    """
    points = records.where(F.col("status").isin(200, 304)).select(
        canonical_url(F.col("url")).alias("page"),
        F.unix_micros("fetched_at").alias("at"),
        (F.col("status") == 200).alias("full"),
        "record_id",
    )
    points = points.where("page is not null and at is not null and record_id is not null")
    points = points.withColumn("slice", F.floor(F.col("at") / F.lit(slice_seconds * 1_000_000)))
    # Later wins; of equal times the smaller id does, so ids are compared on responses of one time first.
    full = points.where("full").groupBy("page", "slice", "at").agg(F.min("record_id").alias("base_id"))
    asked = points.where("not full").groupBy("page", "slice", "at").agg(F.lit(None).cast(full.schema["base_id"].dataType).alias("base_id"))
    timeline = full.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)))

    # What a slice hands on to later ones: its last response. A URL has one such row per slice at most.
    last = timeline.groupBy("page", "slice").agg(F.max_by("base_id", F.when(~F.col("asks"), F.col("at"))).alias("last"))
    passed = last.select(
        F.col("page").alias("_page"),
        F.col("slice").alias("_slice"),
        F.last("last", ignorenulls=True)
        .over(Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
        .alias("carried"),
    )
    earlier = Window.partitionBy("page", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (
        timeline.withColumn("own", F.last("base_id", ignorenulls=True).over(earlier))
        .where("asks")
        .join(passed, F.col("page").eqNullSafe(F.col("_page")) & F.col("slice").eqNullSafe(F.col("_slice")))
        .select(F.col("page").alias("_page"), F.col("at").alias("_at"), F.coalesce("own", "carried").alias("base_id"))
    )
    revisits = records.where("status = 304").select("record_id", "url", "fetched_at", F.col("headers").alias("new"))
    matched = revisits.join(
        found,
        canonical_url(F.col("url")).eqNullSafe(F.col("_page")) & F.unix_micros("fetched_at").eqNullSafe(F.col("_at")),
        "left",
    ).drop("_page", "_at")
    bases = records.where("status = 200").select(F.col("record_id").alias("_id"), F.col("headers").alias("old"), F.col("body").alias("page"))
    # Only where ids do repeat are the bodies grouped, which moves them once more.
    if not bases.groupBy("_id").count().where("count > 1").isEmpty():
        bases = bases.groupBy("_id").agg(F.min(F.struct("old", "page")).alias("_first")).select("_id", "_first.*")
    # Null-safe, so that both sides are shuffled anew and a response with very many revisits can be split.
    bases = bases.where("_id is not null").withColumn("_found", F.lit(True))
    joined = matched.join(bases, F.col("base_id").eqNullSafe(F.col("_id")), "left")
    agree = validators_agree(F.col("new"), F.col("old"))
    state = F.when(F.col("_found").isNull(), "unknown").when(agree, "resolved").otherwise("changed")
    return joined.withColumn("state", state).select(
        "record_id",
        "url",
        "fetched_at",
        "state",
        "base_id",
        F.when(F.col("state") == "resolved", merged_headers(F.col("new"), F.col("old"))).otherwise(F.col("new")).alias("headers"),
        F.when(F.col("state") == "resolved", F.col("page")).alias("body"),
    )
