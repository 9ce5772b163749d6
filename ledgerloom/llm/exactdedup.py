"""Exact duplicates by naming blocks of text and then pairs of names.

White space is removed from a text and the rest is cut into blocks of a fixed size. Equal blocks
get one integer name, given in sorted order. Then the names of adjacent blocks are joined in
pairs, and equal pairs get one name again, until a document has one name left. Two documents
share it exactly when their texts are equal: no step relies on a hash being free of collisions.

So that the text is shuffled only once, a block is sorted by a 64-bit bucket number first.
Blocks that share a bucket with another block are told apart by their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.rows import first_row
from ledgerloom.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _blocks(docs: DataFrame, id_col: str, text_col: str, block_chars: int) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col).alias("text_key"),
        F.length(text).cast("long").alias("n_chars"),
        F.regexp_replace(text, WHITE_SPACE, "").alias("plain"),
    ).withColumn("blocks", F.regexp_extract_all("plain", F.lit(f"(?s).{{1,{block_chars}}}|^$"), F.lit(0)))


def _named(rows: DataFrame, parts: list[str]) -> DataFrame:
    """Replace ``parts`` by ``name``, an integer that follows their sorted order."""
    ordered = rows.select(*parts).distinct().orderBy(*parts)
    names = stored(ordered.withColumn("name", F.monotonically_increasing_id()), "names")
    return rows.join(names, parts).drop(*parts)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 16_384
) -> DataFrame:
    """One row per document with the document that stays for its text.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the text
    without white space) and ``text_key`` (hash of the text as it stands). Of equal texts the one
    with the most characters stays, then the smallest id; NULL ids come last. A NULL text counts
    as empty. Rows that repeat in both id and text are kept or dropped together.
    """
    cut = _blocks(docs, id_col, text_col, block_chars)
    spelled = cut.select(F.explode("blocks").alias("block")).select(F.xxhash64("block").alias("bucket"), "block").distinct()
    shared = stored(spelled.groupBy("bucket").count().where("count > 1").select("bucket"), "shared-buckets")
    places = spelled.join(shared, "bucket", "left_semi").select(
        "bucket", "block", F.row_number().over(Window.partitionBy("bucket").orderBy("block")).alias("place")
    )
    if shared.isEmpty():
        places = places.limit(0)
    places = stored(places, "places")

    about = ["doc_id", "text_key", "n_chars", "text_sha256"]
    rows = (
        cut.withColumn("text_sha256", F.sha2(F.col("plain").cast("binary"), 256))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("open", F.size("blocks"))
        .select("row", *about, "open", F.posexplode("blocks").alias("pos", "block"))
        .withColumn("bucket", F.xxhash64("block"))
        .join(places, ["bucket", "block"], "left")
        .select("row", *about, "open", "pos", "bucket", F.coalesce("place", F.lit(0)).alias("place"))
    )
    rows = stored(rows, "blocks")
    most = rows.agg(F.max("open")).first()[0] or 1

    current, parts, depth, finished = rows, ["bucket", "place"], 0, None
    while True:
        current = stored(_named(current, parts), "named") if most > 1 else _named(current, parts)
        done = current.where("open = 1").select(F.lit(depth).alias("depth"), "name", "row", *about)
        finished = done if finished is None else finished.unionByName(done)
        if most <= 1:
            break
        most = -(-most // 2)
        name = {side: F.max(F.when(F.col("pos") % 2 == side, F.col("name"))) for side in (0, 1)}
        current = (
            current.where("open > 1")
            .groupBy("row", F.floor(F.col("pos") / 2).alias("pair"))
            .agg(
                name[0].alias("left"),
                F.coalesce(name[1], F.lit(-1)).alias("right"),
                F.ceil(F.first("open") / 2).cast("int").alias("open"),
                *[F.first(c).alias(c) for c in about],
            )
            .withColumnRenamed("pair", "pos")
        )
        parts, depth = ["left", "right"], depth + 1

    identified = stored(finished, "identities")
    best = identified.groupBy(F.col("depth").alias("_depth"), F.col("name").alias("_name")).agg(
        F.min(F.struct((-F.col("n_chars")).alias("shorter"), first_row().alias("first"))).alias("best"),
        F.count("*").alias("group_size"),
    )
    # The null-safe join shuffles both sides anew, so that a text with very many copies can be split.
    same = identified.depth.eqNullSafe(best["_depth"]) & identified.name.eqNullSafe(best["_name"])
    return identified.join(best, same).select(
        "doc_id",
        F.col("best.first.id").alias("keep_id"),
        "group_size",
        (first_row() == F.col("best.first")).alias("kept"),
        "text_sha256",
        "text_key",
    )
