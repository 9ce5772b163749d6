"""Mix documents from several sources to target weights.

The words of each source form one stream that is cut into blocks of a fixed length. The blocks a
source owes the mix are dealt to the output shards by a multinomial draw. The slots so filled are
numbered per source and mapped to block indexes through a pseudorandom permutation, once per
pass over the source, so no block is used more often than the number of passes. A join by block
index turns slots into passages of documents. All draws are seeded: reruns agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.numbering import running_total

WORD = r"[^\x20\x09-\x0D]+"


def target_sizes(sizes: list[int], weights: list[float], most_repeats: float = 3) -> list[float]:
    """Share the total of ``sizes`` by weight; what exceeds ``most_repeats`` times a source's size
    is shared among the others by weight, until no target exceeds it."""
    total, open_, targets = float(sum(sizes)), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if total * weights[i] / weight > most_repeats * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = total * weights[i] / weight
            break
        for i in full:
            targets[i] = float(most_repeats * sizes[i])
        total -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0..size-1 takes ``index``; one permutation per seed.

    A four-round Feistel network permutes the next power of four; values beyond ``size`` go
    through it again until they fall inside.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    seed, out = seed.astype(np.uint64), index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + seed[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def mixture(
    docs: DataFrame, weights: list[float], most_repeats: float = 3, block_words: int = 128, shards: int = 256, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes, and the passages that make up the mix.

    ``weights`` are given to the sources in code point order, NULL last, and start again when
    they run out. The first table has ``doc_id``, ``text_key``, ``source``, ``size`` (words),
    ``source_size`` and ``target``. The second has a row per passage: ``shard``, ``slot`` (number
    within its source), ``doc_id``, ``text_key``, ``repeat``, ``start`` (first word within the
    document) and ``words``. A NULL text has no words. One row per source reaches the driver.
    """
    sized = docs.select(
        "doc_id",
        "source",
        F.xxhash64("text").alias("text_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    targets = target_sizes([totals[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], most_repeats)
    plan, counts = [], []
    for number, (name, target) in enumerate(zip(names, targets, strict=True)):
        size = totals[name]
        blocks = -(-size // block_words)
        passes = int(target // size) if size else 0
        owed = passes * blocks + round((target - passes * size) / block_words)
        key = xxhash.xxh64_intdigest(repr((seed, name)).encode()) >> 1
        plan.append((name, number, size, target, blocks, key))
        first = 0
        for shard, count in enumerate(np.random.default_rng(key).multinomial(owed, [1 / shards] * shards).tolist()):
            if count:
                counts.append((number, shard, first, count, blocks, key))
            first += count
    spark = docs.sparkSession
    columns = "source string, number int, source_size long, target double, blocks long, key long"
    sources = F.broadcast(spark.createDataFrame(plan, columns).select(F.col("source").alias("_source"), "number", "source_size", "target"))
    sized = sized.join(sources, sized.source.eqNullSafe(sources["_source"])).drop("_source")

    placed = running_total(sized.where("size > 0"), ["number"], ["doc_id", "text_key"], F.col("size"), "begin")
    end, length = F.col("begin") + F.col("size"), F.lit(block_words)
    parts = placed.select(
        "doc_id", "text_key", "number", "begin", end.alias("end"),
        F.explode(F.sequence(F.floor(F.col("begin") / length), F.floor((end - 1) / length))).alias("block"),
    ).select(
        "doc_id", "text_key", "number", "block",
        (F.greatest("begin", F.col("block") * length) - F.col("begin")).alias("start"),
        (F.least("end", (F.col("block") + 1) * length) - F.greatest("begin", F.col("block") * length)).alias("words"),
    )

    @F.pandas_udf("long")
    def permute(index: pd.Series, size: pd.Series, key: pd.Series, turn: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy() + turn.to_numpy()))

    # Slots are listed in two steps, so that no row ever holds a long list of them.
    step = 65_536
    dealt = spark.createDataFrame(counts, "number int, shard int, first long, count long, blocks long, key long")
    slots = (
        dealt.withColumn("from", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1, F.lit(step).cast("long"))))
        .repartition("number", "from")
        .withColumn("slot", F.explode(F.sequence("from", F.least(F.col("from") + step, F.col("first") + F.col("count")) - 1)))
        .withColumn("repeat", F.floor(F.col("slot") / F.col("blocks")))
        .select("number", "shard", "slot", "repeat", permute(F.col("slot") % F.col("blocks"), "blocks", "key", "repeat").alias("block"))
    )
    # The slots grow with the documents, though their plan starts from a few rows: never broadcast them.
    mixed = slots.hint("merge").join(parts, ["number", "block"]).select("shard", "slot", "doc_id", "text_key", "repeat", "start", "words")
    return sized.drop("number"), mixed


def mixed_documents(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """The mix as documents: a row for every run of words taken in one piece.

    All columns of ``docs`` stay; ``text`` is the passage, spacing included, and ``n_chars``, if
    there, its length. A document taken whole comes back unchanged, once per repeat. Documents
    without words are in no mix.
    """
    _, mixed = mixture(docs, weights, **options)
    taken = mixed.groupBy(F.col("doc_id").alias("__id"), F.col("text_key").alias("__text_key")).agg(
        F.sort_array(F.collect_list(F.struct("repeat", "start", "words"))).alias("__taken")
    )
    keyed = docs.withColumn("__key", F.xxhash64("text"))
    joined = keyed.join(taken, keyed.doc_id.eqNullSafe(taken["__id"]) & (keyed["__key"] == taken["__text_key"])).drop(
        "__key", "__id", "__text_key"
    )
    spaced = re.compile(WORD)

    def passages(text: str, taken: list) -> list[str]:
        runs: list[list[int]] = []
        for piece in taken:
            repeat, start, words = piece["repeat"], piece["start"], piece["words"]
            if runs and runs[-1][0] == repeat and runs[-1][2] == start:
                runs[-1][2] = start + words
            else:
                runs.append([repeat, start, start + words])
        spans = [m.span() for m in spaced.finditer(text)]
        return [text if (a, b) == (0, len(spans)) else text[spans[a][0] : spans[b - 1][1]] for _, a, b in runs]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [passages(*pair) for pair in zip(batch["text"], batch.pop("__taken"), strict=True)]
            out = batch.explode("text", ignore_index=True)
            if "n_chars" in out:
                out["n_chars"] = out["text"].str.len().astype("int64")
            yield out

    return joined.mapInPandas(run, docs.schema)
