"""Near copies among embeddings.

Iterative quantisation learns a rotation of the vectors after which their signs make balanced
binary codes. Codes that agree in one of several parts meet in that part's table and are compared
by Hamming distance. What is close there is compared by the cosine of the vectors themselves, which
alone decides about a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.grouped import join_labels, whole_groups
from ledgerloom.llm.storage import stored

#: Vectors of a group that one task compares with each other, or with as many others.
BLOCK = 2048
#: Codes of one table entry from which the crowded way of comparing them pays.
CROWDED = 512
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class BinaryCodes:
    """Signs of rotated vectors as one number, and the table entries a vector is filed under."""

    centre: np.ndarray
    rotation: np.ndarray
    tables: int
    weak: float
    most_weak: int = 5

    def rotated(self, unit: np.ndarray) -> np.ndarray:
        return (unit - self.centre) @ self.rotation

    def codes(self, rotated: np.ndarray) -> np.ndarray:
        places = np.uint64(1) << np.arange(rotated.shape[1], dtype=np.uint64)
        return ((rotated > 0) * places).sum(axis=1, dtype=np.uint64)

    def entries(self, rotated: np.ndarray, codes: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, entry): in every table a code's own part, and that part with its weak bits turned.

        A bit is weak when its value is so near zero that a close vector may have the other sign.
        At most ``most_weak`` bits of a part are turned, the weakest ones.
        """
        rows, found = [], []
        edges = np.linspace(0, rotated.shape[1], self.tables + 1).astype(int)
        for table, (low, high) in enumerate(zip(edges, edges[1:], strict=False)):
            size = np.abs(rotated[:, low:high])
            order = np.argsort(size, axis=1)[:, : self.most_weak]
            turned = np.take_along_axis(size, order, axis=1) <= self.weak
            bits = np.uint64(1) << order.astype(np.uint64)
            part = (codes >> np.uint64(low)) & np.uint64((1 << int(high - low)) - 1)
            for choice in range(1 << order.shape[1]):
                chosen = np.array([choice >> i & 1 for i in range(order.shape[1])], bool)
                row = np.flatnonzero(turned[:, chosen].all(axis=1))
                value = part[row] ^ (bits[row] * chosen).sum(axis=1, dtype=np.uint64)
                rows.append(row)
                found.append(kinds[row] + (value * np.uint64(self.tables) + np.uint64(table + 1)) * MIX)
        return np.concatenate(rows), np.concatenate(found)


def unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors scaled to length one, in double precision; shorter ones are filled up with zeros."""
    rows = [np.asarray(v, np.float64) for v in vectors.to_pylist()]
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        scaled = row / np.abs(row).max()
        out[i, : len(row)] = scaled / np.linalg.norm(scaled)
    return out


def fit_codes(unit: np.ndarray, min_cosine: float, bits: int = 64, tables: int = 4, rounds: int = 50, seed: int = 5) -> BinaryCodes:
    """Learn the rotation from a sample of unit vectors.

    The sample's main directions are turned so that the values lie near the corners of a cube:
    signs and rotation are fitted to each other in turn.
    """
    width = unit.shape[1]
    centre = unit.mean(axis=0) if len(unit) else np.zeros(width)
    bits = min(bits, width)
    directions = np.linalg.eigh((unit - centre).T @ (unit - centre))[1][:, ::-1][:, :bits]
    main = (unit - centre) @ directions
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(main @ turn > 0, 1.0, -1.0).T @ main)
        turn = (left @ right).T
    # Two linked vectors differ by this much in a direction, on average; 0.6 of it finds nearly all.
    apart = np.sqrt((2 - 2 * min_cosine) / width)
    return BinaryCodes(centre, directions @ turn, min(tables, bits), 0.6 * apart)


def _crowded_links(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all of very many codes that are within ``max_bits`` of each other.

    Codes within half that distance of the common centre are all linked, so one of them stands for
    them. Only codes that reach none of a few of these are compared with all others.
    """
    common = np.unpackbits(points.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0) * 2 > len(points)
    centre = np.packbits(common).view(np.uint64)[0]
    core = np.flatnonzero(np.bitwise_count(points ^ centre) <= max_bits // 2)
    joined = np.zeros(len(points), bool)
    for member in core[:32]:
        joined |= np.bitwise_count(points ^ points[member]) <= max_bits
    joined[core] = True
    together = np.flatnonzero(joined)
    a, b = [together], [np.full(len(together), together[0] if len(together) else 0)]
    for x in np.flatnonzero(~joined):
        near = np.flatnonzero(np.bitwise_count(points ^ points[x]) <= max_bits)
        a.append(near)
        b.append(np.full(len(near), x))
    return np.concatenate(a), np.concatenate(b)


def code_links(entries: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For every row a row it is linked to, directly or over others of the same entry; ``entries``
    are sorted."""
    labels = np.arange(len(codes))
    starts = np.flatnonzero(np.r_[True, entries[1:] != entries[:-1]])
    sizes = np.diff(np.r_[starts, len(entries)])
    for start, size in zip(starts[sizes > CROWDED], sizes[sizes > CROWDED], strict=True):
        a, b = _crowded_links(codes[start : start + size], max_bits)
        join_labels(labels, a + start, b + start)
    at = np.flatnonzero(np.repeat(sizes <= CROWDED, sizes))
    ahead = 1
    while len(at):
        at = at[at + ahead < len(entries)]
        at = at[entries[at] == entries[at + ahead]]
        near = at[np.bitwise_count(codes[at] ^ codes[at + ahead]) <= max_bits]
        if len(near):
            join_labels(labels, near, near + ahead)
        ahead += 1
    return labels


def candidate_links(vectors: DataFrame, model: BinaryCodes, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of codes that connect all codes found close in some table."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = batch.column("code").to_numpy().view(np.uint64)
                kinds = batch.column("kind").to_numpy().view(np.uint64)
                row, entry = model.entries(model.rotated(unit_vectors(batch.column("vector"), len(model.centre))), codes, kinds)
                yield pa.RecordBatch.from_arrays([pa.array(entry.view(np.int64)), pa.array(codes[row].view(np.int64))], ["entry", "code"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "entry"):
            codes = table["code"].to_numpy()
            other = codes[code_links(table["entry"].to_numpy(), codes.view(np.uint64), max_bits)]
            pairs = np.unique(np.stack([codes, other])[:, codes != other], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    filed = vectors.select("kind", "code", "vector").mapInArrow(file, "entry long, code long")
    return filed.repartition("entry").sortWithinPartitions("entry").mapInArrow(link, "a long, b long")


def _in_tiles(members: DataFrame, group: list[str]) -> DataFrame:
    """Deal the rows of every group so that each two meet in one ``tile`` of bounded size.

    A group within :data:`BLOCK` rows is one tile. A larger one is cut into blocks, and each two
    blocks meet in a tile of their own, so its comparisons spread over the cluster.
    """
    named = [F.col(c).alias(f"_{c}") for c in group]
    blocks = members.groupBy(*named).agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    same = [F.col(c) == F.col(f"_{c}") for c in group]
    dealt = members.join(blocks, same).withColumn("block", F.pmod(F.xxhash64("key_a", "key_b"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tile = F.xxhash64(*group, F.least("block", "other"), F.greatest("block", "other"))
    return dealt.withColumn("other", others).withColumns({"tile": tile, "across": F.col("other") != F.col("block")})


def _compared(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """For every row of a tile, the linked vectors it meets there and the least id it reaches."""

    def tile_links(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        width = len(table["vector"][0])
        unit, copies = unit_vectors(table["vector"], width), table["copies"].to_numpy()
        block, across = table["block"].to_numpy(), table["across"][0].as_py()
        labels, links = np.arange(len(unit)), np.zeros(len(unit), np.int64)
        for start in range(0, len(unit), 256):
            rows = slice(start, start + 256)
            near = unit[rows] @ unit.T >= min_cosine
            near &= (block[rows, None] != block) if across else True
            near[np.arange(len(near)), np.arange(start, start + len(near))] = False
            links[rows] = near @ copies
            a, b = np.nonzero(near)
            join_labels(labels, a + start, b)
        return links, labels

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            tile = table["tile"].to_numpy()
            starts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])
            for start, end in zip(starts, np.r_[starts[1:], len(tile)], strict=True):
                part = table.slice(start, end - start).combine_chunks()
                links, labels = tile_links(part)
                reached = part["first"].take(pa.array(labels))
                columns = [part["key_a"], part["key_b"], part["first"], reached, pa.chunked_array([links])]
                yield from pa.table(columns, ["key_a", "key_b", "first", "reached", "links"]).to_batches()

    id_type = tiles.schema["first"].dataType.simpleString()
    needed = tiles.select("tile", "across", "block", "key_a", "key_b", "first", "copies", "vector")
    return (
        needed.repartition("tile").sortWithinPartitions("tile")
        .mapInArrow(run, f"key_a long, key_b long, first {id_type}, reached {id_type}, links long")
    )


def near_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    max_bits: int = 10,
    tables: int = 4,
    train_rows: int = 20_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Only vectors of equal label and length are compared. Two are linked when their cosine is at
    least ``min_cosine``; a component is named by its least id, and the row of that id is kept. A
    NULL label, id or vector, a vector of zeros, and one with a NULL or non-finite component link
    with nothing. Equal vectors are compared once and all count as links. The rotation is fitted to
    about ``train_rows`` vectors at most; every vector is filed and searched.
    """
    value = F.col(vector_col)
    numbers = value.cast("array<double>")
    sound = ~F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(numbers, lambda x: x != 0)
    usable = F.coalesce(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & sound, F.lit(False))
    kind = F.xxhash64(label_col, F.size(vector_col))
    rows = vectors.select(
        F.col(id_col).alias("vec_id"), usable.alias("usable"), kind.alias("kind"), value.alias("vector"),
        F.xxhash64(kind, vector_col).alias("key_a"), F.xxhash64(F.lit(1), kind, vector_col).alias("key_b"),
    )
    known = rows.where("usable")
    size = known.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    if not size.rows:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    share = min(1.0, train_rows / size.rows)
    # Copies are all in the sample's share of the keys or all out of it, and count once.
    in_share = F.pmod("key_b", F.lit(1_000_000)) < max(1, int(share * 1_000_000))
    sample = known.where(in_share).dropDuplicates(["key_a"]).select("vector").toArrow()
    model = fit_codes(unit_vectors(sample["vector"], size.width), min_cosine, tables=tables)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = model.codes(model.rotated(unit_vectors(batch.column("vector"), size.width)))
                yield batch.append_column("code", pa.array(codes.view(np.int64)))

    distinct = known.groupBy("key_a", "key_b").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("kind").alias("kind"), F.first("vector").alias("vector")
    )
    coded_type = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema) + ", code long"
    coded = stored(distinct.mapInArrow(encode, coded_type), "coded-vectors")
    close = connected_components(candidate_links(coded, model, max_bits))
    # The least code of a component names it, and is no node of its own there.
    close = close.unionByName(close.select(F.col("component").alias("node"), "component")).distinct()
    members = coded.join(close, coded.code == close.node).select("component", *[c for c in coded.columns if c != "code"])
    same_code = coded.join(close, coded.code == close.node, "left_anti")
    # Different vectors with one code are candidates too, also where no other code is near.
    shared = same_code.groupBy(F.col("code").alias("_code"), F.col("kind").alias("_kind")).count().where("count > 1")
    alike = same_code.join(shared, (F.col("code") == F.col("_code")) & (F.col("kind") == F.col("_kind")))
    members = members.unionByName(alike.select(F.col("code").alias("component"), *[c for c in coded.columns if c != "code"]))
    found = stored(_compared(_in_tiles(members, ["component", "kind"]), min_cosine), "vector-links")
    groups = connected_components(found.where("first != reached").select("first", "reached"))
    linked = found.groupBy("key_a", "key_b").agg(F.sum("links").alias("links"), F.first("first").alias("first"))
    copied = coded.where("copies > 1").select("key_a", "key_b", F.lit(0).cast("long").alias("links"), "first", "copies")
    counted = (
        linked.withColumn("copies", F.lit(1).cast("long")).unionByName(copied)
        .groupBy(F.col("key_a").alias("_a"), F.col("key_b").alias("_b"))
        .agg((F.sum("links") + F.max("copies") - 1).alias("links"), F.first("first").alias("first"))
    )
    named = counted.join(groups, F.col("first") == F.col("node"), "left").select(
        "_a", "_b", "links", F.coalesce("component", "first").alias("component")
    )
    # The null-safe join shuffles both sides anew, so that a vector with very many copies can be split.
    match = F.col("usable") & F.col("key_a").eqNullSafe(F.col("_a")) & F.col("key_b").eqNullSafe(F.col("_b"))
    component = F.coalesce("component", "vec_id")
    return rows.drop("vector").join(named, match, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
