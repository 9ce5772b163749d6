"""Near duplicates by SimHash fingerprints, linked by a self-join of binary tries.

A fingerprint has 64 bits; a bit is set when more than half of the text's shingle hashes have it
set. Two fingerprints are linked when at most ``max_bits`` bits differ.

Every linked pair agrees on some choice of whole bit blocks (with six blocks and at most four
differing bits, on two of them). For each choice the fingerprints are shuffled by those blocks:
they are the shared top of a trie whose lower levels hold the other bits. Each task walks its
tries from the root with pairs of nodes, adds up the bits in which the two nodes differ and
leaves a pair as soon as it exceeds the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.rows import first_row
from ledgerloom.llm.storage import stored

#: Node pairs that one step of the walk holds at once; more wait their turn.
FRONTIER = 1_000_000


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``size`` words, ASCII letters lower-cased, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[i:] for i in range(size)), strict=False) if len(words) >= size else [words]
    return np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """The 64-bit majority vote of ``hashes``; zero when there are none."""
    if not len(hashes):
        return 0
    # Eight one-bit counters share a 64-bit word; 255 hashes at most are added before they are read out.
    starts = np.arange(0, len(hashes), 255)
    value = 0
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), starts)
        counts = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > len(hashes)):
            value |= 1 << (8 * int(byte) + bit)
    return value


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text) and ``fingerprint`` (64 bits as a signed long) of every row.

    A NULL or blank text has fingerprint 0; a text with fewer words than a shingle is hashed whole.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([simhash(shingle_hashes(t, shingle)) for t in batch.pop("text")], np.uint64)
            yield batch.assign(fingerprint=values.view(np.int64))

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInPandas(run, f"doc_id {id_type}, text_key long, fingerprint long")


def _block_ranges(blocks: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each of ``blocks`` nearly equal blocks of 64 bits."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked points one label, the least of their group, in place."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        high = np.maximum(labels[a], labels[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while not np.array_equal(labels, again := labels[labels]):
            labels[:] = again


def trie_links(points: np.ndarray, groups: np.ndarray, levels: list[int], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all points of one group within ``max_bits`` of each other, as index pairs.

    ``points`` are distinct within a group and sorted by group, then by the bits ``levels`` from
    first to last; the other bits are equal within a group. A trie node is a range of that order.
    Of each connected set of points, every point but the first is paired with the first.
    """
    labels = np.arange(len(points))
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    ends = np.r_[starts[1:], len(points)]
    roots = ends - starts > 1
    ones: dict[int, np.ndarray] = {}
    root = np.stack([starts[roots], ends[roots], starts[roots], ends[roots], np.zeros(roots.sum(), np.int64)])
    waiting = [(0, root)]
    while waiting:
        level, nodes = waiting.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            waiting += [(level, nodes[:, :half]), (level, nodes[:, half:])]
            continue
        a, a_end, b, b_end, differing = nodes
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            x, y = a[single], b[single]
            near = np.bitwise_count(points[x] ^ points[y]) <= max_bits
            _merge(labels, x[near], y[near])
            a, a_end, b, b_end, differing = nodes[:, ~single]
        if not len(a):
            continue
        if level not in ones:
            bit = (points >> np.uint64(levels[level])) & np.uint64(1)
            ones[level] = np.r_[0, np.cumsum(bit, dtype=np.int64)]
        count = ones[level]
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        same = a == b
        parts = [
            np.stack([a, a_mid, b, b_mid, differing]),
            np.stack([a_mid, a_end, b_mid, b_end, differing]),
            np.stack([a, a_mid, b_mid, b_end, differing + 1]),
            np.stack([a_mid, a_end, b, b_mid, differing + 1])[:, ~same],
        ]
        below = np.concatenate(parts, axis=1)
        kept = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
        kept &= (below[0] != below[2]) | (below[1] - below[0] > 1)
        waiting.append((level + 1, below[:, kept]))
    linked = np.flatnonzero(labels != np.arange(len(points)))
    return linked, labels[linked]


def near_links(prints: DataFrame, max_bits: int = 4, blocks: int | None = None) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect all within ``max_bits`` of each other.

    ``prints`` has one column of distinct fingerprints. Pairs that follow from others may be left
    out; what is connected stays connected. ``blocks`` sets how finely the fingerprints are dealt
    out; every choice is exact. By default it grows with their number.
    """
    if blocks is None:
        blocks = max_bits + 2 + sum(prints.count() > limit for limit in (10**8, 10**10))
    ranges = _block_ranges(blocks)
    choices = list(combinations(range(blocks), blocks - max_bits))
    value = prints.select(F.col(prints.columns[0]).alias("point"))

    def shared(chosen: tuple[int, ...]):
        """The bits of the chosen blocks, side by side."""
        out, place = F.lit(0).cast("long"), 0
        for i in chosen:
            low, width = ranges[i]
            bits = F.shiftrightunsigned("point", low).bitwiseAND(F.lit((1 << width) - 1))
            out = out.bitwiseOR(F.shiftleft(bits, place))
            place += width
        return out

    dealt = value.select(
        "point",
        F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), shared(c).alias("top")) for i, c in enumerate(choices)])).alias("_"),
    ).select("_.choice", "_.top", "point")

    def levels(choice: int) -> list[int]:
        rest = [i for i in range(blocks) if i not in choices[choice]]
        return [bit for i in rest for bit in range(sum(ranges[i]) - 1, ranges[i][0] - 1, -1)]

    def links(batch: pd.DataFrame) -> pd.DataFrame:
        found = []
        for choice, part in batch.groupby("choice"):
            order = levels(int(choice))
            points = part["point"].to_numpy(np.int64).view(np.uint64)
            tops = part["top"].to_numpy(np.int64)
            key = np.zeros(len(points), np.uint64)
            for bit in order:
                key = (key << np.uint64(1)) | ((points >> np.uint64(bit)) & np.uint64(1))
            place = np.lexsort((key, tops))
            points, tops = points[place], tops[place]
            a, b = trie_links(points, tops, order, max_bits)
            found.append(pd.DataFrame({"a": points[a].view(np.int64), "b": points[b].view(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype=np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            # Only groups that are complete are joined; the last one may go on in the next batch.
            last = (batch["choice"] == batch["choice"].iloc[-1]) & (batch["top"] == batch["top"].iloc[-1])
            if last.all() and held and (held[-1].iloc[-1][["choice", "top"]] == batch.iloc[-1][["choice", "top"]]).all():
                held.append(batch)
                continue
            yield links(pd.concat([*held, batch[~last]]))
            held = [batch[last]]
        if held:
            yield links(pd.concat(held))

    return dealt.repartition("choice", "top").sortWithinPartitions("choice", "top").mapInPandas(run, "a long, b long")


def simhash_groups(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The group of near copies of every row.

    Columns: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the least id among the
    rows reachable over links, the row itself included), ``kept`` (true for the row that gives the
    group its name) and ``text_key``. Rows with equal fingerprints are always linked, blank ones
    too. NULL ids name a group only if it has no other. Rows that repeat in both id and text are
    kept or dropped together.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(first_row()).alias("first")), "distinct-fingerprints")
    joined = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    labelled = distinct.join(joined, distinct.fingerprint == joined.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    least = labelled.groupBy(F.col("component").alias("label")).agg(F.min("first").alias("head"))
    named = labelled.join(least, labelled.component.eqNullSafe(least.label)).select(F.col("fingerprint").alias("print"), "head")
    # The null-safe join shuffles both sides anew, so that a print with very many copies can be split.
    return prints.join(named, prints.fingerprint.eqNullSafe(named.print)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("head.id").alias("component_id"),
        (first_row() == F.col("head")).alias("kept"),
        "text_key",
    )
