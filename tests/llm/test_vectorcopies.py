from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerloom.llm import vectorcopies
from ledgerloom.llm.grouped import join_labels, whole_groups
from ledgerloom.llm.vectorcopies import code_links, near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, first string"


def vectors_with_copies(dims: int = 64) -> list[tuple]:
    draw = np.random.default_rng(4)
    plain = draw.standard_normal((300, dims))
    crowd = plain[0] + 0.12 * draw.standard_normal((90, dims))
    near = plain[1:60] * 3 + 0.2 * draw.standard_normal((59, dims))
    rows = [(v, i % 3) for i, v in enumerate(plain)] + [(v, 0) for v in crowd] + [(v, (i + 1) % 3) for i, v in enumerate(near)]
    rows += [(plain[5], 5 % 3)] * 4 + [(plain[5] * 2, 5 % 3), (plain[5], None), (None, 1), (np.zeros(dims), 1)]
    rows += [(np.where(np.arange(dims) == 3, np.nan, plain[7]), 1), (np.where(np.arange(dims) == 3, np.inf, plain[7]), 1)]
    rows += [(plain[9][:5], 0), (plain[9][:5], 0), ([], 0), ([None, 1.0], 0)]
    as_lists = [(None if v is None else [None if x is None else float(x) for x in v], label) for v, label in rows]
    return [(i * 2, v, label, "kept") for i, (v, label) in enumerate(as_lists)]


def brute_force(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Number of links and least id reached, comparing all pairs."""
    unit = []
    for _, v, label, _ in rows:
        sound = v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)
        unit.append(np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) if sound else None)
    linked = np.zeros((len(rows), len(rows)), bool)
    for i, a in enumerate(unit):
        for j, b in enumerate(unit):
            if i != j and a is not None and b is not None and len(a) == len(b) and rows[i][2] == rows[j][2]:
                linked[i, j] = a @ b >= 0.98
    labels = np.arange(len(rows))
    join_labels(labels, *np.nonzero(linked))
    return {r[0]: (int(linked[i].sum()), rows[labels[i]][0]) for i, r in enumerate(rows)}


def found_links(frame, **options) -> dict[int, tuple[int, int]]:
    found = near_vectors(frame, **options).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    return {r.vec_id: (r.n_links, r.component_id) for r in found}


def test_links_match_all_pairs(spark):
    rows = vectors_with_copies()
    expected = brute_force(rows)
    assert max(n for n, _ in expected.values()) > 40
    assert found_links(spark.createDataFrame(rows, SCHEMA).repartition(5)) == expected


def test_groups_over_several_tiles_and_short_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectorcopies, "BLOCK", 16)
    rows = vectors_with_copies(dims=12)
    expected, found = brute_force(rows), found_links(spark.createDataFrame(rows, SCHEMA), tables=2)
    links = sum(n for n, _ in expected.values())
    assert all(found[i][0] <= n for i, (n, _) in expected.items())
    assert sum(n for n, _ in found.values()) >= 0.9 * links


def test_no_vectors(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert near_vectors(frame).count() == 0
    only_odd = spark.createDataFrame([(1, None, 1, ""), (2, [0.0], 1, "")], SCHEMA)
    assert found_links(only_odd) == {1: (0, 1), 2: (0, 2)}


def test_crowded_entries_link_what_all_pairs_link():
    draw = np.random.default_rng(8)
    centre = draw.integers(0, 1 << 63, dtype=np.uint64)

    def turned(count: int, bits: int) -> np.ndarray:
        flips = np.uint64(1) << draw.integers(0, 64, (count, bits)).astype(np.uint64)
        return centre ^ np.bitwise_xor.reduce(flips, axis=1)

    codes = np.concatenate([turned(600, 3), turned(60, 9), turned(40, 16), draw.integers(0, 1 << 63, 100, dtype=np.uint64)])
    entries = np.r_[np.zeros(len(codes), np.int64), np.ones(50, np.int64)]
    codes = np.r_[codes, codes[-50:]]
    near = (np.bitwise_count(codes[:, None] ^ codes) <= 10) & (entries[:, None] == entries)
    expected = np.arange(len(codes))
    join_labels(expected, *np.nonzero(near))
    assert np.array_equal(code_links(entries, codes, 10), expected)


def test_groups_are_never_parted():
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4]
    batches = [pa.RecordBatch.from_arrays([pa.array(keys[i : i + 2])], ["k"]) for i in range(0, 10, 2)]
    parts = [t["k"].to_pylist() for t in whole_groups(iter(batches), "k")]
    assert sum(parts, []) == keys
    assert all(a[-1] != b[0] for a, b in zip(parts, parts[1:], strict=False))
