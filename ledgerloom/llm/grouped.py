"""Work on whole groups inside tasks: rows sorted by a group column, read batch by batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of ``batches``, sorted by ``key``, cut so that no group is parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        changes = np.flatnonzero(keys.to_numpy(zero_copy_only=False) != keys[-1].as_py())
        start = int(changes[-1]) + 1 if len(changes) else 0
        if start or (held and held[-1].column(key)[-1] != keys[0]):
            before = [*held, batch.slice(0, start)] if start else held
            yield pa.Table.from_batches(before)
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the points linked by ``a`` and ``b`` the least label of their group, in place.

    A label is the index of a point of the same group, at first every point's own.
    """
    while True:
        before = labels.copy()
        low = np.minimum(labels[a], labels[b])
        for end in (a, b, before[a], before[b]):
            np.minimum.at(labels, end, low)
        labels[:] = labels[labels]
        if np.array_equal(before, labels):
            return
