"""Remove passages that earlier documents already hold, found by recompressing the text.

A text is a row of word symbols. First every run of one word gets a single symbol. Then, round by
round, the symbols fall into a left and a right half by a hash, and each left symbol followed by
a right one is replaced by a new symbol for the pair. A symbol's name is a hash of what it stands
for, so equal passages get equal names in all documents without an exchange of names. What
happens to a symbol depends only on its neighbours: each one carries the stretch of words that
decided it, and any window that holds the stretch holds the symbol.

Spark groups the high-level symbols of all documents. A window of words can only repeat elsewhere
if all symbols decided inside it do. The windows that pass are compared by a 96-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

ROUNDS = 8
#: Words worked on at once; a longer document is taken alone.
PORTION = 1 << 19
NO_ID = (1 << 63) - 1


def _mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    b = np.atleast_1d(np.asarray(b, np.uint64))
    out = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F)
    return (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def recompress(words: np.ndarray, doc: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Symbols after ``rounds`` rounds, with the stretch [low, high) of words that decides each.

    ``words`` holds the word hashes of documents one after another, ``doc`` the document of each.
    Where a document's end had a say, the stretch reaches beyond it.
    """
    if not len(words):
        return words, doc, doc, doc
    starts = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])])
    ends = np.r_[starts[1:], len(words)]
    length = ends - starts
    name, doc = words[starts], doc[starts]
    name = np.where(length > 1, _mix(name, length.astype(np.uint64)), name)
    low, high = starts - 1, ends + 1
    beyond = len(words) + 1
    for turn in range(1, rounds + 1):
        left = (_mix(name, turn) >> np.uint64(40)) & np.uint64(1) == 1
        together = doc[1:] == doc[:-1]
        pair = np.r_[left[:-1] & ~left[1:] & together, False]
        second = np.r_[False, pair[:-1]]
        before = np.r_[-1, np.where(together, low[:-1], -1)]
        after = np.r_[np.where(together, high[1:], beyond), beyond]
        low = np.where(~left & ~second, np.minimum(low, before), low)
        high = np.where(left, np.maximum(high, after), high)
        following = np.r_[name[1:], np.uint64(0)]
        name = np.where(pair, _mix(name, following), name)
        name, doc, low, high = name[~second], doc[~second], low[~second], high[~second]
    return name, doc, low, high


def _portions(texts: list[str | None]) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    """Documents (row numbers and words) in portions of about ``PORTION`` words."""
    rows, words, size = [], [], 0
    for row, text in enumerate(texts):
        rows.append(row)
        words.append((text or "").encode("utf-8", "surrogatepass").split())
        size += len(words[-1])
        if size >= PORTION:
            yield rows, words
            rows, words, size = [], [], 0
    if rows:
        yield rows, words


class _WordHashes(dict):
    """Hashes of words, each worked out once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _symbols(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = [len(w) for w in words]
    hashes = np.fromiter(map(_WordHashes().__getitem__, chain.from_iterable(words)), np.uint64, sum(sizes))
    return hashes, np.repeat(np.arange(len(words)), sizes)


def _window_hashes(words: np.ndarray, window: int) -> list[np.ndarray]:
    """Two hashes of every ``window`` consecutive words, by differences of running sums."""
    out = []
    for base in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93):
        back = pow(base, -1, 1 << 64)
        powers, inverse = np.full(len(words), base, np.uint64), np.full(len(words), back, np.uint64)
        powers[0] = inverse[0] = 1
        total = np.r_[np.uint64(0), np.cumsum(words * np.cumprod(inverse))]
        value = (total[window:] - total[:-window]) * np.cumprod(powers)[: len(words) - window + 1]
        out.append(_mix(value, 1))
    return out


def _candidates(words: np.ndarray, doc: np.ndarray, shared: list, window: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Starts of the windows all of whose symbols are shared, and the hashes of those windows."""
    if len(words) < window:
        return np.empty(0, np.int64), [np.empty(0, np.uint64)] * 2
    name, owner, low, high = recompress(words, doc)
    decided = high - low <= window
    name, owner, low, high = name[decided], owner[decided], low[decided], high[decided]
    known = np.zeros(len(name), bool)
    edges = np.searchsorted(owner, np.arange(len(shared) + 1))
    for i, names in enumerate(shared):
        if names is not None and len(names):
            part = slice(edges[i], edges[i + 1])
            known[part] = np.isin(name[part], np.asarray(names, np.int64).view(np.uint64))
    change = np.zeros(len(words) + 2, np.int64)
    np.add.at(change, np.maximum(high[~known] - window, 0), 1)
    np.add.at(change, np.maximum(low[~known], -1) + 1, -1)
    starts = np.arange(len(words) - window + 1)
    possible = (np.cumsum(change)[starts] <= 0) & (doc[starts] == doc[starts + window - 1])
    return starts[possible], [h[possible] for h in _window_hashes(words, window)]


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word inside a window of words that also occurs in a document with a smaller id.

    Columns: ``doc_id``, ``n_words``, ``removed`` (runs of removed words as start and end, end
    exclusive) and ``kept_text`` (the other words, joined by one space). Windows are judged on the
    texts as they came. A NULL text has no words. A NULL id counts as larger than all others; rows
    with equal ids do not remove each other's words.
    """
    source = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.col(text_col).alias("text")
    )

    def name_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc"].to_numpy()
            for rows, words in _portions(list(batch["text"])):
                name, doc, low, high = recompress(*_symbols(words))
                decided = high - low <= window
                yield pd.DataFrame({"name": name[decided].view(np.int64), "doc": ids[rows][doc[decided]]})

    names = source.select("doc", "text").mapInPandas(name_parts, "name long, doc long")
    names = stored(names, "passage-names")
    several = names.groupBy("name").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    several = several.select(F.col("name").alias("known"))
    shared = names.join(several, names.name.eqNullSafe(several.known)).groupBy("doc").agg(F.collect_set("name").alias("shared"))
    shared = stored(shared, "shared-names")
    texts = source.join(shared, "doc", "left")

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, shared = batch["doc"].to_numpy(), list(batch["shared"])
            for rows, words in _portions(list(batch["text"])):
                hashes, doc = _symbols(words)
                starts, (one, two) = _candidates(hashes, doc, [shared[r] for r in rows], window)
                check = (two >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pd.DataFrame({"one": one.view(np.int64), "two": check, "doc": ids[rows][doc[starts]]})

    held = texts.select("doc", "text", "shared").mapInPandas(windows, "one long, two int, doc long")
    first = held.groupBy("one", "two").agg(F.min("doc").alias("doc"))
    own = stored(first.groupBy("doc").agg(F.collect_list("one").alias("own")), "first-windows")

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shared, own = list(batch["shared"]), list(batch["own"])
            for rows, words in _portions(list(batch["text"])):
                hashes, doc = _symbols(words)
                starts, (one, _) = _candidates(hashes, doc, [shared[r] for r in rows], window)
                edges = np.searchsorted(doc[starts], np.arange(len(rows) + 1))
                removed, kept = [], []
                offset = 0
                for i, row in enumerate(rows):
                    part = slice(edges[i], edges[i + 1])
                    mine = np.asarray(own[row] if own[row] is not None else [], np.int64).view(np.uint64)
                    repeated = starts[part][~np.isin(one[part], mine)] - offset
                    offset += len(words[i])
                    runs, left, at = [], [], 0
                    if len(repeated):
                        breaks = np.flatnonzero(np.diff(repeated) > window)
                        for a, b in zip(repeated[np.r_[0, breaks + 1]].tolist(), repeated[np.r_[breaks, -1]].tolist(), strict=True):
                            runs.append({"start": a, "end": b + window})
                            left += words[i][at:a]
                            at = b + window
                    removed.append(runs)
                    kept.append(b" ".join(left + words[i][at:]).decode("utf-8", "surrogatepass"))
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[rows].to_numpy(),
                        "n_words": [len(w) for w in words],
                        "removed": removed,
                        "kept_text": kept,
                    }
                )

    id_type = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, removed array<struct<start: long, end: long>>, kept_text string"
    return texts.join(own, "doc", "left").select("doc_id", "text", "shared", "own").mapInPandas(keep, schema)
