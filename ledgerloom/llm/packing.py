"""Pack tokenised documents into sequences of a fixed length.

Documents of equal length are interchangeable, so the sequences are planned on the number of
pieces of each length: at most ``max_tokens`` numbers, however many documents there are. Each
plan entry fills a sequence greedily with the longest pieces that fit. Then it takes out the
smallest piece if two unpacked ones fill the widened gap better (best two fit). The entry is used
for as many sequences as the counts allow. Finally every piece looks up its place by its length
and its number among the pieces of that length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgerloom.llm.numbering import running_total
from ledgerloom.llm.storage import stored

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Texts whose ids are held in memory together.
ROWS_AT_ONCE = 500


def read_ranks(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The vocabulary file of ``tokenizer_dir`` (by default the folder in ``TOKENIZER_DIR``)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _table(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


def encoder(ranks: bytes) -> tiktoken.Encoding:
    table = _table(ranks)
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=table, special_tokens={"<|endoftext|>": len(table)})


def _halves(token: bytes, table: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge gives ``token``."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        merged = [table.get(a + b, len(table)) for a, b in zip(parts, parts[1:], strict=False)]
        at = merged.index(min(merged))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


@lru_cache(maxsize=1)
def unlimited_encoder(ranks: bytes) -> Tokenizer:
    """The same vocabulary in a slower tokenizer, whose splitting has no limit on runs of white space."""
    table = _table(ranks)
    # Byte-level vocabularies write the bytes that do not print as the letters from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    signs = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*plain}))}

    def written(token: bytes) -> str:
        return "".join(signs[b] for b in token)

    merges = [tuple(map(written, _halves(t, table))) for t in sorted(table, key=table.get) if len(t) > 1]
    tokenizer = Tokenizer(models.BPE({written(t): rank for t, rank in table.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens(["<|endoftext|>"])
    return tokenizer


def token_ids(text: str, tokenizer: tiktoken.Encoding, ranks: bytes) -> np.ndarray:
    """The ids of ``text``; ``tokenizer`` gives up on about a million white-space characters in a row."""
    try:
        return tokenizer.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(unlimited_encoder(ranks).encode(text).ids, np.uint32)


def token_pieces(
    docs: DataFrame,
    ranks: bytes,
    max_tokens: int = 2048,
    end_id: int = 0,
    with_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token ids of every document, closed by ``end_id`` and cut where they exceed a sequence.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` (of the ids as unsigned little-endian 32-bit integers) and, unless switched off,
    ``ids``. The first piece of a long document takes the remainder, all others are full. A NULL
    text counts as empty and gives one piece that holds only ``end_id``.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(ranks)
        for batch in batches:
            # Few texts at a time: their ids take more memory than the texts.
            for part in (batch.slice(at, ROWS_AT_ONCE) for at in range(0, batch.num_rows, ROWS_AT_ONCE)):
                found, ids = [], []
                for row, text in enumerate(part.column("text")):
                    ids.append(np.append(token_ids(text.as_py() or "", tokenizer, ranks), end_id).astype("<u4"))
                    first = len(ids[-1]) % max_tokens or max_tokens
                    cuts = [0, *range(first, len(ids[-1]) + 1, max_tokens)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        found.append((row, piece, a, b - a, zlib.crc32(ids[-1][a:b].tobytes())))
                row, piece, start, length, crc = np.array(found, np.int64).T
                columns = [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start.copy(), length.copy(), crc.copy()))]
                if with_ids:
                    edges = np.r_[0, np.cumsum(length)].astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(ids).view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    return source.mapInArrow(run, schema)


def _two_that_fit(free: np.ndarray, room: int) -> tuple[int, int]:
    """The two unpacked lengths with the largest sum up to ``room``; (0, 0) if there are none."""
    at_most = np.maximum.accumulate(np.where(free > 0, np.arange(len(free)), 0))
    first = np.flatnonzero(free[: room // 2 + 1])
    if not len(first):
        return 0, 0
    second = at_most[room - first]
    alone = (second == first) & (free[first] < 2)
    second = np.where(alone, at_most[first - 1], second)
    sums = np.where(second > 0, first + second, 0)
    best = int(np.argmax(sums))
    return (int(first[best]), int(second[best])) if sums[best] else (0, 0)


def plan_sequences(counts: dict[int, int], max_tokens: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Returns rows (length, number of the first piece, pieces, first sequence, offset): these
    consecutive pieces of one length go to as many consecutive sequences, all at one offset.
    """
    left = np.zeros(max_tokens + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used = np.zeros_like(left)
    places, sequence = [], 0
    longest = max_tokens
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return np.array(places, np.int64).reshape(-1, 5)
        free, room, chosen = left.copy(), max_tokens, []
        at_most = np.maximum.accumulate(np.where(free > 0, np.arange(len(free)), 0))
        length = longest
        while length:
            times = int(min(free[length], room // length))
            chosen += [length] * times
            free[length] -= times
            room -= times * length
            length = int(at_most[min(room, length - 1)])
        if room and len(chosen) > 1:
            smallest = chosen[-1]
            a, b = _two_that_fit(free, room + smallest)
            if a + b > smallest:
                chosen[-1:] = [b, a]
        lengths, needed = np.unique(chosen, return_counts=True)
        times = int((left[lengths] // needed).min())
        offset = 0
        for length in chosen:
            places.append((length, used[length], times, sequence, offset))
            used[length] += times
            left[length] -= times
            offset += length
        sequence += times


def pack(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``max_tokens``.

    ``pieces`` must be a stored table: it is read more than once. Every sequence is filled from
    offset 0 without gaps.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = plan_sequences(counts, max_tokens)
    # One ascending key for (length, number of the piece) finds the place by binary search.
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    keys = (places[:, 0] << 48) | places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy(np.int64) << 48) | number.to_numpy(np.int64), "right") - 1
        return pd.DataFrame({"sequence_id": places[at, 3] + number.to_numpy(np.int64) - places[at, 1], "offset": places[at, 4]})

    order = ["doc_id", "piece", "start", "ids_crc32"] + [c for c in ("row",) if c in pieces.columns]
    numbered = running_total(pieces, ["length"], order, F.lit(1), "_number")
    return numbered.withColumn("_place", place("length", "_number")).select(*pieces.columns, "_place.*")


def packed_documents(
    docs: DataFrame, ranks: bytes, max_tokens: int = 2048, end_id: int = 0, with_ids: bool = True
) -> DataFrame:
    """Tokenise ``docs`` and place every piece in a sequence; see :func:`token_pieces` and :func:`pack`."""
    return pack(stored(token_pieces(docs, ranks, max_tokens, end_id, with_ids), "pieces"), max_tokens)
