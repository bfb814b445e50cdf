"""Repeated passages removed by a depth-limited radix sort of suffixes.

Every byte of every document starts a suffix, ordered only through its first
WINDOW bytes: those that are equal that far are the repeated windows. The sort goes by
passes, most significant digit first, and a pass only takes what is still
undecided after the one before:

1. The first digit is the window's anchor, the ANCHOR bytes in it with the
   smallest hash. Neighbouring windows share it, so they travel as one block.
   An anchor that occurs in one way only needs no further pass.
2. The second digit is the whole block. Equal blocks hold equal windows.
3. Where an anchor stands in different blocks, the last digit is the
   window itself.

Documents are dealt into shards in the order of their ids, so a window
belongs to a smaller document if a lower shard has it, or a smaller document of
the same shard. Digits are compared by 64-bit hashes."""

from __future__ import annotations

from bisect import bisect_right
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.shards import ODD, answers, joined, mixed, questions, shard_count

#: Length of the windows and of their anchors, in bytes.
WINDOW, ANCHOR = 50, 18
#: Bytes that are hashed at once, so that they stay in the processor's cache.
PIECE = 1 << 15
ALONE, LOWER, MIXED = 0, 1, 2
#: Stands for a null id: such documents come last.
LAST = (1 << 63) - 1
#: Types of what is kept for a shard: windows, then for each block document, start, size, anchor and hash.
KINDS = (np.uint64, np.int32, np.int32, np.int32, np.uint64, np.uint64)


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the WINDOW and of the ANCHOR bytes from each position on."""
    factor = {1: ODD}
    for size in (2, 4, 8, 16, 32):
        factor[size] = factor[size // 2] * factor[size // 2]
    hashed = {1: mixed(data.astype(np.uint64) + np.uint64(1))}
    for size in (1, 2, 4, 8, 16):
        half = hashed[size]
        hashed[2 * size] = half[:-size] * factor[size] + half[size:]
    anchor = hashed[16][: len(data) - 17] * factor[2] + hashed[2][16:]
    return mixed(hashed[32][: len(data) - 49] * (factor[16] * factor[2]) + anchor[32:]), mixed(anchor)


def _smallest(anchors: np.ndarray) -> np.ndarray:
    """For each window the position of its anchor with the smallest hash."""
    width = WINDOW - ANCHOR + 1
    low = np.uint64((1 << 32) - 1)
    least, size = anchors & ~low | np.arange(len(anchors), dtype=np.uint64), 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    rest = width - size
    return ((np.minimum(least[:-rest], least[rest:]) if rest else least) & low).astype(np.int64)


class Suffixes:
    """The windows of a shard's documents, in blocks with the same anchor."""

    def __init__(self, docs: pd.DataFrame):
        ids = docs["doc_id"].fillna(LAST).astype("int64").to_numpy()
        self.rank = np.unique(ids, return_inverse=True)[1]
        self.texts = [(text or "").encode() for text in docs["text"]]
        names = ("windows", "document", "start", "size", "anchor", "block")
        parts: list[list[np.ndarray]] = [[np.empty(0, kind)] for kind in KINDS]
        piece: list[int] = []
        for number, text in enumerate(self.texts):
            if len(text) >= WINDOW:
                piece.append(number)
            if piece and (sum(len(self.texts[k]) for k in piece[-1:]) > PIECE or len(piece) >= 16):
                self._add(piece, parts)
                piece = []
        if piece:
            self._add(piece, parts)
        for name, values in zip(names, parts):
            setattr(self, name, np.concatenate(values))
        order = np.lexsort((self.block, self.anchor))
        anchor, block = self.anchor[order], self.block[order]
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (block[1:] != block[:-1])][: len(order)]
        self.place = np.empty(len(order), np.int32)
        self.place[order] = np.cumsum(new) - 1
        self.keys, self.blocks = anchor[new], block[new]

    def _add(self, piece: list[int], parts: list[list[np.ndarray]]) -> None:
        data = np.frombuffer(b"".join(self.texts[k] for k in piece), np.uint8)
        sizes = np.array([len(self.texts[k]) for k in piece])
        begin = np.cumsum(sizes) - sizes
        windows, anchors = _hashes(data)
        inside = np.concatenate([np.arange(a, a + n - WINDOW + 1) for a, n in zip(begin, sizes)])
        owner = np.repeat(np.arange(len(piece)), sizes - WINDOW + 1)
        at, windows = _smallest(anchors)[inside], windows[inside]
        first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])])
        size = np.diff(np.r_[first, len(at)])
        block = mixed(windows[first] * ODD + windows[first + size - 1]) + size.astype(np.uint64)
        found = (windows, np.array(piece)[owner[first]], (inside - begin[owner])[first], size, anchors[at[first]], block)
        for values, more, kind in zip(parts, found, KINDS):
            values.append(more.astype(kind))

    def seen_before(self, place: np.ndarray, rank: np.ndarray, number: int) -> np.ndarray:
        """Whether a smaller document of the shard has the same value, for each occurrence."""
        least = np.full(number, len(self.texts))
        np.minimum.at(least, place, rank)
        return rank > least[place]

    def undecided(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows of blocks coded MIXED: their places, sorted hashes and numbers among them."""
        open_ = np.flatnonzero(np.repeat(codes[self.place] == MIXED, self.size))
        return open_, *np.unique(self.windows[open_], return_inverse=True)


def _ask_blocks(docs: pd.DataFrame, buckets: int) -> pd.DataFrame:
    found = Suffixes(docs)
    return questions(int(docs["shard"].iloc[0]), buckets, found.keys, blocks=found.blocks)


def _compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """LOWER if a lower shard has the block; else MIXED if its anchor has others."""
    anchor, start = joined(rows, "keys", np.uint64)
    block, _ = joined(rows, "blocks", np.uint64)
    shard = np.repeat(rows["shard"].to_numpy(), np.diff(start))
    order = np.lexsort((shard, block, anchor))
    new_anchor = np.r_[True, anchor[order][1:] != anchor[order][:-1]][: len(order)]
    new_block = new_anchor | np.r_[True, block[order][1:] != block[order][:-1]][: len(order)]
    group = np.cumsum(new_anchor) - 1
    several = np.bincount(group, weights=new_block)[group] > 1 if len(order) else new_block
    codes = np.empty(len(order), np.uint8)
    codes[order] = np.where(new_block, np.where(several, MIXED, ALONE), LOWER)
    return pd.DataFrame({
        "shard": rows["shard"], "bucket": rows["bucket"], "codes": [codes[a:b].tobytes() for a, b in zip(start, start[1:])]
    })


def _ask_windows(docs: pd.DataFrame, rows: pd.DataFrame, buckets: int) -> pd.DataFrame:
    found = Suffixes(docs)
    _, keys, _ = found.undecided(answers(rows, "codes", np.uint8, found.keys, buckets))
    asked = questions(int(docs["shard"].iloc[0]), buckets, keys)
    return asked.merge(rows[["bucket", "codes"]], on="bucket")


def _compare_windows(rows: pd.DataFrame) -> pd.DataFrame:
    keys, start = joined(rows, "keys", np.uint64)
    shard = np.repeat(rows["shard"].to_numpy(), np.diff(start))
    unique, place = np.unique(keys, return_inverse=True)
    least = np.full(len(unique), np.iinfo(np.int64).max)
    np.minimum.at(least, place, shard)
    lower = (shard > least[place]).astype(np.uint8)
    return pd.DataFrame({
        "shard": rows["shard"], "bucket": rows["bucket"], "codes": rows["codes"],
        "lower": [lower[a:b].tobytes() for a, b in zip(start, start[1:])],
    })


def _remove(docs: pd.DataFrame, rows: pd.DataFrame, buckets: int) -> pd.DataFrame:
    found = Suffixes(docs)
    rank = found.rank[found.document]
    codes = answers(rows, "codes", np.uint8, found.keys, buckets)
    whole = (codes[found.place] == LOWER) | found.seen_before(found.place, rank, len(found.keys))
    repeated = np.repeat(whole, found.size)
    open_, keys, place = found.undecided(codes)
    lower = answers(rows, "lower", np.uint8, keys, buckets)
    repeated[open_] |= (lower[place] > 0) | found.seen_before(place, np.repeat(rank, found.size)[open_], len(keys))
    owner = np.repeat(found.document, found.size)
    first = np.cumsum(found.size) - found.size
    start = np.arange(len(owner), dtype=np.int32) - np.repeat((first - found.start).astype(np.int32), found.size)
    owner, start = owner[repeated], start[repeated]
    edge = np.searchsorted(owner, np.arange(len(found.texts) + 1))
    kept, spans = [], []
    for number, text in enumerate(found.texts):
        at = start[edge[number] : edge[number + 1]]
        cut = np.flatnonzero(np.diff(at) > WINDOW) if len(at) else at
        runs = list(zip(at[np.r_[0, cut + 1]], at[np.r_[cut, -1]] + WINDOW)) if len(at) else []
        bounds = [0, *(int(x) for run in runs for x in run), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
        spans.append([int(x) for run in runs for x in run])
    return pd.DataFrame({"doc_id": docs["doc_id"], "n_bytes": list(map(len, found.texts)), "spans": spans, "kept": kept})


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, n_bytes, spans, kept), one for each document.

    Removed is each byte covered by a window that also starts in a document
    with a smaller id. ``spans`` has start and end of each removed run one after another,
    ``kept`` the remaining bytes. Null texts count as empty. Rows with equal
    ids don't remove each other's bytes; null ids count as larger than all."""
    number = shard_count(documents)
    buckets = 2 * number
    ids = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"))
    bounds = sorted(set(ids.approxQuantile("id", [k / number for k in range(1, number)], 0.1 / number))) if number > 1 else []

    @F.pandas_udf("int")
    def shard(values: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(bounds, value) for value in values], dtype="int32")

    docs = documents.select("doc_id", "text", shard(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))).alias("shard"))
    blocks = docs.groupBy("shard").applyInPandas(
        partial(_ask_blocks, buckets=buckets), "bucket int, shard int, keys binary, blocks binary"
    ).groupBy("bucket").applyInPandas(_compare_blocks, "shard int, bucket int, codes binary")
    windows = docs.groupBy("shard").cogroup(blocks.groupBy("shard")).applyInPandas(
        lambda some, rows: _ask_windows(some, rows, buckets), "bucket int, shard int, keys binary, codes binary"
    ).groupBy("bucket").applyInPandas(_compare_windows, "shard int, bucket int, codes binary, lower binary")
    return docs.groupBy("shard").cogroup(windows.groupBy("shard")).applyInPandas(
        lambda some, rows: _remove(some, rows, buckets), "doc_id long, n_bytes long, spans array<int>, kept binary"
    )
