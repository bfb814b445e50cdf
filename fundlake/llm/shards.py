"""Questions from groups of documents to shared tables, and their answers.

Documents are dealt into shards of about SHARD_CHARS characters. A shard asks
about each of its keys once, however often it has it, so a key that all documents
share costs one question per shard. Questions go to buckets by key; the
answers come back to the shard in the order of its keys."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_CHARS = 8_000_000
#: An odd number near 2^64 divided by the golden ratio.
ODD = np.uint64(0x9E3779B97F4A7C15)


def shard_count(documents: DataFrame) -> int:
    """How many shards the texts fill; at least one."""
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    return 1 + chars // SHARD_CHARS


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers with all bits depending on all bits, one to one."""
    values = (values ^ values >> np.uint64(32)) * ODD
    return values ^ values >> np.uint64(29)


def buckets(keys: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of sorted keys by bucket, and where each bucket starts in it."""
    bucket = (keys % np.uint64(number)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(number + 1))


def packed(numbers: np.ndarray) -> bytes:
    """Counts with their low bytes first, then the next ones, and so on: as most
    counts are small, all but the first part compress to nothing."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def questions(shard: int, number: int, keys: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """A row for each bucket with the bytes of its keys and of further columns."""
    order, start = buckets(keys, number)
    sent = {"keys": keys, **columns}
    return pd.DataFrame(
        {"bucket": np.arange(number), "shard": shard}
        | {name: [values[order[a:b]].tobytes() for a, b in zip(start, start[1:])] for name, values in sent.items()}
    )


def answers(rows: pd.DataFrame, column: str, kind: type, keys: np.ndarray, number: int) -> np.ndarray:
    """The answers of all buckets in the order of the keys that were asked about."""
    order, _ = buckets(keys, number)
    found = np.empty(len(keys), kind)
    found[order] = np.frombuffer(b"".join(rows.sort_values("bucket")[column]), kind)
    return found


def joined(rows: pd.DataFrame, column: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows one after another, and where each row starts."""
    parts = [np.frombuffer(part, kind) for part in rows[column]]
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])
