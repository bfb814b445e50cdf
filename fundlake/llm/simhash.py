"""Near-duplicate groups by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits, cut into three segments of at most 23 bits. Two
fingerprints that differ in at most three bits have two segments that differ
in at most one bit each. The binary Golay code turns that into equal keys:
every 23-bit word lies within three bits of exactly one of 4,096 codewords, so
the codeword of a segment is always among the codewords of all words one bit
away from its partner (one or six of them). Each fingerprint is stored under
its own pair of codewords and looked up under the pairs of its neighbours; what
meets under a key is compared bit by bit. Under a key, only enough links to
connect what belongs together are kept, so that a group of many near copies
doesn't give all of its pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import lower_words, stored, with_ids
from fundlake.llm.components import component_roots

# The generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b101011100011
#: First bit and length of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
MAX_BITS = 3
#: Members of one key above which a search from member to member is used.
LARGE = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash over the XXH64 hashes of a text's word shingles, as a signed long.

    A bit is set if over half of the hashes have it. A text with fewer words
    is one shingle; one without words has the fingerprint zero."""
    found = lower_words(text)
    if not found:
        return 0
    parts = map(b" ".join, zip(*(found[k:] for k in range(shingle)))) if len(found) >= shingle else [b" ".join(found)]
    hashes = np.array([xxhash.xxh64_intdigest(part, 42) for part in parts], dtype=">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    # Sums of up to 255 rows fit the bytes that they are made of.
    counts = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << bit - 11
    return word


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the upper 12 and the lower 11 bits; the error of each remainder."""
    upper = np.array([_remainder(word << 11) for word in range(4096)], np.int64)
    errors = np.zeros(2048, np.int64)
    for weight in range(1, 4):
        for bits in combinations(range(23), weight):
            error = sum(1 << bit for bit in bits)
            errors[_remainder(error)] = error
    return upper, np.arange(2048), errors


def codeword(segment: np.ndarray) -> np.ndarray:
    """The number of the one Golay codeword within three bits of each word."""
    upper, lower, errors = _tables()
    return (segment ^ errors[upper[segment >> 11] ^ lower[segment & 2047]]) >> 11


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (index of the fingerprint, key, whether it is stored there)."""
    own, near = [], []
    for start, length in SEGMENTS:
        part = (prints.view(np.uint64) >> np.uint64(start)).astype(np.int64) & ((1 << length) - 1)
        own.append(codeword(part))
        around = np.stack([own[-1]] + [codeword(part ^ (1 << bit)) for bit in range(length)], axis=1)
        around.sort(axis=1)
        around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
        around.sort(axis=1)
        near.append(around[:, ::-1][:, :6])
    index, key, first = [], [], []
    for number, (a, b) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        one, two = near[a][:, :, None], near[b][:, None, :]
        at, i, j = np.nonzero((one >= 0) & (two >= 0))
        found = number << 24 | near[a][at, i] << 12 | near[b][at, j]
        index.append(at)
        key.append(found)
        first.append(found == (number << 24 | own[a][at] << 12 | own[b][at]))
    return np.concatenate(index), np.concatenate(key), np.concatenate(first)


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["print"].to_numpy(np.int64)
        for start in range(0, len(prints), 2000):
            part = prints[start : start + 2000]
            index, key, first = keys(part)
            yield pd.DataFrame({"key": key.astype(np.int32), "probe": ~first, "print": part[index]})


def _differ(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _connect(members: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that connect the members of one key that near ones connect."""
    left, links = np.unique(members), []
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            one = waiting.pop()
            near = _differ(left, one) <= most
            if near.any():
                links += [(int(one), int(other)) for other in left[near]]
                waiting += list(left[near])
                left = left[~near]
    return links


def _links(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """Links among rows sorted by key, stored ones first under each key.

    Memory holds a batch and one key's fingerprints (eight bytes each)."""
    rest_key, rest_probe, rest_print = np.empty(0, np.int32), np.empty(0, bool), np.empty(0, np.int64)
    kept: list[np.ndarray] = []

    def close(key, probe, value):
        start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, np.int64)
        size = np.diff(np.r_[start, len(key)])
        out = []
        for at, n in zip(start[size > LARGE], size[size > LARGE]):
            if not probe[at]:
                out += _connect(value[at : at + n], most)
        end = np.repeat(start + size, size)
        small = np.repeat(size <= LARGE, size)
        one = np.flatnonzero(~probe & small)
        step = 1
        pairs = [np.array(out, np.int64).reshape(-1, 2)]
        while len(one := one[one + step < end[one]]):
            near = one[_differ(value[one], value[one + step]) <= most]
            pairs.append(np.stack([value[near], value[near + step]], axis=1))
            step += 1
        found = np.unique(np.concatenate(pairs), axis=0)
        found = found[found[:, 0] != found[:, 1]]
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    for batch in batches:
        key = np.concatenate([rest_key, batch["key"].to_numpy(np.int32)])
        probe = np.concatenate([rest_probe, batch["probe"].to_numpy(bool)])
        value = np.concatenate([rest_print, batch["print"].to_numpy(np.int64)])
        if not len(key):
            continue
        cut = int(np.searchsorted(key, key[-1]))
        rest_key, rest_probe, rest_print = key[cut:], probe[cut:], value[cut:]
        yield close(key[:cut], probe[:cut], value[:cut])
    yield close(rest_key, rest_probe, rest_print)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints of a column ``print``.

    They connect exactly the fingerprints that chains of pairs with at most
    ``max_bits`` (up to three) differing bits connect."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError("the keys find pairs with up to three differing bits")
    rows = prints.mapInPandas(_expand, "key int, probe boolean, print long")
    return rows.repartition("key").sortWithinPartitions("key", "probe").mapInPandas(
        lambda batches: _links(batches, max_bits), "a long, b long"
    )


def group_near_copies(documents: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id), one for each row of ``documents``.

    ``component_id`` is the smallest doc_id among all documents that chains of
    near fingerprints reach. A null or empty text has the fingerprint zero and
    is linked like any other; null ids never name a component that has others."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    prints = stored(documents.select("doc_id", fingerprints("text").alias("print")), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = component_roots(near_links(distinct.select("print"), max_bits)).toDF("print", "root")
    rooted = distinct.join(roots, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(documents: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``documents`` whose id names their group, with all columns.

    A row without an id stays only where its whole group has none. Repeated
    rows of the id that names a group become one row."""
    groups = group_near_copies(documents, shingle, max_bits)
    first = stored(
        groups.filter("doc_id <=> component_id").groupBy("doc_id").agg((F.count("*") > 1).alias("repeated")), "kept-ids"
    )

    def rows(which: str) -> DataFrame:
        return with_ids(documents, first.filter(which))

    once = rows("not repeated")
    return once if first.filter("repeated").isEmpty() else once.union(rows("repeated").dropDuplicates(["doc_id"]))
