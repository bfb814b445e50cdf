"""A smoothed n-gram language model as a weighted backoff automaton.

The automaton has a state for each word that the training documents contain, and a
root. From the state of a word an arc leads to each word that followed it in
training, weighted with the smoothed probability of the pair. For every other
word the failure arc leads to the root at a weight of its own, and the
root has an arc for each word. A text is scored in one pass from left to right that carries the
state along and adds up the weights of the arcs.

The automaton can be larger than any machine's memory. It lies in buckets of counts;
each shard of documents asks once for those that its texts run through."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import lower_words
from fundlake.llm.shards import ODD, answers, joined, mixed, packed, questions, shard_count, unpacked

#: Added to each word's count at the root.
ADDED = 0.5
#: How much the root's probabilities count against what followed a word.
ROOT_WEIGHT = 100.0
FOLDS, HELD_OUT = 5, 1
END = np.uint64(1)

_WORDS = "n_words long, n_distinct long"


def _path(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words of all texts, each text closed by END, and their lengths."""
    numbers: dict[bytes, int] = {}
    parts, sizes = [], []
    for text in texts:
        found = lower_words(text)
        parts.append(np.fromiter((numbers.setdefault(word, len(numbers) + 1) for word in found), np.int32, len(found)))
        parts.append(np.zeros(1, np.int32))
        sizes.append(len(found) + 1)
    keys = np.array([int(END), *map(xxhash.xxh64_intdigest, numbers)], np.uint64)
    return keys[np.concatenate(parts)] if parts else keys[:0], np.array(sizes, np.int64)


def _pairs(path: np.ndarray) -> np.ndarray:
    """Keys of each word with the one before it; END stands before a text."""
    before = np.r_[END, path[:-1]]
    return mixed(before * ODD + path)


def _counted(keys: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    unique, place = np.unique(keys, return_inverse=True)
    return unique, place, np.bincount(place[training], minlength=len(unique)).astype(np.uint32)


def _ask(docs: pd.DataFrame, buckets: int) -> pd.DataFrame:
    path, sizes = _path(docs["text"])
    training = np.repeat(docs["training"].to_numpy(bool), sizes)
    rows = []
    for kind, keys in enumerate((path, _pairs(path))):
        unique, _, counts = _counted(keys, training)
        rows.append(questions(int(docs["shard"].iloc[0]), buckets, unique, counts=counts).assign(kind=kind))
    return pd.concat(rows)


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """The counts of all shards for each key that a shard asked about."""
    keys, start = joined(rows, "keys", np.uint64)
    counts, _ = joined(rows, "counts", np.uint32)
    _, place = np.unique(keys, return_inverse=True)
    total = np.bincount(place, weights=counts)
    sums = total[place].astype(np.int64)
    return pd.DataFrame({
        "shard": rows["shard"], "bucket": rows["bucket"], "kind": rows["kind"],
        "counts": [packed(sums[a:b]) for a, b in zip(start, start[1:])],
    })


def arc_weights(pair: np.ndarray, before: np.ndarray, word: np.ndarray, words: int, distinct: int):
    """Log10 weights at each step, and those of the root's arcs alone.

    ``pair``, ``before`` and ``word`` are training counts of the step, of the
    word whose state it starts from, and of the word it reads."""
    root = np.log10((word + ADDED) / (words + ADDED * (distinct + 1)))
    failure = np.log10(ROOT_WEIGHT / (before + ROOT_WEIGHT))
    arc = np.log10((pair + ROOT_WEIGHT * 10.0**root) / (before + ROOT_WEIGHT))
    return np.where(pair > 0, arc, failure + root), root


def _score(docs: pd.DataFrame, counts: pd.DataFrame, buckets: int, words: int, distinct: int) -> pd.DataFrame:
    path, sizes = _path(docs["text"])
    found = []
    for kind, keys in enumerate((path, _pairs(path))):
        unique, place = np.unique(keys, return_inverse=True)
        rows = counts[counts["kind"] == kind]
        plain = rows.assign(counts=[unpacked(part).tobytes() for part in rows["counts"]])
        found.append(answers(plain, "counts", np.int64, unique, buckets)[place])
    word, pair = found
    # The first word of a text starts from the state of END.
    ends = word[sizes[0] - 1] if len(sizes) else 0
    weights, root = arc_weights(pair, np.r_[ends, word[:-1]], word, words, distinct)
    start = np.r_[0, np.cumsum(sizes)[:-1]]
    return pd.DataFrame({
        "doc_id": docs["doc_id"], "held_out": ~docs["training"].astype(bool), "n_tokens": sizes,
        "n_known": np.add.reduceat((word > 0).astype(np.int64), start), "train_tokens": words,
        "base_score": np.add.reduceat(root, start), "score": np.add.reduceat(weights, start),
    })


def _vocabulary(docs: DataFrame, buckets: int) -> tuple[int, int]:
    """Number of training words and of distinct ones, ends of texts included."""

    def count(batches):
        for batch in batches:
            unique, times = np.unique(_path(batch["text"])[0], return_counts=True)
            yield questions(0, buckets, unique, counts=times.astype(np.uint32)).drop(columns="shard")

    def distinct(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = joined(rows, "keys", np.uint64)[0], joined(rows, "counts", np.uint32)[0]
        return pd.DataFrame({"n_words": [int(counts.sum())], "n_distinct": [len(np.unique(keys))]})

    rows = docs.filter("training").select("text").mapInPandas(count, "bucket int, keys binary, counts binary")
    found = rows.groupBy("bucket").applyInPandas(distinct, _WORDS).agg(F.sum("n_words"), F.sum("n_distinct")).first()
    return found[0] or 0, found[1] or 0


def score_documents(documents: DataFrame) -> DataFrame:
    """Scores of all documents under a model of those that are not held out.

    Held out are ids whose CRC-32 (of the id as text) leaves HELD_OUT when
    divided by FOLDS; a null id is not. Null and empty texts consist of their end.
    ``score`` is the model's log10 probability of the text, ``base_score``
    that of its words one by one. Every input row gives one row."""
    number = shard_count(documents)
    buckets = 2 * number
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(number)).cast("int")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False))
    docs = documents.select("doc_id", "text", (~held_out).alias("training"), shard.alias("shard"))
    words, distinct = _vocabulary(docs, buckets)
    asked = docs.groupBy("shard").applyInPandas(
        partial(_ask, buckets=buckets), "kind int, bucket int, shard int, keys binary, counts binary"
    )
    counts = asked.groupBy("kind", "bucket").applyInPandas(
        _add_up, "shard int, bucket int, kind int, counts binary"
    )
    return docs.groupBy("shard").cogroup(counts.groupBy("shard")).applyInPandas(
        lambda some, rows: _score(some, rows, buckets, words, distinct),
        f"doc_id {dict(documents.dtypes)['doc_id']}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
