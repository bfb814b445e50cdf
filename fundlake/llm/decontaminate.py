"""Benchmark passages in training documents, found by latent semantic search.

Texts are compared by the words that they share with the benchmark, weighted
by how rare those are among the documents. A randomised singular value
decomposition of the benchmark's weighted passages gives a small latent space.
Every window of every document is projected into it; where its cosine to a
benchmark item is high enough, the item's longest common subsequence with the
surrounding words and its answer decide. The benchmark is the set of queries: it is
taken in blocks of a fixed number of items, so what a task holds doesn't
depend on the benchmark's size or on that of the documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import stored, with_ids

#: Items that are searched for at once, and the most dimensions of the latent space.
BLOCK, DIMENSIONS = 256, 256
#: Words in half a window; windows overlap by half.
STEP = 16
#: Words in more than this share of the documents carry no weight, unless few items
#: have them: an item that leaked into very many documents must still be found.
COMMON, FEW_ITEMS = 0.05, 0.02
MIN_COSINE = 0.45
#: Windows with fewer weighted words are not compared, unless an item has fewer than four.
MIN_WORDS = 2
#: Share of an item's words that must occur in order, and of its answer that must occur.
MIN_COMMON, MIN_ANSWER = 0.7, 0.5
#: Without a column for answers, this many of an item's rarest words stand for it.
ANSWER_WORDS = 4

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, split at ASCII characters that are no letter or digit."""
    return text.encode().translate(_PLAIN).split() if text else []


def common_length(one: np.ndarray, two: np.ndarray) -> int:
    """Length of the longest common subsequence of two lists of numbers."""
    places: dict[int, int] = {}
    for at, word in enumerate(one.tolist()):
        places[word] = places.get(word, 0) | 1 << at
    full = (1 << len(one)) - 1
    open_ = full  # bit k is zero where the length grows at word k
    for word in two.tolist():
        if hit := open_ & places.get(word, 0):
            open_ = (open_ + hit | open_ - hit) & full
    return len(one) - open_.bit_count()


def _weights(words: np.ndarray, weight: np.ndarray) -> np.ndarray:
    row = np.zeros(len(weight))
    np.add.at(row, words, weight[words])
    return row


def latent_basis(passages: DataFrame, vocabulary: dict[bytes, int], weight: np.ndarray, size: int) -> np.ndarray:
    """Right singular vectors (terms x size) of the passages' weighted counts.

    Each partition applies its rows to a random matrix and back; only these
    products, as large as the basis itself, are added up."""
    size = min(size, len(vocabulary))
    probes = np.random.default_rng(7).standard_normal((len(vocabulary), size))

    def apply(batches: Iterator[pd.DataFrame], basis: np.ndarray) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(basis)
        for batch in batches:
            for text in batch["text"]:
                row = _weights(np.array([vocabulary[word] for word in plain_words(text)], np.int64), weight)
                used = np.flatnonzero(row)
                total[used] += np.outer(row[used], row[used] @ basis[used])
        yield pd.DataFrame({"term": np.arange(len(total)), "sums": list(total)})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"term": rows["term"].iloc[:1], "sums": [np.sum(np.stack(rows["sums"]), axis=0)]})

    for _ in range(2):
        parts = passages.mapInPandas(lambda batches, basis=probes: apply(batches, basis), "term long, sums array<double>")
        rows = parts.groupBy("term").applyInPandas(add, "term long, sums array<double>").toPandas()
        if len(rows):
            product = np.zeros_like(probes)
            product[rows["term"]] = np.stack(rows["sums"])
            probes = np.linalg.qr(product)[0]
    return probes


def _encode(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """The numbers of each document's words, -1 for those not in the vocabulary."""
    kind = np.int16 if len(vocabulary) < 1 << 15 else np.int32

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            numbers = [
                np.fromiter(map(vocabulary.get, plain_words(text), repeat(-1)), kind).tobytes() for text in batch["text"]
            ]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "words": numbers})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(rows.mapInPandas(encode, "doc_id long, words binary"), "benchmark-words")


def _document_counts(encoded: DataFrame, kind: type, size: int) -> tuple[np.ndarray, int]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, documents = np.zeros(size + 1, np.int64), 0
        for batch in batches:
            documents += len(batch)
            for words in batch["words"]:
                total[np.unique(np.frombuffer(words, kind))] += 1  # -1 counts in the last place
        total[size] = documents
        yield pd.DataFrame({"term": np.arange(size + 1), "documents": total})

    rows = encoded.select("words").mapInPandas(count, "term long, documents long").groupBy("term").agg(
        F.sum("documents").alias("documents")
    ).toPandas()
    counts = np.zeros(size + 1, np.int64)
    counts[rows["term"]] = rows["documents"]
    return counts[:size], int(counts[size])


def _search_block(documents: DataFrame, items: DataFrame, known: list) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    texts = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in plain_words(row.text)]) for row in known]
    kind = np.int16 if len(vocabulary) < 1 << 15 else np.int32
    encoded = _encode(documents, vocabulary)
    counts, total = _document_counts(encoded, kind, len(vocabulary))
    holders = np.bincount(np.concatenate([np.unique(words) for words in texts]), minlength=len(vocabulary))
    own = holders <= max(2, FEW_ITEMS * len(texts))
    weight = np.maximum(own.astype(float), np.log((total * COMMON + 1) / (counts + 1)))
    if not weight.any():
        weight[:] = 1.0
    # Items made of common words only have no vector here; they are searched for apart, with weights among themselves.
    bare = [row for row, words in zip(known, texts) if not weight[words].any()]
    # As many passages can't span more dimensions than there are of them.
    basis = latent_basis(items, vocabulary, weight, min(DIMENSIONS, len(texts))).astype(np.float32)
    latent = np.stack([_weights(words, weight) @ basis for words in texts]).astype(np.float32)
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
    projected = basis * weight[:, None].astype(np.float32)
    answers = [
        np.array([vocabulary.get(w, -2) for w in plain_words(row.answer)]) if row.answer
        else np.unique(words)[np.argsort(counts[np.unique(words)], kind="stable")[:ANSWER_WORDS]]
        for row, words in zip(known, texts)
    ]
    answer_lists, word_lists = [x.tolist() for x in answers], [x.tolist() for x in texts]
    ids = [row.item_id for row in known]
    least = MIN_WORDS if min(np.count_nonzero(weight[np.unique(words)]) for words in texts if weight[words].any()) >= 2 * MIN_WORDS else 1

    def matches(words: np.ndarray) -> Iterator[tuple]:
        places = np.flatnonzero(words >= 0)
        places = places[weight[words[places]] > 0]
        if not len(places):
            return
        half, first = np.unique(places // STEP, return_index=True)
        size = np.diff(np.r_[first, len(places)])
        joined = np.r_[half[1:] == half[:-1] + 1, False]
        both = size + np.r_[size[1:], 0] * joined
        chosen = np.flatnonzero(both >= least)
        if not len(chosen):
            return
        # The words of each chosen window stand together, those of the next half included.
        begin = np.cumsum(both[chosen]) - both[chosen]
        rows = np.arange(both[chosen].sum()) + np.repeat(first[chosen] - begin, both[chosen])
        window, half = np.add.reduceat(projected[words[places[rows]]], begin, axis=0), half[chosen]
        window /= np.maximum(np.linalg.norm(window, axis=1, keepdims=True), 1e-12)
        cosines = window @ latent.T
        best: dict[int, tuple] = {}
        for at, item in zip(*np.nonzero(cosines >= MIN_COSINE)):
            own, start = texts[item], int(half[at]) * STEP
            near = words[max(0, start - len(own)) : start + 2 * STEP + len(own)]
            # The words that occur at all bound the length of a common subsequence.
            present = set(near.tolist())
            if (
                sum(word in present for word in answer_lists[item]) < MIN_ANSWER * len(answer_lists[item])
                or sum(word in present for word in word_lists[item]) < MIN_COMMON * len(own)
            ):
                continue
            if (common := common_length(own, near) / len(own)) >= MIN_COMMON:
                best[item] = max(best.get(item, (0.0, 0.0)), (common, float(cosines[at, item])))
        yield from ((ids[item], *scores) for item, scores in best.items())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (doc, *match) for doc, words in zip(batch["doc_id"], batch["words"])
                for match in matches(np.frombuffer(words, kind))
            ]
            rows = pd.DataFrame(found, columns=["doc_id", "item_id", "common", "cosine"])
            yield rows.astype({"doc_id": "Int64", "item_id": "Int64", "common": float, "cosine": float})

    found = encoded.mapInPandas(search, "doc_id long, item_id long, common double, cosine double")
    if not bare:
        return found
    return found.union(_search_block(documents, items.filter(F.col("place").isin([row.place for row in bare])), bare))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, common, cosine) of documents that hold an item.

    ``benchmark`` has item_id, text and, if there is one, answer. ``common`` is
    the share of the item's words that the document has in this order.
    Items and documents without words match nothing; a repeated row or an
    equal item gives its own matches, and a null id stays null."""
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = stored(
        benchmark.select("item_id", "text", answer.alias("answer")).filter(F.col("text").rlike("[0-9A-Za-z\u0080-￿]"))
        .withColumn("place", F.monotonically_increasing_id()), "benchmark",
    )
    rows, found = items.orderBy("place").toLocalIterator(), []
    while known := list(islice(rows, BLOCK)):
        block = items.filter(F.col("place").between(known[0].place, known[-1].place))
        found.append(stored(_search_block(documents, block, known), "leaks"))
    empty = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, common double, cosine double")
    return reduce(DataFrame.union, found, empty)


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` in which ``find_leaks`` finds nothing.

    Rows with the same id, null included, go together."""
    leaks = find_leaks(documents, benchmark).select("doc_id").distinct()
    return with_ids(documents, leaks, "left_anti")
