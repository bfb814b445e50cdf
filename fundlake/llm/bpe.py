"""Byte-pair encoding and decoding as streams.

The encoder reads a piece of text once from left to right. For each position
it keeps the last token of the encoding of everything up to there: the one
token that ends there and that no merge joins with the token before it. A
later token can start at most as far back as the longest token that the merge
list makes, so this length is a sufficient lookahead: what the encodings of
all positions within it have in common can't change any more and is emitted.
Memory holds the undecided positions only, however long the piece is.

The decoder turns tokens back into bytes and feeds them to a state machine
that keeps at most one unfinished character between blocks."""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern of byte-level BPE with contractions, letters, numbers and the rest.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A piece never goes from other characters on to white space, so texts may be cut there.
CHUNKS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: A space before white space or the end; without one, each space begins a piece.
ODD_SPACE = re.compile(r" (?:\s|\Z)")
#: Chunks that are remembered: how many, and up to what length.
REMEMBERED, SHORT = 50_000, 48
FOLLOWERS = 1_000
BLOCK = 65_536
NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable
    ones for themselves, the others by the letters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(other)}


class Remembered(dict):
    """Encodings of short chunks of one piece. When there are too many, those that
    were not asked for since the last time are forgotten."""

    def __init__(self, encode):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, chunk: str) -> bytes:
        found = self.older.get(chunk) or self.encode(chunk)
        if len(chunk) <= SHORT:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[chunk] = found
        return found


class Fits(dict):
    """Whether a token may follow a certain one, by token."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, token: int) -> bool:
        if len(self) >= FOLLOWERS:
            self.clear()
        self[token] = found = self.find(token)
        return found


class ByteBPE:
    """Encoder and decoder of a byte-level BPE file of the tokenizers library."""

    def __init__(self, data: str):
        spec = json.loads(data)
        model, split = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("only plain byte-level BPE files are supported")
        letters = _byte_letters()
        spelled = {token: bytes(letters[c] for c in token) for token in model["vocab"]}
        self.ids = {spelled[token]: number for token, number in model["vocab"].items()}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        if any(token[flag] for token in spec["added_tokens"] for flag in ("lstrip", "rstrip", "single_word")):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.bytes = {number: token for token, number in self.ids.items()}
        self.bytes |= {number: token.encode() for token, number in self.special.items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            one, two = merge.split(" ") if isinstance(merge, str) else merge
            pair = self.ids[spelled[one]], self.ids[spelled[two]]
            made = self.ids[spelled[one] + spelled[two]]
            if made in self.parts:
                raise ValueError("two merges make the same token")
            self.merges[pair], self.parts[made] = rank, (rank, *pair)
        self.lookahead = max(len(self.bytes[token]) for token in self.parts)
        self.starts = {token[:size] for token in self.ids for size in range(len(token) + 1)}
        self.states = {b"": ((), {}, b"")}
        self.edge: tuple[dict, dict] = ({}, {})
        self.follow = {token: Fits(partial(self._fits, token)) for token in self.bytes}
        self.anything: dict[int, bool] = defaultdict(lambda: True)
        self.chunks = Remembered(self._chunk)
        self.spaced = Remembered(lambda word: self._chunk(" " + word))
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def _outer(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """What stood at the left (1) or right (2) end of a token while it was
        put together: (token, rank that made it, rank that used it up)."""
        if (found := self.edge[side - 1].get(token)) is None:
            found, part, used = [], token, NEVER
            while part in self.parts:
                rank = self.parts[part][0]
                found.append((part, rank, used))
                part, used = self.parts[part][side], rank
            found.append((part, -1, used))
            self.edge[side - 1][token] = found
        return found

    def _fits(self, one: int, two: int) -> bool:
        """Whether no merge ever joins parts of two neighbouring tokens."""
        for a, made_a, used_a in self._outer(one, 2):
            for b, made_b, used_b in self._outer(two, 1):
                rank = self.merges.get((a, b), -1)
                # Equal pairs are merged from the left, so the left one of two equal ranks wins.
                if made_a < rank < used_a and made_b < rank <= used_b:
                    return False
        return True

    def _next(self, state: tuple, byte: int) -> tuple:
        """The state after one more byte: the tokens that end here, longest
        first, the known next states, and the longest start of a token."""
        start = state[2] + bytes([byte])
        while start not in self.starts:
            start = start[1:]
        if start not in self.states:
            ends = tuple((self.ids[end], len(end), self.follow[self.ids[end]]) for k in range(len(start)) if (end := start[k:]) in self.ids)
            self.states[start] = (ends, {}, start)
        state[1][byte] = found = self.states[start]
        return found

    def stream(self, data: bytes) -> Iterator[list[int]]:
        """The tokens of one piece, in runs, as soon as they can't change."""
        # For each position since the last run: the last token up to there, its length, and what may follow it.
        last, sizes, after, state = [-1], [0], [self.anything], self.states[b""]
        for start in range(0, len(data), 3 * self.lookahead):
            for byte in data[start : start + 3 * self.lookahead]:
                state = state[1].get(byte) or self._next(state, byte)
                for token, size, follow in state[0]:
                    if after[-size][token]:
                        last.append(token)
                        sizes.append(size)
                        after.append(follow)
                        break
            if start + 3 * self.lookahead < len(data):
                open_ = set(range(len(last) - self.lookahead, len(last)))
                while len(open_) > 1:
                    top = max(open_)
                    open_.remove(top)
                    open_.add(top - sizes[top])
                if stable := open_.pop():
                    yield self._back(last[: stable + 1], sizes)
                    last, sizes, after = last[stable:], sizes[stable:], after[stable:]
        yield self._back(last, sizes)

    def _back(self, last: list[int], sizes: list[int]) -> list[int]:
        found, at = [], len(last) - 1
        while at > 0:
            found.append(last[at])
            at -= sizes[at]
        found.reverse()
        return found

    def _piece(self, piece: str) -> bytes:
        return b"".join(array("i", run).tobytes() for run in self.stream(piece.encode()))

    def _chunk(self, chunk: str) -> bytes:
        if chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha()):
            return self._piece(chunk)
        if chunk[-1] in ".,;:!?" and chunk[1:-1].isalpha() and chunk[0] == " ":
            return self.spaced[chunk[1:-1]] + self.chunks[chunk[-1]]
        pieces = PIECES.findall(chunk)
        if len(pieces) == 1:
            return self._piece(chunk)
        return b"".join([self.spaced[piece[1:]] if piece[0] == " " != piece else self.chunks[piece] for piece in pieces])

    def _encode(self, text: str) -> bytes:
        if ODD_SPACE.search(text):
            return b"".join(map(self.chunks.__getitem__, CHUNKS.findall(text)))
        first, *rest = text.split(" ")
        return (self.chunks[first] if first else b"") + b"".join(map(self.spaced.__getitem__, rest))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the texts of added tokens give their ids."""
        if self.cut and any(token in text for token in self.special):
            found = b"".join(
                np.int32(self.special[part]).tobytes() if part in self.special else self._encode(part)
                for part in self.cut.split(text)
            )
        else:
            found = self._encode(text)
        return np.frombuffer(found, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that make no character become U+FFFD."""
        state, text = codecs.getincrementaldecoder("utf-8")("replace"), []
        for start in range(0, len(ids), BLOCK):
            text.append(state.decode(b"".join(map(self.bytes.__getitem__, ids[start : start + BLOCK].tolist()))))
        return "".join(text) + state.decode(b"", True)


@lru_cache(2)
def load(path: str) -> ByteBPE:
    """The tokenizer of a file that each executor can open."""
    with open(path, encoding="utf-8") as file:
        return ByteBPE(file.read())


def _lists(found: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))


def token_ids(text: Column | str, tokenizer: str) -> Column:
    """The token ids of a text column as array<int>; a null text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = load(tokenizer)
        return _lists([bpe.encode(text.as_py() or "") for text in texts])

    return encode(text)


def token_text(ids: Column | str, tokenizer: str) -> Column:
    """The text of a column of token ids; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        bpe = load(tokenizer)
        return pa.array((bpe.decode(x.values.to_numpy()) if x.is_valid else "" for x in lists), pa.string())

    return decode(ids)


def round_trip(text: Column | str, tokenizer: str) -> Column:
    """A struct of the token ids of a text column (``ids``) and of their text (``decoded``)."""

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        bpe = load(tokenizer)
        found = [bpe.encode(text.as_py() or "") for text in texts]
        return pa.StructArray.from_arrays([_lists(found), pa.array(map(bpe.decode, found), pa.string())], ["ids", "decoded"])

    return both(text)


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Rows (doc_id, ids, n_tokens), one for each document, in no order."""
    return documents.select("doc_id", token_ids("text", tokenizer).alias("ids")).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )
