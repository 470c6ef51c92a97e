"""Byte-level BPE from a rank table, and its inverse.

A text is cut into pieces by the vocabulary's split pattern. Within a piece
the pair of neighbouring parts with the lowest rank is merged, the leftmost
first, until no pair has a rank. A segment tree over the piece's byte
positions holds the ranks, so finding the next pair takes one look and each
merge a few updates of logarithmic cost, also in a piece of a million bytes.
Words are short and many: their trees are rows of an array, and each step
merges one pair in all of them.
"""

from __future__ import annotations

import base64
import hashlib
import os
from itertools import chain
from operator import itemgetter

import numpy as np
import regex
from pyspark.sql import DataFrame

from riskloom.llm.texts import map_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_PIECES = 400_000
#: Bytes of the longest piece that is merged together with others.
SHORT = 64
BATCH_TEXTS = 250
_NO_PAIR = 1 << 62
_POSITION_BITS = 36


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content: a line for each token, its bytes in base64 and its rank."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as file:
        return file.read()


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The token ids of one piece."""
    if piece in ranks:
        return (ranks[piece],)
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    tree = [_NO_PAIR] * (2 * leaves)

    def entry(start: int, end: int) -> int:
        rank = ranks.get(piece[start:end])
        return _NO_PAIR if rank is None else rank << _POSITION_BITS | start

    def update(position: int, value: int) -> None:
        at = leaves + position
        tree[at] = value
        while at > 1:
            value = min(value, tree[at ^ 1])
            at >>= 1
            if tree[at] == value:
                return
            tree[at] = value

    for i in range(n - 1):
        tree[leaves + i] = entry(i, i + 2)
    for at in range(leaves - 1, 0, -1):
        tree[at] = min(tree[2 * at], tree[2 * at + 1])
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while tree[1] != _NO_PAIR:
        left = tree[1] & ((1 << _POSITION_BITS) - 1)
        right = after[left]
        end = after[left] = after[right]
        update(right, _NO_PAIR)
        if end < n:
            before[end] = left
            update(left, entry(left, after[end]))
        else:
            update(left, _NO_PAIR)
        if before[left] >= 0:
            update(before[left], entry(before[left], end))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return tuple(ids)


def items(table, keys: list) -> tuple:
    """The items of a list or dict at these keys, fetched in one call."""
    return itemgetter(*keys)(table) if len(keys) > 1 else tuple(table[k] for k in keys)


class ShortPieces:
    """Merges many short pieces at once, their parts named by token id."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()] + [0], np.int64)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # The entries of all pairs of bytes at place 0, which is where most look-ups are saved.
        self.first = self.entries(np.repeat(self.bytes, 256), np.tile(self.bytes, 256), np.int64(0)).reshape(256, 256)

    def entries(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """What the trees hold for these pairs: the rank, then the place."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        known = self.pairs[np.minimum(at, len(self.pairs) - 1)] == pair
        return np.where(known, self.merged[at] * SHORT + place, _NO_PAIR)

    def merge(self, pieces: list[bytes], leaves: int) -> list[tuple[int, ...]]:
        """The token ids of pieces of up to ``leaves`` bytes."""
        sizes = np.array([len(p) for p in pieces])
        text = np.frombuffer(b"".join(p.ljust(leaves + 1, b"\0") for p in pieces), np.uint8).reshape(-1, leaves + 1)
        ids, places = self.bytes[text], np.arange(leaves + 1)
        live = places < sizes[:, None]
        after, before = np.tile(places + 1, (len(pieces), 1)), np.tile(places - 1, (len(pieces), 1))
        tree = np.full((len(pieces), 2 * leaves), _NO_PAIR)
        tree[:, leaves:] = np.where(live[:, 1:], self.first[text[:, :-1], text[:, 1:]] + places[:-1], _NO_PAIR)
        for at in range(leaves - 1, 0, -1):
            tree[:, at] = np.minimum(tree[:, 2 * at], tree[:, 2 * at + 1])
        row = np.arange(len(pieces))
        while True:
            row = row[tree[row, 1] < _NO_PAIR]
            if not len(row):
                break
            token, left = np.divmod(tree[row, 1], SHORT)
            right = after[row, left]
            end, start = after[row, right], before[row, left]
            ids[row, left], after[row, left], live[row, right] = token, end, False
            more = end < sizes[row]
            before[row[more], end[more]] = left[more]
            next_entry = np.where(more, self.entries(token, ids[row, np.minimum(end, leaves)], left), _NO_PAIR)
            tree[row, leaves + right], tree[row, leaves + left] = _NO_PAIR, next_entry
            first = start >= 0
            tree[row[first], leaves + start[first]] = self.entries(ids[row[first], start[first]], token[first], start[first])
            for place in (right, left, np.maximum(start, 0)):
                node = leaves + place
                while node[0] > 1:
                    node = node >> 1
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        found, ends = ids[live].tolist(), np.cumsum(live.sum(axis=1)).tolist()
        return [tuple(found[a:b]) for a, b in zip([0, *ends], ends)]


class Codec:
    """Encodes and decodes whole texts by one rank table."""

    _loaded: dict[str, "Codec"] = {}

    def __init__(self, content: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.split = regex.compile(pattern).findall
        self.short = ShortPieces(self.ranks)
        self.known: dict[str, tuple[int, ...]] = {}

    @classmethod
    def shared(cls, content: bytes) -> "Codec":
        """One codec for all tasks of a worker process."""
        key = hashlib.sha256(content).hexdigest()
        if key not in cls._loaded:
            cls._loaded.clear()
            cls._loaded[key] = cls(content)
        return cls._loaded[key]

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """The token ids of each text. Pieces that occur again are looked up while they are remembered."""
        split = [self.split(text) for text in texts]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        long = []
        for piece in set().union(*split).difference(self.known):
            content = piece.encode()
            if content in self.ranks:
                self.known[piece] = (self.ranks[content],)
            elif len(content) <= SHORT:
                by_size.setdefault(1 << (len(content) - 1).bit_length(), []).append((piece, content))
            else:
                self.known[piece] = merge_piece(content, self.ranks)
                long.append(piece)
        for leaves, pieces in by_size.items():
            self.known.update(zip((p for p, _ in pieces), self.short.merge([c for _, c in pieces], leaves)))
        ids = [list(chain.from_iterable(items(self.known, pieces))) for pieces in split]
        for piece in long:
            del self.known[piece]
        return ids

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(items(self.tokens, ids))


def encode_documents(docs: DataFrame, ranks: bytes, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``ids`` (array<int>): every whole text as token ids.

    NULL and empty texts have no ids; repeated rows stay repeated. Special
    tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        codec = Codec.shared(shared.value)
        return lambda texts: [(ids,) for ids in codec.encode_all(texts)]

    return map_texts(docs, start, {"ids": "array<int>"}, keep, slice_rows=BATCH_TEXTS)


def round_trip_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of each text's ids and of the bytes they decode to.

    Rows are treated as in :func:`encode_documents`. The digests are lower-case
    hex: of the decimal ids joined by commas, and of the decoded bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        codec = Codec.shared(shared.value)
        decimal = [b"%d" % rank for rank in range(len(codec.tokens))]

        def run(texts: list[str]) -> list[tuple]:
            rows = []
            for ids in codec.encode_all(texts):
                rows.append((len(ids), hashlib.sha256(b",".join(items(decimal, ids))).hexdigest(),
                             hashlib.sha256(codec.decode(ids)).hexdigest()))
            return rows

        return run

    return map_texts(docs, start, {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"},
                     slice_rows=BATCH_TEXTS)
