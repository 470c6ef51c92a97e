"""Token counts of whole texts, encoded in overlapping chunks.

A chunk's encoding differs from the whole text's only near its ends. Two
neighbouring chunks are spliced where both have a token boundary that every
encoding of the text must have; if their overlap has none, it is widened. Most
texts fit one chunk.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.bpe import SPLIT_PATTERN
from riskloom.llm.texts import map_texts

TOKENIZER_FILE = "byte_bpe_50k.json"
#: No piece of a byte-level vocabulary has white space after another character, or both a letter and a digit,
#: and none of its special tokens does. What precedes such a place and what follows are encoded independently.
STABLE = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")


def read_tokenizer(path: str | None = None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary file stands for.

    Visible characters of Latin-1 stand for themselves; the other bytes, in
    order, are written with the characters from U+0100 on.
    """
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b and b != 0xAD]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Counter:
    """Counts tokens by the vocabulary of a byte-level BPE file in JSON, whose ids are in the order of its merges."""

    def __init__(self, content: str):
        file, known = json.loads(content), byte_of()
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        ranks = {bytes(map(known.__getitem__, token)): i for token, i in file["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("counter", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.sizes = np.zeros(self.encoding.max_token_value + 1, np.int64)
        for token, i in (ranks | {t.encode(): i for t, i in special.items()}).items():
            self.sizes[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def count(self, text: str, chunk: int = 16_384, overlap: int = 256) -> int:
        """Tokens of one text, holding the encoding of no more than two chunks at a time."""
        left, start, end = self.encode(text[:chunk]), 0, min(chunk, len(text))
        total, place = 0, 0
        while end < len(text):
            shared, common = overlap, None
            while common is None:
                begin, until = max(place, end - shared), min(len(text), end + chunk)
                right = self.encode(text[begin:until])
                if begin == place:
                    common = place  # the right chunk has all that the left one had to add
                else:
                    common = self.common_boundary(text, left, start, end, right, begin)
                shared *= 2
            if common > place:
                total += self.tokens_before(left, text[start:common]) - self.tokens_before(left, text[start:place])
            left, start, end, place = right, begin, until, common
        return total + len(left) - self.tokens_before(left, text[start:place])

    def tokens_before(self, ids: np.ndarray, text: str) -> int:
        """How many of a chunk's tokens its first characters, which end with a token, make up."""
        return int(np.searchsorted(np.cumsum(self.sizes[ids]), len(text.encode()), side="right")) if text else 0

    def common_boundary(self, text: str, left: np.ndarray, start: int, end: int, right: np.ndarray, begin: int) -> int | None:
        """The first place that every encoding splits at, in the overlap of two chunks, at which both of these do."""
        before, skipped = set(np.cumsum(self.sizes[left]).tolist()), len(text[start:begin].encode())
        after = set(np.cumsum(self.sizes[right]).tolist())
        for match in STABLE.finditer(text, begin + 1, end):
            offset = len(text[begin:match.start()].encode())
            if offset in after and skipped + offset in before:
                return match.start()
        return None


@lru_cache(1)
def shared_counter(content: str) -> Counter:
    """One counter for all tasks of a worker process."""
    return Counter(content)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, chunk: int = 16_384) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit): the size of every whole text in UTF-8 bytes and tokens.

    ``tokenizer`` is the content of a byte-level tokenizer file. NULL is the
    empty text, of no tokens; repeated rows stay repeated. No special tokens
    are added; one within a text counts as one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def start():
        counter = shared_counter(shared.value)
        return lambda texts: [(len(t.encode()), counter.count(t, chunk)) for t in texts]

    counted = map_texts(docs, start, {"n_bytes": "bigint", "n_tokens": "bigint"})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
