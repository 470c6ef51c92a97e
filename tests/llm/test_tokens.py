"""Token operators against the libraries that define their vocabularies."""

import hashlib
import os
import random
from collections import Counter

import tiktoken
from tokenizers import Tokenizer

from riskloom.llm import bpe, token_counts


def _library():
    codec = bpe.Codec(bpe.read_ranks())
    return codec, tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def _noise(rng, size):
    return "".join(rng.choice("aaabcde  \n\t'sre0123.,!éßж中😀\x1c ́") for _ in range(size))


def test_merges_equal_the_library():
    codec, library = _library()
    rng = random.Random(3)
    for size in [*range(1, 60), 700, 5000]:
        text = _noise(rng, size)
        ids = codec.encode(text)
        assert ids == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
    long_piece = "".join(rng.choice("abcdefgh") for _ in range(20_000))
    assert codec.encode(long_piece) == library.encode_ordinary(long_piece)


def test_round_trip_of_documents(documents, odd_docs, no_docs):
    _, library = _library()
    for docs in (documents, odd_docs, no_docs):
        want = Counter()
        for row in docs.collect():
            ids = library.encode_ordinary(row.text or "")
            want[row.doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                 hashlib.sha256((row.text or "").encode()).hexdigest()] += 1
        assert Counter(map(tuple, bpe.round_trip_digests(docs, bpe.read_ranks()).collect())) == want


def test_token_ids_decode_to_the_text(odd_docs):
    codec, _ = _library()
    rows = bpe.encode_documents(odd_docs, bpe.read_ranks(), ("doc_id", "lang")).collect()
    assert Counter((r.doc_id, codec.decode(r.ids).decode()) for r in rows) == Counter(
        (r.doc_id, r.text or "") for r in odd_docs.collect())


def test_spliced_chunks_count_like_the_whole():
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    library, counter = Tokenizer.from_str(token_counts.read_tokenizer()), token_counts.Counter(token_counts.read_tokenizer())
    rng = random.Random(4)
    texts = [_noise(rng, 3000), "x" * 900, "the cat <|endoftext|> sat" * 60, " " * 700 + "end", "ab12" * 300,
             "word <|endoftext|>" * 20, "中文" * 400, "é\n\n  é" * 200, "z" * 500 + " tail " * 50]
    for text in texts:
        whole = len(library.encode(text, add_special_tokens=False))
        for chunk, overlap in ((40, 5), (64, 16), (500, 20)):
            assert counter.count(text, chunk, overlap) == whole, (text[:30], chunk)


def test_odd_characters_count_like_the_tokenizer_file_says():
    library, counter = Tokenizer.from_str(token_counts.read_tokenizer()), token_counts.Counter(token_counts.read_tokenizer())
    rng = random.Random(6)
    texts = ["".join(rng.choice("ab1!'s <|>\n\t\r \xa0\x1c\x85\u2003é²½ٻ\u0301😀") for _ in range(60)) for _ in range(3000)]
    texts += ["a <|endoftext|> b", "a<|endoftext|>  b", " ", "", "  \xa0  ", "<|endoftext|>" * 5]
    for chunk in (16_384, 30):
        assert [counter.count(t, chunk, 4) for t in texts] == [len(library.encode(t, add_special_tokens=False)) for t in texts]


def test_token_counts_of_documents(documents, odd_docs, no_docs):
    library = Tokenizer.from_str(token_counts.read_tokenizer())
    for docs in (documents, odd_docs, no_docs):
        want = Counter()
        for row in docs.collect():
            n = len(library.encode(row.text or "", add_special_tokens=False))
            want[row.doc_id, len((row.text or "").encode()), n, n > 512] += 1
        assert Counter(map(tuple, token_counts.token_counts(docs, token_counts.read_tokenizer(), chunk=1000).collect())) == want
