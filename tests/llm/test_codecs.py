"""Byte-level tokens against the tiktoken library, vector codes against plain integers."""

from __future__ import annotations

import base64
import math
import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from obslake.llm import byte_pairs
from obslake.llm.byte_pairs import SPLIT, ByteEncoder, byte_tokenizer, decode_bytes, digest_bytes, encode_bytes
from obslake.llm.vector_codes import encode_vectors


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


@pytest.fixture(scope="module")
def tokenizer(ranks) -> str:
    return byte_tokenizer(ranks)


@pytest.fixture(scope="module")
def expected(ranks):
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})


def test_words_are_cut_where_no_token_reaches(tokenizer, expected, monkeypatch):
    monkeypatch.setattr(byte_pairs, "BLOCK_BYTES", 60)
    monkeypatch.setattr(byte_pairs, "KEPT_WORDS", 300)
    encoder, rng = ByteEncoder(tokenizer), random.Random(4)
    pieces = ["a", "the", "X", " ", "  ", "\n", "\t", " ", "　", " ", "“", "é", "é", "日本", "'s", "'", "'LL", "12", "٣", ".", "--", "\x1c", "\x85", "👍🏽"]
    for _ in range(400):
        texts = ["".join(rng.choices(pieces, k=rng.randrange(50))) for _ in range(4)]
        ids, starts, ends, bounds = encoder.encode([t.encode() for t in texts])
        assert encoder.decode(ids, bounds) == [t.encode() for t in texts]
        for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
            assert ids[a:b].tolist() == expected.encode_ordinary(text)
            assert list(zip(starts[a:b].tolist(), ends[a:b].tolist())) == encoder.tokenizer.encode(text).offsets


def test_encoding_and_decoding_of_a_table(spark, tokenizer, expected):
    # Made-up texts, among them one without any white space and one with a special token's name.
    texts = [None, "", "Hello  world, it's 2024!", "x" * 30_000, "<|endoftext|>", "naïve 👍 " * 40_000, "Hello  world, it's 2024!"]
    docs = spark.createDataFrame([(i % 6 if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    encoded = encode_bytes(docs, tokenizer)
    assert sorted(str((r.doc_id, r.ids)) for r in encoded.collect()) == sorted(str((i % 6 if i else None, expected.encode_ordinary(t or ""))) for i, t in enumerate(texts))
    assert sorted(bytes(r.bytes) for r in decode_bytes(encoded, tokenizer).collect()) == sorted((t or "").encode() for t in texts)
    digests = {r.doc_id: r for r in digest_bytes(docs, tokenizer).collect()}
    ids = expected.encode_ordinary(texts[5])
    assert (digests[5].n_tokens, digests[5].ids_sha256) == (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest())
    assert digests[5].decoded_sha256 == sha256(texts[5].encode()).hexdigest()
    assert digests[5].n_split == sum(expected.decode_single_token_bytes(i)[0] & 0xC0 == 0x80 for i in ids)
    assert encode_bytes(docs.limit(0), tokenizer).count() == 0
    odd = spark.createDataFrame([(1, None), (2, [0, None, 10**6, -1])], "doc_id long, ids array<int>")
    assert {r.doc_id: bytes(r.bytes) for r in decode_bytes(odd, tokenizer).collect()} == {1: b"", 2: b"!"}


def plain_codes(rows: list, parts: int, entries: int, rounds: int) -> dict:
    """The same codes by plain loops over Python integers."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    depth = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * depth : (p + 1) * depth]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min(range(len(books[p])), key=lambda e: (distance(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        taken = {}
        for _, v, _ in kept:
            for p in range(parts):
                taken.setdefault((p, nearest(v, p)), []).append(cut(v, p))
        for (p, e), found in taken.items():
            books[p][e] = [sum(x) // len(found) for x in zip(*found)]
    codes = {i: [nearest(v, p) for p in range(parts)] for i, v, _ in kept}
    errors = {i: sum(distance(cut(v, p), books[p][codes[i][p]]) for p in range(parts)) for i, v, _ in kept}
    label_of = {i: label for i, _, label in kept}
    digest = sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ("".join(f"{c:02x}" for c in codes[i]), errors[i], sum(e for j, e in errors.items() if label_of[j] == label_of[i]), digest) for i in codes}


def test_codes_equal_plain_ones(spark):
    rng = np.random.default_rng(2)
    rows = [(int(i), [float(x) for x in np.round(rng.normal(size=12), 2)], int(i) % 3 or None) for i in range(150)]
    rows += [(500, rows[0][1], 1), (501, None, 1), (502, [float("nan")] * 12, 1), (503, [None] * 12, 1), (504, [float("inf")] * 12, 1), (505, [0.0] * 12, 9), (506, [-900.0, 900.0] * 6, 9)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, code int").repartition(4)
    found = {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in encode_vectors(vectors, parts=4, entries=10, rounds=2).collect()}
    assert found == plain_codes(rows, 4, 10, 2)


def test_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert encode_vectors(spark.createDataFrame([], schema)).count() == 0
    # Of different lengths, one longer than a float can count in 64 bits, and repeated rows.
    rows = [(1, [0.5], 1), (1, [0.5], 1), (None, [0.5, 1e30, -1e30], None), (3, [], None)]
    found = encode_vectors(spark.createDataFrame(rows, schema), parts=2).collect()
    assert len(found) == 4 and {r.error for r in found} == {0}
