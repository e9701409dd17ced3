"""Byte-level byte-pair encoding with the tokenizers library, and decoding.

The library works on characters, so each of the 256 bytes has a character that stands for it. No
token reaches from a word into the white space or the marks behind it, so texts are cut there and
each distinct word goes through the library once while it is remembered. Tokens may begin or end
inside a character of the text; decoding joins the bytes of all tokens before it reads characters.
"""

from __future__ import annotations

import os
from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from obslake.llm.tables import sliced, utf8

# What is encoded apart: English contractions, then runs of letters, digits, other marks and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 2_000_000
# Words that a Python worker remembers at most; then it begins anew.
KEPT_WORDS = 600_000
_LETTER, _DIGIT = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_DIGIT[48:58] = True
# First two UTF-8 bytes of the three-byte characters among which there is white space.
_WIDE_SPACES = [0xE19A, 0xE280, 0xE281, 0xE380]


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else the next free one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def byte_tokenizer(ranks: bytes, split: str = SPLIT) -> str:
    """The tokenizers library's form of a rank file: lines of a token in base64 and its rank, which is its id.

    Neighbours are joined whenever the result has a rank, the lowest rank first. So every way to cut
    a token into two others is a merge.
    """
    table = byte_characters()
    rank_of = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    written = {token: "".join(table[b] for b in token) for token in rank_of}
    merges = [
        (written[token[:i]], written[token[i:]])
        for token in sorted(rank_of, key=rank_of.get)
        for i in range(1, len(token))
        if token[:i] in rank_of and token[i:] in rank_of
    ]
    tokenizer = Tokenizer(models.BPE({written[t]: r for t, r in rank_of.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(split), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer.to_str()


def _word_begins(data: np.ndarray) -> np.ndarray:
    """For every byte, whether no token can reach over the place before it.

    That holds for ASCII white space behind anything else, and for other ASCII characters behind an
    ASCII letter or digit that are not of its kind.
    """
    begins = np.zeros(len(data), bool)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    last, before, third = data[at - 1], data[at - 2].astype(int), data[at - 3].astype(int)
    wide = np.isin(third << 8 | before, _WIDE_SPACES) | ((before == 0xC2) & np.isin(last, [0x85, 0xA0]))
    begins[at[~wide]] = True
    last, now = data[:-1], data[1:]
    begins[1:] |= (now < 128) & ((_LETTER[last] & ~_LETTER[now]) | (_DIGIT[last] & ~_DIGIT[now]))
    return begins


def _parts(text: bytes, limit: int) -> Iterator[bytes]:
    """A text in parts of about ``limit`` bytes that begin where a word does; a longer word stays whole."""
    at, size = 0, limit
    while len(text) - at > size:
        cuts = np.flatnonzero(_word_begins(np.frombuffer(text, np.uint8, size, at))[3:])
        if len(cuts):
            cut = at + 3 + int(cuts[-1])
            yield text[at:cut]
            at, size = cut, limit
        else:
            size *= 2
    yield text[at:]


class ByteEncoder:
    """A byte-level tokenizer with the words that it has seen."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        surface = {i: bytes(byte_of[c] for c in token) for token, i in self.tokenizer.get_vocab().items()}
        surface = [surface.get(i, b"") for i in range(max(surface, default=-1) + 1)]
        self._surface = np.frombuffer(b"".join(surface), np.uint8)
        self._surface_ends = np.concatenate(([0], np.cumsum([len(s) for s in surface], dtype=np.int64)))
        self._forget()

    def _forget(self):
        self._known: dict[bytes, int] = {}
        self._flat, self._ends = array("i"), array("q", [0])

    def _learn(self, words: list[bytes]) -> None:
        new = [w for w in words if w not in self._known]
        for word, found in zip(new, self.tokenizer.encode_batch([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)):
            self._known[word] = len(self._ends) - 1
            self._flat.extend(found.ids)
            self._ends.append(len(self._flat))

    def _encode_block(self, parts: list[bytes]):
        data = np.frombuffer(b"".join(parts), np.uint8)
        at = np.cumsum([0, *map(len, parts)])
        begins = np.append(_word_begins(data), True)
        begins[at] = True
        starts = np.flatnonzero(begins)
        words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        if len(self._known) > KEPT_WORDS:
            self._forget()
        distinct = words.dictionary.to_pylist()
        self._learn(distinct)
        word = np.array([self._known[w] for w in distinct], np.int64)[words.indices.to_numpy()]
        flat, bounds = np.frombuffer(self._flat, np.int32), np.frombuffer(self._ends, np.int64)
        sizes = bounds[word + 1] - bounds[word]
        before = np.concatenate(([0], np.cumsum(sizes)))
        ids = flat[np.repeat(bounds[word] - before[:-1], sizes) + np.arange(before[-1])]
        # Together the tokens are the block's bytes, so their lengths tell where each begins and ends.
        edges = np.concatenate(([0], np.cumsum(self._surface_ends[ids + 1] - self._surface_ends[ids])))
        characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        ends = before[np.searchsorted(starts, at)]
        moved = np.repeat(characters[at[:-1]], np.diff(ends))
        return ids, characters[edges[:-1] + 1] - 1 - moved, characters[edges[1:]] - moved, np.diff(ends), np.diff(characters[at])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, the first character of each token and the one behind its last, and the texts' bounds."""
        found, parts, of, size = [], [], [], 0
        for i, text in enumerate(texts):
            for part in _parts(text, BLOCK_BYTES):
                if size + len(part) > BLOCK_BYTES and parts:
                    found.append(self._encode_block(parts))
                    parts, size = [], 0
                parts.append(part)
                of.append(i)
                size += len(part)
        if parts:
            found.append(self._encode_block(parts))
        if not found:
            return (np.zeros(0, np.int32),) * 3 + (np.zeros(1, np.int64),)
        ids, first, stop, counts, lengths = (np.concatenate(x) for x in zip(*found))
        # A part's characters are counted from its own beginning; those of its text before it come first.
        of = np.array(of)
        passed = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        moved = np.repeat(passed - passed[np.searchsorted(of, of)], counts)
        bounds = np.concatenate(([0], np.cumsum(np.bincount(of, counts, len(texts)).astype(np.int64))))
        return ids, first + moved, stop + moved, bounds

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The bytes of each stretch of ids between two ``bounds``; unknown ids give none."""
        ids = np.where((ids >= 0) & (ids < len(self._surface_ends) - 1), ids, len(self._surface_ends) - 1)
        ends = np.append(self._surface_ends, self._surface_ends[-1])
        sizes = ends[ids + 1] - ends[ids]
        before = np.concatenate(([0], np.cumsum(sizes)))
        out = self._surface[np.repeat(ends[ids] - before[:-1], sizes) + np.arange(before[-1])].tobytes()
        return [out[a:b] for a, b in zip(before[bounds[:-1]], before[bounds[1:]])]


@cache
def _loaded(tokenizer: str) -> ByteEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    return ByteEncoder(tokenizer)


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def _encode(batches, tokenizer):
    encoder = _loaded(tokenizer.value)
    for whole in batches:
        for batch in sliced([whole], "text", BLOCK_BYTES):
            ids, first, stop, bounds = encoder.encode(utf8(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _lists(bounds, ids), _lists(bounds, first), _lists(bounds, stop)], ["doc_id", "ids", "starts", "ends"]
            )


def _decode(batches, tokenizer):
    encoder = _loaded(tokenizer.value)
    for batch in batches:
        ids = batch.column("ids").fill_null([])
        bounds = np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy()))).astype(np.int64)
        texts = encoder.decode(ids.flatten().fill_null(-1).to_numpy(), bounds)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "bytes"])


def _digest(batches, tokenizer):
    """Encode, decode again and keep digests, in one Python worker."""
    for batch in _encode(batches, tokenizer):
        ids, starts, ends = (batch.column(c) for c in ("ids", "starts", "ends"))
        bounds, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
        inside = np.zeros(len(flat) + 1, np.int64)
        inside[2:] = np.cumsum(starts.values.to_numpy()[1:] < ends.values.to_numpy()[:-1])[: len(flat)] if len(flat) else 0
        decoded = next(_decode([batch], tokenizer)).column("bytes").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.diff(bounds).astype(np.int64)),
                pa.array([sha256(flat[a:b].tobytes()).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])]),
                pa.array([sha256(text).hexdigest() for text in decoded]),
                pa.array([int(inside[b] - inside[min(a + 1, b)]) for a, b in zip(bounds[:-1], bounds[1:])]),
            ],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "n_split"],
        )


def encode_bytes(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, starts, ends) of every row of ``docs`` (doc_id, text; other columns are ignored).

    ``tokenizer`` comes from ``byte_tokenizer``. ``starts`` has the code point offset of the character
    in which a token begins, ``ends`` that behind the character in which it ends; tokens that share a
    character overlap. A null or empty text has no tokens. Repeated rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return docs.select("doc_id", "text").mapInArrow(partial(_encode, tokenizer=shared), "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode_bytes(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, bytes) from (doc_id, ids). Null lists, and null or unknown ids, give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decode, tokenizer=shared), "doc_id long, bytes binary")


def digest_bytes(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of every text's ids and of what they decode to, by which runs and versions can be compared.

    (doc_id, n_tokens, ids_sha256, decoded_sha256, n_split). Ids are hashed as little-endian unsigned
    32-bit integers; ``n_split`` counts the tokens that begin inside a character. Rows as in ``encode_bytes``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_digest, tokenizer=shared), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, n_split long"
    )
