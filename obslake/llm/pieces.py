"""SentencePiece encoding and decoding, with very long texts split over tasks.

A byte-pair encoding is the one cut of a text into pieces in which every two neighbours would
also stay apart if encoded alone. So encoding is a best-path search: a step from one piece to
the next scores 0 if the two may stand side by side, else minus infinity. Short texts are
searched word by word. A long text is cut into chunks anywhere. Each chunk gives a matrix with
the best score from every piece that may cross its left edge to every piece that may cross its
right edge; max-plus products of the matrices give the pieces on the best path at all edges;
each chunk is then encoded on its own between them.
"""

from __future__ import annotations

import re
from array import array
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from obslake.llm.shingles import span_hashes
from obslake.llm.tables import sliced

SPACE = "▁"
CHUNK_CHARS = 50_000
# What a Python worker remembers at most: words, and pairs of pieces. Both begin anew when full.
KEPT_WORDS = 600_000
KEPT_PAIRS = 200_000
_CHARACTER = 1 << 20
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6
_NO_PIECE = float("-inf")
_ONE = (1,)


class PieceModel:
    """The pieces of a SentencePiece model of the byte-pair kind, with its rules."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only byte-pair models that leave the text as it is are supported")
        kinds = {p.type for p in proto.pieces}
        if len(proto.pieces) >= _CHARACTER or _BYTE not in kinds or not kinds <= {_NORMAL, _UNKNOWN, 3, _BYTE}:
            raise ValueError("only models with byte fallback and without user-defined pieces are supported")
        self.dummy_prefix = SPACE if rules.add_dummy_prefix else ""
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == _NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        first_byte = next(i for i, p in enumerate(proto.pieces) if p.type == _BYTE)
        self.first_byte = first_byte
        surface = [bytes([i - first_byte]) if p.type == _BYTE else p.piece.replace(SPACE, " ").encode() if p.type == _NORMAL else b"" for i, p in enumerate(proto.pieces)]
        self._surface = np.frombuffer(b"".join(surface), np.uint8)
        self._surface_ends = np.concatenate(([0], np.cumsum([len(x) for x in surface])))
        self.longest = max(map(len, self.scores))
        # Where no piece can cross, words are encoded one by one.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.scores)
        self.by_word = not crossing and not any("\n" in p and len(p) > 1 for p in self.scores)
        self.word = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+" if self.by_word else "(?s).+")
        # The lengths, longest first, of the pieces that begin with the same two characters.
        lengths: dict[str, set[int]] = {}
        for piece in self.scores:
            lengths.setdefault(piece[:2], {1}).add(len(piece))
        self._sizes = {start: tuple(sorted(found, reverse=True)) for start, found in lengths.items()}
        self._together: dict[int, bool] = {}
        self._forget()

    def _forget(self):
        # Known words by hash: sorted arrays, and those that are not filed there yet.
        self._hashes, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._recent: dict[int, int] = {}
        self._flat, self._ends = array("i"), array("q", [0])

    def merged(self, text: str) -> list[str]:
        """Byte-pair encoding as defined: join the best-scored neighbours, the leftmost first, to the end."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, _NO_PIECE) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > _NO_PIECE:
            at = scores.index(best)
            parts[at : at + 2] = [joined := parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + joined, _NO_PIECE)
            if at < len(scores):
                scores[at] = score(joined + parts[at + 1], _NO_PIECE)
        return parts

    def may_follow(self, piece: str, after: str) -> bool:
        """Whether ``piece`` can stand right behind ``after`` (empty: at the beginning)."""
        return self.merged(after + piece) == ([after, piece] if after else [piece])

    def split(self, text: str) -> list[int]:
        """The pieces of a text: the longest that may follow each time, with steps back from dead ends.

        A piece is its id; a character that is no piece is its code point behind all ids.
        """
        found, starts, dead, at, before, shorter_than = [], [], set(), 0, 0, self.longest + 1
        known, sizes, ids, end = self._together.get, self._sizes.get, self.ids.get, len(text)
        while at < end:
            for size in sizes(text[at : at + 2], _ONE):
                if size >= shorter_than or at + size > end or at + size in dead:
                    continue
                number = ids(text[at : at + size])
                if number is None:
                    if size > 1:
                        continue
                    number = _CHARACTER + ord(text[at])
                if (fits := known(before << 22 | number)) is None:
                    if len(self._together) > KEPT_PAIRS:
                        self._together.clear()
                    fits = self._together[before << 22 | number] = self.may_follow(text[at : at + size], text[starts[-1] : at] if starts else "")
                if fits:
                    found.append(number)
                    starts.append(at)
                    at, before, shorter_than = at + size, number, self.longest + 1
                    break
            else:
                # A position has one possible last piece, so one that led nowhere never will.
                dead.add(at)
                found.pop()
                shorter_than, at = at - starts[-1], starts.pop()
                before = found[-1] if found else 0
        return found

    def _encode_word(self, word: str):
        """Append a word's ids to those known."""
        for number in self.split(word):
            if number < _CHARACTER:
                self._flat.append(number)
            else:
                self._flat.extend(self.first_byte + b for b in chr(number - _CHARACTER).encode("utf-8", "replace"))
        self._ends.append(len(self._flat))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all (escaped) texts one after another, and where each text's begin and end.

        Words are told apart by 64-bit hashes, and each is searched once while it is remembered.
        """
        if len(self._ends) > KEPT_WORDS:
            self._forget()
        raw = [t.replace(SPACE, " ").encode("utf-8", "replace") for t in texts]
        at = np.concatenate(([0], np.cumsum([len(t) for t in raw]))).astype(np.int64)
        joined = b"".join(raw)
        data = np.frombuffer(joined, np.uint8)
        begins = np.zeros(len(data) + 1, bool)
        if self.by_word:
            space, line = data == 32, data == 10
            begins[1:-1] = (space[1:] & ~space[:-1]) | (line[1:] != line[:-1])
        begins[at] = True
        starts = np.flatnonzero(begins)
        starts, ends = starts[:-1], starts[1:]
        hashes, first, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        numbers, missing = np.zeros(len(hashes), np.int64), np.ones(len(hashes), bool)
        if len(self._hashes):
            at_hash = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
            numbers, missing = self._numbers[at_hash], self._hashes[at_hash] != hashes
        for i in np.flatnonzero(missing).tolist():
            key, a, b = int(hashes[i]), starts[first[i]], ends[first[i]]
            if (number := self._recent.get(key)) is None:
                number = self._recent[key] = len(self._ends) - 1
                self._encode_word(joined[a:b].decode().replace(" ", SPACE))
            numbers[i] = number
        if len(self._recent) > 50_000:
            keys = np.concatenate((self._hashes, np.fromiter(self._recent, np.uint64, len(self._recent))))
            values = np.concatenate((self._numbers, np.fromiter(self._recent.values(), np.int64, len(self._recent))))
            order = np.argsort(keys)
            self._hashes, self._numbers, self._recent = keys[order], values[order], {}
        flat, bounds, words = np.frombuffer(self._flat, np.int32), np.frombuffer(self._ends, np.int64), numbers[word]
        sizes = bounds[words + 1] - bounds[words]
        before = np.concatenate(([0], np.cumsum(sizes)))
        ids = flat[np.repeat(bounds[words] - before[:-1], sizes) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, at)]

    def escaped(self, text: str | None) -> str:
        return self.dummy_prefix + text.replace(" ", SPACE) if text else ""

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each stretch of ids between two ``bounds``, dummy prefixes included."""
        sizes = self._surface_ends[ids + 1] - self._surface_ends[ids]
        before = np.concatenate(([0], np.cumsum(sizes)))
        text = self._surface[np.repeat(self._surface_ends[ids] - before[:-1], sizes) + np.arange(before[-1])].tobytes()
        return [text[a:b] for a, b in zip(before[bounds[:-1]], before[bounds[1:]])]

    def crossing(self, text: str, edge: int) -> list[tuple[int, int]]:
        """(begin, end) of every piece that begins before ``edge`` and ends there or behind it."""
        reach = self.longest
        return [
            (i, j) for i in range(max(0, edge - reach), edge) for j in range(edge, min(len(text), i + reach) + 1)
            if j - i == 1 or text[i:j] in self.scores
        ]

    def transfer(self, text: str, left: int, right: int) -> np.ndarray:
        """Best scores from the pieces that cross ``left`` to those that cross ``right``.

        With ``left`` 0 the only way in is the beginning of the text.
        """
        into, out = self.crossing(text, left) if left else [(0, 0)], self.crossing(text, right)
        scores = np.full((len(into), len(out)), -np.inf)
        for row, (i, j) in enumerate(into):
            last = {j: text[i:j]}
            for at in range(j, right):
                if at in last:
                    for size in range(1, min(self.longest, len(text) - at) + 1):
                        piece = text[at : at + size]
                        if (size == 1 or piece in self.scores) and self.may_follow(piece, last[at]):
                            last[at + size] = piece
            for column, (a, b) in enumerate(out):
                if last.get(b) == text[a:b] and (a >= j or (a, b) == (i, j)):
                    scores[row, column] = 0
        return scores


def compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Max-plus product: the best score over all pieces at the edge between two stretches."""
    return (first[:, :, None] + second[None]).max(axis=1)


def best_edges(matrices: list[np.ndarray]) -> list[int]:
    """The state at the right edge of each stretch on the best path through all of them."""
    ahead = [matrices[0]]
    for m in matrices[1:]:
        ahead.append(compose(ahead[-1], m))
    states = [int(ahead[-1][0].argmax())]
    for before, m in zip(ahead[-2::-1], matrices[:0:-1]):
        states.append(int((before[0] + m[:, states[-1]]).argmax()))
    return states[::-1]


@cache
def _loaded(model: bytes) -> PieceModel:
    return PieceModel(model)


def _encode_short(batches, model):
    pieces = _loaded(model.value)
    for whole in batches:
        for batch in sliced([whole], "text", 1_000_000):
            ids, ends = pieces.encode([pieces.escaped(t) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.zeros(batch.num_rows, np.int32)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))],
                ["doc_id", "chunk", "ids"],
            )


def _cut(batches, model, size: int):
    """Chunks of long texts, each with as much text on both sides as a piece can span."""
    pieces = _loaded(model.value)
    for batch in batches:
        for doc_id, key, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "text"))):
            text = pieces.escaped(text)
            chunks = -(-len(text) // size)
            for k in range(chunks):
                left, right = k * size, min(len(text), (k + 1) * size)
                begin = max(0, left - pieces.longest)
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": doc_id, "text_key": key, "chunk": k, "left": left - begin, "right": right - begin, "text": text[begin : right + pieces.longest]}],
                    pa.schema([("doc_id", pa.int64()), ("text_key", pa.string()), ("chunk", pa.int32()), ("left", pa.int32()), ("right", pa.int32()), ("text", pa.string())]),
                )


def _chunk_matrix(pieces: PieceModel, text: str, left: int, right: int) -> np.ndarray:
    """The chunk's matrix. Between two places that no piece crosses, the path does not depend on the edges."""
    margin = 2 * pieces.longest
    cuts = [m.start() for m in pieces.word.finditer(text)]
    first = next((c for c in cuts if c >= left + margin), None)
    last = next((c for c in reversed(cuts) if c <= right - margin), None)
    if first is None or last is None or first > last:
        return pieces.transfer(text, left, right)
    into = pieces.transfer(text[:first], left, first).max(axis=1)
    out = pieces.transfer(text[last:], 0, right - last)[0]
    return into[:, None] + out[None]


def _matrices(batches, model):
    pieces = _loaded(model.value)
    for batch in sliced(batches, "text"):
        rows = []
        for row in batch.to_pylist():
            matrix = _chunk_matrix(pieces, row["text"], row["left"], row["right"])
            over = [end - row["right"] for _, end in pieces.crossing(row["text"], row["right"])]
            rows.append({"text_key": row["text_key"], "chunk": row["chunk"], "ways_in": len(matrix), "scores": matrix.ravel().tolist(), "over": over})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("text_key", pa.string()), ("chunk", pa.int32()), ("ways_in", pa.int32()), ("scores", pa.list_(pa.float64())), ("over", pa.list_(pa.int32()))]))


def _paths(rows: pa.Table) -> pa.Table:
    """How far the best path's pieces reach over the edges of each chunk of a text."""
    rows = sorted(rows.to_pylist(), key=lambda r: r["chunk"])
    states = best_edges([np.array(r["scores"]).reshape(r["ways_in"], -1) for r in rows])
    over = [r["over"][s] for r, s in zip(rows, states)]
    return pa.table(
        {"text_key": [r["text_key"] for r in rows], "chunk": pa.array([r["chunk"] for r in rows], pa.int32()), "skip": pa.array([0, *over[:-1]], pa.int32()), "over": pa.array(over, pa.int32())}
    )


def _encode_chunks(batches, model):
    pieces = _loaded(model.value)
    for whole in batches:
        for batch in sliced([whole], "text"):
            rows = batch.to_pylist()
            ids, ends = pieces.encode([r["text"][r["left"] + r["skip"] : r["right"] + r["over"]] for r in rows])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("chunk"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))], ["doc_id", "chunk", "ids"]
            )


def _decode(batches, model):
    pieces = _loaded(model.value)
    prefix = len(pieces.dummy_prefix)
    for batch in batches:
        ids = batch.column("ids").fill_null([])
        bounds = np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy()))).astype(np.int64)
        texts = pieces.decode(ids.flatten().to_numpy(), bounds)
        texts = [t[prefix if chunk == 0 else 0 :].decode("utf-8", "replace") for t, chunk in zip(texts, batch.column("chunk").to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def _then_decode(encode, batches, model):
    """Both steps in one Python worker, which then holds the model and its words once."""
    yield from _decode(encode(batches, model), model)


def encode_pieces(docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS, decode: bool = False) -> DataFrame:
    """(doc_id, chunk, ids): the ids that the SentencePiece ``model`` gives each text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A text of up to
    ``chunk_chars`` code points is one row with chunk 0; a longer one has a row per chunk, whose
    ids in order are those of the whole text. A null or empty text has no ids. Repeated rows are
    encoded each. With ``decode`` there is also ``text``, decoded from the ids again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, chunk int, ids array<int>" + ", text string" * decode
    run = lambda encode: partial(_then_decode, encode, model=shared) if decode else partial(encode, model=shared)
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = docs.where(~is_long).select("doc_id", "text").mapInArrow(run(_encode_short), schema)
    long = docs.where(is_long).select("doc_id", F.sha2("text", 256).alias("text_key"), "text")
    # Paths depend on the text alone, so copies share them.
    chunks = long.mapInArrow(partial(_cut, model=shared, size=chunk_chars), "doc_id long, text_key string, chunk int, left int, right int, text string")
    # Dealt anew, the chunks of one text are worked on by many tasks, each with one Python worker.
    chunks = chunks.repartition("text_key", "chunk")

    def paths(rows: pa.Table) -> pa.Table:
        return _paths(rows)

    matrices = chunks.mapInArrow(partial(_matrices, model=shared), "text_key string, chunk int, ways_in int, scores array<double>, over array<int>")
    edges = matrices.dropDuplicates(["text_key", "chunk"]).groupBy("text_key").applyInArrow(paths, "text_key string, chunk int, skip int, over int")
    placed = chunks.join(edges, ["text_key", "chunk"])
    return short.unionByName(placed.mapInArrow(run(_encode_chunks), schema))


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``text`` to (doc_id, chunk, ids): the text of each chunk. Null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    return encoded.select("doc_id", "chunk", "ids").mapInArrow(partial(_decode, model=shared), "doc_id long, chunk int, ids array<int>, text string")
