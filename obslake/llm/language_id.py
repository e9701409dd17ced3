"""Language of each part of a text.

A word's script leaves the languages that are written in it. Letter trigrams score the word in
those, and a Viterbi search over the words, where changing the language costs a penalty, labels
spans. So a foreign name changes nothing, and a foreign paragraph gets its own span.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.llm.tables import sliced

# First and last code points of the blocks that letters of each script are in.
SCRIPTS = {
    "latin": ((0x41, 0x24F), (0x1E00, 0x1EFF)),
    "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x400, 0x52F),),
    "armenian": ((0x530, 0x58F),),
    "hebrew": ((0x590, 0x5FF),),
    "arabic": ((0x600, 0x6FF), (0x750, 0x77F)),
    "devanagari": ((0x900, 0x97F),),
    "bengali": ((0x980, 0x9FF),),
    "tamil": ((0xB80, 0xBFF),),
    "thai": ((0xE00, 0xE7F),),
    "georgian": ((0x10A0, 0x10FF),),
    "hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "kana": ((0x3040, 0x30FF),),
    "han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF)),
}
CELLS = 1 << 16
# Characters times languages that are scored at once.
BLOCK_SCORES = 1_000_000
OTHER_SCRIPT = -40.0
# How far below its language's mean score a text may stay, in standard deviations of single trigrams:
# so far at any length, and so much more, over the root of its number of trigrams, for short ones.
FIT, FIT_SHORT = 1.2, 6.0


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower case (0 unless it is a letter), and its script from 1 (1: none listed)."""
    lower, script = np.zeros(0x110000, np.uint32), np.zeros(0x110000, np.uint8)
    for c in range(0x110000):
        if (x := chr(c)).isalpha():
            lower[c] = ord(x.lower()[0])
    script[lower > 0] = 1
    for k, ranges in enumerate(SCRIPTS.values(), 2):
        for first, last in ranges:
            script[first : last + 1][lower[first : last + 1] > 0] = k
    return lower, script


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of letters, its script, and the trigram cell at every position.

    The position after a word holds the trigram with its last letters and the word's end.
    """
    lower, script = _letters()
    points = np.frombuffer((text + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    low = np.concatenate((np.zeros(2, np.uint32), lower[points]))
    inside = np.concatenate(([False], low[2:] > 0))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    cells = low[2:] * np.uint32(0x9E3779B1) ^ low[1:-1] * np.uint32(0x85EBCA6B) ^ low[:-2] * np.uint32(0xC2B2AE35)
    cells = (cells ^ (cells >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    return edges[::2], edges[1::2], script[points[edges[::2]]], cells


def _pieces(texts: list[str], size_limit: int = 250_000):
    """Texts packed into blocks of about ``size_limit`` characters, longer ones cut at a space: (block, [(text, offset, at)])."""
    parts, held, size = [], [], 0
    for i, text in enumerate(texts):
        at = 0
        while at < len(text):
            end = len(text)
            if end - at > size_limit:
                end = at + size_limit
                end = max(text.rfind(" ", at + 1, end), text.rfind("\n", at + 1, end)) if " " in text[at + 1 : end] else end
            if size + end - at > size_limit and held:
                yield "\n".join(parts), held
                parts, held, size = [], [], 0
            parts.append(text[at:end])
            held.append((i, at, size))
            size += end - at + 1
            at = end
    if held:
        yield "\n".join(parts), held


@dataclass(frozen=True)
class Languages:
    """What was learned: names, log-probabilities (cell, language), which scripts each is written in, and
    the mean and standard deviation of the log-probabilities in its own texts."""

    names: list[str]
    scores: np.ndarray
    scripts: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def score_words(self, texts: list[str]):
        """(text number, start, end, scores) of all words, in order."""
        found = []
        for block, held in _pieces(texts, max(5_000, BLOCK_SCORES // len(self.names))):
            starts, ends, script, cells = _words(block)
            if not len(starts):
                continue
            scores = np.add.reduceat(self.scores[cells], np.stack((starts, ends + 1), axis=1).ravel()[: 2 * len(starts) - 1], axis=0)[::2]
            known = self.scripts[script]
            scores += np.where(known | ~known.any(axis=1, keepdims=True), 0, OTHER_SCRIPT)
            text, offset, at = np.array(held).T
            piece = np.searchsorted(at, starts, side="right") - 1
            move = offset[piece] - at[piece]
            found.append((text[piece], starts + move, ends + move, scores.astype(np.float32)))
        if not found:
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0, int), np.zeros((0, len(self.names)), np.float32)
        return tuple(np.concatenate(x) for x in zip(*found))


def label_words(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word, where each change within a text costs ``penalty``.

    ``bounds`` are the rows at which texts begin, and the end. Where no stretch of a text gains
    half a penalty by leaving its best single language, that language is the answer for all of
    it. The other texts go through the Viterbi search side by side.
    """
    labels, mixed = np.zeros(len(scores), np.int16), []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        if hi > lo:
            own = scores[lo:hi]
            best = own.sum(axis=0, dtype=np.float64).argmax()
            labels[lo:hi] = best
            gain = np.zeros((hi - lo + 1, own.shape[1]))
            np.cumsum(own - own[:, best : best + 1], axis=0, out=gain[1:])
            if (gain - np.minimum.accumulate(gain, axis=0)).max() > penalty / 2:
                mixed.append((hi - lo, lo))
    if not mixed:
        return labels
    sizes, starts = np.array(sorted(mixed, reverse=True)).T
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # texts with more than t words
    value, came = np.zeros((len(sizes), scores.shape[1])), []
    for t, n in enumerate(active):
        now = value[:n]
        top = now.argmax(axis=1)
        moved = now[np.arange(n), top][:, None] - penalty
        came.append(np.where(now >= moved, np.arange(scores.shape[1]), top[:, None]).astype(np.int16))
        value[:n] = np.maximum(now, moved) + scores[starts[:n] + t]
    state = value.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        labels[starts[:n] + t] = state[:n]
        state[:n] = came[t][np.arange(n), state[:n]]
    return labels


def _count_trigrams(batches):
    """Per language, counts of trigram cells and, after them, of words by script."""
    total: dict[str, np.ndarray] = {}
    for whole in batches:
        for batch in sliced([whole], "text"):
            langs, texts = np.array(batch.column("lang").to_pylist(), object), batch.column("text").to_pylist()
            for lang in set(langs):
                count = total.setdefault(lang, np.zeros(CELLS + len(SCRIPTS) + 2, np.int64))
                for block, _ in _pieces([texts[i] for i in np.flatnonzero(langs == lang)]):
                    starts, ends, script, cells = _words(block)
                    used = np.zeros(len(cells) + 1, np.int32)
                    used[starts] += 1
                    used[ends + 1] -= 1
                    count[:CELLS] += np.bincount(cells[np.cumsum(used)[:-1] > 0], minlength=CELLS)
                    count[CELLS:] += np.bincount(script, minlength=len(SCRIPTS) + 2)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array([c.tobytes() for c in total.values()], pa.binary())], ["lang", "counts"])


def _add_counts(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c, np.int64) for c in rows["counts"].to_pylist())
    return pa.table({"lang": rows["lang"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def learn_languages(labelled: DataFrame, docs_per_language: int = 5000) -> Languages:
    """Learn from ``labelled`` (doc_id, text, lang), from about ``docs_per_language`` documents of each language.

    Rows with a null or empty text or a null language are ignored. Without any other row no language is known.
    """
    labelled = labelled.where("text != '' and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Languages([], np.zeros((CELLS, 0), np.float32), np.zeros((len(SCRIPTS) + 2, 0), bool), np.zeros(0), np.zeros(0))
    share = F.create_map([F.lit(x) for lang, n in sizes.items() for x in (lang, docs_per_language / n)])[F.col("lang")]
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)

    def add_counts(rows: pa.Table) -> pa.Table:
        return _add_counts(rows)

    counted = sample.select("lang", "text").mapInArrow(_count_trigrams, "lang string, counts binary")
    rows = sorted(counted.groupBy("lang").applyInArrow(add_counts, "lang string, counts binary").collect())
    counts = np.array([np.frombuffer(r["counts"], np.int64) for r in rows]).astype(np.float64)
    cells, scripts = counts[:, :CELLS], counts[:, CELLS:]
    scores = np.log((cells + 0.5) / (cells.sum(axis=1, keepdims=True) + 0.5 * CELLS))
    written_in = scripts >= 0.01 * np.maximum(1, scripts.sum(axis=1, keepdims=True))
    shares = cells / np.maximum(1, cells.sum(axis=1, keepdims=True))
    mean = (shares * scores).sum(axis=1)
    spread = np.sqrt((shares * (scores - mean[:, None]) ** 2).sum(axis=1))
    return Languages([r["lang"] for r in rows], np.ascontiguousarray(scores.T.astype(np.float32)), np.ascontiguousarray(written_in.T), mean, spread)


def _main_languages(batch: pa.RecordBatch, known: Languages, penalty: float):
    """Per text: number of the language with most letters (one past the last: none), its share, and whether the words fit their languages; then the words."""
    n = batch.num_rows
    if not known.names:
        nothing = np.zeros(0, int)
        return np.zeros(n, int), np.zeros(n), np.zeros(n, bool), (nothing,) * 4
    text, starts, ends, scores = known.score_words([t or "" for t in batch.column("text").to_pylist()])
    labels = label_words(scores, np.searchsorted(text, np.arange(n + 1)), penalty)
    letters = np.zeros((n, len(known.names)))
    np.add.at(letters, (text, labels), ends - starts)
    total = letters.sum(axis=1)
    best = np.where(total > 0, letters.argmax(axis=1), len(known.names))
    trigrams = ends - starts + 1
    below = np.bincount(text, trigrams * known.mean[labels] - scores[np.arange(len(text)), labels], n)
    spread, size = np.bincount(text, trigrams * known.spread[labels], n), np.bincount(text, trigrams, n)
    fits = below <= spread * (FIT + FIT_SHORT / np.sqrt(np.maximum(1, size)))
    return best, letters.max(axis=1) / np.maximum(1, total), fits, (text, starts, ends, labels)


def _spans(n: int, names: np.ndarray, text, starts, ends, labels) -> pa.ListArray:
    """Neighbouring words of one language as spans, a list for each of n texts."""
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (labels[1:] != labels[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(text))[: len(first)] - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(starts[first], pa.int64()), pa.array(ends[last], pa.int64()), pa.array(names[labels[first]], pa.string())], ["start", "end", "lang"]
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[first], np.arange(n + 1)), pa.int32()), spans)


def label_languages(docs: DataFrame, known: Languages, penalty: float = 12.0) -> DataFrame:
    """(doc_id, lang_pred, score, spans) of every row of ``docs`` (doc_id, text; other columns are ignored).

    ``spans`` are the stretches of one language as code point offsets. ``lang_pred`` is the
    language with most letters and ``score`` its share of them. A text that is null or has no
    letters gives ``und``, a score of 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def predict(batches):
        names = np.array([*shared.value.names, "und"], object)
        for whole in batches:
            for batch in sliced([whole], "text"):
                best, share, _, words = _main_languages(batch, shared.value, penalty)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(share), _spans(batch.num_rows, names, *words)],
                    ["doc_id", "lang_pred", "score", "spans"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>"
    )


def keep_identified(docs: DataFrame, known: Languages, least: float, penalty: float = 12.0) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose main language has a share of at least ``least``.

    Texts without letters go, and those whose words fit no learned language: their trigrams are much
    rarer than in texts of the language that comes nearest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def kept(batches):
        for whole in batches:
            for batch in sliced([whole], "text"):
                best, share, fits, _ = _main_languages(batch, shared.value, penalty)
                yield batch.filter(pa.array((best < len(shared.value.names)) & (share >= least) & fits))

    return docs.mapInArrow(kept, docs.schema)
