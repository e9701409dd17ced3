"""Quality of documents by co-training two classifiers.

One sees the text only, the other what is known about the page (source, language, length). Over
some rounds each labels the unlabelled documents that it is most sure of for the other to learn
from. Both are then calibrated on labels kept aside, and their odds combined score all documents.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.llm.shingles import word_hashes
from obslake.llm.tables import sliced, utf8, written
from obslake.operators.joins import bounded_broadcast

# Documents that the classifiers are fitted on: a third each for good, poor and unlabelled ones.
SAMPLE_DOCS = 30_000
_NEEDED = ("text", "source", "lang", "n_chars")
_SOURCES, _LANGS, _LENGTHS = 64, 16, 24


def text_features(texts: list[bytes]) -> np.ndarray:
    """Per text: shares of kinds of characters on a log scale, and how much its words repeat."""
    out = np.zeros((len(texts), 42))
    for i, text in enumerate(texts):
        if not text:
            continue
        data = np.frombuffer(text, np.uint8)
        counts = np.bincount(data, minlength=256)
        groups = [counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum(), counts[10], counts[128:].sum()]
        marks = np.concatenate((counts[33:48], counts[58:65], counts[91:97], counts[123:127]))
        words = word_hashes(data)[0]
        n = max(1, len(words))
        distinct = len(np.unique(words)) / n
        repeated = np.count_nonzero(words[1:] == words[:-1]) / n
        shares = np.log10(np.concatenate((groups, marks)) / len(text) + 1e-4) + 4
        out[i] = [*shares, np.log10(n), distinct, distinct * np.log10(n), repeated, np.log10(repeated + 1e-3) + 3]
    return out


def page_features(source: list, lang: list, n_chars: list) -> np.ndarray:
    """Per document: which source, language and size class it is of; null is a value of its own."""
    out = np.zeros((len(source), _SOURCES + _LANGS + _LENGTHS))
    rows = np.arange(len(source))
    out[rows, [crc32(repr(s).encode()) % _SOURCES for s in source]] = 1
    out[rows, [_SOURCES + crc32(repr(x).encode()) % _LANGS for x in lang]] = 1
    out[rows, [_SOURCES + _LANGS + min(_LENGTHS - 1, max(0, int(n or 0)).bit_length()) for n in n_chars]] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class Classifier:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> Classifier:
        """By Newton steps, with a squared penalty on all weights but the constant."""
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = np.column_stack(((x - mean) / scale, np.ones(len(x))))
        ridge = np.full(x.shape[1], penalty)
        ridge[-1] = 1e-6
        w = np.zeros(x.shape[1])
        for _ in range(25):
            p = _sigmoid(x @ w)
            step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
            w = w + step
            if np.abs(step).max() < 1e-6:
                break
        return cls(mean, scale, w)

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Log odds of good quality."""
        return (x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]


@dataclass(frozen=True)
class QualityModel:
    """Two calibrated views and the share of good documents among the labelled."""

    views: tuple[Classifier, Classifier]
    calibrations: tuple[Classifier, Classifier]
    prior: float

    def score(self, *features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality by the text, by the page, and by both."""
        text, page = (c.odds(v.odds(x)[:, None]) for v, c, x in zip(self.views, self.calibrations, features))
        return _sigmoid(text), _sigmoid(page), _sigmoid(text + page - np.log(self.prior / (1 - self.prior)))

    def moved(self, odds: float) -> QualityModel:
        """The model for documents whose log odds of being good are higher by ``odds`` than among those it was fitted on."""
        calibrations = tuple(replace(c, weights=c.weights + [0, odds]) for c in self.calibrations)
        return replace(self, calibrations=calibrations, prior=float(_sigmoid(np.log(self.prior / (1 - self.prior)) + odds)))


def co_train(text: np.ndarray, page: np.ndarray, label: np.ndarray, rounds: int = 4, growth: float = 0.1, sure: float = 0.95) -> QualityModel | None:
    """Fit both views on rows labelled 1 or 0; NaN marks unlabelled ones.

    In each round a view hands over up to ``growth`` times the labelled rows, those that it is
    most sure of and at least ``sure``. A fifth of the labels calibrate. None unless both labels occur.
    """
    labelled = np.flatnonzero(~np.isnan(label))
    aside, taught = labelled[::5], np.setdiff1d(labelled, labelled[::5])
    if len(np.unique(label[aside])) < 2 or len(np.unique(label[taught])) < 2:
        aside = taught = labelled
    if len(np.unique(label[labelled])) < 2:
        return None
    views = (text, page)
    known = [np.full(len(label), np.nan) for _ in views]
    for k in known:
        k[taught] = label[taught]
    free = np.isnan(label)
    for _ in range(rounds):
        fitted = [Classifier.fit(x[~np.isnan(k)], k[~np.isnan(k)]) for x, k in zip(views, known)]
        for x, model, other in zip(views, fitted, reversed(known)):
            open_rows = np.flatnonzero(free & np.isnan(other))
            p = _sigmoid(model.odds(x[open_rows]))
            confidence = np.maximum(p, 1 - p)
            best = np.argsort(-confidence, kind="stable")[: int(growth * len(taught)) + 1]
            best = best[confidence[best] >= sure]
            other[open_rows[best]] = p[best] > 0.5
    fitted = [Classifier.fit(x[~np.isnan(k)], k[~np.isnan(k)]) for x, k in zip(views, known)]
    calibrations = [Classifier.fit(m.odds(x[aside])[:, None], label[aside]) for m, x in zip(fitted, views)]
    return QualityModel(tuple(fitted), tuple(calibrations), float(np.clip(label[labelled].mean(), 0.01, 0.99)))


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return text_features(utf8(batch.column("text"))), page_features(*(batch.column(c).to_pylist() for c in _NEEDED[1:]))


def _sample_features(batches):
    for whole in batches:
        for batch in sliced([whole], "text"):
            text, page = _features(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), *(pa.array([row.tobytes() for row in view], pa.binary()) for view in (text, page.astype(np.uint8)))],
                ["doc_id", "label", "text_view", "page_view"],
            )


def learn_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel | None:
    """Co-train on ``sample_docs`` documents at most, or about so many, drawn by a hash of their ids.

    Good, poor and unlabelled documents are drawn apart, up to a third each, so few labels among
    many documents are all used. ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor);
    repeated labels are averaged and null ones ignored. None if no document is labelled good, or none poor.
    """
    label = labels.where("quality is not null").groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("double").alias("label"))
    known = written(docs.select("doc_id").distinct().join(label, "doc_id", "left"), "quality-labels")
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if not (sizes.get(1.0) and sizes.get(0.0)):
        return None
    good, poor, other = (min(1.0, sample_docs / 3 / sizes.get(kind, 1)) for kind in (1.0, 0.0, None))
    share = F.when(F.col("label") == 1, good).when(F.col("label") == 0, poor).otherwise(other)
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) < share * 1_000_000)
    rows = (
        docs.select("doc_id", *_NEEDED).join(bounded_broadcast(drawn), "doc_id").select("doc_id", "label", *_NEEDED)
        .mapInArrow(_sample_features, "doc_id long, label double, text_view binary, page_view binary").toArrow().sort_by("doc_id")
    )
    view = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind).reshape(len(rows), -1).astype(float)
    model = co_train(view("text_view", np.float64), view("page_view", np.uint8), rows["label"].to_pandas().to_numpy(float))
    return model and model.moved(np.log(poor / good))


def _scores(batch: pa.RecordBatch, model: QualityModel | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return model.score(*_features(batch)) if model else (np.ones(batch.num_rows),) * 3


def score_quality(docs: DataFrame, model: QualityModel | None, least: float = 0.5) -> DataFrame:
    """(doc_id, text_score, page_score, score, keep) of every row of ``docs``.

    ``docs`` has doc_id, text, source, lang and n_chars, any of them null; other columns are
    ignored. ``keep`` is a score of at least ``least``. Without a model all documents score 1.
    """

    def scored(batches):
        for whole in batches:
            for batch in sliced([whole], "text"):
                scores = _scores(batch, model)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *map(pa.array, scores), pa.array(scores[-1] >= least)], ["doc_id", "text_score", "page_score", "score", "keep"]
                )

    return docs.select("doc_id", *_NEEDED).mapInArrow(scored, "doc_id long, text_score double, page_score double, score double, keep boolean")


def keep_good(docs: DataFrame, model: QualityModel | None, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``score_quality`` keeps."""

    def kept(batches):
        for whole in batches:
            for batch in sliced([whole], "text"):
                yield batch.filter(pa.array(_scores(batch, model)[-1] >= least))

    return docs.mapInArrow(kept, docs.schema)
