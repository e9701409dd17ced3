"""Text operators against brute force, exact round trips and held-out accuracy.

The texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from obslake.llm import prefix_hash
from obslake.llm.language_id import Languages, keep_identified, label_languages, label_words, learn_languages
from obslake.llm.pieces import PieceModel, decode_pieces, encode_pieces
from obslake.llm.prefix_hash import PrefixHash, compare_neighbours, fingerprint, likeness
from obslake.llm.quality import keep_good, learn_quality, score_quality
from obslake.llm.queries import piece_model

GREEK, ENGLISH, GERMAN = "και το είναι της που δεν", "the and that with this from have", "und der nicht schön über ist ein"


def sentence(rng: random.Random, words: str, n: int) -> str:
    return " ".join(rng.choice(words.split()) for _ in range(n))


# Languages


def test_switches_cost_a_penalty():
    rng = np.random.default_rng(0)
    for _ in range(100):
        bounds = np.concatenate(([0], np.cumsum(rng.integers(0, 12, 5))))
        scores = rng.normal(0, 4, (bounds[-1], 3)).astype(np.float32)
        labels = label_words(scores, bounds, 5.0)
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            if lo == hi:
                continue
            best = scores[lo].astype(float)
            for t in range(lo + 1, hi):
                best = np.maximum(best, best.max() - 5) + scores[t]
            reached = scores[np.arange(lo, hi), labels[lo:hi]].sum() - 5 * np.count_nonzero(np.diff(labels[lo:hi].astype(int)))
            assert reached == pytest.approx(best.max(), abs=1e-3)


@pytest.fixture(scope="module")
def languages(spark) -> Languages:
    rng = random.Random(1)
    rows = [(i, sentence(rng, w, 60), lang) for i, (w, lang) in enumerate([(GREEK, "el"), (ENGLISH, "en"), (GERMAN, "de")] * 10)]
    return learn_languages(spark.createDataFrame([*rows, (99, None, "en"), (100, "x", None)], "doc_id long, text string, lang string"))


def test_spans_of_mixed_texts(spark, languages):
    rng = random.Random(2)
    english, german = sentence(rng, ENGLISH, 50), sentence(rng, GERMAN, 30)
    rows = [(1, f"{english} {german}"), (2, None), (3, "123 !?"), (4, ""), (5, GREEK), (5, GREEK)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    found = label_languages(docs, languages).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "und", "und", "und", "el", "el"]
    assert [(s.start, s.end, s.lang) for s in found[0].spans] == [(0, len(english), "en"), (len(english) + 1, len(english) + 1 + len(german), "de")]
    assert 0.5 < found[0].score < 1 and found[1].score == 0 and found[1].spans == []
    assert [r.doc_id for r in keep_identified(docs, languages, 0.9).collect()] == [5, 5]
    assert label_languages(docs.limit(0), languages).count() == 0


def test_texts_of_no_learned_language_go(spark, languages):
    rng = random.Random(7)
    short = [sentence(rng, words, n) for words in (GREEK, ENGLISH, GERMAN) for n in (3, 5, 9)]
    foreign = ["minä menen kotiin koska ulkona sataa", "xqzv kjwpt zzgrh bvcxq wkjhg pqlmz", "сегодня хорошая погода", sentence(rng, "wszyscy ludzie rodzą się wolni równi", 80)]
    docs = spark.createDataFrame(list(enumerate(short + foreign)), "doc_id long, text string")
    assert sorted(r.text for r in keep_identified(docs, languages, 1 / 3).collect()) == sorted(short)


# Pieces


def test_pieces_equal_the_library_s(spark):
    rng = random.Random(3)
    parts = ["a", "the ", " ", "  ", "\n", "é", "日本", "1", "==", "----", "\t", "😀", "<s>", "ing", "er", "▁", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 120))) for _ in range(150)] + ["a" * 400, " " * 90, None]
    model = piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, chunk int")
    for size in (50_000, 40):  # in the second run most texts are cut
        rows = decode_pieces(encode_pieces(docs, model, size), model).orderBy("doc_id", "chunk").collect()
        for i, text in enumerate(texts):
            own = [r for r in rows if r.doc_id == i]
            assert [x for r in own for x in r.ids] == (library.encode(text) if text else [])
            assert "".join(r.text for r in own) == (text or "").replace("▁", " ")


def test_other_kinds_of_models_are_refused():
    with pytest.raises(ValueError):
        PieceModel(b"")


# Fingerprints


def test_spans_and_extensions():
    a, b = PrefixHash("xxhello world!"), PrefixHash("hello worms")
    assert a.common_extension(2, b, 0) == 9 and a.common_extension(0, b, 0) == 0
    assert a.same(2, b, 0, 5) and not a.same(2, b, 1, 5)


def test_common_start_goes_on_over_blocks(monkeypatch):
    monkeypatch.setattr(prefix_hash, "BLOCK", 4)
    texts = ["", "abcd", "abcdefgh", "abcdefghij", "abcdefgxij", "xbcd"]
    assert all(prefix_hash.common_start(a, b) == len(os.path.commonprefix([a, b])) for a in texts for b in texts)


def test_neighbours_match_plain_python(spark):
    rng = random.Random(4)
    texts = {i * 3: sentence(rng, ENGLISH + " " + GERMAN + " äöü 😀", rng.randint(0, 300)) for i in range(80)} | {7: None, 8: "", 10: "ab"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, bucket string").repartition(5)
    rows = {r.doc_id: r for r in compare_neighbours(docs).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(rows) == sorted(texts)
    for i, following in zip(order, order[1:] + order[:1]):
        own, other = texts[i] or "", texts[following] or ""
        edited = own[: len(own) - len(own) // 3] + other[: len(own) // 3]
        row = rows[i]
        assert (row.n_chars, row.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint == fingerprint(own) and row.near_next == likeness(fingerprint(own), fingerprint(other))
        assert (row.same_edited, row.same_next) == (len(os.path.commonprefix([own, edited])), len(os.path.commonprefix([own, other])))
    one = compare_neighbours(docs.where("doc_id = 10")).first()
    assert one.n_chars == 2 and one.near_next == 1
    assert compare_neighbours(docs.limit(0)).count() == 0


# Quality


def test_co_training_finds_poor_texts(spark):
    rng = random.Random(6)
    poor = lambda n: " ".join(w + "!!" for w in sentence(rng, ENGLISH, n).upper().split())
    rows = [(i, poor(40) if i % 4 == 0 else sentence(rng, ENGLISH, 40), f"s{i % 4 == 0 and i % 8 == 0}", "en", 200) for i in range(600)]
    schema = "doc_id long, text string, source string, lang string, n_chars long"
    docs = spark.createDataFrame([*rows, (1000, None, None, None, None), (1001, "", "s", "en", 0)], schema)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 600, 3)] + [(1, None)], "doc_id long, quality int")
    model = learn_quality(docs, labels)
    found = {r.doc_id: r.keep for r in score_quality(docs, model).collect()}
    assert len(found) == 602 and sum(found[i] == (i % 4 > 0) for i in range(600)) >= 595
    assert {r.doc_id for r in keep_good(docs, model).collect()} == {i for i, keep in found.items() if keep}
    assert learn_quality(docs, labels.limit(0)) is None and keep_good(docs, None).count() == 602


def test_few_labels_among_many_documents_are_used(spark):
    rng = random.Random(9)
    poor = lambda i: i % 4 == 0
    rows = [(i, sentence(rng, ENGLISH, 40).upper() if poor(i) else sentence(rng, ENGLISH, 40), "s", "en", 200) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(i, int(not poor(i))) for i in range(0, 3000, 150)], "doc_id long, quality int")
    model = learn_quality(docs, labels, sample_docs=60)
    assert model is not None
    assert sum(r.keep != poor(r.doc_id) for r in score_quality(docs, model).collect()) >= 2950


def test_tokenizer_folder_is_named():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])


def test_languages_of_an_empty_table_and_of_very_many(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    known = learn_languages(docs)
    assert [(r.lang_pred, r.score, r.spans) for r in label_languages(docs, known).collect()] == [("und", 0.0, [])] * 2
    assert keep_identified(docs, known, 0.5).count() == 0
    # Made-up languages, each with letters of its own.
    letters = [chr(0x4E00 + i) for i in range(200)]
    many = spark.createDataFrame([(i, f"{c}{c}{c} " * 20, f"l{i}") for i, c in enumerate(letters)], "doc_id long, text string, lang string")
    found = label_languages(many, learn_languages(many)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: f"l{i}" for i in range(200)}
