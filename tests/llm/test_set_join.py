"""Similar sets, shingles and components against plain Python."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from obslake.llm.components import connected_components
from obslake.llm.jaccard_join import jaccard_components, keep_first_of_groups, part_signatures
from obslake.llm.set_join import Similarity, similar_sets
from obslake.llm import jaccard_join
from obslake.llm.shingles import shingle_sets


def near_sets(seed: int) -> list[np.ndarray]:
    """Groups of sets that differ in a few elements."""
    rng, sets = np.random.default_rng(seed), []
    for _ in range(6):
        base = rng.choice(5000, rng.integers(1, 150), replace=False)
        for _ in range(rng.integers(1, 20)):
            one = base.copy()
            changes = rng.integers(0, len(one) // 8 + 2)
            at = rng.choice(len(one), min(changes, len(one)), replace=False)
            one[at] = rng.integers(0, 6000, len(at))
            sets.append(np.unique(one).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return [np.sort(s) for s in sets]


def linked(a, b, top=85) -> bool:
    common = len(np.intersect1d(a, b))
    return 100 * common >= top * (len(a) + len(b) - common)


@pytest.mark.parametrize("seed", range(8))
def test_all_links_are_found_and_no_others(seed):
    sets = near_sets(seed)
    found = {i: set(map(int, l)) for i, l in similar_sets(sets, Similarity(85, 100))}
    assert found == {i: {j for j in range(len(sets)) if j != i and linked(sets[i], sets[j])} for i in range(len(sets))}


@pytest.mark.parametrize("seed", range(8))
def test_linked_sets_share_a_signature(seed):
    sets, like = near_sets(seed), Similarity(85, 100)
    signatures = [set(part_signatures(s, like).tolist()) for s in sets]
    for i, a in enumerate(sets):
        for j in range(i):
            if linked(a, sets[j]) and not np.array_equal(a, sets[j]):
                assert signatures[i] & signatures[j]


def test_a_signature_takes_ten_bytes_in_any_number_of_parts():
    like, texts = Similarity(80, 100), [" ".join(f"w{i * k % 89}" for k in range(40 + i)) for i in range(1, 30)]
    sets = list(shingle_sets([t.encode() for t in texts], 5))
    want = {(s % 2**32, jaccard_join._digest(one) & jaccard_join.SET_BITS) for one in sets for s in part_signatures(one, like).tolist()}
    batch = pa.RecordBatch.from_pydict({"text": texts + texts})
    for parts in (1, 1000):
        rows = pa.Table.from_batches(jaccard_join._signatures([batch, batch], 5, like, parts))
        assert sum(map(len, rows["packed"].to_pylist())) == 10 * sum(len(part_signatures(s, like)) for s in sets)
        signature, digest = jaccard_join._unpacked(rows)
        assert {(s % 2**32, d) for s, d in zip(signature.tolist(), digest.tolist())} == want
        assert set((signature >> 32).tolist()) == set(rows["part"].to_pylist()) <= set(range(parts))


@pytest.mark.parametrize("size", (1, 7, 16, 63, 130, 1030))
def test_profiles_keep_no_linked_sets_apart(size):
    like, rng = Similarity(80, 100), np.random.default_rng(size)
    for most in (1 << 63, 1 << 58):  # in the second case all shingles fall into a few ranges
        whole = np.unique(rng.integers(0, most, size, np.int64)).astype(np.uint64)
        less = whole[: like.least_size(len(whole))]
        assert linked(whole, less, 80)
        sets = [whole, less, whole[:1]] if size > 1 else [whole, less]
        found = jaccard_join.possible_links([jaccard_join._profile(s) for s in sets], np.array([len(s) for s in sets]), like)
        assert (0, 1) in found


def brute_force(texts: dict[int, str | None], words: int, top: int) -> dict[int, tuple[int, int, int]]:
    sets = {}
    for i, text in texts.items():
        tokens = (text or "").lower().split()
        sets[i] = {tuple(tokens[k : k + words]) for k in range(max(1, len(tokens) - words + 1))} if tokens else set()
    links = {i: {j for j in sets if j != i and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= top * len(sets[i] | sets[j])} for i in sets}
    out = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            todo += [j for j in links[todo.pop()] if j not in seen and not seen.add(j)]
        out[i] = (len(sets[i]), min(seen), len(links[i]))
    return out


def made_up_texts() -> dict[int, str | None]:
    """Texts made up for the test: originals with edited and exact copies, and odd ones."""
    rng = np.random.default_rng(5)
    vocabulary, texts = [f"w{i}" for i in range(300)], {}
    for group in range(12):
        base = list(rng.choice(vocabulary, rng.integers(4, 120)))
        for _ in range(rng.integers(1, 12)):
            words = list(base)
            for at in rng.integers(0, len(words), rng.integers(0, 4)):
                words[at] = str(rng.choice(vocabulary))
            texts[1000 - len(texts)] = " ".join(words)
    return texts | {1: None, 2: "", 3: " \t\n", 4: "one two", 5: "ONE  two", 6: "one two three"}


@pytest.mark.parametrize("task_shingles", [None, 400])
def test_components_match_brute_force(spark, monkeypatch, task_shingles):
    if task_shingles:  # clusters are then cut into many blocks
        monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", task_shingles)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component_id string")
    rows = jaccard_components(docs, words=4, top=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.links) for r in rows} == brute_force(texts, 4, 85)
    assert len(rows) == len(texts)


@pytest.mark.parametrize("task_shingles", [None, 300])
def test_chains_of_successive_edits_stay_whole(spark, monkeypatch, task_shingles):
    if task_shingles:
        monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", task_shingles)
    # Made-up texts: each drops four words of the one before and adds four, so only neighbours link.
    ids = iter(np.random.default_rng(8).permutation(1000).tolist())
    texts = {next(ids): " ".join(f"c{chain}w{4 * k + i}" for i in range(60)) for chain in range(40) for k in range(3 + chain % 8)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = brute_force(texts, 4, 85)
    assert max(links for _, _, links in expected.values()) == 2
    assert {r.doc_id: (r.n_shingles, r.component_id, r.links) for r in jaccard_components(docs, words=4, top=85).collect()} == expected
    assert keep_first_of_groups(docs, words=4, top=85).count() == 40


def test_one_document_of_each_group_stays(spark):
    schema = "doc_id long, text string, links int"
    rows = [(1, "a b c d e f", 0), (2, "a b c d e f", 0), (2, "a b c d e f", 0), (3, "x y z", 0), (3, "x y z", 0), (4, None, None), (None, None, 1)]
    kept = keep_first_of_groups(spark.createDataFrame(rows, schema))
    assert sorted(kept.collect(), key=str) == sorted([(1, "a b c d e f", 0), (3, "x y z", 0), (4, None, None), (None, None, 1)], key=str)
    assert keep_first_of_groups(spark.createDataFrame([], schema)).count() == 0


def test_rows_that_share_an_id_are_told_apart(spark):
    first, second = "a b c d e f", "g h i j k l"
    rows = [(5, first), (5, first), (5, second), (3, second), (7, first + " m"), (9, "o p q r s t")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, text_key int")
    assert sorted((r.doc_id, r.text) for r in keep_first_of_groups(docs, words=4, top=70).collect()) == [(3, second), (5, first), (9, "o p q r s t")]
    found = sorted((r.doc_id, r.component_id, r.links) for r in jaccard_components(docs, words=4, top=70).collect())
    assert found == [(3, 3, 1), (5, 3, 1), (5, 5, 2), (5, 5, 2), (7, 5, 2), (9, 9, 0)]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (500, 500), (None, 3), (129, 128)]
    found = defaultdict(set)
    for node, component in connected_components(spark.createDataFrame(edges, "a long, b long")).collect():
        found[component].add(node)
    assert found == {0: set(range(41)), 100: set(range(100, 130))}
