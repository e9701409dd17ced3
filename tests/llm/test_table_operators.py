"""URL rules, mixing, vector search, archives and tool calls on small made-up rows."""

from __future__ import annotations

import gzip
import json
import random
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from obslake.llm.mixing import mix_sources, repeat_documents
from obslake.llm.tool_calls import link_tool_calls
from obslake.llm.url_rules import judge_urls
from obslake.llm.vector_search import nearest_vectors
from obslake.llm.web_archive import arc_records, mark_revisits, read_arc, read_warc, resolve_revisits, write_warc


def test_given_rules_go_before_mined_ones(spark):
    rules = {"org/": "allow", "example.org/es/": "block"}
    bad = [(f"http://www.shop{i}.net/casino/{i}", True) for i in range(40)]
    good = [(f"http://www.shop{i}.net/news/{i}", False) for i in range(60)]
    labelled = spark.createDataFrame([*bad, *good, (None, True), ("x", None)], "url string, bad boolean")
    urls = ["https://A.Example.ORG/es/1?x#y", "http://badexample.org/es/1", "http://new.net/casino/7", "http://new.net/news/7", "org/es", None, "http://x.org", "http://x.org/casino/"]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, labelled, rules).collect()}
    assert found == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("badexample.org", "/es/1", "org/", "allow"), 2: ("new.net", "/casino/7", None, "block"),
        3: ("new.net", "/news/7", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("x.org", "", None, "allow"), 7: ("x.org", "/casino/", "org/", "allow"),
    }
    assert judge_urls(pages.limit(0), labelled.limit(0), rules).count() == 0


def test_a_rare_bad_host_among_many_urls_is_mined(spark):
    good = spark.range(40_000).selectExpr("concat('http://fine.net/news/', id) as url", "false as bad")
    bad = spark.range(20).selectExpr("concat('http://rare.biz/', id) as url", "true as bad")
    pages = spark.createDataFrame([(1, "http://rare.biz/77"), (2, "http://fine.net/news/77")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in judge_urls(pages, good.unionByName(bad), {}).collect()} == {1: "block", 2: "allow"}


def test_mined_rules_equal_all_combinations_tried(spark):
    rng = random.Random(8)
    # Made-up URLs of a few words, of which some are only bad together.
    words = ["win", "cash", "now", "free", "news", "blog"]
    labelled = []
    for i in range(400):
        own = {w for w in words if rng.random() < 0.45}
        labelled.append((f"http://site.net/{'-'.join(sorted(own))}/{i}", rng.random() < (0.9 if {"win", "cash"} <= own or {"free", "now", "blog"} <= own else 0.1)))
    own = lambda url: set(url.split("/")[3].split("-")) - {""}
    confident = []
    for size in range(1, 7):
        for some in combinations(words, size):
            marks = [bad for url, bad in labelled if own(url) >= set(some)]
            if sum(marks) >= 15 and sum(marks) >= 0.7 * len(marks):
                confident.append(set(some))
    assert {"win", "cash"} in confident
    pages = [f"http://new.org/{'-'.join(some)}" for size in range(7) for some in combinations(words, size)]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in judge_urls(table, spark.createDataFrame(labelled, "url string, bad boolean"), {}, min_confidence=0.7, min_urls=15).collect()}
    assert found == {i: "block" if any(own(url) >= rule for rule in confident) else "allow" for i, url in enumerate(pages)}


def test_a_long_common_slug_is_mined_in_no_time(spark):
    slug = "-".join(f"w{k}x" for k in range(30))
    rows = [(f"http://a{i}.net/{slug}/{i}", True) for i in range(20)] + [(f"http://b{i}.net/news/{i}", False) for i in range(80)]
    # The same words, but as often in good URLs: bad only with one more.
    rows += [(f"http://c{i}.net/{slug.replace('x', 'y')}/{'more' if i < 30 else 'less'}/{i}", i < 30) for i in range(60)]
    rows += [(f"http://d{i}.net/more/{i}", False) for i in range(60)]
    pages = spark.createDataFrame([(1, f"http://e.net/{slug}"), (2, "http://e.net/w3x"), (3, "http://e.net/w3y"), (4, "http://e.net/w3y/more"), (5, "http://e.net/more")], "page_id long, url string")
    began = time.monotonic()
    found = judge_urls(pages, spark.createDataFrame(rows, "url string, bad boolean"), {}).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "allow", 4: "block", 5: "allow"}
    assert time.monotonic() - began < 120


def plain_targets(sizes: list[int], weights: list[int], share: float, most: float) -> list[float]:
    capped = set()
    while True:
        left = share * sum(sizes) - sum(most * sizes[i] for i in capped)
        weight = sum(weights[i % len(weights)] for i in range(len(sizes)) if i not in capped)
        targets = [most * s if i in capped else left * weights[i % len(weights)] / weight for i, s in enumerate(sizes)]
        over = {i for i, t in enumerate(targets) if t > most * sizes[i] + 1e-9}
        if over <= capped:
            return targets
        capped |= over


def test_mix_comes_near_its_targets(spark):
    counts = {"a": 300, "b": 900, "c": 50, "d": 400, None: 200}
    rows = [(1000 * k + i, " ".join(["w"] * (1 + i % 9)), s, "x") for k, (s, n) in enumerate(counts.items()) for i in range(n)]
    docs = spark.createDataFrame([*rows, (9, None, "a", "x"), (None, "", "b", "x")], "doc_id long, text string, source string, target string")
    found = mix_sources(docs, [3, 1, 2], share=1.5).toPandas()
    groups = found.groupby("source", dropna=False)
    sizes = groups["size"].sum()
    assert groups["target"].first().tolist() == pytest.approx(plain_targets(sizes.tolist(), [3, 1, 2], 1.5, 2.0))
    taken = (found["size"] * found["copies"]).groupby(found["source"], dropna=False).sum()
    assert (abs(taken / groups["target"].first() - 1) < 0.02).all() and found["copies"].max() <= 2
    assert len(found) == len(rows) + 2
    mixed = repeat_documents(docs, [3, 1, 2], share=1.5)
    assert mixed.columns == docs.columns and mixed.count() == found["copies"].sum()
    assert mix_sources(docs.limit(0), [1]).count() == 0


def test_vector_search_recall_and_ties(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(2000, 24))
    vectors[100:1100] = vectors[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9050, [0.0] * 24), (9100, [None] * 24), (9150, [float("nan")] * 24), (9200, [1.0, 2.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), lambda i: i % 50 == 0).toPandas()
    unit, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), []
    for i in range(0, 2000, 50):
        scores = np.round(unit @ unit[i], 12)
        scores[i] = -2
        best = np.lexsort((np.arange(2000), -scores))[:5]
        own = found[found["query_id"] == i].sort_values("rank")
        hits.append(len(set(own["vec_id"]) & set(best)) / 5)
        assert np.allclose(own["score"], scores[own["vec_id"]])
        if 100 <= i < 1100:
            assert own["vec_id"].tolist() == best.tolist()
    assert np.mean(hits) >= 0.9 and set(found["query_id"]) == set(range(0, 2000, 50))


def test_few_vectors_are_all_found(spark):
    df = spark.createDataFrame([(i, [float(i), 1.0, 0.0]) for i in range(4)], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in nearest_vectors(df, lambda i: i == 0).orderBy("rank").collect()] == [1, 2, 3]


def test_archives_of_both_versions_are_converted(spark, tmp_path):
    payload, block = b"\xff\x00" * 60, b"HTTP/1.1 200 OK\r\nContent-Length: 120\r\n\r\n"
    one, two = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n", b"2 0 test\nURL\n"
    record = block + payload
    first = b"filedesc://a 0.0.0.0 20260101000000 text/plain %d\n%s\nhttp://a/ 1.2.3.4 20260102030405 text/html %d\n%s\n" % (len(one), one, len(record), record)
    second = b"filedesc://b 0.0.0.0 20260101000000 text/plain 200 - - 0 b %d\n%s\nhttp://b/ 1.2.3.4 20260102030406 text/html 200 - - 0 b %d\n%s\n\nhttp://c/ 1.2.3.4 20260102030407 text/html 200 - - 9 b 2\nhi\n" % (len(two), two, len(record), record)
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(first)
    (tmp_path / "arc" / "b.arc").write_bytes(second)
    write_warc(mark_revisits(read_arc(spark, str(tmp_path / "arc")), F.col("url")), str(tmp_path / "warc"))
    found = {r.url: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {u: (r.record_type, r.payload_bytes) for u, r in found.items()} == {"http://a/": ("response", 120), "http://b/": ("revisit", 120), "http://c/": ("response", 2)}
    assert found["http://b/"].refers_to == found["http://a/"].record_id and found["http://b/"].payload_digest == found["http://a/"].payload_digest
    assert found["http://a/"].date == "2026-01-02T03:04:05Z"
    with pytest.raises(ValueError):
        list(arc_records(b"http://a/ 1.2.3.4 20260102030405 text/html 2\nhi\n"))


def test_damaged_archives_stop_nothing(spark, tmp_path):
    about = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    begin = b"filedesc://a 0.0.0.0 20260101000000 text/plain %d\n%s" % (len(about), about)
    block = b"HTTP/1.1 200 OK\r\n\r\n" + bytes(range(256)) * 4
    record = b"\nhttp://a/b c 1.2.3.4 20260102030405 text/html %d\n%s" % (len(block), block)
    (tmp_path / "arc").mkdir()
    packed = gzip.compress(begin) + gzip.compress(record) + gzip.compress(record)
    files = {
        "whole": packed, "short": begin + record + record[:-9], "cut": packed[:-40], "line": begin + b"\nhttp://a/ x\n", "junk": b"\x00\xff" * 50, "empty": b"",
        "version": begin.replace(b"\n1 0", b"\n7 0"),
    }
    for name, content in files.items():
        (tmp_path / "arc" / name).write_bytes(content)
    rows = read_arc(spark, str(tmp_path / "arc"))
    found = {n: [r.problem is None for r in rows.collect() if r.file.endswith("/" + n)] for n in files}
    assert found == {"whole": [True, True], "short": [True, False], "cut": [True, False], "line": [False], "junk": [False], "empty": [], "version": [False]}
    write_warc(mark_revisits(rows, F.struct("file", "record_id")), str(tmp_path / "warc"))
    read = read_warc(spark, str(tmp_path / "warc"))
    back = resolve_revisits(read).collect()
    # A capture that is stored four times has four identifiers; revisits know the size although HTTP declares none.
    assert len({r.record_id for r in back}) == 4 and {r.payload_bytes for r in back} == {1024} and {r.url for r in back} == {"http://a/b c"}
    assert sorted(r.record_type for r in back) == ["response"] + ["revisit"] * 3
    assert {r.payload_bytes for r in read.where("record_type = 'revisit'").collect()} == {None}
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "a.warc").write_bytes(b"WARC/1.1\r\nwarc-type: response\r\ncontent-length: 2\r\n\r\nhi\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nhi")
    assert [(r.payload_bytes, r.problem is None) for r in read_warc(spark, str(tmp_path / "bad")).collect()] == [(2, True), (None, False)]


def test_results_follow_their_calls(spark):
    call = lambda i, name, **arguments: {"arguments": arguments, "id": i, "name": name}
    said = lambda *calls: json.dumps({"tool_calls": calls, "content": "let me see"})
    result = lambda i, x: json.dumps({"tool_call_id": i, "content": x}, indent=1)
    rows = [
        (1, 0, "user", "{hi"), (1, 1, "tool", result("b", {"z": 1, "a": [True, None]})), (1, 2, "assistant", said(call("a", "add", y=1, x=2), call("b", "add", x="2", z=0), call("c", "sub"))),
        (1, 3, "tool", result("a", 3)), (1, 4, "tool", result("nobody", None)), (1, 5, "assistant", None), (None, None, None, None),
    ]
    messages = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, kind string")
    found = link_tool_calls(messages, {"add": {"x": "integer", "y": "integer?"}}).where("conv_id = 1").orderBy("position").collect()
    assert [(r.kind, r.call_id, r.linked, r.problems) for r in found] == [
        ("message", None, None, None), ("message", None, None, None), ("call", "a", True, []), ("call", "b", True, ["unknown z", "x is no integer"]),
        ("result", "b", True, None), ("call", "c", False, ["unknown tool"]), ("result", "a", True, None), ("result", "nobody", False, None), ("message", None, None, None),
    ]
    assert found[2].json == '{"arguments":{"x":2,"y":1},"id":"a","name":"add"}'
    assert found[4].json == '{"content":{"a":[true,null],"z":1},"role":"tool","tool_call_id":"b"}'
    assert link_tool_calls(messages.limit(0), {}).count() == 0


def test_objects_may_follow_white_space(spark):
    rows = [(1, 0, "assistant", ' \n{"tool_calls": [{"id": "a", "name": "add", "arguments": {}}]}'), (1, 1, "tool", '\r\n\t{"tool_call_id": "a", "content": 3}'), (1, 2, "user", " {hi")]
    found = link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), {"add": {}}).orderBy("position").collect()
    assert [(r.kind, r.call_id, r.linked) for r in found] == [("call", "a", True), ("result", "a", True), ("message", None, None)]
