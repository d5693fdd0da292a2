"""Nearest neighbours against all pairs, and archives against the pages they were written from."""

import base64
import gzip
import hashlib
import random

import numpy as np
import pytest

from tidemark.llm import neighbours, warc
from tidemark.llm.neighbours import nearest_neighbours
from tidemark.session import fresh_path


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1.0) for i, v in rows],
                                 "vec_id bigint, embedding array<float>, score double")


@pytest.mark.parametrize("norms", [False, True])
def test_recall_against_all_pairs(spark, monkeypatch, norms):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 300)  # several cuts for few rows
    rng = np.random.default_rng(1)
    x = rng.standard_normal((3000, 24))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x = (x * rng.uniform(0.5, 2, (3000, 1)) if norms else x).astype(np.float32).astype(np.float64)
    table = vectors(spark, enumerate(x.tolist()))
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).collect():
        found.setdefault(r.query, {})[r.rank] = (r.neighbour, r.score)
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for q, ranked in found.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        assert sorted(ranked) == list(range(1, 11)) and all(abs(scores[i] - s) < 1e-12 for i, s in ranked.values())
        assert [(-s, i) for i, s in (ranked[k] for k in range(1, 11))] == sorted((-s, i) for i, s in ranked.values())
        hits += len({i for i, _ in ranked.values()} & set(np.argsort(-scores)[:10].tolist()))
    assert hits / (10 * len(found)) >= 0.9


def test_copies_and_vectors_that_take_no_part(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 16)  # the copies' bucket is split
    odd = [(1, None), (2, [0, 0]), (3, [None, 1]), (4, [float("nan"), 1]), (5, [float("inf"), 1]), (6, [])]
    table = vectors(spark, odd + [(i, [1, 1]) for i in range(20, 90)] + [(7, [1, 0])])
    found = nearest_neighbours(table, table.where("vec_id in (1, 2, 3, 4, 5, 6, 20, 60)"), 3).collect()
    assert sorted((r.query, r["rank"], r.neighbour, r.score) for r in found) == [
        (20, 1, 21, 2.0), (20, 2, 22, 2.0), (20, 3, 23, 2.0), (60, 1, 20, 2.0), (60, 2, 21, 2.0), (60, 3, 22, 2.0)]
    few = vectors(spark, [(1, [1, 2]), (2, [2, 1])])
    assert [tuple(r) for r in nearest_neighbours(few, few.where("vec_id = 1"), 20).collect()] == [(1, 1, 2, 4.0)]
    assert nearest_neighbours(vectors(spark, odd), vectors(spark, odd), 3).count() == 0


def test_close_neighbours_are_found_in_few_buckets(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 60)
    compared = spark.sparkContext.accumulator(0)
    best_of = neighbours.best_of

    def counted(group, k):
        asks = int(np.sum(group.column("asks").to_numpy()))
        compared.add(asks * (len(group) - asks))
        return best_of(group, k)

    monkeypatch.setattr(neighbours, "best_of", counted)
    rng = np.random.default_rng(2)
    x = np.repeat(rng.standard_normal((100, 24)), 30, axis=0) + rng.normal(0, 0.1, (3000, 24))
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32).astype(np.float64)
    table = vectors(spark, enumerate(x.tolist()))
    asked = range(0, 3000, 10)
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 10 = 0"), 10).collect():
        found.setdefault(r.query, set()).add(r.neighbour)
    assert all(len(found[q]) == 10 for q in asked)
    best = {q: set(np.argsort(-np.where(np.arange(3000) == q, -9, x @ x[q]))[:10].tolist()) for q in asked}
    assert sum(len(found[q] & best[q]) for q in asked) >= 0.9 * 10 * len(asked)
    assert 0 < compared.value < 0.2 * len(asked) * 3000


def test_vectors_of_another_length_take_no_part(spark):
    table = vectors(spark, [(1, [1, 2]), (2, [2, 1]), (3, [9, 9, 9]), (4, [5]), (5, [1, 1])])
    found = sorted(tuple(r) for r in nearest_neighbours(table, table.where("vec_id in (1, 3)"), 20).collect())
    assert found == [(1, 1, 2, 4.0), (1, 2, 5, 3.0)]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_pages_survive_the_round_trip(spark):
    rng = random.Random(6)
    long = "".join(rng.choice("abc äöü中\r\n\r\n<p>") for _ in range(60_000))
    html = ["", None, "x", "x", long, long, "WARC/1.1\r\n\r\n", "中" * 20_000, "x", "0\r\n\r\n"]
    urls = ["http://a.example/", None, "http://b.example/\r\nWARC-Type: warcinfo", *["http://c.example/"] * 7]
    pages = spark.createDataFrame([(i, u, h, "k") for i, (u, h) in enumerate(zip(urls, html))], "page_id bigint, url string, html string, record string")
    path = fresh_path(spark, "archives")
    warc.write_archives(pages, path)
    found = {int(r.record): r for r in warc.read_archives(spark, path).collect()}
    assert sorted(found) == list(range(len(html)))
    for i, h in enumerate(html):
        payload, last = (h or "").encode(), max(j for j, other in enumerate(html) if (other or "") == (h or ""))
        r = found[i]
        assert (r.payload_bytes, r.payload_digest, r.problem) == (len(payload), digest(payload), None)
        assert (r.type, r.refers_to) == (("response", None) if i == last else ("revisit", str(last)))


def test_repeated_pages_are_read_once_and_other_texts_of_an_id_stay_apart(spark):
    long = "long text " * 9000
    pages = spark.createDataFrame([(1, None, long), (1, None, long), (1, None, "x"), (2, None, "x"), (2, None, "x")], "page_id bigint, url string, html string")
    path = fresh_path(spark, "archives")
    warc.write_archives(pages, path)
    found = sorted((r.record, r.payload_bytes, r.type, r.refers_to, r.problem) for r in warc.read_archives(spark, path).collect())
    assert found == [("1", 1, "revisit", "2", None), ("1", 90_000, "response", None, None), ("2", 1, "response", None, None)]


def test_segments_in_any_order_and_missing_ones():
    payload = ("long text " * 9000).encode()
    archive = b"".join(r.encode() + warc.END for r in warc.page_records("7", "http://a.example/", payload, None, "2024-05-01T12:00:00Z"))
    parts = [{"number": int(h["warc-segment-number"]), "block": b} for h, b in warc.records_of(archive)]
    total = sum(len(p["block"]) for p in parts)
    assert len(parts) > 2 and warc.joined(parts[::-1], total, warc.payload_digest(payload)) == (len(payload), None)
    assert warc.joined(parts[:-1], total, "")[1] == warc.joined(parts[1:], total, "")[1] == "segments are missing"
    assert warc.joined(parts, total, "other")[1] == "the digest differs"


def test_records_hold_the_headers_that_the_format_requires():
    for payload, response in ((b"x", None), (b"x", "8"), (b"x" * 100_000, None)):
        archive = b"".join(r.encode() + warc.END for r in warc.page_records("7", "http://a.example/", payload, response, "2024-05-01T12:00:00Z"))
        for head, block in warc.records_of(archive):
            assert {"warc-type", "warc-record-id", "warc-date", "content-length"} <= set(head) and head["warc-date"] == "2024-05-01T12:00:00Z"
            assert (head.get("content-type") == "application/http; msgtype=response") == (head["warc-type"] != "continuation")
            assert int(head["content-length"]) == len(block)


def test_empty_tables(spark):
    path = fresh_path(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0
    assert list(warc.records_of(gzip.decompress(gzip.compress(b"")))) == []
