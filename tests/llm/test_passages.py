"""Operators that find text in other texts, against brute force over small made-up documents."""

import hashlib
import random
import re

import numpy as np
import pytest

from tidemark.llm import suffix_dedup
from tidemark.llm.decontamination import find_contamination
from tidemark.llm.jaccard_join import needed_matches, similar_documents
from tidemark.llm.suffix_dedup import PASSAGE, Suffix, merge, read_run, remove_repeats, write_run


def words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def test_contamination_equals_a_search_for_every_window(spark, texts):
    rng = random.Random(1)
    items = [" ".join(words(rng, n)) for n in (30, 12, 10, 4)] + ["", None, "Ünï CODE"]
    odd = ["", None, "...", "one"]
    docs = odd + [" ".join(words(rng, 20)) + "; " + items[i % 4].upper().replace(" ", ", ") + " " + " ".join(words(rng, 9)) for i in range(8)]
    docs += [" ".join(items[0].split()[:9]), " ".join(items[0].split()[5:16]), "an ünï\n\ncode", "ünï codes", items[1] + " " + items[2]]
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in enumerate(items)], "item_id bigint, text string, n_hit int")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})

    def split(t):
        return pattern.findall((t or "").translate(lower))

    for size in (1 << 20, 100):  # one automaton, and several in turn
        found = {r.doc_id: r for r in find_contamination(texts(docs), benchmark, block_bytes=size).collect()}
        assert len(found) == len(docs)
        for number, doc in enumerate(docs, 1):
            w, hit, owners = split(doc), set(), set()
            for i, item in enumerate(map(split, items)):
                for part in [item[k:k + 10] for k in range(max(1, len(item) - 9))] if item else []:
                    for at in range(len(w) - len(part) + 1):
                        if w[at:at + len(part)] == part:
                            hit |= set(range(at, at + len(part)))
                            owners.add(str(i))
            r = found[number]
            assert (r.n_words, r.n_hit, r.items) == (len(w), len(hit), sorted(owners))
            assert sum(len(split(doc[s.start:s.end])) for s in r.spans) == len(hit)


def test_contamination_of_empty_tables(spark, texts):
    empty = spark.createDataFrame([], "item_id bigint, text string")
    assert find_contamination(texts(["some text"]), empty).first().n_hit == 0
    assert find_contamination(texts([]), empty).count() == 0


def brute_removal(values):
    data = [(t or "").encode() for t in values]
    seen = {}
    for d in data:
        for i in range(len(d) - PASSAGE + 1):
            seen[d[i:i + PASSAGE]] = seen.get(d[i:i + PASSAGE], 0) + 1
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - PASSAGE + 1):
            if seen[d[i:i + PASSAGE]] > 1:
                gone[i:i + PASSAGE] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone])
        yield len(d), int(gone.sum()), int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()), hashlib.sha256(kept).hexdigest()


def test_repeats_are_removed_as_a_search_of_every_passage_says(texts, monkeypatch):
    rng = random.Random(2)
    long = [" ".join(words(rng, 300, 5000)) for _ in range(6)]
    near = [long[0][:k] + "#" + long[0][k + 1:] for k in (100, 399, 400, 700, 1200)]
    docs = ["", None, "short", "a" * 399, "b" * 400, "b" * 401, "ab" * 600, "ÄÖ" * 300, *long, long[1], long[1][:399], long[1][:400],
            long[2][7:450] + long[3][:500], long[4] + long[4], *near, "x" + "ÄÖ" * 150, "dropped " * 80]
    monkeypatch.setattr(suffix_dedup, "RANGE_BYTES", 20_000)  # several ranges
    found = sorted(remove_repeats(texts(docs)).collect(), key=lambda r: r.doc_id)
    assert [(r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256) for r in found] == list(brute_removal(docs))
    assert remove_repeats(texts([])).count() == 0


def removed_by_words(values, words):
    """Bytes to take out of each text: a passage ends after so many whole words or 400 bytes, whichever comes first."""
    data, seen = [t.encode() for t in values], {}
    for number, d in enumerate(data):
        whole = [m.span() for m in re.finditer(rb"[^\x00-\x20]+", d)]
        for at in range(len(d)):
            ends = [end for start, end in whole if start >= at][words - 1:words]
            end = min([at + PASSAGE, *ends])
            if end <= len(d):
                seen.setdefault(d[at:end], []).append((number, at, end))
    gone = [np.zeros(len(d), bool) for d in data]
    for places in seen.values():
        for number, at, end in places if len(places) > 1 else []:
            gone[number][at:end] = True
    return [int(g.sum()) for g in gone]


@pytest.mark.parametrize("chunk", [1 << 20, 150])
def test_passages_of_a_number_of_words_are_removed(texts, monkeypatch, chunk):
    monkeypatch.setattr(suffix_dedup, "CHUNK", chunk)  # with 150, passages cross the borders of chunks
    rng = random.Random(6)
    shared = " ".join(words(rng, 51, 900))
    own = [" ".join(words(rng, 60, 90_000)) for _ in range(9)]
    fifty = " ".join(words(rng, 50, 900))
    docs = [f"{own[0]} {shared} {own[1]}", f"{own[2]}\n{shared}\n{own[3]}", f"{own[4]} {fifty} {own[5]}", f"{own[6]}\n{fifty}\n{own[7]}"]
    assert len(shared) < 300
    letters = " ".join(rng.choice("abcdefgh") for _ in range(60))
    docs += [letters, f"x{letters} y", f"{own[8]} {letters}", "long" * 120, "a " + "long" * 120, "", "one", " ".join(["same"] * 60),
             f"cut{shared}", f"{shared}s end", shared[1:] + " and " + own[0][:90], "\t " * 210]
    found = {r.doc_id: r for r in remove_repeats(texts(docs), words=51).collect()}
    assert [found[i].n_removed for i in range(1, len(docs) + 1)] == removed_by_words(docs, 51)
    assert all(shared not in found[i].kept for i in (1, 2)) and all(fifty in found[i].kept for i in (3, 4))


def test_runs_merge_to_sorted_order_with_exact_shared_lengths():
    rng = random.Random(3)
    some = [Suffix(bytes(rng.choice(b"ab") for _ in range(rng.randrange(12))), b"", False, i, i) for i in range(300)]
    parts = [sorted(some[i::7]) for i in range(7)] + [[]]
    merged = list(merge([read_run(write_run(p)) for p in parts]))
    assert [s.text for _, s in merged] == sorted(s.text for s in some)
    assert sorted(s.whole for _, s in merged) == list(range(300))
    for (_, a), (n, b) in zip(merged, merged[1:]):
        assert a.text[:n] == b.text[:n] and (n == min(len(a.text), len(b.text)) or a.text[n] != b.text[n])


@pytest.mark.parametrize("block", [1024, 8])
def test_similar_documents_equal_all_pairs(texts, monkeypatch, block):
    from tidemark.llm import jaccard_join
    monkeypatch.setattr(jaccard_join, "GROUP_BLOCK", block)  # with 8, groups are compared in pairs of blocks
    monkeypatch.setattr(jaccard_join, "BUCKET_BLOCK", block)
    rng = random.Random(4)
    base = [words(rng, 120, 5000) for _ in range(4)]
    docs = ["", None, "!", "one", "One", "one two", "a b c d e"]
    for b in base:
        for _ in range(12):
            changed = list(b)
            for at in rng.sample(range(120), rng.randrange(4)):
                changed[at] = "new"
            docs.append(" ".join(changed))
    sets = []
    for d in docs:
        w = re.findall(r"\w+", (d or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    alike = [[bool(a) and i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    classes = list(range(len(docs)))
    for _ in docs:
        classes = [min([classes[i], *(classes[j] for j, yes in enumerate(row) if yes)]) for i, row in enumerate(alike)]
    found = sorted(similar_documents(texts(docs)).collect(), key=lambda r: r.doc_id)
    assert [(r.class_id - 1, r.n_links) for r in found] == [(c, sum(row)) for c, row in zip(classes, alike)]


def test_pruning_keeps_pairs_at_the_threshold():
    needed = needed_matches(0.8, 1e-3)
    assert needed == sorted(needed) and needed[-1] < 0.8 * 128 and needed[0] > 8
