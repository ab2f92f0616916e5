"""Repeated strings against looking at every string of every text, on made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from millrace.llm import byte_repeats

LENGTH = 40


@pytest.fixture(scope="module")
def rows():
    """Random texts, copies with a change, a passage that most share, periodic and odd texts, a repeated row."""
    rnd = random.Random(6)
    text = lambda n: "".join(rnd.choices("abcdé ü", k=n))
    texts = [text(rnd.choice([10, 60, 300, 900])) for _ in range(60)]
    passage = text(70)
    for t in texts[:20]:
        cut = rnd.randrange(len(t))
        texts += [t[:cut] + "X" + t[cut + 1 :], t[cut:]]
    texts += [text(rnd.randrange(50)) + passage + text(rnd.randrange(50)) for _ in range(40)]
    texts += [None, "", "z" * 39, "z" * 40, "y" * 41, "ab" * 300, "abc" * 100, "😀" * 20, text(30_000), texts[3]]
    return [(i, t) for i, t in enumerate(texts)] + [(7, texts[7])]


def _plain(rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[a : a + LENGTH] for _, b in texts for a in range(len(b) - LENGTH + 1))
    for i, b in texts:
        gone = [False] * len(b)
        for a in range(len(b) - LENGTH + 1):
            if seen[b[a : a + LENGTH]] > 1:
                gone[a : a + LENGTH] = [True] * LENGTH
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        yield i, len(b), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(b, gone) if not g)).hexdigest()


@pytest.mark.parametrize("batches", [1, 3])
def test_repeats_equal_looking_at_every_string(spark, rows, batches):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, text_key string")
    found = byte_repeats.repeated_bytes(docs, LENGTH, batches).collect()
    assert sorted(map(tuple, found)) == sorted(_plain(rows))


def test_hot_passages_are_dealt_to_many_tasks(spark, rows, monkeypatch):
    """With every key counted as heavy the result stays the same."""
    monkeypatch.setattr(byte_repeats, "HEAVY_SHARE", 0.0)
    monkeypatch.setattr(byte_repeats, "HEAVY_LEAST", 0)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, byte_repeats.repeated_bytes(docs, LENGTH, 2).collect())) == sorted(_plain(rows))


def test_texts_without_their_repeats(spark):
    shared = "0123456789" * 4
    docs = spark.createDataFrame([(1, f"{shared}one"), (2, f"two{shared}"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in byte_repeats.drop_repeated_bytes(docs, LENGTH).collect()} == {1: "one", 2: "two", 3: ""}
    assert byte_repeats.repeated_bytes(docs.limit(0), LENGTH).isEmpty()


def test_arrays_merge_when_they_are_equal(spark):
    index = byte_repeats.SuffixArrays()
    met = [index.add(spark.createDataFrame([(h,) for h in heads], "head long")) for heads in ([1, 1, 2], [2, 3], [4], [3, 5], [1, 6])]
    assert [size for size, _ in index.levels] == [4, 1]
    assert [sorted(map(tuple, m.collect())) for m in met] == [[(1, 2)], [(2, 2)], [], [(3, 2)], [(1, 3)]]
