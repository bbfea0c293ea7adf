"""Periodic runs against their definition, on made-up word sequences."""

import random

import numpy as np
import pytest

from hedonic.llm.periodic_runs import find_runs, lyndon_lengths, periodic_runs, run_digests


def runs_by_definition(words):
    """Every run of at least four periods and six words, found by trying all periods."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = any(all(words[i] == words[i + p] for i in range(start, start + length - p))
                          for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_words_by_definition():
    draw = random.Random(1)
    for _ in range(500):
        letters = [draw.randint(1, 3) for _ in range(draw.randint(1, 25))]
        ranks = (np.unique(letters, return_inverse=True)[1] + 1).tolist()
        expected = []
        for i in range(len(ranks)):
            end = i + 1
            while end < len(ranks) and ranks[i:] < ranks[end:]:
                end += 1
            expected.append(end - i)
        assert lyndon_lengths(ranks) == expected


def test_runs_by_definition():
    draw = random.Random(2)
    for _ in range(500):
        texts = []
        for _ in range(draw.randint(1, 4)):
            words = []
            for _ in range(draw.randint(0, 6)):
                words += [draw.randint(0, 3) for _ in range(draw.randint(1, 6))] * draw.randint(1, 7)
            texts.append(words)
        bounds = np.cumsum([0, *map(len, texts)])
        words = np.array([w for t in texts for w in t], np.int32)
        if len(words):
            expected = [(s + start, n, p) for s, t in zip(bounds.tolist(), texts) for start, n, p in runs_by_definition(t)]
            assert list(map(tuple, find_runs(words, bounds).tolist())) == expected


def test_rows_of_every_kind(spark):
    long_text = " ".join(["left", "right"] * 30_000)
    texts = ["a b c a b c a b c a b c d", None, "", " \t\n", "x x x x x x", "x x x x x", "\u00a0 \u00a0 ja\tja ja\nja ja ja",
             long_text, long_text]
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, _best string")
    found = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert [tuple(r) for r in found[0]["runs"]] == [(0, 12, 3)] and found[0]["collapsed"] == "a b c d"
    assert all(found[i]["runs"] == [] and found[i]["collapsed"] == "" for i in (1, 2, 3))
    assert found[4]["collapsed"] == "x" and found[5]["collapsed"] == "x x x x x"
    assert found[6]["collapsed"] == "\u00a0 \u00a0 ja"  # a no-break space is part of a word
    assert [tuple(r) for r in found[7]["runs"]] == [(0, 60_000, 2)] and found[8]["collapsed"] == "left right"
    short = {r["doc_id"]: r for r in run_digests(periodic_runs(docs)).collect()}
    assert short[0]["exponent_milli"] == 4000 and short[1]["start"] is None and short[1]["n_runs"] == 0
    assert periodic_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(docs, min_periods=2)
