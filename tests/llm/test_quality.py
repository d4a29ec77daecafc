"""The language model behind text quality, on made-up prose with a fixed word order."""

import numpy as np
import pytest

from vitalflow.llm import quality

RNG = np.random.default_rng(5)
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "su", "te") for b in ("n", "ra", "st", "vel", "x", "do")]


def prose(n):
    """Made up for the test: each word is followed by one of two others."""
    at, found = int(RNG.integers(len(WORDS))), []
    for _ in range(n):
        found.append(WORDS[at])
        at = (2 * at + int(RNG.integers(2))) % len(WORDS)
    return found


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, " ".join(prose(80)), "en") for k in range(240)]
    rows += [(1000 + k, " ".join(RNG.permutation(text.split())), "en") for k, text, _ in rows[200:]]
    rows += [(2000, None, None), (2001, "", "en"), (2002, "  \n", "xx"), (2003, "漢字 " * 50, "en"), (0, rows[0][1], "en")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)


def test_texts_with_shuffled_words_are_rejected(docs):
    found = {r.doc_id: r.kept for r in quality.rate(docs, docs.where("doc_id < 200").select("doc_id")).collect()}
    assert np.mean([found[k] for k in range(200, 240)]) > 0.9
    assert not any(found[k] for k in range(1200, 1240)) and not found[2003]


def test_joined_pairs_rate_like_those_that_workers_hold(docs, monkeypatch):
    trusted = docs.where("doc_id < 200").select("doc_id")
    held = sorted((r.doc_id, r.perplexity) for r in quality.rate(docs, trusted).collect())
    monkeypatch.setattr(quality, "PAIRS", 1)
    monkeypatch.setattr(quality, "SENT_IDS", 0)
    joined = sorted((r.doc_id, r.perplexity) for r in quality.rate(docs, trusted).collect())
    assert len(held) == docs.count() and np.allclose(held, joined, rtol=1e-5)


def test_probabilities_after_each_word_sum_to_one(spark):
    texts = spark.createDataFrame([("A cat saw a dog. A dog saw one cat, and a cat ran.",), ("The dog ran. A cat ran.",)], "text string")
    model, _ = quality.train(texts)
    places = np.arange(len(model.total))
    for first in places:
        pairs = first << quality.BITS | places
        at = quality.find(model.frequent, pairs)
        bonus = model.bonus(pairs, np.where(at < 0, 0, model.seen[at]))
        alike = np.take([1, *model.rare, 1], np.minimum(places, quality.FIRST))
        assert np.exp(model.unseen(pairs) + bonus) @ alike == pytest.approx(1)


def test_packed_pairs_take_few_bytes_and_come_back_whole():
    pairs = np.sort(RNG.integers(0, 2**36, 300_000))
    doc, times = RNG.integers(0, 1000, len(pairs)), 1 + RNG.integers(0, 50, len(pairs)) // 49
    borders = np.quantile(pairs, np.arange(1, 32) / 32).astype(np.int64)
    part, size, packed = (column.to_pylist() for column in quality.pack_ranges(borders, pairs, doc, times))
    assert part == list(range(32)) and sum(len(place) for row in packed for place in row) < 4.5 * len(pairs)
    found = np.concatenate([quality.unpack(row, n) for row, n in zip(packed, size)], axis=1)
    assert np.array_equal(found, [pairs, doc, times])
    part, size, packed = (column.to_pylist() for column in quality.pack_ranges(borders, pairs[:0], doc[:0]))
    assert (part, size) == ([0], [0]) and quality.unpack(packed[0], 0).shape == (2, 0)
