"""URL lists, conversation tries and whitening against plain versions, on small made-up tables with odd rows."""

import hashlib
import re
from zlib import crc32

import numpy as np
import pytest

from vitalflow.llm import queries, trie, urls, whitening

RNG = np.random.default_rng(7)


def plain_verdict(url, rules):
    """Host, path, rule and verdict of one URL."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].translate({c: c + 32 for c in range(65, 91)}), found[2]) if found else ("", "")
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
            if found and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


# made up for the test: nulls, repeated rows, odd and very long URLs
URLS = [None, "", "no url", "http://", "https://WWW.Example.com/en/x?a=/es/#b", "https://example.com/en/", "http://example.com/de/",
        "http://a.example.com/en/1", "http://xcom/", "http://com/", "http://com", "x://b.net/es/1", "x://b.net/fr", "x://net/fr/#://",
        "http://.com/", "http://com./", "http://ü.net/es/Ü", "http://a.net/" + "es/" * 20_000, "http://" + "a." * 5_000 + "com/a\nb"]


def test_urls_against_all_rules(spark):
    rows = [(k, u, "mine", 5) for k, u in enumerate([*URLS, *URLS[:6]])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, by int")
    long_list = [(f"h{k}.net", "/" * (k % 2), "block") for k in range(3000)] + [("net", "", "allow"), ("net", "", "block")]
    for rules in (queries.URL_RULES, long_list):
        listed = spark.createDataFrame(rules, "host string, path string, verdict string")
        found = {r.page_id: r for r in urls.judge(pages, listed).collect()}
        for page, url, _, by in rows:
            r = found.pop(page)
            assert (r.host, r.path, r.rule, r.verdict, r.by) == (*plain_verdict(url, rules), by)
        assert not found
    assert urls.judge(pages.limit(0), listed).count() == 0
    assert {r.verdict for r in urls.judge(pages, listed.limit(0)).collect()} == {"allow"}


def test_filter_passes_all_listed_and_few_others(spark):
    listed = spark.range(20_000).selectExpr("concat('h', id, '.org/') as entry")
    table = urls.bloom_filter(listed)
    other = spark.range(20_000).selectExpr("concat('other', id, '.org/') as entry")
    for texts, low, high in ((listed, 1, 1), (other, 0, 0.03)):
        spots = texts.select(urls._spot(texts.entry, len(table)).alias("s")).select("s.*").toPandas()
        assert low <= urls.may_hold(table, spots["block"].to_numpy(), spots["bits"].to_numpy()).mean() <= high


def plain_trie(convs):
    """Nodes of ``{id: turns}`` by looking at every beginning of every conversation."""
    members, ends = {}, {}
    for conv, turns in convs.items():
        ends.setdefault(tuple(turns), []).append(conv)
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for node, convs_in in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        rows.append((min(convs_in), len(node), min(members[node[:-1]]) if node else None, len(convs_in), len(children), leaves, saved,
                     hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture()
def conversations(spark):
    # made-up turns: many equal beginnings, one group of equal conversations, missing and repeated values
    said = [("user", "hi there"), ("user", "hi"), ("bot", "hi there"), (None, "x  y\tz"), ("user", None), ("", "")]
    rows = [(c, t, *said[k]) for c in range(150) for t, k in enumerate(RNG.integers(0, len(said), RNG.integers(1, 6)))]
    rows += [(c, t, "user", "same") for c in range(200, 330) for t in (0, 1)]
    rows += [(400, None, "user", "first"), (400, 0, "user", "then"), (401, 3, "user", "again"), (401, 3, "user", "again")]
    rows += [(500, t, "user", f"turn {t}") for t in range(40)] + [(c, 0, "user", "alone") for c in range(601, 620)]
    return rows, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)


@pytest.mark.parametrize("shards", [1, 7, 60])
def test_trie_against_all_beginnings(spark, conversations, shards):
    rows, df = conversations
    convs = {}
    for c, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        convs.setdefault(c, []).append((role or "", text or ""))
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", shards)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        found = [tuple(r) for r in trie.prefix_trie(trie.grouped_turns(df)).collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(found, key=str) == plain_trie(convs)
    if shards == 1:
        assert trie.prefix_trie(trie.grouped_turns(df.limit(0))).count() == 0


def test_branched_conversations(spark, conversations, scratch):
    rows, df = conversations
    df.write.parquet(f"{scratch}/conversations.parquet")
    own = {}
    for c, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own.setdefault(c, []).append((role or "", text or ""))
    taken = {c: crc32(str(c).encode()) % 4 for c in own}
    convs = {c: own.get(c - c % 20, [])[:taken[c]] + own[c][taken[c]:] for c in own}
    assert any(not turns for turns in convs.values())
    assert sorted((tuple(r) for r in queries.conversation_trie(spark, scratch).collect()), key=str) == plain_trie(convs)


def whitened(spark, folder, vectors):
    spark.createDataFrame([(k, v, 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>, n int") \
        .repartition(6).write.parquet(f"{folder}/embeddings.parquet")
    return queries.whitened_embeddings(spark, folder).collect()


def test_whitening_against_a_direct_decomposition(spark, scratch):
    vectors = (RNG.normal(size=(400, 24)) * RNG.uniform(0.1, 2, 24)).astype(np.float32).tolist()
    odd = [None, [None] * 24, [float("nan")] * 24, [float("inf")] * 24]
    rows = whitened(spark, scratch, vectors + vectors[:100] + odd)
    x = np.floor(64 * np.array(vectors).astype(float)) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(rows) == 500 * 16 and {r.n for r in rows} == {400} and rows[0].identity_error < 1e-9
    sums = x.sum(axis=0).astype(int).tolist()
    signs = {}
    for r in rows:
        own = x[r.vec_id % 400]
        assert r.deviation == sum((400 * int(a) - s) ** 2 for a, s in zip(own, sums))
        k = -r.component
        expected = (own - x.mean(axis=0)) @ axes[:, k] / np.sqrt(values[k])
        sign = signs.setdefault(k, np.sign(expected * r.whitened))
        assert abs(r.whitened - sign * expected) < 1e-8 and abs(r.explained - values[k] / values.sum()) < 1e-12


def test_whitening_of_few_equal_or_no_vectors(spark, scratch):
    rows = whitened(spark, f"{scratch}/a", [[1.0, 2.0, 3.0]] * 5)
    assert len(rows) == 15 and {(r.n, r.deviation, r.whitened) for r in rows} == {(1, 0, None)}
    rows = whitened(spark, f"{scratch}/b", [[1.0, 2.0], [3.0, 3.0], [1e30, 0.0]])
    assert len(rows) == 6
    assert whitened(spark, f"{scratch}/c", [None]) == []


def test_spectrum_updates_and_merges():
    for dims, n in ((1, 4), (6, 3), (6, 200), (30, 12)):
        x = RNG.integers(0, 4, (n, dims)).astype(float)
        x[:, -1] = x[:, 0]
        parts = [whitening.Spectrum(dims) for _ in range(3)]
        for k, row in enumerate(x):
            parts[k % 3].add(row)
        for other in parts[1:]:
            parts[0].merge(other)
        apart = x - x.mean(axis=0)
        found = parts[0]
        assert found.n == n and np.allclose(found.vectors * found.values @ found.vectors.T, apart.T @ apart, atol=1e-9)
        assert np.allclose(found.vectors.T @ found.vectors, np.eye(dims), atol=1e-12)
