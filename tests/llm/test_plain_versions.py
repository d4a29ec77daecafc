"""Corpus operators against plain Python versions of what they promise, on small made-up texts."""

import re

import numpy as np
import pytest
import xxhash

from vitalflow.llm import embeddings, licenses, packing, pii, queries, simhash

RNG = np.random.default_rng(12)

# made up for the test: invented addresses, numbers and notices between odd characters
PARTS = ["a.b@c.de", "x@y", "x@y.z.w,", "1.2.3.4", "256.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (456) 555-2186",
         "+12", "é", "漢字", "\n", "  ", "mit", "MIT", "License", "license:", "the", "Apache", "apache-license", "GENERAL", "general",
         "Public", "License.", "\t", "x@@y.de", "0", "12345678901234", ".", "-"]


@pytest.fixture(scope="module")
def texts():
    return [None, ""] + [RNG.choice(["", " "]).join(RNG.choice(PARTS, RNG.integers(1, 40))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def luhn(digits):
    total = sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def plain_spans(text):
    """Fixed patterns of personal data, one after the other."""
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15))
    return {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if valid(m)] for k, p, valid in kinds}


def test_personal_data_of_fixed_kinds(docs, texts):
    for r in pii.personal_data(docs).collect():
        plain = plain_spans(texts[r.doc_id])
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(len, plain.values()))
        assert set(sum(plain.values(), [])) <= set(r.spans.split(","))


def test_license_phrases(docs, texts):
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    for r in licenses.license_labels(docs).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        found = [(k, label) for label, p in phrases.items() for k in range(len(words)) if words[k:k + len(p)] == p]
        starts = [k for k, _ in found] or [None]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(found), min(starts), max(starts))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))


def test_fingerprints(docs, texts):
    for r in simhash.near_duplicates(docs).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r.fingerprint == f"{bits:016x}"


def test_embedding_groups(spark):
    base = RNG.normal(size=(25, 12))
    vectors = np.vstack([base, base + RNG.normal(scale=0.02, size=base.shape), base[:5]])
    order = RNG.permutation(len(vectors))
    df = spark.createDataFrame([(int(k), vectors[v].tolist()) for k, v in enumerate(order)], "vec_id long, embedding array<double>")
    unit = vectors[order] / np.linalg.norm(vectors[order], axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    root = list(range(len(order)))
    for _ in root:
        root = [min(root[j] for j in np.flatnonzero(row)) for row in close]
    assert {r.vec_id: r.component_id for r in embeddings.near_duplicates(df).collect()} == dict(enumerate(root))


def test_packing_is_close_to_its_bound(spark, texts):
    lengths = RNG.integers(1, 400, 600)
    df = spark.createDataFrame([(k, "word " * int(n)) for k, n in enumerate(lengths)], "doc_id long, text string").repartition(16)
    rows = packing.packed_documents(df, capacity=512).collect()
    sizes = np.array([r.length for r in rows])
    assert len({r.sequence_id for r in rows}) <= 1.02 * packing.lower_bound(sizes, 512) + 1


def test_held_out_labels_are_never_learned(spark, scratch, monkeypatch):
    rows = [(k, f"word{k % 7} text") for k in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 0, k % 2) for k, _ in rows], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    seen = []
    monkeypatch.setattr(queries.toxicity, "train", lambda docs, labels: seen.extend((docs, labels)))
    queries.toxicity_model(spark, scratch)
    for df in seen:
        assert 0 < df.count() < 200 and df.where(queries.held_out()).count() == 0
