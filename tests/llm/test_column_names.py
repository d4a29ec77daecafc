"""Inputs that already have columns named like the results."""

import pytest

from vitalflow.llm import bpe, licenses, packing, quality, simhash, toxicity

NAMES = ("Score", "fingerprint", "n_words", "phrases", "notices", "ids", "perplexity", "sequence_id", "offset")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, k % 2 == 0, *["old"] * len(NAMES)) for k, text in enumerate(["MIT License", None, "", "some more words here"])]
    return spark.createDataFrame(rows, "doc_id long, text string, counted boolean, " + ", ".join(f"{n} string" for n in NAMES))


def check(df, *results):
    names = [c.lower() for c in df.columns]
    assert len(names) == len(set(names)) and {*results, "doc_id"} <= set(names)
    rows = df.collect()
    assert len(rows) == 4 and all(r[name] != "old" for r in rows for name in results)


def test_results_take_the_place_of_columns_with_their_names(docs):
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    check(toxicity.score(docs, toxicity.train(docs.select("doc_id", "text"), labels)), "score")
    check(simhash.fingerprints(docs), "fingerprint")
    check(licenses.find_licenses(docs), "n_words", "phrases", "notices")
    check(quality.perplexities(docs, *quality.train(docs)), "perplexity")
    encoded = bpe.encode(docs)
    check(encoded, "ids")
    check(bpe.decode(encoded.withColumnRenamed("offset", "text")), "text")
    pieces = docs.selectExpr("doc_id", "cast(1 + doc_id as long) as length", "sequence_id", "offset")
    check(packing.pack(pieces, 8), "sequence_id", "offset")
