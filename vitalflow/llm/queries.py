"""Corpus jobs: each takes ``(spark, folder)`` and returns a DataFrame over the whole tables of the folder."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm import (bpe, embeddings, exact_dedup, licenses, packing, pii, simhash, toxicity, trie, urls,
                           whitening)
from vitalflow.llm import quality as perplexity
from vitalflow.llm.tables import read_table, stored


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, for every document."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.personal_data(read_table(spark, folder, "documents"))


#: Documents are dealt to this many folds by a checksum of their id; the first is held out for measuring scores.
FOLDS = 5


def held_out() -> Column:
    """Whether a document is held out from learning."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % FOLDS == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """The toxicity classifier learned from all but the held-out documents."""
    learned = [read_table(spark, folder, name).where(~held_out()) for name in ("documents", "labels")]
    return toxicity.train(*learned)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether it was held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out().alias("held_out"))
    scored = toxicity.score(docs, toxicity_model(spark, folder))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.packed_documents(read_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, with digests of the ids and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    return licenses.license_labels(read_table(spark, folder, "documents"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return embeddings.near_duplicates(read_table(spark, folder, "embeddings"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under text that reviewers trust, and whether it is kept."""
    good = read_table(spark, folder, "labels").where("quality = 1").where(~held_out())
    return perplexity.rate(read_table(spark, folder, "documents"), good)


#: Embedding components are put on a grid of whole numbers: so many to one, counted from an offset, within a range.
GRID, GRID_ZERO, GRID_RANGE = 64, 1_000_000, 2.0**40


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first whitened components of every embedding on a grid, fitted on its distinct vectors.

    ``deviation`` is the exact squared distance from the mean, times the square of
    the ``n`` fitted vectors; null where it exceeds a long.
    """
    rows = read_table(spark, folder, "embeddings").where(whitening.usable(F.col("embedding")))

    def on_grid(c: Column) -> Column:
        scaled = F.floor(F.greatest(F.least(c.cast("double") * GRID, F.lit(GRID_RANGE)), F.lit(-GRID_RANGE)))
        return (scaled + GRID_ZERO).cast("double")

    rows = rows.select("vec_id", F.transform("embedding", on_grid).alias("x"))
    model = whitening.fit(rows.select("x").distinct(), "x")
    n, total, explained = (model.n, model.total.tolist(), model.explained.tolist()) if model else (0, [], [])

    def gap(x: Column, s: Column) -> Column:
        return F.try_subtract(F.try_multiply(x.cast("long"), F.lit(n).cast("long")), s)

    sums = F.array(*(F.lit(int(t)).cast("long") for t in total)).cast("array<long>")
    deviation = F.aggregate(F.zip_with("x", sums, gap), F.lit(0).cast("long"), lambda done, g: F.try_add(done, F.try_multiply(g, g)))
    found = whitening.whiten(rows.withColumn("deviation", deviation), model, "x")
    found = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return found.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        F.get(shares, F.col("at")).alias("explained"), F.lit(model.error if model else None).cast("double").alias("identity_error"))


#: Hosts and paths whose pages are taken or left out.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(pa.table(dict(zip(("host", "path", "verdict"), map(list, zip(*URL_RULES))))))
    return urls.judge(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


#: Conversations in a row that begin like the first of them, and the most turns taken from it less one.
BRANCHES, HEADS = 20, 4


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Prefix trie of branched conversations.

    Each conversation begins with up to three turns of the first of its row of
    ``BRANCHES``, as if users had gone on from there, and goes on with its own later turns.
    """
    own = stored(trie.grouped_turns(read_table(spark, folder, "conversations")), "conversation_turns")
    head = own.where(F.col("id") % BRANCHES == 0).select(F.col("id").alias("base"), F.slice("turns", 1, HEADS - 1).alias("head"))
    taken = (F.crc32(F.col("id").cast("string")) % HEADS).cast("int")
    own = own.withColumn("base", F.col("id") - F.col("id") % BRANCHES).withColumn("taken", taken)
    begun = F.coalesce(F.slice("head", F.lit(1), F.col("taken")), F.slice("turns", 1, 0))
    turns = F.concat(begun, F.slice("turns", F.col("taken") + 1, F.size("turns")))
    return trie.prefix_trie(own.join(head, "base", "left").select("id", turns.alias("turns")))
