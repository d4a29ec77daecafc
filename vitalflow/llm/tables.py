"""Shared steps of the corpus jobs: reading tables and linking rows into groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.workspace import stored


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def beside_text(df: DataFrame, text_col: str, *results: str) -> DataFrame:
    """``(row, text)``: all other columns of ``df`` as a struct, and its text, a missing one as empty.

    Columns named like one of the ``results``, in any case, are left out: the result takes their place.
    """
    taken = {name.lower() for name in (text_col, *results)}
    return df.select(F.struct(*[c for c in df.columns if c.lower() not in taken]).alias("row"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def union_all(parts: list[DataFrame]) -> DataFrame:
    """The rows of all ``parts``, matched by position."""
    return reduce(DataFrame.union, parts)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``: equal roots mean one component.

    Every node hooks onto the neighbour with the smallest hash, two further
    hops shorten the chains, and the links are then renamed to what their ends
    hook onto.  Each pass at least halves the nodes left in a component on
    average, and nothing but grouped minima and joins touches the links, so a
    node with very many neighbours is spread over tasks.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    live = stored(both.where("a <> b").distinct(), "links")
    labels = None
    while not live.isEmpty():
        nearest = F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("node")))
        hook = live.groupBy("a").agg(nearest.alias("m")).select(
            F.col("a").alias("node"),
            F.when(F.xxhash64("a") <= F.col("m.h"), F.col("a")).otherwise(F.col("m.node")).alias("root"))
        hook = stored(hook, "hooks")
        for _ in range(2):
            hook = follow(hook, hook)
        hook = stored(hook, "hooks")
        if labels is None:
            labels = hook
        else:
            labels = stored(follow(labels, hook), "labels")
        live = live.join(hook.toDF("a", "ra"), "a").join(hook.toDF("b", "rb"), "b")
        live = stored(live.where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(),
                      "links")
    if labels is None:
        return live.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels


def follow(labels: DataFrame, hook: DataFrame) -> DataFrame:
    """``labels (node, root)`` with each root replaced by what ``hook`` maps it to, if anything."""
    onward = hook.select(F.col("node").alias("root"), F.col("root").alias("next"))
    return labels.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
