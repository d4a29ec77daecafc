"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most three bits agree in at least
five of their eight bytes.  An inverted index over byte positions finds such
pairs: among four lists keyed by two positional bytes each, every pair shares
one.  Lists longer than ``LIST_LIMIT`` are split by the same argument over the
bits their key leaves free (one of four parts must agree), so common
fingerprints never meet in one long list, and no pair is lost.  Inside a list,
shared positional bytes are tallied for each pair, pairs below the guaranteed
five are dropped, and the others are verified by their bit distance.

Only distinct fingerprints are compared and each task reports a spanning set of
links, so groups of copies cost one row.  Missing texts count as empty; texts
without words have fingerprint zero and link like any others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.links import Groups
from vitalflow.llm.tables import beside_text, connected_components, stored, union_all

#: Fingerprints in one list of the index before the list is split.
LIST_LIMIT = 512
#: Bits that may differ, and the parts of which one then agrees.
MAX_DISTANCE = 3
PARTS = MAX_DISTANCE + 1
SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the word shingles of ``text``; a bit is set if over half the shingle hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        octets = hashes[start:start + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``df`` without its text, with the fingerprint as a (signed) ``long`` column ``fingerprint``."""
    rest = beside_text(df, text_col, "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in batch["text"].cast(pa.binary()).to_pylist()]
            signed = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(signed)], names=["row", "fingerprint"])

    kind = rest.schema["row"].dataType.simpleString()
    return rest.mapInArrow(run, f"row {kind}, fingerprint long").select("row.*", "fingerprint")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _refine(mask: int) -> list[int]:
    """``mask`` extended by each of the parts of the bits that it leaves free."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(1 << int(bit) for bit in part) for part in np.array_split(free, PARTS)]


def index_lists(spark: SparkSession, prints: DataFrame, limit: int = LIST_LIMIT) -> DataFrame:
    """``(mask, key, fingerprint)``: lists in which every pair within the distance meets at least once."""
    masks, done = _refine(0), []
    lists = prints.select(F.explode(F.array(*map(F.lit, map(_signed, masks)))).alias("mask"), "fingerprint")
    while True:
        lists = lists.select("mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("key"), "fingerprint")
        if 64 - min(m.bit_count() for m in masks) <= limit.bit_length() - 1:
            return union_all([*done, lists])
        lists = stored(lists, "index")
        full = stored(lists.groupBy("mask", "key").count().where(F.col("count") > limit).drop("count"), "full_lists")
        if full.isEmpty():
            return union_all([*done, lists])
        done.append(lists.join(full, ["mask", "key"], "left_anti"))
        children = {mask: _refine(mask) for mask in masks}
        table = spark.createDataFrame([(_signed(m), _signed(c)) for m, cs in children.items() for c in cs],
                                      "mask long, child long")
        masks = sorted({c for cs in children.values() for c in cs})
        lists = lists.join(full, ["mask", "key"], "left_semi").join(F.broadcast(table), "mask").select(
            F.col("child").alias("mask"), "fingerprint").distinct()


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the lists of one task, as a spanning set."""
    columns = [np.concatenate(parts) for parts in zip(*(
        [batch[name].to_numpy() for name in ("mask", "key", "fingerprint")] for batch in batches))]
    if not columns:
        return
    mask, key, prints = columns
    order = np.lexsort((prints, key, mask))
    mask, key, prints = mask[order], key[order], prints[order]
    octets = prints.view(np.uint8).reshape(-1, 8)
    distinct, node = np.unique(prints, return_inverse=True)
    groups = Groups(len(distinct))
    left = np.arange(len(prints))
    for apart in range(1, len(prints)):
        left = left[left + apart < len(prints)]
        right = left + apart
        together = (key[left] == key[right]) & (mask[left] == mask[right])
        left, right = left[together], right[together]
        if not len(left):
            break
        shared = (octets[left] == octets[right]).sum(axis=1)
        a, b = left[shared >= 8 - MAX_DISTANCE], right[shared >= 8 - MAX_DISTANCE]
        near = np.bitwise_count((prints[a] ^ prints[b]).view(np.uint64)) <= MAX_DISTANCE
        groups.join(node[a[near]], node[b[near]])
    a, b = groups.links()
    yield pa.RecordBatch.from_arrays([pa.array(distinct[a]), pa.array(distinct[b])], names=["a", "b"])


def near_groups(prints: DataFrame, id_col: str) -> DataFrame:
    """``(fingerprint, root, component_id)`` per distinct fingerprint: its group, and the smallest id in it."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "fingerprints")
    lists = index_lists(prints.sparkSession, distinct.select("fingerprint"))
    links = lists.repartition("mask", "key").mapInArrow(_pairs, "a long, b long")
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(least, "root").select("fingerprint", "root", "component_id")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per input row: its id, ``fingerprint`` (16 hex digits) and ``component_id``."""
    prints = stored(fingerprints(df.select(id_col, text_col), text_col, shingle_words), "prints")
    return prints.join(near_groups(prints, id_col), "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """The rows of ``df``, unchanged, with one document left of each group of near duplicates.

    The document with the smallest id stays; among several with that id, the
    one with the smallest hash of its text.  Rows that repeat an id and its text
    count as one document.  Groups without an id keep their first text by hash.
    """
    digest = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    slim = df.select(F.col(id_col).alias("id"), digest.alias("digest"), F.col(text_col).alias("text"))
    prints = stored(fingerprints(slim), "prints")
    order = F.struct(F.col("id").isNull(), "id", "digest")
    chosen = prints.join(near_groups(prints, "id"), "fingerprint").groupBy("root").agg(F.min(order).alias("best"))
    keep = chosen.select("best.id", "best.digest")
    return df.join(keep, digest.eqNullSafe(keep["digest"]) & df[id_col].eqNullSafe(keep["id"]), "left_semi")
