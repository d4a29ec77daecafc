"""URLs judged by lists of hosts and paths that may hold very many entries.

An entry covers its host and all subdomains, below its path.  A blocked Bloom
filter of the listed ``host/path`` texts is sent to every task: it fits in a
bounded number of bytes and passes every listed text, plus a few others.  Only
URLs with such a possible hit are shuffled, to an exact hash join with the list
that removes the false ones.  Of the entries that cover a URL, the longest
decides; of equally long ones that with the longer host, then one that blocks.

The filter never grows beyond ``MAX_BLOCKS``: a longer list only lets more false
hits through to the join.  A missing URL, or one without ``://``, has an empty
host and path, and is covered by nothing.  Repeated pages are judged one by one,
empty tables give no rows, and input columns that have the name of a result are
replaced by it.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Listed texts per block of 512 bits, and blocks at most (64 MB).
PER_BLOCK = 40
MAX_BLOCKS = 1 << 20
#: Words of 64 bits in a block; each text sets one bit in every word.
WORDS = 8

RESULTS = ("host", "path", "rule", "verdict")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path of ``url``, without query and fragment."""
    def part(k: int) -> Column:
        return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*+)([^?#]*+)", k)

    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def _spot(text: Column, blocks: int) -> Column:
    """Block of a text in the filter, and the hash that chooses its bits."""
    return F.struct(F.pmod(F.xxhash64(text, F.lit("block")), F.lit(blocks)).alias("block"), F.xxhash64(text).alias("bits"))


def bloom_filter(listed: DataFrame) -> np.ndarray:
    """Blocked Bloom filter of the column ``entry``: a row of ``WORDS`` numbers for each block."""
    blocks = min(max(listed.count() // PER_BLOCK, 1), MAX_BLOCKS)
    spots = listed.select(_spot(F.col("entry"), blocks).alias("s")).select("s.*")

    def word(k: int) -> Column:
        bit = F.shiftrightunsigned("bits", 6 * k).bitwiseAND(63).cast("int")
        return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(f"w{k}")

    found = spots.groupBy("block").agg(*map(word, range(WORDS))).toArrow()
    table = np.zeros((blocks, WORDS), np.int64)
    table[found["block"].to_numpy()] = np.column_stack([found[f"w{k}"].to_numpy() for k in range(WORDS)])
    return table


def may_hold(table: np.ndarray, block: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the texts at these spots may be in the filter; never false for one that is."""
    found = np.ones(len(block), bool)
    for k in range(WORDS):
        found &= table[block, k] >> (bits >> 6 * k & 63) & 1 == 1
    return found


def judge(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` as text and its ``verdict``.

    ``rules`` has ``host`` (lower case), ``path`` and ``verdict``.  URLs that no rule covers get ``default``.
    """
    spark = pages.sparkSession
    listed = rules.select(F.concat("host", "path").alias("entry"), F.struct(
        F.length(F.concat("host", "path")), F.length("host"), F.col("verdict") == "block",
        F.concat("host", "path").alias("rule"), "verdict").alias("by"))
    listed = listed.groupBy("entry").agg(F.max("by").alias("by"))
    table = spark.sparkContext.broadcast(bloom_filter(listed))
    # a URL can only be covered by entries with as many labels and characters as some entry has
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).distinct().collect()

    @F.arrow_udf("array<boolean>")
    def possible(spots: pa.Array) -> pa.Array:
        flat = spots.flatten()
        found = may_hold(table.value, *(flat.field(k).to_numpy(zero_copy_only=False) for k in range(2)))
        sizes = spots.value_lengths().to_numpy(zero_copy_only=False)
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(found))

    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    labels = F.size(F.split("host", r"\."))
    entries = [F.when((F.col("host") != "") & (labels >= s.labels) & (F.length("path") >= s.chars),
                      F.concat(F.substring_index("host", ".", -s.labels), F.left("path", F.lit(s.chars)))) for s in shapes]
    entries = F.array_compact(F.array(*entries)) if entries else F.array().cast("array<string>")
    tried = parts.withColumn("entries", entries)
    tried = tried.withColumn("maybe", possible(F.transform("entries", lambda e: _spot(e, len(table.value)))))
    hits = F.transform(F.filter(F.arrays_zip("entries", "maybe"), lambda x: x["maybe"]), lambda x: x["entries"])
    tried = tried.select("row", "host", "path", hits.alias("hits"))

    some = tried.where(F.size("hits") > 0).withColumn("page", F.monotonically_increasing_id())
    exact = some.select("page", "row", "host", "path", F.explode("hits").alias("entry")).join(listed, "entry", "left")
    best = exact.groupBy("page").agg(*(F.any_value(c).alias(c) for c in ("row", "host", "path")), F.max("by").alias("by"))
    judged = best.select("row", "host", "path", "by.rule", "by.verdict").union(
        tried.where(F.size("hits") == 0).select("row", "host", "path", F.lit(None).cast("string"), F.lit(None).cast("string")))
    kept = [F.col("row")[c].alias(c) for c in pages.columns if c not in RESULTS]
    return judged.select(*kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
