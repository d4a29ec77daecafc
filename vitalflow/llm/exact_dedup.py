"""Exact deduplication of whole texts by Grace hashing.

Copies inside one Arrow batch are folded first, so a text that fills a third
of the corpus leaves each batch as a single row.  The folded rows are dealt by a
hash of their content to as many buckets as the text needs.  Several buckets
share a partition, where Spark's sort brings them in order and spills what does
not fit in memory.  Each bucket goes through an open-addressing table that compares
complete texts.  A bucket that still outgrows its memory budget passes the texts
that found no room on to another round with another hash, until every text has
had its place.  Every round is a table in the shared folder, and their number
does not grow with the data.

Texts are equal when they are identical after each run of white space
(space and the control characters 9 to 13) is replaced by one space; a missing
text counts as empty.  Missing ids sort last, repeated rows are copies like any
others, and exactly one row of each group stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count, islice
from math import ceil

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalflow.llm.tables import stored, union_all

#: Bytes of distinct text one bucket holds in memory.
BUCKET_BYTES = 64 << 20
#: Buckets for each partition at least.
BUCKETS = 16

VERDICTS = "chunk long, keeper long, size long, sha256 binary, waiting boolean"


def normalised(text: Column) -> Column:
    """``text`` with each run of white space replaced by one space, null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class ContentTable:
    """Open-addressing hash table that numbers distinct texts and compares them in full."""

    def __init__(self) -> None:
        self.slots = [-1] * 64
        self.texts: list[bytes] = []
        self.hashes: list[int] = []
        self.held = 0

    def find(self, digest: int, text: bytes) -> tuple[int, int]:
        """The number of ``text`` (-1 if absent) and the slot where the search ended."""
        mask = len(self.slots) - 1
        slot = digest & mask
        while (at := self.slots[slot]) >= 0:
            if self.hashes[at] == digest and self.texts[at] == text:
                return at, slot
            slot = (slot + 1) & mask
        return -1, slot

    def add(self, digest: int, text: bytes, slot: int) -> int:
        """Store an absent ``text`` in the free ``slot``."""
        at = self.slots[slot] = len(self.texts)
        self.texts.append(text)
        self.hashes.append(digest)
        self.held += len(text)
        if 2 * len(self.texts) > len(self.slots):
            self._grow()
        return at

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        mask = len(self.slots) - 1
        for at, digest in enumerate(self.hashes):
            slot = digest & mask
            while self.slots[slot] >= 0:
                slot = (slot + 1) & mask
            self.slots[slot] = at


def _last_if_none(value) -> tuple:
    return (value is None, value)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of each batch: the row with the smallest id, and all ids."""
    number = count(TaskContext.get().partitionId() << 40)
    for batch in batches:
        ids = batch["id"].to_pylist()
        table, groups = ContentTable(), []
        for row, (digest, text) in enumerate(zip(batch["digest"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist())):
            at, slot = table.find(digest, text)
            if at < 0:
                table.add(digest, text, slot)
                groups.append([row])
            else:
                groups[at].append(row)
        for rows in groups:
            if len(rows) > 1:
                rows.sort(key=lambda row: _last_if_none(ids[row]))
        first = pa.array([rows[0] for rows in groups], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array([next(number) for _ in groups], pa.int64()), batch["digest"].take(first),
             pa.array([[ids[row] for row in rows] for rows in groups], pa.list_(batch["id"].type)),
             pa.array(map(len, table.texts), pa.int64()), batch["row"].take(first)],
            names=["chunk", "digest", "ids", "length", "row"])


class Bucket:
    """The groups of equal texts of one bucket, and the chunks that found no room."""

    def __init__(self, number: int) -> None:
        self.number = number
        self.table = ContentTable()
        self.groups: list[list] = []
        self.waiting: list[int] = []

    def put(self, budget: int, chunk: int, digest: int, first, n: int, text: bytes) -> None:
        """Add a chunk to the group of its text, unless a new text exceeds ``budget``; the first always has room."""
        at, slot = self.table.find(digest, text)
        if at >= 0:
            group = self.groups[at]
            group[0] = min(group[0], (_last_if_none(first), chunk))
            group[1] += n
            group[2].append(chunk)
        elif self.groups and self.table.held + len(text) > budget:
            self.waiting.append(chunk)
        else:
            self.table.add(digest, text, slot)
            self.groups.append([(_last_if_none(first), chunk), n, [chunk]])

    def verdicts(self) -> Iterator[tuple]:
        """One row per chunk."""
        for ((_, keeper), size, chunks), text in zip(self.groups, self.table.texts):
            digest = hashlib.sha256(text).digest()
            yield from ((chunk, keeper, size, digest, False) for chunk in chunks)
        yield from ((chunk, None, None, None, True) for chunk in self.waiting)


def _settle(budget: int):
    """A function that gives the verdicts of buckets, which arrive one after the other."""

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        bucket = Bucket(0)
        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("bucket", "chunk", "digest", "first", "n")]
            for number, *row, text in zip(*columns, batch["text"].cast(pa.binary()).to_pylist()):
                if number != bucket.number:
                    yield from bucket.verdicts()
                    bucket = Bucket(number)
                bucket.put(budget, *row, text)
        yield from bucket.verdicts()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_()]
        rows = settled(batches)
        while some := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)],
                                             names=["chunk", "keeper", "size", "sha256", "waiting"])

    return run


def group_copies(df: DataFrame, id_col: str, text_col: str, bucket_bytes: int = BUCKET_BYTES) -> tuple[DataFrame, DataFrame]:
    """``(chunks, verdicts)``: folded rows with their ids, and for each the chunk whose row stays.

    ``chunks`` has ``chunk``, ``ids`` (smallest first), ``length`` of the text in
    bytes and ``row``, the complete input row of the smallest id.  ``verdicts`` has ``chunk``, ``keeper``,
    ``size`` of the whole group and ``sha256`` of the normalised text.
    """
    text = normalised(F.col(text_col))
    keyed = df.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("digest"),
                      F.struct("*").alias("row"))
    schema = T.StructType([T.StructField("chunk", T.LongType()), T.StructField("digest", T.LongType()),
                           T.StructField("ids", T.ArrayType(keyed.schema["id"].dataType)),
                           T.StructField("length", T.LongType()), keyed.schema["row"]])
    chunks = stored(keyed.mapInArrow(_fold, schema), "copies")
    left = chunks.select("chunk", "digest", F.col("ids")[0].alias("first"), F.size("ids").cast("long").alias("n"),
                         F.col("row").getField(text_col).alias("raw"))
    # twice as many as the text fills, as hashes do not deal evenly, and enough to keep all partitions busy
    buckets = max(ceil(2 * (chunks.agg(F.sum("length")).first()[0] or 0) / bucket_bytes),
                  BUCKETS * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    done = []
    for depth in count():
        number = F.pmod(F.xxhash64(F.lit(depth), "digest"), F.lit(buckets))
        dealt = left.withColumn("bucket", number).repartition("bucket").sortWithinPartitions("bucket")
        found = stored(dealt.select("bucket", "chunk", "digest", "first", "n", normalised(F.col("raw")).alias("text"))
                       .mapInArrow(_settle(bucket_bytes), VERDICTS), "buckets")
        done.append(found.where("not waiting").drop("waiting"))
        waiting = found.where("waiting").select("chunk")
        if waiting.isEmpty():
            return chunks, union_all(done)
        left = left.join(waiting, "chunk", "left_semi")


def exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    chunks, verdicts = group_copies(df.select(id_col, text_col), id_col, text_col, bucket_bytes)
    keepers = chunks.select(F.col("chunk").alias("keeper"), F.col("ids")[0].alias("keep_id"))
    several = verdicts.where("chunk <> keeper").join(keepers, "keeper").select("chunk", "keep_id")
    rows = (chunks.select("chunk", "ids").join(verdicts, "chunk").join(several, "chunk", "left")
            .select("*", F.posexplode("ids").alias("at", "id")))
    own = F.col("chunk") == F.col("keeper")
    return rows.select(F.col("id").alias(id_col), F.when(own, F.col("ids")[0]).otherwise(F.col("keep_id")).alias("keep_id"),
                       F.col("size").alias("group_size"), (own & (F.col("at") == 0)).alias("kept"),
                       F.lower(F.hex("sha256")).alias("text_sha256"))


def drop_exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The rows of ``df``, unchanged, without those whose text another row with a smaller id has."""
    chunks, verdicts = group_copies(df, id_col, text_col, bucket_bytes)
    keepers = verdicts.where("chunk = keeper").select("chunk")
    return chunks.join(keepers, "chunk", "left_semi").select("row.*")
