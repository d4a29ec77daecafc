"""Packing of tokenized documents into training sequences of a fixed length.

Documents keep whole unless they are longer than a sequence.  The pieces are
dealt to partitions of a few thousand, and each is packed by best-fit
decreasing.  Bounds from dual-feasible functions tell how many sequences a
partition needs at least.  One that reaches its bound is certified and hands on
only its emptiest sequence; one with a gap gives up all its loosely filled
sequences.  The pieces handed on meet in fewer partitions and are packed again,
until one partition holds them all or another exchange would move the same
pieces once more.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.bpe import codec
from vitalflow.llm.pieces import tokenizer_json
from vitalflow.llm.tables import stored, union_all

CAPACITY = 2048
#: Token id that ends every document.
END = 0
#: Pieces in one partition, about.
PARTITION_PIECES = 4096
#: Share of a sequence that may stay free before it counts as loosely filled.
LOOSE = 0.01
#: An exchange that leaves more than this share of its pieces open is the last.
PROGRESS = 0.8


def token_pieces(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
                 tokenizer_path: str | None = None) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens; only the first piece of a long one is shorter.

    A missing text counts as empty and leaves the ending token alone.
    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers.
    """
    spec = df.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))
    slim = df.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = codec(spec.value).cache
        for batch in batches:
            rows = []
            for row, ids in enumerate(cache.texts(batch["text"].to_pylist())):
                ids += END.to_bytes(4, "little")
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(row, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            row, piece, *rest = (pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5))
            yield pa.RecordBatch.from_arrays([batch["doc"].take(row), piece.cast(pa.int32()), *rest],
                                             names=["doc", "piece", "start", "length", "ids_crc32"])

    kind = slim.schema["doc"].dataType.simpleString()
    schema = f"doc {kind}, piece int, start long, length long, ids_crc32 long"
    return slim.mapInArrow(run, schema).withColumnRenamed("doc", id_col)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each item: longest first, each into the fullest bin that takes it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = n = 0  # bit r of rooms is set if some bin has r tokens free
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, n
            n += 1
        bins[item], offsets[item] = at, capacity - room
        room -= length
        by_room[room].append(at)
        rooms |= 1 << room
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Bins that any packing needs, as the best bound of two families of dual-feasible functions."""
    size, n = np.unique(lengths, return_counts=True)
    best = -(-int(size @ n) // capacity)
    # items under a threshold vanish, those that leave less room than it fill a bin
    for least in size[2 * size <= capacity]:
        value = np.where(size > capacity - least, capacity, np.where(size < least, 0, size))
        best = max(best, -(-int(value @ n) // capacity))
    # sizes rounded down to multiples of 1/k
    for k in range(1, 21):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int(value @ n) // (k * capacity)))
    return best


def _pack(capacity: int, turn: int, last: bool):
    """A function that packs one partition and marks the pieces it hands on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        lengths = table["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, lengths)
        open_bins = np.zeros(len(filled), bool)
        if not last:
            loose = filled < (1 - LOOSE) * capacity
            if len(filled) > lower_bound(lengths, capacity):
                open_bins = loose
            else:
                open_bins[np.argmin(filled)] = loose.any()
        first = (turn << 56) + (TaskContext.get().partitionId() << 32)
        for name, column in (("sequence_id", first + bins), ("offset", offsets), ("open", open_bins[bins])):
            table = table.append_column(name, pa.array(column))
        yield from table.to_batches()

    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and the ``offset`` that each one gets; ``length`` is at most ``capacity``.

    Columns of the input with the names of these two, or named ``open``, give way.
    """
    pieces = pieces.drop("sequence_id", "offset", "open")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    left, before, done, turn = stored(pieces, "pieces"), None, [], 0
    while True:
        n = left.count()
        last = n <= partition_pieces or before is not None and n > PROGRESS * before
        packed = left.repartition(-(-n // partition_pieces) or 1).mapInArrow(
            _pack(capacity, turn, last), f"{schema}, sequence_id long, offset long, open boolean")
        packed = stored(packed, "packed")
        done.append(packed.where("not open").drop("open"))
        if last:
            return union_all(done)
        left, before, turn = packed.where("open").select(pieces.columns), n, turn + 1


def packed_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
                     tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence."""
    return pack(token_pieces(df, id_col, text_col, capacity, tokenizer_path), capacity)
