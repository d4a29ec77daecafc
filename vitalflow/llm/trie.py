"""Prefix trie of conversations: which begin alike, and what sharing their beginnings saves.

A turn is told apart by a digest of its role and text, so texts are never
shuffled.  Conversations are sorted by their turns and dealt to shards by range;
a group of equal conversations, or of such with equal beginnings, may fill many
shards.  Each shard numbers its turns and enters its distinct conversations into
a ternary search tree, the median first, which keeps the tree balanced.  One pass
from the last node to the first then adds up members, leaves and savings.

Only nodes on the way to the first and the last conversation of a shard can occur
in other shards as well.  These few, as many for each shard as two conversations
have turns, are merged in one task, and lend their identity to the nodes below
them by a join.

Turns are ordered by turn number, missing ones first, ties by digest.  Missing roles
and texts count as empty, repeated rows as further turns.  A single conversation
has to fit into a task (20 bytes for each turn).  An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.tables import stored

NODES = ("shard long, node long, parent long, depth long, turn binary, words long, conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends string, parent_conv_id long, shared boolean")


def grouped_turns(df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """``(id, turns)`` for each conversation: its turns in order, as an array of ``turn, digest, words``."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text)))
    turn = F.struct(F.col(turn_col).alias("turn"), digest.alias("digest"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    return df.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))


class Trie:
    """Ternary search tree over sequences of numbered turns.

    Turns that may follow the same beginning form a binary tree through ``low``
    and ``high``; ``below`` leads to what follows a turn.  Node 0 is the root.
    """

    def __init__(self) -> None:
        self.key, self.parent, self.depth, self.words = [-1], [-1], [0], [0]
        self.low, self.high, self.below = [-1], [-1], [-1]
        self.n, self.first = [0], [None]
        self.children, self.leaves, self.saved = [0], [0], [0]

    def follow(self, parent: int, key: int, words: int) -> int:
        """The node of turn ``key`` below ``parent``, added if it is new."""
        links, owner = self.below, parent
        while (at := links[owner]) >= 0:
            if key == self.key[at]:
                return at
            links, owner = self.low if key < self.key[at] else self.high, at
        new = links[owner] = len(self.key)
        for column, value in ((self.key, key), (self.parent, parent), (self.depth, self.depth[parent] + 1),
                              (self.words, words), (self.low, -1), (self.high, -1), (self.below, -1), (self.n, 0),
                              (self.first, None), (self.children, 0), (self.leaves, 0), (self.saved, 0)):
            column.append(value)
        return new

    def count(self, at: int, n: int, first: int) -> None:
        """Add ``n`` conversations at a node, the smallest of them ``first``."""
        self.n[at] += n
        if self.first[at] is None or first < self.first[at]:
            self.first[at] = first

    def add_up(self, open_nodes: set[int] = frozenset()) -> None:
        """Add what belongs to each node to its parent, deepest first; ``open_nodes`` only take."""
        for at in range(len(self.key) - 1, -1, -1):
            if at in open_nodes:
                continue
            self.leaves[at] += not self.children[at]
            self.saved[at] += (self.n[at] - 1) * self.words[at]
            if (parent := self.parent[at]) >= 0:
                self.count(parent, self.n[at], self.first[at])
                self.children[parent] += 1
                self.leaves[parent] += self.leaves[at]
                self.saved[parent] += self.saved[at]


def medians_first(n: int) -> Iterator[int]:
    """The numbers below ``n``, each before those on either side of it."""
    waiting = [(0, n)]
    while waiting:
        a, b = waiting.pop()
        if a < b:
            yield (middle := (a + b) // 2)
            waiting += [(middle + 1, b), (a, middle)]


def _rows(columns: list[list]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "boolean": pa.bool_()}[kind])
                        for name, kind in (c.split() for c in NODES.split(", "))])
    for k in range(0, len(columns[0]), 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[k:k + 10_000], f.type) for c, f in zip(columns, schema)], schema=schema)


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard, whose conversations arrive in order; those that others may share are only begun."""
    rows = ((path, words, conv) for batch in batches
            for path, words, conv in zip(*(batch[c].to_pylist() for c in ("path", "words", "id"))))
    found = [(path, same[0][1], [conv for *_, conv in same]) for path, same in ((p, list(g)) for p, g in groupby(rows, lambda r: r[0]))]
    if not found:
        return
    digests = sorted({turn for path, *_ in found for turn in path})
    number = {turn: k for k, turn in enumerate(digests)}
    trie, at_end = Trie(), [0] * len(found)
    for k in medians_first(len(found)):
        path, words, convs = found[k]
        at = 0
        for turn, n in zip(path, words):
            at = trie.follow(at, number[turn], n)
        trie.count(at, len(convs), convs[0])
        at_end[k] = at
    ends = [""] * len(trie.key)
    for at, (_, _, convs) in zip(at_end, found):
        ends[at] = ",".join(map(str, convs))
    shared = {0}
    for at in (at_end[0], at_end[-1]):
        while at:
            shared.add(at)
            at = trie.parent[at]
    trie.add_up(shared)
    size = len(trie.key)
    yield from _rows([
        [TaskContext.get().partitionId()] * size, range(size), trie.parent, trie.depth,
        [digests[k] if k >= 0 else None for k in trie.key], trie.words, trie.first, trie.n, trie.children, trie.leaves, trie.saved,
        [e if k in shared else hashlib.sha256(e.encode()).hexdigest() for k, e in enumerate(ends)],
        [trie.first[p] if p >= 0 and p not in shared else None for p in trie.parent], [k in shared for k in range(size)]])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes that shards share, made whole: a row for each shard that has one, all but the first marked as shared."""
    trie, number, hashes, places = Trie(), {}, {}, []
    shard, of = None, {}
    for batch in batches:
        for r in batch.to_pylist():
            if r["shard"] != shard:
                shard, of = r["shard"], {-1: -1}
            at = 0 if r["parent"] < 0 else trie.follow(of[r["parent"]], number.setdefault(r["turn"], len(number)), r["words"])
            of[r["node"]] = at
            places.append((shard, r["node"], at))
            if r["n_convs"]:
                trie.count(at, r["n_convs"], r["conv_id"])
            trie.children[at] += r["n_children"]
            trie.leaves[at] += r["n_leaves"]
            trie.saved[at] += r["saved_tokens"]
            if r["ends"]:  # shards arrive in order, and so do the ids of equal conversations
                if at in hashes:
                    hashes[at].update(b",")
                hashes.setdefault(at, hashlib.sha256()).update(r["ends"].encode())
    trie.add_up()
    seen, rows = set(), []
    for shard, node, at in places:
        parent = trie.parent[at]
        rows.append((shard, node, parent, trie.depth[at], None, trie.words[at], trie.first[at], trie.n[at], trie.children[at],
                     trie.leaves[at], trie.saved[at], hashes.get(at, hashlib.sha256()).hexdigest(),
                     trie.first[parent] if parent >= 0 else None, at in seen))
        seen.add(at)
    if rows:
        yield from _rows(list(zip(*rows)))


def prefix_trie(convs: DataFrame, turns: Column | str = "turns") -> DataFrame:
    """One row per node of the trie of ``convs (id, turns)``, the root included.

    Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``;
    ``n_convs`` members; ``n_children``; ``n_leaves``; ``saved_tokens``, the words
    in and below the node that members need not repeat; and ``ends_sha256`` of the
    ids that end here, in order.
    """
    turns = F.col(turns) if isinstance(turns, str) else turns
    paths = stored(convs.select("id", turns["digest"].alias("path"), turns["words"].alias("words")), "conversation_paths")
    shards = paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    nodes = stored(shards.mapInArrow(_shard, NODES), "trie_shards")
    merged = stored(nodes.where("shared").repartition(1).sortWithinPartitions("shard", "node").mapInArrow(_merge, NODES),
                    "trie_borders")
    result = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    above = merged.select("shard", F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    inner = nodes.where("not shared").join(above, ["shard", "parent"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return inner.select(*result, F.col("ends").alias("ends_sha256")).union(
        merged.where("not shared").select(*result, "ends"))
