"""Text quality by perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of word pairs.  Spark
counts the words and the pairs of all trusted documents, and the pairs it knows
grow with that text.  Words are runs of letters and digits, runs of other signs,
and single characters of scripts without spaces.  Capitals count, as they show where sentences begin.

A word that occurs once, or makes up less than one in ``WORDS`` of the trusted words, counts as
rare: rare words share one place in the model, those with a capital another, runs of signs
a third, and the probability of a place is divided among its words.  So everything kept by word has a size bound at any size of
the corpus and is sent to every worker.  The probability of a pair is that of its second
word alone, times the weight of its first word, times a bonus if the pair was
seen.  Counts of pairs that make up at least one in ``PAIRS`` go to every
worker too.  All others are split into ranges of pairs: Spark brings the counts of a range and what
documents hold of it together, packed to about three bytes for each pair of a document, and adds up
what each range says about a document.

A trusted document would look better than it is to a model that has counted it,
so its own pairs are taken off the counts before it is rated.  A document is kept
while its perplexity lies inside the quantiles that trusted documents of its language have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.tables import stored

#: Quantiles of trusted perplexity between which a document is kept.
QUANTILES = (0.001, 0.995)
#: Accuracy of the quantiles: rank error of one in this many.
ACCURACY = 10_000
#: Tasks over which the documents of one language are dealt when they meet its limits.
PARTS = 256
#: Bits of a word number; number 0 is the border of a text, 1 to 3 are the kinds of rare words.
BITS = 20
BORDER, RARE, FIRST = 0, 1, 4
#: Kinds of words, which the last two bits of their hashes name.
PLAIN, CAPITAL, SIGNS = KINDS = 0, 1, 2
LOW = (1 << BITS) - 1
#: Words and pairs with at least this share of all, one in so many, are sent to every worker.
WORDS = 2**BITS - FIRST
PAIRS = 2**20
#: Up to so many trusted ids are sent to the texts; beyond, both are shuffled.
SENT_IDS = 4_000_000
#: Texts that a task splits into words at once, and the bits of a text's place among them.
SLICE, PLACE = 1000, 10
#: Ranges of pairs: at least so many, and more if one would get more different pairs than this.
RANGES, RANGE_PAIRS = 32, 2**21
#: Counted pairs that a task packs at once.
PACKED = 2**20
#: Signs between words, and characters that are words of their own.
MARKS = r"[^\p{L}\p{M}\p{N}\s]+|[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the different words, the place of every word among them, and how many words each text has.

    The last two bits of a hash name the kind of the word.
    """
    spaced = pc.utf8_trim_whitespace(pc.replace_substring_regex(texts, MARKS, r" \0 "))
    full = pc.not_equal(spaced, "")
    lists = pc.utf8_split_whitespace(spaced.filter(full))
    sizes = np.zeros(len(texts), np.int64)
    sizes[full.to_numpy(zero_copy_only=False)] = pc.list_value_length(lists).to_numpy()
    words = lists.flatten().dictionary_encode()
    plain = words.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, plain), np.uint64, len(plain))
    start = pc.utf8_slice_codeunits(words.dictionary, 0, 1)
    kind = pc.case_when(pc.make_struct(pc.utf8_is_upper(start), pc.utf8_is_alnum(start)), CAPITAL, PLAIN, SIGNS)
    return hashes.view(np.int64) & ~3 | kind.to_numpy(zero_copy_only=False), words.indices.to_numpy(), sizes


def split_pairs(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of neighbouring words, borders included, and how many pairs each text has."""
    hashes, at, sizes = split_words(texts)
    known = find(vocabulary, hashes)
    numbers = np.where(known < 0, RARE + (hashes & 3), known + FIRST)
    line = np.full(sizes.sum() + len(sizes) + 1, BORDER, np.int64)
    inside = np.ones(len(line), bool)
    inside[np.append(0, np.cumsum(sizes + 1))] = False
    line[inside] = numbers[at]
    return line[:-1] << BITS | line[1:], sizes + 1


def find(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted item in an ordered array, or -1."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[at] == wanted, at, -1)


def pack(ordered: np.ndarray, *others: np.ndarray) -> list[bytes]:
    """Ordered whole numbers as steps, and others beside them: the lowest bytes of all numbers together, then the next ones, each compressed."""
    codec = pa.Codec("zstd")
    columns = np.stack([np.diff(ordered, prepend=0), *others]).astype("<i8")
    places = columns.view(np.uint8).reshape(*columns.shape, 8).transpose(0, 2, 1)
    return [codec.compress(place.tobytes(), asbytes=True) for column in places for place in column]


def unpack(packed: list[bytes], size: int) -> np.ndarray:
    """The arrays of ``size`` numbers that ``pack`` took."""
    codec = pa.Codec("zstd")
    places = np.frombuffer(b"".join(codec.decompress(place, size, asbytes=True) for place in packed), np.uint8)
    columns = places.reshape(len(packed) // 8, 8, size).transpose(0, 2, 1).copy().view("<i8")[..., 0]
    columns[0] = np.cumsum(columns[0])
    return columns


def pack_ranges(borders: np.ndarray, pairs: np.ndarray, *others: np.ndarray) -> list[pa.Array]:
    """Number, size and packed content of each range of ordered pairs, with what belongs to them; empty ranges after the first are left out."""
    ends = [0, *np.searchsorted(pairs, borders).tolist(), len(pairs)]
    full = [(part, end - start, pack(*(column[start:end] for column in (pairs, *others))))
            for part, (start, end) in enumerate(pairwise(ends)) if start < end or not part]
    return [pa.array(column, kind) for column, kind in zip(zip(*full), (pa.int32(), pa.int64(), pa.list_(pa.binary())))]


def discounts(seen: dict[int, int]) -> list[float]:
    """What to take off counts of one, two, and three or more, from how many items have counts of one to four."""
    one, two, three, four = (seen.get(k, 0) or 1 for k in (1, 2, 3, 4))
    y = one / (one + 2 * two)
    return [min(max(k - (k + 1) * y * after / at, 0.1), k - 0.1) for k, at, after in
            ((1, one, two), (2, two, three), (3, three, four))]


@dataclass
class Model:
    """What every worker knows: words by hash, and by word number the shares that the lower order is made of."""

    vocabulary: np.ndarray
    #: How many different rare words there are of each kind.
    rare: list[int]
    cut: list[float]
    #: Occurrences of a word before another, the weight of the lower order after it, and the word's own probability.
    total: np.ndarray
    weight: np.ndarray
    alone: np.ndarray
    #: Frequent pairs in order, and how often each was seen.
    frequent: np.ndarray
    seen: np.ndarray

    def gain(self, pair: np.ndarray) -> np.ndarray:
        """How much likelier each discounted sighting makes the pairs, compared with unseen ones."""
        first, second = pair >> BITS, pair & LOW
        return 1 / (self.total[first] * self.weight[first] * self.alone[second])

    def bonus(self, pair: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Logarithm of how much likelier the pairs are, seen ``n`` times, than unseen ones."""
        return np.log1p((n - np.take([0, *self.cut], np.minimum(n, 3))) * self.gain(pair))

    def unseen(self, pair: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of the pairs if none was seen, rare words told apart."""
        first, second = pair >> BITS, pair & LOW
        return np.log(self.weight[first] * self.alone[second] / np.take([1, *self.rare, 1], np.minimum(second, FIRST)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            yield batch.slice(start, SLICE)


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Batches put together until they have so many rows."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _count(split):
    """A function that counts what ``split`` finds in texts, slice by slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, split(batch["text"]))), names=["item", "n"])

    return run


def _counts(texts: DataFrame, split, name: str) -> DataFrame:
    """``(item, n)``: how often everything that ``split`` finds occurs in all texts."""
    return stored(texts.mapInArrow(_count(split), "item long, n long").groupBy("item").agg(F.sum("n").alias("n")), name)


def _word_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, at, _ = split_words(texts)
    return hashes, np.bincount(at, minlength=len(hashes))


def train(texts: DataFrame, text_col: str = "text") -> tuple[Model, DataFrame]:
    """The model of all ``texts``, and ``(pair, seen)`` of the pairs that it does not hold itself.

    Missing texts are left out.  Without any text, every word is a rare one.
    """
    spark = texts.sparkSession
    texts = texts.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    words = _counts(texts, _word_counts, "words")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                     *(F.count_if(F.col("item").bitwiseAND(3) == kind).alias(f"kind{kind}") for kind in KINDS)).first()
    vocabulary = np.sort(words.where((F.col("n") > 1) & (F.col("n") * WORDS >= size.n)).select("item").toPandas()["item"].to_numpy(np.int64))
    shared = spark.sparkContext.broadcast(vocabulary)

    def pair_counts(found: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(split_pairs(found, shared.value)[0], return_counts=True)

    pairs = _counts(texts, pair_counts, "word_pairs").withColumnRenamed("item", "pair")
    cut = discounts({r.n: r["count"] for r in pairs.where("n <= 4").groupBy("n").count().collect()})
    off = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
    before = pairs.groupBy(F.shiftright("pair", BITS).alias("word")).agg(F.sum("n").alias("n"), F.sum(off).alias("off")).toPandas()
    after = pairs.groupBy(F.col("pair").bitwiseAND(LOW).alias("word")).agg(F.count(F.lit(1)).alias("n")).toPandas()

    rare = [max(size[f"kind{kind}"] - int((vocabulary & 3 == kind).sum()), 1) for kind in KINDS]
    places = len(vocabulary) + FIRST
    total, weight = np.ones(places), np.ones(places)
    total[before["word"]], weight[before["word"]] = before["n"], before["off"] / before["n"]
    # a word alone is as likely as the number of different words before it suggests
    kinds = np.zeros(places, np.int64)
    kinds[after["word"]] = after["n"]
    lower = np.take([0, *discounts(dict(enumerate(np.bincount(kinds, minlength=5)[:5].tolist())))], np.minimum(kinds, 3))
    even = np.take([1, *rare, 1], np.minimum(np.arange(places), FIRST))
    even = even / even.sum()
    alone = (kinds - lower + lower.sum() * even) / kinds.sum() if kinds.any() else even
    model = Model(vocabulary, rare, cut, total, weight, alone, *np.zeros((2, 0), np.int64))

    often = F.col("n") * PAIRS >= int(before["n"].sum())
    frequent = pairs.where(often).toPandas().sort_values("pair")
    model = replace(model, frequent=frequent["pair"].to_numpy(np.int64), seen=frequent["n"].to_numpy(np.int64))
    return model, pairs.where(~often).select("pair", F.col("n").alias("seen"))


def perplexities(df: DataFrame, model: Model, pairs: DataFrame, text_col: str = "text", counted_col: str = "counted") -> DataFrame:
    """``df`` without its text, with ``perplexity`` for each word, the end included; a missing text counts as empty.

    ``pairs`` are those that ``train`` gives beside the model, and ``counted_col`` says whether the model was trained on a row.
    A column ``perplexity`` of the input gives way to the result.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    ranges = max(RANGES, -(-pairs.count() // RANGE_PAIRS))
    borders = pairs.agg(F.percentile_approx("pair", [k / ranges for k in range(1, ranges)], ACCURACY)).first()[0]
    borders = np.array(borders or [], np.int64)
    rest = df.select(F.monotonically_increasing_id().alias("number"), F.struct(*[c for c in df.columns if c.lower() not in (text_col.lower(), "perplexity")]).alias("row"),
                     F.col(counted_col).alias("counted"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _gathered(batches, PACKED):
            found = found.sort_by("pair")
            yield pa.RecordBatch.from_arrays(pack_ranges(borders, found["pair"].to_numpy(), found["seen"].to_numpy()), names=["part", "size", "packed"])

    def pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in _slices(batches):
            found, sizes = split_pairs(batch["text"], known.vocabulary)
            # each pair once per document, in the order of the pairs
            found, times = np.unique(found << PLACE | np.repeat(np.arange(len(sizes)), sizes), return_counts=True)
            doc, found = found & (1 << PLACE) - 1, found >> PLACE
            own = np.where(batch["counted"].to_numpy(zero_copy_only=False)[doc], times, 0)
            at, logs = find(known.frequent, found), known.unseen(found)
            held = np.flatnonzero(at >= 0)
            logs[held] += known.bonus(found[held], np.maximum(known.seen[at[held]] - own[held], 0))
            left = at < 0
            parts = pack_ranges(borders, found[left], doc[left], times[left], own[left])
            docs = pa.StructArray.from_arrays([batch["row"], pa.array(np.bincount(doc, logs * times, len(sizes))), pa.array(sizes)], names=["row", "logs", "n"])
            # the documents themselves go with the first range
            docs = pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs)
            docs = pa.concat_arrays([docs, pa.nulls(len(parts[0]) - 1, docs.type)])
            block = pa.repeat(batch["number"][0], len(docs))
            yield pa.RecordBatch.from_arrays([*parts, block, docs], names=["part", "size", "packed", "block", "docs"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = shared.value, [np.zeros((2, 0), np.int64)]
        for batch in batches:
            found = []
            for block, size, packed in zip(batch["block"], batch["size"], batch["packed"]):
                columns = unpack(packed.as_py(), size.as_py())
                if not block.is_valid:
                    counts.append(columns)
                    found.append(None)
                    continue
                if len(counts) > 1:
                    merged = np.concatenate(counts, axis=1)
                    counts = [merged[:, merged[0].argsort()]]
                at = find(counts[0][0], columns[0])
                pair, doc, times, own = columns[:, at >= 0]
                bonus = known.bonus(pair, np.maximum(counts[0][1][at[at >= 0]] - own, 0))
                found.append(np.bincount(doc, bonus * times).astype(np.float32))
            yield pa.RecordBatch.from_arrays([batch["block"], batch["docs"], pa.array(found, pa.list_(pa.float32()))], names=["block", "docs", "bonus"])

    counts = "part int, size long, packed array<binary>"
    docs = f"block long, docs array<struct<row:{rest.schema['row'].dataType.simpleString()},logs:double,n:long>>"
    packed = pairs.mapInArrow(pack_counts, counts).unionByName(rest.mapInArrow(pack_documents, f"{counts}, {docs}"), allowMissingColumns=True)
    # the counts of a range have no block, so they come before all documents
    found = packed.repartitionById(ranges, "part").sortWithinPartitions("block").mapInArrow(match, f"{docs}, bonus array<float>")
    blocks = found.where("block is not null").groupBy("block").agg(F.first("docs", ignorenulls=True).alias("docs"), F.collect_list("bonus").alias("bonus"))
    logs = F.aggregate("bonus", F.col("docs.logs"), lambda logs, bonus: F.zip_with(logs, bonus, lambda a, b: a + F.coalesce(b, F.lit(0.0))))
    rated = F.zip_with("docs", logs, lambda doc, log: F.struct(doc["row"].alias("row"), F.exp(-log / doc["n"]).alias("perplexity")))
    return blocks.select(F.inline(rated)).select("row.*", "perplexity")


def rate(df: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
         quantiles: tuple[float, float] = QUANTILES) -> DataFrame:
    """One row per document: its id, language, ``perplexity``, the limits of its language and ``kept``.

    ``trusted`` holds the ids of the documents that the model and the limits are
    learned from.  A language without trusted documents, or a missing one, has the limits
    of all trusted documents together; without any, everything is kept.  Repeated rows
    are rated each, an empty text like any other, and an empty table gives none.
    """
    docs = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    trusted = stored(trusted.select(F.col(id_col).alias("id"), F.lit(True).alias("counted")).distinct(), "trusted_ids")
    few = trusted.count() <= SENT_IDS
    docs = docs.join(F.broadcast(trusted) if few else trusted, "id", "left").withColumn("counted", F.coalesce("counted", F.lit(False)))
    if not few:
        docs = stored(docs, "marked_documents")
    rated = stored(perplexities(docs, *train(docs.where("counted"))), "perplexities")
    limits = F.percentile_approx("perplexity", F.array(*map(F.lit, quantiles)), ACCURACY).alias("limits")
    by_lang = rated.where("counted and lang is not null").groupBy("lang").agg(limits)
    common = rated.where("counted").agg(limits).first().limits or [0.0, float("inf")]
    low, high = (F.coalesce(F.col("limits")[k], F.lit(float(common[k]))) for k in (0, 1))
    # most documents may share one language, so each language is dealt over several tasks
    by_lang = by_lang.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    rated = rated.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int"))
    return rated.join(by_lang, ["lang", "part"], "left").select(
        F.col("id").alias(id_col), F.col("lang").alias(lang_col), "perplexity", low.alias("low"), high.alias("high"),
        F.col("perplexity").between(low, high).alias("kept"))
