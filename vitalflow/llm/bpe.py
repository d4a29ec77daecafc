"""Byte-pair encoding and decoding of whole texts.

New words of many documents lie as symbols in one flat array.  Each round looks
up all neighbouring pairs by binary search over the sorted keys of the merge
table, finds the pair of lowest rank in every word, and merges all of its places
at once; words without a known pair are done and leave the array.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitalflow.llm.pieces import BOUNDARY, Ids, PieceCache, tokenizer_json
from vitalflow.llm.tables import beside_text

#: Pairs of ids are keyed by the left id shifted by this many bits, plus the right id.
SHIFT = 20
#: Pieces split into words at a time.
RUN = 1000
#: The split of byte-level tokenizers, and characters that Unicode versions class differently.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
UNSURE = re.compile(r"[^\x00-\u052f]")
NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others follow from code point 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Codec:
    """Merge table and vocabulary of one tokenizer file."""

    def __init__(self, tokenizer: str) -> None:
        spec = json.loads(tokenizer)
        vocab = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << SHIFT | vocab[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        letters = byte_letters()
        self.symbol = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.symbol[byte] = vocab[letter]
        self.token = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if letters.keys() >= set(t)}
        self.token |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self.words = Tokenizer.from_str(tokenizer).pre_tokenizer
        split = spec["pre_tokenizer"]
        self.by_pattern = split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        self.cache = PieceCache(self.encode_pieces, tokenizer)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols and the word of each, from the first symbols of words numbered in order."""
        done = []
        while len(symbols):
            pair = np.append(symbols[:-1] << SHIFT | symbols[1:], -1)
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (np.append(word[1:], -1) == word)
            rank = np.where(known, self.ranks[at], NEVER)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            over = best == NEVER
            done.append((symbols[over], word[over]))
            hit = np.flatnonzero((rank == best) & ~over)
            # of places that overlap, as in three equal letters, every other one from the left merges
            first = np.flatnonzero(np.append(True, np.diff(hit) != 1)) if len(hit) else hit
            run = np.repeat(first, np.diff(np.append(first, len(hit))))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            symbols = symbols.copy()
            symbols[hit] = self.merged[rank[hit]]
            over[hit + 1] = True
            symbols, word = symbols[~over], word[~over]
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def word_lengths(self, text: str) -> list[int]:
        """Bytes of each word of ``text`` by the tokenizer's own split, which no merge crosses."""
        if self.by_pattern and not UNSURE.search(text):
            return [len(w.encode()) for w in WORDS.findall(text)]
        return [len(w) for w, _ in self.words.pre_tokenize_str(text)]

    def encode_pieces(self, pieces: list[str]) -> list[Ids]:
        """Ids of pieces of text that no token crosses."""
        if not pieces:
            return []
        runs: list[list[str]] = []
        for piece in pieces:
            if runs and len(runs[-1]) < RUN and BOUNDARY.match(piece):
                runs[-1].append(piece)
            else:
                runs.append([piece])
        texts = list(map("".join, runs))
        lengths = np.array([length for text in texts for length in self.word_lengths(text)], np.int64)
        symbols = self.symbol[np.frombuffer("".join(texts).encode(), np.uint8)]
        ids, word = self.merge(symbols, np.repeat(np.arange(len(lengths)), lengths))
        # a piece ends where as many symbols have gone by as it has bytes
        last = np.searchsorted(np.cumsum(lengths), np.cumsum([len(p.encode()) for p in pieces]), side="right")
        ends = 4 * np.searchsorted(word, last)
        data = ids.astype("<u4").tobytes()
        return [data[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that form no character become replacement characters."""
        return b"".join(map(self.token.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(tokenizer: str) -> Codec:
    """The codec of a tokenizer file, kept by each worker."""
    return Codec(tokenizer)


def encode(df: DataFrame, text_col: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """``df`` without its text, with the array ``ids``; a missing text counts as empty."""
    spec = df.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))
    rest = beside_text(df, text_col, "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = codec(spec.value).cache
        for batch in batches:
            found = list(cache.texts(batch["text"].to_pylist()))
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch["row"], ids], names=["row", "ids"])

    kind = rest.schema["row"].dataType.simpleString()
    return rest.mapInArrow(run, f"row {kind}, ids array<int>").select("row.*", "ids")


def decode(df: DataFrame, ids_col: str = "ids", tokenizer_path: str | None = None) -> DataFrame:
    """``df`` with the column ``text``, the decoded ``ids_col``; missing ids give a missing text.

    A column ``text`` of the input gives way to it.
    """
    spec = df.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))
    rest = df.select(F.struct(*[c for c in df.columns if c == ids_col or c.lower() != "text"]).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(spec.value)
        for batch in batches:
            ids = batch["row"].field(ids_col)
            ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
            texts = pa.array([known.decode(flat[a:b].tolist()) if there else None for a, b, there in
                              zip(ends, ends[1:], ids.is_valid().to_pylist())], pa.string())
            yield pa.RecordBatch.from_arrays([batch["row"], texts], names=["row", "text"])

    kind = rest.schema["row"].dataType.simpleString()
    return rest.mapInArrow(run, f"row {kind}, text string").select("row.*", "text")


def round_trip(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every text: its id, number of tokens, and digests of the ids and the decoded text."""
    decoded = decode(encode(df.select(id_col, text_col), text_col, tokenizer_path), "ids", tokenizer_path)
    return decoded.select(id_col, F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
