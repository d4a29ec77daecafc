"""Token ids of whole texts, looked up piece by piece.

Byte-level tokenizers never join a space that precedes a letter, digit or sign
with what stands before it, so a text can be cut there and its pieces encoded
one by one.  Pieces recur, so each worker keeps the ids of those it has seen.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

#: Pieces that a worker remembers before it keeps only those still in use, and characters encoded at a time.
MAX_PIECES = 300_000
CHUNK_CHARS = 2_000_000

BOUNDARY = re.compile(r"(?= \S)")

#: Ids as little-endian unsigned 32-bit numbers.
Ids = bytes


def tokenizer_json(path: str | None = None) -> str:
    """Contents of a tokenizer file; the default is the byte-level one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


class PieceCache:
    """Encodes texts through ``encode``, which turns new pieces into ids."""

    def __init__(self, encode: Callable[[list[str]], list[Ids]], tokenizer: str) -> None:
        self.encode = encode
        self.special = {t["content"]: t["id"] for t in json.loads(tokenizer)["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, Ids] = {}
        self.starts: dict[str, Ids] = {}

    def texts(self, texts: Iterable[str]) -> Iterator[Ids]:
        """The ids of each text, in order."""
        waiting, chars = [], 0
        for text in texts:
            waiting.append(text)
            chars += len(text)
            if chars >= CHUNK_CHARS:
                yield from self._chunk(waiting)
                waiting, chars = [], 0
        yield from self._chunk(waiting)

    def _chunk(self, texts: list[str]) -> Iterator[Ids]:
        split = [text.split(" ") for text in texts]
        pieces = set().union(*(parts[1:] for parts in split))
        if len(self.known) > MAX_PIECES:
            self.known = {p: self.known[p] for p in pieces & self.known.keys()}
        self._learn(pieces, {parts[0] for parts in split})
        for text, parts in zip(texts, split):
            if self.cut and self.cut.search(text):
                yield b"".join(self.special[part].to_bytes(4, "little") if part in self.special else self._plain(part)
                               for part in self.cut.split(text) if part)
            else:
                yield self._plain(text, parts)

    def _learn(self, pieces: set[str], starts: set[str]) -> None:
        """Encode ``starts`` of texts, and ``pieces`` that follow a space; one that starts with white space is no piece."""
        new = [p for p in pieces - self.known.keys() if p and not p[0].isspace()]
        self.starts = dict.fromkeys(starts, b"")
        begin = [p for p in starts if p]
        ids = self.encode([" " + p for p in new] + begin)
        self.known.update(zip(new, ids))
        self.starts.update(zip(begin, ids[len(new):]))

    def _plain(self, text: str, parts: list[str] | None = None) -> Ids:
        """Ids of a text without special tokens."""
        found = list(map(self.known.get, parts[1:])) if parts else [None]
        if None not in found:
            return self.starts[parts[0]] + b"".join(found)
        first, *rest = BOUNDARY.split(text)
        return b"".join(self.encode([first, *rest] if first else rest))
