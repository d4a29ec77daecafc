"""License notices in text, also when they are misspelt.

Texts become lower-case words.  Exact phrases of two or three words give the
base labels.  Short notices are searched with up to ``errors`` changed, missing
or extra letters: cut into one part more than that, at least one part of any
such notice is unchanged, so exact occurrences of the parts mark all places
worth a look, and bounded-error matching verifies them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.tables import beside_text

#: Phrases whose exact occurrences are counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Short notices as lower-case words, with their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under a creative commons attribution": "cc",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
}
#: Letters of a notice for each error that is allowed.
LETTERS_PER_ERROR = 10

#: Letters A-Z in lower case; everything but digits, letters and characters beyond ASCII as space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

MATCH = "array<struct<label:string,first_word:bigint,last_word:bigint,errors:bigint>>"


def words_of(text: str) -> str:
    """The words of ``text``, each between single spaces."""
    return f" {b' '.join(text.encode().translate(FOLD).split()).decode()} "


@lru_cache
def _parts(notice: str) -> tuple[int, list[tuple[int, str]], regex.Pattern]:
    """Errors allowed in ``notice``, its parts with their offsets, and the pattern that verifies it."""
    errors = len(notice) // LETTERS_PER_ERROR
    cuts = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
    parts = [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]
    return errors, parts, regex.compile(rf"(?b)(?:{regex.escape(notice)}){{e<={errors}}}")


def places(words: str, phrase: str) -> list[int]:
    """Numbers of the words where ``phrase`` starts."""
    found, at = [], words.find(f" {phrase} ")
    while at >= 0:
        found.append(at)
        at = words.find(f" {phrase} ", at + 1)
    return [words.count(" ", 0, at) for at in found]


def notices(words: str) -> list[tuple[str, int, int, int]]:
    """Label, first and last word, and errors of each notice found; of notices that overlap, the one with fewest errors."""
    found: list[tuple[str, int, int, int]] = []
    for notice, label in NOTICES.items():
        errors, parts, pattern = _parts(notice)
        windows = set()
        for offset, part in parts:
            at = words.find(part)
            while at >= 0:
                windows.add(max(at - offset - errors, 0))
                at = words.find(part, at + 1)
        done = -1
        for start in sorted(windows):
            # a notice begins up to twice the errors after its window, so it can follow the last one directly
            if start + 2 * errors < done:
                continue
            match = pattern.search(words, max(start, done), start + len(notice) + 3 * errors)
            if match:
                a = match.start() + (words[match.start()] == " ")
                b = match.end() - (words[match.end() - 1] == " ")
                found.append((label, words.count(" ", 0, a) - 1, words.count(" ", 0, b) - 1, sum(match.fuzzy_counts)))
                done = match.end()
    kept: list[tuple[str, int, int, int]] = []
    for one in sorted(found, key=lambda x: (x[3], x[1] - x[2], x[1])):
        if all(one[2] < other[1] or other[2] < one[1] for other in kept):
            kept.append(one)
    return sorted(kept, key=lambda x: x[1])


def find_licenses(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` without its text, with ``n_words``, ``phrases`` and ``notices``; a missing text counts as empty.

    Both are arrays of ``label, first_word, last_word, errors`` with words numbered from 0.
    """
    rest = beside_text(df, text_col, "n_words", "phrases", "notices")
    kind = rest.schema["row"].dataType.simpleString()
    match = pa.list_(pa.struct([("label", pa.string()), *((n, pa.int64()) for n in ("first_word", "last_word", "errors"))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("label", "first_word", "last_word", "errors")
        for batch in batches:
            counts, exact, fuzzy = [], [], []
            for text in batch["text"].to_pylist():
                words = words_of(text)
                counts.append(words.count(" ") - 1 if len(words) > 2 else 0)
                exact.append([dict(zip(names, (label, at, at + phrase.count(" "), 0)))
                              for phrase, label in PHRASES.items() for at in places(words, phrase)])
                fuzzy.append([dict(zip(names, found)) for found in notices(words)])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(counts, pa.int64()), pa.array(exact, match),
                                              pa.array(fuzzy, match)], names=["row", "n_words", "phrases", "notices"])

    return rest.mapInArrow(run, f"row {kind}, n_words long, phrases {MATCH}, notices {MATCH}").select(
        "row.*", "n_words", "phrases", "notices")


def license_labels(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts and places of exact phrases, labels, and a score.

    The score is 1 for an exact phrase or notice, falls with the errors of the
    best notice, and is 0 without any.
    """
    found = find_licenses(df.select(id_col, text_col), text_col)
    labels = F.concat("phrases", "notices")
    best = F.array_min("notices.errors")
    return found.select(
        id_col, "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(labels, lambda x: x["label"]))), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).when(F.size("notices") > 0, 1 / (1 + 0.2 * best)).otherwise(0.0).alias("score"))
