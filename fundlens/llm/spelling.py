"""How new words are spelled: a probabilistic suffix tree over bytes.

Each word is its bytes and a closing blank; the tree gives the chance of each
next byte after a context of up to ``DEPTH`` bytes. It is learned from distinct
words, each counted once, since a new word resembles the rare ones.

A gram is a context and the byte after it. All that follows a context, and all
shorter contexts down to two bytes, end their contexts in the same two bytes. So
what is learned and what is asked are dealt by those two, and each part grows
its own share of the tree. Grams of two bytes are few and known everywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.common import stored
from fundlens.llm.suffix_tree import DISCOUNT, MIN_DIVERGENCE, find, listed, packed, part_of, parts_for, sums_by

DEPTH = 6
MIN_COUNT = 5              # of a context with its next byte
BEGIN, CLOSE = 0x09, 0x20  # never inside a word
WORDS_AT_ONCE = 100_000


@dataclass
class Level:
    """Grams of one length and their contexts, both sorted, as numbers made of their bytes."""

    grams: np.ndarray
    ratios: np.ndarray     # share of a gram in what follows its context
    chances: np.ndarray    # the same, with all shorter contexts
    contexts: np.ndarray
    passed: np.ndarray     # what a context leaves to the shorter one

    def chance(self, grams: np.ndarray, below: np.ndarray) -> np.ndarray:
        """The chance of each gram's last byte, given that in the shorter context."""
        at = find(self.grams, grams)
        left = np.append(self.passed, 1.0)[find(self.contexts, grams >> 8)]
        return np.where(at < len(self.grams), np.append(self.chances, 0.0)[at], left * below)


def last(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & (1 << 8 * length) - 1


def grown(grams: np.ndarray, n: np.ndarray, length: int, shorter: Level) -> Level:
    """The next level, from longer grams and how often each is there."""
    names, at = np.unique(last(grams, length), return_inverse=True)
    n = np.bincount(at, n, len(names))
    contexts, at = np.unique(names >> 8, return_inverse=True)
    total = np.bincount(at, n, len(contexts))
    kept = n >= MIN_COUNT
    names, n, at = names[kept], n[kept], at[kept]
    ratios, below = n / total[at], find(shorter.grams, last(names, length - 1))
    diverges = np.bincount(at, ratios * np.log(ratios / shorter.ratios[below]), len(contexts)) >= MIN_DIVERGENCE
    own = np.where(diverges[at], (n - DISCOUNT) / total[at], 0.0)
    passed = 1 - np.bincount(at, own, len(contexts))
    return Level(names, ratios, own + passed[at] * shorter.chances[below], contexts, passed)


def grams_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The last ``DEPTH`` + 1 bytes at each byte of every word and at its close, as numbers; and the index of its word."""
    pad = bytes([BEGIN]) * DEPTH
    flat = np.frombuffer(b"".join(pad + w + bytes([CLOSE]) for w in words), np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    at = np.arange(lengths.sum()) + np.repeat(DEPTH * np.arange(1, len(words) + 1), lengths)
    gram = np.zeros(len(at), np.int64)
    for back in range(DEPTH, -1, -1):
        gram = gram << 8 | flat[at - back]
    return gram, np.repeat(np.arange(len(words)), lengths)


def starts_word(grams: np.ndarray) -> np.ndarray:
    """Where a gram's last byte is the first of a word; longer contexts than one byte tell nothing new there."""
    return grams >> 8 & 0xFF == BEGIN


def part_of_grams(grams: np.ndarray, parts: int) -> np.ndarray:
    """The part of the last two bytes of each context, mixed so that they spread evenly."""
    return part_of((grams >> 8 & 0xFFFF).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15), parts)


def many_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in larger pieces, which repeat fewer grams."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= WORDS_AT_ONCE:
            yield pa.Table.from_batches(held)
            held.clear()
    if held:
        yield pa.Table.from_batches(held)


def first_levels(words: DataFrame) -> tuple[Level, Level]:
    """The levels of one and of two bytes; there are at most 65,536 pairs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(1 << 16, np.int64)
        for some in many_words(batches):
            n += np.bincount(last(grams_of(some["word"].to_pylist())[0], 2), minlength=len(n))
        pair = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n[pair])], ["pair", "n"])

    rows = words.select("word").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs, n = rows["pair"].to_numpy().astype(np.int64), rows["n"].to_numpy().astype(np.int64)
    alone = np.bincount(last(pairs, 1), n, 256)
    events = alone.sum() + 256
    none = np.zeros(0, np.int64)
    single = Level(np.arange(256), alone / events, (alone + 1) / events, none, none)
    return single, grown(pairs, n, 2, single)


def spelled(words: DataFrame, learned_from: DataFrame) -> DataFrame:
    """``word`` and ``spelling``, the log10-probability of each distinct word when it is spelled out."""
    words = stored(words.select("word", F.xxhash64("word").alias("row")), "new-words")
    single, double = first_levels(learned_from)
    sizes = [df.agg(F.coalesce(F.sum(F.length("word") + 1), F.lit(0))).first()[0] for df in (words, learned_from)]
    parts = parts_for(words, max(sizes))

    def learned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in many_words(batches):
            grams = grams_of(some["word"].to_pylist())[0]
            grams, n = np.unique(grams[~starts_word(grams)], return_counts=True)
            yield packed(part_of_grams(grams, parts), grams=grams, n=n)

    def chance_of_pairs(grams: np.ndarray) -> np.ndarray:
        return double.chance(last(grams, 2), single.chances[last(grams, 1)])

    def beginnings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, _ = grams_of(batch.column("word").to_pylist())
            first = np.log10(chance_of_pairs(grams[starts_word(grams)]))  # one for each word
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first)], ["word", "row", "first"])

    def asked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in many_words(batches):
            grams, word = grams_of(some["word"].to_pylist())
            inside = ~starts_word(grams)
            grams, word = grams[inside], word[inside]
            yield packed(part_of_grams(grams, parts), grams=grams, rows=some["row"].to_numpy()[word])

    def look_up(asked: pa.Table, learned: pa.Table) -> pa.Table:
        grams, known, n = listed(asked, "grams"), listed(learned, "grams"), listed(learned, "n")
        chance, level = chance_of_pairs(grams), double
        for length in range(3, DEPTH + 2):
            level = grown(known, n, length, level)
            chance = level.chance(last(grams, length), chance)
        row, weight = sums_by(listed(asked, "rows"), np.log10(chance))
        return pa.table({"row": row, "weight": weight})

    inside = words.mapInArrow(asked, "part int, grams array<long>, rows array<long>").groupBy("part").cogroup(
        learned_from.select("word").mapInArrow(learned, "part int, grams array<long>, n array<long>").groupBy("part")).applyInArrow(
        look_up, "row long, weight double").groupBy("row").agg(F.sum("weight").alias("weight"))
    return words.mapInArrow(beginnings, "word binary, row long, first double").join(inside, "row", "left").select(
        "word", (F.col("first") + F.coalesce("weight", F.lit(0.0))).alias("spelling"))
