"""Exact counts of the frequent phrases of every language.

Each task counts phrases in hash containers under a shallow trie of word
numbers: a container belongs to a first word and bursts into one container for
each second word when it grows. When a task holds too many phrases, its largest
subtrees are handed to Spark as sorted runs, one row for a first word and its
many continuations. Spark merges the runs of each first word; those of very
common first words are dealt out by the second word as well.

A phrase is at most as frequent as its parts. Longer phrases are therefore
counted only where all their words, and then all their pairs of words, are
frequent. Frequent parts are looked up in a bitmap of fixed size; two parts can
share a bit, so it may let a rare one through but never stops a frequent one.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.common import CHUNK_BYTES, numbered_words, stored, text_chunks, texts_as_bytes

MAX_WORDS = 4
BITS = 28                       # the bitmap of frequent parts has 2**BITS bits, 32 MB
PAIR_FACTOR = 0x2545F491        # joins the hashes of two words
BURST, ROOM = 1 << 12, 1 << 20  # phrases in a container, and in all containers of a task
KNOWN_WORDS = 1 << 20           # words a task remembers; below 2**21, so that three numbers fit 63 bits
MASK, LONGER = (1 << 21) - 1, (1 << 42) - 1
BREAK = b"\xff"                 # stands between pieces; no UTF-8 text holds it
MARKS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10)
COMMON = 1000                   # a word is very common from one in so many on, so that a language has few of them
SHARES = 64                     # into which the continuations of a very common word are dealt
RUN = 4096                      # continuations in a row
WORD_SCHEMA = "lang string, phrase string, n long"
RUN_SCHEMA = "lang string, head string, share int, tails string, counts array<long>"


def words_and_breaks(texts: Iterable[bytes | None]) -> Iterator[bytes]:
    """All words of the texts in lower case, with ``BREAK`` between texts, where punctuation stands and at both ends.

    They come in strings of a bounded size with blanks between words, which end where no phrase goes on.
    """
    marked = BREAK.join(t or b"" for t in texts).translate(MARKS)
    start = 0
    while start < len(marked):
        stop = marked.find(BREAK, start + CHUNK_BYTES) + 1 or len(marked)
        yield b"%b %b %b" % (BREAK, marked[start:stop].replace(BREAK, b" " + BREAK + b" "), BREAK)
        start = stop


class Burst(dict):
    """A container that grew too large, split by the second word."""


class PhraseTrie:
    """Counts of phrases, given as the number of the first word and a code of the others.

    The code holds three word numbers of 21 bits each, zero where there is no word.
    """

    def __init__(self, burst: int = BURST):
        self.burst = burst
        self.root: dict[int, dict] = {}
        self.sizes: Counter[int] = Counter()

    def __len__(self) -> int:
        return self.sizes.total()

    def add(self, first: int, rest: Sequence[int], counts: Sequence[int]) -> None:
        """Count phrases with one first word; ``rest`` holds different codes."""
        box = self.root.get(first)
        if box is None:
            self.root[first] = dict(zip(rest, counts))
            self.sizes[first] = len(rest)
            return
        grown = 0
        if isinstance(box, Burst):
            for code, n in zip(rest, counts):
                own = box.setdefault(code >> 42, {})
                grown += code not in own
                own[code] = own.get(code, 0) + n
        else:
            before = len(box)
            for code, n in zip(rest, counts):
                box[code] = box.get(code, 0) + n
            grown = len(box) - before
            if len(box) > self.burst:
                split = self.root[first] = Burst()
                for code, n in box.items():
                    split.setdefault(code >> 42, {})[code] = n
        self.sizes[first] += grown

    def spill(self, keep: int = 0) -> Iterator[tuple[int, dict[int, int]]]:
        """Remove the largest subtrees until at most ``keep`` phrases are left; each as (first word, sorted run)."""
        held = len(self)
        for first, size in self.sizes.most_common():
            if held <= keep:
                return
            held -= size
            del self.sizes[first]
            box = self.root.pop(first)
            parts = [box[second] for second in sorted(box)] if isinstance(box, Burst) else [box]
            yield first, {code: part[code] for part in parts for code in sorted(part)}


class WordNumbers(dict):
    """Numbers from 1 for the frequent words of one language, 0 for other words and breaks."""

    def __init__(self, lang: str, frequent: np.ndarray):
        super().__init__({BREAK: 0})
        self.seed = zlib.crc32(lang.encode() + b"\0")
        self.frequent = memoryview(frequent)
        self.words = [b""]
        self.hashes = [0]

    def __missing__(self, word: bytes) -> int:
        value = zlib.crc32(word, self.seed)
        place, number = value & ((1 << BITS) - 1), 0
        if self.frequent[place >> 3] >> (place & 7) & 1:
            number = len(self.words)
            self.words.append(word)
            self.hashes.append(value)
        self[word] = number
        return number


def holds(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1 > 0


def word_hash(lang: Column | str, word: Column) -> Column:
    return F.crc32(F.concat(F.col(lang) if isinstance(lang, str) else lang, F.lit("\0"), word).cast("binary"))


def bitmap_of(places: DataFrame) -> np.ndarray:
    """A bitmap of 2**BITS bits with the bits of the one column set; Spark gathers it in pieces of 32768 bits."""
    place = F.col(places.columns[0]) + 1  # Spark counts bits from 1
    pieces = places.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros(1 << (BITS - 3), np.uint8)
    for piece in pieces.toLocalIterator():
        found[(piece.bucket - 1) * 4096:piece.bucket * 4096] = np.frombuffer(piece.bits, np.uint8)
    return found


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """The words of the texts of each language, as ``words_and_breaks`` gives them."""
    langs = np.array(batch.column("lang").to_pylist(), object)
    texts = np.empty(len(langs), object)
    texts[:] = texts_as_bytes(batch)
    for lang in sorted(set(langs)):
        for words in words_and_breaks(texts[langs == lang]):
            yield lang, words


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` (one word) and ``n``; the phrase '' counts all words of a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter[bytes]] = {}
        for batch in text_chunks(batches):
            for lang, words in by_language(batch):
                found.setdefault(lang, Counter()).update(words.split())
            if sum(map(len, found.values())) > ROOM:
                yield from flushed(found)
        yield from flushed(found)

    def flushed(found: dict[str, Counter[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, counts in found.items():
            del counts[BREAK]
            counts[b""] = counts.total()
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(counts), pa.string()),
                "phrase": pa.array(list(counts), pa.binary()).cast(pa.string()),
                "n": pa.array(list(counts.values()), pa.int64())})
        found.clear()

    return texts.mapInArrow(run, WORD_SCHEMA).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def phrase_runs(numbers: np.ndarray, sizes: Sequence[int], linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and codes of the others for all phrases of the given sizes; ``linked[i]`` tells whether
    the words at ``i`` and ``i + 1`` may stand together in a phrase."""
    firsts, rests = [], []
    for size in sizes:
        n = len(numbers) - size + 1
        if n <= 0:
            continue
        good = linked[:n].copy()
        for step in range(1, size - 1):
            good &= linked[step:step + n]
        at = np.flatnonzero(good)
        code = np.zeros(len(at), np.int64)
        for step in range(1, MAX_WORDS):
            code = (code << 21) | (numbers[at + step] if step < size else 0)
        firsts.append(numbers[at])
        rests.append(code)
    return (np.concatenate(firsts), np.concatenate(rests)) if firsts else (np.zeros(0, np.int64),) * 2


def phrase_counts(texts: DataFrame, sizes: Sequence[int], words: np.ndarray, pairs: np.ndarray | None = None,
                  common: frozenset[tuple[str, bytes]] = frozenset(), room: int = ROOM, burst: int = BURST) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` for the phrases of ``sizes`` words whose words are in the bitmap ``words``
    and whose neighbouring words, if given, are in the bitmap ``pairs``; ``common`` are the very common words."""
    context = texts.sparkSession.sparkContext
    frequent_words = context.broadcast(words)
    frequent_pairs = None if pairs is None else context.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[WordNumbers, PhraseTrie, list[tuple[np.ndarray, np.ndarray]]]] = {}
        for batch in text_chunks(batches):
            for lang, found in by_language(batch):
                if lang not in known:
                    known[lang] = WordNumbers(lang, frequent_words.value), PhraseTrie(burst), []
                numbering, trie, waiting = known[lang]
                # Each distinct word is looked up once, not at each of its places.
                names, places = numbered_words(pa.array([found], pa.large_binary()).view(pa.large_string()))
                numbers = np.fromiter(map(numbering.__getitem__, names), np.int64, len(names))[places]
                linked = (numbers[:-1] > 0) & (numbers[1:] > 0)
                if frequent_pairs is not None:
                    at = np.flatnonzero(linked)
                    hashes = np.array(numbering.hashes, np.int64)[numbers]
                    linked[at] = holds(frequent_pairs.value, pair_places(hashes[at], hashes[at + 1]))
                waiting.append(phrase_runs(numbers, sizes, linked))
                # Numbers start anew when a task has seen many words; its phrases go out first.
                full = len(numbering) > KNOWN_WORDS
                if full or sum(len(firsts) for firsts, _ in waiting) > room // 2:
                    count_into(trie, waiting)
                if full or len(trie) > room:
                    yield from sorted_runs(lang, numbering, trie, common, 0 if full else room // 2)
                if full:
                    del known[lang]
        for lang, (numbering, trie, waiting) in known.items():
            count_into(trie, waiting)
            yield from sorted_runs(lang, numbering, trie, common)

    prefix = ["lang", "head", "share"]
    merged = texts.mapInArrow(run, RUN_SCHEMA).repartition(*prefix).select(
        *prefix, F.inline(F.arrays_zip(F.split("tails", "\n").alias("tail"), F.col("counts").alias("count"))))
    return merged.groupBy(*prefix, "tail").agg(F.sum("count").alias("n")).select(
        "lang", F.concat_ws(" ", "head", "tail").alias("phrase"), "n")


def pair_places(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return ((first & ((1 << BITS) - 1)) * PAIR_FACTOR + second) & ((1 << BITS) - 1)


def count_into(trie: PhraseTrie, waiting: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Count equal phrases of all waiting chunks together, then add those of each first word to its container."""
    if not waiting:
        return
    firsts, rests = map(np.concatenate, zip(*waiting))
    waiting.clear()
    if not len(firsts):
        return
    if (rests & LONGER).any():
        order = np.lexsort((rests, firsts))
        firsts, rests = firsts[order], rests[order]
    else:  # two words fit one number, which is sorted faster
        both = np.sort(firsts << 21 | rests >> 42)
        firsts, rests = both >> 21, (both & MASK) << 42
    new = np.flatnonzero(np.concatenate(([True], (firsts[1:] != firsts[:-1]) | (rests[1:] != rests[:-1]))))
    counts = np.diff(np.append(new, len(firsts))).tolist()
    firsts, codes = firsts[new], rests[new].tolist()
    edges = np.flatnonzero(np.concatenate(([True], firsts[1:] != firsts[:-1], [True]))).tolist()
    for first, start, stop in zip(firsts[edges[:-1]].tolist(), edges, edges[1:]):
        trie.add(first, codes[start:stop], counts[start:stop])


def continuation(code: int, words: list[bytes]) -> bytes:
    """The second to fourth word of a phrase that has at least three."""
    last = code & MASK
    text = words[code >> 42] + b" " + words[code >> 21 & MASK]
    return text + b" " + words[last] if last else text


def sorted_runs(lang: str, numbering: WordNumbers, trie: PhraseTrie, common: frozenset[tuple[str, bytes]],
                keep: int = 0) -> Iterator[pa.RecordBatch]:
    """The subtrees that leave the trie, as rows of ``RUN_SCHEMA``; line ends part the continuations."""
    words = numbering.words
    rows: list[tuple[bytes, int, bytes, list[int]]] = []
    held = 0
    for first, run in trie.spill(keep):
        shares = {0: run}
        if (lang, words[first]) in common:
            shares = {}
            for code, n in run.items():
                shares.setdefault(zlib.crc32(words[code >> 42]) % SHARES, {})[code] = n
        for share, part in shares.items():
            tails = [continuation(c, words) if c & LONGER else words[c >> 42] for c in part]
            counts = list(part.values())
            for at in range(0, len(tails), RUN):
                rows.append((words[first], share, b"\n".join(tails[at:at + RUN]), counts[at:at + RUN]))
            held += len(tails)
        if held > 50_000:
            yield run_batch(lang, rows)
            rows, held = [], 0
    if rows:
        yield run_batch(lang, rows)


def run_batch(lang: str, rows: list[tuple[bytes, int, bytes, list[int]]]) -> pa.RecordBatch:
    heads, shares, tails, counts = zip(*rows)
    return pa.RecordBatch.from_pydict({
        "lang": pa.array([lang] * len(rows), pa.string()), "head": pa.array(heads, pa.binary()).cast(pa.string()),
        "share": pa.array(shares, pa.int32()), "tails": pa.array(tails, pa.binary()).cast(pa.string()),
        "counts": pa.array(counts, pa.list_(pa.int64()))})


def frequent_phrases(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to 4 words that stand at least ``min_count`` times in the texts of their language.

    Returns ``lang``, ``phrase``, ``n`` and, per language, the number of all its words, ``total``.
    Phrases do not cross punctuation or line ends. A null language is ``und``, a null text is empty.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.col("text").cast("string").alias("text"))
    often = F.col("n") >= min_count
    words = stored(word_counts(texts).where(often | (F.col("phrase") == "")), "frequent-words")
    singles = words.where(F.col("phrase") != "")
    low = F.lit((1 << BITS) - 1)
    word_bits = bitmap_of(singles.where(often).select(word_hash("lang", F.col("phrase")).bitwiseAND(low)))
    totals = words.where(F.col("phrase") == "").select("lang", F.col("n").alias("total"))
    common = frozenset((r.lang, r.phrase.encode()) for r in singles.join(F.broadcast(totals), "lang").where(
        F.col("n") >= F.col("total") / COMMON).select("lang", "phrase").collect())
    pairs = stored(phrase_counts(texts, (2,), word_bits, common=common).where(often), "frequent-pairs")
    first, second = (word_hash("lang", F.split_part("phrase", F.lit(" "), F.lit(i))) for i in (1, 2))
    pair_bits = bitmap_of(pairs.select(
        (first.bitwiseAND(low) * PAIR_FACTOR + second).bitwiseAND(low)))
    longer = stored(phrase_counts(texts, (3, 4), word_bits, pair_bits, common).where(often), "frequent-longer-phrases")
    return singles.unionByName(pairs).unionByName(longer), totals
