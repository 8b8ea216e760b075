"""Insulting words, listed and learned from labelled documents.

A fixed list covers English. For every language of the labelled documents the
beginnings of words that are far more frequent in toxic texts than in clean ones
are learned as well; a beginning also covers the inflected forms. About
``SAMPLE_TEXTS`` documents for each language and label are looked at, the first
``SAMPLE_CHARS`` characters of each. Half of them teach the beginnings, the
other half decides how many insults a text may hold.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Insults that do not belong in training text when they come in numbers.
LISTED = frozenset("""asshole bastard bitch clown creep cretin disgusting dumbass fool idiot idiots
imbecile jerk loser losers lowlife moron morons pathetic pig scum scumbag slut stupid trash ugly
vermin whore worthless""".split())
SAMPLE_TEXTS, SAMPLE_CHARS = 1000, 8000
BEGINNING = 5       # characters; shorter ones also begin harmless words
MIN_TEXTS = 3       # toxic ones that hold a beginning
MIN_RATIO = 8       # of a beginning's frequency in toxic texts to that in clean ones of any language
SURE_WORDS = 20_000  # a clean language with fewer words counts one more use of a beginning as one in so many
SHARES = (0.002, 0.003, 0.005, 0.007, 0.01, 0.015, 0.02)
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered_words(text: bytes) -> list[str]:
    return LETTERS.findall(text.decode("utf-8", "replace").lower())


@dataclass(frozen=True)
class Insults:
    """What counts as an insult, and the share of a text's words above which two or more are too many."""

    beginnings: frozenset[str] = frozenset()
    share: float = 0.005

    def count(self, text: bytes) -> int:
        found = lowered_words(text)
        n = sum(map(LISTED.__contains__, found))
        if self.beginnings:
            n += sum(w[:BEGINNING] in self.beginnings and w not in LISTED for w in found)
        return n

    def too_many(self, text: bytes, n_words: int) -> bool:
        n = self.count(text)
        return n >= 2 and n > self.share * n_words


def telling_beginnings(texts: Iterable[tuple[str, int, bytes]]) -> frozenset[str]:
    """Beginnings of words that mark the toxic texts among (language, toxic, text)."""
    seen: dict[tuple[str, int], Counter[str]] = defaultdict(Counter)
    holders: dict[str, Counter[str]] = defaultdict(Counter)
    for lang, toxic, text in texts:
        found = [w[:BEGINNING] for w in lowered_words(text) if len(w) >= BEGINNING]
        seen[lang, toxic].update(found)
        if toxic:
            holders[lang].update(set(found))
    clean = [(c, max(c.total(), 1)) for (_, toxic), c in seen.items() if not toxic]
    telling = set()
    for lang, texts_with in holders.items():
        own, total = seen[lang, 1], seen[lang, 1].total()
        telling |= {b for b, n in texts_with.items() if n >= MIN_TEXTS and all(
            own[b] / total >= MIN_RATIO * (c[b] / size + 1 / max(size, SURE_WORDS)) for c, size in clean)}
    return frozenset(telling)


def fit_insults(texts: list[tuple[str, int, bytes]], held_out: list[tuple[str, int, bytes]]) -> Insults:
    """Learn beginnings from ``texts`` and the share that tells the labels of ``held_out`` best."""
    beginnings = telling_beginnings(texts)
    counted = [(toxic, Insults(beginnings).count(text), len(text.split())) for _, toxic, text in held_out]
    sizes = Counter(toxic for toxic, _, _ in counted)
    if len(sizes) < 2:
        return Insults(beginnings)

    def errors(share: float) -> float:
        return sum((n >= 2 and n > share * words) != bool(toxic) and 1 / sizes[toxic] for toxic, n, words in counted)

    return Insults(beginnings, min(reversed(SHARES), key=errors))


def learned_insults(docs: DataFrame, labels: DataFrame) -> Insults:
    """Insults of the languages in ``docs`` (``doc_id``, ``lang``, ``text``), by the column ``toxic`` of ``labels``."""
    known = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    marked = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang")).join(known, "doc_id")
    sizes = {(r.lang, r.toxic): r["count"] for r in marked.groupBy("lang", "toxic").count().collect()}
    if not sizes:
        return Insults()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    wanted = F.lit(False)
    for (lang, toxic), n in sizes.items():
        wanted |= (F.col("lang") == lang) & (F.col("toxic") == toxic) & (part < int(1e6 * min(1, SAMPLE_TEXTS / n)))
    chosen = F.broadcast(marked.where(wanted).distinct())
    rows = docs.select("doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text")).join(chosen, "doc_id").select(
        "lang", "toxic", F.coalesce("text", F.lit("")).alias("text"),
        (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 1).alias("held_out")).collect()
    return fit_insults(*([(r.lang, r.toxic, r.text.encode()) for r in rows if r.held_out == held]
                         for held in (False, True)))
