"""Documents that hold text of evaluation benchmarks.

Seeds are hashes of ``WEIGHT`` words picked from a short window by fixed masks;
the positions a mask skips may hold any word, so a changed word here and there
still leaves some seed intact. Seeds of the benchmark are joined with those of
all documents, and around each hit the two texts are compared word by word.
Everything runs as built-in column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Offsets of the words each mask looks at.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5))
# For items shorter than ``OVERLAP``: any four of five neighbouring words, since fewer words surround a change.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
OVERLAP = 13  # words compared around a hit; shorter items are compared whole
MIN_WORDS = 5  # of an item
SIMILARITY = 0.8
# Benchmark seeds that one pass over the documents looks for; they are broadcast.
SEEDS_AT_ONCE = 500_000


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _spots(texts: DataFrame, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """One row for each place ``at`` of a document where a mask can lie."""
    shortest = min(m[-1] for m in masks)
    return texts.where(F.size("words") > shortest).select(
        "*", F.explode(F.sequence(F.lit(0), F.size("words") - 1 - shortest)).alias("at"))


def _item_spots(items: DataFrame, masks: tuple[tuple[int, ...], ...], overlap: int) -> DataFrame:
    """One row for each place of an item where a mask can lie, with only the words within reach of it.

    ``item_at`` is the place among these words, so a row has the same size however long the item is.
    """
    shortest = min(m[-1] for m in masks)

    def reach(i: Column) -> Column:
        back = F.least(i, F.lit(overlap - 1))
        return F.struct(F.slice("item_words", i - back + 1, back + 2 * overlap).alias("item_words"), back.alias("item_at"))

    places = F.transform(F.sequence(F.lit(0), F.size("item_words") - 1 - shortest), reach)
    return items.where(F.size("item_words") > shortest).select(
        "item_id", F.least(F.lit(overlap), F.size("item_words")).alias("length"), F.inline(places))


def _seeds(spots: DataFrame, tokens: str, at: str, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """One row for each place and mask, with a column ``seed``; masks beyond the end give null."""
    def seed(mask: tuple[int, ...]) -> Column:
        picked = [F.get(F.col(tokens), F.col(at) + o) for o in mask]
        return F.when(F.col(at) + mask[-1] < F.size(tokens), F.xxhash64(F.lit(sum(1 << o for o in mask)), *picked))

    return spots.select("*", F.explode(F.array(*[seed(m) for m in masks])).alias("seed"))


def _around(tokens: str, at: str, overlap: int) -> Column:
    """The words within reach of a hit, where both texts have them."""
    back = F.least(F.col("at"), F.col("item_at"), F.lit(overlap - 1))
    ahead = F.least(F.size("words") - F.col("at"), F.size("item_words") - F.col("item_at"), F.lit(2 * overlap))
    return F.slice(tokens, F.col(at) - back + 1, back + ahead)


def _agreeing() -> Column:
    """Most words that agree in one stretch of ``length`` words; zero if the texts are too short for it."""
    same = F.zip_with("own", "theirs", lambda a, b: F.when(a == b, 1).otherwise(0))
    stretches = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("own") - F.col("length") + 1, F.lit(1))),
        lambda i: F.aggregate(F.slice(same, i, F.col("length")), F.lit(0), lambda total, x: total + x))
    return F.when(F.size("theirs") >= F.col("length"), F.array_max(stretches)).otherwise(0)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", overlap: int = OVERLAP, similarity: float = SIMILARITY,
                 seeds_at_once: int = SEEDS_AT_ONCE) -> DataFrame:
    """``doc_id`` and ``item_id`` of every document and benchmark item that share text, once each.

    Null and empty texts share nothing, nor do items of fewer than five words.
    A benchmark of any size is searched whole, in as many passes over the
    documents as its seeds need.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), words(F.col("text")).alias("item_words"))
    texts = docs.select(F.col(id_col).alias("doc_id"), words(F.col(text_col)).alias("words"))

    def search(part: DataFrame, masks: tuple[tuple[int, ...], ...], passes: int, turn: int) -> DataFrame:
        wanted = _seeds(_item_spots(part, masks, overlap), "item_words", "item_at", masks).where(
            F.col("seed").isNotNull() & (F.pmod("seed", F.lit(passes)) == turn))
        hits = _seeds(_spots(texts, masks), "words", "at", masks).join(F.broadcast(wanted), "seed")
        near = hits.select("doc_id", "item_id", "length",
                           _around("words", "at", overlap).alias("own"),
                           _around("item_words", "item_at", overlap).alias("theirs"))
        return near.groupBy("doc_id", "item_id", "length").agg(F.max(_agreeing()).alias("agreeing")).where(
            F.col("agreeing") >= F.ceil(F.col("length") * similarity)).select("doc_id", "item_id")

    found = []
    n_words = F.size("item_words")
    for part, masks, least in ((items.where(n_words >= OVERLAP), MASKS, 1),
                               (items.where((n_words >= MIN_WORDS) & (n_words < OVERLAP)), SHORT_MASKS, 0)):
        seeds = part.agg(F.sum(n_words)).first()[0] or 0
        passes = max(-(-seeds * len(masks) // seeds_at_once), least)
        found += [search(part, masks, passes, i) for i in range(passes)]
    return reduce(DataFrame.union, found).distinct()


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that share no text with the benchmark; rows without an id stay."""
    leaks = contaminated(docs, benchmark, id_col).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, docs[id_col] == leaks["_leak"], "left_anti")
