"""Phrases whose words stand together more often than their parts suggest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.common import stored
from fundlens.llm.phrase_counts import frequent_phrases

MIN_COUNT = 30
KEPT_PER_LANGUAGE = 2000
PARTS = 64              # of a language, ranked on their own first
SHARE_OF_PART = 80      # percent of a phrase's places inside one longer phrase from which on it says nothing new


def exact(count: str | Column) -> Column:
    """A count as a decimal, whose products with small constants stay exact."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(20,0)")


def part_of(words: str, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def cut_scores(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut: ``l`` and ``r`` count the two parts, ``score`` is
    ``2000000 * a / (l + r)`` rounded down; of equal scores the earliest cut counts."""
    cuts = phrases.withColumn("words", F.split("phrase", " ")).withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "cut", part_of("words", 1, F.col("cut")).alias("left"),
        part_of("words", F.col("cut") + 1, F.size("words")).alias("right"))
    lefts = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).withColumn("score", F.expr(
        "CAST(a AS decimal(20,0)) * 2000000 DIV (CAST(l AS decimal(20,0)) + CAST(r AS decimal(20,0)))"))
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    return scored.groupBy("lang", "phrase", "a").agg(weakest).select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def inside_longer(phrases: DataFrame, share: int = SHARE_OF_PART) -> DataFrame:
    """Phrases (``lang``, ``phrase``) that mostly stand inside one longer phrase."""
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: part_of("words", start, size))))
    longer = phrases.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 2).select(
        "lang", F.explode(F.array_distinct(spans)).alias("phrase"), F.col("a").alias("longer")).groupBy(
        "lang", "phrase").agg(F.max("longer").alias("longer"))
    return phrases.join(longer, ["lang", "phrase"]).where(
        exact("longer") * 100 >= exact("a") * share).select("lang", "phrase")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, kept: int = KEPT_PER_LANGUAGE) -> DataFrame:
    """The best phrases of 2 to 4 words of each language: ``lang``, ``rank``, ``phrase``, ``a`` (its places),
    ``l``, ``r`` (those of its parts), ``n`` (words of the language) and ``score``.

    Equal scores are ordered by ``a``, then by the phrase's bytes. Null texts
    are empty, a null language is ``und``; repeated rows count as often as they
    come. An empty table gives an empty result.
    """
    counts, totals = frequent_phrases(docs, min_count)
    phrases = counts.where(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("n").alias("a"))
    scored = stored(cut_scores(phrases, counts), "scored-phrases")
    left = scored.join(inside_longer(phrases), ["lang", "phrase"], "left_anti")
    # A language's best are among the best of its parts, so no task ranks all phrases of a large language.
    ranked = left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for groups in (["lang", "part"], ["lang"]):
        best = Window.partitionBy(*groups).orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= kept)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
