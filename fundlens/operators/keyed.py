"""Keyed collections as tables: scored sets, recent lists and field-value objects.

A serving cache holds, per key, a scored set of members, a newest-first list
or a field → value object. Here each collection is a long table
(``key, member, score`` or ``key, field, value``) and every operation is a
whole-table Spark job instead of one call per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def accumulate_scores(ops: DataFrame, key: str = "key", member: str = "member",
                      order: Sequence[str] = ("occur_date", "serial_no"),
                      kind: str = "kind", amount: str = "amount") -> DataFrame:
    """Fold an ordered log of ``set`` and ``add`` operations into current scores.

    Result per (key, member): the last ``set`` value plus every later ``add``;
    with no ``set``, the sum of all adds. Two aggregates instead of a sorted
    walk per member: the first finds the last set (a ``max`` over a struct
    led by the order columns), the second sums the adds that follow it. A
    member with a huge log is reduced map-side in both.
    """
    pos = F.struct(*[F.col(c) for c in order])
    logged = ops.select(F.col(key).alias("key"), F.col(member).alias("member"),
                        pos.alias("_pos"), F.col(kind).alias("_kind"),
                        F.coalesce(F.col(amount).cast("double"), F.lit(0.0)).alias("_amt"))
    last_set = logged.where(F.col("_kind") == "set").groupBy("key", "member").agg(
        F.max(F.struct("_pos", "_amt")).alias("_last"))
    adds = logged.where(F.col("_kind") == "add").join(last_set, ["key", "member"], "left").where(
        F.col("_last").isNull() | (F.col("_pos") > F.col("_last._pos")))
    add_sums = adds.groupBy("key", "member").agg(F.sum("_amt").alias("_added"))
    members = logged.select("key", "member").distinct()
    return (members.join(last_set, ["key", "member"], "left")
            .join(add_sums, ["key", "member"], "left")
            .select("key", "member",
                    (F.coalesce(F.col("_last._amt"), F.lit(0.0))
                     + F.coalesce(F.col("_added"), F.lit(0.0))).alias("score")))


def _rank_order(score: str, member: str, descending: bool) -> list[Column]:
    if descending:
        return [F.col(score).desc(), F.col(member).desc()]
    return [F.col(score).asc(), F.col(member).asc()]


def ranked_slice(scores: DataFrame, key: str, member: str, score: str, start: int, stop: int,
                 descending: bool = True) -> DataFrame:
    """Members at 0-based ranks ``start..stop`` (inclusive) of each key, with the
    key's member count.

    Ties order by member, reversed when descending. The rank filter lets
    Spark keep only the top rows per key on the map side before the shuffle,
    so a key with millions of members ships only ``stop + 1`` rows per task.
    """
    w = Window.partitionBy(key).orderBy(*_rank_order(score, member, descending))
    ranked = scores.withColumn("rank", (F.row_number().over(w) - 1).cast("int")).where(
        F.col("rank") <= stop)
    counts = scores.groupBy(key).agg(F.count(F.lit(1)).alias("members"))
    return ranked.where(F.col("rank") >= start).join(counts, key)


def evict_members(scores: DataFrame, key: str, member: str, score: str,
                  score_range: tuple[float, float] | None = None,
                  keep_top: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Evict by inclusive score range, then all but the ``keep_top`` best members.

    Returns ``(kept, evicted)``; evicted rows carry ``reason`` =
    ``score_range`` or ``rank_range``. Kept and evicted partition the input.
    """
    tagged = scores
    if score_range is not None:
        lo, hi = score_range
        in_range = (F.col(score) >= F.lit(lo)) & (F.col(score) <= F.lit(hi))
        tagged = tagged.withColumn("reason", F.when(in_range, F.lit("score_range")))
    else:
        tagged = tagged.withColumn("reason", F.lit(None).cast("string"))
    if keep_top is not None:
        remaining = F.col("reason").isNull()
        w = Window.partitionBy(key, remaining).orderBy(*_rank_order(score, member, True))
        tagged = tagged.withColumn("_from_top", F.row_number().over(w)).withColumn(
            "reason", F.when(remaining & (F.col("_from_top") > keep_top), F.lit("rank_range"))
            .otherwise(F.col("reason"))).drop("_from_top")
    kept = tagged.where(F.col("reason").isNull()).drop("reason")
    evicted = tagged.where(F.col("reason").isNotNull())
    return kept, evicted


def recent_items(events: DataFrame, key: str, order: Sequence[Column], item: Column,
                 start: int = 0, stop: int = 9) -> DataFrame:
    """Newest-first list slice ``start..stop`` (inclusive) per key, with its length.

    ``order`` sorts newest first and must be unique within a key. The slice
    is taken with a per-key rank filter, which Spark applies map-side, and
    only the slice is collected per key.
    """
    w = Window.partitionBy(key).orderBy(*order)
    ranked = events.select(F.col(key), item.alias("_item"), F.row_number().over(w).alias("_rn")).where(
        (F.col("_rn") > start) & (F.col("_rn") <= stop + 1))
    lists = ranked.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_rn", "_item"))).alias("_l"))
    totals = events.groupBy(key).agg(F.count(F.lit(1)).alias("total"))
    return lists.join(totals, key).select(
        key, F.transform("_l", lambda x: x["_item"]).alias("recent"), "total")


def merge_attributes(base: DataFrame, updates: DataFrame, key: str = "key",
                     mode: str = "upsert") -> DataFrame:
    """Merge (key, field, value) updates into cached objects; one map per key.

    ``upsert``: a non-NULL, non-blank update value replaces or adds the field;
    NULL or blank values are skipped. ``insert_only``: an update only adds
    fields the key does not have yet. Fields and keys only in the base stay.
    """
    old = base.where(F.col("value").isNotNull()).select(key, "field", F.col("value").alias("_old"))
    new = updates.where(F.col("value").isNotNull() & (F.trim(F.col("value")) != "")).select(
        key, "field", F.col("value").alias("_new"))
    joined = old.join(new, [key, "field"], "full")
    if mode == "upsert":
        value = F.coalesce(F.col("_new"), F.col("_old"))
    elif mode == "insert_only":
        value = F.coalesce(F.col("_old"), F.col("_new"))
    else:
        raise ValueError(f"unknown merge mode {mode!r}")
    merged = joined.select(key, "field", value.alias("value")).where(F.col("value").isNotNull())
    return merged.groupBy(key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("field", "value")))).alias("attrs"))


def changed_attributes(cached: DataFrame, updates: DataFrame, key: str = "key") -> DataFrame:
    """Per key, the updates that would change its cached object, as a map ``fields``.

    NULL and blank updates change nothing; keys without a change are absent.
    """
    old = cached.where(F.col("value").isNotNull()).select(key, "field", F.col("value").alias("_old"))
    new = updates.where(F.col("value").isNotNull() & (F.trim("value") != ""))
    changed = new.join(old, [key, "field"], "left").where(~F.col("value").eqNullSafe(F.col("_old")))
    return changed.groupBy(key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("field", "value")))).alias("fields"))


def member_range_page(scores: DataFrame, key: str, member: str, first: str, end: str,
                      offset: int = 0, count: int = 10) -> DataFrame:
    """One page per key of the members in ``[first, end)``, ordered by name.

    ``position`` is the 0-based place and ``in_range`` the number of the key's
    members in the range. The rank filter applies before the shuffle.
    """
    found = scores.where((F.col(member) >= first) & (F.col(member) < end))
    place = F.row_number().over(Window.partitionBy(key).orderBy(member)) - 1
    page = found.withColumn("position", place.cast("int")).where(F.col("position") < offset + count)
    sizes = found.groupBy(key).agg(F.count(F.lit(1)).alias("in_range"))
    return page.where(F.col("position") >= offset).join(sizes, key)


def exclude_seen(candidates: DataFrame, seen: DataFrame, keys: Sequence[str],
                 flag: str | None = None) -> DataFrame:
    """Drop candidates already in the key's set, or mark them in ``flag``."""
    if flag is None:
        return candidates.join(seen.select(*keys).distinct(), list(keys), "left_anti")
    marks = seen.select(*keys).distinct().withColumn(flag, F.lit(True))
    return candidates.join(marks, list(keys), "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False)))


def member_ranks(scores: DataFrame, key: str, member: str, score: str) -> DataFrame:
    """0-based ascending rank of every member within its key, with the key's count.

    Ties order by member. Per-key sizes are those of the scored sets.
    """
    w = Window.partitionBy(key).orderBy(*_rank_order(score, member, False))
    counts = scores.groupBy(key).agg(F.count(F.lit(1)).alias("members"))
    return scores.withColumn("rank", (F.row_number().over(w) - 1).cast("int")).join(counts, key)


def score_range_slice(scores: DataFrame, key: str, member: str, score: str, lo: float, hi: float,
                      offset: int = 0, count: int | None = None, descending: bool = False) -> DataFrame:
    """Members whose score lies in ``[lo, hi]``, ordered, then one page per key.

    ``offset`` skips that many members of each key and ``count`` keeps at
    most that many (all when None).
    """
    in_range = scores.where((F.col(score) >= F.lit(lo)) & (F.col(score) <= F.lit(hi)))
    w = Window.partitionBy(key).orderBy(*_rank_order(score, member, descending))
    ranked = in_range.withColumn("_pos", F.row_number().over(w) - 1)
    page = ranked.where(F.col("_pos") >= offset)
    if count is not None:
        page = page.where(F.col("_pos") < offset + count)
    return page.drop("_pos")


def evict_listed(scores: DataFrame, listed: DataFrame, keys=("key", "member")) -> tuple[DataFrame, DataFrame]:
    """Remove the (key, member) pairs in ``listed``; returns ``(kept, evicted)``."""
    pairs = listed.select(*keys).distinct()
    return (scores.join(pairs, list(keys), "left_anti"),
            scores.join(pairs, list(keys), "left_semi").withColumn("reason", F.lit("member_list")))


def explode_objects(objects: DataFrame, key: str, json_col: str) -> DataFrame:
    """JSON objects (one per row) as (key, field, value) text entries."""
    parsed = objects.select(F.col(key), F.from_json(F.col(json_col), "map<string,string>").alias("_m"))
    return parsed.select(key, F.explode("_m").alias("field", "value"))


def assemble_objects(entries: DataFrame, key: str, json_col: str = "attrs_json") -> DataFrame:
    """One JSON object per key from (key, field, value) entries, fields in name order."""
    return entries.where(F.col("value").isNotNull()).groupBy(key).agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("field", "value")))))
        .alias(json_col))
