"""Global ranks and prefix counts without a single-partition window.

An un-partitioned window moves every row into one task. These helpers range
partition the ordering key into buckets, count inside each bucket with an
ordinary partitioned window, and add each bucket's offset, taken from a table
with one row per bucket (its size is the bucket count, a parameter).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import fresh_dir


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def prefix_weight(df: DataFrame, order: Sequence[str | Column], weight: str,
                  out: str = "before", buckets: int | None = None,
                  total_out: str | None = None) -> DataFrame:
    """Adds ``out`` = sum of ``weight`` over rows strictly earlier in ``order``.

    With ``total_out``, also adds the sum of ``weight`` over all rows.

    Rows must be distinct in the ordering key (aggregate first). The range
    repartition samples the key, so buckets are balanced even when the values
    cluster. Without ``buckets`` the session's shuffle partition count is
    used, which adaptive execution may coalesce (neighbouring ranges merge,
    so bucket order still follows key order).
    """
    order_cols = _order_cols(order)
    ranged_input = (df.repartitionByRange(buckets, *order_cols) if buckets
                    else df.repartitionByRange(*order_cols))
    # The buckets are written once: computed again, the ranges could be cut
    # elsewhere, and counts and offsets would no longer belong together.
    path = fresh_dir(df.sparkSession, "ranked")
    ranged_input.withColumn("_bucket", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.schema(
        df.withColumn("_bucket", F.lit(0)).schema).parquet(path)
    in_bucket = Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn(
        "_local", F.coalesce(F.sum(weight).over(in_bucket), F.lit(0)))
    totals = ranged.groupBy("_bucket").agg(F.sum(weight).alias("_total"))
    # One row per bucket: the un-partitioned windows below see at most
    # ``buckets`` rows, and the offsets table is broadcast on that bound.
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_total").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_total").over(Window.partitionBy()).alias("_grand"))
    out_cols = [(F.col("_local") + F.col("_offset")).cast("long").alias(out)]
    if total_out:
        out_cols.append(F.col("_grand").cast("long").alias(total_out))
    return (local.join(F.broadcast(offsets), "_bucket")
            .select(*[c for c in df.columns], *out_cols))


def rank_min(df: DataFrame, value: str, out: str = "rank", count_out: str | None = None,
             buckets: int | None = None) -> DataFrame:
    """SQL ``rank()`` over the whole table by ascending ``value``, NULL first.

    rank = 1 + number of rows with a strictly smaller value; ties share the
    lowest rank. ``count_out`` adds the number of rows of ``df``. Rows are first counted per distinct value, which combines
    map-side, so a value held by a third of all rows costs no more than any
    other. The value → rank table is joined back with a plain equi-join:
    adaptive execution turns it into a broadcast when the measured size of
    the rank table is small, and otherwise splits partitions of values that
    many rows share.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = prefix_weight(counts, [F.col(value).asc_nulls_first()], "_n",
                           out="_before", buckets=buckets, total_out="_all")
    extra = [F.col("_all").alias(count_out)] if count_out else []
    ranks = ranked.select(F.col(value).alias("_rank_value"),
                          (F.col("_before") + 1).alias(out), *extra)
    return (df.join(ranks, df[value].eqNullSafe(F.col("_rank_value")), "left")
            .drop("_rank_value"))


def row_number_global(df: DataFrame, order: Sequence[str | Column], out: str = "rank",
                      buckets: int | None = None) -> DataFrame:
    """1-based position of each row in a total order (the key must be unique)."""
    with_one = df.withColumn("_one", F.lit(1))
    ranked = prefix_weight(with_one, order, "_one", out="_before", buckets=buckets)
    return ranked.withColumn(out, (F.col("_before") + 1).cast("int")).drop("_one", "_before")
