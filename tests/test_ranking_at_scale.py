"""Global ranks over many buckets, with columns that only one branch of the plan needs."""

from datetime import date

from pyspark.sql import functions as F

from fundlens.functions.ranking import rank_min, row_number_global
from fundlens.operators.tables import append_with_keys, column_readiness, fold_versions

ROWS = 400_000


def wide(spark):
    return spark.range(ROWS).select(
        F.xxhash64("id").alias("key"), (F.col("id") % 1000).alias("value"), F.repeat(F.lit("x"), 40).alias("other"))


def test_positions_are_one_to_n(spark):
    ranked = row_number_global(wide(spark), ["key"], buckets=64)
    assert ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first() == (
        ROWS, ROWS, 1, ROWS)


def test_ranks_of_ties(spark):
    found = rank_min(wide(spark), "value", buckets=16).groupBy("value").agg(F.min("rank"), F.max("rank")).collect()
    assert all(low == high == value * ROWS // 1000 + 1 for value, low, high in found)


def test_append_loses_no_row(spark):
    base = spark.createDataFrame([(7, 0, "a", date(2026, 1, 1))], "id long, value long, other string, init_date date")
    rows = wide(spark).select(F.lit(None).cast("long").alias("id"), F.col("key").alias("value"), "other")
    out = append_with_keys(base, rows, "id", date(2026, 6, 26), ["value"])
    assert out.agg(F.count("*"), F.countDistinct("id"), F.max("id")).first() == (ROWS + 1, ROWS + 1, ROWS + 7)


def test_readiness_reads_real_columns(spark):
    df = spark.createDataFrame([(1, None)], "a int, b int")
    found = {tuple(r) for r in column_readiness({"t": df}, [("t", "a"), ("t", "b"), ("t", "c")]).collect()}
    assert found == {("t", "a", True, 1, True), ("t", "b", True, 0, False), ("t", "c", False, 0, False)}


def test_blank_first_value_stays(spark):
    rows = spark.createDataFrame([("k", 1, " ", "x"), ("k", 2, None, "")], "id string, v int, a string, b string")
    assert fold_versions(rows, "id", "v").first()[:3] == ("k", " ", "x")
