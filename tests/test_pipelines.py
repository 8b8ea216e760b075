"""Written tables: snapshots, incremental refresh, backfill and the nightly batch."""

import tempfile
from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from fundlens.operators import performance
from fundlens.operators.tables import incremental_refresh, read_table, write_snapshot
from fundlens.params import RunParams
from fundlens.plans import jobs, runs
from fundlens.plans.features import Features
from fundlens.sources.tables import Sources

D = jobs.NIGHTLY_AS_OF


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows_of(df):
    return spark_rows(df, df.columns), df.columns


def test_snapshot_as_of_replaces_only_that_partition(spark):
    target = scratch() + "/t"
    df = spark.createDataFrame([(date(2026, 6, 1), "a", 1), (date(2026, 6, 2), "b", 2)],
                               "init_date date, uid string, v int")
    write_snapshot(df, target)
    write_snapshot(df.limit(0), target, as_of=date(2026, 6, 2))
    got = read_table(spark, target).select("init_date", "uid", "v").collect()
    assert [(r.uid, r.v) for r in got] == [("a", 1)]
    write_snapshot(spark.createDataFrame([(date(2026, 6, 2), "c", 3)], df.schema), target)
    write_snapshot(spark.createDataFrame([(date(2026, 6, 2), "c", 3)], df.schema), target)
    got = sorted((r.uid, r.v) for r in read_table(spark, target).collect())
    assert got == [("a", 1), ("c", 3)]


def test_incremental_refresh_equals_full_load_after_a_stop(spark, sf0001):
    src = Sources(spark, sf0001)
    target = scratch() + "/daily"
    start = RunParams(as_of=D).daily_pnl_start

    def build(as_of):
        return lambda s: performance.daily_pnl(src.security_pnl, s, as_of)
    loads = [r[0] for r in src.security_pnl.where(F.col("etl_dt") <= F.lit(D)).select("etl_dt")
             .distinct().orderBy(F.col("etl_dt").desc()).limit(2).collect()]
    stopped, earlier = loads[0], loads[1]
    incremental_refresh(spark, target, build(earlier), start, earlier)
    partial = performance.daily_pnl(src.security_pnl, stopped, stopped)
    write_snapshot(partial.limit(1), target, as_of=stopped)
    first = incremental_refresh(spark, target, build(D), start, D)
    assert first == stopped
    incremental_refresh(spark, target, build(D), start, D)
    got = read_table(spark, target).select(*performance.DAILY_PNL_COLUMNS)
    want = performance.daily_pnl(src.security_pnl, start, D)
    g, cols = rows_of(got)
    assert_same_rows(g, spark_rows(want, cols), cols)


def test_backfill_partition_for_d_equals_period_return(spark, sf0001):
    src = Sources(spark, sf0001)
    back = runs.period_return_backfill(src.security_pnl, [date(2026, 5, 31), D])
    at_d = back.where(F.col("init_date") == F.lit(D)).select("uid", "profit_ratio")
    want = jobs.period_return_job(spark, sf0001).select("uid", "profit_ratio")
    assert_same_rows(spark_rows(at_d, at_d.columns), spark_rows(want, at_d.columns), at_d.columns)
    # rows loaded after an as-of date never reach its partition
    may = back.where(F.col("init_date") == F.lit(date(2026, 5, 31))).select("uid", "profit_ratio")
    alone = runs.period_return_backfill(
        src.security_pnl.where(F.col("etl_dt") <= F.lit(date(2026, 5, 31))), [date(2026, 5, 31)])
    assert_same_rows(spark_rows(may, may.columns), spark_rows(alone, may.columns), may.columns)


def test_nightly_batch_gates_resumes_and_is_idempotent(spark, sf0001):
    warehouse = scratch() + "/wh"
    params = RunParams(as_of=D)
    src = Sources(spark, sf0001)
    profile = runs.run_nightly(spark, src, params, warehouse)
    want = Features(src, params).customer_profile
    cols = want.columns
    assert_same_rows(spark_rows(profile, cols), spark_rows(want, cols), cols)
    # a second run rewrites nothing and returns the same rows
    log_before = spark.read.parquet(f"{warehouse}/_completed").count()
    again = runs.run_nightly(spark, src, params, warehouse)
    assert spark.read.parquet(f"{warehouse}/_completed").count() == log_before
    assert_same_rows(spark_rows(again, cols), spark_rows(want, cols), cols)
    # a source column without values stops the run before anything is written
    empty_warehouse = scratch() + "/wh2"
    broken = src.with_tables(security_pnl=src.security_pnl.withColumn("d_profit", F.lit(None).cast("decimal(18,2)")))
    assert runs.run_nightly(spark, broken, params, empty_warehouse) is None
    assert read_table(spark, empty_warehouse + "/_completed") is None


def test_nightly_batch_resumes_after_a_stop(spark, sf0001):
    warehouse = scratch() + "/wh"
    params = RunParams(as_of=D)
    src = Sources(spark, sf0001)
    # a run that stopped after the first three steps
    full_log = runs.NIGHTLY_STEPS
    try:
        runs.NIGHTLY_STEPS = full_log[:3]
        runs.run_nightly(spark, src, params, warehouse)
    finally:
        runs.NIGHTLY_STEPS = full_log
    done = {r.step for r in spark.read.parquet(f"{warehouse}/_completed").collect()}
    assert done == {"daily_pnl", *full_log[:3]}
    # one of them lost its end marker, as a stopped write leaves it
    Path(f"{warehouse}/return_curve/init_date={D}/_SUCCESS").unlink()
    profile = runs.run_nightly(spark, src, params, warehouse)
    want = Features(src, params).customer_profile
    cols = want.columns
    assert_same_rows(spark_rows(profile, cols), spark_rows(want, cols), cols)
    assert Path(f"{warehouse}/return_curve/init_date={D}/_SUCCESS").exists()


def test_typed_load_quarantines_bad_dates(spark):
    from tests_rows_helper import bad_date_rows
    raw, expected_good = bad_date_rows(spark)
    loaded, quarantine = runs.load_security_pnl(raw)
    assert loaded.count() == expected_good
    assert [r.reason for r in quarantine.collect()] == ["bad_date", "bad_date"]


def test_typed_load_reload_gives_the_same_table(spark, sf0001):
    out = scratch()
    first = runs.write_security_pnl(spark, f"{sf0001}/security_pnl.parquet", out + "/t", out + "/q")
    rows1 = spark_rows(first, first.columns)
    second = runs.write_security_pnl(spark, f"{sf0001}/security_pnl.parquet", out + "/t", out + "/q")
    assert_same_rows(spark_rows(second, first.columns), rows1, first.columns)


def test_backfill_resumes_at_the_first_missing_date(spark, sf0001):
    src = Sources(spark, sf0001)
    target = scratch() + "/pr"
    dates = [date(2026, 3, 31), date(2026, 4, 30), date(2026, 5, 31)]
    assert runs.write_backfill(spark, src.security_pnl, dates[:2], target) == dates[:2]
    assert runs.write_backfill(spark, src.security_pnl, dates, target) == dates[2:]
    assert runs.write_backfill(spark, src.security_pnl, dates, target) == []
    whole = read_table(spark, target).select(*runs.BACKFILL_COLUMNS)
    want = runs.period_return_backfill(src.security_pnl, dates)
    cols = runs.BACKFILL_COLUMNS
    assert_same_rows(spark_rows(whole, cols), spark_rows(want, cols), cols)


def test_refresh_restores_a_missing_middle_partition(spark, sf0001):
    pnl = Sources(spark, sf0001).security_pnl
    start, target = date(2026, 5, 29), scratch() + "/daily"
    whole = performance.daily_pnl(pnl, start, D)
    gap = whole.agg(F.percentile_approx("init_date", 0.5)).first()[0]
    write_snapshot(whole.where(F.col("init_date") != F.lit(gap)), target)
    first = incremental_refresh(spark, target, lambda s: performance.daily_pnl(pnl, s, D), start, D,
                                loads=pnl.select("etl_dt"))
    assert first == gap
    cols = performance.DAILY_PNL_COLUMNS
    assert_same_rows(spark_rows(read_table(spark, target), cols), spark_rows(whole, cols), cols)


def test_nights_are_caught_up_midweek_and_resumed(spark, sf0001):
    src, target = Sources(spark, sf0001), scratch() + "/profile"
    wednesday = date(2026, 6, 24)
    midweek = Features(src, RunParams(as_of=wednesday))
    assert midweek.suitable_fund_type.count() > 0
    runs.catch_up_profiles(spark, src, [wednesday], target)
    cols = midweek.customer_profile.columns
    both = spark_rows(runs.catch_up_profiles(spark, src, [D, wednesday], target), cols)
    want = [*spark_rows(midweek.customer_profile, cols),
            *spark_rows(Features(src, RunParams(as_of=D)).customer_profile, cols)]
    assert_same_rows(both, want, cols)
