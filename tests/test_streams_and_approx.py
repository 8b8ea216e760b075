"""Streaming jobs equal their batch counterparts; the approximate percentile stays close."""

import tempfile

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F
from fundlens.params import RunParams
from fundlens.plans import jobs

D = jobs.NIGHTLY_AS_OF
P = RunParams(as_of=D)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_percentile_is_close_and_monotone(spark, scale, sf001, request):
    source = sf001 if scale == "sf0.01" else request.getfixturevalue("odd_dir")
    exact = {r.uid: r for r in jobs.risk_tolerance_job(spark, source).collect()}
    approx = {r.uid: r for r in jobs.risk_tolerance_approx_job(spark, source).collect()}
    assert set(exact) == set(approx)
    dd = {r.uid: r.max_retracement for r in jobs.max_drawdown_job(spark, source).collect()}
    for uid, a in approx.items():
        e = exact[uid]
        assert a.risk_score == e.risk_score
        if e.max_retracement_score is not None:
            assert abs(a.max_retracement_score - e.max_retracement_score) <= 1.0
            assert 0.0 <= a.max_retracement_score <= 100.0
            assert abs(a.score - e.score) <= 0.505
    pairs = sorted((dd[u], a.max_retracement_score) for u, a in approx.items()
                   if a.max_retracement_score is not None)
    assert all(x[1] <= y[1] for x, y in zip(pairs, pairs[1:]))


def _split_into_batches(spark, source_dir, table, folder, parts=3):
    """Write the table as ``parts`` files, repeating some rows in a later file and
    putting the latest-loaded rows last, so batches carry repeats and late rows."""
    from fundlens.sources.schemas import SCHEMAS
    df = spark.read.schema(SCHEMAS[table]).parquet(f"{source_dir}/{table}.parquet")
    order_col = "ds" if table == "app_clicks" else "etl_dt"
    # a test-sized table, so one ordered window is fine here
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(order_col).asc_nulls_first())) - 1)
    for p in range(parts):
        chunk = ranked.where(F.col("_part") == p)
        if p > 0:
            chunk = chunk.unionByName(ranked.where(F.col("_part") == p - 1).limit(25))
        chunk.drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={p}")
    return f"{folder}/batch=*/*.parquet"
