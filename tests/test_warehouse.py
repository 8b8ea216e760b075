"""Tables that outlive their run: replacement by date, and reading by customer without a shuffle."""

import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from fundlens.operators.profile import customer_profile
from fundlens.plans import jobs
from fundlens.warehouse import FeatureStore

D, EARLIER = date(2026, 6, 26), date(2026, 6, 19)
SCORES = "uid string, score int, init_date date"


@pytest.fixture
def store(spark):
    return FeatureStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), buckets=4)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_second_run_replaces_only_its_date(spark, store):
    store.replace(spark.createDataFrame([("a", 1, EARLIER)], SCORES), "scores", EARLIER)
    store.replace(spark.createDataFrame([("a", 2, D), ("b", 3, D), ("c", 4, EARLIER)], SCORES), "scores", D)
    found = store.replace(spark.createDataFrame([("b", 5, D), (None, 6, D)], SCORES), "scores", D)
    assert sorted((r.uid or "", r.score) for r in found.collect()) == [("", 6), ("b", 5)]
    assert found.columns == ["uid", "score", "init_date"]
    # A later session knows nothing of the table but finds its files.
    for t in spark.catalog.listTables():
        if t.name.startswith("scores_"):
            spark.sql(f"DROP TABLE {t.name}")
    like = spark.createDataFrame([], SCORES)
    assert store.read("scores", like, EARLIER).collect() == [("a", 1, EARLIER)]
    assert store.read("scores", like, D).count() == 2
    store.replace(like, "scores", D)
    assert store.read("scores", like, D).count() == 0 and store.read("scores", like, EARLIER).count() == 1
    assert store.read("never_written", like, D).count() == 0


def test_profile_of_stored_parts_needs_no_shuffle(spark, store, sf0001):
    features = jobs.features(spark, sf0001)
    want = features.customer_profile
    stored = customer_profile(store.replace(features.profile_parts, "profile_parts", D), D)
    assert "Exchange" not in plan_of(stored)
    assert_same_rows(spark_rows(stored, want.columns), spark_rows(want, want.columns), want.columns)


def test_stored_tables_join_by_customer_without_a_shuffle(spark, store):
    rows = spark.range(100).select(F.col("id").cast("string").alias("uid"), F.lit(1).alias("score"), F.lit(D).alias("init_date"))
    one = store.replace(rows, "one", D)
    other = store.replace(rows.where("uid < '5'").withColumnRenamed("score", "points"), "other", D)
    joined = one.hint("merge").join(other.drop("init_date"), "uid", "left")
    assert "Exchange" not in plan_of(joined) and joined.where("points = 1").count() == other.count()


def test_published_tables_of_two_runs_share_a_place(spark, sf0001):
    before = spark_rows(jobs.customer_segments_job(spark, sf0001), ["uid", "is_fund_user"])
    again = jobs.customer_segments_job(spark, sf0001)
    assert_same_rows(spark_rows(again, ["uid", "is_fund_user"]), before, ["uid", "is_fund_user"])
    assert {f.rsplit("/", 2)[0] for f in again.inputFiles()} == {
        f.rsplit("/", 2)[0] for f in jobs.customer_segments_job(spark, sf0001).inputFiles()}


def test_current_customers_and_kept_scores_are_found_again(spark, sf0001):
    from fundlens.warehouse import warehouse_dir
    root = warehouse_dir(spark, sf0001)
    first = jobs.customer_record_merge_job(spark, sf0001)
    columns = first.columns
    rows = spark_rows(first, columns)
    assert_same_rows(spark_rows(jobs.customer_record_merge_job(spark, sf0001), columns), rows, columns)
    assert spark.read.parquet(f"{root}/customer_current").select("run_date").distinct().collect() == [(D,)]
    evicted = jobs.tag_score_eviction_job(spark, sf0001)
    like = evicted.select("uid", "member", "score")
    kept = FeatureStore(spark, root).read("kept_tag_scores", like, D)
    scores = jobs.features(spark, sf0001).tag_affinity.select("uid", F.col("tag_type").alias("member"), "score")
    assert_same_rows(spark_rows(kept.unionByName(like), like.columns), spark_rows(scores, like.columns), like.columns)
