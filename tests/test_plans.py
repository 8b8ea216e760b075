"""Physical plan checks: JVM-only expressions, no cartesian products, no
single-partition windows over customer data, load-date filters at the scan."""

import re

import pytest

from fundlens.operators.recommend import matched_funds
from fundlens.plans import jobs
from rows import D, table

JOBS = ["daily_pnl", "max_drawdown", "holding_period", "weekly_position", "customer_segments",
        "risk_tolerance", "tag_affinity", "tag_dictionary", "suitable_fund_type", "behaviour_features",
        "propensity_new_fund", "customer_profile", "recent_click_history", "fund_score_ranking",
        "fund_score_accumulate", "new_fund_campaign_targets", "fund_recommendation_topn"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def partition_columns(window_line):
    spec = window_line.split("windowspecdefinition(", 1)[1].split("specifiedwindowframe", 1)[0]
    parts = [p.strip() for p in spec.split(",") if p.strip()]
    return [p for p in parts if not re.search(r" (ASC|DESC) NULLS", p)]


def plan_text(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def computed(spark, folder, name):
    """A job's rows as they are computed, before those of a published table are stored."""
    if name in jobs.PUBLISHED or name == "weekly_position":
        return jobs.features(spark, folder).table(name)
    return getattr(jobs, f"{name}_job")(spark, folder)


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, sf0001, name):
    plan = plan_text(computed(spark, sf0001, name))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for line in plan.splitlines():
        text = line.strip().lstrip(":+- ").strip()
        if not text.startswith("Window ["):
            continue
        partitioned = bool(partition_columns(text))
        # only the per-bucket totals of a distributed rank may be windowed without a partition
        assert partitioned or "_total" in text, text


def test_load_date_filter_reaches_the_scan(spark, sf0001):
    plan = plan_text(computed(spark, sf0001, "daily_pnl"))
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l][0]
    pushed = re.search(r"PushedFilters: \[(.*?)\]", scan).group(1)
    assert "LessThanOrEqual(etl_dt,2026-06-26)" in pushed
    assert "GreaterThanOrEqual(etl_dt,2025-06-26)" in pushed


def test_trade_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(computed(spark, sf0001, "latest_purchases"))
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l][0]
    read = re.search(r"ReadSchema: struct<(.*?)>", scan).group(1)
    assert read.count(":") == 8


def test_top_k_is_limited_before_the_shuffle(spark, sf0001):
    plan = plan_text(jobs.recent_click_history_job(spark, sf0001))
    partial = [line for line in plan.splitlines() if "WindowGroupLimit" in line and "Partial" in line]
    assert partial, "expected a map-side group limit"


def test_fund_ranking_reuses_the_customer_partitioning(spark, sf0001):
    # the scores are already partitioned by customer, so ranking adds no shuffle
    lines = plan_text(jobs.fund_score_ranking_job(spark, sf0001)).splitlines()
    start = next(i for i, l in enumerate(lines) if "row_number()" in l)
    end = next(i for i, l in enumerate(lines) if i > start and "_total" in l)
    assert not any("Exchange" in l for l in lines[start:end])


def test_customers_expanded_to_funds_are_not_shuffled(spark):
    scores = spark.createDataFrame([("u", "a#industry", 1.0)], "uid string, tag_type string, score double")
    seen = spark.createDataFrame([("u", "001")], "uid string, fund_code string")
    tags = table(spark, "instrument_tags", [dict(code="002", species_type="fund", tag_type="industry", tag_value="a",
                                                 weight=1.0, init_date=D)])
    plan = plan_text(matched_funds(scores, tags, seen, D))
    by_customer = [line for line in plan.splitlines() if "Exchange hashpartitioning(uid" in line]
    assert len(by_customer) == 2   # the tag scores and the seen funds, both before the expansion
    assert not any("fund_code" in line.split("hashpartitioning(")[1].split(")")[0] for line in by_customer)


def test_daily_profit_is_shuffled_once_and_returns_need_no_sort(spark, sf0001):
    features = jobs.features(spark, sf0001)
    assert plan_text(features.daily_pnl).count("Exchange ") == 1
    assert "SortAggregate" not in plan_text(features.period_return)
    assert "SortAggregate" not in plan_text(features.return_curve)
