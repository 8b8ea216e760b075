"""Runnable jobs around the catalogs of recommendation algorithms and marketing tasks."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import catalog, recommend, similar_holders
from fundlens.operators.affinity import current_tags
from fundlens.operators.fund_types import fund_type_of_funds, held_funds_on
from fundlens.operators.tables import written_once
from fundlens.params import EXCLUDED_FUND, NEW_ISSUE_CODE, PURCHASE_CODE
from fundlens.plans.features import Features
from fundlens.plans.jobs import BACKTEST_AS_OF, features
from fundlens.sources.tables import trim_cols

log = logging.getLogger(__name__)

SEARCH_TERMS = ("匹配v2.0", "v2.1", "valueMatch")
# Feature tables whose numeric columns can be input factors of an algorithm.
FACTOR_TABLES = ("customer_segments", "period_return", "max_drawdown", "weekly_position", "risk_tolerance",
                 "propensity_new_fund", "propensity_existing_fund")


def algorithm_version_search_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First page of algorithms for three search terms, each with its live factors."""
    src = features(spark, source_dir).src
    return catalog.find_algorithms(src.algorithms, src.factors, SEARCH_TERMS)


def pages(found: dict[str, DataFrame], key: str) -> DataFrame:
    """The result pages of several searches in one table, with the search's name in ``key``."""
    named = [page.select(F.lit(name).alias(key), "position", "total", "id", "name") for name, page in found.items()]
    return functools.reduce(DataFrame.unionByName, named)


def task_factor_search_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages of tasks and factors as marketing staff look them up, one filter of each kind among them."""
    src = features(spark, source_dir).src
    return pages({
        "all": catalog.search_tasks(src.tasks, name="null", page=2),
        "bond": catalog.search_tasks(src.tasks, name="债券", task_type="1"),
        "stock": catalog.search_tasks(src.tasks, algorithm="匹配", client_scope="股票客户"),
        "factor": catalog.search_factors(src.factors, src.algorithms, "匹配"),
        "blank": catalog.search_factors(src.factors, src.algorithms, " "),
    }, "request")


def catalog_search_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the three catalogs hold for 匹配 (matching): online algorithms, their live factors and live tasks."""
    src = features(spark, source_dir).src
    term = "匹配"
    return pages({
        "algorithms": catalog.search_algorithms(src.algorithms, term, algorithm_state="0"),
        "factors": catalog.search_factors(src.factors, src.algorithms, term),
        "tasks": catalog.search_tasks(src.tasks, algorithm=term),
    }, "catalog")


def algorithm_factor_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer factor values for every online algorithm; unknown factors are logged and written aside."""
    f = features(spark, source_dir)
    tables = {name: f.weekly_position_at_d if name == "weekly_position" else f.table(name) for name in FACTOR_TABLES}
    rows, unresolved = catalog.algorithm_inputs(f.src.algorithms, f.src.factors, f.customer_segments, tables)
    for r in written_once(unresolved, "unresolved-factors").orderBy("factor_id").toLocalIterator():
        log.warning("factor %s of algorithm %s left out: no %s %s.%s",
                    r.factor_id, r.algorithm_id, r.missing, r.factor_table, r.factor_column)
    return rows


def fund_recommendation_topn_by_task_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommended funds for every marketing task that runs on the business date."""
    f = features(spark, source_dir)
    types = fund_type_of_funds(f.src.instrument_tags, f.src.fund_types, f.p.as_of)
    matched = recommend.matched_funds(f.tag_affinity, f.src.instrument_tags, f.seen_funds, f.p.as_of, types)
    return recommend.task_recommendations(matched, catalog.live_tasks(f.src.tasks, f.p.as_of), f.customer_segments)


def funds_by_holders(f: Features) -> list[str]:
    """Codes of all tagged funds, those with most holders first (a fixed-size dimension)."""
    tagged = current_tags(f.src.instrument_tags, f.p.as_of).where(
        (F.col("species_type") == "fund") & (F.col("code") != EXCLUDED_FUND)).select(
        F.col("code").alias("fund_code")).distinct()
    holders = held_funds_on(f.src.fund_holdings, f.p.as_of).groupBy("fund_code").agg(F.count("uid").alias("holders"))
    ordered = tagged.join(holders, "fund_code", "left").orderBy(
        F.coalesce("holders", F.lit(0)).desc(), F.col("fund_code").asc())
    return [r.fund_code for r in ordered.collect()]


def recommendation_backtest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether tag-matched funds of four weeks ago met later purchases better than popular funds."""
    then, now = features(spark, source_dir, BACKTEST_AS_OF), features(spark, source_dir)
    matched = recommend.matched_funds(then.tag_affinity, then.src.instrument_tags, then.seen_funds, BACKTEST_AS_OF)
    orders = trim_cols(now.src.fund_trades, "cust_no", "fund_code", "business_code").where(
        (F.col("etl_dt") <= F.lit(now.p.as_of)) & (F.col("occur_date") > F.lit(BACKTEST_AS_OF))
        & (F.col("occur_date") <= F.lit(now.p.as_of)) & (F.col("app_amt") > 1)
        & F.col("business_code").isin(NEW_ISSUE_CODE, PURCHASE_CODE) & (F.col("fund_code") != EXCLUDED_FUND))
    return recommend.recommendation_backtest(
        matched, funds_by_holders(then), orders.select(F.col("cust_no").alias("uid"), "fund_code"))


def similar_holder_recommendation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten funds per fund customer, learned from customers with similar funds, with the recall on held-out pairs."""
    before = written_once(features(spark, source_dir, BACKTEST_AS_OF).seen_funds, "earlier-pairs")
    owned = written_once(features(spark, source_dir).seen_funds, "owned-pairs")
    recall = similar_holders.holdout_recall(before, owned)
    return similar_holders.recommend_from_holders(owned).withColumn("holdout_recall", F.lit(recall).cast("double"))
