"""Runnable jobs: each takes a Spark session and the folder of source tables.

The folder holds one Parquet dataset per source table (``<table>.parquet``).
Jobs evaluate the shipped nightly batch's business date ``NIGHTLY_AS_OF``;
the functions they call take the date as a parameter, so the same job for
another day is ``Features(Sources(spark, folder), RunParams(as_of=...))``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.dates import calendar_columns
from fundlens.operators import json_objects, keyed, profile
from fundlens.operators.fund_types import new_fund_campaign_targets
from fundlens.operators.recommend import (fund_recommendations, model_inputs, on_card_scale, purchase_labels,
                                          score_propensity, train_propensity_model)
from fundlens.operators.tables import (column_readiness, read_table, upsert_records, write_snapshot,
                                       written_once)
from fundlens.params import NEW_ISSUE_CODE, PURCHASE_CODE, REDEMPTION_CODES, RunParams
from fundlens.plans.features import Features
from fundlens.sources.tables import Sources, between, latest_version, parse_yyyymmdd, trim_cols
from fundlens.warehouse import FeatureStore, warehouse_dir

NIGHTLY_AS_OF = date(2026, 6, 26)   # business date of the shipped nightly batch
BACKTEST_AS_OF = date(2026, 5, 29)   # a Friday four weeks before the business date
PREVIOUS_RUN = date(2026, 6, 12)     # the weekly run before it, for change reports
# Feature tables that are kept by date for later runs and other readers.
PUBLISHED = frozenset((
    "customer_profile", "customer_segments", "daily_pnl", "fund_affinity", "holding_period", "latest_purchases",
    "max_drawdown", "period_return", "preferred_fund_types", "propensity_existing_fund", "propensity_new_fund",
    "purchased_fund_types", "risk_tolerance", "stock_affinity", "tag_affinity"))
CAMPAIGN_FUND_TYPE = "101"           # equity-biased hybrid: the new fund's type


def features(spark: SparkSession, source_dir: str, as_of: date = NIGHTLY_AS_OF,
             materialize: bool = False) -> Features:
    return Features(Sources(spark, source_dir), RunParams(as_of=as_of), materialize=materialize)


def published(df: DataFrame, name: str, source_dir: str, as_of: date = NIGHTLY_AS_OF,
              dates: Column | None = None) -> DataFrame:
    """Write a feature table to the warehouse in place of what it holds for the same dates, and read it back.

    Without ``dates`` all rows belong to ``as_of``. Other tables have a partition for each
    of their dates; ``dates`` tells which ``init_date`` values ``df`` covers.
    """
    spark = df.sparkSession
    root = warehouse_dir(spark, source_dir)
    if dates is None:
        return FeatureStore(spark, root).replace(df, name, as_of)
    write_snapshot(df, f"{root}/{name}")
    rows = read_table(spark, f"{root}/{name}", df.schema)
    if rows is None:
        return spark.createDataFrame([], df.schema)
    return rows.where(dates).select(*df.columns)


def _feature_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        f = features(spark, source_dir, materialize=name == "customer_profile")
        found = f.table(name)
        if name not in PUBLISHED:
            return found
        days = between("init_date", f.p.daily_pnl_start, f.p.as_of) if name == "daily_pnl" else None
        return published(found, name, source_dir, dates=days)
    job.__name__ = f"{name}_job"
    job.__doc__ = f"The ``{name}`` feature table as of the nightly business date."
    return job


daily_pnl_job = _feature_job("daily_pnl")
period_return_job = _feature_job("period_return")
return_curve_job = _feature_job("return_curve")
max_drawdown_job = _feature_job("max_drawdown")
holding_spells_job = _feature_job("holding_spells")
holding_period_job = _feature_job("holding_period")
trading_week_bounds_job = _feature_job("trading_week_bounds")
stock_activity_job = _feature_job("stock_activity")
customer_segments_job = _feature_job("customer_segments")
customer_segments_legacy_job = _feature_job("customer_segments_legacy")
risk_tolerance_job = _feature_job("risk_tolerance")
risk_tolerance_legacy_job = _feature_job("risk_tolerance_legacy")
risk_tolerance_approx_job = _feature_job("risk_tolerance_approx")
fund_affinity_job = _feature_job("fund_affinity")
fund_affinity_legacy_job = _feature_job("fund_affinity_legacy")
stock_affinity_job = _feature_job("stock_affinity")
stock_affinity_legacy_job = _feature_job("stock_affinity_legacy")
tag_affinity_job = _feature_job("tag_affinity")
tag_affinity_legacy_job = _feature_job("tag_affinity_legacy")
tag_affinity_unfiltered_job = _feature_job("tag_affinity_unfiltered")
tag_dictionary_job = _feature_job("tag_dictionary")
fund_type_dictionary_job = _feature_job("fund_type_dictionary")
instrument_tag_sets_job = _feature_job("instrument_tag_sets")
latest_purchases_job = _feature_job("latest_purchases")
purchased_fund_types_job = _feature_job("purchased_fund_types")
held_fund_types_job = _feature_job("held_fund_types")
suitable_fund_type_job = _feature_job("suitable_fund_type")
preferred_fund_types_job = _feature_job("preferred_fund_types")
unseen_fund_candidates_job = _feature_job("unseen_fund_candidates")
behaviour_features_job = _feature_job("behaviour_features")
propensity_new_fund_job = _feature_job("propensity_new_fund")
propensity_existing_fund_job = _feature_job("propensity_existing_fund")
propensity_new_fund_legacy_job = _feature_job("propensity_new_fund_legacy")
propensity_existing_fund_legacy_job = _feature_job("propensity_existing_fund_legacy")
scorecard_band_report_job = _feature_job("scorecard_band_report")
customer_profile_job = _feature_job("customer_profile")
customer_feature_wide_job = _feature_job("customer_feature_wide")
segment_mix_report_job = _feature_job("segment_mix_report")
holding_spells_by_customer_job = _feature_job("holding_spells_by_customer")
best_tag_per_customer_job = _feature_job("best_tag_per_customer")


def weekly_position_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly stock position for the weeks loaded from 2026-06-01 to the business date."""
    f = Features(Sources(spark, source_dir), RunParams(as_of=NIGHTLY_AS_OF, position_start=date(2026, 6, 1)))
    rows = written_once(f.weekly_position, "weekly-position")
    weeks = [r[0] for r in rows.select("init_date").distinct().collect()]   # late loads belong to earlier weeks
    day = F.col("init_date")
    return published(rows, "weekly_position", source_dir, dates=day.isin([w for w in weeks if w]) | day.isNull())


def new_fund_campaign_targets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranked targets for a new equity-biased hybrid fund (type 101)."""
    f = features(spark, source_dir)
    return new_fund_campaign_targets(f.propensity_new_fund, f.preferred_fund_types,
                                     CAMPAIGN_FUND_TYPE)


def _two_profiles(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The profile of the previous weekly run and that of the business date."""
    before, after = (features(spark, source_dir, d, materialize=True).customer_profile for d in (PREVIOUS_RUN, NIGHTLY_AS_OF))
    return before, after


def profile_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles added, removed or changed since the previous weekly run."""
    return profile.profile_changes(*_two_profiles(spark, source_dir))


def profile_attribute_merge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cached profile objects after upserting this run's profile."""
    base, update = map(profile.profile_fields, _two_profiles(spark, source_dir))
    return keyed.merge_attributes(base, update, key="uid", mode="upsert")


def profile_push_delta_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, the profile fields that the cached objects lack or hold with another value."""
    cached, fresh = map(profile.profile_fields, _two_profiles(spark, source_dir))
    return keyed.changed_attributes(cached, fresh, "uid")


def json_attribute_merge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One attribute object per user, merged from the JSON objects of the event log.

    Rows without an object or a user go to the warehouse's ``rejected_attributes``, with the reason.
    """
    events = features(spark, source_dir).src.events.dropDuplicates()
    parsed = written_once(json_objects.parse_objects(events, "props"), "parsed-objects")
    rejected = json_objects.rejected_objects(parsed, "user_id", "props").withColumn("init_date", F.lit(NIGHTLY_AS_OF))
    write_snapshot(rejected, f"{warehouse_dir(spark, source_dir)}/rejected_attributes", as_of=NIGHTLY_AS_OF)
    return json_objects.merge_objects(parsed, "user_id", ["ts", "event_id", "props"])


def scored_fund_range_page_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three funds of each customer, from the second on, among scored funds with codes below 020000."""
    page = keyed.member_range_page(features(spark, source_dir).fund_affinity, "uid", "fund_code",
                                   "000000", "020000", offset=1, count=3)
    return page.select("uid", "fund_code", "position", "score", "in_range")


def fund_score_ranking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's five best-scored funds, as served from a ranked set."""
    scores = features(spark, source_dir).fund_affinity
    return keyed.ranked_slice(scores, "uid", "fund_code", "score", 0, 4).select(
        "uid", "fund_code", "score", "rank", "members")


def tag_score_eviction_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag scores evicted when trimming each set to its 20 best positive members.

    The members kept replace the set that the warehouse holds for the business date.
    """
    scores = features(spark, source_dir).tag_affinity.select(
        "uid", F.col("tag_type").alias("member"), "score")
    kept, evicted = keyed.evict_members(written_once(scores, "tag-scores"), "uid", "member", "score",
                                        score_range=(float("-inf"), 0.0), keep_top=20)
    published(kept, "kept_tag_scores", source_dir)
    return evicted.select("uid", "member", "score", "reason")


def recent_click_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's ten latest app visits, newest first, with the visit count."""
    f = features(spark, source_dir)
    clicks = f.src.app_clicks.where(
        (F.col("ds") <= F.lit(f.p.as_of)) & F.col("cust_no").isNotNull()
        & F.col("event_time").isNotNull()).withColumn("uid", F.trim("cust_no"))
    clicks = clicks.dropDuplicates(["click_id"])
    item = F.struct("event_time", F.trim("category").alias("category"), "page_name")
    return keyed.recent_items(clicks, "uid", [F.col("event_time").desc(), F.col("click_id").desc()],
                              item, 0, 9)


def fund_score_accumulate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current fund scores from the order log: subscriptions set, purchases add,
    redemptions subtract the confirmed amount."""
    f = features(spark, source_dir)
    trades = f.src.fund_trades.where(F.col("etl_dt") <= F.lit(f.p.as_of))
    trades = trim_cols(trades, "cust_no", "fund_code", "business_code").dropDuplicates(["serial_no"])
    code = F.col("business_code")
    ops = trades.select(
        F.col("cust_no").alias("key"), F.col("fund_code").alias("member"), "occur_date", "serial_no",
        F.when(code == NEW_ISSUE_CODE, "set").when(code == PURCHASE_CODE, "add")
        .when(code.isin(*REDEMPTION_CODES), "add").alias("kind"),
        F.when(code.isin(*REDEMPTION_CODES), -F.col("cfm_amt")).otherwise(F.col("app_amt"))
        .alias("amount")).where(F.col("kind").isNotNull())
    return keyed.accumulate_scores(ops)


def calendar_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date helpers for every trading day of the calendar version in force."""
    f = features(spark, source_dir)
    cal = latest_version(f.src.trade_calendar, "etl_dt", f.p.as_of)
    days = cal.select(parse_yyyymmdd("occur_date").alias("d")).where(F.col("d").isNotNull()).distinct()
    return days.select(*calendar_columns("d", f.p.as_of))


# Source columns the nightly feature jobs cannot run without.
NIGHTLY_REQUIRED = [
    ("security_pnl", "d_profit"), ("security_pnl", "d_begin_position"), ("security_pnl", "d_asset_in"),
    ("cust_assets", "asset_jz"), ("cust_assets", "stk_gp_jz"), ("fund_holdings", "stock_asset"),
    ("stock_holdings", "stock_balance"), ("fund_trades", "app_amt"), ("bank_transfers", "occur_bal"),
    ("app_clicks", "event_time"), ("cust_info", "risk_tolerance"), ("instrument_tags", "weight"),
    ("index_returns", "chg_1y"), ("trade_calendar", "occur_date"),
]
# The older risk scorecards also read the separate risk label's value.
LEGACY_REQUIRED = [("cust_info", "evaluate_value")]
READINESS_PAIRS = NIGHTLY_REQUIRED[:11] + LEGACY_REQUIRED + NIGHTLY_REQUIRED[11:]


def readiness_inputs(src: Sources, as_of: date) -> dict[str, DataFrame]:
    """The rows each source contributes to a run as of ``as_of``."""
    d = F.lit(as_of)
    tables = {t: src.as_found(t).where(F.col("etl_dt") <= d)
              for t in ("security_pnl", "cust_assets", "fund_holdings", "stock_holdings",
                        "fund_trades", "bank_transfers", "cust_info")}
    tables["app_clicks"] = src.as_found("app_clicks").where(F.col("ds") <= d)
    tables["instrument_tags"] = latest_version(src.as_found("instrument_tags"), "init_date", as_of)
    tables["index_returns"] = latest_version(src.as_found("index_returns"), "init_date", as_of)
    tables["trade_calendar"] = latest_version(src.as_found("trade_calendar"), "etl_dt", as_of)
    return tables


def source_readiness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every required source column exists and has values up to the business date."""
    f = features(spark, source_dir)
    return column_readiness(readiness_inputs(f.src, f.p.as_of), READINESS_PAIRS)


def customer_record_merge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current record per customer folded from its versions up to the business date."""
    f = features(spark, source_dir)
    versions = trim_cols(f.src.cust_info.where(F.col("etl_dt") <= F.lit(f.p.as_of)), "cust_no")
    versions = versions.dropDuplicates(["cust_no", "etl_dt"])
    return upsert_records(spark, warehouse_dir(spark, source_dir) + "/customer_current", versions, f.p.as_of,
                          "cust_no", "etl_dt", keep_blank=["close_date"])


RECOMMENDATIONS_PER_CUSTOMER = 5     # the marketing task's recommendation count


def marketing_rejects(f: Features) -> DataFrame:
    """Customers a marketing task must not contact: organisations and customers not in
    normal status in the latest customer version."""
    info = f.customer_info
    return info.where(~((F.col("cust_status") == "0") & (F.col("is_org") == "0"))
                      | F.col("cust_status").isNull() | F.col("is_org").isNull()).select(
        F.col("cust_no").alias("uid"))


def fund_recommendation_topn_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five recommended funds per contactable customer, excluding funds bought or held."""
    f = features(spark, source_dir)
    return fund_recommendations(f.tag_affinity, f.src.instrument_tags, f.seen_funds, marketing_rejects(f),
                                RECOMMENDATIONS_PER_CUSTOMER, f.p.as_of)


def _model_inputs(f: Features) -> DataFrame:
    return model_inputs(f.customer_segments, f.period_return, f.max_drawdown, f.customer_holding_days,
                        f.weekly_position_at_d, f.assets_on_d, f.behaviour_features)


def purchase_propensity_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learned purchase propensity: trained on features four weeks before the business date
    with the purchases since then as labels, then applied at the business date."""
    now = features(spark, source_dir)
    then = features(spark, source_dir, BACKTEST_AS_OF)
    labels = purchase_labels(now.src.fund_trades, BACKTEST_AS_OF, now.p.as_of)
    model, auc = train_propensity_model(written_once(_model_inputs(then), "model-inputs"), labels)
    scored = score_propensity(model, _model_inputs(now))
    return scored.withColumn("holdout_auc", F.lit(auc).cast("double"))


def propensity_calibration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The learned purchase probability on the point scale of the new-issue card, with its push flag."""
    learned = purchase_propensity_model_job(spark, source_dir)
    card = features(spark, source_dir).propensity_new_fund.select("uid", F.col("score").alias("card_score"))
    # A customer without any feature row buys no likelier than the least likely one.
    lowest = learned.agg(F.min("propensity")).first()[0] or 0.0
    scored = written_once(card.join(learned, "uid", "left").select(
        "uid", F.coalesce("propensity", F.lit(lowest)).alias("probability"), "card_score"), "probabilities")
    return on_card_scale(scored).select(
        "uid", "probability", "card_score", "points", F.floor("points").cast("int").alias("band"),
        (F.col("points") >= profile.PUSH_THRESHOLD).cast("int").alias("is_push"))


def scorecard_backtest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the fixed scorecards ranked customers: both cards scored as of
    2026-05-29, then, per whole-point score band, how many customers subscribed to a
    new issue (new-issue card) or bought a fund on sale (on-sale card) by the business date."""
    from fundlens.operators.scorecard import later_buyers, score_band_outcomes
    then = features(spark, source_dir, BACKTEST_AS_OF)
    now = features(spark, source_dir)
    new = score_band_outcomes(then.propensity_new_fund, later_buyers(
        now.src.fund_trades, NEW_ISSUE_CODE, BACKTEST_AS_OF, now.p.as_of), "new")
    existing = score_band_outcomes(then.propensity_existing_fund, later_buyers(
        now.src.fund_trades, PURCHASE_CODE, BACKTEST_AS_OF, now.p.as_of), "existing")
    return new.unionByName(existing)
