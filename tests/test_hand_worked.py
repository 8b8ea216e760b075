"""Fund types, candidates and small reports of four customers, worked out by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from fundlens.operators import affinity, keyed, profile
from fundlens.operators.fund_types import new_fund_campaign_targets
from fundlens.operators.performance import spells_by_customer, trading_week_bounds
from fundlens.operators.scorecard import band_report, score_band_outcomes
from fundlens.params import RunParams
from fundlens.plans.features import Features
from rows import D, sources, table

BEFORE = D - timedelta(days=30)


def tag(code, value, kind="dfType", **more):
    return dict(code=code, species_type="fund", tag_type=kind, tag_value=value, weight=1, init_date=D) | more


@pytest.fixture(scope="module")
def features(spark):
    """Funds 1 and 2 are bond funds (104), 3 is balanced (102), 4 has no type; ``ann`` bought 1 and holds 3."""
    def order(serial, who, fund, day, amount=100, code="122", **more):
        return dict(serial_no=serial, cust_no=who, fund_code=fund, business_code=code, app_amt=amount, cfm_amt=None,
                    occur_date=day, etl_dt=day) | more

    def holding(who, fund, balance=50, day=D):
        return dict(cust_no=who, fund_code=fund, stock_balance=balance, stock_asset=balance, occur_date=day, etl_dt=day)

    src = sources(
        spark,
        instrument_tags=[tag("1 ", "bond"), tag("2", "bond"), tag("3", "balanced"), tag("4", "odd"), tag("5", "balanced"),
                         tag("1", "steel", "industry"), tag("5", "bond", init_date=BEFORE)],
        fund_types=[dict(fund_type="104 ", fund_type_name="bond", init_date=D), dict(fund_type="102", fund_type_name="balanced", init_date=D),
                    dict(fund_type="999", fund_type_name="odd", init_date=BEFORE)],
        fund_trades=[order(1, " ann", "1", BEFORE), order(2, "ann", "1 ", D, 70), order(2, "ann", "1 ", D, 70),
                     order(3, "ann", "2", D, 1), order(4, "ann", "2", D, code="124"), order(5, "bob", "4", D, code="120"),
                     order(6, "bob", "863001", D), order(7, "bob", "3", D, etl_dt=D + timedelta(days=1))],
        fund_holdings=[holding("ann", "3"), holding("ann ", "5 ", 10), holding("bob", "2"), holding("cat", "1", day=BEFORE)])
    return Features(src, RunParams(as_of=D))


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_purchases_and_their_types(features):
    assert rows(features.latest_purchases, "uid", "fund_code", "app_amt", "occur_date") == [
        ("ann", "1", Decimal(70), D), ("bob", "4", Decimal(100), D)]
    assert rows(features.purchased_fund_types, "uid", "fund_code", "fund_type") == [("ann", "1", "104")]
    assert rows(features.fund_type_dictionary, "position", "fund_type") == [(1, "102"), (2, "104")]


def test_held_preferred_and_unseen(spark, features):
    assert rows(features.held_fund_types, "uid", "type", "cust_fundtype") == [("ann", "hold", "102"), ("bob", "hold", "104")]
    suitable = spark.createDataFrame([("ann", "suitable", "104"), ("bob", "suitable", "104"), ("dan", "suitable", "102")],
                                     "uid string, type string, cust_fundtype string")
    own = Features(features.src, features.p, {"suitable_fund_type": suitable})
    assert rows(own.preferred_fund_types, "uid", "type", "cust_fundtype") == [
        ("ann", "hold", "102"), ("ann", "suitable", "104"), ("bob", "hold", "104"), ("bob", "suitable", "104"), ("dan", "suitable", "102")]
    # ann has bought 1 and holds 3; bob holds 2; a balance of 10 counts as none
    assert rows(own.unseen_fund_candidates, "uid", "fund_code", "fund_type", "via") == [
        ("ann", "2", "104", "suitable"), ("ann", "5", "102", "hold"), ("bob", "1", "104", "both"),
        ("dan", "3", "102", "suitable"), ("dan", "5", "102", "suitable")]
    likely = spark.createDataFrame([("ann", Decimal("3")), ("bob", Decimal("2.5")), ("dan", Decimal("9")), ("eve", Decimal("9"))],
                                   "uid string, score decimal(10,2)")
    assert rows(new_fund_campaign_targets(likely, own.preferred_fund_types, "104"), "rank", "uid", "via") == [
        (1, "ann", "suitable"), (2, "bob", "both")]


def test_older_stock_preference(spark):
    def held(code, value, day, balance=5):
        return dict(cuid="a", cust_no="ann", sec_code=code, sec_type="66", stock_balance=balance, cost_amount=1,
                    stock_asset=value, occur_date=day, etl_dt=day)
    holdings = table(spark, "stock_holdings", [held("x", 30, D), held("y", 10, D), held("z", 99, D - timedelta(days=100)),
                                              held("w", 99, D - timedelta(days=10)), held("v", 9, D - timedelta(days=101))])
    found = affinity.stock_affinity_legacy(holdings, D, D - timedelta(days=100))
    scores = {r.stock_code: r.score for r in found.collect()}
    # 3 * (1 + share of today's value) * (1 - days since last held / 100)
    assert scores == {"x": 5.25, "y": 3.75, "z": 0.0, "w": 2.7}


def test_best_tag_ranking_and_clicks(spark):
    scores = spark.createDataFrame([("ann", "a#x", 2.0), ("ann", "b#x", 2.0), ("ann", "c#x", 1.0), ("bob", "a#x", -1.0)],
                                   "uid string, tag_type string, score double")
    assert rows(profile.best_tag_per_customer(scores), "uid", "member", "score", "members") == [
        ("ann", "b#x", 2.0, 3), ("bob", "a#x", -1.0, 1)]
    page = keyed.member_range_page(scores, "uid", "tag_type", "a", "c", offset=1, count=5)
    assert rows(page, "uid", "tag_type", "position", "in_range") == [("ann", "b#x", 1, 2)]
    clicks = spark.createDataFrame([("ann", datetime(2026, 6, d), i) for i, d in enumerate((1, 3, 2, 3))],
                                   "uid string, at timestamp, id int")
    newest = keyed.recent_items(clicks, "uid", [clicks.at.desc(), clicks.id.desc()], clicks.id, 0, 2).first()
    assert (newest.recent, newest.total) == ([3, 1, 2], 4)


def test_weeks_spells_and_card_reports(spark):
    calendar = table(spark, "trade_calendar", [dict(occur_date=d, year=2026, etl_dt=D) for d in ("20260619", "20260622", "20260626", "20260625")]
                     + [dict(occur_date="20260623", year=2026, etl_dt=BEFORE)])
    assert rows(trading_week_bounds(calendar, D), "start_time", "end_time", "trading_days") == [
        (date(2026, 6, 19), date(2026, 6, 19), 1), (date(2026, 6, 22), D, 3)]
    spells = spark.createDataFrame([("ann", 10), ("ann", 5), ("bob", 7)], "uid string, holdday int")
    assert rows(spells_by_customer(spells), "uid", "spells", "holdday_avg", "holdday_max") == [("ann", 2, 7.5, 10), ("bob", 1, 7.0, 7)]
    scored = spark.createDataFrame([("ann", Decimal("2.10")), ("bob", Decimal("2.90")), ("cat", Decimal("0"))], "uid string, score decimal(10,2)")
    buyers = spark.createDataFrame([("bob",), ("eve",)], "uid string")
    assert rows(score_band_outcomes(scored, buyers, "new"), "score_band", "customers", "buyers", "buy_rate") == [(0, 1, 0, 0.0), (2, 2, 1, 0.5)]

    class Card:
        components = ("hs",)
    points = scored.withColumn("hs", scored.score.cast("decimal(10,0)"))
    report = band_report({"new": (Card, points)})
    assert rows(report.where("component = 'hs'"), "points", "customers", "share") == [
        (Decimal(0), 1, 1 / 3), (Decimal(2), 1, 1 / 3), (Decimal(3), 1, 1 / 3)]


def test_segment_mix_and_wide_row(spark):
    segments = spark.createDataFrame([("ann", 1, 0, 0), ("bob", 1, 0, 0), ("cat", 0, 1, 0)],
                                     "uid string, is_fund_user int, is_stock_user int, is_new_user int")
    risk = spark.createDataFrame([("ann", 50, 41.0), ("bob", 50, 49.9), ("dan", 0, 1.0)], "uid string, risk_score int, score double")
    returns = spark.createDataFrame([("ann", 10.0), ("cat", 3.0)], "uid string, profit_ratio double")
    falls = spark.createDataFrame([("ann", 4.0), ("bob", 2.0)], "uid string, max_retracement double")
    mix = profile.segment_mix_report(segments, risk, returns, falls)
    assert sorted((r.is_fund_user, r.risk_band, r.customers, r.with_return, r.avg_return, r.avg_drawdown) for r in mix.collect()) == [
        (0, None, 1, 1, 3.0, None), (1, 40, 2, 1, 10.0, 3.0)]
    held = spark.createDataFrame([("ann", 10.0), ("ann", 20.0)], "uid string, holdday_avg double")
    week = spark.createDataFrame([("bob", 5.0)], "uid string, stock_position double")
    card = spark.createDataFrame([("eve", Decimal("2.5"))], "uid string, score decimal(10,2)")
    wide = {r.uid: r for r in profile.customer_feature_wide(segments, returns, falls, held, week, risk, card, card).collect()}
    assert set(wide) == {"ann", "bob", "cat", "dan", "eve"}
    assert (wide["ann"].holdday_avg, wide["ann"].risk_total, wide["bob"].stock_position) == (15.0, 41.0, 5.0)
    assert (wide["eve"].is_fund_user, wide["eve"].new_fund_score, wide["eve"].profit_ratio) == (0, Decimal("2.5"), None)
