"""Segment and risk tolerance rules on hand-worked rows."""

from datetime import date

import pytest

from fundlens.operators.segments import drawdown_percentile, risk_tolerance
from fundlens.params import RunParams
from fundlens.plans.features import Features
from rows import D, sources, table


def cust(no, **kw):
    r = {"cust_no": no, "cust_status": "0", "is_org": "0", "open_date": "20200101", "close_date": "",
         "risk_tolerance": "C3", "max_net_asset": 100, "etl_dt": date(2026, 6, 1)}
    r.update(kw)
    return r


def holding(no, months_ago_day, asset=100, fund="000001"):
    return {"cust_no": no, "fund_code": fund, "stock_balance": 100, "stock_asset": asset,
            "occur_date": months_ago_day, "etl_dt": months_ago_day}


def test_fund_user_recency(spark):
    rows = [holding("A", date(2026, 4, 26)), holding("B", date(2025, 9, 26)), holding("C", date(2025, 5, 26)),
            holding("E", date(2026, 6, 1), fund="863001"), holding("F", date(2026, 6, 1), asset=10)]
    f = Features(sources(spark, fund_holdings=rows), RunParams(as_of=D))
    got = {r.uid: r.is_fund_user for r in f.customer_segments.collect()}
    assert got == {"A": 1, "B": 2}


def test_stock_and_new_users(spark):
    info = [cust("S"), cust("N", open_date="20260610"), cust("O", open_date="20260610", close_date=None),
            cust("X", cust_status="1"), cust("P", close_date=" ")]
    stock = [{"cuid": "K", "cust_no": "S ", "sec_code": "1", "sec_type": "66", "occur_date": D,
              "etl_dt": D}]
    f = Features(sources(spark, cust_info=info, stock_holdings=stock), RunParams(as_of=D))
    got = {r.uid: (r.is_fund_user, r.is_stock_user, r.is_new_user) for r in f.customer_segments.collect()}
    assert got == {"S": (0, 1, 0), "N": (0, 0, 1), "P": (0, 0, 0)}


def test_risk_percentile_worked_example(spark):
    dd = spark.createDataFrame([("a", 5.0), ("b", 5.0), ("c", 10.0), ("d", 20.0)],
                               "uid string, max_retracement double")
    pct = {r.uid: r._pct for r in drawdown_percentile(dd).collect()}
    assert pct == {"a": 25.0, "b": 25.0, "c": 75.0, "d": 100.0}


def test_risk_scores_and_eligibility(spark):
    dd = spark.createDataFrame([("a", 5.0), ("b", 5.0), ("c", 10.0), ("d", 20.0)],
                               "uid string, max_retracement double")
    segs = spark.createDataFrame([(u, 1, 0, 0) for u in "abcd"],
                                 "uid string, is_fund_user int, is_stock_user int, is_new_user int")
    info = table(spark, "cust_info", [cust("a", risk_tolerance="C1"), cust("b", risk_tolerance="C3"),
                                      cust("c", risk_tolerance="C5"), cust("d", max_net_asset=0)])
    got = {r.uid: (r.risk_score, r.score) for r in risk_tolerance(dd, segs, info, D).collect()}
    assert got == {"a": (0, 12.5), "b": (50, 37.5), "c": (100, 87.5), "d": (None, None)}


@pytest.mark.parametrize("grade,points", [("C3 ", 50), ("C6", 50), (None, 50), ("C2", 25)])
def test_unknown_grades_score_fifty(spark, grade, points):
    dd = spark.createDataFrame([("a", 1.0)], "uid string, max_retracement double")
    segs = spark.createDataFrame([("a", 0, 1, 0)], "uid string, is_fund_user int, is_stock_user int, is_new_user int")
    info = table(spark, "cust_info", [cust("a", risk_tolerance=grade)])
    assert risk_tolerance(dd, segs, info, D).first().risk_score == points


def test_legacy_risk_label_rules(spark):
    from fundlens.operators.segments import risk_tolerance_legacy
    dd = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 4.0)], "uid string, max_retracement double")
    segs = spark.createDataFrame([(u, 0, 1, 0) for u in "abcd"],
                                 "uid string, is_fund_user int, is_stock_user int, is_new_user int")
    labels = spark.createDataFrame([("a", "C1-保守"), ("b", "C3 "), ("c", None)], "uid string, label string")
    got = {r.uid: (r.risk_score, r.score) for r in risk_tolerance_legacy(dd, segs, labels, D).collect()}
    assert got == {"a": (0, 12.5), "b": (50, 50.0), "c": (50, 62.5), "d": (None, None)}


def test_legacy_fund_user_is_any_real_order_before_d(spark):
    trades = [{"serial_no": 1, "cust_no": "A", "fund_code": "000001", "business_code": "122", "app_amt": 5,
               "occur_date": date(2020, 1, 1), "etl_dt": date(2020, 1, 2)},
              {"serial_no": 2, "cust_no": "B", "fund_code": "000001", "business_code": "122", "app_amt": 1,
               "occur_date": date(2026, 1, 1), "etl_dt": date(2026, 1, 2)},
              {"serial_no": 3, "cust_no": "C", "fund_code": "000001", "business_code": "122", "app_amt": 50,
               "occur_date": D, "etl_dt": D}]
    f = Features(sources(spark, fund_trades=trades), RunParams(as_of=D))
    assert {r.uid: r.is_fund_user for r in f.customer_segments_legacy.collect()} == {"A": 1}
