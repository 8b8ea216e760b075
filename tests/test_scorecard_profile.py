"""Scorecard and profile rules on hand-worked rows."""

from datetime import date, timedelta
from decimal import Decimal


from fundlens.operators.profile import customer_profile, profile_changes, profile_parts
from fundlens.params import RunParams
from fundlens.plans.features import Features
from rows import D, sources


def test_scorecards_worked_example(spark):
    # master's degree, profession 10, grade C5, opened 20 days ago; one purchase of 5000 and
    # one redemption within 14 days; no other features.
    opened = (D - timedelta(days=20)).strftime("%Y%m%d")
    info = [{"cust_no": "C", "cust_status": "0", "is_org": "0", "open_date": opened, "close_date": "",
             "education_level": "硕士", "profession": "10", "risk_tolerance": "C5", "max_net_asset": 10,
             "etl_dt": date(2026, 6, 1)}]
    trades = [{"serial_no": 1, "cust_no": "C", "fund_code": "000001", "business_code": "122",
               "app_amt": 5000, "cfm_amt": 5000, "occur_date": D - timedelta(days=3), "etl_dt": D},
              {"serial_no": 2, "cust_no": "C", "fund_code": "000001", "business_code": "124",
               "app_amt": 100, "cfm_amt": 100, "occur_date": D - timedelta(days=2), "etl_dt": D}]
    holdings = [{"cust_no": "C", "fund_code": "000001", "stock_balance": 100, "stock_asset": 100,
                 "occur_date": D, "etl_dt": D}]
    f = Features(sources(spark, cust_info=info, fund_trades=trades, fund_holdings=holdings),
                 RunParams(as_of=D))
    new = f.propensity_new_fund.first()
    old = f.propensity_existing_fund.first()
    assert new.score == Decimal("8.00") and old.score == Decimal("8.30")
    assert new.nfs is None and new.vts is None and new.bnks is None
    parts = [c for c in new.asDict() if c not in ("uid", "score", "init_date")]
    assert sum((new[c] or Decimal(0)) for c in parts) == new.score


def test_profile_branches(spark):
    tag_scores = spark.createDataFrame([("u", "a#x", 1.0051), ("u", "zz#x", 2.0), ("u2", "a#x", 1.005)],
                                       "uid string, tag_type string, score double")
    tag_dict = spark.createDataFrame([("a#x", 2)], "tag string, position int")
    preferred = spark.createDataFrame([("u", "suitable", None), ("v", "hold", "102"), ("v", "hold", "101")],
                                      "uid string, type string, cust_fundtype string")
    holding = spark.createDataFrame([("w", 90.0)], "uid string, holdday_avg double")
    prop = spark.createDataFrame([("p", Decimal("2.50")), ("q", Decimal("2.45"))], "uid string, score decimal(10,2)")
    bought = spark.createDataFrame([("v", "109")], "uid string, fund_type string")
    types = spark.createDataFrame([("101", 1)], "fund_type string, position int")
    got = {r.uid: r for r in customer_profile(
        profile_parts(tag_scores, tag_dict, preferred, holding, prop, bought, types), D).collect()}
    assert set(got) == {"u", "u2", "v", "w", "p"}
    # the double 1.005 is stored just below 1.005, so it rounds down
    assert got["u2"].tags_preference_vector == "2#1.00"
    assert got["u"].tags_preference_vector == "2#1.01" and got["u"].user_like_fund_type_vector == ""
    assert got["v"].user_like_fund_type_vector == "101@102" and got["v"].buy_fund_type_vector == ""
    assert got["w"].hold_stock_cycle == 3.0 and got["w"].tags_preference_vector is None
    assert (got["p"].is_push, got["p"].buy_possibility) == (1, Decimal("2.50"))
    assert (got["w"].is_push, got["w"].buy_possibility) == (0, Decimal("0.00"))


def test_profile_changes(spark):
    cols = "uid string, tags_preference_vector string, buy_possibility decimal(10,2), hold_stock_cycle double, " \
           "buy_fund_type_vector string, user_like_fund_type_vector string, is_push int"
    before = spark.createDataFrame([("a", None, Decimal(0), 0.0, None, None, 0),
                                    ("b", "1#1.00", Decimal(0), 0.0, None, None, 0),
                                    ("c", None, Decimal(0), 0.0, None, None, 0)], cols)
    after = spark.createDataFrame([("a", None, Decimal(0), 0.0, None, None, 0),
                                   ("b", "1#2.00", Decimal(0), 0.0, None, None, 0),
                                   ("d", None, Decimal(0), 0.0, None, None, 0)], cols)
    got = {r.uid: r.change for r in profile_changes(before, after).collect()}
    assert got == {"b": "changed", "c": "removed", "d": "added"}
