"""The two older scorecards at every band edge, with points worked out by hand from their rules."""

from datetime import timedelta
from decimal import Decimal

import pytest

from fundlens.operators import scorecard
from rows import D, table

BEHAVIOUR = ("uid string, n122_ever long, n120_ever long, any122 int, n120_3m long, amt120_3m decimal(18,2), "
             "n122_3m long, amt122_3m decimal(18,2), redeem_14d int, deposits_7d decimal(18,2), visits_7d long")
# value -> points: (older new-issue card, older card for funds on sale)
EDUCATION = {"硕士": (.4, .4), "学士": (.3, .2), "大专": (.2, .2), "博士": (.1, .2), "高中": (.1, .1), "初中及以下": (.1, .1),
             "其他": (0, 0), None: (0, 0)}
PROFESSION = {"10": (1, 1), "17": (.7, .3), "28": (.5, .2), "29": (.3, 1), "16": (.3, .4), "12": (.2, .4), "09": (.2, .1),
              "23": (.1, .3), "08": (.2, 1), "26": (0, 0), None: (0, 0)}
DAYS_OPEN = {1095: (.1, .1), 1094: (.2, .3), 365: (.2, .3), 364: (.6, .4), 90: (.6, .4), 89: (.7, 1), 30: (.7, 1), 29: (.9, 1.5)}
GRADE = {"C5": (.5, .3), "C4": (.3, .1), "C3": (.2, .1), "C2": (0, 0), None: (0, 0)}
POSITION = {70: (.1, .1), 69.9: (.4, .3), 40: (.4, .3), 39.9: (.8, .5), 0.1: (.8, .5), 0: (.1, .3), None: (.1, .3)}
ASSETS = {1000000: (.9, .4), 999999: (.6, .3), 500000: (.6, .3), 200000: (.4, .3), 199999: (.2, .2), 50000: (.2, .2),
          10000: (.1, .2), 9999: (0, .1), 0: (.1, .1), -1: (None, None)}
DEPOSITS = {500000: (1.5, 1.2), 499999: (1.2, 1), 200000: (1.2, 1), 199999: (.6, .4), 1: (.6, .4), 0: (.1, 0), None: (None, None)}
RETURN = {40: (.2, .1), 39.9: (.3, .2), 20: (.3, .2), 19.9: (.4, .3), -10: (.4, .3), -10.1: (.1, 0), None: (.1, 0)}
DRAWDOWN = {20: (.1, .1), 19.9: (.2, .2), 10: (.2, .2), 9.9: (.2, .3), 0.1: (.2, .3), 0: (.2, .2), None: (None, .2)}
HOLDING = {180: (.1, .1), 179.9: (.3, .2), 90: (.3, .2), 89.9: (.4, .2), 60: (.4, .2), 59.9: (.3, .2)}
REDEEMED = {1: (1.5, 1.5), 0: (None, None)}
COLUMNS = {"eduscore": EDUCATION, "pfscore": PROFESSION, "tagescore": DAYS_OPEN, "risks": GRADE, "ps": POSITION,
           "assets": ASSETS, "bnks": DEPOSITS, "rs": RETURN, "fs": DRAWDOWN, "hs": HOLDING, "rds": REDEEMED}


def money(points):
    return None if points is None else Decimal(str(points)).quantize(Decimal("0.01"))


@pytest.fixture(scope="module")
def inputs(spark):
    """Customer i has the i-th value of every component (its first values again once a list ends)."""
    size = max(map(len, COLUMNS.values()))
    chosen = {c: [list(bands)[i % len(bands)] for i in range(size)] for c, bands in COLUMNS.items()}

    def feature(component, name, kind="double"):
        return spark.createDataFrame([(str(i), None if v is None else Decimal(v) if "decimal" in kind else float(v))
                                      for i, v in enumerate(chosen[component])], f"uid string, {name} {kind}")

    info = table(spark, "cust_info", [
        dict(cust_no=str(i), cust_status="0", is_org="0", max_net_asset=1, risk_tolerance=chosen["risks"][i],
             education_level=chosen["eduscore"][i], profession=chosen["pfscore"][i],
             open_date=(D - timedelta(days=chosen["tagescore"][i])).strftime("%Y%m%d")) for i in range(size)]
        + [dict(cust_no="org", cust_status="0", is_org="1", max_net_asset=1), dict(cust_no="poor", cust_status="0", is_org="0", max_net_asset=0)])
    segments = spark.createDataFrame([(str(i), 1, 0, 0) for i in range(size)],
                                     "uid string, is_fund_user int, is_stock_user int, is_new_user int")
    orders = [(10, 10), (9, 9), (5, 5), (4, 4), (2, 2), (1, 1), (0, 1)]   # purchases in three months, ever
    behaviour = spark.createDataFrame([
        (str(i), orders[i % 7][1], 0, 1, 0, None, orders[i % 7][0], None, chosen["rds"][i],
         None if chosen["bnks"][i] is None else Decimal(chosen["bnks"][i]), 0) for i in range(size)], BEHAVIOUR)
    tables = (info, segments, behaviour, feature("ps", "stock_position"), feature("assets", "net_asset", "decimal(18,2)"),
              feature("rs", "profit_ratio"), feature("fs", "max_retracement"), feature("hs", "holdday_avg"), D)
    return size, chosen, tables


@pytest.mark.parametrize("place, card", [(0, scorecard.NEW_FUND_LEGACY), (1, scorecard.EXISTING_FUND_LEGACY)])
def test_every_band_edge(spark, inputs, place, card):
    size, chosen, tables = inputs
    category = spark.createDataFrame([("0", True), ("1", False)], "uid string, equity boolean")
    found = {r.uid: r for r in scorecard.propensity(card, *tables, category=category).collect()}
    assert set(found) == {str(i) for i in range(size)}
    orders = [3, 2.5, 2.5, 2, 2, 1.5, 1.2]
    for i in range(size):
        row = found[str(i)]
        want = {c: money(bands[chosen[c][i]][place]) for c, bands in COLUMNS.items()}
        want["hfscore"] = money({0: 1.8, 1: .6}.get(i)) if place == 0 else money(orders[i % 7])
        assert {c: row[c] for c in want} == want, i
        assert row.score == sum(v for v in want.values() if v is not None)


def test_subscribers_who_never_bought_on_sale(spark, inputs):
    _, _, tables = inputs
    ever = {10: 1.3, 9: .6, 5: .6, 4: .5, 2: .5, 1: .3}
    behaviour = spark.createDataFrame([(str(i), 0, n, 0, 0, None, 0, None, 0, None, 0) for i, n in enumerate(ever)], BEHAVIOUR)
    found = scorecard.propensity(scorecard.EXISTING_FUND_LEGACY, *tables[:2], behaviour, *tables[3:]).where("uid < '6'")
    assert {r.uid: r.nfs for r in found.collect() if len(r.uid) == 1} == {str(i): money(p) for i, p in enumerate(ever.values())}
