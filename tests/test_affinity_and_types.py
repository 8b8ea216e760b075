"""Preference scores, tag sums, dictionaries and fund-type rules on hand-worked rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from fundlens.operators.affinity import tag_affinity
from fundlens.operators.fund_types import suitable_type_expr
from fundlens.params import RunParams
from fundlens.plans.features import Features
from rows import D, days_before, sources, table


def fund(no, code, day, asset):
    return {"cust_no": no, "fund_code": code, "stock_balance": 100, "stock_asset": asset,
            "occur_date": day, "etl_dt": day}


def test_fund_affinity_worked_example(spark):
    rows = [fund("C", "F1", D, 300), fund("C", "F2", D, 100), fund("C", "F3", days_before(50), 80),
            fund("C", "863001", D, 1000)]
    f = Features(sources(spark, fund_holdings=rows), RunParams(as_of=D))
    now = {r.fund_code: r.score for r in f.fund_affinity.collect()}
    old = {r.fund_code: r.score for r in f.fund_affinity_legacy.collect()}
    assert now == pytest.approx({"F1": 0.75, "F2": 0.25, "F3": 0.0})
    assert old == pytest.approx({"F1": 5.25, "F2": 3.75, "F3": 1.5})


def test_stock_affinity_worked_example(spark):
    def stock(no, day=D):
        return {"cuid": "K" + no, "cust_no": no, "sec_code": "600000", "sec_type": "66",
                "stock_balance": 1, "cost_amount": 1, "stock_asset": 200, "occur_date": day, "etl_dt": day}
    assets = [{"cust_no": "A", "occur_date": D, "asset_jz": 1000, "asset_rz": None, "etl_dt": D}]
    f = Features(sources(spark, stock_holdings=[stock("A"), stock("B")], cust_assets=assets),
                 RunParams(as_of=D))
    got = {r.uid: r.score for r in f.stock_affinity.collect()}
    assert got["A"] == pytest.approx(3.6) and got["B"] is None


def test_tag_sum_worked_example(spark):
    fa = spark.createDataFrame([("u", "F1", 0.75)], "uid string, fund_code string, score double")
    sa = spark.createDataFrame([("u", "S1", 3.6), ("u", "S2", 1.0)], "uid string, stock_code string, score double")
    tags = table(spark, "instrument_tags", [
        {"code": "F1 ", "species_type": "fund", "tag_type": "industry", "tag_value": "银行", "weight": 2, "init_date": D},
        {"code": "S1", "species_type": "stock", "tag_type": "industry", "tag_value": "银行", "weight": 0.5, "init_date": D},
        {"code": "S2", "species_type": "stock", "tag_type": "concept", "tag_value": "沪深300", "weight": 1, "init_date": D},
        {"code": "S2", "species_type": "stock", "tag_type": "concept", "tag_value": None, "weight": 1, "init_date": D},
        {"code": "S1", "species_type": "stock", "tag_type": "industry", "tag_value": "旧", "weight": 1,
         "init_date": date(2025, 12, 31)}])
    got = {r.tag_type: r.score for r in tag_affinity(fa, sa, tags, D).collect()}
    assert got == pytest.approx({"银行#industry": 3.3})
    every = {r.tag_type: r.score for r in tag_affinity(fa, sa, tags, D, stop_tags=None).collect()}
    assert every == pytest.approx({"银行#industry": 3.3, "沪深300#concept": 1.0, "concept": 1.0})


@pytest.mark.parametrize("position,score,ret,index,expected", [
    (50.0, 65.0, 15.0, 15.0, "101"), (50.0, 65.0, 14.0, 15.0, "108"), (0.0, 45.0, None, None, "102"),
    (30.0, 10.0, 20.0, 15.0, "106"), (30.0, 55.0, None, 15.0, None), (-1.0, 80.0, 1.0, 1.0, None),
    (None, 80.0, 1.0, 1.0, None)])
def test_suitability_rules(spark, position, score, ret, index, expected):
    df = spark.createDataFrame([(position, score, ret, index)], "p double, s double, r double, i double")
    got = df.select(suitable_type_expr(F.col("p"), F.col("r"), F.col("i"), F.col("s")).alias("t")).first().t
    assert got == expected


def test_dictionaries_number_in_byte_order(spark):
    tags = [{"code": "X", "species_type": "stock", "tag_type": t, "tag_value": v, "weight": 1, "init_date": D}
            for t, v in [("concept", "b"), ("concept", "B"), ("industry", None), ("concept", "b")]]
    f = Features(sources(spark, instrument_tags=tags), RunParams(as_of=D))
    got = sorted((r.position, r.tag) for r in f.tag_dictionary.collect())
    assert got == [(1, "B#concept"), (2, "b#concept"), (3, "industry")]


def test_instrument_tag_sets_nesting(spark):
    from fundlens.operators.affinity import instrument_tag_sets
    rows = [{"code": "A", "species_type": "fund", "tag_type": "industry", "tag_value": "b", "weight": 1, "init_date": D},
            {"code": "A ", "species_type": "fund", "tag_type": "industry", "tag_value": "b", "weight": 1, "init_date": D},
            {"code": "A", "species_type": "fund", "tag_type": "dfType", "tag_value": "z", "weight": None, "init_date": D},
            {"code": "A", "species_type": "fund", "tag_type": "industry", "tag_value": "a", "weight": 2, "init_date": D},
            {"code": "B", "species_type": "stock", "tag_type": "concept", "tag_value": None, "weight": 1, "init_date": D}]
    got = {r.code: r for r in instrument_tag_sets(table(spark, "instrument_tags", rows), D).collect()}
    assert [(t.tag_type, t.tag_value) for t in got["A"].tags] == [
        ("dfType", "z"), ("industry", "a"), ("industry", "b"), ("industry", "b")]
    assert got["A"].by_type == {"dfType": ["z"], "industry": ["a", "b"]} and got["A"].n_tags == 4
    assert got["B"].tags == [] and got["B"].by_type == {} and got["B"].n_tags == 0
